"""The curated-listing topic behind one record layout, with two transports.

Every transport carries the columns a message-topic source hands a stream reader
(key, value, topic, partition, offset, timestamp, timestampType):

- `KafkaTopic` writes with Spark's Kafka sink (every delivery acknowledged by all
  in-sync replicas; a failed delivery fails the job) and subscribes with the Kafka
  stream source from the earliest offsets. It needs the
  `spark-sql-kafka-0-10` package on the classpath.
- `FolderTopic` keeps the same records as Parquet segment files in a folder on
  shared storage; publishing adds a segment, subscribing is a file stream source,
  which replays from the first segment (the earliest offset) and records what it has
  read in the query's checkpoint. Messages of a batch have a segment folder of their
  own, so publishing the batch again replaces them and keeps their offsets. A stream
  that has read the first attempt reads the second as well, as with any redelivery.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratelake.schemas import CURATED_TOPIC, TOPIC_RECORD_SCHEMA

TOPIC_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    name: str = CURATED_TOPIC
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet segments under `path`.

    `glob` narrows the segment files (for a folder that holds other files too) and
    `partitions` is the number of topic partitions new records spread over.
    """

    path: str
    name: str = CURATED_TOPIC
    glob: str | None = None
    partitions: int = 6


def read_topic(spark: SparkSession, topic: FolderTopic | KafkaTopic) -> DataFrame:
    """Every record currently in the topic, as a batch DataFrame."""
    if isinstance(topic, KafkaTopic):
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
        )
        return reader.load().select(*TOPIC_COLUMNS)
    try:
        segments = spark.read.schema(TOPIC_RECORD_SCHEMA).options(**_segment_files(topic)).parquet(topic.path)
        return segments.select(*TOPIC_COLUMNS)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], TOPIC_RECORD_SCHEMA)
        raise


def _segment_files(topic: FolderTopic) -> dict[str, str]:
    """Reader options that find a topic's files: those of the glob, or all below its folder."""
    return {"pathGlobFilter": topic.glob} if topic.glob else {"recursiveFileLookup": "true"}


def subscribe(
    spark: SparkSession,
    topic: FolderTopic | KafkaTopic,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream starting at the earliest offset of every partition.

    `max_per_trigger` bounds a micro-batch: segment files for a folder topic,
    records for Kafka.
    """
    if isinstance(topic, KafkaTopic):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(*TOPIC_COLUMNS)
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).options(**_segment_files(topic))
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(topic.path).select(*TOPIC_COLUMNS)


def publish(values: DataFrame, topic: FolderTopic | KafkaTopic, batch_id: int | None = None) -> int:
    """Send each row's `value` (and `key`, if present) as one message.

    In a folder topic the messages replace those that `batch_id` sent before. Kafka
    keeps what it has, so there a repeated publish delivers again.
    Returns the number of messages written. For Kafka the producer waits for every
    replica (`acks=all`); Spark fails the job when a delivery fails.
    """
    key = F.col("key").cast("binary") if "key" in values.columns else F.lit(None).cast("binary")
    messages = values.select(key.alias("key"), F.col("value").cast("binary").alias("value"))
    if isinstance(topic, KafkaTopic):
        messages = messages.persist()
        sent = messages.count()
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
            .options(**topic.options)
            .option("kafka.acks", "all")
            .save()
        )
        messages.unpersist()
        return sent
    return append_segment(messages, topic, batch_id)[1]


def append_segment(messages: DataFrame, topic: FolderTopic, batch_id: int | None = None) -> tuple[int, int]:
    """Append `messages` (key, value) to a folder topic as one segment, or replace that of
    `batch_id`.

    Offsets continue after the last offset of all other segments; each Spark partition
    writes to one topic partition, so no shuffle is needed to number the records. They
    are counted while they are written.
    Returns (first offset of the segment, number of records written).
    """
    spark = messages.sparkSession
    segment = f"segment-{batch_id}"
    others = read_topic(spark, topic)
    if batch_id is not None:
        others = others.where(~F.contains(F.input_file_name(), F.lit(f"/{segment}/")))
    last = others.agg(F.max("offset")).first()[0]
    base = 0 if last is None else last + 1
    records = messages.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(topic.partitions)).cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    written = Observation()
    counted = records.observe(written, F.count(F.lit(1)).alias("n"))
    if batch_id is None:
        counted.write.mode("append").parquet(topic.path)
    else:
        counted.write.mode("overwrite").parquet(f"{topic.path}/{segment}")
    return base, written.get["n"]
