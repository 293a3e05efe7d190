"""A lasting store of the topic's messages that holds each message once.

Producers deliver a message again when an acknowledgement is lost, and the second
copy may arrive much later. The stream therefore remembers every message it has seen,
as a digest of its key and value per topic partition. This memory only grows (some 50
bytes a message), so it is kept in RocksDB on the executors' disks and saved with the
stream's checkpoint.

Each micro-batch writes folders of its own and replaces them if it runs again after a
failure, so a restart neither loses nor repeats a message:

- `<root>/messages/batch=<n>/country=<value>`: the decoded messages;
- `<root>/bad_messages/batch=<n>`: key and value of those that hold no JSON object.

Every micro-batch adds a file or more per country: let a long-running stream start one
every few minutes rather than seconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratelake.functions.json_codec import decode_records, json_decode
from ratelake.schemas import CURATED_COLUMNS, CURATED_SCHEMA, TOPIC_RECORD_SCHEMA
from ratelake.sources.folders import complete_folders
from ratelake.sources.lake import EMPTY_TEXT_MARK
from ratelake.sources.topic import FolderTopic, KafkaTopic, subscribe
from ratelake.streaming.consumer import BOUNDED, Trigger, start_console

MESSAGE_SCHEMA = StructType([TOPIC_RECORD_SCHEMA["partition"], *CURATED_SCHEMA.fields])
BAD_MESSAGE_SCHEMA = StructType([TOPIC_RECORD_SCHEMA[c] for c in ("partition", "key", "value")])
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB; others are left as they are."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def each_message_once(records: DataFrame) -> DataFrame:
    """Drop records that repeat an earlier one's topic, partition, key and value."""

    def digest(value: str) -> Column:
        # A null is no empty value: it has no digest but a mark of its own.
        return F.coalesce(F.sha2(F.col(value), 256), F.lit("null"))

    same = F.unhex(F.sha2(F.concat(digest("key"), digest("value")), 256))
    return records.withColumn("_digest", same).dropDuplicates(["topic", "partition", "_digest"]).drop("_digest")


def start_message_store(
    records: DataFrame, root: str, checkpoint: str, trigger: Trigger = BOUNDED
) -> StreamingQuery:
    """Store a stream of topic records under `root`, each message once."""

    def store(batch: DataFrame, number: int) -> None:
        batch = batch.withColumn("is_object", json_decode(F.col("value")).isNotNull()).persist()
        country = F.when(F.col("country") == "", F.lit(EMPTY_TEXT_MARK)).otherwise(F.col("country"))
        messages = decode_records(batch.where("is_object"), keep=("partition",)).withColumn("country", country)
        messages.hint("rebalance", "country").write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("country").parquet(f"{root}/messages/batch={number}")
        bad = batch.where("not is_object").select(*BAD_MESSAGE_SCHEMA.names)
        bad.write.mode("overwrite").parquet(f"{root}/bad_messages/batch={number}")
        batch.unpersist()

    writer = each_message_once(records).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    with state_on_disk(records.sparkSession):
        return trigger.apply(writer).start()


def run_message_store(
    spark: SparkSession,
    topic: FolderTopic | KafkaTopic,
    root: str,
    trigger: Trigger = BOUNDED,
    max_per_trigger: int | None = None,
    console: bool = False,
) -> None:
    """Store the topic's messages from its earliest offset, or from where the last run under
    `root` ended. With `console`, every decoded record is also printed as it arrives."""
    records = subscribe(spark, topic, max_per_trigger)
    queries = [start_message_store(records, root, f"{root}/checkpoint", trigger)]
    if console:
        queries.append(start_console(decode_records(records), f"{root}/console_checkpoint", trigger))
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    folders = list(complete_folders(spark, root, "batch").values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).select(*schema.names)


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The stored messages of all finished micro-batches; a filter on country opens only
    that country's folders."""
    country = F.when(F.col("country") == EMPTY_TEXT_MARK, "").otherwise(F.col("country"))
    stored = _read_batches(spark, f"{root}/messages", MESSAGE_SCHEMA)
    return stored.withColumn("country", country).select("partition", *CURATED_COLUMNS)


def read_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Partition, key and value of the messages that could not be decoded."""
    return _read_batches(spark, f"{root}/bad_messages", BAD_MESSAGE_SCHEMA)
