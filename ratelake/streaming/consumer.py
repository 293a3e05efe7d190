"""Structured Streaming consumer of the curated-listing topic.

One stream definition (subscribe from the earliest offset, decode the JSON body
with the curated schema) feeds three outputs, each with its own checkpoint:

- an audit feed: every decoded record appended unchanged (Parquet, append mode);
- a niche export: gluten-free listings rated 4.5 or more appended to headerless
  CSV files (a stateless filter, append mode);
- a running count per country, the complete table emitted after every
  micro-batch (state store backed; one state row per country).

File sinks commit each micro-batch to their metadata log, and the checkpoint
records which source offsets a batch covered, so a restarted query resumes after
the last committed batch and never writes a record twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratelake.functions.json_codec import decode_records
from ratelake.operators.filters import count_by_key, niche_filter
from ratelake.schemas import CURATED_COLUMNS, CURATED_SCHEMA, TOPIC_RECORD_SCHEMA
from ratelake.sources.folders import complete_folders
from ratelake.sources.lake import read_parquet_or_empty
from ratelake.sources.topic import FolderTopic, KafkaTopic, subscribe

COUNT_SCHEMA = "country string, count bigint"
KEPT_SNAPSHOTS = 3


@dataclass(frozen=True)
class Trigger:
    """How a query is driven: `available_now` processes what exists, then stops;
    otherwise micro-batches start every `interval`."""

    available_now: bool = True
    interval: str = "10 seconds"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


BOUNDED = Trigger(available_now=True)


def decoded_stream(
    spark: SparkSession, topic: FolderTopic | KafkaTopic, max_per_trigger: int | None = None
) -> DataFrame:
    """The topic decoded: partition, offset and the 13 curated columns."""
    return decode_records(subscribe(spark, topic, max_per_trigger))


def start_raw_copy(
    records: DataFrame, path: str, checkpoint: str, trigger: Trigger = BOUNDED
) -> StreamingQuery:
    """Append every record of a stream to Parquet files."""
    writer = (
        records.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def start_audit(
    decoded: DataFrame, path: str, checkpoint: str, trigger: Trigger = BOUNDED
) -> StreamingQuery:
    """Audit feed: every decoded record appended unchanged."""
    return start_raw_copy(decoded, path, checkpoint, trigger)


def start_console(
    decoded: DataFrame, checkpoint: str, trigger: Trigger = BOUNDED, rows: int = 20
) -> StreamingQuery:
    """Print the first records of every micro-batch, to watch a feed while it runs."""
    writer = (
        decoded.writeStream.outputMode("append")
        .format("console")
        .option("truncate", "false")
        .option("numRows", str(rows))
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def niche_rows(decoded: DataFrame) -> DataFrame:
    """Gluten-free records rated 4.5 or more, the 13 curated columns only."""
    return niche_filter(decoded).select(*CURATED_COLUMNS)


def start_niche_csv(
    decoded: DataFrame, path: str, checkpoint: str, trigger: Trigger = BOUNDED
) -> StreamingQuery:
    """Append niche rows to headerless CSV files, fields in curated order."""
    writer = (
        niche_rows(decoded)
        .writeStream.outputMode("append")
        .format("csv")
        .option("header", "false")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def read_niche_csv(spark: SparkSession, path: str) -> DataFrame:
    """The CSV export read back with the curated types (committed files only)."""
    try:
        return spark.read.schema(CURATED_SCHEMA).option("multiLine", "true").option("nullValue", "\u0001").csv(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], CURATED_SCHEMA)
        raise


DECODED_SCHEMA = StructType(
    [TOPIC_RECORD_SCHEMA["partition"], TOPIC_RECORD_SCHEMA["offset"]] + list(CURATED_SCHEMA.fields)
)


def read_parquet_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet sink's committed rows; empty when the stream wrote no batch."""
    return read_parquet_or_empty(spark, schema, path)


def start_country_counts(
    decoded: DataFrame, path: str, checkpoint: str, trigger: Trigger = BOUNDED
) -> StreamingQuery:
    """Running count per country."""
    return start_snapshots(count_by_key(decoded, "country"), path, checkpoint, trigger)


def start_snapshots(
    table: DataFrame, path: str, checkpoint: str, trigger: Trigger = BOUNDED
) -> StreamingQuery:
    """Keep a streamed aggregate up to date: every micro-batch writes the complete table
    as a snapshot of its own under `path`.

    Readers take the last complete one. A run empties its own snapshots once
    `KEPT_SNAPSHOTS` newer ones are complete, so that storage stays bounded and a
    reader has that many micro-batches' time to finish.
    """
    written: list[int] = []

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/snapshot={batch_id}")
        written.append(batch_id)
        if len(written) > KEPT_SNAPSHOTS:
            nothing = batch.sparkSession.createDataFrame([], batch.schema)
            nothing.write.mode("overwrite").parquet(f"{path}/snapshot={written.pop(0)}")

    writer = (
        table.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The latest complete snapshot; empty when no micro-batch has run yet."""
    snapshots = complete_folders(spark, path, "snapshot")
    if not snapshots:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshots[max(snapshots)])


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete counts per country."""
    return read_snapshot(spark, path, COUNT_SCHEMA)


@dataclass(frozen=True)
class ConsumerPaths:
    audit: str
    niche_csv: str
    counts: str
    checkpoints: str

    @staticmethod
    def under(root: str) -> "ConsumerPaths":
        return ConsumerPaths(
            f"{root}/audit", f"{root}/niche_csv", f"{root}/country_counts", f"{root}/checkpoints"
        )


def run_consumer(
    spark: SparkSession,
    topic: FolderTopic | KafkaTopic,
    paths: ConsumerPaths,
    trigger: Trigger = BOUNDED,
    max_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the three outputs from one stream definition and wait.

    A bounded run waits until each has processed what is available. An unbounded
    run waits until any of the three ends (or fails), then stops the others.
    """
    decoded = decoded_stream(spark, topic, max_per_trigger)
    queries = [
        start_audit(decoded, paths.audit, f"{paths.checkpoints}/audit", trigger),
        start_niche_csv(decoded, paths.niche_csv, f"{paths.checkpoints}/niche_csv", trigger),
        start_country_counts(decoded, paths.counts, f"{paths.checkpoints}/counts", trigger),
    ]
    try:
        if trigger.available_now:
            for q in queries:
                q.awaitTermination()
        else:
            while all(q.isActive for q in queries):
                queries[0].awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err
    return queries


def run_niche_export_in_steps(
    spark: SparkSession,
    topic: FolderTopic | KafkaTopic,
    csv_path: str,
    checkpoint: str,
    batches_per_run: int,
    max_per_trigger: int = 1,
    stopped_runs: int = 3,
) -> int:
    """Run the CSV export, stopping it after `batches_per_run` micro-batches and
    restarting it from its checkpoint; a last run takes all that is left.

    Returns the number of runs. Each resumes after the last micro-batch that the
    checkpoint committed. The last ends only when everything available is read.
    """
    for _ in range(stopped_runs):
        decoded = decoded_stream(spark, topic, max_per_trigger)
        writer = (
            niche_rows(decoded)
            .writeStream.outputMode("append")
            .format("csv")
            .option("header", "false")
            .option("path", csv_path)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime="0 seconds")
        )
        query = writer.start()
        while query.isActive:
            query.awaitTermination(0.1)
            done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
            if len(done) >= batches_per_run or query.status["message"] == "Waiting for data to arrive":
                break
        query.stop()
        if query.exception() is not None:
            raise query.exception()
    start_niche_csv(decoded_stream(spark, topic, max_per_trigger), csv_path, checkpoint).awaitTermination()
    return stopped_runs + 1
