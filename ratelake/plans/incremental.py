"""Incremental ETL of the listing source into the lake, the dead-letter store and
the topic, driven by an append-only commit log.

An increment is every source row at or above the committed offset (the greatest
`end_row` of a committed run). Its `batch_id` is that offset. A run:

1. extract and validate: slice the increment, store rejected rows in the
   dead-letter store under the batch, replace the stage with the valid rows;
2. transform and partition: curate the staged rows (the city mean covers only
   this increment) and write them to the lake under country and batch;
3. publish: send the batch's first rows by row_id (capped) as JSON messages;
4. commit: append one committed log row. Only now does the offset advance.

Every write replaces exactly its own batch, so a run that failed anywhere before
its commit is repaired by running again: the retry starts from the same offset,
overwrites the partial output of the failed attempt and commits once.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.json_codec import json_encode
from ratelake.operators.quality import dlq_rejected, dlq_valid
from ratelake.plans.curate import ENCODED_VALID_SQL as _ENCODED
from ratelake.plans.curate import curate
from ratelake.schemas import COMMIT_LOG_SCHEMA, LAKE_COLUMNS, LAKE_SCHEMA, PUBLISH_CAP
from ratelake.sources import lake as lake_io
from ratelake.sources.topic import FolderTopic, KafkaTopic, publish, read_topic
from ratelake.session import new_run_dir, read_table

log = logging.getLogger(__name__)


# ---- commit log ---------------------------------------------------------------------


class CommitLog:
    """Run outcomes: a read-only history plus the rows this deployment appends.

    The history is the log as it stands (for example a table of earlier runs);
    new outcomes are appended as small Parquet files under `path`.
    """

    def __init__(self, spark: SparkSession, path: str | None, history: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.history = history

    def entries(self) -> DataFrame:
        if self.path:
            appended = lake_io.read_parquet_or_empty(self.spark, COMMIT_LOG_SCHEMA, self.path)
        else:
            appended = self.spark.createDataFrame([], COMMIT_LOG_SCHEMA)
        cols = [f.name for f in COMMIT_LOG_SCHEMA.fields]
        if self.history is None:
            return appended.select(*cols)
        hist = self.history.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in COMMIT_LOG_SCHEMA.fields]
        )
        return hist.unionByName(appended.select(*cols))

    def committed_offset(self) -> int:
        """Greatest end_row of a committed run, 0 when none; other statuses are ignored."""
        got = (
            self.entries()
            .where(F.col("status") == "committed")
            .agg(F.max("end_row"))
            .first()[0]
        )
        return 0 if got is None else int(got)

    def committed_ranges(self) -> list[tuple[int, int]]:
        """Distinct (start_row, end_row) of committed runs, in order (repeats count once)."""
        rows = (
            self.entries()
            .where(F.col("status") == "committed")
            .select("start_row", "end_row")
            .distinct()
            .orderBy("start_row", "end_row")
            .collect()
        )
        return [(int(r.start_row), int(r.end_row)) for r in rows]

    def append(self, status: str, start_row: int, end_row: int, started_at: dt.datetime) -> int:
        last = self.entries().agg(F.max("run_id")).first()[0]
        run_id = 1 if last is None else int(last) + 1
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = [(run_id, started_at, now if status != "running" else None, status, start_row, end_row)]
        self.spark.createDataFrame(row, COMMIT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path
        )
        return run_id


# ---- offsets and slices -------------------------------------------------------------


@dataclass(frozen=True)
class IncrementPlan:
    start_row: int
    end_row: int
    n_rows: int

    @property
    def has_data(self) -> bool:
        return self.n_rows > 0

    @property
    def batch_id(self) -> int:
        return self.start_row


def plan_increment(rows: DataFrame, start_row: int) -> IncrementPlan:
    """Count the rows at or above `start_row` and find the new offset.

    The filter on row_id reaches the Parquet scan, so row groups wholly below the
    offset are skipped from their statistics.
    """
    n, top = (
        rows.where(F.col("row_id") >= F.lit(start_row))
        .agg(F.count(F.lit(1)), F.max("row_id"))
        .first()
    )
    n = int(n)
    end = int(top) + 1 if n else start_row
    return IncrementPlan(start_row, end, n)


def slice_rows(rows: DataFrame, start_row: int, end_row: int | None = None) -> DataFrame:
    """Rows with start_row <= row_id < end_row (no upper bound when end_row is None)."""
    cond = F.col("row_id") >= F.lit(start_row)
    if end_row is not None:
        cond = cond & (F.col("row_id") < F.lit(end_row))
    return rows.where(cond)


# ---- the job ------------------------------------------------------------------------


@dataclass(frozen=True)
class EtlPaths:
    lake: str
    dead_letters: str
    stage: str

    @staticmethod
    def under(root: str) -> "EtlPaths":
        return EtlPaths(f"{root}/lake", f"{root}/dead_letters", f"{root}/stage")


@dataclass
class PublishReport:
    sent: int
    left_out: int


@dataclass
class RunResult:
    plan: IncrementPlan
    batch_rows: DataFrame
    published: PublishReport | None
    run_id: int | None


class IncrementalEtl:
    """The listing ETL over one source, commit log, set of folders and topic."""

    def __init__(
        self,
        rows: DataFrame,
        commit_log: CommitLog,
        paths: EtlPaths,
        topic: FolderTopic | KafkaTopic,
        publish_cap: int | None = None,
    ):
        self.rows = rows
        self.commit_log = commit_log
        self.paths = paths
        self.topic = topic
        self.publish_cap = publish_cap
        self.spark = rows.sparkSession

    # task 1
    def extract_and_validate(self) -> tuple[IncrementPlan, DataFrame | None]:
        """Resume from the committed offset; quarantine rejects; stage valid rows.

        Returns the plan and the staged rows read back, or None when there is no
        new data (every later task then does nothing).
        """
        plan = plan_increment(self.rows, self.commit_log.committed_offset())
        if not plan.has_data:
            log.info("no new rows at offset %d", plan.start_row)
            return plan, None
        increment = slice_rows(self.rows, plan.start_row, plan.end_row)
        lake_io.write_dead_letters(dlq_rejected(increment), self.paths.dead_letters, plan.batch_id)
        lake_io.write_stage(dlq_valid(increment), self.paths.stage)
        return plan, lake_io.read_stage(self.spark, self.paths.stage)

    # task 2
    def transform_and_partition(self, plan: IncrementPlan, staged: DataFrame | None) -> DataFrame:
        """Curate the staged rows and write them to the lake under this batch."""
        if staged is None:
            return self.spark.createDataFrame([], LAKE_SCHEMA)
        curated = curate(staged.withColumn("batch_id", F.lit(plan.batch_id).cast("long")),
                         carry=["batch_id"])
        lake_io.write_lake(curated, self.paths.lake, plan.batch_id)
        return lake_io.scan_lake_batch(self.spark, self.paths.lake, plan.batch_id)

    # task 3
    def publish_batch(
        self, batch_rows: DataFrame, batch_id: int | None = None
    ) -> tuple[DataFrame, PublishReport]:
        """Publish the batch's first rows by row_id as JSON messages (none for an
        empty batch). With `batch_id` they replace those of an earlier attempt."""
        capped, left_out, total = publish_limit(batch_rows, self.publish_cap)
        values = capped.select("row_id", json_encode(capped).alias("value"))
        if total == 0:
            return values, PublishReport(0, 0)
        sent = publish(values, self.topic, batch_id)
        log.warning("sent %d messages", sent)
        if left_out:
            log.warning("publish cap %s left out %d rows", self.publish_cap, left_out)
        return values, PublishReport(sent, left_out)

    def run(self, on_stage: Callable[[str], None] | None = None) -> RunResult:
        """Run the three tasks and commit. On failure, log a failed run and re-raise.

        `on_stage` is called after each stage ("dead_letters_and_stage", "lake",
        "publish") and may raise to stop the run there.
        """
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        plan = None
        try:
            plan, staged = self.extract_and_validate()
            if not plan.has_data:
                empty = self.spark.createDataFrame([], LAKE_SCHEMA)
                return RunResult(plan, empty, None, None)
            if on_stage:
                on_stage("dead_letters_and_stage")
            batch_rows = self.transform_and_partition(plan, staged)
            if on_stage:
                on_stage("lake")
            _, report = self.publish_batch(batch_rows, plan.batch_id)
            if on_stage:
                on_stage("publish")
        except Exception:
            if plan is not None and plan.has_data:
                self.commit_log.append("failed", plan.start_row, plan.end_row, started)
            raise
        run_id = self.commit_log.append("committed", plan.start_row, plan.end_row, started)
        return RunResult(plan, batch_rows, report, run_id)


def publish_limit(batch_rows: DataFrame, cap: int | None = None) -> tuple[DataFrame, int, int]:
    """The `cap` rows with the smallest row_id (all rows when cap is None), the
    number the cap left out and the batch's row count. The capped rows are planned
    as a per-partition top-k and one merge."""
    total = batch_rows.count()
    if cap is None:
        return batch_rows, 0, total
    return batch_rows.orderBy("row_id").limit(cap), max(0, total - cap), total


# ---- backfill -----------------------------------------------------------------------


def batch_of(row_id: Column, starts: list[int]) -> Column:
    """The greatest of the sorted start offsets <= row_id (the first for smaller ids).

    A binary search in steps of falling powers of two over the literal offsets.
    """
    offsets = F.lit(starts).cast("array<bigint>")
    steps = [1 << k for k in reversed(range(len(starts).bit_length()))]

    def advance(at: Column, step: Column) -> Column:
        return F.when(F.get(offsets, at + step) <= row_id, at + step).otherwise(at)

    return F.get(offsets, F.aggregate(F.lit(steps).cast("array<int>"), F.lit(0), advance))


def backfill_lake(
    rows: DataFrame, commit_log: CommitLog, paths: EtlPaths
) -> DataFrame:
    """Rebuild the lake and dead-letter store from every committed increment and
    the uncommitted remainder, each increment with its own city means.

    All increments are processed in one pass: each row gets its batch from the
    committed ranges, and the city mean is grouped by (batch_id, city). Returns
    the curated rows written (recomputed from the source on demand, with the same
    checkpointed group means), not a re-read of the many lake folders.
    """
    ranges = commit_log.committed_ranges()
    starts = sorted({s for s, _ in ranges} | {max((e for _, e in ranges), default=0)})
    tagged = rows.withColumn("batch_id", batch_of(F.col("row_id"), starts))
    curated = curate(tagged, keys=("batch_id", "city"), carry=["batch_id"]).select(*LAKE_COLUMNS)
    lake_io.write_lake(curated, paths.lake)
    rejected = dlq_rejected(tagged)
    lake_io.write_dead_letter_rows(rejected, paths.dead_letters)
    return curated


# ---- queries over a data folder -----------------------------------------------------


def source_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The listing source and the commit history in a data folder."""
    return read_table(spark, data_dir, "listing_rows"), read_table(spark, data_dir, "ingest_commits")


def new_etl(spark: SparkSession, data_dir: str, label: str) -> IncrementalEtl:
    """An ETL over the folder's source and commit history, writing to a fresh folder."""
    rows, history = source_tables(spark, data_dir)
    root = new_run_dir(spark, label)
    return IncrementalEtl(
        rows,
        CommitLog(spark, f"{root}/commit_log", history),
        EtlPaths.under(root),
        FolderTopic(f"{root}/topic"),
        PUBLISH_CAP,
    )


def next_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the next run starts and ends, its row count, and whether it has data."""
    rows, history = source_tables(spark, data_dir)
    offset = CommitLog(spark, None, history).committed_offset()
    start = F.lit(offset).cast("long")
    agg = rows.where(F.col("row_id") >= start).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("row_id").alias("_top")
    )
    return agg.select(
        start.alias("start_row"),
        F.when(F.col("n_rows") > 0, F.col("_top") + 1).otherwise(start).alias("end_row"),
        F.col("n_rows"),
        (F.col("n_rows") > 0).alias("has_data"),
    )


def increment_rows(spark: SparkSession, data_dir: str, start_row: int | None = None,
                   end_row: int | None = None) -> DataFrame:
    """Source rows in [start_row, end_row); by default those after the committed offset."""
    rows, history = source_tables(spark, data_dir)
    if start_row is None:
        start_row = CommitLog(spark, None, history).committed_offset()
    return slice_rows(rows, start_row, end_row)


def extract_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """First task alone: the staged valid rows of the new increment."""
    etl = new_etl(spark, data_dir, "extract")
    plan, staged = etl.extract_and_validate()
    if staged is None:
        return spark.createDataFrame([], lake_io.RAW_SCHEMA)
    return staged


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage read back from storage after the first task replaced it."""
    etl = new_etl(spark, data_dir, "stage")
    plan, staged = etl.extract_and_validate()
    return lake_io.read_stage(spark, etl.paths.stage)


def dead_letter_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead-letter store's rows of the new increment's batch, read back."""
    etl = new_etl(spark, data_dir, "dead-letters")
    plan, _ = etl.extract_and_validate()
    return lake_io.scan_dead_letters(spark, etl.paths.dead_letters).where(
        F.col("batch_id") == F.lit(plan.batch_id)
    )


def transform_and_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second tasks: the batch's curated rows as written to the lake."""
    etl = new_etl(spark, data_dir, "transform")
    plan, staged = etl.extract_and_validate()
    return etl.transform_and_partition(plan, staged)


def capped_publish_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated rows of the new increment that a capped publish sends."""
    etl = new_etl(spark, data_dir, "publish-limit")
    plan, staged = etl.extract_and_validate()
    batch = etl.transform_and_partition(plan, staged)
    capped, left_out, _ = publish_limit(batch, etl.publish_cap)
    log.warning("publish cap left out %d rows", left_out)
    return capped


def publish_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three tasks without the commit: (row_id, value) of each message sent."""
    etl = new_etl(spark, data_dir, "publish")
    plan, staged = etl.extract_and_validate()
    batch = etl.transform_and_partition(plan, staged)
    values, _ = etl.publish_batch(batch, plan.batch_id)
    return values


def incremental_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full run: the lake rows of the new batch, after its commit."""
    return new_etl(spark, data_dir, "etl").run().batch_rows


class _Interrupted(RuntimeError):
    pass


def restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run that stops after writing its dead letters and lake output, then a
    retry from the same committed offset; returns the batch's lake rows after it."""
    etl = new_etl(spark, data_dir, "restart")

    def crash(stage: str) -> None:
        if stage == "lake":
            raise _Interrupted("stopped before publish and commit")

    try:
        etl.run(on_stage=crash)
    except _Interrupted:
        pass
    return etl.run().batch_rows


def lake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake rebuilt from every committed increment and the remainder."""
    rows, history = source_tables(spark, data_dir)
    root = new_run_dir(spark, "backfill")
    return backfill_lake(rows, CommitLog(spark, f"{root}/commit_log", history), EtlPaths.under(root))


def lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a lake, then read all of it back from its folders."""
    rows, history = source_tables(spark, data_dir)
    root = new_run_dir(spark, "lake-scan")
    backfill_lake(rows, CommitLog(spark, f"{root}/commit_log", history), EtlPaths.under(root))
    return lake_io.scan_lake(spark, f"{root}/lake")


def lake_country_rows(spark: SparkSession, data_dir: str, country: str = "Italy") -> DataFrame:
    """Backfill a lake, then read one country's folders only."""
    rows, history = source_tables(spark, data_dir)
    root = new_run_dir(spark, "lake-country")
    backfill_lake(rows, CommitLog(spark, f"{root}/commit_log", history), EtlPaths.under(root))
    return lake_io.scan_lake_country(spark, f"{root}/lake", country)


def lake_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a lake, then count its rows per country and batch."""
    return lake_io.lake_partition_counts(lake_rows(spark, data_dir))


def lake_write_whole_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the whole source as batch 0, write it to a fresh lake, read it back."""
    rows, _ = source_tables(spark, data_dir)
    root = new_run_dir(spark, "lake-write")
    curated = curate(rows.withColumn("batch_id", F.lit(0).cast("long")), carry=["batch_id"])
    lake_io.write_lake(curated, f"{root}/lake")
    return lake_io.scan_lake(spark, f"{root}/lake").select(*LAKE_COLUMNS)


def published_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back what a run published (used by tests of the folder transport)."""
    etl = new_etl(spark, data_dir, "published")
    etl.run()
    return read_topic(spark, etl.topic)


# ---- the same results in SQL (DuckDB) -----------------------------------------------------------


_OFFSET_SQL = (
    "(SELECT coalesce(max(end_row), 0) FROM ingest_commits WHERE status = 'committed')"
)

NEXT_INCREMENT_SQL = f"""
SELECT {_OFFSET_SQL} AS start_row,
       CASE WHEN count(*) > 0 THEN max(row_id) + 1 ELSE {_OFFSET_SQL} END AS end_row,
       count(*) AS n_rows, count(*) > 0 AS has_data
FROM listing_rows WHERE row_id >= {_OFFSET_SQL}
"""

INCREMENT_ROWS_SQL = f"""
SELECT * FROM listing_rows WHERE row_id >= {_OFFSET_SQL}
"""

EXTRACT_AND_VALIDATE_SQL = f"""
SELECT v.* FROM listing_rows v
JOIN ({_ENCODED}) e ON v.row_id = e.row_id
WHERE v.row_id >= {_OFFSET_SQL}
"""

DEAD_LETTER_BATCH_SQL = f"""
SELECT l.row_id, {_OFFSET_SQL} AS batch_id, l.* EXCLUDE (row_id) FROM listing_rows l
WHERE l.row_id >= {_OFFSET_SQL} AND l.row_id NOT IN (SELECT row_id FROM ({_ENCODED}))
"""

INCREMENTAL_ETL_SQL = f"""
WITH e AS (SELECT * FROM ({_ENCODED}) WHERE row_id >= {_OFFSET_SQL})
SELECT row_id, {_OFFSET_SQL} AS batch_id, restaurant_name, country, city, latitude, longitude,
       avg_rating, avg(avg_rating) OVER (PARTITION BY city) AS city_avg_rating,
       avg_rating - avg(avg_rating) OVER (PARTITION BY city) AS rating_diff_city,
       total_reviews_count, price_level_num, is_claimed, is_veg_friendly, is_gluten_free
FROM e
"""

CAPPED_PUBLISH_ROWS_SQL = f"""
SELECT * FROM ({INCREMENTAL_ETL_SQL}) ORDER BY row_id LIMIT 5000
"""

LAKE_BACKFILL_SQL = f"""
WITH c AS (SELECT DISTINCT start_row, end_row FROM ingest_commits WHERE status = 'committed'),
s AS (SELECT start_row AS s FROM c UNION SELECT coalesce(max(end_row), 0) FROM c),
e AS (SELECT x.*, (SELECT max(s) FROM s WHERE s <= x.row_id) AS batch_id FROM ({_ENCODED}) x)
SELECT row_id, batch_id, restaurant_name, country, city, latitude, longitude,
       avg_rating, avg(avg_rating) OVER (PARTITION BY batch_id, city) AS city_avg_rating,
       avg_rating - avg(avg_rating) OVER (PARTITION BY batch_id, city) AS rating_diff_city,
       total_reviews_count, price_level_num, is_claimed, is_veg_friendly, is_gluten_free
FROM e
"""

LAKE_COUNTRY_ROWS_SQL = f"""
SELECT * FROM ({LAKE_BACKFILL_SQL}) WHERE country = 'Italy'
"""

LAKE_PARTITION_SIZES_SQL = f"""
SELECT country, batch_id, count(*) AS n_rows FROM ({LAKE_BACKFILL_SQL}) GROUP BY ALL
"""

LAKE_WRITE_WHOLE_SOURCE_SQL = f"""
WITH e AS ({_ENCODED})
SELECT row_id, CAST(0 AS BIGINT) AS batch_id, restaurant_name, country, city, latitude,
       longitude, avg_rating, avg(avg_rating) OVER (PARTITION BY city) AS city_avg_rating,
       avg_rating - avg(avg_rating) OVER (PARTITION BY city) AS rating_diff_city,
       total_reviews_count, price_level_num, is_claimed, is_veg_friendly, is_gluten_free
FROM e
"""
