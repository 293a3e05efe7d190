"""Operational views over the lake and the dead-letter store.

- Committed lake: readers should see only batches whose run committed; a batch
  written by a run that stopped before its commit is left out. The committed
  batch ids come from the (small) commit log and become a partition filter, so
  uncommitted folders are never opened.
- Dead-letter reasons: how many rejected lines each batch has per missing
  critical column, to show where incomplete data comes from.
- Rating drift: per country and batch, the mean rating of rated listings and its
  change from the country's previous batch, to spot shifts between drops.
- Exact duplicates: lines that repeat an earlier line cell for cell under a new
  row_id, with the first copy's row_id. Copies are grouped by an aggregate (no
  pairs are formed) and joined back on the cells; a very large group of copies
  is split across tasks by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.functions.numbers import is_number
from ratelake.operators.group_stats import join_group_table
from ratelake.plans import incremental as I
from ratelake.plans.curate import SQL_NUMBER
from ratelake.schemas import CRITICAL_COLUMNS, LAKE_COLUMNS, NUMERIC_TEXT_COLUMNS, RAW_COLUMNS
from ratelake.session import new_run_dir
from ratelake.sources import lake as lake_io


# The cells of a listing line, without its position, landing time and file.
CONTENT_COLUMNS = RAW_COLUMNS[3:]


def scan_committed(spark: SparkSession, lake_root: str, commit_log: I.CommitLog) -> DataFrame:
    """Lake rows of committed batches only (batch_id = a committed run's start_row).

    The batch ids go to every task, so the lake's rows are filtered where they are read.
    """
    committed = commit_log.entries().where(F.col("status") == "committed")
    batches = committed.select(F.col("start_row").alias("batch_id")).distinct()
    lake = lake_io.scan_lake(spark, lake_root)
    return lake.join(F.broadcast(batches), "batch_id", "left_semi").select(*LAKE_COLUMNS)


def missing_reasons(rows: DataFrame) -> DataFrame:
    """(batch_id, reason, n_rows): rejected rows per missing critical column; a
    row missing several columns counts once under each."""
    flags = [
        F.when(~is_number(F.col(c)) if c in NUMERIC_TEXT_COLUMNS else F.col(c).isNull(), F.lit(c))
        for c in CRITICAL_COLUMNS
    ]
    reasons = rows.select("batch_id", F.explode(F.array_compact(F.array(*flags))).alias("reason"))
    return reasons.groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def rating_drift(lake: DataFrame) -> DataFrame:
    """Per country and batch: rated rows, their mean rating and the change from the
    country's previous batch. The window runs over the small aggregated table."""
    per_batch = (
        lake.where(F.col("avg_rating") > 0)
        .groupBy("country", "batch_id")
        .agg(F.count(F.lit(1)).alias("n_rated"), F.avg("avg_rating").alias("mean_rating"))
    )
    prev = F.lag("mean_rating").over(Window.partitionBy("country").orderBy("batch_id"))
    return per_batch.withColumn("change", F.col("mean_rating") - prev)


def duplicate_lines(rows: DataFrame, cells: list[str]) -> DataFrame:
    """(row_id, first_row_id, copies) for every row whose `cells` equal those of an
    earlier row (null equals null); the first copy itself is not listed. The
    table of repeated groups is broadcast only under the group bound."""
    firsts = rows.groupBy(*cells).agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies")
    )
    repeated = firsts.where(F.col("copies") > 1)
    joined = join_group_table(rows.select("row_id", *cells), repeated, cells)
    return joined.where(
        F.col("first_row_id").isNotNull() & (F.col("row_id") != F.col("first_row_id"))
    ).select("row_id", "first_row_id", "copies")


# ---- queries over a data folder -----------------------------------------------------


def committed_lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a lake from the log and the remainder, then read committed batches."""
    rows, history = I.source_tables(spark, data_dir)
    root = new_run_dir(spark, "committed-lake")
    log = I.CommitLog(spark, f"{root}/commit_log", history)
    I.backfill_lake(rows, log, I.EtlPaths.under(root))
    return scan_committed(spark, f"{root}/lake", log)


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per increment and missing critical column."""
    rows, history = I.source_tables(spark, data_dir)
    log = I.CommitLog(spark, None, history)
    ranges = log.committed_ranges()
    starts = sorted({s for s, _ in ranges} | {max((e for _, e in ranges), default=0)})
    tagged = rows.withColumn("batch_id", I.batch_of(F.col("row_id"), starts))
    return missing_reasons(tagged)


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing lines that repeat an earlier line in every cell but the position,
    landing time and file, with the earliest copy's row_id and the group size."""
    rows, _ = I.source_tables(spark, data_dir)
    return duplicate_lines(rows, CONTENT_COLUMNS)


def rating_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per country and increment, and its change between increments."""
    return rating_drift(I.lake_backfill(spark, data_dir))


# ---- the same results in SQL (DuckDB) -----------------------------------------------------------

_BATCHES_SQL = """
WITH c AS (SELECT DISTINCT start_row, end_row FROM ingest_commits WHERE status = 'committed'),
s AS (SELECT start_row AS s FROM c UNION SELECT coalesce(max(end_row), 0) FROM c)
"""

COMMITTED_LAKE_ROWS_SQL = f"""
SELECT * FROM ({I.LAKE_BACKFILL_SQL})
WHERE batch_id IN (SELECT start_row FROM ingest_commits WHERE status = 'committed')
"""

DEAD_LETTER_REASONS_SQL = f"""
{_BATCHES_SQL},
t AS (SELECT l.*, (SELECT max(s) FROM s WHERE s <= l.row_id) AS batch_id FROM listing_rows l),
r AS (
  SELECT batch_id, 'restaurant_name' AS reason FROM t WHERE restaurant_name IS NULL UNION ALL
  SELECT batch_id, 'country' FROM t WHERE country IS NULL UNION ALL
  SELECT batch_id, 'latitude' FROM t WHERE {SQL_NUMBER.format(c='latitude')} IS NULL UNION ALL
  SELECT batch_id, 'longitude' FROM t WHERE {SQL_NUMBER.format(c='longitude')} IS NULL)
SELECT batch_id, reason, count(*) AS n_rows FROM r GROUP BY ALL
"""

RATING_DRIFT_BY_BATCH_SQL = f"""
WITH b AS (SELECT country, batch_id, count(*) AS n_rated, avg(avg_rating) AS mean_rating
           FROM ({I.LAKE_BACKFILL_SQL}) WHERE avg_rating > 0 GROUP BY ALL)
SELECT country, batch_id, n_rated, mean_rating,
       mean_rating - lag(mean_rating) OVER (PARTITION BY country ORDER BY batch_id) AS change
FROM b
"""


_CELLS = ", ".join(RAW_COLUMNS[3:])
_MATCH = " AND ".join(f"l.{c} IS NOT DISTINCT FROM f.{c}" for c in RAW_COLUMNS[3:])

EXACT_DUPLICATE_LINES_SQL = f"""
WITH f AS (SELECT {_CELLS}, min(row_id) AS first_row_id, count(*) AS copies
           FROM listing_rows GROUP BY ALL HAVING count(*) > 1)
SELECT l.row_id, f.first_row_id, f.copies
FROM listing_rows l JOIN f ON {_MATCH}
WHERE l.row_id <> f.first_row_id
"""
