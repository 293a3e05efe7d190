"""Every listing's past as versions, each with the time span in which it held.

The store keeps one line per listing and scrape, dealt to buckets by listing. A load
rewrites only the buckets that its lines fall into, and readers take each bucket from the
last complete load that wrote it. Versions are worked out from the scrapes in order of
scrape time, so late ones fall into place and lines loaded twice change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.functions.numbers import parse_number
from ratelake.plans.curate import sql_number
from ratelake.plans.scrapes import LINE_SCHEMA
from ratelake.schemas import CSV_EXPORT_COLUMNS, NUMERIC_TEXT_COLUMNS
from ratelake.session import checkpointed, new_run_dir, read_table
from ratelake.sources.folders import complete_folders, partition_folders

BUCKETS = 16
STORE_ORDER = ["bucket", "listing_ref", "scraped_at"]
STATE_COLUMNS = [c for c in CSV_EXPORT_COLUMNS if c != "listing_ref"]


def one_line_per_scrape(lines: DataFrame) -> DataFrame:
    """Of lines with the same listing and scrape time, the one with the greatest line_id.

    Each task gets a range of the store's order, so the result can be written by bucket as
    it is, and a listing with very many scrapes is dealt to several tasks.
    """
    newest = F.max_by(F.struct(*LINE_SCHEMA.names), "line_id").alias("line")
    return lines.repartitionByRange(*STORE_ORDER).groupBy(*STORE_ORDER).agg(newest).select("line.*", "bucket")


class ListingHistory:
    """The stored scrapes under `root`. The number of buckets is fixed with the first load."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root
        self.buckets = buckets

    def _newest(self) -> tuple[int, dict[int, str]]:
        """The last complete load's number and each bucket's current folder."""
        loads = complete_folders(self.spark, self.root, "load")
        current: dict[int, str] = {}
        for folder in loads.values():
            current |= partition_folders(self.spark, folder, "bucket")
        return max(loads, default=0), current

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], LINE_SCHEMA)
        return self.spark.read.schema(LINE_SCHEMA).parquet(*folders)

    def load(self, lines: DataFrame) -> None:
        """Add lines, in any order and any number of times."""
        bucket = F.pmod(F.hash("listing_ref"), F.lit(self.buckets))
        # Kept with their repeats, which go out when they are merged with the stored lines.
        new = checkpointed(lines.where(F.col("listing_ref").isNotNull()).select(*LINE_SCHEMA.names))
        touched = [r["bucket"] for r in new.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return
        number, current = self._newest()
        stored = self._read([current[b] for b in touched if b in current])
        merged = one_line_per_scrape(stored.unionByName(new).withColumn("bucket", bucket))
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/load={number + 1}")

    def versions(self) -> DataFrame:
        """One row per version: scrapes in a row that show the same values."""
        value = lambda c: parse_number(F.col(c)) if c in NUMERIC_TEXT_COLUMNS else F.col(c)
        scrapes = self._read(list(self._newest()[1].values())).select(
            "listing_ref", "scraped_at", F.struct(*[value(c).alias(c) for c in STATE_COLUMNS]).alias("state")
        )
        # All windows share one order, so the rows are shuffled and sorted once.
        by_time = Window.partitionBy("listing_ref").orderBy("scraped_at")
        numbered = scrapes.withColumns(
            {
                "changed": ~F.col("state").eqNullSafe(F.lag("state").over(by_time)),
                "number": F.row_number().over(by_time),
                "n_in_all": F.count(F.lit(1)).over(Window.partitionBy("listing_ref")),
            }
        )
        next_number = F.coalesce(F.lead("number").over(by_time), F.col("n_in_all") + 1)
        return numbered.where("changed").select(
            "listing_ref",
            F.col("scraped_at").alias("valid_from"),
            F.lead("scraped_at").over(by_time).alias("valid_to"),
            (next_number - F.col("number")).alias("n_scrapes"),
            "state.*",
        )

    def as_of(self, time: dt.datetime) -> DataFrame:
        """The listings as they stood at a time."""
        at = F.lit(time)
        return self.versions().where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all listings after loading every scrape."""
    history = ListingHistory(spark, new_run_dir(spark, "listing-history"))
    history.load(read_table(spark, data_dir, "listing_scrapes"))
    return history.versions()


_VALUES = ", ".join(
    f"{sql_number(c)} AS {c}" if c in NUMERIC_TEXT_COLUMNS else c for c in STATE_COLUMNS
)
_STATE = ", ".join(STATE_COLUMNS)

LISTING_VERSIONS_SQL = f"""
WITH scrapes AS (
  SELECT listing_ref, scraped_at, {_VALUES}
  FROM listing_scrapes
  WHERE listing_ref IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_ref, scraped_at ORDER BY line_id DESC) = 1
), compared AS (
  SELECT *, row({_STATE}) IS DISTINCT FROM lag(row({_STATE})) OVER w AS changed
  FROM scrapes WINDOW w AS (PARTITION BY listing_ref ORDER BY scraped_at)
), numbered AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY listing_ref ORDER BY scraped_at) AS version
  FROM compared
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY listing_ref, version) AS n_scrapes FROM numbered
)
SELECT listing_ref, scraped_at AS valid_from,
       lead(scraped_at) OVER (PARTITION BY listing_ref ORDER BY scraped_at) AS valid_to, n_scrapes, {_STATE}
FROM sized WHERE changed
"""
