"""Questions about re-scraped listings and about what the landing files delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ratelake.functions.numbers import parse_number
from ratelake.operators.quality import dlq_valid
from ratelake.plans.curate import CURATE_LISTINGS_SQL, curate, sql_number
from ratelake.schemas import CSV_EXPORT_COLUMNS, CURATED_COLUMNS
from ratelake.session import checkpointed, new_run_dir, read_table
from ratelake.sources.folders import complete_folders
from ratelake.sources.landing_csv import parse_csv_exports


LINE_SCHEMA = StructType(
    [StructField("line_id", LongType()), StructField("scraped_at", TimestampType())]
    + [StructField(c, StringType()) for c in CSV_EXPORT_COLUMNS]
)


def latest_valid_lines(lines: DataFrame) -> DataFrame:
    """Each listing's valid line with the latest scrape time, then the greatest line_id."""
    columns = LINE_SCHEMA.fieldNames()
    latest = F.max_by(F.struct(*columns), F.struct("scraped_at", "line_id"))
    valid = dlq_valid(lines).where(F.col("listing_ref").isNotNull())
    return valid.groupBy("listing_ref").agg(latest.alias("line")).select("line.*")


class CurrentListings:
    """A stored table with one line per listing: its latest valid scrape.

    Every update writes a version of its own under `root`, and readers take the
    newest complete one. The order in which lines are loaded doesn't matter, nor do repeats.
    Older versions can be deleted once nobody reads them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def newest(self) -> tuple[int, DataFrame]:
        versions = complete_folders(self.spark, self.root, "version")
        if not versions:
            return 0, self.spark.createDataFrame([], LINE_SCHEMA)
        version = max(versions)
        return version, self.spark.read.schema(LINE_SCHEMA).parquet(versions[version])

    def update(self, lines: DataFrame) -> None:
        """Load new lines."""
        version, stored = self.newest()
        merged = latest_valid_lines(stored.unionByName(lines.select(*LINE_SCHEMA.fieldNames())))
        merged.write.mode("overwrite").parquet(f"{self.root}/version={version + 1}")

    def curated(self) -> DataFrame:
        """The listings encoded, with the mean rating of the current listings in their city."""
        rows = self.newest()[1].withColumnRenamed("line_id", "row_id")
        curated = curate(rows, carry=["listing_ref", "scraped_at"])
        return curated.select(
            "listing_ref", F.col("row_id").alias("line_id"), "scraped_at", *CURATED_COLUMNS
        )


def rescrape_changes(lines: DataFrame) -> DataFrame:
    """Each scrape of a listing that has an earlier one, with the changes since then.

    Lines with the same listing and scrape time are one scrape; the greatest line_id
    counts. They are merged before the rows are shuffled for the comparison. Numbers
    that a scrape lacks stay null, and so does the change to and from them.
    """
    numbers = F.struct(
        "line_id",
        parse_number(F.col("avg_rating")).alias("avg_rating"),
        parse_number(F.col("total_reviews_count")).alias("total_reviews_count"),
    )
    scrapes = (
        lines.where(F.col("listing_ref").isNotNull())
        .groupBy("listing_ref", "scraped_at")
        .agg(F.max_by(numbers, "line_id").alias("scrape"))
        .select("listing_ref", "scraped_at", "scrape.*")
    )
    by_time = Window.partitionBy("listing_ref").orderBy("scraped_at")
    return scrapes.select(
        "listing_ref",
        "scraped_at",
        F.lag("scraped_at").over(by_time).alias("previous_scraped_at"),
        "line_id",
        "avg_rating",
        (F.col("avg_rating") - F.lag("avg_rating").over(by_time)).alias("rating_change"),
        "total_reviews_count",
        (F.col("total_reviews_count") - F.lag("total_reviews_count").over(by_time)).alias("reviews_change"),
    ).where(F.col("previous_scraped_at").isNotNull())


def without_partner(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Rows whose listing_ref is null or not among the others'.

    Rows without a reference need no partner search, so they don't meet in one task.
    """
    has_ref = F.col("listing_ref").isNotNull()
    known = others.where(has_ref).select("listing_ref").distinct()
    return rows.where(~has_ref).unionByName(rows.where(has_ref).join(known, "listing_ref", "left_anti"))


def reconcile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """CSV records that no listing line has, and listing lines that no record has."""
    columns = ["source_file", "position", "listing_ref", "restaurant_name"]
    # Written once: parsing the files costs far more than reading these columns back.
    records = checkpointed(
        parse_csv_exports(files)
        .withColumnsRenamed({"file_path": "source_file", "record_no": "position"})
        .select(*columns)
    )
    loaded = lines.withColumnRenamed("line_id", "position").select(*columns)
    sides = [
        without_partner(one, other).select(F.lit(missing).alias("missing_from"), *columns)
        for one, other, missing in [
            (records, loaded, "listing_scrapes"),
            (loaded, records, "landing_csv"),
        ]
    ]
    return sides[0].unionByName(sides[1])


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing once, as its latest valid scrape shows it."""
    table = CurrentListings(spark, new_run_dir(spark, "current-listings"))
    table.update(read_table(spark, data_dir, "listing_scrapes"))
    return table.curated()


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How rating and review count changed from each scrape of a listing to the next."""
    return rescrape_changes(read_table(spark, data_dir, "listing_scrapes"))


def unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing records that were not loaded, and loaded lines that no landing file holds."""
    return reconcile(
        read_table(spark, data_dir, "landing_csv"), read_table(spark, data_dir, "listing_scrapes")
    )


LISTING_CHANGES_SQL = f"""
WITH s AS (
  SELECT listing_ref, scraped_at, line_id,
         {sql_number('avg_rating')} AS avg_rating,
         {sql_number('total_reviews_count')} AS total_reviews_count
  FROM listing_scrapes
  WHERE listing_ref IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_ref, scraped_at ORDER BY line_id DESC) = 1
)
SELECT listing_ref, scraped_at, lag(scraped_at) OVER w AS previous_scraped_at, line_id,
       avg_rating, avg_rating - lag(avg_rating) OVER w AS rating_change,
       total_reviews_count, total_reviews_count - lag(total_reviews_count) OVER w AS reviews_change
FROM s
WINDOW w AS (PARTITION BY listing_ref ORDER BY scraped_at)
QUALIFY previous_scraped_at IS NOT NULL
"""

# The curation's SQL, read over each listing's latest valid line.
CURRENT_LISTINGS_SQL = f"""
WITH listing_rows AS (
  SELECT *, line_id AS row_id
  FROM listing_scrapes
  WHERE listing_ref IS NOT NULL AND restaurant_name IS NOT NULL AND country IS NOT NULL
    AND {sql_number('latitude')} IS NOT NULL AND {sql_number('longitude')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_ref ORDER BY scraped_at DESC, line_id DESC) = 1
)
SELECT l.listing_ref, l.line_id, l.scraped_at, c.* EXCLUDE (row_id)
FROM ({CURATE_LISTINGS_SQL}) AS c JOIN listing_rows AS l USING (row_id)
"""
