"""City means over all increments, kept up to date without reading old rows.

Each increment stores its cities' rating sums and counts under its batch; a mean over
any time is their quotient over all batches. Storing a batch again replaces its totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.sources.folders import complete_folders

TOTALS_SCHEMA = "city string, n_rows long, rating_sum double"


def store_city_totals(curated: DataFrame, root: str, batch_id: int) -> None:
    """Store the totals of one increment's curated rows."""
    totals = curated.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("avg_rating").alias("rating_sum")
    )
    totals.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def city_means(spark: SparkSession, root: str) -> DataFrame:
    """(city, n_rows, city_avg_rating) over all increments stored so far."""
    folders = complete_folders(spark, root, "batch_id")
    if not folders:
        return spark.createDataFrame([], "city string, n_rows long, city_avg_rating double")
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(*folders.values())
    return totals.groupBy("city").agg(
        F.sum("n_rows").alias("n_rows"), (F.sum("rating_sum") / F.sum("n_rows")).alias("city_avg_rating")
    )
