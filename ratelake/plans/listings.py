"""Questions asked of the curated listings: niche picks, rated rows, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.encoding import strip_whitespace
from ratelake.operators.filters import count_by_key, niche_filter, rated_filter
from ratelake.operators.quality import dlq_valid
from ratelake.plans.curate import (
    CURATE_LISTINGS_SQL,
    curate,
    curate_listings,
    encode_listing,
    listing_rows,
    sql_strip,
)


def niche_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated listings that are gluten-free and rated 4.5 or more."""
    return niche_filter(curate_listings(spark, data_dir))


def niche_above_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gluten-free listings rated 4.5 or more that beat their city's mean, best first."""
    picks = niche_filter(curate_listings(spark, data_dir)).where(
        F.col("rating_diff_city") > 0
    )
    return picks.select(
        "row_id",
        "restaurant_name",
        "country",
        "city",
        "avg_rating",
        "city_avg_rating",
        "rating_diff_city",
    ).orderBy(F.col("rating_diff_city").desc(), F.col("row_id").asc())


def rated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated listings with a rating above 0."""
    return rated_filter(curate_listings(spark, data_dir))


def listings_per_country(spark: SparkSession, data_dir: str, key: str = "country") -> DataFrame:
    """Curated listings counted per country (or another key column)."""
    return count_by_key(encode_listing(dlq_valid(listing_rows(spark, data_dir))), key)


def ratings_by_cuisine(curated: DataFrame) -> DataFrame:
    """Listings, rated listings and mean ratings per cuisine.

    `cuisines` is a comma-separated list; a listing counts once for each name in it.
    """
    names = F.transform(F.split("cuisines", ","), strip_whitespace)
    names = F.array_distinct(F.filter(names, lambda name: name != ""))
    rated = F.col("avg_rating") > 0
    return (
        curated.select(F.explode(names).alias("cuisine"), "avg_rating", "city_avg_rating")
        .groupBy("cuisine")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.count_if(rated).alias("n_rated"),
            F.avg(F.when(rated, F.col("avg_rating"))).alias("mean_rating"),
            F.avg(F.when(rated, F.col("city_avg_rating"))).alias("mean_city_rating"),
        )
    )


def cuisine_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings offer each cuisine, their mean rating and that of their cities."""
    return ratings_by_cuisine(curate(listing_rows(spark, data_dir), carry=["cuisines"]))


NICHE_LISTINGS_SQL = f"""
SELECT * FROM ({CURATE_LISTINGS_SQL}) WHERE is_gluten_free = 1 AND avg_rating >= 4.5
"""

NICHE_ABOVE_CITY_SQL = f"""
SELECT row_id, restaurant_name, country, city, avg_rating, city_avg_rating, rating_diff_city
FROM ({CURATE_LISTINGS_SQL})
WHERE is_gluten_free = 1 AND avg_rating >= 4.5 AND rating_diff_city > 0
ORDER BY rating_diff_city DESC, row_id
"""

RATED_LISTINGS_SQL = f"""
SELECT * FROM ({CURATE_LISTINGS_SQL}) WHERE avg_rating > 0
"""

LISTINGS_PER_COUNTRY_SQL = f"""
SELECT country, count(*) AS count FROM ({CURATE_LISTINGS_SQL}) GROUP BY country
"""

CUISINE_RATINGS_SQL = f"""
WITH names AS (
  SELECT row_id, unnest(list_distinct(list_transform(
    string_split(cuisines, ','), lambda name: {sql_strip('name')}))) AS cuisine
  FROM listing_rows
)
SELECT cuisine, count(*) AS n_listings, count(*) FILTER (avg_rating > 0) AS n_rated,
       avg(avg_rating) FILTER (avg_rating > 0) AS mean_rating,
       avg(city_avg_rating) FILTER (avg_rating > 0) AS mean_city_rating
FROM names JOIN ({CURATE_LISTINGS_SQL}) USING (row_id)
WHERE cuisine <> ''
GROUP BY cuisine
"""
