"""Curation: raw listing lines to validated, encoded rows with their group's mean.

The chain is one lazy plan: validity filter, a single encoding projection, one
grouped aggregate for the city mean joined back (see `attach_group_mean`), and the
difference. Only the columns the curated schema needs are read from Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.encoding import (
    binary_flag,
    impute_constant,
    ordinal_encode,
    strip_whitespace,
)
from ratelake.functions.numbers import parse_number, truncate_to_int
from ratelake.operators.group_stats import attach_group_mean, attach_mean_of_others, group_means
from ratelake.operators.quality import dlq_rejected, dlq_valid
from ratelake.schemas import CURATED_COLUMNS, FLAG_RULES
from ratelake.session import read_table

CITY_KEYS = ("city",)


def listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_rows")


def impute_columns(rows: DataFrame) -> DataFrame:
    """row_id, avg_rating and total_reviews_count parsed, with missing values as 0."""
    return rows.select(
        "row_id",
        impute_constant(parse_number(F.col("avg_rating")), 0.0).alias("avg_rating"),
        impute_constant(parse_number(F.col("total_reviews_count")), 0.0).alias(
            "total_reviews_count"
        ),
    )


def encode_listing(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse and encode the raw text columns of valid rows (no group mean yet)."""
    flags = [binary_flag(F.col(src), true).alias(dst) for src, dst, true in FLAG_RULES]
    return rows.select(
        "row_id",
        *carry,
        "restaurant_name",
        "country",
        "city",
        parse_number(F.col("latitude")).alias("latitude"),
        parse_number(F.col("longitude")).alias("longitude"),
        impute_constant(parse_number(F.col("avg_rating")), 0.0).alias("avg_rating"),
        impute_constant(truncate_to_int(parse_number(F.col("total_reviews_count"))), 0)
        .cast("int")
        .alias("total_reviews_count"),
        ordinal_encode(F.col("price_level")).alias("price_level_num"),
        *flags,
    )


def add_group_mean(
    encoded: DataFrame,
    keys: Sequence[str] = CITY_KEYS,
    mean_col: str = "city_avg_rating",
    diff_col: str = "rating_diff_city",
    others_only: bool = False,
) -> DataFrame:
    """Attach the group's mean rating and the row's difference from it.

    With `others_only` the mean leaves out the row's own rating, so that a model which
    reads it doesn't see the rating that it has to predict.
    """
    attach = attach_mean_of_others if others_only else attach_group_mean
    with_mean = attach(encoded, keys, "avg_rating", mean_col)
    return with_mean.withColumn(diff_col, F.col("avg_rating") - F.col(mean_col))


def curate(
    rows: DataFrame,
    keys: Sequence[str] = CITY_KEYS,
    carry: Sequence[str] = (),
    others_only: bool = False,
) -> DataFrame:
    """Raw rows of one increment to curated rows: row_id, `carry`, then the 13 columns.

    The group mean covers exactly the rows given, so callers pass one increment.
    `others_only` leaves each row's own rating out of it.
    """
    valid = dlq_valid(rows)
    curated = add_group_mean(encode_listing(valid, carry), keys, others_only=others_only)
    return curated.select("row_id", *carry, *CURATED_COLUMNS)


def curated_projection(curated: DataFrame) -> DataFrame:
    """The 13 published columns, in their fixed order and types."""
    return curated.select(*CURATED_COLUMNS)


# ---- queries over a data folder -------------------------------------------------


def curate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw listing line curated, the whole source treated as one increment."""
    return curate(listing_rows(spark, data_dir))


def valid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing lines with every critical column, unchanged."""
    return dlq_valid(listing_rows(spark, data_dir))


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing lines missing a critical column, unchanged."""
    return dlq_rejected(listing_rows(spark, data_dir))


def published_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated listings reduced to the 13 published columns."""
    return curated_projection(curate_listings(spark, data_dir))


def imputed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating and review count of every line parsed, missing values as 0."""
    return impute_columns(listing_rows(spark, data_dir))


def stripped_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level text without leading or trailing white space."""
    return listing_rows(spark, data_dir).select(
        "row_id", strip_whitespace(F.col("price_level")).alias("price_level_stripped")
    )


def price_level_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal code 0 to 3 of each line's price level."""
    return listing_rows(spark, data_dir).select(
        "row_id", ordinal_encode(F.col("price_level")).alias("price_level_num")
    )


def listing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flags for claimed, vegetarian-friendly and gluten-free."""
    rows = listing_rows(spark, data_dir)
    return rows.select(
        "row_id", *[binary_flag(F.col(src), true).alias(dst) for src, dst, true in FLAG_RULES]
    )


def city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid listing with its city's mean rating."""
    return curate_listings(spark, data_dir).select("row_id", "city", "city_avg_rating")


def city_mean_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid listing's rating, its city's mean and the difference."""
    return curate_listings(spark, data_dir).select(
        "row_id", "avg_rating", "city_avg_rating", "rating_diff_city"
    )


def country_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """City mean and difference keyed by country and city together."""
    encoded = encode_listing(dlq_valid(listing_rows(spark, data_dir)))
    with_mean = add_group_mean(
        encoded,
        keys=("country", "city"),
        mean_col="country_city_avg_rating",
        diff_col="rating_diff_country_city",
    )
    return with_mean.select(
        "row_id",
        "country",
        "city",
        "avg_rating",
        "country_city_avg_rating",
        "rating_diff_country_city",
    )


def city_means_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the count of valid listings and their mean rating over the whole source."""
    encoded = encode_listing(dlq_valid(listing_rows(spark, data_dir)))
    return encoded.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("avg_rating").alias("city_avg_rating")
    )


def group_mean_table(curated_rows: DataFrame, keys: Sequence[str] = CITY_KEYS) -> DataFrame:
    """The per-group mean table used by `add_group_mean`, for inspection."""
    return group_means(curated_rows, keys, "avg_rating", "city_avg_rating")


# ---- the same results in SQL (DuckDB) over the raw tables ------------------------------------

# The number rule in SQL: a trimmed decimal numeral, else null.
SQL_NUMBER = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim({c}) AS DOUBLE) END"
)
# Leading and trailing Unicode white space in SQL.
_STRIP = "regexp_replace({c}, '^[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+|[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+$', '', 'g')"
_PRICE = (
    "CASE {s} WHEN '$' THEN 1 WHEN '$$ - $$$' THEN 2 WHEN '$$$$' THEN 3 ELSE 0 END"
)


def sql_number(c: str) -> str:
    """The number rule applied to column `c`, in SQL."""
    return SQL_NUMBER.format(c=c)


def sql_strip(c: str) -> str:
    """Column `c` without white space at its ends, in SQL."""
    return _STRIP.format(c=c)


ENCODED_VALID_SQL = f"""
SELECT row_id, restaurant_name, country, city,
       {sql_number('latitude')} AS latitude,
       {sql_number('longitude')} AS longitude,
       coalesce({sql_number('avg_rating')}, 0.0) AS avg_rating,
       coalesce(CAST(trunc({sql_number('total_reviews_count')}) AS INTEGER), 0) AS total_reviews_count,
       {_PRICE.format(s=sql_strip('price_level'))} AS price_level_num,
       CASE WHEN claimed = 'Claimed' THEN 1 ELSE 0 END AS is_claimed,
       CASE WHEN vegetarian_friendly = 'Y' THEN 1 ELSE 0 END AS is_veg_friendly,
       CASE WHEN gluten_free = 'Y' THEN 1 ELSE 0 END AS is_gluten_free
FROM listing_rows
WHERE restaurant_name IS NOT NULL AND country IS NOT NULL
  AND {sql_number('latitude')} IS NOT NULL AND {sql_number('longitude')} IS NOT NULL
"""

# Whole source curated as one increment.
CURATE_LISTINGS_SQL = f"""
WITH e AS ({ENCODED_VALID_SQL})
SELECT row_id, restaurant_name, country, city, latitude, longitude, avg_rating,
       avg(avg_rating) OVER (PARTITION BY city) AS city_avg_rating,
       avg_rating - avg(avg_rating) OVER (PARTITION BY city) AS rating_diff_city,
       total_reviews_count, price_level_num, is_claimed, is_veg_friendly, is_gluten_free
FROM e
"""

VALID_LISTINGS_SQL = f"""
SELECT * FROM listing_rows
WHERE restaurant_name IS NOT NULL AND country IS NOT NULL
  AND {sql_number('latitude')} IS NOT NULL AND {sql_number('longitude')} IS NOT NULL
"""

REJECTED_LISTINGS_SQL = f"""
SELECT * FROM listing_rows
WHERE NOT (restaurant_name IS NOT NULL AND country IS NOT NULL
  AND {sql_number('latitude')} IS NOT NULL AND {sql_number('longitude')} IS NOT NULL)
"""

PUBLISHED_COLUMNS_SQL = f"""
SELECT restaurant_name, country, city, latitude, longitude, avg_rating, city_avg_rating,
       rating_diff_city, total_reviews_count, price_level_num, is_claimed, is_veg_friendly,
       is_gluten_free
FROM ({CURATE_LISTINGS_SQL})
"""

IMPUTED_NUMBERS_SQL = f"""
SELECT row_id, coalesce({sql_number('avg_rating')}, 0.0) AS avg_rating,
       coalesce({sql_number('total_reviews_count')}, 0.0) AS total_reviews_count
FROM listing_rows
"""

STRIPPED_PRICE_LEVELS_SQL = f"""
SELECT row_id, {_STRIP.format(c='price_level')} AS price_level_stripped FROM listing_rows
"""

PRICE_LEVEL_CODES_SQL = f"""
SELECT row_id, {_PRICE.format(s=sql_strip('price_level'))} AS price_level_num
FROM listing_rows
"""

LISTING_FLAGS_SQL = """
SELECT row_id,
       CASE WHEN claimed = 'Claimed' THEN 1 ELSE 0 END AS is_claimed,
       CASE WHEN vegetarian_friendly = 'Y' THEN 1 ELSE 0 END AS is_veg_friendly,
       CASE WHEN gluten_free = 'Y' THEN 1 ELSE 0 END AS is_gluten_free
FROM listing_rows
"""

CITY_MEANS_SQL = f"""
SELECT row_id, city, city_avg_rating FROM ({CURATE_LISTINGS_SQL})
"""

CITY_MEAN_DIFFERENCES_SQL = f"""
SELECT row_id, avg_rating, city_avg_rating, rating_diff_city FROM ({CURATE_LISTINGS_SQL})
"""

COUNTRY_CITY_MEANS_SQL = f"""
WITH e AS ({ENCODED_VALID_SQL})
SELECT row_id, country, city, avg_rating,
       avg(avg_rating) OVER (PARTITION BY country, city) AS country_city_avg_rating,
       avg_rating - avg(avg_rating) OVER (PARTITION BY country, city) AS rating_diff_country_city
FROM e
"""

CITY_MEANS_ALL_TIME_SQL = f"""
WITH e AS ({ENCODED_VALID_SQL})
SELECT city, count(*) AS n_rows, avg(avg_rating) AS city_avg_rating FROM e GROUP BY city
"""
