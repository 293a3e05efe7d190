"""Schemas and fixed column lists shared by the batch jobs, the lake and the streams.

One curated schema serves the lake files, the JSON message encoder and the stream
decoder, so a row keeps its types on every hop.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw listing columns as the source delivers them (all text but the first three).
RAW_COLUMNS = [
    "row_id",
    "landed_at",
    "source_file",
    "listing_ref",
    "restaurant_name",
    "country",
    "city",
    "latitude",
    "longitude",
    "avg_rating",
    "total_reviews_count",
    "price_level",
    "claimed",
    "vegetarian_friendly",
    "gluten_free",
    "cuisines",
]

RAW_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("source_file", StringType()),
    ]
    + [StructField(c, StringType()) for c in RAW_COLUMNS[3:]]
)

# Columns of a CSV export, in header order.
CSV_EXPORT_COLUMNS = RAW_COLUMNS[3:]

# Columns that must be present for a row to be curated.
CRITICAL_COLUMNS = ["restaurant_name", "country", "latitude", "longitude"]

# Columns whose missing values are imputed with zero.
IMPUTED_COLUMNS = ["avg_rating", "total_reviews_count"]

# Columns whose text must parse as a number.
NUMERIC_TEXT_COLUMNS = ["latitude", "longitude", "avg_rating", "total_reviews_count"]

# Ordinal codes of the price level text; anything else (or null) is 0.
PRICE_LEVEL_CODES = {"$": 1, "$$ - $$$": 2, "$$$$": 3}

# Text that makes each 0/1 flag equal 1: (source column, flag column, true value).
FLAG_RULES = [
    ("claimed", "is_claimed", "Claimed"),
    ("vegetarian_friendly", "is_veg_friendly", "Y"),
    ("gluten_free", "is_gluten_free", "Y"),
]

# The 13 published curated columns, in their fixed order and types.
CURATED_SCHEMA = StructType(
    [
        StructField("restaurant_name", StringType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("avg_rating", DoubleType()),
        StructField("city_avg_rating", DoubleType()),
        StructField("rating_diff_city", DoubleType()),
        StructField("total_reviews_count", IntegerType()),
        StructField("price_level_num", IntegerType()),
        StructField("is_claimed", IntegerType()),
        StructField("is_veg_friendly", IntegerType()),
        StructField("is_gluten_free", IntegerType()),
    ]
)
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

# Lake rows carry their source position and batch besides the curated columns.
LAKE_COLUMNS = ["row_id", "batch_id"] + CURATED_COLUMNS
LAKE_SCHEMA = StructType(
    [StructField("row_id", LongType()), StructField("batch_id", LongType())]
    + list(CURATED_SCHEMA.fields)
)
LAKE_PARTITION_COLUMNS = ["country", "batch_id"]

# Model features in their fixed order; the label is the rating.
FEATURE_COLUMNS = [
    "total_reviews_count",
    "price_level_num",
    "is_claimed",
    "is_veg_friendly",
    "is_gluten_free",
    "city_avg_rating",
]
LABEL_COLUMN = "avg_rating"

# Columns correlated by the exploration, in order.
CORRELATION_COLUMNS = [
    "avg_rating",
    "total_reviews_count",
    "price_level_num",
    "is_claimed",
    "is_veg_friendly",
    "is_gluten_free",
]

# Records as a message topic hands them to a stream reader.
TOPIC_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

CURATED_TOPIC = "curated_restaurants"

# The ETL commit log: one row per run outcome.
COMMIT_LOG_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("start_row", LongType()),
        StructField("end_row", LongType()),
    ]
)

# Default cap of rows published per ETL run.
PUBLISH_CAP = 5000
