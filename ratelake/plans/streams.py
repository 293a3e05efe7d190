"""Stream jobs over the curated topic, each run to completion over what the topic
holds (available-now trigger) and answered by reading its durable sink back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelake.plans.messages import DECODED_MESSAGES_SQL, decoded_sql, topic_table
from ratelake.schemas import CURATED_SCHEMA, TOPIC_RECORD_SCHEMA
from ratelake.session import new_run_dir
from ratelake.sources.topic import subscribe
from ratelake.streaming import consumer, message_store


def subscribed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record, delivered once by a stream from the earliest offset."""
    root = new_run_dir(spark, "subscribe")
    query = consumer.start_raw_copy(
        subscribe(spark, topic_table(spark, data_dir)), f"{root}/records", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return consumer.read_parquet_sink(spark, f"{root}/records", TOPIC_RECORD_SCHEMA)


def audit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit feed after the stream caught up: every decoded record once."""
    root = new_run_dir(spark, "audit")
    decoded = consumer.decoded_stream(spark, topic_table(spark, data_dir))
    consumer.start_audit(decoded, f"{root}/audit", f"{root}/checkpoint").awaitTermination()
    return consumer.read_parquet_sink(spark, f"{root}/audit", consumer.DECODED_SCHEMA)


def niche_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gluten-free records rated 4.5 or more, selected continuously without state."""
    root = new_run_dir(spark, "niche")
    decoded = consumer.decoded_stream(spark, topic_table(spark, data_dir))
    query = consumer.start_raw_copy(
        consumer.niche_rows(decoded), f"{root}/niche", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return consumer.read_parquet_sink(spark, f"{root}/niche", CURATED_SCHEMA)


def niche_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headerless CSV export of niche records, read back with curated types."""
    root = new_run_dir(spark, "niche-csv")
    decoded = consumer.decoded_stream(spark, topic_table(spark, data_dir))
    consumer.start_niche_csv(decoded, f"{root}/csv", f"{root}/checkpoint").awaitTermination()
    return consumer.read_niche_csv(spark, f"{root}/csv")


def streamed_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running count per country once every record is processed."""
    root = new_run_dir(spark, "counts")
    decoded = consumer.decoded_stream(spark, topic_table(spark, data_dir))
    query = consumer.start_country_counts(decoded, f"{root}/counts", f"{root}/checkpoint")
    query.awaitTermination()
    return consumer.read_counts(spark, f"{root}/counts")


def stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store of distinct decodable messages once the stream has caught up."""
    root = new_run_dir(spark, "message-store")
    message_store.run_message_store(spark, topic_table(spark, data_dir), root)
    return message_store.read_messages(spark, root)


def stream_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three outputs from one stream definition; returns the final counts."""
    paths = consumer.ConsumerPaths.under(new_run_dir(spark, "consumer"))
    consumer.run_consumer(spark, topic_table(spark, data_dir), paths)
    return consumer.read_counts(spark, paths.counts)


# ---- the same results in SQL (DuckDB) --------------------------------------------------

_CURATED = ", ".join(f.name for f in CURATED_SCHEMA.fields)
_CSV_TEXT = ", ".join(
    f"trim({f.name}) AS {f.name}" if f.dataType.simpleString() == "string" else f.name
    for f in CURATED_SCHEMA.fields
)

SUBSCRIBED_RECORDS_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM topic_messages
"""

AUDIT_FEED_SQL = DECODED_MESSAGES_SQL

NICHE_STREAM_SQL = f"""
SELECT {_CURATED} FROM ({DECODED_MESSAGES_SQL}) WHERE is_gluten_free = 1 AND avg_rating >= 4.5
"""

# The CSV writer drops leading and trailing spaces of text fields.
NICHE_CSV_EXPORT_SQL = f"""
SELECT {_CSV_TEXT} FROM ({DECODED_MESSAGES_SQL}) WHERE is_gluten_free = 1 AND avg_rating >= 4.5
"""

STORED_MESSAGES_SQL = (
    decoded_sql("partition", "(SELECT DISTINCT topic, partition, key, value FROM topic_messages)")
    + " WHERE j IS NOT NULL"
)

STREAMED_COUNTRY_COUNTS_SQL = f"""
SELECT country, count(*) AS count FROM ({DECODED_MESSAGES_SQL}) GROUP BY country
"""
