"""Messages of the curated topic: encoding rows, publishing and decoding records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.json_codec import decode_records, json_encode
from ratelake.plans.curate import curate_listings
from ratelake.schemas import CURATED_SCHEMA
from ratelake.session import new_run_dir, read_table
from ratelake.sources.topic import FolderTopic, append_segment, read_topic

log = logging.getLogger(__name__)


def topic_table(spark: SparkSession, data_dir: str) -> FolderTopic:
    """The topic whose records are stored as the folder's `topic_messages` table.

    The table is either one Parquet file (read through its folder, narrowed to the
    file's name) or a folder of part files (read as the topic's segments).
    """
    path = f"{data_dir.rstrip('/')}/topic_messages.parquet"
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/topic_messages.parquet"):
        return FolderTopic(data_dir.rstrip("/"), glob="topic_messages.parquet")
    return FolderTopic(path)


def encoded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, JSON message body) for every curated listing."""
    curated = curate_listings(spark, data_dir)
    return curated.select("row_id", json_encode(curated).alias("value"))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record's body decoded into the 13 curated columns."""
    return decode_records(read_table(spark, data_dir, "topic_messages"))


def published_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every curated listing as a keyless message; read back what was added."""
    topic = FolderTopic(new_run_dir(spark, "topic"))
    values = encoded_listings(spark, data_dir).select("value")
    base, sent = append_segment(values.select(F.lit(None).cast("binary").alias("key"), "value"), topic)
    log.warning("sent %d messages", sent)
    return read_topic(spark, topic).where(F.col("offset") >= base).select("key", "value")


# ---- the same results in SQL (DuckDB) --------------------------------------------------

_TEXT = "CASE WHEN json_type(j, '$.{c}') = 'VARCHAR' THEN json_extract_string(j, '$.{c}') END AS {c}"
_DOUBLE = (
    "CASE WHEN json_type(j, '$.{c}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
    "THEN TRY_CAST(json_extract(j, '$.{c}') AS DOUBLE) END AS {c}"
)
_INT = (
    "CASE WHEN json_type(j, '$.{c}') IN ('UBIGINT', 'BIGINT') "
    "THEN TRY_CAST(json_extract(j, '$.{c}') AS INTEGER) END AS {c}"
)


def _field_sql(name: str, kind: str) -> str:
    return {"string": _TEXT, "double": _DOUBLE, "int": _INT}[kind].format(c=name)


def decoded_sql(columns: str, source: str) -> str:
    """Bodies of `source` decoded with the curated field rules; `j` is the body if it is a
    JSON object. A field keeps its value only when its JSON type fits the column."""
    fields = ", ".join(_field_sql(f.name, f.dataType.simpleString()) for f in CURATED_SCHEMA.fields)
    return f"""
WITH m AS (
  SELECT *, CASE WHEN try(json_type(decode(value))) = 'OBJECT' THEN decode(value) END AS j FROM {source}
)
SELECT {columns}, {fields} FROM m"""


DECODED_MESSAGES_SQL = decoded_sql('partition, "offset"', "topic_messages")
