"""The curated lake, the dead-letter store and the stage, all plain Parquet folders.

Lake layout: `<root>/batch_id=<n>/country=<value>/part-*.parquet`, where `batch_id`
is the increment's start offset. A batch is written as a whole: a retry replaces all
that the failed attempt left, also countries and rejects that it no longer has, and
leaves other batches untouched. A rebuild replaces the whole lake.
Reads pass the lake schema explicitly: partition values come back with their
written types and text (no type inference), and filters on `country` or
`batch_id` prune folders before any file is opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from ratelake.schemas import (
    LAKE_COLUMNS,
    LAKE_PARTITION_COLUMNS,
    LAKE_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
)
from ratelake.sources.folders import folder_exists

# Folder value standing for an empty country text: Spark would otherwise write ""
# as the default partition and read it back as null. The character is escaped in
# the folder name (%01) and cannot occur in a country name.
EMPTY_TEXT_MARK = "\u0001"

# Characters that Spark writes as % and two digits in folder names; the wildcards of
# path patterns are among them.
ESCAPED = {*map(chr, range(1, 32)), *"\"#%'*/:=?\\{[]^\u007f"}

DEAD_LETTER_SCHEMA = StructType(list(RAW_SCHEMA.fields) + [StructField("batch_id", LongType())])
DEAD_LETTER_COLUMNS = ["row_id", "batch_id"] + RAW_COLUMNS[1:]


def replace_rows(df: DataFrame, root: str, batch_id: int | None, partition_by: list[str]) -> None:
    """Replace one batch of a store, or with no batch_id the whole store."""
    if batch_id is not None:
        root, df = f"{root}/batch_id={batch_id}", df.drop("batch_id")
        partition_by = [c for c in partition_by if c != "batch_id"]
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(root)


def write_lake(curated: DataFrame, root: str, batch_id: int | None = None) -> None:
    """Write curated rows (row_id, batch_id and the 13 columns) into the lake.

    They replace the batch `batch_id`, or the whole lake if none is given.

    Rows are rebalanced on the partition columns first: each folder gets few
    files, and adaptive execution sizes the writer tasks by data volume and splits
    a country holding a large share of the rows over several writers instead of
    one. An empty country text is written under `EMPTY_TEXT_MARK`.
    """
    country = F.when(F.col("country") == "", F.lit(EMPTY_TEXT_MARK)).otherwise(F.col("country"))
    rows = curated.select(*LAKE_COLUMNS).withColumn("country", country)
    rows = rows.hint("rebalance", *LAKE_PARTITION_COLUMNS)
    replace_rows(rows, root, batch_id, ["batch_id", "country"])


def read_parquet_or_empty(
    spark: SparkSession, schema: StructType, path: str, base: str | None = None
) -> DataFrame:
    """Read a folder, empty if it doesn't exist; `base` is the root of its partition folders."""
    try:
        return spark.read.schema(schema).option("basePath", base or path).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def scan_lake(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The whole lake as one table, country and batch_id restored from the folders.

    The country mapping refers to the folder value only, so a filter on country
    still prunes folders."""
    lake = read_parquet_or_empty(spark, LAKE_SCHEMA, folder or root, root)
    country = F.when(F.col("country") == F.lit(EMPTY_TEXT_MARK), F.lit("")).otherwise(F.col("country"))
    return lake.withColumn("country", country).select(*LAKE_COLUMNS)


def scan_lake_country(spark: SparkSession, root: str, country: str) -> DataFrame:
    """One country's lake rows; only that country's folders are listed and read."""
    folder = "".join(f"%{ord(c):02X}" if c in ESCAPED else c for c in country or EMPTY_TEXT_MARK)
    rows = scan_lake(spark, root, f"{root}/batch_id=*/country={folder}")
    return rows.where(F.col("country") == F.lit(country))


def scan_lake_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """One batch's lake rows; only that batch's folder is listed and read."""
    return scan_lake(spark, root, f"{root}/batch_id={batch_id}")


def lake_partition_counts(lake: DataFrame) -> DataFrame:
    """Rows per (country, batch_id): the size of each lake partition."""
    return lake.groupBy("country", "batch_id").agg(F.count(F.lit(1)).alias("n_rows"))


def write_dead_letters(
    rejected: DataFrame, root: str, batch_id: int, carry: Sequence[str] = ()
) -> None:
    """Store a batch's rejected raw rows, replacing those of an earlier attempt, also by none.

    Without rejects and without an earlier attempt nothing is written. `carry` names
    further columns to keep with them.
    """
    folder = f"{root}/batch_id={batch_id}"
    if rejected.isEmpty() and not folder_exists(rejected.sparkSession, folder):
        return
    rejected.select(*RAW_COLUMNS, *carry).write.mode("overwrite").parquet(folder)


def write_dead_letter_rows(rows: DataFrame, root: str) -> None:
    """Replace the whole store by rejected rows that carry their batch_id."""
    replace_rows(rows.select(*DEAD_LETTER_COLUMNS).hint("rebalance", "batch_id"), root, None, ["batch_id"])


def scan_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_or_empty(spark, DEAD_LETTER_SCHEMA, root).select(*DEAD_LETTER_COLUMNS)


def write_stage(valid: DataFrame, path: str) -> None:
    """Replace the stage with the increment's valid raw rows."""
    valid.select(*RAW_COLUMNS).write.mode("overwrite").parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_or_empty(spark, RAW_SCHEMA, path).select(*RAW_COLUMNS)
