"""The listing ETL started from CSV files in a landing folder.

A run takes the files that no committed run has read, in the order they landed, and
numbers their records from the committed offset on; these numbers are the rows'
`row_id`. The store of files read keeps each file's first row and record count under
the run's batch, so a later run parses new files only, and a retry numbers the same
files anew. From there on it is the ETL of `ratelake.plans.incremental`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ratelake.operators.quality import dlq_rejected, dlq_valid
from ratelake.plans.incremental import CommitLog, EtlPaths, IncrementalEtl, IncrementPlan
from ratelake.session import checkpointed, new_run_dir, read_table
from ratelake.sources import lake as lake_io
from ratelake.sources.landing_csv import parse_csv_exports
from ratelake.sources.topic import FolderTopic, KafkaTopic

FILES_READ_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("first_row", LongType()),
        StructField("n_records", LongType()),
        StructField("batch_id", LongType()),
    ]
)


def number_files(files: DataFrame, start: int) -> DataFrame:
    """Files (file_path, landed_at, n_records) with the `first_row` of each, from `start` on.

    Files are sorted into ranges; each range adds up its own files, and only one sum
    for a range is added up over all, so no task holds every file.
    """
    order = ["landed_at", "file_path"]
    ranges = checkpointed(files.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("range").agg(F.sum("n_records").alias("n"))
    earlier = sums.select("range", F.sum("n").over(before.orderBy("range")).alias("earlier"))
    within = F.sum("n_records").over(before.partitionBy("range").orderBy(*order))
    return (
        ranges.withColumn("within", within)
        .join(earlier, "range")
        .withColumn("first_row", start + F.coalesce("earlier", F.lit(0)) + F.coalesce("within", F.lit(0)))
        .drop("range", "within", "earlier")
    )


class LandingEtl(IncrementalEtl):
    """The ETL over landing files (file_path, landed_at, content)."""

    def __init__(
        self,
        files: DataFrame,
        commit_log: CommitLog,
        paths: EtlPaths,
        files_read: str,
        topic: FolderTopic | KafkaTopic,
        publish_cap: int | None = None,
    ):
        super().__init__(files, commit_log, paths, topic, publish_cap)
        self.files_read = files_read

    def extract_and_validate(self) -> tuple[IncrementPlan, DataFrame | None]:
        """Number the new files' records; quarantine rejects; stage valid rows."""
        offset = self.commit_log.committed_offset()
        read = lake_io.read_parquet_or_empty(self.spark, FILES_READ_SCHEMA, self.files_read)
        files = self.rows.join(read.where(F.col("batch_id") < offset), "file_path", "left_anti")
        records = checkpointed(parse_csv_exports(files, numbers=False))
        counts = records.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_records"))
        counted = files.select("file_path", "landed_at").join(counts, "file_path", "left")
        numbered = checkpointed(number_files(counted.fillna(0, "n_records"), offset))
        n_rows = numbered.agg(F.sum("n_records")).first()[0] or 0
        plan = IncrementPlan(offset, offset + n_rows, n_rows)
        if not plan.has_data:
            return plan, None
        numbered.select("file_path", "first_row", "n_records").write.mode("overwrite").parquet(
            f"{self.files_read}/batch_id={plan.batch_id}"
        )
        rows = (
            records.join(numbered, "file_path")
            .withColumn("row_id", F.col("first_row") + F.col("record_no"))
            .withColumnRenamed("file_path", "source_file")
        )
        lake_io.write_dead_letters(
            dlq_rejected(rows), self.paths.dead_letters, plan.batch_id, carry=["record_no"]
        )
        lake_io.write_stage(dlq_valid(rows), self.paths.stage)
        return plan, lake_io.read_stage(self.spark, self.paths.stage)


def landing_etl(
    files: DataFrame, root: str, topic: FolderTopic | KafkaTopic, publish_cap: int | None = None
) -> LandingEtl:
    """The ETL with all its state under one folder."""
    log = CommitLog(files.sparkSession, f"{root}/commit_log")
    return LandingEtl(files, log, EtlPaths.under(root), f"{root}/files_read", topic, publish_cap)


def landing_files_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run over the whole landing table: the curated rows as written to the lake."""
    root = new_run_dir(spark, "landing-etl")
    files = read_table(spark, data_dir, "landing_csv")
    return landing_etl(files, root, FolderTopic(f"{root}/topic")).run().batch_rows
