"""Lenient reading of CSV exports held as text, one row per file.

A landing table holds each export's path and whole content. Records and fields
are cut with JVM regular expressions, so parsing runs in the executors' generated
code with no Python per row:

- a record is a run of quoted fields (which may hold commas, doubled quotes and
  line breaks), plain characters and commas, ending at LF or CRLF outside quotes;
  empty lines match nothing and so are no records;
- the first record is the header; each column is found by its name in it, so a
  record with too few fields gets null for the rest and extra fields are ignored;
- an unquoted empty field is null, a quoted one the empty string, and a doubled
  quote inside quotes stands for one quote;
- numeric columns follow the number rule; text that is not a number becomes null
  and the record stays.

Each file is parsed by the task that holds its row, independently of the others.
For files on storage that are too large for one task, `read_large_exports` gives the
same records: Spark deals out each file in byte ranges, and whether a line starts
inside quotes is worked out from sums over the lines and ranges before it.
`read_landing_folder` uses Spark's CSV reader with the same conventions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ratelake.functions.numbers import parse_number
from ratelake.schemas import CSV_EXPORT_COLUMNS, NUMERIC_TEXT_COLUMNS
from ratelake.session import checkpointed, read_table

# One record: quoted fields, unquoted characters and commas, up to a line end.
# A quote has a meaning only as a field's first character.
FIELD = r'(?:"(?:[^"]++|"")*+"(?:(?!\r?\n)[^,])*+|(?!")(?:(?!\r?\n)[^,])*+)'
CSV_RECORD = rf"(?!\r?\n|\z){FIELD}(?:,{FIELD})*+"
# One field of a record, after the comma that precedes it, captured in group 1.
# Records get a leading comma, so no field match is empty (an empty match would
# make the matcher skip the next character).
CSV_FIELD = f",({FIELD})"

# A line that starts outside quotes ends inside if its last field opens quotes and
# doesn't close them. A line that starts inside either stays there, or closes the
# quotes and goes on like any other after the next comma.
LINE_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
OPENS_QUOTES = rf'(?:{LINE_FIELD},)*+"(?:[^"]++|"")*+\z'
STAYS_OPEN = rf'^(?:[^"]++|"")*+(?:\z|"[^,]*+,{OPENS_QUOTES})'

OUTPUT_COLUMNS = ["file_path", "record_no"] + CSV_EXPORT_COLUMNS


def _fields(record: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), 1)
    return F.transform(raw, _unquote)


def _unquote(f: Column) -> Column:
    """Strip a field's quotes and undouble inner quotes; unquoted empty is null."""
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f)), r'"\z', "")
    inner = F.regexp_replace(inner, '""', '"')
    return F.when(f.startswith('"'), inner).when(f == "", F.lit(None).cast("string")).otherwise(f)


def parse_csv_exports(
    files: DataFrame,
    path_col: str = "file_path",
    content_col: str = "content",
    numbers: bool = True,
) -> DataFrame:
    """One row per data record of every file: path, 0-based record number and the
    export columns. Numeric columns are parsed under the number rule, or left as
    text without `numbers`."""
    content = F.regexp_replace(F.col(content_col), r"^\x{FEFF}", "")
    records = files.select(
        F.col(path_col).alias("file_path"),
        F.regexp_extract_all(content, F.lit(CSV_RECORD), 0).alias("_records"),
    )
    with_header = records.select(
        "file_path", _fields(F.get("_records", F.lit(0))).alias("_header"), "_records"
    )
    # Files without data records give no rows here. Spark would put a filter for them, and one
    # that it adds if this slice is a column, before the cut, and so cut each file repeatedly.
    data = F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0)))
    exploded = with_header.select(
        "file_path", "_header", F.posexplode(data).alias("record_no", "_record")
    )
    return _named_columns(exploded, numbers)


def _named_columns(records: DataFrame, numbers: bool) -> DataFrame:
    """Cut records (file_path, record_no, _header, _record) into the export columns."""
    parsed = records.select(
        "file_path",
        F.col("record_no").cast("long").alias("record_no"),
        "_header",
        _fields(F.col("_record")).alias("_f"),
    )
    cols = []
    for name in CSV_EXPORT_COLUMNS:
        pos = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        value = F.when(
            (pos > 0) & (pos <= F.size("_f")), F.element_at(F.col("_f"), F.greatest(pos, F.lit(1)))
        )
        if numbers and name in NUMERIC_TEXT_COLUMNS:
            value = parse_number(value)
        cols.append(value.alias(name))
    return parsed.select("file_path", "record_no", *cols)


def _quotes_open(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add whether quotes are open before each row, given how they are before the first:
    `if_closed` and `if_open`.

    Rows say whether quotes are open after them if they were closed (`opens`) or open
    (`stays`) before. So a row sets the state, or keeps it, or turns it, and the state is
    the last one set, turned once for every turn since. Running sums give both.
    """
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sets = F.col("opens") == F.col("stays")
    turned = rows.withColumn("_turns", F.count_if(~sets & F.col("opens")).over(before) % 2)
    # A state counts as if all turns since the first row applied to it.
    as_set = F.when(sets, F.col("opens").cast("int").bitwiseXOR(F.col("_turns").cast("int")))
    last = turned.withColumn("_set", F.last(as_set, ignorenulls=True).over(before))
    state = lambda first: F.coalesce("_set", F.lit(first)).bitwiseXOR(F.col("_turns").cast("int")) == 1
    return last.withColumns({"if_closed": state(0), "if_open": state(1)}).drop("_turns", "_set")


def read_large_exports(spark: SparkSession, path: str, numbers: bool = True) -> DataFrame:
    """The records of all CSV files below a folder, as `parse_csv_exports` gives them,
    with each file read by as many tasks as it has byte ranges.

    Lines are numbered and joined to records within their range; only the state of the
    quotes and the number of records pass from range to range. Quotes that are never
    closed take in the rest of their file.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    lines = text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        F.col("value").rlike("^" + OPENS_QUOTES).alias("opens"),
        F.col("value").rlike(STAYS_OPEN).alias("stays"),
    )
    after = lambda was_open: F.when(F.col(was_open), F.col("stays")).otherwise(F.col("opens"))
    lines = _quotes_open(lines, ["file_path", "range"], "line")
    starts = lambda was_open: ~F.col(was_open) & ~F.col("value").isin("", "\r")
    ranges = lines.groupBy("file_path", "range").agg(
        F.max_by(after("if_closed"), "line").alias("opens"),
        F.max_by(after("if_open"), "line").alias("stays"),
        F.count_if(starts("if_closed")).alias("n_if_closed"),
        F.count_if(starts("if_open")).alias("n_if_open"),
    )
    begun = _quotes_open(checkpointed(ranges), ["file_path"], "range").select(
        "file_path", "range", F.col("if_closed").alias("begins_open"), "n_if_closed", "n_if_open"
    )
    earlier = Window.partitionBy("file_path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    n_records = F.when(F.col("begins_open"), F.col("n_if_open")).otherwise(F.col("n_if_closed"))
    begun = begun.withColumn("first", F.coalesce(F.sum(n_records).over(earlier), F.lit(0)))

    placed = lines.join(begun.drop("n_if_closed", "n_if_open"), ["file_path", "range"]).withColumn(
        "open", F.when(F.col("begins_open"), F.col("if_open")).otherwise(F.col("if_closed"))
    )
    so_far = Window.partitionBy("file_path", "range").orderBy("line")
    record = F.col("first") + F.count_if(starts("open")).over(so_far) - 1
    kept = placed.withColumn("record_no", record).where(F.col("open") | starts("open"))
    whole = ~F.col("open") & ~F.col("opens")
    # Few records run over several lines; only these are gathered.
    in_order = F.array_sort(F.collect_list(F.struct("range", "line", "value")))
    joined = (
        kept.where(~whole)
        .groupBy("file_path", "record_no")
        .agg(F.array_join(F.transform(in_order, lambda x: x["value"]), "\n").alias("_record"))
    )
    records = kept.where(whole).select("file_path", "record_no", F.col("value").alias("_record"))
    records = records.unionByName(joined).withColumn("_record", F.regexp_replace("_record", r"\r\z", ""))
    headers = records.where("record_no = 0").select("file_path", _fields(F.col("_record")).alias("_header"))
    data = records.where("record_no > 0").withColumn("record_no", F.col("record_no") - 1)
    return _named_columns(data.join(headers, "file_path"), numbers)


RAW_CSV_SCHEMA = StructType([StructField(c, StringType()) for c in CSV_EXPORT_COLUMNS])


def landing_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under a folder as a landing table: file_path, landed_at, content.

    `landed_at` is the file's modification time. Each file is one row, so it must
    fit into a task's memory.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )


def read_landing_folder(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a folder of CSV exports with Spark's reader: header line, doubled-quote
    escapes, quoted line breaks (`multi_line`, which reads each file whole) and
    lenient numbers. Rows carry the file they came from. Unlike the text parser,
    Spark's reader gives null for a quoted empty cell as well."""
    raw = (
        spark.read.schema(RAW_CSV_SCHEMA)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )
    cols = [parse_number(F.col(c)).alias(c) if c in NUMERIC_TEXT_COLUMNS else F.col(c)
            for c in CSV_EXPORT_COLUMNS]
    return raw.select(F.col("_metadata.file_path").alias("file_path"), *cols)


def landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every export in the folder's landing table."""
    return parse_csv_exports(read_table(spark, data_dir, "landing_csv"))
