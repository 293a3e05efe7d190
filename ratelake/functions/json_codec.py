"""The JSON message body of the curated topic: encoding and lenient decoding.

Both directions are JVM expressions (`to_json`, `from_json`) over the one curated
schema, so batch publishers and stream consumers agree on field names and types.
Text fields are also checked against the body parsed as a VARIANT, so a number,
boolean or object where text belongs decodes as null rather than as its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ratelake.schemas import CURATED_COLUMNS, CURATED_SCHEMA


def json_encode(df: DataFrame) -> Column:
    """UTF-8 JSON object of the 13 curated columns; null fields are written as null."""
    cast = [F.col(f.name).cast(f.dataType).alias(f.name) for f in CURATED_SCHEMA.fields]
    return F.to_json(F.struct(*cast), {"ignoreNullFields": "false"}).cast("binary")


def json_decode(value: Column) -> Column:
    """Parse a message body into the curated struct without rejecting anything.

    A null, malformed or non-object body gives null; a field whose JSON
    type does not fit its column (a string for a number, "NaN" included, a boolean
    for a flag, 36.0 for an integer) is null while the other fields keep their values.
    """
    options = {
        "mode": "PERMISSIVE",
        "allowNonNumericNumbers": "false",
        "allowSingleQuotes": "false",
    }
    text = value.cast("string")
    # As the only element of an array, an object can't be followed by anything else.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(CURATED_SCHEMA), options)
    return F.when((F.size(parsed) == 1) & text.rlike(r"\}\s*\z"), F.get(parsed, F.lit(0)))


TEXT_FIELDS = [f.name for f in CURATED_SCHEMA.fields if isinstance(f.dataType, StringType)]

# A text field's key followed by something other than a string or null: only
# bodies that match need the exact type check below.
NON_TEXT = r'"(%s)"\s*:\s*[^"\sn]'
NON_TEXT_VALUE = NON_TEXT % "|".join(TEXT_FIELDS)


def _text_only(text: Column, name: str, value: Column) -> Column:
    """`value` when the body's field `name` is a JSON string (or absent, or null);
    null when it holds a number, boolean, object or array. The JSON reader would
    otherwise return such a value's text. The body is parsed as a VARIANT only
    when the cheap pattern above flags it. A body that repeats a name can't be parsed
    so; there the field is null if any of its values may be no text."""
    parsed = F.try_parse_json(text)
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
    is_text = F.when(parsed.isNull(), ~text.rlike(NON_TEXT % name)).otherwise(
        kind.isNull() | kind.isin("STRING", "VOID")
    )
    exact = F.when(is_text, value)
    return F.when(text.rlike(NON_TEXT_VALUE), exact).otherwise(value)


def decode_records(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Topic records to `keep` columns plus the 13 decoded curated columns."""
    decoded = records.select(
        *keep,
        json_decode(F.col("value")).alias("_m"),
        F.col("value").cast("string").alias("_text"),
    )
    cols = []
    for c in CURATED_COLUMNS:
        value = F.col(f"_m.{c}")
        if c in TEXT_FIELDS:
            value = _text_only(F.col("_text"), c, value)
        cols.append(value.alias(c))
    return decoded.select(*keep, *cols)
