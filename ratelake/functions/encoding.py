"""Column encoders of the curation step: imputation, stripping, ordinal codes, flags.

Each returns a Column expression; callers put several into one `select`, so the
whole encoding is a single projection that Catalyst fuses with the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelake.schemas import PRICE_LEVEL_CODES

# Unicode white space: ASCII spaces and controls, vertical tab, next line and
# every separator character (no-break space, em space, ideographic space, ...).
WHITE_SPACE_CLASS = r"[\s\x{0B}\x{85}\p{Z}]"
EDGE_WHITE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def impute_constant(value: Column, fill: float | int = 0) -> Column:
    """Replace null with a constant. NaN is a value and stays, unlike `fillna`."""
    return F.coalesce(value, F.lit(fill))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(text, EDGE_WHITE_SPACE, "")


def ordinal_encode(
    text: Column,
    mapping: Mapping[str, int] = PRICE_LEVEL_CODES,
    default: int = 0,
    strip: bool = True,
) -> Column:
    """Map exact text to an integer code; anything else, or null, gives `default`."""
    key = strip_whitespace(text) if strip else text
    expr = None
    for label, code in mapping.items():
        expr = (F if expr is None else expr).when(key == F.lit(label), F.lit(code))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default)).cast("int")


def binary_flag(text: Column, true_value: str) -> Column:
    """1 when the text equals `true_value` exactly (case and spaces matter), else 0."""
    return F.when(text == F.lit(true_value), F.lit(1)).otherwise(F.lit(0)).cast("int")
