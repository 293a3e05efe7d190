"""The number rule for text cells.

A cell is a number when, without surrounding spaces, it is a plain decimal numeral:
an optional sign, digits, an optional fraction and an optional exponent. Anything
else ('4,5', '1,204', 'n/a', '', 'NaN', 'north') reads as null. Parsing is built
from JVM expressions only, so it stays inside whole-stage code generation and never
raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_number(text: Column) -> Column:
    """The cell's value as a double, or null when it is not a decimal numeral."""
    stripped = F.trim(text)
    return F.when(stripped.rlike(DECIMAL_NUMERAL), stripped.try_cast("double"))


def is_number(text: Column) -> Column:
    """True when the cell is a decimal numeral; false for null and any other text."""
    return F.coalesce(F.trim(text).rlike(DECIMAL_NUMERAL), F.lit(False))


def truncate_to_int(value: Column) -> Column:
    """Truncate a double toward zero into a 32-bit integer (null when out of range)."""
    return value.try_cast("int")
