"""Dead-letter split: rows missing a critical column are quarantined, not dropped.

Validity is one boolean expression over a row, so the valid and rejected sides are
two filters of the same scan and together hold every input row exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.numbers import is_number
from ratelake.schemas import CRITICAL_COLUMNS, NUMERIC_TEXT_COLUMNS


def is_valid(
    critical: Sequence[str] = CRITICAL_COLUMNS,
    numeric: Sequence[str] = NUMERIC_TEXT_COLUMNS,
) -> Column:
    """True when no critical column is missing.

    A numeric text column counts as missing unless its text is a number; other
    columns are missing only when null (empty and padded strings are present).
    """
    checks = [is_number(F.col(c)) if c in numeric else F.col(c).isNotNull() for c in critical]
    cond = checks[0]
    for c in checks[1:]:
        cond = cond & c
    return cond


def dlq_valid(rows: DataFrame, critical: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Rows with every critical column present, unchanged."""
    return rows.where(is_valid(critical))


def dlq_rejected(rows: DataFrame, critical: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """The exact complement of `dlq_valid`, unchanged, for the dead-letter audit."""
    return rows.where(~is_valid(critical))


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with no null in any of `columns` (NaN counts as a value)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
