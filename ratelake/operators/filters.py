"""Row filters shared by batch jobs and streams; all are plain predicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NICHE_MIN_RATING = 4.5


def niche_condition(min_rating: float = NICHE_MIN_RATING) -> Column:
    """Gluten-free and rated at least `min_rating`; a null in either fails."""
    return (F.col("is_gluten_free") == 1) & (F.col("avg_rating") >= F.lit(min_rating))


def niche_filter(df: DataFrame, min_rating: float = NICHE_MIN_RATING) -> DataFrame:
    """Gluten-free listings rated `min_rating` or more. Works on batches and streams."""
    return df.where(F.coalesce(niche_condition(min_rating), F.lit(False)))


def is_rated() -> Column:
    """Whether a listing has a rating; an imputed one is 0."""
    return F.coalesce(F.col("avg_rating") > 0, F.lit(False))


def rated_filter(df: DataFrame) -> DataFrame:
    """Drop unrated listings."""
    return df.where(is_rated())


def count_by_key(df: DataFrame, key: str = "country") -> DataFrame:
    """Rows per distinct key value; null is one group. Partial counts combine map-side."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
