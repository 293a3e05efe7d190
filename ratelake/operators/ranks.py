"""Exact order statistics of columns with any number of distinct values.

`percentile` keeps every distinct value of a group in one task's memory, which suits
ratings but not prices or coordinates. Here the distinct values are counted, sorted
into ranges over all tasks, and their counts added up: within each range first, then
one sum per range over all. A group may span many ranges, so none is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.operators.group_stats import join_group_table
from ratelake.session import checkpointed

# Up to so many distinct values one task can hold.
MAX_DISTINCT = 1_000_000


def has_few_values(rows: DataFrame, *columns: str) -> bool:
    """Whether the columns' distinct combinations fit into one task, by a sketch's estimate."""
    estimate = rows.agg(F.approx_count_distinct(F.struct(*columns))).first()[0]
    return estimate * 1.2 <= MAX_DISTINCT


def value_ranks(rows: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Each distinct value of a group with the 0-based ranks `first` to `last` that it holds.

    Nulls in `column` or in a key take no part.
    """
    order = [*keys, column]
    counts = rows.dropna(subset=order).groupBy(*order).agg(F.count(F.lit(1)).alias("_n"))
    ranges = checkpointed(counts.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(*keys, "_range").agg(F.sum("_n").alias("_sum"))
    earlier = sums.select(*keys, "_range", F.sum("_sum").over(before.partitionBy(*keys).orderBy("_range")).alias("_earlier"))
    within = F.sum("_n").over(before.partitionBy("_range", *keys).orderBy(column))
    placed = join_group_table(ranges.withColumn("_within", within), earlier, [*keys, "_range"])
    first = F.coalesce("_earlier", F.lit(0)) + F.coalesce("_within", F.lit(0))
    return placed.select(*order, first.alias("first"), (first + F.col("_n") - 1).alias("last"))


def exact_percentiles(
    rows: DataFrame, column: str, shares: Sequence[float], keys: Sequence[str] = ()
) -> DataFrame:
    """Per group its number of rows `n` and `values`, the percentiles at `shares`, linearly
    interpolated as `percentile` does."""
    ranked = value_ranks(rows, column, keys)
    sizes = ranked.groupBy(*keys).agg((F.max("last") + 1).alias("n"))
    if keys:
        ranked = join_group_table(ranked, sizes, keys)
    else:
        ranked = ranked.withColumn("n", F.lit(sizes.first()["n"]))
    holds = lambda rank: (F.col("first") <= rank) & (rank <= F.col("last"))
    found, values = [], []
    for i, share in enumerate(shares):
        place = (F.col("n") - 1) * F.lit(float(share))
        below, above = F.max(F.when(holds(F.floor(place)), F.col(column))), F.max(F.when(holds(F.ceil(place)), F.col(column)))
        found += [below.alias(f"_below_{i}"), above.alias(f"_above_{i}")]
        lower, upper = F.col(f"_below_{i}"), F.col(f"_above_{i}")
        between = (F.ceil(place) - place) * lower + (place - F.floor(place)) * upper
        values.append(F.when(lower == upper, lower).otherwise(between).cast("double"))
    return ranked.groupBy(*keys, "n").agg(*found).select(*keys, "n", F.array(*values).alias("values"))
