"""Distributed profiles of a table: size and schema, numeric summaries, histograms,
correlation matrices, box statistics and approximate quantiles.

Every profile is an aggregate: executors combine partial states and only a handful
of scalars (counts, bounds) ever reach the driver, where they parameterise the
next pass. Nothing gathers the rows of a column in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.group_stats import join_group_table
from ratelake.operators.ranks import MAX_DISTINCT, exact_percentiles, has_few_values, value_ranks

QUARTILE_LABELS = [("25%", 0.25), ("50%", 0.5), ("75%", 0.75)]


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, SQL type, row and column counts."""
    cols = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        F.inline(F.array(*cols)), F.col("n_rows"), F.lit(len(cols)).alias("n_columns")
    )


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """count, null_count, mean, std, min, 25%, 50%, 75%, max of one numeric column.

    Quantile q is the sorted value at 0-based index floor((n - 1) q + 0.5). A first
    aggregate gives n; the second selects each index exactly with `percentile_disc`
    at (index + 0.5) / n, which exact rank selection needs no sort of the column. Columns
    with more distinct values than a task can hold are ranked over all tasks instead.
    """
    x = F.col(column)
    first = df.agg(
        F.count(x).alias("count"),
        F.count_if(x.isNull()).alias("null_count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.approx_count_distinct(x).alias("n_distinct"),
    )
    summary = first.first().asDict()
    n = summary["count"]
    few = summary["n_distinct"] * 1.2 <= MAX_DISTINCT
    quantiles = []
    for label, q in QUARTILE_LABELS:
        if n:
            idx = math.floor((n - 1) * q + 0.5)
            p = (idx + 0.5) / n
            if few:
                expr = F.expr(f"percentile_disc({p!r}) WITHIN GROUP (ORDER BY `{column}`)")
            else:
                expr = F.max(F.when(F.lit(idx).between(F.col("first"), F.col("last")), x))
        else:
            expr = F.lit(None).cast("double")
        quantiles.append(expr.alias(label))
    second = (df if few else value_ranks(df, column)).agg(*quantiles)
    order = ["count", "null_count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    values = {
        s: F.lit(summary[s]).cast("double") if s in summary else F.col(f"`{s}`").cast("double")
        for s in order
    }
    pairs = [F.struct(F.lit(s).alias("statistic"), values[s].alias("value")) for s in order]
    return second.select(F.inline(F.array(*pairs)))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over the observed range; empty bins count 0.

    Bin of x: min(bins, floor(bins (x - lo) / (hi - lo)) + 1), so bins are closed on
    the left and the last one on both sides. A constant column is widened by 0.5.
    """
    x = F.col(column).cast("double")
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    spark = df.sparkSession
    if lo is None:
        empty = spark.range(1, bins + 1).select(
            F.col("id").cast("int").alias("bin"),
            F.lit(None).cast("double").alias("bin_lo"),
            F.lit(None).cast("double").alias("bin_hi"),
            F.lit(0).cast("long").alias("count"),
        )
        return empty
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    bin_of = F.least(F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / F.lit(hi - lo)) + 1, F.lit(bins))
    counts = (
        df.where(x.isNotNull())
        .groupBy(bin_of.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # At most `bins` rows on either side: the join is between two tiny tables.
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    joined = frame.join(F.broadcast(counts), on="bin", how="left")
    return joined.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, diagonal included, in one pass.

    Rows with a null in any column are dropped first (not pair by pair). A constant
    column or fewer than two rows give null instead of a division error.
    """
    cols = list(columns)
    complete = df.where(F.lit(True) if not cols else _all_present(cols))
    aggs = [F.stddev_samp(F.col(c).cast("double")).alias(f"sd_{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(
                F.covar_samp(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(
                    f"cov_{i}_{j}"
                )
            )
    sums = complete.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo_i, hi_j = min(i, j), max(i, j)
            denom = F.col(f"sd_{i}") * F.col(f"sd_{j}")
            corr = F.try_divide(F.col(f"cov_{lo_i}_{hi_j}"), denom)
            if i == j:
                corr = F.when(corr.isNotNull(), F.lit(1.0))
            else:
                # Clamp rounding overshoot; least/greatest skip nulls, so guard them.
                corr = F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr")))
    return sums.select(F.inline(F.array(*pairs)))


def _all_present(cols: Sequence[str]):
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def _quartiles(rows: DataFrame, group: str, column: str) -> DataFrame:
    """Per group: n, q1, median, q3 (exact, linear interpolation) and the fences
    1.5 IQR beyond the box. One aggregate is enough if a task can hold one count per
    distinct value, as with ratings; else the values are ranked over all tasks."""
    x = F.col(column)
    shares = [0.25, 0.5, 0.75]
    if has_few_values(rows, group, column):
        quart = rows.groupBy(group).agg(
            F.count(F.lit(1)).alias("n"), F.percentile(x, F.array(*map(F.lit, shares))).alias("_q")
        )
    else:
        quart = exact_percentiles(rows, column, shares, [group]).withColumnRenamed("values", "_q")
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    return quart.select(
        group,
        "n",
        q1.alias("q1"),
        F.col("_q")[1].alias("median"),
        q3.alias("q3"),
        (q1 - 1.5 * (q3 - q1)).alias("_lo_fence"),
        (q3 + 1.5 * (q3 - q1)).alias("_hi_fence"),
    )


def _box_rows(df: DataFrame, group: str, column: str) -> DataFrame:
    return df.where(F.col(group).isNotNull() & F.col(column).isNotNull())


def box_stats(df: DataFrame, group: str, column: str) -> DataFrame:
    """Per group: n, quartiles, whiskers and outlier count.

    Whiskers are the most extreme values within 1.5 IQR of the box, never inside
    it. A value lies beyond a whisker exactly when it lies beyond the fence, so
    whiskers and outliers come from one pass over the rows joined to their
    group's quartiles.
    """
    x = F.col(column)
    rows = _box_rows(df, group, column).select(group, column)
    fenced = join_group_table(rows, _quartiles(rows, group, column), [group])
    whiskers = fenced.groupBy(group).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(x >= F.col("_lo_fence"), x)).alias("_lo"),
        F.max(F.when(x <= F.col("_hi_fence"), x)).alias("_hi"),
        F.count_if((x < F.col("_lo_fence")) | (x > F.col("_hi_fence"))).alias("n_outliers"),
    )
    return whiskers.select(
        group,
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("_lo"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("_hi"), F.col("q3")).alias("whisker_hi"),
        "n_outliers",
    )


def box_outliers(df: DataFrame, group: str, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose value lies outside the whiskers of their group (see `box_stats`)."""
    x = F.col(column)
    rows = _box_rows(df, group, column)
    fences = _quartiles(rows.select(group, column), group, column).select(
        group, "_lo_fence", "_hi_fence"
    )
    flagged = join_group_table(rows, fences, [group])
    return flagged.where((x < F.col("_lo_fence")) | (x > F.col("_hi_fence"))).select(
        *keep, group, column
    )


def approx_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], rank_error: float = 0.001
) -> DataFrame:
    """Quantiles within `rank_error` n ranks, from a mergeable sketch (no sort).

    Each value returned is one of the column's values and they rise with q.
    """
    accuracy = max(1, int(math.ceil(1.0 / rank_error)))
    probs = [float(p) for p in probabilities]
    x = F.col(column).cast("double")
    sketch = df.where(x.isNotNull()).agg(
        F.percentile_approx(x, F.array(*[F.lit(p) for p in probs]), accuracy).alias("v")
    )
    # No values: the sketch is null, and every quantile is null.
    values = F.coalesce(F.col("v"), F.array(*[F.lit(None).cast("double") for _ in probs]))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), values.alias("value"))
    return sketch.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value")
    )
