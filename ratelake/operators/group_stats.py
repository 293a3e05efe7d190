"""Per-group mean attached to every row, without a window over a hot group.

A window partitioned by city sends every row of one city to one task; a city that
holds a tenth of all rows (or the null city) would then be a single huge task.
Instead the mean is computed with a grouped aggregate, which combines partial sums
map-side so no group is ever gathered in one place, and the small per-group table
is joined back on the key with null-safe equality (null keys form one group).

The join side is broadcast only after its row count is known to be under a bound;
beyond it the join is a shuffled hash join on the key, where adaptive execution
splits the partitions of hot keys (skew join) instead of loading one task with
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.session import checkpointed

# Largest group table broadcast to every task: rows and approximate bytes.
MAX_BROADCAST_GROUPS = 500_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def group_means(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """One row per distinct key tuple (null is a key) with the mean of `value`."""
    return df.groupBy(*keys).agg(F.avg(value).alias(out))


def attach_group_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str,
    max_broadcast_groups: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Add column `out`: the mean of `value` over all rows sharing the row's keys."""
    return join_group_table(df, group_means(df, keys, value, out), keys, max_broadcast_groups)


def attach_mean_of_others(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Add column `out`: the mean of `value` over all other rows sharing the row's keys.

    From each group's sum and count, so the row's own value can be taken out again. A row
    without others gets 0, as missing numbers do everywhere.
    """
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    joined = join_group_table(df, sums, keys)
    others = F.try_divide(F.col("_sum") - F.col(value), F.col("_n") - 1)
    return joined.withColumn(out, F.coalesce(others, F.lit(0.0))).drop("_sum", "_n")


def join_group_table(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    max_broadcast_groups: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Join a per-group table (one row per key tuple) onto every row of `df`.

    Keys match null-safely. The table is materialised in the checkpoint folder and
    broadcast only when its row count is within `max_broadcast_groups` and its
    size (text bytes plus 8 bytes per other value) within `MAX_BROADCAST_BYTES`.
    """
    table = checkpointed(table)
    others = [c for c in table.columns if c not in keys]
    renamed = table.select(
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)], *others
    )
    n_rows, n_bytes = table_size(table)
    if n_rows <= max_broadcast_groups and n_bytes <= MAX_BROADCAST_BYTES:
        renamed = F.broadcast(renamed)
    else:
        # Both sides shuffle on the key; the per-group side is hashed per task and
        # adaptive execution splits the partitions of hot keys on the row side.
        renamed = renamed.hint("shuffle_hash")
    cond = [df[k].eqNullSafe(renamed[f"__key_{i}"]) for i, k in enumerate(keys)]
    joined = df.join(renamed, on=cond, how="left")
    return joined.drop(*[f"__key_{i}" for i in range(len(keys))])


def table_size(table: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of a table in one aggregate: the UTF-8 length of
    text and binary values plus 8 bytes for every other value."""
    widths = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        if f.dataType.simpleString() in ("string", "binary")
        else F.lit(8)
        for f in table.schema.fields
    ]
    row_bytes = widths[0]
    for w in widths[1:]:
        row_bytes = row_bytes + w
    n, size = table.agg(F.count(F.lit(1)), F.sum(row_bytes.cast("long"))).first()
    return int(n), int(size or 0)
