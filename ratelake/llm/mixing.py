"""Mixing sources to target weights along a time-varying curriculum.

Each source gets a share of all words by weight, never more than `MOST_EPOCHS`
times what it has; what that frees goes to the others by weight. A source's
documents are then taken whole, once more or once less than its ratio of target
to size, so that the words taken come within one short document of the target.

Every source also has a schedule: its weight over training time, a straight line.
The integral of the schedule is the source's cumulative word demand. A source's
taken words stand in a row: its documents in a shuffled order, once for each time
that all are taken, then those taken once more. The moment at which the demand
reaches the middle of a copy is its training position. Sorting by position gives
the training order. A rerun gives the same mix.

Sizes are counts of words (runs of anything but ASCII white space). A null text
has size 0, a null source is a source of its own, equal rows are taken
separately. No step holds a source in one task: only tables of distinct sources,
of distinct document sizes per source and of word sums per part of a source's order
are gathered.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.session import checkpointed, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
SLICES = 64  # parts of a group of equally long documents of one source
RANGE_BITS = 12  # a source's order is summed in 2^12 parts, then within each
# Weight at the start and end of training relative to the mean, by the same order as WEIGHTS.
SCHEDULES = ((0.5, 1.5), (1.0, 1.0), (1.5, 0.5))


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target, start_rate, end_rate) from rows (source, size, docs).

    Sources take weights and schedules in turn, ordered by name with null last.
    Capped shares have a closed form: sorted by cap / weight, the sources before
    some point get their cap and the rest share what is left by weight.
    """
    totals = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("docs")).cast("long").alias("source_size")
    )
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    pick = lambda values: F.get(F.array(*map(F.lit, values)), F.col("turn"))
    weighed = totals.withColumn("turn", turn).select(
        "source",
        "source_size",
        pick(WEIGHTS).cast("double").alias("weight"),
        (F.col("source_size") * MOST_EPOCHS).cast("double").alias("cap"),
        pick([s[0] for s in SCHEDULES]).alias("start_rate"),
        pick([s[1] for s in SCHEDULES]).alias("end_rate"),
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onwards)
    # The highest level that its own source can take is the share per unit of weight.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    share = F.max(fits).over(everything)
    return (
        weighed.withColumn("level", level)
        .withColumn("share", share)
        .withColumn("target", F.least("cap", F.coalesce("share", F.lit(0.0)) * F.col("weight")))
        .drop("level", "share", "cap", "weight")
    )


def extra_copies(sizes: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size one source takes once more than the others.

    Sizes come in falling order. Each takes the number of documents that brings
    the words so far closest to the wanted part, so the last error is at most half
    of the smallest document.
    """
    sizes = sizes.sort_values("size", ascending=False)
    owed, extra = 0.0, []
    for size, docs, part in zip(sizes["size"], sizes["docs"], sizes["part"]):
        owed += part * size * docs
        taken = min(docs, max(0, round(owed / size))) if size else 0
        owed -= taken * size
        extra.append(taken)
    return sizes.assign(extra=extra).drop(columns=["docs", "part"])


def mix_sources(docs: DataFrame) -> DataFrame:
    """Decide how often each document is taken and when.

    `docs` needs the columns doc_id, source and size. Adds source_size and target
    (of the document's source), copies, taken (copies x size) and positions, an
    array of `copies` moments between 0 and 1. Input columns of these names are
    replaced, all others stay.
    """
    docs = docs.drop("source_size", "target", "copies", "taken", "positions")
    # A key that is never null lets one shuffle serve the ranking and the join.
    key = F.when(F.col("source").isNotNull(), F.concat(F.lit("="), "source")).otherwise("")
    # Which documents are taken once more must not depend on their place in the order.
    place, pick = (F.xxhash64("doc_id", F.lit(use)) for use in ("order", "extra"))
    docs = docs.withColumns({"_key": key, "_place": place, "_pick": pick})
    docs = docs.withColumn("_slice", F.pmod("_pick", F.lit(SLICES)))
    slices = docs.groupBy("_key", "source", "size", "_slice").agg(F.count("*").alias("docs"))
    sizes = slices.groupBy("_key", "source", "size").agg(F.sum("docs").alias("docs"))
    targets = source_targets(sizes).withColumn(
        "ratio", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )
    targets = targets.select(
        key.alias("_key"),
        "source_size",
        "target",
        "start_rate",
        "end_rate",
        F.floor(F.col("ratio") + 1e-12).cast("int").alias("epochs"),
        F.greatest(F.col("ratio") - F.floor(F.col("ratio") + 1e-12), F.lit(0.0)).alias("part"),
    )
    plan = sizes.drop("source").join(targets, "_key")
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in plan.drop("docs", "part").schema]
    plan = plan.groupBy("_key").applyInPandas(extra_copies, ", ".join([*fields, "extra long"]))
    # The first slices of a size are taken once more as a whole, one in part, the others not.
    earlier = Window.partitionBy("_key", "size").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("extra") - F.coalesce("_earlier", F.lit(0))
    plan = checkpointed(
        slices.drop("source")
        .withColumn("_earlier", F.sum("docs").over(earlier))
        .join(plan, ["_key", "size"])
        .withColumn("extra", F.greatest(F.lit(0), F.least("docs", left)))
        .drop("docs", "_earlier")
    )

    rank = F.row_number().over(Window.partitionBy("_key", "size", "_slice").orderBy("_pick", "doc_id"))
    chosen = (
        docs.withColumn("_rank", rank)
        .join(plan, ["_key", "size", "_slice"])
        .withColumn("_more", (F.col("_rank") <= F.col("extra")).cast("int"))
        .withColumn("copies", F.col("epochs") + F.col("_more"))
    )
    return (
        with_words_before(chosen)
        .withColumn("taken", (F.col("copies") * F.col("size")).cast("long"))
        .withColumn("positions", training_positions())
        .select(*[c for c in docs.columns if c not in ("_key", "_place", "_pick", "_slice")],
                "source_size", "target", "copies", "taken", "positions")
    )


def with_words_before(chosen: DataFrame) -> DataFrame:
    """Add the words that precede each document in its source's order.

    `_before` counts all documents, `_more_before` those taken once more, and
    `_more_words` is the source's number of the latter. Sums per part of the order
    come first, so that a task only adds up the documents of one part.
    """
    more = F.col("size") * F.col("_more")
    chosen = chosen.withColumn("_range", F.shiftright("_place", 64 - RANGE_BITS))
    sums = chosen.groupBy("_key", "_range").agg(F.sum("size").alias("all"), F.sum(more).alias("more"))
    source = Window.partitionBy("_key")
    earlier = source.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "_key",
        "_range",
        F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("_start"),
        F.coalesce(F.sum("more").over(earlier), F.lit(0)).alias("_more_start"),
        F.sum("more").over(source).alias("_more_words"),
    )
    within = (
        Window.partitionBy("_key", "_range")
        .orderBy("_place", "doc_id", "size", "_more")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chosen.withColumns({"_through": F.sum("size").over(within), "_more_through": F.sum(more).over(within)})
        .join(starts, ["_key", "_range"])
        .withColumn("_before", F.col("_start") + F.col("_through") - F.col("size"))
        .withColumn("_more_before", F.col("_more_start") + F.col("_more_through") - more)
    )


def training_positions() -> Column:
    """When the source's demand reaches the middle of each copy of the document.

    A source whose weight runs from a to b asks for a t + (b - a) t^2 / 2 of its
    words by time t; this solves for t.
    """
    a, b = F.col("start_rate"), F.col("end_rate")
    moment = lambda q: 2 * q / (a + F.sqrt(a * a + 2 * (b - a) * q))
    words = F.col("epochs") * F.col("source_size") + F.col("_more_words")

    def position(copy: Column) -> Column:
        before = F.when(copy < F.col("epochs"), F.col("_before")).otherwise(F.col("_more_before"))
        middle = copy * F.col("source_size") + before + F.col("size") / 2
        return moment(F.coalesce(F.try_divide(middle, words), F.lit(0.0)) * (a + b) / 2)

    return F.when(
        F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), position)
    ).otherwise(F.array().cast("array<double>"))


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add `size`, the number of words of `text`."""
    return docs.withColumn(
        "size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per taken copy, with its `position`, range-partitioned and sorted by it."""
    taken = mixed.withColumn("position", F.explode("positions"))
    return taken.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, columns unchanged."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    sized = with_sizes(rows).drop("text")
    return in_training_order(mix_sources(sized)).select("_row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, sorted by its first training position."""
    docs = with_sizes(read_table(spark, data_dir, "documents")).select("doc_id", "source", "size")
    mixed = mix_sources(checkpointed(docs)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        F.get("positions", F.lit(0)).alias("position"),
        "positions",
    )
    return mixed.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
