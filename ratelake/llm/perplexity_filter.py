"""Text quality as perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over bytes: the
highest order uses counts, lower orders count the different bytes that come
before an n-gram, and three discounts per order move mass to the next lower one.
Counts, contexts and lower orders are Spark tables, split by n-gram and joined
order by order.

Documents that are labelled good and not toxic are trusted. The model learns every byte of
one half of them; the other half, which it must not know, sets the thresholds. The finished
model goes to every worker in parts of bounded size, each with all that is needed for the
bytes after some pairs of bytes. Usually there is one part; text of very many different
n-grams, such as encoded data, makes more, and each part goes over all documents once.

A document is kept if its perplexity is at most its language's threshold: a high
quantile over the trusted documents in that language that were not learned, times a margin.
Languages without such documents, and null, use the threshold of all; if there are none
at all, nothing is kept. Null and empty texts have no perplexity and are not kept. Repeated
rows are scored and returned each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators.group_stats import join_group_table
from ratelake.session import checkpointed, read_table

ORDER = 5
PART_ROWS = 1 << 22
PAIRS = 1 << 16
QUANTILE = 0.99
MARGIN = 1.15
BYTES_AT_ONCE = 1 << 20


def ngrams(text: np.ndarray, order: int) -> np.ndarray:
    """Each byte with the `order` - 1 before it, as one number; a text starts after zeros."""
    padded = np.concatenate([np.zeros(order - 1, np.int64), text.astype(np.int64)])
    numbers = np.zeros(text.size, np.int64)
    for i in range(order):
        numbers = numbers << 8 | padded[i : i + text.size]
    return numbers


def ngram_runs(text: bytes | None) -> Iterator[np.ndarray]:
    """All n-grams of a text, at most `BYTES_AT_ONCE` at a time."""
    data = np.frombuffer(text or b"", np.uint8)
    for start in range(0, data.size, BYTES_AT_ONCE):
        before = min(start, ORDER - 1)
        yield ngrams(data[start - before : start + BYTES_AT_ONCE], ORDER)[before:]


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(group), return_counts=True)
        return pa.RecordBatch.from_pydict({"gram": found, "times": times.astype(np.int64)})

    group, held = [], 0
    for batch in batches:
        for text in batch["text"].cast(pa.binary()):
            for grams in ngram_runs(text.as_py()):
                group.append(grams)
                held += grams.size
                if held >= BYTES_AT_ONCE:
                    yield counted()
                    group, held = [], 0
    if group:
        yield counted()


def discounted(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One order's discounted chances (gram, chance) and what its contexts leave (context, left)."""
    tally = {
        r["times"]: r["grams"]
        for r in counts.where("times <= 4").groupBy("times").agg(F.count("*").alias("grams")).collect()
    }
    n = [max(tally.get(i, 0), 1) for i in range(5)]
    ratio = n[1] / (n[1] + 2 * n[2])
    discounts = [min(max(i - (i + 1) * ratio * n[i + 1] / n[i], 0.1), i - 0.1) for i in (1, 2, 3)]
    discount = F.get(F.array(*map(F.lit, discounts)), F.least("times", F.lit(3)).cast("int") - 1)
    parted = counts.select(
        "gram", F.shiftright("gram", 8).alias("context"), "times", discount.alias("discount")
    )
    contexts = checkpointed(
        parted.groupBy("context").agg(
            F.sum("times").alias("total"), (F.sum("discount") / F.sum("times")).alias("left")
        )
    )
    chances = parted.join(contexts, "context").select(
        "gram", ((F.col("times") - F.col("discount")) / F.col("total")).alias("chance")
    )
    return chances, contexts.select("context", "left")


def kneser_ney(trusted: DataFrame) -> DataFrame:
    """The model as rows (level, gram, value), all of them stored.

    Level n > 0 holds the full chance of each n-gram's last byte, level -n what the
    contexts of order n leave to the next lower order.
    """
    counts = checkpointed(
        trusted.select("text")
        .mapInArrow(count_ngrams, "gram long, times long")
        .groupBy("gram")
        .agg(F.sum("times").alias("times"))
    )
    by_order = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        # Dropping the first byte leaves the lower order's n-gram; each longer one is one way to get there.
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))
        by_order[order] = checkpointed(
            by_order[order + 1].groupBy(shorter.alias("gram")).agg(F.count("*").alias("times"))
        )
    model, lower = None, None
    for order in range(1, ORDER + 1):
        chances, contexts = discounted(by_order[order])
        if lower is None:
            below = F.lit(1 / 256)
            joined = chances.withColumn("context", F.shiftright("gram", 8)).join(contexts, "context")
        else:
            below = F.col("below")
            joined = (
                chances.withColumn("context", F.shiftright("gram", 8))
                .withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1)))
                .join(contexts, "context")
                .join(lower.select(F.col("gram").alias("shorter"), F.col("value").alias("below")), "shorter")
            )
        lower = checkpointed(
            joined.select("gram", (F.col("chance") + F.col("left") * below).alias("value"))
        )
        rows = lower.select(F.lit(order).alias("level"), "gram", "value").union(
            contexts.select(F.lit(-order), "context", "left")
        )
        model = rows if model is None else model.union(rows)
    return model


def pair_before() -> Column:
    """The two bytes before the last one of a model row's n-gram; null if it has fewer."""
    context = F.when(F.col("level") > 0, F.shiftright("gram", 8)).otherwise(F.col("gram"))
    return F.when(F.abs("level") > 2, context.bitwiseAND(F.lit(PAIRS - 1)))


def model_parts(rows: DataFrame) -> list[tuple[int, int]]:
    """Ranges of byte pairs whose rows are about `PART_ROWS` each; together they are all pairs."""
    sizes = rows.groupBy(pair_before().alias("pair")).count().where("pair is not null").toPandas()
    sizes = sizes.sort_values("pair")
    part = sizes["count"].cumsum() // PART_ROWS
    starts = sizes["pair"].astype(int).groupby(part).min().tolist()
    return list(zip([0, *starts[1:]], [*starts[1:], PAIRS]))


class Model:
    """The model's tables, sorted for search: all, or the part for bytes after some pairs of bytes."""

    def __init__(self, rows: pd.DataFrame, first: int = 0, end: int = PAIRS):
        self.first, self.end = first, end
        self.tables = {}
        for level, part in rows.groupby("level"):
            part = part.sort_values("gram")
            self.tables[int(level)] = part["gram"].to_numpy(np.int64), part["value"].to_numpy(np.float32)

    def look_up(self, level: int, grams: np.ndarray, missing: float) -> tuple[np.ndarray, np.ndarray]:
        keys, values = self.tables.get(level, (np.zeros(1, np.int64) - 1, np.zeros(1, np.float32)))
        at = np.minimum(np.searchsorted(keys, grams), keys.size - 1)
        found = keys[at] == grams
        return found, np.where(found, values[at], missing)

    def own(self, grams: np.ndarray) -> np.ndarray:
        """The n-grams that this part is for."""
        pairs = grams >> 8 & PAIRS - 1
        return grams[(pairs >= self.first) & (pairs < self.end)]

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """Natural log of each last byte's chance after the bytes before it."""
        chances, waiting = np.ones(grams.size), np.arange(grams.size)
        for order in range(ORDER, 0, -1):
            own = grams[waiting] & ((1 << 8 * order) - 1)
            found, values = self.look_up(order, own, 1.0)
            chances[waiting[found]] *= values[found]
            waiting, own = waiting[~found], own[~found]
            chances[waiting] *= self.look_up(-order, own >> 8, 1.0)[1]
        chances[waiting] /= 256
        return np.log(chances)


def sum_of_logs(model, text: Column) -> Column:
    """Natural log of a text's chance, as far as this part of the model is for it; null without text."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        filled = [t.as_py() for t in texts.cast(pa.binary())]
        sums, group, owners, held = np.zeros(len(filled)), [], [], 0

        def add() -> None:
            grams, place = np.unique(np.concatenate(group), return_inverse=True)
            owner = np.repeat(owners, [g.size for g in group])
            sums[:] += np.bincount(owner, model.value.log_chances(grams)[place], sums.size)

        for i, data in enumerate(filled):
            for grams in ngram_runs(data):
                group.append(model.value.own(grams))
                owners.append(i)
                held += grams.size
                if held >= BYTES_AT_ONCE:
                    add()
                    group, owners, held = [], [], 0
        if group:
            add()
        return pa.array([total if data else None for total, data in zip(sums, filled)], pa.float64())

    return of(text)


def perplexities(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """doc_id, lang and perplexity per byte of all `docs` under the model `rows`; null without text."""
    passes = []
    for first, end in model_parts(rows):
        own = rows.where(pair_before().isNull() | pair_before().between(first, end - 1))
        part = own.select("level", "gram", F.col("value").cast("float")).toPandas()
        model = docs.sparkSession.sparkContext.broadcast(Model(part, first, end))
        scored = docs.select(
            "doc_id",
            "lang",
            F.octet_length("text").alias("size"),
            F.xxhash64("doc_id", "text").alias("key"),
            sum_of_logs(model, F.col("text")).alias("logs"),
        )
        passes.append(checkpointed(scored))
        model.destroy()
    scored = passes[0]
    if len(passes) > 1:
        # Equal rows have one key and equal sums, so the mean times the passes is the sum of one.
        total = (F.avg("logs") * len(passes)).alias("logs")
        scored = scored.drop("logs").join(reduce(DataFrame.union, passes).groupBy("key").agg(total), "key")
        scored = checkpointed(scored)
    return scored.select("doc_id", "lang", F.exp(-F.col("logs") / F.col("size")).alias("perplexity"))


def spread(*columns: Column | str) -> Column:
    """A number from 0 to 1 that depends on the columns' values only."""
    return F.xxhash64(*columns) / F.lit(2.0**64) + 0.5


def filter_by_perplexity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity, threshold and verdict for each of `docs` (doc_id, text, lang).

    `labels` (doc_id, quality, toxic) name the trusted documents.
    """
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct()
    learned = spread("doc_id", F.lit("trusted")) < 0.5
    # Hashing the few ids spares a sort of the texts.
    trusted = docs.select("doc_id", "text").where(learned).join(good.hint("shuffle_hash"), "doc_id", "left_semi")
    scored = perplexities(docs, kneser_ney(trusted))
    judged = scored.join(good, "doc_id", "left_semi").where(~learned)
    high = (F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN).alias("threshold")
    by_language = judged.where("lang is not null").groupBy("lang").agg(high)
    overall = judged.agg(high).first()["threshold"]
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"))
    return join_group_table(scored, by_language, ["lang"]).select(
        "doc_id",
        "lang",
        "perplexity",
        threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"),
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every document."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return filter_by_perplexity(docs, labels)
