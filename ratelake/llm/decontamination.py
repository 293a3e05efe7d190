"""Benchmark items inside training documents, also edited copies of them.

Rare word n-grams of the benchmark items are seeds. A document passage is aligned
with an item only if they share a seed; a local alignment (Smith-Waterman over
words) then scores the copy, so that changed, added or missing words lower the
score without hiding it. A score of 1 is the whole item word for word.

Documents are scanned once. A bitmap of fixed size, sent to all workers, tells
which word n-grams may be seeds; only passages around those leave the scan, and
an exact join with the seed table follows. No document is too frequent to be
found: rarity is judged by the words of the benchmark alone.

Words are compared without case (A-Z) and ASCII punctuation. Null and empty texts
match nothing, nor do items of fewer than `SEED_WORDS` words.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.bitmaps import fill_bitmap, is_set
from ratelake.session import checkpointed, read_table

SEED_WORDS = 3
COMMON_SHARE = 0.05
LEAST_SCORE = 0.5
MISMATCH, GAP = 0.5, 0.5
BITMAP_BITS = 27

PLAIN = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
PUNCTUATION = string.punctuation.encode()
STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 1], np.uint64)


def plain_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(PLAIN, PUNCTUATION).split()


def word_numbers(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def seed_numbers(words: np.ndarray) -> np.ndarray:
    """A number for each run of `SEED_WORDS` words."""
    runs = max(0, words.size - SEED_WORDS + 1)
    mixed = sum((words[i : i + runs] * step for i, step in enumerate(STEPS)), np.uint64(0))
    mixed = np.atleast_1d(mixed)[:runs]
    return mixed ^ (mixed >> np.uint64(29))


def item_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        words = [word_numbers(plain_words(t)).view(np.int64) for t in frame["text"]]
        yield pd.DataFrame({"item_id": frame["item_id"], "words": words})


def rare_seeds(common: np.ndarray) -> Callable:
    """Each item's seeds: runs with a word that isn't common, or all runs if there are none."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, seeds = [], []
            for item, words in zip(frame["item_id"], frame["words"]):
                words = np.asarray(words, np.int64)
                found = seed_numbers(words.view(np.uint64))
                rare = ~np.isin(words, common)
                holds = np.zeros(found.size, bool)
                for i in range(SEED_WORDS):
                    holds |= rare[i : i + found.size]
                found = np.unique(found[holds] if holds.any() else found).view(np.int64)
                ids += [item] * found.size
                seeds.append(found)
            yield pd.DataFrame(
                {"item_id": ids, "seed": np.concatenate([*seeds, np.empty(0, np.int64)])}
            ).astype({"seed": "int64"})

    return run


def passages_with_seeds(bitmap, longest_item: int) -> Callable:
    """Passages around possible seeds: as far as the longest item could reach from them."""

    def passages(words: list[bytes]) -> Iterator[tuple[int, bytes, np.ndarray]]:
        seeds = seed_numbers(word_numbers(words))
        bit = seeds >> np.uint64(64 - BITMAP_BITS)
        hits = np.flatnonzero(is_set(bitmap.value, bit))
        for near in np.split(hits, np.flatnonzero(np.diff(hits) > longest_item) + 1):
            if near.size:
                start = max(0, near[0] - longest_item)
                end = near[-1] + SEED_WORDS + longest_item
                yield start, b" ".join(words[start:end]), np.unique(seeds[near]).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"].cast(pa.binary())):
                rows += [(at, *p) for p in passages(plain_words(text.as_py()))]
            at, start, words, seeds = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_key"].take(pa.array(at, pa.int64())),
                    batch["doc_id"].take(pa.array(at, pa.int64())),
                    pa.array(start, pa.int64()),
                    pa.array(words, pa.binary()).cast(pa.string()),
                    pa.array(seeds, pa.list_(pa.int64())),
                ],
                ["doc_key", "doc_id", "start", "passage", "seeds"],
            )

    return run


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment: its score over the item's length, and the place after its last word."""
    slope = GAP * np.arange(passage.size + 1)
    scores, best, end = np.zeros(passage.size + 1), 0.0, 0
    for word in item:
        same = np.where(passage == word, 1.0, -MISMATCH)
        row = np.maximum(scores - GAP, 0)
        row[1:] = np.maximum(row[1:], scores[:-1] + same)
        scores = np.maximum.accumulate(row + slope) - slope  # gaps within the row
        if scores.max() > best:
            best, end = scores.max(), int(scores.argmax())
    return best / max(item.size, 1), end


def score_passages(least_score: float) -> Callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                words = row.passage.encode().split()
                passage, item = word_numbers(words), np.asarray(row.words, np.int64).view(np.uint64)
                score, end = align(item, passage)
                if score >= least_score:
                    start = end - align(item[::-1], passage[:end][::-1])[1]
                    text = b" ".join(words[start:end]).decode()
                    found.append(
                        (row.doc_key, row.doc_id, row.item_id, score, row.start + start, row.start + end, text)
                    )
            yield pd.DataFrame(
                found,
                columns=["doc_key", "doc_id", "item_id", "score", "first_word", "end_word", "copy"],
            )

    return run


def with_key(docs: DataFrame) -> DataFrame:
    """Add `doc_key`, which tells documents apart even where ids are null or repeat."""
    return docs.withColumn("doc_key", F.xxhash64("doc_id", "text"))


def benchmark_copies(
    docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE
) -> DataFrame:
    """One row per document and benchmark item that it holds a copy of.

    Columns: doc_key, doc_id, item_id, score, the copy's place in the document's
    words (first_word, end_word) and its words as compared. `docs` needs doc_id and
    text, `items` item_id and text.
    """
    spark = docs.sparkSession
    item_type, doc_type = items.schema["item_id"].dataType, docs.schema["doc_id"].dataType
    words = checkpointed(
        items.select("item_id", F.col("text").cast("binary"))
        .mapInPandas(item_words, f"item_id {item_type.simpleString()}, words array<long>")
        .where(F.size("words") >= SEED_WORDS)
    )
    total, longest = words.agg(F.count("*"), F.max(F.size("words"))).first()
    # At most (mean item length / COMMON_SHARE) words can be common.
    common = (
        words.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
        .where(F.col("count") > max(2, COMMON_SHARE * total))
        .toPandas()["word"]
        .to_numpy(np.int64)
    )
    seeds = checkpointed(
        words.mapInPandas(rare_seeds(common), f"item_id {item_type.simpleString()}, seed long")
    )
    bitmap = spark.sparkContext.broadcast(
        fill_bitmap(
            seeds.select(F.shiftrightunsigned("seed", 64 - BITMAP_BITS).alias("bit")), BITMAP_BITS
        )
    )
    passages = checkpointed(
        with_key(docs.select("doc_id", "text")).mapInArrow(
            passages_with_seeds(bitmap, longest or 0),
            f"doc_key long, doc_id {doc_type.simpleString()}, start long, passage string, seeds array<long>",
        )
    )
    place = ["doc_key", "start"]
    pairs = (
        passages.select(*place, F.explode("seeds").alias("seed"))
        .join(seeds, "seed")
        .select(*place, "item_id")
        .distinct()
    )
    scored = (
        pairs.join(passages.drop("seeds").dropDuplicates(place), place)
        .join(words, "item_id")
        .mapInPandas(
            score_passages(least_score),
            f"doc_key long, doc_id {doc_type.simpleString()}, item_id {item_type.simpleString()}, "
            "score double, first_word long, end_word long, copy string",
        )
    )
    best = F.max_by(
        F.struct("doc_id", "score", "first_word", "end_word", "copy"), F.struct("score", -F.col("first_word"))
    )
    return scored.groupBy("doc_key", "item_id").agg(best.alias("best")).select(
        "doc_key", "best.doc_id", "item_id", "best.score", "best.first_word", "best.end_word", "best.copy"
    )


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item."""
    held = benchmark_copies(docs, items).select("doc_key").distinct()
    return with_key(docs).join(held, "doc_key", "left_anti").select(*docs.columns)


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of benchmark items in the documents."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return benchmark_copies(docs, items).drop("doc_key")
