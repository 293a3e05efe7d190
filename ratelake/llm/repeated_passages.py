"""Passages of at least `LEAST_WORDS` words that stand in more than one document.

A sparse suffix array over all texts: of all suffixes, only those at minimisers stay.
A place is a minimiser if the hash of the `KEY_WORDS` words from there is the
smallest in some run of `REACH` places, so any two equal passages of `LEAST_WORDS`
words share one, at the same place. Suffixes whose first words are unique in the
corpus go early, by means of a bitmap of fixed size. The others are sorted by
their words, once to the right and once to the left; neighbours are compared and
their match is extended both ways. As minimisers are at most `REACH` places apart, each needs to look
only that far; a longer passage is the union of what its minimisers find.

Copies with the same surroundings are counted, not compared, so a passage in a
third of all documents is one entry of the sorted table.

Words are runs of anything but ASCII white space and must be equal. Repeats within
one document don't count, nor do repeated rows. Null, empty and short texts hold
no passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.bitmaps import fill_bitmap, is_set
from ratelake.session import read_table

LEAST_WORDS = 50
KEY_WORDS = 16  # a power of two
REACH = LEAST_WORDS - KEY_WORDS + 1
BITMAP_BITS = 27


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest (`pick`) of each run of `width` values, by doubling."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = pick(values[:-step], values[step:])
        reached += step
    return values


def minimisers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and keys of a text's minimisers; `words` are 64-bit numbers."""
    if words.size < LEAST_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    keys, width = words, 1
    while width < KEY_WORDS:
        keys = keys[:-width] * np.uint64(0x9E3779B97F4A7C15) + keys[width:]
        keys = keys ^ (keys >> np.uint64(32))
        width *= 2
    least = sliding(np.minimum, keys, REACH)
    edge = np.zeros(REACH - 1, np.uint64)
    # A key is the least of some run if it equals the largest of the minima around it.
    around = sliding(np.maximum, np.concatenate([edge, least, edge]), REACH)
    places = np.flatnonzero(keys == around)
    return places, keys[places]


def word_numbers(text: bytes | None) -> np.ndarray:
    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def suffix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [np.unique(minimisers(word_numbers(t.as_py()))[1]) for t in batch["text"]]
        rows = np.repeat(np.arange(len(keys)), [k.size for k in keys])
        found = np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), batch["doc_key"].take(pa.array(rows))], ["key", "doc_key"]
        )


def suffixes(bitmap) -> Callable:
    """The suffixes whose key may repeat, with the words around: left ones nearest first.

    The right ones start after the words of the key, which equal keys have in common.
    Words are numbers of three bytes here, 0 beyond either end of the text. Two
    different words are taken for one once in eight million comparisons.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                yield of_rows(batch.slice(start, 256))

    def of_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, at, found, left, right = [], [], [], [], []
        for row, text in enumerate(batch["text"]):
            words = word_numbers(text.as_py())
            places, keys = minimisers(words)
            held = is_set(bitmap.value, keys >> np.uint64(64 - BITMAP_BITS))
            places, keys = places[held], keys[held]
            short = np.zeros(words.size + 2 * REACH, np.uint32)
            short[REACH : REACH + words.size] = words.astype(np.uint32) | np.uint32(1)
            short = short.view(np.uint8).reshape(-1, 4)[:, :3]
            middle = places[:, None] + REACH
            rows += [row] * places.size
            at.append(places)
            found.append(keys)
            left += [x.tobytes() for x in short[middle - 1 - np.arange(REACH)]]
            right += [x.tobytes() for x in short[middle + KEY_WORDS + np.arange(REACH)]]
        taken = pa.array(rows, pa.int64())
        return pa.RecordBatch.from_arrays(
            [
                batch["doc_key"].take(taken),
                batch["doc_id"].take(taken),
                pa.array(np.concatenate([*at, np.empty(0, np.int64)])),
                pa.array(np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)),
                pa.array(left, pa.binary()),
                pa.array(right, pa.binary()),
            ],
            ["doc_key", "doc_id", "at", "key", "left", "right"],
        )

    return run


def word_table(cells: pd.Series) -> np.ndarray:
    """One row of word numbers for each cell of `suffixes`' left or right words."""
    parts = np.frombuffer(b"".join(cells), np.uint8).reshape(len(cells), -1, 3).astype(np.uint32)
    return parts[..., 0] | parts[..., 1] << 8 | parts[..., 2] << 16


def common_words(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words in a row agree, from the first on, in each pair of rows."""
    return np.logical_and.accumulate((one == other) & (one != 0), axis=1).sum(axis=1)


def matches_of(frame: pd.DataFrame) -> tuple[pd.DataFrame, int]:
    """Matches (context, key, before, after) of sorted contexts, and where the last run begins.

    A run is a row of contexts of the same single document, which don't count for each
    other: each context is compared with the nearest one before and after its run.
    """
    left, right = word_table(frame["left"]), word_table(frame["right"])
    key, low, high, context = (frame[c].to_numpy() for c in ("key", "low", "high", "context"))
    several = low != high
    begins = np.ones(len(frame), bool)
    begins[1:] = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | several[1:] | several[:-1]
    starts = np.append(np.flatnonzero(begins), len(frame))
    run, every = np.cumsum(begins) - 1, np.arange(len(frame))
    found = []
    for other in (starts[run] - 1, starts[run + 1]):
        one = every[(other >= 0) & (other < len(frame))]
        one = one[key[one] == key[other[one]]]
        before = common_words(left[one], left[other[one]])
        after = common_words(right[one], right[other[one]]) + KEY_WORDS
        found.append((one, before, after))
    # Several documents with the very same words around match in all of them.
    alike = np.flatnonzero(several)
    found.append((alike, (left[alike] != 0).sum(axis=1), (right[alike] != 0).sum(axis=1) + KEY_WORDS))
    one, before, after = map(np.concatenate, zip(*found))
    hit = before + after >= LEAST_WORDS
    one, before, after = one[hit], before[hit], after[hit]
    return pd.DataFrame({"context": context[one], "key": key[one], "before": before, "after": after}), starts[-2]


def compare_neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Matches of each context with its neighbours in sorted order.

    The last run of a frame and the context before it are looked at again with the next
    frame. It is never longer than one document.
    """
    held = None
    for frame in frames:
        if len(frame):
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            matches, last_run = matches_of(frame)
            held = frame.iloc[max(0, last_run - 1) :]
            yield matches


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, passages, n_repeated) for every document that shares a passage with another.

    `passages` are spans (first_word, end_word) of the document's words, in order
    and apart; `n_repeated` is the number of words in them.
    """
    keyed = docs.select(
        "doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("doc_id", "text").alias("doc_key")
    )
    repeated = (
        keyed.mapInArrow(suffix_keys, "key long, doc_key long")
        .groupBy("key")
        .agg(F.min("doc_key").alias("low"), F.max("doc_key").alias("high"))
        .where("low != high")
    )
    bits = repeated.select(F.shiftrightunsigned("key", 64 - BITMAP_BITS).alias("bit"))
    bitmap = docs.sparkSession.sparkContext.broadcast(fill_bitmap(bits, BITMAP_BITS))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Read twice rather than stored: the words around take more room than the texts.
    found = keyed.mapInArrow(
        suffixes(bitmap),
        f"doc_key long, doc_id {id_type}, at long, key long, left binary, right binary",
    )
    context = F.xxhash64("key", "left", "right").alias("context")
    contexts = (
        found.groupBy("key", "left", "right")
        .agg(F.min("doc_key").alias("low"), F.max("doc_key").alias("high"))
        .repartition("key")
    )
    to_the_right, to_the_left = (
        contexts.sortWithinPartitions("key", *order)
        .select("*", context)
        .mapInPandas(compare_neighbours, "context long, key long, before long, after long")
        for order in (("right", "left"), ("left", "right"))
    )
    matches = (
        to_the_right.union(to_the_left)
        .groupBy("context")
        .agg(F.first("key").alias("key"), F.max("before").alias("before"), F.max("after").alias("after"))
    )
    span = F.struct(
        (F.col("at") - F.col("before")).alias("first_word"),
        (F.col("at") + F.col("after")).alias("end_word"),
    )
    spans = (
        found.select("doc_key", "doc_id", "at", "key", context)
        # The key adds nothing to the match, but has both sides shuffled for this join;
        # only then does Spark split a context that very many documents have.
        .join(matches, ["context", "key"])
        .groupBy("doc_key")
        .agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_set(span)).alias("spans"))
    )
    return spans.select("doc_id", united("spans").alias("passages")).withColumn(
        "n_repeated",
        F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end_word"] - p["first_word"]),
    )


def united(spans: str):
    """Sorted spans with those that touch made one."""
    empty = F.array().cast("array<struct<first_word:long,end_word:long>>")

    def add(so_far, span):
        last = F.get(so_far, F.size(so_far) - 1)
        longer = F.struct(
            last["first_word"].alias("first_word"),
            F.greatest(last["end_word"], span["end_word"]).alias("end_word"),
        )
        return F.when(
            (F.size(so_far) > 0) & (span["first_word"] <= last["end_word"]),
            F.concat(F.slice(so_far, 1, F.size(so_far) - 1), F.array(longer)),
        ).otherwise(F.concat(so_far, F.array(span)))

    return F.aggregate(spans, empty, add)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
