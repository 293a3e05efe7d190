"""Hard negatives for contrastive training: rows of another label that score almost as
high against an anchor as its positives do.

All vectors are stored as Parquet blocks in the order of label and place along a
Hilbert curve, so a block holds near vectors of one or few labels. With it stand the
least and greatest value per dimension. Interval arithmetic on these bounds the score
of any vector in the block against an anchor, and an anchor only meets the blocks whose
bounds reach into what it still looks for:

1. positives: the anchor's best rows of its own label; a block must beat the worst one
   found so far;
2. negatives: rows of other labels whose score lies in a window below a positive's
   score. Only blocks that some anchor's windows reach are read at all.

Results are exact whatever the bounds skip; in many dimensions they skip little beyond
labels. Anchors are taken in groups of a fixed size, each sent to all tasks; the rows
are never shuffled again, and each task keeps only the best rows found per anchor.

Vectors are scaled and floored to whole numbers and the score is their inner product,
exact below 2**53. Rows with a null id, label or vector, or with any null or non-finite
component take no part. Shorter vectors are filled up with zeros. An anchor never meets
rows of its own id. If an anchor's id is repeated, its smallest label and vector count;
other repeated rows each count. Without anchors the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.hilbert import hilbert_keys
from ratelake.session import new_run_dir

BLOCK_ROWS = 1024
MOST_BLOCKS = 1 << 14  # besides one part-filled block per task that writes them
GROUP_BLOCKS = 32  # of anchors
ANCHORS_AT_ONCE = 2048
CURVE_AXES, CURVE_BITS = 12, 5
NONE = -np.inf

BLOCKS = (
    "block long, ids array<long>, labels array<long>, vectors binary, "
    "low binary, high binary, first_label long, last_label long"
)


@dataclass(frozen=True)
class Windows:
    """How many positives and negatives to take, and where negatives must score: from
    `low` to `high` per cent of the positive's score."""

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that can be scored."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return rows.where("vec_id is not null and label is not null").where(F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )


def matrix_of(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Whole numbers, one row per vector, filled up with zeros."""
    lengths = np.asarray(vectors.value_lengths())
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return np.floor(matrix * scale)


def write_blocks(rows: DataFrame, path: str, width: int, scale: int, block_rows: int) -> None:
    """Store vectors in blocks along the curve; within a block they go by id."""

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            axes = matrix_of(batch["vector"], width, scale)[:, :CURVE_AXES]
            # Directions matter more than lengths: the grid spans three standard deviations.
            spread = 3 * np.sqrt((axes**2).mean(axis=1, keepdims=True))
            side = 1 << CURVE_BITS
            cells = (axes / np.where(spread > 0, spread, 1) + 1) * side / 2
            keys = hilbert_keys(np.clip(cells, 0, side - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.astype(np.int64))], [*batch.schema.names, "key"])

    def block(number: int, held: pa.Table) -> pa.RecordBatch:
        held = held.sort_by("vec_id")
        matrix = matrix_of(held["vector"].combine_chunks(), width, scale)
        labels = np.asarray(held["label"])
        values = {
            "block": number,
            "ids": held["vec_id"].to_pylist(),
            "labels": labels.tolist(),
            "vectors": matrix.tobytes(),
            "low": matrix.min(axis=0).tobytes(),
            "high": matrix.max(axis=0).tobytes(),
            "first_label": int(labels.min()),
            "last_label": int(labels.max()),
        }
        return pa.RecordBatch.from_pylist([values])

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, n_held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            while len(batch):
                held.append(batch.slice(0, block_rows - n_held))
                n_held += len(held[-1])
                batch = batch.slice(len(held[-1]))
                if n_held == block_rows:
                    yield block(number, pa.Table.from_batches(held))
                    number, held, n_held = number + 1, [], 0
        if held:
            yield block(number, pa.Table.from_batches(held))

    order = ["label", "key", "vec_id"]
    keyed = rows.mapInArrow(with_keys, "vec_id long, label long, vector array<double>, key long")
    keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(in_blocks, BLOCKS).write.parquet(path)


@dataclass
class Anchors:
    """A group of anchors, as every task gets it."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, blocks: DataFrame) -> Anchors:
        rows = blocks.select("ids", "labels", "vectors").collect()
        ids = np.array([i for r in rows for i in r["ids"]], np.int64)
        labels = np.array([x for r in rows for x in r["labels"]], np.int64)
        return cls(ids, labels, np.frombuffer(b"".join(r["vectors"] for r in rows)).reshape(len(ids), -1))

    def bounds(self, low: np.ndarray, high: np.ndarray, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that a vector between `low` and `high` can have."""
        up, down = np.maximum(self.vectors[some], 0), np.minimum(self.vectors[some], 0)
        return up @ low + down @ high, up @ high + down @ low


class Best:
    """The best rows found so far for each of many searches, by score, then by id."""

    def __init__(self, searches: int, most: int):
        self.scores = np.full((searches, most), NONE)
        self.ids = np.zeros((searches, most), np.int64)

    def add(self, searches: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer each search a row of scores for the same ascending ids; `scores` is used up."""
        rows, most = np.arange(len(searches)), self.scores.shape[1]
        found_scores, found_ids = [self.scores[searches]], [self.ids[searches]]
        for _ in range(min(most, len(ids))):
            best = scores.argmax(axis=1)  # the first of equals has the smallest id
            found_scores.append(scores[rows, best][:, None])
            found_ids.append(ids[best][:, None])
            scores[rows, best] = NONE
        every_score, every_id = np.hstack(found_scores), np.hstack(found_ids)
        order = np.lexsort((every_id, -every_score))[:, :most]
        self.scores[searches] = np.take_along_axis(every_score, order, 1)
        self.ids[searches] = np.take_along_axis(every_id, order, 1)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """(search, id, score) of all rows found."""
        searches, places = np.nonzero(self.scores > NONE)
        columns = [searches, self.ids[searches, places], self.scores[searches, places].clip(-(2**62), 2**62).astype(np.int64)]
        for at in range(0, len(searches), 1 << 16):
            part = [pa.array(c[at : at + (1 << 16)]) for c in columns]
            yield pa.RecordBatch.from_arrays(part, ["search", "id", "score"])


FOUND = "search long, id long, score long"


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(ids, labels, vectors, low, high) of each stored block."""
    for batch in batches:
        for row in batch.to_pylist():
            low, high = np.frombuffer(row["low"]), np.frombuffer(row["high"])
            vectors = np.frombuffer(row["vectors"]).reshape(-1, len(low))
            yield np.array(row["ids"]), np.array(row["labels"]), vectors, low, high


def scored(anchors: Anchors, some: np.ndarray, ids: np.ndarray, vectors: np.ndarray, allowed: Callable) -> Iterator:
    """Scores of a block's rows against some anchors, a bounded number at once."""
    for at in range(0, len(some), ANCHORS_AT_ONCE):
        part = some[at : at + ANCHORS_AT_ONCE]
        usable = allowed(anchors.labels[part, None]) & (ids != anchors.ids[part, None])
        yield part, np.where(usable, anchors.vectors[part] @ vectors.T, NONE)


def top_rows(found: DataFrame, most: int) -> DataFrame:
    """(search, best) with the best rows of all tasks, best first."""
    best_first = lambda a, b: F.when(
        (a["score"] > b["score"]) | ((a["score"] == b["score"]) & (a["id"] < b["id"])), -1
    ).when((a["score"] == b["score"]) & (a["id"] == b["id"]), 0).otherwise(1)
    every = F.collect_list(F.struct("id", "score"))
    return found.groupBy("search").agg(F.slice(F.array_sort(every, best_first), 1, most).alias("best"))


def find_positives(blocks: DataFrame, anchors: Anchors, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each anchor's best rows of its label; missing ones score `NONE`."""
    sent = blocks.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = sent.value
        best = Best(len(anchors.ids), most)
        for ids, labels, vectors, low, high in blocks_of(batches):
            some = np.flatnonzero(np.isin(anchors.labels, labels))
            _, most_possible = anchors.bounds(low, high, some)
            some = some[most_possible >= best.scores[some, -1]]
            for part, scores in scored(anchors, some, ids, vectors, lambda own: labels == own):
                best.add(part, scores, ids)
        yield from best.rows()

    result = Best(len(anchors.ids), most)
    for row in top_rows(blocks.mapInArrow(search, FOUND), most).collect():
        for place, one in enumerate(row["best"]):
            result.ids[row["search"], place], result.scores[row["search"], place] = one
    return result.ids, result.scores


def find_negatives(blocks: DataFrame, anchors: Anchors, least: np.ndarray, most: np.ndarray, number: int) -> DataFrame:
    """(search, best): for every anchor and window, the best rows of other labels that
    score from `least` to `most`. Windows are numbered through, anchor by anchor."""
    sent = blocks.sparkSession.sparkContext.broadcast((anchors, least, most))
    n_windows = least.shape[1]

    def reached(low: np.ndarray, high: np.ndarray, least: np.ndarray, first: int, last: int) -> np.ndarray:
        """Anchors with a window that the block's bounds overlap."""
        anchors, _, most = sent.value
        some = np.flatnonzero((anchors.labels != first) | (anchors.labels != last))
        worst, best = anchors.bounds(low, high, some)
        return some[((best[:, None] >= least[some]) & (worst[:, None] <= most[some])).any(axis=1)]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = []
            for row in batch.to_pylist():
                low, high = np.frombuffer(row["low"]), np.frombuffer(row["high"])
                if len(reached(low, high, sent.value[1], row["first_label"], row["last_label"])):
                    needed.append(row["block"])
            yield pa.RecordBatch.from_arrays([pa.array(needed, pa.int64())], ["block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, least, most = sent.value
        best = Best(least.size, number)
        for ids, labels, vectors, low, high in blocks_of(batches):
            # A full window asks for more than its worst row so far.
            wanted = np.maximum(least, best.scores[:, -1].reshape(least.shape))
            some = reached(low, high, wanted, labels.min(), labels.max())
            for part, scores in scored(anchors, some, ids, vectors, lambda own: labels != own):
                for window in range(n_windows):
                    inside = (scores >= least[part, window, None]) & (scores <= most[part, window, None])
                    best.add(part * n_windows + window, np.where(inside, scores, NONE), ids)
        yield from best.rows()

    zones = blocks.select("block", "low", "high", "first_label", "last_label")
    needed = [r["block"] for r in zones.mapInArrow(choose, "block long").collect()]
    return top_rows(blocks.where(F.col("block").isin(needed)).mapInArrow(search, FOUND), number)


def mine_negatives(
    rows: DataFrame, is_anchor: Column, scale: int = 256, windows: Windows = Windows(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Hard negatives for each anchor among `rows` (vec_id, embedding, label).

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score),
    ranks from 1 for every anchor and positive.
    """
    spark = rows.sparkSession
    rows = usable_vectors(rows)
    size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width, root = max(1, size[1] or 0), new_run_dir(spark, "vector-blocks")
    write_blocks(rows, f"{root}/all", width, scale, max(block_rows, math.ceil(size[0] / MOST_BLOCKS)))
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    write_blocks(anchors.select("vec_id", "row.*"), f"{root}/anchors", width, scale, BLOCK_ROWS)

    blocks, anchor_blocks = (spark.read.schema(BLOCKS).parquet(f"{root}/{x}") for x in ("all", "anchors"))
    numbers = sorted(r["block"] for r in anchor_blocks.select("block").collect())
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(f"{root}/result")
    for at in range(0, len(numbers), GROUP_BLOCKS):
        group = Anchors.read(anchor_blocks.where(F.col("block").isin(numbers[at : at + GROUP_BLOCKS])))
        ids, scores = find_positives(blocks, group, windows.positives)
        found = scores > NONE
        whole = np.where(found, scores, 0)
        least = np.where(found, np.ceil(whole * windows.low / 100), np.inf)
        most = np.where(found, np.floor(whole * windows.high / 100), NONE)
        negatives = find_negatives(blocks, group, least, most, windows.negatives)
        searches = spark.createDataFrame(
            pa.table(
                {
                    "search": np.flatnonzero(found),
                    "anchor_id": np.repeat(group.ids, windows.positives)[found.ravel()],
                    "positive_id": ids[found],
                    "positive_score": whole[found].astype(np.int64),
                }
            )
        )
        negatives.join(searches, "search").select(
            "anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("place", "negative")
        ).select(
            "anchor_id",
            "positive_id",
            (F.col("place") + 1).alias("rank"),
            F.col("negative.id").alias("negative_id"),
            "positive_score",
            F.col("negative.score").alias("negative_score"),
        ).write.mode("append").parquet(f"{root}/result")
    return spark.read.schema(result).parquet(f"{root}/result")
