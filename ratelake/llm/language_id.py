"""Language identification with a small byte convolutional network.

A text's UTF-8 bytes are cut into fixed-length windows. Filters of several widths
slide over each window's byte embeddings; the strongest response of each filter
goes through a softmax layer. The whole text counts: its probabilities are the
mean over its windows, each weighted by its bytes.

The network is trained in numpy on a bounded sample of labelled texts, at most
about `ROWS_PER_LANGUAGE` for each language, chosen by a hash of the id. It has a
few thousand parameters, which travel with the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.session import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 10  # of each width
EMBEDDING = 8
ROWS_PER_LANGUAGE = 400
MOST_LANGUAGES = 200
WINDOWS_PER_ROW = 4
STEPS, BATCH, RATE = 600, 128, 0.01
AT_ONCE = 128  # windows that fit the processor's cache
UNDETERMINED = "und"
LEAST_SCORE = 0.3


@dataclass
class ByteNetwork:
    """Parameters of the network; `filters` has one column per filter, padded to the widest."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def fresh(languages: int, rng: np.random.Generator) -> ByteNetwork:
        filters = rng.normal(0, 0.3, (max(WIDTHS), EMBEDDING, len(WIDTHS) * FILTERS))
        return ByteNetwork(
            rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            (filters * filter_shape()).reshape(-1, len(WIDTHS) * FILTERS).astype(np.float32),
            np.zeros(len(WIDTHS) * FILTERS, np.float32),
            rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, languages)).astype(np.float32),
            np.zeros(languages, np.float32),
        )

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Every filter's response at every place of every window."""
        count, places = windows.shape[0], windows.shape[1] - max(WIDTHS) + 1
        bytes_in = self.embedding[windows]
        patches = np.concatenate([bytes_in[:, i : i + places] for i in range(max(WIDTHS))], axis=2)
        flat = patches.reshape(count * places, -1) @ self.filters
        return flat.reshape(count, places, -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [np.empty((0, self.offsets.size), np.float32)]
        for i in range(0, len(windows), AT_ONCE):
            strongest = self.responses(windows[i : i + AT_ONCE]).max(axis=1)
            parts.append(softmax(np.maximum(strongest + self.bias, 0) @ self.weights + self.offsets))
        return np.concatenate(parts)


def filter_shape() -> np.ndarray:
    """1 where a filter has a weight: narrow filters see only their first bytes."""
    width = np.repeat(WIDTHS, FILTERS)
    return (np.arange(max(WIDTHS))[:, None, None] < width) * np.ones((1, EMBEDDING, 1))


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def cut_windows(text: bytes) -> np.ndarray:
    """All bytes of a text in windows; the last is filled up with zeros."""
    text = text.lower()
    padded = text + bytes(-len(text) % WINDOW or (0 if text else WINDOW))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)


def train(texts: list[bytes], labels: np.ndarray, languages: int, seed: int = 0) -> ByteNetwork:
    """Fit the network by Adam on random stretches of the texts, short ones included."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork.fresh(languages, rng)
    windows, owner = [], []
    for text, label in zip(texts, labels):
        for _ in range(WINDOWS_PER_ROW):
            start = rng.integers(0, max(1, len(text) - WINDOW + 1))
            length = WINDOW if rng.random() < 0.6 else int(rng.integers(4, WINDOW))
            windows.append(cut_windows(text[start : start + length])[0])
            owner.append(label)
    windows, owner = np.stack(windows), np.array(owner)
    names = ("embedding", "filters", "bias", "weights", "offsets")
    mean = {n: np.zeros_like(getattr(net, n)) for n in names}
    square = {n: np.zeros_like(getattr(net, n)) for n in names}
    shape = filter_shape().reshape(net.filters.shape)
    # Languages count alike, however many texts each has.
    chance = 1.0 / np.bincount(owner, minlength=languages)[owner]
    chance /= chance.sum()
    for step in range(1, STEPS + 1):
        rows = rng.choice(len(windows), BATCH, p=chance)
        x, y = windows[rows], owner[rows]
        responses = net.responses(x)
        where = responses.argmax(axis=1)
        strongest = np.take_along_axis(responses, where[:, None], axis=1)[:, 0] + net.bias
        active = np.maximum(strongest, 0)
        error = softmax(active @ net.weights + net.offsets)
        error[np.arange(BATCH), y] -= 1
        error /= BATCH
        back = (error @ net.weights.T) * (strongest > 0)
        seen = x[np.arange(BATCH)[:, None, None], where[:, :, None] + np.arange(max(WIDTHS))]
        patches = net.embedding[seen].reshape(BATCH, where.shape[1], -1)
        to_embedding = np.zeros_like(net.embedding)
        spread = (back[:, :, None] * net.filters.T).reshape(-1, EMBEDDING)
        np.add.at(to_embedding, seen.ravel(), spread)
        gradients = {
            "embedding": to_embedding,
            "filters": np.einsum("bf,bfk->kf", back, patches) * shape,
            "bias": back.sum(axis=0),
            "weights": active.T @ error,
            "offsets": error.sum(axis=0),
        }
        for n, g in gradients.items():
            mean[n] = 0.9 * mean[n] + 0.1 * g
            square[n] = 0.99 * square[n] + 0.01 * g * g
            move = mean[n] / (1 - 0.9**step) / (np.sqrt(square[n] / (1 - 0.99**step)) + 1e-8)
            setattr(net, n, (getattr(net, n) - RATE * (1 - step / STEPS) * move).astype(np.float32))
    return net


def labelled_sample(docs: DataFrame) -> tuple[list[bytes], list[str]]:
    """Up to about `ROWS_PER_LANGUAGE` texts of each of the most frequent languages."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    share = F.lit(0.0)
    for row in counts.collect():
        share = F.when(F.col("lang") == row["lang"], ROWS_PER_LANGUAGE / row["count"]).otherwise(share)
    place = F.xxhash64("doc_id", F.lit("sample"))
    rows = (
        labelled.where(place / F.lit(2.0**64) + 0.5 < share)
        .select(F.col("text").cast("binary").alias("text"), "lang", place.alias("place"))
        .collect()
    )
    rows.sort(key=lambda r: (r["place"], r["lang"], bytes(r["text"])))
    return [bytes(r["text"]) for r in rows], [r["lang"] for r in rows]


def language_predictor(docs: DataFrame):
    """Train on labelled documents; returns a function from a text column to struct<lang, score>.

    A null text, or one without a letter, is undetermined with score 0; so is every
    text if there is nothing to learn from.
    """
    texts, labels = labelled_sample(docs)
    languages = sorted(set(labels))
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not languages:
        return lambda text: nothing
    net = train(texts, np.searchsorted(languages, labels), len(languages))

    # The language's number plus how far its probability is from 1, in one double.
    @F.arrow_udf("double")
    def best(column: pa.Array) -> pa.Array:
        rows = [cut_windows(t.as_py() or b"") for t in column.cast(pa.binary())]
        starts = np.cumsum([0, *map(len, rows)])
        windows = np.concatenate(rows)
        chances = net.probabilities(windows) * np.count_nonzero(windows, axis=1)[:, None]
        sums = np.add.reduceat(chances, starts[:-1], axis=0).astype(float)
        sums /= np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
        first = sums.argmax(axis=1)
        return pa.array(first + np.clip(1 - sums.max(axis=1), 0, 1 - 1e-9))

    def predict(text: Column) -> Column:
        found = F.transform(
            F.array(best(text)),
            lambda x: F.struct(
                F.get(F.array(*map(F.lit, languages)), F.floor(x).cast("int")).alias("lang"),
                (1 - (x - F.floor(x))).alias("score"),
            ),
        )
        return F.when(text.rlike(r"\p{L}"), F.get(found, F.lit(0))).otherwise(nothing)

    return predict


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Drop documents whose language can't be told."""
    predict = language_predictor(docs.where(~held_out(F.col("doc_id"))))
    told = docs.withColumn("_language", predict(F.col("text")))
    return told.where(F.col("_language.score") >= least_score).drop("_language")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    hidden = held_out(F.col("doc_id"))
    predict = language_predictor(docs.where(~hidden))
    told = docs.select("doc_id", hidden.alias("held_out"), predict(F.col("text")).alias("told"))
    return told.select(
        "doc_id", "held_out", F.col("told.lang").alias("lang_pred"), F.col("told.score").alias("score")
    )
