"""Log-probabilities of texts under n-gram counts of the corpus.

Two scores. The base score is an exact unigram model with add-one smoothing. The
other is a bigram model over all words, smoothed towards the word frequencies. Its
pair counts are kept in two ways:

- Pairs of the `CLASS_WORDS` most frequent words sit in a log-frequency Bloom filter:
  a pair seen c times is entered once for each level up to 1 + floor(log2 c), and
  probing level after level until one is missing gives the count back, rounded. A
  chance hit can only raise it. The filter has a fixed size, enough for all these
  pairs, and goes to every worker.
- All other pairs are dealt out by hash to shards, whose number grows with the
  corpus. A shard counts its pairs and looks them up for all texts. None of them is
  more frequent than its rarer word, so no shard is much larger than the others.

Exact counts of any number of distinct words: those of the `FREQUENT` most
frequent words travel with the tasks, the few other words of each text are joined
with the count table. So no word's rows meet in one task.

Words are runs of anything but ASCII white space, A-Z as a-z; each text ends with
one more token. A null text has that token alone. Equal rows are scored separately.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.bitmaps import fill_bitmap, is_set
from ratelake.session import checkpointed, read_table

FREQUENT = 1 << 17
CLASS_WORDS = 4095
FILTER_BITS = 27
PROBES = 2
SMOOTHING = 50.0
SHARD_TOKENS = 1 << 22
LEAST_SHARDS = 32
DOCS_AT_ONCE = 512
END = np.uint64(0)


def token_numbers(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all tokens of some texts in a row, and where each text's end token stands."""
    parts = []
    for text in texts:
        words = (text or b"").lower().split()
        parts += [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), [END]]
    tokens = np.concatenate([*parts, np.empty(0, np.uint64)]).astype(np.uint64)
    return tokens, np.cumsum([len(p) + 1 for p in parts[::2]], dtype=np.int64) - 1


def in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of few documents, with their tokens and ends."""
    for batch in batches:
        for start in range(0, batch.num_rows, DOCS_AT_ONCE):
            part = batch.slice(start, DOCS_AT_ONCE)
            yield part, *token_numbers(part["text"].cast(pa.binary()).to_pylist())


def counted(numbers: np.ndarray, name: str) -> pa.RecordBatch:
    found, times = np.unique(numbers, return_counts=True)
    return pa.RecordBatch.from_pydict({name: found.view(np.int64), "times": times.astype(np.int64)})


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens, _ in in_groups(batches):
        yield counted(tokens, "token")


class Vocabulary:
    """The most frequent tokens: their counts, and a class for the first of them."""

    def __init__(self, frequent: pd.DataFrame):
        order = np.argsort(frequent["token"].to_numpy(np.int64).view(np.uint64))
        self.tokens = frequent["token"].to_numpy(np.int64).view(np.uint64)[order]
        self.counts = frequent["times"].to_numpy(np.int64)[order]
        # Rows come by falling count; whatever is no class of its own is class 0.
        self.classes = np.where(order < CLASS_WORDS, order + 1, 0)

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact count and class of each token; the count is -1 if the token isn't here."""
        if not self.tokens.size:
            return np.full(tokens.size, -1), np.zeros(tokens.size, np.int64)
        at = np.minimum(np.searchsorted(self.tokens, tokens), self.tokens.size - 1)
        here = self.tokens[at] == tokens
        return np.where(here, self.counts[at], -1), np.where(here, self.classes[at], 0)


def class_pairs(classes: np.ndarray, end_class: int) -> np.ndarray:
    """A number for each token's class and that of the token before; texts start after an end."""
    before = np.concatenate([[end_class], classes[:-1]]) if classes.size else classes
    return (before * (CLASS_WORDS + 1) + classes).astype(np.uint64)


def count_pairs(vocabulary) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        end_class = int(words.find(np.array([END]))[1][0])
        for _, tokens, _ in in_groups(batches):
            classes = words.find(tokens)[1]
            yield counted(class_pairs(classes, end_class)[~with_rare_word(classes, end_class)], "pair")

    return run


def with_rare_word(classes: np.ndarray, end_class: int) -> np.ndarray:
    """Whether each token or the one before has no class."""
    return (classes == 0) | (np.concatenate([[end_class], classes[:-1]])[: classes.size] == 0)


def rare_pairs(vocabulary, rest_share: float, tokens_seen: int, shards: int) -> Callable:
    """The pairs with a word that has no class, packed by shard.

    A row holds the keys of some texts, whether they are counted, and for each pair
    its text's place in `keys`, 32 bits of its hash and what smoothing adds (log10).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        end_class = int(words.find(np.array([END]))[1][0])
        for part, tokens, ends in in_groups(batches):
            counts, classes = words.find(tokens)
            rare = with_rare_word(classes, end_class)
            before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)[: tokens.size]
            mixed = (before * np.uint64(0x9E3779B97F4A7C15) + tokens)[rare]
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
            text = np.repeat(np.arange(ends.size), np.diff(ends, prepend=-1))[rare]
            share = np.where(counts < 0, rest_share, counts / max(tokens_seen, 1))[rare]
            added = np.log10(SMOOTHING * share).astype(np.float16)
            shard = ((mixed >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            keys, training = (part[c].to_numpy(zero_copy_only=False) for c in ("doc_key", "training"))
            rows = []
            for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if order.size else []:
                texts, place = np.unique(text[own], return_inverse=True)
                arrays = (
                    keys[texts],
                    training[texts].astype(np.uint8),
                    place.astype(np.uint16),
                    mixed[own].astype(np.uint32),
                    added[own],
                )
                rows.append((int(shard[own[0]]), *(x.tobytes() for x in arrays)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in rows], pa.binary() if i else pa.int64()) for i in range(6)],
                ["shard", "keys", "training", "place", "pair", "added"],
            )

    return run


def score_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Per text: the sum of log10(count + smoothing) over its pairs in a shard, and their number."""
    joined = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
    keys, training = joined("keys", np.int64), joined("training", np.uint8)
    texts = rows["training"].str.len().to_numpy()
    first = np.repeat(np.cumsum(texts) - texts, rows["pair"].str.len().to_numpy() // 4)
    text = first + joined("place", np.uint16)
    found, pair = np.unique(joined("pair", np.uint32), return_inverse=True)
    times = np.bincount(pair, training[text], found.size)
    logs = np.log10(times[pair] + 10.0 ** joined("added", np.float16).astype(float))
    return pd.DataFrame(
        {
            "doc_key": keys,
            "rare_logs": np.bincount(text, logs, keys.size),
            "n_found": np.bincount(text, minlength=keys.size),
        }
    )


def filter_places(pairs: np.ndarray, level: int) -> Iterator[np.ndarray]:
    """The filter's bits for a level of some pairs."""
    mixed = pairs * np.uint64(64) + np.uint64(level)
    for _ in range(PROBES):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
        mixed ^= mixed >> np.uint64(29)
        yield mixed >> np.uint64(64 - FILTER_BITS)


def entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bits to set for pairs and their counts."""
    for frame in frames:
        pairs = frame["pair"].to_numpy(np.int64).view(np.uint64)
        levels = np.floor(np.log2(frame["times"].to_numpy(float))) + 1
        for level in range(1, int(levels.max(initial=0)) + 1):
            for bits in filter_places(pairs[levels >= level], level):
                yield pd.DataFrame({"bit": bits.astype(np.int64)})


def pair_counts(bitmap: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Counts by probing level after level: the middle of the last level found, 0 if none."""
    levels, active = np.zeros(pairs.size), np.arange(pairs.size)
    for level in range(1, 64):
        found = np.ones(active.size, bool)
        for bits in filter_places(pairs[active], level):
            found &= is_set(bitmap, bits)
        active = active[found]
        if not active.size:
            break
        levels[active] = level
    return np.where(levels > 0, 1.5 * 2 ** (levels - 1) - 0.5, 0)


def score_texts(vocabulary, bitmap, class_counts: np.ndarray) -> Callable:
    """Per text: sums over its tokens that need no join, and the tokens that do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        end_class = int(words.find(np.array([END]))[1][0])
        share = class_counts / max(class_counts.sum(), 1)
        for part, tokens, ends in in_groups(batches):
            counts, classes = words.find(tokens)
            rare = with_rare_word(classes, end_class)
            pairs, place = np.unique(class_pairs(classes, end_class), return_inverse=True)
            before, own = np.divmod(pairs.astype(np.int64), CLASS_WORDS + 1)
            seen = pair_counts(bitmap.value, pairs) + SMOOTHING * np.maximum(share[own], 1e-9)
            chance = np.minimum(seen / (class_counts[before] + SMOOTHING), 1)
            starts = np.concatenate([[0], ends[:-1] + 1])
            total = lambda values: np.add.reduceat(values, starts)
            joined = counts < 0
            # Of the other pairs only the count of the word before is known here.
            context = np.concatenate([words.find(np.array([END]))[0], counts[:-1]])[: counts.size]
            context = np.where(context < 0, 0.0, -np.log10(np.maximum(context, 0) + SMOOTHING))
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    part["doc_key"],
                    pa.array(ends - starts + 1),
                    pa.array(total((~joined).astype(np.int64))),
                    pa.array(total(np.log10(np.maximum(counts, 0) + 1))),
                    pa.array(total(np.where(rare, context, np.log10(chance)[place]))),
                    pa.array(total(rare.astype(np.int64))),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(total(joined.astype(np.int32)))]), pa.int32()),
                        pa.array(tokens[joined].view(np.int64)),
                    ),
                ],
                ["doc_id", "doc_key", "n_tokens", "n_known", "logs", "pairs", "n_rare", "others"],
            )

    return run


def most_frequent(counts: DataFrame) -> pd.DataFrame:
    """Up to `FREQUENT` tokens by falling count.

    A histogram of counts finds the least count that so many tokens reach, so that
    tasks send these tokens only.
    """
    step = F.floor(F.log2("times") * 16)
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("tokens")).toPandas()
    sizes = sizes.sort_values("step", ascending=False)
    fitting = sizes["step"][sizes["tokens"].cumsum() <= FREQUENT]
    reached = counts.where(step >= int(fitting.min())) if len(fitting) else counts.limit(0)
    return reached.toPandas().sort_values(["times", "token"], ascending=[False, True])


def score_documents(docs: DataFrame, is_training: Column) -> DataFrame:
    """Scores of all texts of `docs` (doc_id, text) under the counts of the training rows.

    Columns: doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score and score, both log10 probabilities of the text.
    """
    spark = docs.sparkSession
    training = docs.where(is_training).select("text")
    counts = checkpointed(
        training.mapInArrow(count_tokens, "token long, times long")
        .groupBy("token")
        .agg(F.sum("times").alias("times"))
    )
    tokens, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    frequent = Vocabulary(most_frequent(counts))
    vocabulary = spark.sparkContext.broadcast(frequent)
    class_counts = np.bincount(frequent.classes, frequent.counts, CLASS_WORDS + 1)
    class_counts[0] = tokens - class_counts[1:].sum()

    pairs = (
        training.mapInArrow(count_pairs(vocabulary), "pair long, times long")
        .groupBy("pair")
        .agg(F.sum("times").alias("times"))
    )
    bitmap = spark.sparkContext.broadcast(
        fill_bitmap(pairs.mapInPandas(entries, "bit long"), FILTER_BITS)
    )
    keyed = docs.select(
        "doc_id",
        "text",
        F.xxhash64("doc_id", "text").alias("doc_key"),
        F.coalesce(is_training, F.lit(False)).alias("training"),
    )
    # Words that don't travel with the tasks, and unseen ones, share what is left evenly.
    rest_share = (tokens - int(frequent.counts.sum()) + 1) / (distinct - frequent.tokens.size + 1) / max(tokens, 1)
    shards = max(LEAST_SHARDS, tokens // SHARD_TOKENS)
    rare = (
        keyed.select("text", "doc_key", "training")
        .mapInArrow(
            rare_pairs(vocabulary, rest_share, tokens, shards),
            "shard long, keys binary, training binary, place binary, pair binary, added binary",
        )
        .groupBy("shard")
        .applyInPandas(score_shard, "doc_key long, rare_logs double, n_found long")
        .groupBy("doc_key")
        .agg(F.sum("rare_logs").alias("rare_logs"), F.sum("n_found").alias("n_found"))
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = checkpointed(
        keyed.select("doc_id", "text", "doc_key")
        .mapInArrow(
            score_texts(vocabulary, bitmap, class_counts),
            f"doc_id {id_type}, doc_key long, n_tokens long, n_known long, logs double, pairs double, "
            "n_rare long, others array<long>",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    others = (
        scored.select("row", F.explode("others").alias("token"))
        .join(counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(F.col("times") + 1)).alias("more_logs"),
            F.sum(F.log10(F.col("times") + SMOOTHING)).alias("more_context"),
        )
    )
    filled = (
        scored.withColumn("n_others", F.size("others"))
        .drop("others")
        .join(others, "row", "left")
        .join(rare, "doc_key", "left")
        .fillna(0, ["more_known", "more_logs", "more_context", "rare_logs"])
    )
    unseen = F.col("n_others") - F.col("more_known")
    # Equal rows have one key, so their pairs were added up together.
    rare_logs = F.col("rare_logs") * F.coalesce(F.try_divide("n_rare", "n_found"), F.lit(0.0))
    return filled.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (
            F.col("logs") + F.col("more_logs")
            - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))
        ).alias("base_score"),
        (
            F.col("pairs") + rare_logs - F.col("more_context") - unseen * F.log10(F.lit(SMOOTHING))
        ).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """A fixed seventh of all documents, scored but not counted."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    docs = read_table(spark, data_dir, "documents")
    hidden = held_out(F.col("doc_id"))
    return score_documents(docs, ~hidden).select(
        "doc_id", hidden.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
