"""Near-duplicate documents by SimHash, with an exact search for close fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles. Texts whose fingerprints differ in at most `MOST_BITS` bits
are linked, and linked texts form groups.

The search loses no link and compares few pairs. The 64 bits are dealt into
parts, correlated bits together. If the parts get thresholds that add up to
`MOST_BITS` - parts + 1, two close fingerprints must be within the threshold in
at least one part. Thresholds are chosen by dynamic programming: a part whose
bits tell little apart may be skipped (-1), another may have to allow for
differing bits, at the price of more keys. The estimate comes from how often each
bit is set over all fingerprints. Two fingerprints within a part's threshold get
a common key from flipping up to half as many bits, rounded up, on either side.

Fingerprints under one key are compared in blocks of bounded size, and each block
returns a forest, never all pairs, so a large group of near copies costs no more
links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.components import connected_components
from ratelake.session import checkpointed, read_table

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
BLOCK = 20_000
# Moving and sorting one keyed fingerprint costs about as much as comparing so many pairs.
ROW_COST = 2_000
EVERY_EIGHTH = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of the hashes, as a signed integer."""
    if not hashes.size:
        return 0
    padded = np.zeros(-(-hashes.size // 255) * 255, np.uint64)
    padded[: hashes.size] = hashes
    rows = padded.reshape(-1, 255)
    # Eight counters of a byte each fit one number; 255 hashes can't overflow them.
    held = np.empty(64, np.int64)
    for bit in range(8):
        sums = ((rows >> np.uint64(bit)) & EVERY_EIGHTH).sum(axis=1, dtype=np.uint64)
        held[bit::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * held > hashes.size, bitorder="little").view(np.int64)[0])


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text; 0 if it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(size)))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(b" ".join(s), HASH_SEED) for s in shingles]
    return majority_bits(np.array(hashes, np.uint64))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The text's fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        rows = texts.cast(pa.binary())
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in rows], pa.int64())

    return of(text)


def bit_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each pair of bits is set together, over one task's fingerprints."""
    together = np.zeros((64, 64))
    for frame in frames:
        bits = np.unpackbits(
            frame["fingerprint"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        ).astype(np.float32)
        together += bits.T @ bits
    yield pd.DataFrame({"pair": np.arange(64 * 64), "times": together.ravel()})


def deal_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bits into parts of nearly equal width, each bit to those it goes along with."""
    free, dealt = set(range(64)), []
    for i in range(parts):
        width = len(free) // (parts - i)
        part = [min(free)]
        free.discard(part[0])
        while len(part) < width:
            nearest = max(free, key=lambda b: (correlation[b, part].sum(), -b))
            part.append(nearest)
            free.discard(nearest)
        dealt.append(sorted(part))
    return dealt


def part_cost(differ: np.ndarray, rows: int, radius: int) -> float:
    """Estimated work for one part if keys flip up to `radius` of its bits.

    `differ` holds each bit's chance to differ between two fingerprints.
    """
    chance = np.ones(1)
    for p in differ:
        chance = np.convolve(chance, [1 - p, p])
    width = len(differ)
    pairs = 0.0
    for distance in range(min(2 * radius, width) + 1):
        shared = sum(
            comb(distance, x) * comb(width - distance, y)
            for x in range(distance + 1)
            for y in range(width - distance + 1)
            if x + y <= radius and distance - x + y <= radius
        )
        pairs += shared * chance[distance]
    keys = sum(comb(width, x) for x in range(radius + 1))
    return rows * keys * ROW_COST + rows * rows / 2 * pairs


def plan_search(together: np.ndarray, rows: int, most_bits: int) -> list[tuple[list[int], int]]:
    """The cheapest parts and thresholds: (bits, threshold) for every part that gets keys."""
    share = np.diag(together) / max(rows, 1)
    differ = 2 * share * (1 - share)
    spread = np.sqrt(np.outer(share * (1 - share), share * (1 - share)))
    correlation = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.maximum(spread, 1e-9)
    best = (np.inf, [])
    for parts in range(1, most_bits + 2):
        # plans[t]: the cheapest choice so far whose thresholds plus one add up to t.
        plans = {0: (0.0, [])}
        for bits in deal_bits(correlation, parts):
            costs = {-1: 0.0} | {
                t: part_cost(differ[bits], rows, ceil(t / 2)) for t in range(most_bits + 1)
            }
            longer = {}
            for so_far, (cost, chosen) in plans.items():
                for t, more in costs.items():
                    to = min(so_far + t + 1, most_bits + 1)
                    if cost + more < longer.get(to, (np.inf,))[0]:
                        longer[to] = (cost + more, chosen + [(bits, t)] * (t >= 0))
            plans = longer
        best = min(best, plans[most_bits + 1], key=lambda plan: plan[0])
    return best[1]


def search_keys(plan: list[tuple[list[int], int]]) -> Column:
    """All keys of a fingerprint under a plan."""
    keys = []
    for part, (bits, threshold) in enumerate(plan):
        mask = sum(1 << b for b in bits)
        for flips in range(ceil(threshold / 2) + 1):
            for flipped in combinations(bits, flips):
                keys.append((part, signed(mask), signed(sum(1 << b for b in flipped))))
    table = F.array(*(F.struct(*(F.lit(x).cast("long").alias(n) for n, x in zip("pmf", k))) for k in keys))
    value = lambda k: F.col("fingerprint").bitwiseAND(k["m"]).bitwiseXOR(k["f"])
    return F.transform(table, lambda k: F.xxhash64(k["p"], value(k)))


def signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def link_block(prints: np.ndarray, most_bits: int) -> list[tuple[int, np.ndarray]]:
    """Links that join all close fingerprints of a block, fewer than it has members."""
    links, rest = [], prints
    while rest.size > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and rest.size:
            one = waiting.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= most_bits
            if near.any():
                links.append((one, rest[near]))
                waiting.extend(rest[near])
                rest = rest[~near]
    return links


def link_blocks(most_bits: int):
    """Link the fingerprints of each block; rows come sorted by block."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks, prints = np.empty(0, np.int64), np.empty(0, np.int64)

        def linked(starts: np.ndarray) -> pd.DataFrame:
            found = []
            for i in np.flatnonzero(np.diff(starts) > 1):
                found += link_block(prints[starts[i] : starts[i + 1]], most_bits)
            ends = [others for _, others in found]
            return pd.DataFrame(
                {
                    "one": np.repeat([one for one, _ in found], list(map(len, ends))).astype("int64"),
                    "other": np.concatenate([*ends, np.empty(0, np.int64)]),
                }
            )

        for frame in frames:
            blocks = np.concatenate([blocks, frame["block"].to_numpy()])
            prints = np.concatenate([prints, frame["fingerprint"].to_numpy()])
            starts = np.concatenate([[0], np.flatnonzero(np.diff(blocks)) + 1])
            yield linked(starts)  # the last block may go on in the next frame
            blocks, prints = blocks[starts[-1] :], prints[starts[-1] :]
        yield linked(np.array([0, prints.size]))

    return run


def close_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(one, other): links between distinct fingerprints that connect all close ones."""
    counts = (
        prints.mapInPandas(bit_counts, "pair long, times double")
        .groupBy("pair")
        .agg(F.sum("times").alias("times"))
        .toPandas()
    )
    together = np.zeros(64 * 64)
    together[counts["pair"]] = counts["times"]
    plan = plan_search(together.reshape(64, 64), prints.count(), most_bits)

    keyed = prints.select("fingerprint", F.explode(search_keys(plan)).alias("key"))
    crowded = keyed.groupBy("key").count().where(F.col("count") > BLOCK)
    # A crowded key is cut into parts, and each pair of parts makes a block.
    parts = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1))
    dealt = keyed.join(crowded, "key", "left").select(
        "key",
        "fingerprint",
        F.pmod(F.xxhash64("fingerprint"), parts).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1)).alias("other"),
    )
    blocks = dealt.select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
        "fingerprint",
    )
    return (
        blocks.repartition("block")
        .sortWithinPartitions("block")
        .mapInPandas(link_blocks(most_bits), "one long, other long")
    )


def near_duplicate_groups(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Add `group` to rows with a `fingerprint`: equal for all rows that links connect.

    The input is read several times; pass a materialised table.
    """
    links = close_fingerprints(prints.select("fingerprint").distinct(), most_bits)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    return prints.join(groups, "fingerprint", "left").select(
        *prints.columns, F.coalesce("component", "fingerprint").alias("group")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Drop all but the document with the smallest id of each group of near-duplicates.

    Documents without an id yield to those with one. Of equal rows one stays.
    """
    key = F.xxhash64("doc_id", "text")
    prints = docs.select("doc_id", key.alias("_key"), fingerprint(F.col("text")).alias("fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"]
    kept = near_duplicate_groups(checkpointed(prints)).groupBy("group").agg(first.alias("_key"))
    return (
        docs.withColumn("_key", key)
        .join(kept.select("_key"), "_key", "left_semi")
        .dropDuplicates(["_key"])
        .drop("_key")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document; a group is named by its smallest doc_id."""
    docs = read_table(spark, data_dir, "documents")
    prints = docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
    grouped = near_duplicate_groups(checkpointed(prints))
    named = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(named, "group").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )
