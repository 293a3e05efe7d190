"""How the word use of each source differs from that of the others in its language.

Terms are counted per language and source where the texts are read (see
`term_counts`), so only sums are shuffled, dealt by term: a source that holds a
third of all texts is no hot key. A language keeps the terms that stand in at least
`LEAST_TEXTS` of its texts. A source uses a kept term with the smoothed share

    p = 1 + floor(SCALE * (count + 5) / (N + 5 * V))

with N the source's count of all V kept terms; all arithmetic is exact. Two sources
differ by the sum of |p - p'| over all kept terms; a source's own terms are those
that it uses more than its language as a whole.

Null texts, languages and sources count as empty text. Repeated rows count again.
A source without kept terms still has a difference to each other source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.llm.term_counts import counted_terms
from ratelake.session import checkpointed, read_table

LEAST_TEXTS = 30
SCALE = 1_000_000_000
TOP_TERMS = 50
BUFFER_BYTES = 16 << 20
CELLS = 1 << 22  # of a table of shares by term and source

COUNTS = "lang string, source string, term string, count long, texts long"


def term_table(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, texts): partial counts, several rows for one term.

    Each source also has a row with an empty term, so that none is lost.
    """

    def counts_of(held: dict[tuple[str, str], list[bytes]]) -> Iterator[pa.RecordBatch]:
        names = sorted(held)
        langs, sources = (pa.array([n[i] for n in names], pa.string()) for i in (0, 1))
        nothing = pa.array([0] * len(names), pa.int64())
        empty = pa.array([""] * len(names), pa.string())
        columns = ["lang", "source", "term", "count", "texts"]
        yield pa.RecordBatch.from_arrays([langs, sources, empty, nothing, nothing], columns)
        texts = [t for n in names for t in held[n]]
        groups = np.repeat(np.arange(len(names)), [len(held[n]) for n in names])
        for terms, group, count, n_texts in counted_terms(texts, groups):
            for at in range(0, len(terms), 1 << 16):
                part = slice(at, at + (1 << 16))
                group_names = pa.array(group[part])
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.take(group_names),
                        sources.take(group_names),
                        pa.array(terms[part]).cast(pa.string()),
                        pa.array(count[part], pa.int64()),
                        pa.array(n_texts[part], pa.int64()),
                    ],
                    columns,
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text"))):
                text = text.as_py()
                held.setdefault((lang.as_py(), source.as_py()), []).append(text)
                size += len(text)
                if size >= BUFFER_BYTES:
                    yield from counts_of(held)
                    held, size = {}, 0
        if held:
            yield from counts_of(held)

    filled = {c: F.coalesce(F.col(c), F.lit("")) for c in ("lang", "source", "text")}
    rows = docs.select(
        filled["lang"].alias("lang"),
        filled["source"].alias("source"),
        filled["text"].cast("binary").alias("text"),
    )
    return rows.mapInArrow(run, COUNTS)


def kept_terms(docs: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """(lang, source, term, count) of the terms kept, and one row with an empty term per source."""
    # Dealt by term alone, counts per source and texts per language need one shuffle.
    dealt = term_table(docs).repartition("lang", "term")
    counts = dealt.groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("texts").alias("texts")
    )
    of_lang = F.sum("texts").over(Window.partitionBy("lang", "term"))
    return (
        counts.withColumn("texts_of_lang", of_lang)
        .where((F.col("term") == "") | (F.col("texts_of_lang") >= least_texts))
        .select("lang", "source", "term", "count")
    )


def share(count: str | Column, total: str, terms: str) -> Column:
    """The smoothed share of a term, as a whole number of `SCALE`-ths and one."""
    wide = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")
    part = (wide(count) + 5) * F.lit(SCALE).cast("decimal(10,0)")
    return (1 + F.call_function("div", part, wide(total) + 5 * wide(terms))).cast("long")


def pair_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, each way round.

    shares: (lang, term, used), `used` an array of (source, p); sources: (lang, source,
    unused), with the share of a term that the source doesn't hold. The result has a
    row for every two sources, so the list of sources, which all tasks get, is small
    against it. Terms are taken in slices: a table of shares by term and source is
    filled and each source compared with the later ones.
    """
    listed: dict[str, tuple[dict[str, int], np.ndarray]] = {}
    for lang, rows in sources.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", "unused")))
    ).collect():
        places = {r["source"]: i for i, r in enumerate(rows)}
        listed[lang] = places, np.array([r["unused"] for r in rows], np.int64)
    known = shares.sparkSession.sparkContext.broadcast(listed)

    def compared(lang: str, terms: list[list[dict]]) -> Iterator[pa.RecordBatch]:
        places, unused = known.value[lang]
        names = pa.array(places, pa.string())
        table = np.repeat(unused[:, None], len(terms), axis=1)
        for i, used in enumerate(terms):
            for one in used:
                table[places[one["source"]], i] = one["p"]
        for i in range(len(places) - 1):
            later = np.arange(i + 1, len(places))
            value = np.abs(table[i + 1 :] - table[i]).sum(axis=1)
            one, other = names.take(pa.array(np.full(len(later), i))), names.take(pa.array(later))
            lang_name = pa.array([lang] * len(later), pa.string())
            yield pa.RecordBatch.from_arrays(
                [lang_name, one, other, pa.array(value)], ["lang", "source", "item", "value"]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            for lang, used in zip(batch["lang"].to_pylist(), batch["used"].to_pylist()):
                terms = held.setdefault(lang, [])
                terms.append(used)
                if len(terms) * len(known.value[lang][0]) >= CELLS:
                    yield from compared(lang, held.pop(lang))
        for lang, terms in held.items():
            yield from compared(lang, terms)

    one_way = (
        shares.mapInArrow(run, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    return one_way.unionByName(
        one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    )


def audit_sources(
    docs: DataFrame, least_texts: int = LEAST_TEXTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    part `pair`: each other source of the language and how far it is away.
    part `term`: the terms that the source uses more than its language, at most
    `top_terms`, by how much more. Ranks start at 1 with the highest value; ties go
    by the item's bytes.
    """
    kept = checkpointed(kept_terms(docs, least_texts))
    terms = kept.where("term != ''")
    of_lang = terms.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    langs = (
        kept.select("lang").distinct()
        .join(of_lang.groupBy("lang").agg(
            F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_total")
        ), "lang", "left")
        .na.fill(0)
    )
    # An empty term's count is 0, so each source's total is complete and never missing.
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    # 0 terms leave nothing to share out; the share is then never used.
    unused = F.when(F.col("n_terms") > 0, share(F.lit(0), "total", "n_terms")).otherwise(0)
    sources = checkpointed(totals.join(langs, "lang").withColumn("unused", unused))
    shares = terms.join(sources, ["lang", "source"]).withColumn("p", share("count", "total", "n_terms"))

    with_terms = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("used"))
    # Languages without a kept term have one empty slice, so that their pairs appear.
    without = langs.where("n_terms = 0").select(
        "lang", F.lit("").alias("term"), F.array().cast("array<struct<source:string,p:bigint>>").alias("used")
    )
    pairs = pair_distances(with_terms.unionByName(without), sources).withColumn("part", F.lit("pair"))

    more = (
        shares.join(of_lang, ["lang", "term"])
        .withColumn("value", F.col("p") - share("lang_count", "lang_total", "n_terms"))
        .where("value > 0")
        .select("lang", "source", F.col("term").alias("item"), "value", F.lit("term").alias("part"))
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(by_value))
    return (
        ranked(pairs)
        .unionByName(ranked(more).where(F.col("rank") <= top_terms))
        .select("lang", "source", "part", "item", "value", "rank")
    )


def corpus_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The differences between the sources of all documents."""
    return audit_sources(read_table(spark, data_dir, "documents"))
