import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_rows import ODD_TEXTS, documents, prose
from ratelake.llm import mixing
from ratelake.llm.mixing import in_training_order, mix_sources, with_sizes


def slow_targets(sizes):
    """Targets by sharing out the excess again and again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 3 * sizes[s]}
        if not over:
            target |= {s: left * weight[s] / total for s in free}
            break
        target |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    return target


@pytest.fixture(scope="module")
def corpus():
    texts = [*ODD_TEXTS, *(prose(i, 3 + i * 7 % 90) for i in range(300))]
    names = ["big", "big", "mid", "Zoo", None, "é"]
    return texts, [names[i * i % 11 % 6] for i in range(len(texts))]


def test_targets_and_words_taken(spark, corpus):
    texts, sources = corpus
    rows = mix_sources(with_sizes(documents(spark, texts, sources=sources))).collect()
    assert len(rows) == len(texts)
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    held, taken = Counter(), Counter()
    for i, s in enumerate(sources):
        held[s] += size[i]
    want = slow_targets(held)
    for r in rows:
        assert r["size"] == size[r["doc_id"]]
        assert r["source_size"] == held[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert r["taken"] == len(r["positions"]) * r["size"] <= 3 * r["size"]
        assert all(0 <= p <= 1 for p in r["positions"])
        taken[r["source"]] += r["taken"]
    for s in held:
        assert abs(taken[s] - want[s]) <= 10


def test_order_follows_the_schedules_and_repeats(spark, corpus):
    texts, sources = corpus
    docs = with_sizes(documents(spark, texts, sources=sources))
    first, again = (
        [(r["doc_id"], r["position"]) for r in in_training_order(mix_sources(d)).collect()]
        for d in (docs, docs.repartition(5))
    )
    assert first == again
    assert [p for _, p in first] == sorted(p for _, p in first)
    # "Zoo", first by name, has the schedule that rises over time.
    late = [p for i, p in first if sources[i] == "Zoo"]
    assert sum(late) / len(late) > 0.5


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["a b c", "d e"], sources=["x", "x"])
    twice = with_sizes(docs.union(docs))
    assert mix_sources(twice).agg({"taken": "sum"}).first()[0] == 10
    assert mix_sources(twice.limit(0)).count() == 0


def test_partly_taken_source_lasts_for_the_whole_training(spark):
    # By name, "b" has a steady schedule; half of its equally long documents are taken.
    rows = spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 20_000, "a").otherwise("b").alias("source"),
        F.when(F.col("id") < 20_000, 15).otherwise(10).cast("long").alias("size"),
    )
    taken = in_training_order(mix_sources(rows)).where("source = 'b'")
    tenths = taken.groupBy(F.floor(F.col("position") * 10).alias("tenth")).sum("size").collect()
    words = {r["tenth"]: r[1] for r in tenths}
    assert 0 < sum(words.values()) < 0.6 * 400_000
    for tenth in range(10):
        assert words[tenth] == pytest.approx(sum(words.values()) / 10, rel=0.01)


def test_long_document_moves_those_after_it(spark):
    rows = [(i, "a", 5000 if i == 7 else 10) for i in range(501)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    (long, *_), others = (
        [r["positions"][0] for r in mixed.where(which).collect()] for which in ("doc_id = 7", "doc_id <> 7")
    )
    # Its words are half of all; demand starts at half the mean rate and ends at 1.5 times.
    demand = lambda t: 0.5 * t + t * t / 2
    start, end = demand(long) - 0.25, demand(long) + 0.25
    assert not [t for t in others if start < demand(t) < end]


def test_extra_copies_are_planned_with_one_row_per_size(spark, monkeypatch):
    plan = mixing.extra_copies

    def one_row_per_size(sizes):
        assert sizes["size"].is_unique
        return plan(sizes)

    monkeypatch.setattr(mixing, "extra_copies", one_row_per_size)
    rows = [(i, "ab"[i % 2], 10 + i % 3) for i in range(600)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    for r in mixed.groupBy("source").agg(F.sum("taken"), F.first("target")).collect():
        assert abs(r[1] - r[2]) <= 5
