import base64
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_rows import ODD_TEXTS, documents, prose
from ratelake.llm import perplexity_filter as pf


def slow_chance(texts):
    """The same model by direct recursion over dictionaries."""
    counts = {pf.ORDER: Counter()}
    for t in texts:
        b = bytes(pf.ORDER - 1) + t.encode()
        counts[pf.ORDER].update(b[i : i + pf.ORDER] for i in range(len(b) - pf.ORDER + 1))
    for n in range(pf.ORDER - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    discounts, followers = {}, {n: defaultdict(list) for n in counts}
    for n, c in counts.items():
        t = Counter(c.values())
        k = [max(t[i], 1) for i in range(5)]
        y = k[1] / (k[1] + 2 * k[2])
        discounts[n] = [min(max(i - (i + 1) * y * k[i + 1] / k[i], 0.1), i - 0.1) for i in (1, 2, 3)]
        for g, times in c.items():
            followers[n][g[:-1]].append(times)

    def chance(gram):
        n = len(gram)
        if n == 0:
            return 1 / 256
        below, own = chance(gram[1:]), followers[n][gram[:-1]]
        if not own:
            return below
        d = lambda times: discounts[n][min(times, 3) - 1] if times else 0
        times = counts[n][gram]
        return (times - d(times) + sum(map(d, own)) * below) / sum(own)

    return chance


def test_chances_equal_direct_recursion(spark):
    texts = [prose(i, 30) for i in range(20)]
    model = pf.Model(pf.kneser_ney(documents(spark, texts)).toPandas())
    chance = slow_chance(texts)
    new = "The zzz and\n" + prose(77, 40)
    got = np.exp(model.log_chances(pf.ngrams(np.frombuffer(new.encode(), np.uint8), pf.ORDER)))
    padded = bytes(pf.ORDER - 1) + new.encode()
    want = [chance(padded[i : i + pf.ORDER]) for i in range(len(new.encode()))]
    assert got == pytest.approx(want, rel=1e-4)


def test_junk_goes_and_clean_text_stays(spark):
    clean = [prose(i, 60, ["en", "de"][i % 2]) for i in range(200)]
    junk = [prose(i, 60).upper().replace(" ", "!! ") for i in range(20)]
    langs = ["en", "de"] * 100 + ["en"] * 20 + [None] * len(ODD_TEXTS)
    docs = documents(spark, [*clean, *junk, *ODD_TEXTS], langs=langs)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150)], "doc_id long, quality int, toxic int")
    rows = pf.filter_by_perplexity(docs, labels).collect()
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert len(rows) == 220 + len(ODD_TEXTS)
    assert len(kept & set(range(200))) >= 195 and not kept & {*range(200, 220), 220, 221}
    assert pf.filter_by_perplexity(docs.limit(0), labels).count() == 0
    assert not pf.filter_by_perplexity(docs, labels.limit(0)).where("kept").count()


def test_trusted_text_of_random_characters_is_learned_within_bounds(spark, monkeypatch):
    # Made-up base64: almost every run of bytes is a new n-gram.
    noise = [base64.b64encode(random.Random(i).randbytes(60_000)).decode() for i in range(20)]
    docs = documents(spark, [*noise, *(prose(i, 60) for i in range(40)), None, ""])
    counts = docs.select("text").mapInArrow(pf.count_ngrams, "gram long, times long")
    n_bytes = sum(len(r["text"] or "") for r in docs.collect())
    assert counts.agg({"times": "sum"}).first()[0] == n_bytes > 1_600_000
    rows = pf.checkpointed(pf.kneser_ney(docs))
    whole = {r["doc_id"]: r["perplexity"] for r in pf.perplexities(docs, rows).collect()}
    assert len(whole) == 62 and [i for i, p in whole.items() if p is None] == [60, 61]
    monkeypatch.setattr(pf, "PART_ROWS", 1_500_000)
    parts = pf.model_parts(rows)
    assert len(parts) > 1 and parts[0][0] == 0 and parts[-1][1] == pf.PAIRS
    for first, end in parts:
        assert rows.where(pf.pair_before().between(first, end - 1)).count() < 1_600_000
    in_parts = pf.perplexities(docs.union(docs), rows).collect()
    assert len(in_parts) == 124
    assert all(r["perplexity"] == pytest.approx(whole[r["doc_id"]]) for r in in_parts)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    assert pf.filter_by_perplexity(docs, labels).where("perplexity is not null").count() == 60


def test_long_texts_are_cut_between_ngrams_only(monkeypatch):
    text = prose(3, 50).encode()
    whole = pf.ngrams(np.frombuffer(text, np.uint8), pf.ORDER)
    for size in (1, 3, 7, 100):
        monkeypatch.setattr(pf, "BYTES_AT_ONCE", size)
        assert np.array_equal(np.concatenate(list(pf.ngram_runs(text))), whole)


def test_repeated_rows_are_all_returned(spark):
    docs = documents(spark, [prose(i, 40) for i in range(30)])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    assert pf.filter_by_perplexity(docs.union(docs), labels.union(labels)).count() == 60
