import random

import pytest
from pyspark.sql import functions as F

from corpus_rows import ODD_TEXTS, documents, prose
from ratelake.llm.edit_fingerprints import as_hex, likeness, with_fingerprint


def alike(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i long, a string, b string")
    both = with_fingerprint(with_fingerprint(rows, "a", "fa"), "b", "fb")
    return [r[0] for r in both.orderBy("i").select(likeness("fa", "fb")).collect()]


def exact_likeness(a, b):
    """The chance that a slot agrees: its two smallest k-mers of the union are in both
    texts, in the same order. K-mers are word pairs, numbered by occurrence."""
    def places(text):
        words, seen, found = text.split(), {}, {}
        for i, pair in enumerate(zip(words, [*words[1:], None])):
            seen[pair] = seen.get(pair, 0) + 1
            found[pair, seen[pair]] = i
        return found

    a, b = places(a), places(b)
    shared, union = sorted(a.keys() & b.keys(), key=a.get), len(a.keys() | b.keys())
    ordered = sum(b[x] < b[y] for i, x in enumerate(shared) for y in shared[i + 1 :])
    return ordered / (union * (union - 1) / 2)


def edited(text, how, rng):
    words = text.split()
    half = len(words) // 2
    if how == "half":
        return " ".join(words[:half] + prose(rng.random(), half).split())
    if how == "swap":
        return " ".join(words[half:] + words[:half])
    for _ in range(len(words) // 20):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


@pytest.mark.parametrize("n_words", [12, 150, 800])
@pytest.mark.parametrize("how", ["half", "swap", "few"])
def test_mean_likeness_is_the_exact_one(spark, n_words, how):
    rng = random.Random(n_words)
    texts = [prose(i, n_words) for i in range(60)]
    pairs = [(t, edited(t, how, rng)) for t in texts]
    got, want = alike(spark, pairs), [exact_likeness(a, b) for a, b in pairs]
    assert sum(got) / len(got) == pytest.approx(sum(want) / len(want), abs=0.03)


def test_odd_texts(spark):
    texts = [*ODD_TEXTS, "x" * 100_000, "\U0001f600" * 40, "a b c " * 60_000]
    rows = with_fingerprint(documents(spark, texts + texts), "text", "found").select("doc_id", as_hex("found"))
    found = dict(map(tuple, rows.collect()))
    assert all(len(x) == 256 for x in found.values())
    n = len(texts)
    assert all(found[i] == found[i + n] for i in range(n))
    blank = {i for i in range(n) if not (texts[i] or "").strip(" \t\n\v\f\r")}
    assert len({found[i] for i in blank}) == 1
    assert len({found[i] for i in range(n)}) == n - len(blank) + 1


def test_empty_table(spark):
    assert with_fingerprint(documents(spark, ["x"]).limit(0), "text", "found").count() == 0


def test_cut_runs_keep_their_likeness(spark):
    long = "".join(random.Random(1).choices("abcdef", k=4000))
    same_half, none = alike(spark, [(long, long[:2000] + long[:2000][::-1]), (long, long[::-1])])
    assert 0.05 < same_half < 0.35 and none < 0.05
