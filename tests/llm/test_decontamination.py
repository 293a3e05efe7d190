import random

import numpy as np
import pytest

from corpus_rows import ODD_TEXTS, documents, prose, word
from ratelake.llm import decontamination as d


def edited(text, share, seed):
    """Change, drop or add words in a share of all places."""
    rng, out = random.Random(seed), []
    for w in text.split():
        kind = rng.randrange(3) if rng.random() < share else None
        out += {None: [w], 0: [word(rng) + "x"], 1: [], 2: [w, word(rng) + "y"]}[kind]
    return " ".join(out)


@pytest.fixture(scope="module")
def items(spark):
    texts = [*(prose(500 + i, 12 + i) for i in range(30)), None, "", "too short"]
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string"), texts


def test_copies_are_found_and_others_are_not(spark, items):
    table, texts = items
    rng = random.Random(1)
    docs, want = [*ODD_TEXTS], set()
    for i in range(30):
        copy = [texts[i], texts[i].upper().replace(" ", ",\n"), edited(texts[i], 0.12, i)][i % 3]
        want.add((len(docs), i))
        docs.append(f"{prose(i, rng.randrange(200))} {copy} {prose(99 + i, rng.randrange(3000))}")
        docs.append(prose(1000 + i, 300))
    rows = d.benchmark_copies(documents(spark, docs), table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == want
    for r in rows:
        if r["item_id"] % 3 == 0:
            assert r["score"] == 1.0
            words = docs[r["doc_id"]].split()[r["first_word"] : r["end_word"]]
            assert " ".join(words) == texts[r["item_id"]] == r["copy"]
    kept = d.without_benchmark(documents(spark, docs), table)
    assert kept.count() == len(docs) - len(want)


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = rng.integers(0, 4, 9), rng.integers(0, 4, 25)
        table = np.zeros((10, 26))
        for i in range(1, 10):
            for j in range(1, 26):
                same = 1 if a[i - 1] == b[j - 1] else -d.MISMATCH
                table[i, j] = max(
                    0, table[i - 1, j - 1] + same, table[i - 1, j] - d.GAP, table[i, j - 1] - d.GAP
                )
        assert d.align(a, b)[0] == pytest.approx(table.max() / 9)


def test_empty_tables(spark, items):
    docs = documents(spark, [prose(1, 50)])
    assert d.benchmark_copies(docs.limit(0), items[0]).count() == 0
    assert d.benchmark_copies(docs, items[0].limit(0)).count() == 0
