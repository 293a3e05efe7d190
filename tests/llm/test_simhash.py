import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_rows import ODD_TEXTS, documents, prose
from ratelake.llm import simhash
from ratelake.llm.components import connected_components


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, most):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= most and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_of_texts(spark, tmp_path):
    long = prose(1, 600).split()
    edited = [" ".join(long[:i] + ["new"] + long[i + 1 :]) for i in range(0, 600, 40)]
    texts = [*ODD_TEXTS, *edited, " ".join(long), *(prose(i, 40) for i in range(60)), prose(7, 40)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in simhash.document_groups(spark, str(tmp_path)).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    groups = slow_groups(prints, 4)
    assert len(set(groups[10:26])) < 8
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups))}


@pytest.mark.parametrize("most, block", [(4, 20_000), (4, 7), (1, 20_000), (6, 50)])
def test_search_loses_no_link(spark, monkeypatch, most, block):
    """Random numbers, chains of close ones and bits that are always or never set."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(most)
    prints = {rng.getrandbits(64) & ~0xFF | 0xF for _ in range(400)}
    for start in list(prints)[:40]:
        for _ in range(5):
            for b in rng.sample(range(64), rng.randint(1, most + 1)):
                start ^= 1 << b
            prints.add(start)
    prints = sorted(prints)
    rows = spark.createDataFrame([(simhash.signed(p),) for p in prints], "fingerprint long")
    got = simhash.near_duplicate_groups(rows, most).collect()
    place = {simhash.signed(p): i for i, p in enumerate(prints)}
    found = {}
    for r in got:
        found.setdefault(r["group"], set()).add(place[r["fingerprint"]])
    want = {}
    for i, g in enumerate(slow_groups(prints, most)):
        want.setdefault(g, set()).add(i)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, want.values()))


def test_plan_follows_the_number_of_rows():
    even = np.full((64, 64), 0.25) + np.eye(64) / 4
    few, many = (simhash.plan_search(even * n, n, 4) for n in (10**4, 10**10))
    assert sum(t + 1 for _, t in few) >= 5 and sum(t + 1 for _, t in many) >= 5
    assert max(len(b) for b, _ in many) > max(len(b) for b, _ in few)


def test_one_of_each_group_stays(spark):
    base = prose(3, 300)
    docs = documents(spark, [base, "", base, None, prose(4, 50), base.upper()])
    docs = docs.union(docs).withColumn("doc_id", F.expr("if(doc_id = 4, null, doc_id)"))
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["0", "1", "None"]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 160)]
    got = connected_components(spark.createDataFrame([*chain, *star, (7, 3)], "a long, b long"))
    rows = got.collect()
    assert len(rows) == 120
    assert all(r["component"] == (1 if r["node"] <= 60 else 100) for r in rows)
