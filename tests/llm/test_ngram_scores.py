import math
import re
import zlib
from collections import Counter

import pytest

from corpus_rows import ODD_TEXTS, documents, prose
from ratelake.llm import ngram_scores


def tokens_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words] + ["\n"]


@pytest.mark.parametrize("frequent, classes", [(1 << 17, 4095), (60, 20)])
def test_scores_against_plain_counts(spark, tmp_path, monkeypatch, frequent, classes):
    monkeypatch.setattr(ngram_scores, "FREQUENT", frequent)
    texts = [*ODD_TEXTS, *(prose(i, 20 + i) for i in range(150))]
    docs = documents(spark, texts)
    docs.union(docs.where("doc_id = 12")).write.parquet(f"{tmp_path}/documents.parquet")
    rows = ngram_scores.document_scores(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 1
    hidden = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, x in enumerate([*texts]) if i not in hidden for t in tokens_of(x))
    if 12 not in hidden:
        counts.update(tokens_of(texts[12]))
    total = sum(counts.values())
    for r in rows:
        tokens = tokens_of(texts[r["doc_id"]])
        assert r["held_out"] == (r["doc_id"] in hidden)
        assert (r["n_tokens"], r["train_tokens"]) == (len(tokens), total)
        assert r["n_known"] == sum(counts[t] > 0 for t in tokens)
        want = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert r["base_score"] == pytest.approx(want)
        assert r["score"] < 0
    seen = [r for r in rows if r["doc_id"] >= len(ODD_TEXTS) and not r["held_out"]]
    if frequent > 60:
        assert sum(r["score"] for r in seen) > sum(r["base_score"] for r in seen)


@pytest.mark.parametrize("frequent", [1 << 17, 60])
def test_pairs_of_rare_words_are_counted(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngram_scores, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_scores, "CLASS_WORDS", 0)
    texts = [*ODD_TEXTS, *(prose(i, 20 + i) for i in range(60))]
    docs = documents(spark, texts)
    rows = ngram_scores.score_documents(docs.union(docs.where("doc_id = 12")), docs["doc_id"] % 5 > 0).collect()
    words, pairs = Counter(), Counter()
    for i in [*range(len(texts)), 12]:
        if i % 5:
            tokens = tokens_of(texts[i])
            words.update(tokens)
            pairs.update(zip(["\n", *tokens], tokens))
    total = sum(words.values())
    steps = Counter(int(math.log2(n) * 16) for n in words.values())
    least = [s for s in steps if sum(n for t, n in steps.items() if t >= s) <= frequent]
    known = {w: n for w, n in words.items() if least and int(math.log2(n) * 16) >= min(least)}
    rest = (total - sum(known.values()) + 1) / (len(words) - len(known) + 1)
    assert len(rows) == len(texts) + 1
    for r in rows:
        tokens = tokens_of(texts[r["doc_id"]])
        want = sum(
            math.log10((pairs[a, b] + 50 * known.get(b, rest) / total) / (words[a] + 50))
            for a, b in zip(["\n", *tokens], tokens)
        )
        assert r["score"] == pytest.approx(want, rel=2e-3)


def test_filter_gives_counts_back(spark):
    rows = [(i * 7919 % 16_000_000, 1 + i % 50) for i in range(2000)]
    pairs = spark.createDataFrame(rows, "pair long, times long")
    bitmap = ngram_scores.fill_bitmap(
        pairs.mapInPandas(ngram_scores.entries, "bit long"), ngram_scores.FILTER_BITS
    )
    numbers = ngram_scores.np.array([p for p, _ in rows], "uint64")
    for (_, times), found in zip(rows, ngram_scores.pair_counts(bitmap, numbers)):
        assert found == 1.5 * 2 ** (times.bit_length() - 1) - 0.5
    absent = ngram_scores.pair_counts(bitmap, numbers + ngram_scores.np.uint64(1))
    assert absent.mean() < 0.01


def test_empty_table(spark):
    docs = documents(spark, ["x"])
    assert ngram_scores.score_documents(docs.limit(0), docs["doc_id"] >= 0).count() == 0
    row = ngram_scores.score_documents(docs, docs["doc_id"] < 0).first()
    assert (row["n_known"], row["train_tokens"]) == (0, 0)
