import numpy as np
from pyspark.sql import functions as F

from corpus_rows import ODD_TEXTS, documents, prose
from ratelake.llm import language_id as li

LANGS = ["de", "en", "fr"]


def corpus(n):
    texts = [prose(i, 3 + i * 37 % 400, LANGS[i % 3]) for i in range(n)]
    return [*texts, *ODD_TEXTS], [*(LANGS[i % 3] for i in range(n)), *[None] * len(ODD_TEXTS)]


def test_held_out_accuracy(spark, tmp_path):
    texts, langs = corpus(600)
    documents(spark, texts, langs=langs).write.parquet(f"{tmp_path}/documents.parquet")
    rows = li.document_languages(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    hidden = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    right = [r["lang_pred"] == langs[r["doc_id"]] for r in hidden]
    assert len(hidden) > 100 and np.mean(right) > 0.97
    for r in rows:
        text = texts[r["doc_id"]]
        assert 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))


def test_undetermined_documents_go(spark):
    texts, langs = corpus(300)
    docs = documents(spark, texts, langs=langs)
    kept = li.keep_identified(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert len(ids & set(range(300))) >= 295
    assert not {i for i in ids if not any(c.isalpha() for c in texts[i] or "")}


def test_nothing_to_learn_from(spark):
    docs = documents(spark, [prose(1, 9)]).withColumn("lang", F.lit(None).cast("string"))
    assert li.keep_identified(docs).count() == 0
    assert li.keep_identified(docs.limit(0)).count() == 0


def test_windows_hold_the_whole_text():
    text = "é".encode() * 3000 + b"X"
    assert cut_back(li.cut_windows(text)) == text.lower()
    assert li.cut_windows(b"").shape == (1, li.WINDOW)


def cut_back(windows):
    return windows.tobytes().rstrip(b"\0")
