from corpus_rows import ODD_TEXTS, documents, prose
from ratelake.llm.repeated_passages import repeated_passages


def slow_passages(texts):
    """Every word inside a run of 50 words that another text has too."""
    words = [(t or "").split() for t in texts]
    owners = {}
    for i, w in enumerate(words):
        for at in range(len(w) - 49):
            owners.setdefault(tuple(w[at : at + 50]), set()).add(i)
    out = {}
    for i, w in enumerate(words):
        starts = [at for at in range(len(w) - 49) if len(owners[tuple(w[at : at + 50])]) > 1]
        if starts:
            out[i] = sorted({at + k for at in starts for k in range(50)})
    return out


def test_all_shared_passages_and_no_others(spark):
    long, exact, short = prose(1, 300), prose(2, 50), prose(3, 49)
    texts = [t for t in ODD_TEXTS if t != "x " * 5000]
    texts += [f"{prose(i, 30 * i)} {long} {prose(50 + i, 60)}" for i in range(5)]
    texts += [f"{prose(60 + i, 70)} {exact} {prose(70 + i, 5)}" for i in range(2)]
    texts += [f"{prose(80 + i, 70)} {short} {prose(90 + i, 70)}" for i in range(2)]
    texts += [f"{prose(100, 60)} {prose(101, 9)} {prose(100, 60)}", long, long, exact]
    texts += [prose(200 + i, 400) for i in range(40)]
    docs = documents(spark, texts)
    rows = repeated_passages(docs.union(docs.where("doc_id < 20"))).collect()
    got = {}
    for r in rows:
        got[r["doc_id"]] = [w for p in r["passages"] for w in range(p["first_word"], p["end_word"])]
        assert len(got[r["doc_id"]]) == r["n_repeated"]
    assert len(rows) == len(got)
    assert got == slow_passages(texts)


def test_empty_table(spark):
    assert repeated_passages(documents(spark, ["x"]).limit(0)).count() == 0


def test_common_phrase_within_different_passages(spark):
    """Texts that share a passage up to or from a phrase that very many texts hold."""
    phrase = prose(1, 20)
    texts = [f"{prose(10 + i, 60)} {phrase} {prose(100 + i, 60)}" for i in range(60)]
    texts += [f"{prose(200 + i, 9)} {prose(300 + i // 2, 45)} {phrase} {prose(400 + i, 60)}" for i in range(20)]
    texts += [f"{prose(500 + i, 60)} {phrase} {prose(600 + i // 2, 45)} {prose(700 + i, 9)}" for i in range(20)]
    got = {
        r["doc_id"]: [w for p in r["passages"] for w in range(p["first_word"], p["end_word"])]
        for r in repeated_passages(documents(spark, texts)).collect()
    }
    assert got == slow_passages(texts)


def test_one_document_holds_the_passage_many_times(spark):
    """Its own copies, in ever new surroundings, don't hide those of other documents."""
    passage = prose(1, 60)
    many = " ".join(f"{prose(10 + i, 40)} {passage}" for i in range(40))
    texts = [many, f"{prose(100, 70)} {passage} {prose(101, 70)}", prose(102, 300)]
    got = {
        r["doc_id"]: [w for p in r["passages"] for w in range(p["first_word"], p["end_word"])]
        for r in repeated_passages(documents(spark, texts)).collect()
    }
    assert got == slow_passages(texts)


def test_runs_go_on_in_the_next_frame(spark):
    passage = prose(1, 60)
    many = " ".join(f"{prose(10 + i, 40)} {passage}" for i in range(40))
    texts = [many, f"{prose(100, 70)} {passage} {prose(101, 70)}"]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        words = {r["doc_id"]: r["n_repeated"] for r in repeated_passages(documents(spark, texts)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert words == {i: len(w) for i, w in slow_passages(texts).items()}
