import re
from collections import Counter

import pytest

from corpus_rows import ODD_TEXTS, documents, prose
from ratelake.llm.quality_rules import rate_quality


def slow_counts(text):
    """The same counts by direct enumeration."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
    n = len(words)
    return (
        n,
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        n < 20 or 100 * len(repeated) > 30 * n,
    )


def test_counts_equal_direct_enumeration(spark):
    block = prose(1, 30)
    texts = [
        *ODD_TEXTS,
        prose(2, 200),
        f"{block} {prose(3, 50)} {block} {block}\n{block}",
        f"{block}\n{prose(4, 9)}\n{block}\n{prose(5, 300)}",
        "a b " * 40 + prose(6, 100),
        "# $ % <tag> | " * 9,
    ]
    got = {r["doc_id"]: tuple(r)[1:7] for r in rate_quality(documents(spark, texts)).collect()}
    assert got == {i: slow_counts(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize(
    "text, rule",
    [
        (prose(1, 100), None),
        (" | ".join(prose(2, 60).split()), "symbols"),
        (prose(3, 100).upper().replace(" ", "!! "), "stop_words"),
    ],
)
def test_verdict(spark, text, rule):
    row = rate_quality(documents(spark, [text])).first()
    assert row["kept"] == (rule is None)
    assert rule is None or rule in row["failed_rules"]


def test_empty_table(spark):
    assert rate_quality(documents(spark, ["x"]).limit(0)).count() == 0
