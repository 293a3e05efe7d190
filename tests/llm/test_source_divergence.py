import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_rows import ODD_TEXTS, documents, prose
from ratelake.llm.source_divergence import audit_sources
from ratelake.llm.term_counts import radix_order

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def slow_audit(rows, least_texts, top):
    """The same audit by direct enumeration of (text, lang, source) rows."""
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]
        counts[lang, source].update(terms)
        texts[lang].update(set(terms))
    result = set()
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in texts[lang].items() if n >= least_texts]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole = shares(sum((c for g, c in counts.items() if g[0] == lang), Counter()))
        own = {g[1]: shares(c) for g, c in counts.items() if g[0] == lang}
        for source, p in own.items():
            pairs = [(s, sum(abs(p[t] - q[t]) for t in kept)) for s, q in own.items() if s != source]
            more = [
                (t, p[t] - whole[t]) for t in kept if counts[lang, source][t] and p[t] > whole[t]
            ]
            for part, items, most in (("pair", pairs, None), ("term", more, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                for rank, (item, value) in enumerate(items[:most], 1):
                    result.add((lang, source, part, item, value, rank))
    return result


@pytest.mark.parametrize("least_texts, top", [(2, 3), (4, 50), (1000, 50)])
def test_equals_direct_enumeration(spark, least_texts, top):
    long = ["x" * n + " Straßenbahnhaltestelle Ärzte-Äpfel ABCDEFGH ijklmnopq" for n in (8, 9, 16, 17, 33, 200)]
    texts = [*ODD_TEXTS, *long, *long, *(prose(i, 60) for i in range(30)), "same text", "same text"]
    langs = [["en", "de", None, "en"][i % 4] for i in range(len(texts))]
    sources = [["a", "b", None, "a", "", "c", "a"][i % 7] for i in range(len(texts))]
    docs = documents(spark, texts, langs=langs, sources=sources)
    got = [tuple(r) for r in audit_sources(docs, least_texts, top).collect()]
    assert len(got) == len(set(got))
    assert set(got) == slow_audit(zip(texts, langs, sources), least_texts, top)


def test_empty_table(spark):
    assert audit_sources(documents(spark, ["x"]).limit(0)).count() == 0


def test_radix_order_is_stable():
    rng = np.random.default_rng(1)
    high, low = (rng.integers(0, 5, 1000, np.uint64) << np.uint64(40) for _ in range(2))
    assert (radix_order([high, low]) == np.lexsort((low, high))).all()
