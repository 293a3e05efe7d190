import os
from collections import defaultdict

import numpy as np
import pytest

from corpus_rows import ODD_TEXTS, documents, prose
from ratelake.llm import packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE)


def test_texts_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(packing, "BUFFER_TOKENS", 5000)
    texts = [*ODD_TEXTS, *(prose(i, 1 + i * 31 % 500) for i in range(80)), prose(1, 5000)]
    rows = packing.pack_documents(documents(spark, texts), RANKS, 256).collect()
    with open(RANKS, "rb") as file:
        decode = packing.tokenizer(file.read()).decode
    pieces, used = defaultdict(dict), 0
    for r in rows:
        ids = np.frombuffer(r["token_ids"], "<u2")
        places = np.frombuffer(r["position_ids"], "<u2")
        ends = r["cu_seqlens"]
        assert len(ids) == len(places) == 256 and not ids[ends[-1] :].any()
        used += ends[-1]
        for doc, offset, start, end in zip(r["doc_ids"], r["doc_offsets"], ends, ends[1:]):
            pieces[doc][offset] = ids[start:end].tolist()
            assert places[start:end].tolist() == list(range(end - start))
    for i, text in enumerate(texts):
        found = [x for _, ids in sorted(pieces[i].items()) for x in ids]
        assert decode(found) == (text or "")
    assert used > 0.9 * 256 * len(rows)


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_equals_a_plain_search(seed):
    lengths = np.random.default_rng(seed).integers(1, 65, 300)
    rooms, want = [], []
    for piece in np.argsort(-lengths, kind="stable"):
        fits = [(room, s) for s, room in enumerate(rooms) if room >= lengths[piece]]
        if fits:
            s = min(fits)[1]
        else:
            s = len(rooms)
            rooms.append(64)
            want.append([])
        rooms[s] -= lengths[piece]
        want[s].append(piece)
    assert packing.best_fit(lengths, 64) == want


def test_empty_table(spark):
    assert packing.pack_documents(documents(spark, ["x"]).limit(0), RANKS).count() == 0


def test_long_blank_runs_give_the_same_tokens():
    with open(RANKS, "rb") as file:
        ranks = file.read()
    whole = packing.tokenizer(ranks)
    for run in (" " * 1500, " \n　" * 700, "\n" * 999 + " "):
        for text in (run, "a" + run, run + "b", "a" + run + "b" + run + run + "'s"):
            assert packing.token_ids(ranks, text) == whole.encode_ordinary(text)


@pytest.mark.parametrize("run", [" " * 3_000_000, " \n" * 2_000_000])
def test_blank_runs_of_any_length(spark, run):
    with open(RANKS, "rb") as file:
        ranks = file.read()
    text = "a" + run + "b"
    assert packing.tokenizer(ranks).decode(packing.token_ids(ranks, text)) == text
    rows = packing.pack_documents(documents(spark, [text]), RANKS, 1 << 16).collect()
    assert sum(r["cu_seqlens"][-1] for r in rows) == len(packing.token_ids(ranks, text))
