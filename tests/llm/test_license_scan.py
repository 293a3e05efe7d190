import re

from corpus_rows import ODD_TEXTS, documents, prose
from ratelake.llm.license_scan import CONTAINMENT, OTHER_WORDS, PHRASES, TEMPLATES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def slow_scan(text):
    """The same labels by comparing every run of words with every template."""
    text = (text or "").translate(LOWER)
    words = WORD.findall(text)
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        starts += found
        base |= {label} if found else set()
    every, best = set(base), 1.0 if starts else 0.0
    for label, notice in TEMPLATES:
        wanted, length = set(notice.split()), len(notice.split()) + OTHER_WORDS
        for start in range(len(words)):
            share = len(wanted & set(words[start : start + length])) / len(wanted)
            if share >= CONTAINMENT:
                every.add(label)
                best = max(best, share)
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(every)),
        best,
    )


def test_labels_equal_comparison_of_all_runs(spark):
    texts = [
        *ODD_TEXTS,
        prose(1, 80) + "\nReleased under the MIT License.\n" + prose(2, 20),
        "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.",
        "under THE-mit license, under the mit licensed; Xunder the mit license",
        "This work is licensed under the GNU General Public License, version 3.",
        "redistribution and use in source or binary forms with or without modification permitted",
        "\U0001f600 é under the mit license under\nthe\nmit\nlicense \U0001f600",
        "Copyright 2020 the authors. All rights reserved.",
    ]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id > 11"))
    got = sorted((tuple(r) for r in scan_licenses(docs).collect()), key=str)
    want = [(i, *slow_scan(t)) for i, t in enumerate(texts)]
    assert got == sorted(want + want[12:], key=str)


def test_wrapped_notices_and_words_far_apart(spark):
    texts = [
        "# Redistribution and use in source and binary forms, with or without\n"
        "# modification, are permitted provided that the following conditions are met:",
        " * This Source Code Form is subject to the terms of the Mozilla Public\n"
        " * License, v. 2.0. If a copy of the MPL was not distributed with this file",
        "Copyright (c) 2019-2021 Example Software Foundation and its contributors.\nAll rights reserved.",
        " ".join(["copyright", prose(1, 60), "all", prose(2, 60), "rights", prose(3, 60), "reserved"]),
    ]
    labels = {r["doc_id"]: r["labels"] for r in scan_licenses(documents(spark, texts)).collect()}
    assert labels == {0: "bsd", 1: "mpl-2", 2: "all-rights-reserved", 3: ""}


def test_empty_table(spark):
    assert scan_licenses(documents(spark, ["x"]).limit(0)).count() == 0
