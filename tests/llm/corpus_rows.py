"""Small document rows for the tests; all texts are made up."""

import random

SYLLABLES = {
    "en": "the and ing er on th in re st ed ou an ble".split(),
    "de": "der und ung sch eit ein ge ver ich zu ß ü ä".split(),
    "fr": "le de eau ment ou ai é è que ré tion eux oi".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def word(rng, lang="en"):
    return "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))


def prose(seed, n, lang="en"):
    rng = random.Random(seed)
    stop = {"en": ["the", "of", "and"], "de": ["der", "und", "mit"], "fr": ["le", "de", "que"]}[lang]
    return " ".join(
        rng.choice(stop) if rng.random() < 0.3 else word(rng, lang) for _ in range(n)
    )


ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    " ",
    "ÉCOLE İstanbul K \U0001f600 x",
    "a\x0bb\x0cc\rd",
    "\n\nsame line here\nsame line here\n \n",
    "x " * 5000,
    "1 2 3 4 5 6 7 8 " * 3,
]


def rows_of(texts, langs=None, sources=None):
    return [
        (i, t, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", len(t or ""))
        for i, t in enumerate(texts)
    ]


def documents(spark, texts, **more):
    """Documents with an extra column whose name is also that of a result."""
    rows = [(*r, "extra") for r in rows_of(texts, **more)]
    return spark.createDataFrame(rows, SCHEMA + ", score string")
