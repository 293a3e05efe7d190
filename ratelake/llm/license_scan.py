"""Licence notices in documents: phrase places and an exact set-similarity join.

Two ways to label a document. Fixed phrases are searched word by word. Beyond
them, runs of words are compared as sets with a table of notice templates: a text
carries a template's label if some run of the template's length and `OTHER_WORDS`
more contains at least `CONTAINMENT` of the template's distinct words. Line breaks
don't matter, as notices are wrapped at any width. The join is exact and avoids
comparing all runs with all templates:

- template words are ordered by how many texts of the corpus hold them, rarest
  first, and a run can only reach the threshold if it holds one of the first
  `n - ceil(CONTAINMENT * n) + 1` of them (prefix filter);
- all runs around such a word are out if the words around it are too few even
  together.

Words are runs of ASCII letters, digits and any non-ASCII characters; A-Z counts
as a-z. Null texts count as empty. Repeated rows each get their own result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.session import read_table

LETTER = r"[\p{Alnum}[^\p{ASCII}]]"
BREAK = r"[\p{ASCII}&&[^\p{Alnum}]]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

CONTAINMENT = 0.9
OTHER_WORDS = 12  # room for years and names within a notice

# Usual notices by label.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("all-rights-reserved", "copyright all rights reserved"),
]


def phrase_pattern(phrase: str) -> str:
    """The phrase's words in a row, whatever separates them, in either case."""
    return f"(?i)(?<!{LETTER})" + BREAK.join(phrase.split()) + f"(?!{LETTER})"


def holds(text: Column, words: list[str], combine: Callable) -> Column:
    """A cheap first test: whether all (`and_`) or any (`or_`) words stand in the text.

    Words inside longer words count too. The text is lower-cased once.
    """
    test = lambda low: reduce(combine, (low.contains(w) for w in words))
    return F.exists(F.array(F.lower(text)), test)


def with_phrase_places(docs: DataFrame) -> DataFrame:
    """Replace `text` by its word count and the counts and word places of all phrases."""
    whole = F.coalesce("text", F.lit(""))
    counts = {
        f"_count_{i}": F.when(
            holds(whole, p.split(), and_), F.regexp_count(whole, F.lit(phrase_pattern(p)))
        ).otherwise(0)
        for i, p in enumerate(PHRASES)
    }
    some = "|".join(phrase_pattern(p)[4:] for p in PHRASES)
    words_before = lambda pattern: F.when(
        F.col("n_base") > 0,
        F.regexp_count(F.regexp_extract(whole, pattern, 1), F.lit(LETTER + "+")),
    ).cast("long")
    found = [F.when(F.col(c) > 0, F.lit(x)) for c, x in zip(counts, PHRASES.values())]
    return (
        docs.withColumns(counts)
        .withColumn("n_base", sum((F.col(c) for c in counts), F.lit(0)).cast("long"))
        .withColumns(
            {
                "n_words": F.regexp_count(whole, F.lit(LETTER + "+")).cast("long"),
                "first_word": words_before(f"(?is)^(.*?)(?:{some})"),
                "last_word": words_before(f"(?is)^(.*)(?:{some})"),
                "base_found": F.array_sort(F.array_distinct(F.array_compact(F.array(*found)))),
            }
        )
        .drop("text", *counts)
    )


def surroundings(docs: DataFrame, keep: list[str], rare_words: list[str], reach: int) -> DataFrame:
    """One row per rare word in a text: the columns of `keep`, the word and those around it.

    `words` holds up to `reach` words on either side, `place` is the rare word's place there.
    """
    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), BREAK), "")

    def around(every: Column) -> Column:
        def of_word(word: Column, at: Column) -> Column:
            first = F.greatest(at - reach, F.lit(0))
            near = F.slice(every, first + 1, at - first + reach + 1)
            found = F.struct(word.alias("word"), (at - first).alias("place"), near.alias("words"))
            return F.when(word.isin(rare_words), found)

        return F.array_compact(F.transform(every, of_word))

    # As a lambda's argument the text is split once, not once per word.
    return docs.select(*keep, F.explode(F.flatten(F.transform(F.array(words), around))).alias("near")).select(
        *keep, "near.*"
    )


def template_prefixes(docs: DataFrame, templates: list[tuple[str, str]]) -> list[tuple]:
    """Rows (label, words, need, length, word): each template's prefix words.

    Words are ordered by the number of texts that hold them, rarest first; any
    order gives the same matches, this one the fewest candidates. Only words of
    the templates are counted, so the table on Spark's driver is as small as the
    template list.
    """
    vocabulary = sorted({w for _, t in templates for w in t.split()})
    held = F.array_intersect(
        F.split(F.lower("text"), BREAK), F.array(*map(F.lit, vocabulary))
    )
    counted = docs.select(F.explode(held).alias("word")).groupBy("word").count()
    held_by = {r["word"]: r["count"] for r in counted.collect()}
    rows = []
    for label, notice in templates:
        length = len(notice.split()) + OTHER_WORDS
        words = sorted(set(notice.split()), key=lambda w: (held_by.get(w, 0), w))
        need = math.ceil(CONTAINMENT * len(words) - 1e-9)
        prefix = words[: len(words) - need + 1]
        rows += [(label, words, need, length, word) for word in prefix]
    return rows


def matching_templates(docs: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """(doc_id, text_hash, found, score): labels of the templates that a text contains."""
    spark = docs.sparkSession
    rows = template_prefixes(docs, templates)
    prefixes = spark.createDataFrame(
        rows, "label string, wanted array<string>, need int, length int, word string"
    )
    key = ["doc_id", "text_hash"]
    rare_words = sorted({r[-1] for r in rows})
    holding = docs.where(holds(F.col("text"), rare_words, or_)).withColumn("text_hash", F.xxhash64("text"))
    reach = max(r[3] for r in rows) - 1
    # The template table is a parameter of this job, a few kilobytes.
    candidates = surroundings(holding, key, rare_words, reach).join(F.broadcast(prefixes), "word")
    shared = lambda words: F.size(F.array_intersect("wanted", words))
    starts = F.sequence(F.greatest(F.col("place") - F.col("length") + 1, F.lit(0)), "place")
    best = F.array_max(
        F.transform(starts, lambda start: shared(F.slice("words", start + 1, F.col("length"))))
    )
    return (
        candidates.where(shared("words") >= F.col("need"))
        .withColumn("shared", best)
        .where("shared >= need")
        .groupBy(*key)
        .agg(
            F.collect_set("label").alias("found"),
            F.max(F.col("shared") / F.size("wanted")).alias("score"),
        )
    )


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Licence labels of every document.

    `base_labels` come from the phrases alone, `labels` also from the templates;
    both are distinct, sorted and comma-joined, empty if there are none. `score`
    is 1 with a phrase, else the best template containment, else 0.
    """
    docs = docs.select("doc_id", "text")
    placed = with_phrase_places(docs.withColumn("text_hash", F.xxhash64("text")))
    matched = matching_templates(docs, templates).select(
        F.col("doc_id").alias("matched_id"), F.col("text_hash").alias("matched_hash"), "found", "score"
    )
    same = F.col("doc_id").eqNullSafe(F.col("matched_id")) & (
        F.col("text_hash") == F.col("matched_hash")
    )
    every = F.array_union("base_found", F.coalesce("found", F.array().cast("array<string>")))
    return placed.join(matched, same, "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_found", ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
