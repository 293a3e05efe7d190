"""Rule-based text quality: a table of thresholds compiled into one Spark projection.

Every measure is a built-in Spark expression over the whole text, so a scan of
the corpus computes all of them without a shuffle and without Python. Repeated
passages are found from sorted window hashes, in n log n of the text's words.

Words are runs of anything but ASCII white space. Null texts count as empty;
each input row gives one output row, repeated rows and ids included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.session import read_table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8  # a power of two

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for with on as are was be by this from at or "
    "der die das und den von zu mit ist nicht ein eine im dem des auf sich auch "
    "le la les de des du et un une en est que qui dans pour par sur pas au avec "
    "el los las del y por una para con no se su al lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text only if the ratio `part` / `whole` lies within [least, most]."""

    name: str
    part: str
    whole: str
    least: float | None = None
    most: float | None = None


# Parts and wholes are columns that `text_measures` adds.
DEFAULT_RULES = (
    Rule("short_words", "word_chars", "n_words", least=2.0),
    Rule("long_words", "word_chars", "n_words", most=20.0),
    Rule("symbols", "n_symbols", "n_words", most=0.3),
    Rule("stop_words", "n_stop_words", "n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules read: words, characters, symbols, lines, repeats.

    n_repeat_words counts the words inside any 8-word window that occurs at least
    twice in the text. The steps are separate projections so that each array is
    computed once; Spark runs them in one stage.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns(
        {
            "_words": F.array_remove(F.split(whole, SPACE + "+"), ""),
            "_lines": lines,
            "word_chars": (F.length(whole) - F.regexp_count(whole, F.lit(SPACE))).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
        }
    )
    hashed = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_stop_words": F.size(
                F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))
            ).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    )
    # Hashes of 2, 4 and 8 words in a row, each from two of the step before.
    width = 1
    while width < WINDOW:
        later = F.slice("_hashes", width + 1, F.col("n_words").cast("int"))
        hashed = hashed.withColumn(
            "_hashes", F.zip_with("_hashes", later, lambda a, b: F.xxhash64(a, b))
        )
        width *= 2
    windows = hashed.withColumn(
        "_windows",
        F.when(
            F.col("n_words") > WINDOW,
            F.slice("_hashes", 1, F.col("n_words").cast("int") - (WINDOW - 1)),
        ),
    )
    # Sorting (hash, place) pairs is needed only where some window repeats.
    ordered = windows.withColumn(
        "_ordered",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(
                F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
            ),
        ),
    )
    before = lambda i: F.get("_ordered", i - 1)["hash"]
    after = lambda i: F.get("_ordered", i + 1)["hash"]
    starts = ordered.withColumn(
        "_starts",
        F.sort_array(
            F.transform(
                F.filter(
                    "_ordered", lambda w, i: (w["hash"] == before(i)) | (w["hash"] == after(i))
                ),
                lambda w: w["at"],
            )
        ),
    )
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda so_far, at: F.struct(
            (so_far["words"] + at + WINDOW - F.greatest(at, so_far["end"])).alias("words"),
            (at + WINDOW).alias("end"),
        ),
        lambda so_far: so_far["words"],
    )
    return starts.withColumn(
        "n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")
    ).drop("_words", "_lines", "_hashes", "_windows", "_ordered", "_starts")


def failed_rules(rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """The names of the rules that a row of measures breaks, in table order.

    A ratio over nothing (no words, no lines) breaks no rule.
    """
    broken = []
    for rule in rules:
        value = F.try_divide(F.col(rule.part), F.col(rule.whole))
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def rate_quality(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Measures and verdict per document.

    `base_failed` marks texts under 20 words or with over 30% of their words in
    repeated windows; `kept` is false for these and for texts that break a rule.
    """
    measured = text_measures(docs.select("doc_id", "text"))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rated = measured.withColumns({"base_failed": base, "failed_rules": failed_rules(rules)})
    return rated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
        "failed_rules",
        "n_stop_words",
        "n_lines",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return rate_quality(read_table(spark, data_dir, "documents"))
