"""Property tests of the column rules against plain-Python statements of them.

Each Hypothesis example is a whole list of values evaluated in one Spark job.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratelake.functions.encoding import ordinal_encode, strip_whitespace
from ratelake.functions.numbers import parse_number
from ratelake.schemas import CSV_EXPORT_COLUMNS
from ratelake.sources.landing_csv import parse_csv_exports

NUMERAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
# The Unicode White_Space characters.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0         "
    "       　"
)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def python_number(text):
    if text is None:
        return None
    s = text.strip(" ")
    return float(s) if NUMERAL.fullmatch(s) else None


def python_strip(text):
    if text is None:
        return None
    return text.strip(WHITE_SPACE)


number_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE ,na/", max_size=12),
    st.from_regex(r"\A ?[+-]?[0-9]{1,6}(\.[0-9]{1,4})?([eE][+-]?[0-9]{1,2})? ?\Z"),
)


@SLOW
@given(st.lists(number_text, min_size=1, max_size=200))
def test_number_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.n for r in df.select("i", parse_number(F.col("v")).alias("n")).collect()}
    for i, v in enumerate(values):
        want = python_number(v)
        assert (got[i] is None) == (want is None), v
        if want is not None:
            assert abs(got[i] - want) <= 1e-9 * max(1.0, abs(want)), v


padded = st.builds(
    lambda a, mid, b: a + mid + b,
    st.text(alphabet=WHITE_SPACE, max_size=3),
    st.text(alphabet="$ -€abc​" + WHITE_SPACE, max_size=8),
    st.text(alphabet=WHITE_SPACE, max_size=3),
)


@SLOW
@given(st.lists(st.one_of(st.none(), padded, st.sampled_from(["$", "$$ - $$$", "$$$$", " $ "])),
                min_size=1, max_size=200))
def test_strip_and_price_codes(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", strip_whitespace(F.col("v")).alias("s"),
                     ordinal_encode(F.col("v")).alias("c"),
                     ordinal_encode(F.col("v"), strip=False).alias("raw")).collect()
    codes = {"$": 1, "$$ - $$$": 2, "$$$$": 3}
    for r in rows:
        v = values[r.i]
        assert r.s == python_strip(v)
        assert r.c == codes.get(python_strip(v), 0)
        assert r.raw == codes.get(v, 0)


cell = st.one_of(st.none(), st.text(alphabet='ab ,"\n\r€é', max_size=6))


def render(value):
    if value is None:
        return ""
    if value == "" or any(c in value for c in ',"\n\r'):
        return '"' + value.replace('"', '""') + '"'
    return value


@SLOW
@given(st.lists(st.lists(cell, min_size=1, max_size=15), min_size=0, max_size=30),
       st.sampled_from(["\n", "\r\n"]), st.booleans())
def test_csv_round_trip(spark, records, line_end, final_break):
    # Made-up export files rendered from generated cells.
    header = ",".join(CSV_EXPORT_COLUMNS)
    lines = [header] + [",".join(render(v) for v in rec) for rec in records]
    content = line_end.join(lines) + (line_end if final_break else "")
    df = spark.createDataFrame([("f.csv", content)], "file_path string, content string")
    got = parse_csv_exports(df).orderBy("record_no").collect()
    # A record whose only cell is null renders as an empty line, which is no record.
    kept = [rec for rec in records if not (len(rec) == 1 and rec[0] is None)]
    assert len(got) == len(kept)
    for r, rec in zip(got, kept):
        for j, name in enumerate(CSV_EXPORT_COLUMNS):
            want = rec[j] if j < len(rec) else None
            if name in ("latitude", "longitude", "avg_rating", "total_reviews_count"):
                want = python_number(want)
            assert r[name] == want, (name, rec)
