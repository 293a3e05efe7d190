"""Exploration profiles against SQL statements of the same results and their stated laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, duck
from ratelake.operators import profiling
from ratelake.plans import explore as E

CASES = [
    (E.listing_table_profile, E.LISTING_TABLE_PROFILE_SQL),
    (E.rating_summary, E.RATING_SUMMARY_SQL),
    (E.rating_histogram, E.RATING_HISTOGRAM_SQL),
    (E.correlation_rows, E.CORRELATION_ROWS_SQL),
    (E.feature_correlations, E.FEATURE_CORRELATIONS_SQL),
    (E.price_level_boxes, E.PRICE_LEVEL_BOXES_SQL),
    (E.price_level_outliers, E.PRICE_LEVEL_OUTLIERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    sf = data_dir(scale)
    assert_same_rows(query(spark, sf), sql, sf)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_review_quantiles_within_rank_error(spark, scale):
    sf = data_dir(scale)
    got = E.review_count_quantiles(spark, sf).orderBy("q").collect()
    con = duck(sf)
    values = sorted(
        v for (v,) in con.execute(
            "SELECT CASE WHEN regexp_full_match(trim(total_reviews_count), "
            "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(total_reviews_count) "
            "AS DOUBLE) END FROM listing_rows"
        ).fetchall() if v is not None
    )
    n = len(values)
    assert [r.q for r in got] == E.QUANTILE_PROBABILITIES
    prev = -math.inf
    for r in got:
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, r
        assert any(abs(i - r.q * n) <= 0.01 * n + 1 for i in ranks), r
        assert r.value >= prev
        prev = r.value


def test_histogram_counts_sum_to_values_and_constant_column(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (None,)], "x double")
    rows = profiling.histogram(df, "x").orderBy("bin").collect()
    assert len(rows) == 10 and sum(r["count"] for r in rows) == 2
    assert rows[0].bin_lo == 1.5 and rows[-1].bin_hi == 2.5
    assert rows[5]["count"] == 2  # 2.0 sits at the left edge of bin 6


def test_describe_empty_and_small(spark):
    empty = spark.createDataFrame([(None,)], "x double")
    got = {r.statistic: r.value for r in profiling.describe_numeric(empty, "x").collect()}
    assert got["count"] == 0 and got["null_count"] == 1 and got["mean"] is None
    one = spark.createDataFrame([(3.0,)], "x double")
    got = {r.statistic: r.value for r in profiling.describe_numeric(one, "x").collect()}
    assert got["std"] is None and got["50%"] == 3.0


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("b", "b")] is None and got[("a", "b")] is None


def test_box_outlier_rows_match_counts(spark):
    sf = data_dir("odd")
    boxes = {r.price_level: r.n_outliers for r in E.price_level_boxes(spark, sf).collect()}
    outl = E.price_level_outliers(spark, sf).groupBy("price_level").count().collect()
    for r in outl:
        assert boxes[r.price_level] == r["count"]
    assert sum(boxes.values()) == sum(r["count"] for r in outl)


def test_explore_report_has_every_section(spark):
    rep = E.explore_ratings(spark, data_dir("sf0.001"))
    sections = {r.section for r in rep.select("section").distinct().collect()}
    assert sections == {"size", "rating_summary", "rating_histogram", "correlation", "price_level_box"}
    assert rep.where(F.col("section") == "correlation").count() == 36
