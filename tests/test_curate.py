"""Curation and its column encoders against SQL statements of the same results, on regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir
from ratelake.plans import curate as C
from ratelake.plans import listings as L
from ratelake.plans.curate import add_group_mean

CASES = [
    (C.curate_listings, C.CURATE_LISTINGS_SQL),
    (C.valid_listings, C.VALID_LISTINGS_SQL),
    (C.rejected_listings, C.REJECTED_LISTINGS_SQL),
    (C.published_columns, C.PUBLISHED_COLUMNS_SQL),
    (C.imputed_numbers, C.IMPUTED_NUMBERS_SQL),
    (C.stripped_price_levels, C.STRIPPED_PRICE_LEVELS_SQL),
    (C.price_level_codes, C.PRICE_LEVEL_CODES_SQL),
    (C.listing_flags, C.LISTING_FLAGS_SQL),
    (C.city_means, C.CITY_MEANS_SQL),
    (C.city_mean_differences, C.CITY_MEAN_DIFFERENCES_SQL),
    (C.country_city_means, C.COUNTRY_CITY_MEANS_SQL),
    (C.city_means_all_time, C.CITY_MEANS_ALL_TIME_SQL),
    (L.niche_listings, L.NICHE_LISTINGS_SQL),
    (L.niche_above_city, L.NICHE_ABOVE_CITY_SQL),
    (L.rated_listings, L.RATED_LISTINGS_SQL),
    (L.listings_per_country, L.LISTINGS_PER_COUNTRY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    sf = data_dir(scale)
    assert_same_rows(query(spark, sf), sql, sf)


def test_valid_and_rejected_partition_the_source(spark):
    sf = data_dir("odd")
    total = C.listing_rows(spark, sf).count()
    valid = C.valid_listings(spark, sf).select("row_id")
    rejected = C.rejected_listings(spark, sf).select("row_id")
    assert valid.count() + rejected.count() == total
    assert valid.intersect(rejected).count() == 0


def test_differences_sum_to_zero_per_city(spark):
    sf = data_dir("odd")
    sums = C.curate_listings(spark, sf).groupBy("city").agg(F.sum("rating_diff_city").alias("s"))
    assert all(abs(r.s) < 1e-6 for r in sums.collect())


def test_entry_slice_has_expected_columns(spark):
    df = L.niche_above_city(spark, data_dir("sf0.001"))
    assert df.columns == [
        "row_id", "restaurant_name", "country", "city", "avg_rating", "city_avg_rating",
        "rating_diff_city",
    ]
    rows = df.collect()
    assert all(r.rating_diff_city > 0 and r.avg_rating >= 4.5 for r in rows)
    diffs = [r.rating_diff_city for r in rows]
    assert diffs == sorted(diffs, reverse=True)


def test_shuffle_join_path_gives_the_same_means(spark):
    from ratelake.operators.group_stats import attach_group_mean
    from support import normalise

    enc = C.encode_listing(C.dlq_valid(C.listing_rows(spark, data_dir("odd"))))
    small = attach_group_mean(enc, ["city"], "avg_rating", "m")
    large = attach_group_mean(enc, ["city"], "avg_rating", "m", max_broadcast_groups=1)
    assert normalise(small.collect()) == normalise(large.collect())


def test_number_ends_with_its_last_digit(spark):
    from ratelake.functions.numbers import parse_number

    texts = ["4.5", " 4.5 ", "4.5\n", "\n4.5", "4.5\r\n", "1,204", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_number(F.col("t"))).collect()] == [4.5, 4.5] + [None] * 6


def test_city_mean_can_leave_out_the_own_rating(spark):
    rows = [(1, "Rome", 4.0), (2, "Rome", 5.0), (3, "Rome", 0.0), (4, "Bari", 3.0), (5, None, 2.0), (6, None, 4.0)]
    listings = spark.createDataFrame(rows, "row_id long, city string, avg_rating double")
    got = add_group_mean(listings, ["city"], others_only=True).collect()
    means = {r.row_id: (r.city_avg_rating, r.rating_diff_city) for r in got}
    assert means == {1: (2.5, 1.5), 2: (2.0, 3.0), 3: (4.5, -4.5), 4: (0.0, 3.0), 5: (4.0, -2.0), 6: (2.0, 2.0)}
