"""Hand-computed results on small made-up listing rows with the awkward cases:
doubled quotes, padded and unknown prices, imputed ratings, a city name shared by
two countries, null cities, case-sensitive flags and each kind of rejection."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratelake.operators.filters import count_by_key, niche_filter
from ratelake.plans import incremental as I
from ratelake.plans.curate import curate
from ratelake.schemas import RAW_SCHEMA
from ratelake.session import new_run_dir
from ratelake.sources import lake as lake_io
from ratelake.sources.topic import FolderTopic

T0 = dt.datetime(2026, 1, 5, 2, 0)

# Made-up listing lines:
# (row_id, name, country, city, lat, lon, rating, reviews, price, claimed, veg, gluten)
LINES = [
    (0, "Alba", "Spain", "Madrid", "40.4", "-3.7", "4.5", "120", "$", "Claimed", "Y", "Y"),
    (1, 'Bar "Sol", Centro', "Spain", "Madrid", "40.4", "-3.7", "3.0", "36.0", " $$ - $$$ ", "Unclaimed", "N", "Y"),
    (2, "Cima", "Spain", "Madrid", "40.5", "-3.6", None, None, None, None, None, None),
    (3, "Dune", "France", "Brest", "48.4", "-4.5", "5.0", "10", "$$$$", "Claimed", "Y", "Y"),
    (4, "Etna", "Belarus", "Brest", "52.1", "23.7", "3.0", "5", "€", "claimed", "y", "N"),
    (5, "Faro", "Spain", None, "36.5", "-6.3", "4.0", "oops", "$$", "Claimed", "N", "Y"),
    (6, "Gâteau", "France", None, "45.8", "4.8", "5.0", "7", "$", "Claimed", "Y", "N"),
    (7, None, "Spain", "Madrid", "40.4", "-3.7", "5.0", "1", "$", "Claimed", "Y", "Y"),
    (8, "Isla", None, "Madrid", "40.4", "-3.7", "5.0", "1", "$", "Claimed", "Y", "Y"),
    (9, "Jara", "Spain", "Madrid", "north", "-3.7", "5.0", "1", "$", "Claimed", "Y", "Y"),
    (10, "Kilo", "Spain", "Madrid", "40.4", None, "5.0", "1", "$", "Claimed", "Y", "Y"),
]
SECOND = [(11, "Luna", "Spain", "Madrid", "40.4", "-3.7", "4.5", "9", "$", "Claimed", "N", "Y")]

# row_id: (rating, city mean, difference, reviews, price code, claimed, veg, gluten)
EXPECTED = {
    0: (4.5, 2.5, 2.0, 120, 1, 1, 1, 1),
    1: (3.0, 2.5, 0.5, 36, 2, 0, 0, 1),
    2: (0.0, 2.5, -2.5, 0, 0, 0, 0, 0),
    3: (5.0, 4.0, 1.0, 10, 3, 1, 1, 1),
    4: (3.0, 4.0, -1.0, 5, 0, 0, 0, 0),
    5: (4.0, 4.5, -0.5, 0, 0, 1, 0, 1),
    6: (5.0, 4.5, 0.5, 7, 1, 1, 1, 0),
}


def raw_frame(spark, lines):
    rows = [(r[0], T0, "drop/2026-01-05/listings-01.csv", f"d{r[0]}") + r[1:] + (None,) for r in lines]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_curated_values(spark):
    got = curate(raw_frame(spark, LINES)).collect()
    assert {r.row_id for r in got} == set(EXPECTED)
    for r in got:
        want = EXPECTED[r.row_id]
        have = (r.avg_rating, r.city_avg_rating, r.rating_diff_city, r.total_reviews_count,
                r.price_level_num, r.is_claimed, r.is_veg_friendly, r.is_gluten_free)
        assert have == pytest.approx(want), r.row_id
    assert {r.row_id: r.restaurant_name for r in got}[1] == 'Bar "Sol", Centro'


def test_filters_and_counts(spark):
    curated = curate(raw_frame(spark, LINES))
    assert sorted(r.row_id for r in niche_filter(curated).collect()) == [0, 3]
    assert sorted(r.row_id for r in curated.where(F.col("avg_rating") > 0).collect()) == [0, 1, 3, 4, 5, 6]
    counts = {r.country: r["count"] for r in count_by_key(curated).collect()}
    assert counts == {"Spain": 4, "France": 2, "Belarus": 1}


def test_second_increment_has_its_own_mean(spark):
    root = new_run_dir(spark, "golden")
    log = I.CommitLog(spark, f"{root}/log")
    paths = I.EtlPaths.under(root)
    topic = FolderTopic(f"{root}/topic")
    first = I.IncrementalEtl(raw_frame(spark, LINES), log, paths, topic).run()
    assert (first.plan.start_row, first.plan.end_row) == (0, 11)
    etl = I.IncrementalEtl(raw_frame(spark, LINES + SECOND), log, paths, topic)
    second = etl.run()
    assert (second.plan.start_row, second.plan.end_row) == (11, 12)
    row = second.batch_rows.first()
    assert row.row_id == 11 and row.city_avg_rating == 4.5 and row.batch_id == 11
    assert lake_io.scan_lake(spark, paths.lake).count() == 8
    assert lake_io.scan_dead_letters(spark, paths.dead_letters).count() == 4
    third = etl.run()
    assert not third.plan.has_data
    assert lake_io.scan_lake(spark, paths.lake).count() == 8
