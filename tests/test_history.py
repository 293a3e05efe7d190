import datetime as dt

import pytest

from ratelake.plans.history import (
    LISTING_VERSIONS_SQL,
    ListingHistory,
    listing_versions,
    one_line_per_scrape,
)
from ratelake.plans.scrapes import LINE_SCHEMA
from ratelake.session import new_run_dir, read_table
from support import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_versions_match_sql(spark, scale):
    assert_same_rows(listing_versions(spark, data_dir(scale)), LISTING_VERSIONS_SQL, data_dir(scale))


def test_order_and_repeats_of_loads_do_not_matter(spark):
    folder = data_dir("sf0.001")
    lines = read_table(spark, folder, "listing_scrapes")
    history = ListingHistory(spark, new_run_dir(spark, "history"), buckets=4)
    assert history.versions().count() == 0
    history.load(lines.limit(0))
    for part in (2, 0, 1, 0):
        history.load(lines.where(f"line_id % 3 = {part}"))
    assert_same_rows(history.versions(), LISTING_VERSIONS_SQL, folder)


def test_versions_cover_the_time_without_gaps(spark):
    # Made-up scrapes: a rating that changes, changes back, and a late line in between.
    day = lambda d: dt.datetime(2026, 1, d)
    lines = read_table(spark, data_dir("sf0.001"), "listing_scrapes").where("listing_ref is not null").limit(1)
    cells = lines.first().asDict()

    def scrapes(*rows):
        made = [cells | {"line_id": i, "scraped_at": day(d), "avg_rating": x, "listing_ref": "made-up"} for i, d, x in rows]
        return spark.createDataFrame(made, lines.schema)

    history = ListingHistory(spark, new_run_dir(spark, "history"), buckets=2)
    history.load(scrapes((1, 1, "4"), (2, 3, "4.0"), (3, 5, "5"), (4, 9, "4")))
    spans = lambda: sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.n_scrapes, r.avg_rating) for r in history.versions().collect())
    assert spans() == [(1, 5, 2, 4.0), (5, 9, 1, 5.0), (9, None, 1, 4.0)]
    history.load(scrapes((5, 2, None), (6, 9, "5")))
    assert spans() == [(1, 2, 1, 4.0), (2, 3, 1, None), (3, 5, 1, 4.0), (5, None, 2, 5.0)]
    assert [r.avg_rating for r in history.as_of(day(4)).collect()] == [4.0]
    assert history.as_of(dt.datetime(2025, 12, 31)).count() == 0


def test_versions_are_shuffled_and_sorted_once(spark):
    # Made-up scrapes, some without any values.
    cells = {c: None for c in LINE_SCHEMA.names} | {"listing_ref": "made-up"}
    lines = [cells | {"line_id": i, "scraped_at": dt.datetime(2026, 1, 1 + i // 2)} for i in range(6)]
    history = ListingHistory(spark, new_run_dir(spark, "history"), buckets=2)
    history.load(spark.createDataFrame(lines, LINE_SCHEMA))
    versions = history.versions()
    assert [(r.n_scrapes, r.valid_to, r.country) for r in versions.collect()] == [(3, None, None)]
    plan = history.versions()._jdf.queryExecution().executedPlan().toString()
    assert (plan.count(" Exchange "), plan.count(" Sort ")) == (1, 1)


def test_merge_shuffles_once(spark):
    # Made-up scrapes: one that comes twice, and one line that a later one replaces.
    cells = {c: None for c in LINE_SCHEMA.names} | {"listing_ref": "made-up", "scraped_at": dt.datetime(2026, 1, 1)}
    lines = spark.createDataFrame([cells | {"line_id": i} for i in (1, 2, 2)], LINE_SCHEMA)
    merged = one_line_per_scrape(lines.selectExpr("*", "pmod(hash(listing_ref), 2) AS bucket"))
    assert merged._jdf.queryExecution().executedPlan().toString().count(" Exchange ") == 1
    assert "bucket" in merged.columns and [r.line_id for r in merged.collect()] == [2]
