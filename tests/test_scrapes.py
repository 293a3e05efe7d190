"""Current listings, changes between scrapes, unmatched records and cuisine ratings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, normalise
from ratelake.plans import listings as L
from ratelake.plans import scrapes as S
from ratelake.session import new_run_dir, read_table

CASES = [
    (L.cuisine_ratings, L.CUISINE_RATINGS_SQL),
    (S.current_listings, S.CURRENT_LISTINGS_SQL),
    (S.listing_changes, S.LISTING_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    sf = data_dir(scale)
    assert_same_rows(query(spark, sf), sql, sf)


def test_loading_order_does_not_matter(spark):
    lines = read_table(spark, data_dir("sf0.001"), "listing_scrapes")
    parts = [lines.where(F.pmod("line_id", F.lit(3)) == k) for k in range(3)]
    tables = []
    for order in ([0, 1, 2], [2, 1, 0, 0]):
        table = S.CurrentListings(spark, new_run_dir(spark, "current"))
        for k in order:
            table.update(parts[k])
        tables.append(normalise(table.curated().collect()))
    assert tables[0] == tables[1] and tables[0]


def test_changes_of_made_up_scrapes(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    lines = spark.createDataFrame(
        [
            (9, day[0], "a", "4", "10"),
            (1, day[1], "a", "n/a", "12"),
            (2, day[1], "a", "5", "12.5"),  # the same scrape under a greater line_id
            (3, day[2], "a", None, "12.5"),
            (4, day[0], "b", "3", "1"),
            (5, day[0], None, "3", "1"),
            (6, day[1], None, "4", "1"),
        ],
        "line_id long, scraped_at timestamp, listing_ref string, avg_rating string, total_reviews_count string",
    )
    got = S.rescrape_changes(lines).orderBy("scraped_at").drop("scraped_at", "previous_scraped_at")
    assert [tuple(r) for r in got.collect()] == [
        ("a", 2, 5.0, 1.0, 12.5, 2.5),
        ("a", 3, None, None, 12.5, 0.0),
    ]


def test_unmatched_records_of_made_up_tables(spark):
    content = "listing_ref,restaurant_name\nr1,One\nr2,Two\n,None\nR1,Upper\nr2,Two\n"
    files = spark.createDataFrame([("f", content)], "file_path string, content string")
    lines = spark.createDataFrame(
        [(1, "x", "r1", "One"), (2, "x", None, "None"), (3, "x", "r3", None), (4, "x", "r3", "Three")],
        "line_id long, source_file string, listing_ref string, restaurant_name string",
    )
    got = {(r[0], r[1], r[2], r[3]) for r in S.reconcile(files, lines).collect()}
    assert got == {
        ("listing_scrapes", "f", 1, "r2"),
        ("listing_scrapes", "f", 2, None),
        ("listing_scrapes", "f", 3, "R1"),
        ("listing_scrapes", "f", 4, "r2"),
        ("landing_csv", "x", 2, None),
        ("landing_csv", "x", 3, "r3"),
        ("landing_csv", "x", 4, "r3"),
    }
