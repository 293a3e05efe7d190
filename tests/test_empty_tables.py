"""Every job runs on empty tables: no listing lines, commits, topic records or files."""

from __future__ import annotations

import pytest

from support import data_dir
from ratelake.plans import audits, curate, explore, incremental, listings, messages, models, streams
from ratelake.sources import landing_csv

TABLES = ["listing_rows", "ingest_commits", "topic_messages", "landing_csv"]

JOBS = [
    curate.curate_listings, curate.country_city_means, curate.city_means_all_time,
    listings.niche_above_city, listings.listings_per_country,
    explore.explore_ratings, explore.review_count_quantiles, explore.price_level_outliers,
    incremental.next_increment, incremental.incremental_etl, incremental.restart_after_failure,
    incremental.lake_backfill, incremental.lake_partition_sizes, incremental.publish_to_topic,
    messages.decoded_messages, messages.published_listings, landing_csv.landing_records,
    streams.stream_consumer, streams.niche_csv_export,
    models.linear_rating_model, models.forest_rating_model, models.model_comparison,
    models.linear_predictions, models.forest_importances,
    audits.committed_lake_rows, audits.dead_letter_reasons, audits.rating_drift_by_batch,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet").limit(0).write.parquet(
            str(root / f"{t}.parquet")
        )
    return str(root)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_on_empty_tables(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    assert isinstance(rows, list)


def test_empty_results_keep_their_shape(spark, empty_dir):
    q = explore.review_count_quantiles(spark, empty_dir).collect()
    assert len(q) == 7 and all(r.value is None for r in q)
    assert all(r.coefficient is None for r in models.linear_weights(spark, empty_dir).collect())
    rmse = models.linear_rmse(spark, empty_dir).first()
    assert rmse.n_test == 0 and rmse.rmse is None
    nxt = incremental.next_increment(spark, empty_dir).first()
    assert nxt.start_row == 0 and nxt.end_row == 0 and nxt.n_rows == 0 and not nxt.has_data
