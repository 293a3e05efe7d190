"""Physical plans: pruning, pushdown, no Python evaluation, checked broadcasts."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from support import data_dir
from ratelake.operators.group_stats import attach_group_mean
from ratelake.plans import curate as C
from ratelake.plans import explore as E
from ratelake.plans import incremental as I
from ratelake.plans import listings as L
from ratelake.session import new_run_dir
from ratelake.sources import lake as lake_io


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_lake_country_read_prunes_folders(spark):
    sf = data_dir("sf0.001")
    root = new_run_dir(spark, "plan-lake")
    rows, history = I.source_tables(spark, sf)
    I.backfill_lake(rows, I.CommitLog(spark, f"{root}/log", history), I.EtlPaths.under(root))
    plan = plan_text(lake_io.scan_lake_country(spark, f"{root}/lake", "Italy"))
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters:")]
    assert filters and "country#" in filters[0] and "Italy" in filters[0]
    files = lake_io.scan_lake_country(spark, f"{root}/lake", "Italy").inputFiles()
    assert files and all("/country=Italy/" in f for f in files)
    files = lake_io.scan_lake_batch(spark, f"{root}/lake", 0).inputFiles()
    assert files and all("/batch_id=0/" in f for f in files)


def test_increment_filter_reaches_the_scan(spark):
    plan = plan_text(I.increment_rows(spark, data_dir("sf0.001"), 10, 20))
    assert "PushedFilters: [IsNotNull(row_id), GreaterThanOrEqual(row_id,10), LessThan(row_id,20)]" in plan


def test_curation_reads_only_needed_columns_and_broadcasts_group_table(spark):
    plan = plan_text(L.niche_above_city(spark, data_dir("sf0.001")))
    assert "cuisines" not in plan and "landed_at" not in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "Window" not in plan


def test_group_table_over_the_bound_is_not_broadcast(spark):
    enc = C.encode_listing(C.dlq_valid(C.listing_rows(spark, data_dir("sf0.001"))))
    plan = plan_text(attach_group_mean(enc, ["city"], "avg_rating", "m", max_broadcast_groups=1))
    assert "BroadcastHashJoin" not in plan and "ShuffledHashJoin" in plan


def test_no_python_evaluation_in_plans(spark):
    sf = data_dir("sf0.001")
    for df in [
        C.curate_listings(spark, sf),
        E.feature_correlations(spark, sf),
        E.price_level_boxes(spark, sf),
        I.incremental_etl(spark, sf),
    ]:
        plan = plan_text(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_group_table_over_the_byte_bound_is_not_broadcast(spark, monkeypatch):
    from ratelake.operators import group_stats

    enc = C.encode_listing(C.dlq_valid(C.listing_rows(spark, data_dir("sf0.001"))))
    monkeypatch.setattr(group_stats, "MAX_BROADCAST_BYTES", 10)
    plan = plan_text(attach_group_mean(enc, ["city"], "avg_rating", "m"))
    assert "BroadcastHashJoin" not in plan and "ShuffledHashJoin" in plan
    rows, size = group_stats.table_size(spark.createDataFrame([("ab", 1.0), (None, 2.0)], "k string, v double"))
    assert (rows, size) == (2, 2 + 8 + 0 + 8)
