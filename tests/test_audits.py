"""Committed-only lake reads, dead-letter reasons and rating drift."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_dir
from ratelake.plans import audits as A

CASES = [
    (A.committed_lake_rows, A.COMMITTED_LAKE_ROWS_SQL),
    (A.dead_letter_reasons, A.DEAD_LETTER_REASONS_SQL),
    (A.rating_drift_by_batch, A.RATING_DRIFT_BY_BATCH_SQL),
    (A.exact_duplicate_lines, A.EXACT_DUPLICATE_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    sf = data_dir(scale)
    assert_same_rows(query(spark, sf), sql, sf)


def test_uncommitted_batch_is_hidden(spark):
    from ratelake.plans import incremental as I

    sf = data_dir("sf0.001")
    etl = I.new_etl(spark, sf, "hidden")
    batch = etl.commit_log.committed_offset()

    def crash(stage):
        if stage == "lake":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        etl.run(on_stage=crash)
    lake = etl.paths.lake
    assert A.scan_committed(spark, lake, etl.commit_log).where(f"batch_id = {batch}").count() == 0
    etl.run()
    assert A.scan_committed(spark, lake, etl.commit_log).where(f"batch_id = {batch}").count() > 0


def test_committed_rows_are_filtered_where_they_are_read(spark):
    from ratelake.plans import incremental as I

    rows, history = I.source_tables(spark, data_dir("sf0.001"))
    root = A.new_run_dir(spark, "committed-test")
    log = I.CommitLog(spark, f"{root}/commit_log", history)
    I.backfill_lake(rows, log, I.EtlPaths.under(root))
    committed = A.scan_committed(spark, f"{root}/lake", log)
    plan = committed._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "rightHint=(strategy=broadcast)" in plan


def test_duplicate_lines_on_made_up_rows(spark):
    # Made-up lines: two groups of copies, one with nulls, and a near copy.
    rows = spark.createDataFrame(
        [(1, "a", None), (2, "a", None), (3, "a", "x"), (4, "b", "y"), (5, "b", "y"), (6, "b", "y")],
        "row_id long, c1 string, c2 string",
    )
    got = sorted(tuple(r) for r in A.duplicate_lines(rows, ["c1", "c2"]).collect())
    assert got == [(2, 1, 2), (5, 4, 3), (6, 4, 3)]
