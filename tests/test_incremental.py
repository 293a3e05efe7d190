"""Incremental ETL: offsets, slices, the three tasks, recovery and the lake layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir
from ratelake.plans import incremental as I
from ratelake.sources import lake as lake_io
from ratelake.sources.topic import read_topic

CASES = [
    (I.next_increment, I.NEXT_INCREMENT_SQL),
    (I.increment_rows, I.INCREMENT_ROWS_SQL),
    (I.extract_and_validate, I.EXTRACT_AND_VALIDATE_SQL),
    (I.staged_rows, I.EXTRACT_AND_VALIDATE_SQL),
    (I.dead_letter_batch, I.DEAD_LETTER_BATCH_SQL),
    (I.transform_and_partition, I.INCREMENTAL_ETL_SQL),
    (I.incremental_etl, I.INCREMENTAL_ETL_SQL),
    (I.restart_after_failure, I.INCREMENTAL_ETL_SQL),
    (I.capped_publish_rows, I.CAPPED_PUBLISH_ROWS_SQL),
    (I.lake_backfill, I.LAKE_BACKFILL_SQL),
    (I.lake_rows, I.LAKE_BACKFILL_SQL),
    (I.lake_country_rows, I.LAKE_COUNTRY_ROWS_SQL),
    (I.lake_partition_sizes, I.LAKE_PARTITION_SIZES_SQL),
    (I.lake_write_whole_source, I.LAKE_WRITE_WHOLE_SOURCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    sf = data_dir(scale)
    assert_same_rows(query(spark, sf), sql, sf)


def test_two_increments_then_empty_then_failure_and_retry(spark):
    from ratelake.operators.quality import dlq_rejected, dlq_valid
    from ratelake.session import new_run_dir
    from ratelake.sources.topic import FolderTopic

    sf = data_dir("sf0.001")
    rows, _ = I.source_tables(spark, sf)
    ids = sorted(r.row_id for r in rows.select("row_id").collect())
    cut = ids[len(ids) // 2]
    root = new_run_dir(spark, "two-increments")
    log = I.CommitLog(spark, f"{root}/log")  # no history: the first run starts at 0
    paths = I.EtlPaths.under(root)
    topic = FolderTopic(f"{root}/topic")

    first = I.IncrementalEtl(rows.where(F.col("row_id") < cut), log, paths, topic, publish_cap=100)
    r1 = first.run()
    assert r1.plan.start_row == 0 and r1.plan.end_row == cut
    assert r1.published.sent == 100 and r1.published.left_out == r1.batch_rows.count() - 100

    grown = I.IncrementalEtl(rows, log, paths, topic, publish_cap=100)

    def crash(stage):
        if stage == "publish":
            raise RuntimeError("stopped before the commit")

    with pytest.raises(RuntimeError):
        grown.run(on_stage=crash)
    r2 = grown.run()
    assert r2.plan.start_row == cut
    r3 = grown.run()
    assert not r3.plan.has_data and r3.batch_rows.count() == 0

    entries = log.entries().orderBy("run_id").collect()
    assert [e.status for e in entries] == ["committed", "failed", "committed"]
    assert entries[1].start_row == entries[2].start_row == cut

    lake = lake_io.scan_lake(spark, paths.lake)
    assert lake.count() == dlq_valid(rows).count()
    assert lake.select("row_id").distinct().count() == lake.count()
    assert {r.batch_id for r in lake.select("batch_id").distinct().collect()} == {0, cut}
    dead = lake_io.scan_dead_letters(spark, paths.dead_letters)
    assert dead.count() == dlq_rejected(rows).count()
    assert dead.select("row_id").distinct().count() == dead.count()
    # The failed attempt published before it crashed; the retry replaced its messages.
    sent = read_topic(spark, topic)
    assert sent.count() == sent.select("offset").distinct().count() == 200


def test_rerun_after_commit_finds_nothing(spark):
    etl = I.new_etl(spark, data_dir("sf0.001"), "rerun")
    first = etl.run()
    assert first.plan.has_data
    again = etl.run()
    assert not again.plan.has_data
    assert etl.commit_log.entries().where(F.col("status") == "committed").count() == (
        I.source_tables(spark, data_dir("sf0.001"))[1].where(F.col("status") == "committed").count() + 1
    )


def test_empty_increment_publishes_nothing(spark):
    from ratelake.session import new_run_dir
    from ratelake.sources.topic import FolderTopic

    sf = data_dir("sf0.001")
    rows, _ = I.source_tables(spark, sf)
    root = new_run_dir(spark, "empty-publish")
    log = I.CommitLog(spark, f"{root}/log")
    etl = I.IncrementalEtl(rows.where(F.lit(False)), log, I.EtlPaths.under(root), FolderTopic(f"{root}/topic"))
    plan, staged = etl.extract_and_validate()
    assert not plan.has_data and staged is None
    batch = etl.transform_and_partition(plan, staged)
    values, report = etl.publish_batch(batch)
    assert values.count() == 0 and report.sent == 0
    assert read_topic(spark, etl.topic).count() == 0
    assert etl.run().run_id is None and log.entries().count() == 0


def test_batch_of_any_number_of_increments(spark):
    import random

    rng = random.Random(7)
    starts = sorted({0} | {rng.randrange(1, 10**15) for _ in range(700)})
    ids = [0, 1, starts[1] - 1, starts[1], starts[-1], starts[-1] + 5] + [
        rng.randrange(0, 2 * 10**15) for _ in range(2000)
    ]
    df = spark.createDataFrame([(i,) for i in ids], "row_id long")
    import bisect

    for some in (starts, starts[:1], starts[:2], starts[:512]):
        for r in df.select("row_id", I.batch_of(F.col("row_id"), some).alias("batch")).collect():
            assert r.batch == some[max(0, bisect.bisect_right(some, r.row_id) - 1)], r


def test_lake_keeps_country_text_exactly(spark):
    from ratelake.session import new_run_dir
    from ratelake.schemas import LAKE_SCHEMA

    # Made-up curated rows with country spellings that folders must keep apart.
    names = ["Italy", "italy", "", " Italy", "Côte d'Ivoire", "a/b=c"]
    rows = [(i, 7, f"r{i}", c, None, 1.0, 2.0, 4.0, 4.0, 0.0, 1, 1, 1, 0, 1) for i, c in enumerate(names)]
    df = spark.createDataFrame(rows, LAKE_SCHEMA)
    root = new_run_dir(spark, "country-text") + "/lake"
    lake_io.write_lake(df, root)
    back = {r.row_id: r.country for r in lake_io.scan_lake(spark, root).collect()}
    assert back == dict(enumerate(names))
    assert [r.row_id for r in lake_io.scan_lake_country(spark, root, "").collect()] == [2]
    assert [r.row_id for r in lake_io.scan_lake_country(spark, root, "italy").collect()] == [1]
    lake_io.write_lake(df, root)
    assert lake_io.scan_lake(spark, root).count() == len(names)


def curated_row(spark, row_id, batch_id, country):
    from ratelake.schemas import LAKE_SCHEMA

    row = (row_id, batch_id, "r", country, None, 1.0, 2.0, 4.0, 4.0, 0.0, 1, 1, 1, 0, 1)
    return spark.createDataFrame([row], LAKE_SCHEMA)


def test_retry_replaces_the_whole_batch(spark):
    from ratelake.session import new_run_dir

    root = new_run_dir(spark, "retry")
    lake_io.write_lake(curated_row(spark, 1, 0, "Italy"), f"{root}/lake", 0)
    lake_io.write_lake(curated_row(spark, 2, 7, "Italy"), f"{root}/lake", 7)
    lake_io.write_lake(curated_row(spark, 2, 7, "Spain"), f"{root}/lake", 7)
    lake = lake_io.scan_lake(spark, f"{root}/lake").collect()
    assert sorted((r.row_id, r.batch_id, r.country) for r in lake) == [(1, 0, "Italy"), (2, 7, "Spain")]

    rejected = I.source_tables(spark, data_dir("sf0.001"))[0].limit(2)
    lake_io.write_dead_letters(rejected, f"{root}/dead", 0)
    lake_io.write_dead_letters(rejected, f"{root}/dead", 7)
    lake_io.write_dead_letters(rejected.where(F.lit(False)), f"{root}/dead", 7)
    assert [r.batch_id for r in lake_io.scan_dead_letters(spark, f"{root}/dead").collect()] == [0, 0]


def test_backfill_after_the_log_grew_holds_each_row_once(spark):
    import datetime as dt

    from ratelake.operators.quality import dlq_rejected, dlq_valid
    from ratelake.session import new_run_dir

    rows, _ = I.source_tables(spark, data_dir("sf0.001"))
    root = new_run_dir(spark, "backfill-again")
    log, paths = I.CommitLog(spark, f"{root}/log"), I.EtlPaths.under(root)
    ids = sorted(r.row_id for r in rows.select("row_id").collect())
    cut = ids[len(ids) // 2]
    for batches in ({0}, {0, cut}):
        I.backfill_lake(rows, log, paths)
        for stored, source in (
            (lake_io.scan_lake(spark, paths.lake), dlq_valid(rows)),
            (lake_io.scan_dead_letters(spark, paths.dead_letters), dlq_rejected(rows)),
        ):
            got = [r.row_id for r in stored.select("row_id").collect()]
            assert sorted(got) == sorted(r.row_id for r in source.select("row_id").collect())
        assert {r.batch_id for r in lake_io.scan_lake(spark, paths.lake).collect()} == batches
        log.append("committed", 0, cut, dt.datetime(2026, 1, 1))


def test_publish_sends_all_rows_unless_capped_and_reports_the_rest(spark, caplog):
    from ratelake.session import new_run_dir
    from ratelake.sources.topic import FolderTopic

    rows, _ = I.source_tables(spark, data_dir("sf0.01"))
    root = new_run_dir(spark, "publish-all")
    all_rows = I.IncrementalEtl(rows, I.CommitLog(spark, f"{root}/log"), I.EtlPaths.under(root),
                                FolderTopic(f"{root}/topic")).run()
    n = all_rows.batch_rows.count()
    assert n > I.PUBLISH_CAP and (all_rows.published.sent, all_rows.published.left_out) == (n, 0)
    capped = I.IncrementalEtl(rows, I.CommitLog(spark, None), I.EtlPaths.under(root),
                              FolderTopic(f"{root}/capped"), publish_cap=3)
    _, report = capped.publish_batch(all_rows.batch_rows)
    assert (report.sent, report.left_out) == (3, n - 3)
    assert f"left out {n - 3} rows" in caplog.text


def test_without_rejects_nothing_is_written(spark):
    import os

    from ratelake.operators.quality import dlq_rejected
    from ratelake.session import new_run_dir

    rows, _ = I.source_tables(spark, data_dir("sf0.001"))
    rejected, store = dlq_rejected(rows), new_run_dir(spark, "no-rejects")
    lake_io.write_dead_letters(rejected.where("row_id < 0"), store, 5)
    assert not os.path.exists(store)
    assert lake_io.scan_dead_letters(spark, store).count() == 0


def test_publishing_a_batch_again_replaces_its_messages(spark):
    from ratelake.session import new_run_dir
    from ratelake.sources.topic import FolderTopic, publish

    topic = FolderTopic(new_run_dir(spark, "topic"))
    values = lambda *texts: spark.createDataFrame([(t,) for t in texts], "value string")
    assert publish(values("a", "b"), topic) == 2
    assert publish(values("c", "d", "e"), topic, batch_id=7) == 3
    assert publish(values("c", "d"), topic, batch_id=7) == 2
    assert publish(values("f"), topic, batch_id=77) == 1
    assert publish(values("x").where("value is null"), topic, batch_id=8) == 0
    sent = read_topic(spark, topic).collect()
    assert sorted(bytes(r.value) for r in sent) == [b"a", b"b", b"c", b"d", b"f"]
    assert len({(r.partition, r.offset) for r in sent}) == 5
