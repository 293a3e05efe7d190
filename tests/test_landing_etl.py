"""The ETL over CSV files: numbering, new files only, retries and the command line."""

from __future__ import annotations

import datetime as dt

import pytest

from support import data_dir
from ratelake.__main__ import main
from ratelake.plans.landing_etl import landing_etl, landing_files_to_lake
from ratelake.session import new_run_dir, read_table
from ratelake.sources.landing_csv import landing_records
from ratelake.sources.topic import FolderTopic, read_topic

HEADER = "restaurant_name,country,city,latitude,longitude,avg_rating\n"
# Made-up exports: (path, day of arrival, content).
FILES = [
    ("b", 2, HEADER + "B0,Italy,Rome,1,2,4\nB1,Italy,Rome,north,2,5\n"),
    ("a", 2, HEADER + "A0,Spain,Rome,1,2,2\n"),
    ("z", 1, HEADER + "Z0,Italy,,1,2,\nZ1,,,1,2,3\n"),
    ("empty", 1, ""),
    ("new", 3, HEADER + "N0,Italy,Rome,1,2,1\n"),
]


def table(spark, names):
    rows = [(p, dt.datetime(2026, 1, d), c) for p, d, c in FILES if p in names]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, content string")


def test_runs_take_new_files_and_number_their_records(spark):
    root = new_run_dir(spark, "landing-test")
    topic = FolderTopic(f"{root}/topic")
    etl = landing_etl(table(spark, ["empty", "a", "b", "z"]), root, topic)

    def stop(stage):
        if stage == "lake":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        etl.run(on_stage=stop)
    result = etl.run()
    got = {r.row_id: (r.restaurant_name, r.city_avg_rating) for r in result.batch_rows.collect()}
    assert got == {0: ("Z0", 0.0), 2: ("A0", 3.0), 3: ("B0", 3.0)}
    assert result.published.sent == 3 and result.plan.end_row == 5
    rejected = spark.read.parquet(etl.paths.dead_letters)
    assert {(r.source_file, r.record_no, r.batch_id) for r in rejected.collect()} == {("z", 1, 0), ("b", 1, 0)}
    assert etl.run().run_id is None

    later = landing_etl(table(spark, ["empty", "a", "b", "z", "new"]), root, topic).run()
    rows = later.batch_rows.select("row_id", "batch_id", "restaurant_name", "city_avg_rating").collect()
    assert [tuple(r) for r in rows] == [(5, 5, "N0", 1.0)]
    assert read_topic(spark, topic).count() == 4


def test_every_valid_record_lands_once(spark):
    sf = data_dir("sf0.001")
    landed = read_table(spark, sf, "landing_csv").select("file_path", "landed_at")
    records = landing_records(spark, sf).join(landed, "file_path")
    records = records.orderBy("landed_at", "file_path", "record_no").collect()
    critical = ["restaurant_name", "country", "latitude", "longitude"]
    want = {i: r.restaurant_name for i, r in enumerate(records) if all(r[c] is not None for c in critical)}
    got = landing_files_to_lake(spark, sf).select("row_id", "restaurant_name").collect()
    assert len(got) == len(want) and dict(map(tuple, got)) == want


def test_command_line_reads_a_folder(spark, tmp_path, capsys):
    folder, root = tmp_path / "exports", str(tmp_path / "state")
    folder.mkdir()
    (folder / "one.csv").write_text(FILES[0][2])
    main(["etl", "--csv", str(folder), "--root", root])
    assert "published 1" in capsys.readouterr().out
    (folder / "two.csv").write_text(FILES[1][2])
    main(["etl", "--csv", str(folder), "--root", root])
    assert "batch 2: rows 2..2" in capsys.readouterr().out
