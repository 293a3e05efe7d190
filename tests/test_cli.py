"""The command-line entry, run against the sf0.001 tables and a scratch folder."""

from __future__ import annotations

from support import data_dir
from ratelake.__main__ import main


def test_etl_consume_train_explore(spark, tmp_path, capsys):
    sf = data_dir("sf0.001")
    root = str(tmp_path / "state")
    listings, commits = f"{sf}/listing_rows.parquet", f"{sf}/ingest_commits.parquet"
    main(["etl", "--listings", listings, "--commits", commits, "--root", root])
    out = capsys.readouterr().out
    assert "published" in out and "batch " in out
    main(["etl", "--listings", listings, "--commits", commits, "--root", root])
    assert "no new rows" in capsys.readouterr().out
    main(["consume", "--root", f"{root}/consumer", "--topic-path", f"{root}/topic"])
    assert "country" in capsys.readouterr().out
    main(["backfill", "--listings", listings, "--commits", commits, "--root", str(tmp_path / "rebuilt")])
    capsys.readouterr()
    main(["train", "--lake", str(tmp_path / "rebuilt" / "lake")])
    out = capsys.readouterr().out
    assert "linear: train" in out and "forest: train" in out
    main(["explore", "--listings", listings])
    assert "rating_histogram" in capsys.readouterr().out
