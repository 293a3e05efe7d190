"""Lenient CSV scan of landing exports against a character-by-character tokenizer."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from support import data_dir, normalise
from ratelake.schemas import CSV_EXPORT_COLUMNS, NUMERIC_TEXT_COLUMNS
from ratelake.sources.landing_csv import (
    CSV_RECORD,
    landing_files,
    landing_records,
    parse_csv_exports,
    read_large_exports,
)

NUM = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def tokenize(text: str) -> list[list]:
    """Records of (value, quoted) fields; quoted empty is '', unquoted empty None."""
    records, fields, buf, quoted, in_q, i, touched = [], [], [], False, False, 0, False
    text = text.lstrip("\ufeff")
    while i < len(text):
        c = text[i]
        if in_q:
            if c == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    buf.append('"')
                    i += 1
                else:
                    in_q = False
            else:
                buf.append(c)
        elif c == '"' and not buf and not quoted:
            in_q, quoted, touched = True, True, True
        elif c == ",":
            fields.append("".join(buf) if (buf or quoted) else None)
            buf, quoted, touched = [], False, True
        elif c == "\n" or text[i : i + 2] == "\r\n":
            if touched or buf or fields:
                fields.append("".join(buf) if (buf or quoted) else None)
                records.append(fields)
            fields, buf, quoted, touched = [], [], False, False
            if c == "\r" and i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
        else:
            buf.append(c)
            touched = True
        i += 1
    if touched or buf or fields:
        fields.append("".join(buf) if (buf or quoted) else None)
        records.append(fields)
    return records


def expected_rows(files):
    out = []
    for path, content in files:
        recs = tokenize(content)
        if len(recs) < 2:
            continue
        header = recs[0]
        for no, rec in enumerate(recs[1:]):
            row = [path, no]
            for name in CSV_EXPORT_COLUMNS:
                idx = header.index(name) if name in header else None
                v = rec[idx] if idx is not None and idx < len(rec) else None
                if name in NUMERIC_TEXT_COLUMNS:
                    s = None if v is None else v.strip(" ")
                    v = float(s) if s is not None and NUM.fullmatch(s) else None
                row.append(v)
            out.append(tuple(row))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_exports_match_tokenizer(spark, scale):
    sf = data_dir(scale)
    files = spark.read.parquet(f"{sf}/landing_csv.parquet").select("file_path", "content").collect()
    got = normalise(landing_records(spark, sf).collect())
    want = normalise(expected_rows([(f.file_path, f.content) for f in files]))
    assert len(got) == len(want)
    assert got == want


def test_edge_files(spark):
    # Made-up export files: quoted commas and line breaks, CRLF, short and long
    # records, quoted empty text, a header-only file and an empty file.
    header = ",".join(CSV_EXPORT_COLUMNS)
    files = [
        ("a.csv", header + '\r\nd1,"Bar ""Sol"", Centro",Spain,,40.4,-3.7,4.5,"1,204",$,Claimed,Y,N,""\r\n'),
        ("b.csv", header + '\nd2,"Two\nLines",France,Brest, 48.4 ,north,n/a\n\nd3,X,Y,Z,1,2,3,4,$,C,Y,Y,a,extra'),
        ("c.csv", header),
        ("d.csv", ""),
    ]
    df = spark.createDataFrame([*files, ("e.csv", None)], "file_path string, content string")
    got = normalise(parse_csv_exports(df).collect())
    assert got == normalise(expected_rows(files))
    by_key = {(r[0], r[1]): r for r in got}
    assert by_key[("a.csv", 0)][3] == 'Bar "Sol", Centro' and by_key[("a.csv", 0)][5] is None
    assert by_key[("a.csv", 0)][-1] == ""
    assert by_key[("b.csv", 0)][3] == "Two\nLines" and by_key[("b.csv", 0)][6] == 48.4
    assert len(got) == 3


def test_each_file_is_cut_into_records_once(spark):
    df = spark.createDataFrame([], "file_path string, content string")
    plan = parse_csv_exports(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(CSV_RECORD) == 1


def test_folder_reader_matches_text_parser(spark, tmp_path):
    from ratelake.sources.landing_csv import read_landing_folder

    sf = data_dir("odd")
    files = spark.read.parquet(f"{sf}/landing_csv.parquet").select("file_path", "content").collect()
    folder = tmp_path / "landing"
    for f in files:
        target = folder / f.file_path.replace("/", "_")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(f.content.encode("utf-8"))
    got = read_landing_folder(spark, str(folder)).drop("file_path")
    want = landing_records(spark, sf).drop("file_path", "record_no")
    assert got.count() == want.count()
    # Quoted and unquoted empty cells both read as null through Spark's reader.
    blank = [c for c in CSV_EXPORT_COLUMNS if c not in NUMERIC_TEXT_COLUMNS]
    fix = want.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if c in blank else F.col(c)
                        for c in CSV_EXPORT_COLUMNS])
    assert normalise(got.collect()) == normalise(fix.collect())


def test_inner_quotes_and_lone_carriage_returns_are_text(spark):
    # Made-up export: quotes inside unquoted cells and a carriage return without a line feed.
    names = ['Joe 12" Pizza', 'The "Old" Inn', "Two\rLines", "Last"]
    text = "restaurant_name,country\n" + "".join(f"{n},Spain\r\n" for n in names)
    df = spark.createDataFrame([("a.csv", text)], "file_path string, content string")
    rows = parse_csv_exports(df).orderBy("record_no").collect()
    assert [(r.restaurant_name, r.country) for r in rows] == [(n, "Spain") for n in names]


@pytest.fixture
def tiny_ranges(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ["40", "1"]):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("seed", range(3))
def test_large_files_are_cut_into_ranges(spark, tmp_path, tiny_ranges, seed):
    rng = random.Random(seed)
    # Made-up cells: quoted commas, quotes and line breaks, and quotes that mean nothing.
    cells = ["a", "", '""', '"b, ""c"""', '"\n"', '"\r\n\r\n, d\n"', 'e"f', '"g"h"i', '"""\n"', "é", '"""", j']
    for n in range(6):
        lines = [",".join(CSV_EXPORT_COLUMNS[: rng.randint(1, 13)])]
        lines += [",".join(rng.choices(cells, k=rng.randint(1, 15))) for _ in range(rng.randint(0, 30))]
        text = "".join(line + rng.choice(["\n", "\r\n", "\n\n", "\n\r\n"]) for line in lines)
        (tmp_path / f"{n}.csv").write_bytes((rng.choice(["", "﻿"]) + text).encode())
    (tmp_path / "empty.csv").write_bytes(b"")
    got = read_large_exports(spark, str(tmp_path))
    want = parse_csv_exports(landing_files(spark, str(tmp_path)))
    assert got.columns == want.columns
    assert normalise(got.collect()) == normalise(want.collect())
    assert spark.read.option("lineSep", "\n").text(str(tmp_path)).rdd.getNumPartitions() > 12
