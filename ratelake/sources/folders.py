"""Folders that a Spark job wrote as a whole, told apart from unfinished ones."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def _found(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in files or []]


def folder_exists(spark: SparkSession, path: str) -> bool:
    return bool(_found(spark, path))


def complete_folders(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """The folders `<root>/<name>=<number>` whose write has ended, by number.

    Spark adds the file `_SUCCESS` last, after all others are in place, and an
    overwrite removes it first, so a reader never meets half a table.
    """
    marks = _found(spark, f"{root}/{name}=*/_SUCCESS")
    return _by_number(mark.rsplit("/", 1)[0] for mark in marks)


def partition_folders(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """The partition folders `<root>/<name>=<number>` of a complete folder, by number."""
    return _by_number(_found(spark, f"{root}/{name}=*"))


def _by_number(folders: Iterable[str]) -> dict[int, str]:
    return dict(sorted((int(folder.rsplit("=", 1)[1]), folder) for folder in folders))
