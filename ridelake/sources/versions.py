"""Stored tables that change in one step, keep their history and can be merged.

A table is a folder of numbered changes, each one Parquet write:

* ``whole=<n>`` holds all rows of the table;
* ``days=<n>`` holds all rows of the days that it covers, and replaces those days;
* ``rows=<n>`` holds rows that are added;
* ``merged=<n>`` repeats the rows that the table already has, so that readers
  need no change before it.

A change counts from the moment its marker file exists, and the marker is
created in one step once the write is complete and checked.  A job that stops
before leaves the table as it was.  Parquet files that lie in the folder
itself are the table before its first change, version 0.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE, DAYS, ROWS, MERGED = "whole", "days", "rows", "merged"
DAY = "dia_transporte"
#: Number of the change that a row comes from, in frames of several changes.
CHANGE = "_change"
_MARKER = "_PUBLISHED"
_WITHDRAWN = "_WITHDRAWN"
_FOLDER = re.compile(r"(whole|days|rows|merged)=(\d+)$")
#: Folders of changes that this process wrote; only these are ever deleted.
_written: set[str] = set()


class ConflictingChangeError(RuntimeError):
    """Raised when another change was published after this one was begun."""


class Change(NamedTuple):
    number: int
    kind: str


def _filesystem(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _listed(spark: SparkSession, pattern: str) -> list[str]:
    fs, hpath = _filesystem(spark, pattern)
    return sorted(f.getPath().toString() for f in fs.globStatus(hpath) or [])


def _changes(spark: SparkSession, table: str, holding: str = "") -> set[Change]:
    """Changes whose folder exists, or holds the file ``holding``."""
    folders = (path.removesuffix(holding) for path in _listed(spark, f"{table}/{{whole,days,rows,merged}}=*{holding}"))
    return {Change(int(m[2]), m[1]) for m in map(_FOLDER.search, folders) if m}


def published_changes(spark: SparkSession, table: str) -> list[Change]:
    """The changes that make up ``table``, in order."""
    return sorted(_changes(spark, table, f"/{_MARKER}") - _changes(spark, table, f"/{_WITHDRAWN}"))


def folder_of(table: str, change: Change) -> str:
    return f"{table}/{change.kind}={change.number}"


def _first_files(spark: SparkSession, table: str) -> list[str]:
    """What lies in the table's folder beside the changes: a plain Parquet table."""
    own = (path for path in _listed(spark, f"{table}/*") if not _FOLDER.search(path))
    return [path for path in own if path.rsplit("/", 1)[-1][0] not in "._"]


def versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the versions of ``table`` that can be read, oldest first."""
    numbers = {c.number for c in published_changes(spark, table)}
    return sorted(numbers | {0} if _first_files(spark, table) else numbers)


def new_change(spark: SparkSession, table: str, kind: str = WHOLE) -> str:
    """Folder to write the next change of ``table`` to."""
    if kind != WHOLE and not versions(spark, table):
        raise ValueError(f"no table to change at {table}")
    folder = folder_of(table, Change(max((c.number for c in _changes(spark, table)), default=0) + 1, kind))
    _written.add(folder)
    return folder


def publish(spark: SparkSession, folder: str) -> None:
    """Make a written folder part of its table.

    A change that was begun before another one was published is refused,
    because it may rest on rows that have changed since; begin it again.
    """
    own = _FOLDER.search(folder)
    if own:
        table = folder[: own.start() - 1]
        if any(c.number >= int(own[2]) for c in published_changes(spark, table)):
            raise ConflictingChangeError(f"{table} has changed since {own[0]} was begun")
    fs, marker = _filesystem(spark, f"{folder}/{_MARKER}")
    fs.create(marker, False).close()


def published_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that :func:`publish` has made visible."""
    return [path.removesuffix(f"/{_MARKER}") for path in _listed(spark, f"{pattern}/{_MARKER}")]


def parts_of(spark: SparkSession, table: str, version: int | None = None) -> list[Change]:
    """The changes that version ``version`` (default: the newest) consists of, the one holding a whole table first."""
    known = versions(spark, table)
    version = version if version is not None else known[-1]
    if version not in known:
        raise ValueError(f"version {version} of {table} isn't stored; there are {known}")
    upto = [Change(0, WHOLE), *(c for c in published_changes(spark, table) if c.number <= version)]
    return upto[max(i for i, c in enumerate(upto) if c.kind in (WHOLE, MERGED)) :]


def read_changes(spark: SparkSession, table: str, changes: list[Change]) -> DataFrame:
    """All rows of some changes, with the number of their change; one scan for each kind."""
    scans = []
    for kind in dict.fromkeys(c.kind for c in changes):
        of_kind = [c for c in changes if c.kind == kind]
        if of_kind[0].number == 0:
            scans.append(spark.read.option("basePath", table).parquet(*_first_files(spark, table)).withColumn(CHANGE, F.lit(0)))
            of_kind = of_kind[1:]
        if of_kind:
            rows = spark.read.option("basePath", table).parquet(*[folder_of(table, c) for c in of_kind])
            scans.append(rows.withColumnRenamed(kind, CHANGE))
    return reduce(DataFrame.unionByName, scans)


def as_of_last(spark: SparkSession, table: str, parts: list[Change], read: Callable[[list[Change]], DataFrame], day: str = DAY) -> DataFrame:
    """What ``read`` gives for ``parts`` of ``table``, without the days that a later part replaces.

    Which days a part covers follows from the table's day column alone.  There
    is one row per day, as many as the calendar has, so they go to the rows and
    the rows stay where they are.
    """
    rows, replacing = read(parts), [c for c in parts if c.kind == DAYS]
    if replacing:
        last = read_changes(spark, table, replacing).groupBy(F.col(day).alias("_day")).agg(F.max(CHANGE).alias("_last"))
        rows = rows.join(F.broadcast(last), F.col(day).eqNullSafe(F.col("_day")), "left").where(F.col(CHANGE) >= F.coalesce("_last", F.lit(0))).drop("_day", "_last")
    return rows.drop(CHANGE)


def read_version(spark: SparkSession, table: str, version: int | None = None, day: str = DAY) -> DataFrame:
    """The rows of ``table`` after change ``version``, by default the last published one."""
    if not published_changes(spark, table):
        return spark.read.parquet(table)
    return as_of_last(spark, table, parts_of(spark, table, version), lambda parts: read_changes(spark, table, parts), day)


def read_days(spark: SparkSession, table: str, days: DataFrame, day: str = DAY) -> DataFrame:
    """The current rows of ``days`` (one row for each), read from the changes that hold them alone.

    Which changes those are takes a look at the day column only, so the cost of
    a merge doesn't grow with the number of changes before it.
    """
    parts, days = parts_of(spark, table), F.broadcast(days)
    replacing = [c for c in parts if c.kind == DAYS]
    if replacing:
        last = read_changes(spark, table, replacing).join(days, day, "left_semi").groupBy(day).agg(F.max(CHANGE).alias(CHANGE))
        holding = {row[CHANGE] for row in last.select(CHANGE).distinct().collect()}
        parts = [c for c in parts if c.kind != DAYS or c.number in holding]
    return as_of_last(spark, table, parts, lambda wanted: read_changes(spark, table, wanted), day).join(days, day, "left_semi")


def merge_changes(spark: SparkSession, table: str, day: str = DAY) -> int:
    """Store the current rows in one piece, so that readers need no earlier change; returns the version that does.

    It is a version of its own, equal to the one before it, and all others
    stay readable.  Nothing is written if the current version is in one piece.
    """
    parts = parts_of(spark, table)
    if len(parts) > 1:
        merged = new_change(spark, table, MERGED)
        as_of_last(spark, table, parts, lambda wanted: read_changes(spark, table, wanted), day).write.parquet(merged)
        publish(spark, merged)
    return versions(spark, table)[-1]


@contextmanager
def held_version(spark: SparkSession, table: str, version: int | None = None, day: str = DAY) -> Iterator[DataFrame]:
    """The rows of one version, which :func:`withdraw_versions` leaves alone inside the ``with`` block."""
    version = version if version is not None else versions(spark, table)[-1]
    fs, note = _filesystem(spark, f"{table}/_reading/{version}-{uuid.uuid4().hex}")
    fs.create(note, False).close()
    try:
        yield read_version(spark, table, version, day)
    finally:
        fs.delete(note, False)


def withdraw_versions(spark: SparkSession, table: str, before: int) -> list[str]:
    """End the history of ``table`` at version ``before``; returns the folders that nobody needs any more.

    Changes that ``before``, a later version or a version held by a reader
    builds on stay, so merge first.  The newest change is withdrawn first,
    which leaves every version that is still listed whole if the job stops.
    Folders written by this process are deleted; the others are for whoever
    looks after the storage.
    """
    held = [int(path.rsplit("/", 1)[-1].split("-")[0]) for path in _listed(spark, f"{table}/_reading/*-*")]
    known = versions(spark, table)
    first = max((v for v in known if v <= min([before, known[-1], *held])), default=known[0])
    needed, left = parts_of(spark, table, first)[0].number, []
    for change in reversed(published_changes(spark, table)):
        if change.number < needed:
            folder = folder_of(table, change)
            fs, marker = _filesystem(spark, f"{folder}/{_WITHDRAWN}")
            fs.create(marker, True).close()
            if folder in _written:
                fs.delete(marker.getParent(), True)
            else:
                left.append(folder)
    return left
