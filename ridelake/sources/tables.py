"""Stored tables: reading, guarded writes and job work folders.

Tables are Parquet folders.  Writes refuse an empty frame, because replacing a
table with nothing would erase it, and support the three save modes of the
load step: replace, append and fail-if-exists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.schemas import FACT_COLUMNS, FACT_SCHEMA
from ridelake.sources.versions import ROWS, new_change, publish, read_version

_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


class EmptyFrameError(ValueError):
    """Raised instead of writing a frame without rows."""


class TableExistsError(RuntimeError):
    """Raised when a fail-if-exists write finds the target already there."""


def table_path(data_dir: str, name: str) -> str:
    """Path of the stored table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_scan(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Whole stored fact table, or an earlier version of it: twelve columns, with the day typed as a date."""
    df = read_version(spark, path, version)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields]
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "replace",
    partition_by: tuple[str, ...] | list[str] = (),
    check_empty: bool = True,
) -> None:
    """Write ``df`` to the Parquet table at ``path``.

    ``mode`` is ``replace`` (the default), ``append`` or ``fail``.  An empty
    frame is refused in every mode, so the target keeps its previous contents;
    callers that already know the frame has rows pass ``check_empty=False``.
    ``fail`` raises :class:`TableExistsError` when the target already exists.
    """
    if mode not in _MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {sorted(_MODES)}")
    if check_empty and df.isEmpty():
        raise EmptyFrameError(f"refusing to {mode} {path} with an empty frame")
    if mode == "fail" and path_exists(df.sparkSession, path):
        raise TableExistsError(f"table already exists: {path}")
    writer = df.write.mode(_MODES[mode])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_fact(df: DataFrame, path: str, mode: str = "replace", check_empty: bool = True) -> None:
    """Replace, add to or create the fact table at ``path``, as one published change.

    Works on any table that :func:`table_scan` reads; a replaced table stays
    readable as an earlier version.  Empty frames and existing tables are
    refused as in :func:`write_table`.
    """
    spark = df.sparkSession
    exists = path_exists(spark, path)
    if mode not in _MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {sorted(_MODES)}")
    if check_empty and df.isEmpty():
        raise EmptyFrameError(f"refusing to {mode} {path} with an empty frame")
    if mode == "fail" and exists:
        raise TableExistsError(f"table already exists: {path}")
    change = new_change(spark, path, ROWS) if mode == "append" and exists else new_change(spark, path)
    df.select(*FACT_COLUMNS).write.parquet(change)
    publish(spark, change)


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs create as they run.

    Uses the session's ``spark.checkpoint.dir`` (the cluster's shared
    folder), else the checkpoint folder set on the context.  Without either
    there is no folder that all machines are known to share, which is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/") + "/ridelake"


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one job run."""
    return f"{work_root(spark)}/{label}/{uuid.uuid4().hex}"


def remove_work_path(spark: SparkSession, path: str) -> None:
    """Delete a folder made by :func:`new_work_path` in this run; other paths are refused."""
    if not path.startswith(work_root(spark) + "/"):
        raise ValueError(f"not a work folder of this library: {path}")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a work folder and read from there.

    Several readers then share one computation, and joins know the table's
    size, which decides whether Spark broadcasts it.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Reference SQL (DuckDB): the stored fact table as read back.
TABLE_SCAN_SQL = """
SELECT CAST(dia_transporte AS DATE) AS dia_transporte, provincia, municipio, jurisdiccion,
       CAST(cantidad AS BIGINT) AS cantidad, tipo_transporte, linea, nombre_empresa,
       temp_promedio, temp_max, temp_min, precipitacion_total
FROM ridership_fact
"""


def write_catalog_table(df: DataFrame, name: str, mode: str = "replace", check_empty: bool = True) -> None:
    """Write ``df`` to the catalog table ``name`` with the same modes and guards as :func:`write_table`."""
    if mode not in _MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {sorted(_MODES)}")
    if check_empty and df.isEmpty():
        raise EmptyFrameError(f"refusing to {mode} table {name} with an empty frame")
    if mode == "fail" and df.sparkSession.catalog.tableExists(name):
        raise TableExistsError(f"table already exists: {name}")
    df.write.mode(_MODES[mode]).format("parquet").saveAsTable(name)


def catalog_table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Whole fact table stored in the catalog, twelve columns, day typed as a date."""
    return spark.table(name).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields]
    )
