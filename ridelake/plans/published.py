"""The prepared table, stored so that a report reads only the months and the province that it needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.preparation import ALL, PREPARED_FACT_SQL, slice_prepared
from ridelake.schemas import FACT_SCHEMA, PREPARED_COLUMNS
from ridelake.sources.tables import EmptyFrameError
from ridelake.sources.versions import folder_of, new_change, parts_of, publish

_CALENDAR = "dia_semana string, dia_semana_es string, es_finde boolean"
#: Folder columns: the month, and a digest of the province's name, as folder names can't hold every name.
_FOLDERS = "_mes date, _lugar string"
_SCHEMA = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields), _CALENDAR, _FOLDERS])


def _place(province: Column) -> Column:
    return F.concat(F.lit("p"), F.md5(province.cast("binary")))


def publish_prepared(prepared: DataFrame, target: str) -> int:
    """Store prepared rows at ``target``, one folder per month and province; returns how many there were.

    Readers see the new table as a whole once it is complete.  Without rows
    nothing is published and :class:`EmptyFrameError` is raised.  A busy
    province's month is split over several tasks and files.
    """
    spark = prepared.sparkSession
    placed = prepared.select(*PREPARED_COLUMNS, F.trunc("dia_transporte", "month").alias("_mes"), _place(F.col("provincia")).alias("_lugar"))
    version = new_change(spark, target)
    placed.hint("rebalance", "_mes", "_lugar").write.partitionBy("_mes", "_lugar").parquet(version)
    rows = spark.read.schema(_SCHEMA).parquet(version).count()  # from the files' footers
    if not rows:
        raise EmptyFrameError(f"no prepared rows; {target} is left unchanged")
    publish(spark, version)
    return rows


def read_published(spark: SparkSession, target: str, start_date=None, end_date=None, provincia: str | None = ALL, jurisdiccion: str | None = ALL) -> DataFrame:
    """The published rows, or a slice of them read from its own folders alone."""
    rows = spark.read.schema(_SCHEMA).parquet(folder_of(target, parts_of(spark, target)[0]))
    if start_date is not None and end_date is not None:
        months = [F.trunc(F.lit(day).cast("date"), "month") for day in (start_date, end_date)]
        rows = rows.where(F.col("_mes").between(*months))
    if provincia not in (None, ALL):
        rows = rows.where(F.col("_lugar") == _place(F.lit(provincia)))
    return slice_prepared(rows, start_date, end_date, provincia, jurisdiccion).select(*PREPARED_COLUMNS)


def published_parts(spark: SparkSession, target: str) -> DataFrame:
    """What is published: rows, passengers, first and last day per month and province."""
    return read_published(spark, target).groupBy(F.trunc("dia_transporte", "month").alias("mes"), "provincia").agg(
        F.count(F.lit(1)).alias("filas"), F.sum("cantidad").alias("cantidad"), F.min("dia_transporte").alias("desde"), F.max("dia_transporte").alias("hasta")
    )


# Reference SQL (DuckDB)
PUBLISHED_PARTS_SQL = f"""
SELECT CAST(date_trunc('month', dia_transporte) AS DATE) AS mes, provincia, count(*) AS filas,
       CAST(sum(cantidad) AS BIGINT) AS cantidad, min(dia_transporte) AS desde, max(dia_transporte) AS hasta
FROM ({PREPARED_FACT_SQL}) GROUP BY ALL
"""
