"""Positions in a total order without gathering rows into one task.

``row_number`` over a window with no partition moves every row to a single
task.  Here rows are range-partitioned on the order and stored once with
their range as data, then numbered within each range and shifted by the row
counts of the ranges before it.  Both steps read the stored ranges: planned
twice, a range shuffle may draw other bounds the second time and lose rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.sources.tables import new_work_path

_PART = "_range_part"
_LOCAL = "_range_pos"
_OFFSET = "_range_offset"


def number_rows(df: DataFrame, order: list[Column], name: str, dtype: str = "int") -> DataFrame:
    """Add 1-based positions ``name`` following ``order``, which must be a total order."""
    spark, path = df.sparkSession, new_work_path(df.sparkSession, "ranking")
    df.repartitionByRange(*order).withColumn(_PART, F.spark_partition_id()).write.parquet(path)
    tagged = spark.read.parquet(path)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFFSET),
    )
    local = tagged.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PART).orderBy(*order))
    )
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast(dtype))
        .drop(_PART, _LOCAL, _OFFSET)
    )
