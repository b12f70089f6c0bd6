"""Connected components of a link table, without gathering a group anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sources.tables import new_work_path


def _with_lowest(links: DataFrame) -> DataFrame:
    """``links`` with the lowest neighbour of a, or a itself, as m."""
    lowest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(lowest, "a")


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has one lower neighbour, or only higher ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("lower"), F.lit(0).alias("higher"))
    ends = ends.unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("lower"), F.lit(1).alias("higher")))
    return ends.groupBy("node").agg(F.sum("lower").alias("lower"), F.max("higher").alias("higher")).where("lower + higher > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its lowest node.

    Alternates two steps until only stars are left: every node first hands its
    higher neighbours, then its lower ones, over to its lowest neighbour.
    Links only ever shrink towards stars, so hot nodes stay rows of a table.
    """
    spark, path = links.sparkSession, new_work_path(links.sparkSession, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    turn = 0
    while True:
        links.write.parquet(f"{path}/{turn}")
        links = spark.read.parquet(f"{path}/{turn}")
        if _only_stars(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _with_lowest(large)
        links = small.select(F.explode(F.array(F.struct(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("l")).select("l.*").where("a <> b").distinct()
