"""Connected components of a link table, by repeated hooking to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import scratch_path


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b), named by its smallest node: (node, component).

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its
    smallest neighbour, then its smaller ones are. Each step keeps the components and at most as
    many links as before, and a chain of n links takes about log n rounds. Links are written to
    the shared scratch folder after every round, so a lost executor costs no earlier round.
    """
    state = _stage(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while (now := _digest(state)) != before:
        before = now
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hook(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _hook(large.where("a != b").distinct())
        state = _stage(spark, small.where("b != least").select("b", "least").union(small.select("a", "least")).toDF("a", "b").distinct())
    return state.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _hook(links: DataFrame) -> DataFrame:
    """Each link with the smallest node among its first node and all of that node's neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def _stage(spark: SparkSession, links: DataFrame) -> DataFrame:
    path = scratch_path(spark, "components")
    links.write.parquet(path)
    return spark.read.schema("a BIGINT, b BIGINT").parquet(path)


def _digest(links: DataFrame) -> tuple:
    """A fingerprint of the set of links, which are distinct rows."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
