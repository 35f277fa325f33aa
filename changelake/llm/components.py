"""Connected components of a large undirected graph, by alternating star
contractions on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import saved


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (columns a, b),
    where component is the smallest node reachable.

    Each step links all neighbours of a node to the smallest of them, once
    over the larger and once over the smaller neighbours. The graph turns into
    stars around the smallest nodes in a logarithmic number of steps. Self
    links, repeated and null edges are ignored."""
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    links = saved(spark, links, "links")
    mark = _fingerprint(links)
    while mark[0]:
        links = saved(spark, _small_star(_large_star(links)), "links")
        previous, mark = mark, _fingerprint(links)
        if mark == previous:
            break
    hubs = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(hubs)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
