"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyrank.session import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that it reaches.

    Each turn hangs the neighbours of every node onto the smallest one around, first the
    larger neighbours, then the smaller ones, until only stars are left.  The number of
    turns grows with the logarithm of the longest path.  Minima are found by partial
    aggregation and joined back, so a node with very many neighbours is no single task.
    Links to nulls or from a node to itself are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v")
    edges = scratch.table(links.distinct())
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = scratch.table(larger)
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        smaller = hung.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = scratch.table(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct())
        scratch.drop(edges, hung)
        edges, now = after, state(after)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def state(edges: DataFrame) -> tuple:
    """The number of edges and a sum of their hashes, to see whether a turn changed any."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
