"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it can reach.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and
    self-links don't matter, and rows with a null are left out. Returns
    ``node, component`` for every node that has a link to another; no links
    give an empty table.

    Every round ties each node's neighbours to the smallest of them, first the
    larger neighbours and then the smaller ones, until only stars around the
    smallest node of each component are left. Rounds grow with the logarithm
    of the longest path. A node's links are streamed in sorted order, so a
    node with very many of them needs no more memory than others.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges, before = stored(edges.distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        edges = stored(_tied_to_smallest(edges), "links")


def _tied_to_smallest(edges: DataFrame) -> DataFrame:
    ordered = Window.partitionBy("a").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    smallest = F.first("b").over(ordered)
    both = edges.union(edges.select("b", "a"))
    larger = (
        both.withColumn("least", F.least("a", smallest)).where("b > a")
        .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    )
    # A node's smallest neighbour comes first; it ties the node itself, and every other neighbour, to that.
    return (
        larger.withColumn("least", smallest)
        .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        .distinct()
    )
