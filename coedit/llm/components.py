"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coedit.sources.tables import cut_lineage


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    # Written, so that the join on a node with very many edges can be split.
    return cut_lineage(edges.groupBy("a").agg(F.min("b").alias("low"))
                       .withColumn("low", F.least("a", "low")), "lowest")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's least node.

    Each turn first ties the larger neighbours of every node to its least
    neighbour, then the smaller ones, until all components are stars.  Edges
    never outnumber those given by more than the nodes, and the number of
    turns grows with the logarithm of the longest path.  Links of a node to
    itself keep it as a component of its own.
    """
    links = cut_lineage(links, "found-links")
    selves = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)).alias("n"),
                          F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if (found["n"], found["h"]) == state or not found["n"]:
            break
        state = (found["n"], found["h"])
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = cut_lineage(both.join(_smallest_neighbour(both), "a").where("b > a")
                            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
                            "links")
        joined = edges.join(_smallest_neighbour(edges), "a")
        edges = cut_lineage(
            joined.select("a", F.col("low").alias("b"))
            .unionByName(joined.where("b <> low").select(F.col("b").alias("a"),
                                                         F.col("low").alias("b"))).distinct(),
            "links")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return selves.join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"))
