"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.session import checkpoint_root


def saved(frame: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder, so that lost executors cost no recomputation."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the least node it can reach.

    `links` has the columns `a` and `b`; direction, repeats and loops do not matter, and links with
    a null end are ignored. Returns `node` and `component` for the nodes of links between two
    different nodes. In each round, every node points to its least neighbour, pointers are followed
    to their ends by doubling, and the graph shrinks to the ends still linked, so that long chains
    take a logarithmic number of steps.
    """
    edges = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("next")).union(edges.select("b", "a"))
        moves = saved(both.groupBy("node").agg(F.min("next").alias("next"))
                      .select("node", F.least("node", "next").alias("top"), F.lit(True).alias("moved")))
        while not moves.where("moved").isEmpty():
            further = moves.select(F.col("node").alias("top"), F.col("top").alias("end"))
            moves = saved(moves.join(further, "top")
                          .select("node", F.col("end").alias("top"), (F.col("end") < F.col("top")).alias("moved")))
        if labels is None:
            labels = moves.select("node", F.col("top").alias("component"))
        else:
            labels = saved(labels.join(moves.select(F.col("node").alias("component"), "top"), "component", "left")
                           .select("node", F.coalesce("top", "component").alias("component")))
        edges = saved(edges.join(moves.select(F.col("node").alias("a"), F.col("top").alias("x")), "a")
                      .join(moves.select(F.col("node").alias("b"), F.col("top").alias("y")), "b")
                      .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return labels
