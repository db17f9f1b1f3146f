"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipsense.llm.lineage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has two long columns ``a`` and ``b``; repeated edges, either
    direction and loops are allowed. Returns ``id`` and ``component`` for each
    node that has an edge to another node. An empty table gives an empty result.

    Each pass hooks every node to its neighbour of lowest random rank and then
    replaces both ends of each edge by what they hooked to. Edges inside a
    merged group vanish, so the graph shrinks geometrically, long chains
    included. Ranks are aggregated before the shuffle, so a node with very many
    edges doesn't gather them in one task.
    """
    edges = saved(edges.select("a", "b").where("a <> b").distinct())
    passes: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        rank = F.xxhash64("b", F.lit(len(passes)))
        own = F.xxhash64("id", F.lit(len(passes)))
        hooks = (both.groupBy(F.col("a").alias("id")).agg(F.min_by("b", rank).alias("near"), F.min(rank).alias("rank"))
                 .select("id", F.when(F.col("rank") < own, F.col("near")).otherwise(F.col("id")).alias("to")))
        hooks = saved(hooks)
        passes.append(hooks)
        ends = hooks.select(F.col("id").alias("a"), F.col("to").alias("to_a"))
        others = hooks.select(F.col("id").alias("b"), F.col("to").alias("to_b"))
        edges = saved(edges.join(ends, "a").join(others, "b")
                      .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                      .where("a <> b").distinct())
    if not passes:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = passes.pop().withColumnRenamed("to", "root")
    while passes:
        later = found.select(F.col("id").alias("to"), "root")
        found = saved(passes.pop().join(later, "to", "left").select("id", F.coalesce("root", "to").alias("root")))
    smallest = found.groupBy("root").agg(F.min("id").alias("component"))
    return found.join(smallest, "root").select("id", "component")
