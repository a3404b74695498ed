"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expframe.llm.common import store


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node``, ``component`` (one of the component's nodes).

    ``links`` has the long columns ``a`` and ``b``. Each round orders the nodes
    anew at random and merges every node into the first of itself and its
    neighbours (randomised contraction). The expected number of nodes shrinks by
    a constant factor, so the rounds grow with the logarithm of the links
    whatever the graph's shape. Neighbours are combined before each shuffle, so a
    node with very many links is no hot spot. Null ends and loops are ignored.
    """
    links = links.where("a != b")
    edges = store(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    merges = []
    while not edges.isEmpty():
        place = F.struct(F.xxhash64("node", F.lit(len(merges))), "node")
        nearest = edges.select("a", F.col("b").alias("node")).groupBy("a").agg(F.min(place).alias("best"))
        own = F.struct(F.xxhash64("a", F.lit(len(merges))), F.col("a").alias("node"))
        merge = store(nearest.select(F.col("a").alias("node"), F.least("best", own)["node"].alias("into")), "merges")
        merges.append(merge)
        edges = store(edges.join(merge.toDF("a", "_a"), "a").join(merge.toDF("b", "_b"), "b").where("_a != _b")
                      .select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct(), "links")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges.pop().toDF("node", "component")
    while merges:
        last = found.toDF("into", "component")
        found = merges.pop().join(last, "into", "left").select("node", F.coalesce("component", "into").alias("component"))
    return found
