"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukaflow.sources.snapshots import stage


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (``node, other``) beside the smallest of itself and its others."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return least.select("node", F.least("node", "least").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (``a, b``); a component is named by its smallest node.

    Alternates two steps until the edges stay the same: link larger
    neighbours to the smallest neighbour, then link smaller ones to it. The
    number of steps grows with the logarithm of the longest path. Minimum by
    aggregation and a join replace neighbour lists, so a node with very many
    neighbours is no single row. Self-links and repeated edges do no harm.
    """
    spark = edges.sparkSession
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("other"), F.col("node")))
        larger = (
            both.join(_to_smallest(both), "node")
            .filter("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        smallest = _to_smallest(larger)
        edges = stage(
            spark,
            larger.join(smallest, "node")
            .select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("other").alias("node"), "least"))).alias("e"))
            .select("e.node", F.col("e.least").alias("other"))
            .filter("node <> other")
            .distinct(),
            "components",
        )
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).union(roots)
