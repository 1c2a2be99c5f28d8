"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (``a``, ``b``) can reach: ``a``, ``component``.

    Nodes that are their component's smallest are left out. Each round ties
    every node's larger neighbours to its smallest one, then its smaller
    neighbours likewise, until only stars are left; the number of rounds grows
    with the logarithm of the longest path. Rounds are written to the shared
    folder, so a lost executor costs part of one round.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("b", "component")
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.union(least).distinct(), "edges")
