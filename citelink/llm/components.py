"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from citelink.llm.frames import written


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every end of ``edges(a, b)``; a component is named by its smallest id.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour.  Both only
    aggregate and join, so a node with very many edges is no problem.  Edges
    with a null end or equal ends link nothing.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = written(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "edges")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        lower = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge")).select("edge.*").where("a != b")
        now = Observation()
        edges = written(lower.distinct().observe(now, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("sum")), "edges")
        if now.get == before:
            roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
        before = now.get


def smallest_linked(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``ids`` the smallest one reachable over links between places ``i`` and ``j``; for what one task holds."""
    group = ids.copy()
    while True:
        before = group.copy()
        np.minimum.at(group, i, group[j])
        np.minimum.at(group, j, group[i])
        if (group == before).all():
            return group
