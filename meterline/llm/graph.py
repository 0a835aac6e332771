"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); component is the smallest node reachable.

    Each round points the larger neighbours of every node at its smallest
    neighbour, then the smaller ones likewise; the number of rounds grows with
    the logarithm of the longest chain. Minima are pre-aggregated in the map
    tasks and joined back, so a node with very many neighbours is never
    gathered in one place. Loops and repeated edges are harmless; no edges give
    no rows.
    """
    edges = saved(_pairs(edges, F.greatest("a", "b"), F.least("a", "b")), "edges")
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = _pairs(both.where("b > a").join(least, "a"), F.col("b"), F.col("m"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("x"), "m")
        edges = saved(_pairs(small, F.col("x"), F.col("m")), "edges")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _pairs(df: DataFrame, a, b) -> DataFrame:
    return df.select(a.alias("a"), b.alias("b")).where("a <> b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")  # only 32 bits are summed: more would overflow from some 100,000 edges on
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(mixed, 32)), F.bit_xor(mixed)).first())


def forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """At most one pair per row, of n rows, that together join all that the pairs (i, j) join."""
    label, before = np.arange(n), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
    own = np.flatnonzero(label != np.arange(n))
    return np.stack([own, label[own]], axis=1)
