"""Connected components of links that lie in a table, whatever the size of a component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.sources.storage import computed_once


def connected(links: DataFrame) -> DataFrame:
    """Component of every linked node, from links (a, b): rows (node, component), the smallest node reachable.

    Neighbours are moved to the smallest node that a node sees, first the larger
    ones and then the smaller ones, until every component is a star.  Nodes that
    are only linked with themselves have no row.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    stars = computed_once(links.select(high.alias("a"), low.alias("b")).where("a > b").distinct())
    state = None
    while state != (state := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = computed_once(small.union(least).distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 in memory and links between them, the smallest node that each can reach."""
    root = np.arange(n)
    while True:
        old = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, old[a], low)
        np.minimum.at(root, old[b], low)
        while not np.array_equal(root, nearer := root[root]):
            root = nearer
        if np.array_equal(root, old):
            return root
