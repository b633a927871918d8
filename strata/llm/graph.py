"""Connected components of link tables, for grouping near duplicates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored


def local_roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For ``count`` items linked pairwise by ``a[i]``-``b[i]``, the smallest item of each group."""
    root = np.arange(count)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``: the smallest node it reaches.

    Alternates two steps until the links stop changing: each node ties its larger neighbours
    to the smallest one, then its smaller neighbours. What remains is one star per component.
    Every step is a grouped minimum and a join, so a node with very many links is never
    gathered in one task. Links with a null end, and links of a node to itself, are ignored.
    """
    links = _stars(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")))
    links = stored(spark, links.distinct(), "links")
    before = _signature(links)
    while before[0]:
        links = stored(spark, _stars(links), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links with ``a`` > ``b``."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.select("a", F.least("a", "low").alias("low"))
    large = (both.where("b > a").join(lowest, "a")
             .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a")
    return (small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", "low")).distinct())


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(
        F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))
    ).first())
