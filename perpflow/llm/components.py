"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpflow.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``: bigint); root is the smallest node reachable.

    Alternating star contraction: each round hooks the larger neighbours of a
    node, then its smaller ones, to the smallest neighbour. The links shrink to
    one star per component in about log(n) rounds. Every round is a shuffle of
    the remaining links and ends in a reliable checkpoint, so that a lost
    executor costs one round at most. Self-links and repeats are harmless; a
    node that only links to itself is not returned.
    """
    shared_root(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := _signature(links)) != before:
        before = now
        links = _hook_smaller(_hook_larger(links)).checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hook_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hook_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


class Groups:
    """Disjoint groups of the positions 0..n-1 inside one task."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Joins the groups of a[i] and b[i]; a group's label is its smallest position."""
        while True:
            x, y = self.label[a], self.label[b]
            open_ = x != y
            if not open_.any():
                return
            a, b = a[open_], b[open_]
            high, low = np.maximum(x, y)[open_], np.minimum(x, y)[open_]
            parent = np.arange(len(self.label))
            np.minimum.at(parent, high, low)
            while not np.array_equal(up := parent[parent], parent):
                parent = up
            self.label = parent[self.label]
