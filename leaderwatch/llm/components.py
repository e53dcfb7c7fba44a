"""Connected components of a large graph given as a table of links.

Each round replaces links by links to smaller neighbours until every component
is a star around its smallest node. Rounds only take minima per node, never a
node's list of neighbours, so nodes with very many links are no burden. The
links of each round are written to the shared folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaderwatch.llm.storage import stored


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """For nodes 0..n-1 the smallest node reachable over the links a-b and those in ``root``."""
    root = np.arange(n) if root is None else root
    while True:
        x, y = root[a], root[b]
        if not (x != y).any():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]


def large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour (or itself)."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; a > b in all links."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).union(moved)


def state(links: DataFrame) -> tuple:
    """Row count and a sum over row hashes: equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots: root is its component's smallest node.

    ``links`` has the columns a and b, in any direction, with repeats and self-links allowed.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = state(links)
    while before[0]:
        links = stored(small_star(large_star(links)).distinct(), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
