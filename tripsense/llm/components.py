"""Connected components of links between documents, without gathering a component anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsense.session import checkpoint_dir


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the links that one task holds by a link from each node to the smallest that it reaches through them.

    The components stay as they are, with fewer links and short ways, so that joining them across tasks takes few steps.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _starred(edges: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them.

    ``edges`` (a, b) with a > b. The large step moves a node's larger neighbours, the small step its
    smaller ones and the node itself. Links may repeat in the result.
    """
    if large:
        swapped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        ends = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = ends.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        moved = swapped.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        moved = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
    return moved.where("a <> b")


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``root``.

    ``edges`` holds links (a, b) of integer nodes in any direction; repeated links, links of a node
    to itself and links with a null end add nothing. Alternates large and small star steps until the
    links no longer change, which takes few steps even for long chains. Nodes that are their own root
    are returned only where something links to them.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        edges = _starred(_starred(edges, large=True), large=False).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
