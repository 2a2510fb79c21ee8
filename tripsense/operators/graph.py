"""Graph algorithms over DataFrames: connected components and weighted PageRank.

Both iterate joins and aggregations over an edge table that has first been
reduced to distinct (weighted) edges, so the per-iteration work follows the
number of distinct edges, not the number of trips. Lineage is cut with
reliable ``checkpoint()`` (written under ``spark.checkpoint.dir``) so a lost
executor never replays the whole iteration history; the driver only reads one
convergence number per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame, max_iter: int = 200) -> DataFrame:
    """(id, component) with component the smallest id of the vertex's connected component.

    ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst`` (direction
    ignored). Min-label propagation with pointer jumping: each round a vertex
    takes the smallest label among itself and its neighbours, then the label
    of its label, which halves path lengths and converges in few rounds.
    """
    undirected = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .checkpoint()
    )
    labels = vertices.select("id", F.col("id").alias("label")).distinct().checkpoint()
    for _ in range(max_iter):
        from_neighbours = undirected.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label"
        )
        stepped = (
            labels.unionByName(from_neighbours).groupBy("id").agg(F.min("label").alias("label")).checkpoint()
        )
        of_label = stepped.select(F.col("id").alias("label"), F.col("label").alias("label_of_label"))
        jumped = (
            stepped.join(of_label, "label", "left")
            .select("id", F.least("label", "label_of_label").alias("label"))
            .checkpoint()
        )
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "id")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components have not settled after {max_iter} rounds")
    return labels.select("id", F.col("label").alias("component"))


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 1000,
    check_every: int = 10,
) -> DataFrame:
    """(id, rank): stationary ranks of a weighted directed graph with teleport and dangling mass.

    ``edges`` has ``src``, ``dst`` and ``w`` (already summed per pair). The
    ranks solve r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum_dangling r(u)/N).
    Because dangling mass is spread uniformly, like the teleport, r is the
    normalised solution x / sum(x) of x = (1-d)/N + d * P'x, where P' drops
    the dangling rows; iterating x needs no global sum per round, only joins
    and a per-destination aggregate. Convergence is checked every
    ``check_every`` rounds, when the lineage is also checkpointed.
    """
    ids = vertices.select("id").distinct().checkpoint()
    n = ids.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = (
        edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    )
    teleport = (1.0 - damping) / n
    # Zero contributions make every vertex appear in the per-vertex sum, in-edges or not.
    zero = ids.select("id", F.lit(0.0).alias("c"))
    x = ids.withColumn("x", F.lit(1.0 / n)).checkpoint()

    def advanced(ranks: DataFrame) -> DataFrame:
        contrib = transitions.join(ranks.select(F.col("id").alias("src"), "x"), "src").select(
            F.col("dst").alias("id"), (F.col("x") * F.col("p")).alias("c")
        )
        return (
            contrib.unionByName(zero)
            .groupBy("id")
            .agg((F.lit(teleport) + F.lit(damping) * F.sum("c")).alias("x"))
        )

    for _ in range(0, max_iter, check_every):
        for _ in range(check_every - 1):
            x = advanced(x)
        x = x.checkpoint()
        new = advanced(x).checkpoint()
        delta = (
            new.join(x.select("id", F.col("x").alias("old")), "id")
            .agg(F.sum(F.abs(F.col("x") - F.col("old"))))
            .first()[0]
        )
        x = new
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iter} rounds")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("id", (F.col("x") / F.lit(total)).alias("rank"))
