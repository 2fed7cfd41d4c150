"""The encounter network: vessels as vertices, an edge per vessel pair that had a candidate.

Both algorithms iterate DataFrame joins and aggregations. Each round (or
block of rounds) is written once as a table under the session's shared
checkpoint folder and read back, which cuts the lineage: a lost executor
recomputes at most one block. The driver only sees one number per block
(the convergence test).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sinks.writers import stored


def encounter_edges(candidates: DataFrame) -> DataFrame:
    """Distinct undirected vessel pairs, as both directions ``(src, dst)``."""
    pairs = candidates.select(F.col("mmsi_a").alias("src"), F.col("mmsi_b").alias("dst")).distinct()
    return pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_components(edges: DataFrame, block: int = 4) -> DataFrame:
    """Per vertex: ``component_id`` (smallest vertex id reachable) and ``component_size``.

    Minimum-label propagation along edges, each round followed by a pointer
    jump (a vertex adopts its label's label), which shortens long chains.
    Labels only decrease and stay inside the component, so the fixed point
    is the component minimum. Rounds run in blocks between written tables,
    until a block changes no label.
    """
    edges = stored(edges)
    labels = stored(edges.select(F.col("src").alias("v")).distinct().withColumn("label", F.col("v")))
    while True:
        current = labels
        for _ in range(block):
            via_edges = edges.join(current.withColumnRenamed("v", "src"), "src").select(F.col("dst").alias("v"), "label")
            spread = via_edges.unionByName(current).groupBy("v").agg(F.min("label").alias("label"))
            # Pointer jump through the labels at the start of the round.
            jump = spread.join(
                current.select(F.col("v").alias("lv"), F.col("label").alias("ll")), F.col("label") == F.col("lv"), "left"
            )
            current = jump.select("v", F.least(F.col("label"), F.coalesce(F.col("ll"), F.col("label"))).alias("label"))
        current = stored(current)
        changed = current.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old")).limit(1).count()
        labels = current
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("mmsi"), F.col("label").alias("component_id"), "component_size"
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, block: int = 10) -> DataFrame:
    """PageRank on an undirected, unweighted graph; ranks sum to 1.

    ``rank(v) = (1 - d) / N + d * sum(rank(u) / deg(u))`` over neighbours.
    Iterations run in blocks of ``block`` between checkpoints until no rank
    changes by more than the share ``tol`` of itself within a block, so
    accuracy does not depend on the number of vessels.
    """
    edges = stored(edges)
    degrees = stored(edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree")))
    n = degrees.count()
    if n == 0:
        return degrees.select(F.col("src").alias("mmsi"), "degree", F.lit(0.0).alias("rank"))
    out_edges = stored(edges.join(degrees, "src").select("src", "dst", (F.lit(1.0) / F.col("degree")).alias("w")))
    ranks = stored(degrees.select(F.col("src").alias("v"), F.lit(1.0 / n).alias("rank")))
    while True:
        current = ranks
        for _ in range(block):
            contrib = out_edges.join(current.withColumnRenamed("v", "src"), "src").groupBy("dst").agg(
                F.sum(F.col("rank") * F.col("w")).alias("s")
            )
            current = degrees.select(F.col("src").alias("v")).join(
                contrib.withColumnRenamed("dst", "v"), "v", "left"
            ).select("v", (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank"))
        current = stored(current)
        delta = current.join(ranks.withColumnRenamed("rank", "old"), "v").agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("d")
        ).first()["d"]
        ranks = current
        if delta is None or delta < tol:
            break
    return degrees.select(F.col("src").alias("mmsi"), "degree").join(ranks.withColumnRenamed("v", "mmsi"), "mmsi")
