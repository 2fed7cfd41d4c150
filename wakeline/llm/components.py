"""Connected components of a link table by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sinks.writers import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every neighbour larger than a node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    joined = both.join(least, "node").where(F.col("near") > F.col("node"))
    return joined.select(F.col("near").alias("a"), F.least("node", "least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = down.groupBy("node").agg(F.min("near").alias("least"))
    near = down.join(least, "node").where(F.col("near") > F.col("least")).select("near", "least")
    return near.union(least).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links(a, b)``: ``node`` and ``root``, the smallest node it reaches (itself included).

    Every neighbourhood is handled by aggregations and joins, never gathered
    in one task. Each round is written under the checkpoint folder, and rounds
    go on until one changes nothing; an empty table gives no rows.
    """
    links = links.toDF("a", "b").where(F.col("a") != F.col("b"))
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == state:
            break
        state = mark
        links = stored(_small_star(_large_star(links)))
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.union(roots.select("node", "node")).toDF("node", "root")
