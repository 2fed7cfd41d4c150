"""Mix sources to target weights by repeating or thinning their documents, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.sinks.writers import stored


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Per row of ``sizes(source, source_size)``: ``target``, its share of the sum of all sizes.

    Sources in code-point order, null last, take the weights in turn. No
    target exceeds ``most`` times its source's size; the excess is shared again
    by weight among the others. The result of that repeated sharing is found in
    one pass: with sources ordered by their limit per unit of weight, the ones
    at their limit come first, and the level the others share is the highest
    that any prefix leaves. One row per source is all that is ordered here.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    limited = weighed.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = limited.withColumn("level", left / weight_left)
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return levelled.withColumn("target", target).select("source", "source_size", "target")


def mixing_plan(docs: DataFrame, size: Column, most: float = 3.0, seed: int = 0) -> DataFrame:
    """Each row of ``docs(doc_id, source, ...)`` as the struct ``row`` with ``size``, ``source_size``, ``target`` and ``copies``.

    A source's repetition rate is its target over its size. A document is
    taken floor(rate) times, and once more if a number in [0, 1) derived from
    its ``doc_id`` and ``seed`` lies below the rate's fraction, so reruns
    agree. Sources are summed before anything is shuffled, so a source with
    most rows costs no more than any other.

    Null ids draw one common number; a null size counts as 0; a null source
    is a source of its own; sources without words have target 0 and no copies;
    repeated rows are taken equally often. Other columns stay inside ``row``.
    """
    sized = stored(docs.select(F.struct("*").alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size")))
    sizes = stored(sized.groupBy(F.col("row.source").alias("source")).agg(F.sum("size").alias("source_size")))
    targets = stored(source_targets(sizes, most=most))
    planned = sized.join(targets, F.col("row.source").eqNullSafe(F.col("source")))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    draw = F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    return planned.select("row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, size: Column, most: float = 3.0, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as many times as the mixing plan takes it, columns unchanged."""
    plan = mixing_plan(docs, size, most, seed).where("copies > 0")
    return plan.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
