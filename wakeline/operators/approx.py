"""Approximate aggregates for dashboards over very large inputs.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
approximate percentile sketch. Both merge partial sketches map-side, so a
heavy group costs one small sketch per task instead of one task holding
the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.timecols import utc_date

# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most fixes / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_distinct_vessels_per_cell(points: DataFrame, grid_degrees: float = 0.1) -> DataFrame:
    """Per UTC day and grid cell: estimated distinct vessels and exact fixes."""
    return (
        points.withColumns(
            {
                "day": utc_date("event_time"),
                "lat_cell": F.floor(F.col("lat") / grid_degrees).cast("long"),
                "lon_cell": F.floor(F.col("lon") / grid_degrees).cast("long"),
            }
        )
        .groupBy("day", "lat_cell", "lon_cell")
        .agg(
            F.greatest(F.approx_count_distinct("mmsi", DISTINCT_RSD), F.lit(1)).cast("long").alias("vessels_estimate"),
            F.count(F.lit(1)).alias("fixes"),
        )
    )


def approx_speed_quantiles(points: DataFrame, by: str = "ship_type") -> DataFrame:
    """Per group: exact fix count and approximate p50, p90 and p99 of reported speed."""
    q = F.percentile_approx("sog", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return points.groupBy(by).agg(F.count(F.lit(1)).alias("fixes"), q.alias("_q")).select(
        by, "fixes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def busiest_cells(points: DataFrame, k: int = 20, grid_degrees: float = 0.02) -> DataFrame:
    """The ``k`` grid cells with most fixes.

    Cells are bounded by the covered area, not by the number of fixes, so the
    per-cell counts aggregate map-side to a small table and are exact.
    """
    counts = (
        points.groupBy(
            F.floor(F.col("lat") / grid_degrees).cast("long").alias("lat_cell"),
            F.floor(F.col("lon") / grid_degrees).cast("long").alias("lon_cell"),
        )
        .agg(F.count(F.lit(1)).alias("fixes_estimate"))
    )
    return counts.orderBy(F.col("fixes_estimate").desc(), "lat_cell", "lon_cell").limit(k)


def approx_candidate_total(candidates: DataFrame) -> DataFrame:
    """Total candidates (counted while streaming through the join) and estimated distinct vessel pairs."""
    return candidates.agg(
        F.count(F.lit(1)).cast("double").alias("candidates_estimate"),
        F.approx_count_distinct(F.struct("mmsi_a", "mmsi_b"), DISTINCT_RSD).cast("double").alias("vessel_pairs_estimate"),
    )


def speed_anomalies(points: DataFrame, by: str = "ship_type", quantile: float = 0.99) -> DataFrame:
    """Fixes whose reported speed is above their group's approximate ``quantile`` of speed."""
    thresholds = points.groupBy(by).agg(
        F.percentile_approx("sog", quantile, PERCENTILE_ACCURACY).alias("threshold")
    )
    t = thresholds.select(F.col(by).alias("_g"), "threshold")
    j = points.join(t, points[by].eqNullSafe(t["_g"]))
    return j.where(F.col("sog") > F.col("threshold")).select("mmsi", "event_time", "lat", "lon", by, "sog", "threshold")
