"""Ranking, naming, classifying and summarising encounter candidates.

A candidate is one pair of fixes of two vessels (see
:mod:`wakeline.operators.proximity`). Everything here is a DataFrame to
DataFrame step over candidates; "first in ranking order" is always the
total order :data:`RANK_ORDER`, computed per group with ``min_by`` so it
aggregates map-side instead of sorting whole groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import METRES_PER_NM
from wakeline.functions.timecols import utc_date
from wakeline.sinks.writers import stored

# Ranking of candidates: closest first, then shortest time gap, then the
# remaining columns so that the order is total.
RANK_ORDER = [
    "distance_nm", "time_delta_seconds", "mmsi_a", "mmsi_b", "time_a", "time_b",
    "name_a", "name_b", "collision_time", "lat_a", "lon_a", "lat_b", "lon_b",
    "collision_lat", "collision_lon", "sog_a", "sog_b", "cog_a", "cog_b",
    "length_m_a", "length_m_b",
]

PHYSICAL_COLLISION_NM = 0.05


def rank_key(df: DataFrame) -> Column:
    """Struct of the ranking columns present in ``df``; smaller is closer."""
    return F.struct(*[F.col(c) for c in RANK_ORDER if c in df.columns])


def first_ranked(df: DataFrame, fields: list[str]) -> Column:
    """Aggregate: struct of ``fields`` from the group's first candidate in ranking order."""
    return F.min_by(F.struct(*[F.col(c) for c in fields]), rank_key(df))


def top_encounters(candidates: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` closest candidates in ranking order (all of them if fewer).

    Planned as a per-partition top-k and a merge of at most ``k`` rows per task.
    """
    return candidates.orderBy(*[F.col(c).asc_nulls_first() for c in RANK_ORDER if c in candidates.columns]).limit(k)


def closest_encounter(candidates: DataFrame) -> DataFrame:
    """The first candidate in ranking order; no rows when there are no candidates."""
    return top_encounters(candidates, 1)


def classify_encounters(df: DataFrame, threshold_nm: float = PHYSICAL_COLLISION_NM) -> DataFrame:
    """Add ``distance_meters`` and ``likely_physical_collision`` (distance at most ``threshold_nm``).

    The flag is a proximity test between fixes up to the time tolerance apart,
    not a measurement of hulls touching.
    """
    return df.withColumns(
        {
            "distance_meters": F.col("distance_nm") * METRES_PER_NM,
            "likely_physical_collision": F.col("distance_nm") <= threshold_nm,
        }
    )


def fill_vessel_names(candidates: DataFrame, dominant: DataFrame) -> DataFrame:
    """Replace empty ``name_a``/``name_b`` by the vessel's dominant name, else ``Unknown``.

    ``dominant`` has one row per ``mmsi`` with ``name``; it is joined twice.
    """
    da = dominant.select(F.col("mmsi").alias("_ma"), F.col("name").alias("_dom_a"))
    db = dominant.select(F.col("mmsi").alias("_mb"), F.col("name").alias("_dom_b"))
    joined = candidates.join(da, F.col("mmsi_a") == F.col("_ma"), "left").join(
        db, F.col("mmsi_b") == F.col("_mb"), "left"
    )
    filled = joined.withColumns(
        {
            "name_a": F.coalesce(F.nullif(F.col("name_a"), F.lit("")), F.col("_dom_a"), F.lit("Unknown")),
            "name_b": F.coalesce(F.nullif(F.col("name_b"), F.lit("")), F.col("_dom_b"), F.lit("Unknown")),
        }
    )
    return filled.select(*candidates.columns)


def named_candidates(candidates: DataFrame, dominant: DataFrame, threshold_nm: float = PHYSICAL_COLLISION_NM) -> DataFrame:
    """Every candidate with display names, metres and the physical-collision flag."""
    out = classify_encounters(fill_vessel_names(candidates, dominant), threshold_nm)
    return out.select(
        "mmsi_a", "mmsi_b", "name_a", "name_b", "time_a", "time_b", "collision_time",
        "collision_lat", "collision_lon", "time_delta_seconds", "distance_nm",
        "distance_meters", "likely_physical_collision",
    )


def vessel_pair_encounters(candidates: DataFrame, threshold_nm: float = PHYSICAL_COLLISION_NM) -> DataFrame:
    """One row per vessel pair: candidate count, closest distance and when it happened."""
    first = first_ranked(candidates, ["collision_time", "time_delta_seconds"])
    agg = candidates.groupBy("mmsi_a", "mmsi_b").agg(
        F.count(F.lit(1)).alias("candidate_rows"),
        F.min("distance_nm").alias("min_distance_nm"),
        first.alias("_first"),
        F.min("collision_time").alias("first_time"),
        F.max("collision_time").alias("last_time"),
    )
    return agg.select(
        "mmsi_a",
        "mmsi_b",
        "candidate_rows",
        "min_distance_nm",
        F.col("_first.collision_time").alias("closest_time"),
        F.col("_first.time_delta_seconds").alias("closest_time_delta_seconds"),
        "first_time",
        "last_time",
        (F.col("min_distance_nm") <= threshold_nm).alias("physical"),
    )


def closest_encounter_per_day(candidates: DataFrame) -> DataFrame:
    """Per UTC day of ``collision_time``: its first-ranked candidate and the day's counts."""
    fields = ["mmsi_a", "mmsi_b", "collision_time", "collision_lat", "collision_lon", "time_delta_seconds", "distance_nm"]
    agg = candidates.withColumn("day", utc_date("collision_time")).groupBy("day").agg(
        first_ranked(candidates, fields).alias("_first"),
        F.count(F.lit(1)).alias("candidates"),
        F.countDistinct("mmsi_a", "mmsi_b").alias("vessel_pairs"),
    )
    return agg.select("day", *[F.col(f"_first.{c}").alias(c) for c in fields], "candidates", "vessel_pairs")


def vessel_encounter_counts(candidates: DataFrame, threshold_nm: float = PHYSICAL_COLLISION_NM) -> DataFrame:
    """Per vessel: how many others it met, in how many candidates, how close."""
    both = candidates.select(
        F.col("mmsi_a").alias("mmsi"), F.col("mmsi_b").alias("other"), "distance_nm"
    ).unionByName(candidates.select(F.col("mmsi_b").alias("mmsi"), F.col("mmsi_a").alias("other"), "distance_nm"))
    return both.groupBy("mmsi").agg(
        F.countDistinct("other").alias("vessels_met"),
        F.count(F.lit(1)).alias("candidate_rows"),
        F.count(F.when(F.col("distance_nm") <= threshold_nm, 1)).alias("close_calls"),
        F.min("distance_nm").alias("min_distance_nm"),
    )


def encounter_hotspots(candidates: DataFrame, grid_degrees: float = 0.02, threshold_nm: float = PHYSICAL_COLLISION_NM) -> DataFrame:
    """Candidate counts per grid cell of the encounter position."""
    return (
        candidates.withColumns(
            {
                "lat_cell": F.floor(F.col("collision_lat") / grid_degrees).cast("long"),
                "lon_cell": F.floor(F.col("collision_lon") / grid_degrees).cast("long"),
            }
        )
        .groupBy("lat_cell", "lon_cell")
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.countDistinct("mmsi_a", "mmsi_b").alias("vessel_pairs"),
            F.count(F.when(F.col("distance_nm") <= threshold_nm, 1)).alias("close_calls"),
            F.min("distance_nm").alias("min_distance_nm"),
        )
    )


def physical_collision_pairs(candidates: DataFrame, dominant: DataFrame, threshold_nm: float = PHYSICAL_COLLISION_NM) -> DataFrame:
    """Per vessel pair with a flagged candidate: its first-ranked flagged row and the flagged count.

    Rows are ranked as reported; only the chosen rows get display names.
    """
    flagged = classify_encounters(candidates, threshold_nm).where("likely_physical_collision")
    fields = ["name_a", "name_b", "collision_time", "collision_lat", "collision_lon", "distance_nm", "distance_meters", "time_delta_seconds"]
    agg = flagged.groupBy("mmsi_a", "mmsi_b").agg(
        first_ranked(flagged, fields).alias("_first"), F.count(F.lit(1)).alias("flagged_rows")
    )
    first = agg.select("mmsi_a", "mmsi_b", *[F.col(f"_first.{c}").alias(c) for c in fields], "flagged_rows")
    return fill_vessel_names(first, dominant)


def course_difference(cog_a, cog_b) -> Column:
    """Smallest angle between two courses in degrees, 0 to 180; NULL if a course is missing or out of range."""
    a, b = F.col(cog_a), F.col(cog_b)
    valid = a.isNotNull() & b.isNotNull() & (a >= 0) & (a < 360) & (b >= 0) & (b < 360)
    d = F.abs(a - b)
    return F.when(valid, F.least(d, F.lit(360.0) - d))


def encounter_type(difference: Column) -> Column:
    """How two vessels meet, from the angle between their courses."""
    return (
        F.when(difference.isNull(), F.lit("unknown"))
        .when(difference >= 170, F.lit("head_on"))
        .when(difference <= 67.5, F.lit("overtaking"))
        .otherwise(F.lit("crossing"))
    )


def encounter_type_classification(candidates: DataFrame) -> DataFrame:
    """Label each vessel pair's first-ranked candidate head-on, overtaking or crossing from the courses."""
    fields = ["collision_time", "distance_nm", "cog_a", "cog_b"]
    first = candidates.groupBy("mmsi_a", "mmsi_b").agg(first_ranked(candidates, fields).alias("f"))
    diff = course_difference("f.cog_a", "f.cog_b")
    return first.select(
        "mmsi_a", "mmsi_b", F.col("f.collision_time").alias("collision_time"),
        F.col("f.distance_nm").alias("distance_nm"), diff.alias("course_difference"), encounter_type(diff).alias("encounter_type"),
    )


def encounter_episodes(candidates: DataFrame, gap_seconds: int = 600, chunk_seconds: int = 86400) -> DataFrame:
    """Split each vessel pair's candidates into episodes wherever no candidate occurs for ``gap_seconds``.

    A pair's candidates of one second are in the same episode, so they are
    combined before the seconds are put in order.
    """
    from wakeline.operators.sequence import time_chunk, with_previous, with_running_sum

    key = ["mmsi_a", "mmsi_b"]
    chunk = time_chunk("collision_time", chunk_seconds)
    # Both fix times settle the collision time, so no later ranking column can change it.
    rank = F.struct("distance_nm", "time_delta_seconds", "time_a", "time_b")
    seconds = candidates.groupBy(*key, "collision_time").agg(F.count(F.lit(1)).alias("candidate_rows"), F.min(rank).alias("closest"))
    with_prev = with_previous(stored(seconds), key, ["collision_time"], ["collision_time"], chunk)
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("prev_collision_time").isNull()
            | ((F.unix_seconds("collision_time") - F.unix_seconds("prev_collision_time")) > gap_seconds),
            1,
        ).otherwise(0),
    )
    numbered = with_running_sum(starts, key, ["collision_time"], "_start", chunk, "_episode")
    agg = numbered.groupBy("mmsi_a", "mmsi_b", "_episode").agg(
        F.min("collision_time").alias("episode_start"),
        F.max("collision_time").alias("episode_end"),
        F.sum("candidate_rows").alias("candidate_rows"),
        F.min(F.struct("closest", "collision_time")).alias("first"),
    )
    return agg.select(
        "mmsi_a", "mmsi_b", "episode_start", "episode_end", "candidate_rows",
        F.col("first.closest.distance_nm").alias("min_distance_nm"),
        F.col("first.collision_time").alias("closest_time"),
    )


def cpa_tcpa_projection(candidates: DataFrame) -> DataFrame:
    """Closest point of approach and time to it, projecting both fixes on reported speed and course.

    A flat frame centred at the encounter position (nm east, nm north); the
    earlier fix is advanced to the later fix's time, then relative motion is
    straight. Time is in minutes after the later fix, 0 when the vessels only
    separate or have no relative speed.
    """
    rad = F.radians
    lat0 = F.col("collision_lat")
    scale_x = F.lit(60.0) * F.cos(rad(lat0))

    def pos(lat, lon):
        return (F.col(lon) - F.col("collision_lon")) * scale_x, (F.col(lat) - lat0) * F.lit(60.0)

    def vel(sog, cog):
        return F.col(sog) * F.sin(rad(F.col(cog))), F.col(sog) * F.cos(rad(F.col(cog)))

    xa, ya = pos("lat_a", "lon_a")
    xb, yb = pos("lat_b", "lon_b")
    vxa, vya = vel("sog_a", "cog_a")
    vxb, vyb = vel("sog_b", "cog_b")
    ea, eb = F.unix_seconds("time_a"), F.unix_seconds("time_b")
    # Hours each fix is advanced to reach the later of the two times.
    ha = F.greatest(eb - ea, F.lit(0)) / 3600.0
    hb = F.greatest(ea - eb, F.lit(0)) / 3600.0
    rx = (xb + vxb * hb) - (xa + vxa * ha)
    ry = (yb + vyb * hb) - (ya + vya * ha)
    wx = vxb - vxa
    wy = vyb - vya
    w2 = wx * wx + wy * wy
    t = F.when(w2 > 0, F.greatest(-(rx * wx + ry * wy) / w2, F.lit(0.0))).otherwise(F.lit(0.0))
    cpa = F.sqrt(F.pow(rx + wx * t, 2) + F.pow(ry + wy * t, 2))
    valid = F.lit(True)
    for c in ("sog_a", "sog_b", "cog_a", "cog_b"):
        valid = valid & F.col(c).isNotNull()
    valid = valid & (F.col("cog_a") < 360) & (F.col("cog_b") < 360)
    return candidates.select(
        "mmsi_a", "mmsi_b", "time_a", "time_b", "distance_nm",
        F.when(valid, cpa).alias("cpa_nm"),
        F.when(valid, t * 60.0).alias("tcpa_minutes"),
    )


def encounters_by_ship_type_pair(pairs: DataFrame, vessel_types: DataFrame) -> DataFrame:
    """Vessel pairs grouped by the (sorted) combination of the two vessels' types.

    ``pairs`` is :func:`vessel_pair_encounters` output; ``vessel_types`` has
    ``mmsi`` and ``ship_type`` (one row per vessel); missing types count as ``Unknown``.
    """
    ta = vessel_types.select(F.col("mmsi").alias("_ma"), F.col("ship_type").alias("_ta"))
    tb = vessel_types.select(F.col("mmsi").alias("_mb"), F.col("ship_type").alias("_tb"))
    j = pairs.join(ta, F.col("mmsi_a") == F.col("_ma"), "left").join(tb, F.col("mmsi_b") == F.col("_mb"), "left")
    a = F.coalesce(F.col("_ta"), F.lit("Unknown"))
    b = F.coalesce(F.col("_tb"), F.lit("Unknown"))
    return (
        j.select(F.least(a, b).alias("type_1"), F.greatest(a, b).alias("type_2"), "candidate_rows", "physical")
        .groupBy("type_1", "type_2")
        .agg(
            F.count(F.lit(1)).alias("vessel_pairs"),
            F.sum("candidate_rows").alias("candidate_rows"),
            F.count(F.when(F.col("physical"), 1)).alias("physical_pairs"),
        )
    )
