"""Feed-quality profiling over raw and typed reports.

These jobs look at the delivered feed itself: unreadable and sentinel
values, id formats, repeated and conflicting fixes, name variants, static
vessel data and per-file and per-receiver delivery checks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.functions.geo import EARTH_RADIUS_NM, haversine_nm
from wakeline.functions.text import normal_callsign, normal_name
from wakeline.functions.timecols import parse_report_time, utc_date
from wakeline.operators.cleaning import valid_mmsi, valid_position
from wakeline.operators.sequence import time_chunk, with_next, with_previous, with_running_sum
from wakeline.sinks.writers import stored
from wakeline.sources.reports import RAW_FIELDS, as_double, as_long

# Ship this module's Python helpers to workers by value, so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Raw fields profiled for missing and unreadable values, with the value that
# means "not available" in the delivery format (None: the field has none).
PROFILED_FIELDS = [
    ("ts", None),
    ("mmsi", None),
    ("latitude", 91.0),
    ("longitude", 181.0),
    ("sog", 102.3),
    ("cog", 360.0),
    ("heading", 511.0),
    ("rot", -128.0),
    ("length", None),
    ("width", None),
    ("draught", None),
]


def invalid_value_profile(raw: DataFrame) -> DataFrame:
    """Per profiled field: rows, NULLs, unreadable values and "not available" sentinels.

    One pass over the raw rows with conditional counts for every field.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for field, sentinel in PROFILED_FIELDS:
        c = F.col(field)
        if field == "ts":
            typed = parse_report_time(c)
        elif field == "mmsi":
            typed = as_long(c)
        else:
            typed = as_double(c)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{field}__nulls"))
        aggs.append(F.count(F.when(c.isNotNull() & typed.isNull(), 1)).alias(f"{field}__unreadable"))
        na = F.count(F.when(typed == F.lit(sentinel), 1)) if sentinel is not None else F.lit(0).cast("long")
        aggs.append(na.alias(f"{field}__na"))
    wide = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(field).alias("field"),
            F.col("rows").alias("rows"),
            F.col(f"{field}__nulls").alias("nulls"),
            F.col(f"{field}__unreadable").alias("unreadable"),
            F.col(f"{field}__na").cast("long").alias("not_available"),
        )
        for field, _ in PROFILED_FIELDS
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def mmsi_class(text) -> Column:
    """Class of a transmitter id from its digits: ship, base station, aid to navigation, SAR aircraft..."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    digits = t.rlike(r"^[0-9]+$")
    n = F.length(t)
    nine = digits & (n == 9)
    return (
        F.when(~digits | t.isNull(), F.lit("invalid"))
        .when(n == 7, F.lit("base_station"))
        .when(nine & t.startswith("00"), F.lit("base_station"))
        .when(nine & t.startswith("111"), F.lit("sar_aircraft"))
        .when(nine & t.startswith("99"), F.lit("aid_to_navigation"))
        .when(nine & t.startswith("98"), F.lit("craft_associated"))
        .when(nine & t.substr(1, 1).isin("2", "3", "4", "5", "6", "7"), F.lit("ship"))
        .otherwise(F.lit("invalid"))
    )


def mmsi_class_profile(raw: DataFrame) -> DataFrame:
    """Reports, distinct ids and distinct mobile types per id class."""
    return (
        raw.select(mmsi_class("mmsi").alias("id_class"), F.trim("mmsi").alias("id"), "mobile_type")
        .groupBy("id_class")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("id").alias("ids"),
            F.countDistinct("mobile_type").alias("mobile_types"),
        )
    )


def repeated_fixes(typed: DataFrame) -> DataFrame:
    """Fixes (vessel, second, position) received more than once: copies, files and distinct variants."""
    key = ["mmsi", "event_time", "lat", "lon"]
    variant_cols = [c for c in typed.columns if c != "file_name"]
    base = typed.where(F.col("mmsi").isNotNull() & F.col("event_time").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    # A struct is never NULL and groups NULL fields as equal, so it counts variants NULL-safely.
    variant = F.struct(*[F.col(c) for c in variant_cols])
    agg = base.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("file_name").alias("files"),
        F.countDistinct(variant).alias("variants"),
    )
    return agg.where(F.col("copies") > 1)


def _diameter_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    """Largest haversine distance among one group's distinct positions.

    Points within 45 degrees of their mean are projected gnomonically around
    it, where great circles are straight lines, so the farthest pair lies on
    the convex hull and only its vertices are compared. Wider spreads have no
    such hull; all their positions are compared, a thousand rows at a time.
    """
    lat = np.radians(pdf["lat"].to_numpy())
    lon = np.radians(pdf["lon"].to_numpy())
    xyz = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    c = xyz.mean(axis=0)
    c = c / max(np.linalg.norm(c), 1e-300)
    e1 = np.cross([0.0, 0.0, 1.0], c)
    if np.linalg.norm(e1) < 1e-12:
        e1 = np.array([1.0, 0.0, 0.0])
    e1 = e1 / np.linalg.norm(e1)
    e2 = np.cross(c, e1)
    dots = xyz @ c
    if dots.min() > np.sqrt(0.5):
        hull = _hull_indices((xyz @ e1) / dots, (xyz @ e2) / dots)
        lat, lon = lat[hull], lon[hull]
    largest = 0.0
    for k in range(0, len(lat), 1000):
        phi, lam = lat[k : k + 1000, None], lon[k : k + 1000, None]
        a = np.sin((phi - lat) / 2) ** 2 + np.cos(phi) * np.cos(lat) * np.sin((lam - lon) / 2) ** 2
        largest = max(largest, float(a.max()))
    out = pdf.iloc[:1][["mmsi", "event_time"]].copy()
    out["max_separation_nm"] = 2 * EARTH_RADIUS_NM * np.arcsin(min(1.0, np.sqrt(largest)))
    return out


def _hull_indices(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Indices of the convex hull vertices of planar points (monotone chain)."""
    order = np.lexsort((y, x))
    if len(order) <= 3:
        return order

    def half(idx):
        chain: list[int] = []
        for i in idx:
            while len(chain) >= 2:
                o, a = chain[-2], chain[-1]
                if (x[a] - x[o]) * (y[i] - y[o]) - (y[a] - y[o]) * (x[i] - x[o]) <= 0:
                    chain.pop()
                else:
                    break
            chain.append(i)
        return chain

    lower = half(order)
    upper = half(order[::-1])
    return np.array(sorted(set(lower) | set(upper)))


def same_second_conflicts(typed: DataFrame) -> DataFrame:
    """One vessel id at two or more positions in the same second, with their largest separation.

    Groups with exactly two positions are measured directly in the JVM; the
    rare groups with more are reduced to their convex hull in an Arrow batch,
    so no group ever expands into all its pairs.
    """
    base = typed.where(F.col("event_time").isNotNull() & valid_mmsi() & valid_position())
    positions = stored(base.groupBy("mmsi", "event_time", "lat", "lon").agg(F.count(F.lit(1)).alias("n")))
    per_second = positions.groupBy("mmsi", "event_time").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("n").alias("reports"),
        F.min_by(F.struct("lat", "lon"), F.struct("lat", "lon")).alias("p1"),
        F.max_by(F.struct("lat", "lon"), F.struct("lat", "lon")).alias("p2"),
    ).where(F.col("positions") >= 2)
    two = per_second.where(F.col("positions") == 2).select(
        "mmsi", "event_time", "positions", "reports",
        haversine_nm("p1.lat", "p1.lon", "p2.lat", "p2.lon").alias("max_separation_nm"),
    )
    many_keys = per_second.where(F.col("positions") > 2).select("mmsi", "event_time", "positions", "reports")
    many_pts = positions.join(many_keys.select("mmsi", "event_time"), ["mmsi", "event_time"], "left_semi")
    schema = T.StructType(
        [
            T.StructField("mmsi", T.LongType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("max_separation_nm", T.DoubleType()),
        ]
    )
    diam = many_pts.select("mmsi", "event_time", "lat", "lon").groupBy("mmsi", "event_time").applyInPandas(_diameter_rows, schema)
    many = many_keys.join(diam, ["mmsi", "event_time"]).select("mmsi", "event_time", "positions", "reports", "max_separation_nm")
    return two.unionByName(many)


def name_changes(typed: DataFrame) -> DataFrame:
    """Vessels reporting two or more genuinely different names (after normalisation), per name."""
    base = typed.where(F.col("event_time").isNotNull() & valid_mmsi() & (F.length("name") > 0)).select(
        "mmsi", "event_time", normal_name("name").alias("name")
    ).where(F.length("name") > 0)
    per_name = base.groupBy("mmsi", "name").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("reports"),
    )
    multi = per_name.groupBy("mmsi").agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") >= 2)
    return per_name.join(multi.select("mmsi"), "mmsi", "left_semi")


def static_identities(raw: DataFrame) -> DataFrame:
    """Rows usable for static identity: valid time and id, name, call sign and type present."""
    rows = raw.select(
        parse_report_time("ts").alias("event_time"),
        as_long("mmsi").alias("mmsi"),
        normal_name(F.trim("name")).alias("name"),
        normal_callsign("callsign").alias("callsign"),
        F.col("ship_type"),
    )
    return rows.where(
        F.col("event_time").isNotNull()
        & valid_mmsi()
        & F.col("name").isNotNull()
        & (F.length("name") > 0)
        & F.col("callsign").isNotNull()
        & F.col("ship_type").isNotNull()
    )


def vessel_static_history(identities: DataFrame, chunk_seconds: int = 86400) -> DataFrame:
    """Versions of each vessel's static identity: a new version wherever the identity changes in time order."""
    order = ["event_time", "name", "callsign", "ship_type"]
    chunk = time_chunk("event_time", chunk_seconds)
    prev = with_previous(identities, "mmsi", order, ["name", "callsign", "ship_type"], chunk)
    changed = (
        F.col("prev_name").isNull()
        | (F.col("prev_name") != F.col("name"))
        | (F.col("prev_callsign") != F.col("callsign"))
        | (F.col("prev_ship_type") != F.col("ship_type"))
    )
    flagged = prev.withColumn("_start", F.when(changed, 1).otherwise(0))
    numbered = with_running_sum(flagged, "mmsi", order, "_start", chunk, "version")
    # Every row of a version carries the same identity, so min() just picks it.
    versions = numbered.groupBy("mmsi", "version").agg(
        F.min("event_time").alias("valid_from"),
        F.min("name").alias("name"),
        F.min("callsign").alias("callsign"),
        F.min("ship_type").alias("ship_type"),
        F.count(F.lit(1)).alias("reports"),
    )
    nxt = with_next(versions, "mmsi", ["version"], ["valid_from"], time_chunk("valid_from", chunk_seconds))
    return nxt.select(
        "mmsi",
        F.col("version").cast("int").alias("version"),
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        "name",
        "callsign",
        "ship_type",
        "reports",
    )


def vessel_static_profile(typed_with_callsign: DataFrame) -> DataFrame:
    """One descriptive row per vessel id from all its reports (usual name, type, call sign, size)."""
    from wakeline.operators.tracks import most_frequent

    base = typed_with_callsign.where(valid_mmsi() & F.col("event_time").isNotNull())
    summary = base.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.countDistinct(F.when(F.length("name") > 0, F.col("name"))).alias("distinct_names"),
    )
    name = most_frequent(base, "mmsi", "name", F.length("name") > 0)
    ship_type = most_frequent(base, "mmsi", "ship_type")
    callsign = most_frequent(base, "mmsi", "callsign")
    length = most_frequent(base, "mmsi", "length_m", F.col("length_m") > 0)
    width = most_frequent(base, "mmsi", "width_m", F.col("width_m") > 0)
    out = summary
    for part in (name, ship_type, callsign, length, width):
        out = out.join(part, "mmsi", "left")
    return out.select(
        "mmsi", "name", "ship_type", "callsign", "length_m", "width_m", "distinct_names", "reports",
        "first_seen", "last_seen",
    )


def file_ingest_audit(typed: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file (and per file missing from the manifest): rows and problem counts."""
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("bad_time_rows"),
        F.count(F.when(~F.coalesce(valid_mmsi(), F.lit(False)), 1)).alias("bad_mmsi_rows"),
        F.count(F.when(~F.coalesce(valid_position(), F.lit(False)), 1)).alias("no_position_rows"),
    )
    # Late rows need the file's day, so count them after attaching the manifest.
    day_counts = typed.where(F.col("event_time").isNotNull()).groupBy("file_name", utc_date("event_time").alias("d")).agg(
        F.count(F.lit(1)).alias("n")
    )
    late = day_counts.join(files.select("file_name", "file_day"), "file_name").where(F.col("d") < F.col("file_day")).groupBy(
        "file_name"
    ).agg(F.sum("n").alias("late_rows"))
    manifest = files.select("file_name", "receiver_id", "file_day", "delivered_at")
    out = manifest.join(per_file, "file_name", "full_outer").join(late, "file_name", "left")
    return out.select(
        "file_name",
        "receiver_id",
        "file_day",
        "delivered_at",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("bad_time_rows", F.lit(0)).cast("long").alias("bad_time_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce("bad_mmsi_rows", F.lit(0)).cast("long").alias("bad_mmsi_rows"),
        F.coalesce("no_position_rows", F.lit(0)).cast("long").alias("no_position_rows"),
    )


def receiver_daily_coverage(typed: DataFrame, files: DataFrame) -> DataFrame:
    """Per receiving station and UTC day of fix time: rows, vessels, late rows and files."""
    j = typed.where(F.col("event_time").isNotNull()).join(
        files.select("file_name", "receiver_id", "file_day"), "file_name"
    )
    day = utc_date("event_time")
    return (
        j.withColumn("day", day)
        .groupBy("receiver_id", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.when(valid_mmsi(), F.col("mmsi"))).alias("vessels"),
            F.count(F.when(F.col("day") < F.col("file_day"), 1)).alias("late_rows"),
            F.countDistinct("file_name").alias("files"),
        )
    )


def redelivery_diff(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per redelivered file: multiset differences between its rows and its original's rows."""
    redeliveries = files.where(F.col("redelivery_of").isNotNull()).select("file_name", "redelivery_of")
    row = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in RAW_FIELDS]).alias("h")
    row2 = F.sha2(F.to_json(F.struct(*[F.col(c) for c in RAW_FIELDS])), 256).alias("h2")
    counted = raw.select("file_name", row, row2).groupBy("file_name", "h", "h2").agg(F.count(F.lit(1)).alias("n"))
    new = counted.join(redeliveries, "file_name").select(
        F.col("file_name"), F.col("redelivery_of"), "h", "h2", F.col("n").alias("n_new")
    )
    old = counted.join(redeliveries.select(F.col("redelivery_of").alias("file_name"), F.col("file_name").alias("_redelivery")), "file_name").select(
        F.col("_redelivery").alias("file_name"), F.col("file_name").alias("redelivery_of"), "h", "h2", F.col("n").alias("n_old")
    )
    both = new.join(old, ["file_name", "redelivery_of", "h", "h2"], "full_outer").fillna(0, ["n_new", "n_old"])
    diff = both.groupBy("file_name", "redelivery_of").agg(
        F.sum("n_old").alias("original_rows"),
        F.sum("n_new").alias("redelivered_rows"),
        F.sum(F.greatest(F.col("n_old") - F.col("n_new"), F.lit(0))).alias("only_in_original"),
        F.sum(F.greatest(F.col("n_new") - F.col("n_old"), F.lit(0))).alias("only_in_redelivery"),
    )
    out = redeliveries.join(diff, ["file_name", "redelivery_of"], "left")
    return out.select(
        "file_name",
        "redelivery_of",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["original_rows", "redelivered_rows", "only_in_original", "only_in_redelivery"]],
    ).withColumn("identical", (F.col("only_in_original") == 0) & (F.col("only_in_redelivery") == 0))


def implausible_jump_rates(segments: DataFrame, max_knots: float = 65.0, min_dt_seconds: float = 30.0) -> DataFrame:
    """Per vessel id: share of fixes implying impossible speed, short gaps and the fastest implied speed."""
    too_fast = (F.col("dt_seconds") > 0) & (F.col("observed_speed_knots") > max_knots)
    short = (F.col("dt_seconds") > 0) & (F.col("dt_seconds") < min_dt_seconds)
    agg = segments.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count(F.when(too_fast, 1)).alias("too_fast"),
        F.count(F.when(short, 1)).alias("short_gap"),
        F.max("observed_speed_knots").alias("max_speed_knots"),
    )
    return agg.select(
        "mmsi", "fixes", "too_fast", "short_gap", (F.col("too_fast") / F.col("fixes")).alias("too_fast_share"), "max_speed_knots"
    )
