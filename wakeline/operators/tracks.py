"""Vessel tracks: names, trajectory slices, map data and per-vessel movement summaries.

Per-vessel sequence work (gaps, stops, resampling) uses the chunked helpers
of :mod:`wakeline.operators.sequence`, so a vessel id with a very large
share of the reports is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_NM, haversine_nm
from wakeline.functions.timecols import utc_date
from wakeline.operators.cleaning import FIX_ORDER
from wakeline.operators.sequence import time_chunk, with_neighbors, with_previous, with_row_number, with_running_sum
from wakeline.sinks.writers import stored

TRAJECTORY_COLUMNS = ["mmsi", "name", "event_time", "lat", "lon", "sog", "cog"]


# ------------------------------------------------------------------- names


def name_counts(points: DataFrame, vessels: DataFrame | None = None) -> DataFrame:
    """How often each vessel reported each non-empty name (names compared exactly).

    ``vessels`` (a table with ``mmsi``) limits the count to those vessels.
    """
    if vessels is not None:
        points = points.join(vessels.select("mmsi").distinct(), "mmsi", "left_semi")
    return (
        points.where(F.length("name") > 0)
        .groupBy("mmsi", "name")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def dominant_name(counts: DataFrame) -> DataFrame:
    """Each vessel's most reported name; ties go to the lowest name in code-point order."""
    best = counts.groupBy("mmsi").agg(
        F.min_by(F.struct("name", "reports"), F.struct(-F.col("reports"), F.col("name"))).alias("b")
    )
    return best.select("mmsi", F.col("b.name").alias("name"), F.col("b.reports").alias("reports"))


def most_frequent(df: DataFrame, key: str, value: str, where=None) -> DataFrame:
    """Per ``key``: the most frequent non-NULL ``value`` (ties to the lowest), as a two-column frame."""
    src = df.where(F.col(value).isNotNull())
    if where is not None:
        src = src.where(where)
    counts = src.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(key).agg(F.min_by(F.col(value), F.struct(-F.col("_n"), F.col(value))).alias(value))
    return best


# ------------------------------------------------------ encounter trajectories


def _encounter_vessels(encounters: DataFrame) -> DataFrame:
    """Both vessels of each encounter key as rows: ``mmsi_a, mmsi_b, collision_time, mmsi``."""
    return encounters.select(
        "mmsi_a", "mmsi_b", "collision_time", F.explode(F.array("mmsi_a", "mmsi_b")).alias("mmsi")
    ).distinct()


def trajectory_window(points: DataFrame, encounters: DataFrame, minutes: int = 10) -> DataFrame:
    """Clean fixes of either vessel within ``+-minutes`` of each encounter's ``collision_time``.

    ``encounters`` holds encounter keys ``(mmsi_a, mmsi_b, collision_time)``
    from a top-k result, so it is bounded by ``k`` and broadcast. A fix near
    several encounters appears once per encounter.
    """
    keys = _encounter_vessels(encounters.select("mmsi_a", "mmsi_b", "collision_time"))
    half = minutes * 60
    cond = (
        (F.col("p.mmsi") == F.col("e.mmsi"))
        & (F.unix_seconds(F.col("p.event_time")) >= F.unix_seconds(F.col("e.collision_time")) - half)
        & (F.unix_seconds(F.col("p.event_time")) <= F.unix_seconds(F.col("e.collision_time")) + half)
    )
    joined = points.alias("p").join(F.broadcast(keys.alias("e")), cond, "inner")
    return joined.select(
        F.col("e.mmsi_a").alias("mmsi_a"),
        F.col("e.mmsi_b").alias("mmsi_b"),
        F.col("e.collision_time").alias("collision_time"),
        *[F.col(f"p.{c}").alias(c) for c in TRAJECTORY_COLUMNS],
    )


def track_summary(trajectory: DataFrame, encounters: DataFrame) -> DataFrame:
    """Map data per encounter and vessel: ordered path, start/end, legend label, encounter position.

    ``trajectory`` comes from :func:`trajectory_window`; ``encounters`` gives
    ``collision_lat``/``collision_lon`` per key (first-ranked row per key).
    Paths are time-bounded slices, so each collected array stays small.
    """
    key = ["mmsi_a", "mmsi_b", "collision_time"]
    elem = F.struct("event_time", "lat", "lon")
    grouped = trajectory.groupBy(*key, "mmsi").agg(
        F.array_sort(F.collect_list(elem)).alias("path"),
        F.min_by(F.col("name"), F.struct("event_time", "lat", "lon", "name")).alias("_first_name"),
    )
    label = F.concat(
        F.col("mmsi").cast("string"),
        F.lit(" - "),
        F.coalesce(F.nullif(F.col("_first_name"), F.lit("")), F.lit("Unknown")),
    )
    pos = encounters.select(*key, "collision_lat", "collision_lon")
    out = grouped.join(F.broadcast(pos), key, "left")
    return out.select(
        *key,
        "mmsi",
        label.alias("label"),
        "path",
        F.col("path")[0]["lat"].alias("start_lat"),
        F.col("path")[0]["lon"].alias("start_lon"),
        F.element_at("path", -1)["lat"].alias("end_lat"),
        F.element_at("path", -1)["lon"].alias("end_lon"),
        "collision_lat",
        "collision_lon",
    )


# ------------------------------------------------------- movement summaries


def vessel_daily_activity(points: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Per vessel and UTC day: fixes, distance sailed between consecutive fixes, speeds and time span."""
    d = points.select(*FIX_ORDER, "mmsi").withColumn("day", utc_date("event_time"))
    prev = with_previous(d, ["mmsi", "day"], FIX_ORDER, ["lat", "lon"], time_chunk("event_time", chunk_seconds))
    step = F.coalesce(haversine_nm("prev_lat", "prev_lon", "lat", "lon"), F.lit(0.0))
    return prev.groupBy("mmsi", "day").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.sum(step).alias("distance_nm"),
        F.max("sog").alias("max_sog"),
        F.avg("sog").alias("mean_sog"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def last_positions(points: DataFrame) -> DataFrame:
    """Each vessel's latest fix; same-second ties go to the last in fix order."""
    fields = ["event_time", "lat", "lon", "sog", "cog", "name"]
    agg = points.groupBy("mmsi").agg(F.max_by(F.struct(*fields), F.struct(*fields)).alias("r"))
    return agg.select("mmsi", *[F.col(f"r.{c}").alias(c) for c in fields])


def vessel_track_lines(points: DataFrame) -> DataFrame:
    """Each vessel's day as one ordered line of ``(event_time, lat, lon, sog)`` points.

    The line is one value per vessel and day by definition, so a single
    day of a single id is held by one task.
    """
    elem = F.struct(*[F.col(c) for c in FIX_ORDER])
    grouped = points.withColumn("day", utc_date("event_time")).groupBy("mmsi", "day").agg(
        F.array_sort(F.collect_list(elem)).alias("_pts")
    )
    return grouped.select(
        "mmsi",
        "day",
        F.size("_pts").cast("long").alias("point_count"),
        F.transform("_pts", lambda p: F.struct(p["event_time"].alias("event_time"), p["lat"].alias("lat"), p["lon"].alias("lon"), p["sog"].alias("sog"))).alias("points"),
    )


def vessel_track_pieces(points: DataFrame, piece_rows: int = 200, chunk_seconds: int = 3600) -> DataFrame:
    """Each vessel's day as ordered pieces of ``piece_rows`` points; only a day's last piece may be shorter.

    Points are numbered within the hour and get the number of the day's earlier
    points from a count per hour, so no task holds a whole busy day.
    """
    days = points.withColumn("day", utc_date("event_time"))
    numbered = with_row_number(days, ["mmsi", "day"], FIX_ORDER, time_chunk("event_time", chunk_seconds), "_n")
    point = F.struct("_n", "event_time", "lat", "lon", "sog")
    pieces = numbered.groupBy("mmsi", "day", F.floor(F.col("_n") / piece_rows).alias("piece")).agg(F.array_sort(F.collect_list(point)).alias("_points"))
    return pieces.select(
        "mmsi", "day", "piece",
        F.element_at("_points", 1).event_time.alias("start_time"),
        F.element_at("_points", -1).event_time.alias("end_time"),
        F.size("_points").cast("long").alias("point_count"),
        F.transform("_points", lambda p: F.struct(p.event_time.alias("event_time"), p.lat.alias("lat"), p.lon.alias("lon"), p.sog.alias("sog"))).alias("points"),
    )


def density_grid(points: DataFrame, grid_degrees: float = 0.02, by_day: bool = True) -> DataFrame:
    """Distinct vessels and fixes per grid cell (and UTC day)."""
    keys = {
        "lat_cell": F.floor(F.col("lat") / grid_degrees).cast("long"),
        "lon_cell": F.floor(F.col("lon") / grid_degrees).cast("long"),
    }
    if by_day:
        keys = {"day": utc_date("event_time"), **keys}
    return (
        points.withColumns(keys)
        .groupBy(*keys.keys())
        .agg(F.countDistinct("mmsi").alias("vessels"), F.count(F.lit(1)).alias("fixes"))
    )


def space_time_cell_load(points: DataFrame, bucket_seconds: int = 60, grid_degrees: float = 0.02) -> DataFrame:
    """Fixes and distinct vessels per proximity-join cell ``(time_bucket, lat_cell, lon_cell)``."""
    return (
        points.withColumns(
            {
                "time_bucket": F.floor(F.unix_seconds("event_time") / bucket_seconds).cast("long"),
                "lat_cell": F.floor(F.col("lat") / grid_degrees).cast("long"),
                "lon_cell": F.floor(F.col("lon") / grid_degrees).cast("long"),
            }
        )
        .groupBy("time_bucket", "lat_cell", "lon_cell")
        .agg(F.count(F.lit(1)).alias("fixes"), F.countDistinct("mmsi").alias("vessels"))
    )


# ------------------------------------------------------------- track gaps


def last_per_second(points: DataFrame) -> DataFrame:
    """One fix per vessel and second: the last in fix order."""
    fields = FIX_ORDER
    agg = points.groupBy("mmsi", "event_time").agg(F.max_by(F.struct(*fields), F.struct(*fields)).alias("r"))
    return agg.select("mmsi", *[F.col(f"r.{c}").alias(c) for c in fields])


def reporting_gaps(points: DataFrame, min_gap_seconds: int = 1800, chunk_seconds: int = 86400) -> DataFrame:
    """Silent periods of a vessel's track longer than ``min_gap_seconds``, with the distance moved.

    The distance runs from the last fix of the earlier second to the first
    fix of the later one, in fix order.
    """
    fields = FIX_ORDER
    per_second = points.groupBy("mmsi", "event_time").agg(
        F.min_by(F.struct(*fields), F.struct(*fields)).alias("first"),
        F.max_by(F.struct(*fields), F.struct(*fields)).alias("last"),
    )
    d = per_second.select(
        "mmsi", "event_time",
        F.col("first.lat").alias("first_lat"), F.col("first.lon").alias("first_lon"),
        F.col("last.lat").alias("last_lat"), F.col("last.lon").alias("last_lon"),
    )
    prev = with_previous(d, "mmsi", ["event_time"], ["event_time", "last_lat", "last_lon"], time_chunk("event_time", chunk_seconds))
    gap = F.unix_seconds("event_time") - F.unix_seconds("prev_event_time")
    return prev.where(gap > min_gap_seconds).select(
        "mmsi",
        F.col("prev_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        (gap / 60.0).alias("gap_minutes"),
        haversine_nm("prev_last_lat", "prev_last_lon", "first_lat", "first_lon").alias("gap_distance_nm"),
    )


def track_resample_minute(points: DataFrame, max_gap_seconds: int = 600, chunk_seconds: int = 3600) -> DataFrame:
    """One linearly interpolated position per whole minute between fixes at most ``max_gap_seconds`` apart.

    Fixes are the last per vessel and second. Each fix emits the whole
    minutes from its own time up to, not including, the next fix when that
    segment is short enough; a fix ending a short segment but starting none
    emits its own minute. So every reachable minute appears once, and a
    minute on a fix takes that fix's position.
    """
    fixes = last_per_second(points).select("mmsi", "event_time", "lat", "lon")
    nb = with_neighbors(fixes, "mmsi", ["event_time"], ["event_time", "lat", "lon"], time_chunk("event_time", chunk_seconds))
    t0 = F.unix_seconds("prev_event_time")
    t1 = F.unix_seconds("event_time")
    t2 = F.unix_seconds("next_event_time")
    next_ok = F.col("next_event_time").isNotNull() & ((t2 - t1) <= max_gap_seconds)
    prev_ok = F.col("prev_event_time").isNotNull() & ((t1 - t0) <= max_gap_seconds)
    first_min = F.ceil(t1 / 60.0) * 60
    last_min = F.when(next_ok, F.floor((t2 - 1) / 60.0) * 60).when(prev_ok & (t1 % 60 == 0), t1)
    minutes = nb.where(last_min >= first_min).withColumn(
        "m", F.explode(F.sequence(first_min.cast("long"), last_min.cast("long"), F.lit(60).cast("long")))
    )
    frac = F.when(next_ok, (F.col("m") - t1) / (t2 - t1)).otherwise(F.lit(0.0))
    lat = F.when(F.col("m") == t1, F.col("lat")).otherwise(F.col("lat") + (F.col("next_lat") - F.col("lat")) * frac)
    lon = F.when(F.col("m") == t1, F.col("lon")).otherwise(F.col("lon") + (F.col("next_lon") - F.col("lon")) * frac)
    return minutes.select("mmsi", F.timestamp_seconds("m").alias("minute"), lat.alias("lat"), lon.alias("lon"))


def stationary_periods(
    fixes: DataFrame,
    max_sog: float = 1.0,
    max_gap_seconds: int = 1800,
    min_duration_seconds: int = 1800,
    chunk_seconds: int = 86400,
) -> DataFrame:
    """Maximal runs of slow fixes (``sog < max_sog``) with no gap over ``max_gap_seconds``, lasting long enough.

    ``fixes`` are a vessel's valid fixes (not only clean points); fast fixes
    break a run. Fixes are ordered by time and position, and speed breaks the
    remaining ties so the runs never depend on input order.
    """
    means = [F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon")]
    return _slow_runs(fixes, means, max_sog, max_gap_seconds, min_duration_seconds, chunk_seconds)


def stops(
    fixes: DataFrame,
    max_sog: float = 1.0,
    max_gap_seconds: int = 1800,
    min_duration_seconds: int = 1800,
    chunk_seconds: int = 86400,
) -> DataFrame:
    """The periods of :func:`stationary_periods` with their median ``lat`` and ``lon``, which single displaced fixes don't move.

    A median is the smallest value with at least half of the rows at or below it.
    """
    medians = [F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").alias(c) for c in ("lat", "lon")]
    return _slow_runs(fixes, medians, max_sog, max_gap_seconds, min_duration_seconds, chunk_seconds)


def _slow_runs(
    fixes: DataFrame, position: list, max_sog: float, max_gap_seconds: int, min_duration_seconds: int, chunk_seconds: int
) -> DataFrame:
    order = ["event_time", "lat", "lon", "sog"]
    chunk = time_chunk("event_time", chunk_seconds)
    d = fixes.select("mmsi", "event_time", "lat", "lon", "sog").withColumn("_slow", F.col("sog") < max_sog)
    prev = with_previous(d, "mmsi", order, ["event_time", "lat", "lon", "_slow"], chunk)
    gap = F.unix_seconds("event_time") - F.unix_seconds("prev_event_time")
    start = F.col("_slow") & (
        F.col("prev_event_time").isNull() | ~F.col("prev__slow") | (gap > max_gap_seconds)
    )
    flagged = prev.withColumn("_start", F.when(start, 1).otherwise(0))
    numbered = with_running_sum(flagged, "mmsi", order, "_start", chunk, "_run")
    runs = numbered.where(F.col("_slow")).groupBy("mmsi", "_run").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("fixes"),
        *position,
    )
    dur = F.unix_seconds("end_time") - F.unix_seconds("start_time")
    return runs.where(dur >= min_duration_seconds).drop("_run")


def reporting_interval_stats(fixes: DataFrame, chunk_seconds: int = 86400) -> DataFrame:
    """Per vessel: reports, distinct seconds and min / median / max interval between distinct seconds.

    The median is the smallest interval with at least half of the intervals
    at or below it. It is found from interval counts per vessel, so no
    vessel's intervals are ever collected in one place.
    """
    reports = fixes.groupBy("mmsi").agg(F.count(F.lit(1)).alias("reports"))
    seconds = fixes.select("mmsi", "event_time").distinct()
    prev = with_previous(seconds, "mmsi", ["event_time"], ["event_time"], time_chunk("event_time", chunk_seconds))
    gaps = prev.where(F.col("prev_event_time").isNotNull()).select(
        "mmsi", (F.unix_seconds("event_time") - F.unix_seconds("prev_event_time")).alias("interval")
    )
    hist = gaps.groupBy("mmsi", "interval").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("mmsi").orderBy("interval").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.partitionBy("mmsi")
    cum = hist.withColumns({"_cum": F.sum("n").over(w), "_all": F.sum("n").over(tot)})
    stats = cum.groupBy("mmsi").agg(
        F.min("interval").alias("min_interval"),
        F.max("interval").alias("max_interval"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_all"), F.col("interval"))).alias("median_interval"),
        F.sum("n").alias("_n_int"),
    )
    distinct_seconds = seconds.groupBy("mmsi").agg(F.count(F.lit(1)).alias("distinct_seconds"))
    return (
        reports.join(distinct_seconds, "mmsi")
        .join(stats, "mmsi", "left")
        .select("mmsi", "reports", "distinct_seconds", "min_interval", "median_interval", "max_interval")
    )


def track_segments(points: DataFrame, max_gap_seconds: int = 600, chunk_seconds: int = 3600) -> DataFrame:
    """Per vessel, each fix (last per second) with the next one: ``t1, lat1, lon1, t2, lat2, lon2`` in epoch seconds.

    ``last_s`` is the last whole second the row defines a position for: up to
    one before the next fix when the gap is at most ``max_gap_seconds``,
    else only the fix's own second. Every covered second belongs to one row.
    """
    fixes = last_per_second(points).select("mmsi", "event_time", "lat", "lon")
    nxt = with_neighbors(fixes, "mmsi", ["event_time"], ["event_time", "lat", "lon"], time_chunk("event_time", chunk_seconds))
    t1 = F.unix_seconds("event_time")
    t2 = F.unix_seconds("next_event_time")
    ok = F.col("next_event_time").isNotNull() & ((t2 - t1) <= max_gap_seconds)
    return nxt.select(
        "mmsi",
        t1.alias("t1"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
        F.when(ok, t2).alias("t2"), F.when(ok, F.col("next_lat")).alias("lat2"), F.when(ok, F.col("next_lon")).alias("lon2"),
        F.when(ok, t2 - 1).otherwise(t1).alias("last_s"),
    )


def _position_at(prefix: str, second: str):
    t1, t2 = F.col(f"{prefix}t1"), F.col(f"{prefix}t2")
    frac = (F.col(second) - t1) / (t2 - t1)
    at_fix = F.col(second) == t1
    lat = F.when(at_fix, F.col(f"{prefix}lat1")).otherwise(F.col(f"{prefix}lat1") + (F.col(f"{prefix}lat2") - F.col(f"{prefix}lat1")) * frac)
    lon = F.when(at_fix, F.col(f"{prefix}lon1")).otherwise(F.col(f"{prefix}lon1") + (F.col(f"{prefix}lon2") - F.col(f"{prefix}lon1")) * frac)
    return lat, lon


def _longest_way(prefix: str, start: str, end: str) -> Column:
    """At least the way in nm sailed on a segment between two of its seconds."""
    (lat0, lon0), (lat1, lon1) = _position_at(prefix, start), _position_at(prefix, end)
    widest = F.cos(F.radians(F.when(lat0 * lat1 > 0, F.least(F.abs(lat0), F.abs(lat1))).otherwise(0.0)))
    return EARTH_RADIUS_NM * F.hypot(F.radians(lat1 - lat0), F.radians(lon1 - lon0) * widest)


def interpolated_closest_approach(points: DataFrame, pairs: DataFrame, margin_seconds: int = 60, max_gap_seconds: int = 600) -> DataFrame:
    """Closest approach of each vessel pair comparing both tracks at the same whole seconds.

    ``pairs`` has ``mmsi_a, mmsi_b, first_time, last_time``; seconds within
    ``[first_time - margin, last_time + margin]`` where both tracks are
    defined (a fix, or linear between fixes at most ``max_gap_seconds``
    apart) are compared. Segments and pair windows meet per minute, so at
    most 61 segments of a vessel meet a pair in any minute. Both vessels can only
    come as much closer than at the ends of a shared stretch as they sail on it,
    so single seconds are generated only where they can hold the minimum.
    """
    seg = stored(track_segments(points, max_gap_seconds))
    seg_m = seg.withColumn("m", F.explode(F.sequence(F.floor(F.col("t1") / 60), F.floor(F.col("last_s") / 60))))
    win = stored(pairs.select(
        "mmsi_a", "mmsi_b",
        (F.unix_seconds("first_time") - margin_seconds).alias("w0"),
        (F.unix_seconds("last_time") + margin_seconds).alias("w1"),
    ))
    win_m = win.withColumn("m", F.explode(F.sequence(F.floor(F.col("w0") / 60), F.floor(F.col("w1") / 60))))

    def side(letter):
        s = seg_m.select(*[F.col(c).alias(f"{letter}_{c}") for c in seg.columns if c != "mmsi"], F.col("mmsi").alias(f"mmsi_{letter}"), "m")
        return win_m.join(s.hint("merge"), [f"mmsi_{letter}", "m"])

    a = side("a")
    b = side("b").select("mmsi_a", "mmsi_b", "m", *[f"b_{c}" for c in seg.columns if c != "mmsi"])
    j = a.join(b.hint("merge"), ["mmsi_a", "mmsi_b", "m"])
    lo = F.greatest(F.col("a_t1"), F.col("b_t1"), F.col("w0"), F.col("m") * 60)
    hi = F.least(F.col("a_last_s"), F.col("b_last_s"), F.col("w1"), F.col("m") * 60 + 59)
    shared = j.select("*", lo.alias("lo"), hi.alias("hi")).where("lo <= hi")

    def apart(second):
        return haversine_nm(*_position_at("a_", second), *_position_at("b_", second))

    ends = shared.withColumns({"d_lo": apart("lo"), "d_hi": apart("hi")})
    sailed = _longest_way("a_", "lo", "hi") + _longest_way("b_", "lo", "hi")
    ends = stored(ends.withColumn("d_least", (F.col("d_lo") + F.col("d_hi") - sailed) / 2 - 1e-6).drop("m", "w0", "w1"))
    known = ends.groupBy("mmsi_a", "mmsi_b").agg(
        F.min(F.least("d_lo", "d_hi")).alias("d_known"), F.sum(F.col("hi") - F.col("lo") + 1).alias("seconds_compared")
    )
    near = ends.join(known, ["mmsi_a", "mmsi_b"]).where("d_least <= d_known")
    d = near.withColumn("s", F.explode(F.sequence("lo", "hi"))).select("mmsi_a", "mmsi_b", "seconds_compared", "s", apart("s").alias("d"))
    agg = d.groupBy("mmsi_a", "mmsi_b", "seconds_compared").agg(F.min(F.struct("d", "s")).alias("best"))
    return agg.select(
        "mmsi_a", "mmsi_b",
        F.timestamp_seconds(F.col("best.s")).alias("cpa_time"),
        F.col("best.d").alias("cpa_nm"),
        "seconds_compared",
    )
