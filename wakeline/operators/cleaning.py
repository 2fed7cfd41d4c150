"""Cleaning typed reports into clean moving-vessel points.

The rules, applied in this order, are: time range, valid vessel id, valid
position, study circle (a cheap box first, then the exact distance), speed
range and navigational status. Then each vessel's fixes are put in time
order and a fix is dropped when its gap and implied speed from the previous
surviving-the-rules fix look like noise (the jump rule).

The jump rule keeps a fix when it is the vessel's first, when its gap is
zero or negative, or when its gap is at least ``min_jump_dt_seconds`` and
the implied speed is at most ``max_jump_speed_knots``. Fixes closer than
that gap are therefore dropped however plausible they are; pass
``keep_short_gaps=True`` to keep them instead. The predecessor is always the
previous fix before any jump removal, so a single bad fix also removes the
good one after it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import box_half_widths, flat_box_half_widths, haversine_nm
from wakeline.functions.timecols import utc_literal
from wakeline.operators.sequence import time_chunk, with_previous
from wakeline.sinks.writers import stored

# Status substrings that mark a vessel as not under way.
EXCLUDED_STATUSES = ("anchor", "moored", "aground", "not defined", "reserved")

# Order of a vessel's fixes. Columns after the position only break ties within
# a second; the trailing ones make the order total, so which of two tied fixes
# carries the zero gap never depends on how rows arrive.
FIX_ORDER = [
    "event_time", "lat", "lon", "sog", "cog", "name",
    "nav_status", "mobile_type", "ship_type", "length_m", "width_m",
]

CLEAN_COLUMNS = [
    "event_time", "mobile_type", "mmsi", "lat", "lon", "nav_status", "sog", "cog", "name",
    "ship_type", "length_m", "width_m", "distance_to_center_nm", "dt_hours", "segment_nm",
    "observed_speed_knots",
]


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the cleaning rules; the defaults describe the study month and area."""

    start: str = "2021-12-01 00:00:00"
    end: str = "2022-01-01 00:00:00"
    center_lat: float = 55.225
    center_lon: float = 14.245
    radius_nm: float = 50.0
    min_sog_knots: float = 1.0
    max_sog_knots: float = 55.0
    max_jump_speed_knots: float = 65.0
    min_jump_dt_seconds: float = 30.0
    excluded_statuses: tuple[str, ...] = EXCLUDED_STATUSES
    keep_short_gaps: bool = False
    # Length of the time chunks that split a vessel's track across tasks.
    chunk_seconds: int = 600

    def with_area(self, **changes) -> "CleaningRules":
        return replace(self, **changes)


DEFAULT_RULES = CleaningRules()


# ---------------------------------------------------------------- predicates


def in_time_range(start, end) -> Column:
    """``start <= event_time < end``; NULL times fail."""
    return (F.col("event_time") >= utc_literal(start)) & (F.col("event_time") < utc_literal(end))


def valid_mmsi() -> Column:
    return F.col("mmsi").between(100000000, 999999999)


def valid_position() -> Column:
    return F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)


def in_box(center_lat: float, center_lon: float, lat_half: float, lon_half: float) -> Column:
    return F.col("lat").between(center_lat - lat_half, center_lat + lat_half) & F.col("lon").between(
        center_lon - lon_half, center_lon + lon_half
    )


def distance_to(center_lat, center_lon) -> Column:
    return haversine_nm(F.col("lat"), F.col("lon"), F.lit(center_lat), F.lit(center_lon))


def in_speed_range(min_knots: float, max_knots: float) -> Column:
    """Reported speed within bounds; NULL and NaN fail."""
    return F.col("sog").isNotNull() & ~F.isnan("sog") & F.col("sog").between(min_knots, max_knots)


def status_allowed(excluded=EXCLUDED_STATUSES) -> Column:
    """True unless the (lower-cased) status contains one of ``excluded``; an empty status passes."""
    if not excluded:
        return F.lit(True)
    pattern = "|".join(re.escape(s) for s in excluded)
    return ~F.col("nav_status").rlike(pattern)


# ------------------------------------------------------------------ filters


def filter_time_range(df: DataFrame, start=DEFAULT_RULES.start, end=DEFAULT_RULES.end) -> DataFrame:
    return df.where(in_time_range(start, end))


def filter_valid_mmsi(df: DataFrame) -> DataFrame:
    return df.where(valid_mmsi())


def filter_valid_position(df: DataFrame) -> DataFrame:
    return df.where(valid_position())


def filter_bounding_box(df: DataFrame, center_lat: float, center_lon: float, radius_nm: float) -> DataFrame:
    """Cheap pre-filter: a lat/lon box that holds the whole circle."""
    lat_half, lon_half = box_half_widths(center_lat, radius_nm)
    return df.where(in_box(center_lat, center_lon, lat_half, lon_half))


def filter_radius(df: DataFrame, center_lat: float, center_lon: float, radius_nm: float) -> DataFrame:
    """Add ``distance_to_center_nm`` and keep rows at most ``radius_nm`` from the centre."""
    return df.withColumn("distance_to_center_nm", distance_to(center_lat, center_lon)).where(
        F.col("distance_to_center_nm") <= radius_nm
    )


def filter_speed_range(df: DataFrame, min_knots: float, max_knots: float) -> DataFrame:
    return df.where(in_speed_range(min_knots, max_knots))


def filter_nav_status(df: DataFrame, excluded=EXCLUDED_STATUSES) -> DataFrame:
    return df.where(status_allowed(excluded))


def apply_point_rules(typed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """All rules that judge a fix on its own, with ``distance_to_center_nm`` added.

    The rules form one conjunction, so their order does not change the
    result; cheap numeric tests run first and the regular expression, time
    parsing and great-circle distance only on rows that survive them.
    """
    df = filter_valid_position(typed)
    df = filter_bounding_box(df, rules.center_lat, rules.center_lon, rules.radius_nm)
    df = filter_speed_range(df, rules.min_sog_knots, rules.max_sog_knots)
    df = filter_valid_mmsi(df)
    df = filter_nav_status(df, rules.excluded_statuses)
    df = filter_time_range(df, rules.start, rules.end)
    return filter_radius(df, rules.center_lat, rules.center_lon, rules.radius_nm)


# ------------------------------------------------------------- jump filter


def with_previous_fix(df: DataFrame, chunk_seconds: int = DEFAULT_RULES.chunk_seconds, row_id: str | None = None) -> DataFrame:
    """Add ``prev_time``, ``prev_lat``, ``prev_lon`` from the vessel's previous fix (NULL on its first).

    With ``row_id``, a column that tells rows apart, equal fixes are put in its
    order and the previous fix's value is added as ``prev_<row_id>``.
    """
    ids = [row_id] if row_id else []
    out = with_previous(
        df,
        key="mmsi",
        order=[*FIX_ORDER, *ids],
        values=["event_time", "lat", "lon", *ids],
        chunk=time_chunk("event_time", chunk_seconds),
    )
    return out.withColumnRenamed("prev_event_time", "prev_time")


def with_segment_speed(df: DataFrame) -> DataFrame:
    """Add ``dt_seconds``, ``dt_hours``, ``segment_nm`` and ``observed_speed_knots`` from the ``prev_*`` columns.

    All are NULL on a first fix; the speed is NULL when the gap is zero.
    """
    dt_seconds = F.unix_seconds("event_time") - F.unix_seconds("prev_time")
    return (
        df.withColumn("dt_seconds", dt_seconds)
        .withColumn("dt_hours", F.col("dt_seconds") / F.lit(3600.0))
        .withColumn("segment_nm", haversine_nm("lat", "lon", "prev_lat", "prev_lon"))
        .withColumn(
            "observed_speed_knots",
            F.when(F.col("dt_seconds") != 0, F.col("segment_nm") / F.col("dt_hours")),
        )
    )


def jump_keeps(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Whether the jump rule keeps a fix, from ``prev_time``, ``dt_seconds`` and the speed."""
    first = F.col("prev_time").isNull()
    same_or_back = F.col("dt_seconds") <= 0
    plausible = F.col("observed_speed_knots") <= rules.max_jump_speed_knots
    long_enough = F.col("dt_seconds") >= rules.min_jump_dt_seconds
    if rules.keep_short_gaps:
        ok = (~long_enough) | plausible
    else:
        ok = long_enough & plausible
    return first | same_or_back | F.coalesce(ok, F.lit(False))


def fix_segments(typed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Fixes passing the point rules, each with its predecessor, gap, speed and ``kept`` flag."""
    return judge_jumps(apply_point_rules(typed, rules), rules)


def judge_jumps(passing: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Fixes that passed the point rules with their predecessor, gap, speed and ``kept`` flag."""
    seg = with_segment_speed(with_previous_fix(passing, rules.chunk_seconds))
    return seg.withColumn("kept", jump_keeps(rules))


def count_clean_points(points: DataFrame) -> DataFrame:
    """One row, ``clean_points_processed``: the number of clean points (combined map-side)."""
    return points.agg(F.count(F.lit(1)).alias("clean_points_processed"))


def filter_jumps(segments: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return segments.where(jump_keeps(rules)).drop("prev_lat", "prev_lon", "prev_time", "dt_seconds")


def clean_reports(typed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Typed reports to clean points: the point rules, the vessel window and the jump rule.

    One shuffle: rows are hashed on ``(mmsi, time chunk)`` once, for the
    window and for the join that brings in each chunk's predecessor.
    """
    seg = fix_segments(typed, rules)
    return seg.where(F.col("kept")).select(*CLEAN_COLUMNS)


# --------------------------------------------------------- audit of a run

STAGES = ["raw", "time", "mmsi", "position", "box", "radius", "speed", "status", "jump"]


def first_failed_stage(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Name of the first point rule a typed row fails (``box`` and ``radius`` apart), NULL if none."""
    lat_half, lon_half = flat_box_half_widths(rules.center_lat, rules.radius_nm)
    dist = distance_to(rules.center_lat, rules.center_lon)
    checks = [
        ("time", in_time_range(rules.start, rules.end)),
        ("mmsi", valid_mmsi()),
        ("position", valid_position()),
        ("box", in_box(rules.center_lat, rules.center_lon, lat_half, lon_half)),
        ("radius", dist <= rules.radius_nm),
        ("speed", in_speed_range(rules.min_sog_knots, rules.max_sog_knots)),
        ("status", status_allowed(rules.excluded_statuses)),
    ]
    expr = None
    for name, ok in checks:
        fail = ~F.coalesce(ok, F.lit(False))
        expr = F.when(fail, F.lit(name)) if expr is None else expr.when(fail, F.lit(name))
    return expr


def _with_jump_outcome(typed: DataFrame, rules: CleaningRules) -> DataFrame:
    """Every typed row with ``stage``: its first failed rule, ``jump`` or NULL for clean points.

    Rows are written once with the point rules' verdict, since they are read
    several times and raw text is costly to parse.
    """
    staged = stored(typed.withColumn("stage", first_failed_stage(rules)))
    passing = staged.where(F.col("stage").isNull()).withColumn(
        "distance_to_center_nm", distance_to(rules.center_lat, rules.center_lon)
    )
    seg = with_segment_speed(with_previous_fix(passing, rules.chunk_seconds)).withColumn("kept", jump_keeps(rules))
    judged = seg.select(*typed.columns, F.when(~F.col("kept"), F.lit("jump")).alias("stage"))
    failed = staged.where(F.col("stage").isNotNull())
    return failed.unionByName(judged)


def cleaning_funnel(typed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows left after each cleaning stage, in stage order (one aggregation over all rows)."""
    outcome = _with_jump_outcome(typed.select("mmsi", *FIX_ORDER), rules)
    counts = outcome.agg(
        F.count(F.lit(1)).alias("raw"),
        *[F.count(F.when(F.col("stage") == s, 1)).alias(s) for s in STAGES[1:]],
    )
    cumulative = []
    dropped = F.lit(0)
    for i, stage in enumerate(STAGES):
        if i > 0:
            dropped = dropped + F.col(stage)
        cumulative.append(
            F.struct(F.lit(i + 1).alias("stage_order"), F.lit(stage).alias("stage"), (F.col("raw") - dropped).alias("rows_after"))
        )
    return counts.select(F.explode(F.array(*cumulative)).alias("s")).select(
        F.col("s.stage_order").cast("int").alias("stage_order"),
        F.col("s.stage").alias("stage"),
        F.col("s.rows_after").cast("bigint").alias("rows_after"),
    )


REJECTION_RAW_FIELDS = ["file_name", "ts", "mmsi", "latitude", "longitude", "sog", "nav_status"]


def report_rejections(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every raw row that does not become a clean point, with the first rule it failed.

    ``box`` and ``radius`` both report as ``area``.
    """
    from wakeline.sources.reports import typed_columns

    carried = [F.col(c).alias(f"raw_{c}") for c in REJECTION_RAW_FIELDS if c != "file_name"]
    typed = raw.select(*typed_columns(), *carried)
    outcome = _with_jump_outcome(typed, rules).where(F.col("stage").isNotNull())
    reason = F.when(F.col("stage").isin("box", "radius"), F.lit("area")).otherwise(F.col("stage"))
    return outcome.select(
        F.col("file_name"),
        *[F.col(f"raw_{c}").alias(c) for c in REJECTION_RAW_FIELDS if c != "file_name"],
        reason.alias("reason"),
    )


def jump_outliers(segments: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Fixes the jump rule removes, with ``short_gap`` or ``too_fast`` as the reason."""
    short = (F.col("dt_seconds") > 0) & (F.col("dt_seconds") < rules.min_jump_dt_seconds)
    return segments.where(~F.col("kept")).select(
        "mmsi", "event_time", "lat", "lon", "prev_time", "prev_lat", "prev_lon", "dt_seconds",
        "observed_speed_knots",
        F.when(short, F.lit("short_gap")).otherwise(F.lit("too_fast")).alias("reason"),
    )
