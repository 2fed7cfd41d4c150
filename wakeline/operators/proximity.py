"""Space-time proximity join: every pair of fixes within a time and distance tolerance.

Spark has no distance join, and a plain theta join would be a Cartesian
product. Instead every fix gets a home cell ``(time_bucket, lat_cell,
lon_cell)``. The other side of the join copies each fix into every cell its
tolerance box touches *forward* in time: ``[t, t + max_dt]`` in time, the
latitude reach of ``max_distance_nm`` and the longitude reach at that
latitude. A pair is matched from its later fix, in the order ``(time,
mmsi)``, so two fixes within tolerance always share a key of the later
one's home cell: one equi-join on three keys finds them, exact predicates
(time gap, haversine) decide, and each pair of fixes meets exactly once.
Looking only forward halves the time reach, so at the default grid a fix is
copied about 5 times instead of 7. The reach is derived from the
tolerances, so wide thresholds on a fine grid still find every pair.
Output pairs are oriented ``mmsi_a < mmsi_b``.

Hot cells (busy lanes, harbours, shared ids) make a join key heavy. The home
side is split into ``salt`` parts per key and the copied side repeated per
part, so one key's work spreads over several tasks; adaptive execution
further splits skewed partitions at run time. Spark estimates copied rows at
the size of the fixes they come from and would broadcast them, so both sides
are always shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_nm, lat_reach_degrees, lon_reach_degrees
from wakeline.sinks.writers import stored

# Extra margin, in degrees, when copying into neighbour cells; more copies never change results.
_EDGE = 1e-9


@dataclass(frozen=True)
class ProximityParams:
    """Tolerances of an encounter and the cell layout used to find them."""

    max_time_delta_seconds: int = 60
    max_candidate_distance_nm: float = 0.25
    time_bucket_seconds: int = 60
    grid_degrees: float = 0.02
    # Number of parts every home cell is split into, to spread hot cells over tasks.
    salt: int = 1
    # Comparisons of two fixes that one part of a cell may need; fuller cells are split until no part needs more.
    comparisons_per_part: int = 50_000_000


DEFAULT_PROXIMITY = ProximityParams()

POINT_COLUMNS = ["mmsi", "event_time", "lat", "lon", "sog", "cog", "name", "length_m"]

CANDIDATE_COLUMNS = [
    "mmsi_a", "mmsi_b", "name_a", "name_b", "time_a", "time_b", "collision_time",
    "lat_a", "lon_a", "lat_b", "lon_b", "collision_lat", "collision_lon",
    "sog_a", "sog_b", "cog_a", "cog_b", "length_m_a", "length_m_b",
    "time_delta_seconds", "distance_nm",
]


def _floor_div(x: Column, size: float) -> Column:
    return F.floor(x / F.lit(size)).cast("long")


def with_cell_keys(df: DataFrame, bucket_seconds: int, grid_degrees: float) -> DataFrame:
    """Add the home cell: ``time_bucket``, ``lat_cell``, ``lon_cell`` (floors, so negatives go down)."""
    return df.withColumns(
        {
            "time_bucket": _floor_div(F.unix_seconds("event_time").cast("double"), bucket_seconds),
            "lat_cell": _floor_div(F.col("lat"), grid_degrees),
            "lon_cell": _floor_div(F.col("lon"), grid_degrees),
        }
    )


def _lon_cells(west: Column, east: Column, grid: float) -> Column:
    """Cells between two longitudes; what lies beyond 180 degrees on either side continues on the other."""
    cells = lambda a, b: F.sequence(_floor_div(a, grid), _floor_div(b, grid))
    none = F.array().cast("array<bigint>")
    beyond_west = F.when(west < -180.0, cells(west + 360.0, F.lit(180.0))).otherwise(none)
    beyond_east = F.when(east > 180.0, cells(F.lit(-180.0), east - 360.0)).otherwise(none)
    crossing = (west < -180.0) | (east > 180.0)
    return F.when(crossing, F.array_distinct(F.concat(cells(west, east), beyond_west, beyond_east))).otherwise(cells(west, east))


def copy_to_cells(df: DataFrame, times, lats, lons, params: ProximityParams) -> DataFrame:
    """One row per cell between each pair of bounds, as ``join_*`` keys."""
    bucket, grid = params.time_bucket_seconds, params.grid_degrees
    return (
        df.withColumn("join_time_bucket", F.explode(F.sequence(*[_floor_div(t, bucket) for t in times])))
        .withColumn("join_lat_cell", F.explode(F.sequence(*[_floor_div(lat, grid) for lat in lats])))
        .withColumn("join_lon_cell", F.explode(_lon_cells(*lons, grid)))
    )


def expand_neighbor_cells(
    df: DataFrame, params: ProximityParams = DEFAULT_PROXIMITY, forward_only: bool = False
) -> DataFrame:
    """Copy each fix into every cell its tolerance box touches, as ``join_*`` keys.

    With ``forward_only`` the time reach is ``[t, t + max_dt]`` instead of
    ``[t - max_dt, t + max_dt]``.
    """
    dt = params.max_time_delta_seconds
    lat_reach = lat_reach_degrees(params.max_candidate_distance_nm) + _EDGE
    lon_reach = lon_reach_degrees(params.max_candidate_distance_nm, F.abs(F.col("lat"))) + _EDGE
    epoch = F.unix_seconds("event_time").cast("double")
    return copy_to_cells(
        df,
        (epoch if forward_only else epoch - dt, epoch + dt),
        (F.col("lat") - lat_reach, F.col("lat") + lat_reach),
        (F.col("lon") - lon_reach, F.col("lon") + lon_reach),
        params,
    )


def _crowded_cells(fixes: DataFrame, params: ProximityParams, keys: list[str]) -> DataFrame | None:
    """Cells with so many ``fixes`` that they or a neighbour may need more than ``comparisons_per_part`` comparisons.

    Cells are counted only within time buckets that hold as many fixes in all.
    Most data has none, which is known after a count per bucket; then there is
    no crowded cell and the result is None.
    """
    least = (params.comparisons_per_part / 27) ** 0.5  # 27: a cell and those touching it
    cells = with_cell_keys(fixes, params.time_bucket_seconds, params.grid_degrees)
    busy = stored(cells.groupBy("time_bucket").agg(F.count("*").alias("fixes")).where(F.col("fixes") >= least).select("time_bucket"))
    if busy.isEmpty():
        return None
    counts = cells.join(busy, "time_bucket", "left_semi").groupBy(*keys).agg(F.count("*").alias("fixes"))
    crowded = stored(counts.where(F.col("fixes") >= least))
    return None if crowded.isEmpty() else crowded


def _crowds_in_reach(crowded: DataFrame, params: ProximityParams) -> DataFrame:
    """For every cell that fixes of a crowded cell can be copied into: how many fixes its crowded neighbours hold.

    A cell can only need more than ``comparisons_per_part`` comparisons if it
    or a neighbour is crowded, so the many cells with few fixes are not copied.
    """
    bucket, grid = params.time_bucket_seconds, params.grid_degrees
    start, south, west = F.col("time_bucket") * bucket, F.col("lat_cell") * grid, F.col("lon_cell") * grid
    lat_reach = lat_reach_degrees(params.max_candidate_distance_nm)
    lon_reach = lon_reach_degrees(params.max_candidate_distance_nm, F.greatest(F.abs(south), F.abs(south + grid)))
    return copy_to_cells(
        crowded,
        (start.cast("double"), (start + bucket - 1 + params.max_time_delta_seconds).cast("double")),
        (south - lat_reach, south + grid + lat_reach),
        (west - lon_reach, west + grid + lon_reach),
        params,
    )


def _split_cells(home: DataFrame, others: DataFrame, copies: DataFrame, params: ProximityParams, group_cols: list[str]):
    """Give home fixes a part number and repeat copies once per part of the cell they land in.

    ``copies`` are the fixes of ``others`` in every cell they reach. A cell
    needs about as many comparisons as its home fixes times those of the crowded
    cells around it, and gets one part per ``comparisons_per_part`` of them
    (``params.salt`` at least). The cells with several parts are written once,
    so Spark knows the list's size and broadcasts it only while it is small.
    Part numbers come from a hash of the row, so a recomputed task assigns the
    same parts; how a cell is split never changes the pairs found.
    """
    keys = [*group_cols, "time_bucket", "lat_cell", "lon_cell"]
    landing = {"time_bucket": "join_time_bucket", "lat_cell": "join_lat_cell", "lon_cell": "join_lon_cell"}
    row, n_parts, added = F.xxhash64(*home.columns), F.lit(max(1, params.salt)), []
    crowded = _crowded_cells(others, params, keys)
    if crowded is not None:
        landed = _crowds_in_reach(crowded, params).groupBy(*[F.col(landing.get(k, k)).alias(k) for k in keys]).agg(F.sum("fixes").alias("_copies"))
        landed = stored(landed)
        fixes = home.join(landed, keys, "left_semi").groupBy(*keys).agg(F.count("*").alias("_home"))
        parts = F.ceil(F.col("_home").cast("double") * F.col("_copies") / params.comparisons_per_part)
        split = fixes.join(landed, keys).select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.least(parts, "_home").cast("int").alias("_parts"))
        split = stored(split.where("_parts > 1"))
        added = split.columns
        home = home.join(split, [home[k] == split[f"_c_{k}"] for k in keys], "left")
        copies = copies.join(split, [copies[landing.get(k, k)] == split[f"_c_{k}"] for k in keys], "left")
        n_parts = F.greatest(F.coalesce(F.col("_parts"), F.lit(1)), n_parts)
    home = home.withColumn("_salt", F.pmod(row, n_parts).cast("int"))
    copies = copies.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    return home.drop(*added), copies.drop(*added)


def proximity_pairs(
    points: DataFrame, params: ProximityParams = DEFAULT_PROXIMITY, group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """All pairs ``(a, b)`` of fixes with ``a.mmsi < b.mmsi`` within both tolerances (inclusive).

    Output columns are the input columns suffixed ``_a`` and ``_b`` plus
    ``time_delta_seconds`` and ``distance_nm``. Repeated fixes pair once per copy.
    ``group_cols`` (for example a study area id) must also be equal for a pair
    and join as extra keys; they are output once, unsuffixed.
    """
    cols = [c for c in points.columns if c not in group_cols]
    home = with_cell_keys(points, params.time_bucket_seconds, params.grid_degrees)
    copies = expand_neighbor_cells(points, params, forward_only=True)
    home, copies = _split_cells(home, points, copies, params, list(group_cols))
    a = home.select(
        *[F.col(g).alias(f"k_{g}") for g in group_cols],
        *[F.col(c).alias(f"{c}_x") for c in cols],
        F.col("time_bucket").alias("k_t"),
        F.col("lat_cell").alias("k_lat"),
        F.col("lon_cell").alias("k_lon"),
        F.col("_salt").alias("k_salt"),
    )
    b = copies.select(
        *[F.col(g).alias(f"j_{g}") for g in group_cols],
        *[F.col(c).alias(f"{c}_y") for c in cols],
        F.col("join_time_bucket").alias("j_t"),
        F.col("join_lat_cell").alias("j_lat"),
        F.col("join_lon_cell").alias("j_lon"),
        F.col("_salt").alias("j_salt"),
    )
    tx, ty = F.unix_seconds("event_time_x"), F.unix_seconds("event_time_y")
    # x is the later fix of the pair in (time, mmsi) order; y was copied forward to reach it.
    later = (tx > ty) | ((tx == ty) & (F.col("mmsi_x") > F.col("mmsi_y")))
    cond = (
        (F.col("k_t") == F.col("j_t"))
        & (F.col("k_lat") == F.col("j_lat"))
        & (F.col("k_lon") == F.col("j_lon"))
        & (F.col("k_salt") == F.col("j_salt"))
        & (F.col("mmsi_x") != F.col("mmsi_y"))
        & later
        & ((tx - ty) <= params.max_time_delta_seconds)
        & (haversine_nm("lat_x", "lon_x", "lat_y", "lon_y") <= params.max_candidate_distance_nm)
    )
    for g in group_cols:
        cond = cond & (F.col(f"k_{g}") == F.col(f"j_{g}"))
    joined = a.join(b.hint("merge"), cond, "inner")
    x_first = F.col("mmsi_x") < F.col("mmsi_y")

    def pick(c, first):
        one, other = (f"{c}_x", f"{c}_y") if first else (f"{c}_y", f"{c}_x")
        return F.when(x_first, F.col(one)).otherwise(F.col(other))

    oriented = joined.select(
        *[F.col(f"k_{g}").alias(g) for g in group_cols],
        *[pick(c, True).alias(f"{c}_a") for c in cols],
        *[pick(c, False).alias(f"{c}_b") for c in cols],
    )
    return oriented.withColumns(
        {
            "time_delta_seconds": F.abs(F.unix_seconds("event_time_a") - F.unix_seconds("event_time_b")),
            "distance_nm": haversine_nm("lat_a", "lon_a", "lat_b", "lon_b"),
        }
    )


def encounter_candidates(
    points: DataFrame, params: ProximityParams = DEFAULT_PROXIMITY, group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Encounter candidates between clean points, one row per pair of fixes.

    ``collision_time`` is the floor of the mean epoch second of the two fixes;
    ``collision_lat``/``collision_lon`` are arithmetic means.
    """
    pairs = proximity_pairs(points.select(*group_cols, *POINT_COLUMNS), params, group_cols)
    return pairs_to_candidates(pairs, group_cols)


def pairs_to_candidates(pairs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Project proximity pairs of clean points to the candidate layout, after the columns ``carried`` along."""
    mean_epoch = F.floor((F.unix_seconds("event_time_a") + F.unix_seconds("event_time_b")) / 2)
    return pairs.select(
        *carried,
        "mmsi_a",
        "mmsi_b",
        "name_a",
        "name_b",
        F.col("event_time_a").alias("time_a"),
        F.col("event_time_b").alias("time_b"),
        F.timestamp_seconds(mean_epoch).alias("collision_time"),
        "lat_a",
        "lon_a",
        "lat_b",
        "lon_b",
        ((F.col("lat_a") + F.col("lat_b")) / 2.0).alias("collision_lat"),
        ((F.col("lon_a") + F.col("lon_b")) / 2.0).alias("collision_lon"),
        "sog_a",
        "sog_b",
        "cog_a",
        "cog_b",
        "length_m_a",
        "length_m_b",
        F.col("time_delta_seconds").cast("long").alias("time_delta_seconds"),
        "distance_nm",
    )


def encounter_candidates_touching(changed: DataFrame, current: DataFrame, params: ProximityParams = DEFAULT_PROXIMITY) -> DataFrame:
    """Candidates between clean points where at least one fix is of a vessel in ``changed``.

    ``changed`` holds every current clean point of those vessels and ``current``
    all current clean points, including ``changed``. Each qualifying pair
    appears once, oriented ``mmsi_a < mmsi_b``.
    """
    vessels = stored(changed.select("mmsi").distinct()).withColumn("_changed", F.lit(True))
    flagged = current.select(*POINT_COLUMNS).join(vessels, "mmsi", "left").withColumn("_changed", F.coalesce("_changed", F.lit(False)))
    return _changed_candidates(changed, flagged, params)


def encounter_candidates_of(
    points: DataFrame, changed: Column, params: ProximityParams = DEFAULT_PROXIMITY, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Candidates between ``points`` where ``changed`` holds for at least one of the two, each pair once.

    The columns ``carried`` of both fixes are added, suffixed ``_a`` and ``_b``.
    """
    flagged = points.select(*POINT_COLUMNS, *carried, changed.alias("_changed"))
    return _changed_candidates(flagged.where("_changed"), flagged, params, carried)


def _changed_candidates(changed: DataFrame, flagged: DataFrame, params: ProximityParams, carried: tuple[str, ...] = ()) -> DataFrame:
    """Candidates of the fixes in ``changed`` with all fixes, ``flagged`` with ``_changed``.

    Only changed fixes are copied into the cells around them, so the work
    follows their number. A pair of two changed fixes is kept from the side of
    its smaller id.
    """
    cols = [*POINT_COLUMNS, *carried]
    left = changed.select(*cols)
    home = with_cell_keys(flagged, params.time_bucket_seconds, params.grid_degrees)
    home, copies = _split_cells(home, left, expand_neighbor_cells(left, params), params, [])
    home = home.select(
        *[F.col(c).alias(f"r_{c}") for c in cols],
        "_changed",
        F.col("time_bucket").alias("k_t"), F.col("lat_cell").alias("k_lat"), F.col("lon_cell").alias("k_lon"),
        F.col("_salt").alias("k_salt"),
    )
    copies = copies.select(
        *[F.col(c).alias(f"l_{c}") for c in cols],
        F.col("join_time_bucket").alias("j_t"), F.col("join_lat_cell").alias("j_lat"), F.col("join_lon_cell").alias("j_lon"),
        F.col("_salt").alias("j_salt"),
    )
    gap = F.abs(F.unix_seconds("l_event_time") - F.unix_seconds("r_event_time"))
    dist = haversine_nm("l_lat", "l_lon", "r_lat", "r_lon")
    cond = (
        (F.col("k_t") == F.col("j_t"))
        & (F.col("k_lat") == F.col("j_lat"))
        & (F.col("k_lon") == F.col("j_lon"))
        & (F.col("k_salt") == F.col("j_salt"))
        & (F.col("l_mmsi") != F.col("r_mmsi"))
        & (~F.col("_changed") | (F.col("l_mmsi") < F.col("r_mmsi")))
        & (gap <= params.max_time_delta_seconds)
        & (dist <= params.max_candidate_distance_nm)
    )
    j = home.join(copies.hint("merge"), cond, "inner")
    l_first = F.col("l_mmsi") < F.col("r_mmsi")

    def pick(c, first):
        return F.when(l_first, F.col(f"{'l' if first else 'r'}_{c}")).otherwise(F.col(f"{'r' if first else 'l'}_{c}"))

    oriented = j.select(
        *[pick(c, True).alias(f"{c}_a") for c in cols],
        *[pick(c, False).alias(f"{c}_b") for c in cols],
        gap.alias("time_delta_seconds"),
    ).withColumn("distance_nm", haversine_nm("lat_a", "lon_a", "lat_b", "lon_b"))
    return pairs_to_candidates(oriented, tuple(f"{c}_{side}" for c in carried for side in "ab"))
