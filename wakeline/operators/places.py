"""Harbours and anchorages found from where vessels lie still, voyages between them, and silences under way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_nm, lat_reach_degrees, lon_reach_degrees
from wakeline.operators.areas import valid_fixes
from wakeline.operators.cleaning import DEFAULT_RULES, CleaningRules, in_speed_range, status_allowed
from wakeline.operators.graph import connected_components
from wakeline.operators.instants import count_between
from wakeline.operators.proximity import ProximityParams, copy_to_cells, with_cell_keys
from wakeline.operators.sequence import time_chunk, with_last_seen, with_next
from wakeline.sinks.writers import stored

GRID = 0.02
_WORLD = 18_000  # cells around the globe
_ROW = 1 << 20  # cell numbers of one row of cells, from west to east


def with_cell(df: DataFrame) -> DataFrame:
    """Add ``lat_cell`` and ``lon_cell`` of ``lat`` and ``lon``; longitude 180 is -180."""
    lon = F.when(F.col("lon") == 180.0, -180.0).otherwise(F.col("lon"))
    return df.withColumns({"lat_cell": F.floor(F.col("lat") / GRID), "lon_cell": F.floor(lon / GRID)})


def _cell_number(lat_cell: Column, lon_cell: Column) -> Column:
    """One number per cell, ordered by ``lat_cell``, then ``lon_cell``; columns beyond 180 degrees continue at -180."""
    return lat_cell * _ROW + F.pmod(lon_cell + _WORLD // 2, F.lit(_WORLD))


def place_cells(stops: DataFrame, least_vessels: int = 2) -> DataFrame:
    """Cells in use (``lat_cell``, ``lon_cell``) with the lowest cell of their place (``place_lat``, ``place_lon``).

    ``stops(mmsi, lat_cell, lon_cell)`` use a cell if ``least_vessels`` different
    vessels lie in it. Used cells that touch form one place, through chains of
    any length and across 180 degrees.
    """
    used = stops.groupBy("lat_cell", "lon_cell").agg(F.countDistinct("mmsi").alias("n")).where(F.col("n") >= least_vessels)
    used = stored(used.select("lat_cell", "lon_cell", _cell_number(F.col("lat_cell"), F.col("lon_cell")).alias("src")))
    steps = [(north, east) for north in (-1, 0, 1) for east in (-1, 0, 1)]  # itself included, for cells that stand alone
    touching = F.array(*[_cell_number(F.col("lat_cell") + north, F.col("lon_cell") + east) for north, east in steps])
    edges = used.select("src", F.explode(touching).alias("dst")).join(used.select(F.col("src").alias("dst")), "dst", "left_semi")
    lowest = connected_components(edges).toDF("src", "place", "size")
    at = F.col("place")
    return used.join(lowest, "src").select(
        "lat_cell", "lon_cell", F.floor(at / _ROW).alias("place_lat"), (F.pmod(at, F.lit(_ROW)) - _WORLD // 2).alias("place_lon")
    )


def stop_places(stops: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per place: its lowest cell, how many cells, vessels and stops it has, and the hours spent there."""
    size = cells.groupBy("place_lat", "place_lon").agg(F.count("*").alias("cells"))
    spent = (F.unix_seconds("end_time") - F.unix_seconds("start_time")) / 3600.0
    use = stops.join(cells, ["lat_cell", "lon_cell"]).groupBy("place_lat", "place_lon").agg(
        F.countDistinct("mmsi").alias("vessels"), F.count("*").alias("stops"), F.sum(spent).alias("hours")
    )
    return size.join(use, ["place_lat", "place_lon"]).withColumnsRenamed({"place_lat": "lat_cell", "place_lon": "lon_cell"})


def port_voyages(stops: DataFrame, cells: DataFrame, fixes: DataFrame) -> DataFrame:
    """Each vessel's voyages: successive stops at places with the vessel under way in between.

    ``fixes(mmsi, event_time)`` are the reports under way. Where none lies
    between two stops, the vessel stayed and only its reports were interrupted.
    """
    calls = stops.join(cells, ["lat_cell", "lon_cell"]).select("mmsi", "start_time", "end_time", "place_lat", "place_lon")
    order = ["start_time", "end_time", "place_lat", "place_lon"]
    nxt = with_next(stored(calls), "mmsi", order, order, time_chunk("start_time", 30 * 86400))
    legs = nxt.where("next_start_time IS NOT NULL").select(
        "mmsi", F.col("end_time").alias("departed"), F.col("next_start_time").alias("arrived"),
        F.col("place_lat").alias("from_lat_cell"), F.col("place_lon").alias("from_lon_cell"),
        F.col("next_place_lat").alias("to_lat_cell"), F.col("next_place_lon").alias("to_lon_cell"),
    )
    return count_between(fixes, stored(legs), ["mmsi"], "departed", "arrived", "fixes").where(F.col("fixes") > 0)


def voyage_declarations(voyages: DataFrame, declared: DataFrame) -> DataFrame:
    """Each voyage with the destination and arrival time its vessel last declared under way, and how late it was.

    ``declared(mmsi, event_time, eta, destination)`` are complete declarations.
    ``usual_place`` tells whether no other place is reached by more of the
    voyages that declare the same destination. All of it is NULL for a voyage
    without a declaration.
    """
    told = F.struct("event_time", "eta", "destination")
    said = declared.groupBy("mmsi", "event_time").agg(F.max(told).alias("told")).withColumn("side", F.lit(1))
    voyage = F.struct("departed", "arrived", "to_lat_cell", "to_lon_cell")
    ends = voyages.select("mmsi", F.col("arrived").alias("event_time"), voyage.alias("voyage"), F.lit(0).alias("side"))
    line = stored(said.unionByName(ends, allowMissingColumns=True))
    heard = with_last_seen(line, "mmsi", ["event_time", "side"], "told", time_chunk("event_time", 86400), "last").where("voyage IS NOT NULL")
    in_time = F.col("last.event_time") > F.col("voyage.departed")
    rows = heard.select("mmsi", "voyage.*", *[F.when(in_time, F.col(f"last.{c}")).alias(c) for c in ("destination", "eta")])
    rows = stored(rows)
    reached = rows.where("destination IS NOT NULL").groupBy("destination", "to_lat_cell", "to_lon_cell").agg(F.count("*").alias("n"))
    most = reached.groupBy("destination").agg(F.max("n").alias("most"))
    usual = reached.join(most, "destination").withColumn("usual_place", F.col("n") == F.col("most")).drop("n", "most")
    late = (F.unix_seconds("arrived") - F.unix_seconds("eta")) / 60.0
    return rows.join(usual, ["destination", "to_lat_cell", "to_lon_cell"], "left").select(
        "mmsi", "departed", "arrived", "to_lat_cell", "to_lon_cell", "destination", "eta", late.alias("delay_minutes"), "usual_place"
    )


def meetings_at_rest(stops: DataFrame, max_distance_nm: float = 0.25, min_seconds: int = 1800) -> DataFrame:
    """Pairs of vessels that lay still within ``max_distance_nm`` of each other for ``min_seconds`` or more.

    ``stops`` are stationary periods with their position and cell. A period is
    copied to every day and cell in its reach, and meets the periods that began
    there later. ``other_vessels`` counts the other vessels that ever lie in the
    cells of the two positions.
    """
    day = ProximityParams(time_bucket_seconds=86400, grid_degrees=GRID)
    periods = stops.select("mmsi", F.col("start_time").alias("event_time"), "end_time", "lat", "lon", F.struct("lat_cell", "lon_cell").alias("cell"))
    lat_reach = lat_reach_degrees(max_distance_nm) + 1e-9
    lon_reach = lon_reach_degrees(max_distance_nm, F.abs("lat")) + 1e-9
    times = [F.unix_seconds(c).cast("double") for c in ("event_time", "end_time")]
    around = [(F.col(c) - reach, F.col(c) + reach) for c, reach in (("lat", lat_reach), ("lon", lon_reach))]
    keys = ["time_bucket", "lat_cell", "lon_cell"]
    side = lambda df, s, prefix: df.select(F.struct(*periods.columns).alias(s), *[F.col(f"{prefix}{k}").alias(k) for k in keys])
    later = side(with_cell_keys(periods, day.time_bucket_seconds, GRID), "later", "")
    earlier = side(copy_to_cells(periods, times, *around, day), "earlier", "join_")
    began = lambda s: F.struct(f"{s}.event_time", f"{s}.mmsi")
    shared = F.unix_seconds(F.least("later.end_time", "earlier.end_time")) - F.unix_seconds("later.event_time")
    apart = haversine_nm("later.lat", "later.lon", "earlier.lat", "earlier.lon")
    found = later.join(earlier, keys).where(
        (F.col("later.mmsi") != F.col("earlier.mmsi")) & (began("later") > began("earlier")) & (shared >= min_seconds) & (apart <= max_distance_nm)
    )
    cells = F.array_sort(F.array("later.cell", "earlier.cell"))
    meetings = stored(found.select(
        F.least("later.mmsi", "earlier.mmsi").alias("mmsi_a"), F.greatest("later.mmsi", "earlier.mmsi").alias("mmsi_b"),
        F.col("later.event_time").alias("start_time"), F.least("later.end_time", "earlier.end_time").alias("end_time"),
        *[((F.col(f"later.{c}") + F.col(f"earlier.{c}")) / 2.0).alias(c) for c in ("lat", "lon")],
        apart.alias("distance_nm"), cells[0].alias("cell_1"), cells[1].alias("cell_2"),
    ))
    both = meetings.select("cell_1", "cell_2").distinct()
    lying = periods.select("cell", "mmsi").distinct()
    seen = both.withColumn("cell", F.explode(F.array("cell_1", "cell_2"))).join(lying, "cell")
    others = seen.groupBy("cell_1", "cell_2").agg((F.countDistinct("mmsi") - 2).alias("other_vessels"))
    return meetings.join(others, ["cell_1", "cell_2"]).drop("cell_1", "cell_2")


def dark_periods(typed: DataFrame, rules: CleaningRules = DEFAULT_RULES, min_gap_seconds: int = 1800) -> DataFrame:
    """Silences of over ``min_gap_seconds`` that began under way, with the reports heard meanwhile where the vessel was last seen.

    ``reports_nearby`` counts other vessels' reports in the cell of the last
    position: many of them speak against lost coverage.
    """
    moving = in_speed_range(rules.min_sog_knots, rules.max_sog_knots) & status_allowed(rules.excluded_statuses)
    fixes = stored(valid_fixes(typed).select("mmsi", "event_time", "lat", "lon", F.coalesce(moving, F.lit(False)).alias("moving")))
    seconds = fixes.groupBy("mmsi", "event_time").agg(F.max(F.when(F.col("moving"), F.struct("lat", "lon"))).alias("last"))
    nxt = with_next(seconds, "mmsi", ["event_time"], ["event_time"], time_chunk("event_time", 86400))
    gap = F.unix_seconds("next_event_time") - F.unix_seconds("event_time")
    gaps = nxt.where((gap > min_gap_seconds) & F.col("last").isNotNull()).select(
        "mmsi", F.col("event_time").alias("gap_start"), F.col("next_event_time").alias("gap_end"), "last.lat", "last.lon"
    )
    cell = {"lat_cell": F.floor(F.col("lat") / GRID), "lon_cell": F.floor(F.col("lon") / GRID)}
    heard = count_between(
        fixes.withColumns(cell), stored(gaps.withColumns(cell)), ["lat_cell", "lon_cell"], "gap_start", "gap_end", "reports_nearby"
    )
    return heard.select("mmsi", "gap_start", "gap_end", F.col("lat").alias("last_lat"), F.col("lon").alias("last_lon"), "reports_nearby")
