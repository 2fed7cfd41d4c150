"""Separate the craft that transmit under one shared id.

A shared id's fixes jump between craft, so its track means nothing. Fixes are
assigned to tracks by what a craft can reach: within a time chunk, each fix goes
to the open track that it fits best, or opens a new one. Between chunks, the
end of a track and the beginning of another one are joined if each is the
other's nearest. No task holds more than one id's chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_NM, haversine_nm
from wakeline.operators.graph import connected_components
from wakeline.operators.sequence import time_chunk, with_previous
from wakeline.sinks.writers import stored

FIX_COLUMNS = ["mmsi", "event_time", "lat", "lon", "sog"]

MAX_KNOTS = 40.0
#: How far positions may be off, in nautical miles, on top of the way sailed.
SLACK_NM = 0.05
#: A track that is silent for longer is closed.
MAX_GAP_SECONDS = 1800
CHUNK_SECONDS = 3600

_ORDER = ["event_time", "lat", "lon", "sog"]


def shared_ids(fixes: DataFrame, min_share: float = 0.1, min_jumps: int = 3) -> DataFrame:
    """Ids whose successive fixes are out of reach of each other in at least ``min_share`` of all cases, and ``min_jumps`` times."""
    prev = with_previous(fixes, "mmsi", _ORDER, ["event_time", "lat", "lon"], time_chunk("event_time", CHUNK_SECONDS))
    hours = (F.unix_seconds("event_time") - F.unix_seconds("prev_event_time")) / 3600.0
    jump = haversine_nm("lat", "lon", "prev_lat", "prev_lon") > SLACK_NM + MAX_KNOTS * hours
    judged = prev.groupBy("mmsi").agg(F.count_if(jump).alias("jumps"), F.count("*").alias("fixes"))
    return judged.where((F.col("jumps") >= min_jumps) & (F.col("jumps") >= min_share * F.col("fixes"))).select("mmsi")


def _distances_nm(lat: float, lon: float, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    north = np.radians(lats - lat)
    east = np.radians((lons - lon + 180.0) % 360.0 - 180.0) * np.cos(np.radians((lats + lat) / 2))
    return EARTH_RADIUS_NM * np.hypot(north, east)


def assign_tracks(seconds: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """The track number of each fix, given in time order.

    A fix joins the open track that needs the lowest speed to reach it, at most
    ``MAX_KNOTS``. Fixes of one second only share a track at one position.
    """
    track = np.zeros(len(seconds), np.int64)
    last = np.empty((3, len(seconds)))  # time and position of each track's end
    n = 0
    for k in range(len(seconds)):
        ends = last[:, :n]
        gap = seconds[k] - ends[0]
        way = _distances_nm(lat[k], lon[k], ends[1], ends[2])
        speed = np.where(gap > 0, np.maximum(way - SLACK_NM, 0.0) * 3600 / np.maximum(gap, 1), np.where(way == 0, 0.0, np.inf))
        speed[gap > MAX_GAP_SECONDS] = np.inf
        best = np.lexsort((way, speed))[0] if n else 0
        if not n or speed[best] > MAX_KNOTS:
            best, n = n, n + 1
        track[k], last[:, best] = best, (seconds[k], lat[k], lon[k])
    return track


def _one_chunk(rows: pd.DataFrame) -> pd.DataFrame:
    """Fixes of one id and time chunk with their track within it."""
    rows = rows.sort_values(_ORDER, ignore_index=True)
    seconds = rows["event_time"].astype("datetime64[s]").astype("int64").to_numpy()
    return rows.assign(part=assign_tracks(seconds, rows["lat"].to_numpy(), rows["lon"].to_numpy()))


def _joined(parts: DataFrame) -> DataFrame:
    """Tracks of one chunk that go on in a later one: ``part`` and ``next_part``, each other's nearest in reach."""
    ends = parts.select("mmsi", "part", F.col("last.*"), (F.col("chunk") + 1).alias("chunk"))
    starts = parts.select("mmsi", F.col("part").alias("next_part"), F.col("first.event_time").alias("t"), F.col("first.lat").alias("la"), F.col("first.lon").alias("lo"), "chunk")
    gap = F.unix_seconds("t") - F.unix_seconds("event_time")
    way = haversine_nm("lat", "lon", "la", "lo")
    near = ends.join(starts, ["mmsi", "chunk"]).where((gap <= MAX_GAP_SECONDS) & (way <= SLACK_NM + MAX_KNOTS * gap / 3600.0))
    near = near.select("part", "next_part", F.struct(way.alias("nm"), gap.alias("seconds"), "part", "next_part").alias("fit"))
    onward = near.groupBy("part").agg(F.min("fit").alias("fit"))
    back = near.groupBy("next_part").agg(F.min("fit").alias("fit"))
    return onward.join(back.select("fit"), "fit").select("fit.part", "fit.next_part")


def shared_id_tracks(fixes: DataFrame) -> DataFrame:
    """The fixes of shared ids with ``track``, the craft that each belongs to, one row per row of ``fixes``.

    ``track`` numbers are unique over all ids and the same in every run. A craft
    that is silent for over half an hour gets a new track. Ids that one craft
    uses are left out.
    """
    own = fixes.select(*FIX_COLUMNS).join(shared_ids(fixes), "mmsi", "left_semi").withColumn("chunk", time_chunk("event_time", CHUNK_SECONDS))
    schema = "mmsi long, event_time timestamp, lat double, lon double, sog double, chunk long, part long"
    placed = own.groupBy("mmsi", "chunk").applyInPandas(_one_chunk, schema)
    placed = stored(placed.withColumn("part", F.xxhash64("mmsi", "chunk", "part")))
    fix = F.struct("event_time", "lat", "lon")
    parts = stored(placed.groupBy("mmsi", "chunk", "part").agg(F.min(fix).alias("first"), F.max(fix).alias("last")))
    links = stored(_joined(parts))
    alone = parts.select(F.col("part").alias("src"), F.col("part").alias("dst"))
    tracks = connected_components(links.toDF("src", "dst").union(links.select("next_part", "part")).union(alone))
    return placed.join(tracks.toDF("part", "track", "size"), "part").select(*FIX_COLUMNS, "track")
