"""Tracks reduced to the few fixes that describe them within a given error.

A fix may be dropped if the position linear in time between the kept fixes
around it is close enough. Each vessel's day is reduced on its own first,
which drops nearly everything that can go. What is left at the ends of days
is then tested in rounds over whole tracks, until no kept fix is superfluous,
so days leave no trace in the result and no task ever holds more than a day.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_NM, haversine_nm
from wakeline.operators.cleaning import FIX_ORDER
from wakeline.operators.sequence import time_chunk, with_neighbors, with_previous
from wakeline.sinks.writers import stored

# Ship this module's Python helpers to workers by value, so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = 86400
_POSITION = ["event_time", "lat", "lon"]


def _errors(t: np.ndarray, lat: np.ndarray, lon: np.ndarray, first: int, last: int) -> np.ndarray:
    """Distance in nm of each fix between two others from the position linear in time between them."""
    part = slice(first + 1, last)
    share = (t[part] - t[first]) / (t[last] - t[first])
    lat_line, lon_line = lat[first] + (lat[last] - lat[first]) * share, lon[first] + (lon[last] - lon[first]) * share
    half_lat, half_lon = np.radians(lat[part] - lat_line) / 2, np.radians(lon[part] - lon_line) / 2
    central = np.sin(half_lat) ** 2 + np.cos(np.radians(lat[part])) * np.cos(np.radians(lat_line)) * np.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_NM * np.arcsin(np.minimum(np.sqrt(central), 1))


def kept_fixes(t: np.ndarray, lat: np.ndarray, lon: np.ndarray, max_error_nm: float) -> np.ndarray:
    """Indices of fixes that describe the whole track, none of them superfluous but for the first and last."""
    kept, spans = {0, len(t) - 1}, [(0, len(t) - 1)]
    while spans:
        first, last = spans.pop()
        if last - first > 1:
            errors = _errors(t, lat, lon, first, last)
            if errors.max() > max_error_nm:
                worst = first + 1 + int(errors.argmax())
                kept.add(worst)
                spans += [(first, worst), (worst, last)]
    line, dropped = sorted(kept), True
    while dropped:
        dropped, needed = False, line[:1]
        for here, after in zip(line[1:], line[2:]):
            if _errors(t, lat, lon, needed[-1], after).max() <= max_error_nm:
                dropped = True
            else:
                needed.append(here)
        line = needed + line[len(line) - 1 :] if len(line) > 1 else line
    return np.array(line)


def _kept_by_day(fixes: DataFrame, max_error_nm: float) -> DataFrame:
    """Fixes with ``leader``: the time of the last fix at or before them that their vessel's day keeps."""

    def one_day(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("second", ignore_index=True)
        t = day["second"].to_numpy()
        line = kept_fixes(t, day["lat"].to_numpy(), day["lon"].to_numpy(), max_error_nm)
        day["leader"] = t[line[np.searchsorted(line, np.arange(len(t)), side="right") - 1]]
        return day

    rows = fixes.select("mmsi", F.unix_seconds("event_time").alias("second"), "lat", "lon", "sog")
    days = rows.groupBy("mmsi", F.floor(F.col("second") / DAY)).applyInPandas(one_day, "mmsi long, second long, lat double, lon double, sog double, leader long")
    return days.select("mmsi", F.timestamp_seconds("second").alias("event_time"), "lat", "lon", "sog", F.timestamp_seconds("leader").alias("leader"))


def _off_line(start: str, end: str) -> Column:
    """Distance of a fix from the position linear in time between two others."""
    t0, t1 = F.unix_seconds(f"{start}.event_time"), F.unix_seconds(f"{end}.event_time")
    share = (F.unix_seconds("event_time") - t0) / (t1 - t0)
    line = [F.col(f"{start}.{c}") + (F.col(f"{end}.{c}") - F.col(f"{start}.{c}")) * share for c in ("lat", "lon")]
    return haversine_nm("lat", "lon", *line)


def _superfluous(kept: DataFrame, groups: DataFrame, fixes: DataFrame, max_error_nm: float) -> DataFrame:
    """Kept fixes marked ``open`` that could be dropped, given the fixes around them: ``mmsi, event_time, before, after``."""
    around = with_neighbors(kept, "mmsi", ["event_time"], _POSITION, time_chunk("event_time", 30 * DAY))
    near = lambda side: F.struct(*[F.col(f"{side}_{c}").alias(c) for c in _POSITION])
    inner = around.where(F.col("open") & F.col("prev_event_time").isNotNull() & F.col("next_event_time").isNotNull())
    tests = inner.select("mmsi", F.col("event_time").alias("tested"), near("prev").alias("before"), near("next").alias("after"))
    stretches = tests.withColumn("current", F.explode(F.array("before.event_time", "tested"))).join(groups, ["mmsi", "current"])
    # Only the fixes between the neighbours of an open fix are read against a line.
    errors = fixes.join(stretches.drop("current"), ["mmsi", "leader"]).groupBy("mmsi", "tested").agg(
        F.max(_off_line("before", "after")).alias("error"), F.first("before.event_time").alias("before"), F.first("after.event_time").alias("after")
    )
    return errors.where(F.col("error") <= max_error_nm).select("mmsi", F.col("tested").alias("event_time"), "before", "after")


def simplified_tracks(points: DataFrame, max_error_nm: float = 0.05) -> DataFrame:
    """The fixes needed to know every vessel's position within ``max_error_nm`` at each of its fixes.

    Of several points in a second the first counts. A vessel's first and last
    fix are always kept; leaving out any other would break the bound.
    ``dropped_before`` counts the fixes dropped since the previous kept one.
    """
    first = F.min_by(F.struct("lat", "lon", "sog"), F.struct(*FIX_ORDER))
    seconds = points.groupBy("mmsi", "event_time").agg(first.alias("p")).select("mmsi", "event_time", "p.*")
    fixes = stored(_kept_by_day(seconds, max_error_nm))
    # Only the ends of days may be superfluous: everything else was tested within its day.
    day = time_chunk("event_time", DAY)
    ends = fixes.groupBy("mmsi", day.alias("day")).agg(F.min("event_time").alias("low"), F.max("event_time").alias("high"))
    leaders = fixes.where("event_time = leader").withColumn("day", day).join(ends, ["mmsi", "day"])
    is_end = (F.col("event_time") == F.col("low")) | (F.col("event_time") == F.col("high"))
    kept = stored(leaders.select("mmsi", *_POSITION, "sog", is_end.alias("open")))
    # Which kept fix now leads the fixes that each day's kept fix led.
    groups = kept.select("mmsi", F.col("event_time").alias("leader"), F.col("event_time").alias("current"))
    while True:
        free = stored(_superfluous(kept, groups, fixes, max_error_nm))
        if free.isEmpty():
            break
        # Of neighbours that could both go, the one with the lowest hash goes first: its removal may make the other needed.
        rank = lambda t: F.xxhash64("mmsi", t)
        other = lambda side: free.select("mmsi", F.col("event_time").alias(side), F.lit(True).alias(f"{side}_free"))
        pairs = free.join(other("before"), ["mmsi", "before"], "left").join(other("after"), ["mmsi", "after"], "left")
        goes = lambda side: F.col(f"{side}_free").isNull() | (rank("event_time") < rank(side))
        gone = stored(pairs.where(goes("before") & goes("after")).select("mmsi", "event_time", "before", "after"))
        # A fix must be tested again if a neighbour has gone, or if it could go but had to wait.
        again = gone.select("mmsi", F.explode(F.array("before", "after")).alias("event_time")).unionByName(free.select("mmsi", "event_time"))
        left = kept.drop("open").join(gone, ["mmsi", "event_time"], "left_anti")
        marked = again.distinct().withColumn("open", F.lit(True))
        kept = stored(left.join(marked, ["mmsi", "event_time"], "left").withColumn("open", F.coalesce("open", F.lit(False))))
        moved = gone.select("mmsi", F.col("event_time").alias("current"), "before")
        groups = stored(groups.join(moved, ["mmsi", "current"], "left").select("mmsi", "leader", F.coalesce("before", "current").alias("current")))
    led = fixes.groupBy("mmsi", "leader").agg(F.count("*").alias("n")).join(groups, ["mmsi", "leader"]).groupBy("mmsi", "current").agg(F.sum("n").alias("n"))
    sizes = led.select("mmsi", F.col("current").alias("event_time"), "n")
    line = with_previous(stored(kept.join(sizes, ["mmsi", "event_time"])), "mmsi", ["event_time", "n"], ["event_time", "n"], time_chunk("event_time", 30 * DAY))
    return line.select("mmsi", *_POSITION, "sog", F.coalesce(F.col("prev_n") - 1, F.lit(0)).alias("dropped_before"))
