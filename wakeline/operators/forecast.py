"""Where vessels will be in ten minutes, from their reported course and the track they left behind.

Reported speed and course are noisy; the track of the last minutes shows the
motion better the longer it is. How far to trust it at each length is learned
from past tracks: for every length, the share whose forecasts come closest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_nm
from wakeline.functions.timecols import utc_literal
from wakeline.operators.sequence import time_chunk
from wakeline.operators.tracks import last_per_second
from wakeline.sinks.writers import stored

AHEAD_SECONDS = 600
_CHUNK = 3600
_SHARES = 20  # trust is learned in steps of a twentieth


def _around(fixes: DataFrame) -> DataFrame:
    """Each fix with the oldest one of the ten minutes before it, and those around the instant ten minutes later.

    Every hour of a vessel is looked at with the fixes just before and after
    it, so one vessel's fixes are spread over many tasks.
    """
    s = F.unix_seconds("event_time")
    hours = F.sequence(F.floor((s - 2 * AHEAD_SECONDS) / _CHUNK), F.floor((s + AHEAD_SECONDS) / _CHUNK))
    rows = fixes.select("mmsi", "event_time", "lat", "lon", "sog", "cog", s.alias("s"), F.explode(hours).alias("hour"))
    line = Window.partitionBy("mmsi", "hour").orderBy("s")
    place = F.struct("s", "lat", "lon")
    seen = rows.withColumns({
        "old": F.first(place).over(line.rangeBetween(-AHEAD_SECONDS, 0)),
        "low": F.last(place).over(line.rangeBetween(0, AHEAD_SECONDS)),
        "high": F.first(place).over(line.rangeBetween(AHEAD_SECONDS, 2 * AHEAD_SECONDS)),
    })
    return seen.where(F.col("hour") == time_chunk("event_time", _CHUNK)).drop("hour")


def _with_motion(fixes: DataFrame) -> DataFrame:
    """Add degrees moved in ten minutes by report and by track (NULL where unknown), and the track's ``age`` in whole minutes."""
    sails = (F.col("cog") >= 0) & (F.col("cog") < 360)
    nm = F.col("sog") * AHEAD_SECONDS / 3600.0
    past = F.col("s") - F.col("old.s")
    along = lambda c: F.when(past > 0, (F.col(c) - F.col(f"old.{c}")) * AHEAD_SECONDS / past)
    return fixes.withColumns({
        "report_lat": F.when(sails, nm * F.cos(F.radians("cog")) / 60.0),
        "report_lon": F.when(sails, nm * F.sin(F.radians("cog")) / (60.0 * F.cos(F.radians("lat")))),
        "track_lat": along("lat"),
        "track_lon": along("lon"),
        "age": F.floor(past / 60),
    })


def _ahead(share):
    """Position after ten minutes with the track trusted by ``share``; a vessel of unknown motion stays where it is."""
    move = lambda c: F.coalesce(
        F.col(f"report_{c}") * (1 - share) + F.col(f"track_{c}") * share, F.col(f"report_{c}"), F.col(f"track_{c}"), F.lit(0.0)
    )
    return [F.col(c) + move(c) for c in ("lat", "lon")]


def learn_trust(fixes: DataFrame, worst_nm: float = 1.0) -> DataFrame:
    """Per track length in minutes (``age``), the ``share`` of the track's motion that forecasts best.

    Errors count up to ``worst_nm``, so ids shared by several craft, which seem
    to leap, don't decide. One row per length: eleven at most.
    """
    known = F.coalesce(F.col("high.s") - F.col("low.s") <= AHEAD_SECONDS, F.lit(False))
    usable = _with_motion(_around(fixes)).where(known & F.col("report_lat").isNotNull() & F.col("track_lat").isNotNull())
    gap = F.col("high.s") - F.col("low.s")
    part = F.when(gap > 0, (F.col("s") + AHEAD_SECONDS - F.col("low.s")) / gap).otherwise(0.0)
    truth = [F.col(f"low.{c}") + (F.col(f"high.{c}") - F.col(f"low.{c}")) * part for c in ("lat", "lon")]
    error = lambda k: F.avg(F.least(haversine_nm(*_ahead(F.lit(k / _SHARES)), *truth), F.lit(worst_nm)))
    tried = usable.groupBy("age").agg(*[error(k).alias(f"e{k}") for k in range(_SHARES + 1)])
    best = F.array_min(F.array(*[F.struct(F.col(f"e{k}").alias("error"), F.lit(k / _SHARES).alias("share")) for k in range(_SHARES + 1)]))
    return tried.select("age", best.share.alias("share"))


def position_forecast(points: DataFrame, learn_until: str = "2021-12-25 00:00:00") -> DataFrame:
    """Each vessel's position ten minutes after every fix from ``learn_until`` on, learned from the fixes before.

    Of several points in a second the last counts. A forecast uses no later
    fix. Where nothing was learned for a track's length, the report alone counts.
    """
    fixes = stored(last_per_second(points).select("mmsi", "event_time", "lat", "lon", "sog", "cog"))
    start = utc_literal(learn_until)
    trust = stored(learn_trust(fixes.where(F.col("event_time") < start)))
    recent = fixes.where(F.col("event_time") >= start - F.expr(f"INTERVAL {AHEAD_SECONDS} SECONDS"))
    judged = _with_motion(_around(recent)).where(F.col("event_time") >= start).join(trust, "age", "left")
    lat, lon = _ahead(F.coalesce("share", F.lit(0.0)))
    return judged.select("mmsi", "event_time", lat.alias("predicted_lat"), lon.alias("predicted_lon"))
