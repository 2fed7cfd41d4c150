"""Collision warnings, give-way checks, meetings at rest, declarations, simplified tracks and forecasts, on rows made up here."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.operators import forecast, places, simplify
from wakeline.operators.cleaning import FIX_ORDER
from wakeline.operators.sequence import time_chunk, with_last_seen

START = dt.datetime(2021, 12, 5)
POINT = "mmsi long, event_time timestamp, lat double, lon double, sog double, cog double"


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def points(spark, rows):
    frame = spark.createDataFrame(rows, POINT)
    missing = {c: F.lit(None).cast("string") for c in FIX_ORDER if c not in frame.columns}
    return frame.withColumns(missing)


def test_meetings_at_rest_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    stops = []
    for k in range(400):  # in two harbours, one on the 180th meridian; the last vessels lie for weeks
        start = draw.randrange(20 * 86400)
        lon = draw.choice([14.0, 180.0]) + draw.uniform(-0.02, 0.02)
        length = 1_500_000 if k > 390 else draw.randrange(1800, 90_000)
        stops.append((k % 40, at(start), at(start + length), draw.uniform(-0.01, 0.01), lon - 360 if lon > 180 else lon))
    frame = places.with_cell(spark.createDataFrame(stops, "mmsi long, start_time timestamp, end_time timestamp, lat double, lon double"))
    got = sorted((r.mmsi_a, r.mmsi_b, r.start_time, r.end_time, r.other_vessels) for r in places.meetings_at_rest(frame).collect())
    cell = lambda s: (math.floor(s[3] / 0.02), math.floor(s[4] / 0.02))
    want = []
    for i, a in enumerate(stops):
        for b in stops[i + 1 :]:
            start, end = max(a[1], b[1]), min(a[2], b[2])
            east = ((a[4] - b[4] + 180) % 360 - 180) * 60.04
            if a[0] != b[0] and (end - start).total_seconds() >= 1800 and math.hypot((a[3] - b[3]) * 60.04, east) <= 0.25:
                others = {s[0] for s in stops if cell(s) in (cell(a), cell(b))} - {a[0], b[0]}
                want.append((min(a[0], b[0]), max(a[0], b[0]), start, end, len(others)))
    assert got == sorted(want) and len(got) > 50


def test_last_seen_value_crosses_empty_chunks(spark):
    rows = [(1, 0, None), (1, 5, "a"), (1, 6, "b"), (1, 7, None), (1, 50, None), (1, 51, "c"), (1, 52, None), (2, 9, None)]
    frame = spark.createDataFrame([(k, at(s), v) for k, s, v in rows], "k long, t timestamp, v string")
    got = with_last_seen(frame, "k", ["t"], "v", time_chunk("t", 10), "seen").orderBy("k", "t").collect()
    assert [r.seen for r in got] == [None, None, "a", "b", "b", "b", "c", None]


def test_the_last_declaration_under_way_counts(spark):
    day = 86400
    voyages = spark.createDataFrame(
        [(1, at(0), at(5 * day), 1, 1), (1, at(6 * day), at(7 * day), 2, 2), (2, at(0), at(day), 1, 1), (3, at(0), at(day), 9, 9)],
        "mmsi long, departed timestamp, arrived timestamp, to_lat_cell long, to_lon_cell long",
    )
    declared = spark.createDataFrame(
        [
            (1, at(10), at(day), "OLD"), (1, at(20), at(day), "PORT"), (1, at(20), at(4 * day), "HAVN"), (1, at(5 * day), at(day), "LATE"),
            (2, at(0), at(day), "TOO EARLY"), (2, at(5), at(2 * day), "HAVN"), (3, at(5), at(day), "HAVN"), (3, at(5), at(day), "HAVN"),
        ],
        "mmsi long, event_time timestamp, eta timestamp, destination string",
    )
    got = places.voyage_declarations(voyages, declared).orderBy("mmsi", "departed").collect()
    assert [(r.destination, r.delay_minutes, r.usual_place) for r in got] == [
        ("HAVN", 1440.0, True), (None, None, None), ("HAVN", -1440.0, True), ("HAVN", 0.0, False),
    ]


def test_simplified_tracks_ignore_the_ends_of_days(spark):
    """Straight on for nine days, one turn at the end of a day, one vessel heard once, and one that leaps about."""
    straight = [(1, at(s), 55 + s * 1e-7, 14 + s * 2e-7, 6.0, 1.0) for s in range(0, 9 * 86400, 1500)]
    turning = [(2, at(s), 55 + abs(s - 4 * 86400) * 1e-6, 14.0, 6.0, 1.0) for s in range(0, 8 * 86400, 1200)]
    once = [(3, at(5), 55.0, 14.0, 6.0, 1.0), (3, at(5), 56.0, 14.0, 6.0, 1.0)]
    leaping = [(4, at(s), 55.0 + s // 3600 % 2, 14.0, 6.0, 1.0) for s in range(0, 3 * 86400, 3600)]
    got = simplify.simplified_tracks(points(spark, straight + turning + once + leaping)).orderBy("mmsi", "event_time").collect()
    rows = {m: [(r.event_time, r.dropped_before) for r in got if r.mmsi == m] for m in (1, 2, 3, 4)}
    assert rows[1] == [(at(0), 0), (straight[-1][1], len(straight) - 2)]
    assert [t for t, _ in rows[2]] == [at(0), at(4 * 86400), turning[-1][1]]
    assert rows[3] == [(at(5), 0)] and got[[r.mmsi for r in got].index(3)].lat == 55.0
    assert len(rows[4]) == len(leaping)


def test_random_walks_keep_the_bound_and_nothing_superfluous(spark):
    draw = np.random.default_rng(5)
    t = np.cumsum(draw.integers(1, 4000, 900))
    lat, lon = 55 + np.cumsum(draw.normal(0, 5e-4, 900)), 14 + np.cumsum(draw.normal(0, 5e-4, 900))
    rows = [(1, at(int(s)), float(a), float(b), 6.0, 1.0) for s, a, b in zip(t, lat, lon)]
    got = simplify.simplified_tracks(points(spark, rows)).orderBy("event_time").collect()
    line = np.searchsorted(t, [(r.event_time - START).total_seconds() for r in got])
    error = lambda a, b: simplify._errors(t, lat, lon, a, b).max(initial=0)
    assert all(error(a, b) <= 0.05 for a, b in zip(line, line[1:])) and all(error(a, b) > 0.05 for a, b in zip(line, line[2:]))
    assert sum(r.dropped_before + 1 for r in got) == 900 and len(got) < 800


def test_forecasts_learn_to_trust_the_track_and_use_no_later_fix(spark):
    """Vessels sail due north at 6 kn, but report courses up to 40 degrees off."""
    draw = random.Random(1)
    sail = lambda m, day: [(m, at(day * 86400 + s), 55 + s / 36000, 14.0, 6.0, draw.choice([40.0, 320.0])) for s in range(0, 7200, 60)]
    new = [(9, at(20 * 86400), 55.0, 14.0, 6.0, None), (8, at(20 * 86400), 55.0, 14.0, 6.0, 90.0)]
    rows = sail(1, 1) + sail(2, 2) + sail(1, 20) + new
    got = {(r.mmsi, r.event_time): r for r in forecast.position_forecast(points(spark, rows)).collect()}
    assert len(got) == 122
    late = got[1, at(20 * 86400 + 3600)]
    assert late.predicted_lat == pytest.approx(55.1 + 1 / 60, abs=1e-4) and late.predicted_lon == pytest.approx(14.0, abs=1e-4)
    assert (got[9, at(20 * 86400)].predicted_lat, got[9, at(20 * 86400)].predicted_lon) == (55.0, 14.0)
    assert got[8, at(20 * 86400)].predicted_lon == pytest.approx(14 + 1 / 60 / math.cos(math.radians(55)))
    cut = at(20 * 86400 + 3600)
    fewer = forecast.position_forecast(points(spark, [r for r in rows if r[1] <= cut])).collect()
    assert len(fewer) == 63 and all(got[r.mmsi, r.event_time] == r for r in fewer)
    unlearned = forecast.position_forecast(points(spark, sail(1, 20))).collect()
    assert len(unlearned) == 120 and None not in {r.predicted_lat for r in unlearned}
