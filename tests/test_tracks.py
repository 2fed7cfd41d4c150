"""Per-vessel sequence jobs against plain Python versions, on made-up tracks with odd rows."""

import datetime as dt
import math
import random

from pyspark.sql import types as T

from wakeline.operators import tracks
from wakeline.sinks.writers import stored

BASE = dt.datetime(2021, 12, 1)
FIX = T.StructType(
    [T.StructField(n, t) for n, t in [
        ("mmsi", T.LongType()), ("event_time", T.TimestampType()), ("lat", T.DoubleType()), ("lon", T.DoubleType()),
        ("sog", T.DoubleType()), ("cog", T.DoubleType()), ("name", T.StringType()), ("nav_status", T.StringType()),
        ("mobile_type", T.StringType()), ("ship_type", T.StringType()), ("length_m", T.DoubleType()), ("width_m", T.DoubleType()),
    ]]
)


def track_rows(seed=3, vessels=4, n=400):
    rnd = random.Random(seed)
    rows = []
    for v in range(vessels):
        t = 0
        for _ in range(n):
            t += rnd.choice([1, 7, 30, 61, 200, 599, 600, 601, 1900, 3000])
            sog = rnd.choice([0.2, 0.5, 3.0, 8.0])
            rows.append((219000000 + v, BASE + dt.timedelta(seconds=t), 55 + rnd.random() * 0.1, 14 + rnd.random() * 0.1,
                         sog, 90.0, "", "", "Class A", "Cargo", None, None))
            if rnd.random() < 0.05:
                rows.append(rows[-1])  # repeated fix
            if rnd.random() < 0.05:
                r = rows[-1]
                rows.append((r[0], r[1], r[2] + 0.01, r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10], r[11]))  # same second elsewhere
    return rows


def epoch(t):
    return int((t - dt.datetime(1970, 1, 1)).total_seconds())


def by_vessel(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3], r[4])):
        out.setdefault(r[0], []).append(r)
    return out


def test_resample_minute(spark):
    rows = track_rows()
    df = spark.createDataFrame(rows, FIX)
    got = {(r.mmsi, r.minute): (r.lat, r.lon) for r in tracks.track_resample_minute(df, chunk_seconds=300).collect()}
    want = {}
    for m, fixes in by_vessel(rows).items():
        last = {}
        for r in fixes:
            last[r[1]] = r
        seq = [last[k] for k in sorted(last)]
        for a, b in zip(seq, seq[1:]):
            t1, t2 = epoch(a[1]), epoch(b[1])
            if t2 - t1 > 600:
                continue
            for mm in range(-(-t1 // 60) * 60, t2 + 1, 60):
                if mm == t1:
                    pos = (a[2], a[3])
                elif mm == t2:
                    pos = (b[2], b[3])
                else:
                    f = (mm - t1) / (t2 - t1)
                    pos = (a[2] + (b[2] - a[2]) * f, a[3] + (b[3] - a[3]) * f)
                want[(m, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=mm))] = pos
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k][0], v[0], abs_tol=1e-9) and math.isclose(got[k][1], v[1], abs_tol=1e-9)


def test_reporting_gaps(spark):
    rows = track_rows(seed=4)
    df = spark.createDataFrame(rows, FIX)
    got = sorted((r.mmsi, r.gap_start, r.gap_end) for r in tracks.reporting_gaps(df, chunk_seconds=3600).collect())
    want = []
    for m, fixes in by_vessel(rows).items():
        times = sorted({r[1] for r in fixes})
        want += [(m, a, b) for a, b in zip(times, times[1:]) if (b - a).total_seconds() > 1800]
    assert got == sorted(want) and want


def test_stationary_periods(spark):
    rows = track_rows(seed=5)
    df = spark.createDataFrame(rows, FIX)
    got = sorted((r.mmsi, r.start_time, r.end_time, r.fixes) for r in tracks.stationary_periods(df, chunk_seconds=3600).collect())
    want = []
    for m, fixes in by_vessel(rows).items():
        run = []
        for r in fixes + [None]:
            cont = r is not None and r[4] < 1.0 and run and (r[1] - run[-1][1]).total_seconds() <= 1800
            if r is not None and r[4] < 1.0 and (not run or cont):
                run.append(r)
                continue
            if run and (run[-1][1] - run[0][1]).total_seconds() >= 1800:
                want.append((m, run[0][1], run[-1][1], len(run)))
            run = [r] if r is not None and r[4] < 1.0 else []
    assert got == sorted(want) and want


def test_reporting_interval_median(spark):
    rows = track_rows(seed=6)
    df = spark.createDataFrame(rows, FIX)
    got = {r.mmsi: (r.reports, r.distinct_seconds, r.min_interval, r.median_interval, r.max_interval)
           for r in tracks.reporting_interval_stats(df, chunk_seconds=3600).collect()}
    for m, fixes in by_vessel(rows).items():
        times = sorted({epoch(r[1]) for r in fixes})
        gaps = sorted(b - a for a, b in zip(times, times[1:]))
        median = next(g for g in gaps if sum(1 for x in gaps if x <= g) * 2 >= len(gaps))
        assert got[m] == (len(fixes), len(times), gaps[0], median, gaps[-1])


def test_interpolated_closest_approach(spark):
    rows = track_rows(seed=8, vessels=3, n=150)
    df = spark.createDataFrame(rows, FIX)
    pairs = spark.createDataFrame(
        [(219000000, 219000001, BASE + dt.timedelta(hours=2), BASE + dt.timedelta(hours=30)),
         (219000001, 219000002, BASE + dt.timedelta(hours=5), BASE + dt.timedelta(hours=6))],
        "mmsi_a long, mmsi_b long, first_time timestamp, last_time timestamp",
    )
    got = {(r.mmsi_a, r.mmsi_b): (r.cpa_time, r.cpa_nm, r.seconds_compared) for r in tracks.interpolated_closest_approach(df, pairs).collect()}

    def positions(fixes):
        last = {}
        for r in fixes:
            last[epoch(r[1])] = r
        seq = [last[k] for k in sorted(last)]
        pos = {}
        for a, b in zip(seq, seq[1:] + [None]):
            t1 = epoch(a[1])
            pos[t1] = (a[2], a[3])
            if b is not None and epoch(b[1]) - t1 <= 600:
                t2 = epoch(b[1])
                for s in range(t1 + 1, t2):
                    f = (s - t1) / (t2 - t1)
                    pos[s] = (a[2] + (b[2] - a[2]) * f, a[3] + (b[3] - a[3]) * f)
        return pos

    def hav(p, q):
        p1, p2 = math.radians(p[0]), math.radians(q[0])
        x = math.sin(math.radians(q[0] - p[0]) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(q[1] - p[1]) / 2) ** 2
        return 2 * 3440.065 * math.asin(min(1.0, math.sqrt(x)))

    vessels = by_vessel(rows)
    for (a, b), (t0, t1) in {(219000000, 219000001): (2, 30), (219000001, 219000002): (5, 6)}.items():
        pa, pb = positions(vessels[a]), positions(vessels[b])
        lo, hi = epoch(BASE + dt.timedelta(hours=t0)) - 60, epoch(BASE + dt.timedelta(hours=t1)) + 60
        common = [s for s in range(lo, hi + 1) if s in pa and s in pb]
        if not common:
            assert (a, b) not in got
            continue
        dist = {s: hav(pa[s], pb[s]) for s in common}
        best = min(dist.values())
        assert got[(a, b)][2] == len(common)
        assert math.isclose(got[(a, b)][1], best, rel_tol=1e-9, abs_tol=1e-12)
        assert abs(dist[epoch(got[(a, b)][0])] - best) <= 1e-12


def test_vessel_track_lines(spark):
    rows = track_rows(seed=12, vessels=3, n=120)
    df = spark.createDataFrame(rows, FIX)
    got = {(r.mmsi, r.day): r for r in tracks.vessel_track_lines(df).collect()}
    want = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3], r[4])):
        want.setdefault((r[0], r[1].date()), []).append((r[1], r[2], r[3], r[4]))
    assert set(got) == set(want)
    for k, pts in want.items():
        assert got[k].point_count == len(pts)
        assert [(p.event_time, p.lat, p.lon, p.sog) for p in got[k].points] == pts


def test_closest_approach_computes_tracks_and_pairs_once(spark):
    points = stored(spark.createDataFrame(track_rows(seed=8, vessels=2, n=50), FIX))
    pairs = stored(spark.createDataFrame(
        [(219000000, 219000001, BASE, BASE + dt.timedelta(hours=9))], "mmsi_a long, mmsi_b long, first_time timestamp, last_time timestamp"
    ))
    found = tracks.interpolated_closest_approach(points, pairs)
    assert not set(found.inputFiles()) & {*points.inputFiles(), *pairs.inputFiles()}
