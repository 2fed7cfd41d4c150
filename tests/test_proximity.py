"""The proximity join finds exactly the pairs a brute-force comparison finds, for any grid."""

import math
import random

import pytest
from pyspark.sql import types as T

from wakeline.operators import proximity
from wakeline.operators.proximity import ProximityParams
from wakeline.sinks.writers import stored

R = 3440.065
SCHEMA = T.StructType(
    [
        T.StructField("mmsi", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("sog", T.DoubleType()),
        T.StructField("cog", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("length_m", T.DoubleType()),
    ]
)


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dlam = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    x = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlam / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(x)))


def points(seed, n, lat0, lon0, spread, seconds):
    import datetime as dt

    rnd = random.Random(seed)
    base = dt.datetime(2021, 12, 1)
    out = []
    for i in range(n):
        m = 219000000 + rnd.randrange(12)
        t = base + dt.timedelta(seconds=rnd.randrange(seconds))
        out.append((m, t, lat0 + rnd.uniform(-spread, spread), lon0 + rnd.uniform(-spread, spread), 5.0, 90.0, "", None))
    out.append(out[0])  # a repeated fix pairs once per copy
    return out


def brute(rows, max_dt, max_nm):
    found = []
    for a in rows:
        for b in rows:
            if a[0] < b[0] and abs((a[1] - b[1]).total_seconds()) <= max_dt and hav(a[2:4], b[2:4]) <= max_nm:
                found.append((a[0], b[0], a[1], b[1], round(a[2], 9), round(b[2], 9)))
    return sorted(found)


def found(df):
    return sorted((r.mmsi_a, r.mmsi_b, r.time_a, r.time_b, round(r.lat_a, 9), round(r.lat_b, 9)) for r in df.collect())


@pytest.mark.parametrize(
    "seed, lat0, lon0, spread, params",
    [
        (1, 55.2, 14.2, 0.03, ProximityParams()),
        (2, -33.9, -151.2, 0.05, ProximityParams(max_time_delta_seconds=180, max_candidate_distance_nm=1.0)),
        (3, 0.0, 0.0, 0.05, ProximityParams(max_candidate_distance_nm=2.0, grid_degrees=0.01, time_bucket_seconds=30)),
        (4, 69.5, 18.9, 0.04, ProximityParams(max_candidate_distance_nm=1.5, grid_degrees=0.005)),
        (5, 55.2, 14.2, 0.03, ProximityParams(salt=3)),
    ],
)
def test_matches_brute_force(spark, seed, lat0, lon0, spread, params):
    rows = points(seed, 300, lat0, lon0, spread, 900)
    df = spark.createDataFrame(rows, SCHEMA)
    got = found(proximity.encounter_candidates(df, params))
    want = brute(rows, params.max_time_delta_seconds, params.max_candidate_distance_nm)
    assert got == want and len(want) > 0


def test_edges_of_both_tolerances(spark):
    import datetime as dt

    t0 = dt.datetime(2021, 12, 1, 0, 0, 59)
    rows = [
        (219000001, t0, 55.01999999, 14.01999999, 1.0, 1.0, "", None),
        (219000002, t0 + dt.timedelta(seconds=60), 55.02000001, 14.02000001, 1.0, 1.0, "", None),
        (219000003, t0 + dt.timedelta(seconds=61), 55.02000001, 14.02000001, 1.0, 1.0, "", None),
        (219000001, t0 + dt.timedelta(seconds=500), 55.5, 14.5, 1.0, 1.0, "", None),
        (219000001, t0 + dt.timedelta(seconds=501), 55.5, 14.5, 1.0, 1.0, "", None),
    ]
    got = found(proximity.encounter_candidates(spark.createDataFrame(rows, SCHEMA)))
    assert [(a, b) for a, b, *_ in got] == [(219000001, 219000002), (219000002, 219000003)]


def test_collision_time_truncates(spark):
    import datetime as dt

    t0 = dt.datetime(2021, 12, 1)
    rows = [
        (219000001, t0, 55.0, 14.0, 1.0, 1.0, "", None),
        (219000002, t0 + dt.timedelta(seconds=31), 55.0, 14.0, 1.0, 1.0, "", None),
    ]
    r = proximity.encounter_candidates(spark.createDataFrame(rows, SCHEMA)).first()
    assert r.collision_time == t0 + dt.timedelta(seconds=15)


def test_candidates_touching_changed_vessels(spark):
    rows = points(7, 300, 55.2, 14.2, 0.03, 900)
    df = spark.createDataFrame(rows, SCHEMA)
    changed = df.where("mmsi in (219000001, 219000004, 219000007)")
    got = found(proximity.encounter_candidates_touching(changed, df))
    want = [p for p in brute(rows, 60, 0.25) if p[0] in (219000001, 219000004, 219000007) or p[1] in (219000001, 219000004, 219000007)]
    assert got == sorted(want)


def test_plan_has_no_cartesian_or_python(spark):
    rows = points(8, 50, 55.2, 14.2, 0.03, 900)
    df = spark.createDataFrame(rows, SCHEMA)
    plan = proximity.encounter_candidates(df)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_hot_cells_are_split_without_changing_pairs(spark):
    import datetime as dt

    rnd = random.Random(9)
    base = dt.datetime(2021, 12, 1, 0, 0, 10)
    # A made-up crowded harbour cell: 400 fixes of 12 vessels in one minute and one small cell.
    rows = [(219000000 + rnd.randrange(12), base + dt.timedelta(seconds=rnd.randrange(40)),
             55.2001 + rnd.random() * 0.015, 14.2001 + rnd.random() * 0.015, 5.0, 1.0, "", None) for _ in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    plain = found(proximity.encounter_candidates(df, ProximityParams()))
    split = proximity.encounter_candidates(df, ProximityParams(comparisons_per_part=5_000))
    assert found(split) == plain == brute(rows, 60, 0.25)
    home, copies = proximity._split_cells(
        proximity.with_cell_keys(df, 60, 0.02), df, proximity.expand_neighbor_cells(df, forward_only=True),
        ProximityParams(comparisons_per_part=5_000), [],
    )
    keys = ["time_bucket", "lat_cell", "lon_cell", "_salt"]
    landed = copies.groupBy(*[f"join_{k}" for k in keys[:3]], "_salt").count().toDF(*keys, "copies")
    work = [r["count"] * r.copies for r in home.groupBy(*keys).count().join(landed, keys).collect()]
    assert len(work) > 10 and max(work) < 2.5 * 5_000


def test_pairs_meet_across_the_antimeridian(spark):
    rows = [(m, t, lat, lon if lon < 180 else lon - 360, *rest) for m, t, lat, lon, *rest in points(12, 120, -17.0, 180.0, 0.03, 900)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {lon > 0 for _, _, _, lon, *_ in rows} == {True, False}
    got = found(proximity.encounter_candidates(df))
    assert got and got == brute(rows, 60, 0.25)


def test_copied_fixes_are_shuffled_however_small_their_table(spark):
    fixes = stored(spark.createDataFrame(points(3, 50, 55.2, 14.2, 0.01, 60), SCHEMA))
    wide = ProximityParams(max_time_delta_seconds=180, max_candidate_distance_nm=1.0)
    touching = proximity.encounter_candidates_touching(fixes.where("mmsi % 2 = 0"), fixes, wide)
    for pairs in (proximity.encounter_candidates(fixes, wide), touching):
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [k_t" in plan and "BroadcastHashJoin [k_t" not in plan


def test_cells_are_counted_only_where_a_crowd_is_possible(spark):
    fixes = spark.createDataFrame(points(12, 200, 55.2, 14.2, 0.01, 60), SCHEMA)
    keys = ["time_bucket", "lat_cell", "lon_cell"]
    assert proximity._crowded_cells(fixes, ProximityParams(), keys) is None
    crowded = proximity._crowded_cells(fixes, ProximityParams(comparisons_per_part=270), keys)
    cells = proximity.with_cell_keys(fixes, 60, 0.02).groupBy(*keys).count().where("count >= 4")
    assert crowded.count() > 0 and sorted(map(tuple, crowded.collect())) == sorted(map(tuple, cells.collect()))
