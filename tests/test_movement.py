"""Convoys, lanes and ship types on made-up tracks with a known answer."""

import datetime as dt
import random

from pyspark.sql import functions as F

from test_tracks import FIX
from wakeline.operators import movement, tracks

BASE = dt.datetime(2021, 12, 3)


def straight(mmsi, lat0, lon0, dlat, dlon, minutes, step=30, sog=8.0, cog=90.0, start=0):
    return [
        (mmsi, BASE + dt.timedelta(seconds=start + i * step), lat0 + dlat * i, lon0 + dlon * i, sog, cog, "", "", "Class A", "Cargo", None, None)
        for i in range(minutes * 60 // step + 1)
    ]


def test_convoy_groups(spark):
    rows = (
        straight(219000001, 55.0, 14.0, 0.0, 0.0005, 60)
        + straight(219000002, 55.003, 14.0, 0.0, 0.0005, 60)  # 0.18 nm north of the first, for an hour
        + straight(219000003, 54.95, 14.05, 0.0005, 0.0, 60)  # crosses them once
        + straight(219000004, 55.2, 14.0, 0.0, 0.0005, 20)
        + straight(219000005, 55.203, 14.0, 0.0, 0.0005, 20)  # together for only 20 minutes
    )
    df = spark.createDataFrame(rows, FIX)
    runs = movement.sustained_pair_runs(movement.together_minutes(tracks.track_resample_minute(df)))
    got = {(r.group_id, r.mmsi, r.group_size, r.minutes_together) for r in movement.convoy_groups(runs).collect()}
    assert got == {(219000001, 219000001, 2, 61), (219000001, 219000002, 2, 61)}


def test_lanes_separate_opposite_courses(spark):
    rnd = random.Random(5)
    rows = []
    for v in range(20):
        east = v % 2 == 0
        rows += [
            (219000100 + v, BASE + dt.timedelta(minutes=i), 55.0 + rnd.gauss(0, 0.002), 14.0 + i * 0.002 * (1 if east else -1) + (0 if east else 0.2),
             10.0, 90.0 if east else 270.0, "", "", "Class A", "Cargo", None, None)
            for i in range(100)
        ]
    df = spark.createDataFrame(rows, FIX)
    lanes, assigned = movement.traffic_lane_clusters(df, k=2)
    courses = sorted(round(r.mean_course) for r in lanes.collect())
    assert courses == [90, 270]
    mixed = assigned.groupBy("lane_id").agg(F.countDistinct("cog").alias("n")).where("n > 1").count()
    assert mixed == 0


def test_ship_types_are_learned_from_behaviour(spark):
    rnd = random.Random(3)
    rows = []
    kinds = {"Fishing": (3.0, 20.0), "Cargo": (12.0, 150.0), "Passenger": (20.0, 60.0)}
    for v in range(150):
        kind = list(kinds)[v % 3]
        sog, length = kinds[kind]
        label = None if v % 10 == 0 else kind
        for i in range(30):
            rows.append((219001000 + v, BASE + dt.timedelta(minutes=i), 55.0, 14.0, max(0.0, rnd.gauss(sog, 1.0)), 90.0, "", "",
                         "Class A", label, length + rnd.gauss(0, 3), 10.0))
    df = spark.createDataFrame(rows, FIX)
    predictions, accuracy = movement.ship_type_inference(movement.vessel_behaviour(df))
    assert accuracy.first()["accuracy"] >= 0.9
    got = {r.mmsi: r.predicted_type for r in predictions.collect()}
    assert len(got) == 15
    right = sum(got[219001000 + v] == list(kinds)[v % 3] for v in range(0, 150, 10))
    assert right >= 13


def test_convoys_need_overlapping_time(spark):
    a, b, c = 219000001, 219000002, 219000003
    at = lambda minute: BASE + dt.timedelta(minutes=minute)
    runs = [(a, b, at(0), at(60), 61, 0.1), (b, c, at(2000), at(2040), 41, 0.1), (a, c, at(2030), at(2080), 51, 0.1)]
    runs = spark.createDataFrame(runs, "mmsi_a long, mmsi_b long, start_time timestamp, end_time timestamp, minutes_together long, mean_distance_nm double")
    got = {(r.group_start, r.mmsi, r.group_size, r.minutes_together) for r in movement.convoy_groups(runs).collect()}
    assert got == {(at(0), a, 2, 61), (at(0), b, 2, 61), (at(2030), a, 3, 51), (at(2030), b, 3, 41), (at(2030), c, 3, 81)}
