"""Redelivered files, areas across the antimeridian and the ranking of flagged pairs, on rows made up here."""

import datetime as dt

from wakeline.operators import encounters
from wakeline.operators.proximity import CANDIDATE_COLUMNS


def test_flagged_pairs_are_ranked_as_reported_before_names_are_filled(spark):
    when = dt.datetime(2021, 12, 5)
    row = dict.fromkeys(CANDIDATE_COLUMNS) | {"mmsi_a": 1, "mmsi_b": 2, "time_a": when, "time_b": when, "collision_time": when, "distance_nm": 0.0, "time_delta_seconds": 0, "name_b": "B"}
    schema = ", ".join(f"{c} " + ("long" if c[:4] in ("mmsi", "time") and c not in ("time_a", "time_b") else "timestamp" if "time" in c else "string" if "name" in c else "double") for c in CANDIDATE_COLUMNS)
    pairs = spark.createDataFrame([tuple((row | {"name_a": name})[c] for c in CANDIDATE_COLUMNS) for name in ("ABC", "")], schema)
    names = spark.createDataFrame([(1, "ZED")], "mmsi long, name string")
    got = encounters.physical_collision_pairs(pairs, names).first()
    assert (got.name_a, got.name_b, got.flagged_rows) == ("ZED", "B", 2)
