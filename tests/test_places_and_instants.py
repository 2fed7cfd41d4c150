"""Places, voyages, silences, encounter checks and shared ids, on rows made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wakeline.operators import encounters, places, shared_ids, tracks
from wakeline.operators.cleaning import FIX_ORDER
from wakeline.operators.proximity import CANDIDATE_COLUMNS

START = dt.datetime(2021, 12, 5)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_touching_cells_form_one_place_through_long_chains_and_across_180_degrees(spark):
    chain = [(10, k) for k in range(-300, 300)]
    around = [(-5, 8999), (-4, -9000), (-4, -8999)]
    alone, one_vessel = [(40, 40)], [(10, 301)]
    stops = [(m, *cell) for cell in chain + around + alone for m in (1, 2)] + [(1, *cell) for cell in one_vessel]
    got = places.place_cells(spark.createDataFrame(stops, "mmsi long, lat_cell long, lon_cell long")).collect()
    place = {(r.lat_cell, r.lon_cell): (r.place_lat, r.place_lon) for r in got}
    assert len(got) == len(place) == 604
    assert {place[c] for c in chain} == {(10, -300)} and {place[c] for c in around} == {(-5, 8999)} and place[(40, 40)] == (40, 40)


def encounter(spark, **values):
    row = dict.fromkeys(CANDIDATE_COLUMNS) | {
        "mmsi_a": 1, "mmsi_b": 2, "time_a": START, "time_b": START, "collision_time": START, "distance_nm": 0.0,
        "lat_a": 55.0, "lon_a": 14.0, "lat_b": 55.0, "lon_b": 14.0, "collision_lat": 55.0, "collision_lon": 14.0,
    } | values
    kind = lambda c: "timestamp" if c in ("time_a", "time_b", "collision_time") else "long" if c[:4] in ("mmsi", "time") else "string" if c[:4] == "name" else "double"
    return spark.createDataFrame([tuple(row[c] for c in CANDIDATE_COLUMNS)], ", ".join(f"{c} {kind(c)}" for c in CANDIDATE_COLUMNS))


def test_a_busy_day_is_cut_into_ordered_pieces(spark):
    rows = [(7, at(k // 2 * 20), 55.0 + (k // 2) * 1e-4) for k in range(1_001)]  # repeated rows each count
    points = spark.createDataFrame(rows, "mmsi long, event_time timestamp, lat double").withColumns(
        {c: F.lit(None).cast("string" if c in ("name", "nav_status", "mobile_type", "ship_type") else "double") for c in FIX_ORDER if c not in ("event_time", "lat")}
    )
    pieces = sorted(tracks.vessel_track_pieces(points).collect(), key=lambda r: r.piece)
    assert [(r.piece, r.point_count) for r in pieces] == [(0, 200), (1, 200), (2, 200), (3, 200), (4, 200), (5, 1)]
    assert [p.lat for r in pieces for p in r.points] == sorted(lat for *_, lat in rows)


@pytest.mark.parametrize("craft", [2, 3])
def test_craft_under_one_id_get_tracks_of_their_own(spark, craft):
    """Craft 0.2 degrees apart sail for five hours in parallel; an id of one craft is left out."""
    rows = [(1, at(60 * k + 7 * c), 55.0 + 0.2 * c, 14.0 + k / 600, 6.0) for k in range(300) for c in range(craft)]
    single = [(2, at(60 * k), 55.0, 14.0 + k / 600, 6.0) for k in range(300)]
    fixes = spark.createDataFrame(rows + single, "mmsi long, event_time timestamp, lat double, lon double, sog double")
    got = shared_ids.shared_id_tracks(fixes).collect()
    assert len(got) == len(rows) and {r.mmsi for r in got} == {1}
    assert len({(r.track, round(r.lat, 1)) for r in got}) == len({r.track for r in got}) == craft


def test_episodes_need_only_ids_times_and_distances(spark):
    at = lambda s: dt.datetime(2021, 12, 1, 12) + dt.timedelta(seconds=s)
    rows = [(1, 2, at(s), at(s), at(s), 0, d) for s, d in ((0, 0.2), (0, 0.1), (600, 0.1), (1201, 0.2))]
    columns = "mmsi_a long, mmsi_b long, time_a timestamp, time_b timestamp, collision_time timestamp, time_delta_seconds long, distance_nm double"
    found = encounters.encounter_episodes(spark.createDataFrame(rows, columns)).orderBy("episode_start").collect()
    assert [tuple(r) for r in found] == [(1, 2, at(0), at(600), 3, 0.1, at(0)), (1, 2, at(1201), at(1201), 1, 0.2, at(1201))]
