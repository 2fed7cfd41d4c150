"""The two-vessel smoke scenario end to end, from a delivered CSV file to the run summary."""

import math

from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_nm
from wakeline.operators import cleaning, encounters, proximity, tracks
from wakeline.sinks.writers import write_csv, write_summary_json
from wakeline.sources.reports import read_report_csv, type_reports

HEADER = (
    "# Timestamp,Type of mobile,MMSI,Latitude,Longitude,Navigational status,ROT,SOG,COG,Heading,IMO,Callsign,Name,"
    "Ship type,Cargo type,Width,Length,Type of position fixing device,Draught,Destination,ETA,Data source type,A,B,C,D"
)
FIELDS = "{time},Class A,{mmsi},{lat},{lon},Under way using engine,,{sog},{cog},,Unknown,,{name},Cargo,,15,90,GPS,4.1,,,AIS,,,,"
# Made up for this test: a coaster and a ferry whose tracks meet north-east of Bornholm.
FIXES = [
    ("14/12/2021 09:10:00", 265111001, 55.4010, 14.6020, 6.5, 46.0, "NORDLYS"),
    ("14/12/2021 09:14:00", 265111001, 55.4060, 14.6110, 6.5, 46.0, "NORDLYS"),
    ("14/12/2021 09:10:30", 211222002, 55.4150, 14.6200, 8.8, 209.0, "HAVMAAGE"),
    ("14/12/2021 09:14:30", 211222002, 55.40602, 14.61104, 8.8, 209.0, "HAVMAAGE"),
]
LINES = [FIELDS.format(**dict(zip(("time", "mmsi", "lat", "lon", "sog", "cog", "name"), fix))) for fix in FIXES]


def angle_between(a, b):
    """Distance in nautical miles from the angle between the positions' unit vectors."""
    unit = []
    for lat, lon in (a, b):
        p, q = math.radians(lat), math.radians(lon)
        unit.append((math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)))
    return 2 * math.asin(math.dist(*unit) / 2) * 3440.065


def test_smoke_run(spark, tmp_path):
    src = tmp_path / "ais.csv"
    src.write_text("\n".join([HEADER, *LINES]) + "\n")
    typed = type_reports(read_report_csv(spark, str(src)))
    clean = cleaning.clean_reports(typed)
    assert clean.count() == 4
    cands = proximity.encounter_candidates(clean)
    assert cands.count() == 1
    best = encounters.closest_encounter(cands)
    named = encounters.classify_encounters(
        encounters.fill_vessel_names(best, tracks.dominant_name(tracks.name_counts(clean)))
    ).collect()[0]
    assert (named.mmsi_a, named.mmsi_b) == (211222002, 265111001)
    assert named.collision_time.strftime("%Y-%m-%d %H:%M:%S") == "2021-12-14 09:14:15"
    assert named.time_delta_seconds == 30
    assert math.isclose(named.collision_lat, 55.40601, abs_tol=1e-9)
    assert math.isclose(named.collision_lon, 14.61102, abs_tol=1e-9)
    apart = angle_between(FIXES[1][2:4], FIXES[3][2:4])
    assert math.isclose(named.distance_nm, apart, rel_tol=1e-6)
    assert math.isclose(named.distance_meters, apart * 1852, rel_tol=1e-6)
    assert named.likely_physical_collision
    assert (named.name_a, named.name_b) == ("HAVMAAGE", "NORDLYS")
    slice_ = tracks.trajectory_window(clean, best, 10)
    assert slice_.count() == 4

    out = tmp_path / "candidates"
    write_csv(encounters.top_encounters(cands, 100), str(out), single_file=True)
    back = spark.read.option("header", True).csv(str(out))
    assert back.count() == 1
    assert back.first()["time_a"].startswith("2021-12-14T09:14:30")
    summary = best.select("mmsi_a", "mmsi_b", F.struct(F.lit(100).alias("top_candidates")).alias("parameters"))
    write_summary_json(summary, str(tmp_path / "summary"))
    again = spark.read.json(str(tmp_path / "summary")).first()
    assert again["parameters"]["top_candidates"] == 100


def test_distance_equals_the_angle_between_unit_vectors(spark):
    pairs = [((55.2, 14.1), (55.3, 14.4)), ((0.0, 179.9), (0.1, -179.9)), ((-60.0, 10.0), (60.0, -120.0)), ((89.9, 0.0), (89.9, 180.0))]
    df = spark.createDataFrame([(*a, *b) for a, b in pairs], "a double, b double, c double, d double")
    got = [r.d for r in df.select(haversine_nm("a", "b", "c", "d").alias("d")).collect()]
    assert all(math.isclose(d, angle_between(a, b), rel_tol=1e-9) for d, (a, b) in zip(got, pairs, strict=True))


def test_whole_job_writes_its_outputs(spark, tmp_path):
    from wakeline.plans.encounter_job import run_encounter_job

    src = tmp_path / "in"
    src.mkdir()
    (src / "ais_20211214.csv").write_text("\n".join([HEADER, *LINES]) + "\n")
    out = tmp_path / "out"
    run_encounter_job(spark, str(src), str(out))
    summary = spark.read.json(str(out / "collision_result.json")).first()
    assert summary["collision_time"] == "2021-12-14 09:14:15"
    assert summary["clean_points_processed"] == 4 and summary["candidate_pairs_reported"] == 1
    assert summary["parameters"]["radius_nm"] == 50.0
    traj = spark.read.option("header", True).csv(str(out / "collision_trajectories_20min.csv")).collect()
    assert [r.mmsi for r in traj] == ["211222002", "211222002", "265111001", "265111001"]
    tracks_ = {r["mmsi"]: r for r in spark.read.json(str(out / "tracks")).collect()}
    assert tracks_[265111001]["label"] == "265111001 - NORDLYS" and len(tracks_[211222002]["path"]) == 2


def test_whole_job_without_candidates_writes_nothing(spark, tmp_path):
    from wakeline.plans.encounter_job import run_encounter_job

    src = tmp_path / "in"
    src.mkdir()
    (src / "ais_20211214.csv").write_text("\n".join([HEADER, *LINES[:2]]) + "\n")
    out = tmp_path / "out"
    run_encounter_job(spark, str(src), str(out))
    assert not out.exists()


def test_whole_job_parses_delivered_text_once(spark, tmp_path, monkeypatch):
    from wakeline.operators import cleaning
    from wakeline.plans.encounter_job import run_encounter_job

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "ais_20211214.csv").write_text("\n".join([HEADER, *LINES]) + "\n")
    judged, judge = [], cleaning.judge_jumps
    monkeypatch.setattr(cleaning, "judge_jumps", lambda passing, rules: judged.extend(passing.inputFiles()) or judge(passing, rules))
    run_encounter_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert judged and not any(f.endswith(".csv") for f in judged)
