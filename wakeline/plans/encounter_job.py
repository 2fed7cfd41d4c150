"""The closest-encounter job: delivered report files in, candidate list, trajectory slice and summary out.

Run it with ``python -m wakeline.plans.encounter_job --input <files>
--output-dir <dir>`` (or ``spark-submit --py-files wakeline.zip
wakeline/plans/encounter_job.py ...`` on a cluster), or call
:func:`run_encounter_job` from a session you own. It writes:

* ``collision_candidates.csv``: the ``top_candidates`` closest pairs of fixes (headed CSV);
* ``collision_trajectories_20min.csv``: both vessels' clean fixes within
  ``trajectory_minutes`` of the closest encounter, ordered by vessel and time
  (headed CSV; the name says twice the minutes);
* ``tracks``: the map data for that slice, one row per vessel (JSON);
* ``collision_result.json``: one JSON row with the closest pair, its names,
  position, distance, physical-collision flag, run counts and the parameters.

Each is a folder with one part file. With no candidate at all nothing is
written; the job does not fail.
"""

from __future__ import annotations

import argparse
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import cleaning, encounters, proximity, tracks
from wakeline.operators.cleaning import CleaningRules
from wakeline.operators.proximity import ProximityParams
from wakeline.sinks.writers import read_csv, stored, write_csv, write_summary_json, write_table
from wakeline.sources.reports import read_report_csv, read_report_table, type_reports


def encounter_summary(
    clean: DataFrame,
    candidates: DataFrame,
    top_k: int,
    threshold_nm: float,
    parameters: dict,
) -> DataFrame:
    """One row describing the closest encounter, or no row when there is none.

    The top list (at most ``top_k`` rows) is written once, so the candidate
    join runs once for both the count and the closest pair.
    """
    top = stored(encounters.top_encounters(candidates, top_k))
    closest = encounters.closest_encounter(top)
    vessels = closest.select(F.explode(F.array("mmsi_a", "mmsi_b")).alias("mmsi"))
    dominant = tracks.dominant_name(tracks.name_counts(clean, vessels))
    named = encounters.classify_encounters(encounters.fill_vessel_names(closest, dominant), threshold_nm)
    params = F.struct(*[F.lit(v).alias(k) for k, v in parameters.items()])
    return named.select(
        "mmsi_a", "name_a", "mmsi_b", "name_b",
        F.date_format(F.to_utc_timestamp("collision_time", F.current_timezone()), "yyyy-MM-dd HH:mm:ss").alias("collision_time"),
        F.col("collision_lat").alias("collision_latitude"),
        F.col("collision_lon").alias("collision_longitude"),
        "distance_nm", "distance_meters", "time_delta_seconds", "likely_physical_collision",
        clean.agg(F.count(F.lit(1))).scalar().alias("clean_points_processed"),
        top.agg(F.count(F.lit(1))).scalar().alias("candidate_pairs_reported"),
        params.alias("parameters"),
    )


def run_encounter_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    input_format: str = "csv",
    rules: CleaningRules = cleaning.DEFAULT_RULES,
    params: ProximityParams = proximity.DEFAULT_PROXIMITY,
    physical_collision_distance_nm: float = encounters.PHYSICAL_COLLISION_NM,
    trajectory_minutes: int = 10,
    top_candidates: int = 100,
    clean_points_dir: str | None = None,
    multi_line: bool = False,
) -> bool:
    """Run the whole job and write its four outputs under ``output_dir``; False if there was no encounter to write.

    ``multi_line`` reads CSV whose texts hold line breaks; each file is then read by one task.

    Fixes that pass the point rules are written first, so delivered text is parsed
    once. Clean points are written once (to ``clean_points_dir`` when given, else
    under the session's checkpoint folder) and every later stage reads them.
    """
    raw = read_report_csv(spark, input_path, multi_line) if input_format == "csv" else read_report_table(spark, input_path)
    passing = stored(cleaning.apply_point_rules(type_reports(raw), rules))
    clean = cleaning.judge_jumps(passing, rules).where("kept").select(*cleaning.CLEAN_COLUMNS)
    if clean_points_dir:
        write_table(clean, clean_points_dir)
        clean = spark.read.parquet(clean_points_dir)
    else:
        clean = stored(clean)
    candidates = proximity.encounter_candidates(clean, params)
    top = stored(encounters.top_encounters(candidates, top_candidates))
    if top.isEmpty():
        return False
    out = output_dir.rstrip("/")
    write_csv(top, f"{out}/collision_candidates.csv", single_file=True, order=encounters.RANK_ORDER)

    closest = encounters.closest_encounter(top)
    slice_ = tracks.trajectory_window(clean, closest, trajectory_minutes)
    trajectories = f"{out}/collision_trajectories_{2 * trajectory_minutes}min.csv"
    write_csv(slice_.select(*tracks.TRAJECTORY_COLUMNS), trajectories, single_file=True, order=["mmsi", "event_time"])
    tracks.track_summary(slice_, closest).drop("mmsi_a", "mmsi_b", "collision_time").coalesce(1).write.mode("overwrite").json(
        f"{out}/tracks"
    )

    parameters = {
        **{k: v for k, v in asdict(rules).items() if k not in ("excluded_statuses", "chunk_seconds")},
        **{k: v for k, v in asdict(params).items() if k != "salt"},
        "physical_collision_distance_nm": physical_collision_distance_nm,
        "trajectory_minutes": trajectory_minutes,
        "top_candidates": top_candidates,
    }
    summary = encounter_summary(clean, top, top_candidates, physical_collision_distance_nm, parameters)
    write_summary_json(summary, f"{out}/collision_result.json")
    return True


def result_files(spark: SparkSession, output_dir: str, trajectory_minutes: int = 10) -> DataFrame:
    """What a run of the job wrote: ``file``, ``records`` and ``fields`` in file order. Call it only after a run with candidates."""
    out, found = output_dir.rstrip("/"), []
    for name in ("collision_candidates.csv", f"collision_trajectories_{2 * trajectory_minutes}min.csv"):
        table = read_csv(spark, f"{out}/{name}")
        found.append(table.agg(F.count("*").alias("records")).select(F.lit(name).alias("file"), "records", F.array(*map(F.lit, table.columns)).alias("fields")))
    name = "collision_result.json"
    summary = spark.read.text(f"{out}/{name}")
    found.append(summary.select(F.lit(name), F.lit(1).cast("long"), F.json_object_keys("value")))
    return found[0].union(found[1]).union(found[2])


def main(argv: list[str] | None = None) -> None:
    d, p = cleaning.DEFAULT_RULES, proximity.DEFAULT_PROXIMITY
    ap = argparse.ArgumentParser(description="Find the closest encounter of moving vessels in position reports.")
    ap.add_argument("--input", required=True, help="CSV files (glob or folder) in the delivery format, or a Parquet table")
    ap.add_argument("--input-format", default="csv", choices=["csv", "parquet"])
    ap.add_argument("--output-dir", required=True)
    ap.add_argument("--start", default=d.start)
    ap.add_argument("--end", default=d.end)
    ap.add_argument("--center-lat", type=float, default=d.center_lat)
    ap.add_argument("--center-lon", type=float, default=d.center_lon)
    ap.add_argument("--radius-nm", type=float, default=d.radius_nm)
    ap.add_argument("--min-sog-knots", type=float, default=d.min_sog_knots)
    ap.add_argument("--max-sog-knots", type=float, default=d.max_sog_knots)
    ap.add_argument("--max-jump-speed-knots", type=float, default=d.max_jump_speed_knots)
    ap.add_argument("--min-jump-dt-seconds", type=float, default=d.min_jump_dt_seconds)
    ap.add_argument("--keep-short-gaps", action="store_true")
    ap.add_argument("--time-bucket-seconds", type=int, default=p.time_bucket_seconds)
    ap.add_argument("--max-time-delta-seconds", type=int, default=p.max_time_delta_seconds)
    ap.add_argument("--grid-degrees", type=float, default=p.grid_degrees)
    ap.add_argument("--max-candidate-distance-nm", type=float, default=p.max_candidate_distance_nm)
    ap.add_argument("--physical-collision-distance-nm", type=float, default=encounters.PHYSICAL_COLLISION_NM)
    ap.add_argument("--trajectory-minutes", type=int, default=10)
    ap.add_argument("--top-candidates", type=int, default=100)
    ap.add_argument("--clean-points-dir", default=None)
    a = ap.parse_args(argv)
    spark = SparkSession.builder.appName("closest-encounter").getOrCreate()
    if spark.sparkContext.getCheckpointDir() is None and not spark.conf.get("spark.checkpoint.dir", None):
        # Intermediate tables go next to the outputs unless the cluster names a shared folder.
        spark.sparkContext.setCheckpointDir(f"{a.output_dir.rstrip('/')}/_work")
    rules = CleaningRules(
        start=a.start, end=a.end, center_lat=a.center_lat, center_lon=a.center_lon, radius_nm=a.radius_nm,
        min_sog_knots=a.min_sog_knots, max_sog_knots=a.max_sog_knots, max_jump_speed_knots=a.max_jump_speed_knots,
        min_jump_dt_seconds=a.min_jump_dt_seconds, keep_short_gaps=a.keep_short_gaps,
    )
    params = ProximityParams(
        max_time_delta_seconds=a.max_time_delta_seconds, max_candidate_distance_nm=a.max_candidate_distance_nm,
        time_bucket_seconds=a.time_bucket_seconds, grid_degrees=a.grid_degrees,
    )
    run_encounter_job(
        spark, a.input, a.output_dir, a.input_format, rules, params, a.physical_collision_distance_nm,
        a.trajectory_minutes, a.top_candidates, a.clean_points_dir,
    )


if __name__ == "__main__":
    main()
