"""Ready-made jobs over a folder of report tables, one function per job.

Each job takes a ``SparkSession`` and the folder holding ``ais_reports``,
``report_files`` and ``study_areas`` and returns a DataFrame; nothing is
collected. Jobs that read an intermediate result several times (clean
points on both sides of the proximity join, a top-k list) write it once as
a table under the session's shared checkpoint folder while the plan is
built. Jobs compose the operators with their default parameters:
the study area of 50 nm around 55.225 N, 14.245 E in December 2021,
encounters within 60 s and 0.25 nm.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.text import normal_name
from wakeline.functions.timecols import parse_report_time
from wakeline.operators import approx, areas, cleaning, collision_course, encounters, forecast, graph, instants, movement, places, proximity, quality, shared_ids, simplify, tracks
from wakeline.operators.cleaning import DEFAULT_RULES, CleaningRules
from wakeline.operators.proximity import DEFAULT_PROXIMITY, ProximityParams
from wakeline.plans import corrections, tables
from wakeline.sinks.writers import shared_folder, stored, write_csv
from wakeline.sources.catalog import ReportStore
from wakeline.sources.reports import as_long

TOP_K = 100
TRAJECTORY_MINUTES = 10


# ------------------------------------------------------------ shared steps


def _store(spark: SparkSession, base_dir: str) -> ReportStore:
    return ReportStore(spark, base_dir)


def clean_points(spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean points as a lazy plan, for jobs that read them once."""
    return cleaning.clean_reports(_store(spark, base_dir).moving_reports(), rules)


def shared_clean_points(spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean points written once, for jobs that read them several times.

    The fixes that pass the point rules are written first, since the jump rule
    reads them twice and raw text is costly to parse.
    """
    passing = stored(cleaning.apply_point_rules(_store(spark, base_dir).moving_reports(), rules))
    judged = cleaning.judge_jumps(passing, rules)
    return stored(judged.where("kept").select(*cleaning.CLEAN_COLUMNS))


def _result_file(df: DataFrame, name: str) -> str:
    """A new place for a result that is also written as a file or table of its own."""
    return f"{shared_folder(df)}/results/{uuid.uuid4().hex}/{name}"


def candidates(spark: SparkSession, base_dir: str, params: ProximityParams = DEFAULT_PROXIMITY) -> DataFrame:
    """Encounter candidates over the stored clean points."""
    return proximity.encounter_candidates(shared_clean_points(spark, base_dir), params)


def _top(spark: SparkSession, base_dir: str) -> DataFrame:
    return encounters.top_encounters(candidates(spark, base_dir), TOP_K)


def _dominant(points: DataFrame) -> DataFrame:
    return tracks.dominant_name(tracks.name_counts(points))


# ------------------------------------------------------------ the encounter job


def load_typed_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows typed into the twelve fields encounter work uses, plus ``file_name``."""
    return _store(spark, base_dir).typed_reports()


def clean_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean moving-vessel points inside the study circle and month, written as a table."""
    return shared_clean_points(spark, base_dir)


def clean_reports_short_gap_exempt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean points when fixes too close in time to judge are kept instead of dropped."""
    pts = clean_points(spark, base_dir, DEFAULT_RULES.with_area(keep_short_gaps=True))
    return pts.select(
        "event_time", "mmsi", "lat", "lon", "nav_status", "sog", "cog", "name", "ship_type",
        "distance_to_center_nm", "dt_hours", "segment_nm", "observed_speed_knots",
    )


def encounter_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of clean fixes of two vessels within 60 s and 0.25 nm."""
    return candidates(spark, base_dir)


def encounter_candidates_custom(spark: SparkSession, base_dir: str) -> DataFrame:
    """The proximity search with wide thresholds (180 s, 1 nm) on the default grid."""
    params = ProximityParams(max_time_delta_seconds=180, max_candidate_distance_nm=1.0)
    return candidates(spark, base_dir, params).select(
        "mmsi_a", "mmsi_b", "time_a", "time_b", "collision_time", "lat_a", "lon_a", "lat_b", "lon_b",
        "collision_lat", "collision_lon", "time_delta_seconds", "distance_nm",
    )


def top_encounters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 closest candidates, written to a new candidates file under the shared folder."""
    top = stored(_top(spark, base_dir))
    write_csv(top, _result_file(top, "collision_candidates.csv"), single_file=True, order=encounters.RANK_ORDER)
    return top


def closest_moving_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which two moving vessels came closest, using only time, id, position and speed checks."""
    typed = _store(spark, base_dir).moving_reports()
    r = DEFAULT_RULES
    pts = cleaning.filter_speed_range(
        cleaning.filter_valid_position(cleaning.filter_valid_mmsi(cleaning.filter_time_range(typed, r.start, r.end))),
        r.min_sog_knots,
        r.max_sog_knots,
    )
    moving = stored(pts.select(*proximity.POINT_COLUMNS))
    pairs = proximity.encounter_candidates(moving)
    best = pairs.orderBy("distance_nm", "time_delta_seconds", "mmsi_a", "mmsi_b", "time_a", "time_b").limit(1)
    return best.select("mmsi_a", "mmsi_b", "time_a", "time_b", "collision_time", "time_delta_seconds", "distance_nm")


def closest_encounter_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both vessels' clean fixes within ten minutes of the closest encounter, also written to a new trajectory file."""
    pts = shared_clean_points(spark, base_dir)
    closest = encounters.closest_encounter(proximity.encounter_candidates(pts))
    slice_ = tracks.trajectory_window(pts, closest, TRAJECTORY_MINUTES)
    slice_ = stored(slice_.select(*tracks.TRAJECTORY_COLUMNS))
    path = _result_file(slice_, f"collision_trajectories_{2 * TRAJECTORY_MINUTES}min.csv")
    write_csv(slice_, path, single_file=True, order=["mmsi", "event_time"])
    return slice_.orderBy("mmsi", "event_time")


def closest_encounter_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vessel of the closest encounter: ordered path, endpoints, legend label, encounter position."""
    pts = shared_clean_points(spark, base_dir)
    closest = stored(encounters.closest_encounter(proximity.encounter_candidates(pts)))
    summary = tracks.track_summary(tracks.trajectory_window(pts, closest, TRAJECTORY_MINUTES), closest)
    return summary.drop("mmsi_a", "mmsi_b", "collision_time")


def top_encounter_trajectories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both vessels' clean fixes around each of the 100 closest encounters."""
    pts = shared_clean_points(spark, base_dir)
    top = encounters.top_encounters(proximity.encounter_candidates(pts), TOP_K)
    return tracks.trajectory_window(pts, top, TRAJECTORY_MINUTES)


def top_encounter_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map data for each of the 100 closest encounters, per vessel."""
    pts = shared_clean_points(spark, base_dir)
    top = stored(encounters.top_encounters(proximity.encounter_candidates(pts), TOP_K))
    key = ["mmsi_a", "mmsi_b", "collision_time"]
    first = top.groupBy(*key).agg(encounters.first_ranked(top, ["collision_lat", "collision_lon"]).alias("f")).select(
        *key, F.col("f.collision_lat").alias("collision_lat"), F.col("f.collision_lon").alias("collision_lon")
    )
    return tracks.track_summary(tracks.trajectory_window(pts, top, TRAJECTORY_MINUTES), first)


def encounter_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole encounter job as one summary row: the closest pair, named and classified, with run counts.

    Empty when no candidate exists.
    """
    from wakeline.plans.encounter_job import encounter_summary

    pts = shared_clean_points(spark, base_dir)
    return encounter_summary(pts, proximity.encounter_candidates(pts), TOP_K, encounters.PHYSICAL_COLLISION_NM, _parameters())


def _parameters() -> dict:
    r, p = DEFAULT_RULES, DEFAULT_PROXIMITY
    return {
        "start": r.start, "end": r.end, "radius_nm": r.radius_nm,
        "min_sog_knots": r.min_sog_knots, "max_sog_knots": r.max_sog_knots,
        "max_jump_speed_knots": r.max_jump_speed_knots, "min_jump_dt_seconds": r.min_jump_dt_seconds,
        "time_bucket_seconds": p.time_bucket_seconds, "max_time_delta_seconds": p.max_time_delta_seconds,
        "grid_degrees": p.grid_degrees, "max_candidate_distance_nm": p.max_candidate_distance_nm,
        "physical_collision_distance_nm": encounters.PHYSICAL_COLLISION_NM,
        "trajectory_minutes": TRAJECTORY_MINUTES, "top_candidates": TOP_K,
    }


# --------------------------------------------------------------- cleaning audit


def cleaning_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows left after each cleaning stage."""
    return cleaning.cleaning_funnel(_store(spark, base_dir).typed_reports())


def report_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw report that does not become a clean point, with the first rule it failed, from a new quarantine table."""
    raw = _store(spark, base_dir).raw_reports()
    quarantine = _result_file(raw, "rejections")
    tables.quarantine_rejections(raw, quarantine)
    return spark.read.parquet(quarantine).select(*cleaning.REJECTION_RAW_FIELDS, "reason")


def fix_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixes passing the point rules with their predecessor, gap, speed and jump verdict."""
    seg = cleaning.fix_segments(_store(spark, base_dir).moving_reports())
    return seg.select(
        "mmsi", "event_time", "lat", "lon", "sog", "prev_time", "prev_lat", "prev_lon", "dt_seconds",
        "segment_nm", "observed_speed_knots", "kept",
    )


def jump_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixes removed by the jump rule, with the reason."""
    return cleaning.jump_outliers(cleaning.fix_segments(_store(spark, base_dir).moving_reports()))


def implausible_jump_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vessel id: how often consecutive fixes imply impossible speed."""
    return quality.implausible_jump_rates(cleaning.fix_segments(_store(spark, base_dir).moving_reports()))


# ------------------------------------------------------------- names and tracks


def vessel_name_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each vessel reported each non-empty name among its clean points."""
    return tracks.name_counts(clean_points(spark, base_dir))


def vessel_dominant_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """One display name per vessel: its most reported non-empty name, ties to the lowest."""
    return _dominant(clean_points(spark, base_dir))


def named_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate with display names, distance in metres and the physical-collision flag."""
    pts = shared_clean_points(spark, base_dir)
    return encounters.named_candidates(proximity.encounter_candidates(pts), _dominant(pts))


def physical_collision_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vessel pair flagged as a likely physical collision, with its closest flagged fixes."""
    pts = shared_clean_points(spark, base_dir)
    return encounters.physical_collision_pairs(proximity.encounter_candidates(pts), _dominant(pts))


def space_time_cell_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixes and vessels per proximity-join cell, to find the hot cells that drive join cost."""
    return tracks.space_time_cell_load(clean_points(spark, base_dir))


def traffic_density_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily distinct vessels and fixes per 0.02-degree cell."""
    return tracks.density_grid(clean_points(spark, base_dir)).select("day", "lat_cell", "lon_cell", "vessels", "fixes")


def vessel_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vessel and UTC day: fixes, distance sailed, speeds and time span."""
    return tracks.vessel_daily_activity(shared_clean_points(spark, base_dir))


def vessel_last_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vessel's latest clean position."""
    return tracks.last_positions(clean_points(spark, base_dir))


def vessel_track_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vessel's clean track per UTC day as one ordered line."""
    return tracks.vessel_track_lines(clean_points(spark, base_dir))


def vessel_track_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vessel's clean track per UTC day in ordered pieces of 200 points, written as a table."""
    return stored(tracks.vessel_track_pieces(shared_clean_points(spark, base_dir)))


def simplified_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The few fixes that describe every clean track within 0.05 nm."""
    return simplify.simplified_tracks(shared_clean_points(spark, base_dir))


def position_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vessel's position in ten minutes, for fixes from 25 December on, learned from those before."""
    return forecast.position_forecast(shared_clean_points(spark, base_dir))


def reporting_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods over 30 minutes when a vessel's clean track is silent, with the distance moved."""
    return tracks.reporting_gaps(shared_clean_points(spark, base_dir))


def track_resample_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean tracks resampled to one interpolated position per whole minute."""
    return tracks.track_resample_minute(shared_clean_points(spark, base_dir))


def _fixes_at_any_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid fixes in the study month with a usable speed, moving or not."""
    typed = _store(spark, base_dir).moving_reports()
    r = DEFAULT_RULES
    return areas.valid_fixes(cleaning.filter_time_range(typed, r.start, r.end)).where(
        F.col("sog").isNotNull() & (F.col("sog") < 102.3)
    )


def stationary_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where and how long vessels stay still, from valid fixes in the study month."""
    return tracks.stationary_periods(stored(_fixes_at_any_speed(spark, base_dir).select("mmsi", "event_time", "lat", "lon", "sog")))


def _stops(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stationary periods by their median position, and the cells of the places they make up."""
    fixes = stored(_fixes_at_any_speed(spark, base_dir).select("mmsi", "event_time", "lat", "lon", "sog"))
    stops = stored(places.with_cell(tracks.stops(fixes)))
    return stops, stored(places.place_cells(stops))


def stop_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harbours and anchorages in use, found from where at least two vessels lay still."""
    return places.stop_places(*_stops(spark, base_dir))


def port_voyages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vessel's voyages from one harbour or anchorage to the next, with its reports under way."""
    moving = _store(spark, base_dir).moving_reports().where(
        cleaning.valid_position() & F.col("event_time").isNotNull() & F.col("sog").between(1.0, 55.0)
    )
    return places.port_voyages(*_stops(spark, base_dir), stored(moving.select("mmsi", "event_time")))


def voyage_declarations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared destinations and arrival times compared with where and when vessels arrived."""
    raw = _store(spark, base_dir).raw_reports().where("eta IS NOT NULL AND destination IS NOT NULL")
    declared = raw.select(
        as_long("mmsi").alias("mmsi"), parse_report_time("ts").alias("event_time"),
        parse_report_time("eta").alias("eta"), normal_name(F.trim("destination")).alias("destination"),
    )
    complete = declared.where("mmsi IS NOT NULL AND event_time IS NOT NULL AND eta IS NOT NULL AND destination != ''")
    return places.voyage_declarations(port_voyages(spark, base_dir), complete)


def meetings_at_rest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vessels that lay still within 0.25 nm of each other for half an hour or more."""
    fixes = stored(_fixes_at_any_speed(spark, base_dir).select("mmsi", "event_time", "lat", "lon", "sog"))
    return places.meetings_at_rest(stored(places.with_cell(tracks.stops(fixes)))).select(
        "mmsi_a", "mmsi_b", "start_time", "end_time", "lat", "lon", "distance_nm", "other_vessels"
    )


def dark_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silences of over 30 minutes that began under way, with others' reports heard meanwhile at the last position."""
    return places.dark_periods(_store(spark, base_dir).located_reports())


def reporting_interval_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vessel: reports, distinct seconds and min / median / max reporting interval."""
    typed = _store(spark, base_dir).typed_reports()
    fixes = typed.where(F.col("event_time").isNotNull() & cleaning.valid_mmsi())
    return tracks.reporting_interval_stats(stored(fixes.select("mmsi", "event_time")))


# ---------------------------------------------------------- encounter analytics


def vessel_pair_encounters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates collapsed to vessel pairs: count, closest distance, when, and the span."""
    return encounters.vessel_pair_encounters(candidates(spark, base_dir))


def encounter_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vessel pair's closest encounter, checked: both moving before and after, approaching, and no impossible jump."""
    pts = shared_clean_points(spark, base_dir)
    closest = stored(instants.closest_per_pair(proximity.encounter_candidates(pts)))
    named = encounters.fill_vessel_names(closest, _dominant(pts))
    return instants.verify_encounters(named, pts).select(
        "mmsi_a", "mmsi_b", "name_a", "name_b", "collision_time", "time_delta_seconds", "distance_nm",
        "moving_before", "moving_after", "approaching", "no_jump", "verified",
    )


def encounter_aftermath(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each vessel slowed, stopped or fell silent after its closest encounter with another."""
    closest = stored(instants.closest_per_pair(candidates(spark, base_dir)))
    vessels = stored(instants.vessel_sides(closest).select("mmsi").distinct())  # so that its size is known when reports meet it
    reports = _store(spark, base_dir).typed_reports().where("event_time IS NOT NULL").select("mmsi", "event_time", "sog")
    return instants.encounter_aftermath(closest, stored(reports.join(vessels, "mmsi", "left_semi")))


def give_way_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which vessel of each pair's closest encounter had to give way, and whether it turned or slowed before."""
    pts = shared_clean_points(spark, base_dir)
    closest = stored(instants.closest_per_pair(proximity.encounter_candidates(pts)))
    return instants.give_way_check(closest, pts)


def early_collision_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vessels on collision course within ten minutes, minute by minute, and whether they did meet."""
    pts = shared_clean_points(spark, base_dir)
    warnings = collision_course.collision_warnings(stored(collision_course.positions_at_minutes(pts)))
    return collision_course.with_outcome(warnings, proximity.encounter_candidates(pts))


def closest_encounter_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The closest encounter of each UTC day with that day's candidate and pair counts."""
    return encounters.closest_encounter_per_day(candidates(spark, base_dir))


def encounter_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encounter episodes per vessel pair."""
    return encounters.encounter_episodes(candidates(spark, base_dir))


def vessel_encounter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vessel: how many others it came close to, in how many candidates, how close."""
    return encounters.vessel_encounter_counts(candidates(spark, base_dir))


def encounter_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate counts per 0.02-degree cell of the encounter position."""
    return encounters.encounter_hotspots(candidates(spark, base_dir))


def interpolated_closest_approach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vessel pair's closest approach with both tracks compared at the same seconds."""
    pts = shared_clean_points(spark, base_dir)
    pairs = encounters.vessel_pair_encounters(proximity.encounter_candidates(pts))
    return tracks.interpolated_closest_approach(pts, pairs)


def encounter_type_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vessel pair's closest encounter labelled head-on, overtaking or crossing."""
    return encounters.encounter_type_classification(candidates(spark, base_dir))


def cpa_tcpa_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per candidate: predicted closest point of approach and time to it from speed and course."""
    return encounters.cpa_tcpa_projection(candidates(spark, base_dir))


def encounters_by_ship_type_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vessel pairs broken down by the combination of the two vessels' usual ship types."""
    pts = shared_clean_points(spark, base_dir)
    pairs = encounters.vessel_pair_encounters(proximity.encounter_candidates(pts))
    types = tracks.most_frequent(pts, "mmsi", "ship_type")
    return encounters.encounters_by_ship_type_pair(pairs, types)


def encounter_graph_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vessels grouped into clusters linked by chains of encounters."""
    return graph.connected_components(graph.encounter_edges(candidates(spark, base_dir)))


def encounter_graph_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centrality of each vessel in the encounter network."""
    return graph.pagerank(graph.encounter_edges(candidates(spark, base_dir)))


# ------------------------------------------------------------------ study areas


def study_area_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid fixes inside every study area's circle and period, once per area."""
    store = _store(spark, base_dir)
    return areas.study_area_points(store.located_reports(), store.study_areas())


def _area_clean_and_candidates(spark: SparkSession, base_dir: str):
    store = _store(spark, base_dir)
    clean = stored(areas.area_clean_points(store.moving_reports(), store.study_areas()))
    return store, clean, areas.area_candidates(clean)


def closest_encounter_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole encounter search per study area; each area's closest encounter and counts."""
    _, clean, cands = _area_clean_and_candidates(spark, base_dir)
    return areas.closest_encounter_per_area(clean, cands)


def encounters_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encounter load per study area, zeros for areas without fixes."""
    store, clean, cands = _area_clean_and_candidates(spark, base_dir)
    return areas.encounters_per_area(store.study_areas(), clean, cands)


def area_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits of vessels to study areas: enter and exit times and fixes."""
    store = _store(spark, base_dir)
    fixes = areas.valid_fixes(store.located_reports()).select("mmsi", "event_time", "lat", "lon")
    return areas.area_visits(stored(fixes), store.study_areas())


# ------------------------------------------------------------------ feed quality


def invalid_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, unreadable and 'not available' values per raw field."""
    return quality.invalid_value_profile(_store(spark, base_dir).raw_reports())


def mmsi_class_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transmitter ids classified by number format, with report counts."""
    return quality.mmsi_class_profile(_store(spark, base_dir).raw_reports())


def repeated_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixes received more than once: copies, files and distinct variants."""
    return quality.repeated_fixes(_store(spark, base_dir).typed_reports())


def same_second_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vessel id at several positions in the same second, with the largest separation."""
    return quality.same_second_conflicts(_store(spark, base_dir).typed_reports())


def name_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vessels reporting more than one genuinely different name after normalisation."""
    return quality.name_changes(_store(spark, base_dir).typed_reports())


def vessel_static_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned history of each vessel's static identity (name, call sign, type)."""
    return quality.vessel_static_history(quality.static_identities(_store(spark, base_dir).raw_reports()))


def vessel_static_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One descriptive row per vessel id: usual name, type, call sign, size, first and last seen."""
    typed = _store(spark, base_dir).typed_reports(keep_raw=["callsign"]).withColumnRenamed("raw_callsign", "callsign")
    return quality.vessel_static_profile(typed)


def file_ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file (and per file missing from the manifest): rows and problem counts."""
    store = _store(spark, base_dir)
    return stored(quality.file_ingest_audit(store.typed_reports(), store.report_files()))


def receiver_daily_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receiving station and UTC day of fix time: rows, vessels, late rows and files."""
    store = _store(spark, base_dir)
    return quality.receiver_daily_coverage(store.typed_reports(), store.report_files())


def redelivery_encounter_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which vessel pairs' encounters vanish, appear or change once redelivered files replace their originals."""
    store = _store(spark, base_dir)
    return corrections.encounter_corrections(store.moving_reports(), store.report_files())


def shared_id_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixes of every shared id, each assigned to one of the craft that use it."""
    typed = _store(spark, base_dir).moving_reports()
    return shared_ids.shared_id_tracks(stored(areas.valid_fixes(typed).select(*shared_ids.FIX_COLUMNS)))


def redelivery_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each redelivered file compared with its original as multisets of rows."""
    store = _store(spark, base_dir)
    return quality.redelivery_diff(store.raw_reports(), store.report_files())


# ------------------------------------------------------------- approximations


def approx_distinct_vessels_per_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct vessels and exact fixes per 0.1-degree cell and day."""
    return approx.approx_distinct_vessels_per_cell(clean_points(spark, base_dir))


def approx_speed_quantiles_by_ship_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate speed percentiles per ship type."""
    return approx.approx_speed_quantiles(clean_points(spark, base_dir))


def approx_busiest_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty busiest 0.02-degree cells by clean fixes."""
    return approx.busiest_cells(clean_points(spark, base_dir))


def approx_candidate_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total candidates and estimated distinct vessel pairs without materialising the candidates."""
    return approx.approx_candidate_total(candidates(spark, base_dir))


def speed_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean fixes faster than their ship type's approximate 99th speed percentile."""
    return approx.speed_anomalies(shared_clean_points(spark, base_dir))


# ------------------------------------------------------------ movement patterns


def convoy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vessels sailing within 0.5 nm of each other for at least 30 minutes, grouped."""
    resampled = stored(tracks.track_resample_minute(shared_clean_points(spark, base_dir)))
    runs = movement.sustained_pair_runs(movement.together_minutes(resampled))
    return movement.convoy_groups(stored(runs))


def traffic_lane_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main traffic lanes: clean fixes clustered on position and course."""
    lanes, _ = movement.traffic_lane_clusters(shared_clean_points(spark, base_dir))
    return lanes


def ship_type_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted ship type for vessels reporting none, Undefined or Other."""
    typed = _store(spark, base_dir).typed_reports()
    fixes = typed.where(F.col("event_time").isNotNull() & cleaning.valid_mmsi())
    predictions, _ = movement.ship_type_inference(stored(movement.vessel_behaviour(fixes)))
    return predictions
