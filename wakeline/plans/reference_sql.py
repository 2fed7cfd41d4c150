"""Reference SQL for DuckDB, stating what several jobs return in the plainest way.

Each constant is a complete query over the views ``ais_reports``,
``report_files`` and ``study_areas`` and is named after the job whose
result it states. They are written independently of the Spark plans: no
grid, no chunking, a plain range self-join for encounters, whole-vessel
windows. Tests compare each job with its statement. Times are naive UTC
timestamps; epoch seconds come from ``date_diff`` against 1970-01-01.
"""

from __future__ import annotations


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine distance in nm (Earth radius 3440.065 nm) as SQL text."""
    return (
        f"(3440.065 * 2.0 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2.0), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2.0), 2)))))"
    )


def _epoch(ts: str) -> str:
    return f"date_diff('second', TIMESTAMP '1970-01-01 00:00:00', {ts})"


TYPED_CTE = """typed AS (
  SELECT
    CASE WHEN regexp_full_match(ts, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(ts, '%d/%m/%Y %H:%M:%S') END AS event_time,
    mobile_type,
    CASE WHEN regexp_full_match(trim(mmsi), '[+-]?[0-9]+') THEN TRY_CAST(trim(mmsi) AS BIGINT) END AS mmsi,
    TRY_CAST(latitude AS DOUBLE) AS lat,
    TRY_CAST(longitude AS DOUBLE) AS lon,
    lower(coalesce(nav_status, '')) AS nav_status,
    TRY_CAST(sog AS DOUBLE) AS sog,
    TRY_CAST(cog AS DOUBLE) AS cog,
    trim(coalesce(name, ''), ' ') AS name,
    ship_type,
    TRY_CAST(length AS DOUBLE) AS length_m,
    TRY_CAST(width AS DOUBLE) AS width_m,
    file_name
  FROM ais_reports
)"""

POINT_RULES = """event_time >= TIMESTAMP '2021-12-01 00:00:00' AND event_time < TIMESTAMP '2022-01-01 00:00:00'
    AND mmsi BETWEEN 100000000 AND 999999999
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    AND sog IS NOT NULL AND NOT isnan(sog) AND sog BETWEEN 1 AND 55
    AND NOT regexp_matches(nav_status, 'anchor|moored|aground|not defined|reserved')"""

SEGMENTS_CTE = f"""passing AS (
  SELECT *, {_hav('lat', 'lon', '55.225', '14.245')} AS distance_to_center_nm
  FROM typed WHERE {POINT_RULES}
), inside AS (
  SELECT * FROM passing WHERE distance_to_center_nm <= 50.0
), lagged AS (
  SELECT *,
    lag(event_time) OVER w AS prev_time, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
  FROM inside
  WINDOW w AS (PARTITION BY mmsi ORDER BY event_time, lat, lon, sog, cog NULLS FIRST, name,
                nav_status, mobile_type NULLS FIRST, ship_type NULLS FIRST, length_m NULLS FIRST, width_m NULLS FIRST)
), segments AS (
  SELECT *,
    date_diff('second', prev_time, event_time) AS dt_seconds,
    date_diff('second', prev_time, event_time) / 3600.0 AS dt_hours,
    CASE WHEN prev_time IS NOT NULL THEN {_hav('lat', 'lon', 'prev_lat', 'prev_lon')} END AS segment_nm
  FROM lagged
), judged AS (
  SELECT *,
    CASE WHEN dt_seconds <> 0 THEN segment_nm / dt_hours END AS observed_speed_knots,
    (prev_time IS NULL OR dt_seconds <= 0
      OR coalesce(dt_seconds >= 30 AND segment_nm / dt_hours <= 65.0, false)) AS kept
  FROM segments
)"""

CLEAN_CTE = """clean AS (
  SELECT event_time, mobile_type, mmsi, lat, lon, nav_status, sog, cog, name, ship_type, length_m, width_m,
         distance_to_center_nm, dt_hours, segment_nm, observed_speed_knots
  FROM judged WHERE kept
)"""

CANDIDATES_CTE = f"""candidates AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.name AS name_a, b.name AS name_b,
    a.event_time AS time_a, b.event_time AS time_b,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(({_epoch('a.event_time')} + {_epoch('b.event_time')}) / 2) AS BIGINT)) AS collision_time,
    a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
    (a.lat + b.lat) / 2.0 AS collision_lat, (a.lon + b.lon) / 2.0 AS collision_lon,
    a.sog AS sog_a, b.sog AS sog_b, a.cog AS cog_a, b.cog AS cog_b,
    a.length_m AS length_m_a, b.length_m AS length_m_b,
    abs(date_diff('second', a.event_time, b.event_time)) AS time_delta_seconds,
    {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_nm
  FROM clean a JOIN clean b
    ON a.mmsi < b.mmsi
   AND b.event_time BETWEEN a.event_time - INTERVAL 60 SECOND AND a.event_time + INTERVAL 60 SECOND
  WHERE {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 0.25
)"""

RANK = (
    "distance_nm, time_delta_seconds, mmsi_a, mmsi_b, time_a, time_b, name_a, name_b, collision_time, "
    "lat_a, lon_a, lat_b, lon_b, collision_lat, collision_lon, sog_a NULLS FIRST, sog_b NULLS FIRST, "
    "cog_a NULLS FIRST, cog_b NULLS FIRST, length_m_a NULLS FIRST, length_m_b NULLS FIRST"
)

_CLEAN_WITH = f"WITH {TYPED_CTE}, {SEGMENTS_CTE}, {CLEAN_CTE}"
_CAND_WITH = f"{_CLEAN_WITH}, {CANDIDATES_CTE}"

LOAD_TYPED_REPORTS = f"WITH {TYPED_CTE} SELECT * FROM typed"

CLEAN_REPORTS = f"{_CLEAN_WITH} SELECT * FROM clean"

CLEAN_REPORTS_SHORT_GAP_EXEMPT = f"""WITH {TYPED_CTE}, {SEGMENTS_CTE}
SELECT event_time, mmsi, lat, lon, nav_status, sog, cog, name, ship_type,
       distance_to_center_nm, dt_hours, segment_nm, observed_speed_knots
FROM judged
WHERE prev_time IS NULL OR dt_seconds <= 0 OR dt_seconds < 30 OR observed_speed_knots <= 65.0"""

FIX_SEGMENTS = f"""WITH {TYPED_CTE}, {SEGMENTS_CTE}
SELECT mmsi, event_time, lat, lon, sog, prev_time, prev_lat, prev_lon, dt_seconds, segment_nm,
       observed_speed_knots, kept
FROM judged"""

JUMP_OUTLIERS = f"""WITH {TYPED_CTE}, {SEGMENTS_CTE}
SELECT mmsi, event_time, lat, lon, prev_time, prev_lat, prev_lon, dt_seconds, observed_speed_knots,
       CASE WHEN dt_seconds > 0 AND dt_seconds < 30 THEN 'short_gap' ELSE 'too_fast' END AS reason
FROM judged WHERE NOT kept"""

IMPLAUSIBLE_JUMP_RATES = f"""WITH {TYPED_CTE}, {SEGMENTS_CTE}
SELECT mmsi, count(*) AS fixes,
  count(*) FILTER (WHERE dt_seconds > 0 AND observed_speed_knots > 65.0) AS too_fast,
  count(*) FILTER (WHERE dt_seconds > 0 AND dt_seconds < 30) AS short_gap,
  (count(*) FILTER (WHERE dt_seconds > 0 AND observed_speed_knots > 65.0)) / count(*) AS too_fast_share,
  max(observed_speed_knots) AS max_speed_knots
FROM judged GROUP BY mmsi"""

CLEANING_FUNNEL = f"""WITH {TYPED_CTE}, {SEGMENTS_CTE}, {CLEAN_CTE},
s AS (SELECT * FROM typed),
t AS (SELECT * FROM s WHERE event_time >= TIMESTAMP '2021-12-01 00:00:00' AND event_time < TIMESTAMP '2022-01-01 00:00:00'),
m AS (SELECT * FROM t WHERE mmsi BETWEEN 100000000 AND 999999999),
p AS (SELECT * FROM m WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
b AS (SELECT * FROM p WHERE lat BETWEEN 55.225 - 50.0 / 60.0 AND 55.225 + 50.0 / 60.0
        AND lon BETWEEN 14.245 - 50.0 / (60.0 * cos(radians(55.225))) AND 14.245 + 50.0 / (60.0 * cos(radians(55.225)))),
r AS (SELECT * FROM b WHERE {_hav('lat', 'lon', '55.225', '14.245')} <= 50.0),
v AS (SELECT * FROM r WHERE sog IS NOT NULL AND NOT isnan(sog) AND sog BETWEEN 1 AND 55),
st AS (SELECT * FROM v WHERE NOT regexp_matches(nav_status, 'anchor|moored|aground|not defined|reserved'))
SELECT * FROM (VALUES
  (1, 'raw', (SELECT count(*) FROM s)), (2, 'time', (SELECT count(*) FROM t)),
  (3, 'mmsi', (SELECT count(*) FROM m)), (4, 'position', (SELECT count(*) FROM p)),
  (5, 'box', (SELECT count(*) FROM b)), (6, 'radius', (SELECT count(*) FROM r)),
  (7, 'speed', (SELECT count(*) FROM v)), (8, 'status', (SELECT count(*) FROM st)),
  (9, 'jump', (SELECT count(*) FROM clean))) AS f(stage_order, stage, rows_after)"""

ENCOUNTER_CANDIDATES = f"{_CAND_WITH} SELECT * FROM candidates"

ENCOUNTER_CANDIDATES_CUSTOM = (
    ENCOUNTER_CANDIDATES.replace("INTERVAL 60 SECOND", "INTERVAL 180 SECOND")
    .replace("<= 0.25", "<= 1.0")
    .replace(
        "SELECT * FROM candidates",
        "SELECT mmsi_a, mmsi_b, time_a, time_b, collision_time, lat_a, lon_a, lat_b, lon_b, "
        "collision_lat, collision_lon, time_delta_seconds, distance_nm FROM candidates",
    )
)

TOP_ENCOUNTERS = f"{_CAND_WITH} SELECT * FROM candidates ORDER BY {RANK} LIMIT 100"

CLOSEST_MOVING_PAIR = f"""WITH {TYPED_CTE},
moving AS (
  SELECT * FROM typed
  WHERE event_time >= TIMESTAMP '2021-12-01 00:00:00' AND event_time < TIMESTAMP '2022-01-01 00:00:00'
    AND mmsi BETWEEN 100000000 AND 999999999 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    AND sog IS NOT NULL AND NOT isnan(sog) AND sog BETWEEN 1 AND 55
), pairs AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.event_time AS time_a, b.event_time AS time_b,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(({_epoch('a.event_time')} + {_epoch('b.event_time')}) / 2) AS BIGINT)) AS collision_time,
    abs(date_diff('second', a.event_time, b.event_time)) AS time_delta_seconds,
    {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_nm
  FROM moving a JOIN moving b ON a.mmsi < b.mmsi
   AND b.event_time BETWEEN a.event_time - INTERVAL 60 SECOND AND a.event_time + INTERVAL 60 SECOND
  WHERE {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 0.25
)
SELECT * FROM pairs ORDER BY distance_nm, time_delta_seconds, mmsi_a, mmsi_b, time_a, time_b LIMIT 1"""

CLOSEST_ENCOUNTER_TRAJECTORY = f"""{_CAND_WITH},
best AS (SELECT * FROM candidates ORDER BY {RANK} LIMIT 1)
SELECT c.mmsi, c.name, c.event_time, c.lat, c.lon, c.sog, c.cog
FROM clean c JOIN best ON c.mmsi IN (best.mmsi_a, best.mmsi_b)
 AND c.event_time BETWEEN best.collision_time - INTERVAL 10 MINUTE AND best.collision_time + INTERVAL 10 MINUTE
ORDER BY c.mmsi, c.event_time"""

TOP_ENCOUNTER_TRAJECTORIES = f"""{_CAND_WITH},
top AS (SELECT DISTINCT mmsi_a, mmsi_b, collision_time FROM (SELECT * FROM candidates ORDER BY {RANK} LIMIT 100))
SELECT top.mmsi_a, top.mmsi_b, top.collision_time, c.mmsi, c.name, c.event_time, c.lat, c.lon, c.sog, c.cog
FROM clean c JOIN top ON c.mmsi IN (top.mmsi_a, top.mmsi_b)
 AND c.event_time BETWEEN top.collision_time - INTERVAL 10 MINUTE AND top.collision_time + INTERVAL 10 MINUTE"""

VESSEL_NAME_COUNTS = f"{_CLEAN_WITH} SELECT mmsi, name, count(*) AS reports FROM clean WHERE length(name) > 0 GROUP BY mmsi, name"

_DOMINANT_CTE = """counts AS (SELECT mmsi, name, count(*) AS reports FROM clean WHERE length(name) > 0 GROUP BY mmsi, name),
dominant AS (
  SELECT mmsi, name, reports FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY reports DESC, name) AS rn FROM counts
  ) WHERE rn = 1
)"""

VESSEL_DOMINANT_NAMES = f"{_CLEAN_WITH}, {_DOMINANT_CTE} SELECT * FROM dominant"

_NAMED_CTE = """named AS (
  SELECT c.mmsi_a, c.mmsi_b,
    coalesce(nullif(c.name_a, ''), da.name, 'Unknown') AS name_a,
    coalesce(nullif(c.name_b, ''), db.name, 'Unknown') AS name_b,
    c.time_a, c.time_b, c.collision_time, c.collision_lat, c.collision_lon, c.time_delta_seconds, c.distance_nm,
    c.distance_nm * 1852.0 AS distance_meters, c.distance_nm <= 0.05 AS likely_physical_collision,
    c.lat_a, c.lon_a, c.lat_b, c.lon_b, c.sog_a, c.sog_b, c.cog_a, c.cog_b, c.length_m_a, c.length_m_b,
    c.name_a AS raw_name_a, c.name_b AS raw_name_b
  FROM candidates c LEFT JOIN dominant da ON da.mmsi = c.mmsi_a LEFT JOIN dominant db ON db.mmsi = c.mmsi_b
)"""

NAMED_CANDIDATES = f"""{_CAND_WITH}, {_DOMINANT_CTE}, {_NAMED_CTE}
SELECT mmsi_a, mmsi_b, name_a, name_b, time_a, time_b, collision_time, collision_lat, collision_lon,
       time_delta_seconds, distance_nm, distance_meters, likely_physical_collision
FROM named"""

PHYSICAL_COLLISION_PAIRS = f"""{_CAND_WITH}, {_DOMINANT_CTE}, {_NAMED_CTE},
flagged AS (
  SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY distance_nm, time_delta_seconds, mmsi_a, mmsi_b,
      time_a, time_b, raw_name_a, raw_name_b, collision_time, lat_a, lon_a, lat_b, lon_b, collision_lat, collision_lon,
      sog_a NULLS FIRST, sog_b NULLS FIRST, cog_a NULLS FIRST, cog_b NULLS FIRST, length_m_a NULLS FIRST, length_m_b NULLS FIRST) AS rn,
    count(*) OVER (PARTITION BY mmsi_a, mmsi_b) AS flagged_rows
  FROM named WHERE likely_physical_collision
)
SELECT mmsi_a, mmsi_b, name_a, name_b, collision_time, collision_lat, collision_lon, distance_nm, distance_meters,
       time_delta_seconds, flagged_rows
FROM flagged WHERE rn = 1"""

_PAIR_FIRST_CTE = f"""ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY {RANK}) AS rn FROM candidates
)"""

VESSEL_PAIR_ENCOUNTERS = f"""{_CAND_WITH}, {_PAIR_FIRST_CTE}
SELECT mmsi_a, mmsi_b, count(*) AS candidate_rows, min(distance_nm) AS min_distance_nm,
  max(collision_time) FILTER (WHERE rn = 1) AS closest_time,
  max(time_delta_seconds) FILTER (WHERE rn = 1) AS closest_time_delta_seconds,
  min(collision_time) AS first_time, max(collision_time) AS last_time,
  min(distance_nm) <= 0.05 AS physical
FROM ranked GROUP BY mmsi_a, mmsi_b"""

ENCOUNTER_TYPE_CLASSIFICATION = f"""{_CAND_WITH}, {_PAIR_FIRST_CTE},
f AS (
  SELECT mmsi_a, mmsi_b, collision_time, distance_nm,
    CASE WHEN cog_a IS NULL OR cog_b IS NULL OR cog_a < 0 OR cog_a >= 360 OR cog_b < 0 OR cog_b >= 360 THEN NULL
         ELSE least(abs(cog_a - cog_b), 360.0 - abs(cog_a - cog_b)) END AS course_difference
  FROM ranked WHERE rn = 1
)
SELECT *, CASE WHEN course_difference IS NULL THEN 'unknown' WHEN course_difference >= 170 THEN 'head_on'
               WHEN course_difference <= 67.5 THEN 'overtaking' ELSE 'crossing' END AS encounter_type
FROM f"""

CLOSEST_ENCOUNTER_PER_DAY = f"""{_CAND_WITH},
d AS (SELECT *, CAST(collision_time AS DATE) AS day FROM candidates),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY {RANK}) AS rn,
        count(*) OVER (PARTITION BY day) AS candidates FROM d),
p AS (SELECT day, count(*) AS vessel_pairs FROM (SELECT DISTINCT day, mmsi_a, mmsi_b FROM d) GROUP BY day)
SELECT r.day, mmsi_a, mmsi_b, collision_time, collision_lat, collision_lon, time_delta_seconds, distance_nm,
       candidates, vessel_pairs
FROM r JOIN p USING (day) WHERE rn = 1"""

VESSEL_ENCOUNTER_COUNTS = f"""{_CAND_WITH},
both_sides AS (
  SELECT mmsi_a AS mmsi, mmsi_b AS other, distance_nm FROM candidates
  UNION ALL SELECT mmsi_b, mmsi_a, distance_nm FROM candidates
)
SELECT mmsi, count(DISTINCT other) AS vessels_met, count(*) AS candidate_rows,
       count(*) FILTER (WHERE distance_nm <= 0.05) AS close_calls, min(distance_nm) AS min_distance_nm
FROM both_sides GROUP BY mmsi"""

ENCOUNTER_HOTSPOTS = f"""{_CAND_WITH}
SELECT CAST(floor(collision_lat / 0.02) AS BIGINT) AS lat_cell, CAST(floor(collision_lon / 0.02) AS BIGINT) AS lon_cell,
  count(*) AS candidates, count(DISTINCT (mmsi_a, mmsi_b)) AS vessel_pairs,
  count(*) FILTER (WHERE distance_nm <= 0.05) AS close_calls, min(distance_nm) AS min_distance_nm
FROM candidates GROUP BY 1, 2"""

SPACE_TIME_CELL_LOAD = f"""{_CLEAN_WITH}
SELECT CAST(floor({_epoch('event_time')} / 60) AS BIGINT) AS time_bucket,
  CAST(floor(lat / 0.02) AS BIGINT) AS lat_cell, CAST(floor(lon / 0.02) AS BIGINT) AS lon_cell,
  count(*) AS fixes, count(DISTINCT mmsi) AS vessels
FROM clean GROUP BY 1, 2, 3"""

TRAFFIC_DENSITY_GRID = f"""{_CLEAN_WITH}
SELECT CAST(event_time AS DATE) AS day, CAST(floor(lat / 0.02) AS BIGINT) AS lat_cell,
  CAST(floor(lon / 0.02) AS BIGINT) AS lon_cell, count(DISTINCT mmsi) AS vessels, count(*) AS fixes
FROM clean GROUP BY 1, 2, 3"""

VESSEL_DAILY_ACTIVITY = f"""{_CLEAN_WITH},
d AS (
  SELECT *, CAST(event_time AS DATE) AS day,
    lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon
  FROM clean WINDOW w AS (PARTITION BY mmsi, CAST(event_time AS DATE) ORDER BY event_time, lat, lon, sog, cog NULLS FIRST, name)
)
SELECT mmsi, day, count(*) AS fixes,
  sum(coalesce(CASE WHEN p_lat IS NOT NULL THEN {_hav('p_lat', 'p_lon', 'lat', 'lon')} END, 0.0)) AS distance_nm,
  max(sog) AS max_sog, avg(sog) AS mean_sog, min(event_time) AS first_time, max(event_time) AS last_time
FROM d GROUP BY mmsi, day"""

VESSEL_LAST_POSITION = f"""{_CLEAN_WITH}
SELECT mmsi, event_time, lat, lon, sog, cog, name FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY event_time DESC, lat DESC, lon DESC, sog DESC,
                                cog DESC NULLS LAST, name DESC) AS rn
  FROM clean) WHERE rn = 1"""

INVALID_VALUE_PROFILE = """WITH r AS (SELECT * FROM ais_reports),
f AS (
  SELECT 'ts' AS field, ts AS v,
    CASE WHEN regexp_full_match(ts, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(try_strptime(ts, '%d/%m/%Y %H:%M:%S') AS VARCHAR) END AS t, NULL::DOUBLE AS s FROM r
  UNION ALL SELECT 'mmsi', mmsi, CASE WHEN regexp_full_match(trim(mmsi), '[+-]?[0-9]+') THEN CAST(TRY_CAST(trim(mmsi) AS BIGINT) AS VARCHAR) END, NULL FROM r
  UNION ALL SELECT 'latitude', latitude, CAST(TRY_CAST(latitude AS DOUBLE) AS VARCHAR), 91.0 FROM r
  UNION ALL SELECT 'longitude', longitude, CAST(TRY_CAST(longitude AS DOUBLE) AS VARCHAR), 181.0 FROM r
  UNION ALL SELECT 'sog', sog, CAST(TRY_CAST(sog AS DOUBLE) AS VARCHAR), 102.3 FROM r
  UNION ALL SELECT 'cog', cog, CAST(TRY_CAST(cog AS DOUBLE) AS VARCHAR), 360.0 FROM r
  UNION ALL SELECT 'heading', heading, CAST(TRY_CAST(heading AS DOUBLE) AS VARCHAR), 511.0 FROM r
  UNION ALL SELECT 'rot', rot, CAST(TRY_CAST(rot AS DOUBLE) AS VARCHAR), -128.0 FROM r
  UNION ALL SELECT 'length', length, CAST(TRY_CAST(length AS DOUBLE) AS VARCHAR), NULL FROM r
  UNION ALL SELECT 'width', width, CAST(TRY_CAST(width AS DOUBLE) AS VARCHAR), NULL FROM r
  UNION ALL SELECT 'draught', draught, CAST(TRY_CAST(draught AS DOUBLE) AS VARCHAR), NULL FROM r
)
SELECT field, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
  count(*) FILTER (WHERE v IS NOT NULL AND t IS NULL) AS unreadable,
  count(*) FILTER (WHERE s IS NOT NULL AND TRY_CAST(t AS DOUBLE) = s) AS not_available
FROM f GROUP BY field"""

MMSI_CLASS_PROFILE = """WITH c AS (
  SELECT trim(mmsi) AS id, mobile_type,
    CASE WHEN trim(mmsi) IS NULL OR NOT regexp_full_match(trim(mmsi), '[0-9]+') THEN 'invalid'
         WHEN length(trim(mmsi)) = 7 THEN 'base_station'
         WHEN length(trim(mmsi)) = 9 AND starts_with(trim(mmsi), '00') THEN 'base_station'
         WHEN length(trim(mmsi)) = 9 AND starts_with(trim(mmsi), '111') THEN 'sar_aircraft'
         WHEN length(trim(mmsi)) = 9 AND starts_with(trim(mmsi), '99') THEN 'aid_to_navigation'
         WHEN length(trim(mmsi)) = 9 AND starts_with(trim(mmsi), '98') THEN 'craft_associated'
         WHEN length(trim(mmsi)) = 9 AND substr(trim(mmsi), 1, 1) IN ('2', '3', '4', '5', '6', '7') THEN 'ship'
         ELSE 'invalid' END AS id_class
  FROM ais_reports
)
SELECT id_class, count(*) AS rows, count(DISTINCT id) AS ids, count(DISTINCT mobile_type) AS mobile_types
FROM c GROUP BY id_class"""

REPEATED_FIXES = f"""WITH {TYPED_CTE}
SELECT mmsi, event_time, lat, lon, count(*) AS copies, count(DISTINCT file_name) AS files,
  count(DISTINCT (event_time, mobile_type, mmsi, lat, lon, nav_status, sog, cog, name, ship_type, length_m, width_m)) AS variants
FROM typed WHERE mmsi IS NOT NULL AND event_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY mmsi, event_time, lat, lon HAVING count(*) > 1"""

FILE_INGEST_AUDIT = f"""WITH {TYPED_CTE},
per_file AS (
  SELECT t.file_name, count(*) AS rows,
    count(*) FILTER (WHERE event_time IS NULL) AS bad_time_rows,
    count(*) FILTER (WHERE CAST(event_time AS DATE) < f.file_day) AS late_rows,
    count(*) FILTER (WHERE mmsi IS NULL OR mmsi NOT BETWEEN 100000000 AND 999999999) AS bad_mmsi_rows,
    count(*) FILTER (WHERE lat IS NULL OR lon IS NULL OR lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180) AS no_position_rows
  FROM typed t LEFT JOIN report_files f ON f.file_name = t.file_name GROUP BY t.file_name
)
SELECT coalesce(f.file_name, p.file_name) AS file_name, f.receiver_id, f.file_day, f.delivered_at,
  coalesce(p.rows, 0) AS rows, coalesce(p.bad_time_rows, 0) AS bad_time_rows, coalesce(p.late_rows, 0) AS late_rows,
  coalesce(p.bad_mmsi_rows, 0) AS bad_mmsi_rows, coalesce(p.no_position_rows, 0) AS no_position_rows
FROM report_files f FULL OUTER JOIN per_file p ON p.file_name = f.file_name"""

RECEIVER_DAILY_COVERAGE = f"""WITH {TYPED_CTE}
SELECT f.receiver_id, CAST(t.event_time AS DATE) AS day, count(*) AS rows,
  count(DISTINCT CASE WHEN t.mmsi BETWEEN 100000000 AND 999999999 THEN t.mmsi END) AS vessels,
  count(*) FILTER (WHERE CAST(t.event_time AS DATE) < f.file_day) AS late_rows,
  count(DISTINCT t.file_name) AS files
FROM typed t JOIN report_files f ON f.file_name = t.file_name
WHERE t.event_time IS NOT NULL GROUP BY 1, 2"""

REDELIVERY_DIFF = """WITH rows_of AS (
  SELECT file_name, ts, mobile_type, mmsi, latitude, longitude, nav_status, rot, sog, cog, heading, imo, callsign,
         name, ship_type, cargo_type, width, length, fix_device, draught, destination, eta, data_source, a, b, c, d,
         count(*) AS n
  FROM ais_reports GROUP BY ALL
), re AS (SELECT file_name, redelivery_of FROM report_files WHERE redelivery_of IS NOT NULL),
new AS (SELECT re.file_name AS rf, re.redelivery_of AS ro, r.* EXCLUDE (file_name) FROM re JOIN rows_of r ON r.file_name = re.file_name),
old AS (SELECT re.file_name AS rf, re.redelivery_of AS ro, r.* EXCLUDE (file_name) FROM re JOIN rows_of r ON r.file_name = re.redelivery_of),
j AS (
  SELECT coalesce(new.rf, old.rf) AS file_name, coalesce(new.ro, old.ro) AS redelivery_of,
         coalesce(new.n, 0) AS n_new, coalesce(old.n, 0) AS n_old
  FROM new FULL OUTER JOIN old ON new.rf = old.rf
   AND new.ts IS NOT DISTINCT FROM old.ts AND new.mobile_type IS NOT DISTINCT FROM old.mobile_type
   AND new.mmsi IS NOT DISTINCT FROM old.mmsi AND new.latitude IS NOT DISTINCT FROM old.latitude
   AND new.longitude IS NOT DISTINCT FROM old.longitude AND new.nav_status IS NOT DISTINCT FROM old.nav_status
   AND new.rot IS NOT DISTINCT FROM old.rot AND new.sog IS NOT DISTINCT FROM old.sog AND new.cog IS NOT DISTINCT FROM old.cog
   AND new.heading IS NOT DISTINCT FROM old.heading AND new.imo IS NOT DISTINCT FROM old.imo
   AND new.callsign IS NOT DISTINCT FROM old.callsign AND new.name IS NOT DISTINCT FROM old.name
   AND new.ship_type IS NOT DISTINCT FROM old.ship_type AND new.cargo_type IS NOT DISTINCT FROM old.cargo_type
   AND new.width IS NOT DISTINCT FROM old.width AND new.length IS NOT DISTINCT FROM old.length
   AND new.fix_device IS NOT DISTINCT FROM old.fix_device AND new.draught IS NOT DISTINCT FROM old.draught
   AND new.destination IS NOT DISTINCT FROM old.destination AND new.eta IS NOT DISTINCT FROM old.eta
   AND new.data_source IS NOT DISTINCT FROM old.data_source AND new.a IS NOT DISTINCT FROM old.a
   AND new.b IS NOT DISTINCT FROM old.b AND new.c IS NOT DISTINCT FROM old.c AND new.d IS NOT DISTINCT FROM old.d
)
SELECT re.file_name, re.redelivery_of,
  coalesce(sum(n_old), 0) AS original_rows, coalesce(sum(n_new), 0) AS redelivered_rows,
  coalesce(sum(greatest(n_old - n_new, 0)), 0) AS only_in_original,
  coalesce(sum(greatest(n_new - n_old, 0)), 0) AS only_in_redelivery,
  coalesce(sum(greatest(n_old - n_new, 0)), 0) = 0 AND coalesce(sum(greatest(n_new - n_old, 0)), 0) = 0 AS identical
FROM re LEFT JOIN j ON j.file_name = re.file_name GROUP BY re.file_name, re.redelivery_of"""

STUDY_AREA_POINTS = f"""WITH {TYPED_CTE}
SELECT a.area_id, t.mmsi, t.event_time, t.lat, t.lon, t.sog, t.nav_status,
  {_hav('t.lat', 't.lon', 'a.center_lat', 'a.center_lon')} AS distance_to_center_nm
FROM typed t JOIN study_areas a
  ON t.event_time >= CAST(a.period_start AS TIMESTAMP) AND t.event_time < CAST(a.period_end AS TIMESTAMP)
WHERE t.event_time IS NOT NULL AND t.mmsi BETWEEN 100000000 AND 999999999
  AND t.lat BETWEEN -90 AND 90 AND t.lon BETWEEN -180 AND 180
  AND {_hav('t.lat', 't.lon', 'a.center_lat', 'a.center_lon')} <= a.radius_nm"""

ENCOUNTER_EPISODES = f"""{_CAND_WITH},
g AS (
  SELECT *, CASE WHEN lag(collision_time) OVER w IS NULL
                   OR date_diff('second', lag(collision_time) OVER w, collision_time) > 600 THEN 1 ELSE 0 END AS new_episode
  FROM candidates WINDOW w AS (PARTITION BY mmsi_a, mmsi_b ORDER BY collision_time)
), e AS (
  SELECT *, sum(new_episode) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY collision_time
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM g
), r AS (
  SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b, episode ORDER BY {RANK}) AS rn FROM e
)
SELECT mmsi_a, mmsi_b, min(collision_time) AS episode_start, max(collision_time) AS episode_end,
       count(*) AS candidate_rows, min(distance_nm) AS min_distance_nm,
       max(collision_time) FILTER (WHERE rn = 1) AS closest_time
FROM r GROUP BY mmsi_a, mmsi_b, episode"""

CPA_TCPA_PROJECTION = f"""{_CAND_WITH},
f AS (
  SELECT *,
    (lon_a - collision_lon) * 60.0 * cos(radians(collision_lat)) AS xa, (lat_a - collision_lat) * 60.0 AS ya,
    (lon_b - collision_lon) * 60.0 * cos(radians(collision_lat)) AS xb, (lat_b - collision_lat) * 60.0 AS yb,
    sog_a * sin(radians(cog_a)) AS vxa, sog_a * cos(radians(cog_a)) AS vya,
    sog_b * sin(radians(cog_b)) AS vxb, sog_b * cos(radians(cog_b)) AS vyb,
    greatest({_epoch('time_b')} - {_epoch('time_a')}, 0) / 3600.0 AS ha,
    greatest({_epoch('time_a')} - {_epoch('time_b')}, 0) / 3600.0 AS hb
  FROM candidates
), rel AS (
  SELECT *, (xb + vxb * hb) - (xa + vxa * ha) AS rx, (yb + vyb * hb) - (ya + vya * ha) AS ry,
         vxb - vxa AS wx, vyb - vya AS wy FROM f
), t AS (
  SELECT *, CASE WHEN wx * wx + wy * wy > 0 THEN greatest(-(rx * wx + ry * wy) / (wx * wx + wy * wy), 0.0) ELSE 0.0 END AS tc
  FROM rel
)
SELECT mmsi_a, mmsi_b, time_a, time_b, distance_nm,
  CASE WHEN sog_a IS NULL OR sog_b IS NULL OR cog_a IS NULL OR cog_b IS NULL OR cog_a >= 360 OR cog_b >= 360 THEN NULL
       ELSE sqrt(pow(rx + wx * tc, 2) + pow(ry + wy * tc, 2)) END AS cpa_nm,
  CASE WHEN sog_a IS NULL OR sog_b IS NULL OR cog_a IS NULL OR cog_b IS NULL OR cog_a >= 360 OR cog_b >= 360 THEN NULL
       ELSE tc * 60.0 END AS tcpa_minutes
FROM t"""

_ORDER_ALL = ("event_time, lat, lon, sog, cog NULLS FIRST, name, nav_status, mobile_type NULLS FIRST, "
              "ship_type NULLS FIRST, length_m NULLS FIRST, width_m NULLS FIRST")

REPORTING_GAPS = f"""{_CLEAN_WITH},
per_second AS (
  SELECT mmsi, event_time,
    first(lat ORDER BY {_ORDER_ALL}) AS first_lat, first(lon ORDER BY {_ORDER_ALL}) AS first_lon,
    last(lat ORDER BY {_ORDER_ALL}) AS last_lat, last(lon ORDER BY {_ORDER_ALL}) AS last_lon
  FROM clean GROUP BY mmsi, event_time
), l AS (
  SELECT *, lag(event_time) OVER w AS p_time, lag(last_lat) OVER w AS p_lat, lag(last_lon) OVER w AS p_lon
  FROM per_second WINDOW w AS (PARTITION BY mmsi ORDER BY event_time)
)
SELECT mmsi, p_time AS gap_start, event_time AS gap_end, date_diff('second', p_time, event_time) / 60.0 AS gap_minutes,
       {_hav('p_lat', 'p_lon', 'first_lat', 'first_lon')} AS gap_distance_nm
FROM l WHERE date_diff('second', p_time, event_time) > 1800"""

REPORTING_INTERVAL_STATS = f"""WITH {TYPED_CTE},
v AS (SELECT * FROM typed WHERE event_time IS NOT NULL AND mmsi BETWEEN 100000000 AND 999999999),
s AS (SELECT DISTINCT mmsi, event_time FROM v),
g AS (SELECT mmsi, date_diff('second', lag(event_time) OVER (PARTITION BY mmsi ORDER BY event_time), event_time) AS d FROM s),
q AS (
  SELECT mmsi, d, row_number() OVER (PARTITION BY mmsi ORDER BY d) AS k, count(*) OVER (PARTITION BY mmsi) AS n
  FROM g WHERE d IS NOT NULL
)
SELECT r.mmsi, r.reports, r.distinct_seconds, st.min_interval, st.median_interval, st.max_interval
FROM (SELECT mmsi, count(*) AS reports, count(DISTINCT event_time) AS distinct_seconds FROM v GROUP BY mmsi) r
LEFT JOIN (
  SELECT mmsi, min(d) AS min_interval, max(d) AS max_interval, min(d) FILTER (WHERE 2 * k >= n) AS median_interval
  FROM q GROUP BY mmsi
) st USING (mmsi)"""

NAME_CHANGES = f"""WITH {TYPED_CTE},
n AS (
  SELECT mmsi, event_time,
    regexp_replace(trim(regexp_replace(upper(nfc_normalize(name)), '@+$', '')), ' {{2,}}', ' ', 'g') AS nname
  FROM typed WHERE event_time IS NOT NULL AND mmsi BETWEEN 100000000 AND 999999999 AND length(name) > 0
), p AS (
  SELECT mmsi, nname AS name, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS reports
  FROM n WHERE length(nname) > 0 GROUP BY mmsi, nname
)
SELECT * FROM p WHERE mmsi IN (SELECT mmsi FROM p GROUP BY mmsi HAVING count(*) >= 2)"""

VESSEL_STATIC_PROFILE = f"""WITH {TYPED_CTE.replace("file_name\n  FROM ais_reports", "file_name, callsign\n  FROM ais_reports")},
v AS (SELECT * FROM typed WHERE mmsi BETWEEN 100000000 AND 999999999 AND event_time IS NOT NULL),
base AS (
  SELECT mmsi, count(*) AS reports, min(event_time) AS first_seen, max(event_time) AS last_seen,
         count(DISTINCT CASE WHEN length(name) > 0 THEN name END) AS distinct_names
  FROM v GROUP BY mmsi
),
nm AS (SELECT mmsi, arg_min(name, (-c, name)) AS name FROM (SELECT mmsi, name, count(*) AS c FROM v WHERE length(name) > 0 GROUP BY ALL) GROUP BY mmsi),
st AS (SELECT mmsi, arg_min(ship_type, (-c, ship_type)) AS ship_type FROM (SELECT mmsi, ship_type, count(*) AS c FROM v WHERE ship_type IS NOT NULL GROUP BY ALL) GROUP BY mmsi),
cs AS (SELECT mmsi, arg_min(callsign, (-c, callsign)) AS callsign FROM (SELECT mmsi, callsign, count(*) AS c FROM v WHERE callsign IS NOT NULL GROUP BY ALL) GROUP BY mmsi),
ln AS (SELECT mmsi, arg_min(length_m, (-c, length_m)) AS length_m FROM (SELECT mmsi, length_m, count(*) AS c FROM v WHERE length_m > 0 GROUP BY ALL) GROUP BY mmsi),
wd AS (SELECT mmsi, arg_min(width_m, (-c, width_m)) AS width_m FROM (SELECT mmsi, width_m, count(*) AS c FROM v WHERE width_m > 0 GROUP BY ALL) GROUP BY mmsi)
SELECT base.mmsi, nm.name, st.ship_type, cs.callsign, ln.length_m, wd.width_m, distinct_names, reports, first_seen, last_seen
FROM base LEFT JOIN nm USING (mmsi) LEFT JOIN st USING (mmsi) LEFT JOIN cs USING (mmsi)
  LEFT JOIN ln USING (mmsi) LEFT JOIN wd USING (mmsi)"""

_AREA_CLEAN = f"""{TYPED_CTE},
ap AS (
  SELECT t.*, a.area_id, {_hav('t.lat', 't.lon', 'a.center_lat', 'a.center_lon')} AS distance_to_center_nm
  FROM typed t JOIN study_areas a
    ON t.event_time >= CAST(a.period_start AS TIMESTAMP) AND t.event_time < CAST(a.period_end AS TIMESTAMP)
  WHERE t.mmsi BETWEEN 100000000 AND 999999999 AND t.lat BETWEEN -90 AND 90 AND t.lon BETWEEN -180 AND 180
    AND t.sog IS NOT NULL AND NOT isnan(t.sog) AND t.sog BETWEEN 1 AND 55
    AND NOT regexp_matches(t.nav_status, 'anchor|moored|aground|not defined|reserved')
    AND {_hav('t.lat', 't.lon', 'a.center_lat', 'a.center_lon')} <= a.radius_nm
), al AS (
  SELECT *, lag(event_time) OVER w AS prev_time, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
  FROM ap WINDOW w AS (PARTITION BY area_id, mmsi ORDER BY {_ORDER_ALL})
), aj AS (
  SELECT *, date_diff('second', prev_time, event_time) AS dt,
    CASE WHEN prev_time IS NOT NULL THEN {_hav('lat', 'lon', 'prev_lat', 'prev_lon')} END AS seg
  FROM al
), aclean AS (
  SELECT * FROM aj WHERE prev_time IS NULL OR dt <= 0 OR coalesce(dt >= 30 AND seg / (dt / 3600.0) <= 65.0, false)
), acand AS (
  SELECT a.area_id, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.name AS name_a, b.name AS name_b,
    a.event_time AS time_a, b.event_time AS time_b,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(({_epoch('a.event_time')} + {_epoch('b.event_time')}) / 2) AS BIGINT)) AS collision_time,
    a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
    (a.lat + b.lat) / 2.0 AS collision_lat, (a.lon + b.lon) / 2.0 AS collision_lon,
    a.sog AS sog_a, b.sog AS sog_b, a.cog AS cog_a, b.cog AS cog_b, a.length_m AS length_m_a, b.length_m AS length_m_b,
    abs(date_diff('second', a.event_time, b.event_time)) AS time_delta_seconds,
    {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_nm
  FROM aclean a JOIN aclean b ON a.area_id = b.area_id AND a.mmsi < b.mmsi
   AND b.event_time BETWEEN a.event_time - INTERVAL 60 SECOND AND a.event_time + INTERVAL 60 SECOND
  WHERE {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 0.25
)"""

CLOSEST_ENCOUNTER_PER_AREA = f"""WITH {_AREA_CLEAN},
r AS (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY {RANK}) AS rn, count(*) OVER (PARTITION BY area_id) AS candidates FROM acand)
SELECT r.area_id, mmsi_a, mmsi_b, collision_time, collision_lat, collision_lon, time_delta_seconds, distance_nm,
       p.clean_points, candidates
FROM r JOIN (SELECT area_id, count(*) AS clean_points FROM aclean GROUP BY area_id) p USING (area_id) WHERE rn = 1"""

ENCOUNTERS_PER_AREA = f"""WITH {_AREA_CLEAN}
SELECT a.area_id, a.area_name, coalesce(p.clean_points, 0) AS clean_points, coalesce(p.vessels, 0) AS vessels,
  coalesce(c.candidates, 0) AS candidates, coalesce(c.vessel_pairs, 0) AS vessel_pairs, coalesce(c.close_calls, 0) AS close_calls
FROM study_areas a
LEFT JOIN (SELECT area_id, count(*) AS clean_points, count(DISTINCT mmsi) AS vessels FROM aclean GROUP BY area_id) p USING (area_id)
LEFT JOIN (SELECT area_id, count(*) AS candidates, count(DISTINCT (mmsi_a, mmsi_b)) AS vessel_pairs,
                  count(*) FILTER (WHERE distance_nm <= 0.05) AS close_calls FROM acand GROUP BY area_id) c USING (area_id)"""

STATIONARY_PERIODS = f"""WITH {TYPED_CTE},
v AS (
  SELECT mmsi, event_time, lat, lon, sog FROM typed
  WHERE event_time >= TIMESTAMP '2021-12-01 00:00:00' AND event_time < TIMESTAMP '2022-01-01 00:00:00'
    AND mmsi BETWEEN 100000000 AND 999999999 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    AND sog IS NOT NULL AND sog < 102.3
), l AS (
  SELECT *, lag(event_time) OVER w AS p_time, lag(sog) OVER w AS p_sog
  FROM v WINDOW w AS (PARTITION BY mmsi ORDER BY event_time, lat, lon, sog)
), s AS (
  SELECT *, CASE WHEN sog < 1.0 AND (p_time IS NULL OR p_sog >= 1.0 OR date_diff('second', p_time, event_time) > 1800)
                 THEN 1 ELSE 0 END AS st FROM l
), r AS (
  SELECT *, sum(st) OVER (PARTITION BY mmsi ORDER BY event_time, lat, lon, sog
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s
)
SELECT mmsi, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS fixes,
       avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM r WHERE sog < 1.0 GROUP BY mmsi, run
HAVING date_diff('second', min(event_time), max(event_time)) >= 1800"""


_SIDES_CTE = """sides AS (
  SELECT mmsi_a, mmsi_b, mmsi_a AS mmsi, time_a AS fix_time, lat_a AS fix_lat, lon_a AS fix_lon,
         collision_time, collision_lat, collision_lon, distance_nm FROM ranked WHERE rn = 1
  UNION ALL
  SELECT mmsi_a, mmsi_b, mmsi_b, time_b, lat_b, lon_b, collision_time, collision_lat, collision_lon, distance_nm
  FROM ranked WHERE rn = 1
)"""

ENCOUNTER_VERIFICATION = f"""{_CAND_WITH}, {_DOMINANT_CTE}, {_PAIR_FIRST_CTE}, {_SIDES_CTE},
near AS (
  SELECT s.*, c.event_time, {_hav('c.lat', 'c.lon', 'fix_lat', 'fix_lon')} AS way,
    {_hav('c.lat', 'c.lon', 'collision_lat', 'collision_lon')} AS off,
    {_hav('fix_lat', 'fix_lon', 'collision_lat', 'collision_lon')} AS fix_off
  FROM sides s JOIN clean c ON c.mmsi = s.mmsi
   AND c.event_time BETWEEN collision_time - INTERVAL 10 MINUTE AND collision_time + INTERVAL 10 MINUTE
), ends AS (
  SELECT mmsi_a, mmsi_b, mmsi, max(event_time) FILTER (WHERE event_time < fix_time) AS t0,
    min(event_time) FILTER (WHERE event_time > fix_time) AS t1 FROM near GROUP BY mmsi_a, mmsi_b, mmsi
), checked AS (
  SELECT mmsi_a, mmsi_b, mmsi, bool_or(event_time < fix_time) AS moved, bool_or(event_time > fix_time) AS moves,
    bool_or(event_time < fix_time AND off > fix_off) AS nearing,
    coalesce(min(way) FILTER (WHERE event_time = t0) / any_value(date_diff('second', t0, fix_time) / 3600.0), 0) <= 65
      AND coalesce(min(way) FILTER (WHERE event_time = t1) / any_value(date_diff('second', fix_time, t1) / 3600.0), 0) <= 65 AS steady
  FROM near JOIN ends USING (mmsi_a, mmsi_b, mmsi) GROUP BY mmsi_a, mmsi_b, mmsi
), pairs AS (
  SELECT mmsi_a, mmsi_b, bool_and(moved) AS moving_before, bool_and(moves) AS moving_after,
    bool_and(nearing) AS approaching, bool_and(steady) AS no_jump FROM checked GROUP BY mmsi_a, mmsi_b
)
SELECT r.mmsi_a, r.mmsi_b, coalesce(nullif(r.name_a, ''), da.name, 'Unknown') AS name_a,
  coalesce(nullif(r.name_b, ''), db.name, 'Unknown') AS name_b, collision_time, time_delta_seconds, distance_nm,
  moving_before, moving_after, approaching, no_jump, moving_before AND moving_after AND approaching AND no_jump AS verified
FROM ranked r JOIN pairs USING (mmsi_a, mmsi_b)
LEFT JOIN dominant da ON da.mmsi = r.mmsi_a LEFT JOIN dominant db ON db.mmsi = r.mmsi_b
WHERE rn = 1"""

ENCOUNTER_AFTERMATH = f"""{_CAND_WITH}, {_PAIR_FIRST_CTE}, {_SIDES_CTE}
SELECT mmsi_a, mmsi_b, s.mmsi, fix_time, distance_nm,
  avg(sog) FILTER (WHERE sog BETWEEN 0 AND 55 AND event_time >= fix_time - INTERVAL 10 MINUTE AND event_time < fix_time) AS sog_before,
  avg(sog) FILTER (WHERE sog BETWEEN 0 AND 55 AND event_time > fix_time AND event_time <= fix_time + INTERVAL 10 MINUTE) AS sog_after,
  min(sog) FILTER (WHERE sog BETWEEN 0 AND 55 AND event_time > fix_time AND event_time <= fix_time + INTERVAL 10 MINUTE) AS min_sog_after,
  count(*) FILTER (WHERE event_time > fix_time AND event_time <= fix_time + INTERVAL 10 MINUTE) AS reports_after,
  date_diff('second', fix_time, min(event_time) FILTER (WHERE event_time > fix_time)) AS silent_seconds
FROM sides s JOIN typed t ON t.mmsi = s.mmsi AND t.event_time IS NOT NULL
GROUP BY mmsi_a, mmsi_b, s.mmsi, fix_time, distance_nm"""

DARK_PERIODS = f"""WITH {TYPED_CTE},
v AS (
  SELECT *, sog BETWEEN 1 AND 55 AND NOT regexp_matches(nav_status, 'anchor|moored|aground|not defined|reserved') AS moving,
    floor(lat / 0.02) AS la, floor(lon / 0.02) AS lo
  FROM typed WHERE event_time IS NOT NULL AND mmsi BETWEEN 100000000 AND 999999999 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), seconds AS (
  SELECT mmsi, event_time AS gap_start, lead(event_time) OVER (PARTITION BY mmsi ORDER BY event_time) AS gap_end
  FROM (SELECT DISTINCT mmsi, event_time FROM v)
), gaps AS (
  SELECT s.mmsi, gap_start, gap_end, lat AS last_lat, lon AS last_lon, la, lo FROM seconds s
  JOIN (SELECT *, row_number() OVER (PARTITION BY mmsi, event_time ORDER BY lat DESC, lon DESC) AS rn FROM v WHERE moving) m
    ON m.mmsi = s.mmsi AND m.event_time = gap_start AND rn = 1
  WHERE date_diff('second', gap_start, gap_end) > 1800
)
SELECT g.mmsi, gap_start, gap_end, last_lat, last_lon, count(v.mmsi) AS reports_nearby
FROM gaps g LEFT JOIN v ON v.la = g.la AND v.lo = g.lo AND v.event_time > gap_start AND v.event_time < gap_end
GROUP BY ALL"""

_STOPS_CTE = STATIONARY_PERIODS.replace("WITH ", "", 1).replace(
    "\nSELECT mmsi, min(event_time)", ",\nperiods AS (SELECT mmsi, min(event_time)"
).replace("avg(lat) AS mean_lat, avg(lon) AS mean_lon", "quantile_disc(lat, 0.5) AS lat, quantile_disc(lon, 0.5) AS lon") + """),
stops AS (SELECT *, CAST(floor(lat / 0.02) AS BIGINT) AS la, CAST(floor(if(lon = 180, -180, lon) / 0.02) AS BIGINT) AS lo FROM periods),
used AS (SELECT la, lo FROM stops GROUP BY la, lo HAVING count(DISTINCT mmsi) >= 2),
reach AS (
  SELECT la, lo, la AS la2, lo AS lo2 FROM used
  UNION
  SELECT r.la, r.lo, u.la, u.lo FROM reach r JOIN used u
    ON abs(u.la - r.la2) <= 1 AND (abs(u.lo - r.lo2) <= 1 OR abs(u.lo - r.lo2) = 17999)
),
cells AS (SELECT la, lo, min((la2, lo2)) AS place FROM reach GROUP BY la, lo),
calls AS (SELECT s.*, place FROM stops s JOIN cells USING (la, lo))"""

STOP_PLACES = f"""WITH RECURSIVE {_STOPS_CTE}
SELECT place[1] AS lat_cell, place[2] AS lon_cell, count(DISTINCT (la, lo)) AS cells, count(DISTINCT mmsi) AS vessels,
  count(*) AS stops, sum(date_diff('second', start_time, end_time) / 3600.0) AS hours
FROM calls GROUP BY place"""

PORT_VOYAGES = f"""WITH RECURSIVE {_STOPS_CTE},
legs AS (
  SELECT mmsi, end_time AS departed, lead(start_time) OVER w AS arrived, place, lead(place) OVER w AS next_place
  FROM calls WINDOW w AS (PARTITION BY mmsi ORDER BY start_time)
)
SELECT l.mmsi, departed, arrived, place[1] AS from_lat_cell, place[2] AS from_lon_cell,
  next_place[1] AS to_lat_cell, next_place[2] AS to_lon_cell, count(*) AS fixes
FROM legs l JOIN typed t ON t.mmsi = l.mmsi AND t.event_time > departed AND t.event_time < arrived
  AND sog BETWEEN 1 AND 55 AND t.lat BETWEEN -90 AND 90 AND t.lon BETWEEN -180 AND 180
GROUP BY ALL"""

GIVE_WAY_CHECK = f"""{_CAND_WITH}, {_PAIR_FIRST_CTE},
types AS (SELECT mmsi_a, mmsi_b, encounter_type FROM ({ENCOUNTER_TYPE_CLASSIFICATION})),
sides AS (
  SELECT mmsi_a, mmsi_b, mmsi_a AS mmsi, time_a AS t, sog_a AS sog, cog_a AS cog, sog_b AS osog, cog_b AS ocog FROM ranked WHERE rn = 1
  UNION ALL
  SELECT mmsi_a, mmsi_b, mmsi_b, time_b, sog_b, cog_b, sog_a, cog_a FROM ranked WHERE rn = 1
), before AS (
  SELECT s.mmsi_a, s.mmsi_b, s.mmsi, c.sog, c.cog,
    row_number() OVER (PARTITION BY s.mmsi_a, s.mmsi_b, s.mmsi ORDER BY c.event_time, c.lat, c.lon, c.sog, c.cog) AS n
  FROM sides s JOIN clean c ON c.mmsi = s.mmsi AND c.event_time >= t - INTERVAL 10 MINUTE AND c.event_time < t
  WHERE c.cog >= 0 AND c.cog < 360 AND s.cog >= 0 AND s.cog < 360
)
SELECT mmsi_a, mmsi_b, mmsi, encounter_type,
  CASE encounter_type WHEN 'head_on' THEN 'give_way'
    WHEN 'overtaking' THEN CASE WHEN s.sog > osog THEN 'give_way' WHEN s.sog < osog THEN 'stand_on' ELSE 'unknown' END
    WHEN 'crossing' THEN CASE WHEN (s.cog > ocog AND s.cog - ocog < 180) OR (s.cog < ocog AND ocog - s.cog > 180) THEN 'give_way' ELSE 'stand_on' END
    ELSE 'unknown' END AS role,
  s.cog - b.cog - 360 * ceil((s.cog - b.cog - 180) / 360) AS turn_degrees, s.sog - b.sog AS speed_change
FROM sides s JOIN types USING (mmsi_a, mmsi_b) LEFT JOIN (SELECT * FROM before WHERE n = 1) b USING (mmsi_a, mmsi_b, mmsi)"""

EARLY_COLLISION_WARNINGS = f"""{_CAND_WITH},
m AS (
  SELECT *, CAST(ceil({_epoch('event_time')} / 60.0) AS BIGINT) AS minute FROM clean WHERE cog >= 0 AND cog < 360
), p AS (
  SELECT mmsi, minute, lat, lon, sog * sin(radians(cog)) AS east, sog * cos(radians(cog)) AS north,
    (minute * 60 - {_epoch('event_time')}) / 3600.0 AS age
  FROM (SELECT *, row_number() OVER (PARTITION BY mmsi, minute ORDER BY event_time DESC, lat DESC, lon DESC, sog DESC, cog DESC) AS rn FROM m)
  WHERE rn = 1
), rel AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, minute,
    (b.lon - a.lon) * 60 * cos(radians((a.lat + b.lat) / 2)) + b.east * b.age - a.east * a.age AS x,
    (b.lat - a.lat) * 60 + b.north * b.age - a.north * a.age AS y, b.east - a.east AS u, b.north - a.north AS v
  FROM p a JOIN p b USING (minute) WHERE a.mmsi < b.mmsi
), t AS (SELECT *, -(x * u + y * v) / nullif(u * u + v * v, 0) AS h FROM rel),
w AS (
  SELECT mmsi_a, mmsi_b, make_timestamp(minute * 60000000) AS minute, sqrt(x * x + y * y) AS distance_nm,
    sqrt(pow(x + u * h, 2) + pow(y + v * h, 2)) AS cpa_nm, h * 60 AS tcpa_minutes FROM t
)
SELECT *, EXISTS (
  SELECT 1 FROM candidates c WHERE c.mmsi_a = w.mmsi_a AND c.mmsi_b = w.mmsi_b
   AND c.collision_time >= w.minute AND c.collision_time <= w.minute + INTERVAL 10 MINUTE) AS met
FROM w WHERE distance_nm > 0.25 AND cpa_nm <= 0.25 AND tcpa_minutes > 0 AND tcpa_minutes <= 10"""

MEETINGS_AT_REST = f"""WITH RECURSIVE {_STOPS_CTE}
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, greatest(a.start_time, b.start_time) AS start_time, least(a.end_time, b.end_time) AS end_time,
  (a.lat + b.lat) / 2 AS lat, (a.lon + b.lon) / 2 AS lon, {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_nm,
  (SELECT count(DISTINCT o.mmsi) FROM stops o WHERE ((o.la = a.la AND o.lo = a.lo) OR (o.la = b.la AND o.lo = b.lo))
    AND o.mmsi != a.mmsi AND o.mmsi != b.mmsi) AS other_vessels
FROM stops a JOIN stops b ON a.mmsi < b.mmsi
WHERE date_diff('second', greatest(a.start_time, b.start_time), least(a.end_time, b.end_time)) >= 1800
  AND {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 0.25"""

VOYAGE_DECLARATIONS = f"""WITH voyages AS ({PORT_VOYAGES}),
declared AS (
  SELECT TRY_CAST(trim(mmsi) AS BIGINT) AS mmsi, try_strptime(ts, '%d/%m/%Y %H:%M:%S') AS event_time, try_strptime(eta, '%d/%m/%Y %H:%M:%S') AS eta,
    regexp_replace(trim(regexp_replace(upper(nfc_normalize(trim(destination))), '@+$', '')), ' {{2,}}', ' ', 'g') AS destination
  FROM ais_reports
), last AS (
  SELECT v.mmsi, v.departed, v.arrived, v.to_lat_cell, v.to_lon_cell, d.destination, d.eta,
    row_number() OVER (PARTITION BY v.mmsi, v.departed ORDER BY d.event_time DESC, d.eta DESC, d.destination DESC) AS n
  FROM voyages v LEFT JOIN declared d ON d.mmsi = v.mmsi AND d.event_time > departed AND d.event_time < arrived
   AND d.eta IS NOT NULL AND d.destination != ''
), one AS (SELECT * EXCLUDE n FROM last WHERE n = 1),
reached AS (SELECT destination, to_lat_cell, to_lon_cell, count(*) AS n FROM one WHERE destination IS NOT NULL GROUP BY ALL)
SELECT one.*, date_diff('second', eta, arrived) / 60.0 AS delay_minutes,
  CASE WHEN destination IS NOT NULL THEN NOT EXISTS (
    SELECT 1 FROM reached r JOIN reached own ON own.destination = r.destination AND r.n > own.n
    WHERE own.destination = one.destination AND own.to_lat_cell = one.to_lat_cell AND own.to_lon_cell = one.to_lon_cell) END AS usual_place
FROM one"""

_PAIR_COUNTS = "SELECT mmsi_a, mmsi_b, count(*) AS n, min(distance_nm) AS nm FROM candidates GROUP BY mmsi_a, mmsi_b"

_CURRENT_ROWS = """FROM ais_reports WHERE file_name NOT IN (
    SELECT r.redelivery_of FROM report_files r LEFT JOIN report_files o ON o.file_name = r.redelivery_of
    WHERE r.redelivery_of IS NOT NULL AND (o.delivered_at IS NULL OR r.delivered_at > o.delivered_at))"""

REDELIVERY_ENCOUNTER_CORRECTIONS = f"""SELECT mmsi_a, mmsi_b, coalesce(b.n, 0) AS candidates_before, coalesce(a.n, 0) AS candidates_after,
  b.nm AS min_distance_before_nm, a.nm AS min_distance_after_nm,
  CASE WHEN a.n IS NULL THEN 'withdrawn' WHEN b.n IS NULL THEN 'added' ELSE 'kept' END AS status
FROM ({_CAND_WITH} {_PAIR_COUNTS}) b
FULL JOIN ({_CAND_WITH.replace("FROM ais_reports", _CURRENT_ROWS)} {_PAIR_COUNTS}) a USING (mmsi_a, mmsi_b)"""


# Queries whose result a reference statement above describes, by job name.
REFERENCE_SQL = {
    "load_typed_reports": LOAD_TYPED_REPORTS,
    "clean_reports": CLEAN_REPORTS,
    "clean_reports_short_gap_exempt": CLEAN_REPORTS_SHORT_GAP_EXEMPT,
    "fix_segments": FIX_SEGMENTS,
    "jump_outliers": JUMP_OUTLIERS,
    "implausible_jump_rates": IMPLAUSIBLE_JUMP_RATES,
    "cleaning_funnel": CLEANING_FUNNEL,
    "encounter_candidates": ENCOUNTER_CANDIDATES,
    "encounter_candidates_custom": ENCOUNTER_CANDIDATES_CUSTOM,
    "top_encounters": TOP_ENCOUNTERS,
    "closest_moving_pair": CLOSEST_MOVING_PAIR,
    "closest_encounter_trajectory": CLOSEST_ENCOUNTER_TRAJECTORY,
    "top_encounter_trajectories": TOP_ENCOUNTER_TRAJECTORIES,
    "vessel_name_counts": VESSEL_NAME_COUNTS,
    "vessel_dominant_names": VESSEL_DOMINANT_NAMES,
    "named_candidates": NAMED_CANDIDATES,
    "physical_collision_pairs": PHYSICAL_COLLISION_PAIRS,
    "vessel_pair_encounters": VESSEL_PAIR_ENCOUNTERS,
    "encounter_type_classification": ENCOUNTER_TYPE_CLASSIFICATION,
    "closest_encounter_per_day": CLOSEST_ENCOUNTER_PER_DAY,
    "vessel_encounter_counts": VESSEL_ENCOUNTER_COUNTS,
    "encounter_hotspots": ENCOUNTER_HOTSPOTS,
    "space_time_cell_load": SPACE_TIME_CELL_LOAD,
    "traffic_density_grid": TRAFFIC_DENSITY_GRID,
    "vessel_daily_activity": VESSEL_DAILY_ACTIVITY,
    "vessel_last_position": VESSEL_LAST_POSITION,
    "invalid_value_profile": INVALID_VALUE_PROFILE,
    "mmsi_class_profile": MMSI_CLASS_PROFILE,
    "repeated_fixes": REPEATED_FIXES,
    "file_ingest_audit": FILE_INGEST_AUDIT,
    "receiver_daily_coverage": RECEIVER_DAILY_COVERAGE,
    "redelivery_diff": REDELIVERY_DIFF,
    "study_area_points": STUDY_AREA_POINTS,
    "encounter_episodes": ENCOUNTER_EPISODES,
    "cpa_tcpa_projection": CPA_TCPA_PROJECTION,
    "reporting_gaps": REPORTING_GAPS,
    "reporting_interval_stats": REPORTING_INTERVAL_STATS,
    "name_changes": NAME_CHANGES,
    "vessel_static_profile": VESSEL_STATIC_PROFILE,
    "closest_encounter_per_area": CLOSEST_ENCOUNTER_PER_AREA,
    "encounters_per_area": ENCOUNTERS_PER_AREA,
    "stationary_periods": STATIONARY_PERIODS,
    "encounter_verification": ENCOUNTER_VERIFICATION,
    "encounter_aftermath": ENCOUNTER_AFTERMATH,
    "dark_periods": DARK_PERIODS,
    "stop_places": STOP_PLACES,
    "port_voyages": PORT_VOYAGES,
    "redelivery_encounter_corrections": REDELIVERY_ENCOUNTER_CORRECTIONS,
    "give_way_check": GIVE_WAY_CHECK,
    "early_collision_warnings": EARLY_COLLISION_WARNINGS,
    "meetings_at_rest": MEETINGS_AT_REST,
    "voyage_declarations": VOYAGE_DECLARATIONS,
}
