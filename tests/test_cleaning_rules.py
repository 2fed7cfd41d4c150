"""Edges of each cleaning rule and of the jump filter, on made-up reports."""

import datetime as dt

from pyspark.sql import functions as F

from rows import hms, raw, raw_frame
from wakeline.operators import cleaning
from wakeline.operators.sequence import time_chunk, with_previous
from wakeline.sinks.writers import stored
from wakeline.sources.reports import as_double, type_reports

C_LAT, C_LON = 55.225, 14.245


def clean_ids(spark, rows, **rules):
    typed = type_reports(raw_frame(spark, rows))
    r = cleaning.DEFAULT_RULES.with_area(**rules) if rules else cleaning.DEFAULT_RULES
    return sorted((r.mmsi, r.event_time.strftime("%d %H:%M:%S")) for r in cleaning.clean_reports(typed, r).collect())


def test_typing_never_fails_on_bad_text(spark):
    rows = [
        raw("bad", 219000001, C_LAT, C_LON),
        raw("31/02/2021 00:00:00", 219000001, C_LAT, C_LON),
        raw("2021-12-01T00:00:00", "12.5", "n/a", "181.0x", sog="n/a"),
        raw("1/12/2021 00:00:00", " 219000003 ", C_LAT, C_LON),
    ]
    typed = type_reports(raw_frame(spark, rows)).collect()
    assert [r.event_time for r in typed] == [None, None, None, None]
    assert typed[2].mmsi is None and typed[2].lat is None and typed[2].lon is None and typed[2].sog is None
    assert typed[3].mmsi == 219000003


def test_time_range_is_half_open(spark):
    rows = [raw("01/12/2021 00:00:00", 219000001, C_LAT, C_LON), raw("01/01/2022 00:00:00", 219000002, C_LAT, C_LON)]
    assert clean_ids(spark, rows) == [(219000001, "01 00:00:00")]


def test_mmsi_bounds(spark):
    rows = [raw(hms(1, i), m, C_LAT, C_LON) for i, m in enumerate([100000000, 999999999, 99999999, 1000000000, None])]
    assert [m for m, _ in clean_ids(spark, rows)] == [100000000, 999999999]


def test_position_and_area(spark):
    rows = [
        raw(hms(1, 0), 219000001, 90.0, C_LON, ),
        raw(hms(1, 1), 219000002, 91.0, 181.0),
        raw(hms(1, 2), 219000003, None, C_LON),
        raw(hms(1, 3), 219000004, 55.95, 15.55),
        raw(hms(1, 4), 219000005, C_LAT + 0.5, C_LON),
    ]
    assert [m for m, _ in clean_ids(spark, rows)] == [219000005]
    funnel = {r.stage: r.rows_after for r in cleaning.cleaning_funnel(type_reports(raw_frame(spark, rows))).collect()}
    assert funnel["position"] == 3 and funnel["box"] == 2 and funnel["radius"] == 1


def test_speed_and_status(spark):
    speeds = ["1.0", "55.0", "0.9", "55.1", None, "NaN"]
    rows = [raw(hms(1, i), 219000001 + i, C_LAT, C_LON, sog=s) for i, s in enumerate(speeds)]
    statuses = [None, "Unknown value", "Undefined", "At anchor", "MOORED  ", "Not defined", "Reserved for HSC"]
    rows += [raw(hms(2, i), 219000101 + i, C_LAT, C_LON, status=s) for i, s in enumerate(statuses)]
    kept = [m for m, _ in clean_ids(spark, rows)]
    assert kept == [219000001, 219000002, 219000101, 219000102, 219000103]


def test_short_gaps_are_dropped_unless_exempt(spark):
    rows = [raw(hms(1, t), 219000001, C_LAT + t * 1e-5, C_LON) for t in (0, 10, 20, 50)]
    assert clean_ids(spark, rows) == [(219000001, "01 00:00:00"), (219000001, "01 00:00:50")]
    assert len(clean_ids(spark, rows, keep_short_gaps=True)) == 4


def test_same_second_far_fixes_are_kept(spark):
    rows = [raw(hms(1, 0), 219000001, C_LAT, C_LON), raw(hms(1, 0), 219000001, C_LAT + 0.15, C_LON)]
    typed = type_reports(raw_frame(spark, rows))
    out = cleaning.clean_reports(typed).orderBy("lat").collect()
    assert len(out) == 2 and out[1].observed_speed_knots is None and out[1].dt_hours == 0.0


def test_a_spike_also_removes_the_next_fix(spark):
    rows = [raw(hms(1, t), 219000001, C_LAT + (0.2 if t == 60 else 0.0) + t * 1e-6, C_LON) for t in (0, 60, 120, 180)]
    assert clean_ids(spark, rows) == [(219000001, "01 00:00:00"), (219000001, "01 00:03:00")]
    outliers = cleaning.jump_outliers(cleaning.fix_segments(type_reports(raw_frame(spark, rows)))).collect()
    assert sorted(r.reason for r in outliers) == ["too_fast", "too_fast"]


def test_predecessor_crosses_chunk_boundaries(spark):
    # One fix every 40 s for two hours; chunks of 60 s hold one or two fixes each.
    rows = [raw(hms(3, t), 219000009, C_LAT + t * 2e-6, C_LON) for t in range(0, 7200, 40)]
    typed = type_reports(raw_frame(spark, rows))
    small = cleaning.fix_segments(typed, cleaning.DEFAULT_RULES.with_area(chunk_seconds=60))
    big = cleaning.fix_segments(typed, cleaning.DEFAULT_RULES.with_area(chunk_seconds=86400))
    cols = ["event_time", "prev_time", "prev_lat", "kept"]
    assert sorted(small.select(*cols).collect()) == sorted(big.select(*cols).collect())
    assert small.where(F.col("prev_time").isNull()).count() == 1


def test_rejections_and_clean_points_add_up(spark):
    rows = [raw(hms(1, t), 219000001, C_LAT, C_LON) for t in (0, 5, 100)] + [raw("bad", 219000002, C_LAT, C_LON)]
    frame = raw_frame(spark, rows)
    rej = cleaning.report_rejections(frame).collect()
    clean = cleaning.clean_reports(type_reports(frame)).count()
    assert len(rej) + clean == len(rows)
    assert sorted(r.reason for r in rej) == ["jump", "time"]


def test_numbers_with_a_type_letter_are_not_numbers(spark):
    texts = ["14f", "55.2d", "7.D ", "14", " 55.2", "1e2", "x", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.v for r in rows.select("i", as_double("t").alias("v")).orderBy("i").collect()] == [None, None, None, 14.0, 55.2, 100.0, None, None]


def test_audits_parse_delivered_text_once(spark):
    reports = stored(raw_frame(spark, [raw(hms(1, 60 * i), 219000001, 55.2, 14.2, sog=s) for i, s in enumerate(["6.0", "0.1", "7.0"])]))
    for audit in (cleaning.cleaning_funnel(type_reports(reports)), cleaning.report_rejections(reports)):
        assert audit.count() and not set(audit.inputFiles()) & set(reports.inputFiles())


def test_previous_fix_moves_rows_once(spark):
    columns = "mmsi long, event_time timestamp, lat double, lon double, note string"
    fixes = spark.createDataFrame([(1, dt.datetime(2021, 12, 1, 0, m), 55.0, 14.0, "") for m in (0, 5, 25)], columns)
    found = with_previous(fixes, "mmsi", ["event_time", "lat", "lon"], ["event_time"], time_chunk("event_time", 600))
    assert [r.prev_event_time and r.prev_event_time.minute for r in found.orderBy("event_time").collect()] == [None, 0, 5]
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 1
