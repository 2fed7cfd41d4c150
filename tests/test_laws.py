"""Laws that tie the cleaning audit jobs together, on the sf0.01 and odd tables."""

import os

import pytest

from compare import diff_rows, spark_rows
from wakeline.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables next to the scale folders")
    return folder


def test_rejections_and_clean_points_partition_the_raw_rows(spark, base):
    rej = {r.reason: r["count"] for r in jobs.report_rejections(spark, base).groupBy("reason").count().collect()}
    fun = {r.stage: r.rows_after for r in jobs.cleaning_funnel(spark, base).collect()}
    clean = jobs.clean_reports(spark, base).count()
    assert sum(rej.values()) + clean == fun["raw"] and fun["jump"] == clean
    drops = {
        "time": fun["raw"] - fun["time"], "mmsi": fun["time"] - fun["mmsi"], "position": fun["mmsi"] - fun["position"],
        "area": fun["position"] - fun["radius"], "speed": fun["radius"] - fun["speed"],
        "status": fun["speed"] - fun["status"], "jump": fun["status"] - fun["jump"],
    }
    assert {k: rej.get(k, 0) for k in drops} == drops
    stages = [fun[s] for s in ["raw", "time", "mmsi", "position", "box", "radius", "speed", "status", "jump"]]
    assert stages == sorted(stages, reverse=True)


def test_kept_segments_are_the_clean_points(spark, base):
    seg = jobs.fix_segments(spark, base)
    clean = jobs.clean_reports(spark, base)
    assert seg.where("kept").count() == clean.count()
    assert jobs.jump_outliers(spark, base).count() == seg.count() - clean.count()


def test_short_gap_reading_keeps_every_clean_point(spark, base):
    exempt = jobs.clean_reports_short_gap_exempt(spark, base)
    assert jobs.clean_reports(spark, base).select(*exempt.columns).exceptAll(exempt).count() == 0


def test_wide_search_contains_the_default_one(spark, base):
    wide = jobs.encounter_candidates_custom(spark, base).where("time_delta_seconds <= 60 AND distance_nm <= 0.25")
    narrow = jobs.encounter_candidates(spark, base).select(*wide.columns)
    assert diff_rows(spark_rows(wide), spark_rows(narrow)) is None


def test_summary_agrees_with_ranking_and_counts(spark, base):
    summary = jobs.encounter_report(spark, base).collect()
    cands = jobs.encounter_candidates(spark, base)
    n = cands.count()
    if n == 0:
        assert summary == []
        return
    (s,) = summary
    first = jobs.top_encounters(spark, base).first()
    assert (s.mmsi_a, s.mmsi_b, s.distance_nm, s.time_delta_seconds) == (
        first.mmsi_a, first.mmsi_b, first.distance_nm, first.time_delta_seconds
    )
    assert s.collision_time == first.collision_time.strftime("%Y-%m-%d %H:%M:%S")
    assert s.clean_points_processed == jobs.clean_reports(spark, base).count()
    assert s.candidate_pairs_reported == min(100, n)
    assert s.likely_physical_collision == (s.distance_nm <= 0.05) and s.name_a and s.name_b
