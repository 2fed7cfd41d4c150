"""The approximate jobs stay within their stated bounds of the exact answers (sf0.01 tables)."""

import math

import pytest
from pyspark.sql import functions as F

from wakeline.functions.timecols import utc_date
from wakeline.plans import jobs


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return jobs.shared_clean_points(spark, f"{data_dir}/sf0.01")


def test_distinct_vessels_per_cell(spark, data_dir, clean):
    exact = clean.groupBy(
        utc_date("event_time").alias("day"),
        F.floor(F.col("lat") / 0.1).cast("long").alias("lat_cell"),
        F.floor(F.col("lon") / 0.1).cast("long").alias("lon_cell"),
    ).agg(F.countDistinct("mmsi").alias("n"), F.count(F.lit(1)).alias("f"))
    got = jobs.approx_distinct_vessels_per_cell(spark, f"{data_dir}/sf0.01")
    rows = got.join(exact, ["day", "lat_cell", "lon_cell"], "full_outer").collect()
    for r in rows:
        assert r.n is not None and r.vessels_estimate is not None and r.fixes == r.f
        bound = 1 if r.n < 20 else 0.05 * r.n
        assert r.vessels_estimate >= 1 and abs(r.vessels_estimate - r.n) <= bound


def test_speed_quantiles_and_anomalies(spark, data_dir, clean):
    groups = {}
    for r in clean.select("ship_type", "sog").collect():
        groups.setdefault(r.ship_type, []).append(r.sog)
    got = {r.ship_type: r for r in jobs.approx_speed_quantiles_by_ship_type(spark, f"{data_dir}/sf0.01").collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].fixes == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
    flagged = jobs.speed_anomalies(spark, f"{data_dir}/sf0.01").collect()
    per_group = {}
    for r in flagged:
        per_group.setdefault(r.ship_type, []).append(r.sog)
    for key, values in groups.items():
        n = len(values)
        lo, hi = values[math.ceil(0.985 * n) - 1], values[math.ceil(0.995 * n) - 1]
        got_rows = sorted(per_group.get(key, []))
        assert all(x > lo for x in got_rows)
        assert sum(1 for x in values if x > hi) <= len(got_rows)


def test_busiest_cells(spark, data_dir, clean):
    exact = {
        (r.a, r.b): r.c
        for r in clean.groupBy(F.floor(F.col("lat") / 0.02).alias("a"), F.floor(F.col("lon") / 0.02).alias("b"))
        .agg(F.count(F.lit(1)).alias("c"))
        .collect()
    }
    got = jobs.approx_busiest_cells(spark, f"{data_dir}/sf0.01").collect()
    c20 = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert len(got) == min(20, len(exact))
    for r in got:
        c = exact[(r.lat_cell, r.lon_cell)]
        assert abs(r.fixes_estimate - c) <= 0.01 * c and c >= 0.98 * c20
    chosen = {(r.lat_cell, r.lon_cell) for r in got}
    assert all(k in chosen for k, c in exact.items() if c > 1.02 * c20)


def test_candidate_total(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    exact = jobs.encounter_candidates(spark, base)
    n, pairs = exact.count(), exact.select("mmsi_a", "mmsi_b").distinct().count()
    est = jobs.approx_candidate_total(spark, base).first()
    assert abs(est.candidates_estimate - n) <= 0.05 * n and abs(est.vessel_pairs_estimate - pairs) <= 0.05 * pairs
