"""Name normalisation, same-second conflicts, id classes and the encounter graph on made-up rows."""

import datetime as dt
import itertools
import math
import random
import unicodedata

import numpy as np
import pandas as pd

from rows import hms, raw, raw_frame
from wakeline.operators import graph, quality
from wakeline.sinks.writers import stored
from wakeline.sources.reports import type_reports


def test_name_forms_do_not_make_new_names(spark):
    composed = "ÅSA ØRN"
    decomposed = unicodedata.normalize("NFD", composed)
    assert composed != decomposed
    names = [composed, decomposed, "åsa ørn@@@", "  ÅSA  ØRN ", "OTHER NAME"]
    rows = [raw(hms(1, i), 219000001, 55.2, 14.2, name=n) for i, n in enumerate(names)]
    rows += [raw(hms(1, 9), 219000002, 55.2, 14.2, name=composed)]
    out = sorted((r.mmsi, r.name, r.reports) for r in quality.name_changes(type_reports(raw_frame(spark, rows))).collect())
    assert out == [(219000001, "OTHER NAME", 1), (219000001, "ÅSA ØRN", 4)]


def test_same_second_separation_is_the_largest_pair(spark):
    rnd = random.Random(11)
    pts = [(55 + rnd.random() * 0.2, 14 + rnd.random() * 0.2) for _ in range(40)]
    rows = [raw(hms(1, 0), 219000001, la, lo) for la, lo in pts] + [raw(hms(1, 5), 219000001, 55.0, 14.0)] * 2
    rows += [raw(hms(1, 7), 219000002, 55.0, 14.0), raw(hms(1, 7), 219000002, 55.1, 14.0)]
    out = {(r.mmsi, r.positions): r for r in quality.same_second_conflicts(type_reports(raw_frame(spark, rows))).collect()}

    def hav(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        x = math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 3440.065 * math.asin(math.sqrt(x))

    best = max(hav(a, b) for a, b in itertools.combinations(pts, 2))
    assert set(out) == {(219000001, 40), (219000002, 2)}
    assert math.isclose(out[(219000001, 40)].max_separation_nm, best, rel_tol=1e-9)
    assert math.isclose(out[(219000002, 2)].max_separation_nm, hav((55.0, 14.0), (55.1, 14.0)), rel_tol=1e-9)


def test_id_classes(spark):
    ids = ["219000001", "2190001", "002190001", "111219001", "992190001", "982190001", "12.5", "21900000", "819000001"]
    rows = [raw(hms(1, i), m, 55.2, 14.2) for i, m in enumerate(ids)]
    got = {r.id_class: r.rows for r in quality.mmsi_class_profile(raw_frame(spark, rows)).collect()}
    assert got == {"ship": 1, "base_station": 2, "sar_aircraft": 1, "aid_to_navigation": 1, "craft_associated": 1, "invalid": 3}


def _candidates(spark, pairs):
    t = dt.datetime(2021, 12, 1)
    return spark.createDataFrame([(a, b, t) for a, b in pairs], "mmsi_a long, mmsi_b long, collision_time timestamp")


def test_components_are_smallest_reachable_id(spark):
    pairs = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7), (7, 8), (10, 11), (11, 12), (20, 21), (1, 2)]
    got = {r.mmsi: (r.component_id, r.component_size) for r in graph.connected_components(graph.encounter_edges(_candidates(spark, pairs))).collect()}
    assert got == {**{v: (1, 8) for v in range(1, 9)}, 10: (10, 3), 11: (10, 3), 12: (10, 3), 20: (20, 2), 21: (20, 2)}


def test_pagerank_solves_the_equations(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (10, 11)]
    got = {r.mmsi: (r.degree, r.rank) for r in graph.pagerank(graph.encounter_edges(_candidates(spark, pairs))).collect()}
    nbrs = {}
    for a, b in set(pairs):
        nbrs.setdefault(a, set()).add(b)
        nbrs.setdefault(b, set()).add(a)
    n = len(nbrs)
    assert math.isclose(sum(r for _, r in got.values()), 1.0, rel_tol=1e-9)
    for v, ns in nbrs.items():
        expect = 0.15 / n + 0.85 * sum(got[u][1] / len(nbrs[u]) for u in ns)
        assert got[v][0] == len(ns)
        assert math.isclose(got[v][1], expect, rel_tol=1e-9)


def test_separation_of_positions_all_over_the_globe():
    rnd = np.random.default_rng(3)
    for spread in (1, 40, 120, 180):
        lat, lon = rnd.uniform(-spread / 2, spread / 2, 30), rnd.uniform(-spread, spread, 30)
        group = pd.DataFrame({"mmsi": 1, "event_time": pd.Timestamp("2021-12-01"), "lat": lat, "lon": lon})
        p, m = np.radians(lat), np.radians(lon)
        xyz = np.stack([np.cos(p) * np.cos(m), np.cos(p) * np.sin(m), np.sin(p)], axis=1)
        farthest = quality.EARTH_RADIUS_NM * np.arccos(np.clip(xyz @ xyz.T, -1, 1)).max()
        assert abs(quality._diameter_rows(group)["max_separation_nm"][0] - farthest) < 1e-3


def test_same_second_conflicts_parse_delivered_text_once(spark):
    reports = stored(raw_frame(spark, [raw(hms(1, 0), 219000001, 55.0 + i / 10, 14.0) for i in range(3)]))
    conflicts = quality.same_second_conflicts(type_reports(reports))
    assert conflicts.count() == 1 and not set(conflicts.inputFiles()) & set(reports.inputFiles())


def test_pagerank_computes_its_edges_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "src long, dst long").mapInPandas(counted, "src long, dst long")
    assert {r.mmsi: r.degree for r in graph.pagerank(edges).collect()} == {1: 1, 2: 2, 3: 1}
    assert computed.value == 4
