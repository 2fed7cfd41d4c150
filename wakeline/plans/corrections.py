"""How published encounters change once redelivered files replace their originals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.cleaning import DEFAULT_RULES, CleaningRules, apply_point_rules, clean_reports
from wakeline.operators.proximity import DEFAULT_PROXIMITY, POINT_COLUMNS, ProximityParams, encounter_candidates, encounter_candidates_touching
from wakeline.plans.tables import current_reports, superseded_files
from wakeline.sinks.writers import stored


def _pairs(candidates: DataFrame, when: str) -> DataFrame:
    return candidates.groupBy("mmsi_a", "mmsi_b").agg(
        F.count("*").alias(f"candidates_{when}"), F.min("distance_nm").alias(f"min_distance_{when}_nm")
    )


def encounter_corrections(
    typed: DataFrame, manifest: DataFrame, rules: CleaningRules = DEFAULT_RULES, params: ProximityParams = DEFAULT_PROXIMITY
) -> DataFrame:
    """Per vessel pair: its candidates and closest distance with and without superseded files, and what became of it.

    ``status`` is ``withdrawn`` for pairs with candidates only before, ``added``
    for pairs with candidates only after, else ``kept``. A replaced file can only
    change the tracks of vessels it reports, since the jump rule looks at a
    vessel's own fixes, so only their tracks and encounters are computed again.
    """
    clean = stored(clean_reports(typed, rules).select(*POINT_COLUMNS))
    before = stored(_pairs(encounter_candidates(clean, params), "before"))
    replaced = apply_point_rules(typed.join(superseded_files(manifest), "file_name", "left_semi"), rules)
    touched = stored(replaced.select("mmsi").distinct())
    renewed = stored(clean_reports(current_reports(typed, manifest).join(touched, "mmsi", "left_semi"), rules).select(*POINT_COLUMNS))
    current = clean.join(touched, "mmsi", "left_anti").unionByName(renewed)
    again = _pairs(encounter_candidates_touching(renewed, current, params), "after")
    side = lambda s: touched.withColumnRenamed("mmsi", f"mmsi_{s}")
    same = before.join(side("a"), "mmsi_a", "left_anti").join(side("b"), "mmsi_b", "left_anti")
    after = again.unionByName(same.withColumnsRenamed({"candidates_before": "candidates_after", "min_distance_before_nm": "min_distance_after_nm"}))
    both = before.join(after, ["mmsi_a", "mmsi_b"], "full")
    counts = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("candidates_before", "candidates_after")}
    status = F.when(F.col("candidates_after") == 0, "withdrawn").when(F.col("candidates_before") == 0, "added").otherwise("kept")
    return both.withColumns(counts).select(
        "mmsi_a", "mmsi_b", "candidates_before", "candidates_after", "min_distance_before_nm", "min_distance_after_nm", status.alias("status")
    )
