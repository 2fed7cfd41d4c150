"""Plan shape: filters and column pruning reach the scan, no Python or Cartesian steps in the core jobs."""

from wakeline.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_prunes_and_pushes_down(spark, data_dir):
    clean = jobs.clean_points(spark, f"{data_dir}/sf0.01")
    plan = plan_text(clean)
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), IsNotNull(sog)" in plan
    for unused in ("imo", "destination", "draught", "eta", "cargo_type"):
        assert f"{unused}:" not in plan.split("ReadSchema:")[1].split("\n")[0]
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_encounter_jobs_have_no_cartesian_or_python_steps(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    for job in (jobs.encounter_candidates, jobs.top_encounters, jobs.vessel_pair_encounters, jobs.closest_encounter_per_area):
        plan = plan_text(job(spark, base))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_candidates_read_stored_clean_points_not_raw_reports(spark, data_dir):
    plan = plan_text(jobs.encounter_candidates(spark, f"{data_dir}/sf0.01"))
    assert "ais_reports.parquet" not in plan
