"""Physical plans: no Python evaluation, no cartesian products, filters pushed
into the Parquet scans and only the needed columns read."""

from kinlink.plans import jobs

from .conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_resolution_plan_is_native(spark):
    plan = _plan(jobs.resolve_identities(spark, str(data_root() / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_pushes_filter_and_prunes_columns(spark):
    plan = _plan(jobs.prepare_emails(spark, str(data_root() / "sf0.001")))
    assert "PushedFilters: [IsNotNull(email_id)" in plan
    assert "dl_loaded_at" not in plan
