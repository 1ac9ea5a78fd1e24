"""Physical plan properties that matter at scale."""

from __future__ import annotations

from tasador import jobs
from tasador.sources.requests import read_requests
from tasador.sources.listings import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_request_reading_scans_once_without_shuffle(spark, small_dir):
    plan = plan_text(read_requests(read_table(spark, small_dir, "request_files")))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_cleaning_prunes_listing_columns(spark, small_dir):
    plan = plan_text(jobs.clean_listings(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    for unused in ("description", "title", "lat", "lon", "currency"):
        assert unused not in scan.split("ReadSchema")[-1]


def test_no_cross_or_nested_loop_joins_in_listing_jobs(spark, small_dir):
    for job in (jobs.price_band_summary, jobs.monthly_drift, jobs.neighborhood_price_per_m2,
                jobs.stratified_split, jobs.categorical_drift_job):
        plan = plan_text(job(spark, small_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
