import pytest
from pyspark.sql import functions as F

from rightsflow.operators import daily as D
from rightsflow.sources.tables import Tables
from tests.cases import FOLDERS, check

CASES = [
    (D.current_daily_revenue_job, D.CURRENT_DAILY_REVENUE_SQL),
    (D.rescale_views_job, D.RESCALE_VIEWS_SQL),
    (D.channel_residuals_job, D.CHANNEL_RESIDUALS_SQL),
    (D.channel_remainders_job, D.CHANNEL_REMAINDERS_SQL),
    (D.audit_revenue_job, D.AUDIT_REVENUE_SQL),
    (D.daily_load_metrics_job, D.DAILY_LOAD_METRICS_SQL),
    (D.raw_video_totals_job, D.RAW_VIDEO_TOTALS_SQL),
    (D.rollup_asset_daily_job, D.ROLLUP_ASSET_DAILY_SQL),
    (D.restatement_changes_job, D.RESTATEMENT_CHANGES_SQL),
    (D.revenue_composition_job, D.REVENUE_COMPOSITION_SQL),
    (D.asset_videos_job, D.ASSET_VIDEOS_SQL),
    (D.compare_to_source_job, D.COMPARE_TO_SOURCE_SQL),
    (D.apply_retention_job, D.APPLY_RETENTION_SQL),
    (D.repair_asset_mappings_job, D.REPAIR_ASSET_MAPPINGS_SQL),
    (D.latest_load_status_job, D.LATEST_LOAD_STATUS_SQL),
    (D.job_failure_report_job, D.JOB_FAILURE_REPORT_SQL),
    (D.load_coverage_job, D.LOAD_COVERAGE_SQL),
    (D.available_months_job, D.AVAILABLE_MONTHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sql(spark, job, sql, folder):
    check(spark, job, sql, folder)


def test_views_are_rounded_once(spark):
    from rightsflow.operators.daily import rounded_quotient
    pairs = [(4999999, 10_000_000, 0), (5, 10, 1), (-5, 10, -1), (-4, 10, 0), (7, 2, 4), (0, 3, 0), (10**18, 3, 333333333333333333)]
    df = spark.createDataFrame(pairs, "a long, b long, want long")
    assert [r[0] for r in df.select(rounded_quotient(F.col("a"), F.col("b"))).collect()] == [p[2] for p in pairs]


def test_coverage_skips_impossible_dates(spark, small_dir):
    from rightsflow.operators.daily import load_coverage
    t = Tables(spark, small_dir)
    job = t.load_jobs.limit(1).withColumn("description", F.lit("Sync range: 2024-02-31 to 2024-02-31"))
    assert load_coverage(t.video_revenue_daily, t.load_jobs.unionByName(job)).count() == load_coverage(t.video_revenue_daily, t.load_jobs).count()
