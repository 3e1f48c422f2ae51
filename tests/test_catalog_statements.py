import pytest

from rightsflow.operators import catalog as C
from rightsflow.operators import statements as ST
from tests.cases import FOLDERS, check

CASES = [
    (C.latest_asset_metadata_job, C.LATEST_ASSET_METADATA_SQL),
    (C.latest_video_metadata_job, C.LATEST_VIDEO_METADATA_SQL),
    (C.collapse_video_summary_job, C.COLLAPSE_VIDEO_SUMMARY_SQL),
    (C.load_asset_metadata_job, C.LOAD_ASSET_METADATA_SQL),
    (C.load_video_metadata_job, C.LOAD_VIDEO_METADATA_SQL),
    (C.load_claims_daily_job, C.LOAD_CLAIMS_DAILY_SQL),
    (C.load_device_views_job, C.LOAD_DEVICE_VIEWS_SQL),
    (C.upsert_channel_labels_job, C.UPSERT_CHANNEL_LABELS_SQL),
    (ST.enrich_ads_statement_job, ST.ENRICH_ADS_STATEMENT_SQL),
    (ST.load_ads_statement_job, ST.LOAD_ADS_STATEMENT_SQL),
    (ST.statement_totals_job, ST.STATEMENT_TOTALS_SQL),
    (ST.conform_ads_lines_job, ST.CONFORM_ADS_LINES_SQL),
    (ST.unified_revenue_job, ST.UNIFIED_REVENUE_SQL),
    (ST.export_statement_lines_job, ST.EXPORT_STATEMENT_LINES_SQL),
    (ST.diff_statement_job, ST.DIFF_STATEMENT_SQL),
    (ST.metadata_completeness_job, ST.METADATA_COMPLETENESS_SQL),
    (ST.duplicate_line_report_job, ST.DUPLICATE_LINE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sql(spark, job, sql, folder):
    check(spark, job, sql, folder)


def test_tax_rates_pick_one_sent_row(spark, sf_dir):
    from rightsflow.sources.tables import Tables
    t = Tables(spark, sf_dir)
    out = C.load_tax_rates(t.tax_rates)
    keys = out.groupBy("cms_id", "upload_month", "channel_id", "revenue_source").count()
    assert keys.where("count > 1").count() == 0
    assert out.where("channel_id = '' or channel_id is null").count() == 0
