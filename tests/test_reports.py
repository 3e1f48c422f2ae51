import pytest

from rightsflow.operators import reports as R
from tests.oracle import assert_same, duck

CASES = [
    (R.revenue_daily_job, R.REVENUE_DAILY_SQL),
    (R.views_daily_job, R.VIEWS_DAILY_SQL),
    (R.rollup_daily_summary_job, R.ROLLUP_DAILY_SUMMARY_SQL),
    (R.revenue_split_job, R.REVENUE_SPLIT_SQL),
    (R.monthly_summary_job, R.MONTHLY_SUMMARY_SQL),
    (R.revenue_by_label_job, R.REVENUE_BY_LABEL_SQL),
    (R.subscription_breakdown_job, R.SUBSCRIPTION_BREAKDOWN_SQL),
    (R.claim_summary_job, R.CLAIM_SUMMARY_SQL),
    (R.period_row_counts_job, R.PERIOD_ROW_COUNTS_SQL),
    (R.revenue_by_isrc_job, R.REVENUE_BY_ISRC_SQL),
    (R.revenue_by_asset_job, R.REVENUE_BY_ASSET_SQL),
    (R.revenue_by_territory_job, R.REVENUE_BY_TERRITORY_SQL),
    (R.assets_by_upc_job, R.ASSETS_BY_UPC_SQL),
    (R.top_assets_job, R.TOP_ASSETS_SQL),
    (R.top_videos_job, R.TOP_VIDEOS_SQL),
    (R.top_channels_job, R.TOP_CHANNELS_SQL),
    (R.top_countries_job, R.TOP_COUNTRIES_SQL),
    (R.top_artists_job, R.TOP_ARTISTS_SQL),
    (R.unresolved_assets_job, R.UNRESOLVED_ASSETS_SQL),
    (R.asset_catalog_job, R.ASSET_CATALOG_SQL),
    (R.monetization_audit_job, R.MONETIZATION_AUDIT_SQL),
    (R.search_rows_job, R.SEARCH_ROWS_SQL),
    (R.search_totals_job, R.SEARCH_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, folder):
    import os
    from tests.conftest import data_root
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root().rstrip("/")), folder)
    if not os.path.isdir(base):
        pytest.skip(f"{folder} not available")
    assert_same(job(spark, base), duck(base), sql)


def test_approx_summary_within_error(spark, sf_dir):
    got = {(r.cms_id, r.report_type): r for r in R.approx_monthly_summary_job(spark, sf_dir).collect()}
    con = duck(sf_dir)
    exact = con.execute("""SELECT cms_id, report_type, count(*), count(DISTINCT asset_id), count(DISTINCT video_id),
                           count(DISTINCT country) FROM ads_lines GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for cms, rt, rows, assets, videos, countries in exact:
        r = got[(cms, rt)]
        assert r.rows == rows
        for est, true in ((r.assets, assets), (r.videos, videos), (r.countries, countries)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)
