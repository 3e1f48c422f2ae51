"""Reports on audience feeds, labels, compositions and day ranges against their reference SQL."""

import pytest

from rightsflow.operators import audience_feeds as AF
from rightsflow.operators import labels, summaries
from tests.cases import FOLDERS, folder_path
from tests.oracle import duck


@pytest.mark.parametrize("folder", FOLDERS)
def test_range_summary(spark, folder):
    base = folder_path(folder)
    want = {r[:2]: r[2:] for r in duck(base).execute(summaries.RANGE_SUMMARY_EXACT_SQL).fetchall()}
    got = {tuple(r[:2]): tuple(r[2:]) for r in summaries.range_summary_job(spark, base).collect()}
    assert got.keys() == want.keys()
    for key, found in got.items():
        exact = want[key]
        assert found[0] == exact[0] and found[5:] == exact[5:], key
        assert all(abs(f - e) <= (1 if e < 20 else 0.05 * e) for f, e in zip(found[1:5], exact[1:5])), (key, found, exact)


@pytest.mark.parametrize("job", [AF.views_by_country_job, AF.video_reach_job, AF.video_demographics_job, AF.video_traffic_sources_job,
                                 AF.subscriber_trend_job, AF.interaction_trend_job, AF.impute_engagement_job])
def test_audience_reports_find_rows(spark, small_dir, job):
    assert job(spark, small_dir).count() > 0


def test_reach_keeps_impressions(spark, sf_dir):
    con = duck(sf_dir)
    want = con.execute("SELECT sum(impressions) FROM audience_daily WHERE feed = 'reach' AND day BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'").fetchall()[0][0]
    rows = AF.video_reach_job(spark, sf_dir).collect()
    assert sum(r.impressions for r in rows) == want
    assert all(abs(r.ctr - (100 * r.views / r.impressions if r.impressions else 0)) < 1e-9 for r in rows)
