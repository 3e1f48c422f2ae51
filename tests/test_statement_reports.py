"""Reports over labels, estimates and delivered files, and the exports and corrections beside them."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rightsflow.operators import attribution, corrections, estimates, labels, search, statements
from tests.cases import FOLDERS, check

CASES = [
    (attribution.attribute_direct_job, attribution.ATTRIBUTE_DIRECT_SQL),
    (corrections.resolve_statement_metadata_job, corrections.RESOLVE_STATEMENT_METADATA_SQL),
    (estimates.estimate_vs_statement_job, estimates.ESTIMATE_VS_STATEMENT_SQL),
    (estimates.estimated_dashboard_job, estimates.ESTIMATED_DASHBOARD_SQL),
    (labels.label_coverage_job, labels.LABEL_COVERAGE_SQL),
    (labels.label_payouts_job, labels.LABEL_PAYOUTS_SQL),
    (search.search_warehouse_job, search.SEARCH_WAREHOUSE_SQL),
    (statements.claim_summary_by_file_job, statements.CLAIM_SUMMARY_BY_FILE_SQL),
    (statements.export_premium_lines_job, statements.EXPORT_PREMIUM_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sql(spark, job, sql, folder):
    check(spark, job, sql, folder)


def test_premium_export_keeps_odd_texts(spark, scratch):
    # Titles made up for the test: separators, quotes, line ends, padding, a null and an empty text.
    titles = ['a,b', 'say "x"', '"', 'one\ntwo', 'one\r\ntwo', ' padded ', 'back\\slash\\', '#no comment', '007', 'Đêm 夜', None, '']
    rows = [("t", 202403, "X1", title, "Late" if i % 2 else "None") for i, title in enumerate(titles)]
    rows += [("t", 202403, None, "no isrc", ""), ("t", 202402, "X1", "other month", "")]
    lines = spark.createDataFrame(rows, "cms_id string, upload_month int, isrc string, asset_title string, adjustment_type string")
    out = statements.export_premium_lines(lines, scratch + "/export").collect()
    assert sorted((r.asset_title, r.kind) for r in out if r.asset_title is not None) == sorted(
        (t, "adj_sub" if i % 2 else "sub") for i, t in enumerate(titles) if t is not None)
    assert len(out) == len(titles)


def test_large_amounts_count_in_the_file_summary(spark, sf_dir):
    from rightsflow.sources.tables import Tables
    line = Tables(spark, sf_dir).ads_lines.where("owned_views rlike '^[0-9]+$' and day rlike '^2024[0-9]{4}$' and video_id <> ''").limit(1)
    large = line.selectExpr("* except (partner_rev_total)", "'123456789012.5' as partner_rev_total").select(*line.columns)
    row = statements.claim_summary_by_file(large.union(large)).first()
    assert (row.clean_lines, row.partner_after) == (2, Decimal("246913578025"))


def test_repeated_mappings_are_rejected(spark):
    lines = spark.createDataFrame([("t", 202403, "v", "a", "US", "", "1")],
                                  "cms_id string, upload_month int, video_id string, asset_id string, country string, day string, partner_rev_total string")
    fields = "cms_id string, resolve_id string, asset_label string, asset_title string, artist string, isrc string, upc string, record_label string"
    one, other_tenant = ("t", "a", "", "Title", "", "", "", ""), ("u", "a", "x", "", "", "", "", "")
    found = corrections.resolve_metadata(lines, spark.createDataFrame([one, other_tenant], fields)).first()
    assert (found.asset_labels, found.asset_title, found.resolved) == ("", "Title", True)
    with pytest.raises(Exception, match="duplicate"):
        corrections.resolve_metadata(lines, spark.createDataFrame([one, one], fields)).collect()


def test_padded_values_are_rejected(spark, sf_dir):
    from rightsflow.sources.tables import Tables
    clean = Tables(spark, sf_dir).ads_lines.where("owned_views rlike '^[0-9]+$' and day rlike '^2024[0-9]{4}$' and video_id <> ''").limit(1)
    reason = lambda column, text: clean.withColumn(column, F.lit(text)).select(statements.rejection_reason()).first()[0]
    assert [reason("day", "20240301"), reason("day", " 20240301"), reason("yt_rev_total", " "), reason("yt_rev_total", "")] == [
        "", "bad_day", "bad_money", ""]
