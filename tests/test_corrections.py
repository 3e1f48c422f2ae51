import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rightsflow.operators import corrections as C
from rightsflow.operators import statements as ST
from rightsflow.sources.partitions import replace_partitions, replace_periods, retract_partitions
from rightsflow.sources.tables import Tables
from tests.cases import FOLDERS, check

CASES = [
    (C.reconcile_labels_job, C.RECONCILE_LABELS_SQL),
    (C.correct_labels_job, C.CORRECT_LABELS_SQL),
    (C.apply_resolutions_job, C.APPLY_RESOLUTIONS_SQL),
    (C.retract_period_job, C.RETRACT_PERIOD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sql(spark, job, sql, folder):
    check(spark, job, sql, folder)


def test_duplicate_mapping_ids_rejected(spark, sf_dir):
    subs = Tables(spark, sf_dir).subscription_lines
    with pytest.raises(ValueError):
        C.apply_resolutions(subs, [("A1", "x", ""), ("A1", "y", "")])
    with pytest.raises(ValueError):
        C.correct_labels(Tables(spark, sf_dir).ads_lines, [("A1", "x"), ("A1", "y")])


def test_corrections_keep_row_counts(spark, sf_dir):
    t = Tables(spark, sf_dir)
    assert C.apply_resolutions_job(spark, sf_dir).count() == t.subscription_lines.count()
    assert C.reconcile_labels_job(spark, sf_dir).count() == t.ads_lines.where("upload_month = 202403").count()


def _snapshot(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(root, f)
                out[p] = os.path.getsize(p)
    return out


def test_replace_is_idempotent_and_leaves_other_months(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    path = os.path.join(scratch, "ads_facts")
    for month in (202402, 202403):
        replace_partitions(ST.load_ads_statement(t.ads_lines, t.tax_rates, month), path,
                           ["cms_id", "upload_month"], ["video_id"])
    feb = {p: s for p, s in _snapshot(path).items() if "upload_month=202402" in p}
    first = spark.read.parquet(path).where("upload_month = 202403").count()
    replace_partitions(ST.load_ads_statement(t.ads_lines, t.tax_rates, 202403), path, ["cms_id", "upload_month"])
    assert spark.read.parquet(path).where("upload_month = 202403").count() == first
    assert {p: s for p, s in _snapshot(path).items() if "upload_month=202402" in p} == feb
    tenant = C.busiest_tenant(t.ads_lines).first().cms_id
    retract_partitions(spark, path, ["cms_id", "upload_month"], [{"cms_id": tenant, "upload_month": 202403}])
    left = spark.read.parquet(path)
    assert left.where((F.col("cms_id") == tenant) & (F.col("upload_month") == 202403)).count() == 0
    assert left.where("upload_month = 202402").count() > 0
    assert {p: s for p, s in _snapshot(path).items() if "upload_month=202402" in p} == feb


def test_retraction_leaves_other_periods_alone(spark, scratch):
    rows = [(cms, month, f"{cms}{month}{i}") for cms in ("a", "b") for month in (202402, 202403) for i in range(3)]
    replace_periods(spark.createDataFrame(rows, "cms_id string, upload_month int, line string"), scratch + "/lines", C.TENANT_MONTH)
    files = lambda: {p: p.read_bytes() for p in Path(scratch, "lines").rglob("*.parquet")}
    before = files()
    assert C.retract_period(spark, {"lines": scratch + "/lines"}, "a", 202403).collect() == [("lines", 9, 3)]
    assert files() == {p: data for p, data in before.items() if "cms_id_period=a/upload_month_period=202403" not in str(p)}
    assert C.retract_period(spark, {"lines": scratch + "/lines"}, "a", 202403).collect() == [("lines", 9, 0)]


def test_mappings_that_change_nothing_rewrite_nothing(spark, small_dir):
    subs = Tables(spark, small_dir).subscription_lines
    asset = subs.where("asset_id <> ''").first()
    assert C.resolve_lines(subs, [(asset.asset_id, "another label", "")]).where("changed").count() > 0
    same = subs.where(F.col("asset_id") == asset.asset_id).where(F.col("asset_labels") == asset.asset_labels)
    assert C.resolve_lines(same, [(asset.asset_id, asset.asset_labels, "")]).where("changed").count() == 0
