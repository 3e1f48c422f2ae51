"""Loads and lookups limited to some days give what the unlimited ones give for those days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rightsflow.operators import estimated_reports as E
from rightsflow.operators.attribution import active_claims_as_of
from rightsflow.operators.daily import in_month
from rightsflow.plans.daily import load_daily_estimates_job
from rightsflow.plans.daily_facts import month_facts
from rightsflow.sources.tables import Tables
from rightsflow.streaming.speed_layer import active_claims_for_days
from tests.cases import FOLDERS, folder_path

KEY = ["cms_id", "video_id", "asset_id", "claim_id", "channel_id", "content_type", "claims_on_video"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_claims_of_many_days_equal_those_of_each_day(spark, folder):
    claims = Tables(spark, folder_path(folder)).claim_snapshots
    days = [dt.date(2023, 1, 1), dt.date(2024, 2, 10), dt.date(2024, 3, 15), dt.date(2025, 1, 1)]
    video_days = claims.select("cms_id", "video_id").distinct().withColumn("day", F.explode(F.array(*map(F.lit, days))))
    found = active_claims_for_days(claims, video_days).select("day", *KEY).collect()
    wanted = [(day, *row) for day in days for row in active_claims_as_of(claims, day).select(*KEY).collect()]
    assert sorted(map(tuple, found)) == sorted(wanted) and wanted


def test_one_month_of_estimates(spark, small_dir):
    month = month_facts(spark, small_dir, 202403)
    whole = load_daily_estimates_job(spark, small_dir).where(in_month("day", 202403))
    assert sorted(map(repr, month.collect())) == sorted(map(repr, whole.collect()))
    best = E.top_items(month, "country", limit=3).collect()
    assert best and all(r.rank <= 3 and r.country for r in best)
