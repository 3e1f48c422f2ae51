from pyspark.sql import functions as F

from rightsflow.functions.versions import latest_deliveries
from rightsflow.operators.daily import channel_residuals
from rightsflow.plans import daily
from rightsflow.sources.tables import Tables


def test_daily_load_conserves_revenue(spark, sf_dir):
    t = Tables(spark, sf_dir)
    facts = daily.load_daily_estimates_job(spark, sf_dir).cache()
    video_rows = facts.where(F.col("delivery_id").isNotNull())
    got = video_rows.agg(F.sum("estimated_partner_revenue"), F.count(F.lit(1))).first()
    want = latest_deliveries(t.video_revenue_daily).agg(F.sum("estimated_partner_revenue")).first()[0]
    assert abs(float(got[0]) - float(want)) <= got[1] * 1e-10
    residual_rows = facts.where(F.col("delivery_id").isNull())
    assert residual_rows.count() == channel_residuals(t.owner_revenue_daily, t.video_revenue_daily).count()
    assert facts.where(F.col("asset_id").isNull() | (F.col("asset_id") == "")).where(
        F.col("delivery_id").isNotNull()).count() == 0
    facts.unpersist()


def test_estimated_reports_agree_with_facts(spark, sf_dir):
    from rightsflow.operators import estimated_reports as ER
    facts = daily.load_daily_estimates_job(spark, sf_dir).cache()
    march = facts.where("day between '2024-03-01' and '2024-03-31'")
    total = march.agg(F.sum("estimated_partner_revenue")).first()[0]
    assert ER.revenue_daily(facts).agg(F.sum("partner_revenue")).first()[0] == total
    assert ER.monthly_summary(facts).agg(F.sum("rows")).first()[0] == march.count()
    top = ER.top_assets(facts)
    assert top.groupBy("cms_id").count().where("count > 20").count() == 0
    facts.unpersist()
