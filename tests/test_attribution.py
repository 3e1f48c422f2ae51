import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rightsflow.functions.versions import latest_deliveries
from rightsflow.operators import attribution as A
from rightsflow.sources.tables import Tables
from tests.cases import FOLDERS, check

CASES = [
    (A.dedupe_claims_job, A.DEDUPE_CLAIMS_SQL),
    (A.active_claims_as_of_job, A.ACTIVE_CLAIMS_AS_OF_SQL),
    (A.infer_claims_job, A.INFER_CLAIMS_SQL),
    (A.resolve_owner_channel_job, A.RESOLVE_OWNER_CHANNEL_SQL),
    (A.claim_view_weights_job, A.CLAIM_VIEW_WEIGHTS_SQL),
    (A.claim_revenue_weights_job, A.CLAIM_REVENUE_WEIGHTS_SQL),
    (A.attribute_equal_split_job, A.ATTRIBUTE_EQUAL_SPLIT_SQL),
    (A.video_universe_job, A.VIDEO_UNIVERSE_SQL),
    (A.channel_universe_job, A.CHANNEL_UNIVERSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sql(spark, job, sql, folder):
    check(spark, job, sql, folder)


def test_revenue_weights_sum_to_one(spark, sf_dir):
    w = A.claim_revenue_weights_job(spark, sf_dir)
    bad = w.groupBy("cms_id", "day", "video_id").agg(F.sum("weight").alias("s")).where(F.abs(F.col("s") - 1) > 1e-9)
    assert bad.count() == 0


def test_weighted_attribution_conserves_money(spark, sf_dir):
    t = Tables(spark, sf_dir)
    out = A.attribute_weighted_job(spark, sf_dir)
    rows = latest_deliveries(t.video_revenue_daily)
    got = out.agg(F.sum("estimated_partner_revenue"), F.count(F.lit(1))).first()
    want = rows.agg(F.sum("estimated_partner_revenue"), F.count(F.lit(1))).first()
    assert got[1] >= want[1]
    # each fanned-out row may round by at most half a unit of the tenth decimal
    assert abs(float(got[0]) - float(want[0])) <= got[1] * 1e-10


def test_cap_never_exceeds_quota(spark, sf_dir):
    out = A.cap_transaction_revenue_job(spark, sf_dir)
    t = Tables(spark, sf_dir)
    quotas = A.channel_transaction_quotas(t.owner_revenue_daily)
    per = out.groupBy("cms_id", "day", "channel_id").agg(F.sum("capped_transaction_revenue").alias("used"))
    j = per.join(quotas, ["cms_id", "day", "channel_id"], "left").withColumn(
        "q", F.coalesce("quota", F.lit(0)))
    assert j.where(F.col("used") > F.col("q") + F.lit(1e-9)).count() == 0


def test_cap_matches_sequential_loop(spark):
    import random
    from decimal import Decimal
    rng = random.Random(7)
    rows, quotas = [], []
    # made-up rows for the test: three channel-days with refunds mixed in
    for ch in ("UCa", "UCb", "UCc"):
        q = Decimal(rng.choice(["5", "12.5", "0", "1000", "1000.5"]))
        quotas.append(("t", "2024-03-01", ch, q))
        for i in range(40):
            amt = Decimal(rng.randint(-300, 900)) / 100
            rows.append(("t", "2024-03-01", ch, f"v{i // 7:03d}", f"a{i % 7}" if i % 7 else None, "US", 1, amt))
    schema = ("cms_id string, day string, channel_id string, video_id string, asset_id string, country string, "
              "delivery_id int, estimated_partner_transaction_revenue decimal(18,10)")
    df = spark.createDataFrame(rows, schema).withColumn("day", F.to_date("day"))
    qdf = spark.createDataFrame(quotas, "cms_id string, day string, channel_id string, quota decimal(18,10)") \
        .withColumn("day", F.to_date("day"))
    got = {(r.channel_id, r.video_id, r.asset_id): r.capped_transaction_revenue
           for r in A.cap_transaction_revenue(df, qdf).collect()}
    for cms, day, ch, q in quotas:
        remaining = q
        for r in sorted([r for r in rows if r[2] == ch], key=lambda r: (r[3], r[4] or "")):
            amt = r[7]
            take = min(amt, remaining) if remaining > 0 else Decimal(0)
            remaining -= take if remaining > 0 else 0
            assert got[(ch, r[3], r[4])] == take, (ch, r[3], r[4], got[(ch, r[3], r[4])], take)


def test_cap_returns_every_row(spark, sf_dir):
    rows = latest_deliveries(Tables(spark, sf_dir).video_revenue_daily)
    quotas = rows.groupBy("cms_id", "day", "channel_id").agg(F.sum("estimated_partner_transaction_revenue").alias("quota"))
    assert A.cap_transaction_revenue(rows, quotas).count() == rows.count()


def test_asset_residuals_reach_the_claims_of_the_last_snapshot(spark):
    owner = spark.createDataFrame([("t", "a1", "2024-03-05", 10.0), ("t", "a2", "2024-03-05", 4.0), ("t", "a1", "2024-02-01", 3.0)],
                                  "cms_id string, asset_id string, day string, total double").select(
        F.lit("asset").alias("report_level"), "cms_id", F.to_date("day").alias("day"), "asset_id", F.lit("UCx").alias("channel_id"),
        *[F.col("total").cast("decimal(18,10)").alias(c) for c in ("total_revenue", "ad_revenue")],
        *[F.lit(0).cast("decimal(18,10)").alias(c) for c in ("red_revenue", "transaction_revenue")])
    # Made-up claims: two on the asset in its last snapshot before the day, one only later.
    claims = spark.createDataFrame([("2024-03-01", "c1", "v1", 30), ("2024-03-01", "c2", "v2", 10), ("2024-03-09", "c3", "v3", 99)],
                                   "snapshot_day string, claim_id string, video_id string, views long").select(
        F.to_date("snapshot_day").alias("snapshot_day"), F.lit("t").alias("cms_id"), "claim_id", F.lit("ACTIVE").alias("claim_status"), "video_id",
        F.lit("a1").alias("asset_id"), F.lit("UCx").alias("channel_id"), F.lit("UGC").alias("content_type"), F.lit("").alias("claim_type"),
        F.lit("").alias("policy"), F.lit("").alias("claim_origin"), "views", F.to_timestamp("snapshot_day").alias("ingested_at"))
    revenue = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).video_revenue_daily.limit(0)
    got = {(str(r.day), r.asset_id, r.video_id): float(r.total_revenue) for r in A.allocate_asset_residuals(owner, revenue, claims).collect()}
    assert got == {("2024-03-05", "a1", "v1"): 7.5, ("2024-03-05", "a1", "v2"): 2.5, ("2024-03-05", "a2", ""): 4.0, ("2024-02-01", "a1", ""): 3.0}


def made(spark, like, *rows):
    """Rows with the columns of ``like``: the given values, else null."""
    return spark.createDataFrame([tuple(r.get(c) for c in like.columns) for r in rows], like.schema)


def test_rows_that_name_an_asset_carry_its_claim(spark, small_dir):
    t = Tables(spark, small_dir)
    day = dt.date(2024, 3, 1)
    row = dict(delivery_id=1, cms_id="c", day=day, channel_id="UCuploader", views=4, estimated_partner_revenue=Decimal(2))
    revenue = made(spark, t.video_revenue_daily, row | dict(video_id="v1", asset_id="a"), row | dict(video_id="v2", asset_id="a"))
    claims = made(spark, t.claim_snapshots, dict(
        cms_id="c", snapshot_day=day, claim_id="k", claim_status="ACTIVE", video_id="v1", asset_id="a", channel_id="UCclaim",
        content_type="PARTNER_UPLOADED", claim_type="AUDIOVISUAL", policy="Track", claim_origin="Audio match", views=1))
    out = A.attribute_weighted(revenue, claims, t.owner_revenue_daily, t.video_snapshots, current=True)
    got = {r.video_id: (r.claim_channel_id, r.claim_content_type, r.claim_type, r.policy, r.claim_origin, r.weight) for r in out.collect()}
    assert got == {"v1": ("UCclaim", "PARTNER_UPLOADED", "AUDIOVISUAL", "Track", "Audio match", 1.0),
                   "v2": ("UCuploader", "UGC", "", "", "", 1.0)}


def test_engagement_fills_only_zeros(spark, small_dir):
    t = Tables(spark, small_dir)
    key = dict(cms_id="c", day=dt.date(2024, 3, 1), video_id="v")
    revenue = made(spark, t.video_revenue_daily, *[key | dict(delivery_id=1, country=c, views=n) for c, n in (("US", 3), ("ID", 1))])
    revenue = revenue.withColumn("likes", F.when(F.col("country") == "ID", 7).otherwise(0).cast("long"))
    devices = made(spark, t.device_views_daily, key | dict(views=4, watch_time_seconds=240))
    feed = spark.createDataFrame([("c", key["day"], "v", 8, 0, 4, 0)], "cms_id string, day date, video_id string, likes long, dislikes long, comments long, shares long")
    got = {r.country: (r.likes, r.comments, r.shares, r.watch_time_minutes) for r in A.impute_engagement(revenue, devices, feed).collect()}
    assert got == {"US": (6, 3, 0, 3.0), "ID": (7, 1, 0, 1.0)}
