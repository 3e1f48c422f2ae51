"""The audience feeds as delivered: landing them in typed tables, the reports on each, and a scorecard over all.

The feeds arrive in one table, told apart by ``feed``; columns that a feed lacks are null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.functions.versions import latest_deliveries
from rightsflow.operators import audience as A
from rightsflow.operators.attribution import impute_engagement
from rightsflow.operators.catalog import device_watch_seconds
from rightsflow.operators.daily import DEFAULT_MONTH, in_month
from rightsflow.sources.partitions import replace_periods
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables
from rightsflow.streaming.common import new_run_folder

#: For each feed: how it is loaded, and the total that load checks compare.
FEED_LOADS = {
    "reach": (A.load_reach, "impressions"), "demographics": (A.load_demographics, None), "traffic_sources": (A.load_traffic_sources, "views"),
    "countries": (A.load_countries, "views"), "subscribers": (A.load_subscribers, "subscribers_gained - subscribers_lost"),
    "interactions": (A.load_interactions, "likes + comments + shares"),
}


def feed(audience: DataFrame, name: str) -> DataFrame:
    """The rows of one feed."""
    return audience.where(F.col("feed") == name)


def load_audience_feeds(audience: DataFrame, warehouse: str) -> DataFrame:
    """Store each feed in its own table under ``warehouse``, replacing the tenant-days that arrived.

    Returns for each feed and tenant-day the rows that came, those stored, and the feed's total.
    """
    days = ["cms_id", "day"]
    arrived = audience.where(F.col("feed").isin(list(FEED_LOADS))).groupBy("feed", *days).agg(F.count(F.lit(1)).alias("input_rows"))
    landed = []
    for name, (load, total) in FEED_LOADS.items():
        rows = stage(load(feed(audience, name)), f"audience_{name}")
        if not rows.isEmpty():
            rows = replace_periods(rows, f"{warehouse}/{name}", days)
        landed.append(rows.groupBy(F.lit(name).alias("feed"), *days).agg(
            F.count(F.lit(1)).alias("landed_rows"), F.sum(F.expr(total) if total else F.lit(None).cast("bigint")).alias("total")))
    return arrived.join(reduce(DataFrame.unionByName, landed), ["feed", *days])


def video_scorecard(audience: DataFrame, device_views: DataFrame, revenue: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """One row per video of a month with reach, viewing, audience response and revenue side by side.

    A video that a feed lacks has 0 there. The feeds are put one below the other, so that a video's rows meet in
    one aggregation instead of a chain of outer joins.
    """
    audience, device_views, revenue = (t.where(in_month("day", month)) for t in (audience, device_views, revenue))
    measures = {"impressions": "bigint", "views": "bigint", "watch_time_seconds": "bigint", "likes": "bigint", "comments": "bigint",
                "shares": "bigint", "revenue": P.MONEY_SUM}

    def part(rows: DataFrame, **given: Column) -> DataFrame:
        return rows.select("cms_id", "video_id", *[given.get(m, F.lit(0)).cast(t).alias(m) for m, t in measures.items()])

    traffic = feed(audience, "traffic_sources")
    parts = [part(feed(audience, "reach"), impressions=F.col("impressions")), part(traffic),
             part(feed(audience, "interactions"), likes=F.col("likes"), comments=F.col("comments"), shares=F.col("shares")),
             part(device_views, views=F.col("views"), watch_time_seconds=device_watch_seconds()),
             part(latest_deliveries(revenue), revenue=F.col("estimated_partner_revenue"))]
    key = ["cms_id", "video_id"]
    videos = reduce(DataFrame.union, parts).where(P.nonempty("video_id").isNotNull()).groupBy(*key).agg(
        *[(P.sum_money if m == "revenue" else P.sum_count)(m).alias(m) for m in measures])
    sources = traffic.where("traffic_source_type is not null").groupBy(*key, "traffic_source_type").agg(P.sum_count("views").alias("v"))
    best = sources.groupBy(*key).agg(F.min(F.struct((-F.col("v")).alias("v"), "traffic_source_type")).alias("best"))
    ratio = lambda a, b: F.when(b > 0, a.cast("double") / b).otherwise(F.lit(0.0))
    return videos.join(best, key, "left").select(
        *key, "impressions", "views", "watch_time_seconds", ratio(100 * F.col("views"), F.col("impressions")).alias("click_rate"),
        "likes", "comments", "shares", "revenue", ratio(1000 * F.col("revenue"), F.col("views")).alias("revenue_per_1000_views"),
        F.col("best.traffic_source_type").alias("top_source"))


# --- jobs ------------------------------------------------------------------------------


def views_by_country_job(spark, base_dir: str) -> DataFrame:
    return A.views_by_country(feed(Tables(spark, base_dir).audience_daily, "countries"))


def video_reach_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return A.video_reach(feed(t.audience_daily, "reach"), t.device_views_daily)


def video_demographics_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return A.video_demographics(feed(t.audience_daily, "demographics"), t.device_views_daily)


def video_traffic_sources_job(spark, base_dir: str) -> DataFrame:
    return A.video_traffic_sources(feed(Tables(spark, base_dir).audience_daily, "traffic_sources"))


def subscriber_trend_job(spark, base_dir: str) -> DataFrame:
    return A.subscriber_trend(feed(Tables(spark, base_dir).audience_daily, "subscribers"))


def interaction_trend_job(spark, base_dir: str) -> DataFrame:
    return A.interaction_trend(feed(Tables(spark, base_dir).audience_daily, "interactions"))


def impute_engagement_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return impute_engagement(t.video_revenue_daily, t.device_views_daily, feed(t.audience_daily, "interactions")).select(
        "delivery_id", "cms_id", "day", "video_id", "asset_id", "country", "views", "view_share",
        "watch_time_minutes", "average_view_duration_sec", "likes", "comments", "shares")


def load_audience_feeds_job(spark, base_dir: str) -> DataFrame:
    return load_audience_feeds(Tables(spark, base_dir).audience_daily, new_run_folder(spark, "tables/audience"))


def video_scorecard_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return video_scorecard(t.audience_daily, t.device_views_daily, t.video_revenue_daily)


# --- reference SQL ---------------------------------------------------------------------

_WATCH = "coalesce(watch_time_seconds, round_even(watch_time_minutes * 60, 0)::BIGINT, 0)"
_MONTH = "day BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"

LOAD_AUDIENCE_FEEDS_SQL = """WITH k AS (SELECT *, to_json(CASE feed
    WHEN 'reach' THEN [video_id, channel_id] WHEN 'demographics' THEN [video_id, channel_id, age_group, gender]
    WHEN 'traffic_sources' THEN [video_id, channel_id, traffic_source_type] WHEN 'countries' THEN [country, video_id]
    WHEN 'subscribers' THEN [channel_id, country, subscribed_status] ELSE [CAST(row_number() OVER () AS varchar)] END)::VARCHAR AS key FROM audience_daily)
SELECT feed, cms_id, day, count(*) AS input_rows, count(DISTINCT key) AS landed_rows,
  CAST(CASE feed WHEN 'reach' THEN sum(coalesce(impressions, 0)) WHEN 'traffic_sources' THEN sum(coalesce(views, 0)) WHEN 'countries' THEN sum(coalesce(views, 0))
    WHEN 'subscribers' THEN sum(coalesce(subscribers_gained, 0) - coalesce(subscribers_lost, 0))
    WHEN 'interactions' THEN sum(coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0)) END AS bigint) AS total
FROM k WHERE feed IN ('reach', 'demographics', 'traffic_sources', 'countries', 'subscribers', 'interactions') GROUP BY feed, cms_id, day"""

VIDEO_SCORECARD_SQL = f"""WITH a AS (SELECT * FROM audience_daily WHERE {_MONTH}),
k AS (SELECT cms_id, day, delivery_id FROM video_revenue_daily WHERE {_MONTH}
  QUALIFY row_number() OVER (PARTITION BY cms_id, day ORDER BY received_at DESC, delivery_id DESC) = 1),
p AS (SELECT cms_id, video_id, impressions AS i, 0 AS v, 0 AS w, 0 AS l, 0 AS c, 0 AS s, 0 AS r FROM a WHERE feed = 'reach'
  UNION ALL SELECT cms_id, video_id, 0, 0, 0, likes, comments, shares, 0 FROM a WHERE feed = 'interactions'
  UNION ALL SELECT cms_id, video_id, 0, 0, 0, 0, 0, 0, 0 FROM a WHERE feed = 'traffic_sources'
  UNION ALL SELECT cms_id, video_id, 0, views, {_WATCH}, 0, 0, 0, 0 FROM device_views_daily WHERE {_MONTH}
  UNION ALL SELECT cms_id, video_id, 0, 0, 0, 0, 0, 0, estimated_partner_revenue FROM video_revenue_daily JOIN k USING (cms_id, day, delivery_id)),
m AS (SELECT cms_id, video_id, coalesce(sum(i), 0) AS i, coalesce(sum(v), 0) AS v, coalesce(sum(w), 0) AS w, coalesce(sum(l), 0) AS l,
    coalesce(sum(c), 0) AS c, coalesce(sum(s), 0) AS s, coalesce(sum(r), 0) AS r FROM p WHERE coalesce(video_id, '') <> '' GROUP BY ALL),
t AS (SELECT cms_id, video_id, traffic_source_type AS top FROM a WHERE feed = 'traffic_sources' AND traffic_source_type IS NOT NULL GROUP BY cms_id, video_id, traffic_source_type
  QUALIFY row_number() OVER (PARTITION BY cms_id, video_id ORDER BY coalesce(sum(views), 0) DESC, traffic_source_type) = 1)
SELECT cms_id, video_id, i::BIGINT AS impressions, v::BIGINT AS views, w::BIGINT AS watch_time_seconds, CASE WHEN i > 0 THEN 100.0::DOUBLE * v / i ELSE 0::DOUBLE END AS click_rate,
  l::BIGINT AS likes, c::BIGINT AS comments, s::BIGINT AS shares, r AS revenue, CASE WHEN v > 0 THEN 1000.0::DOUBLE * r / v ELSE 0::DOUBLE END AS revenue_per_1000_views, top AS top_source
FROM m LEFT JOIN t USING (cms_id, video_id)"""
