"""Audience feeds (reach, demographics, traffic, devices, countries, subscribers, interactions).

Each feed arrives per day and video (or channel); loads aggregate repeated keys and
reports filter to chosen videos and days. Chosen video lists are caller lists (an
``IN`` predicate pushed to the scan) or one-column DataFrames (a semi join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.operators.catalog import device_watch_seconds
from rightsflow.operators.daily import DEFAULT_DAY, DEFAULT_MONTH, _day, in_month
from rightsflow.sources.tables import Tables

HOT_VIDEO = "Xk9dQ2vRmT4"


def _videos(df: DataFrame, video_ids) -> DataFrame:
    if video_ids is None:
        return df
    if isinstance(video_ids, DataFrame):
        return df.join(video_ids.select(F.col(video_ids.columns[0]).alias("video_id")).distinct(), "video_id",
                       "left_semi")
    return df.where(F.col("video_id").isin(list(video_ids)))


def _days(df: DataFrame, start, end) -> DataFrame:
    return df.where(F.col("day").between(_day(start), _day(end)))


def _watch_seconds(df: DataFrame):
    cols = df.columns
    minutes = "watch_time_minutes" if "watch_time_minutes" in cols else None
    if "watch_time_seconds" in cols and minutes:
        return device_watch_seconds()
    if "watch_time_seconds" in cols:
        return F.coalesce(F.col("watch_time_seconds"), F.lit(0)).cast("bigint")
    return F.coalesce(F.bround(F.col(minutes) * 60, 0), F.lit(0)).cast("bigint")


# --- loads -----------------------------------------------------------------------------


def load_reach(reach: DataFrame) -> DataFrame:
    """Impressions summed and one click-through rate kept per tenant, day, video and channel."""
    return reach.groupBy("cms_id", "day", "video_id", "channel_id").agg(
        P.sum_count("impressions").alias("impressions"),
        F.max("impressions_ctr").cast("decimal(18,4)").alias("impressions_ctr"))


def load_demographics(demographics: DataFrame) -> DataFrame:
    """One view percentage per tenant, day, video, channel, age group and gender."""
    return demographics.groupBy("cms_id", "day", "video_id", "channel_id", "age_group", "gender").agg(
        F.max("views_percentage").cast("decimal(18,4)").alias("views_percentage"))


def load_traffic_sources(traffic: DataFrame) -> DataFrame:
    """Views and watch seconds per tenant, day, video, channel and traffic source."""
    return traffic.groupBy("cms_id", "day", "video_id", "channel_id", "traffic_source_type").agg(
        P.sum_count("views").alias("views"), P.sum_count(_watch_seconds(traffic)).alias("watch_time_seconds"))


def load_countries(countries: DataFrame) -> DataFrame:
    """Views and watch seconds per tenant, day, country and video."""
    return countries.groupBy("cms_id", "day", "country", "video_id").agg(
        P.sum_count("views").alias("views"), P.sum_count(_watch_seconds(countries)).alias("watch_time_seconds"))


def load_subscribers(subscribers: DataFrame) -> DataFrame:
    """Subscribers gained and lost per tenant, day, channel, country and status."""
    return subscribers.groupBy("cms_id", "day", "channel_id", "country", "subscribed_status").agg(
        P.sum_count("subscribers_gained").alias("subscribers_gained"),
        P.sum_count("subscribers_lost").alias("subscribers_lost"))


def load_interactions(interactions: DataFrame) -> DataFrame:
    """Signed interaction counts kept at the grain they arrive."""
    return interactions.select("cms_id", "day", "video_id", "channel_id",
                               *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("likes", "dislikes", "comments", "shares")])


# --- reports ---------------------------------------------------------------------------


def video_devices(device_views: DataFrame, video_ids=None, start="2024-02-01", end="2024-04-30") -> DataFrame:
    """Views and watch seconds per device type and operating system for chosen videos and days.

    The default videos are the hot video plus the nine next smallest video ids.
    """
    rows = _days(device_views, start, end)
    if video_ids is None:
        others = (device_views.select("video_id").where(F.col("video_id") != HOT_VIDEO).distinct()
                  .orderBy("video_id").limit(9))
        video_ids = F.broadcast(others.union(device_views.sparkSession.createDataFrame([(HOT_VIDEO,)], "video_id string")))
    rows = _videos(rows, video_ids)
    return rows.groupBy("device_type", "operating_system").agg(
        P.sum_count("views").alias("views"), P.sum_count(device_watch_seconds()).alias("watch_time_seconds"))


def views_by_country(countries: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Views and watch time per tenant and country for a month of the country report."""
    rows = load_countries(countries.where(in_month("day", month)))
    return rows.groupBy("cms_id", "country").agg(
        P.sum_count("views").alias("views"), P.sum_count("watch_time_seconds").alias("watch_time_seconds"))


def video_reach(reach: DataFrame, device_views: DataFrame, video_ids=None, start="2024-03-01",
                end="2024-03-31") -> DataFrame:
    """Per tenant and day: impressions, views, watch time and CTR = 100 × views / impressions."""
    r = _videos(_days(load_reach(reach), start, end), video_ids).groupBy("cms_id", "day").agg(
        P.sum_count("impressions").alias("impressions"))
    d = _videos(_days(device_views, start, end), video_ids).groupBy("cms_id", "day").agg(
        P.sum_count("views").alias("views"), P.sum_count(device_watch_seconds()).alias("watch_time_seconds"))
    j = r.join(d, ["cms_id", "day"], "full_outer").select(
        "cms_id", "day", F.coalesce("impressions", F.lit(0)).alias("impressions"),
        F.coalesce("views", F.lit(0)).alias("views"), F.coalesce("watch_time_seconds", F.lit(0)).alias("watch_time_seconds"))
    ctr = F.coalesce(F.try_divide(F.col("views") * 100.0, F.col("impressions")), F.lit(0.0))
    return j.withColumn("ctr", F.when(F.col("impressions") > 0, ctr).otherwise(F.lit(0.0)))


def video_demographics(demographics: DataFrame, device_views: DataFrame, video_ids=None, start="2024-03-01",
                       end="2024-03-31") -> DataFrame:
    """Views and watch time per age group and gender: each video-day's totals × its percentage."""
    key = ["cms_id", "day", "video_id"]
    dem = _videos(_days(load_demographics(demographics), start, end), video_ids)
    tot = _videos(_days(device_views, start, end), video_ids).groupBy(*key).agg(
        P.sum_count("views").alias("_v"), P.sum_count(device_watch_seconds()).alias("_w"))
    j = dem.join(tot, key, "left")
    share = F.col("views_percentage").cast("double") / 100.0
    return j.groupBy("age_group", "gender").agg(
        F.sum(F.coalesce(F.col("_v"), F.lit(0)) * share).alias("views"),
        F.sum(F.coalesce(F.col("_w"), F.lit(0)) * share).alias("watch_time_seconds"))


def video_traffic_sources(traffic: DataFrame, video_ids=None, start="2024-03-01", end="2024-03-31") -> DataFrame:
    """Views and watch time per traffic source for chosen videos and days."""
    rows = _videos(_days(load_traffic_sources(traffic), start, end), video_ids)
    return rows.groupBy("traffic_source_type").agg(
        P.sum_count("views").alias("views"), P.sum_count("watch_time_seconds").alias("watch_time_seconds"))


def subscriber_trend(subscribers: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Subscribers gained, lost and (signed) net per tenant and day of a month."""
    rows = load_subscribers(subscribers.where(in_month("day", month)))
    return rows.groupBy("cms_id", "day").agg(
        P.sum_count("subscribers_gained").alias("gained"), P.sum_count("subscribers_lost").alias("lost")
    ).withColumn("net", F.col("gained") - F.col("lost"))


def interaction_trend(interactions: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Likes, dislikes, comments and shares per tenant and day of a month."""
    rows = load_interactions(interactions.where(in_month("day", month)))
    return rows.groupBy("cms_id", "day").agg(*[P.sum_count(c).alias(c) for c in ("likes", "dislikes", "comments",
                                                                                 "shares")])


def active_videos(device_views: DataFrame, claims: DataFrame, day=DEFAULT_DAY, min_views: int = 10) -> DataFrame:
    """Videos with at least ``min_views`` device-report views on ``day``, to schedule follow-ups.

    A tenant with none gets its videos with an active claim dated up to ``day`` instead.
    """
    views = (device_views.where(F.col("day") == _day(day)).groupBy("cms_id", "video_id")
             .agg(P.sum_count("views").alias("views")).where(F.col("views") >= int(min_views)))
    devices = views.withColumn("source", F.lit("devices"))
    claimed = (claims.where((F.col("claim_status") == "ACTIVE") & (F.col("snapshot_day") <= _day(day)))
               .select("cms_id", "video_id").distinct()
               .join(views.select("cms_id").distinct(), "cms_id", "left_anti")
               .select("cms_id", "video_id", F.lit(0).cast("bigint").alias("views"), F.lit("claims").alias("source")))
    return devices.unionByName(claimed)


def video_devices_job(spark, base_dir: str) -> DataFrame:
    return video_devices(Tables(spark, base_dir).device_views_daily)


def active_videos_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return active_videos(t.device_views_daily, t.claim_snapshots)


VIDEO_DEVICES_SQL = """WITH v AS (SELECT 'Xk9dQ2vRmT4' AS video_id UNION ALL (SELECT DISTINCT video_id FROM device_views_daily
    WHERE video_id <> 'Xk9dQ2vRmT4' ORDER BY video_id LIMIT 9))
SELECT device_type, operating_system, coalesce(sum(views), 0)::BIGINT AS views,
  coalesce(sum(coalesce(watch_time_seconds, round_even(watch_time_minutes * 60, 0)::BIGINT, 0)), 0)::BIGINT AS watch_time_seconds
FROM device_views_daily WHERE video_id IN (SELECT video_id FROM v) AND day BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'
GROUP BY ALL"""

ACTIVE_VIDEOS_SQL = """WITH d AS (SELECT cms_id, video_id, sum(views)::BIGINT AS views FROM device_views_daily
    WHERE day = DATE '2024-03-15' GROUP BY ALL HAVING sum(views) >= 10)
SELECT cms_id, video_id, views, 'devices' AS source FROM d
UNION ALL SELECT DISTINCT cms_id, video_id, 0::BIGINT, 'claims' FROM claim_snapshots
WHERE claim_status = 'ACTIVE' AND snapshot_day <= DATE '2024-03-15' AND cms_id NOT IN (SELECT cms_id FROM d)"""
