"""The monthly reports over daily estimates instead of final statements.

Final reports read statement lines of an ``upload_month``; estimated reports read the
stored daily facts (``rightsflow.plans.daily_facts``) of the month's days. Lines are shaped like typed statement lines (report type
``estimated_ads``; YouTube-split revenue is the estimated YouTube ad revenue; the owner
channel is the attributed owner channel), so the report logic is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.operators.daily import in_month
from rightsflow.operators.reports import DEFAULT_MONTH, _sums, rank_within_tenant
from rightsflow.plans.daily_facts import month_facts

ESTIMATED = "estimated_ads"


def estimated_lines(facts: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Daily facts of the month as typed report lines."""
    rows = facts.where(in_month("day", month))
    return rows.select(
        "cms_id", F.lit(ESTIMATED).alias("report_type"), F.col("day").alias("day_date"), "video_id", "asset_id",
        "country", "channel_id", "owner_channel_id", "isrc", "upc", "artist", "label", "asset_labels", "policy",
        F.coalesce("views", F.lit(0)).alias("views"),
        F.col("estimated_youtube_ad_revenue").alias("yt"), F.col("estimated_partner_revenue").alias("partner"))


def revenue_daily(facts: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    return estimated_lines(facts, month).groupBy("cms_id", F.col("day_date").alias("day")).agg(*_sums())


def monthly_summary(facts: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    lines = estimated_lines(facts, month)
    return lines.groupBy("cms_id", "report_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("asset_id").alias("assets"),
        F.count_distinct("video_id").alias("videos"), F.count_distinct("owner_channel_id").alias("owner_channels"),
        F.count_distinct("country").alias("countries"), *_sums())


def top_assets(facts: DataFrame, month: int = DEFAULT_MONTH, limit: int = 20) -> DataFrame:
    agg = estimated_lines(facts, month).groupBy("cms_id", "asset_id").agg(
        P.greatest_nonempty("isrc").alias("isrc"), P.greatest_nonempty("upc").alias("upc"), *_sums())
    ranked = rank_within_tenant(agg, [F.col("partner_revenue").desc(), F.col("asset_id").asc()], limit)
    return ranked.select("cms_id", "rank", "asset_id", "isrc", "upc", "views", "yt_revenue", "partner_revenue")


def top_channels(facts: DataFrame, month: int = DEFAULT_MONTH, limit: int = 20) -> DataFrame:
    agg = estimated_lines(facts, month).groupBy("cms_id", "owner_channel_id").agg(
        F.count_distinct("video_id").alias("videos"), F.count_distinct("asset_id").alias("assets"), *_sums())
    ranked = rank_within_tenant(agg, [F.col("partner_revenue").desc(), F.col("owner_channel_id").asc()], limit)
    return ranked.select("cms_id", "rank", "owner_channel_id", "videos", "assets", "views", "yt_revenue",
                         "partner_revenue")


def top_items(facts: DataFrame, item: str, month: int = DEFAULT_MONTH, limit: int = 20) -> DataFrame:
    """Each tenant's best values of one column (``video_id``, ``country``, ``artist``) by partner revenue; '' is none."""
    agg = estimated_lines(facts, month).where(F.col(item) != "").groupBy("cms_id", item).agg(*_sums())
    ranked = rank_within_tenant(agg, [F.col("partner_revenue").desc(), F.col(item).asc()], limit)
    return ranked.select("cms_id", "rank", item, "views", "yt_revenue", "partner_revenue")


def revenue_by_label(facts: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    lines = estimated_lines(facts, month)
    return lines.groupBy("cms_id", "label", "asset_labels").agg(
        *_sums(), F.count_distinct("asset_id").alias("assets"), F.count_distinct("video_id").alias("videos"))


def revenue_daily_estimated_job(spark, base_dir: str) -> DataFrame:
    return revenue_daily(month_facts(spark, base_dir, DEFAULT_MONTH))


def monthly_summary_estimated_job(spark, base_dir: str) -> DataFrame:
    return monthly_summary(month_facts(spark, base_dir, DEFAULT_MONTH))


def top_assets_estimated_job(spark, base_dir: str) -> DataFrame:
    return top_assets(month_facts(spark, base_dir, DEFAULT_MONTH))


def top_channels_estimated_job(spark, base_dir: str) -> DataFrame:
    return top_channels(month_facts(spark, base_dir, DEFAULT_MONTH))


def revenue_by_label_estimated_job(spark, base_dir: str) -> DataFrame:
    return revenue_by_label(month_facts(spark, base_dir, DEFAULT_MONTH))


def top_videos_estimated_job(spark, base_dir: str) -> DataFrame:
    return top_items(month_facts(spark, base_dir, DEFAULT_MONTH), "video_id")


def top_countries_estimated_job(spark, base_dir: str) -> DataFrame:
    return top_items(month_facts(spark, base_dir, DEFAULT_MONTH), "country", limit=50)


def top_artists_estimated_job(spark, base_dir: str) -> DataFrame:
    return top_items(month_facts(spark, base_dir, DEFAULT_MONTH), "artist")
