"""Typed views of statement lines (conforming text to values) and period selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsflow.functions import parse as P

ADS_MONEY_COLUMNS = [
    "yt_rev_auction", "yt_rev_reserved", "yt_rev_partner_sold_youtube_served",
    "yt_rev_partner_sold_partner_served", "yt_rev_total",
    "partner_rev_auction", "partner_rev_reserved", "partner_rev_partner_sold_youtube_served",
    "partner_rev_partner_sold_partner_served", "partner_rev_total",
]


def for_month(df: DataFrame, month: int | None) -> DataFrame:
    """Lines of one statement month (a partition filter on ``upload_month``)."""
    return df if month is None else df.where(F.col("upload_month") == F.lit(int(month)))


def typed_ads(ads: DataFrame) -> DataFrame:
    """Ads lines with the parsed measures most reports need, alongside the raw text."""
    return ads.select(
        "*",
        P.parse_day("day").alias("day_date"),
        P.parse_count("owned_views").alias("views"),
        P.parse_money("yt_rev_total").alias("yt"),
        P.parse_money("partner_rev_total").alias("partner"),
        P.is_adjustment("adjustment_type").alias("is_adjustment"),
    )


def typed_subscriptions(subs: DataFrame) -> DataFrame:
    """Premium lines with parsed measures; the uploader channel is ``video_channel_id``."""
    return subs.select(
        "*",
        P.parse_day("day").alias("day_date"),
        P.parse_count("owned_views").alias("views"),
        P.parse_money("yt_rev_total").alias("yt"),
        P.parse_money("partner_rev_total").alias("partner"),
        P.is_adjustment("adjustment_type").alias("is_adjustment"),
    )


def classify_revenue_lines(lines: DataFrame, table: str) -> DataFrame:
    """Tag each line with its bucket: ``ads``/``adj_ads`` or ``sub``/``adj_sub``.

    A line is an adjustment when its ``adjustment_type`` is neither '' nor 'None'.
    """
    base = "ads" if table == "ads" else "sub"
    return lines.withColumn(
        "bucket", F.when(P.is_adjustment("adjustment_type"), F.lit(f"adj_{base}")).otherwise(F.lit(base)))
