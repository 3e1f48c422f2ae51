"""Text search over premium lines, daily estimates and the device report at once."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.functions.versions import latest_deliveries
from rightsflow.operators.conform import for_month
from rightsflow.operators.daily import _LATEST, in_month
from rightsflow.operators.reports import DEFAULT_MONTH
from rightsflow.sources.tables import Tables

PREMIUM_SEARCH_COLUMNS = ["video_id", "video_channel_id", "asset_id", "asset_title", "artist", "label", "isrc", "upc"]


def search_warehouse(subs: DataFrame, revenue: DataFrame, device_views: DataFrame, text: str = "ka",
                     month: int = DEFAULT_MONTH) -> DataFrame:
    """Every row of the month that contains ``text`` in an id, a channel or a premium line's metadata.

    Case does not matter; accents do. ``table_name`` tells where a row is from. The device
    report has neither assets nor revenue, so those are null there.
    """
    def matching(rows: DataFrame, columns) -> DataFrame:
        return rows.where(reduce(or_, [F.coalesce(F.lower(c).contains(F.lower(F.lit(text))), F.lit(False)) for c in columns]))

    premium = matching(for_month(subs, month), PREMIUM_SEARCH_COLUMNS).select(
        F.lit("subscription_lines").alias("table_name"), "cms_id", "video_id", "asset_id", F.col("video_channel_id").alias("channel_id"),
        P.parse_count("owned_views").alias("views"), P.parse_wide_money("partner_rev_total").alias("partner_revenue"))
    daily = matching(latest_deliveries(revenue.where(in_month("day", month))), ["video_id", "channel_id", "asset_id"]).select(
        F.lit("video_revenue_daily").alias("table_name"), "cms_id", "video_id", "asset_id", "channel_id", "views",
        F.col("estimated_partner_revenue").cast(P.MONEY_SUM).alias("partner_revenue"))
    devices = matching(device_views.where(in_month("day", month)), ["video_id", "channel_id"]).select(
        F.lit("device_views_daily").alias("table_name"), "cms_id", "video_id", F.lit(None).cast("string").alias("asset_id"),
        "channel_id", "views", F.lit(None).cast(P.MONEY_SUM).alias("partner_revenue"))
    return premium.unionByName(daily).unionByName(devices)


def search_warehouse_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return search_warehouse(t.subscription_lines, t.video_revenue_daily, t.device_views_daily)


# --- reference SQL ---------------------------------------------------------------------

from rightsflow.functions import sql_text as S


def _has_text(*columns: str) -> str:
    return "(" + " OR ".join(f"contains(lower(coalesce({c}, '')), 'ka')" for c in columns) + ")"


_MARCH = "day BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"

SEARCH_WAREHOUSE_SQL = f"""SELECT 'subscription_lines' AS table_name, cms_id, video_id, asset_id, video_channel_id AS channel_id,
  {S.count()} AS views, {S.money('partner_rev_total')}::DECIMAL(28,10) AS partner_revenue
FROM subscription_lines WHERE upload_month = 202403 AND {_has_text(*PREMIUM_SEARCH_COLUMNS)}
UNION ALL SELECT 'video_revenue_daily', cms_id, video_id, asset_id, channel_id, views, estimated_partner_revenue
FROM {_LATEST} WHERE {_MARCH} AND {_has_text('video_id', 'channel_id', 'asset_id')}
UNION ALL SELECT 'device_views_daily', cms_id, video_id, NULL, channel_id, views, NULL
FROM device_views_daily WHERE {_MARCH} AND {_has_text('video_id', 'channel_id')}"""
