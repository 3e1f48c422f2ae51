"""Monthly-style summaries for any range of days, from small stored summaries per tenant and day.

Sums add up over days. Distinct counts don't, so each stored row carries sketches of the distinct assets, videos, owner
channels and countries, which merge: a value found on several days, or under several tenants, counts once. At the
stored precision counts are within about 1 percent, and exact while they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.operators.daily import _day
from rightsflow.sources.partitions import land
from rightsflow.sources.tables import Tables

#: Logarithm of a sketch's registers.
PRECISION = 14
DISTINCT = {"assets": "asset_id", "videos": "video_id", "owner_channels": "owner_channel", "countries": "country"}


def daily_summaries(ads: DataFrame, subs: DataFrame) -> DataFrame:
    """Per tenant, statement month, day and report type: rows, sums and sketches of distinct values."""
    def lines(df: DataFrame, channel: str) -> DataFrame:
        return df.select("cms_id", "upload_month", P.parse_day("day").alias("day"), "report_type", "asset_id", "video_id",
                         P.owner_channel("asset_channel_id", channel).alias("owner_channel"), "country", P.parse_count("owned_views").alias("views"),
                         P.parse_money("yt_rev_total").alias("yt"), P.parse_money("partner_rev_total").alias("partner"))

    both = lines(ads, "channel_id").unionByName(lines(subs, "video_channel_id"))
    # A sketch ignores empty texts, which count as a value here, so values are marked.
    sketch = lambda c: F.hll_sketch_agg(F.concat(F.lit("="), F.col(c)), F.lit(PRECISION))
    return both.groupBy("cms_id", "upload_month", "day", "report_type").agg(
        F.count(F.lit(1)).alias("rows"), P.sum_count("views").alias("views"), P.sum_money("yt").alias("yt_revenue"),
        P.sum_money("partner").alias("partner_revenue"), *[sketch(c).alias(name) for name, c in DISTINCT.items()])


def range_summary(summaries: DataFrame, start="2024-02-10", end="2024-05-20") -> DataFrame:
    """The summary of the days from ``start`` to ``end`` per tenant and report type, and per report type over all (``ALL``)."""
    days = summaries.where(F.col("day").between(_day(start), _day(end)))
    out = days.groupingSets([["cms_id", "report_type"], ["report_type"]], "cms_id", "report_type").agg(
        P.sum_count("rows").alias("rows"), *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in DISTINCT],
        P.sum_count("views").alias("views"), P.sum_money("yt_revenue").alias("yt_revenue"),
        P.sum_money("partner_revenue").alias("partner_revenue"), F.grouping("cms_id").alias("all"))
    return out.select(F.when(F.col("all") == 1, "ALL").otherwise(F.col("cms_id")).alias("cms_id"), "report_type", "rows", *DISTINCT, "views",
                      "yt_revenue", "partner_revenue")


def range_summary_job(spark, base_dir: str) -> DataFrame:
    """Store the summaries of all statement lines by tenant-month, then answer the default range from them."""
    t = Tables(spark, base_dir)
    return range_summary(land(daily_summaries(t.ads_lines, t.subscription_lines), "daily_summaries", ["cms_id", "upload_month"]))


# --- reference SQL ---------------------------------------------------------------------

from rightsflow.functions import sql_text as S

RANGE_SUMMARY_EXACT_SQL = f"""WITH l AS (
  SELECT cms_id, report_type, {S.day()} AS d, asset_id, video_id, {S.owner('asset_channel_id', 'channel_id')} AS o, country, {S.count()} AS v,
    {S.money('yt_rev_total')} AS y, {S.money('partner_rev_total')} AS p FROM ads_lines
  UNION ALL SELECT cms_id, report_type, {S.day()}, asset_id, video_id, {S.owner('asset_channel_id', 'video_channel_id')}, country, {S.count()},
    {S.money('yt_rev_total')}, {S.money('partner_rev_total')} FROM subscription_lines)
SELECT coalesce(cms_id, 'ALL') AS cms_id, report_type, count(*) AS rows, count(DISTINCT asset_id) AS assets, count(DISTINCT video_id) AS videos,
  count(DISTINCT o) AS owner_channels, count(DISTINCT country) AS countries, {S.csum('v')} AS views, {S.msum('y')} AS yt_revenue, {S.msum('p')} AS partner_revenue
FROM l WHERE d BETWEEN DATE '2024-02-10' AND DATE '2024-05-20' GROUP BY GROUPING SETS ((cms_id, report_type), (report_type))"""
