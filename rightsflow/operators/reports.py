"""Monthly statement reports: daily totals, summaries, revenue buckets and top-k lists.

Final (monthly statement) reports filter on ``upload_month``, the statement month
chosen by the uploader, which is a partition column of the statement tables, so each
report reads only its month. Every group key starts with ``cms_id``.

Top-k reports rank with ``row_number() <= k`` over ``cms_id``; Spark plans that as a
``WindowGroupLimit`` that keeps only k candidates per tenant in each map task before
the shuffle, so a tenant holding a large share of the lines does not send all of its
groups to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.functions.versions import sums_with_greatest_text
from rightsflow.operators.conform import (ADS_MONEY_COLUMNS, for_month, typed_ads,
                                          typed_subscriptions)
from rightsflow.sources.tables import Tables

DEFAULT_MONTH = 202403
MONEY_SUM = P.MONEY_SUM


def _summed(df: DataFrame, keys, texts, counts=()) -> DataFrame:
    """Views, YouTube-split and partner sums per key with greatest non-empty ``texts``."""
    out = sums_with_greatest_text(df, keys, texts, {"views": F.col("views"), "yt": F.col("yt"),
                                                     "partner": F.col("partner")}, counts)
    return out.select(*keys, *texts, *counts, F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
                      F.coalesce("yt", F.lit(0)).cast(MONEY_SUM).alias("yt_revenue"),
                      F.coalesce("partner", F.lit(0)).cast(MONEY_SUM).alias("partner_revenue"))


def _sums() -> list[Column]:
    return [
        P.sum_count("views").alias("views"),
        P.sum_money("yt").alias("yt_revenue"),
        P.sum_money("partner").alias("partner_revenue"),
    ]


def rank_within_tenant(df: DataFrame, order: Sequence[Column], limit: int,
                       partition: Sequence[str] = ("cms_id",)) -> DataFrame:
    """Keep the ``limit`` first rows per tenant in ``order`` and number them from 1."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(limit))


def key_filter(df: DataFrame, column: str, keys) -> DataFrame:
    """Rows whose ``column`` is one of ``keys``.

    ``keys`` is None (every non-empty value), a Python list (an ``IN`` predicate that
    Spark pushes to the Parquet scan) or a one-column DataFrame of keys (a semi join).
    """
    if keys is None:
        return df.where(P.nonempty(column).isNotNull())
    if isinstance(keys, DataFrame):
        k = keys.select(F.col(keys.columns[0]).alias(column)).distinct()
        return df.join(k, column, "left_semi")
    return df.where(F.col(column).isin(list(keys)))


# --- daily totals ----------------------------------------------------------------------


def revenue_daily(ads: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Views, YouTube-split revenue and partner revenue per tenant and day of a month."""
    lines = typed_ads(for_month(ads, month))
    return lines.groupBy("cms_id", F.col("day_date").alias("day")).agg(*_sums())


def views_daily(ads: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Total, regular-claim and adjustment views per tenant and day of a month."""
    lines = typed_ads(for_month(ads, month))
    return lines.groupBy("cms_id", F.col("day_date").alias("day")).agg(
        P.sum_count("views").alias("total_views"),
        P.sum_count(F.when(F.col("report_type") == "claim_raw", F.col("views")).otherwise(0)).alias("claim_views"),
        P.sum_count(F.when(F.col("is_adjustment"), F.col("views")).otherwise(0)).alias("adjustment_views"),
    )


def rollup_daily_summary(ads: DataFrame) -> DataFrame:
    """Rows, views and revenue per tenant, statement month, day and report type."""
    lines = typed_ads(ads)
    return lines.groupBy("cms_id", "upload_month", F.col("day_date").alias("day"), "report_type").agg(
        F.count(F.lit(1)).alias("rows"), *_sums())


# --- summaries -------------------------------------------------------------------------


def revenue_split(ads: DataFrame, subs: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Rows, views and revenue of regular ads claim lines beside all premium lines.

    Every tenant with any line of the month gets both rows; a missing side is zeros.
    """
    a = typed_ads(for_month(ads, month))
    s = typed_subscriptions(for_month(subs, month))
    tenants = a.select("cms_id").union(s.select("cms_id")).distinct()
    ads_side = (a.where(F.col("report_type") == "claim_raw").groupBy("cms_id")
                .agg(F.count(F.lit(1)).alias("rows"), *_sums()))
    sub_side = s.groupBy("cms_id").agg(F.count(F.lit(1)).alias("rows"), *_sums())

    def side(agg: DataFrame, name: str) -> DataFrame:
        return tenants.join(agg, "cms_id", "left").select(
            "cms_id", F.lit(name).alias("source"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
            F.coalesce("yt_revenue", F.lit(0)).cast(MONEY_SUM).alias("yt_revenue"),
            F.coalesce("partner_revenue", F.lit(0)).cast(MONEY_SUM).alias("partner_revenue"))

    return side(ads_side, "ads").unionByName(side(sub_side, "subscription"))


def _summary_lines(ads: DataFrame, subs: DataFrame, month: int) -> DataFrame:
    a = typed_ads(for_month(ads, month)).select(
        "cms_id", "report_type", "asset_id", "video_id", "country",
        P.owner_channel("asset_channel_id", "channel_id").alias("owner_channel"),
        "views", "yt", "partner")
    s = typed_subscriptions(for_month(subs, month)).select(
        "cms_id", "report_type", "asset_id", "video_id", "country",
        P.owner_channel("asset_channel_id", "video_channel_id").alias("owner_channel"),
        "views", "yt", "partner")
    return a.unionByName(s)


def monthly_summary(ads: DataFrame, subs: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Per tenant and report type: rows, distinct assets, videos, owner channels, countries, sums.

    ``''`` counts as a distinct value; null does not.
    """
    lines = _summary_lines(ads, subs, month)
    return lines.groupBy("cms_id", "report_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("asset_id").alias("assets"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("owner_channel").alias("owner_channels"),
        F.count_distinct("country").alias("countries"),
        *_sums())


def approx_monthly_summary(ads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct assets, videos and countries per tenant and report type.

    HyperLogLog++ sketches merge map-side, so this costs one small shuffle however many
    distinct values there are; ``rsd`` is the target relative standard deviation.
    """
    return ads.groupBy("cms_id", "report_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("asset_id", rsd).cast("bigint").alias("assets"),
        F.approx_count_distinct("video_id", rsd).cast("bigint").alias("videos"),
        F.approx_count_distinct("country", rsd).cast("bigint").alias("countries"))


def revenue_by_label(subs: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Premium revenue per tenant, record label and label tag, with distinct assets and videos."""
    s = typed_subscriptions(for_month(subs, month))
    return s.groupBy("cms_id", "label", "asset_labels").agg(
        *_sums(),
        F.count_distinct("asset_id").alias("assets"),
        F.count_distinct("video_id").alias("videos"))


def subscription_breakdown(subs: DataFrame, month: int = DEFAULT_MONTH, by: str = "content_type") -> DataFrame:
    """Rows and gross partner revenue of premium lines per content type or claim type."""
    if by not in ("content_type", "claim_type"):
        raise ValueError("by must be 'content_type' or 'claim_type'")
    s = typed_subscriptions(for_month(subs, month))
    return s.groupBy("cms_id", P.text(by).alias("group_value")).agg(
        F.count(F.lit(1)).alias("rows"), P.sum_money("partner").alias("gross"))


# The totals first, then the auction parts, then the remaining components.
CLAIM_SUMMARY_MONEY = ["yt_rev_total", "partner_rev_total", "yt_rev_auction", "partner_rev_auction"] + [
    c for c in ADS_MONEY_COLUMNS if c not in ("yt_rev_total", "partner_rev_total", "yt_rev_auction", "partner_rev_auction")]


def claim_summary(ads: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Non-adjustment ads lines collapsed over day and country per claim attributes."""
    keys = ["cms_id", "video_id", "channel_id", "asset_id", "asset_channel_id", "asset_type",
            "content_type", "policy", "claim_type", "claim_origin", "custom_id", "isrc", "upc", "grid"]
    lines = for_month(ads, month).where(~P.is_adjustment("adjustment_type"))
    return lines.groupBy(*keys).agg(
        P.sum_count(P.parse_count("owned_views")).alias("views"),
        *[P.sum_money(P.parse_money(c)).alias(c) for c in CLAIM_SUMMARY_MONEY])


def period_row_counts(ads: DataFrame, subs: DataFrame, video_summary: DataFrame,
                      tax_rates: DataFrame) -> DataFrame:
    """Rows per statement table, tenant, month and report type, for load checks."""
    def counts(df: DataFrame, name: str, has_type: bool) -> DataFrame:
        rt = F.col("report_type") if has_type else F.lit("")
        return df.groupBy(F.lit(name).alias("table_name"), "cms_id", "upload_month",
                          rt.alias("report_type")).agg(F.count(F.lit(1)).alias("rows"))
    return (counts(ads, "ads_lines", True)
            .unionByName(counts(subs, "subscription_lines", True))
            .unionByName(counts(video_summary, "video_summary", False))
            .unionByName(counts(tax_rates, "tax_rates", False)))


# --- revenue buckets -------------------------------------------------------------------


def _bucket_lines(ads: DataFrame, subs: DataFrame, month: int, extra: Sequence[str] = ()) -> DataFrame:
    """Both statement tables as (keys, views, four partner-revenue buckets).

    Views count ads lines only.
    """
    zero = F.lit(0).cast(P.MONEY)
    cols = list(extra)

    def shape(df: DataFrame, is_ads: bool) -> DataFrame:
        adj = P.is_adjustment("adjustment_type")
        partner = P.parse_money("partner_rev_total")
        views = P.parse_count("owned_views") if is_ads else F.lit(0).cast("bigint")
        name = "ads" if is_ads else "sub"
        buckets = {b: zero for b in ("ads", "adj_ads", "sub", "adj_sub")}
        buckets[name] = F.when(~adj, partner).otherwise(zero)
        buckets[f"adj_{name}"] = F.when(adj, partner).otherwise(zero)
        return df.select(*cols, views.alias("views"), *[v.alias(k) for k, v in buckets.items()])

    return shape(for_month(ads, month), True).unionByName(shape(for_month(subs, month), False))


def _bucket_sums() -> list[Column]:
    return [P.sum_count("views").alias("views")] + [
        P.sum_money(b).alias(b) for b in ("ads", "adj_ads", "sub", "adj_sub")]


def _with_total(df: DataFrame) -> DataFrame:
    return df.withColumn("total", (F.col("ads") + F.col("adj_ads") + F.col("sub") + F.col("adj_sub")).cast(MONEY_SUM))


def revenue_by_isrc(ads: DataFrame, subs: DataFrame, isrcs=None, month: int = DEFAULT_MONTH) -> DataFrame:
    """Partner revenue buckets per ISRC and tenant, plus an ``ALL`` row per ISRC.

    Tenant rows and the cross-tenant row come from one aggregation with grouping sets.
    """
    lines = key_filter(_bucket_lines(ads, subs, month, ["isrc", "cms_id"]), "isrc", isrcs)
    agg = lines.groupingSets([["isrc", "cms_id"], ["isrc"]], "isrc", "cms_id").agg(
        *_bucket_sums(), F.grouping("cms_id").alias("_all"))
    out = agg.select("isrc", F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("cms_id")).alias("cms_id"),
                     "views", "ads", "adj_ads", "sub", "adj_sub")
    return _with_total(out)


def revenue_by_asset(ads: DataFrame, subs: DataFrame, asset_ids=None, month: int = DEFAULT_MONTH) -> DataFrame:
    """The four partner-revenue buckets per tenant and asset for a month."""
    lines = key_filter(_bucket_lines(ads, subs, month, ["cms_id", "asset_id"]), "asset_id", asset_ids)
    return _with_total(lines.groupBy("cms_id", "asset_id").agg(*_bucket_sums()))


def smallest_keys(lines: Sequence[DataFrame], column: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct non-empty values of ``column`` over ``lines``, as a DataFrame."""
    vals = None
    for df in lines:
        v = df.select(column).where(P.nonempty(column).isNotNull())
        vals = v if vals is None else vals.union(v)
    return vals.distinct().orderBy(column).limit(int(n))


def revenue_by_territory(ads: DataFrame, subs: DataFrame, isrcs=None, asset_ids=None,
                         month: int = DEFAULT_MONTH, default_keys: int = 50) -> DataFrame:
    """Partner revenue buckets per country for chosen ISRCs or assets, plus a ``TOTAL`` row.

    A line matching both lists counts once. Without lists, the ``default_keys`` smallest
    keys of all months are taken, so that months are compared over the same keys.
    """
    if isrcs is None:
        isrcs = smallest_keys([ads, subs], "isrc", default_keys)
    if asset_ids is None:
        asset_ids = smallest_keys([ads, subs], "asset_id", default_keys)

    def keyset(keys, column: str) -> DataFrame:
        spark = ads.sparkSession
        k = keys if isinstance(keys, DataFrame) else spark.createDataFrame([(x,) for x in keys], f"{column} string")
        return k.select(F.col(k.columns[0]).alias(column)).distinct().withColumn(f"_m_{column}", F.lit(True))

    lines = _bucket_lines(ads, subs, month, ["isrc", "asset_id", "country"])
    lines = (lines.join(keyset(isrcs, "isrc"), "isrc", "left")
             .join(keyset(asset_ids, "asset_id"), "asset_id", "left")
             .where(F.col("_m_isrc") | F.col("_m_asset_id")))
    country = F.when(P.nonempty("country").isNull(), F.lit("Unknown")).otherwise(F.col("country"))
    agg = (lines.withColumn("country", country)
           .rollup("country").agg(*_bucket_sums(), F.grouping("country").alias("_g")))
    out = agg.select(F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("country")).alias("country"),
                     "views", "ads", "adj_ads", "sub", "adj_sub")
    return _with_total(out)


def assets_by_upc(ads: DataFrame, asset_snapshots: DataFrame, upcs=None, default_keys: int = 20) -> DataFrame:
    """Assets of chosen releases with views and revenue from each tenant's latest month only."""
    if upcs is None:
        upcs = smallest_keys([asset_snapshots], "upc", default_keys)
    assets = key_filter(asset_snapshots.select("cms_id", "asset_id", "upc"), "upc", upcs).distinct()
    latest = ads.groupBy("cms_id").agg(F.max("upload_month").alias("latest_month"))
    recent = (ads.join(latest.withColumnRenamed("latest_month", "upload_month"), ["cms_id", "upload_month"], "left_semi")
              .join(assets.select("cms_id", "asset_id").distinct(), ["cms_id", "asset_id"], "left_semi"))
    sums = typed_ads(recent).groupBy("cms_id", "asset_id").agg(
        P.sum_count("views").alias("views"), P.sum_money("partner").alias("partner_revenue"))
    return (assets.join(latest, "cms_id", "left").join(sums, ["cms_id", "asset_id"], "left")
            .select("cms_id", "asset_id", "upc", "latest_month",
                    F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
                    F.coalesce("partner_revenue", F.lit(0)).cast(MONEY_SUM).alias("partner_revenue")))


# --- top-k -----------------------------------------------------------------------------


def _claim_lines(ads: DataFrame, month: int) -> DataFrame:
    return typed_ads(for_month(ads, month).where(F.col("report_type") == "claim_raw"))


def top_assets(ads: DataFrame, month: int = DEFAULT_MONTH, limit: int = 20) -> DataFrame:
    """The month's top assets per tenant by partner revenue from regular claim lines."""
    agg = _summed(_claim_lines(ads, month), ["cms_id", "asset_id"], ["isrc", "upc"])
    ranked = rank_within_tenant(agg, [F.col("partner_revenue").desc(), F.col("asset_id").asc()], limit)
    return ranked.select("cms_id", "rank", "asset_id", "isrc", "upc", "views", "yt_revenue", "partner_revenue")


def top_videos(ads: DataFrame, video_summary: DataFrame, month: int = DEFAULT_MONTH, limit: int = 20) -> DataFrame:
    """The month's top videos per tenant by partner revenue, titled from the video summary."""
    lines = _claim_lines(ads, month).withColumn("channel_id", P.uc_prefix("channel_id"))
    agg = _summed(lines, ["cms_id", "video_id"], ["channel_id"])
    ranked = rank_within_tenant(agg, [F.col("partner_revenue").desc(), F.col("video_id").asc()], limit)
    titles = (for_month(video_summary, month).groupBy("cms_id", "video_id")
              .agg(P.greatest_nonblank("video_title").alias("video_title")))
    # Titles are joined after ranking: only k rows per tenant look them up.
    return (ranked.join(titles, ["cms_id", "video_id"], "left")
            .select("cms_id", "rank", "video_id", "channel_id",
                    F.coalesce("video_title", F.lit("")).alias("video_title"),
                    "views", "yt_revenue", "partner_revenue"))


def top_channels(ads: DataFrame, month: int = DEFAULT_MONTH, limit: int = 20) -> DataFrame:
    """The month's top owner channels per tenant with distinct videos and assets."""
    lines = _claim_lines(ads, month).withColumn(
        "owner_channel_id", P.owner_channel("asset_channel_id", "channel_id"))
    agg = lines.groupBy("cms_id", "owner_channel_id").agg(
        F.count_distinct("video_id").alias("videos"), F.count_distinct("asset_id").alias("assets"), *_sums())
    ranked = rank_within_tenant(agg, [F.col("partner_revenue").desc(), F.col("owner_channel_id").asc()], limit)
    return ranked.select("cms_id", "rank", "owner_channel_id", "videos", "assets", "views",
                         "yt_revenue", "partner_revenue")


def top_countries(ads: DataFrame, month: int = DEFAULT_MONTH, limit: int = 50) -> DataFrame:
    """The month's top countries per tenant over all ads lines, adjustments included."""
    agg = typed_ads(for_month(ads, month)).groupBy("cms_id", "country").agg(
        *_sums(), F.count_distinct("asset_id").alias("assets"))
    ranked = rank_within_tenant(agg, [F.col("partner_revenue").desc(), F.col("country").asc()], limit)
    return ranked.select("cms_id", "rank", "country", "views", "yt_revenue", "partner_revenue", "assets")


def top_artists(subs: DataFrame, month: int = DEFAULT_MONTH, limit: int = 20) -> DataFrame:
    """The month's top artists per tenant by premium partner revenue."""
    lines = typed_subscriptions(for_month(subs, month)).where(
        (F.col("report_type") == "subscription") & P.nonempty("artist").isNotNull())
    agg = lines.groupBy("cms_id", "artist").agg(
        F.count_distinct("asset_id").alias("assets"), F.count_distinct("video_id").alias("videos"), *_sums())
    ranked = rank_within_tenant(agg, [F.col("partner_revenue").desc(), F.col("artist").asc()], limit)
    return ranked.select("cms_id", "rank", "artist", "assets", "videos", "views", "yt_revenue", "partner_revenue")


def _resolve_id() -> Column:
    return F.when(P.nonempty("asset_id").isNotNull(), F.col("asset_id")).otherwise(F.col("video_id"))


def unresolved_assets(subs: DataFrame, channel_ids=None, limit: int = 5000) -> DataFrame:
    """Premium lines without a label tag per asset (or video), ranked by stuck revenue.

    Stuck revenue is the YouTube-split plus the partner revenue.
    """
    lines = typed_subscriptions(subs).where(P.text("asset_labels") == "")
    if channel_ids is not None:
        wanted = [str(c) for c in channel_ids]
        lines = lines.where(P.uc_prefix("video_channel_id").isin(wanted) | P.uc_prefix("asset_channel_id").isin(wanted))
    agg = lines.groupBy("cms_id", _resolve_id().alias("resolve_id")).agg(
        F.count(F.lit(1)).alias("rows"), P.sum_money(F.col("yt") + F.col("partner")).alias("stuck_revenue"))
    top = agg.orderBy(F.col("stuck_revenue").desc(), "cms_id", "resolve_id").limit(int(limit))
    w = Window.orderBy(F.col("stuck_revenue").desc(), "cms_id", "resolve_id")
    return top.select(F.row_number().over(w).alias("rank"), "cms_id", "resolve_id", "rows", "stuck_revenue")


def asset_catalog(subs: DataFrame, limit: int = 10000, max_limit: int = 50000) -> DataFrame:
    """Every asset (or bare video) of the premium statements with lifetime revenue.

    Each attribute is its greatest non-empty value; the list is the top ``limit`` by
    partner revenue, with ``limit`` capped at ``max_limit``.
    """
    limit = max(0, min(int(limit), int(max_limit)))
    lines = typed_subscriptions(subs).withColumn("resolve_id", _resolve_id())
    texts = ["asset_title", "artist", "isrc", "upc", "label"]
    agg = sums_with_greatest_text(lines, ["cms_id", "resolve_id"], texts, {"partner": F.col("partner")}, ["rows"])
    agg = agg.select("cms_id", "resolve_id", *texts, "rows",
                     F.coalesce("partner", F.lit(0)).cast(MONEY_SUM).alias("partner_revenue"))
    return agg.orderBy(F.col("partner_revenue").desc(), "cms_id", "resolve_id").limit(limit)


def monetization_audit(ads: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Classify each video as demonetized, limited or fully monetized, then total per class.

    Demonetized: policy ``Block``, ``Track`` or empty. Limited: at least 100 views and
    under 0.5 YouTube-split revenue per 1000 views. Otherwise fully monetized.
    """
    lines = _claim_lines(ads, month).withColumn("policy", P.text("policy"))
    videos = _summed(lines, ["cms_id", "video_id"], ["policy"])
    cls = (F.when(F.col("policy").isin("Block", "Track", ""), F.lit("demonetized"))
           .when((F.col("views") >= 100) & (F.col("yt_revenue") * 1000 < F.col("views") * F.lit(0.5).cast("decimal(2,1)")),
                 F.lit("limited_ads"))
           .otherwise(F.lit("fully_monetized")))
    return videos.groupBy("cms_id", cls.alias("class")).agg(
        F.count(F.lit(1)).alias("videos"), P.sum_count("views").alias("views"),
        P.sum_money("partner_revenue").alias("partner_revenue"))


# --- search ----------------------------------------------------------------------------

SEARCH_COLUMNS = ["video_id", "asset_id", "isrc", "custom_id", "channel_id"]


def _search_filter(ads: DataFrame, month: int, text: str) -> DataFrame:
    needle = (text or "").lower()
    cond = None
    for c in SEARCH_COLUMNS:
        m = F.coalesce(F.lower(F.col(c)).contains(F.lit(needle)), F.lit(False))
        cond = m if cond is None else cond | m
    return for_month(ads, month).where(cond)


def search_rows(ads: DataFrame, month: int = DEFAULT_MONTH, text: str = "ka", limit: int = 50) -> DataFrame:
    """Lines of a month matching ``text`` (ignoring case) by partner revenue; limit clamped to 5..1000."""
    limit = min(max(int(limit), 5), 1000)
    lines = _search_filter(ads, month, text).select(
        "cms_id", "video_id", "asset_id", "isrc", "day", "file_name",
        P.parse_money("partner_rev_total").alias("partner_revenue"))
    top = lines.orderBy(F.col("partner_revenue").desc(), "cms_id", "video_id", "asset_id", "day", "file_name").limit(limit)
    return top.select("cms_id", "video_id", "asset_id", "isrc", "day", "partner_revenue")


def search_totals(ads: DataFrame, month: int = DEFAULT_MONTH, text: str = "ka") -> DataFrame:
    """Totals of every line matching the search filter, before any limit; one row."""
    lines = typed_ads(_search_filter(ads, month, text))
    return lines.agg(F.count(F.lit(1)).alias("rows"), *_sums())


# --- jobs over the warehouse tables ----------------------------------------------------


def revenue_daily_job(spark, base_dir: str) -> DataFrame:
    return revenue_daily(Tables(spark, base_dir).ads_lines)


def views_daily_job(spark, base_dir: str) -> DataFrame:
    return views_daily(Tables(spark, base_dir).ads_lines)


def rollup_daily_summary_job(spark, base_dir: str) -> DataFrame:
    return rollup_daily_summary(Tables(spark, base_dir).ads_lines)


def revenue_split_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_split(t.ads_lines, t.subscription_lines)


def monthly_summary_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return monthly_summary(t.ads_lines, t.subscription_lines)


def approx_monthly_summary_job(spark, base_dir: str) -> DataFrame:
    return approx_monthly_summary(Tables(spark, base_dir).ads_lines)


def revenue_by_label_job(spark, base_dir: str) -> DataFrame:
    return revenue_by_label(Tables(spark, base_dir).subscription_lines)


def subscription_breakdown_job(spark, base_dir: str) -> DataFrame:
    return subscription_breakdown(Tables(spark, base_dir).subscription_lines)


def claim_summary_job(spark, base_dir: str) -> DataFrame:
    return claim_summary(Tables(spark, base_dir).ads_lines)


def period_row_counts_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return period_row_counts(t.ads_lines, t.subscription_lines, t.video_summary, t.tax_rates)


def revenue_by_isrc_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_by_isrc(t.ads_lines, t.subscription_lines)


def revenue_by_asset_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_by_asset(t.ads_lines, t.subscription_lines)


def revenue_by_territory_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_by_territory(t.ads_lines, t.subscription_lines)


def assets_by_upc_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return assets_by_upc(t.ads_lines, t.asset_snapshots)


def top_assets_job(spark, base_dir: str) -> DataFrame:
    return top_assets(Tables(spark, base_dir).ads_lines)


def top_videos_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_videos(t.ads_lines, t.video_summary)


def top_channels_job(spark, base_dir: str) -> DataFrame:
    return top_channels(Tables(spark, base_dir).ads_lines)


def top_countries_job(spark, base_dir: str) -> DataFrame:
    return top_countries(Tables(spark, base_dir).ads_lines)


def top_artists_job(spark, base_dir: str) -> DataFrame:
    return top_artists(Tables(spark, base_dir).subscription_lines)


def unresolved_assets_job(spark, base_dir: str) -> DataFrame:
    return unresolved_assets(Tables(spark, base_dir).subscription_lines)


def asset_catalog_job(spark, base_dir: str) -> DataFrame:
    return asset_catalog(Tables(spark, base_dir).subscription_lines)


def monetization_audit_job(spark, base_dir: str) -> DataFrame:
    return monetization_audit(Tables(spark, base_dir).ads_lines)


def search_rows_job(spark, base_dir: str) -> DataFrame:
    return search_rows(Tables(spark, base_dir).ads_lines)


def search_totals_job(spark, base_dir: str) -> DataFrame:
    return search_totals(Tables(spark, base_dir).ads_lines)


# --- reference SQL (DuckDB, tables registered as views under their names) -------------

from rightsflow.functions import sql_text as S

_ADS_M = f"""(SELECT *, {S.day()} AS d, {S.count()} AS v, {S.money('yt_rev_total')} AS yt,
    {S.money('partner_rev_total')} AS p, {S.adj()} AS is_adj FROM ads_lines WHERE upload_month = 202403)"""
_SUB_M = f"""(SELECT *, {S.day()} AS d, {S.count()} AS v, {S.money('yt_rev_total')} AS yt,
    {S.money('partner_rev_total')} AS p, {S.adj()} AS is_adj FROM subscription_lines WHERE upload_month = 202403)"""
_SUMS = f"{S.csum('v')} AS views, {S.msum('yt')} AS yt_revenue, {S.msum('p')} AS partner_revenue"

REVENUE_DAILY_SQL = f"SELECT cms_id, d AS day, {_SUMS} FROM {_ADS_M} GROUP BY cms_id, d"

VIEWS_DAILY_SQL = f"""SELECT cms_id, d AS day, {S.csum('v')} AS total_views,
  {S.csum("CASE WHEN report_type = 'claim_raw' THEN v ELSE 0 END")} AS claim_views,
  {S.csum('CASE WHEN is_adj THEN v ELSE 0 END')} AS adjustment_views
FROM {_ADS_M} GROUP BY cms_id, d"""

ROLLUP_DAILY_SUMMARY_SQL = f"""SELECT cms_id, upload_month, {S.day()} AS day, report_type, count(*) AS rows,
  {S.csum(S.count())} AS views, {S.msum(S.money('yt_rev_total'))} AS yt_revenue,
  {S.msum(S.money('partner_rev_total'))} AS partner_revenue
FROM ads_lines GROUP BY ALL"""

REVENUE_SPLIT_SQL = f"""WITH t AS (SELECT cms_id FROM {_ADS_M} UNION SELECT cms_id FROM {_SUB_M}),
a AS (SELECT cms_id, count(*) AS rows, {_SUMS} FROM {_ADS_M} WHERE report_type = 'claim_raw' GROUP BY cms_id),
s AS (SELECT cms_id, count(*) AS rows, {_SUMS} FROM {_SUB_M} GROUP BY cms_id)
SELECT t.cms_id, 'ads' AS source, coalesce(rows, 0)::BIGINT AS rows, coalesce(views, 0)::BIGINT AS views,
  coalesce(yt_revenue, 0)::DECIMAL(28,10) AS yt_revenue, coalesce(partner_revenue, 0)::DECIMAL(28,10) AS partner_revenue
FROM t LEFT JOIN a USING (cms_id)
UNION ALL
SELECT t.cms_id, 'subscription', coalesce(rows, 0)::BIGINT, coalesce(views, 0)::BIGINT,
  coalesce(yt_revenue, 0)::DECIMAL(28,10), coalesce(partner_revenue, 0)::DECIMAL(28,10)
FROM t LEFT JOIN s USING (cms_id)"""

MONTHLY_SUMMARY_SQL = f"""SELECT cms_id, report_type, count(*) AS rows, count(DISTINCT asset_id) AS assets,
  count(DISTINCT video_id) AS videos, count(DISTINCT oc) AS owner_channels, count(DISTINCT country) AS countries, {_SUMS}
FROM (SELECT cms_id, report_type, asset_id, video_id, country, {S.owner('asset_channel_id', 'channel_id')} AS oc, v, yt, p FROM {_ADS_M}
      UNION ALL
      SELECT cms_id, report_type, asset_id, video_id, country, {S.owner('asset_channel_id', 'video_channel_id')}, v, yt, p FROM {_SUB_M})
GROUP BY cms_id, report_type"""

REVENUE_BY_LABEL_SQL = f"""SELECT cms_id, label, asset_labels, {_SUMS}, count(DISTINCT asset_id) AS assets,
  count(DISTINCT video_id) AS videos FROM {_SUB_M} GROUP BY cms_id, label, asset_labels"""

SUBSCRIPTION_BREAKDOWN_SQL = f"""SELECT cms_id, coalesce(content_type, '') AS group_value, count(*) AS rows,
  {S.msum('p')} AS gross FROM {_SUB_M} GROUP BY ALL"""

CLAIM_SUMMARY_SQL = f"""SELECT cms_id, video_id, channel_id, asset_id, asset_channel_id, asset_type, content_type, policy,
  claim_type, claim_origin, custom_id, isrc, upc, grid, {S.csum('v')} AS views,
  {', '.join(S.msum(S.money(c)) + ' AS ' + c for c in CLAIM_SUMMARY_MONEY)}
FROM {_ADS_M} WHERE NOT is_adj GROUP BY ALL"""

PERIOD_ROW_COUNTS_SQL = """SELECT 'ads_lines' AS table_name, cms_id, upload_month, report_type, count(*) AS rows FROM ads_lines GROUP BY ALL
UNION ALL SELECT 'subscription_lines', cms_id, upload_month, report_type, count(*) FROM subscription_lines GROUP BY ALL
UNION ALL SELECT 'video_summary', cms_id, upload_month, '', count(*) FROM video_summary GROUP BY ALL
UNION ALL SELECT 'tax_rates', cms_id, upload_month, '', count(*) FROM tax_rates GROUP BY ALL"""

_BUCKETS = f"""(SELECT cms_id, isrc, asset_id, country, v AS views,
    CASE WHEN NOT is_adj THEN p ELSE 0 END AS ads, CASE WHEN is_adj THEN p ELSE 0 END AS adj_ads,
    0::DECIMAL(18,10) AS sub, 0::DECIMAL(18,10) AS adj_sub FROM {_ADS_M}
  UNION ALL
  SELECT cms_id, isrc, asset_id, country, 0, 0, 0, CASE WHEN NOT is_adj THEN p ELSE 0 END,
    CASE WHEN is_adj THEN p ELSE 0 END FROM {_SUB_M})"""
_BSUMS = (f"{S.csum('views')} AS views, {S.msum('ads')} AS ads, {S.msum('adj_ads')} AS adj_ads, "
          f"{S.msum('sub')} AS sub, {S.msum('adj_sub')} AS adj_sub, "
          f"(coalesce(sum(ads), 0) + coalesce(sum(adj_ads), 0) + coalesce(sum(sub), 0) + coalesce(sum(adj_sub), 0))::DECIMAL(28,10) AS total")

REVENUE_BY_ISRC_SQL = f"""SELECT isrc, cms_id, {_BSUMS} FROM {_BUCKETS} WHERE coalesce(isrc, '') <> '' GROUP BY isrc, cms_id
UNION ALL SELECT isrc, 'ALL', {_BSUMS} FROM {_BUCKETS} WHERE coalesce(isrc, '') <> '' GROUP BY isrc"""

REVENUE_BY_ASSET_SQL = f"""SELECT cms_id, asset_id, {_BSUMS} FROM {_BUCKETS} WHERE coalesce(asset_id, '') <> '' GROUP BY ALL"""

REVENUE_BY_TERRITORY_SQL = f"""WITH b AS {_BUCKETS},
k AS (SELECT isrc, asset_id FROM ads_lines UNION ALL SELECT isrc, asset_id FROM subscription_lines),
ki AS (SELECT DISTINCT isrc FROM k WHERE coalesce(isrc, '') <> '' ORDER BY isrc LIMIT 50),
ka AS (SELECT DISTINCT asset_id FROM k WHERE coalesce(asset_id, '') <> '' ORDER BY asset_id LIMIT 50),
m AS (SELECT CASE WHEN coalesce(country, '') = '' THEN 'Unknown' ELSE country END AS country, views, ads, adj_ads, sub, adj_sub
      FROM b WHERE isrc IN (SELECT isrc FROM ki) OR asset_id IN (SELECT asset_id FROM ka))
SELECT country, {_BSUMS} FROM m GROUP BY country UNION ALL SELECT 'TOTAL', {_BSUMS} FROM m"""

ASSETS_BY_UPC_SQL = f"""WITH u AS (SELECT DISTINCT upc FROM asset_snapshots WHERE coalesce(upc, '') <> '' ORDER BY upc LIMIT 20),
a AS (SELECT DISTINCT cms_id, asset_id, upc FROM asset_snapshots WHERE upc IN (SELECT upc FROM u)),
l AS (SELECT cms_id, max(upload_month) AS latest_month FROM ads_lines GROUP BY cms_id),
s AS (SELECT x.cms_id, x.asset_id, {S.csum(S.count())} AS views, {S.msum(S.money('partner_rev_total'))} AS partner_revenue
      FROM ads_lines x JOIN l ON x.cms_id = l.cms_id AND x.upload_month = l.latest_month GROUP BY ALL)
SELECT a.cms_id, a.asset_id, a.upc, l.latest_month, coalesce(s.views, 0)::BIGINT AS views,
  coalesce(s.partner_revenue, 0)::DECIMAL(28,10) AS partner_revenue
FROM a LEFT JOIN l ON a.cms_id = l.cms_id LEFT JOIN s ON a.cms_id = s.cms_id AND a.asset_id = s.asset_id"""

_CLAIM_M = f"(SELECT * FROM {_ADS_M} WHERE report_type = 'claim_raw')"


def _ranked(select: str, order: str, limit: int, cols: str) -> str:
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY cms_id ORDER BY {order})::INT AS rank "
            f"FROM ({select})) WHERE rank <= {limit}")


TOP_ASSETS_SQL = _ranked(
    f"SELECT cms_id, asset_id, coalesce(max({S.nonempty('isrc')}), '') AS isrc, coalesce(max({S.nonempty('upc')}), '') AS upc, "
    f"{_SUMS} FROM {_CLAIM_M} GROUP BY cms_id, asset_id",
    "partner_revenue DESC, asset_id", 20,
    "cms_id, rank, asset_id, isrc, upc, views, yt_revenue, partner_revenue")

TOP_VIDEOS_SQL = f"""SELECT r.cms_id, rank, r.video_id, channel_id, coalesce(t.video_title, '') AS video_title,
  views, yt_revenue, partner_revenue FROM ({_ranked(
    f"SELECT cms_id, video_id, coalesce(max({S.nonempty(S.uc('channel_id'))}), '') AS channel_id, {_SUMS} FROM {_CLAIM_M} GROUP BY ALL",
    "partner_revenue DESC, video_id", 20, "*")}) r
LEFT JOIN (SELECT cms_id, video_id, max({S.nonblank('video_title')}) AS video_title FROM video_summary
           WHERE upload_month = 202403 GROUP BY ALL) t ON r.cms_id = t.cms_id AND r.video_id = t.video_id"""

TOP_CHANNELS_SQL = _ranked(
    f"SELECT cms_id, {S.owner('asset_channel_id', 'channel_id')} AS owner_channel_id, count(DISTINCT video_id) AS videos, "
    f"count(DISTINCT asset_id) AS assets, {_SUMS} FROM {_CLAIM_M} GROUP BY ALL",
    "partner_revenue DESC, owner_channel_id", 20,
    "cms_id, rank, owner_channel_id, videos, assets, views, yt_revenue, partner_revenue")

TOP_COUNTRIES_SQL = _ranked(
    f"SELECT cms_id, country, {_SUMS}, count(DISTINCT asset_id) AS assets FROM {_ADS_M} GROUP BY ALL",
    "partner_revenue DESC, country", 50,
    "cms_id, rank, country, views, yt_revenue, partner_revenue, assets")

TOP_ARTISTS_SQL = _ranked(
    f"SELECT cms_id, artist, count(DISTINCT asset_id) AS assets, count(DISTINCT video_id) AS videos, {_SUMS} "
    f"FROM {_SUB_M} WHERE report_type = 'subscription' AND coalesce(artist, '') <> '' GROUP BY ALL",
    "partner_revenue DESC, artist", 20,
    "cms_id, rank, artist, assets, videos, views, yt_revenue, partner_revenue")

_RESOLVE = "CASE WHEN coalesce(asset_id, '') <> '' THEN asset_id ELSE video_id END"

UNRESOLVED_ASSETS_SQL = f"""SELECT row_number() OVER (ORDER BY stuck_revenue DESC, cms_id, resolve_id)::INT AS rank, * FROM (
  SELECT cms_id, {_RESOLVE} AS resolve_id, count(*) AS rows,
    {S.msum(S.money('yt_rev_total') + ' + ' + S.money('partner_rev_total'))} AS stuck_revenue
  FROM subscription_lines WHERE coalesce(asset_labels, '') = '' GROUP BY ALL
  ORDER BY stuck_revenue DESC, cms_id, resolve_id LIMIT 5000)"""

ASSET_CATALOG_SQL = f"""SELECT cms_id, {_RESOLVE} AS resolve_id,
  {', '.join(f"coalesce(max({S.nonempty(c)}), '') AS {c}" for c in ('asset_title', 'artist', 'isrc', 'upc', 'label'))},
  count(*) AS rows, {S.msum(S.money('partner_rev_total'))} AS partner_revenue
FROM subscription_lines GROUP BY ALL ORDER BY partner_revenue DESC, cms_id, resolve_id LIMIT 10000"""

MONETIZATION_AUDIT_SQL = f"""SELECT cms_id, class, count(*) AS videos, {S.csum('views')} AS views,
  {S.msum('partner_revenue')} AS partner_revenue FROM (
  SELECT cms_id, CASE WHEN policy IN ('Block', 'Track', '') THEN 'demonetized'
    WHEN views >= 100 AND yt_revenue * 1000 < views * 0.5 THEN 'limited_ads' ELSE 'fully_monetized' END AS class,
    views, partner_revenue
  FROM (SELECT cms_id, video_id, {_SUMS}, coalesce(max(policy), '') AS policy FROM {_CLAIM_M} GROUP BY ALL))
GROUP BY ALL"""

_SEARCH = ("(" + " OR ".join(f"coalesce(contains(lower({c}), 'ka'), false)" for c in SEARCH_COLUMNS) + ")")

SEARCH_ROWS_SQL = f"""SELECT cms_id, video_id, asset_id, isrc, day, {S.money('partner_rev_total')} AS partner_revenue
FROM ads_lines WHERE upload_month = 202403 AND {_SEARCH}
ORDER BY partner_revenue DESC, cms_id, video_id, asset_id, day, file_name LIMIT 50"""

SEARCH_TOTALS_SQL = f"""SELECT count(*) AS rows, {_SUMS} FROM {_ADS_M} WHERE {_SEARCH}"""
