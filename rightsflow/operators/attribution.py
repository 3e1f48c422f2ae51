"""Daily revenue attribution: claims, claim weights, and splitting video revenue over assets.

A video can be claimed by many assets. Attribution joins daily video rows to the
video's claims (one-to-many on ``(cms_id, video_id)``) and scales each row's money by a
weight per claim. Claims are first reduced to one row per video and asset, so the
fan-out is bounded by the number of assets claiming a video, never by history.

Weights that need a per-group total (a video-day's asset revenue, an asset-day's claim
views) are computed as an aggregation joined back on the group key; aggregations
combine map-side, and adaptive execution splits a skewed join partition (the hot video)
across tasks, which a window over the group cannot do.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.functions.ordering import BLOCK, in_blocks
from rightsflow.functions.versions import latest_deliveries, latest_rows
from rightsflow.operators.daily import COMPONENTS, DEFAULT_DAY, UNCLAIMED_VIDEO, _day
from rightsflow.sources.partitions import land
from rightsflow.sources.tables import Tables

UNKNOWN_ASSET_PREFIX = "Unknown Asset - "
WEIGHT = "decimal(20,18)"


def _asset_claims(claims: DataFrame) -> DataFrame:
    return claims.where(P.nonempty("asset_id").isNotNull())


def dedupe_claims(claims: DataFrame) -> DataFrame:
    """One claim per tenant, video and asset: the newest snapshot, then latest load, then id.

    ``multiple_claims`` is ``Yes`` when the video keeps more than one claim.
    """
    picked = latest_rows(_asset_claims(claims), ["cms_id", "video_id", "asset_id"],
                         ["snapshot_day", "ingested_at", "claim_id"],
                         ["claim_id", "claim_status", "channel_id", "content_type", "snapshot_day", "claim_type",
                          "policy", "claim_origin", "views"])
    n = F.count(F.lit(1)).over(Window.partitionBy("cms_id", "video_id"))
    return picked.withColumn("multiple_claims", F.when(n > 1, F.lit("Yes")).otherwise(F.lit("No")))


def active_claims_as_of(claims: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """The active claim per video and asset as of ``day``, with the video's claim count.

    Rows up to the later of ``day`` and the tenant's first active day count; among them
    the greatest channel, then the latest load, then the greatest claim id wins.
    """
    active = _asset_claims(claims).where(F.col("claim_status") == "ACTIVE")
    first = active.groupBy("cms_id").agg(F.min("snapshot_day").alias("_first"))
    cutoff = F.greatest(_day(day), F.col("_first"))
    rows = active.join(first, "cms_id").where(F.col("snapshot_day") <= cutoff)
    picked = latest_rows(rows, ["cms_id", "video_id", "asset_id"], ["channel_id", "ingested_at", "claim_id"],
                         ["claim_id", "channel_id", "content_type", "claim_type", "policy", "claim_origin", "views",
                          "snapshot_day"])
    n = F.count(F.lit(1)).over(Window.partitionBy("cms_id", "video_id"))
    return picked.withColumn("claims_on_video", n)


def infer_claims(asset_snapshots: DataFrame, revenue: DataFrame) -> DataFrame:
    """Partner-upload claims for catalog assets whose custom id is an earning video's id."""
    earning = revenue.select("cms_id", "video_id").distinct()
    snaps = (asset_snapshots.where(F.length("custom_id") == 11)
             .select("cms_id", F.col("custom_id").alias("video_id"), "asset_id", "snapshot_day"))
    matched = snaps.join(earning, ["cms_id", "video_id"], "left_semi")
    return (matched.groupBy("cms_id", "video_id", "asset_id").agg(F.max("snapshot_day").alias("snapshot_day"))
            .withColumn("claim_origin", F.lit("METADATA_MATCH"))
            .withColumn("content_type", F.lit("PARTNER_UPLOADED"))
            .withColumn("claim_type", F.lit("AUDIOVISUAL")))


def partner_channels(claims: DataFrame) -> DataFrame:
    """Per tenant and asset, the channel of its latest partner upload."""
    partner = _asset_claims(claims).where(F.col("content_type") == "PARTNER_UPLOADED")
    return latest_rows(partner, ["cms_id", "asset_id"], ["snapshot_day", "ingested_at", "channel_id"],
                       ["channel_id"]).withColumnRenamed("channel_id", "partner_channel")


def owner_channel_of(content_type: Column, channel: Column, partner_channel: Column) -> Column:
    """UGC claims are credited to the asset's partner channel when known; others to their own."""
    ugc = F.coalesce(content_type.contains("UGC"), F.lit(False))
    return F.when(ugc & (P.text(partner_channel) != ""), partner_channel).otherwise(channel)


def resolve_owner_channel(claims: DataFrame) -> DataFrame:
    """Each distinct claim shape with the owner channel its revenue is credited to."""
    shapes = _asset_claims(claims).select("cms_id", "video_id", "asset_id", "channel_id", "content_type").distinct()
    j = shapes.join(partner_channels(claims), ["cms_id", "asset_id"], "left")
    return j.select("cms_id", "video_id", "asset_id", "channel_id", "content_type",
                    owner_channel_of(F.col("content_type"), F.col("channel_id"), F.col("partner_channel"))
                    .alias("owner_channel_id"))


def claim_view_weights(claims: DataFrame) -> DataFrame:
    """Per asset and day, each active claim's share of views, preferring UGC claims.

    When the asset-day has a UGC claim only UGC claims share (others get 0); shares are
    by views, or equal when the shared views sum to 0.
    """
    active = _asset_claims(claims).where(F.col("claim_status") == "ACTIVE")
    rows = latest_rows(active, ["cms_id", "snapshot_day", "claim_id"], ["ingested_at", "views"],
                       ["asset_id", "content_type", "views"])
    key = ["cms_id", "snapshot_day", "asset_id"]
    is_ugc = F.col("content_type") == "UGC"
    groups = rows.groupBy(*key).agg(
        F.max(is_ugc.cast("int")).alias("_has_ugc"),
        P.sum_count(F.when(is_ugc, F.col("views"))).alias("_ugc_views"), F.count_if(is_ugc).alias("_ugc_n"),
        P.sum_count("views").alias("_all_views"), F.count(F.lit(1)).alias("_all_n"))
    j = rows.join(groups, key)
    has_ugc = F.col("_has_ugc") == 1
    used = ~has_ugc | is_ugc
    total = F.when(has_ugc, F.col("_ugc_views")).otherwise(F.col("_all_views"))
    n = F.when(has_ugc, F.col("_ugc_n")).otherwise(F.col("_all_n"))
    weight = (F.when(~used, F.lit(0.0))
              .when(total > 0, F.col("views").cast("double") / total.cast("double"))
              .otherwise(F.lit(1.0) / n.cast("double")))
    return j.select("cms_id", "snapshot_day", "asset_id", "claim_id", "content_type", "views", weight.alias("weight"))


def asset_revenue_daily(owner_revenue: DataFrame) -> DataFrame:
    """The asset report per tenant, day and asset (all components)."""
    cols = {"total": "total_revenue", "ad": "ad_revenue", "red": "red_revenue", "transaction": "transaction_revenue"}
    return (owner_revenue.where(F.col("report_level") == "asset")
            .groupBy("cms_id", "day", "asset_id").agg(*[P.sum_money(c).alias(f"a_{k}") for k, c in cols.items()]))


def claim_revenue_weights(claims: DataFrame, owner_revenue: DataFrame, revenue: DataFrame,
                          deduped: DataFrame | None = None) -> DataFrame:
    """Weight of each claim of a video on a day: its asset's reported revenue over the video's.

    Falls back to equal weights when the claimed assets report no positive revenue.
    Weights of a video-day sum to 1. ``deduped`` may pass ``dedupe_claims(claims)`` when
    the caller has it already.
    """
    deduped = dedupe_claims(claims) if deduped is None else deduped
    pairs = (revenue.select("cms_id", "day", "video_id").distinct()
             .join(deduped.select("cms_id", "video_id", "asset_id"), ["cms_id", "video_id"]))
    rev = asset_revenue_daily(owner_revenue).select("cms_id", "day", "asset_id", F.col("a_total").alias("asset_revenue"))
    j = pairs.join(rev, ["cms_id", "day", "asset_id"], "left").withColumn(
        "asset_revenue", F.coalesce("asset_revenue", F.lit(0)).cast(P.MONEY_SUM))
    key = ["cms_id", "day", "video_id"]
    totals = j.groupBy(*key).agg(P.sum_money("asset_revenue").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    j = j.join(totals, key)
    weight = F.when(F.col("_sum") > 0, F.col("asset_revenue").cast("double") / F.col("_sum").cast("double")) \
              .otherwise(F.lit(1.0) / F.col("_n").cast("double"))
    return j.select("cms_id", "day", "video_id", "asset_id", "asset_revenue", weight.alias("weight"))


def attribute_equal_split(revenue: DataFrame, claims: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Split a day's video rows equally over the video's active claims.

    A row whose video has no claim yields one ``Unknown Asset - <video>`` row. Revenue
    is divided exactly in decimals and rounded half up at 10 places.
    """
    rows = latest_deliveries(revenue.where(F.col("day") == _day(day)))
    active = active_claims_as_of(claims, day).select("cms_id", "video_id", F.col("asset_id").alias("_claim_asset"),
                                                      "claims_on_video")
    j = rows.join(active, ["cms_id", "video_id"], "left")
    n = F.coalesce(F.col("claims_on_video"), F.lit(1)).cast("int")
    asset = F.coalesce(F.col("_claim_asset"), F.concat(F.lit(UNKNOWN_ASSET_PREFIX), F.col("video_id")))
    return j.select("cms_id", "day", "video_id", asset.alias("asset_id"),
                    (F.col("views").cast("double") / n).alias("views"),
                    (F.col("estimated_partner_revenue") / n).cast(P.MONEY_SUM).alias("revenue"))


def with_inferred_claims(claims: DataFrame, inferred: DataFrame | None) -> DataFrame:
    """Reported claims plus inferred ones (``infer_claims``) for pairs no report claims."""
    if inferred is None:
        return claims
    extra = inferred.select("cms_id", "video_id", "asset_id", "snapshot_day",
                            F.lit("").alias("claim_id"), F.lit("ACTIVE").alias("claim_status"),
                            F.lit("").alias("channel_id"), "content_type", "claim_type",
                            F.lit("Monetize").alias("policy"), "claim_origin",
                            F.lit(0).cast("bigint").alias("views"),
                            F.lit(None).cast("timestamp").alias("ingested_at"))
    # Reported claims win over inferred ones for the same video and asset.
    extra = extra.join(_asset_claims(claims).select("cms_id", "video_id", "asset_id").distinct(),
                       ["cms_id", "video_id", "asset_id"], "left_anti")
    return claims.unionByName(extra.select(*claims.columns))


# The claim attributes attribution reads; a staged claim table keeps only these.
CLAIM_TABLE_COLUMNS = ["cms_id", "video_id", "asset_id", "channel_id", "content_type", "claim_type", "policy",
                       "claim_origin"]


def claim_table(claims: DataFrame, inferred: DataFrame | None = None) -> DataFrame:
    """One claim per video and asset (reported, then inferred) with the attributes attribution reads."""
    return dedupe_claims(with_inferred_claims(claims, inferred)).select(*CLAIM_TABLE_COLUMNS)


def attribute_weighted(revenue: DataFrame, claims: DataFrame, owner_revenue: DataFrame,
                       video_snapshots: DataFrame, inferred: DataFrame | None = None,
                       current: bool = False, deduped_claims: DataFrame | None = None) -> DataFrame:
    """Attribute each day's video rows to assets.

    Rows that name an asset keep it with weight 1 and carry the attributes of the video's
    claim on that asset. Rows without one fan out to every
    claim of the video, scaled by ``claim_revenue_weights``; a video with no claim goes
    to its catalog asset (``Video Match``) or to ``UNCLAIMED_VIDEO``. Money and counters
    are multiplied by the weight (counters rounded half to even per row); CPMs are kept.
    ``current`` says the rows already are each tenant-day's latest delivery.
    ``deduped_claims`` may pass ``claim_table(claims, inferred)`` when the caller has it
    already (a load stages it once for all its steps).
    """
    rows = revenue if current else latest_deliveries(revenue)
    all_claims = with_inferred_claims(claims, inferred)
    has_asset = P.nonempty("asset_id").isNotNull()
    direct = rows.where(has_asset)
    video_level = rows.where(~has_asset)
    all_deduped = dedupe_claims(all_claims) if deduped_claims is None else deduped_claims
    # Only video-level rows fan out, so only their video-days need weights.
    weights = claim_revenue_weights(all_claims, owner_revenue, video_level, deduped=all_deduped)
    deduped = all_deduped.select(
        "cms_id", "video_id", "asset_id", F.col("channel_id").alias("_claim_channel"),
        F.col("content_type").alias("_claim_content_type"), F.col("claim_type").alias("_claim_type"),
        F.col("policy").alias("_policy"), F.col("claim_origin").alias("_claim_origin"))
    claim_w = weights.join(deduped, ["cms_id", "video_id", "asset_id"]).withColumnRenamed("asset_id", "_claim_asset")
    fanned = video_level.join(claim_w.drop("asset_revenue"), ["cms_id", "day", "video_id"], "left")
    catalog = (video_snapshots.where(P.nonempty("asset_id").isNotNull()).groupBy("cms_id", "video_id")
               .agg(F.max(F.struct("snapshot_day", "asset_id")).getField("asset_id").alias("_catalog_asset")))
    fanned = fanned.join(catalog, ["cms_id", "video_id"], "left")
    claimed = F.col("_claim_asset").isNotNull()
    known = claimed | F.col("_catalog_asset").isNotNull()
    fanned = fanned.select(
        *[c for c in rows.columns if c != "asset_id"],
        F.coalesce("_claim_asset", "_catalog_asset", F.lit(UNCLAIMED_VIDEO)).alias("asset_id"),
        F.coalesce(F.col("weight"), F.lit(1.0)).alias("weight"),
        F.coalesce(F.nullif(P.text("_claim_channel"), F.lit("")), F.col("channel_id")).alias("claim_channel_id"),
        F.coalesce("_claim_content_type", F.when(known, F.lit("")).otherwise(F.lit("Unclaimed"))).alias("claim_content_type"),
        F.when(known, F.lit("Sound Recording")).otherwise(F.lit("Unclaimed")).alias("asset_type"),
        F.coalesce("_claim_type", F.when(known, F.lit("Audio")).otherwise(F.lit("Unclaimed"))).alias("claim_type"),
        F.coalesce(F.nullif(P.text("_policy"), F.lit("")), F.when(known, F.lit("Monetize")).otherwise(F.lit("Unclaimed"))).alias("policy"),
        F.coalesce("_claim_origin", F.when(known, F.lit("Video Match")).otherwise(F.lit("Unclaimed"))).alias("claim_origin"))
    direct = direct.join(deduped, ["cms_id", "video_id", "asset_id"], "left").select(
        *rows.columns, F.lit(1.0).alias("weight"),
        F.coalesce(P.nonempty("_claim_channel"), F.col("channel_id")).alias("claim_channel_id"),
        # Without a claim of its own the row counts as a user's upload, credited to the asset's partner.
        F.coalesce(P.nonempty("_claim_content_type"), F.lit("UGC")).alias("claim_content_type"),
        F.lit("Sound Recording").alias("asset_type"), P.text("_claim_type").alias("claim_type"),
        P.text("_policy").alias("policy"), P.text("_claim_origin").alias("claim_origin"))
    out = direct.unionByName(fanned)
    w = F.col("weight").cast(WEIGHT)
    money = ["estimated_partner_revenue", "estimated_partner_ad_revenue", "estimated_partner_ad_auction_revenue",
             "estimated_partner_ad_reserved_revenue", "estimated_partner_red_revenue",
             "estimated_partner_transaction_revenue", "estimated_youtube_ad_revenue"]
    counters = ["views", "monetized_playbacks", "ad_impressions"]
    return out.select(
        *[(F.col(c) * w).cast(P.MONEY_SUM).alias(c) if c in money else
          F.bround(F.col(c) * F.col("weight"), 0).cast("bigint").alias(c) if c in counters else F.col(c)
          for c in out.columns])


def attribute_direct(revenue: DataFrame, claims: DataFrame, asset_snapshots: DataFrame) -> DataFrame:
    """Daily rows that name an asset, with their claim's attributes and owner channel; money unchanged.

    A video's claims are the reported ones and, for other assets, the inferred ones. Rows of
    user uploads, or without a known content type, are credited to the channel of the asset's
    latest partner upload.
    """
    reported = dedupe_claims(claims).select("cms_id", "video_id", "asset_id", F.col("channel_id").alias("claim_channel"),
                                            "content_type", "claim_type", "claim_status", "policy", "claim_origin")
    pair = ["cms_id", "video_id", "asset_id"]
    inferred = infer_claims(asset_snapshots, revenue).drop("snapshot_day").join(reported, pair, "left_anti")
    all_claims = reported.unionByName(inferred, allowMissingColumns=True)
    per_video = all_claims.groupBy("cms_id", "video_id").agg(F.count(F.lit(1)).alias("n_claims"))
    uploads = claims.where((F.col("content_type") == "PARTNER_UPLOADED") & P.nonempty("channel_id").isNotNull())
    partners = latest_rows(uploads, ["cms_id", "asset_id"], ["ingested_at", "channel_id"], ["channel_id"]).withColumnRenamed(
        "channel_id", "partner_channel")

    rows = latest_deliveries(revenue).where(P.nonempty("asset_id").isNotNull()).select(
        "cms_id", "day", "video_id", "asset_id", "country", "channel_id", F.col("estimated_partner_revenue").alias("revenue"))
    j = (rows.join(all_claims, pair, "left").join(per_video, ["cms_id", "video_id"], "left")
         .join(partners, ["cms_id", "asset_id"], "left")
         .withColumn("channel_id", F.coalesce(P.nonempty("claim_channel"), "channel_id")))
    credit_partner = P.nonempty("content_type").isNull() | F.col("content_type").contains("UGC")
    return j.select(
        "cms_id", "day", "video_id", "asset_id", "country", "channel_id",
        F.when(credit_partner, F.coalesce("partner_channel", "channel_id")).otherwise(F.col("channel_id")).alias("owner_channel_id"),
        *[P.text(c).alias(c) for c in ("content_type", "claim_type", "claim_status", "policy", "claim_origin")],
        F.when(F.col("n_claims") > 1, "Yes").otherwise("No").alias("multiple_claims"), "revenue")


def cap_transaction_revenue(rows: DataFrame, quotas: DataFrame, excluded_channels=(), order=("video_id", "asset_id", "country", "delivery_id")) -> DataFrame:
    """Rows draw down their channel-day's transaction quota in ``order``; the excess is cut.

    ``quotas`` holds ``(cms_id, day, channel_id, quota)``. An excluded channel
    or a missing quota counts as 0. With ``S`` the sum of earlier
    amounts, a row keeps 0 once the running maximum of ``S`` reached the quota, else
    ``least(amount, quota - S)``; the running maximum keeps a refund from reopening an
    exhausted quota.

    The rows are cut into blocks in this order. Running sums and maxima are taken within blocks, and a
    table with one row for each block and channel-day adds what earlier blocks hold, so a channel-day of very many
    rows is spread over tasks. Rows that are equal in ``order`` draw in the order in which they are read.
    """
    key = ["cms_id", "day", "channel_id"]
    q = quotas.select(*key, F.when(F.col("channel_id").isin(list(excluded_channels)), F.lit(0)).otherwise(F.col("quota")).cast(P.MONEY_SUM).alias("_quota"))
    numbered = rows.withColumns({"_amt": F.col("estimated_partner_transaction_revenue").cast(P.MONEY_SUM), "_row": F.monotonically_increasing_id()})
    full_order = [*order, "_row"]
    r = in_blocks(numbered, [*key, *full_order], "quota_blocks")

    inside = Window.partitionBy(BLOCK, *key).orderBy(*full_order)
    r = r.withColumn("_s_in", F.coalesce(F.sum("_amt").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast(P.MONEY_SUM))
    r = r.withColumn("_m_in", F.max("_s_in").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = r.groupBy(BLOCK, *key).agg(F.sum("_amt").alias("_b_sum"), F.max("_s_in").alias("_b_max"))
    earlier = Window.partitionBy(*key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_b_sum").over(earlier), F.lit(0)).cast(P.MONEY_SUM))
    blocks = blocks.withColumn("_prev_max", F.max(F.col("_off") + F.col("_b_max")).over(earlier))

    # A row may have no channel, so blocks meet null-safely.
    blocks = blocks.select(*[F.col(c).alias(f"_b_{c}") for c in [BLOCK, *key]], "_off", "_prev_max")
    same_block = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in [BLOCK, *key]])
    j = (r.join(blocks, same_block).drop(*[f"_b_{c}" for c in [BLOCK, *key]])
         .join(q, key, "left").withColumn("_quota", F.coalesce("_quota", F.lit(0).cast(P.MONEY_SUM))))
    reached = F.greatest("_prev_max", F.col("_off") + F.col("_m_in"))
    capped = F.when(reached >= F.col("_quota"), F.lit(0)).otherwise(F.least(F.col("_amt"), F.col("_quota") - F.col("_off") - F.col("_s_in")))
    return j.withColumn("capped_transaction_revenue", capped.cast(P.MONEY_SUM)).select(*rows.columns, "capped_transaction_revenue")


def impute_engagement(revenue: DataFrame, device_views: DataFrame, interactions: DataFrame | None = None) -> DataFrame:
    """Fill zero watch time, view duration and (given an interactions feed) interaction counts.

    Per video-day ``s = row views / sum of row views`` (a zero sum counts as 1). Watch
    minutes become device seconds / 60 × s, average duration device seconds / device
    views; interaction counts become round(video total × s), half to even. Values that the
    rows have already, other than 0, stay.
    """
    from rightsflow.operators.catalog import device_watch_seconds
    rows = latest_deliveries(revenue)
    key = ["cms_id", "day", "video_id"]
    dev = device_views.groupBy(*key).agg(P.sum_count("views").alias("_dv"),
                                         P.sum_count(device_watch_seconds()).alias("_ds"))
    own = F.when(F.col("views") == 0, F.col("monetized_playbacks")).otherwise(F.col("views"))
    rows = rows.withColumn("_own", own)
    tot = rows.groupBy(*key).agg(P.sum_count("_own").alias("_sum"))
    j = rows.join(tot, key).join(dev, key, "left")
    s = F.col("_own").cast("double") / F.when(F.col("_sum") == 0, F.lit(1)).otherwise(F.col("_sum")).cast("double")
    j = j.withColumn("_share", s)

    def fill(c: str, value: Column) -> Column:
        return F.when(F.col(c) != 0, F.col(c)).otherwise(value) if c in revenue.columns else value

    out = j.withColumns({
        "watch_time_minutes": fill("watch_time_minutes", F.coalesce(F.col("_ds"), F.lit(0)) / 60.0 * F.col("_share")),
        "average_view_duration_sec": fill("average_view_duration_sec", F.when(
            F.col("_dv") > 0, F.col("_ds").cast("double") / F.col("_dv")).otherwise(F.lit(0.0)))})
    if interactions is not None:
        inter = interactions.groupBy(*key).agg(*[P.sum_count(c).alias(f"_i_{c}") for c in
                                                 ("likes", "dislikes", "comments", "shares")])
        out = out.join(inter, key, "left")
        for c in ("likes", "dislikes", "comments", "shares"):
            share = F.bround(F.coalesce(F.col(f"_i_{c}"), F.lit(0)) * F.col("_share"), 0).cast("bigint")
            out = out.withColumn(c, fill(c, share))
        out = out.drop(*[f"_i_{c}" for c in ("likes", "dislikes", "comments", "shares")])
    return out.drop("_own", "_sum", "_dv", "_ds").withColumnRenamed("_share", "view_share")


def allocate_asset_residuals(owner_revenue: DataFrame, revenue: DataFrame, claims: DataFrame) -> DataFrame:
    """Spread each asset-day's unattributed revenue over its claims by view weights (opt-in).

    Residual per component = asset report − attributed rows of the asset, floored at 0,
    times the claim's view weight in the asset's latest claim snapshot up to the day. An asset without claims by then keeps
    one row with no video.
    """
    key = ["cms_id", "day", "asset_id"]
    attributed = (latest_deliveries(revenue).where(P.nonempty("asset_id").isNotNull())
                  .groupBy(*key).agg(*[P.sum_money(c).alias(f"v_{k}") for k, c in COMPONENTS.items()]))
    res = asset_revenue_daily(owner_revenue).join(attributed, key, "left")
    res = res.select(*key, *[F.greatest(F.col(f"a_{k}") - F.coalesce(F.col(f"v_{k}"), F.lit(0)), F.lit(0))
                             .cast(P.MONEY_SUM).alias(f"r_{k}") for k in COMPONENTS])
    res = res.where(F.greatest(*[F.col(f"r_{k}") for k in COMPONENTS]) > 0)
    weights = claim_view_weights(claims)
    # Residual days and snapshot days of an asset in one order: each takes the last snapshot before it.
    days = res.select(*key, F.lit(None).cast("date").alias("snapshot_day")).unionByName(
        weights.select("cms_id", "asset_id", "snapshot_day", F.col("snapshot_day").alias("day")).distinct())
    so_far = Window.partitionBy("cms_id", "asset_id").orderBy("day")
    res = res.join(days.withColumn("_snapshot", F.last("snapshot_day", ignorenulls=True).over(so_far))
                   .where("snapshot_day is null").select(*key, "_snapshot"), key, "left")
    video_of = latest_rows(_asset_claims(claims), ["cms_id", "claim_id"], ["snapshot_day", "ingested_at"], ["video_id"])
    weights = weights.join(video_of, ["cms_id", "claim_id"], "left")
    weights = weights.select("cms_id", "asset_id", F.col("snapshot_day").alias("_snapshot"), "claim_id", "video_id", "weight")
    j = res.join(weights, ["cms_id", "asset_id", "_snapshot"], "left")
    j = j.withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    w = F.col("weight").cast(WEIGHT)
    return j.select(*key, P.text("claim_id").alias("claim_id"), P.text("video_id").alias("video_id"), "weight",
                    *[(F.col(f"r_{k}") * w).cast(P.MONEY_SUM).alias(f"{k}_revenue") for k in COMPONENTS])


# --- universes -------------------------------------------------------------------------


def video_universe(revenue: DataFrame, claims: DataFrame, priority: str = "all") -> DataFrame:
    """Video ids to fetch analytics for: earning videos (high), then claimed-only videos (low)."""
    if priority not in ("high", "low", "all"):
        raise ValueError("priority must be 'high', 'low' or 'all'")
    earning = revenue.select("cms_id", "video_id").where(P.nonempty("video_id").isNotNull()).distinct()
    claimed = claims.select("cms_id", "video_id").where(P.nonempty("video_id").isNotNull()).distinct()
    high = earning.withColumn("priority", F.lit("high"))
    low = claimed.join(earning, ["cms_id", "video_id"], "left_anti").withColumn("priority", F.lit("low"))
    if priority == "high":
        return high
    if priority == "low":
        return low
    return high.unionByName(low)


def channel_universe(claims: DataFrame, revenue: DataFrame) -> DataFrame:
    """Distinct non-empty channels per tenant seen in claims or daily estimates."""
    return (claims.select("cms_id", "channel_id").union(revenue.select("cms_id", "channel_id"))
            .where(P.nonempty("channel_id").isNotNull()).distinct())


# --- jobs ------------------------------------------------------------------------------


def dedupe_claims_job(spark, base_dir: str) -> DataFrame:
    return dedupe_claims(Tables(spark, base_dir).claim_snapshots).select(
        "cms_id", "video_id", "asset_id", "claim_id", "claim_status", "channel_id", "content_type", "snapshot_day",
        "multiple_claims")


def active_claims_as_of_job(spark, base_dir: str) -> DataFrame:
    return active_claims_as_of(Tables(spark, base_dir).claim_snapshots).select(
        "cms_id", "video_id", "asset_id", "claim_id", "channel_id", "content_type", "claims_on_video")


def infer_claims_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return infer_claims(t.asset_snapshots, t.video_revenue_daily)


def resolve_owner_channel_job(spark, base_dir: str) -> DataFrame:
    return resolve_owner_channel(Tables(spark, base_dir).claim_snapshots)


def claim_view_weights_job(spark, base_dir: str) -> DataFrame:
    return claim_view_weights(Tables(spark, base_dir).claim_snapshots)


def claim_revenue_weights_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return claim_revenue_weights(t.claim_snapshots, t.owner_revenue_daily, t.video_revenue_daily)


def attribute_equal_split_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return attribute_equal_split(t.video_revenue_daily, t.claim_snapshots)


def attribute_weighted_job(spark, base_dir: str) -> DataFrame:
    """Attribute every current delivery row; the rows and the claim table are staged once."""
    from rightsflow.sources.staging import stage
    t = Tables(spark, base_dir)
    rows = stage(latest_deliveries(t.video_revenue_daily), "attribute_rows")
    claims = t.claim_snapshots
    # Inferred claims only matter for videos with current rows, so the staged rows name
    # the earning videos.
    inferred = infer_claims(t.asset_snapshots, rows)
    claims_once = stage(claim_table(claims, inferred), "attribute_claims")
    return attribute_weighted(rows, claims, t.owner_revenue_daily, t.video_snapshots, inferred, current=True,
                              deduped_claims=claims_once)


def attribute_direct_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return land(attribute_direct(t.video_revenue_daily, t.claim_snapshots, t.asset_snapshots), "direct_revenue", ["cms_id", "day"])


def channel_transaction_quotas(owner_revenue: DataFrame) -> DataFrame:
    """Per channel-day quota: the reported transaction revenue, else total − ad − red (≥ 0)."""
    ch = owner_revenue.where(F.col("report_level") == "channel").groupBy("cms_id", "day", "channel_id").agg(
        F.sum("transaction_revenue").alias("t"), F.sum("total_revenue").alias("tot"),
        F.sum("ad_revenue").alias("ad"), F.sum("red_revenue").alias("red"))
    quota = F.when(F.col("t") != 0, F.col("t")).otherwise(F.greatest(F.col("tot") - F.col("ad") - F.col("red"), F.lit(0)))
    return ch.select("cms_id", "day", "channel_id", quota.alias("quota"))


def cap_transaction_revenue_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = latest_deliveries(t.video_revenue_daily)
    return cap_transaction_revenue(rows, channel_transaction_quotas(t.owner_revenue_daily)).select(
        "delivery_id", "cms_id", "day", "channel_id", "video_id", "asset_id", "country",
        "estimated_partner_transaction_revenue", "capped_transaction_revenue")


def allocate_asset_residuals_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return allocate_asset_residuals(t.owner_revenue_daily, t.video_revenue_daily, t.claim_snapshots)


def video_universe_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return video_universe(t.video_revenue_daily, t.claim_snapshots)


def channel_universe_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return channel_universe(t.claim_snapshots, t.video_revenue_daily)


# --- reference SQL ---------------------------------------------------------------------

from rightsflow.operators.daily import _LATEST

_DEDUPED = """(SELECT *, CASE WHEN count(*) OVER (PARTITION BY cms_id, video_id) > 1 THEN 'Yes' ELSE 'No' END AS multiple_claims
  FROM (SELECT *, row_number() OVER (PARTITION BY cms_id, video_id, asset_id ORDER BY snapshot_day DESC, ingested_at DESC,
    claim_id DESC, claim_status DESC, channel_id DESC, content_type DESC, claim_type DESC, policy DESC, claim_origin DESC,
    views DESC) AS rn FROM claim_snapshots WHERE coalesce(asset_id, '') <> '') WHERE rn = 1)"""

DEDUPE_CLAIMS_SQL = f"""SELECT cms_id, video_id, asset_id, claim_id, claim_status, channel_id, content_type, snapshot_day,
  multiple_claims FROM {_DEDUPED}"""

ACTIVE_CLAIMS_AS_OF_SQL = """WITH a AS (SELECT * FROM claim_snapshots WHERE claim_status = 'ACTIVE' AND coalesce(asset_id, '') <> ''),
f AS (SELECT cms_id, min(snapshot_day) AS first FROM a GROUP BY cms_id),
k AS (SELECT a.*, row_number() OVER (PARTITION BY a.cms_id, video_id, asset_id ORDER BY channel_id DESC, ingested_at DESC,
    claim_id DESC, content_type DESC, claim_type DESC, policy DESC, claim_origin DESC, views DESC, snapshot_day DESC) AS rn
  FROM a JOIN f USING (cms_id) WHERE snapshot_day <= greatest(DATE '2024-03-15', f.first))
SELECT cms_id, video_id, asset_id, claim_id, channel_id, content_type,
  count(*) OVER (PARTITION BY cms_id, video_id) AS claims_on_video FROM k WHERE rn = 1"""

INFER_CLAIMS_SQL = """SELECT s.cms_id, s.custom_id AS video_id, s.asset_id, max(s.snapshot_day) AS snapshot_day,
  'METADATA_MATCH' AS claim_origin, 'PARTNER_UPLOADED' AS content_type, 'AUDIOVISUAL' AS claim_type
FROM asset_snapshots s WHERE length(s.custom_id) = 11
  AND (s.cms_id, s.custom_id) IN (SELECT cms_id, video_id FROM video_revenue_daily) GROUP BY ALL"""

RESOLVE_OWNER_CHANNEL_SQL = """WITH c AS (SELECT * FROM claim_snapshots WHERE coalesce(asset_id, '') <> ''),
p AS (SELECT cms_id, asset_id, arg_max(channel_id, (snapshot_day, ingested_at, channel_id)) AS pc
  FROM c WHERE content_type = 'PARTNER_UPLOADED' GROUP BY ALL),
d AS (SELECT DISTINCT cms_id, video_id, asset_id, channel_id, content_type FROM c)
SELECT d.*, CASE WHEN coalesce(contains(d.content_type, 'UGC'), false) AND coalesce(p.pc, '') <> '' THEN p.pc
  ELSE d.channel_id END AS owner_channel_id FROM d LEFT JOIN p USING (cms_id, asset_id)"""

CLAIM_VIEW_WEIGHTS_SQL = """WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cms_id, snapshot_day, claim_id
    ORDER BY ingested_at DESC, views DESC, asset_id DESC, content_type DESC) AS rn
  FROM claim_snapshots WHERE claim_status = 'ACTIVE' AND coalesce(asset_id, '') <> '') WHERE rn = 1),
g AS (SELECT cms_id, snapshot_day, asset_id, bool_or(content_type = 'UGC') AS has_ugc,
  coalesce(sum(views) FILTER (WHERE content_type = 'UGC'), 0) AS uv, count(*) FILTER (WHERE content_type = 'UGC') AS un,
  sum(views) AS av, count(*) AS an FROM r GROUP BY ALL)
SELECT cms_id, snapshot_day, asset_id, claim_id, content_type, views,
  CASE WHEN has_ugc AND content_type <> 'UGC' THEN 0.0
       WHEN (CASE WHEN has_ugc THEN uv ELSE av END) > 0 THEN views::DOUBLE / (CASE WHEN has_ugc THEN uv ELSE av END)::DOUBLE
       ELSE 1.0 / (CASE WHEN has_ugc THEN un ELSE an END)::DOUBLE END AS weight
FROM r JOIN g USING (cms_id, snapshot_day, asset_id)"""

CLAIM_REVENUE_WEIGHTS_SQL = f"""WITH p AS (SELECT DISTINCT r.cms_id, r.day, r.video_id, d.asset_id
    FROM video_revenue_daily r JOIN {_DEDUPED} d ON r.cms_id = d.cms_id AND r.video_id = d.video_id),
a AS (SELECT cms_id, day, asset_id, sum(total_revenue) AS ar FROM owner_revenue_daily WHERE report_level = 'asset' GROUP BY ALL),
j AS (SELECT p.*, coalesce(a.ar, 0)::DECIMAL(28,10) AS asset_revenue FROM p LEFT JOIN a USING (cms_id, day, asset_id)),
t AS (SELECT cms_id, day, video_id, sum(asset_revenue) AS s, count(*) AS n FROM j GROUP BY ALL)
SELECT cms_id, day, video_id, asset_id, asset_revenue,
  CASE WHEN t.s > 0 THEN asset_revenue::DOUBLE / t.s::DOUBLE ELSE 1.0 / t.n END AS weight
FROM j JOIN t USING (cms_id, day, video_id)"""

ATTRIBUTE_EQUAL_SPLIT_SQL = f"""WITH c AS ({ACTIVE_CLAIMS_AS_OF_SQL}),
r AS (SELECT * FROM {_LATEST} WHERE day = DATE '2024-03-15'),
j AS (SELECT r.cms_id, r.day, r.video_id, coalesce(c.asset_id, 'Unknown Asset - ' || r.video_id) AS asset_id,
    r.views, r.estimated_partner_revenue AS rev, coalesce(c.claims_on_video, 1) AS n,
    (r.estimated_partner_revenue * 10000000000)::HUGEINT AS units
  FROM r LEFT JOIN c ON r.cms_id = c.cms_id AND r.video_id = c.video_id)
SELECT cms_id, day, video_id, asset_id, views::DOUBLE / n AS views,
  ((sign(units) * ((abs(units) * 2 + n) // (2 * n)))::DECIMAL(18,0) * 0.0000000001::DECIMAL(11,10))::DECIMAL(28,10) AS revenue
FROM j"""

ATTRIBUTE_DIRECT_SQL = f"""WITH d AS (SELECT cms_id, video_id, asset_id, channel_id, content_type, claim_type, claim_status, policy, claim_origin
    FROM {_DEDUPED}),
i AS ({INFER_CLAIMS_SQL}),
c AS (SELECT * FROM d UNION ALL SELECT cms_id, video_id, asset_id, '', content_type, claim_type, '', '', claim_origin FROM i
    WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.cms_id = i.cms_id AND d.video_id = i.video_id AND d.asset_id = i.asset_id)),
n AS (SELECT cms_id, video_id, count(*) AS n FROM c GROUP BY ALL),
p AS (SELECT cms_id, asset_id, arg_max(channel_id, (ingested_at, channel_id)) AS pc FROM claim_snapshots
    WHERE content_type = 'PARTNER_UPLOADED' AND coalesce(channel_id, '') <> '' GROUP BY ALL),
j AS (SELECT r.*, coalesce(nullif(c.channel_id, ''), r.channel_id) AS ch, coalesce(c.content_type, '') AS ct, c.claim_type, c.claim_status,
    c.policy, c.claim_origin, n.n, p.pc
  FROM {_LATEST} r LEFT JOIN c ON c.cms_id = r.cms_id AND c.video_id = r.video_id AND c.asset_id = r.asset_id
  LEFT JOIN n ON n.cms_id = r.cms_id AND n.video_id = r.video_id LEFT JOIN p ON p.cms_id = r.cms_id AND p.asset_id = r.asset_id
  WHERE coalesce(r.asset_id, '') <> '')
SELECT cms_id, day, video_id, asset_id, country, ch AS channel_id,
  CASE WHEN ct = '' OR contains(ct, 'UGC') THEN coalesce(pc, ch) ELSE ch END AS owner_channel_id, ct AS content_type,
  coalesce(claim_type, '') AS claim_type, coalesce(claim_status, '') AS claim_status, coalesce(policy, '') AS policy,
  coalesce(claim_origin, '') AS claim_origin, CASE WHEN n > 1 THEN 'Yes' ELSE 'No' END AS multiple_claims,
  estimated_partner_revenue AS revenue FROM j"""

VIDEO_UNIVERSE_SQL = """WITH e AS (SELECT DISTINCT cms_id, video_id FROM video_revenue_daily WHERE coalesce(video_id, '') <> ''),
c AS (SELECT DISTINCT cms_id, video_id FROM claim_snapshots WHERE coalesce(video_id, '') <> '')
SELECT cms_id, video_id, 'high' AS priority FROM e
UNION ALL SELECT cms_id, video_id, 'low' FROM (SELECT * FROM c EXCEPT SELECT * FROM e)"""

CHANNEL_UNIVERSE_SQL = """SELECT cms_id, channel_id FROM claim_snapshots WHERE coalesce(channel_id, '') <> ''
UNION SELECT cms_id, channel_id FROM video_revenue_daily WHERE coalesce(channel_id, '') <> ''"""
