"""The daily estimated-revenue load: attribute each tenant-day and replace it in the fact table.

One lazy plan per run, however many tenant-days it covers: ``day`` sits next to
``cms_id`` in every join and group key, so a backfill of many days is the same plan as
a single day. Steps:

1. keep each tenant-day's latest delivery;
2. spread device-report views over the rows by monetized playbacks;
3. attribute rows to assets (rows naming an asset keep it; video-level rows fan out
   over the video's claims, reported and inferred, by the assets' reported revenue);
4. credit UGC claims to the asset's partner channel;
5. fill asset attributes from the asset catalog and the label tag from the channel
   label map of the owner channel;
6. add one channel row per channel-day whose reported total differs from its videos.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.functions.versions import latest_deliveries
from rightsflow.operators.attribution import (attribute_weighted, claim_table, infer_claims, owner_channel_of,
                                              partner_channels)
from rightsflow.operators.catalog import latest_asset_metadata, latest_video_metadata, upsert_channel_labels
from rightsflow.operators.daily import channel_residuals, with_rescaled_views
from rightsflow.sources.partitions import land
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables

FACT_COLUMNS = [
    "cms_id", "day", "delivery_id", "video_id", "asset_id", "channel_id", "owner_channel_id", "country",
    "asset_type", "claim_type", "policy", "claim_origin", "content_type", "asset_title", "artist", "isrc", "upc",
    "label", "asset_labels", "video_title", "weight", "views", "monetized_playbacks",
    "estimated_partner_revenue", "estimated_partner_ad_revenue", "estimated_partner_red_revenue",
    "estimated_partner_transaction_revenue", "estimated_youtube_ad_revenue",
]
MONEY_COLUMNS = ["estimated_partner_revenue", "estimated_partner_ad_revenue", "estimated_partner_red_revenue",
                 "estimated_partner_transaction_revenue", "estimated_youtube_ad_revenue"]


def load_daily_estimates(revenue: DataFrame, claims: DataFrame, owner_revenue: DataFrame,
                         asset_snapshots: DataFrame, video_snapshots: DataFrame, device_views: DataFrame,
                         channel_labels: DataFrame, infer: bool = True) -> DataFrame:
    """Attributed daily revenue rows plus channel residual rows, ready to replace tenant-days."""
    # The current rows feed claim inference, the weights, the fan-out and the channel
    # residuals; staging them once keeps the revenue table to one pass.
    rows = stage(with_rescaled_views(latest_deliveries(revenue), device_views), "daily_current_rows")
    inferred = infer_claims(asset_snapshots, rows) if infer else None
    # One claim per video and asset, read by both the weights and the fan-out.
    claims_once = stage(claim_table(claims, inferred), "daily_claims")
    attributed = attribute_weighted(rows, claims, owner_revenue, video_snapshots, inferred, current=True,
                                    deduped_claims=claims_once)

    partners = partner_channels(claims)
    attributed = attributed.join(partners, ["cms_id", "asset_id"], "left").withColumn(
        "owner_channel_id",
        owner_channel_of(F.col("claim_content_type"), F.col("claim_channel_id"), F.col("partner_channel")))

    assets = latest_asset_metadata(asset_snapshots).select(
        "cms_id", "asset_id", *[F.col(c).alias(f"_a_{c}") for c in ("asset_title", "artist", "isrc", "upc", "label",
                                                                     "asset_labels")])
    videos = latest_video_metadata(video_snapshots).select("cms_id", "video_id", F.col("video_title").alias("_v_title"))
    labels = upsert_channel_labels(channel_labels).select(
        "cms_id", F.col("channel_id").alias("owner_channel_id"), F.col("label").alias("_map_label"))
    j = (attributed.join(assets, ["cms_id", "asset_id"], "left")
         .join(videos, ["cms_id", "video_id"], "left")
         .join(labels, ["cms_id", "owner_channel_id"], "left"))
    facts = j.select(
        "cms_id", "day", "delivery_id", "video_id", "asset_id", P.text("channel_id").alias("channel_id"),
        P.text("owner_channel_id").alias("owner_channel_id"), P.text("country").alias("country"),
        "asset_type", "claim_type", "policy", "claim_origin", P.text("claim_content_type").alias("content_type"),
        F.coalesce(P.nonempty("_a_asset_title"), P.nonempty("_v_title"), F.lit("")).alias("asset_title"),
        *[P.text(f"_a_{c}").alias(c) for c in ("artist", "isrc", "upc", "label")],
        F.coalesce(P.nonempty("_a_asset_labels"), P.nonempty("_map_label"), F.lit("")).alias("asset_labels"),
        P.text("_v_title").alias("video_title"), "weight", "views", "monetized_playbacks", *MONEY_COLUMNS)

    residuals = channel_residuals(owner_revenue, rows, current=True).select(
        "cms_id", "day", F.lit(None).cast("bigint").alias("delivery_id"), "video_id", "asset_id", "channel_id",
        F.col("channel_id").alias("owner_channel_id"), "country", "asset_type", F.lit("").alias("claim_type"),
        F.lit("").alias("policy"), "claim_origin", F.lit("").alias("content_type"),
        *[F.lit("").alias(c) for c in ("asset_title", "artist", "isrc", "upc", "label")],
        F.lit("").alias("asset_labels"), F.lit("").alias("video_title"), F.lit(1.0).alias("weight"),
        F.lit(0).cast("bigint").alias("views"), F.lit(0).cast("bigint").alias("monetized_playbacks"),
        F.col("total_revenue").alias("estimated_partner_revenue"),
        F.col("ad_revenue").alias("estimated_partner_ad_revenue"),
        F.col("red_revenue").alias("estimated_partner_red_revenue"),
        F.col("transaction_revenue").alias("estimated_partner_transaction_revenue"),
        F.lit(0).cast(P.MONEY_SUM).alias("estimated_youtube_ad_revenue"))
    out = facts.select(*FACT_COLUMNS).unionByName(residuals.select(*FACT_COLUMNS))
    return out.select(*[F.col(c).cast(P.MONEY_SUM).alias(c) if c in MONEY_COLUMNS else F.col(c) for c in FACT_COLUMNS])


def load_daily_estimates_job(spark, base_dir: str) -> DataFrame:
    """Attribute all days and store them by tenant-day; returns the stored facts.

    ``rightsflow.plans.daily_facts`` keeps such a table current and loads only days with a new delivery.
    """
    t = Tables(spark, base_dir)
    facts = load_daily_estimates(t.video_revenue_daily, t.claim_snapshots, t.owner_revenue_daily, t.asset_snapshots, t.video_snapshots,
                                 t.device_views_daily, t.channel_labels)
    return land(facts, "daily_facts", ["cms_id", "day"])
