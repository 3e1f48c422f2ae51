"""The speed layer: each arriving metric payload replaces its tenant-day.

For the newest payload of each tenant-day that a micro-batch touches, the batch step:

1. caps each row's transaction revenue against its channel's quota, in input order;
2. splits every measure equally over the video's active claims as of the day (the
   video's catalog asset when it has no claim, else ``Unknown Asset - <video>``);
3. adds one remainder row per channel for what the caller's channel totals exceed
   the attributed rows by (non-negative per component);
4. audits the tenant-day against the caller's total.

Batch and speed loads write the same daily table, and the last writer of a tenant-day
wins. A payload is complete for its tenant-day and carries a sequence number. Its parts
may arrive over several batches, so the parts of each tenant-day's newest payload are kept as
state; replaced parts are dropped from it. A batch reads the state of the days it touches, and
nothing of others. Replaying a batch rewrites the same partitions; there is no watermark, because
a late restatement must still replace its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.operators.attribution import cap_transaction_revenue, owner_channel_of, partner_channels
from rightsflow.sources.partitions import read_periods, replace_periods
from rightsflow.sources.payloads import (PAYLOAD_SCHEMA, archived_payloads, scan_channel_totals, scan_metric_payload,
                                         scan_payload_totals)
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables
from rightsflow.streaming.common import new_run_folder, stream_source
from rightsflow.streaming.landing import run_stream, touched_range

UNKNOWN_ASSET_PREFIX = "Unknown Asset - "
MONEY = ["estimated_partner_revenue", "estimated_partner_ad_revenue", "estimated_partner_red_revenue",
         "estimated_partner_transaction_revenue", "estimated_youtube_ad_revenue"]
COUNTS = ["views", "monetized_playbacks"]
OUTPUT = ["cms_id", "day", "seq", "video_id", "asset_id", "channel_id", "owner_channel_id", "country", "claim_origin",
          "claims_on_video", *COUNTS, *MONEY]


def newest_payloads(payloads: DataFrame) -> DataFrame:
    """Payload parts of each tenant-day's greatest sequence number."""
    keyed = payloads.withColumn("_day", P.parse_day("day"))
    newest = keyed.groupBy("cms_id", "_day").agg(F.max("seq").alias("seq"))
    return keyed.join(newest, ["cms_id", "_day", "seq"], "left_semi").drop("_day")


def active_claims_for_days(claims: DataFrame, video_days: DataFrame) -> DataFrame:
    """Per tenant, day and video of ``video_days``: the active claim of each asset as of that day.

    The cutoff is the later of the day and the tenant's first active day; the claim
    with the greatest channel, then latest load, then claim id wins. Days and claims of a
    video and asset are put in one order and each day takes the greatest claim so far, so
    a batch of many days does not repeat the claim history for each.
    """
    pair = ["cms_id", "video_id", "asset_id"]
    active = claims.where((F.col("claim_status") == "ACTIVE") & P.nonempty("asset_id").isNotNull())
    first = active.groupBy("cms_id").agg(F.min("snapshot_day").alias("_first"))
    asked = (video_days.join(active.select(*pair).distinct(), ["cms_id", "video_id"]).join(first, "cms_id")
             .select(*pair, F.greatest("day", "_first").alias("_at"), "day"))
    known = active.select(*pair, F.col("snapshot_day").alias("_at"),
                          F.struct("channel_id", "ingested_at", "claim_id", "content_type").alias("_claim"))
    so_far = Window.partitionBy(*pair).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (known.unionByName(asked, allowMissingColumns=True).withColumn("_claim", F.max("_claim").over(so_far))
              .where("day is not null and _claim is not null"))
    n = F.count(F.lit(1)).over(Window.partitionBy("cms_id", "day", "video_id"))
    return picked.select("cms_id", "day", "video_id", "asset_id", "_claim.channel_id", "_claim.content_type", "_claim.claim_id",
                         n.alias("claims_on_video"))


def speed_layer_batch(payloads: DataFrame, claims: DataFrame, asset_snapshots: DataFrame) -> DataFrame:
    """Attributed rows plus channel remainder rows for the newest payload of each tenant-day."""
    current = newest_payloads(payloads)
    rows = scan_metric_payload(current)
    totals = scan_channel_totals(current)
    quotas = totals.select("cms_id", "day", "channel_id", F.when(F.col("transaction_revenue") != 0,
                                                                  F.col("transaction_revenue"))
                           .otherwise(F.greatest(F.col("total_revenue") - F.col("ad_revenue") - F.col("red_revenue"),
                                                 F.lit(0))).alias("quota"))
    rows = rows.withColumn("channel_id", P.uc_prefix("channel_id"))
    capped = cap_transaction_revenue(rows, quotas, order=("part", "pos"))
    capped = capped.withColumn("estimated_partner_revenue",
                               (F.col("estimated_partner_revenue") - F.col("estimated_partner_transaction_revenue")
                                + F.col("capped_transaction_revenue")).cast(P.MONEY_SUM)) \
                   .withColumn("estimated_partner_transaction_revenue", F.col("capped_transaction_revenue"))

    claims_now = active_claims_for_days(claims, capped.select("cms_id", "day", "video_id").distinct())
    partners = partner_channels(claims)
    claims_now = claims_now.join(partners, ["cms_id", "asset_id"], "left").select(
        "cms_id", "day", "video_id", F.col("asset_id").alias("_claim_asset"), F.col("channel_id").alias("_claim_channel"),
        owner_channel_of(F.col("content_type"), F.col("channel_id"), F.col("partner_channel")).alias("_owner"),
        "claims_on_video")
    catalog = (asset_snapshots.where(F.length("custom_id") == 11).groupBy("cms_id", F.col("custom_id").alias("video_id"))
               .agg(F.max(F.struct("snapshot_day", "asset_id")).getField("asset_id").alias("_catalog_asset")))
    j = (capped.join(claims_now, ["cms_id", "day", "video_id"], "left")
         .join(catalog, ["cms_id", "video_id"], "left"))
    n = F.coalesce(F.col("claims_on_video"), F.lit(1)).cast("int")
    asset = F.coalesce("_claim_asset", "_catalog_asset",
                       F.concat(F.lit(UNKNOWN_ASSET_PREFIX), F.col("video_id")))
    origin = (F.when(F.col("_claim_asset").isNotNull(), F.lit("Claim"))
              .when(F.col("_catalog_asset").isNotNull(), F.lit("METADATA_MATCH")).otherwise(F.lit("Unknown")))
    split = j.select(
        "cms_id", "day", "seq", "video_id", asset.alias("asset_id"),
        F.coalesce(P.nonempty("_claim_channel"), F.col("channel_id")).alias("channel_id"),
        F.coalesce(P.nonempty("_owner"), P.nonempty("_claim_channel"), F.col("channel_id")).alias("owner_channel_id"),
        F.lit("").alias("country"), origin.alias("claim_origin"), n.cast("bigint").alias("claims_on_video"),
        *[F.round(F.col(c) / n, 0).cast("bigint").alias(c) for c in COUNTS],
        *[(F.col(c) / n).cast(P.MONEY_SUM).alias(c) for c in MONEY if c != "estimated_youtube_ad_revenue"],
        (F.col("estimated_partner_ad_revenue") / n).cast(P.MONEY_SUM).alias("estimated_youtube_ad_revenue"))

    key = ["cms_id", "day", "channel_id"]
    attributed = split.groupBy(*key).agg(
        P.sum_money("estimated_partner_revenue").alias("_t"), P.sum_money("estimated_partner_ad_revenue").alias("_a"),
        P.sum_money("estimated_partner_red_revenue").alias("_r"))
    rem = totals.join(attributed, key, "left").select(
        *key, "seq",
        F.greatest(F.col("total_revenue") - F.coalesce("_t", F.lit(0)), F.lit(0)).alias("_rt"),
        F.greatest(F.col("ad_revenue") - F.coalesce("_a", F.lit(0)), F.lit(0)).alias("_ra"),
        F.greatest(F.col("red_revenue") - F.coalesce("_r", F.lit(0)), F.lit(0)).alias("_rr"))
    rem = rem.withColumn("_rx", F.greatest(F.col("_rt") - F.col("_ra") - F.col("_rr"), F.lit(0)))
    remainders = rem.where(F.col("_rt") > 0).select(
        "cms_id", "day", "seq", F.lit("").alias("video_id"), F.lit("").alias("asset_id"), "channel_id",
        F.col("channel_id").alias("owner_channel_id"), F.lit("ZZ").alias("country"),
        F.lit("Channel Adjustment").alias("claim_origin"), F.lit(1).cast("bigint").alias("claims_on_video"),
        *[F.lit(0).cast("bigint").alias(c) for c in COUNTS],
        F.col("_rt").cast(P.MONEY_SUM).alias("estimated_partner_revenue"),
        F.col("_ra").cast(P.MONEY_SUM).alias("estimated_partner_ad_revenue"),
        F.col("_rr").cast(P.MONEY_SUM).alias("estimated_partner_red_revenue"),
        F.col("_rx").cast(P.MONEY_SUM).alias("estimated_partner_transaction_revenue"),
        F.lit(0).cast(P.MONEY_SUM).alias("estimated_youtube_ad_revenue"))
    return split.select(*OUTPUT).unionByName(remainders.select(*OUTPUT))


def audit_speed_layer(attributed: DataFrame, payloads: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Per tenant-day: attributed revenue against the caller's total (else input plus remainders)."""
    current = newest_payloads(payloads)
    ours = attributed.groupBy("cms_id", "day").agg(P.sum_money("estimated_partner_revenue").alias("attributed"))
    given = scan_payload_totals(current).select("cms_id", "day", "total_cms_revenue")
    j = ours.join(given, ["cms_id", "day"], "left")
    baseline = F.when(F.col("total_cms_revenue") > 0, F.col("total_cms_revenue")).otherwise(F.col("attributed"))
    j = j.withColumn("baseline", baseline.cast(P.MONEY_SUM)).withColumn(
        "gap", (F.col("attributed") - F.col("baseline")).cast(P.MONEY_SUM))
    return j.select("cms_id", "day", "attributed", "baseline", "gap",
                    F.when(F.col("baseline") == 0, F.lit(0.0)).otherwise(
                        F.col("gap").cast("double") * 100.0 / F.col("baseline").cast("double")).alias("gap_pct"),
                    (F.abs("gap") > F.lit(threshold)).alias("warn"))


def apply_payloads(batch: DataFrame, batch_id: int, claims: DataFrame, asset_snapshots: DataFrame,
                   sink: str, state: str) -> None:
    """Renew the state of the tenant-days that a batch of payload parts touches, and rebuild and audit them."""
    spark = batch.sparkSession
    parts = batch.withColumns({"on_day": P.parse_day("day"), "_batch": F.lit(int(batch_id)).cast("long")})
    touched = parts.select("cms_id", "on_day").distinct()
    # Parts that an earlier run of this batch left in the state come again with the batch.
    known = read_periods(spark, state, parts.schema, touched_range(touched, "on_day")).where(F.col("_batch") != int(batch_id))
    current = stage(newest_payloads(known.join(touched, ["cms_id", "on_day"], "left_semi").unionByName(parts)), "speed_payloads")
    replace_periods(current, state, ["cms_id", "on_day"])
    replace_periods(speed_layer_batch(current, claims, asset_snapshots), sink, ["cms_id", "day"], ["video_id"])
    days = current.select("cms_id", F.col("on_day").alias("day")).distinct()
    written = spark.read.parquet(sink).join(days, ["cms_id", "day"], "left_semi")
    replace_periods(audit_speed_layer(written, current), f"{sink.rstrip('/')}_audit", ["cms_id", "day"])


def start_speed_layer(spark: SparkSession, source_dir: str, claims: DataFrame, asset_snapshots: DataFrame, sink: str, checkpoint: str,
                      schema=PAYLOAD_SCHEMA, fmt: str = "json", read_payloads=lambda rows: rows, file_glob: str | None = None,
                      available_now: bool = True, max_files: int | None = None):
    """Stream payload files from ``source_dir`` into the daily table at ``sink``; ``read_payloads`` makes payloads of a batch's rows."""
    state = sink.rstrip("/") + "_state"
    return run_stream(spark, source_dir, schema, checkpoint, lambda df, batch_id: apply_payloads(
        read_payloads(df), batch_id, claims, asset_snapshots, sink, state), file_glob, available_now, max_files, fmt)


def stream_speed_layer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the archived live metrics under ``base_dir`` into a fresh daily table."""
    run = new_run_folder(spark, "speed_layer")
    t = Tables(spark, base_dir)
    source, file_glob = stream_source(spark, base_dir, "statement_files")
    start_speed_layer(spark, source, t.claim_snapshots, t.asset_snapshots, f"{run}/daily", f"{run}/checkpoint", t.statement_files.schema,
                      "parquet", archived_payloads, file_glob).awaitTermination()
    return spark.read.parquet(f"{run}/daily").select(*OUTPUT)
