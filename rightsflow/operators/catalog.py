"""Catalog dimensions: dated asset and video snapshots, video summaries, claims, labels, rates.

Dimensions are versioned: every load appends dated snapshots and readers pick the
current version per key. Picking first keeps the rows of each key's newest version (a
hash aggregate and a semi join), then breaks ties with a ``max`` of a struct over the
few rows left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.functions.versions import latest_rows, newest_only
from rightsflow.sources.keyed import merge_into_map
from rightsflow.sources.partitions import land
from rightsflow.sources.tables import Tables
from rightsflow.streaming.common import new_run_folder

ASSET_ATTRIBUTES = ["asset_title", "artist", "album", "label", "isrc", "upc", "grid", "custom_id", "genre",
                    "asset_labels"]
SUMMARY_TEXT = ["video_title", "username", "uploader", "channel_display_name", "category"]


def latest_values(df: DataFrame, keys: Sequence[str], day: str, columns: Sequence[str]) -> DataFrame:
    """Per key and column: the value on the newest ``day``, even if ''; ties take the greatest."""
    return newest_only(df, keys, day).groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])


def latest_asset_metadata(asset_snapshots: DataFrame) -> DataFrame:
    """Each asset's attributes from its newest snapshot row (ties: greatest attribute tuple)."""
    snaps = asset_snapshots.where(P.nonempty("asset_id").isNotNull())
    out = latest_rows(snaps, ["cms_id", "asset_id"], ["snapshot_day", *ASSET_ATTRIBUTES],
                      ["snapshot_day", *ASSET_ATTRIBUTES])
    return out.select("cms_id", "asset_id", "snapshot_day", *ASSET_ATTRIBUTES)


def latest_video_metadata(video_snapshots: DataFrame) -> DataFrame:
    """Each video's attributes from its newest snapshot row (ties: asset, title, channel)."""
    cols = ["asset_id", "video_title", "channel_id", "channel_display_name", "video_length_sec", "category",
            "content_type"]
    out = latest_rows(video_snapshots, ["cms_id", "video_id"],
                      ["snapshot_day", "asset_id", "video_title", "channel_id"], ["snapshot_day", *cols])
    return out.select("cms_id", "video_id", "snapshot_day", "asset_id", "video_title", "channel_id",
                      "channel_display_name", F.coalesce("video_length_sec", F.lit(0)).alias("video_length_sec"),
                      "category", "content_type")


def collapse_summaries(video_summary: DataFrame, month: int | None = None, fill: bool = True) -> DataFrame:
    """One row per tenant, statement month and video from the month's video summary file.

    Text columns take the greatest value after trimming, ignoring blanks; the duration
    takes the greatest value that parses as an integer. With ``fill`` the defaults are
    '' and 0; without, missing values stay null so later fallbacks can apply.
    """
    vs = video_summary if month is None else video_summary.where(F.col("upload_month") == int(month))
    aggs = [F.max(P.nonblank(c)).alias(c) for c in SUMMARY_TEXT]
    aggs.append(F.max(P.parse_int("video_duration_sec")).alias("video_duration_sec"))
    out = vs.groupBy("cms_id", "upload_month", "video_id").agg(*aggs)
    if fill:
        out = out.select("cms_id", "upload_month", "video_id",
                         *[F.coalesce(c, F.lit("")).alias(c) for c in SUMMARY_TEXT],
                         F.coalesce("video_duration_sec", F.lit(0)).alias("video_duration_sec"))
    return out


def load_asset_metadata(asset_snapshots: DataFrame) -> DataFrame:
    """Asset snapshots to land: exact repeats and rows without an asset id dropped."""
    return asset_snapshots.where(P.nonblank("asset_id").isNotNull()).distinct()


def load_video_metadata(video_snapshots: DataFrame) -> DataFrame:
    """Video snapshots to land: distinct rows with a video id, channel prefixed, length 0 if null."""
    rows = video_snapshots.where(P.nonblank("video_id").isNotNull()).distinct()
    return rows.select(*[
        (P.uc_prefix("channel_id").alias("channel_id") if c == "channel_id" else
         F.coalesce("video_length_sec", F.lit(0)).alias(c) if c == "video_length_sec" else F.col(c))
        for c in video_snapshots.columns])


def load_claims_daily(claim_snapshots: DataFrame) -> DataFrame:
    """Claim snapshots merged to one row per tenant, day, claim and status.

    Repeated loads of a key keep the latest ``ingested_at`` (ties: the greatest views).
    """
    rows = claim_snapshots.where(P.nonempty("claim_id").isNotNull())
    keys = ["cms_id", "snapshot_day", "claim_id", "claim_status"]
    rest = [c for c in claim_snapshots.columns if c not in keys]
    out = latest_rows(rows, keys, ["ingested_at", "views"], rest)
    return out.select(*claim_snapshots.columns)


def device_watch_seconds(seconds="watch_time_seconds", minutes="watch_time_minutes"):
    """A row's watch time in seconds: the seconds column, else minutes × 60 rounded half to even."""
    return F.coalesce(F.col(seconds), F.bround(F.col(minutes) * 60, 0).cast("bigint"), F.lit(0)).cast("bigint")


def load_device_views(device_views: DataFrame) -> DataFrame:
    """The device report per tenant, day, video, channel, device and operating system."""
    return device_views.groupBy("cms_id", "day", "video_id", "channel_id", "device_type", "operating_system").agg(
        P.sum_count("views").alias("views"), P.sum_count(device_watch_seconds()).alias("watch_time_seconds"))


def load_tax_rates(tax_rates: DataFrame) -> DataFrame:
    """One withholding rate per tenant, month, prefixed channel and revenue source.

    Rows with a blank channel are dropped. When a key was sent several times the
    greatest rate is kept, with the tax amount of the same row.
    """
    rows = (tax_rates.where(P.nonblank("channel_id").isNotNull())
            .select("cms_id", "upload_month", P.uc_prefix("channel_id").alias("channel_id"), "revenue_source",
                    P.parse_rate("tax_rate").alias("tax_rate"), P.parse_money("tax_amount").alias("tax_amount")))
    return latest_rows(rows, ["cms_id", "upload_month", "channel_id", "revenue_source"],
                       ["tax_rate", "tax_amount"], ["tax_rate", "tax_amount"])


def upsert_channel_labels(channel_labels: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current label tag per tenant and channel: latest ``updated_at``, ties the greatest label.

    ``current`` may hold an earlier state to merge the versions into.
    """
    columns = ["cms_id", "channel_id", "label", "updated_at"]
    versions = channel_labels.select(*columns)
    rows = versions if current is None else current.select(*columns).unionByName(versions)
    return latest_rows(rows, ["cms_id", "channel_id"], ["updated_at", "label"], ["label", "updated_at"]).select(*columns)


def merge_channel_labels(versions: DataFrame, path: str) -> DataFrame:
    """Merge label versions into the map stored at ``path`` and return the map."""
    return merge_into_map(versions.select("cms_id", "channel_id", "label", "updated_at"), path, ["cms_id", "channel_id"], ["updated_at", "label"])


# --- jobs ------------------------------------------------------------------------------


def latest_asset_metadata_job(spark, base_dir: str) -> DataFrame:
    return latest_asset_metadata(Tables(spark, base_dir).asset_snapshots)


def latest_video_metadata_job(spark, base_dir: str) -> DataFrame:
    return latest_video_metadata(Tables(spark, base_dir).video_snapshots)


def collapse_video_summary_job(spark, base_dir: str) -> DataFrame:
    return collapse_summaries(Tables(spark, base_dir).video_summary)


def load_asset_metadata_job(spark, base_dir: str) -> DataFrame:
    return land(load_asset_metadata(Tables(spark, base_dir).asset_snapshots), "asset_metadata", ["cms_id", "snapshot_day"])


def load_video_metadata_job(spark, base_dir: str) -> DataFrame:
    return land(load_video_metadata(Tables(spark, base_dir).video_snapshots), "video_metadata", ["cms_id", "snapshot_day"])


def load_claims_daily_job(spark, base_dir: str) -> DataFrame:
    return land(load_claims_daily(Tables(spark, base_dir).claim_snapshots), "claims_daily", ["cms_id", "snapshot_day"])


def load_device_views_job(spark, base_dir: str) -> DataFrame:
    return land(load_device_views(Tables(spark, base_dir).device_views_daily), "device_views", ["cms_id", "day"])


def load_tax_rates_job(spark, base_dir: str) -> DataFrame:
    return land(load_tax_rates(Tables(spark, base_dir).tax_rates), "tax_rates", ["cms_id", "upload_month"])


def upsert_channel_labels_job(spark, base_dir: str) -> DataFrame:
    """The label map after merging the versions of one half of the year, then those of the other."""
    versions, path = Tables(spark, base_dir).channel_labels, new_run_folder(spark, "tables/channel_labels")
    middle = F.lit("2024-04-01T00:00:00Z").cast("timestamp")
    merge_channel_labels(versions.where(F.col("updated_at") < middle), path)
    return merge_channel_labels(versions.where(F.col("updated_at") >= middle), path)


# --- reference SQL ---------------------------------------------------------------------

from rightsflow.functions import sql_text as S

_ATTRS = ", ".join(ASSET_ATTRIBUTES)

LATEST_ASSET_METADATA_SQL = f"""SELECT cms_id, asset_id, snapshot_day, {_ATTRS} FROM (
  SELECT *, row_number() OVER (PARTITION BY cms_id, asset_id ORDER BY snapshot_day DESC,
    {', '.join(a + ' DESC' for a in ASSET_ATTRIBUTES)}) AS rn
  FROM asset_snapshots WHERE coalesce(asset_id, '') <> '') WHERE rn = 1"""

LATEST_VIDEO_METADATA_SQL = """SELECT cms_id, video_id, snapshot_day, asset_id, video_title, channel_id,
  channel_display_name, coalesce(video_length_sec, 0) AS video_length_sec, category, content_type FROM (
  SELECT *, row_number() OVER (PARTITION BY cms_id, video_id ORDER BY snapshot_day DESC, asset_id DESC,
    video_title DESC, channel_id DESC, channel_display_name DESC, video_length_sec DESC, category DESC,
    content_type DESC) AS rn FROM video_snapshots) WHERE rn = 1"""

COLLAPSE_VIDEO_SUMMARY_SQL = f"""SELECT cms_id, upload_month, video_id,
  {', '.join(f"coalesce(max({S.nonblank(c)}), '') AS {c}" for c in SUMMARY_TEXT)},
  coalesce(max(CASE WHEN regexp_full_match(trim(coalesce(video_duration_sec, '')), '[+-]?[0-9]+')
    THEN try_cast(trim(video_duration_sec) AS INTEGER) END), 0) AS video_duration_sec
FROM video_summary GROUP BY ALL"""

LOAD_ASSET_METADATA_SQL = "SELECT DISTINCT * FROM asset_snapshots WHERE trim(coalesce(asset_id, '')) <> ''"

LOAD_VIDEO_METADATA_SQL = f"""SELECT snapshot_day, cms_id, video_id, asset_id, video_title, {S.uc('channel_id')} AS channel_id,
  channel_display_name, coalesce(video_length_sec, 0) AS video_length_sec, category, custom_id, isrc, content_type
FROM (SELECT DISTINCT * FROM video_snapshots WHERE trim(coalesce(video_id, '')) <> '')"""

LOAD_CLAIMS_DAILY_SQL = """SELECT snapshot_day, cms_id, claim_id, claim_status, video_id, asset_id, channel_id, content_type,
  claim_type, policy, claim_origin, views, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY cms_id, snapshot_day, claim_id, claim_status
    ORDER BY ingested_at DESC, views DESC, video_id DESC, asset_id DESC, channel_id DESC, content_type DESC,
    claim_type DESC, policy DESC, claim_origin DESC) AS rn
  FROM claim_snapshots WHERE coalesce(claim_id, '') <> '') WHERE rn = 1"""

LOAD_DEVICE_VIEWS_SQL = """SELECT cms_id, day, video_id, channel_id, device_type, operating_system,
  coalesce(sum(views), 0)::BIGINT AS views,
  coalesce(sum(coalesce(watch_time_seconds, round_even(watch_time_minutes * 60, 0)::BIGINT, 0)), 0)::BIGINT AS watch_time_seconds
FROM device_views_daily GROUP BY ALL"""

UPSERT_CHANNEL_LABELS_SQL = """SELECT cms_id, channel_id, label, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY cms_id, channel_id ORDER BY updated_at DESC, label DESC) AS rn
  FROM channel_labels) WHERE rn = 1"""
