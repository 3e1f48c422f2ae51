"""Media-library analytics over whole tables: accounts, playlists, streams, broadcast runs, files.

Each side of a per-user report is aggregated before joining, so a user's videos never
multiply with their streams. Per-playlist "first item" comparisons use ``min_by`` (an
aggregation) rather than a window, and per-file frame checks look only at the first 120
frames of each file, so no group grows with the library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rightsflow.sources.tables import Tables

# Target bitrate (kbps) by the shorter side of the picture; a file under 70% is low.
BITRATE_TARGETS = [(2160, 18000), (1440, 9000), (1080, 4000), (720, 2500)]
DEFAULT_BITRATE_TARGET = 1500
LOW_BITRATE_SHARE = 0.7
KEYFRAME_FRAMES = 120
MAX_KEYFRAME_GAP_SEC = 3.5
MIN_RUN_SEC = 10
VIDEO_CODECS = ["h264", "hevc", "h265"]
AUDIO_CODECS = ["aac", "mp3"]
PIXEL_FORMATS = ["yuv420p", "yuvj420p"]
STATUS_ORDER = ["live", "scheduled", "offline"]


def account_usage(users: DataFrame, videos: DataFrame, streams: DataFrame, activity: DataFrame) -> DataFrame:
    """Per user: videos, bytes, streams, live streams, quota percent (≤ 100) and last activity.

    A storage limit of 0 means unlimited (quota percent 0).
    """
    v = videos.groupBy("user_id").agg(F.count(F.lit(1)).alias("videos"),
                                      F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("bytes"))
    s = streams.groupBy("user_id").agg(F.count(F.lit(1)).alias("streams"),
                                       F.count_if(F.col("status") == "live").alias("live_streams"))
    a = activity.groupBy("user_id").agg(F.max("ts").alias("last_activity"))
    j = users.join(v, "user_id", "left").join(s, "user_id", "left").join(a, "user_id", "left")
    limit = F.col("storage_limit_bytes")
    pct = F.when(F.coalesce(limit, F.lit(0)) <= 0, F.lit(0.0)).otherwise(
        F.least(F.lit(100.0), F.coalesce("bytes", F.lit(0)) * 100.0 / limit))
    return j.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in ("videos", "bytes", "streams", "live_streams")],
                    F.round(pct, 2).alias("quota_percent"), "last_activity")


def collection_rollup(members: DataFrame, thumbnails: int = 4) -> DataFrame:
    """Per playlist: item count, next free position and the first thumbnails by position."""
    w = Window.partitionBy("playlist_id").orderBy("position", "video_id")
    first = (members.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= thumbnails)
             .groupBy("playlist_id").agg(F.array_sort(F.collect_list(F.struct("position", "thumbnail"))).alias("_t")))
    agg = members.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("items"),
                                             (F.coalesce(F.max("position"), F.lit(-1)) + 1).alias("next_position"))
    return agg.join(first, "playlist_id", "left").select(
        "playlist_id", "items", "next_position", F.transform("_t", lambda x: x["thumbnail"]).alias("thumbnails"))


def stream_listing(streams: DataFrame, videos: DataFrame, playlists: DataFrame, status: str | None = None,
                   text: str | None = None, page: int = 1, page_size: int = 20) -> DataFrame:
    """Streams with their source resolved to a playlist or a video; live, scheduled, offline, newest first."""
    src_v = videos.select(F.col("video_id").alias("source_id"), F.col("title").alias("_vt"))
    src_p = playlists.select(F.col("playlist_id").alias("source_id"), F.col("name").alias("_pt"))
    j = streams.join(src_p, "source_id", "left").join(src_v, "source_id", "left")
    j = j.withColumn("source_type", F.when(F.col("_pt").isNotNull(), F.lit("playlist"))
                     .when(F.col("_vt").isNotNull(), F.lit("video")).otherwise(F.lit("missing")))
    j = j.withColumn("source_title", F.coalesce("_pt", "_vt", F.lit("")))
    if status:
        j = j.where(F.col("status") == status)
    if text:
        j = j.where(F.lower("title").contains(text.lower()) | F.lower("source_title").contains(text.lower()))
    rank = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.col("status")), F.lit(99))
    ordered = j.orderBy(rank, F.col("created_at").desc(), "stream_id")
    return ordered.offset((max(int(page), 1) - 1) * page_size).limit(page_size).select(
        "stream_id", "user_id", "title", "status", "created_at", "source_id", "source_type", "source_title")


def broadcast_history(runs: DataFrame, videos: DataFrame, platform: str | None = None,
                      text: str | None = None) -> DataFrame:
    """Finished broadcast runs with whole-second durations; runs never started or under 10 s dropped."""
    r = runs.where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    dur = F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at")).cast("bigint")
    r = r.withColumn("duration_sec", dur).where(F.col("duration_sec") >= MIN_RUN_SEC)
    r = r.withColumn("platform", F.coalesce(F.nullif(F.trim("platform"), F.lit("")), F.lit("Custom")))
    j = r.join(videos.select("video_id", F.col("title").alias("video_title")), "video_id", "left")
    if platform:
        j = j.where(F.col("platform") == platform)
    if text:
        j = j.where(F.lower(F.coalesce("video_title", F.lit(""))).contains(text.lower()))
    return j.select("run_id", "user_id", "video_id", "video_title", "platform", "started_at", "ended_at",
                    "duration_sec")


def bitrate_target(shorter_side) -> F.Column:
    expr = F.lit(DEFAULT_BITRATE_TARGET)
    for side, kbps in sorted(BITRATE_TARGETS):
        expr = F.when(shorter_side >= side, F.lit(kbps)).otherwise(expr)
    return expr


def video_health(probes: DataFrame, frames: DataFrame) -> DataFrame:
    """Flag files with low bitrate for their resolution or a keyframe gap of 0 or over 3.5 s.

    The gap is the longest time between keyframes among a file's first 120 frames.
    """
    shorter = F.least("width", "height")
    p = probes.withColumn("target_kbps", bitrate_target(shorter)).withColumn(
        "low_bitrate", F.col("bitrate_kbps") < F.col("target_kbps") * LOW_BITRATE_SHARE)
    first = frames.where(F.col("frame_index") < KEYFRAME_FRAMES).where(F.col("is_keyframe"))
    w = Window.partitionBy("video_id").orderBy("frame_time")
    gaps = first.withColumn("_gap", F.col("frame_time") - F.lag("frame_time").over(w))
    g = gaps.groupBy("video_id").agg(F.coalesce(F.max("_gap"), F.lit(0.0)).alias("max_keyframe_gap_sec"))
    j = p.join(g, "video_id", "left").withColumn("max_keyframe_gap_sec", F.coalesce("max_keyframe_gap_sec", F.lit(0.0)))
    issue = (F.col("max_keyframe_gap_sec") == 0) | (F.col("max_keyframe_gap_sec") > MAX_KEYFRAME_GAP_SEC)
    return j.select("video_id", "width", "height", "bitrate_kbps", "target_kbps", "low_bitrate",
                    "max_keyframe_gap_sec", issue.alias("keyframe_issue"))


def playlist_compatibility(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Flag playlist items with unsupported codecs or pixel formats, or unlike the first item."""
    j = members.select("playlist_id", "position", "video_id").join(probes, "video_id", "left")
    shape = F.struct("video_codec", "width", "height", "pix_fmt", "fps")
    first = j.groupBy("playlist_id").agg(F.min_by(shape, F.struct("position", "video_id")).alias("_first"))
    j = j.join(first, "playlist_id")
    return j.select(
        "playlist_id", "position", "video_id", "video_codec", "audio_codec", "width", "height", "pix_fmt", "fps",
        (~F.coalesce(F.lower("video_codec").isin(VIDEO_CODECS), F.lit(False))).alias("bad_video_codec"),
        (~F.coalesce(F.lower("audio_codec").isin(AUDIO_CODECS), F.lit(False))).alias("bad_audio_codec"),
        (~F.coalesce(F.lower("pix_fmt").isin(PIXEL_FORMATS), F.lit(False))).alias("bad_pixel_format"),
        (F.col("video_codec") != F.col("_first.video_codec")).alias("codec_differs"),
        ((F.col("width") != F.col("_first.width")) | (F.col("height") != F.col("_first.height"))).alias("size_differs"),
        (F.col("pix_fmt") != F.col("_first.pix_fmt")).alias("pixel_format_differs"),
        (F.col("fps") != F.col("_first.fps")).alias("frame_rate_differs"))


# --- jobs over the library's records, told apart by ``kind`` -----------------------------


class Library:
    """The records of a media library as the tables that the reports take. A file's thumbnail is known by the file's id."""

    def __init__(self, spark, base_dir: str):
        self.records = Tables(spark, base_dir).media_library

    def of_kind(self, kind: str) -> DataFrame:
        return self.records.where(F.col("kind") == kind)

    @property
    def users(self) -> DataFrame:
        return self.of_kind("user").select("user_id", F.col("disk_limit_bytes").alias("storage_limit_bytes"), F.col("last_active_at").alias("ts"))

    @property
    def videos(self) -> DataFrame:
        return self.of_kind("file").select(
            F.col("file_id").alias("video_id"), "user_id", "title", F.col("size_bytes").alias("file_size"), "width", "height", "bitrate_kbps",
            "video_codec", "audio_codec", F.col("pixel_format").alias("pix_fmt"), F.col("frame_rate").alias("fps"), "keyframe_times")

    @property
    def members(self) -> DataFrame:
        return self.of_kind("playlist_item").select("playlist_id", "position", F.col("file_id").alias("video_id"), F.col("file_id").alias("thumbnail"))

    @property
    def streams(self) -> DataFrame:
        return self.of_kind("stream").select("stream_id", "user_id", "title", "status", "created_at", "source_id", "platform")


def account_usage_job(spark, base_dir: str) -> DataFrame:
    library = Library(spark, base_dir)
    users = library.users
    return account_usage(users.drop("ts"), library.videos, library.streams, users)


def collection_rollup_job(spark, base_dir: str) -> DataFrame:
    return collection_rollup(Library(spark, base_dir).members)


def stream_listing_job(spark, base_dir: str) -> DataFrame:
    library = Library(spark, base_dir)
    playlists = library.of_kind("playlist_item").groupBy("playlist_id").agg(F.max("playlist_name").alias("name"))
    return stream_listing(library.streams, library.videos, playlists)


def broadcast_history_job(spark, base_dir: str) -> DataFrame:
    """Runs take their user, source and platform from their stream."""
    library = Library(spark, base_dir)
    runs = library.of_kind("run").select("run_id", "stream_id", "started_at", "ended_at")
    streams = library.streams.select("stream_id", "user_id", F.col("source_id").alias("video_id"), "platform")
    return broadcast_history(runs.join(streams, "stream_id", "left"), library.videos)


def video_health_job(spark, base_dir: str) -> DataFrame:
    videos = Library(spark, base_dir).videos
    keyframes = videos.select("video_id", "fps", F.explode("keyframe_times").alias("frame_time"))
    frames = keyframes.select("video_id", F.round(F.col("frame_time") * F.col("fps")).alias("frame_index"), "frame_time", F.lit(True).alias("is_keyframe"))
    return video_health(videos, frames)


def playlist_compatibility_job(spark, base_dir: str) -> DataFrame:
    library = Library(spark, base_dir)
    return playlist_compatibility(library.members, library.videos)
