import datetime as dt

from rightsflow.operators import media as M


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_account_usage_aggregates_each_side_first(spark):
    # made-up library rows for the test: one user with 2 videos and 3 streams, one unlimited user
    users = spark.createDataFrame([(1, 1000), (2, 0)], "user_id long, storage_limit_bytes long")
    videos = spark.createDataFrame([("a", 1, 300), ("b", 1, 900), ("c", 2, 50)], "video_id string, user_id long, file_size long")
    streams = spark.createDataFrame([("s1", 1, "live"), ("s2", 1, "offline"), ("s3", 1, "live")],
                                    "stream_id string, user_id long, status string")
    activity = spark.createDataFrame([(1, _ts("2024-01-02 00:00:00")), (2, _ts("2024-01-05 00:00:00"))],
                                     "user_id long, ts timestamp")
    got = {r.user_id: r for r in M.account_usage(users, videos, streams, activity).collect()}
    assert (got[1].videos, got[1].bytes, got[1].streams, got[1].live_streams) == (2, 1200, 3, 2)
    assert got[1].quota_percent == 100.0 and got[2].quota_percent == 0.0


def test_broadcast_history_drops_short_and_unstarted_runs(spark):
    runs = spark.createDataFrame(
        [("r1", 1, "v", "", _ts("2024-01-01 00:00:00"), _ts("2024-01-01 00:00:09.900")),
         ("r2", 1, "v", "YouTube", _ts("2024-01-01 00:00:00"), _ts("2024-01-01 00:01:00.5")),
         ("r3", 1, "v", "", None, _ts("2024-01-01 00:01:00"))],
        "run_id string, user_id long, video_id string, platform string, started_at timestamp, ended_at timestamp")
    videos = spark.createDataFrame([("v", "Clip")], "video_id string, title string")
    out = M.broadcast_history(runs, videos).collect()
    assert [(r.run_id, r.duration_sec, r.platform) for r in out] == [("r2", 60, "YouTube")]


def test_video_health_flags(spark):
    probes = spark.createDataFrame([("a", 1920, 1080, 2000), ("b", 1280, 720, 2400), ("c", 640, 360, 1500)],
                                   "video_id string, width int, height int, bitrate_kbps int")
    # keyframes every 30 frames at 30 fps for a (1 s); every 100 frames at 25 fps for b (4 s); none for c
    rows = [("a", i, i / 30.0, i % 30 == 0) for i in range(150)] + \
           [("b", i, i / 25.0, i % 100 == 0) for i in range(150)] + [("c", i, i / 30.0, False) for i in range(150)]
    frames = spark.createDataFrame(rows, "video_id string, frame_index int, frame_time double, is_keyframe boolean")
    got = {r.video_id: r for r in M.video_health(probes, frames).collect()}
    assert got["a"].low_bitrate and not got["a"].keyframe_issue
    assert not got["b"].low_bitrate and got["b"].keyframe_issue and got["b"].max_keyframe_gap_sec == 4.0
    assert got["c"].keyframe_issue


def test_playlist_compatibility_compares_with_first_item(spark):
    members = spark.createDataFrame([("p", 0, "a"), ("p", 1, "b")], "playlist_id string, position int, video_id string")
    probes = spark.createDataFrame([("a", "h264", "aac", 1920, 1080, "yuv420p", 30.0),
                                    ("b", "vp9", "aac", 1280, 720, "yuv420p", 25.0)],
                                   "video_id string, video_codec string, audio_codec string, width int, height int, "
                                   "pix_fmt string, fps double")
    got = {r.video_id: r for r in M.playlist_compatibility(members, probes).collect()}
    assert not got["a"].codec_differs and got["b"].codec_differs and got["b"].bad_video_codec
    assert got["b"].size_differs and got["b"].frame_rate_differs and not got["b"].pixel_format_differs
