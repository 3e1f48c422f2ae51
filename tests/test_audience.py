import pytest
from pyspark.sql import functions as F

from rightsflow.operators import audience as A
from tests.cases import FOLDERS, check

CASES = [
    (A.video_devices_job, A.VIDEO_DEVICES_SQL),
    (A.active_videos_job, A.ACTIVE_VIDEOS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sql(spark, job, sql, folder):
    check(spark, job, sql, folder)


def test_feed_loads_on_small_rows(spark):
    # made-up feed rows for the test: repeated keys, a null minute value, a signed count
    traffic = spark.createDataFrame(
        [("t", "2024-03-01", "v1", "UCa", "YT_SEARCH", 10, None, 1.5),
         ("t", "2024-03-01", "v1", "UCa", "YT_SEARCH", 5, 30, None),
         ("t", "2024-03-02", "v1", "UCa", "EXTERNAL", 1, None, None)],
        "cms_id string, day string, video_id string, channel_id string, traffic_source_type string, views long, "
        "watch_time_seconds long, watch_time_minutes double").withColumn("day", F.to_date("day"))
    got = {r.traffic_source_type: (r.views, r.watch_time_seconds)
           for r in A.video_traffic_sources(traffic, ["v1"]).collect()}
    assert got == {"YT_SEARCH": (15, 120), "EXTERNAL": (1, 0)}
    subs = spark.createDataFrame(
        [("t", "2024-03-01", "UCa", "US", "subscribed", 5, 7), ("t", "2024-03-01", "UCa", "US", "subscribed", 1, 0)],
        "cms_id string, day string, channel_id string, country string, subscribed_status string, "
        "subscribers_gained long, subscribers_lost long").withColumn("day", F.to_date("day"))
    r = A.subscriber_trend(subs).first()
    assert (r.gained, r.lost, r.net) == (6, 7, -1)
