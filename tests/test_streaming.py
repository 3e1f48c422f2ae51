import glob
import os

from pyspark.sql import functions as F

from rightsflow.functions.versions import latest_deliveries
from rightsflow.operators.daily import rollup_asset_daily
from rightsflow.operators.reports import rollup_daily_summary
from rightsflow.sources.partitions import TENANT_GROUPS
from rightsflow.sources.tables import STATEMENT_SCHEMAS, Tables
from rightsflow.streaming import asset_rollup, daily_revenue, rollups
from rightsflow.streaming.landing import land_batch
from tests.oracle import rows_of_spark


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def _split_into_files(df, key, n):
    """Split ``df`` into ``n`` waves on ranges of ``key`` (ascending)."""
    bounds = df.approxQuantile(key, [i / n for i in range(1, n)], 0.0)
    waves, lo = [], None
    for hi in bounds + [None]:
        part = df
        if lo is not None:
            part = part.where(F.col(key) > lo)
        if hi is not None:
            part = part.where(F.col(key) <= hi)
        waves.append(part)
        lo = hi
    return waves


def test_daily_revenue_stream_equals_batch_across_restart(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    revenue = t.video_revenue_daily
    source = os.path.join(scratch, "incoming")
    sink, ckpt = os.path.join(scratch, "current"), os.path.join(scratch, "ckpt")
    waves = _split_into_files(revenue, "delivery_id", 2)
    # deliveries arrive in two waves; the job is stopped and restarted in between
    for wave in waves:
        wave.repartition(3, "delivery_id").write.mode("append").parquet(source)
        q = daily_revenue.start_daily_revenue_stream(spark, source, revenue.schema, sink, ckpt)
        q.awaitTermination()
    got = daily_revenue.read_current(spark, sink)
    want = latest_deliveries(revenue).withColumn("asset_id", F.coalesce("asset_id", F.lit(""))).select(
        *daily_revenue.OUTPUT_COLUMNS)
    _same(got, want)


def test_daily_revenue_stream_job_runs_whole_table(spark, sf_dir):
    got = daily_revenue.stream_daily_revenue_job(spark, sf_dir)
    want = latest_deliveries(Tables(spark, sf_dir).video_revenue_daily)
    assert got.count() == want.count()


def test_rollup_stream_equals_batch_after_restart(spark, sf_dir, scratch):
    ads = Tables(spark, sf_dir).ads_lines
    source = os.path.join(scratch, "lines")
    staged, rollup, ckpt = (os.path.join(scratch, x) for x in ("staged", "rollup", "ckpt"))
    first = ads.where("upload_month <= 202403")
    second = ads.where("upload_month > 202403 or upload_month = 202403")
    first.write.mode("append").parquet(source)
    q = rollups.start_rollup_stream(spark, source, STATEMENT_SCHEMAS["ads_lines"], staged, rollup, ckpt)
    q.awaitTermination()
    # a later file restates March and adds the remaining months; restart on the same checkpoint
    second.write.mode("append").parquet(source)
    q = rollups.start_rollup_stream(spark, source, STATEMENT_SCHEMAS["ads_lines"], staged, rollup, ckpt)
    q.awaitTermination()
    _same(rollups.read_rollup(spark, rollup), rollup_daily_summary(first.unionByName(second)))


def test_rollup_stream_job_matches_batch(spark, sf_dir):
    _same(rollups.stream_rollups_job(spark, sf_dir), rollup_daily_summary(Tables(spark, sf_dir).ads_lines))


def test_a_delivery_spread_over_files_and_batches_is_kept_whole(spark, small_dir, scratch):
    revenue = Tables(spark, small_dir).video_revenue_daily
    source, sink, ckpt = (os.path.join(scratch, x) for x in ("incoming", "current", "ckpt"))
    for part in revenue.randomSplit([0.5, 0.5], 1):  # the job is stopped and restarted between the halves
        part.repartition(10).write.mode("append").parquet(source)
        daily_revenue.start_daily_revenue_stream(spark, source, revenue.schema, sink, ckpt, max_files=5).awaitTermination()
    assert daily_revenue.read_current(spark, sink).count() == latest_deliveries(revenue).count()


def test_stream_jobs_read_tables_stored_as_folders(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    t.video_revenue_daily.repartition(3).write.parquet(os.path.join(scratch, "video_revenue_daily.parquet"))
    t.ads_lines.repartition(3).write.parquet(os.path.join(scratch, "ads_lines.parquet"))
    assert daily_revenue.stream_daily_revenue_job(spark, scratch).count() == latest_deliveries(t.video_revenue_daily).count()
    assert rollups.stream_rollups_job(spark, scratch).count() == rollup_daily_summary(t.ads_lines).count()


def test_asset_rollup_equals_batch_whatever_the_order(spark, small_dir, scratch):
    revenue = Tables(spark, small_dir).video_revenue_daily
    # The newest delivery of one day names no asset.
    last = revenue.orderBy(F.desc("received_at")).limit(1).withColumns({"delivery_id": F.lit(10**12), "received_at": F.expr("received_at + interval 1 day"), "asset_id": F.lit(None).cast("string")})
    revenue = revenue.unionByName(last)
    source, sink, ckpt = (os.path.join(scratch, x) for x in ("incoming", "assets", "ckpt"))
    for part in revenue.randomSplit([0.6, 0.4], 3):
        part.repartition(4).write.mode("append").parquet(source)
        asset_rollup.start_asset_rollup(spark, source, revenue.schema, sink, ckpt, max_files=3).awaitTermination()
    _same(asset_rollup.read_asset_rollup(spark, sink), rollup_asset_daily(revenue))


def test_a_batch_reads_only_the_days_it_touches(spark, small_dir, scratch):
    revenue = Tables(spark, small_dir).video_revenue_daily
    day = revenue.agg(F.max("day")).first()[0]
    sink, landed = (os.path.join(scratch, x) for x in ("current", "landed"))
    daily_revenue.apply_deliveries(revenue, 0, sink, landed)
    for other in set(glob.glob(f"{landed}/*/*/*/*.parquet")) - set(glob.glob(f"{landed}/*/day_period={day}/*/*.parquet")):
        with open(other, "wb") as broken:
            broken.write(b"not read")
    again = revenue.where(F.col("day") == F.lit(day)).withColumn("delivery_id", F.lit(10**12)).withColumn("received_at", F.expr("received_at + interval 9 days"))
    daily_revenue.apply_deliveries(again, 1, sink, landed)
    rows = daily_revenue.read_current(spark, sink).where(F.col("day") == F.lit(day))
    assert {r.delivery_id for r in rows.collect()} == {10**12}


def test_tenants_share_the_landed_folders_of_a_day(spark, scratch):
    rows = spark.range(60).select(F.concat(F.lit("t"), "id").alias("cms_id"), F.lit("2024-03-01").cast("date").alias("day"), "id")
    for batch in range(2):
        found = land_batch(rows.where(F.col("id") % 2 == batch), batch, scratch, ["cms_id", "day"])
        assert sorted(r.id for r in found.collect()) == list(range(batch, 60, 2)), "other tenants of the day are not touched"
        assert len(glob.glob(f"{scratch}/*/day_period=2024-03-01/_batch={batch}")) <= TENANT_GROUPS
