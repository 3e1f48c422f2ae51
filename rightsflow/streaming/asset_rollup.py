"""Keep daily views and revenue per asset current as revenue deliveries arrive.

Each batch is reduced to sums per delivery and asset, which are kept by tenant-day. A tenant-day's
totals are those of its latest delivery, summed over all batches that brought rows of it. So neither the order of
rows, nor the batches they come in, nor a restart changes the result, and no delivery is too late.

Rows without an asset count under ``''``, so that a delivery that names no asset still replaces its day;
``read_asset_rollup`` leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.functions.versions import latest_deliveries
from rightsflow.operators.daily import UNCLAIMED_VIDEO
from rightsflow.sources.partitions import replace_periods
from rightsflow.sources.tables import Tables
from rightsflow.streaming.common import new_run_folder, stream_source
from rightsflow.streaming.landing import land_batch, run_stream

ASSET_DAY = ["cms_id", "day", "asset_id"]


def apply_deliveries(batch: DataFrame, batch_id: int, sums: str, rollup: str) -> None:
    """Store the sums of one batch and renew the tenant-days that it touches."""
    own = batch.withColumn("asset_id", P.text("asset_id")).groupBy(*ASSET_DAY, "delivery_id").agg(
        F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("rows"), P.sum_count("views").alias("views"),
        P.sum_money("estimated_partner_revenue").alias("partner_revenue"))
    current = latest_deliveries(land_batch(own, batch_id, sums, ["cms_id", "day"]))
    total = current.groupBy(*ASSET_DAY).agg(
        P.sum_count("rows").alias("rows"), P.sum_count("views").alias("views"), P.sum_money("partner_revenue").alias("partner_revenue"))
    replace_periods(total, rollup, ["cms_id", "day"])


def read_asset_rollup(spark: SparkSession, rollup: str) -> DataFrame:
    table = spark.read.parquet(rollup).where(~F.col("asset_id").isin("", UNCLAIMED_VIDEO))
    return table.select(*ASSET_DAY, "rows", "views", "partner_revenue")


def start_asset_rollup(spark: SparkSession, source_dir: str, schema, rollup: str, checkpoint: str, file_glob: str | None = None,
                       available_now: bool = True, max_files: int | None = None):
    """Start the rollup stream over Parquet files of delivery rows in ``source_dir``."""
    sums = rollup.rstrip("/") + "_sums"
    return run_stream(spark, source_dir, schema, checkpoint, lambda df, batch_id: apply_deliveries(df, batch_id, sums, rollup), file_glob,
                      available_now, max_files)


def stream_asset_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the delivered daily revenue rows under ``base_dir`` into fresh totals per asset and day."""
    run = new_run_folder(spark, "stream_asset_rollup")
    source, file_glob = stream_source(spark, base_dir, "video_revenue_daily")
    schema = Tables(spark, base_dir).video_revenue_daily.schema
    start_asset_rollup(spark, source, schema, f"{run}/assets", f"{run}/checkpoint", file_glob).awaitTermination()
    return read_asset_rollup(spark, f"{run}/assets")
