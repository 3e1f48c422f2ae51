"""Keep the daily revenue table current as deliveries arrive.

Each delivery restates its whole tenant-day, and the latest delivery (greatest
``received_at``, then ``delivery_id``) wins, including deliveries that arrive days late.
There is no watermark: a watermark would drop late restatements, which must instead
replace the day.

Per micro-batch (``foreachBatch``):

1. land the batch's rows by tenant-day;
2. take all landed rows of the tenant-days it touches (other days are not read), and of
   them each tenant-day's latest delivery: one delivery may be spread over many files and batches;
3. replace exactly those tenant-days in the sink.

A rerun of a batch after a failure writes the same partitions with the same rows, and
the stream's checkpoint records which input files were processed, so a restart neither
loses nor double counts a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.functions.versions import latest_deliveries
from rightsflow.sources.partitions import replace_periods
from rightsflow.streaming.landing import land_batch, run_stream

OUTPUT_COLUMNS = ["delivery_id", "cms_id", "day", "video_id", "asset_id", "country", "views", "monetized_playbacks",
                  "estimated_partner_revenue", "estimated_partner_red_revenue",
                  "estimated_partner_transaction_revenue"]


def apply_deliveries(batch: DataFrame, batch_id: int, sink: str, landed: str) -> None:
    """Land one batch of delivery rows and rebuild the tenant-days that it touches."""
    rows = latest_deliveries(land_batch(batch, batch_id, landed, ["cms_id", "day"]))
    out = rows.withColumn("asset_id", F.coalesce("asset_id", F.lit(""))).select(*OUTPUT_COLUMNS)
    replace_periods(out, sink, ["cms_id", "day"], ["video_id"])


def start_daily_revenue_stream(spark: SparkSession, source_dir: str, schema, sink: str, checkpoint: str,
                               file_glob: str | None = None, available_now: bool = True, max_files: int | None = None):
    """Start the stream from ``source_dir`` (Parquet files of delivery rows) into ``sink``."""
    landed = sink.rstrip("/") + "_landed"
    return run_stream(spark, source_dir, schema, checkpoint, lambda df, batch_id: apply_deliveries(df, batch_id, sink, landed), file_glob,
                      available_now, max_files)


def read_current(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*OUTPUT_COLUMNS)


def stream_daily_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the delivered daily revenue rows under ``base_dir`` into a fresh current table."""
    from rightsflow.sources.tables import Tables
    from rightsflow.streaming.common import new_run_folder, stream_source
    run = new_run_folder(spark, "stream_daily_revenue")
    schema = Tables(spark, base_dir).video_revenue_daily.schema
    source, file_glob = stream_source(spark, base_dir, "video_revenue_daily")
    query = start_daily_revenue_stream(spark, source, schema, f"{run}/current", f"{run}/checkpoint", file_glob=file_glob)
    query.awaitTermination()
    return read_current(spark, f"{run}/current")
