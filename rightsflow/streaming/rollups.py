"""Keep the daily summary rollup of ads statement lines current as lines stream in.

Sums add up, so each batch is summed first and only its sums are kept, by statement period
``(cms_id, upload_month)``. The rollup of the periods that a batch touches is the sum of their
batches. A batch that runs again replaces its own sums instead of adding to them, and the stream's
checkpoint lets a restarted job go on after the last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rightsflow.functions import parse as P
from rightsflow.operators.reports import rollup_daily_summary
from rightsflow.sources.partitions import replace_partitions
from rightsflow.streaming.landing import land_batch, run_stream

PERIOD = ["cms_id", "upload_month"]


def apply_lines(batch: DataFrame, batch_id: int, staged: str, rollup: str) -> None:
    """Store the sums of one batch of lines and renew the rollup of the periods it touches."""
    sums = land_batch(rollup_daily_summary(batch), batch_id, staged, PERIOD)
    total = sums.groupBy(*PERIOD, "day", "report_type").agg(
        P.sum_count("rows").alias("rows"), P.sum_count("views").alias("views"),
        P.sum_money("yt_revenue").alias("yt_revenue"), P.sum_money("partner_revenue").alias("partner_revenue"))
    replace_partitions(total, rollup, PERIOD, ["day"])


def start_rollup_stream(spark: SparkSession, source_dir: str, schema, staged: str, rollup: str, checkpoint: str,
                        file_glob: str | None = None, available_now: bool = True):
    """Start the rollup stream over Parquet files of ads lines in ``source_dir``."""
    return run_stream(spark, source_dir, schema, checkpoint, lambda df, batch_id: apply_lines(df, batch_id, staged, rollup), file_glob,
                      available_now)


def read_rollup(spark: SparkSession, rollup: str) -> DataFrame:
    cols = ["cms_id", "upload_month", "day", "report_type", "rows", "views", "yt_revenue", "partner_revenue"]
    return spark.read.parquet(rollup).select(*cols)


def stream_rollups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the ads statement lines under ``base_dir`` into a fresh daily summary rollup."""
    from rightsflow.sources.tables import STATEMENT_SCHEMAS
    from rightsflow.streaming.common import new_run_folder, stream_source
    run = new_run_folder(spark, "stream_rollups")
    source, file_glob = stream_source(spark, base_dir, "ads_lines")
    query = start_rollup_stream(spark, source, STATEMENT_SCHEMAS["ads_lines"], f"{run}/staged", f"{run}/rollup",
                                f"{run}/checkpoint", file_glob=file_glob)
    query.awaitTermination()
    return read_rollup(spark, f"{run}/rollup")
