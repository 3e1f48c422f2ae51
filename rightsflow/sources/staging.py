"""Staging an intermediate result once so a multi-step job reads it instead of recomputing it.

A load that aggregates rows and joins the totals back (playbacks per video-day, asset
revenue per video-day, channel totals) reads the same intermediate rows several times.
Spark re-runs the whole upstream plan for every reader unless the plans are identical,
which they stop being as soon as each reader prunes different columns. Staging writes
the rows once as Parquet in the cluster's shared folder and returns a DataFrame over
those files: every later step scans compact columnar files with pushdown and pruning,
and a lost executor re-reads the staged files rather than replaying the upstream plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rightsflow.streaming.common import new_run_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a fresh folder of the shared root and return it read back.

    The write runs at once (this is the one eager step of the calling job). The folder
    lives under ``spark.checkpoint.dir`` (else the warehouse folder) and is kept after
    the job, like checkpoint files; the cluster's retention policy for that folder
    applies.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, f"staged/{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)
