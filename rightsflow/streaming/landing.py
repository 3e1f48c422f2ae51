"""Batches of a stream, landed by period so that a later batch reads only the periods that it touches.

A batch lands in folders of its own within each period. A batch that runs again after a failure
replaces its folders instead of adding to them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rightsflow.sources.partitions import period_folders, replace_partitions


def touched_range(periods: DataFrame, period: str) -> Column:
    """A filter on the folders of ``period``: from the least to the greatest value in ``periods``."""
    least, greatest = periods.agg(F.min(period), F.max(period)).first()
    return F.col(f"{period}_period").between(F.lit(least), F.lit(greatest)) if least is not None else F.lit(False)


def land_batch(rows: DataFrame, batch_id: int, path: str, period: Sequence[str]) -> DataFrame:
    """Store the rows of a batch, and return all rows stored so far of the periods that it touches.

    Of ``period``, the last column limits the folders that are read. Its columns hold no nulls.
    """
    folders = period_folders(rows.schema, period)
    replace_partitions(rows.withColumns({**folders, "_batch": F.lit(int(batch_id))}), path, [*folders, "_batch"])
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    touched = stored.where(F.col("_batch") == int(batch_id)).select(*period).distinct()
    return stored.where(touched_range(touched, period[-1])).join(touched, list(period), "left_semi").select(*rows.columns)


def run_stream(spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint: str, apply: Callable[[DataFrame, int], None],
               file_glob: str | None = None, available_now: bool = True, max_files: int | None = None, fmt: str = "parquet"):
    """Start a stream over the files of a folder that hands each batch to ``apply``.

    A batch takes all files that wait, or up to ``max_files``. Every batch renews the periods that it touches, so
    a backlog cut into many batches renews the same periods many times.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    writer = reader.format(fmt).load(source_dir).writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
