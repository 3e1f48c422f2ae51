"""Where streaming jobs keep their state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from rightsflow.session import checkpoint_dir


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: ``spark.checkpoint.dir``, else the warehouse."""
    root = checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_rightsflow"
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def stream_source(spark: SparkSession, base_dir: str, table: str) -> tuple[str, str | None]:
    """Folder and file filter to stream a table from, whether it is one file or a folder of part files."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{table}.parquet")
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (place.toString(), None) if files.getFileStatus(place).isDirectory() else (base_dir, f"{table}.parquet")
