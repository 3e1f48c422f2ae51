"""Tracing texts (ids, titles, names, codes) through all tables at once, by an index of their distinct values.

The index holds the distinct values of each stored file. A search lists the tables' files, indexes those that it has not
seen, and looks at distinct values only. Files that a reload replaced no longer count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.sources.partitions import read_periods
from rightsflow.sources.tables import Tables
from rightsflow.streaming.common import new_run_folder

TRACED_TABLES = ["ads_lines", "subscription_lines", "other_statement_lines", "video_revenue_daily", "owner_revenue_daily", "device_views_daily",
                 "audience_daily"]
TRACED_COLUMNS = ["video_id", "asset_id", "channel_id", "video_channel_id", "asset_title", "video_title", "artist", "label", "isrc", "upc",
                  "channel_name", "uploader", "claiming_asset_id", "title", "composition_title", "writers"]
INDEX = "file long, table_name string, column_name string, cms_id string, value string, rows long"
DEFAULT_TEXTS = ["ka", "rain", "Łódź", "Xk9dQ2vRmT4", "qz"]


def file_key(path: Column, size: Column, changed: Column) -> Column:
    """A number for one version of a file, however its path is written."""
    return F.xxhash64(F.regexp_replace(path, "%[0-9A-F]{2}|[^A-Za-z0-9]", ""), size, F.unix_micros(changed))


def stored_files(tables: Tables) -> DataFrame:
    """``table_name, path, file`` of the tables' files; their contents are not read."""
    out = None
    for name in TRACED_TABLES:
        files = tables.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(tables.path(name))
        part = files.select(F.lit(name).alias("table_name"), "path", file_key(F.col("path"), F.col("length"), F.col("modificationTime")).alias("file"))
        out = part if out is None else out.union(part)
    return out


def index_values(table: DataFrame, name: str) -> DataFrame:
    """The distinct values of a table's traced columns per file and tenant."""
    about = table.metadataColumn("_metadata")
    file = file_key(about["file_path"], about["file_size"], about["file_modification_time"])
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in TRACED_COLUMNS if c in table.columns])
    rows = table.select(file.alias("file"), F.lit(name).alias("table_name"), "cms_id", F.inline(values)).where("value is not null")
    return rows.groupBy("file", "table_name", "column_name", "cms_id", "value").agg(F.count(F.lit(1)).alias("rows"))


def update_index(tables: Tables, path: str) -> DataFrame:
    """Index the files that the index at ``path`` lacks; returns the index of all present files."""
    spark = tables.spark
    present = stored_files(tables)
    known = read_periods(spark, f"{path}/files", "file long")
    fresh: dict[str, list[str]] = {}
    for r in present.join(known, "file", "left_anti").collect():  # one name for each new file
        fresh.setdefault(r.table_name, []).append(r.path)
    for name, files in fresh.items():
        table = spark.read.schema(tables.read(name).schema).parquet(*files)
        index_values(table, name).write.mode("append").parquet(f"{path}/values")
        # Noted last: files of an index run that was cut short come again, and their values are then repeated, not added.
        present.where(F.col("table_name") == name).join(known, "file", "left_anti").select("file").write.mode("append").parquet(f"{path}/files")
    return read_periods(spark, f"{path}/values", INDEX).join(present, ["table_name", "file"], "left_semi").distinct()


def trace_texts(index: DataFrame, texts: Iterable[str]) -> DataFrame:
    """The distinct values that contain each text, whatever the case, with the number of rows that hold them."""
    texts = list(dict.fromkeys(texts))
    if not all(texts):
        raise ValueError("an empty text is in every value")
    found = F.filter(F.array(*map(F.lit, texts)), lambda text: F.contains(F.lower("value"), F.lower(text)))
    return (index.withColumn("text", F.explode(found)).groupBy("text", "table_name", "column_name", "cms_id", "value")
            .agg(F.sum("rows").alias("rows")))


def trace_texts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace_texts(update_index(Tables(spark, base_dir), new_run_folder(spark, "tables/value_index")), DEFAULT_TEXTS)
