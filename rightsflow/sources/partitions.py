"""Idempotent writes of period partitions (tenant-month or tenant-day) of Parquet tables.

A load replaces whole periods: writing the same load twice gives the same table, and
periods the load does not touch keep their rows. A tenant's month has a folder of its own. Tenants
share the folders of a day, because a folder for each tenant's day would hold few rows and
their number would grow with tenants times days. Replacement uses
Spark's dynamic partition overwrite; retracting a period with no replacement rows uses
a static-partition ``INSERT OVERWRITE`` through a catalog table over the same folder,
so Spark itself removes the period's files.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rightsflow.sources.staging import stage
from rightsflow.streaming.common import new_run_folder

#: A day's tenants are dealt over so many folders. It must stay the same for a stored table.
TENANT_GROUPS = 4


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                       sort_cols: Sequence[str] = (), gathered: bool = False) -> None:
    """Write ``df`` to ``path``, replacing exactly the partitions that ``df`` contains.

    Rows are rebalanced on the partition columns so each period lands in few files;
    adaptive execution splits an oversized (skewed) period over several tasks rather
    than one. Sorting within files on ``sort_cols`` keeps Parquet min/max statistics
    tight for later filters. ``gathered`` says that each period's rows are in few tasks
    already, so they are written from there.
    """
    out = df if gathered else df.hint("rebalance", *partition_cols)
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def by_day(schema: T.StructType, period_cols: Sequence[str]) -> bool:
    """Whether periods are days, whose folders tenants share."""
    return isinstance(schema[period_cols[-1]].dataType, T.DateType)


def period_folders(schema: T.StructType, period_cols: Sequence[str]) -> dict[str, Column]:
    """The columns that name the folder of a row: copies of the period columns, or of a day and its tenants' group."""
    folders = {f"{c}_period": F.col(c).cast("string") for c in period_cols}
    if by_day(schema, period_cols):
        tenant = period_cols[0]
        folders[f"{tenant}_period"] = F.pmod(F.xxhash64(F.coalesce(tenant, F.lit(""))), F.lit(TENANT_GROUPS)).cast("string")
    return folders


def replace_periods(df: DataFrame, path: str, period_cols: Sequence[str], sort_cols: Sequence[str] = (),
                    periods: DataFrame | None = None, gathered: bool = False) -> DataFrame:
    """Replace the periods of ``df`` in the table at ``path`` and return the whole table read back.

    Folders are named by columns of their own, so the period columns themselves stay in
    the files with their types, nulls and empty texts. Null and empty values share a period.
    ``periods`` may list the periods of ``df`` where the caller knows them, which saves writing its rows twice.
    """
    folders = period_folders(df.schema, period_cols)
    rows = with_neighbours(df, path, period_cols, periods) if by_day(df.schema, period_cols) else df
    replace_partitions(rows.withColumns(folders), path, list(folders), sort_cols, gathered)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def with_neighbours(df: DataFrame, path: str, period_cols: Sequence[str], periods: DataFrame | None = None) -> DataFrame:
    """``df`` and the stored rows of other tenants in its folders, which are written again with it.

    Of the table only the range of days that are replaced is read. Its files are replaced after the last of them was read.
    """
    day = f"{period_cols[-1]}_period"
    stored = _stored(df.sparkSession, path, df.schema)
    if stored is None or day not in stored.columns:
        return df
    if periods is None:
        periods = df = stage(df, "replaced_periods")
    keys = {f"_{c}": F.coalesce(F.col(c).cast("string"), F.lit("")) for c in period_cols}
    places = {f"_{name}": F.coalesce(folder, F.lit("")) for name, folder in period_folders(df.schema, period_cols).items()}
    replaced = periods.select(*[v.alias(k) for k, v in (keys | places).items()]).distinct()
    least, greatest = periods.agg(F.min(period_cols[-1]), F.max(period_cols[-1])).first()
    near = stored.where(F.col(day).between(F.lit(least), F.lit(greatest)) | F.col(day).isNull()).select(*df.columns).withColumns(keys | places)
    others = near.join(replaced.select(*places).distinct(), list(places), "left_semi").join(replaced, list(keys), "left_anti")
    return df.unionByName(others.select(*df.columns))


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path`` with its folders' columns, if there is one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_periods(spark: SparkSession, path: str, schema: str | T.StructType, where: Column | None = None) -> DataFrame:
    """The table of periods at ``path``, empty if none was stored yet.

    ``where`` may filter on the folders' columns (``day_period`` and so on): other folders are not read.
    """
    schema = spark.createDataFrame([], schema).schema
    table = _stored(spark, path, schema)
    if table is None:
        return spark.createDataFrame([], schema)
    if where is None or table.columns == schema.names:  # an empty folder has no columns of its own
        return table.select(*schema.names)
    return table.where(where).select(*schema.names)


def rewrite_changed(corrected: DataFrame, changed: Column, path: str, period_cols: Sequence[str]) -> DataFrame:
    """Replace only those periods of the table at ``path`` that hold a ``changed`` row of ``corrected``.

    ``corrected`` holds all rows of its periods and is not read from ``path``. Its columns
    beyond the table's serve ``changed`` only. Returns the whole table read back.
    """
    spark = corrected.sparkSession
    columns = [c for c in spark.read.parquet(path).columns if c in corrected.columns]
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in period_cols]
    names = [f"_{c}" for c in period_cols]
    periods = corrected.where(changed).select(*keys).distinct()
    rows = corrected.select("*", *keys).join(periods, names, "left_semi")
    return replace_periods(rows.select(*columns), path, period_cols)


def land(df: DataFrame, name: str, period_cols: Sequence[str]) -> DataFrame:
    """Write ``df`` as a new table of periods under the shared root and return it read back."""
    return replace_periods(df, new_run_folder(df.sparkSession, f"tables/{name}"), period_cols)


def _literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def retract_partitions(spark: SparkSession, path: str, partition_cols: Sequence[str],
                       periods: Sequence[Mapping]) -> None:
    """Remove whole periods (one mapping of partition values each) from the table at ``path``."""
    if not periods:
        return
    schema = spark.read.parquet(path).schema
    data_cols = [f for f in schema.fields if f.name not in partition_cols]
    name = f"rf_retract_{uuid.uuid4().hex[:12]}"
    cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols_ddl}) USING parquet PARTITIONED BY "
              f"({', '.join(partition_cols)}) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for period in periods:
            spec = ", ".join(f"{c} = {_literal(period[c])}" for c in partition_cols)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {empty} WHERE false")
    finally:
        # The table is external: dropping it removes only the catalog entry.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
