"""Taking rows out of many stored tables at once: a label's assets when it leaves, or what failed loads may have stored.

The tables are stored in buckets of the keys that rows are removed by, so that files without such keys stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.operators.catalog import latest_asset_metadata
from rightsflow.operators.daily import SYNC_RE, current_load_jobs
from rightsflow.sources.keyed import remove_keys, store_by_key
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables
from rightsflow.streaming.common import new_run_folder

ASSET = ["cms_id", "asset_id"]
ASSET_TABLES = ["asset_snapshots", "claim_snapshots", "ads_lines", "subscription_lines", "other_statement_lines", "video_revenue_daily",
                "owner_revenue_daily"]
#: What a load job may have stored: tables by statement month, and tables by day with the name of that column.
MONTH_TABLES = ["ads_lines", "subscription_lines", "other_statement_lines", "statement_files"]
DAY_TABLES = {"video_revenue_daily": "day", "owner_revenue_daily": "day", "claim_snapshots": "snapshot_day", "device_views_daily": "day",
              "audience_daily": "day"}
DAILY_JOBS = ["estimated_ads", "estimated_speed"]
BUCKETS = 16


def assets_of_label(asset_snapshots: DataFrame, label: str) -> DataFrame:
    """The assets whose current record label is ``label``."""
    return latest_asset_metadata(asset_snapshots).where(F.col("label") == label).select(*ASSET)


def retract_assets(assets: DataFrame, paths: Mapping[str, str], buckets: int = BUCKETS) -> DataFrame:
    """Remove all rows of the given assets from tables stored by asset (name to path)."""
    assets = stage(assets, "withdrawn_assets")
    counts = [(name, *remove_keys(assets, path, ASSET, buckets)) for name, path in paths.items()]
    return assets.sparkSession.createDataFrame(counts, "table_name string, rows_removed long, rows_remaining long, assets_removed long")


def covered_periods(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tenant-months and the tenant-days that load jobs may have stored."""
    is_daily = F.col("job_type").isin(DAILY_JOBS)
    first, last = (F.try_to_date(F.regexp_extract("description", SYNC_RE, i), "yyyy-MM-dd") for i in (1, 2))
    days = jobs.where(is_daily).select("cms_id", first.alias("first"), last.alias("last")).where("first <= last")
    return (jobs.where(~is_daily).select("cms_id", F.col("month").alias("upload_month")).distinct(),
            days.select("cms_id", F.explode(F.sequence("first", "last")).alias("day")).distinct())


def undo_load_jobs(load_jobs: DataFrame, paths: Mapping[str, str], jobs_path: str, job_ids: Sequence[str] | None = None,
                   buckets: int = BUCKETS) -> DataFrame:
    """Remove what load jobs may have stored, by default all failed ones, and then the jobs themselves.

    ``paths`` names tables stored by tenant and month or day, ``jobs_path`` the job list stored by job.
    """
    current = current_load_jobs(load_jobs)
    undone = stage(current.where(F.col("status") == "failed" if job_ids is None else F.col("job_id").isin(list(job_ids))), "undone_jobs")
    months, days = (stage(p, "undone_periods") for p in covered_periods(undone))
    counts = []
    for name, path in paths.items():
        column = DAY_TABLES.get(name, "upload_month")
        keys = months if column == "upload_month" else days.withColumnRenamed("day", column)
        counts.append((name, *remove_keys(keys, path, ["cms_id", column], buckets)[:2]))
    remove_keys(undone, jobs_path, ["job_id"], buckets)
    return load_jobs.sparkSession.createDataFrame(counts, "table_name string, rows_removed long, rows_remaining long")


# --- jobs ------------------------------------------------------------------------------


def retract_assets_job(spark: SparkSession, base_dir: str, label: str = "Northlight Music") -> DataFrame:
    """Store the tables by asset and remove the assets of a label that leaves."""
    t = Tables(spark, base_dir)
    run = new_run_folder(spark, "tables/by_asset")
    for name in ASSET_TABLES:
        store_by_key(t.read(name), f"{run}/{name}", ASSET, BUCKETS)
    return retract_assets(assets_of_label(t.asset_snapshots, label), {name: f"{run}/{name}" for name in ASSET_TABLES})


def undo_load_jobs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the tables by tenant and period and undo all failed load jobs."""
    t = Tables(spark, base_dir)
    run = new_run_folder(spark, "tables/by_period")
    columns = {**dict.fromkeys(MONTH_TABLES, "upload_month"), **DAY_TABLES}
    for name, column in columns.items():
        store_by_key(t.read(name), f"{run}/{name}", ["cms_id", column], BUCKETS)
    store_by_key(t.load_jobs, f"{run}/load_jobs", ["job_id"], BUCKETS)
    return undo_load_jobs(t.load_jobs, {name: f"{run}/{name}" for name in columns}, f"{run}/load_jobs")


# --- reference SQL ---------------------------------------------------------------------

from rightsflow.operators.catalog import LATEST_ASSET_METADATA_SQL
from rightsflow.operators.daily import LATEST_LOAD_STATUS_SQL

RETRACT_ASSETS_SQL = f"WITH w AS (SELECT cms_id, asset_id FROM ({LATEST_ASSET_METADATA_SQL}) WHERE label = 'Northlight Music')\n" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(w.asset_id) AS rows_removed, count(*) - count(w.asset_id) AS rows_remaining,
  count(DISTINCT (w.cms_id, w.asset_id)) FILTER (WHERE w.asset_id IS NOT NULL) AS assets_removed FROM {name} t LEFT JOIN w USING (cms_id, asset_id)"""
    for name in ASSET_TABLES)

_RANGE = [f"try_strptime(regexp_extract(j.description, '{SYNC_RE}', {i}), '%Y-%m-%d')::DATE" for i in (1, 2)]
UNDO_LOAD_JOBS_SQL = f"""WITH f AS (SELECT DISTINCT job_id, updated_at, status FROM ({LATEST_LOAD_STATUS_SQL}) WHERE status = 'failed'),
j AS (SELECT DISTINCT j.cms_id, j.job_type, j.month, j.description FROM load_jobs j JOIN f USING (job_id, updated_at, status)),
m AS (SELECT DISTINCT cms_id, month AS upload_month FROM j WHERE job_type NOT IN ('estimated_ads', 'estimated_speed')),
r AS (SELECT cms_id, {_RANGE[0]} AS a, {_RANGE[1]} AS b FROM j WHERE job_type IN ('estimated_ads', 'estimated_speed'))
""" + "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS table_name, count(m.cms_id) AS rows_removed, count(*) - count(m.cms_id) AS rows_remaining FROM {n} t LEFT JOIN m USING (cms_id, upload_month)"
     for n in MONTH_TABLES]
    + [f"""SELECT '{n}', count(*) FILTER (WHERE hit), count(*) FILTER (WHERE NOT hit)
  FROM (SELECT EXISTS (SELECT 1 FROM r WHERE r.cms_id = t.cms_id AND t.{d} BETWEEN r.a AND r.b) AS hit FROM {n} t)""" for n, d in DAY_TABLES.items()])
