"""Stored daily facts, of which only tenant-days with a new delivery are rebuilt.

Beside the facts a log records which delivery built each tenant-day. A refresh compares it with
the deliveries that have arrived, loads the outdated tenant-days and replaces them; all others stay as
they are. The log is continued after the facts are written, so that a refresh that was cut short is done again.

Reports on estimates read the stored facts of their month and run no load.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.functions.versions import latest_rows
from rightsflow.operators.daily import in_month, month_bounds
from rightsflow.plans.daily import FACT_COLUMNS, MONEY_COLUMNS, load_daily_estimates
from rightsflow.sources.partitions import read_periods, replace_periods
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables
from rightsflow.streaming.common import new_run_folder, shared_root

TENANT_DAY = ["cms_id", "day"]
BUILT = "cms_id string, day date, delivery_id long, built_at timestamp"
FACT_TYPES = {"day": "date", "delivery_id": "long", "weight": "double", "views": "long", "monetized_playbacks": "long"}
FACTS = ", ".join(f"{c} {P.MONEY_SUM if c in MONEY_COLUMNS else FACT_TYPES.get(c, 'string')}" for c in FACT_COLUMNS)
DEFAULT_BUILT_AT = "2024-04-01T00:00:00Z"


@dataclass(frozen=True)
class DailySources:
    """The tables that the daily load reads."""

    revenue: DataFrame
    claims: DataFrame
    owner_revenue: DataFrame
    asset_snapshots: DataFrame
    video_snapshots: DataFrame
    device_views: DataFrame
    channel_labels: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> DailySources:
        return cls(tables.video_revenue_daily, tables.claim_snapshots, tables.owner_revenue_daily, tables.asset_snapshots,
                   tables.video_snapshots, tables.device_views_daily, tables.channel_labels)

    def in_month(self, month: int) -> DailySources:
        return self.each_day(lambda table: table.where(in_month("day", month)))

    def on_days(self, days: DataFrame) -> DailySources:
        return self.each_day(lambda table: table.join(days.select(*TENANT_DAY), TENANT_DAY, "left_semi"))

    def each_day(self, step) -> DailySources:
        return replace(self, revenue=step(self.revenue), owner_revenue=step(self.owner_revenue), device_views=step(self.device_views))

    def load(self) -> DataFrame:
        return load_daily_estimates(self.revenue, self.claims, self.owner_revenue, self.asset_snapshots, self.video_snapshots,
                                    self.device_views, self.channel_labels)


def deliveries(revenue: DataFrame) -> DataFrame:
    """Per delivery: when it was complete, its rows and their sums."""
    return revenue.groupBy(*TENANT_DAY, "delivery_id").agg(
        F.max("received_at").alias("delivered_at"), F.count(F.lit(1)).alias("input_rows"), P.sum_count("views").alias("views"),
        P.sum_money("estimated_partner_revenue").alias("revenue"))


def refresh_daily_facts(sources: DailySources, path: str) -> DataFrame:
    """Bring the facts under ``path`` up to date and tell for each tenant-day what was done.

    ``action`` is ``new``, ``replaced`` or ``kept``. Tenant-days with only reported totals have no delivery; they
    are built once.
    """
    spark = sources.revenue.sparkSession
    order = ["delivered_at", "delivery_id", "input_rows", "views", "revenue"]
    current = deliveries(sources.revenue).groupBy(*TENANT_DAY).agg(F.max(F.struct(*order)).alias("d")).select(*TENANT_DAY, "d.*").drop("delivered_at")
    only_totals = sources.owner_revenue.select(*TENANT_DAY).distinct().join(current, TENANT_DAY, "left_anti")
    built = latest_rows(read_periods(spark, f"{path}/built", BUILT), TENANT_DAY, ["built_at"]).select(
        *TENANT_DAY, F.col("delivery_id").alias("stored_delivery_id"), F.lit(True).alias("is_built"))
    action = (F.when(F.col("is_built") & F.col("stored_delivery_id").eqNullSafe(F.col("delivery_id")), "kept")
              .when(F.col("stored_delivery_id").isNull(), "new").otherwise("replaced"))
    days = stage(current.unionByName(only_totals, allowMissingColumns=True).join(built, TENANT_DAY, "left").withColumn("action", action), "daily_refresh")
    outdated = days.where("action <> 'kept'")
    if not outdated.isEmpty():
        replace_periods(sources.on_days(outdated).load(), f"{path}/facts", TENANT_DAY, periods=outdated)
        outdated.select(*TENANT_DAY, "delivery_id", F.current_timestamp().alias("built_at")).coalesce(1).write.mode("append").parquet(f"{path}/built")
    return days.where("delivery_id is not null").select(*TENANT_DAY, "stored_delivery_id", "delivery_id", "action", "input_rows", "views", "revenue")


def read_daily_facts(spark: SparkSession, path: str, month: int | None = None) -> DataFrame:
    """The facts stored under ``path``; of one month, only its folders are read."""
    if month is None:
        return read_periods(spark, f"{path}/facts", FACTS)
    return read_periods(spark, f"{path}/facts", FACTS, F.col("day_period").between(*map(F.lit, month_bounds(month))))


def month_facts(spark: SparkSession, base_dir: str, month: int) -> DataFrame:
    """The stored facts of a month of the warehouse, brought up to date first.

    All reports of a Spark application share one store, so that the first of them loads the month.
    """
    place = hashlib.sha256(base_dir.encode()).hexdigest()[:16]
    path = f"{shared_root(spark)}/daily_facts/{spark.sparkContext.applicationId}/{place}"
    refresh_daily_facts(DailySources.of(Tables(spark, base_dir)).in_month(month), path)
    return read_daily_facts(spark, path, month)


def refresh_daily_facts_job(spark: SparkSession, base_dir: str, built_at: str = DEFAULT_BUILT_AT) -> DataFrame:
    """Store the facts as of ``built_at``, then bring them up to date with all later deliveries."""
    sources = DailySources.of(Tables(spark, base_dir))
    path = new_run_folder(spark, "tables/daily_facts")
    early = deliveries(sources.revenue).where(F.col("delivered_at") < F.lit(built_at).cast("timestamp"))
    by_then = sources.revenue.join(early, [*TENANT_DAY, "delivery_id"], "left_semi")
    refresh_daily_facts(replace(sources, revenue=by_then), path)
    return refresh_daily_facts(sources, path)


REFRESH_DAILY_FACTS_SQL = """WITH d AS (SELECT cms_id, day, delivery_id, max(received_at) AS arrived, count(*) AS n, sum(views) AS v, sum(estimated_partner_revenue) AS r
  FROM video_revenue_daily GROUP BY ALL),
c AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY cms_id, day ORDER BY arrived DESC, delivery_id DESC) = 1),
s AS (SELECT * FROM d WHERE arrived < TIMESTAMPTZ '2024-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY cms_id, day ORDER BY arrived DESC, delivery_id DESC) = 1)
SELECT c.cms_id, c.day, s.delivery_id AS stored_delivery_id, c.delivery_id,
  CASE WHEN s.delivery_id IS NULL THEN 'new' WHEN s.delivery_id <> c.delivery_id THEN 'replaced' ELSE 'kept' END AS action,
  c.n AS input_rows, CAST(c.v AS bigint) AS views, CAST(c.r AS decimal(28,10)) AS revenue
FROM c LEFT JOIN s USING (cms_id, day)"""
