"""Sinks and ad-hoc access: frozen settlement lines and tenant-scoped SQL.

Frozen settlement lines are append-only and partitioned by ``settlement_id``, so one
recipient's statement reads a single partition. Tenant-scoped SQL registers each table
as a temporary view already filtered to the tenant (a semi join on ``cms_id``, pushed
to the scan), and refuses queries whose resolved plan has any other source.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.streaming.common import new_run_folder

SETTLEMENT_COLUMNS = {
    "settlement_id": "string", "period": "string", "recipient_id": "string", "channel_id": "string",
    "isrc": "string", "asset_id": "string", "track_title": "string", "artist": "string", "track_type": "string",
    "creator_name": "string", "views": "bigint", "share_pct": "double", "exchange_rate": "double",
    "gross_revenue_usd": P.MONEY, "net_revenue_usd": P.MONEY, "net_revenue_idr": P.MONEY_SUM,
}
SETTLEMENT_DEFAULTS = {"track_title": "Unknown", "artist": "Unknown", "track_type": "Original"}


def conform_settlement_lines(lines: DataFrame) -> DataFrame:
    """Caller-computed payout lines with defaults: title and artist ``Unknown``, type
    ``Original``, numbers 0. No share or currency arithmetic happens here."""
    cols = []
    for name, dtype in SETTLEMENT_COLUMNS.items():
        src = F.col(name) if name in lines.columns else F.lit(None)
        if name in SETTLEMENT_DEFAULTS:
            val = F.coalesce(P.nonblank(src), F.lit(SETTLEMENT_DEFAULTS[name]))
        elif dtype == "string":
            val = P.text(src)
        else:
            val = F.coalesce(src.cast(dtype), F.lit(0).cast(dtype))
        cols.append(val.cast(dtype).alias(name))
    return lines.select(*cols)


def freeze_settlement(lines: DataFrame, path: str) -> None:
    """Append payout lines to the frozen settlement table at ``path``."""
    (conform_settlement_lines(lines).hint("rebalance", "settlement_id")
     .write.mode("append").partitionBy("settlement_id").parquet(path))


def settlement_statement(frozen: DataFrame, settlement_id, recipient_id) -> DataFrame:
    """One recipient's frozen lines of a settlement, by net local-currency revenue descending.

    ``settlement_id`` and ``recipient_id`` are values or one-row DataFrames of them.
    """
    rows = frozen
    for col, val in (("settlement_id", settlement_id), ("recipient_id", recipient_id)):
        if isinstance(val, DataFrame):
            rows = rows.join(val.select(col).distinct(), col, "left_semi")
        else:
            rows = rows.where(F.col(col) == val)
    return rows.orderBy(F.col("net_revenue_idr").desc(), "isrc", "asset_id", "channel_id")


def archived_payouts(files: DataFrame) -> DataFrame:
    """The payout lines of archived payout files."""
    fields = {"settlement_id": "string", "period": "string", "recipient_id": "string", "channel_id": "string", "track_title": "string",
              "track_artist": "string", "isrc": "string", "upc": "string", "track_type": "string", "views": "bigint", "share_pct": "double",
              "exchange_rate": "double", "gross_revenue_usd": P.MONEY, "net_revenue_usd": P.MONEY, "net_revenue_local": P.MONEY_SUM}
    lines = F.from_json("content", f"array<struct<{', '.join(f'{c}: {t}' for c, t in fields.items())}>>")
    return (files.where("file_type = 'payouts'").select(F.inline(lines))
            .withColumnsRenamed({"track_artist": "artist", "net_revenue_local": "net_revenue_idr"}))


def tenant_views(tables: Mapping[str, DataFrame], cms_id) -> None:
    """Register each table as a temporary view holding only the tenant's rows."""
    for name, df in tables.items():
        if isinstance(cms_id, DataFrame):
            scoped = df.join(cms_id.select("cms_id").distinct(), "cms_id", "left_semi")
        else:
            scoped = df.where(F.col("cms_id") == cms_id)
        scoped.createOrReplaceTempView(name)


#: What a query may read besides the tenant's views: rows that it spells out itself, and its own subqueries.
OWN_ROWS = {"OneRowRelation", "LocalRelation", "Range", "CTERelationRef"}
JVM_CALL = re.compile(r"\b(java_method|reflect|try_reflect)\(")


def reject_other_sources(spark: SparkSession, query: str, views: Collection[str]) -> None:
    """Refuse a query that reads anything but ``views``, changes anything or calls into the JVM.

    Spark resolves the query without running it. Every source in the resolved plan must then stand behind one of the
    views: files read by path and tables of the catalog do not.
    """
    state = spark._jsparkSession.sessionState()
    to_check = [state.analyzer().execute(state.sqlParser().parsePlan(query))]
    while to_check:
        node = to_check.pop()
        kind = node.getClass().getSimpleName()
        if kind == "View" and node.desc().identifier().table() in views:
            continue
        children = [node.children().apply(i) for i in range(node.children().size())]
        children += [node.subqueries().apply(i) for i in range(node.subqueries().size())]
        if (not children and kind not in OWN_ROWS) or "Command" in kind or kind.startswith("Insert") or JVM_CALL.search(node.simpleString(10_000)):
            raise PermissionError(f"the query may only read {', '.join(sorted(views))}; it has {kind}")
        to_check += children


def warehouse_sql(spark: SparkSession, tables: Mapping[str, DataFrame], cms_id, query: str, fmt: str = "json") -> DataFrame:
    """Run ad-hoc Spark SQL over one tenant's tables; each row comes as ``json`` or ``csv`` text in ``row``."""
    if fmt not in ("json", "csv"):
        raise ValueError("fmt must be 'json' or 'csv'")
    tenant_views(tables, cms_id)
    reject_other_sources(spark, query, tables.keys())
    rows = spark.sql(query)
    whole = F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in rows.columns])
    return rows.select((F.to_json(whole, {"ignoreNullFields": "false"}) if fmt == "json" else F.to_csv(whole)).alias("row"))


# The ad-hoc question asked by default: one tenant's lines and partner revenue per report type.
DEFAULT_WAREHOUSE_QUERY = """
SELECT 'ads' AS source, report_type, count(*) AS rows,
       coalesce(sum(try_cast(partner_rev_total AS decimal(18,10))), 0) AS partner_revenue
FROM ads_lines GROUP BY report_type
UNION ALL
SELECT 'subscription', report_type, count(*), coalesce(sum(try_cast(partner_rev_total AS decimal(18,10))), 0)
FROM subscription_lines GROUP BY report_type
UNION ALL
SELECT 'daily', 'estimated', count(*), coalesce(sum(estimated_partner_revenue), 0) FROM video_revenue_daily
"""


def warehouse_sql_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from rightsflow.operators.corrections import busiest_tenant
    from rightsflow.sources.tables import Tables
    t = Tables(spark, base_dir)
    tables = {n: t.read(n) for n in ("ads_lines", "subscription_lines", "video_revenue_daily")}
    return warehouse_sql(spark, tables, busiest_tenant(tables["ads_lines"]), DEFAULT_WAREHOUSE_QUERY)


def frozen_payouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archived payouts frozen into a new settlement table and read back."""
    from rightsflow.sources.tables import Tables
    path = new_run_folder(spark, "settlements")
    freeze_settlement(archived_payouts(Tables(spark, base_dir).statement_files), path)
    return spark.read.parquet(path).select(*SETTLEMENT_COLUMNS)


def settlement_statement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The statement of the recipient with the most lines in one settlement (ties: the smallest ids)."""
    frozen = frozen_payouts(spark, base_dir)
    top = (frozen.groupBy("settlement_id", "recipient_id").count()
           .orderBy(F.col("count").desc(), "settlement_id", "recipient_id").limit(1))
    return settlement_statement(frozen, top.select("settlement_id"), top.select("recipient_id"))
