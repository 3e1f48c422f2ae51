"""Daily estimated revenue: current deliveries, totals, channel residuals, audits, jobs.

Daily revenue arrives as deliveries; a later delivery of a tenant-day restates the
whole day. Every report here first keeps each tenant-day's latest delivery with a
semi join against a one-row-per-tenant-day table (see ``latest_deliveries``), so a
restated day is never double counted and no window sorts a whole hot day in one task.

Per-key totals that must sit beside each row (a video-day's playbacks, say) are
computed as an aggregation joined back on the key rather than a window over the key:
the aggregation combines map-side, and adaptive execution can split a skewed join
partition, which it cannot do for a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.functions.versions import latest_deliveries, latest_rows
from rightsflow.sources.partitions import replace_periods, rewrite_changed
from rightsflow.sources.tables import Tables
from rightsflow.streaming.common import new_run_folder

DEFAULT_DAY = "2024-03-15"
DEFAULT_MONTH = 202403
UNCLAIMED_VIDEO = "UNCLAIMED_VIDEO"
COMPONENTS = {
    "total": "estimated_partner_revenue",
    "ad": "estimated_partner_ad_revenue",
    "red": "estimated_partner_red_revenue",
    "transaction": "estimated_partner_transaction_revenue",
}
# Load job states from least to most final; a later state wins a tie on update time.
STATUS_ORDER = ["pending", "checking", "processing", "failed", "completed"]


def _day(d) -> Column:
    return F.to_date(F.lit(str(d)))


def month_bounds(month: int) -> tuple[dt.date, dt.date]:
    y, m = divmod(int(month), 100)
    first = dt.date(y, m, 1)
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def in_month(col: str, month: int) -> Column:
    first, last = month_bounds(month)
    return F.col(col).between(_day(first), _day(last))


def current_daily_revenue(revenue: DataFrame) -> DataFrame:
    """Per tenant, day and video over each tenant-day's latest delivery: rows, views, revenue."""
    rows = latest_deliveries(revenue)
    return rows.groupBy("cms_id", "day", "video_id").agg(
        F.count(F.lit(1)).alias("rows"), P.sum_count("views").alias("views"),
        P.sum_count("monetized_playbacks").alias("monetized_playbacks"),
        P.sum_money("estimated_partner_revenue").alias("revenue"),
        P.sum_money("estimated_partner_red_revenue").alias("red"))


def rounded_quotient(a: Column, b: Column) -> Column:
    """``a / b`` for whole numbers (``b`` above 0), rounded once, half away from zero."""
    size = F.call_function("div", F.abs(a).cast("decimal(38,0)") * 2 + b, b.cast("decimal(38,0)") * 2)
    return F.when(a < 0, -size).otherwise(size)


def with_rescaled_views(rows: DataFrame, device_views: DataFrame) -> DataFrame:
    """``rows`` (current delivery rows) with ``views`` spread from the device report.

    With ``V`` device views, ``S`` the video-day's playbacks and ``n`` its rows:
    ``round(playbacks × V / S)`` when ``V > 0`` and ``S > 0``; ``round(V / n)`` when only
    ``V > 0``; else the row's own views (its playbacks when views are 0). Rounding is
    half away from zero.
    """
    key = ["cms_id", "day", "video_id"]
    device = device_views.groupBy(*key).agg(P.sum_count("views").alias("_v"))
    per_video = rows.groupBy(*key).agg(P.sum_count("monetized_playbacks").alias("_s"), F.count(F.lit(1)).alias("_n"))
    j = rows.join(per_video, key, "left").join(device, key, "left")
    v = F.coalesce(F.col("_v"), F.lit(0))
    s = F.col("_s")
    mp = F.col("monetized_playbacks")
    own = F.when(F.col("views") == 0, mp).otherwise(F.col("views"))
    by_playbacks = rounded_quotient(mp.cast("decimal(19,0)") * v.cast("decimal(18,0)"), s)
    even = rounded_quotient(v, F.col("_n"))
    views = (F.when((v > 0) & (s > 0), by_playbacks).when(v > 0, even).otherwise(own)).cast("bigint")
    return j.withColumn("views", views).drop("_v", "_s", "_n")


def rescale_views(revenue: DataFrame, device_views: DataFrame) -> DataFrame:
    """Each current revenue row with its views spread from the device report (see above)."""
    out = with_rescaled_views(latest_deliveries(revenue), device_views)
    return out.select("delivery_id", "cms_id", "day", "video_id", "country", "monetized_playbacks", "views")


def _video_component_sums(revenue: DataFrame, key, current: bool = False) -> DataFrame:
    rows = revenue if current else latest_deliveries(revenue)
    return rows.groupBy(*key).agg(*[P.sum_money(c).alias(f"v_{k}") for k, c in COMPONENTS.items()])


def _channel_totals(owner_revenue: DataFrame, level: str = "channel") -> DataFrame:
    cols = {"total": "total_revenue", "ad": "ad_revenue", "red": "red_revenue", "transaction": "transaction_revenue"}
    return (owner_revenue.where(F.col("report_level") == level)
            .groupBy("cms_id", "day", "channel_id")
            .agg(*[P.sum_money(c).alias(f"c_{k}") for k, c in cols.items()]))


def channel_residuals(owner_revenue: DataFrame, revenue: DataFrame, threshold: float = 0.01,
                      current: bool = False) -> DataFrame:
    """Signed gap per channel-day between the reported channel total and its videos' sum.

    Emitted when the total gap exceeds ``threshold``; rows look like channel-level
    revenue lines (country ``ZZ``, no video or asset). ``current`` says ``revenue``
    already holds only each tenant-day's latest delivery.
    """
    key = ["cms_id", "day", "channel_id"]
    j = _channel_totals(owner_revenue).join(_video_component_sums(revenue, key, current), key, "left")
    res = {k: (F.col(f"c_{k}") - F.coalesce(F.col(f"v_{k}"), F.lit(0))).cast(P.MONEY_SUM) for k in COMPONENTS}
    return (j.select(*key, *[v.alias(f"{k}_revenue") for k, v in res.items()])
            .where(F.abs("total_revenue") > F.lit(threshold))
            .select(*key, F.lit("ZZ").alias("country"), F.lit("").alias("video_id"), F.lit("").alias("asset_id"),
                    F.lit("Channel Non-Video").alias("asset_type"), F.lit("Channel Adjustment").alias("claim_origin"),
                    "total_revenue", "ad_revenue", "red_revenue", "transaction_revenue"))


def channel_remainders(owner_revenue: DataFrame, revenue: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Non-negative leftover of each channel-day total after its videos, per component."""
    key = ["cms_id", "day", "channel_id"]
    j = _channel_totals(owner_revenue).join(_video_component_sums(revenue, key), key, "left")
    rem = {k: F.greatest(F.col(f"c_{k}") - F.coalesce(F.col(f"v_{k}"), F.lit(0)), F.lit(0)).cast(P.MONEY_SUM)
           for k in ("ad", "red", "transaction")}
    out = j.select(*key, *[v.alias(f"{k}_revenue") for k, v in rem.items()])
    out = out.withColumn("total_revenue",
                         (F.col("ad_revenue") + F.col("red_revenue") + F.col("transaction_revenue")).cast(P.MONEY_SUM))
    return (out.where(F.col("total_revenue") > F.lit(threshold))
            .select(*key, F.lit("ZZ").alias("country"), F.lit("").alias("video_id"), F.lit("").alias("asset_id"),
                    "ad_revenue", "red_revenue", "transaction_revenue", "total_revenue"))


def audit_revenue(revenue: DataFrame, owner_revenue: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Per tenant-day: attributed revenue against a baseline, flagging gaps above a cent.

    Baseline: the asset report's total when positive, else the non-premium video revenue.
    """
    rows = latest_deliveries(revenue)
    ours = rows.groupBy("cms_id", "day").agg(
        P.sum_money("estimated_partner_revenue").alias("attributed"),
        P.sum_money(F.col("estimated_partner_revenue") - F.col("estimated_partner_red_revenue")).alias("_non_red"))
    assets = (owner_revenue.where(F.col("report_level") == "asset").groupBy("cms_id", "day")
              .agg(P.sum_money("total_revenue").alias("_asset_total")))
    j = ours.join(assets, ["cms_id", "day"], "left")
    baseline = F.when(F.col("_asset_total") > 0, F.col("_asset_total")).otherwise(F.col("_non_red")).cast(P.MONEY_SUM)
    j = j.withColumn("baseline", baseline).withColumn("gap", (F.col("attributed") - F.col("baseline")).cast(P.MONEY_SUM))
    pct = F.when(F.col("baseline") == 0, F.lit(0.0)).otherwise(
        F.col("gap").cast("double") * 100.0 / F.col("baseline").cast("double"))
    return j.select("cms_id", "day", "attributed", "baseline", "gap", pct.alias("gap_pct"),
                    (F.abs("gap") > F.lit(threshold)).alias("warn"))


def daily_load_metrics(revenue: DataFrame) -> DataFrame:
    """Counts and sums describing each tenant-day's current load."""
    rows = latest_deliveries(revenue)
    zero = F.lit(0)
    has_ads = ((F.coalesce("estimated_partner_ad_auction_revenue", zero) != 0)
               | (F.coalesce("estimated_partner_ad_reserved_revenue", zero) != 0))
    return rows.groupBy("cms_id", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(has_ads).alias("rows_with_ads"),
        F.count_if(F.col("estimated_partner_red_revenue") != 0).alias("rows_with_red"),
        P.sum_money(F.col("estimated_partner_revenue") - F.col("estimated_partner_red_revenue")).alias("non_red"),
        P.sum_money("estimated_partner_red_revenue").alias("red"))


def raw_video_totals(revenue: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Views and revenue components per video for one day, before attribution."""
    rows = latest_deliveries(revenue.where(F.col("day") == _day(day)))
    return rows.groupBy("cms_id", "video_id").agg(
        P.sum_count("views").alias("views"),
        *[P.sum_money(c).alias(f"{k}_revenue") for k, c in COMPONENTS.items()],
        P.sum_money("estimated_youtube_ad_revenue").alias("youtube_ad_revenue"))


def rollup_asset_daily(revenue: DataFrame) -> DataFrame:
    """Daily rows, views and partner revenue per asset; rows without a real asset excluded."""
    rows = latest_deliveries(revenue).where(
        P.nonempty("asset_id").isNotNull() & (F.col("asset_id") != UNCLAIMED_VIDEO))
    return rows.groupBy("cms_id", "day", "asset_id").agg(
        F.count(F.lit(1)).alias("rows"), P.sum_count("views").alias("views"),
        P.sum_money("estimated_partner_revenue").alias("partner_revenue"))


def restatement_changes(revenue: DataFrame) -> DataFrame:
    """Tenant-days delivered more than once, with the change from the first to the latest delivery."""
    per_delivery = revenue.groupBy("cms_id", "day", "delivery_id", "received_at").agg(
        P.sum_money("estimated_partner_revenue").alias("rev"), P.sum_count("views").alias("views"))
    first = F.min(F.struct("received_at", "delivery_id", "rev", "views"))
    latest = F.max(F.struct("received_at", "delivery_id", "rev", "views"))
    days = per_delivery.groupBy("cms_id", "day").agg(
        F.count(F.lit(1)).alias("deliveries"), first.alias("_f"), latest.alias("_l"))
    return days.where(F.col("deliveries") >= 2).select(
        "cms_id", "day", "deliveries", F.col("_f.rev").alias("first_revenue"), F.col("_l.rev").alias("latest_revenue"),
        (F.col("_l.rev") - F.col("_f.rev")).cast(P.MONEY_SUM).alias("revenue_change"),
        (F.col("_l.views") - F.col("_f.views")).alias("view_change"))


def revenue_composition(revenue: DataFrame, owner_revenue: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Daily revenue split into ads, premium, transactions and other, plus the channel bonus.

    The bonus is what the channel reports beyond the sum of its video rows (0 when the
    tenant-day has no channel rows); days with only channel rows are not listed.
    """
    rows = latest_deliveries(revenue.where(in_month("day", month)))
    v = rows.groupBy("cms_id", "day").agg(
        P.sum_money("estimated_partner_revenue").alias("_total"),
        P.sum_money("estimated_partner_ad_revenue").alias("ads"),
        P.sum_money("estimated_partner_red_revenue").alias("premium"),
        P.sum_money("estimated_partner_transaction_revenue").alias("transactions"),
        P.sum_money(F.when(F.col("creator_content_type") == "shorts", F.col("estimated_partner_revenue"))).alias("shorts"))
    ch = (owner_revenue.where((F.col("report_level") == "channel") & in_month("day", month))
          .groupBy("cms_id", "day").agg(P.sum_money("total_revenue").alias("_channel")))
    j = v.join(ch, ["cms_id", "day"], "left")
    return j.select(
        "cms_id", "day", "ads", "premium", "transactions",
        (F.col("_total") - F.col("ads") - F.col("premium") - F.col("transactions")).cast(P.MONEY_SUM).alias("other"),
        "shorts",
        F.when(F.col("_channel").isNull(), F.lit(0)).otherwise(F.col("_channel") - F.col("_total"))
        .cast(P.MONEY_SUM).alias("channel_bonus"))


def asset_videos(revenue: DataFrame, asset_id: str | None = None, month: int = DEFAULT_MONTH) -> DataFrame:
    """One asset's videos with views and partner revenue for a month.

    Rows are each tenant-day's latest delivery in the month. The default asset is the
    one with the most such rows (ties: the smallest id), so the report is never empty
    when the month has any asset rows.
    """
    rows = latest_deliveries_within(revenue, revenue.where(in_month("day", month)))
    if asset_id is None:
        top = (rows.where(P.nonempty("asset_id").isNotNull()).groupBy("asset_id").count()
               .orderBy(F.col("count").desc(), "asset_id").limit(1).select("asset_id"))
        rows = rows.join(F.broadcast(top), "asset_id", "left_semi")
    else:
        rows = rows.where(F.col("asset_id") == asset_id)
    return rows.groupBy("cms_id", "video_id").agg(
        P.sum_count("views").alias("views"), P.sum_money("estimated_partner_revenue").alias("partner_revenue"))


def latest_deliveries_within(revenue: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (a filtered part of ``revenue``) restricted to each tenant-day's latest delivery."""
    from rightsflow.functions.versions import latest_delivery_keys
    return rows.join(latest_delivery_keys(revenue), ["cms_id", "day", "delivery_id"], "left_semi")


def compare_to_source(revenue: DataFrame, owner_revenue: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Our per channel-day component totals against the channel report, within a tolerance."""
    key = ["cms_id", "day", "channel_id"]
    ours = _video_component_sums(revenue, key)
    source = _channel_totals(owner_revenue)
    j = ours.join(source, key, "inner")
    # One output row per component, unpivoted within each joined row (one pass over the join).
    parts = F.array(*[F.struct(F.lit(k).alias("component"), F.col(f"v_{k}").alias("ours"),
                               F.col(f"c_{k}").alias("source")) for k in COMPONENTS])
    out = j.select(*key, F.inline(parts))
    return out.withColumn("gap", (F.col("ours") - F.col("source")).cast(P.MONEY_SUM)) \
              .withColumn("match", F.abs("gap") < F.lit(tolerance))


def apply_retention(revenue: DataFrame, as_of="2027-03-01", years: int = 3) -> DataFrame:
    """Daily rows younger than ``years`` relative to ``as_of``; older rows are dropped."""
    return revenue.where(F.add_months(F.col("day"), 12 * years) > _day(as_of))


def repair_asset_mappings(revenue: DataFrame, video_snapshots: DataFrame, start="2024-01-01",
                          end="2024-06-30") -> DataFrame:
    """Give rows that name a video but no asset the video's latest catalog asset.

    Without one the row gets ``UNCLAIMED_VIDEO`` (origin ``Unclaimed``); a found asset is
    marked ``METADATA_MATCH``; rows that had an asset keep it with origin ''.
    """
    rows = revenue.where(F.col("day").between(_day(start), _day(end)))
    catalog = (video_snapshots.where(P.nonempty("asset_id").isNotNull())
               .groupBy("cms_id", "video_id")
               .agg(F.max(F.struct("snapshot_day", "asset_id")).getField("asset_id").alias("_catalog_asset")))
    needs = P.nonempty("asset_id").isNull() & P.nonempty("video_id").isNotNull()
    keyed = rows.withColumn("_vkey", P.spread_key(F.when(needs, F.col("video_id")), "video_id", "country", "day"))
    j = keyed.join(catalog.withColumnRenamed("video_id", "_vkey"), ["cms_id", "_vkey"], "left")
    asset = (F.when(~needs, P.text("asset_id"))
             .when(F.col("_catalog_asset").isNotNull(), F.col("_catalog_asset"))
             .otherwise(F.lit(UNCLAIMED_VIDEO)))
    origin = (F.when(~needs, F.lit(""))
              .when(F.col("_catalog_asset").isNotNull(), F.lit("METADATA_MATCH"))
              .otherwise(F.lit("Unclaimed")))
    return j.select("delivery_id", "cms_id", "day", "video_id", "country", asset.alias("asset_id"),
                    origin.alias("claim_origin"), "estimated_partner_revenue")


# --- load jobs -------------------------------------------------------------------------


def _status_rank(c="status") -> Column:
    return F.coalesce(F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.col(c)), F.lit(0))


def current_load_jobs(load_jobs: DataFrame) -> DataFrame:
    """The current version of each job: latest update, then most final status, then longest log."""
    rows = load_jobs.withColumn("_rank", _status_rank()).withColumn("_loglen", F.length("detail_logs"))
    cols = ["cms_id", "job_type", "status", "month", "updated_at", "error_message", "rows_processed", "description"]
    return latest_rows(rows, ["job_id"], ["updated_at", "_rank", "_loglen", "detail_logs"], cols)


def latest_load_status(load_jobs: DataFrame) -> DataFrame:
    """Current state of each job."""
    return current_load_jobs(load_jobs).select("job_id", "cms_id", "job_type", "status", "month", "updated_at", "error_message", "rows_processed")


def job_failure_report(load_jobs: DataFrame) -> DataFrame:
    """Per tenant, job type and month: jobs currently failed or unfinished, with the latest error."""
    cur = latest_load_status(load_jobs).where(F.col("status") != "completed")
    failed = F.col("status") == "failed"
    last = F.max(F.when(failed, F.struct("updated_at", "job_id", "error_message")))
    return cur.groupBy("cms_id", "job_type", "month").agg(
        F.count_if(failed).alias("failed"),
        F.count_if(F.col("status").isin("pending", "checking", "processing")).alias("unfinished"),
        last.alias("_last")).select(
        "cms_id", "job_type", "month", "failed", "unfinished",
        F.coalesce(F.col("_last.error_message"), F.lit("")).alias("last_error"))


SYNC_RE = r"^Sync range: (\d{4}-\d{2}-\d{2}) to (\d{4}-\d{2}-\d{2})$"


def load_coverage(revenue: DataFrame, load_jobs: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Per day of a month: revenue beside the status of the latest one-day load job.

    A day with revenue counts as ``completed`` whatever its job says; a day with only a
    job shows the job's status; ``missing`` marks a day with no job.
    """
    d1 = F.regexp_extract("description", SYNC_RE, 1)
    d2 = F.regexp_extract("description", SYNC_RE, 2)
    jobs = (load_jobs.where((d1 != "") & (d1 == d2))
            .withColumn("day", F.try_to_date(d1, "yyyy-MM-dd")).where(in_month("day", month))
            .withColumn("_rank", _status_rank()).withColumn("_loglen", F.length("detail_logs")))
    job = latest_rows(jobs, ["cms_id", "day"], ["updated_at", "_rank", "_loglen"], ["status", "detail_logs", "job_id"])
    rows = latest_deliveries(revenue.where(in_month("day", month)))
    rev = rows.groupBy("cms_id", "day").agg(P.sum_money("estimated_partner_revenue").alias("revenue"))
    j = rev.join(job.select("cms_id", "day", F.col("status").alias("_job")), ["cms_id", "day"], "full_outer")
    job_status = F.coalesce(F.col("_job"), F.lit("missing"))
    return j.select("cms_id", "day", F.coalesce("revenue", F.lit(0)).cast(P.MONEY_SUM).alias("revenue"),
                    job_status.alias("job_status"),
                    F.when(F.col("revenue").isNotNull(), F.lit("completed")).otherwise(job_status).alias("status"))


def available_months(load_jobs: DataFrame, ads: DataFrame) -> DataFrame:
    """Months each tenant can report on: completed ads loads, else months present in the facts."""
    jobs = (load_jobs.where((F.col("status") == "completed") & (F.col("job_type") == "ads_revenue"))
            .select("cms_id", "month").distinct().withColumn("source", F.lit("jobs")))
    facts = (ads.select("cms_id", F.col("upload_month").alias("month")).distinct()
             .join(jobs.select("cms_id").distinct(), "cms_id", "left_anti").withColumn("source", F.lit("facts")))
    return jobs.unionByName(facts)


# --- jobs ------------------------------------------------------------------------------


def current_daily_revenue_job(spark, base_dir: str) -> DataFrame:
    return current_daily_revenue(Tables(spark, base_dir).video_revenue_daily)


def rescale_views_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rescale_views(t.video_revenue_daily, t.device_views_daily)


def channel_residuals_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return channel_residuals(t.owner_revenue_daily, t.video_revenue_daily)


def channel_remainders_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return channel_remainders(t.owner_revenue_daily, t.video_revenue_daily)


def audit_revenue_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return audit_revenue(t.video_revenue_daily, t.owner_revenue_daily)


def daily_load_metrics_job(spark, base_dir: str) -> DataFrame:
    return daily_load_metrics(Tables(spark, base_dir).video_revenue_daily)


def raw_video_totals_job(spark, base_dir: str) -> DataFrame:
    return raw_video_totals(Tables(spark, base_dir).video_revenue_daily)


def rollup_asset_daily_job(spark, base_dir: str) -> DataFrame:
    return rollup_asset_daily(Tables(spark, base_dir).video_revenue_daily)


def restatement_changes_job(spark, base_dir: str) -> DataFrame:
    return restatement_changes(Tables(spark, base_dir).video_revenue_daily)


def revenue_composition_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_composition(t.video_revenue_daily, t.owner_revenue_daily)


def asset_videos_job(spark, base_dir: str) -> DataFrame:
    return asset_videos(Tables(spark, base_dir).video_revenue_daily)


def compare_to_source_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return compare_to_source(t.video_revenue_daily, t.owner_revenue_daily)


def apply_retention_job(spark, base_dir: str) -> DataFrame:
    return apply_retention(Tables(spark, base_dir).video_revenue_daily).select(
        "delivery_id", "cms_id", "day", "video_id", "estimated_partner_revenue")


def repair_asset_mappings_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    repaired = repair_asset_mappings(t.video_revenue_daily, t.video_snapshots)
    path = new_run_folder(spark, "tables/repaired_revenue")
    before = t.video_revenue_daily.where(F.col("day").between(_day("2024-01-01"), _day("2024-06-30")))
    before = before.withColumns({"asset_id": P.text("asset_id"), "claim_origin": F.lit("")}).select(*repaired.columns)
    replace_periods(before, path, ["cms_id", "day"])
    return rewrite_changed(repaired, F.col("claim_origin") != "", path, ["cms_id", "day"])


def latest_load_status_job(spark, base_dir: str) -> DataFrame:
    return latest_load_status(Tables(spark, base_dir).load_jobs)


def job_failure_report_job(spark, base_dir: str) -> DataFrame:
    return job_failure_report(Tables(spark, base_dir).load_jobs)


def load_coverage_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return load_coverage(t.video_revenue_daily, t.load_jobs)


def available_months_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return available_months(t.load_jobs, t.ads_lines)


# --- reference SQL ---------------------------------------------------------------------

from rightsflow.functions import sql_text as S

_LATEST = """(SELECT r.* FROM video_revenue_daily r JOIN (
    SELECT cms_id, day, arg_max(delivery_id, (received_at, delivery_id)) AS delivery_id
    FROM video_revenue_daily GROUP BY ALL) k USING (cms_id, day, delivery_id))"""

CURRENT_DAILY_REVENUE_SQL = f"""SELECT cms_id, day, video_id, count(*) AS rows, {S.csum('views')} AS views,
  {S.csum('monetized_playbacks')} AS monetized_playbacks, {S.msum('estimated_partner_revenue')} AS revenue,
  {S.msum('estimated_partner_red_revenue')} AS red FROM {_LATEST} GROUP BY ALL"""

RESCALE_VIEWS_SQL = f"""WITH r AS {_LATEST},
p AS (SELECT cms_id, day, video_id, sum(monetized_playbacks) AS s, count(*) AS n FROM r GROUP BY ALL),
d AS (SELECT cms_id, day, video_id, sum(views) AS v FROM device_views_daily GROUP BY ALL)
SELECT r.delivery_id, r.cms_id, r.day, r.video_id, r.country, r.monetized_playbacks,
  (CASE WHEN coalesce(d.v, 0) > 0 AND p.s > 0 THEN sign(r.monetized_playbacks) * ((2 * abs(r.monetized_playbacks)::HUGEINT * d.v + p.s) // (2 * p.s))
        WHEN coalesce(d.v, 0) > 0 THEN (2 * d.v + p.n) // (2 * p.n)
        WHEN r.views = 0 THEN r.monetized_playbacks ELSE r.views END)::BIGINT AS views
FROM r JOIN p USING (cms_id, day, video_id) LEFT JOIN d USING (cms_id, day, video_id)"""

_VSUMS = f"""(SELECT cms_id, day, channel_id, {S.msum('estimated_partner_revenue')} AS v_total,
    {S.msum('estimated_partner_ad_revenue')} AS v_ad, {S.msum('estimated_partner_red_revenue')} AS v_red,
    {S.msum('estimated_partner_transaction_revenue')} AS v_transaction FROM {_LATEST} GROUP BY ALL)"""
_CSUMS = f"""(SELECT cms_id, day, channel_id, {S.msum('total_revenue')} AS c_total, {S.msum('ad_revenue')} AS c_ad,
    {S.msum('red_revenue')} AS c_red, {S.msum('transaction_revenue')} AS c_transaction
    FROM owner_revenue_daily WHERE report_level = 'channel' GROUP BY ALL)"""

CHANNEL_RESIDUALS_SQL = f"""SELECT cms_id, day, channel_id, 'ZZ' AS country, '' AS video_id, '' AS asset_id,
  'Channel Non-Video' AS asset_type, 'Channel Adjustment' AS claim_origin,
  (c_total - coalesce(v_total, 0))::DECIMAL(28,10) AS total_revenue, (c_ad - coalesce(v_ad, 0))::DECIMAL(28,10) AS ad_revenue,
  (c_red - coalesce(v_red, 0))::DECIMAL(28,10) AS red_revenue,
  (c_transaction - coalesce(v_transaction, 0))::DECIMAL(28,10) AS transaction_revenue
FROM {_CSUMS} c LEFT JOIN {_VSUMS} v USING (cms_id, day, channel_id)
WHERE abs(c_total - coalesce(v_total, 0)) > 0.01"""

CHANNEL_REMAINDERS_SQL = f"""SELECT cms_id, day, channel_id, 'ZZ' AS country, '' AS video_id, '' AS asset_id,
  ad_revenue, red_revenue, transaction_revenue, (ad_revenue + red_revenue + transaction_revenue)::DECIMAL(28,10) AS total_revenue
FROM (SELECT cms_id, day, channel_id, greatest(c_ad - coalesce(v_ad, 0), 0)::DECIMAL(28,10) AS ad_revenue,
  greatest(c_red - coalesce(v_red, 0), 0)::DECIMAL(28,10) AS red_revenue,
  greatest(c_transaction - coalesce(v_transaction, 0), 0)::DECIMAL(28,10) AS transaction_revenue
  FROM {_CSUMS} c LEFT JOIN {_VSUMS} v USING (cms_id, day, channel_id))
WHERE ad_revenue + red_revenue + transaction_revenue > 0.01"""

AUDIT_REVENUE_SQL = f"""WITH o AS (SELECT cms_id, day, {S.msum('estimated_partner_revenue')} AS attributed,
    {S.msum('estimated_partner_revenue - estimated_partner_red_revenue')} AS non_red FROM {_LATEST} GROUP BY ALL),
a AS (SELECT cms_id, day, {S.msum('total_revenue')} AS t FROM owner_revenue_daily WHERE report_level = 'asset' GROUP BY ALL),
b AS (SELECT o.*, (CASE WHEN a.t > 0 THEN a.t ELSE non_red END)::DECIMAL(28,10) AS baseline FROM o LEFT JOIN a USING (cms_id, day))
SELECT cms_id, day, attributed, baseline, (attributed - baseline)::DECIMAL(28,10) AS gap,
  CASE WHEN baseline = 0 THEN 0.0 ELSE (attributed - baseline)::DOUBLE * 100.0 / baseline::DOUBLE END AS gap_pct,
  abs(attributed - baseline) > 0.01 AS warn FROM b"""

DAILY_LOAD_METRICS_SQL = f"""SELECT cms_id, day, count(*) AS rows,
  count(*) FILTER (WHERE coalesce(estimated_partner_ad_auction_revenue, 0) <> 0 OR coalesce(estimated_partner_ad_reserved_revenue, 0) <> 0) AS rows_with_ads,
  count(*) FILTER (WHERE estimated_partner_red_revenue <> 0) AS rows_with_red,
  {S.msum('estimated_partner_revenue - estimated_partner_red_revenue')} AS non_red, {S.msum('estimated_partner_red_revenue')} AS red
FROM {_LATEST} GROUP BY ALL"""

RAW_VIDEO_TOTALS_SQL = f"""SELECT cms_id, video_id, {S.csum('views')} AS views, {S.msum('estimated_partner_revenue')} AS total_revenue,
  {S.msum('estimated_partner_ad_revenue')} AS ad_revenue, {S.msum('estimated_partner_red_revenue')} AS red_revenue,
  {S.msum('estimated_partner_transaction_revenue')} AS transaction_revenue, {S.msum('estimated_youtube_ad_revenue')} AS youtube_ad_revenue
FROM {_LATEST} WHERE day = DATE '2024-03-15' GROUP BY ALL"""

ROLLUP_ASSET_DAILY_SQL = f"""SELECT cms_id, day, asset_id, count(*) AS rows, {S.csum('views')} AS views,
  {S.msum('estimated_partner_revenue')} AS partner_revenue FROM {_LATEST}
WHERE coalesce(asset_id, '') NOT IN ('', 'UNCLAIMED_VIDEO') GROUP BY ALL"""

RESTATEMENT_CHANGES_SQL = f"""WITH d AS (SELECT cms_id, day, delivery_id, received_at, {S.msum('estimated_partner_revenue')} AS rev,
    {S.csum('views')} AS views FROM video_revenue_daily GROUP BY ALL),
f AS (SELECT cms_id, day, count(*) AS deliveries, arg_min({{'r': rev, 'v': views}}, (received_at, delivery_id)) AS f,
    arg_max({{'r': rev, 'v': views}}, (received_at, delivery_id)) AS l FROM d GROUP BY ALL)
SELECT cms_id, day, deliveries, f.r AS first_revenue, l.r AS latest_revenue, (l.r - f.r)::DECIMAL(28,10) AS revenue_change,
  l.v - f.v AS view_change FROM f WHERE deliveries >= 2"""

REVENUE_COMPOSITION_SQL = f"""WITH v AS (SELECT cms_id, day, {S.msum('estimated_partner_revenue')} AS total,
    {S.msum('estimated_partner_ad_revenue')} AS ads, {S.msum('estimated_partner_red_revenue')} AS premium,
    {S.msum('estimated_partner_transaction_revenue')} AS transactions,
    {S.msum("CASE WHEN creator_content_type = 'shorts' THEN estimated_partner_revenue END")} AS shorts
    FROM {_LATEST} WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' GROUP BY ALL),
c AS (SELECT cms_id, day, sum(total_revenue) AS ch FROM owner_revenue_daily WHERE report_level = 'channel' GROUP BY ALL)
SELECT cms_id, day, ads, premium, transactions, (total - ads - premium - transactions)::DECIMAL(28,10) AS other, shorts,
  (CASE WHEN c.ch IS NULL THEN 0 ELSE c.ch - total END)::DECIMAL(28,10) AS channel_bonus
FROM v LEFT JOIN c USING (cms_id, day)"""

ASSET_VIDEOS_SQL = f"""WITH m AS (SELECT * FROM {_LATEST} WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
t AS (SELECT asset_id FROM m WHERE coalesce(asset_id, '') <> '' GROUP BY asset_id ORDER BY count(*) DESC, asset_id LIMIT 1)
SELECT cms_id, video_id, {S.csum('views')} AS views, {S.msum('estimated_partner_revenue')} AS partner_revenue
FROM m WHERE asset_id = (SELECT asset_id FROM t) GROUP BY ALL"""

COMPARE_TO_SOURCE_SQL = f"""WITH j AS (SELECT * FROM {_VSUMS} v JOIN {_CSUMS} c USING (cms_id, day, channel_id)),
u AS (SELECT cms_id, day, channel_id, 'total' AS component, v_total AS ours, c_total AS source FROM j
  UNION ALL SELECT cms_id, day, channel_id, 'ad', v_ad, c_ad FROM j
  UNION ALL SELECT cms_id, day, channel_id, 'red', v_red, c_red FROM j
  UNION ALL SELECT cms_id, day, channel_id, 'transaction', v_transaction, c_transaction FROM j)
SELECT *, (ours - source)::DECIMAL(28,10) AS gap, abs(ours - source) < 0.01 AS match FROM u"""

APPLY_RETENTION_SQL = """SELECT delivery_id, cms_id, day, video_id, estimated_partner_revenue FROM video_revenue_daily
WHERE day + INTERVAL 36 MONTH > DATE '2027-03-01'"""

REPAIR_ASSET_MAPPINGS_SQL = """WITH c AS (SELECT cms_id, video_id, arg_max(asset_id, (snapshot_day, asset_id)) AS ca
    FROM video_snapshots WHERE coalesce(asset_id, '') <> '' GROUP BY ALL),
r AS (SELECT *, coalesce(asset_id, '') = '' AND coalesce(video_id, '') <> '' AS needs FROM video_revenue_daily
    WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30')
SELECT delivery_id, r.cms_id, day, r.video_id, country,
  CASE WHEN NOT needs THEN coalesce(r.asset_id, '') WHEN c.ca IS NOT NULL THEN c.ca ELSE 'UNCLAIMED_VIDEO' END AS asset_id,
  CASE WHEN NOT needs THEN '' WHEN c.ca IS NOT NULL THEN 'METADATA_MATCH' ELSE 'Unclaimed' END AS claim_origin,
  estimated_partner_revenue
FROM r LEFT JOIN c ON needs AND r.cms_id = c.cms_id AND r.video_id = c.video_id"""

_STATUS_RANK = "coalesce(list_position(['pending', 'checking', 'processing', 'failed', 'completed'], status), 0)"
_CURRENT_JOBS = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY updated_at DESC,
    {_STATUS_RANK} DESC, length(detail_logs) DESC, detail_logs DESC, cms_id DESC, job_type DESC, status DESC, month DESC,
    error_message DESC, rows_processed DESC, description DESC) AS rn FROM load_jobs) WHERE rn = 1)"""

LATEST_LOAD_STATUS_SQL = f"""SELECT job_id, cms_id, job_type, status, month, updated_at, error_message, rows_processed
FROM {_CURRENT_JOBS}"""

JOB_FAILURE_REPORT_SQL = f"""SELECT cms_id, job_type, month, count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE status IN ('pending', 'checking', 'processing')) AS unfinished,
  coalesce(arg_max(error_message, (updated_at, job_id)) FILTER (WHERE status = 'failed'), '') AS last_error
FROM {_CURRENT_JOBS} WHERE status <> 'completed' GROUP BY ALL"""

LOAD_COVERAGE_SQL = f"""WITH j AS (SELECT cms_id, regexp_extract(description, '{SYNC_RE}', 1) AS day_text, try_cast(day_text AS DATE) AS day, status,
    row_number() OVER (PARTITION BY cms_id, regexp_extract(description, '{SYNC_RE}', 1)
      ORDER BY updated_at DESC, {_STATUS_RANK} DESC, length(detail_logs) DESC, status DESC, detail_logs DESC, job_id DESC) AS rn
    FROM load_jobs WHERE regexp_extract(description, '{SYNC_RE}', 1) <> ''
      AND regexp_extract(description, '{SYNC_RE}', 1) = regexp_extract(description, '{SYNC_RE}', 2)),
jj AS (SELECT cms_id, day, status FROM j WHERE rn = 1 AND day BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
r AS (SELECT cms_id, day, {S.msum('estimated_partner_revenue')} AS revenue FROM {_LATEST}
      WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' GROUP BY ALL)
SELECT coalesce(r.cms_id, jj.cms_id) AS cms_id, coalesce(r.day, jj.day) AS day, coalesce(r.revenue, 0)::DECIMAL(28,10) AS revenue,
  coalesce(jj.status, 'missing') AS job_status,
  CASE WHEN r.revenue IS NOT NULL THEN 'completed' ELSE coalesce(jj.status, 'missing') END AS status
FROM r FULL OUTER JOIN jj ON r.cms_id = jj.cms_id AND r.day = jj.day"""

AVAILABLE_MONTHS_SQL = """WITH j AS (SELECT DISTINCT cms_id, month FROM load_jobs WHERE status = 'completed' AND job_type = 'ads_revenue')
SELECT cms_id, month, 'jobs' AS source FROM j
UNION ALL SELECT DISTINCT cms_id, upload_month, 'facts' FROM ads_lines WHERE cms_id NOT IN (SELECT cms_id FROM j)"""
