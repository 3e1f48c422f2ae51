"""Daily estimates by month: a dashboard before statements arrive, and how far they were from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.functions.versions import latest_deliveries
from rightsflow.operators.attribution import _DEDUPED, claim_revenue_weights
from rightsflow.operators.catalog import latest_asset_metadata
from rightsflow.operators.daily import _LATEST
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables


def month_of(day: str) -> Column:
    """YYYYMM of a date, as a number."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def estimate_vs_statement(revenue: DataFrame, ads: DataFrame, subs: DataFrame) -> DataFrame:
    """Per tenant, month, video and component (ads, premium): the estimate, the final revenue and the gap.

    A video on one side only keeps its row, with 0 for the other side; ``found_in`` tells which.
    """
    key = ["cms_id", "month", "video_id"]
    sums = latest_deliveries(revenue).groupBy("cms_id", month_of("day").alias("month"), "video_id").agg(
        P.sum_money("estimated_partner_ad_revenue").alias("ads"), P.sum_money("estimated_partner_red_revenue").alias("premium"))
    estimates = sums.select(*key, F.inline(F.array(*(
        F.struct(F.lit(c).alias("component"), F.col(c).alias("estimated")) for c in ("ads", "premium")))))

    def final(lines: DataFrame, component: str) -> DataFrame:
        return lines.groupBy("cms_id", F.col("upload_month").alias("month"), "video_id").agg(
            P.sum_money(P.parse_wide_money("partner_rev_total")).alias("final")).withColumn("component", F.lit(component))

    statements = final(ads, "ads").unionByName(final(subs, "premium"))
    # Null ids are a value like any other here, so the sides meet in one aggregate and not in a join.
    both = estimates.unionByName(statements, allowMissingColumns=True).groupBy(*key, "component").agg(
        P.sum_money("estimated").alias("estimated"), P.sum_money("final").alias("final"),
        F.count("estimated").alias("e"), F.count("final").alias("s"))
    found_in = F.when(F.col("s") == 0, "estimate").when(F.col("e") == 0, "statement").otherwise("both")
    return both.select(*key, "component", "estimated", "final",
                       (F.col("final") - F.col("estimated")).cast(P.MONEY_SUM).alias("gap"), found_in.alias("found_in"))


def estimated_dashboard(revenue: DataFrame, claims: DataFrame, owner_revenue: DataFrame, asset_snapshots: DataFrame) -> DataFrame:
    """Views and revenue per tenant and month by day, country, video and artist, with a total.

    Artists are those of the rows' assets. Rows without an asset are shared among the video's
    claims by ``claim_revenue_weights``. What reaches no artist is in the other sections only.
    """
    measures = {"views": "views", "yt_revenue": "estimated_youtube_ad_revenue", "partner_revenue": "estimated_partner_revenue"}
    month = month_of("day").alias("month")
    # Every section reads these sums, so the revenue table is read once.
    rows = stage(latest_deliveries(revenue).groupBy("cms_id", "day", "country", "video_id", "asset_id").agg(
        *[F.sum(c).alias(n) for n, c in measures.items()]), "dashboard_sums")
    items = {"total": F.lit(""), "day": F.col("day").cast("string"), "country": F.col("country"), "video": F.col("video_id")}
    sections = rows.select("cms_id", month, *measures, F.inline(F.array(*(
        F.struct(F.lit(s).alias("section"), i.alias("item")) for s, i in items.items()))))

    has_asset = P.nonempty("asset_id").isNotNull()
    shared = rows.where(~has_asset).drop("asset_id")
    weights = claim_revenue_weights(claims, owner_revenue, shared).select("cms_id", "day", "video_id", "asset_id", "weight")
    shared = shared.join(weights, ["cms_id", "day", "video_id"]).select(
        "cms_id", month, "asset_id", *[(F.col(m).cast("double") * F.col("weight")).alias(m) for m in measures])
    direct = rows.where(has_asset).select("cms_id", month, "asset_id", *[F.col(m).cast("double") for m in measures])
    by_asset = direct.unionByName(shared).groupBy("cms_id", "month", "asset_id").agg(*[F.sum(m).alias(m) for m in measures])
    artists = latest_asset_metadata(asset_snapshots).where(P.nonempty("artist").isNotNull()).select("cms_id", "asset_id", F.col("artist").alias("item"))
    by_artist = by_asset.join(artists, ["cms_id", "asset_id"]).withColumn("section", F.lit("artist"))

    key = ["cms_id", "month", "section", "item"]
    return _double_sums(sections, key, measures).unionByName(_double_sums(by_artist, key, measures))


def _double_sums(rows: DataFrame, key: list[str], measures) -> DataFrame:
    return rows.groupBy(*key).agg(*[F.coalesce(F.sum(m).cast("double"), F.lit(0.0)).alias(m) for m in measures])


# --- jobs ------------------------------------------------------------------------------


def estimate_vs_statement_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return estimate_vs_statement(t.video_revenue_daily, t.ads_lines, t.subscription_lines)


def estimated_dashboard_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return estimated_dashboard(t.video_revenue_daily, t.claim_snapshots, t.owner_revenue_daily, t.asset_snapshots)


# --- reference SQL ---------------------------------------------------------------------

from rightsflow.functions import sql_text as S

_MONTH = "(year(day) * 100 + month(day))::INTEGER"

ESTIMATE_VS_STATEMENT_SQL = f"""WITH e AS (SELECT cms_id, {_MONTH} AS month, video_id, estimated_partner_ad_revenue AS a,
    estimated_partner_red_revenue AS p FROM {_LATEST}),
x AS (SELECT cms_id, month, video_id, 'ads' AS component, a AS e, NULL AS f FROM e
  UNION ALL SELECT cms_id, month, video_id, 'premium', p, NULL FROM e
  UNION ALL SELECT cms_id, upload_month, video_id, 'ads', NULL, {S.money('partner_rev_total')} FROM ads_lines
  UNION ALL SELECT cms_id, upload_month, video_id, 'premium', NULL, {S.money('partner_rev_total')} FROM subscription_lines)
SELECT cms_id, month, video_id, component, {S.msum('e')} AS estimated, {S.msum('f')} AS final,
  (coalesce(sum(f), 0) - coalesce(sum(e), 0))::DECIMAL(28,10) AS gap,
  CASE WHEN count(f) = 0 THEN 'estimate' WHEN count(e) = 0 THEN 'statement' ELSE 'both' END AS found_in
FROM x GROUP BY ALL"""

ESTIMATED_DASHBOARD_SQL = f"""WITH r AS (SELECT *, {_MONTH} AS month FROM {_LATEST}),
c AS {_DEDUPED},
a AS (SELECT cms_id, day, asset_id, sum(total_revenue) AS ar FROM owner_revenue_daily WHERE report_level = 'asset' GROUP BY ALL),
v AS (SELECT DISTINCT cms_id, day, video_id FROM r WHERE coalesce(asset_id, '') = ''),
w AS (SELECT v.*, c.asset_id, coalesce(a.ar, 0)::DOUBLE AS ar, sum(coalesce(a.ar, 0)) OVER g AS s, count(*) OVER g AS n
  FROM v JOIN c USING (cms_id, video_id) LEFT JOIN a ON a.cms_id = v.cms_id AND a.day = v.day AND a.asset_id = c.asset_id
  WINDOW g AS (PARTITION BY v.cms_id, v.day, v.video_id)),
s AS (SELECT cms_id, asset_id, artist FROM (SELECT *, row_number() OVER (PARTITION BY cms_id, asset_id ORDER BY snapshot_day DESC,
    asset_title DESC, artist DESC) AS rn FROM asset_snapshots WHERE coalesce(asset_id, '') <> '') WHERE rn = 1 AND coalesce(artist, '') <> ''),
x AS (SELECT cms_id, month, 'total' AS section, '' AS item, views, estimated_youtube_ad_revenue AS y, estimated_partner_revenue AS p, 1.0::DOUBLE AS k FROM r
  UNION ALL SELECT cms_id, month, 'day', day::VARCHAR, views, estimated_youtube_ad_revenue, estimated_partner_revenue, 1 FROM r
  UNION ALL SELECT cms_id, month, 'country', country, views, estimated_youtube_ad_revenue, estimated_partner_revenue, 1 FROM r
  UNION ALL SELECT cms_id, month, 'video', video_id, views, estimated_youtube_ad_revenue, estimated_partner_revenue, 1 FROM r
  UNION ALL SELECT r.cms_id, month, 'artist', artist, views, estimated_youtube_ad_revenue, estimated_partner_revenue, 1
    FROM r JOIN s USING (cms_id, asset_id)
  UNION ALL SELECT r.cms_id, month, 'artist', artist, views, estimated_youtube_ad_revenue, estimated_partner_revenue,
    CASE WHEN w.s > 0 THEN w.ar / w.s::DOUBLE ELSE 1.0 / w.n END
    FROM r JOIN w ON w.cms_id = r.cms_id AND w.day = r.day AND w.video_id = r.video_id JOIN s ON s.cms_id = w.cms_id AND s.asset_id = w.asset_id
    WHERE coalesce(r.asset_id, '') = '')
SELECT cms_id, month, section, item, sum(views * k)::DOUBLE AS views, sum(y::DOUBLE * k) AS yt_revenue, sum(p::DOUBLE * k) AS partner_revenue
FROM x GROUP BY ALL"""
