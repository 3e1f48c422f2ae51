"""Revenue per label tag: how much of it carries a tag, and what each tag earned after tax.

Ads lines take their tag from the channel label map, premium lines bring their own. Lines
are summed per lookup channel before the map is joined, so a busy channel is one row there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.functions import sql_text as S
from rightsflow.operators.catalog import upsert_channel_labels
from rightsflow.operators.statements import tax_rate_lookup, withhold_us_tax
from rightsflow.sources.tables import Tables


def with_channel_label(channel_sums: DataFrame, channel_labels: DataFrame) -> DataFrame:
    """Rows with a ``lookup_channel`` and their tenant's current tag for it as ``asset_labels``, else ''."""
    labels = upsert_channel_labels(channel_labels).select(
        "cms_id", F.col("channel_id").alias("lookup_channel"), F.col("label").alias("asset_labels"))
    return (channel_sums.join(labels, ["cms_id", "lookup_channel"], "left")
            .withColumn("asset_labels", P.text("asset_labels")))


def label_coverage(ads: DataFrame, channel_labels: DataFrame) -> DataFrame:
    """Per tenant and statement month, the lines and partner revenue that carry a label tag.

    ``share`` is null where the month's revenue is 0; negative lines can push it out of 0 to 1.
    """
    lookup = P.owner_channel("asset_channel_id", "channel_id").alias("lookup_channel")
    sums = ads.groupBy("cms_id", "upload_month", lookup).agg(
        F.count(F.lit(1)).alias("n"), F.sum(P.parse_wide_money("partner_rev_total")).alias("revenue"))
    labelled = F.col("asset_labels") != ""
    months = with_channel_label(sums, channel_labels).groupBy("cms_id", "upload_month").agg(
        P.sum_count("n").alias("lines"), P.sum_count(F.when(labelled, F.col("n"))).alias("labelled_lines"),
        P.sum_money("revenue").alias("partner_revenue"),
        P.sum_money(F.when(labelled, F.col("revenue"))).alias("labelled_revenue"))
    return months.withColumn("share", F.when(
        F.col("partner_revenue") != 0, F.col("labelled_revenue").cast("double") / F.col("partner_revenue").cast("double")))


def label_payouts(ads: DataFrame, subs: DataFrame, channel_labels: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """Per tenant, statement month and label tag: revenue of both statements, US tax and what is left.

    Lines without a tag gather under '', so the tags of a month add up to its statements.
    """
    def taxed(lines: DataFrame, channel: str, source: str, *keys) -> DataFrame:
        typed = lines.select("cms_id", "upload_month", "country", *keys, P.nonempty(P.uc_prefix(channel)).alias("payee"),
                             P.parse_money("partner_rev_total").alias("partner"))
        return withhold_us_tax(typed, tax_rate_lookup(tax_rates, source), "partner", F.col("payee"))

    def sums(lines: DataFrame, revenue: str, key: str) -> DataFrame:
        return lines.groupBy("cms_id", "upload_month", key).agg(
            F.count(F.lit(1)).alias("n"), P.sum_money("partner").alias(revenue), P.sum_money("us_tax").alias("tax"))

    lookup = P.owner_channel("asset_channel_id", "channel_id").alias("lookup_channel")
    from_ads = with_channel_label(sums(taxed(ads, "channel_id", "Ads", lookup), "ads", "lookup_channel"), channel_labels)
    from_subs = sums(taxed(subs, "video_channel_id", "Subscription", P.text("asset_labels").alias("asset_labels")),
                     "premium", "asset_labels")
    out = from_ads.drop("lookup_channel").unionByName(from_subs, allowMissingColumns=True).groupBy(
        "cms_id", "upload_month", "asset_labels").agg(
        P.sum_count("n").alias("lines"), P.sum_money("ads").alias("ads_revenue"),
        P.sum_money("premium").alias("premium_revenue"), P.sum_money("tax").alias("us_tax"))
    return out.withColumn("net_revenue", (F.col("ads_revenue") + F.col("premium_revenue") - F.col("us_tax")).cast(P.MONEY_SUM))


def suggest_labels(subs: DataFrame) -> DataFrame:
    """A label tag for each asset (or asset-less video) with untagged premium lines, and the revenue stuck there.

    Evidence are the tenant's tagged lines of the same asset, and those of recordings (ISRCs) that the untagged lines
    name. Suggested is the tag that earned most in them. Tags are summed per recording first: an asset meets those few sums,
    not every other asset of the recording.
    """
    key = ["cms_id", "resolve_id"]
    isrc = F.nullif(F.lower(F.regexp_replace(P.text("isrc"), "[ -]", "")), F.lit(""))
    lines = subs.select("cms_id", F.coalesce(P.nonempty("asset_id"), F.col("video_id")).alias("resolve_id"), isrc.alias("recording"),
                        F.col("asset_labels").alias("tag"), P.parse_money("partner_rev_total").alias("partner"))
    untagged, tagged = lines.where("tag = ''"), lines.where("tag <> ''")
    stuck = untagged.groupBy(*key).agg(F.count(F.lit(1)).alias("untagged_lines"), P.sum_money("partner").alias("stuck_revenue"))
    named = untagged.where("recording is not null").select(*key, "recording").distinct()
    sums = [F.count(F.lit(1)).alias("n"), P.sum_money("partner").alias("earned")]
    of_recordings = named.join(tagged.groupBy("cms_id", "recording", "tag").agg(*sums), ["cms_id", "recording"])
    # Lines of the asset itself whose recording is among those named are in the sums above already.
    of_assets = tagged.groupBy(*key, "recording", "tag").agg(*sums).join(named, [*key, "recording"], "left_anti")
    evidence = (of_recordings.select(*key, "tag", "n", "earned").union(of_assets.select(*key, "tag", "n", "earned"))
                .groupBy(*key, "tag").agg(P.sum_count("n").alias("n"), P.sum_money("earned").alias("earned")))
    best = evidence.groupBy(*key).agg(F.min(F.struct((-F.col("earned")).alias("rank"), "tag", "n")).alias("best"))
    return stuck.join(best, key, "left").select(
        *key, "untagged_lines", "stuck_revenue", P.text("best.tag").alias("suggested_label"), F.coalesce("best.n", F.lit(0)).alias("evidence_lines"))


# --- jobs ------------------------------------------------------------------------------


def label_coverage_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return label_coverage(t.ads_lines, t.channel_labels)


def suggest_labels_job(spark, base_dir: str) -> DataFrame:
    return suggest_labels(Tables(spark, base_dir).subscription_lines)


def label_payouts_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return label_payouts(t.ads_lines, t.subscription_lines, t.channel_labels, t.tax_rates)


# --- reference SQL ---------------------------------------------------------------------

_TAGGED_ADS = f"""(SELECT l.*, coalesce(m.label, '') AS tag FROM ads_lines l LEFT JOIN (
    SELECT cms_id, channel_id, arg_max(label, (updated_at, label)) AS label FROM channel_labels GROUP BY ALL) m
  ON l.cms_id = m.cms_id AND m.channel_id = {S.owner('l.asset_channel_id', 'l.channel_id')})"""

LABEL_COVERAGE_SQL = f"""SELECT cms_id, upload_month, count(*) AS lines, count(*) FILTER (WHERE tag <> '') AS labelled_lines,
  {S.msum('p')} AS partner_revenue, coalesce(sum(p) FILTER (WHERE tag <> ''), 0)::DECIMAL(28,10) AS labelled_revenue,
  coalesce(sum(p) FILTER (WHERE tag <> ''), 0)::DOUBLE / nullif(sum(p), 0)::DOUBLE AS share
FROM (SELECT *, {S.money('partner_rev_total')} AS p FROM {_TAGGED_ADS}) GROUP BY ALL"""

LABEL_PAYOUTS_SQL = f"""WITH r AS (SELECT cms_id, upload_month, {S.uc('channel_id')} AS ch, revenue_source AS src,
    max(coalesce(try_cast(nullif(trim(tax_rate), '') AS DECIMAL(18,4)), 0)) AS r
  FROM tax_rates WHERE trim(coalesce(channel_id, '')) <> '' GROUP BY ALL),
x AS (SELECT cms_id, upload_month, country, 'Ads' AS src, {S.uc('channel_id')} AS ch, tag, {S.money('partner_rev_total')} AS p
    FROM {_TAGGED_ADS}
  UNION ALL SELECT cms_id, upload_month, country, 'Subscription', {S.uc('video_channel_id')}, coalesce(asset_labels, ''),
    {S.money('partner_rev_total')} FROM subscription_lines),
y AS (SELECT x.*, CASE WHEN country = 'US' THEN (p * (trunc(coalesce((SELECT max(r.r) FROM r WHERE r.cms_id = x.cms_id
      AND r.upload_month = x.upload_month AND r.ch = x.ch AND contains(r.src, x.src)), 10) * 100)::DECIMAL(18,0) / 10000)::DECIMAL(9,4))::DECIMAL(28,10)
    ELSE 0 END AS tax FROM x)
SELECT cms_id, upload_month, tag AS asset_labels, count(*) AS lines, {S.msum("CASE WHEN src = 'Ads' THEN p END")} AS ads_revenue,
  {S.msum("CASE WHEN src <> 'Ads' THEN p END")} AS premium_revenue, {S.msum('tax')} AS us_tax, {S.msum('p - tax')} AS net_revenue
FROM y GROUP BY ALL"""

SUGGEST_LABELS_SQL = f"""WITH l AS (SELECT row_number() OVER () AS line, cms_id, CASE WHEN coalesce(asset_id, '') <> '' THEN asset_id ELSE video_id END AS rid,
    nullif(replace(replace(lower(coalesce(isrc, '')), ' ', ''), '-', ''), '') AS i, asset_labels AS tag, {S.money('partner_rev_total')} AS p FROM subscription_lines),
u AS (SELECT * FROM l WHERE tag = ''),
e AS (SELECT DISTINCT u.cms_id, u.rid, t.line, t.tag, t.p FROM u JOIN l t ON t.cms_id = u.cms_id AND t.tag <> '' AND (t.rid = u.rid OR t.i = u.i)),
b AS (SELECT cms_id, rid, tag, count(*) AS n FROM e GROUP BY cms_id, rid, tag QUALIFY row_number() OVER (PARTITION BY cms_id, rid ORDER BY sum(p) DESC, tag) = 1)
SELECT cms_id, rid AS resolve_id, count(*) AS untagged_lines, {S.msum('p')} AS stuck_revenue, coalesce(any_value(b.tag), '') AS suggested_label,
  coalesce(any_value(b.n), 0) AS evidence_lines FROM u LEFT JOIN b USING (cms_id, rid) GROUP BY ALL"""
