"""Monthly statement loads: conform text, enrich from catalogs, withhold US tax.

All lookups here are left joins from the statement lines to key-unique dimensions
(dimensions are reduced to one row per key first), so the line count never changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.operators.catalog import collapse_summaries, latest_values, load_tax_rates
from rightsflow.operators.conform import ADS_MONEY_COLUMNS, for_month
from rightsflow.operators.lookups import TENANT_MONTH, look_up
from rightsflow.operators.reports import DEFAULT_MONTH, key_filter, smallest_keys
from rightsflow.sources.partitions import land
from rightsflow.sources.tables import Tables
from rightsflow.streaming.common import new_run_folder

DEFAULT_TAX_RATE = 10

ASSET_CATALOG_COLUMNS = ["isrc", "upc", "artist", "asset_title", "album", "label", "grid", "custom_id",
                         "asset_labels"]
VIDEO_CATALOG_COLUMNS = ["video_title", "channel_display_name", "category", "video_length_sec", "asset_id",
                         "channel_id"]


def asset_catalog_values(asset_snapshots: DataFrame) -> DataFrame:
    """Per tenant and asset, each attribute as of the asset's newest snapshot."""
    snaps = asset_snapshots.where(P.nonempty("asset_id").isNotNull())
    return latest_values(snaps, ["cms_id", "asset_id"], "snapshot_day", ASSET_CATALOG_COLUMNS)


def video_catalog_values(video_snapshots: DataFrame) -> DataFrame:
    """Per tenant and video, each attribute as of the video's newest snapshot."""
    snaps = video_snapshots.where(P.nonempty("video_id").isNotNull())
    return latest_values(snaps, ["cms_id", "video_id"], "snapshot_day", VIDEO_CATALOG_COLUMNS)


def _first_nonempty(*cols) -> Column:
    return F.coalesce(*[P.nonempty(c) for c in cols], F.lit(""))


def enrich_ads(lines: DataFrame, video_summary: DataFrame, asset_snapshots: DataFrame,
               video_snapshots: DataFrame, month: int | None = DEFAULT_MONTH,
               others: Mapping[str, tuple[Column, Sequence[DataFrame]]] | None = None) -> DataFrame:
    """Ads lines of a month, or of all, with asset and video attributes filled in; one row per line.

    Columns of ``others``, further lookups as in ``look_up``, are added as they are.

    * ISRC and UPC: the line's own value if non-empty, else the asset catalog's.
    * Artist, title, album, label: the asset catalog (newest snapshot, even if blank).
    * Video title, channel name, category: the month's video summary (greatest non-blank
      trimmed value), else the video catalog, else ''.
    * Duration: the summary's greatest integer, else the catalog's length, else 0.
    """
    lines = for_month(lines, month)
    assets = asset_catalog_values(asset_snapshots).select(
        "cms_id", F.col("asset_id").alias("_asset_key"), *[F.col(c).alias(f"_a_{c}") for c in ("isrc", "upc", "artist", "asset_title", "album", "label")])
    videos = video_catalog_values(video_snapshots).select(
        "cms_id", F.col("video_id").alias("_video_key"), *[F.col(c).alias(f"_v_{c}") for c in ("video_title", "channel_display_name", "category", "video_length_sec")])
    summary = collapse_summaries(video_summary, month, fill=False).select(
        "cms_id", "upload_month", F.col("video_id").alias("_video_key"),
        *[F.col(c).alias(f"_s_{c}") for c in ("video_title", "channel_display_name", "category", "video_duration_sec")])
    others = others or {}
    joined = look_up(lines, {"_asset_key": (P.nonempty("asset_id"), [assets]), "_video_key": (P.nonempty("video_id"), [summary, videos]), **others})
    filled = {
        "isrc": _first_nonempty("isrc", "_a_isrc"),
        "upc": _first_nonempty("upc", "_a_upc"),
        "artist": P.text("_a_artist"),
        "asset_title": P.text("_a_asset_title"),
        "album": P.text("_a_album"),
        "label": P.text("_a_label"),
        "video_title": F.coalesce("_s_video_title", "_v_video_title", F.lit("")),
        "channel_display_name": F.coalesce("_s_channel_display_name", "_v_channel_display_name", F.lit("")),
        "category": F.coalesce("_s_category", "_v_category", F.lit("")),
        "video_duration_sec": F.coalesce("_s_video_duration_sec", "_v_video_length_sec", F.lit(0)).cast("int"),
    }
    keep = [F.col(c) for c in lines.columns if c not in filled]
    added = [c for _, tables in others.values() for table in tables for c in table.columns if c not in (*TENANT_MONTH, *others)]
    return joined.select(*keep, *[v.alias(k) for k, v in filled.items()], *added)


def tax_rate_lookup(tax_rates: DataFrame, source_contains: str, month: int | None = None) -> DataFrame:
    """Per tenant, month and channel: the withholding percent of a revenue source.

    The source is matched by substring (``Ads``, ``Subscription``, ``Paid Features``).
    """
    rates = load_tax_rates(tax_rates if month is None else tax_rates.where(F.col("upload_month") == int(month)))
    rates = rates.where(F.col("revenue_source").contains(source_contains))
    return (rates.groupBy("cms_id", "upload_month", F.col("channel_id").alias("_tax_channel"))
            .agg(F.max("tax_rate").alias("_tax_rate")))


def withhold_us_tax(lines: DataFrame, rates: DataFrame, revenue: str, channel: Column,
                    default_rate: float = DEFAULT_TAX_RATE, truncate_rate: bool = True) -> DataFrame:
    """Add ``us_tax`` and ``net_revenue``.

    ``us_tax = revenue × r / 100`` for lines in the US, else 0; ``r`` is the channel's
    rate for the month (a rate of 0 wins) or ``default_rate``; ``r / 100`` is cut to
    four decimals unless ``truncate_rate`` is false. Negative revenue gives negative tax.
    """
    keyed = lines.withColumn("_tax_channel", channel)
    joined = keyed.join(rates, ["cms_id", "upload_month", "_tax_channel"], "left")
    return withhold_at_rate(joined, F.col("_tax_rate"), revenue, default_rate, truncate_rate).drop("_tax_channel", "_tax_rate")


def withhold_at_rate(lines: DataFrame, rate: Column, revenue: str, default_rate: float = DEFAULT_TAX_RATE,
                     truncate_rate: bool = True) -> DataFrame:
    """Add ``us_tax`` and ``net_revenue`` as ``withhold_us_tax`` does, to lines that have their channel's ``rate`` or null."""
    rate = F.coalesce(rate, F.lit(default_rate).cast(P.RATE))
    if truncate_rate:
        frac = ((rate * 100).cast("bigint").cast("decimal(18,0)") / 10000).cast("decimal(18,4)")
    else:
        frac = (rate / 100).cast("decimal(18,8)")
    gross = F.col(revenue)
    tax = F.when(F.col("country") == "US", P.truncate_money(gross * frac)).otherwise(F.lit(0))
    return (lines.withColumn("us_tax", tax.cast(P.MONEY_SUM))
            .withColumn("net_revenue", (gross - F.col("us_tax")).cast(P.MONEY_SUM)))


def load_ads_statement(ads: DataFrame, tax_rates: DataFrame, month: int = DEFAULT_MONTH,
                       default_rate: float = DEFAULT_TAX_RATE) -> DataFrame:
    """Typed ads fact rows of one statement month for every tenant, with US tax withheld.

    One row per line (repeats kept): day parsed (else 1970-01-01), views and money parsed,
    channel ids prefixed, adjustment flag set, tax from the channel's ``Ads`` rate.
    """
    lines = for_month(ads, month).select(
        "cms_id", "upload_month", "report_type", P.parse_day("day").alias("day"), "country", "video_id",
        P.uc_prefix("channel_id").alias("channel_id"), "asset_id",
        P.uc_prefix("asset_channel_id").alias("asset_channel_id"),
        P.parse_count("owned_views").alias("owned_views"),
        P.parse_money("yt_rev_total").alias("yt_rev_total"),
        P.parse_money("partner_rev_total").alias("partner_rev_total"),
        P.is_adjustment("adjustment_type").alias("is_adjustment"))
    rates = tax_rate_lookup(tax_rates, "Ads", month)
    return withhold_us_tax(lines, rates, "partner_rev_total", P.nonempty("channel_id"), default_rate)


def exact_day(c: str = "day") -> Column:
    """The date of a day text, or null if it is padded or names none."""
    return F.when(F.col(c) == F.trim(c), P.parse_day_or_null(c))


def rejection_reason(money_is_valid=P.money_is_valid) -> Column:
    """The first check that a raw ads line fails, or ''.

    Checks in order: ``bad_day`` (not a real YYYYMMDD or YYYY-MM-DD date), ``bad_views``
    (not a signed digit run once commas are removed), ``bad_money`` (a non-empty money
    text that is not a decimal number), ``no_video`` (blank video id).
    """
    money_ok = reduce(and_, map(money_is_valid, ADS_MONEY_COLUMNS))
    return (F.when(exact_day().isNull(), F.lit("bad_day"))
            .when(P.parse_count_or_null("owned_views").isNull(), F.lit("bad_views"))
            .when(~money_ok, F.lit("bad_money"))
            .when(P.nonblank("video_id").isNull(), F.lit("no_video"))
            .otherwise(F.lit("")))


def conform_ads_lines(ads: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Validate a month's raw ads lines; ``reason`` is that of ``rejection_reason``."""
    return for_month(ads, month).select(
        "cms_id", "upload_month", "file_name", "video_id", exact_day().alias("day"),
        P.parse_count_or_null("owned_views").alias("owned_views"),
        P.parse_money_or_null("partner_rev_total").alias("partner_rev_total"), rejection_reason().alias("reason"))


def claim_summary_by_file(ads: DataFrame) -> DataFrame:
    """Per delivered ads file, its lines and money, all of them and those that pass the checks.

    Amounts of any size count, so a line is not rejected for a large one.
    """
    clean = rejection_reason(P.money_is_number) == ""
    lines = ads.select("cms_id", "upload_month", "report_type", "file_name", clean.alias("clean"),
                       P.parse_wide_money("yt_rev_total").alias("yt"), P.parse_wide_money("partner_rev_total").alias("partner"))
    after = lambda c: P.sum_money(F.when(F.col("clean"), F.col(c)))
    return lines.groupBy("cms_id", "upload_month", "report_type", "file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("clean").alias("clean_lines"),
        F.count_if(~F.col("clean")).alias("rejected_lines"), P.sum_money("yt").alias("yt_before"), after("yt").alias("yt_after"),
        P.sum_money("partner").alias("partner_before"), after("partner").alias("partner_after"))


def quarantine_counts(conformed: DataFrame) -> DataFrame:
    """Rows per file and reason (reason '' counts the clean lines)."""
    return conformed.groupBy("cms_id", "upload_month", "file_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def unified_revenue(ads: DataFrame, subs: DataFrame) -> DataFrame:
    """Ads and premium lines as one typed table tagged with source and report type."""
    def shape(df: DataFrame, source: str, channel: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), F.col("report_type").alias("sub_source"), "cms_id", "upload_month",
            P.parse_day("day").alias("day"), "video_id", "asset_id",
            P.uc_prefix(P.text(channel)).alias("channel_id"), "country",
            P.parse_count("owned_views").alias("views"), P.parse_money("yt_rev_total").alias("yt_revenue"),
            P.parse_money("partner_rev_total").alias("partner_revenue"))
    return shape(ads, "ads", "channel_id").unionByName(shape(subs, "subscription", "video_channel_id"))


def statement_totals(ads: DataFrame, subs: DataFrame, tax_rates: DataFrame, month: int = DEFAULT_MONTH,
                     default_rate: float = DEFAULT_TAX_RATE) -> DataFrame:
    """Rows, partner revenue, US tax and net per report type, plus an ``ALL`` row per tenant."""
    a = for_month(ads, month).select("cms_id", "upload_month", "report_type", "country",
                                     P.nonempty(P.uc_prefix("channel_id")).alias("_ch"),
                                     P.parse_money("partner_rev_total").alias("partner"))
    s = for_month(subs, month).select("cms_id", "upload_month", "report_type", "country",
                                      P.nonempty(P.uc_prefix("video_channel_id")).alias("_ch"),
                                      P.parse_money("partner_rev_total").alias("partner"))
    a = withhold_us_tax(a, tax_rate_lookup(tax_rates, "Ads", month), "partner", F.col("_ch"), default_rate)
    s = withhold_us_tax(s, tax_rate_lookup(tax_rates, "Subscription", month), "partner", F.col("_ch"), default_rate)
    lines = a.unionByName(s)
    agg = lines.groupingSets([["cms_id", "report_type"], ["cms_id"]], "cms_id", "report_type").agg(
        F.count(F.lit(1)).alias("rows"), P.sum_money("partner").alias("partner_revenue"),
        P.sum_money("us_tax").alias("us_tax"), P.sum_money("net_revenue").alias("net_revenue"),
        F.grouping("report_type").alias("_all"))
    return agg.select("cms_id", F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("report_type")).alias("report_type"),
                      "rows", "partner_revenue", "us_tax", "net_revenue")


EXPORT_COLUMNS = ["cms_id", "upload_month", "day", "video_id", "asset_id", "isrc", "country", "partner_rev_total",
                  "adjustment_type"]


def export_statement_lines(ads: DataFrame, isrcs=None, month: int = DEFAULT_MONTH, kind: str = "ads",
                           default_keys: int = 20) -> DataFrame:
    """Full ads lines of chosen ISRCs for a month across tenants: regular or adjustment lines."""
    if kind not in ("ads", "adj_ads"):
        raise ValueError("kind must be 'ads' or 'adj_ads'")
    lines = for_month(ads, month)
    if isrcs is None:
        isrcs = F.broadcast(smallest_keys([lines], "isrc", default_keys))
    lines = key_filter(lines, "isrc", isrcs)
    want_adj = kind == "adj_ads"
    return lines.where(P.is_adjustment("adjustment_type") == F.lit(want_adj))


PREMIUM_EXPORT_COLUMNS = ["cms_id", "upload_month", "day", "country", "video_id", "asset_id", "asset_title", "artist", "isrc",
                          "upc", "partner_rev_total", "adjustment_type"]


def export_premium_lines(subs: DataFrame, path: str, isrcs=None, month: int = DEFAULT_MONTH) -> DataFrame:
    """Write a month's premium lines of chosen ISRCs (all by default) as CSV and return them read back.

    Regular lines go to ``<path>/sub``, adjustment lines to ``<path>/adj_sub``; ``kind`` tells them apart.
    """
    lines = for_month(subs, month).where(P.nonempty("isrc").isNotNull())
    if isrcs is not None:
        lines = key_filter(lines, "isrc", isrcs)
    adjustment = P.is_adjustment("adjustment_type")
    regular, adjusted = (
        write_csv_export(lines.where(chosen), f"{path.rstrip('/')}/{kind}").withColumn("kind", F.lit(kind))
        for kind, chosen in (("sub", ~adjustment), ("adj_sub", adjustment)))
    return regular.unionByName(adjusted)


#: Quotes are doubled and spaces kept, so that texts read back as they were; nulls are bare, empty texts quoted.
CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_export(lines: DataFrame, path: str) -> DataFrame:
    """Write lines as headed CSV files under ``path`` (a new folder) and return them read back."""
    lines.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    # Any text that no value equals: with the default '', quoted empty texts would become null too.
    return lines.sparkSession.read.schema(lines.schema).options(**CSV_OPTIONS, multiLine=True, nullValue="\0").csv(path)


def diff_statement(ads: DataFrame, video_summary: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Videos present in only one of a month's ads lines and its video summary.

    Ids are compared trimmed and lower-cased within a tenant; empty ids are ignored.
    """
    key = F.lower(F.trim(P.text("video_id")))
    left = (for_month(ads, month).where(~P.is_adjustment("adjustment_type"))
            .select("cms_id", key.alias("video_key"), P.parse_money("partner_rev_total").alias("p"))
            .where(F.col("video_key") != "")
            .groupBy("cms_id", "video_key").agg(P.sum_money("p").alias("partner_revenue"), F.lit(True).alias("_l")))
    right = (for_month(video_summary, month).select("cms_id", key.alias("video_key"))
             .where(F.col("video_key") != "").distinct().withColumn("_r", F.lit(True)))
    both = left.join(right, ["cms_id", "video_key"], "full_outer")
    return (both.where(F.col("_l").isNull() | F.col("_r").isNull())
            .select("cms_id", "video_key",
                    F.when(F.col("_l"), F.lit("ads_only")).otherwise(F.lit("summary_only")).alias("side"),
                    F.coalesce("partner_revenue", F.lit(0)).cast(P.MONEY_SUM).alias("partner_revenue")))


def metadata_completeness(video_summary: DataFrame, month: int = DEFAULT_MONTH,
                          fields=("video_title", "channel_display_name")) -> DataFrame:
    """Rows with and without each field filled (non-blank) in a month's video summary."""
    vs = for_month(video_summary, month)
    agg = vs.groupBy("cms_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(P.nonblank(f).isNotNull()).alias(f"_f_{f}") for f in fields])
    out = None
    for f in fields:
        part = agg.select("cms_id", F.lit(f).alias("field"), F.col(f"_f_{f}").alias("filled"),
                          (F.col("_n") - F.col(f"_f_{f}")).alias("missing"))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_line_report(ads: DataFrame) -> DataFrame:
    """Per file: lines, distinct lines, surplus copies and the partner revenue of the surplus."""
    copies = ads.groupBy(*ads.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy("file_name").agg(
        P.sum_count("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"),
        P.sum_count(F.col("_n") - 1).alias("repeated"),
        P.sum_money(P.parse_money("partner_rev_total") * (F.col("_n") - 1)).alias("repeated_revenue"))


# --- jobs ------------------------------------------------------------------------------


def enrich_ads_statement_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = enrich_ads(t.ads_lines, t.video_summary, t.asset_snapshots, t.video_snapshots)
    return out.select("cms_id", "video_id", P.text("asset_id").alias("asset_id"), "isrc", "upc", "artist",
                      "asset_title", "album", "label", "video_title", "channel_display_name", "category",
                      "video_duration_sec")


def load_ads_statement_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return land(load_ads_statement(t.ads_lines, t.tax_rates), "ads_facts", ["cms_id", "upload_month"])


def conform_ads_lines_job(spark, base_dir: str) -> DataFrame:
    """Clean lines go to the staging table, the rest to a quarantine; counts per file and reason stand beside them."""
    lines = conform_ads_lines(Tables(spark, base_dir).ads_lines)
    clean = land(lines.where("reason = ''"), "conformed_lines", ["cms_id", "upload_month"])
    rejected = land(lines.where("reason <> ''"), "quarantined_lines", ["cms_id", "upload_month"])
    both = clean.unionByName(rejected)
    land(quarantine_counts(both), "conformed_counts", ["cms_id", "upload_month"])
    return both


def unified_revenue_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unified_revenue(t.ads_lines, t.subscription_lines)


def statement_totals_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return statement_totals(t.ads_lines, t.subscription_lines, t.tax_rates)


def export_statement_lines_job(spark, base_dir: str) -> DataFrame:
    lines = export_statement_lines(Tables(spark, base_dir).ads_lines).select(*EXPORT_COLUMNS)
    return write_csv_export(lines, new_run_folder(spark, "exports/statement_lines"))


def export_premium_lines_job(spark, base_dir: str) -> DataFrame:
    subs = Tables(spark, base_dir).subscription_lines
    return export_premium_lines(subs, new_run_folder(spark, "exports/premium_lines")).select("kind", *PREMIUM_EXPORT_COLUMNS)


def claim_summary_by_file_job(spark, base_dir: str) -> DataFrame:
    return claim_summary_by_file(Tables(spark, base_dir).ads_lines)


def diff_statement_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return diff_statement(t.ads_lines, t.video_summary)


def metadata_completeness_job(spark, base_dir: str) -> DataFrame:
    return metadata_completeness(Tables(spark, base_dir).video_summary)


def duplicate_line_report_job(spark, base_dir: str) -> DataFrame:
    return duplicate_line_report(Tables(spark, base_dir).ads_lines)


# --- reference SQL ---------------------------------------------------------------------

from rightsflow.functions import sql_text as S


def _latest_sql(table: str, key: str, cols) -> str:
    return ", ".join(
        f"arg_max_null({c}, {{'d': snapshot_day, 'n': {c} IS NOT NULL, 'v': {c}}}) AS {c}" for c in cols)


ENRICH_ADS_STATEMENT_SQL = f"""WITH a AS (SELECT cms_id, asset_id, {_latest_sql('asset_snapshots', 'asset_id', ASSET_CATALOG_COLUMNS)}
    FROM asset_snapshots WHERE coalesce(asset_id, '') <> '' GROUP BY ALL),
v AS (SELECT cms_id, video_id, {_latest_sql('video_snapshots', 'video_id', VIDEO_CATALOG_COLUMNS)}
    FROM video_snapshots WHERE coalesce(video_id, '') <> '' GROUP BY ALL),
s AS (SELECT cms_id, video_id, max({S.nonblank('video_title')}) AS video_title,
    max({S.nonblank('channel_display_name')}) AS channel_display_name, max({S.nonblank('category')}) AS category,
    max(CASE WHEN regexp_full_match(trim(coalesce(video_duration_sec, '')), '[+-]?[0-9]+')
      THEN try_cast(trim(video_duration_sec) AS INTEGER) END) AS dur
    FROM video_summary WHERE upload_month = 202403 GROUP BY ALL)
SELECT l.cms_id, l.video_id, coalesce(l.asset_id, '') AS asset_id,
  coalesce({S.nonempty('l.isrc')}, {S.nonempty('a.isrc')}, '') AS isrc,
  coalesce({S.nonempty('l.upc')}, {S.nonempty('a.upc')}, '') AS upc,
  coalesce(a.artist, '') AS artist, coalesce(a.asset_title, '') AS asset_title, coalesce(a.album, '') AS album,
  coalesce(a.label, '') AS label, coalesce(s.video_title, v.video_title, '') AS video_title,
  coalesce(s.channel_display_name, v.channel_display_name, '') AS channel_display_name,
  coalesce(s.category, v.category, '') AS category, coalesce(s.dur, v.video_length_sec, 0)::INTEGER AS video_duration_sec
FROM ads_lines l LEFT JOIN a ON l.cms_id = a.cms_id AND l.asset_id = a.asset_id
LEFT JOIN s ON l.cms_id = s.cms_id AND l.video_id = s.video_id
LEFT JOIN v ON l.cms_id = v.cms_id AND l.video_id = v.video_id
WHERE l.upload_month = 202403"""

_RATES = f"""(SELECT cms_id, upload_month, ch, src, max(r) AS r FROM (
  SELECT cms_id, upload_month, {S.uc('channel_id')} AS ch, revenue_source AS src,
    coalesce(CASE WHEN regexp_full_match(trim(coalesce(tax_rate, '')), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
      THEN try_cast(trim(tax_rate) AS DECIMAL(18,4)) END, 0) AS r
  FROM tax_rates WHERE trim(coalesce(channel_id, '')) <> '') GROUP BY ALL)"""


def _tax_sql(source: str, channel: str, gross: str) -> str:
    frac = f"(trunc(coalesce(t.r, 10) * 100)::DECIMAL(18,0) / 10000)::DECIMAL(9,4)"
    return (f"CASE WHEN l.country = 'US' THEN ({gross}::DECIMAL(18,10) * {frac})::DECIMAL(28,10) ELSE 0 END")


LOAD_ADS_STATEMENT_SQL = f"""WITH t AS (SELECT cms_id, upload_month, ch, max(r) AS r FROM {_RATES}
  WHERE contains(src, 'Ads') GROUP BY ALL),
l AS (SELECT *, {S.uc('channel_id')} AS ch2, {S.money('partner_rev_total')} AS p FROM ads_lines WHERE upload_month = 202403)
SELECT l.cms_id, l.upload_month, l.report_type, {S.day('l.day')} AS day, l.country, l.video_id, l.ch2 AS channel_id,
  l.asset_id, {S.uc('l.asset_channel_id')} AS asset_channel_id, {S.count('l.owned_views')} AS owned_views,
  {S.money('l.yt_rev_total')} AS yt_rev_total, l.p AS partner_rev_total, {S.adj('l.adjustment_type')} AS is_adjustment,
  {_tax_sql('Ads', 'ch2', 'l.p')} AS us_tax, (l.p - {_tax_sql('Ads', 'ch2', 'l.p')})::DECIMAL(28,10) AS net_revenue
FROM l LEFT JOIN t ON l.cms_id = t.cms_id AND l.upload_month = t.upload_month AND l.ch2 = t.ch"""

STATEMENT_TOTALS_SQL = f"""WITH ta AS (SELECT cms_id, upload_month, ch, max(r) AS r FROM {_RATES} WHERE contains(src, 'Ads') GROUP BY ALL),
ts AS (SELECT cms_id, upload_month, ch, max(r) AS r FROM {_RATES} WHERE contains(src, 'Subscription') GROUP BY ALL),
x AS (SELECT l.cms_id, l.report_type, l.p, {_tax_sql('Ads', 'ch2', 'l.p')} AS tax FROM
        (SELECT *, {S.uc('channel_id')} AS ch2, {S.money('partner_rev_total')} AS p FROM ads_lines WHERE upload_month = 202403) l
        LEFT JOIN ta t ON l.cms_id = t.cms_id AND l.upload_month = t.upload_month AND l.ch2 = t.ch
      UNION ALL
      SELECT l.cms_id, l.report_type, l.p, {_tax_sql('Subscription', 'ch2', 'l.p')} FROM
        (SELECT *, {S.uc('video_channel_id')} AS ch2, {S.money('partner_rev_total')} AS p FROM subscription_lines WHERE upload_month = 202403) l
        LEFT JOIN ts t ON l.cms_id = t.cms_id AND l.upload_month = t.upload_month AND l.ch2 = t.ch)
SELECT cms_id, report_type, count(*) AS rows, {S.msum('p')} AS partner_revenue, {S.msum('tax')} AS us_tax,
  {S.msum('p - tax')} AS net_revenue FROM x GROUP BY ALL
UNION ALL SELECT cms_id, 'ALL', count(*), {S.msum('p')}, {S.msum('tax')}, {S.msum('p - tax')} FROM x GROUP BY ALL"""

_CHECKED = f"""WITH l AS (SELECT *,
  CASE WHEN regexp_full_match(day, '[0-9]{{8}}') THEN try_strptime(day, '%Y%m%d')::DATE
       WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(day, '%Y-%m-%d')::DATE END AS d,
  CASE WHEN regexp_full_match(replace(coalesce(owned_views, ''), ',', ''), '[+-]?[0-9]+')
       THEN try_cast(replace(owned_views, ',', '') AS BIGINT) END AS v,
  ({' AND '.join(f"(coalesce({c}, '') = '' OR regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))" for c in ADS_MONEY_COLUMNS)}) AS money_ok
  FROM ads_lines),
c AS (SELECT *, CASE WHEN d IS NULL THEN 'bad_day' WHEN v IS NULL THEN 'bad_views' WHEN NOT money_ok THEN 'bad_money'
       WHEN trim(coalesce(video_id, '')) = '' THEN 'no_video' ELSE '' END AS reason FROM l)"""

CONFORM_ADS_LINES_SQL = f"""{_CHECKED}
SELECT cms_id, upload_month, file_name, video_id, d AS day, v AS owned_views,
  CASE WHEN trim(coalesce(partner_rev_total, '')) = '' THEN 0::DECIMAL(18,10)
       WHEN regexp_full_match(trim(partner_rev_total), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast(trim(partner_rev_total) AS DECIMAL(18,10)) END AS partner_rev_total, reason
FROM c WHERE upload_month = 202403"""

CLAIM_SUMMARY_BY_FILE_SQL = f"""{_CHECKED},
x AS (SELECT *, {S.money('yt_rev_total')} AS y, {S.money('partner_rev_total')} AS p FROM c)
SELECT cms_id, upload_month, report_type, file_name, count(*) AS lines, count(*) FILTER (WHERE reason = '') AS clean_lines,
  count(*) FILTER (WHERE reason <> '') AS rejected_lines, {S.msum('y')} AS yt_before,
  {S.msum("CASE WHEN reason = '' THEN y END")} AS yt_after, {S.msum('p')} AS partner_before,
  {S.msum("CASE WHEN reason = '' THEN p END")} AS partner_after FROM x GROUP BY ALL"""

EXPORT_PREMIUM_LINES_SQL = f"""SELECT CASE WHEN {S.adj()} THEN 'adj_sub' ELSE 'sub' END AS kind, {', '.join(PREMIUM_EXPORT_COLUMNS)}
FROM subscription_lines WHERE upload_month = 202403 AND coalesce(isrc, '') <> ''"""

UNIFIED_REVENUE_SQL = f"""SELECT 'ads' AS source, report_type AS sub_source, cms_id, upload_month, {S.day()} AS day, video_id,
  asset_id, {S.uc("coalesce(channel_id, '')")} AS channel_id, country, {S.count()} AS views,
  {S.money('yt_rev_total')} AS yt_revenue, {S.money('partner_rev_total')} AS partner_revenue FROM ads_lines
UNION ALL SELECT 'subscription', report_type, cms_id, upload_month, {S.day()}, video_id, asset_id,
  {S.uc("coalesce(video_channel_id, '')")}, country, {S.count()}, {S.money('yt_rev_total')}, {S.money('partner_rev_total')}
FROM subscription_lines"""

EXPORT_STATEMENT_LINES_SQL = f"""SELECT {', '.join(EXPORT_COLUMNS)} FROM ads_lines WHERE upload_month = 202403
  AND isrc IN (SELECT DISTINCT isrc FROM ads_lines WHERE upload_month = 202403 AND coalesce(isrc, '') <> ''
               ORDER BY isrc LIMIT 20) AND NOT {S.adj()}"""

DIFF_STATEMENT_SQL = f"""WITH l AS (SELECT cms_id, lower(trim(coalesce(video_id, ''))) AS k, {S.msum(S.money('partner_rev_total'))} AS p
    FROM ads_lines WHERE upload_month = 202403 AND NOT {S.adj()} GROUP BY ALL HAVING k <> ''),
r AS (SELECT DISTINCT cms_id, lower(trim(coalesce(video_id, ''))) AS k FROM video_summary WHERE upload_month = 202403
    AND lower(trim(coalesce(video_id, ''))) <> '')
SELECT coalesce(l.cms_id, r.cms_id) AS cms_id, coalesce(l.k, r.k) AS video_key,
  CASE WHEN l.k IS NOT NULL THEN 'ads_only' ELSE 'summary_only' END AS side, coalesce(l.p, 0)::DECIMAL(28,10) AS partner_revenue
FROM l FULL OUTER JOIN r ON l.cms_id = r.cms_id AND l.k = r.k WHERE l.k IS NULL OR r.k IS NULL"""

METADATA_COMPLETENESS_SQL = f"""SELECT cms_id, 'video_title' AS field, count({S.nonblank('video_title')}) AS filled,
  count(*) - count({S.nonblank('video_title')}) AS missing FROM video_summary WHERE upload_month = 202403 GROUP BY ALL
UNION ALL SELECT cms_id, 'channel_display_name', count({S.nonblank('channel_display_name')}),
  count(*) - count({S.nonblank('channel_display_name')}) FROM video_summary WHERE upload_month = 202403 GROUP BY ALL"""

DUPLICATE_LINE_REPORT_SQL = f"""SELECT file_name, sum(n)::BIGINT AS lines, count(*) AS distinct_lines, sum(n - 1)::BIGINT AS repeated,
  {S.msum(S.money('partner_rev_total') + ' * (n - 1)')} AS repeated_revenue
FROM (SELECT *, count(*) AS n FROM ads_lines GROUP BY ALL) GROUP BY file_name"""
