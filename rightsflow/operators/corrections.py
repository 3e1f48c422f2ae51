"""Corrections of loaded statement lines: label reconciliation, label fixes, manual mappings.

Each correction is a left join from the lines to a key-unique mapping and returns the
corrected rows, never extra copies, so row counts and money are unchanged. The jobs
land the lines as delivered and rewrite only the tenant-months that a correction changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.functions import parse as P
from rightsflow.operators.catalog import latest_asset_metadata, latest_video_metadata, upsert_channel_labels
from rightsflow.operators.conform import for_month
from rightsflow.operators.reports import DEFAULT_MONTH
from rightsflow.sources.partitions import replace_periods, retract_partitions, rewrite_changed
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables
from rightsflow.streaming.common import new_run_folder

TENANT_MONTH = ["cms_id", "upload_month"]


def reconcile_labels(ads: DataFrame, channel_labels: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Set the tenant's label tag on a month's ads lines from the current channel label map.

    The lookup channel is the asset's channel if non-empty, else the uploader's, both
    ``UC``-prefixed; lines whose channel maps to a non-empty label are marked reconciled.
    """
    labels = (upsert_channel_labels(channel_labels)
              .where(F.col("label") != "")
              .select("cms_id", F.col("channel_id").alias("_lookup"), F.col("label").alias("_label")))
    lines = for_month(ads, month).withColumn("_lookup", P.owner_channel("asset_channel_id", "channel_id"))
    existing = P.text("asset_labels") if "asset_labels" in ads.columns else F.lit("")
    lines = lines.withColumn("_existing", existing)
    j = lines.join(labels, ["cms_id", "_lookup"], "left")
    fill = (F.col("_existing") == "") & F.col("_label").isNotNull()
    return j.select("cms_id", "upload_month", "video_id", P.text("_lookup").alias("lookup_channel_id"),
                    F.when(fill, F.col("_label")).otherwise(F.col("_existing")).alias("asset_labels"),
                    fill.alias("reconciled"))


def _mapping_frame(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def _reject_duplicates(keys: Sequence[str], what: str) -> None:
    seen, dup = set(), set()
    for k in keys:
        (dup if k in seen else seen).add(k)
    if dup:
        raise ValueError(f"duplicate {what}: {sorted(dup)[:10]}")


def _one_per_id(mappings: DataFrame, key: str, values: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """The mappings; the job fails if an id has several (for the same values of ``within``)."""
    row = F.struct(*values)
    keys = [*within, key]
    repeated = F.raise_error(F.concat(F.lit(f"duplicate {key}: "), F.col(key)))
    one = mappings.where(F.col(key).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(row).alias("_row"))
    return one.select(*keys, F.when(F.col("_n") > 1, repeated).otherwise(F.col("_row")).alias("_row")).select(*keys, "_row.*")


def default_label_corrections(ads: DataFrame, month: int = DEFAULT_MONTH, n: int = 5,
                              label: str = "Corrected Label") -> DataFrame:
    """The ``n`` smallest non-empty asset ids of the month, each with ``label``."""
    ids = (for_month(ads, month).select("asset_id").where(P.nonempty("asset_id").isNotNull())
           .distinct().orderBy("asset_id").limit(n))
    return ids.withColumn("label", F.lit(label))


def correct_labels(ads: DataFrame, corrections=None, month: int = DEFAULT_MONTH) -> DataFrame:
    """Set the record label of chosen assets on a month's ads lines and mark them corrected.

    ``corrections`` is a list of ``(asset_id, label)`` pairs or a DataFrame with those
    columns; an asset listed twice is rejected.
    """
    spark = ads.sparkSession
    if corrections is None:
        corrections = default_label_corrections(ads, month)
    elif not isinstance(corrections, DataFrame):
        corrections = list(corrections)
        _reject_duplicates([a for a, _ in corrections], "asset ids in corrections")
        corrections = _mapping_frame(spark, corrections, "asset_id string, label string")
    fixes = _one_per_id(corrections.select(F.col("asset_id").alias("_asset"), F.col("label").alias("_fix")), "_asset", ["_fix"])
    lines = for_month(ads, month)
    j = lines.join(fixes, lines["asset_id"] == fixes["_asset"], "left")
    hit = F.col("_fix").isNotNull()
    return j.select("cms_id", "video_id", "asset_id", F.when(hit, F.col("_fix")).otherwise(F.lit("")).alias("label"),
                    hit.alias("corrected"))


def default_resolutions(subs: DataFrame, n: int = 10) -> DataFrame:
    """Mappings for the ``n`` smallest asset ids and the ``n`` smallest video ids of asset-less lines."""
    assets = (subs.select(F.col("asset_id").alias("resolve_id")).where(P.nonempty("resolve_id").isNotNull())
              .distinct().orderBy("resolve_id").limit(n)
              .select("resolve_id", F.lit("resolved").alias("asset_label"), F.lit("Resolved Artist").alias("artist")))
    videos = (subs.where(P.nonempty("asset_id").isNull()).select(F.col("video_id").alias("resolve_id"))
              .where(P.nonempty("resolve_id").isNotNull()).distinct().orderBy("resolve_id").limit(n)
              .select("resolve_id", F.lit("resolved").alias("asset_label"), F.lit("").alias("artist")))
    return assets.unionByName(videos)


def apply_resolutions(subs: DataFrame, mappings=None) -> DataFrame:
    """Premium lines of all months with manual mappings applied; see ``resolve_lines``."""
    return resolve_lines(subs, mappings).drop("changed")


def resolve_lines(subs: DataFrame, mappings=None) -> DataFrame:
    """Apply manual mappings to all months of premium lines.

    A line matches on its asset id, or its video id when it has no asset. A match always
    sets ``asset_labels``; the artist only when the mapping supplies one. ``mappings`` is
    a list of ``(resolve_id, asset_label, artist)`` or a DataFrame; repeated ids are rejected.
    ``changed`` tells whether a mapping gave the line another value.
    """
    spark = subs.sparkSession
    if mappings is None:
        mappings = default_resolutions(subs)
    elif not isinstance(mappings, DataFrame):
        mappings = list(mappings)
        _reject_duplicates([m[0] for m in mappings], "resolve ids in mappings")
        mappings = _mapping_frame(spark, mappings, "resolve_id string, asset_label string, artist string")
    m = _one_per_id(mappings.select(F.col("resolve_id").alias("_rid"), F.col("asset_label").alias("_label"),
                                    F.col("artist").alias("_artist")), "_rid", ["_label", "_artist"])
    rid = F.when(P.nonempty("asset_id").isNotNull(), F.col("asset_id")).otherwise(F.col("video_id"))
    j = subs.withColumn("_rid", rid).join(m, "_rid", "left")
    hit = F.col("_label").isNotNull()
    new = {"asset_labels": F.when(hit, F.col("_label")).otherwise(F.col("asset_labels")),
           "artist": F.when(hit & (P.text("_artist") != ""), F.col("_artist")).otherwise(F.col("artist"))}
    return j.select("cms_id", "upload_month", "video_id", "asset_id", *[v.alias(c) for c, v in new.items()], differs(new, j).alias("changed"))


def differs(new: Mapping[str, Column], lines: DataFrame) -> Column:
    """Whether any of the ``new`` values is not the line's own."""
    own = {c: F.col(c) if c in lines.columns else F.lit("") for c in new}
    return reduce(or_, [~v.eqNullSafe(own[c]) for c, v in new.items()])


#: The statement field that each value of a metadata mapping sets.
MAPPED_FIELDS = {"asset_labels": "asset_label", "asset_title": "asset_title", "artist": "artist", "isrc": "isrc", "upc": "upc",
                 "label": "record_label"}


def catalog_mappings(asset_snapshots: DataFrame, video_snapshots: DataFrame) -> DataFrame:
    """Metadata mappings from the current catalogs: each asset's values, under its id and its videos' ids."""
    assets = latest_asset_metadata(asset_snapshots).select("cms_id", "asset_id", F.col("asset_labels").alias("asset_label"), "asset_title",
                                                           "artist", "isrc", "upc", F.col("label").alias("record_label"))
    videos = latest_video_metadata(video_snapshots).select("cms_id", "asset_id", F.col("video_id").alias("resolve_id"))
    return assets.withColumn("resolve_id", F.col("asset_id")).unionByName(assets.join(videos, ["cms_id", "asset_id"])).drop("asset_id")


def resolve_metadata(lines: DataFrame, mappings: DataFrame) -> DataFrame:
    """Statement lines with their tenant's manual metadata mappings applied.

    ``resolved`` tells which lines matched, ``changed`` which got another value.

    A line matches on its asset id, or on its video id when it has no asset. It takes the
    mapping's label tag, even an empty one, and its other values where they are not empty.
    The job fails if a tenant has several mappings for an id.
    """
    by_id = _one_per_id(mappings.where(P.nonempty("resolve_id").isNotNull()).select(
        "cms_id", F.col("resolve_id").alias("_id"), *[F.col(m).alias(f"_{m}") for m in MAPPED_FIELDS.values()], F.lit(True).alias("_hit")),
        "_id", [*(f"_{m}" for m in MAPPED_FIELDS.values()), "_hit"], within=["cms_id"])
    line_id = F.coalesce(P.nonempty("asset_id"), P.spread_key("video_id", *lines.columns))
    own = {f: F.col(f) if f in lines.columns else F.lit("") for f in MAPPED_FIELDS}
    hit = F.coalesce("_hit", F.lit(False))
    new = {f: F.when(hit, F.col("_asset_label") if f == "asset_labels" else F.coalesce(P.nonempty(f"_{MAPPED_FIELDS[f]}"), value)).otherwise(value)
           for f, value in own.items()}
    return lines.withColumn("_id", line_id).join(by_id, ["cms_id", "_id"], "left").select(
        *TENANT_MONTH, "video_id", "asset_id", *[value.alias(f) for f, value in new.items()], hit.alias("resolved"), differs(new, lines).alias("changed"))


STATEMENT_TABLES = ("ads_lines", "subscription_lines", "video_summary", "tax_rates")


def busiest_tenant(ads: DataFrame) -> DataFrame:
    """The tenant with the most ads lines (ties: the smallest id), as a one-row DataFrame."""
    return ads.groupBy("cms_id").count().orderBy(F.col("count").desc(), "cms_id").limit(1).select("cms_id")


def retract_period(spark: SparkSession, paths: Mapping[str, str], cms_id: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Delete a tenant-month from stored tables (name to path, as ``replace_periods`` writes them).

    Returns ``table_name, rows_remaining, rows_removed``, counted in the stored tables before
    and after. Files of other periods are not touched.
    """
    counts = []
    for name, path in paths.items():
        schema = spark.read.parquet(path).schema
        before = spark.read.schema(schema).parquet(path)
        rows = before.count()
        if not before.where((F.col("cms_id") == cms_id) & (F.col("upload_month") == int(month))).isEmpty():
            retract_partitions(spark, path, [f"{c}_period" for c in TENANT_MONTH],
                               [{"cms_id_period": cms_id, "upload_month_period": int(month)}])
        remaining = spark.read.schema(schema).parquet(path).count()
        counts.append((name, remaining, rows - remaining))
    return spark.createDataFrame(counts, "table_name string, rows_remaining long, rows_removed long")


# --- jobs ------------------------------------------------------------------------------


def reconcile_labels_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    path = new_run_folder(spark, "tables/labelled_lines")
    replace_periods(reconcile_labels(t.ads_lines, t.channel_labels.where("false")), path, TENANT_MONTH)
    return rewrite_changed(reconcile_labels(t.ads_lines, t.channel_labels), F.col("reconciled"), path, TENANT_MONTH)


def correct_labels_job(spark, base_dir: str) -> DataFrame:
    return correct_labels(Tables(spark, base_dir).ads_lines)


def apply_resolutions_job(spark, base_dir: str) -> DataFrame:
    subs = Tables(spark, base_dir).subscription_lines
    path = new_run_folder(spark, "tables/resolved_lines")
    replace_periods(subs.select(*TENANT_MONTH, "video_id", "asset_id", "asset_labels", "artist"), path, TENANT_MONTH)
    return rewrite_changed(resolve_lines(subs), F.col("changed"), path, TENANT_MONTH)


def resolve_statement_metadata_job(spark, base_dir: str) -> DataFrame:
    """Both statement tables with the catalogs' metadata; only tenant-months with a changed line are rewritten."""
    t = Tables(spark, base_dir)
    mappings = stage(catalog_mappings(t.asset_snapshots, t.video_snapshots), "metadata_mappings")
    tables = []
    for source, lines in (("ads", t.ads_lines), ("subscription", t.subscription_lines)):
        path = new_run_folder(spark, f"tables/resolved_{source}")
        replace_periods(resolve_metadata(lines, mappings.where("false")).drop("resolved", "changed"), path, TENANT_MONTH)
        written = rewrite_changed(resolve_metadata(lines, mappings), F.col("changed"), path, TENANT_MONTH)
        # Applied again the mappings change nothing; they tell which lines they match.
        tables.append(resolve_metadata(written, mappings).select(F.lit(source).alias("source"), "*").drop("changed"))
    return tables[0].unionByName(tables[1])


def retract_period_job(spark, base_dir: str) -> DataFrame:
    """Land the statement tables and delete the busiest tenant's default month from them."""
    t = Tables(spark, base_dir)
    paths = {name: new_run_folder(spark, f"tables/{name}") for name in STATEMENT_TABLES}
    for name, path in paths.items():
        replace_periods(t.read(name), path, TENANT_MONTH)
    return retract_period(spark, paths, busiest_tenant(t.ads_lines).first().cms_id)


# --- reference SQL ---------------------------------------------------------------------

from rightsflow.functions import sql_text as S
from rightsflow.operators.catalog import LATEST_ASSET_METADATA_SQL, LATEST_VIDEO_METADATA_SQL

RECONCILE_LABELS_SQL = f"""WITH m AS (SELECT cms_id, channel_id, label FROM (
    SELECT *, row_number() OVER (PARTITION BY cms_id, channel_id ORDER BY updated_at DESC, label DESC) AS rn
    FROM channel_labels) WHERE rn = 1 AND label <> ''),
l AS (SELECT *, {S.owner('asset_channel_id', 'channel_id')} AS lk FROM ads_lines WHERE upload_month = 202403)
SELECT l.cms_id, l.upload_month, l.video_id, coalesce(l.lk, '') AS lookup_channel_id, coalesce(m.label, '') AS asset_labels,
  m.label IS NOT NULL AS reconciled
FROM l LEFT JOIN m ON l.cms_id = m.cms_id AND l.lk = m.channel_id"""

CORRECT_LABELS_SQL = """WITH c AS (SELECT DISTINCT asset_id FROM ads_lines WHERE upload_month = 202403 AND coalesce(asset_id, '') <> ''
    ORDER BY asset_id LIMIT 5)
SELECT l.cms_id, l.video_id, l.asset_id, CASE WHEN c.asset_id IS NOT NULL THEN 'Corrected Label' ELSE '' END AS label,
  c.asset_id IS NOT NULL AS corrected
FROM ads_lines l LEFT JOIN c ON l.asset_id = c.asset_id WHERE l.upload_month = 202403"""

APPLY_RESOLUTIONS_SQL = """WITH a AS (SELECT DISTINCT asset_id AS rid FROM subscription_lines WHERE coalesce(asset_id, '') <> ''
    ORDER BY rid LIMIT 10),
v AS (SELECT DISTINCT video_id AS rid FROM subscription_lines WHERE coalesce(asset_id, '') = '' AND coalesce(video_id, '') <> ''
    ORDER BY rid LIMIT 10),
m AS (SELECT rid, 'resolved' AS lab, 'Resolved Artist' AS art FROM a UNION ALL SELECT rid, 'resolved', '' FROM v)
SELECT s.cms_id, s.upload_month, s.video_id, s.asset_id,
  CASE WHEN m.rid IS NOT NULL THEN m.lab ELSE s.asset_labels END AS asset_labels,
  CASE WHEN m.rid IS NOT NULL AND m.art <> '' THEN m.art ELSE s.artist END AS artist
FROM subscription_lines s LEFT JOIN m
  ON m.rid = CASE WHEN coalesce(s.asset_id, '') <> '' THEN s.asset_id ELSE s.video_id END"""

RESOLVE_STATEMENT_METADATA_SQL = f"""WITH a AS (SELECT * FROM ({LATEST_ASSET_METADATA_SQL})), v AS (SELECT * FROM ({LATEST_VIDEO_METADATA_SQL})),
m AS (SELECT cms_id, asset_id AS id, asset_labels, asset_title, artist, isrc, upc, label FROM a
  UNION ALL SELECT a.cms_id, v.video_id, a.asset_labels, a.asset_title, a.artist, a.isrc, a.upc, a.label FROM a JOIN v USING (cms_id, asset_id)),
l AS (SELECT 'ads' AS source, cms_id, upload_month, video_id, asset_id, '' AS asset_labels, '' AS asset_title, '' AS artist, isrc, upc, '' AS label FROM ads_lines
  UNION ALL SELECT 'subscription', cms_id, upload_month, video_id, asset_id, asset_labels, asset_title, artist, isrc, upc, label FROM subscription_lines)
SELECT l.source, l.cms_id, l.upload_month, l.video_id, l.asset_id,
  CASE WHEN m.id IS NOT NULL THEN m.asset_labels ELSE l.asset_labels END AS asset_labels,
  {', '.join(f"CASE WHEN m.{c} <> '' THEN m.{c} ELSE l.{c} END AS {c}" for c in ('asset_title', 'artist', 'isrc', 'upc', 'label'))},
  m.id IS NOT NULL AS resolved
FROM l LEFT JOIN m ON m.cms_id = l.cms_id AND m.id <> '' AND m.id = CASE WHEN coalesce(l.asset_id, '') <> '' THEN l.asset_id ELSE l.video_id END"""

RETRACT_PERIOD_SQL = """WITH t AS (SELECT cms_id FROM ads_lines GROUP BY cms_id ORDER BY count(*) DESC, cms_id LIMIT 1)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name,
  count(*) FILTER (WHERE NOT (cms_id = (SELECT cms_id FROM t) AND upload_month = 202403)) AS rows_remaining,
  count(*) FILTER (WHERE cms_id = (SELECT cms_id FROM t) AND upload_month = 202403) AS rows_removed FROM {n}"""
    for n in STATEMENT_TABLES)
