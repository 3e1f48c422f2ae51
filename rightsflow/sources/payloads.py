"""Metric payloads of the speed layer: a column list plus rows of text values, as JSON.

One payload (or payload part) carries rows of one tenant-day delivery: ``columns`` names
the fields, ``rows`` holds the values by position. Scanning maps each row to the typed
metric fields by name with ``map_from_arrays``; absent fields get their defaults. The
row's position (part, index) is kept because transaction quotas are drawn in input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rightsflow.functions import parse as P

CHANNEL_TOTAL = T.StructType([
    T.StructField("channel_id", T.StringType()), T.StructField("channel_name", T.StringType()),
    T.StructField("total_revenue", T.StringType()), T.StructField("ad_revenue", T.StringType()),
    T.StructField("red_revenue", T.StringType()), T.StructField("transaction_revenue", T.StringType()),
])

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("cms_id", T.StringType()), T.StructField("day", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("part", T.IntegerType()), T.StructField("parts", T.IntegerType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("totalCmsRevenue", T.StringType()),
    T.StructField("channelTransactions", T.ArrayType(CHANNEL_TOTAL)),
])

# Names that senders of live metrics use for these fields.
SENT_NAMES = {
    "video_id": "video", "creator_content_type": "creatorContentType", "monetized_playbacks": "monetizedPlaybacks",
    "estimated_partner_revenue": "estimatedRevenue", "estimated_partner_ad_revenue": "estimatedAdRevenue",
    "estimated_partner_red_revenue": "estimatedRedPartnerRevenue",
    "estimated_partner_transaction_revenue": "estimatedTransactionRevenue",
}

# The typed metric fields of a payload row: name, kind.
METRIC_FIELDS = [
    ("video_id", "text"), ("asset_id", "text"), ("channel_id", "text"), ("country", "text"),
    ("claimed_status", "text"), ("uploader_type", "text"), ("creator_content_type", "text"),
    ("views", "count"), ("monetized_playbacks", "count"), ("ad_impressions", "count"),
    ("estimated_partner_revenue", "money"), ("estimated_partner_ad_revenue", "money"),
    ("estimated_partner_ad_auction_revenue", "money"), ("estimated_partner_ad_reserved_revenue", "money"),
    ("estimated_partner_red_revenue", "money"), ("estimated_partner_transaction_revenue", "money"),
    ("estimated_youtube_ad_revenue", "money"), ("cpm", "double"),
]


def archived_payloads(files: DataFrame) -> DataFrame:
    """Payloads of archived live-metrics files; a later upload of a tenant-day has a greater ``seq``.

    Files uploaded at the same time are told apart by their names, as parts of one payload.
    """
    sent = files.where("file_type = 'live_metrics'").select("cms_id", "uploaded_at", "file_name", F.from_json("content", PAYLOAD_SCHEMA).alias("p"))
    own = {"cms_id": F.col("cms_id"), "seq": F.unix_micros("uploaded_at"), "part": F.hash("file_name")}
    return sent.select(*[own.get(f.name, F.col(f"p.{f.name}")).alias(f.name) for f in PAYLOAD_SCHEMA])


def scan_metric_payload(payloads: DataFrame) -> DataFrame:
    """One typed row per payload row, with its tenant, day, sequence number and position."""
    rows = payloads.select("cms_id", P.parse_day("day").alias("day"), "seq", F.coalesce("part", F.lit(0)).alias("part"),
                           "columns", F.posexplode("rows").alias("pos", "_row"))
    m = F.map_from_arrays(F.col("columns"), F.col("_row"))
    fields = []
    for name, kind in METRIC_FIELDS:
        v = F.coalesce(F.try_element_at(m, F.lit(name)), F.try_element_at(m, F.lit(SENT_NAMES.get(name, name))))
        if kind == "text":
            fields.append(P.text(v).alias(name))
        elif kind == "count":
            fields.append(P.parse_count(v).alias(name))
        elif kind == "money":
            fields.append(P.parse_money(v).alias(name))
        else:
            fields.append(F.coalesce(F.trim(v).try_cast("double"), F.lit(0.0)).alias(name))
    return rows.select("cms_id", "day", "seq", "part", "pos", *fields)


def scan_channel_totals(payloads: DataFrame) -> DataFrame:
    """Caller-supplied channel totals per tenant-day payload (one row per channel)."""
    rows = payloads.select("cms_id", P.parse_day("day").alias("day"), "seq",
                           F.explode_outer("channelTransactions").alias("_c")).where(F.col("_c").isNotNull())
    return rows.select("cms_id", "day", "seq", P.uc_prefix(P.text("_c.channel_id")).alias("channel_id"),
                       *[P.parse_money(F.col(f"_c.{c}")).alias(c)
                         for c in ("total_revenue", "ad_revenue", "red_revenue", "transaction_revenue")]).distinct()


def scan_payload_totals(payloads: DataFrame) -> DataFrame:
    """The caller's total tenant revenue per tenant-day payload."""
    return (payloads.select("cms_id", P.parse_day("day").alias("day"), "seq",
                            P.parse_money("totalCmsRevenue").alias("total_cms_revenue"))
            .groupBy("cms_id", "day", "seq").agg(F.max("total_cms_revenue").alias("total_cms_revenue")))
