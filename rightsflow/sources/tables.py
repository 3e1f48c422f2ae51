"""Named warehouse tables stored as Parquet under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Statement tables arrive as text: every column is declared a string except the
# statement month chosen by the uploader. Reading with a declared schema (instead of
# trusting the file footer) keeps a file with a differently typed column from
# silently changing the plan.
ADS_TEXT_COLUMNS = [
    "cms_id", "upload_month", "report_type", "file_name", "day", "country", "video_id",
    "channel_id", "asset_id", "asset_channel_id", "asset_type", "content_type", "policy",
    "claim_type", "claim_origin", "custom_id", "isrc", "grid", "upc", "owned_views",
    "yt_rev_auction", "yt_rev_reserved", "yt_rev_partner_sold_youtube_served",
    "yt_rev_partner_sold_partner_served", "yt_rev_total",
    "partner_rev_auction", "partner_rev_reserved", "partner_rev_partner_sold_youtube_served",
    "partner_rev_partner_sold_partner_served", "partner_rev_total", "adjustment_type",
]

SUBSCRIPTION_TEXT_COLUMNS = [
    "cms_id", "upload_month", "report_type", "file_name", "day", "country", "video_id",
    "video_channel_id", "asset_id", "asset_channel_id", "asset_title", "asset_labels",
    "asset_type", "custom_id", "isrc", "upc", "grid", "artist", "album", "label",
    "claim_type", "content_type", "offer", "owned_views", "monetized_views_audio",
    "monetized_views_audiovisual", "monetized_views", "yt_rev_total", "partner_rev_pro_rata",
    "partner_rev_per_sub_min", "partner_rev_total", "adjustment_type",
]


def text_schema(columns: list[str], ints: tuple[str, ...] = ("upload_month",)) -> T.StructType:
    return T.StructType([
        T.StructField(c, T.IntegerType() if c in ints else T.StringType(), True) for c in columns
    ])


STATEMENT_SCHEMAS = {
    "ads_lines": text_schema(ADS_TEXT_COLUMNS),
    "subscription_lines": text_schema(SUBSCRIPTION_TEXT_COLUMNS),
}


class Tables:
    """Access to the warehouse tables under ``base_dir`` (``<base_dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = STATEMENT_SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
