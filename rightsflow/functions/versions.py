"""Picking one version of a keyed record, written so hot keys never land in one task.

Each helper is an aggregation: Spark combines partial results map-side, so the shuffle
carries one candidate per key and map task instead of every row of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Version columns of these types fit Spark's hash aggregation buffers.
FIXED_WIDTH = (T.DateType, T.TimestampType, T.TimestampNTZType, T.IntegerType, T.LongType, T.ShortType,
               T.ByteType, T.DoubleType, T.FloatType, T.BooleanType)


def newest_only(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Rows whose ``version`` is the greatest of their key (a hash aggregate and a semi join).

    Picking among the survivors then touches about one row per key instead of a key's
    whole history.
    """
    newest = df.groupBy(*keys).agg(F.max(version).alias(version))
    return df.join(newest, [*keys, version], "left_semi")


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order`` (then in the remaining columns).

    When the leading order column is a date, time or number, the rows of each key's
    newest version are kept first (a hash aggregate and a semi join). The pick is then
    ``max(struct(order..., row))`` per key with a partial (map-side) step, so a key
    with many versions never needs a whole-group sort in one task.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    first = order[0] if order else None
    if isinstance(first, str) and isinstance(df.schema[first].dataType, FIXED_WIDTH):
        df = newest_only(df, keys, first)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                       *[F.col(c).alias(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.max(ordered).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])


def latest_delivery_keys(revenue: DataFrame) -> DataFrame:
    """Per ``(cms_id, day)`` the delivery to keep: greatest ``received_at``, then ``delivery_id``.

    The result has one row per tenant-day, so its size grows with days × tenants, not
    with rows; joins against it are left to adaptive execution, which broadcasts it
    only when its measured size is under the broadcast threshold.
    """
    # The distinct deliveries are a hash aggregate (combined map-side), so the ranking
    # window sees one row per delivery: a tenant-day's window holds its few deliveries,
    # however many rows the day has. A max aggregate in place of the window would let
    # the optimizer drop the distinct and aggregate every row again.
    deliveries = revenue.select("cms_id", "day", "received_at", "delivery_id").distinct()
    rank = F.row_number().over(Window.partitionBy("cms_id", "day")
                               .orderBy(F.col("received_at").desc(), F.col("delivery_id").desc()))
    return deliveries.withColumn("_rank", rank).where(F.col("_rank") == 1).select("cms_id", "day", "delivery_id")


def latest_deliveries(revenue: DataFrame) -> DataFrame:
    """Rows of each tenant-day's latest delivery; rows of older deliveries are dropped."""
    keep = latest_delivery_keys(revenue)
    return revenue.join(keep, ["cms_id", "day", "delivery_id"], "left_semi")


def sums_with_greatest_text(df: DataFrame, keys: Sequence[str], texts: Sequence[str],
                            sums: dict[str, Column], counts: Sequence[str] = ()) -> DataFrame:
    """Per key: sums of the ``sums`` expressions, a row count per ``counts`` name, and
    the greatest non-empty value of each ``texts`` column ('' when none).

    Spark aggregates text maxima by sorting, so the rows are first combined by a hash
    aggregate on ``keys`` plus the text values (numeric buffers only); the sort-based
    step then sees one row per distinct text combination instead of every input row.
    """
    keys, texts = list(keys), list(texts)
    pre = df.groupBy(*keys, *[F.nullif(F.coalesce(F.col(t), F.lit("")), F.lit("")).alias(t) for t in texts]).agg(
        *[F.sum(e).alias(n) for n, e in sums.items()], *[F.count(F.lit(1)).alias(c) for c in counts])
    return pre.groupBy(*keys).agg(
        *[F.coalesce(F.max(t), F.lit("")).alias(t) for t in texts],
        *[F.sum(n).alias(n) for n in sums], *[F.sum(c).cast("bigint").alias(c) for c in counts])
