"""Rows in a total order, cut into blocks: neighbours and running totals without one task per group.

A window over a group needs the whole group in one task. Here the rows are range-partitioned by the
order instead and written with the number of their block. Windows then run within blocks, and what
crosses a border comes from a small table with one row for each block (and group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rightsflow.sources.staging import stage

BLOCK = "_block"


def in_blocks(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``df`` written in blocks that follow each other in ``order``, with the block's number in ``_block``.

    ``order`` should tell any two rows apart: rows that are equal in it share a block. Nulls come first.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(ranged.withColumn(BLOCK, F.spark_partition_id()), name)


def with_neighbours(blocks: DataFrame, order: Sequence[str], value: Column, before: str, after: str) -> DataFrame:
    """Rows of ``in_blocks`` with ``value`` of the row before and after each in two new columns, null at the ends."""
    inside = Window.partitionBy(BLOCK).orderBy(*order)
    rows = blocks.withColumn("_own", value)
    place = F.struct(*order)
    edges = rows.groupBy(BLOCK).agg(F.min_by("_own", place).alias("_first"), F.max_by("_own", place).alias("_last"))
    # One row for each block: their number is that of the tasks, not of the rows.
    by_block = Window.partitionBy(F.lit(0)).orderBy(BLOCK)
    edges = edges.select(BLOCK, F.lag("_last").over(by_block).alias("_above"), F.lead("_first").over(by_block).alias("_below"))
    rows = rows.withColumns({before: F.lag("_own").over(inside), after: F.lead("_own").over(inside)}).join(edges, BLOCK)
    return rows.withColumns({before: F.coalesce(before, "_above"), after: F.coalesce(after, "_below")}).drop("_own", "_above", "_below")
