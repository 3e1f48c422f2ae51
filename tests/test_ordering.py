"""Neighbours across block borders against a plain sorted list."""

import random

import pytest
from pyspark.sql import functions as F

from rightsflow.functions.ordering import in_blocks, with_neighbours


@pytest.fixture
def many_blocks(spark):
    """Small blocks stay apart instead of being merged."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, "true")


def test_neighbours(spark, many_blocks):
    random.seed(1)
    rows = sorted({("hot" if random.random() < 0.5 else random.choice("abcde"), random.randrange(10**6)) for _ in range(3000)})
    df = spark.createDataFrame(rows, "k string, n long").repartition(7)
    blocks = in_blocks(df, ["k", "n"], "test_blocks")
    assert blocks.select("_block").distinct().count() > 1
    out = sorted((r.k, r.n, r.before, r.after) for r in with_neighbours(blocks, ["k", "n"], F.col("n"), "before", "after").collect())
    numbers = [None, *[n for _, n in rows], None]
    assert out == [(k, n, numbers[i], numbers[i + 2]) for i, (k, n) in enumerate(rows)]
