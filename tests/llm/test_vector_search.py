"""Top-k search against multiplying all pairs out."""

import math
import random

import pytest
from pyspark.sql import functions as F

from rightsflow.llm.vector_search import nearest


def plain(rows, k):
    ok = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
          if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v in {i: v for i, v in ok if i % 10 == 0}.items():
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in ok if j != i)[:k]
        out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("n,block_queries", [(900, 20_000), (300, 7), (6, 20_000)])
def test_equals_all_pairs(spark, n, block_queries):
    random.seed(n)
    rows = [(i, [random.gauss(i % 5 / 5, 1) for _ in range(20)]) for i in range(n)]
    rows += [(1001, rows[3][1]), (1002, rows[3][1]), (1002, rows[3][1]), (1003, [1e3] * 3), (1004, None), (1005, []), (1010, None),
             (1006, [1.0, None]), (1007, [math.nan] * 20), (1008, [math.inf] * 20), (None, [1.0] * 20), (1020, [0.0] * 20)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("kept")).repartition(3)
    found = nearest(df, F.col("vec_id") % 10 == 0, block_queries=block_queries)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(df, F.col("vec_id") % 10 == 0).count() == 0
