"""Hard negatives against multiplying all pairs out, on made-up vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rightsflow.llm import hard_negatives as H


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (65, 47, 131), (128, 128, 128)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(3)
    a, b = rng.integers(-2**20, 2**20, shape[:2]), rng.integers(-2**20, 2**20, shape[1:])
    assert (H.strassen(a, b) == a @ b).all()


def plain(rows, every):
    ok = [(i, lab, v) for i, lab, v in rows if None not in (i, lab, v) and None not in v]
    dot = lambda v, w: sum(a * b for a, b in zip(v, w))
    out = []
    for a in sorted({i for i, _, _ in ok if i % every == 0}):
        lab, v = min((lab, v) for i, lab, v in ok if i == a)
        ranked = sorted((-dot(v, w), i, other) for i, other, w in ok if i != a)
        for p, s in sorted({(i, -s) for s, i, other in [r for r in ranked if r[2] == lab][:5]}):
            near = [(i, -n) for n, i, other in ranked if other != lab and 80 * s <= -100 * n <= 100 * s][:5]
            out += [(a, p, rank, i, s, n) for rank, (i, n) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(4096, 16_384, 512, 4096), (7, 50, 3, 20)])
def test_equals_all_pairs(spark, monkeypatch, blocks):
    for name, size in zip(("ANCHOR_BLOCK", "CANDIDATE_BLOCK", "ANCHOR_TILE", "CANDIDATE_TILE"), blocks, strict=True):
        monkeypatch.setattr(H, name, size)
    random.seed(5)
    rows = [(i, str(i % 4), [random.randint(-5, 30) for _ in range(6)]) for i in range(400)]
    rows += [(401, "1", rows[8][2]), (402, "2", rows[8][2]), (403, None, [9] * 6), (404, "1", None), (405, "1", [None] * 6), (406, "3", []),
             (410, "2", [50] * 3), (None, "1", [9] * 6), (420, "only one", [20] * 6), (430, "0", [-20] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, label string, vector array<long>").withColumn("rank", F.lit(1)).repartition(3)
    found = H.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)


def test_odd_tables(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert H.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    same = spark.createDataFrame([(10, 1, [1, 2])] * 3 + [(11, 2, [1, 2])] * 3 + [(12, 1, [1, 2])] * 2, "vec_id long, label int, vector array<int>")
    assert sorted(map(tuple, H.hard_negatives(same, F.col("vec_id") == 10).collect())) == [(10, 12, r, 11, 5, 5) for r in (1, 2, 3)]
