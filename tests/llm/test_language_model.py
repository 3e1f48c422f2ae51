"""The sharded model against plain counting, and its sequences against NumPy's search."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rightsflow.llm.elias_fano import EliasFano
from rightsflow.llm.language_model import PRIOR, score_texts


@pytest.mark.parametrize("top,n", [(2**64 - 1, 3000), (200, 150), (10**6, 1), (5, 0), (2**40, 20_000)])
def test_elias_fano_sequence(top, n):
    random.seed(n)
    values = np.array(sorted(random.randint(0, top) for _ in range(n)), np.uint64)
    sequence = EliasFano(values)
    assert (sequence.get(np.arange(n)) == values).all()
    wanted = np.array([0, top, *values[:500].tolist(), *(random.randint(0, top) for _ in range(2000))], np.uint64)
    assert (sequence.successor(wanted) == np.searchsorted(values, wanted)).all()


@pytest.mark.parametrize("shard_tokens,frequent", [(2_000_000, 10**9), (500, 300), (100, 5)])
def test_scores_equal_plain_counts(spark, shard_tokens, frequent):
    random.seed(2)
    words = [f"w{i}" for i in range(80)] + ["É"] * 20
    rows = [(i, " ".join(random.choices(words, [1000 / (k + 1) for k in range(100)], k=random.randint(0, 60))), i % 5 != 1) for i in range(200)]
    rows += [(200, None, True), (None, " \n", False), (7, "The THE the", True), (7, "The THE the", None), (201, "w1 " * 3000, False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learns boolean").repartition(3)
    tokens = lambda text: [*(text or "").lower().split(), None]
    single, pairs = Counter(), Counter()
    for _, text, learns in rows:
        if learns:
            t = tokens(text)
            single.update(t)
            pairs.update(zip(["<s>", *t], t))
    total, kinds, texts = sum(single.values()), len(single), sum(bool(r[2]) for r in rows)
    expected = []
    for key, text, _ in rows:
        t = tokens(text)
        p = {w: (single[w] + 0.5) / (total + 0.5 * (kinds + 1)) for w in t}
        score = sum(math.log10((pairs[v, w] + PRIOR * p[w]) / ((texts if v == "<s>" else single[v]) + PRIOR)) for v, w in zip(["<s>", *t], t))
        expected.append((key or -1, len(t), sum(single[w] > 0 for w in t), total, sum(math.log10(p[w]) for w in t), score))
    found = [(r.id or -1, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score)
             for r in score_texts(df, F.col("learns"), shard_tokens=shard_tokens, frequent=frequent).collect()]
    for a, b in zip(sorted(found), sorted(expected), strict=True):
        assert a[:4] == b[:4] and math.isclose(a[4], b[4], rel_tol=1e-9) and math.isclose(a[5], b[5], rel_tol=1e-3, abs_tol=1e-3)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
