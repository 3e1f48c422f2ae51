"""Replication rates, Poisson draws and the mixture that results."""

import math

from pyspark.sql import functions as F

from rightsflow.llm.mixing import mix_sources, poisson_steps


def test_distribution_function():
    for mean in (0.0, 0.3, 5.0, 5000.0):
        first, steps = poisson_steps(mean)
        assert abs(steps[-1] - 1) < 1e-9
        average = sum((first + i) * (b - a) for i, (a, b) in enumerate(zip([0, *steps], steps)))
        assert math.isclose(average, mean, rel_tol=1e-9, abs_tol=1e-9)


def test_mixture_reaches_target_weights_and_repeats(spark):
    # One source holds most rows; all texts have ten characters.
    rows = [(i, "x" * 10, "hot" if i % 10 else "rare", i) for i in range(20_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, copy long")
    mixed = mix_sources(df, {"hot": 1, "rare": 1})
    assert mixed.columns == [*df.columns, "copy_"]
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["hot"] - 10_000) < 500 and abs(counts["rare"] - 10_000) < 500
    assert mixed.agg(F.max("copy_")).first()[0] > 8
    digest = lambda d: d.agg(F.sum(F.xxhash64("doc_id", "copy_").cast("decimal(38,0)")), F.count("*")).first()
    assert digest(mixed) == digest(mix_sources(df.repartition(7), {"hot": 1, "rare": 1}))
    ids = [r.doc_id for r in mixed.limit(500).collect()]
    assert ids != sorted(ids)


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    df = spark.createDataFrame([(None, f"text {i}", "a") for i in range(5000)], "doc_id long, text string, source string")
    assert abs(mix_sources(df).count() - 5000) < 350
    copies = {r.text: r["count"] for r in mix_sources(df).groupBy("text").count().collect()}
    # About one in e documents has no copy at a mean of one, and the plain draw gives the same numbers.
    first, steps = poisson_steps(1.0)
    hashes = df.select("text", F.shiftrightunsigned(F.xxhash64(F.lit(17), "doc_id", "text"), 11).alias("h")).collect()
    assert copies == {r.text: n for r in hashes if (n := first + sum(s < (r.h + 0.5) / 2**53 for s in steps))}


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "", "a"), (3, "x" * 100_000, "a"), (4, "abc", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mix_sources(df, size=50).select("source").distinct().count() == 3
    assert {r.source for r in mix_sources(df, {"b": 1}, size=50).collect()} == {"b"}
    assert mix_sources(df.limit(0)).count() == 0
