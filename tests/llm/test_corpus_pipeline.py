"""The stages over the sample tables and over rows with nulls and repeats."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables


def test_every_stage_decides_and_keeps_the_columns(spark, sf_dir):
    docs = Tables(spark, sf_dir).documents.withColumn("_metadata", F.lit("a column with a name that files use"))
    columns, counts = docs.columns, [docs.count()]
    for name, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, sf_dir), "test_stage")
        counts.append(docs.count())
        assert docs.columns[:len(columns)] == columns, name
    raw, good, single, clean, masked, mixed = counts
    assert raw > good > single > clean == masked and mixed > masked / 2


@pytest.mark.parametrize("folder", ["odd"])
def test_nulls_and_repeated_rows(spark, sf_dir, folder):
    odd = os.path.join(os.path.dirname(sf_dir), folder)
    if not os.path.isdir(odd):
        pytest.skip("no odd tables here")
    assert corpus_pipeline.run(spark, odd).count() > 100


def test_empty_table(spark, sf_dir):
    docs = Tables(spark, sf_dir).documents.where("false")
    for _, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, sf_dir), "test_stage")
    assert docs.count() == 0
