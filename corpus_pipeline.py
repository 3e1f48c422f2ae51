"""From raw documents to a training corpus: five stages, each written before the next one reads it.

``run`` keeps documents of good quality, keeps one of each group of near copies, removes those that
repeat benchmark items, masks live-looking secrets and mixes the sources. Every stage but the last
returns the columns it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.llm.contamination import remove_contaminated
from rightsflow.llm.mixing import mix_sources
from rightsflow.llm.quality import keep_good_quality
from rightsflow.llm.secret_scan import mask_secrets
from rightsflow.llm.simhash import drop_near_duplicates
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return keep_good_quality(docs, Tables(spark, base_dir).labels)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return remove_contaminated(docs, Tables(spark, base_dir).benchmark)


def without_live_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mix_sources(docs)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark_text),
    ("secrets", without_live_secrets),
    ("source mixture", mixed_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mixed corpus made of the documents under ``base_dir``."""
    docs = Tables(spark, base_dir).documents
    for name, step in STAGES:
        docs = stage(step(spark, docs, base_dir), "corpus/" + name.replace(" ", "_"))
    return docs
