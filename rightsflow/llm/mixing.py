"""Mixing the sources of a corpus to target weights by Poisson replication.

A source's mean repetition rate is its target share of all characters over its present share.
Each document draws its number of copies from a Poisson distribution with that mean, by inverting
it at a number hashed from the document's id and the seed: reruns and retried tasks draw the same.
The copies are then dealt over all partitions and sorted within them in random order.

Only sources' sizes are gathered, not documents; the small table of rates is joined, so Spark
broadcasts it only while its stored size allows that.

Defined results for odd rows: a null source is a source of its own; sources without a given weight
get the weight 0 if others have one; empty and null texts count as one character, so that every
source has a size; repeated rows under one id draw the same number, as do equal texts without an id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.llm.text import col, free_name
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables

SEED = 17
#: Without given weights, a source's target is its present share to this power: small sources gain.
TEMPERATURE = 0.7


def poisson_steps(mean: float) -> tuple[int, list[float]]:
    """The distribution function where it rises: from which count on, and its value at each count."""
    first = max(0, math.floor(mean - 12 * math.sqrt(mean) - 12))
    counts = range(first, math.ceil(mean + 12 * math.sqrt(mean) + 24))
    log_mean = math.log(mean) if mean > 0 else -math.inf
    chances = [math.exp((k * log_mean if k else 0.0) - mean - math.lgamma(k + 1)) for k in counts]
    return first, np.cumsum(chances).tolist()


def repetition_rates(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                     weights: Mapping[str, float] | None = None, temperature: float = TEMPERATURE, size: float = 1.0) -> DataFrame:
    """Mean copies of each ``source``'s documents, for a result of ``size`` times the present characters."""
    sizes = stage(docs.groupBy(col(source_col).alias("source")).agg(
        F.sum(F.greatest(F.lit(1), F.length(col(text_col)))).cast("double").alias("chars")), "source_sizes")
    if weights is None:
        goals = sizes.withColumn("weight", F.pow("chars", F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "given string, weight double")
        goals = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given").fillna(0.0, ["weight"])
    all_weights, all_chars = goals.agg(F.sum("weight"), F.sum("chars")).first()
    scale = size * (all_chars or 0.0) / (all_weights or 1.0)
    return goals.select("source", (F.col("weight") * scale / F.col("chars")).alias("mean_copies"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", seed: int = SEED, size: float = 1.0, copy_col: str = "copy") -> DataFrame:
    """``docs`` repeated to the target mixture in random order, with the number of the copy in ``copy_col``."""

    @F.pandas_udf("first int, steps array<double>")
    def steps(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for means in batches:
            yield pd.DataFrame([poisson_steps(m) for m in means], columns=["first", "steps"])

    source, chances, order, copy = (free_name(docs, x) for x in ("mixed_source", "chances", "order", copy_col))
    rates = stage(repetition_rates(docs, source_col, text_col, weights, size=size)
                  .select(F.col("source").alias(source), steps("mean_copies").alias(chances)), "repetition_rates")
    # Documents without an id are told apart by their text.
    drawn_by = F.xxhash64(F.lit(seed), col(id_col), F.when(col(id_col).isNull(), col(text_col)))
    draw = (F.shiftrightunsigned(drawn_by, 11) + 0.5) / float(1 << 53)
    copies = F.col(chances)["first"] + F.size(F.filter(F.col(chances)["steps"], lambda step: step < draw))
    drawn = docs.join(rates, col(source_col).eqNullSafe(F.col(source))).withColumn(chances, copies).where(F.col(chances) > 0)
    return (drawn.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(chances))))
            .withColumn(order, F.xxhash64(F.lit(seed), col(id_col), F.col(copy), F.monotonically_increasing_id()))
            .repartition(F.col(order)).sortWithinPartitions(order).select(*map(col, docs.columns), copy))


def mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents mixed so that small sources weigh more than their size."""
    return mix_sources(Tables(spark, base_dir).documents)
