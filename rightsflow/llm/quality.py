"""Quality classification with a factorisation machine.

A text becomes a sparse vector: its hashed words, binned statistics of its structure (shares of
capitals, symbols, digits and so on, word length, repetition) and its metadata. The model adds a
weight for each feature and the inner product of two low-rank vectors for each pair of features;
with the identity ``sum_pairs = (square of sum - sum of squares) / 2`` a text is scored in time
linear in its words.

The model is fitted on the driver with a bounded sample: ``SAMPLE_PER_CLASS`` labelled documents
of either class, those with the smallest hashed ids, weighted to the classes' true shares. It has
a fixed size. Every text is scored whole, within the tasks that read it.

Defined results for odd rows: null and empty texts are scored by their structure alone; missing
metadata is a feature of its own; rows without a label teach nothing; without any labelled row of
one class the score is that of the other class's share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rightsflow.llm.text import col, fold, free_name, to_bytes
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables

WORD_BUCKETS = 1 << 16
BINS = 32
#: Each statistic is a group of bytes whose share of the text counts.
BYTE_GROUPS = {
    "capitals": range(65, 91), "letters": range(97, 123), "digits": range(48, 58), "spaces": b" \t\r\x0b\x0c",
    "line ends": b"\n", "sentence marks": b".,;:?'\"()-", "shouts": b"!", "symbols": b"#$%&*@^~", "bars": b"|_=<>[]{}\\/+`",
    "controls": [*range(9), *range(14, 32), 127], "non-ASCII": range(128, 256),
}
FACTORS = 8
SAMPLE_PER_CLASS = 4_000
EPOCHS, BATCH_ROWS, LEARNING_RATE, DECAY = 6, 128, 0.02, 1e-5
MIN_SCORE = 0.7
WORDS_AT_ONCE = 200_000
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2

GROUP_OF_BYTE = np.zeros((256, len(BYTE_GROUPS)))
for group, members in enumerate(BYTE_GROUPS.values()):
    GROUP_OF_BYTE[list(members), group] = 1


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of rows that begin at ``starts``, and each row's summed factors."""
        scaled = self.factors[index] * value[:, None]
        total = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), starts)
        linear = np.add.reduceat(self.weights[index] * value, starts)
        return self.bias + linear + ((total * total).sum(axis=1) - squares) / 2, total


def structure(raw: bytes, n_words: int, n_distinct: int, metadata: tuple) -> list[int]:
    """One feature for each statistic: its bin, placed after the word buckets."""
    size = max(1, len(raw))
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ GROUP_OF_BYTE / size
    bins = [*np.minimum(BINS - 1, np.sqrt(shares) * BINS).astype(int).tolist(), min(BINS - 1, len(raw).bit_length()),
            min(BINS - 1, 2 * (len(raw) // max(1, n_words))), int((BINS - 1) * n_distinct / max(1, n_words))]
    bins += [0 if x is None or x != x else min(BINS - 1, 1 + int(max(0, x)).bit_length()) for x in metadata]
    return [WORD_BUCKETS + BINS * at + b for at, b in enumerate(bins)]


def featurise(texts: list, metadata: list[tuple]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sparse rows (feature, value, row starts) in slices of about ``WORDS_AT_ONCE`` words."""
    hashed, sizes, raws, first = [], [], [], 0
    for at, text in enumerate(texts):
        raws.append(to_bytes(text))
        words = raws[-1].lower().split()
        hashed += map(crc32, words)
        sizes.append(len(words))
        if len(hashed) >= WORDS_AT_ONCE or at == len(texts) - 1:
            row = np.repeat(np.arange(len(sizes)), sizes)
            pairs = np.unique(row * WORD_BUCKETS + np.array(hashed, np.int64) % WORD_BUCKETS)
            distinct = np.bincount(pairs // WORD_BUCKETS, minlength=len(sizes))
            own = [structure(r, n, d, m) for r, n, d, m in zip(raws, sizes, distinct.tolist(), metadata[first:at + 1], strict=True)]
            width = len(own[0])
            starts = np.arange(len(sizes)) * width + np.cumsum(distinct) - distinct
            index, value = np.zeros(len(pairs) + width * len(sizes), np.int64), np.ones(len(pairs) + width * len(sizes), np.float32)
            head = (starts[:, None] + np.arange(width)).ravel()
            rest = np.ones(len(index), bool)
            rest[head] = False
            index[head], index[rest] = np.array(own).ravel(), pairs % WORD_BUCKETS
            value[rest] = np.repeat(1 / np.sqrt(np.maximum(1, distinct)), distinct)
            yield index, value, starts
            hashed, sizes, raws, first = [], [], [], at + 1


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, weights: np.ndarray, n_features: int) -> FactorisationMachine:
    """Minimise weighted logistic loss with Adam over shuffled batches."""
    random = np.random.default_rng(7)
    share = float(np.clip((labels * weights).sum() / max(weights.sum(), 1e-9), 1e-3, 1 - 1e-3))
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(n_features, np.float32),
                                 random.normal(0, 0.05, (n_features, FACTORS)).astype(np.float32))
    if len(set(labels.tolist())) < 2:
        model.factors[:] = 0
        return model
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (model.weights, model.factors)]
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), BATCH_ROWS):
            picked, step = order[at:at + BATCH_ROWS], step + 1
            sizes = np.array([len(rows[i][0]) for i in picked])
            index, value = (np.concatenate([rows[i][k] for i in picked]) for k in (0, 1))
            logits, total = model.logits(index, value, np.cumsum(sizes) - sizes)
            error = (1 / (1 + np.exp(-logits)) - labels[picked]) * weights[picked] / len(picked)
            slope = np.repeat(error, sizes) * value
            by_factor = slope[:, None] * (np.repeat(total, sizes, axis=0) - model.factors[index] * value[:, None])
            model.bias -= LEARNING_RATE * float(error.sum())
            touched, place = np.unique(index, return_inverse=True)
            for parameter, (mean, spread), gradient in ((model.weights, moments[0], slope), (model.factors, moments[1], by_factor)):
                full = np.zeros((len(touched), *parameter.shape[1:]), np.float32)
                np.add.at(full, place, gradient.astype(np.float32))
                full += DECAY * parameter[touched]
                mean[touched] = 0.9 * mean[touched] + 0.1 * full
                spread[touched] = 0.99 * spread[touched] + 0.01 * full * full
                parameter[touched] -= LEARNING_RATE * mean[touched] / (np.sqrt(spread[touched]) + 1e-6)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "quality",
                  metadata_cols: tuple[str, ...] = ("n_chars",), sample_per_class: int = SAMPLE_PER_CLASS) -> FactorisationMachine:
    """Fit the model on documents with a 0/1 label under their id."""
    known = labels.select(col(id_col).alias("id"), col(label_col).alias("label")).where("id is not null and label in (0, 1)")
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    # The lowest hashes are picked. A bound on them, well above what is needed, leaves few rows to put in order.
    bound = {c: -2**63 + int(2**64 * min(1.0, 4 * (sample_per_class + 100) / n)) - 1 for c, n in counts.items()}
    low = F.xxhash64("id") <= F.when(F.col("label") == 1, bound.get(1, 0)).otherwise(bound.get(0, 0))
    by_hash = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    picked = stage(known.where(low).withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= sample_per_class).select("id", "label"), "quality_sample")
    sample = (docs.select(col(id_col).alias("id"), col(text_col).alias("text"), F.array(*(col(c).cast("double") for c in metadata_cols)).alias("metadata"))
              .join(picked, "id").select("text", "metadata", "label"))
    rows, classes = [], []
    for part in sample.toLocalIterator(prefetchPartitions=False):
        for index, value, _ in featurise([part.text], [tuple(part.metadata)]):
            rows.append((index, value))
            classes.append(part.label)
    classes = np.array(classes, float)
    size = {c: max(1, int((classes == c).sum())) for c in (0, 1)}
    weights = np.array([counts[int(c)] / size[int(c)] for c in classes])
    return fit(rows, classes, weights / max(weights.mean(), 1e-9) if len(weights) else weights,
               WORD_BUCKETS + BINS * (len(BYTE_GROUPS) + 3 + len(metadata_cols)))


def with_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", to: str = "quality_score",
                 metadata_cols: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """``docs`` with the probability that a text is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, metadata in batches:
            found = [shared.value.logits(*rows)[0] for rows in featurise(list(texts), [tuple(m) for m in metadata])]
            yield pd.Series(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *found]))))

    return docs.withColumn(to, score(col(text_col), F.array(*(col(c).cast("double") for c in metadata_cols))))


def keep_good_quality(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` that the classifier accepts, with the same columns."""
    name = free_name(docs, "quality_score")
    return with_quality(docs, learn_quality(docs, labels), to=name).where(col(name) >= min_score).drop(name)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of three quarters of the documents."""
    tables = Tables(spark, base_dir)
    held_out = fold(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT_FOLD
    docs = tables.documents.select("doc_id", "text", "n_chars")
    model = learn_quality(docs, tables.labels.where(~held_out))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= MIN_SCORE).cast("int").alias("predicted"))
