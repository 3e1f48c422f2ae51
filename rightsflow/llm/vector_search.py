"""Exact top-k search by inner product over segment statistics.

For a segment of two vectors with means m and deviations d, the inner product is at most
``length * (m1 * m2 + d1 * d2)``, just as their distance is at least that of means and deviations.
Candidates are bounded with one segment first, then with more and shorter ones; those that may
still enter a query's top k are multiplied out in whole numbers.

Queries go to the tasks in blocks of at most ``BLOCK_QUERIES`` vectors, one pass over the
candidates for each block. A task keeps k candidates for each query, and k are kept of all tasks.

Components are ``floor(1024 * x)``. Defined results for odd rows: vectors that are null or hold
null, infinite or NaN components take no part; the missing tail of a shorter vector counts as
zeros; an id repeated among the queries is searched once, with its smallest vector; repeated
candidates each take a place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rightsflow.llm.text import col
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables

SCALE = 1024
BLOCK_QUERIES = 20_000
SEGMENTS = (1, 4, 16)
PAIRS_AT_ONCE = 100_000
QUERY_EVERY = 100

HITS = "query_id long, vec_id long, score long"


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, in whole numbers, filled with zeros to ``width``."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = np.floor(SCALE * np.asarray(v, np.float64))
    return out


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that their inner product is the bound."""
    parts = np.array_split(vectors.astype(np.float64), min(segments, vectors.shape[1]), axis=1)
    return np.concatenate([f(p, axis=1)[:, None] * np.sqrt(p.shape[1]) for f in (np.mean, np.std) for p in parts], axis=1)


class TopK:
    """The best candidates of a block of queries so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.levels = [statistics(queries, s) for s in SEGMENTS]
        self.query, self.vec, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        levels = [statistics(vectors, s) for s in SEGMENTS]
        # A first guess at what is good: the candidates with the highest coarse bound.
        rows = max(1, PAIRS_AT_ONCE // max(1, len(ids)))
        for first in range(0, len(self.ids), rows):
            some = slice(first, first + rows)
            bound = self.levels[0][some] @ levels[0].T
            if len(ids) > self.k and np.isneginf(self.least[some]).any():
                top = np.argpartition(-bound, self.k, axis=1)[:, :self.k + 1]
                self.keep(np.repeat(np.arange(len(top)), self.k + 1) + first, top.ravel(), ids, vectors)
                seen = np.zeros(bound.shape, bool)
                np.put_along_axis(seen, top, True, axis=1)
                bound[seen] = -np.inf
            query, vec = np.nonzero(self.may_enter(bound, self.least[some, None]) & (bound > -np.inf))
            query += first
            for own, theirs in zip(self.levels[1:], levels[1:], strict=True):
                good = self.may_enter(np.einsum("ij,ij->i", own[query], theirs[vec]), self.least[query])
                query, vec = query[good], vec[good]
            self.keep(query, vec, ids, vectors)

    @staticmethod
    def may_enter(bound: np.ndarray, least: np.ndarray) -> np.ndarray:
        return bound * (1 + 1e-9 * np.sign(bound)) + 1e-3 >= least

    def keep(self, query: np.ndarray, vec: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Multiply pairs out and keep the k best of each query."""
        other = ids[vec] != self.ids[query]
        query, vec = query[other], vec[other]
        score = np.einsum("ij,ij->i", self.queries[query], vectors[vec])
        query, vec, score = (np.concatenate(x) for x in ((self.query, query), (self.vec, ids[vec]), (self.score, score)))
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        good = rank < self.k
        self.query, self.vec, self.score = query[good], vec[good], score[good]
        last = rank == self.k - 1
        self.least[query[last]] = score[last]


def search_block(shared: Broadcast, k: int):
    """The task that searches its candidates for one block of queries."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, queries = shared.value
        best = TopK(query_ids, queries, k)
        for batch in batches:
            vectors = matrix(batch["vector"], max(queries.shape[1], batch["vector"].map(len).max()))
            best.add(batch["id"].to_numpy(np.int64), vectors[:, :queries.shape[1]])
        yield pd.DataFrame({"query_id": query_ids[best.query], "vec_id": best.vec, "score": best.score})

    return search


def query_blocks(queries: DataFrame, block_queries: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Query vectors, streamed to the driver one block at a time."""
    block: list = []

    def packed() -> tuple[np.ndarray, np.ndarray]:
        vectors = pd.Series([r.vector for r in block])
        return np.array([r.id for r in block], np.int64), matrix(vectors, max(1, int(vectors.map(len).max())))

    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == block_queries:
            yield packed()
            block = []
    if block:
        yield packed()


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest inner products of each query, ties to smaller ids."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(col(id_col).cast("long").alias("id"), col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & usable)
    queries = rows.where("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    hits = vectors.sparkSession.createDataFrame([], HITS)
    for ids, block in query_blocks(queries, block_queries):
        search = search_block(vectors.sparkSession.sparkContext.broadcast((ids, block)), k)
        hits = hits.union(stage(rows.select("id", "vector").mapInPandas(search, HITS), "nearest"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest(Tables(spark, base_dir).embeddings, F.col("vec_id") % QUERY_EVERY == 0)
