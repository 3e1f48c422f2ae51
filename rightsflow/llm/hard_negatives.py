"""Hard negatives for training an embedding model: near misses just below each positive.

An anchor's positives are its best rows of the same label. For each of them, the hard negatives are
the best rows of other labels whose score lies in a window below the positive's.

Anchors and candidates are dealt into blocks of bounded size, and every anchor block meets every
candidate block in a task of its own: the shuffle repeats blocks, not pairs. A task multiplies
tiles by Strassen's recursion over 64-bit whole numbers, filled up with zeros, so all scores are exact,
and keeps the few best of each anchor. These short lists are merged by rank, first those of the
positives, then, in a second pass, those of the windows.

Vectors are whole numbers whose products with each other fit in 64 bits. Defined results for odd
rows: rows with a null id or label, a null vector or a null component take no part; the missing tail of
a shorter vector counts as zeros; an id repeated among the anchors is one anchor, with its smallest
label and vector; no row is a partner of an anchor with its own id; repeated candidates each take a place.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rightsflow.llm.text import col
from rightsflow.sources.staging import stage

ANCHOR_BLOCK, CANDIDATE_BLOCK = 4096, 16_384
ANCHOR_TILE, CANDIDATE_TILE = 512, 4096
#: Below this size of any side, a tile is multiplied directly.
LEAF = 32
NONE = np.iinfo(np.int64).min

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers with seven half-size products instead of eight."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        return a @ b
    (rows, inner), columns = a.shape, b.shape[1]
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6, p7 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each row's ``k`` highest allowed scores, earlier columns first."""
    left = np.where(allowed, scores, NONE)
    rows = np.arange(len(left))
    for _ in range(min(k, left.shape[1])):
        at = left.argmax(axis=1)
        good = left[rows, at] != NONE
        yield rows[good], at[good]
        left[rows, at] = NONE


def tiles(anchors: pd.DataFrame, candidates: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, pd.DataFrame, np.ndarray, np.ndarray]]:
    """Anchors, candidates, their scores and whether their labels agree, one tile after the other."""
    candidates = candidates.sort_values("id", kind="stable")
    width = max(1, anchors["vector"].map(len).max(), candidates["vector"].map(len).max())
    for first in range(0, len(candidates), CANDIDATE_TILE):
        some = candidates.iloc[first:first + CANDIDATE_TILE]
        theirs = matrix(some["vector"], width).T
        for start in range(0, len(anchors), ANCHOR_TILE):
            own = anchors.iloc[start:start + ANCHOR_TILE]
            codes = pd.factorize(pd.concat([own["label"], some["label"]]))[0]
            same = codes[:len(own), None] == codes[None, len(own):]
            yield own, some, strassen(matrix(own["vector"], width), theirs), same


def hits(own: pd.DataFrame, some: pd.DataFrame, scores: np.ndarray, allowed: np.ndarray, k: int, positive_id: np.ndarray,
         positive_score: np.ndarray) -> Iterator[pd.DataFrame]:
    for rows, at in best(scores, allowed, k):
        yield pd.DataFrame({"anchor_id": own["id"].to_numpy()[rows], "positive_id": positive_id[rows], "positive_score": positive_score[rows],
                            "vec_id": some["id"].to_numpy()[at], "score": scores[rows, at]})


NO_HITS = pd.DataFrame({name.split()[0]: np.zeros(0, np.int64) for name in FOUND.split(", ")})


def find_positives(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = [NO_HITS]
        if len(anchors) and len(candidates):
            for own, some, scores, same in tiles(anchors, candidates):
                ids = own["id"].to_numpy()
                out += hits(own, some, scores, same & (ids[:, None] != some["id"].to_numpy()), k, ids, np.zeros_like(ids))
        return pd.concat(out)

    return search


def find_negatives(k: int, low: int, high: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = [NO_HITS]
        if len(anchors) and len(candidates):
            for own, some, scores, same in tiles(anchors, candidates):
                other = ~same & (own["id"].to_numpy()[:, None] != some["id"].to_numpy())
                counts = own["positives"].map(len).to_numpy()
                for place in range(counts.max()):
                    rows = np.flatnonzero(counts > place)
                    goal = pd.DataFrame([p[place] for p in own["positives"].iloc[rows]])
                    theirs, least = scores[rows], goal["score"].to_numpy()[:, None]
                    window = other[rows] & (100 * theirs >= low * least) & (100 * theirs <= high * least)
                    out += hits(own.iloc[rows], some, theirs, window, k, goal["vec_id"].to_numpy(), goal["score"].to_numpy())
        return pd.concat(out)

    return search


def blocks_of(count: int, size: int) -> int:
    return max(1, math.ceil(count / size))


def search_all(anchors: DataFrame, candidates: DataFrame, n_anchors: int, n_candidates: int,
               search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """What ``search`` finds for each pair of an anchor block and a candidate block."""
    # Dealing rows out by their place in the scan keeps blocks equal, whatever ids repeat.
    a, c = blocks_of(n_anchors, ANCHOR_BLOCK), blocks_of(n_candidates, CANDIDATE_BLOCK)
    place = F.monotonically_increasing_id()
    own = anchors.withColumn("a", place % a).withColumn("c", F.explode(F.expr(f"sequence(0L, {c - 1}L)")))
    theirs = candidates.withColumn("c", place % c).withColumn("a", F.explode(F.expr(f"sequence(0L, {a - 1}L)")))
    return own.groupBy("a", "c").cogroup(theirs.groupBy("a", "c")).applyInPandas(search, FOUND)


def first_ranks(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each anchor and positive, ties to smaller ids, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   id_col: str = "vec_id", vector_col: str = "vector", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vector_col`` holds arrays of whole numbers. A negative's score is ``low`` to ``high`` percent of its positive's.
    """
    rows = vectors.select(col(id_col).cast("long").alias("id"), col(label_col).cast("string").alias("label"),
                          col(vector_col).cast("array<long>").alias("vector"), is_anchor.alias("is_anchor")).where(
        "id is not null and label is not null and vector is not null and forall(vector, x -> x is not null)")
    anchors = stage(rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchors")
    candidates = rows.drop("is_anchor")
    sizes = anchors.count(), candidates.count()
    best_same = first_ranks(search_all(anchors, candidates, *sizes, find_positives(positives)), positives)
    goals = best_same.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(F.struct("vec_id", "score")).alias("positives"))
    with_positives = stage(anchors.join(goals, "id"), "positives")
    found = first_ranks(search_all(with_positives, candidates, *sizes, find_negatives(negatives, low, high)), negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
