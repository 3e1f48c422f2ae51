"""Near-duplicate documents by SimHash.

A document's fingerprint takes each bit from the majority of its hashed word shingles. Similar
fingerprints are found without comparing all pairs: a fingerprint is cut into 32 segments of two
bits and mapped to the number of bits set in each. The Manhattan distance of two such count
vectors never exceeds the number of differing bits, so pairs within ``max_bits`` differ by half of
it or less in one half of the segments, and both lie within one step of a common grid point there.
Each distinct fingerprint is dealt to the grid points around it (about 50), and the members of a
point are compared: first by counts, then exactly. A point returns a spanning forest of its
links, never all pairs; points with very many members are compared in blocks.

Defined results for odd rows: a null text is an empty one; texts without words have fingerprint 0
and link like any others; rows repeated under one id are rows of the same group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.llm.components import connected_components
from rightsflow.llm.text import col, free_name, spaced_words, with_row
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SHINGLES_AT_ONCE = 100_000
#: Members of a grid point that one task compares with each other or with another such block.
BLOCK_ROWS = 10_000

LOW_BITS = np.uint64(0x5555555555555555)
ONE = np.uint64(1)


def shingle_hashes(text: str | None, words_each: int) -> list[int]:
    words = spaced_words(text)
    if not words:
        return []
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[words_each - 1:] or [len(joined)])]


def majority_bits(hashes: list[int], sizes: list[int]) -> np.ndarray:
    """One fingerprint for each run of ``sizes`` hashes; 0 for an empty run."""
    result, sizes = np.zeros(len(sizes), np.uint64), np.array(sizes)
    if hashes:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        full = np.flatnonzero(sizes)
        counts = np.add.reduceat(bits, np.cumsum(sizes[full]) - sizes[full], axis=0, dtype=np.int32)
        result[full] = np.packbits(2 * counts > sizes[full, None], axis=1).view(">u8").ravel()
    return result


def with_fingerprint(docs: DataFrame, text_col: str = "text", to: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the 64-bit fingerprint of the text as a long."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            done, hashes, sizes = [], [], []
            for text in texts:
                own = shingle_hashes(text, shingle_words)
                hashes += own
                sizes.append(len(own))
                if len(hashes) >= SHINGLES_AT_ONCE:
                    done.append(majority_bits(hashes, sizes))
                    hashes, sizes = [], []
            done.append(majority_bits(hashes, sizes))
            yield pd.Series(np.concatenate(done).view(np.int64))

    return docs.withColumn(to, fingerprint(col(text_col)))


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Bits set in each two-bit segment, written as 00, 01 or 11: differing bits are the Manhattan distance."""
    low, high = prints & LOW_BITS, (prints >> ONE) & LOW_BITS
    return (low | high) | ((low & high) << ONE)


def grid_points(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grid points within one step of each half of the count vectors: (fingerprint, point)."""
    counts, owners, points = segment_counts(prints), [], []
    for half in (0, 32):
        own = (counts >> np.uint64(half)) & np.uint64(0xFFFFFFFF)
        tag = np.uint64(half << 27)  # tells the halves apart: bit 32 is free
        owners.append(prints)
        points.append(own | tag)
        for bit in range(32):
            step = ONE << np.uint64(bit)
            # 00-01 may flip the low bit while the high one is clear, 01-11 the high one while the low one is set.
            valid = (own & (step << ONE)) == 0 if bit % 2 == 0 else (own & (step >> ONE)) != 0
            owners.append(prints[valid])
            points.append((own[valid] ^ step) | tag)
    return np.concatenate(owners), np.concatenate(points)


def forest_links(points: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links at each point; rows come sorted by point."""
    counts, parent, found = segment_counts(prints), np.arange(len(prints)), []
    live, ahead = np.arange(len(prints)), 1
    while True:
        live = live[live + ahead < len(prints)]
        live = live[points[live] == points[live + ahead]]
        if not live.size:
            break
        other = live + ahead
        near = live[np.bitwise_count(counts[live] ^ counts[other]) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + ahead]) <= max_bits]
        near = near[parent[near] != parent[near + ahead]]
        for i in near.tolist():
            a, b = i, i + ahead
            while parent[a] != a:
                a = parent[a]
            while parent[b] != b:
                b = parent[b]
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append(i)
                found.append(i + ahead)
        if near.size:
            while (parent != (up := parent[parent])).any():
                parent = up
        ahead += 1
    return prints[found[0::2]], prints[found[1::2]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``max_bits`` differing bits."""
    if not 0 <= max_bits <= 5:
        raise ValueError("the grid finds fingerprints that differ in up to 5 bits")

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner, point = grid_points(batch["fingerprint"].to_numpy(np.int64).view(np.uint64))
            yield pd.DataFrame({"fingerprint": owner.view(np.int64), "point": point.view(np.int64)})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            point, part = rest["point"].to_numpy(), rest["part"].to_numpy()
            cut = int(np.flatnonzero((point != point[-1]) | (part != part[-1]))[-1] + 1) if (point[0], part[0]) != (point[-1], part[-1]) else 0
            if cut:
                yield linked(rest[:cut])
                rest = rest[cut:]
        if rest is not None:
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        point, part = rows["point"].to_numpy(), rows["part"].to_numpy()
        cell = np.cumsum((np.diff(point, prepend=point[:1]) != 0) | (np.diff(part, prepend=part[:1]) != 0))
        a, b = forest_links(cell, rows["fingerprint"].to_numpy(np.int64).view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.select("fingerprint").distinct().mapInPandas(deal, "fingerprint long, point long")
    crowded = stage(dealt.groupBy("point").count().where(F.col("count") > block_rows)
                    .select("point", F.ceil(F.col("count") / block_rows).cast("long").alias("blocks")), "crowded_points")
    # A crowded point's blocks meet in pairs: part = smaller block * blocks + larger block.
    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    parts = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(other, lambda o: F.least(o, block) * F.col("blocks") + F.greatest(o, block)))
    cells = (dealt.join(crowded, "point", "left").select("point", "fingerprint", F.explode(parts).alias("part"))
             .repartition("point", "part").sortWithinPartitions("point", "part"))
    return cells.mapInPandas(link, "a long, b long").distinct()


def near_duplicate_groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint, root, component_id``: the group, and the smallest ``id`` in it (null if all are).

    ``rows`` has ``id`` and ``fingerprint`` and is read several times, so it should be a stored table.
    """
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(prints, max_bits)).select(F.col("node").alias("fingerprint"), "root")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(lowest, "root").select("fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id (null ids last).

    Rows repeated under the smallest id count as copies too: the first stored one stays.
    """
    mark = free_name(docs, "fingerprint")
    row = free_name(docs, "row", [mark])
    stored = with_row(stage(with_fingerprint(docs, text_col, mark, shingle_words), "fingerprints"), row)
    rows = stored.select(col(id_col).alias("id"), col(mark).alias("fingerprint"), F.col(row).alias("row"))
    groups = stage(near_duplicate_groups(rows.select("id", "fingerprint"), max_bits), "groups")
    placed = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    first = rows.groupBy("fingerprint").agg(F.min(placed).alias("first")).join(groups, "fingerprint")
    kept = first.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.row").alias(row))
    return stored.join(kept, row, "left_semi").select(*map(col, docs.columns))


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near copies."""
    docs = Tables(spark, base_dir).documents.select("doc_id", "text")
    rows = stage(with_fingerprint(docs).select(F.col("doc_id").alias("id"), "fingerprint"), "fingerprints")
    return rows.join(near_duplicate_groups(rows), "fingerprint").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
