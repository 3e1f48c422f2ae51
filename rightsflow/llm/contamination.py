"""Benchmark decontamination with word-level suffix arrays over shards of the corpus.

Each task sorts the word suffixes of a shard of training text and binary-searches the suffixes
of every benchmark item in them. A match of ``WINDOW`` words (or of a whole shorter item) marks
the training words it covers; matches are then extended to their full verbatim length. Only
suffixes that start with enough benchmark words in a row can match, so only those are sorted.

The corpus never moves: every task reads its own texts. The benchmark travels to the tasks in
blocks of at most ``BLOCK_WORDS`` words, one pass over the corpus for each block.

Defined results for odd rows: a null or empty text has no words and no match; an item without
words matches nothing; items repeated under one id count once; repeated documents are judged
each; columns of the input are kept whatever their names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.llm.text import alnum_words, col, free_name
from rightsflow.sources.tables import Tables

WINDOW = 13
# A document is contaminated once a twentieth of its words lies in benchmark windows.
MIN_SHARE_INVERSE = 20
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 2_000_000
PAIRS_AT_ONCE = 2_000_000

FOUND = "n_words long, n_hit long, spans array<long>, items array<string>, longest struct<words:long,start:long,item:string>"


class BenchmarkSuffixes:
    """The word windows of a block of benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary
        stream, starts, self.names, owner = [0], defaultdict(list), [], []
        for name, words in items:
            ids = [number.setdefault(w, len(number) + 1) for w in words]
            length = min(window, len(ids))
            for at in range(len(ids) - length + 1):
                starts[tuple(ids[at:at + length])].append(len(stream) + at)
            owner += [len(self.names)] * (len(ids) + 1)
            self.names.append(name)
            stream += [*ids, 0]
        self.stream = np.array(stream, np.int32)
        self.owner = np.array([0, *owner], np.int64)
        self.lengths = np.array([len(x) for x in starts], np.int64)
        self.bits = (len(number) + 1).bit_length()
        top = (1 << self.bits) - 1
        # A shorter item is a prefix search: the smallest and the largest suffix that begin with it.
        self.low = self.pack(np.array([[*x, *[0] * (window - len(x))] for x in starts], np.int64).reshape(-1, window).T)
        self.high = self.pack(np.array([[*x, *[top] * (window - len(x))] for x in starts], np.int64).reshape(-1, window).T)
        self.places = np.array([p for x in starts.values() for p in x], np.int64)
        self.place_from = np.cumsum([0, *map(len, starts.values())])

    def pack(self, words) -> list[np.ndarray]:
        """Join word numbers, first word highest, into as few 63-bit sort keys as they fit."""
        each = 63 // self.bits
        keys = []
        for first in range(0, self.window, each):
            key = words[first].astype(np.int64)
            for k in range(first + 1, min(first + each, self.window)):
                key = (key << self.bits) | words[k]
            keys.append(key)
        return keys

    def find(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matches in a shard as (window, position in the shard's stream), and that stream."""
        gap = np.zeros(1, np.int32)
        stream = np.concatenate([gap, *(x for d in docs for x in (d, gap)), np.zeros(self.window, np.int32)])
        if not len(self.lengths):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), stream
        ends = np.flatnonzero(stream == 0)
        runs = np.diff(ends) - 1
        shortest = int(self.lengths.min())
        full = runs >= shortest
        count = runs[full] - shortest + 1
        at = np.repeat(ends[:-1][full] + 1 - np.cumsum(count) + count, count) + np.arange(count.sum())
        keys = self.pack([_at(stream, at, k) for k in range(self.window)])
        order = np.lexsort(keys[::-1])
        suffixes, keys = at[order], [k[order] for k in keys]
        first, last = search(keys, self.low, False), search(keys, self.high, True)
        times = last - first
        window = np.repeat(np.arange(len(times)), times)
        rank = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
        return window, suffixes[rank], stream


def _at(stream: np.ndarray, at: np.ndarray, ahead: int) -> np.ndarray:
    return stream[at + ahead].astype(np.int64)


def search(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Binary-search rows of sorted multi-column keys: first row not below (``after``: above) each wanted one."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]), np.int64)
    while (live := np.flatnonzero(low < high)).size:
        middle = (low[live] + high[live]) // 2
        below, equal = np.zeros(len(live), bool), np.ones(len(live), bool)
        for key, want in zip(keys, wanted, strict=True):
            below |= equal & (key[middle] < want[live])
            equal &= key[middle] == want[live]
        right = below | equal if after else below
        low[live[right]] = middle[right] + 1
        high[live[~right]] = middle[~right]
    return low


def shard_matches(docs: list[np.ndarray], known: list, suffixes: BenchmarkSuffixes) -> list[tuple]:
    """One ``FOUND`` row for each document of a shard; ``known`` has spans found by earlier blocks."""
    window, place, stream = suffixes.find(docs)
    sizes = np.array([len(d) for d in docs], np.int64)
    begins = np.cumsum([1, *(sizes + 1)])[:-1]
    edge = np.bincount(place, minlength=len(stream) + 1) - np.bincount(
        place + suffixes.lengths[window], minlength=len(stream) + 1)
    for begin, spans in zip(begins, known, strict=True):
        if spans is not None and len(spans):
            np.add.at(edge, begin + np.asarray(spans[0::2], np.int64), 1)
            np.add.at(edge, begin + np.asarray(spans[1::2], np.int64), -1)
    hit = np.diff((np.cumsum(edge) > 0).astype(np.int8), prepend=0)
    span_from, span_to = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
    span_doc = np.searchsorted(begins, span_from, "right") - 1
    spans: dict[int, list[int]] = defaultdict(list)
    for d, a, b in zip(span_doc.tolist(), (span_from - begins[span_doc]).tolist(), (span_to - begins[span_doc]).tolist(), strict=True):
        spans[d] += [a, b]
    items, longest = extend(window, place, stream, begins, suffixes)
    return [(n, sum(s[1::2]) - sum(s[0::2]), s, items.get(d, []), longest.get(d))
            for d, n in enumerate(sizes.tolist()) for s in [spans.get(d, [])]]


def extend(window: np.ndarray, place: np.ndarray, stream: np.ndarray, begins: np.ndarray,
           suffixes: BenchmarkSuffixes) -> tuple[dict[int, list[str]], dict[int, tuple]]:
    """The matched items of each document, and its longest verbatim match, in slices of bounded size."""
    names: dict[int, set[str]] = defaultdict(set)
    best: dict[int, tuple] = {}
    copies = np.diff(suffixes.place_from)[window]
    cuts = np.searchsorted(np.cumsum(copies), np.arange(0, copies.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE))
    for a, b in zip(cuts, [*cuts[1:], len(window)], strict=True):
        n = copies[a:b]
        if not len(n):
            continue
        at = np.repeat(place[a:b], n)
        there = suffixes.places[np.repeat(suffixes.place_from[window[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        length = np.repeat(suffixes.lengths[window[a:b]], n)
        doc = np.searchsorted(begins, at, "right") - 1
        for pair in np.unique(doc * len(suffixes.names) + suffixes.owner[there]).tolist():
            names[pair // len(suffixes.names)].add(suffixes.names[pair % len(suffixes.names)])
        # A match that also goes on to the left is part of one that starts earlier.
        start = (stream[at - 1] != suffixes.stream[there - 1]) | (stream[at - 1] == 0)
        at, there, length, doc = at[start], there[start], length[start], doc[start]
        live = np.arange(len(at))
        while live.size:
            word = stream[at[live] + length[live]]
            live = live[(word != 0) & (word == suffixes.stream[there[live] + length[live]])]
            length[live] += 1
        order = np.lexsort((at, -length, doc))
        top = order[np.flatnonzero(np.diff(doc[order], prepend=-1))]
        for d, n_words, p, s in zip(doc[top].tolist(), length[top].tolist(), at[top].tolist(), there[top].tolist(), strict=True):
            found = (n_words, int(p - begins[d]), suffixes.names[suffixes.owner[s]])
            if d not in best or (found[0], -found[1]) > (best[d][0], -best[d][1]):
                best[d] = found
    return {d: sorted(x) for d, x in names.items()}, best


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Benchmark items with their words, streamed to the driver one block at a time."""
    block, size = [], 0
    for name, text in benchmark.select(F.coalesce(col(id_col).cast("string"), F.lit("")), col(text_col)).toLocalIterator():
        if words := alnum_words(text):
            if block and size + len(words) > block_words:
                yield block
                block, size = [], 0
            block.append((name, words))
            size += len(words)
    yield block


def shard_search(shared: Broadcast):
    """The column function that looks one block of the benchmark up in shards of texts."""

    @F.pandas_udf(FOUND)
    def search_shards(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        suffixes = shared.value
        number = suffixes.vocabulary.get
        for texts, known in columns:
            rows, docs, size, done = [], [], 0, 0
            for text in texts:
                words = alnum_words(text)
                docs.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
                size += len(words)
                if size >= SHARD_WORDS:
                    rows += shard_matches(docs, list(known[done:done + len(docs)]), suffixes)
                    done, docs, size = done + len(docs), [], 0
            if docs:
                rows += shard_matches(docs, list(known[done:]), suffixes)
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items", "longest"])

    return search_shards


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS,
                      to: str = "matches") -> DataFrame:
    """``docs`` with a struct column ``to``: words, words inside benchmark windows, their merged spans
    (word offsets: from, to, from, to, ...), the ids of matched items, and the longest verbatim match."""
    context = docs.sparkSession.sparkContext
    found = None
    for block in benchmark_blocks(benchmark, item_id_col, item_text_col, block_words):
        earlier = found
        name = free_name(docs, to if earlier is None else "found")
        spans = F.lit(None).cast("array<long>") if earlier is None else docs[earlier]["spans"]
        search_block = shard_search(context.broadcast(BenchmarkSuffixes(block, window)))
        docs, found = docs.withColumn(name, search_block(col(text_col), spans)), name
        if earlier is not None:
            a, b = docs[earlier], docs[found]
            longer = F.when(a["longest"].isNull() | (b["longest"]["words"] > a["longest"]["words"]), b["longest"]).otherwise(a["longest"])
            merged = F.struct(b["n_words"].alias("n_words"), b["n_hit"].alias("n_hit"), b["spans"].alias("spans"),
                              F.array_union(a["items"], b["items"]).alias("items"), longer.alias("longest"))
            docs, found = docs.withColumn(earlier, merged).drop(found), earlier
    return docs if found == to else docs.withColumnRenamed(found, to)


def is_contaminated(matches) -> F.Column:
    """At least one hit, and hits in a twentieth of the words or more."""
    return (matches["n_hit"] > 0) & (matches["n_hit"] * MIN_SHARE_INVERSE >= matches["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that repeat benchmark items, with the same columns."""
    name = free_name(docs, "matches")
    found = benchmark_matches(docs, benchmark, text_col, to=name)
    return found.where(~is_contaminated(found[name])).drop(name)


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, the matched items and the verdict."""
    tables = Tables(spark, base_dir)
    found = benchmark_matches(tables.documents.select("doc_id", "text"), tables.benchmark)
    matches = found["matches"]
    return found.select(
        "doc_id", matches["n_words"].alias("n_words"), matches["n_hit"].alias("n_hit"),
        F.size(matches["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(matches["items"]), ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(matches).alias("contaminated"),
        matches["longest"]["words"].alias("longest_match"), matches["longest"]["start"].alias("longest_match_start"),
        matches["longest"]["item"].alias("longest_match_item"))
