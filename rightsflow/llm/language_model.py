"""Scoring texts with an n-gram model that is learned from the corpus and spread over it.

The model has the smoothed single-word distribution ``p(w)`` and, for a word v before w,
``p(w | v) = (count(v w) + PRIOR * p(w)) / (count(v) + PRIOR)``. The logarithm of a text's
probability is a sum of terms that each need the counts of one word and of the pairs ending in it.
So the words are dealt by their hash to shards of about ``SHARD_TOKENS`` tokens: a shard learns a
compact trie from the training tokens in it and answers for all of them, and the sums return to
the texts. The corpus is read whole and shuffled once; no task holds the model of more than a shard.

A shard's trie has two levels: words with exact counts, and below each word its predecessors with
quantised log ratios. Keys and pointers are Elias-Fano sequences in memory-mapped files; a pair is
found by a successor search relative to its word.

Words and pairs with ``FREQUENT`` training tokens or more would overfill a shard. There are at most
``tokens / FREQUENT`` of them; their counts go to all tasks, which score them where the text is.

Defined results for odd rows: a null or empty text is its end mark alone; repeated rows are texts of
their own; without training texts every word has probability one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.llm.elias_fano import EliasFano, mapped
from rightsflow.llm.text import col, fold, spaced_words
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables

PRIOR = 200.0
SHARD_TOKENS = 1_500_000
FREQUENT = 500_000
#: Texts that send their words off together; a text's place among them takes 15 bits.
CHUNK_TOKENS, CHUNK_TEXTS = 1_500_000, 1 << 15
START, END = np.uint64(1), np.uint64(2)
PREDECESSOR_BITS = 40
#: Log ratios are kept to a 2048th.
STEPS = 2048
HELD_OUT_FOLDS, HELD_OUT_FOLD = 5, 1

SCORES = "id long, train boolean, n_tokens long, n_known long, base_score double, score double"


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = (before * np.uint64(0x9E3779B97F4A7C15)) ^ words
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Frequent:
    """Sorted keys of words or pairs with their counts."""

    keys: np.ndarray
    counts: np.ndarray

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Counts of the wanted keys, 0 for those that are not frequent."""
        if not len(self.keys):
            return np.zeros(len(wanted), np.int64)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.counts[at], 0)


@dataclass
class Totals:
    tokens: int
    kinds: int
    texts: int
    words: Frequent
    pairs: Frequent
    shards: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.kinds + 1)))

    def without_pairs(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A token's share in the score but for the pair that it ends; the end mark is no predecessor."""
        return self.base(counts) + np.log10(PRIOR) - np.where(words == END, 0.0, np.log10(counts + PRIOR))

    def pair_gain(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What a seen pair adds to its word's share, rounded as in the trie."""
        return np.round(STEPS * np.log10(1 + pairs / (PRIOR * 10 ** self.base(counts))))


def text_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in chunks: ids, training flags, sizes, and for each token its hash, predecessor and text."""
    ids, train, hashes, sizes, total = [], [], [], [], 0

    def packed():
        words, n = np.concatenate(hashes), np.array(sizes)
        before = np.concatenate([[START], words[:-1]])
        before[np.cumsum(n) - n] = START
        return ids, np.array(train, bool), n, words, before, np.repeat(np.arange(len(n)), n)

    for batch in batches:
        for key, text, learns in zip(batch["id"], batch["text"], batch["train"], strict=True):
            words = spaced_words(text)
            own = np.empty(len(words) + 1, np.uint64)
            own[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            own[-1] = END
            ids.append(None if pd.isna(key) else int(key))
            train.append(learns)
            hashes.append(own)
            sizes.append(len(own))
            total += len(own)
            if total >= CHUNK_TOKENS or len(ids) == CHUNK_TEXTS:
                yield packed()
                ids, train, hashes, sizes, total = [], [], [], [], 0
    if ids:
        yield packed()


def tally(texts: DataFrame, among: Frequent | None = None) -> DataFrame:
    """``key, n``: training counts of words, or of pairs of the words ``among``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, _, words, before, _ in text_chunks(batches):
            if among is not None:
                both = (among.find(words) > 0) & (among.find(before) > 0)
                words = pair_keys(before[both], words[both])
            keys, counts = np.unique(words, return_counts=True)
            yield pd.DataFrame({"key": keys.view(np.int64), "n": counts})

    return texts.where("train").mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def collect_frequent(counts: DataFrame, frequent: int) -> Frequent:
    rows = sorted((r.key % 2**64, r.n) for r in counts.where(F.col("n") >= frequent).collect())
    return Frequent(np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows], np.int64))


class PredecessorTrie:
    """The words of a shard, and below each the words seen before it."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, parents: np.ndarray, before: np.ndarray, gains: np.ndarray):
        """Sorted words with counts; for each pair, in order, its word's place, its predecessor and its gain."""
        self.words, self.counts = EliasFano(words), mapped(counts)
        self.children = EliasFano(np.searchsorted(parents, np.arange(len(words) + 1)).astype(np.uint64))
        self.pairs = EliasFano(below(parents, before))
        self.gains = mapped(np.minimum(gains, 65535).astype(np.uint16))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word, -1 for unknown ones, and its count."""
        if not self.words.size:
            return np.full(len(words), -1), np.zeros(len(words), np.int64)
        place = np.minimum(self.words.successor(words), self.words.size - 1)
        known = self.words.get(place) == words
        return np.where(known, place, -1), np.where(known, self.counts[place], 0)

    def gain(self, place: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The gain of each pair of a known word and its predecessor, 0 for unseen pairs."""
        wanted = below(place, before)
        child = np.minimum(self.pairs.successor(wanted), self.children.get(place + 1).astype(np.int64) - 1)
        return np.where(self.pairs.get(child) == wanted, self.gains[child], 0)


def below(parents: np.ndarray, before: np.ndarray) -> np.ndarray:
    return (parents.astype(np.uint64) << np.uint64(PREDECESSOR_BITS)) | before


def deal_words(totals: Totals):
    """Send each chunk's tokens to their shards, and the chunk's own row along with them."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId() << 32  # a retried task names its chunks alike
        for number, (ids, train, sizes, words, before, text) in enumerate(text_chunks(batches)):
            counts, key = totals.words.find(words), pair_keys(before, words)
            pairs = totals.pairs.find(key)
            common = counts > 0
            summed = lambda values, some: np.bincount(text[some], values, len(ids)).astype(float)
            score = summed(totals.without_pairs(words[common], counts[common]), common) - np.log10(totals.texts + PRIOR)
            score += summed(totals.pair_gain(pairs[pairs > 0], counts[pairs > 0]) / STEPS, pairs > 0)
            own = (ids, train, sizes, summed(totals.base(counts[common]), common), score, summed(None, common))
            rows = [((part + number) % totals.shards, part + number, True, pickle.dumps(own))]
            key = np.where(common, key, words)
            rest = np.flatnonzero(pairs == 0)
            rest = rest[np.argsort(key[rest])]
            shard = ((key[rest] >> np.uint64(32)) * np.uint64(totals.shards) >> np.uint64(32)).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(rest)]
            code = ((text << 1) | train[text]).astype(np.uint16)
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a < b:
                    some = rest[a:b]
                    first = np.flatnonzero(np.diff(words[some], prepend=~words[some[:1]]))
                    short = before[some].view(np.uint8).reshape(-1, 8)[:, :PREDECESSOR_BITS // 8]
                    sent = (words[some][first], np.diff(first, append=b - a).astype(np.uint32), short.tobytes(), code[some])
                    rows.append((shard[a], part + number, False, pickle.dumps(sent)))
            yield pd.DataFrame(rows, columns=["shard", "chunk", "own", "content"])

    return deal


def learn_trie(words: np.ndarray, counts: np.ndarray, parents: np.ndarray, before: np.ndarray, times: np.ndarray, totals: Totals) -> PredecessorTrie:
    """A trie of the words and pairs that occur in training texts."""
    taught, seen = times > 0, np.bincount(parents[times > 0], minlength=len(words)) > 0
    parents = parents[taught]
    gains = totals.pair_gain(times[taught], counts[parents])
    return PredecessorTrie(words[seen], counts[seen], (np.cumsum(seen) - 1)[parents], before[taught], gains)


def score_shard(totals: Totals):
    """Learn a shard's trie, and return to each chunk what its texts gain here."""

    def score(shard: pd.DataFrame) -> pd.DataFrame:
        own = shard[shard["own"]]
        sent = shard[~shard["own"]]
        if sent.empty:
            return own[["chunk", "own", "content"]]
        parts = [pickle.loads(x) for x in sent["content"]]
        words = np.concatenate([np.repeat(w, n) for w, n, _, _ in parts])
        before = np.zeros((len(words), 8), np.uint8)
        before[:, :PREDECESSOR_BITS // 8] = np.frombuffer(b"".join(p[2] for p in parts), np.uint8).reshape(len(words), -1)
        before = before.view(np.uint64).ravel()
        code = np.concatenate([p[3] for p in parts])
        learns = (code & 1) == 1
        found, place = np.unique(words, return_inverse=True)
        del words
        # Equal pairs are learned and looked up once, in order.
        pairs, back = np.unique(below(place, before), return_inverse=True)
        del before
        parents, before = (pairs >> np.uint64(PREDECESSOR_BITS)).astype(np.int64), pairs & np.uint64((1 << PREDECESSOR_BITS) - 1)
        frequent = totals.words.find(found)
        trie = learn_trie(found, np.where(frequent > 0, frequent, np.bincount(place, learns).astype(np.int64)),
                          parents, before, np.bincount(back, learns), totals)
        at, counts = trie.find(found)
        known = np.flatnonzero(at[parents] >= 0)
        gains = np.zeros(len(pairs))
        gains[known] = trie.gain(at[parents[known]], before[known]) / STEPS
        fresh = frequent == 0
        base = np.where(fresh, totals.base(counts), 0.0)
        score = np.where(fresh, totals.without_pairs(found, counts), 0.0)[parents] + gains
        known, back_to, first = (fresh & (counts > 0)).astype(float), [], 0
        for _, _, _, text in parts:
            own_place, own_pair, text = place[first:first + len(text)], back[first:first + len(text)], text >> 1
            first += len(text)
            texts = np.flatnonzero(np.bincount(text))
            sums = (np.bincount(text, values)[texts] for values in (base[own_place], score[own_pair], known[own_place]))
            back_to.append(pickle.dumps((texts.astype(np.uint16), *(x.astype(t) for x, t in zip(sums, (np.float64, np.float32, np.uint32), strict=True)))))
        return pd.concat([own[["chunk", "own", "content"]], pd.DataFrame({"chunk": sent["chunk"].to_numpy(), "own": False, "content": back_to})])

    return score


def sum_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
    ids, train, sizes, base, score, known = pickle.loads(chunk.loc[chunk["own"], "content"].iloc[0])
    for content in chunk.loc[~chunk["own"], "content"]:
        at, more_base, more_score, more_known = pickle.loads(content)
        base[at] += more_base
        score[at] += more_score
        known[at] += more_known
    return pd.DataFrame({"id": pd.array(ids, "Int64"), "train": train, "n_tokens": sizes, "n_known": known.astype(np.int64), "base_score": base, "score": score})


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text",
                shard_tokens: int = SHARD_TOKENS, frequent: int = FREQUENT) -> DataFrame:
    """Per text: tokens, known tokens, and its log10 probability by single words (``base_score``) and by the model (``score``).

    The model learns from the rows that ``learns`` selects. ``train_tokens`` is their number of tokens.
    """
    texts = docs.select(col(id_col).cast("long").alias("id"), col(text_col).alias("text"), F.coalesce(learns, F.lit(False)).alias("train"))
    counts = stage(tally(texts), "word_counts")
    n_texts, n_train = texts.agg(F.count("*"), F.count_if("train")).first()
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = collect_frequent(counts, frequent)
    pairs = collect_frequent(tally(texts, words), frequent) if len(words.keys) else Frequent(words.keys, words.counts)
    expected = tokens * n_texts / max(1, n_train)
    totals = Totals(tokens, kinds, n_train, words, pairs, max(1, round(expected / shard_tokens)))
    return (texts.mapInPandas(deal_words(totals), "shard long, chunk long, own boolean, content binary")
            .groupBy("shard").applyInPandas(score_shard(totals), "chunk long, own boolean, content binary")
            .groupBy("chunk").applyInPandas(sum_chunk, SCORES)
            .select("id", "train", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def language_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability under a model of four fifths of the documents."""
    learns = fold(F.col("doc_id"), HELD_OUT_FOLDS) != HELD_OUT_FOLD
    scores = score_texts(Tables(spark, base_dir).documents, learns)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
