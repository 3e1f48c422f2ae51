"""Suffix-array contamination against a plain scan of every window."""

import re

import pytest

from rightsflow.llm.contamination import benchmark_matches, remove_contaminated

ALPHABET = "ab cd ef gh ij".split()


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(text, items, window):
    doc, hit, names = words_of(text), set(), set()
    for name, item in items:
        words = words_of(item)
        n = min(window, len(words))
        for j in range(len(words) - n + 1 if n else 0):
            for i in range(len(doc) - n + 1):
                if doc[i:i + n] == words[j:j + n]:
                    hit.update(range(i, i + n))
                    names.add(str(name))
    longest = 0
    for i in range(len(doc)):
        for _, item in items:
            words = words_of(item)
            for j in range(len(words)):
                k = 0
                while i + k < len(doc) and j + k < len(words) and doc[i + k] == words[j + k]:
                    k += 1
                if k >= min(window, len(words)):
                    longest = max(longest, k)
    return len(doc), len(hit), sorted(names), longest


# Made-up texts of few words, so that windows overlap, repeat and cross item ends.
TEXTS = [None, "", "...", "ab", "AB-cd", "ab cd ef gh", "x ab cd ef gh ij ab cd y", "ab " * 40, "Äb ab cd ef é",
         "ab cd ef gh", "gh ij ab cd ef gh ij x ab cd ef gh ij", "cd ef gh ij ab ab ab cd"]
ITEMS = [(1, "ab cd ef gh ij ab cd"), (2, "ab ab ab ab ab"), (3, "é"), (4, None), (5, "  "), (6, "gh ij ab"),
         (10, "cd EF gh ij"), (10, "cd EF gh ij")]


@pytest.mark.parametrize("block_words", [1_000, 8])
def test_matches_equal_a_plain_scan(spark, block_words):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, matches string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = benchmark_matches(docs, benchmark, window=4, block_words=block_words, to="hits").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        longest = r.hits.longest.words if r.hits.longest else 0
        assert (r.hits.n_words, r.hits.n_hit, sorted(r.hits["items"]), longest) == scan(r.text, ITEMS, 4), r.text
        assert r.matches == "kept"


def test_documents_that_repeat_a_benchmark_item_go(spark):
    item = " ".join(f"w{i}" for i in range(20))
    long_tail = " ".join(f"t{i}" for i in range(400))
    docs = spark.createDataFrame([(1, item), (2, long_tail), (3, item + " " + long_tail), (4, None), (5, "w1 w2 w3")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 5
    assert remove_contaminated(docs.limit(0), benchmark).count() == 0
