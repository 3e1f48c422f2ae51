"""SimHash fingerprints and groups against bit-by-bit and all-pairs versions."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from rightsflow.llm.components import connected_components
from rightsflow.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicate_groups, with_fingerprint


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    order = sorted(root)
    for i, a in enumerate(order):
        for b in order[:i]:
            if (a ^ b).bit_count() <= 4:
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {p: top(p) for p in prints}


def test_fingerprints(spark):
    texts = [None, "", " \t\n", "one", "One two", "a b c d", "a b c d e f g", "Ünï çode\x0bwörds\x00 x y z",
             "no-break space stays in", "same same same same same same same", "w " * 5000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in with_fingerprint(df).collect():
        assert r.fingerprint % 2**64 == plain_fingerprint(r.text), r.text
    first = with_fingerprint(df.where("doc_id = 3")).select("fingerprint", F.xxhash64("text")).first()
    assert first[0] == first[1]


def test_links_join_what_all_pairs_join(spark):
    random.seed(5)
    prints = {0, 2**64 - 1}
    for _ in range(60):
        base = random.getrandbits(64)
        for _ in range(random.choice([1, 2, 30])):
            for _ in range(random.randrange(4)):
                base ^= 1 << random.randrange(64)
            prints.add(base)
    signed = lambda p: p - 2**64 if p >= 2**63 else p
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    expected = plain_groups(prints)
    for block_rows in (10_000, 7):
        links = fingerprint_links(df, block_rows=block_rows)
        rows = [(r.a % 2**64, r.b % 2**64) for r in links.collect()]
        assert all((a ^ b).bit_count() <= 4 for a, b in rows)
        roots = {r.node: r.root for r in connected_components(links).collect()}
        found = {}
        for p in prints:
            found.setdefault(roots.get(signed(p), signed(p)), set()).add(p)
        wanted = {}
        for p, r in expected.items():
            wanted.setdefault(r, set()).add(p)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}}
    assert connected_components(links.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(5000))
    near = text.replace("word150", "other")
    rows = [(5, text, "a"), (3, near, "b"), (3, near, "b"), (9, text, None), (1, "another text entirely here", "c"),
            (None, None, "d"), (None, "", "e"), (None, "lone words without id", "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, file string").withColumn("fingerprint", F.lit("kept"))
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    groups = near_duplicate_groups(with_fingerprint(df.drop("fingerprint")).withColumnRenamed("doc_id", "id"))
    assert groups.select("root").distinct().count() == 4
    assert sorted((r.doc_id or 0, r.file) for r in kept.collect() if r.file not in "de") == [(0, "f"), (1, "c"), (3, "b")]
    assert kept.count() == 4
    assert drop_near_duplicates(df.limit(0)).count() == 0
