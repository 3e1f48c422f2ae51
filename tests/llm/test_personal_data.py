"""Spans of personal data against Python's regular expressions, and finds by context."""

import hashlib
import re

from pyspark.sql import functions as F

from rightsflow.llm.personal_data import context, digest, find_personal_data, written
from rightsflow.llm.spans import match_spans


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (rule, good) in rules.items() for m in re.finditer(rule, text or "") if good(m[0])]


# Made-up addresses and numbers, whole, cut and run together.
TEXTS = [None, "", "nothing here", "a@b.c_d@e.f x@y z@@q.r a.b%c+d@e-f.g.h.", "é😀 me@mail.example.com, 😀 +1 (555) 010-2345.",
         "1.2.3.4.5.6.7.8 256.1.1.1 1.1.1.256 007.000.1.0255 9.9.9 12345.1.1.1", "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111 0",
         "+1 +12 34 56 78 (90) +999999999999999999 ++1 2345678 +1((((((", "4" * 3000, "a" * 50_000 + "@", "1." * 20_000,
         "x@y.zz " * 3000, "1 " * 9000, "a@b" + ".c" * 20_000]


def test_rules_find_what_the_patterns_match(spark):
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, base string")
    rows = find_personal_data(df).select("doc_id", written(F.col("base")).alias("base"), digest(F.col("base")).alias("sha")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        expected = ",".join(plain_spans(TEXTS[r.doc_id]))
        assert r.base == expected, TEXTS[r.doc_id] and TEXTS[r.doc_id][:50]
        assert r.sha == hashlib.sha256(expected.encode()).hexdigest()


def test_contexts_reveal_unknown_identifiers(spark):
    seeds = [(i, f"some words call me +1 (555) 010-{2000 + i} today") for i in range(40)]
    others = [(100, "please call me 555 010 9999 soon"), (101, "there were 12345678 stars"), (102, "please call me 555 010 9999 soon"), (102, None)]
    rows = {}
    for r in find_personal_data(spark.createDataFrame(seeds + others, "doc_id long, text string")).collect():
        rows.setdefault(r.doc_id, []).append([(s.kind, s.start, s.end) for s in r.spans])
    assert rows[100] == [[("phone", 15, 27)]]
    assert sorted(rows[102]) == [[], [("phone", 15, 27)]]
    assert rows[101] == [[]] and len(rows[5][0]) == 1


def test_context_words_are_whole(spark):
    long = "w" * 80
    texts = {f"{long} call 5": f"{long} call", f"so {long}me call 5": f"{long}me call", "me call 5": "me call", "call 5": "", f"a {long} {long} 5": f"{long} {long}"}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.words for r in df.select("text", context(F.col("text"), F.length("text") - 1).alias("words")).collect()} == texts


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_many_matches(spark):
    df = spark.createDataFrame([("é1 " * 1000,)], "text string")
    spans = df.select(match_spans(F.col("text"), "[0-9]+").alias("s")).first().s
    assert [(s.start, s.end, s.text) for s in spans] == [(3 * i + 1, 3 * i + 2, "1") for i in range(1000)]
