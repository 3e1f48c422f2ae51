"""The prefix trie against building it in a plain dictionary, on made-up turns."""

import hashlib
import random

import pytest

from rightsflow.llm.prefix_trie import in_order, prefix_trie


def plain(rows, more_ids=()):
    convs = {c: [] for c in more_ids}
    for c, _, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1], r[2] or "", r[3] or "")):
        convs.setdefault(c, []).append((role or "", text or ""))
    members, ends = {}, {}
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members.setdefault(tuple(convs[c][:d]), []).append(c)
        ends.setdefault(tuple(convs[c]), []).append(c)
    children, leaves, saved = ({n: 0 for n in members} for _ in range(3))
    for n in members:
        if n:
            children[n[:-1]] += 1
    for n in members:
        for d in range(len(n) + 1):
            leaves[n[:d]] += children[n] == 0
            saved[n[:d]] += (len(members[n]) - 1) * len(n[-1][1]) if n else 0
    sha = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n], sha(ends.get(n, []))) for n, m in members.items())


def found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


@pytest.mark.parametrize("band,longest", [(16, 5), (2, 21), (3, 40)])
def test_equals_a_dictionary(spark, band, longest):
    random.seed(longest)
    rows = []
    for conv in range(60):
        alike = conv % 7
        size = random.randint(1, longest)
        rows += [(conv, t, "user" if t % 2 == 0 else "assistant", f"text {t} é😀" if t < alike * 3 else random.choice("abc") * t) for t in range(size)]
    rows += [(70, None, None, None), (70, 0, "user", "x"), (70, 0, "user", "x"), (71, 0, "user", ""), (71, 0, "assistant", ""), (None, 0, "user", "lost")]
    turns = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, node int").repartition(4)
    ids = spark.createDataFrame([(80,), (81,), (3,), (None,)], "conv_id long")
    assert found(prefix_trie(in_order(turns), ids, band=band)) == plain(rows, (80, 81, 3))


def test_empty_and_alike(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie(in_order(spark.createDataFrame([], schema))).count() == 0
    alike = [(c, t, "user", "same") for c in range(300) for t in range(3)]
    assert found(prefix_trie(in_order(spark.createDataFrame(alike, schema)))) == plain(alike)
