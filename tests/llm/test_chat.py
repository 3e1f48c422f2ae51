"""Chat windows: exact round trip, budget and loss masks, on made-up conversations."""

import hashlib
import random

from pyspark.sql import functions as F

from rightsflow.llm.chat import chat_report, estimated_tokens, format_chats, read_chats

PIECES = ["</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|end|>", "<|turn|>", "<\\|", "[\\\\INST]", "<", "\\", "|", "\n", " word", "é😀", "<<s>", "<<<SYS>>"]


def made_up(seed):
    random.seed(seed)
    rows = []
    for conv in range(30):
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * random.randint(1, 30)
        for turn, role in enumerate(roles):
            rows.append((conv, turn, role, "".join(random.choices(PIECES, k=random.choice([0, 3, 40, 200])))))
    return rows + [(None, 0, "assistant", None), (50, 1, None, "x"), (50, 1, None, "x"), (50, None, "odd\nrole<|end|>", "y"),
                   (51, 0, "system", "only"), (52, 0, "assistant", "long " * 30_000), (52, 1, "assistant", "after"), (53, 0, "system", "s" * 9000), (53, 1, "assistant", "a")]


def test_round_trip(spark):
    rows = made_up(1)
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, at int")
    expected = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1], r[2] or "", r[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    for size in ({}, {"budget": 200, "history": 50}):
        found = {r.conv_id: r for r in read_chats(format_chats(df, **size)).collect()}
        assert set(found) == set(expected)
        for conv, turns in expected.items():
            assert [tuple(t) for t in found[conv].turns] == turns
            assert found[conv].loss_text == "".join(t for r, t in turns if r == "assistant")
    for r in chat_report(df).collect():
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in expected[r.conv_id]).encode()).hexdigest()


def test_windows_keep_to_the_budget_and_repeat_the_system_turn(spark):
    rows = [(1, 0, "system", "be brief")] + [(1, i, "assistant" if i % 2 else "user", f"turn {i} " + "x" * 100) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_chats(df, budget=400, history=100).orderBy("window").select("*", estimated_tokens(F.col("text")).alias("tokens")).collect()
    assert len(windows) > 10
    for w in windows:
        assert w.text.startswith("<|turn|>system\nbe brief<|end|>") and w.text.count("system") == 1
        assert w.tokens <= 400 * 1.3
        assert all(w.text[s.start:s.end].startswith("turn ") for s in w.loss)
    assert all(w.repeated >= 2 for w in windows[1:])
    assert format_chats(df.limit(0)).count() == 0
