"""Chat conversations as training windows of a bounded number of tokens.

Turns are cut into windows at turn borders, by where their running token count falls. Each window
starts with the conversation's system turn and up to ``HISTORY_TOKENS`` of the turns before it;
repeated turns carry no loss, so that every assistant turn is trained on once. Texts are escaped:
control strings, of this template and of others in use, cannot occur in them, and the escape is
reversible.

Everything is a column function, a window over a conversation's turns (streamed, with spill) or an
aggregate over the turns of one training window.

Defined results for odd rows: null texts and roles are empty; turns under one number are ordered by
role and text; a null conversation id is a conversation; a turn beyond the budget has a window of
its own, which then exceeds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
#: What follows the first character of <|...|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
CONTROL_TAIL = r"\||/?s>|/?INST\]|</?SYS>>"
BUDGET_TOKENS, HISTORY_TOKENS = 4096, 1024
TURN_TOKENS, CHARS_PER_TOKEN = 8, 4


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of control strings, and of those that have some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL_TAIL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL_TAIL})", "$1$2")


def estimated_tokens(text: Column) -> Column:
    return F.ceil(F.length(text) / CHARS_PER_TOKEN) + TURN_TOKENS


def format_chats(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS, count_tokens=estimated_tokens) -> DataFrame:
    """``conv_id, window, text, loss, repeated``: the windows in order.

    ``loss`` has the character ranges to train on; the first ``repeated`` turns are not new.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turn = F.struct("role", F.col("text"))
    rows = rows.withColumns({"at": F.row_number().over(in_order), "opening": F.first(turn).over(in_order)})
    has_system = F.col("opening.role") == "system"
    is_system = has_system & (F.col("at") == 1)
    rows = rows.withColumns({"tokens": F.when(is_system, 0).otherwise(count_tokens(F.col("text"))).cast("long"),
                             "system": F.when(has_system, F.col("opening"))})
    room = F.greatest(F.lit(budget // 4), budget - history - F.when(has_system, count_tokens(F.col("opening.text"))).otherwise(0)).cast("long")
    by_place = Window.partitionBy("conv_id").orderBy("at")
    rows = rows.withColumn("end", F.sum("tokens").over(by_place)).withColumn("begin", F.col("end") - F.col("tokens"))
    # A turn that crosses a multiple of the room stands between the windows on either side.
    rows = rows.withColumns({"first": F.floor(F.col("begin") / room), "last": F.floor(F.greatest("begin", F.col("end") - 1) / room)})
    before = Window.partitionBy("conv_id").orderBy("begin").rangeBetween(-history, -1)
    rows = rows.withColumn("before", F.collect_list(F.when(~is_system, turn)).over(before))
    windows = rows.groupBy("conv_id", "first", "last").agg(
        F.array_sort(F.collect_list(F.struct("at", "role", "text"))).alias("new"),
        F.min_by("before", "at").alias("before"), F.min_by("system", "at").alias("system"), F.min("at").alias("window"))
    system = F.when(F.col("system").isNull() | (F.col("window") == 1), F.array().cast("array<struct<role:string,text:string>>")).otherwise(F.array("system"))
    old = F.concat(system, "before")
    train = lambda turns, new: F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"), (F.lit(new) & (t["role"] == "assistant")).alias("train")))
    done = F.aggregate(F.concat(train(old, False), train(F.col("new"), True)), F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,end:int>>").alias("loss")), _append)
    return (windows.select("conv_id", "window", done.alias("done"), F.size(old).alias("repeated"))
            .select("conv_id", "window", "done.text", "done.loss", "repeated"))


def _append(done: Column, turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("<|line|>"))
    head = F.concat(done["text"], F.lit(TURN), role, F.lit("\n"))
    text = escape(turn["text"])
    span = F.struct(F.length(head).alias("start"), (F.length(head) + F.length(text)).alias("end"))
    return F.struct(F.concat(head, text, F.lit(END)).alias("text"), F.when(turn["train"], F.concat(done["loss"], F.array(span))).otherwise(done["loss"]).alias("loss"))


def read_chats(windows: DataFrame) -> DataFrame:
    """``conv_id, turns, loss_text, formatted_chars``: conversations read back from their windows."""
    pieces = F.split("text", r"<\|end\|>", -1)
    role = lambda piece: F.substring_index(F.substring(piece, len(TURN) + 1, F.length(piece)), "\n", 1)
    turns = F.transform(F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated")), lambda p: F.struct(
        unescape(F.replace(role(p), F.lit("<|line|>"), F.lit("\n"))).alias("role"),
        unescape(F.substring(p, F.length(role(p)) + len(TURN) + 2, F.length(p))).alias("text")))
    trained = F.transform("loss", lambda s: unescape(F.substring("text", s["start"] + 1, s["end"] - s["start"])))
    parts = F.array_sort(F.collect_list(F.struct("window", turns.alias("turns"), F.array_join(trained, "").alias("loss_text"))))
    return windows.groupBy("conv_id").agg(parts.alias("parts"), F.sum(F.length("text")).alias("formatted_chars")).select(
        "conv_id", F.flatten("parts.turns").alias("turns"), F.array_join("parts.loss_text", "").alias("loss_text"), "formatted_chars")


def chat_report(turns: DataFrame) -> DataFrame:
    """Each conversation's size and digests, read back from its formatted windows."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), sha(told).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), sha(F.col("loss_text")).alias("loss_sha256"), "formatted_chars")
