"""Personal data by rules, and more of it by contexts that the rules' finds reveal.

Rules find e-mail addresses, IP addresses, payment cards and phone numbers. These seeds induce
lexical patterns: the two words before an identifier. Patterns and the strings they precede form
a graph; in each round a pattern is worth the mean worth of its strings, and a string is worth
what its patterns promise together. Strings in trusted contexts that no rule knows are found too.

Everything is a column function, an aggregate or a join. Only identifiers and the words before
them are stored and shuffled, never texts; a frequent pattern or string is reduced before it moves.

Defined results for odd rows: a null text is an empty one, without spans; repeated rows each keep
their own spans, but count once as evidence, like all repetitions of a string in a context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.llm.spans import digest, match_spans, of_kind, written
from rightsflow.llm.text import col, with_row
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables

KINDS = ["email", "ip", "card", "phone"]
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: A word with a digit or @, and number groups that follow it.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [0-9(][0-9().-]*+)*+"
#: The words before a string are mostly within so many characters.
NEAR_CHARS = 60
MIN_DIGITS = 5
ROUNDS = 3
#: A pattern is trusted from this mean worth on; unknown strings count as PRIOR more worthless ones.
MIN_WORTH, PRIOR, MIN_SEEDS = 0.6, 1.0, 3


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check sum of a string of digits: from the right, every second digit is doubled."""
    places = F.transform(F.split(F.reverse(number), "(?<=.)(?=.)"), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def rule_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind by its rule."""
    size = lambda s: F.length(digits(s["text"]))
    return {
        "email": match_spans(text, EMAIL, hint="@"),
        "ip": F.filter(match_spans(text, IP, hint="."), lambda s: s["text"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": F.filter(match_spans(text, CARD), lambda s: F.when(size(s).between(16, 19), passes_luhn(digits(s["text"]))).otherwise(False)),
        "phone": F.filter(match_spans(text, PHONE, hint="+"), lambda s: size(s).between(8, 15)),
    }


def context(text: Column, start: Column) -> Column:
    """The two whole words before an offset, in lower case; empty if there are fewer."""
    two_words = r"\s(\S+\s+\S+)\s*$"
    near = F.regexp_extract(F.substring(text, F.greatest(F.lit(1), start + 1 - NEAR_CHARS), F.least(start, F.lit(NEAR_CHARS))), two_words, 1)
    # Longer words, and those that begin the text, are sought in all that comes before.
    far = F.regexp_extract(F.concat(F.lit(" "), F.substring(text, F.lit(1), start)), two_words, 1)
    return F.lower(F.regexp_replace(F.when(near != "", near).otherwise(far), r"\s+", " "))


def mentions(text: Column, base: Column) -> Column:
    """Rule finds and other candidate strings, each with the words before it."""
    other = F.filter(match_spans(text, CANDIDATE), lambda c: (c["text"].contains("@") | (F.length(digits(c["text"])) >= MIN_DIGITS))
                     & ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return F.transform(F.concat(base, of_kind(other, "")), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.xxhash64(s["text"]).alias("string"), context(text, s["start"]).alias("pattern")))


def trusted_patterns(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``pattern, kind, worth`` of the patterns that mostly precede identifiers of a kind."""
    pairs = stage(found.where("pattern <> ''").groupBy("pattern", "string").agg(F.max("kind").alias("kind")), "pattern_strings")
    seeded = stage(pairs.where("kind <> ''").groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= MIN_SEEDS), "seeded_patterns")
    graph = stage(pairs.select("pattern", "string", F.col("kind").alias("known")).join(seeded, "pattern"), "pattern_graph")
    worth = graph.select("string", "kind", (F.col("known") == F.col("kind")).cast("double").alias("string_worth")).distinct()
    for _ in range(rounds):
        patterns = graph.join(worth, ["string", "kind"]).groupBy("pattern", "kind").agg(
            (F.sum("string_worth") / (F.count("*") + PRIOR)).alias("worth"))
        # A string that a rule knows stays certain; others are doubted by all their patterns at once.
        doubt = F.exp(F.sum(F.log(F.greatest(F.lit(1e-6), 1 - F.col("worth")))))
        worth = stage(graph.join(patterns, ["pattern", "kind"]).groupBy("string", "kind").agg(
            F.greatest(F.max((F.col("known") == F.col("kind")).cast("double")), 1 - doubt).alias("string_worth")), "string_worth")
    return patterns.where(F.col("worth") >= MIN_WORTH)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: its id, ``base`` (spans by rule, by kind and start) and ``spans`` (with those by context)."""
    text = F.coalesce(col(text_col), F.lit(""))
    rules = docs.select(col(id_col).alias("id"), text.alias("text"), *(of_kind(s, k).alias(k) for k, s in rule_spans(text).items()))
    base = rules.select("id", "text", F.concat(*KINDS).alias("base"))
    plain = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    rows = with_row(stage(base.select("id", plain.alias("base"), mentions(F.col("text"), F.col("base")).alias("mentions")), "personal_data"), "row")
    found = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    best = trusted_patterns(found).groupBy("pattern").agg(F.max_by("kind", F.struct("worth", "kind")).alias("as_kind"))
    more = found.where("kind = '' and pattern <> ''").join(best, "pattern").groupBy("row").agg(
        F.collect_list(F.struct(F.col("as_kind").alias("kind"), "start", "end")).alias("more"))
    place = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    in_order = F.array_sort(F.concat("base", "more"), lambda a, b: F.when(place(a) != place(b), place(a) - place(b)).otherwise(a["start"] - b["start"]).cast("int"))
    return rows.join(more, "row", "left").select(F.col("id").alias(id_col), "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(in_order).alias("spans"))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's personal data: counts and digest of the rules' finds, and all spans."""
    found = find_personal_data(Tables(spark, base_dir).documents)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), digest(F.col("base")).alias("base_sha256"), written(F.col("spans")).alias("spans"))
