"""Secrets in a corpus, told apart by how many owners share them.

Rules find assigned passwords and tokens, access keys and long hexadecimal strings; long mixed
strings are candidates too. The hashes of all finds are counted over the corpus by distinct owners
and repositories: a value that many owners have is a copied example, one that few owners have looks
live.

Everything is a column function, an aggregate or a join. Finds are stored as hashes with their
offsets; only documents that hold some take part in joins, and counts are partial before they move.

Defined results for odd rows: a null text is an empty one, without finds; null owners count as one
owner; repeated rows keep their own finds and count as one repository.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsflow.llm.spans import digest, match_spans, written
from rightsflow.llm.text import col, free_name, with_row
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables

KINDS = ["assign", "access", "hex"]
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_CHARS = 12
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
#: Not a rule's find, but a long string of small and capital letters and digits.
MIXED = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+"
#: A value that so many owners share is an example, not a credential.
EXAMPLE_OWNERS = 5
MASK = "[secret]"


def secrets(text: Column) -> Column:
    """All finds of a text as ``start, place, end, kind, value``: by start, then kind; value is a hash."""
    def tagged(spans: Column, kind: str, value=lambda s: s["text"]) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit([*KINDS, "mixed"].index(kind)).alias("place"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), F.xxhash64(value(s)).alias("value")))

    assigned = lambda s: F.regexp_extract(s["text"], ASSIGN, 1)
    mixed = F.filter(match_spans(text, MIXED), lambda s: s["text"].rlike("[0-9]") & s["text"].rlike("[a-z]") & s["text"].rlike("[A-Z]"))
    return F.array_sort(F.concat(
        tagged(F.filter(match_spans(text, ASSIGN), lambda s: F.length(assigned(s)) >= ASSIGN_CHARS), "assign", assigned),
        tagged(match_spans(text, ACCESS, hint="AKIA"), "access"), tagged(match_spans(text, HEX), "hex"), tagged(mixed, "mixed")))


def example_values(finds: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``value, owners, repositories`` of the finds (``value, owner, repository``) that many owners share."""
    return (finds.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
            .where(F.col("owners") >= example_owners))


def judge_secrets(found: DataFrame, secrets_col: str, owner_col: str = "source", repository_col: str = "doc_id") -> DataFrame:
    """Store ``found`` and add to each find in ``secrets_col`` if it looks ``live``: few owners have its value."""
    row, own = free_name(found, "row"), free_name(found, "examples")
    stored = with_row(stage(found, "secrets"), row)
    holding = stored.where(F.size(secrets_col) > 0)
    finds = holding.select(F.col(row).alias("row"), col(owner_col).alias("owner"), col(repository_col).alias("repository"),
                           F.explode(F.array_distinct(F.transform(secrets_col, lambda s: s["value"]))).alias("value"))
    examples = finds.select("row", "value").join(example_values(finds), "value").groupBy(F.col("row").alias(row)).agg(F.collect_set("value").alias(own))
    judged = F.transform(secrets_col, lambda s: s.withField("live", ~F.coalesce(F.array_contains(own, s["value"]), F.lit(False))))
    none = F.transform(secrets_col, lambda s: s.withField("live", F.lit(False)))
    return (holding.join(examples, row, "left").withColumn(secrets_col, judged).drop(row, own)
            .unionByName(stored.where(F.size(secrets_col) == 0).withColumn(secrets_col, none).drop(row)))


def mask_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id") -> DataFrame:
    """``docs`` with live-looking secrets replaced by ``MASK``; copied examples and all else stay."""
    found = free_name(docs, "secrets")
    text = col(text_col)

    def replace(done: Column, secret: Column) -> Column:
        fresh = secret["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, secret["start"] - done["at"])
        return F.struct(F.greatest(done["at"], secret["end"]).alias("at"),
                        F.when(fresh, F.concat(done["text"], between, F.lit(MASK))).otherwise(done["text"]).alias("text"))

    live = F.filter(found, lambda s: s["live"])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(live, start, replace, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    scanned = docs.withColumn(found, secrets(F.coalesce(text, F.lit(""))))
    return judge_secrets(scanned, found, owner_col, repository_col).withColumn(
        text_col, F.when(F.size(live) > 0, masked).otherwise(text)).drop(found)


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's secrets: counts and digest of the rules' finds, and all spans but copied mixed strings."""
    docs = Tables(spark, base_dir).documents
    found = judge_secrets(docs.select("doc_id", "source", secrets(F.coalesce("text", F.lit(""))).alias("secrets")), "secrets")
    base = F.filter("secrets", lambda s: s["kind"] != "mixed")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), digest(base).alias("base_sha256"),
                        written(F.filter("secrets", lambda s: (s["kind"] != "mixed") | s["live"])).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
