"""Language identification by compression.

For each language a raw-content zstandard dictionary is filled with sample texts. A text is
encoded with every dictionary; the language whose dictionary leaves the fewest bytes is chosen,
and rejected as uncertain when the runner-up is nearly as small. Case, digits and punctuation say
little about a language, so texts and dictionaries are lower-cased words with single spaces.

The dictionaries are fitted on a bounded sample: ``SAMPLE_TEXTS`` different texts for each
language, those with the smallest hashes, cut at ``DICTIONARY_BYTES`` together. They take at most
that size for each language, whatever the size of the corpus. Every text is encoded whole.

Defined results for odd rows: a null text or one without a letter is ``und`` with score 0, as is
every text when nothing could be learned; equal sizes, usual for a text of one or two words, go to
the language with the most labelled texts, then to the first by name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rightsflow.llm.text import col, fold, to_bytes
from rightsflow.sources.staging import stage
from rightsflow.sources.tables import Tables

SAMPLE_TEXTS = 100
DICTIONARY_BYTES = 128 * 1024
LEVEL = 3
UNKNOWN = "und"
#: The runner-up must need at least this share more bytes than the choice.
MIN_MARGIN = 0.01
#: Bytes of difference that make a language e times as likely.
BYTES_PER_NAT = 4.0
HELD_OUT_FOLDS, HELD_OUT_FOLD = 3, 1


NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> bytes:
    return to_bytes(NOT_LETTERS.sub(" ", text.lower()))


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       sample_texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """Sample text for each language of ``labelled``, the most frequent first; rows with a null text or language teach nothing."""
    known = labelled.select(col(lang_col).alias("lang"), col(text_col).alias("text"), F.xxhash64(col(text_col)).alias("key")).where(
        "lang is not null and text is not null")
    by_hash = Window.partitionBy("lang").orderBy("key")
    keys = stage(known.select("lang", "key").distinct().withColumn("rank", F.row_number().over(by_hash))
                 .where(F.col("rank") <= sample_texts).drop("rank"), "language_sample")
    texts: dict[str, list[bytes]] = {}
    for row in known.join(keys, ["lang", "key"], "left_semi").dropDuplicates(["lang", "key"]).sort("lang", "key").toLocalIterator():
        own = texts.setdefault(row.lang, [])
        if sum(map(len, own)) < DICTIONARY_BYTES:
            own.append(letters_only(row.text))
    size = {r.lang: r["count"] for r in known.groupBy("lang").count().toLocalIterator()}
    return {lang: b" ".join(texts[lang])[:DICTIONARY_BYTES] for lang in sorted(texts, key=lambda x: (-size[x], x)) if any(texts[lang])}


def choose_language(text: Column, dictionaries: dict[str, bytes], spark: SparkSession) -> Column:
    """``lang``, ``score`` (0 to 1) and ``accepted`` (the margin is wide enough) of a text column."""
    shared = spark.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = list(shared.value)
        encoders = []
        for content in shared.value.values():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            encoders.append(zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_dict_id=False).compress)
        for texts in batches:
            rows = []
            for text in texts:
                if text is None:
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                raw = letters_only(text)
                sizes = np.array([len(encode_with(raw)) for encode_with in encoders], float)
                best, *others = np.sort(sizes)
                rows.append((names[int(sizes.argmin())], 1 / np.exp((best - sizes) / BYTES_PER_NAT).sum(),
                             not others or others[0] >= best * (1 + MIN_MARGIN)))
            yield pd.DataFrame(rows, columns=["lang", "score", "accepted"])

    if not dictionaries:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return encode(F.when(text.rlike(r"\p{L}"), text))


def with_language(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", to: str = "language") -> DataFrame:
    return docs.withColumn(to, choose_language(col(text_col), dictionaries, docs.sparkSession))


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's predicted language, learned from two thirds of the documents."""
    docs = Tables(spark, base_dir).documents
    held_out = fold(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT_FOLD
    dictionaries = learn_dictionaries(docs.where(~held_out))
    found = with_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.accepted").alias("accepted"))
