"""Word splitting and column helpers shared by the corpus operators.

Texts are handled as UTF-8 bytes inside Python tasks: ``bytes.lower`` changes A-Z only and
``bytes.split`` cuts at the six ASCII white-space characters, which are the word rules the
operators state, and both run at memory speed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every byte that is neither a digit, a letter nor part of a non-ASCII character separates words.
ALNUM_TABLE = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return to_bytes(text).translate(ALNUM_TABLE).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) words between ASCII white space; none for null."""
    return to_bytes(text).lower().split()


def to_bytes(text: str | None) -> bytes:
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def free_name(df: DataFrame, stem: str, taken: Iterable[str] = ()) -> str:
    """A column name that ``df`` does not use, whatever columns it brings."""
    used = {c.lower() for c in [*df.columns, *taken]}
    name = stem
    while name.lower() in used:
        name += "_"
    return name


def col(name: str) -> Column:
    """A top-level column by its exact name, dots and back-ticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document falls in: crc32 of its id as text; null ids are part 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def with_row(stored: DataFrame, name: str) -> DataFrame:
    """A stored table with each row's file and place in it, under ``name``; the table may use any other name."""
    place = stored.metadataColumn("_metadata")
    return stored.select("*", F.struct(place["file_name"].alias("file"), place["row_index"].alias("at")).alias(name))
