"""Reading delivered statement files (CSV or TSV, plain, gzip or zip) by header name.

Statement files differ in delimiter, column order, header spelling, a title line above
the header, byte-order marks, CRLF line ends and compression (sometimes without a file
suffix). Columns are matched by header name, never by position: files are grouped by
layout (delimiter, header line, header names) and each layout is read by Spark
separately, then every field takes the first non-empty of its known spellings.

1. ``sniff_files`` opens each file on an executor (one small task per file) and reads
   only its first lines: compression from the magic bytes, and the header line and delimiter
   that together give the most known column names.
2. Plain and ``.gz`` files with the header on line 1 are read with Spark's CSV reader
   (multi-line quoted fields supported), those with titles above it as text that many tasks
   share. Zip archives and gzip without a suffix are streamed line by line in ``mapInPandas``
   tasks. Lines are parsed with ``from_csv``.
3. ``conform_columns`` maps each layout's header to the declared fields.
"""

from __future__ import annotations

import csv
import gzip
import io
import zipfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rightsflow.functions import parse as P


#: A header stands among the first lines, below any titles.
HEAD_LINES = 5
DELIMITERS = ["\t", ","]


@dataclass(frozen=True)
class Field:
    """A canonical field, the header spellings that carry it, and its default text."""
    name: str
    aliases: tuple[str, ...]
    default: str = ""


def _money(prefix: str, snake: str) -> list[Field]:
    parts = [("Auction", "auction"), ("Reserved", "reserved"),
             ("Partner Sold YouTube Served", "partner_sold_youtube_served"),
             ("Partner Sold Partner Served", "partner_sold_partner_served")]
    out = [Field(f"{snake}_{s}", (f"{prefix} : {h}", f"{snake}_{s}")) for h, s in parts]
    out.append(Field(f"{snake}_total", (prefix, f"{snake}_total")))
    return out


# Header spellings of the ads statement: the delivered report header, then the snake-case name.
ADS_SPEC: list[Field] = [
    Field("day", ("Day", "day", "Date")),
    Field("country", ("Country", "country")),
    Field("video_id", ("Video ID", "video_id")),
    Field("channel_id", ("Channel ID", "channel_id")),
    Field("asset_id", ("Asset ID", "asset_id")),
    Field("asset_channel_id", ("Asset Channel ID", "asset_channel_id")),
    Field("asset_type", ("Asset Type", "asset_type")),
    Field("content_type", ("Content Type", "content_type")),
    Field("policy", ("Policy", "policy")),
    Field("claim_type", ("Claim Type", "claim_type")),
    Field("claim_origin", ("Claim Origin", "claim_origin")),
    Field("custom_id", ("Custom ID", "custom_id")),
    Field("isrc", ("ISRC", "isrc")),
    Field("grid", ("GRid", "grid")),
    Field("upc", ("UPC", "upc")),
    Field("owned_views", ("Owned Views", "owned_views")),
    *_money("YouTube Revenue Split", "yt_rev"),
    *_money("Partner Revenue", "partner_rev"),
    Field("adjustment_type", ("Adjustment Type", "adjustment_type")),
]


def _open_text(path: str) -> tuple[str, io.TextIOBase]:
    """Open a file as text, detecting gzip and zip by their magic bytes."""
    raw = open(path, "rb")
    head = raw.read(4)
    raw.seek(0)
    if head[:2] == b"\x1f\x8b":
        return "gzip", io.TextIOWrapper(gzip.GzipFile(fileobj=raw), encoding="utf-8-sig", errors="replace", newline="")
    if head == b"PK\x03\x04":
        z = zipfile.ZipFile(raw)
        names = [n for n in z.namelist()
                 if not n.endswith("/") and not n.split("/")[-1].startswith(".") and "__MACOSX" not in n]
        if not names:
            return "zip", io.StringIO("")
        inner = z.open(names[0])
        peek = inner.read(2)
        inner.close()
        inner = z.open(names[0])
        if peek == b"\x1f\x8b":
            inner = gzip.GzipFile(fileobj=inner)
        return "zip", io.TextIOWrapper(inner, encoding="utf-8-sig", errors="replace", newline="")
    return "none", io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="")


def _names(line: str, sep: str) -> list[str]:
    return [name.strip() for name in next(csv.reader([line], delimiter=sep), [])]


def sniff_layout(path: str, known: set[str]) -> dict:
    """Compression, delimiter, header line index, header names and title line of one file.

    Of all ways to read one of the first lines as a header, the one with the most known names is taken; without
    any known name, the one with the most columns. Earlier lines win ties.
    """
    codec, f = _open_text(path)
    with f:
        lines = [line.rstrip("\r\n") for line in islice(f, HEAD_LINES)] or [""]
    readings = [(at, sep, _names(line, sep)) for at, line in enumerate(lines) for sep in DELIMITERS]
    at, sep, header = max(readings, key=lambda r: (sum(name in known for name in r[2]), len(r[2]), -r[0]))
    return {"path": path, "codec": codec, "sep": sep, "header_index": at, "header": header, "above": lines[:at + 1]}


def sniff_files(spark: SparkSession, paths: Sequence[str], spec: Sequence[Field]) -> DataFrame:
    """One row per file with its layout, computed on executors (one small task per file)."""
    known = {a for f in spec for a in f.aliases}
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, min(len(paths), 200)))

    def sniff(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([sniff_layout(p, known) for p in b["path"]])

    schema = "path string, codec string, sep string, header_index int, header array<string>, above array<string>"
    return files.mapInPandas(sniff, schema)


def _stream_lines():
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, skip in zip(b["path"], b["skip"]):
                _, f = _open_text(path)
                buf = []
                with f:
                    for i, line in enumerate(f):
                        if i < skip:
                            continue
                        line = line.rstrip("\r\n")
                        if line:
                            buf.append(line)
                        if len(buf) >= 10000:
                            yield pd.DataFrame({"path": path, "value": buf})
                            buf = []
                if buf:
                    yield pd.DataFrame({"path": path, "value": buf})
    return lines


def text_lines(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    """The lines below the header of plain or ``.gz`` files with titles.

    Spark splits large plain files over tasks, which do not know a line's number. So titles and headers are left out by
    their text; a header that is repeated further down goes as well.
    """
    above = {line for r in files for line in r["above"]}
    lines = spark.read.text([r["path"] for r in files]).select(F.regexp_replace("value", "^\ufeff", "").alias("value"), F.input_file_name().alias("path"))
    return lines.where((F.col("value") != "") & ~F.col("value").isin(above)).select("path", "value")


def _positional(header: Sequence[str]) -> list[str]:
    return [f"_c{i}" for i in range(len(header))]


def conform_columns(df: DataFrame, header: Sequence[str], spec: Sequence[Field]) -> DataFrame:
    """Each field as the first non-empty of its spellings present in ``header``, else its default."""
    pos = {}
    for i, h in enumerate(header):
        pos.setdefault(h, []).append(f"_c{i}")
    cols = []
    for f in spec:
        present = [c for a in f.aliases for c in pos.get(a, [])]
        expr = F.coalesce(*[P.nonempty(c) for c in present], F.lit(f.default)) if present else F.lit(f.default)
        cols.append(expr.alias(f.name))
    return df.select(*cols, *[c for c in df.columns if c == "_file"])


def scan_report(spark: SparkSession, paths: Sequence[str], spec: Sequence[Field] = ADS_SPEC,
                with_file: bool = True) -> DataFrame:
    """Read statement files of any supported layout into one all-text DataFrame of ``spec`` fields."""
    layouts = sniff_files(spark, paths, spec).collect()   # one small row per file
    groups: dict[tuple, list] = {}
    for r in layouts:
        key = (r["sep"], r["header_index"], tuple(r["header"]),
               r["codec"] == "none" or (r["codec"] == "gzip" and r["path"].endswith(".gz")))
        groups.setdefault(key, []).append(r)
    out = None
    for (sep, idx, header, native), files in groups.items():
        schema = ", ".join(f"{c} string" for c in _positional(header))
        if native and idx == 0:
            part = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
                    .option("multiLine", True).option("mode", "PERMISSIVE").schema(schema)
                    .csv([r["path"] for r in files]).withColumn("_file", F.input_file_name()))
        else:
            if native:
                lines = text_lines(spark, files)
            else:
                todo = spark.createDataFrame([(r["path"], idx + 1) for r in files], "path string, skip int")
                lines = todo.repartition(max(1, len(files))).mapInPandas(_stream_lines(), "path string, value string")
            parsed = lines.select(F.from_csv("value", schema, {"sep": sep, "quote": '"', "escape": '"',
                                                               "mode": "PERMISSIVE"}).alias("r"),
                                  F.col("path").alias("_file"))
            part = parsed.select("r.*", "_file")
        part = conform_columns(part, list(header), spec)
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], ", ".join(f"{f.name} string" for f in spec) + ", _file string")
    return out if with_file else out.drop("_file")
