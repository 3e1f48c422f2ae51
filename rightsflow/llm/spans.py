"""Where patterns match in a text, with built-in column functions only.

Offsets count characters (code points) from 0; ends are exclusive. Patterns are Java regular
expressions; those that could scan a long run once for each of its characters should only start
at the beginning of a run or where the last match ended (``\\G``), which finds the same matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,text:string>"
NO_SPANS = f"array<{SPAN}>"
#: Offsets are summed in runs of so many matches, then over the runs: a text may have very many.
RUN = 64


def match_spans(text: Column, pattern: str, hint: str | None = None) -> Column:
    """All leftmost non-overlapping matches as an array of ``start, end, text``; null text has none.

    ``hint``: a string that every match contains; texts without it are skipped cheaply.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda m, b: F.struct(
        F.length(b).alias("gap"), F.length(m).alias("size"), m.alias("text")))
    present = text.isNotNull() if hint is None else text.contains(hint)
    # A one-element array, transformed, names the steps so that they are computed once.
    return F.when(present, F.element_at(F.transform(F.array(steps), _placed), 1)).otherwise(F.array().cast(NO_SPANS))


def _placed(steps: Column) -> Column:
    runs = F.transform(F.sequence(F.lit(0), F.ceil(F.size(steps) / RUN).cast("int")), lambda i: F.slice(steps, i * RUN + 1, F.lit(RUN)))
    sizes = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda at, s: at + s["gap"] + s["size"]))
    starts = F.aggregate(sizes, F.array(F.lit(0)), lambda at, s: F.concat(at, F.array(F.element_at(at, -1) + s)))
    return F.when(F.size(steps) == 0, F.array().cast(NO_SPANS)).otherwise(F.flatten(F.zip_with(
        runs, F.slice(starts, F.lit(1), F.size(runs)), _placed_run)))


def _placed_run(run: Column, begin: Column) -> Column:
    def place(done: Column, step: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], begin) + step["gap"]
        return F.concat(done, F.array(F.struct(start.alias("start"), (start + step["size"]).alias("end"), step["text"].alias("text"))))

    return F.aggregate(run, F.array().cast(NO_SPANS), place)


def of_kind(spans: Column, kind: str) -> Column:
    """Spans with their kind."""
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text")))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def digest(spans: Column) -> Column:
    return F.sha2(written(spans).cast("binary"), 256)
