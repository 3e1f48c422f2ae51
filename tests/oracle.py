"""Compare a Spark result with the same query written in DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["ads_lines", "subscription_lines", "video_summary", "asset_snapshots", "video_snapshots",
          "tax_rates", "claim_snapshots", "video_revenue_daily", "owner_revenue_daily",
          "device_views_daily", "channel_labels", "load_jobs"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("f", round(v, 6) if not math.isnan(v) else "nan")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("n", None)
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat()[:19])
    return ("s", str(v))


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, float_cols_tolerance: float = 1e-6):
    got = sorted(rows_of_spark(df), key=repr)
    want = sorted(rows_of_duck(con, sql), key=repr)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), f"column counts differ: {g} vs {w}"
        for a, b in zip(g, w):
            if a[0] == "f" and b[0] in ("f", "d", "i"):
                assert abs(float(a[1]) - float(b[1])) <= float_cols_tolerance * max(1.0, abs(float(b[1]))), (g, w)
            else:
                assert a == b, f"\n spark : {g}\n duckdb: {w}"
