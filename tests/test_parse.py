"""The parsing rules against a plain Python statement of the same rules."""

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from rightsflow.functions import parse as P

DAYS = st.one_of(
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["", "N/A", "Total", "2024-13-45", "31/02/2024", "20240231", "2024-02-30", "2024", " 20240301"]),
    st.text(max_size=10))
COUNTS = st.one_of(st.integers(-10**12, 10**12).map(str), st.integers(0, 10**9).map(lambda n: f"{n:,}"),
                   st.sampled_from(["", "n/a", "-", "1.5e3", "+7", "12,345", " 5", "99999999999999999999"]),
                   st.text(max_size=8))
MONEY = st.one_of(st.decimals(-10**6, 10**6, places=6, allow_nan=False, allow_infinity=False).map(str),
                  st.sampled_from(["", "  ", "-0.012345", ".5", "5.", "1e3", "abc", "+1.25"]), st.text(max_size=8))
CHANNELS = st.one_of(st.sampled_from(["", "UCabc", "abc", "uCx", "UC"]), st.text(max_size=6))


def py_day(s):
    t = s.strip()
    for pat, fmt in ((r"[0-9]{8}", "%Y%m%d"), (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")):
        if re.fullmatch(pat, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return dt.date(1970, 1, 1)
    return dt.date(1970, 1, 1)


def py_count(s):
    t = s.replace(",", "")
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -2**63 <= v < 2**63 else 0
    return 0


def py_money(s):
    t = s.strip()
    if t == "":
        return Decimal(0)
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return Decimal(t).quantize(Decimal("1e-10"))
    return Decimal(0)


def py_uc(s):
    return s if s == "" or s.startswith("UC") else "UC" + s


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(DAYS, COUNTS, MONEY, CHANNELS), min_size=1, max_size=40))
def test_rules_match_python(spark, rows):
    df = spark.createDataFrame(rows, "d string, v string, m string, c string")
    out = df.select(P.parse_day("d").alias("d"), P.parse_count("v").alias("v"), P.parse_money("m").alias("m"),
                    P.uc_prefix("c").alias("c")).collect()
    for (d, v, m, c), r in zip(rows, out):
        assert r.d == py_day(d), d
        assert r.v == py_count(v), v
        assert r.m == py_money(m), m
        assert r.c == py_uc(c), c


def test_money_out_of_range_stops_the_query(spark):
    import pytest
    df = spark.createDataFrame([("99999999.5",), ("123456789.5",)], "m string")
    assert [r[0] for r in df.select(P.money_is_valid("m")).collect()] == [True, False]
    with pytest.raises(Exception, match="amount of money out of range"):
        df.select(P.parse_money("m")).collect()
