"""The statement parsing rules written as DuckDB SQL text.

The reference SQL kept beside each query (``*_SQL`` constants) states what the query
returns over the warehouse tables registered as views under their own names; these
fragments spell the shared parsing rules once, in the same terms as
``rightsflow.functions.parse``.
"""

from __future__ import annotations


def day(c: str = "day") -> str:
    """YYYYMMDD or YYYY-MM-DD naming a real date, else 1970-01-01."""
    t = f"trim({c})"
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN try_strptime({t}, '%Y%m%d')::DATE "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE END, "
            f"DATE '1970-01-01')")


def count(c: str = "owned_views") -> str:
    """Commas removed, an optionally signed digit run, else 0."""
    t = f"replace(coalesce({c}, ''), ',', '')"
    return f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) END, 0)"


def money(c: str) -> str:
    """Blank or null 0, a decimal number its value, junk 0."""
    t = f"trim(coalesce({c}, ''))"
    return (f"coalesce(CASE WHEN {t} = '' THEN 0::DECIMAL(18,10) "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast({t} AS DECIMAL(18,10)) END, "
            f"0::DECIMAL(18,10))")


def uc(c: str) -> str:
    """UC prefix unless empty, null or already prefixed."""
    return f"(CASE WHEN {c} IS NULL OR {c} = '' OR starts_with({c}, 'UC') THEN {c} ELSE 'UC' || {c} END)"


def owner(asset_channel: str, channel: str) -> str:
    return f"(CASE WHEN coalesce({asset_channel}, '') <> '' THEN {uc(asset_channel)} ELSE {uc(channel)} END)"


def adj(c: str = "adjustment_type") -> str:
    """True for an adjustment line."""
    return f"(coalesce({c}, '') NOT IN ('', 'None'))"


def msum(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::DECIMAL(28,10)"


def csum(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::BIGINT"


def nonempty(c: str) -> str:
    return f"nullif(coalesce({c}, ''), '')"


def nonblank(c: str) -> str:
    return f"nullif(trim(coalesce({c}, '')), '')"
