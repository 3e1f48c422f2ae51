"""Column expressions that turn statement text into typed values.

Statement files deliver every field as text. Missing values are ``''`` (sometimes
null); these helpers map them to the warehouse defaults: ``0`` for counts and money,
``1970-01-01`` for an unparseable day and ``''`` for text. All of them are built-in
Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,10)"
MONEY_SUM = "decimal(28,10)"
RATE = "decimal(18,4)"
EPOCH = "1970-01-01"

# Values of adjustment_type that mean "not an adjustment".
NO_ADJUSTMENT = ["", "None"]

DIGITS_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
COMPACT_DAY_RE = r"^[0-9]{8}$"
ISO_DAY_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c) -> Column:
    """Text with null read as ``''``."""
    return F.coalesce(_col(c), F.lit(""))


def parse_day_or_null(c) -> Column:
    """A ``YYYYMMDD`` or ``YYYY-MM-DD`` text naming a real date, else null."""
    c = F.trim(_col(c))
    return (F.when(c.rlike(COMPACT_DAY_RE), F.try_to_date(c, "yyyyMMdd"))
             .when(c.rlike(ISO_DAY_RE), F.try_to_date(c, "yyyy-MM-dd")))


def parse_day(c) -> Column:
    """Statement day; anything that is not a real date becomes 1970-01-01."""
    return F.coalesce(parse_day_or_null(c), F.to_date(F.lit(EPOCH)))


def parse_dmy_day(c) -> Column:
    """Paid-feature days: ``YYYYMMDD``, ISO or ``DD/MM/YYYY``; else 1970-01-01."""
    c = F.trim(_col(c))
    dmy = F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, "dd/MM/yyyy"))
    return F.coalesce(parse_day_or_null(c), dmy, F.to_date(F.lit(EPOCH)))


def views_text(c) -> Column:
    return F.regexp_replace(text(c), ",", "")


def parse_count_or_null(c) -> Column:
    """A counter: commas removed, an optionally signed digit run; else null."""
    v = views_text(c)
    return F.when(v.rlike(DIGITS_RE), v.try_cast("bigint"))


def parse_count(c) -> Column:
    """A counter as above, with junk, blanks and nulls read as 0."""
    return F.coalesce(parse_count_or_null(c), F.lit(0).cast("bigint"))


def money_is_number(c) -> Column:
    """True when the text is empty or null, or an optionally signed decimal number without padding."""
    t = text(c)
    return (t == "") | t.rlike(DECIMAL_RE)


def money_is_valid(c) -> Column:
    """True when the text is empty or null, or an optionally signed decimal number in range."""
    t = text(c)
    return money_is_number(c) & ((t == "") | t.try_cast(MONEY).isNotNull())


def parse_money_or_null(c) -> Column:
    """Money text: blank or null is 0, a decimal number its value, junk null.

    An amount that ``decimal(18,10)`` cannot hold (100 million or more) stops the query:
    no revenue is lost silently.
    """
    t = F.trim(text(c))
    too_large = F.raise_error(F.concat(F.lit("amount of money out of range: "), t)).cast(MONEY)
    return (F.when(t == "", F.lit(0).cast(MONEY))
             .when(t.rlike(DECIMAL_RE), F.coalesce(t.try_cast(MONEY), too_large)))


def parse_money(c) -> Column:
    """Money text with blank, null and junk read as 0, as ``decimal(18,10)``."""
    return F.coalesce(parse_money_or_null(c), F.lit(0).cast(MONEY))


def parse_wide_money(c) -> Column:
    """Money text of any size for sums, as ``decimal(28,10)``; blank, null and junk are 0."""
    t = F.trim(text(c))
    return F.coalesce(F.when(t.rlike(DECIMAL_RE), t.cast(MONEY_SUM)), F.lit(0).cast(MONEY_SUM))


def parse_rate(c) -> Column:
    """A percent rate text; blank or junk is 0."""
    t = F.trim(text(c))
    return F.coalesce(F.when(t.rlike(DECIMAL_RE), t.try_cast(RATE)), F.lit(0).cast(RATE))


def parse_int(c) -> Column:
    """An integer text (for durations); null when it is not one."""
    t = F.trim(text(c))
    return F.when(t.rlike(DIGITS_RE), t.try_cast("int"))


def uc_prefix(c) -> Column:
    """Channel ids carry the ``UC`` prefix unless empty or already prefixed; null stays null."""
    t = _col(c)
    return F.when(t.isNull() | (t == "") | t.startswith("UC"), t).otherwise(F.concat(F.lit("UC"), t))


def owner_channel(asset_channel, channel) -> Column:
    """The owner channel of a line: the asset's channel if non-empty, else the uploader's."""
    return F.when(nonempty(asset_channel).isNotNull(), uc_prefix(asset_channel)).otherwise(uc_prefix(channel))


def is_adjustment(c="adjustment_type") -> Column:
    """An adjustment line names an adjustment type other than '' or 'None'."""
    return ~text(c).isin(*NO_ADJUSTMENT)


def nonblank(c) -> Column:
    """The trimmed value, or null when it is empty after trimming."""
    return F.nullif(F.trim(text(c)), F.lit(""))


def nonempty(c) -> Column:
    """The value, or null when it is '' or null (no trimming)."""
    return F.nullif(text(c), F.lit(""))


def spread_key(c, *row) -> Column:
    """A key to join on: the value, or for empty ones a text that no id equals, made from ``row``.

    Rows without a key then spread over all tasks of the join instead of meeting in one.
    """
    return F.coalesce(nonempty(c), F.concat(F.lit("\0"), F.xxhash64(*row).cast("string")))


def greatest_nonblank(c) -> Column:
    """Aggregate: greatest trimmed non-blank value, else ''."""
    return F.coalesce(F.max(nonblank(c)), F.lit(""))


def greatest_nonempty(c) -> Column:
    """Aggregate: greatest non-empty value (untrimmed), else ''."""
    return F.coalesce(F.max(nonempty(c)), F.lit(""))


def sum_money(c) -> Column:
    """Aggregate: sum of a decimal money column, 0 for no rows, as ``decimal(28,10)``."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def sum_count(c) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def truncate_money(c, places: int = 10) -> Column:
    """Cut (not round) a decimal toward zero at ``places`` decimals."""
    c = _col(c)
    unit = F.lit(10 ** -places).cast(f"decimal(12,{places})") if places else F.lit(1)
    return (c - c % unit)
