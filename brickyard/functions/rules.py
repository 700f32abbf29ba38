"""Cleansing and conforming rules as Column expressions.

Each rule is a pure function from Columns to a Column.  They compile into
Spark's generated code, so a silver load is a single scan-and-project stage
with no Python in the row path.

Text trimming removes plain spaces (U+0020) only; tabs and no-break spaces
are data, not padding.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

__all__ = [
    "col_of",
    "timestamp_ntz",
    "trim_spaces",
    "is_untrimmed",
    "case_searched",
    "case_simple",
    "decode_code",
    "MARITAL_STATUS_CODES",
    "CRM_GENDER_CODES",
    "PRODUCT_LINE_CODES",
    "ERP_GENDER_CODES",
    "COUNTRY_ALIASES",
    "UNKNOWN",
    "standardize_country",
    "category_id",
    "product_number",
    "parse_int_date",
    "parse_int_dates",
    "is_malformed_int_date",
    "is_impossible_int_date",
    "repaired_sales",
    "repaired_price",
    "is_inconsistent_measures",
    "strip_prefix",
    "strip_separator",
    "null_after",
    "prefer_master_gender",
    "int_divide",
]

# The label given to any code that is missing or not recognised.
UNKNOWN = "n/a"

# Code maps of the CRM and ERP extracts: trimmed, upper-cased code -> label.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"F": "FEMALE", "FEMALE": "FEMALE", "M": "MALE", "MALE": "MALE"}

# Country spellings of the ERP location extract, matched case-sensitively after trimming.
COUNTRY_ALIASES = {"US": "United States", "USA": "United States", "DE": "Germany"}


def timestamp_ntz(value: dt.datetime) -> Column:
    """A literal timestamp without time zone, independent of the session's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(col_of(c))


def is_untrimmed(c: str | Column) -> Column:
    """True when the value differs from its space-trimmed form; NULL when the value is NULL."""
    c = col_of(c)
    return c != F.trim(c)


def case_searched(branches: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """``CASE WHEN c1 THEN v1 ... ELSE d END``: the first true branch wins, NULL conditions fall through."""
    if not branches:
        return F.lit(default) if not isinstance(default, Column) else default
    expr = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def case_simple(subject: str | Column, mapping: Mapping[object, object], default: object = None) -> Column:
    """``CASE subject WHEN k THEN v ... ELSE d END``: a NULL subject takes the default."""
    subject = col_of(subject)
    return case_searched([(subject == F.lit(k), v) for k, v in mapping.items()], default)


def decode_code(c: str | Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Trim, upper-case and map a code to its label; anything else, NULL included, gets ``default``."""
    return case_simple(F.upper(trim_spaces(c)), mapping, default)


def standardize_country(c: str | Column) -> Column:
    """Trim a country; known aliases get their full name, blank or NULL gets ``n/a``, others pass through.

    Unlike ``decode_code`` this is case-sensitive and keeps unknown values.
    """
    t = trim_spaces(c)
    blank = (t == "") | col_of(c).isNull()
    return case_searched([(blank, UNKNOWN), *[(t == k, v) for k, v in COUNTRY_ALIASES.items()]], t)


def category_id(product_key: str | Column) -> Column:
    """Characters 1-5 of a product key with ``-`` replaced by ``_``: the category id."""
    return F.replace(F.substring(col_of(product_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(product_key: str | Column) -> Column:
    """The product key from its 7th character on; ``''`` when shorter, NULL when NULL."""
    return F.substr(col_of(product_key), F.lit(7))


def _div(a: Column, b: int) -> Column:
    """Integer division of non-negative values."""
    return F.call_function("div", a, F.lit(b))


def is_int_date(c: str | Column) -> Column:
    """Whether an integer is a real ``yyyymmdd`` calendar date of the years 1000 to 9999; NULL for NULL.

    Plain comparisons: several such tests in one stage stay small enough for
    the JVM to compile.
    """
    c = col_of(c)
    year, month_day, day = _div(c, 10000), c % 10000, c % 100
    leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    in_range = c.between(10_000_000, 99_999_999) & month_day.between(101, 1231) & day.between(1, 31)
    return in_range & ~month_day.isin(230, 231, 431, 631, 931, 1131) & ((month_day != 229) | leap)


def _calendar_date(c: Column) -> Column:
    """The date a positive 8-digit ``yyyymmdd`` integer names, or NULL when it names none.

    Integer arithmetic and ``make_date``: it gives the same answer as parsing
    the text with the pattern ``yyyyMMdd`` but stays inside generated code.
    """
    year = F.when(is_int_date(c), _div(c, 10000).cast("int"))
    return F.make_date(year, (_div(c, 100) % 100).cast("int"), (c % 100).cast("int"))


def parse_int_date(c: str | Column, strict: bool = False) -> Column:
    """A ``yyyymmdd`` integer as a date.

    0, NULL and values whose decimal text is not 8 characters give NULL.  An
    8-character value that is no calendar date gives NULL, or fails the query
    when ``strict`` is set.
    """
    c = col_of(c)
    text = c.cast("string")
    if strict:
        return F.when((c != 0) & (F.length(text) == 8), F.to_date(text, "yyyyMMdd"))
    return _calendar_date(c)


def parse_int_dates(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Replace each ``yyyymmdd`` integer column of ``cols`` by its date, as ``parse_int_date`` does.

    The year, month and day parts are computed once per column in a
    preceding projection, so the generated code stays small when many date
    columns and later operators share one stage.
    """
    if strict:
        return df.withColumns({c: parse_int_date(c, strict=True) for c in cols})
    parts = {}
    for c in cols:
        v = F.col(c)
        month, day = (_div(v, 100) % 100).cast("int"), (v % 100).cast("int")
        ok = v.between(10_000_000, 99_999_999) & month.between(1, 12) & (day >= 1)
        parts[f"_{c}_first"] = F.when(ok, F.make_date(_div(v, 10000).cast("int"), month, F.lit(1)))
        parts[f"_{c}_day"] = day
    staged = df.withColumns(parts)
    dates = {}
    for c in cols:
        first, day = F.col(f"_{c}_first"), F.col(f"_{c}_day")
        dates[c] = F.when(day <= F.dayofmonth(F.last_day(first)), F.date_add(first, day - 1))
    return staged.withColumns(dates).drop(*parts)


def is_malformed_int_date(c: str | Column) -> Column:
    """NULL, 0, not 8 characters long, or holding a character other than a digit."""
    c = col_of(c)
    text = c.cast("string")
    return c.isNull() | (c == 0) | (F.length(text) != 8) | text.rlike("[^0-9]")


def is_impossible_int_date(c: str | Column) -> Column:
    """Eight characters long but no real ``yyyymmdd`` calendar date."""
    c = col_of(c)
    eight_long = c.between(10_000_000, 99_999_999) | c.between(-9_999_999, -1_000_000)
    return eight_long & ~is_int_date(c)


def int_divide(a: str | Column, b: str | Column) -> Column:
    """Integer division truncating toward zero, NULL when the divisor is 0 or NULL."""
    return F.call_function("div", col_of(a), F.nullif(col_of(b), F.lit(0))).cast("int")


def repaired_sales(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """The sales amount, recomputed as ``qty * |price|`` when it is missing, not positive or inconsistent."""
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s)


def repaired_price(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """The unit price, or the raw sales divided by quantity when the price is missing or not positive."""
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    return F.when(p > 0, p).otherwise(int_divide(s, q))


def is_inconsistent_measures(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Any measure missing or not positive, or sales not equal to quantity times price."""
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    return (
        s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
        | F.coalesce(s != q * p, F.lit(False))
    )


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading, case-sensitive ``prefix``."""
    c = col_of(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def strip_separator(c: str | Column, sep: str) -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(col_of(c), F.lit(sep), F.lit(""))


def null_after(c: str | Column, as_of: dt.date) -> Column:
    """NULL for a date later than ``as_of``; earlier dates, however old, stay."""
    c = col_of(c)
    return F.when(~(c > F.lit(as_of)), c)


def prefer_master_gender(master: str | Column, fallback: str | Column) -> Column:
    """CRM gender wins unless it is ``n/a``; then the trimmed ERP value is relabelled.

    ``FEMALE``/``Female`` give ``Female``, ``MALE``/``Male`` give ``Male``,
    another value passes through untrimmed, and a missing value gives ``n/a``.
    """
    m, f = col_of(master), col_of(fallback)
    t = trim_spaces(f)
    return case_searched(
        [
            (m != UNKNOWN, m),
            (t.isin("FEMALE", "Female"), "Female"),
            (t.isin("MALE", "Male"), "Male"),
        ],
        F.coalesce(f, F.lit(UNKNOWN)),
    )
