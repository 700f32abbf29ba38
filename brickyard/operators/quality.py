"""Generic data-quality operators.  Each returns the offending rows or a value profile.

All of them are single aggregates or filters, so several checks over one
table can also be combined into one pass with ``count_if``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions.rules import col_of, is_untrimmed


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "duplicateCount", report_null: bool = True) -> DataFrame:
    """Key values held by more than one row (and, with ``report_null``, the NULL key), with row counts.

    NULL keys form one group.  The count is combined map-side, so a hot key
    costs one row per task in the shuffle.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    cond = F.col(count_name) > 1
    if report_null:
        for k in keys:
            cond = cond | F.col(k).isNull()
    return counted.where(cond)


def untrimmed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` carries leading or trailing spaces; NULL alone does not report."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(is_untrimmed(c), F.lit(False))
    return df.where(cond)


def value_domain(df: DataFrame, exprs: Sequence[str | Column]) -> DataFrame:
    """The distinct values (or value tuples) of ``exprs``; NULL is one value."""
    return df.select(*[col_of(e) for e in exprs]).distinct()


def out_of_range(df: DataFrame, col: str, low=None, high=None, null_fails: bool = False) -> DataFrame:
    """Rows whose ``col`` is below ``low`` or above ``high``; NULL fails only with ``null_fails``."""
    c = F.col(col)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    cond = F.coalesce(cond, F.lit(False))
    if null_fails:
        cond = cond | c.isNull()
    return df.where(cond)


def out_of_order(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where, for any pair ``(a, b)``, ``a > b``; a comparison with NULL does not report."""
    cond = F.lit(False)
    for a, b in pairs:
        cond = cond | F.coalesce(F.col(a) > F.col(b), F.lit(False))
    return df.where(cond)


def unpivot(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], name: str, value: str) -> DataFrame:
    """One row per input row and value column: the id columns, the column's name and its value."""
    return df.unpivot(list(id_cols), list(value_cols), name, value)
