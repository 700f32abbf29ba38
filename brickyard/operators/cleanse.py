"""DataFrame-level cleansing operators: each applies one column rule to named columns.

Every operator is a single ``withColumns`` or ``where``, so a chain of them
collapses into one projection over the scan.  Rules that must all read the
original values of a row (the sales and price repair) are not chained here;
they are computed in one projection by their callers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions import rules as R


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove leading and trailing spaces from the named text columns."""
    return df.withColumns({c: R.trim_spaces(c) for c in cols})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = R.UNKNOWN) -> DataFrame:
    """Replace a code column by its label: trimmed and upper-cased, anything unknown gets ``default``."""
    return df.withColumn(col, R.decode_code(col, mapping, default))


def standardize_aliases(df: DataFrame, col: str) -> DataFrame:
    """Trim a country column and replace known aliases by their full names; blanks become ``n/a``."""
    return df.withColumn(col, R.standardize_country(col))


def split_composite_key(df: DataFrame, col: str, category_col: str) -> DataFrame:
    """Split a product key into its category id (new column) and its product number (in place)."""
    return df.withColumns({category_col: R.category_id(col), col: R.product_number(col)})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default value in the named columns; other values, negatives included, stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def strip_key_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading, case-sensitive prefix from an id column."""
    return df.withColumn(col, R.strip_prefix(col, prefix))


def strip_key_separator(df: DataFrame, col: str, sep: str) -> DataFrame:
    """Remove every occurrence of a separator from an id column."""
    return df.withColumn(col, R.strip_separator(col, sep))


def null_future_dates(df: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    """Clear dates later than ``as_of``; today and very old dates stay."""
    return df.withColumn(col, R.null_after(col, as_of))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Keep the versions without an end date."""
    return df.where(F.col(end).isNull())
