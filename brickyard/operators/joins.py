"""Join operators for star-schema lookups.

Dimension lookups are left outer equi-joins: a miss keeps the fact row with
NULL attributes.  A dimension is broadcast if its counted rows take few bytes.
Otherwise Spark chooses the join by the sizes it knows.  Rows of frequent keys
are then dealt into parts where the caller names rows to find such keys in;
elsewhere adaptive execution splits the partition of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Largest dimension side that a lookup asks Spark to broadcast.
MAX_BROADCAST_BYTES = 64 << 20

# A key with more than this part of the rows is frequent; its rows are dealt into so many parts.
FREQUENT_SHARE = 0.005
PARTS = 64


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Bytes of ``rows`` rows with the columns of ``df``, at 40 for a text and 8 for any other value."""
    return rows * sum(40 if isinstance(f.dataType, (StringType, BinaryType)) else 8 for f in df.schema.fields)


def frequent_keys(df: DataFrame, key: str) -> list:
    """The values on more than about ``FREQUENT_SHARE`` of the rows that have one, from one pass without a shuffle."""
    # No more values than this can have that share; the sketch tracks many more, which keeps its counts close.
    most = int(1 / FREQUENT_SHARE) + 1
    top = F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(40 * most))
    found = df.where(F.col(key).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("rows")).first()
    return [one["item"] for one in found["top"] or [] if one["count"] > FREQUENT_SHARE * found["rows"]]


def left_lookup(
    df: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    extra: Column | None = None,
    right_rows: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """``df LEFT JOIN lookup ON df.left_key = lookup.right_key [AND extra]``.

    Repeated keys on the right multiply rows, and NULL never matches.
    ``extra`` is a further condition over column names of both sides (for
    example a validity range); it filters matches, never left rows.  The
    right key column is dropped from the result.  ``right_rows`` is the
    lookup's row count, where the caller knows it.

    A lookup known to be too large for a broadcast is shuffled, and then one
    task gets all rows of a key.  With ``keys_from``, rows that hold
    ``left_key`` as often as ``df`` does, those of frequent keys and of NULL
    are dealt into parts, each of which meets its own copy of the lookup's rows.
    """
    right = lookup.withColumnRenamed(right_key, "_rk")
    small = right_rows is not None and estimated_bytes(right, right_rows) <= MAX_BROADCAST_BYTES
    dealt = right_rows is not None and not small and keys_from is not None
    if small:
        right = F.broadcast(right)
    if dealt:
        frequent = frequent_keys(keys_from, left_key)
        part = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)).cast("int")
        df = df.withColumn("_part", F.when(F.col(left_key).isNull() | F.col(left_key).isin(frequent), part).otherwise(0))
        parts = F.when(F.col("_rk").isin(frequent), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
        right = right.withColumn("_rpart", F.explode(parts))
    matches = df[left_key] == right["_rk"]
    if dealt:
        matches = matches & (df["_part"] == right["_rpart"])
    return df.join(right, matches if extra is None else matches & extra, "left").drop("_rk", "_part", "_rpart")


def integrate_sources(master: DataFrame, key: str, sources: Sequence[tuple[DataFrame, str]], **kw) -> DataFrame:
    """Chain left lookups of several sources on one master key."""
    out = master
    for source, source_key in sources:
        out = left_lookup(out, source, key, source_key, **kw)
    return out


def not_in(df: DataFrame, expr: Column, other: DataFrame, key: str, null_aware: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``expr`` is ``NOT IN (SELECT key FROM other)``.

    Under SQL's three-valued logic a NULL in ``other`` makes the predicate
    unknown for every row, so the result is empty; a NULL ``expr`` is kept only
    when ``other`` is empty.  With ``null_aware=False`` NULLs in ``other`` are
    ignored and NULL ``expr`` values are dropped.

    Spark's own ``NOT IN`` subquery broadcasts ``other`` whatever its size;
    this version shuffles ``other``'s distinct keys for an anti join, after one
    aggregate row that says whether ``other`` is empty or holds a NULL.
    """
    stats = other.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("nulls"),
    ).collect()[0]
    if null_aware and stats["rows"] == 0:
        return df
    if null_aware and stats["nulls"] > 0:
        return df.limit(0)
    probe = df.withColumn("_probe", expr)
    keys = other.select(F.col(key).alias("_probe")).where(F.col("_probe").isNotNull()).distinct()
    return probe.where(F.col("_probe").isNotNull()).join(keys, "_probe", "left_anti").drop("_probe")


def rows_missing_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a NULL in at least one of ``keys`` (after left lookups, the misses)."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.where(cond)
