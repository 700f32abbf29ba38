"""Dense surrogate keys and ranks over a global order, without a single-partition sort.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into
one task.  Here Spark deals the rows out by ranges of the order and sorts
each range; a row's key is its place in its range plus the number of rows in
the ranges before.  The placed rows are stored once, so every later pass
agrees on them.  All remaining columns break ties, which spreads a hot key
over several ranges and makes the numbering deterministic except among
identical rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.operators.materialize import materialize

# monotonically_increasing_id holds the task above these bits and the row's place in it below.
_PLACE_BITS = 33


def dense_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` (bigint): 1..N over ``order`` ascending, NULLs last.

    Ties are ordered by the remaining columns in column order, ascending with
    NULLs last.  The new column is placed first.
    """
    by = [F.col(c).asc_nulls_last() for c in [*order, *[c for c in df.columns if c not in order]]]
    placed = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_place", F.monotonically_increasing_id())
    placed = materialize(placed).df.withColumn("_range", F.shiftright("_place", _PLACE_BITS))
    sizes = sorted(placed.groupBy("_range").count().collect())
    before = accumulate((r["count"] for r in sizes), initial=0)
    offsets = df.sparkSession.createDataFrame([(r["_range"], b) for r, b in zip(sizes, before)], "_range long, _before long")
    place = F.col("_place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return placed.join(F.broadcast(offsets), "_range").select((place + F.col("_before") + 1).alias(name), *df.columns)


def rank_desc_within(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name``: ``rank() OVER (PARTITION BY group ORDER BY value DESC NULLS LAST)``.

    All rows are numbered by group and falling value; a value's rank is its
    first number, counted from the first of its group.  One large group is so
    spread over many tasks.  ``value`` must be numeric.
    """
    df = materialize(df).df
    numbered = dense_number(df.select(F.col(group).alias("_g"), (-F.col(value)).alias("_v")), ["_g", "_v"], "_n")
    values = materialize(numbered.groupBy("_g", "_v").agg(F.min("_n").alias("_n"))).df
    groups = values.groupBy(F.col("_g").alias("_h")).agg(F.min("_n").alias("_first"))
    ranked = values.join(groups, F.col("_g").eqNullSafe(F.col("_h"))).select("_g", "_v", (F.col("_n") - F.col("_first") + 1).cast("int").alias(name))
    return df.join(ranked, F.col(group).eqNullSafe(F.col("_g")) & (-F.col(value)).eqNullSafe(F.col("_v")), "left").drop("_g", "_v")
