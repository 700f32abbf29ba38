"""Row versioning: keep the newest row per key, and date each version's end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.operators.keys import dense_number
from brickyard.operators.materialize import materialize


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    tiebreak: Sequence[str] | None = None,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Keep one whole row per key: the one with the greatest ``order`` value.

    A NULL ``order`` counts as newer than every date, and NULL keys form one
    group.  Rows tied on ``order`` are settled by ``tiebreak`` (default: every
    other column), each compared descending with NULL lowest, so the result
    is deterministic.

    This is a top-1 aggregate rather than a window: ``max`` of a struct is
    combined map-side, so a key holding a large share of the rows costs one
    row per task in the shuffle instead of one oversized window partition.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    tiebreak = list(tiebreak) if tiebreak is not None else [c for c in others if c != order]
    rank_fields = [F.col(order).isNull().alias("_newest"), F.col(order).alias("_order")]
    rank_fields += [F.col(c).alias(f"_tb{i}") for i, c in enumerate(tiebreak)]
    payload = [F.col(c).alias(c) for c in others]
    best = F.max(F.struct(*rank_fields, F.struct(*payload).alias("_row"))).alias("_best")
    if drop_null_keys:
        df = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best._row.{c}").alias(c) for c in df.columns])


def neighbor_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``_prev_<v>`` and ``_next_<v>`` for each column of ``values``: the value on
    the previous and next row of the same ``keys`` group in ``order``.

    Rows are ordered ascending with NULLs last, then by the remaining columns;
    NULL keys form one group.  Use it for keys with few rows each, such as the
    versions of a product, as a group is ordered in one task.
    """
    rest = [c for c in df.columns if c not in (*keys, *order)]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in [*order, *rest]])
    near = [f(F.col(v)).over(w).alias(f"_{d}_{v}") for v in values for d, f in (("prev", F.lag), ("next", F.lead))]
    return df.select("*", *near)


def global_neighbors(df: DataFrame, order: Sequence[str], value: str) -> DataFrame:
    """Add ``_prev_<value>`` and ``_next_<value>`` from the rows before and after in ``order`` over the whole table.

    Rows are numbered range by range and meet their neighbours by number, so no task orders all of them.
    """
    numbered = materialize(dense_number(df, order, "_n")).df
    before = numbered.select((F.col("_n") + 1).alias("_n"), F.col(value).alias(f"_prev_{value}"))
    after = numbered.select((F.col("_n") - 1).alias("_n"), F.col(value).alias(f"_next_{value}"))
    return numbered.join(before, "_n", "left").join(after, "_n", "left").drop("_n")


def derive_end_dates(df: DataFrame, keys: Sequence[str], start: str, tiebreak: Sequence[str], end: str = "endDate") -> DataFrame:
    """Add ``end``: one day before the next version's start within ``keys``.

    Versions are ordered by ``start`` ascending with NULL starts last, then by
    ``tiebreak``.  The last version, or one followed by a NULL start, gets a
    NULL end, so it is current.
    """
    with_next = neighbor_values(df, keys, [start, *tiebreak], [start])
    ended = with_next.withColumn(end, F.date_sub(F.col(f"_next_{start}").cast("date"), 1))
    return ended.drop(f"_next_{start}", f"_prev_{start}")
