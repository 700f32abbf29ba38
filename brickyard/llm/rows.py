"""Row identity, and joins of small decision tables with whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.operators.materialize import Materialized, materialize

# A table of at most so many narrow rows (tens of MB) is sent to every executor; larger ones are shuffled.
BROADCAST_ROWS = 500_000


def row_key() -> Column:
    """One number for a document's ``doc_id`` and ``text``: equal ones share it, nulls included."""
    return F.xxhash64("doc_id", F.xxhash64("text"))


def sized(table: Materialized) -> DataFrame:
    """The table, marked for broadcast if its counted rows are few."""
    return F.broadcast(table.df) if table.rows <= BROADCAST_ROWS else table.df


def attach(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """One whole document (column ``doc``) for every decision, beside the decision's columns.

    A decision names its document by ``row``, its ``row_key``.  Documents
    without a decision are left out, and one with several is repeated.  Of
    documents that agree in id and text, any one stands for all.
    """
    repeated = materialize(docs.select(row_key().alias("row")).groupBy("row").count().where("count > 1").select("row"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row_key().alias("row"))
    single = packed.join(sized(repeated), "row", "left_anti")
    if repeated.rows:
        copies = packed.join(sized(repeated), "row", "left_semi").groupBy("row").agg(F.first("doc").alias("doc"))
        single = single.unionByName(copies)
    return single.join(sized(materialize(decisions)), "row")
