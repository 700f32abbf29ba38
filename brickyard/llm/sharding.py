"""Dealing documents into shards of equal bytes that keep linked documents together.

Balanced label propagation: linked documents begin in random shards.  In each
round every group of links sees where its bytes lie and asks to move to the
shard that leads among those with room for all of it.  A shard admits whole
groups as far as its quota goes, an equal part of all bytes; the others ask
again.  Groups too large for one shard come after that and are split over as
few as have room.  Documents without links then fill the shards up,
the large ones first and the small ones last, so that what remains uneven is
less than a small document.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.llm.rows import row_key, sized
from brickyard.operators.materialize import materialize

# Rows that one task orders when positions are handed out.
RANGE_ROWS = 50_000


def _pick(values: Sequence[float], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), index + 1)


def _unit(*columns: Column | str) -> Column:
    """A fixed random number from 0 to 1 for the values of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)


def _running(rows: DataFrame, within: Sequence[str], value: Column, name: str, ranges: int, ties: Sequence[str] = ("doc_id", "size", "text_crc32")) -> DataFrame:
    """Add the running sum of ``value`` within the given columns, in the order of column ``at``.

    The order is cut into ranges that tasks sum on their own; the sums of whole ranges are a small table.
    """
    rows = rows.withColumn("range", F.floor(F.col("at") * ranges).cast("int"))
    keys = [*within, "range"]
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("all"))
    before = sums.withColumn("before", F.sum("all").over(Window.partitionBy(*within).orderBy("range")) - F.col("all")).drop("all")
    order = Window.partitionBy(*keys).orderBy("at", *ties).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(name, F.sum(value).over(order)).join(before, keys).withColumn(name, F.col(name) + F.col("before")).drop("before", "range")


def _loads(rows: DataFrame, shard: str, shards: int) -> list[int]:
    found = dict(rows.groupBy(shard).agg(F.sum("size")).collect())
    return [found.get(i) or 0 for i in range(shards)]


def propagate(groups: DataFrame, shards: int, quota: float, rounds: int, ranges: int) -> tuple[DataFrame, DataFrame]:
    """Groups (``link, size, votes``, the bytes in each shard) that got a shard, and those that no shard has room for."""
    room, placed = [quota] * shards, []
    for _ in range(rounds):
        asked = [F.when(F.col("size") <= r, F.struct(F.get("votes", F.lit(i)).alias("bytes"), _unit("link", F.lit(i)).alias("tie"), F.lit(i).alias("shard"))) for i, r in enumerate(room)]
        asking = groups.withColumn("shard", F.array_max(F.array(*asked))["shard"]).withColumn("at", _unit("link", F.lit("turn")))
        # A null shard has no room, and so no group that asks for it gets in.
        summed = _running(asking.withColumn("shard", F.coalesce("shard", F.lit(shards))), ["shard"], F.col("size"), "sum", ranges, ["link"])
        judged = materialize(summed.withColumn("fits", F.col("sum") <= _pick([*room, -1.0], F.col("shard")))).df
        settled, groups = judged.where("fits").select("link", "shard", "size"), judged.where("not fits").select("link", "size", "votes")
        placed.append(settled.select("link", "shard"))
        taken = _loads(settled, "shard", shards)
        room = [r - t for r, t in zip(room, taken)]
        if not any(taken) or groups.isEmpty():
            break
    return reduce(DataFrame.unionByName, placed), groups


def _fill(rows: DataFrame, loads: Sequence[int], total: float, ranges: int, packed: bool = False) -> DataFrame:
    """Deal rows to shards so that each gets its part of what the shards still lack, or, if packed, fill one after the other."""
    lacking = [max(0.0, total / len(loads) - x) for x in loads]
    unit = 1.0 if packed else (rows.agg(F.sum("size")).first()[0] or 0) / max(sum(lacking), 1e-9)
    ends, end = [], 0.0
    for x in lacking[:-1]:
        end += x * unit
        ends.append(end)
    placed = _running(rows, ["tier"], F.col("size"), "sum", ranges)
    middle = F.col("sum") - F.col("size") / 2
    shard = reduce(lambda a, b: a + b, [(middle >= e).cast("int") for e in ends], F.lit(0))
    return placed.withColumn("shard", shard).drop("sum")


def shard_documents(docs: DataFrame, shards: int = 16, link: Column | None = None, rounds: int = 6) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, row`` for every document.

    ``size`` is the text's UTF-8 bytes and one more (a null text has none), and
    shards are near equal in it.  ``slot`` numbers a shard's documents from 0
    without gaps.  Documents with equal ``link`` (by default: equal texts) are
    kept together as far as an equal share of all bytes allows.  Repeated
    documents are placed one by one; reruns agree.  An empty table has no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            (F.xxhash64(text) if link is None else link).alias("link"),
            row_key().alias("row"),
        ).withColumn("at", _unit("row", F.lit("order")))
    )
    total = rows.df.agg(F.sum("size")).first()[0] or 0
    ranges = 1 + rows.rows // RANGE_ROWS
    mean = total / max(rows.rows, 1)
    shared = materialize(rows.df.groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and link is not null").select("link")).df
    linked = rows.df.join(shared, "link", "left_semi").withColumn("shard", F.floor(_unit("row", F.lit("shard")) * shards).cast("int"))
    linked = materialize(linked.withColumn("tier", F.lit(-1))).df
    votes = F.array(*[F.sum(F.when(F.col("shard") == i, F.col("size")).otherwise(0)) for i in range(shards)])
    groups = materialize(linked.groupBy("link").agg(F.sum("size").alias("size"), votes.alias("votes"))).df
    whole, left = propagate(groups.where(F.col("size") <= total / shards), shards, total / shards, rounds, ranges)
    whole = sized(materialize(whole))
    # Fewer groups than shards are larger than a shard.
    large = [r["link"] for r in groups.where(F.col("size") > total / shards).select("link").orderBy("link").collect()]
    turn = reduce(lambda found, i: found.when(F.col("link") == large[i], F.col("at") + i), range(len(large)), F.when(F.lit(False), 0.0)).otherwise(_unit("link") + len(large))
    split = linked.drop("shard").join(whole, "link", "left_anti").withColumn("at", turn / (len(large) + 1))
    linked = materialize(linked.drop("shard").join(whole, "link")).df
    split = materialize(_fill(split, _loads(linked, "shard", shards), total, ranges, packed=True)).df
    linked = linked.unionByName(split.withColumn("at", _unit("row", F.lit("order"))))
    tier = F.when(F.col("size") > 2 * mean, 0).when(F.col("size") > mean / 4, 1).otherwise(2)
    single = materialize(rows.df.join(shared, "link", "left_anti").withColumn("tier", tier)).df
    loads, placed = _loads(linked, "shard", shards), [linked]
    for t in range(3):
        part = materialize(_fill(single.where(F.col("tier") == t), loads, total, ranges)).df
        loads = [a + b for a, b in zip(loads, _loads(part, "shard", shards))]
        placed.append(part)
    every = reduce(DataFrame.unionByName, placed)
    return _running(every, ["shard"], F.lit(1), "slot", ranges).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int"), (F.col("slot") - 1).cast("long").alias("slot"), "row"
    )
