"""Near duplicates: documents linked by the Jaccard similarity of their five-word shingles.

Two sets that share enough shingles also share some among the first of each,
in any order that is the same for all.  With rare shingles first, few other
sets share those.  The join treats sets by size:

* Light sets list all pairs of their first shingles.  A pair is shared far
  less often than a single shingle, but a large set would have too many.
* Heavy sets list single shingles, and a few more than one must be shared.

Where light ends and heavy begins follows from the cost of both lists over
the sizes found.  Every candidate is checked on its whole text.

Large groups of near copies would have a candidate for every two members.  So
members are first compared with a few others only, which minimum hashes
choose, and what is linked becomes one group.  The lists then look for links between
different groups alone, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.components import connected_components
from brickyard.llm.marks import is_marked, key_marks
from brickyard.llm.rows import sized
from brickyard.llm.words import mix, powers, shingles_of, slices, words_of
from brickyard.operators.materialize import Materialized, materialize

PERCENT = 75

# Shingles are counted by hash in so many cells; a frequent shingle shows in its cell.
CELLS = 1 << 18
HASHES = 8
ROUNDS = 3
LARGEST_LIGHT = 48


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, and the n + 1 bounds between texts."""
    values, bounds = shingles_of(words_of(texts))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[fresh], np.r_[0, np.cumsum(fresh)][bounds]


def _digests(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set; 0 for an empty one."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)]
    return (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text with its set's size, digest and minimum hashes; a last row with the shingles counted by cell."""
    cells = np.zeros(CELLS, np.int64)
    schema = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("n", pa.int64()), ("node", pa.int64()), ("least", pa.list_(pa.int64())), ("cells", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
    for batch in batches:
        for start, stop in slices(batch["text"]):
            values, bounds = _sets(batch["text"][start:stop])
            cells += np.bincount((values & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
            n, full = np.diff(bounds), np.flatnonzero(np.diff(bounds))
            least = np.zeros((len(n), HASHES), np.int64)
            for i, factor in enumerate(powers(HASHES + 1)[1:]):
                if len(full):
                    least[full, i] = np.minimum.reduceat(mix(values * factor), bounds[full]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * HASHES), pa.array(least.ravel()))
            own = batch.slice(start, stop - start)
            columns = [own["doc_id"], own["key"], pa.array(n), pa.array(_digests(values, bounds)), lists, *[pa.nulls(len(n), schema.field("cells").type)] * 2]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
    seen = np.flatnonzero(cells)
    yield pa.RecordBatch.from_pylist([{"n": -1, "cells": seen, "counts": cells[seen]}], schema=schema)


def _least_shared(n: int, percent: int) -> int:
    return -(-percent * n // 100)


def _least_listed(n: int) -> int:
    """How many listed shingles two heavy sets must share, the smaller of them having ``n``."""
    return 1 + n // 16


def _light_cost(n: int, percent: int) -> int:
    return comb(n - _least_shared(n, percent) + 2, 2)


def light_bound(sizes: dict[int, int], met: float, percent: int = PERCENT) -> int:
    """The size up to which sets are light.

    ``sizes`` counts the sets by size up to ``LARGEST_LIGHT``; ``met`` is how many others a set meets in the list of a single shingle.
    """

    def cost(bound: int) -> float:
        light = sum(count * _light_cost(n, percent) for n, count in sizes.items() if n <= bound)
        heavy = sum(count * (n - _least_shared(n, percent) + _least_listed(n)) * (1 + met) for n, count in sizes.items() if 100 * n > percent * bound)
        return light + heavy

    return min(range(LARGEST_LIGHT + 1), key=cost)


def _listing(shared, bound: int, percent: int, wanted=None):
    """The lists of all texts, or only their ``wanted`` tokens."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, marks = shared.value, wanted and wanted.value
        for batch in batches:
            for start, stop in slices(batch["text"]):
                values, bounds = _sets(batch["text"][start:stop])
                order = (cells[values & np.uint64(CELLS - 1)] << np.uint64(40)) | (values >> np.uint64(24))
                tokens, owners, places = [values[:0]], [], []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    n = b - a
                    if not n:
                        continue
                    spare, need = n - _least_shared(n, percent), _least_listed(n)
                    first = values[a:b][np.argsort(order[a:b])[: spare + max(need, 2)]]
                    if n <= bound:
                        x, y = np.triu_indices(min(spare + 2, n), 1)
                        tokens.append(mix(first[x] * np.uint64(3) + first[y]))
                        owners.append((i, len(x), 1))
                        places.append(np.zeros(len(x), np.int32))
                    if 100 * n > percent * bound:
                        tokens.append(first[: spare + need])
                        owners.append((i, len(tokens[-1]), need))
                        places.append(np.arange(len(tokens[-1]), dtype=np.int32))
                if owners:
                    who, times, needs = np.array(owners).T
                    node, n = _digests(values, bounds)[who], np.diff(bounds)[who]
                    columns = {"token": np.concatenate(tokens).view(np.int64), "node": np.repeat(node, times), "n": np.repeat(n, times).astype(np.int32), "need": np.repeat(needs, times).astype(np.int32), "place": np.concatenate(places)}
                    if marks is not None:
                        columns = {name: values[kept] for kept in [is_marked(marks, columns["token"].view(np.uint64))] for name, values in columns.items()}
                    yield pa.RecordBatch.from_pydict(columns)

    return listed


def _compare(percent: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text_a"], batch["text_b"]):
                (u, ub), (v, vb) = (_sets(batch[c][start:stop]) for c in ("text_a", "text_b"))
                both = np.array([len(np.intersect1d(u[ub[i] : ub[i + 1]], v[vb[i] : vb[i + 1]], assume_unique=True)) for i in range(stop - start)])
                linked = 100 * both >= percent * (np.diff(ub) + np.diff(vb) - both)
                yield batch.slice(start, stop - start).select(["a", "b"]).filter(pa.array(linked))

    return compared


def _untried(pairs: DataFrame, tried: DataFrame | None) -> DataFrame:
    """The distinct pairs ``a, b`` that weren't compared before, stored."""
    pairs = pairs.select("a", "b").distinct()
    return materialize(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti")).df


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the stored pairs ``a, b`` whose whole texts are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "key"), "node")
    found = texts.join(sized(materialize(needed)), "key").groupBy("node").agg(F.first("text").alias("text"))
    found = materialize(found).df
    both = pairs.join(found.toDF("a", "text_a"), "a").join(found.toDF("b", "text_b"), "b")
    return both.mapInArrow(_compare(percent), "a long, b long")


def _cells(described: Materialized) -> np.ndarray:
    counts = described.df.where("n < 0").select(F.inline(F.arrays_zip(F.col("cells").alias("cell"), F.col("counts").alias("n")))).groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cells = np.zeros(CELLS, np.uint64)
    cells[counts["cell"]] = counts["n"]
    # As many bits as the order has for them; finer differences don't matter.
    return cells >> np.uint64(max(0, int(cells.max()).bit_length() - 24))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, group, row`` for every document.

    Two documents are linked if their shingle sets have at least ``percent`` of
    their union in common.  ``component_id`` is the least ``doc_id`` that links
    lead to, and ``group`` is the same for all that links connect.  A text of fewer than five words is one shingle; null and empty
    texts have none and no group.  Copies and repeated rows share a component.
    """
    key = F.xxhash64("text").alias("key")
    texts = docs.select(key, "text")
    described = materialize(docs.select("doc_id", key, "text").mapInArrow(_describe, "doc_id long, key long, n long, node long, least array<long>, cells array<long>, counts array<long>"))
    rows = described.df.where("n >= 0").drop("cells", "counts")
    nodes = rows.where("n > 0").groupBy("node").agg(F.min("key").alias("key"), F.first("n").alias("n"), F.first("least").alias("least"))
    nodes = materialize(nodes).df

    # In each round a set meets a few members of every group that shares a minimum hash with it.
    hands = nodes.select("node", F.posexplode("least").alias("slot", "value"), "least").withColumn("group", F.col("node"))
    links, groups, tried, meetings = None, None, None, 0
    for turn in range(ROUNDS):
        if groups is not None:
            hands = hands.drop("group").join(sized(groups), "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root")
        member = F.struct("node", "group", "least")
        others = [F.min_by(member, F.xxhash64("node", F.lit(turn), *["slot"] * (turn > 0), F.lit(i))).alias(f"other{i}") for i in range(2)]
        count = F.count(F.lit(1)).alias("members")
        met = hands.groupBy("slot", "value").agg(*others, count, F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        met = materialize(met).df
        meetings = meetings or met.agg(F.sum(F.col("members") * (F.col("members") - 1))).first()[0] or 0
        pairs = hands.join(met.drop("members"), ["slot", "value"]).select("node", "group", "least", F.explode(F.array("other0", "other1")).alias("other"))
        alike = F.aggregate(F.zip_with("least", "other.least", lambda x, y: (x == y).cast("int")), F.lit(0), lambda x, y: x + y)
        likely = pairs.where((F.col("group") != F.col("other.group")) & (alike >= HASHES // 2))
        likely = likely.select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b"))
        likely = _untried(likely, tried)
        tried = likely if tried is None else tried.unionByName(likely)
        found = materialize(_linked(likely, nodes, texts, percent))
        links = found.df if links is None else links.unionByName(found.df)
        groups = materialize(connected_components(links))
        if not found.rows:
            break

    small = F.least("n", F.lit(LARGEST_LIGHT + 1))
    sizes = {r["n"]: r["count"] for r in nodes.groupBy(small.alias("n")).count().collect()}
    bound = light_bound(sizes, meetings / max(HASHES * sum(sizes.values()), 1), percent)
    cells = docs.sparkSession.sparkContext.broadcast(_cells(described))

    def listed(wanted=None) -> DataFrame:
        lists = texts.mapInArrow(_listing(cells, bound, percent, wanted), "token long, node long, n int, need int, place int")
        return lists.join(sized(groups), "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root")

    # Lists within one group have no new links.
    early = F.col("place") < F.col("n") + F.col("need") - F.ceil(2 * F.col("n") * percent / (100 + percent))
    between = listed().groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max(early).alias("early"))
    between = materialize(between.where("low < high and early").select("token"))
    wanted = docs.sparkSession.sparkContext.broadcast(key_marks(between.df, "token"))
    kept = materialize(listed(wanted).join(sized(between), "token").distinct()).df
    a, b = (kept.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "need", "place", "group")]) for side in "ab")
    # Sets of these sizes must share so many shingles, and some of them stand before these places.
    overlap = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent))
    spare = F.least("need_a", "need_b") - overlap
    fits = (F.col("place_a") < F.col("n_a") + spare) & (F.col("place_b") < F.col("n_b") + spare)
    one_heavy = (F.greatest("n_a", "n_b") > bound) | ((F.col("need_a") == 1) & (F.col("need_b") == 1))
    shared = a.join(b, "token").where((F.col("node_a") < F.col("node_b")) & (F.col("group_a") != F.col("group_b")) & fits & one_heavy)
    enough = shared.groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b")).agg(F.count(F.lit(1)).alias("n"), F.min(F.least("need_a", "need_b")).alias("need")).where("n >= need")
    more = _linked(_untried(enough, tried), nodes, texts, percent)
    roots = materialize(connected_components(links.unionByName(more)))

    placed = rows.join(sized(roots), "node", "left").withColumn("group", F.when(F.col("n") > 0, F.coalesce("root", "node")))
    first = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(first, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "group", F.xxhash64("doc_id", "key").alias("row")
    )
