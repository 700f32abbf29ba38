"""Mixing sources to target weights by pivotal dependent rounding.

A source's share of the mixture says how often its documents are taken on
average, say 1.3 times.  Every document is taken once, and the remaining 0.3
has to become zero or one more copy per document without moving the source's
total.  Pivotal rounding pairs two undecided documents and moves words from
one to the other, in a random direction that keeps each document's
expectation, until one of them is decided.  A group of documents so ends with
at most one undecided document; these meet in the next group of a reduction
tree, until one is left per source.  A source thus misses its target by less
than one document, however large it is, and no task sees more than one group.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.rows import row_key
from brickyard.llm.words import WORD
from brickyard.operators.materialize import materialize

# Undecided documents that one task rounds together.
GROUP_ROWS = 10_000


def source_targets(sizes: Mapping[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, get the ``weights`` in turn and
    split ``share`` times all words by them.  None gets more than ``most``
    times its own words; what it can't take is shared among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(order)}
    full: set[str | None] = set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in order if s in full)
        unit = rest / max(sum(weight[s] for s in order if s not in full), 1e-300)
        over = {s for s in order if s not in full and unit * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else unit * weight[s] for s in order}
        full |= over


def _round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Decide all rows of a group but one; all of them if it is the source's last group."""
    rows = rows.sort_values(["row", "doc_id", "mass"], kind="stable").reset_index(drop=True)
    size, mass = rows["size"].to_numpy(float), rows["mass"].to_numpy(float).copy()
    draw = np.random.default_rng([int(rows["seed"][0]), int(rows["source_no"][0]), int(rows["part"][0]), len(rows)]).random(len(rows) + 1)
    slack = 1e-9 * np.maximum(size, 1)
    held = -1
    for j in np.flatnonzero((mass > slack) & (mass < size - slack)):
        if held < 0:
            held = j
            continue
        up, down = min(size[held] - mass[held], mass[j]), min(mass[held], size[j] - mass[j])
        moved = up if draw[j] * (up + down) < down else -down
        mass[held] += moved
        mass[j] -= moved
        undecided = [i for i in (held, j) if slack[i] < mass[i] < size[i] - slack[i]]
        held = undecided[0] if undecided else -1
    if held >= 0 and rows["last"][0]:
        mass[held] = size[held] if draw[-1] * size[held] < mass[held] else 0.0
        held = -1
    rows["open"] = np.arange(len(rows)) == held
    rows["mass"] = np.where(rows["open"], mass, np.where(mass > size / 2, size, 0.0))
    return rows


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies, row`` for every document.

    ``size`` counts the words of the text (null: 0), ``copies`` says how often
    the mixture holds the document and ``taken`` how many words that makes.
    Documents without words are never taken.  Repeated documents are decided
    one by one.  Reruns agree: chance comes from ``seed`` and the rows alone.
    The number of sources must fit the driver, as each has a weight.
    """
    counted = materialize(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), row_key().alias("row"))
    ).df
    spark = docs.sparkSession
    found = {r["source"]: r for r in counted.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()}
    targets = source_targets({s: r["size"] for s, r in found.items()}, weights, share, most)
    plan = [(i, s, found[s]["size"], found[s]["n"], t, t / max(found[s]["size"], 1)) for i, (s, t) in enumerate(targets.items())]
    sources = spark.createDataFrame(plan, "source_no int, of string, source_size long, n long, target double, rate double")
    rows = counted.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("of"))).drop("source", "of")
    level = rows.withColumn("mass", (F.col("rate") - F.floor("rate")) * F.col("size")).withColumn("open", F.lit(True))
    decided, groups = [], max((r["n"] for r in found.values()), default=0)
    while True:
        groups = math.ceil(groups / group_rows)
        # Each level deals the undecided rows of a source to fewer groups, in proportion to its rows.
        parts = F.greatest(F.lit(1), F.ceil(F.col("n") / group_rows))
        dealt = (
            level.where("open")
            .withColumn("n", parts)
            .withColumn("last", F.col("n") == 1)
            .withColumn("part", F.pmod(F.xxhash64("row", "doc_id", F.lit(groups)), F.col("n")))
            .withColumn("seed", F.lit(seed))
        )
        level = materialize(dealt.groupBy("source_no", "part").applyInPandas(_round_group, dealt.schema)).df
        decided.append(level.where("not open"))
        if groups <= 1:
            break
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    copies = F.when(F.col("size") > 0, F.floor("rate") + (F.col("mass") > 0).cast("long")).otherwise(F.lit(0)).cast("long")
    return out.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "row"
    )
