"""Phrases that occur more often together than apart, found in a graph of overlapping word runs.

The runs of ``longest`` words are the edges of a de Bruijn graph: an edge leads
from the node of its first words to that of its last ones.  Only edges are
counted in the texts.  What flows out of a node, plus the pieces that end in
it, is how often its shorter phrase occurs, and so on down to single words and
to the number of all words.  Counts of parts of the corpus add up, so each
task derives those of its own texts and Spark sums them.

Where all that enters a node leaves it by one edge, the phrases around it are
one longer fixed passage.  Such unary paths are joined, and every phrase names
the passage it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.llm.marks import is_marked, key_marks
from brickyard.llm.rows import sized
from brickyard.llm.words import Words, mix, slices, words_of
from brickyard.operators.materialize import Materialized, materialize

LEAST_COUNT = 10
LONGEST = 3
TOP = 2_000
# A phrase goes if a longer one around it has this percentage of its occurrences.
COVERED_PERCENT = 50

# Texts are cut into pieces at these characters, and pieces into words at spaces and tabs.
BREAKS = ".,;:!?\n\x0b\x0c\r"

_BREAK = np.isin(np.arange(256), list(BREAKS.encode()))
_BLANK = _BREAK | np.isin(np.arange(256), [0x20, 0x09])

# Texts counted together, in bytes: their words fit into a processor's cache.
_SLICE_BYTES = 1 << 20
# Keys that a task remembers to have named.
_NAMED_BITS = 20

# Parts of the texts that are searched for the names of phrases, a power of two.
_SHARES = 16

# The first level of the top list is taken in so many parts of each language.
_PARTS = 16


def _keys(texts: pa.Array, seeds: np.ndarray, longest: int) -> tuple[Words, np.ndarray, list[np.ndarray]]:
    """Words; how many words each one's piece has from there on; and the keys of the phrases of 1, 2, ... words that begin there.

    A key depends on the text's language by its seed.  Keys that would reach beyond the piece have no meaning.
    """
    words = words_of(texts, _BLANK)
    n, counts = len(words.hashes), np.diff(words.bounds)
    own = mix(words.hashes ^ np.repeat(seeds, counts))
    breaks = np.r_[0, np.cumsum(_BREAK[words.data])]
    fresh = np.ones(n + 1, bool)
    if n:
        fresh[1:-1] = breaks[words.starts[1:]] != breaks[words.starts[:-1]]
        fresh[words.bounds] = True
    edges = np.flatnonzero(fresh)
    room = np.repeat(edges[1:], np.diff(edges)) - np.arange(n)
    keys = [own]
    for j in range(1, longest):
        longer = mix(keys[-1][: max(n - j, 0)] * np.uint64(5) + own[j:])
        keys.append(np.r_[longer, np.zeros(n - len(longer), np.uint64)])
    return words, room, keys


def _count(longest: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"], limit=_SLICE_BYTES):
                seeds = np.asarray(batch["seed"][start:stop]).view(np.uint64)
                words, room, keys = _keys(batch["text"][start:stop], seeds, longest)
                at, flow = np.zeros(0, np.int64), np.zeros(0, np.int64)
                for length in range(longest, 0, -1):
                    # Phrases that a longer one continues come from its counts, the others end their piece.
                    ends = np.flatnonzero(room >= length if length == longest else room == length)
                    at, flow = np.r_[at, ends], np.r_[flow, np.ones(len(ends), np.int64)]
                    found, first, which = np.unique(keys[length - 1][at], return_index=True, return_inverse=True)
                    at, flow = at[first], np.bincount(which, flow, len(found)).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"key": found.view(np.int64), "n": flow})
                langs, which = np.unique(seeds, return_inverse=True)
                yield pa.RecordBatch.from_pydict({"key": langs.view(np.int64), "n": np.bincount(which, np.diff(words.bounds)).astype(np.int64)})

    return counted


def _spell(words: Words, at: np.ndarray, length: int) -> pa.Array:
    """The phrases of so many words that begin at these words, joined by one space."""
    solid = np.flatnonzero(~_BLANK[words.data])
    offsets = np.r_[0, np.cumsum(words.stops - words.starts)].astype(np.int32)
    each = pa.StringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), pa.py_buffer(words.data[solid]))
    return pc.binary_join_element_wise(*[each.take(pa.array(at + j)) for j in range(length)], " ")


def _name(shared, longest: int):
    """Every marked phrase of two words or more, seldom twice in a task, with the keys of the two parts that each cut gives."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, last = shared.value, np.zeros(1 << _NAMED_BITS, np.uint64)
        for batch in batches:
            for start, stop in slices(batch["text"], limit=_SLICE_BYTES):
                seeds = np.asarray(batch["seed"][start:stop]).view(np.uint64)
                words, room, keys = _keys(batch["text"][start:stop], seeds, longest)
                text = np.repeat(np.arange(stop - start), np.diff(words.bounds))
                for length in range(2, longest + 1):
                    at = np.flatnonzero((room >= length) & is_marked(marks, keys[length - 1]))
                    found, first = np.unique(keys[length - 1][at], return_index=True)
                    place = found & np.uint64((1 << _NAMED_BITS) - 1)
                    fresh = last[place] != found
                    last[place] = found
                    found, at = found[fresh], at[first[fresh]]
                    bounds = pa.array(np.arange(len(at) + 1, dtype=np.int32) * (length - 1))
                    left = np.stack([keys[k - 1][at] for k in range(1, length)], 1)
                    right = np.stack([keys[length - k - 1][at + k] for k in range(1, length)], 1)
                    yield pa.RecordBatch.from_pydict({
                        "key": found.view(np.int64),
                        "lang": batch["lang"][start:stop].take(pa.array(text[at])),
                        "phrase": _spell(words, at, length),
                        "left": pa.ListArray.from_arrays(bounds, pa.array(left.ravel().view(np.int64))),
                        "right": pa.ListArray.from_arrays(bounds, pa.array(right.ravel().view(np.int64))),
                    })

    return named


def _counted(keys: DataFrame, column: str, counts: Materialized, name: str) -> DataFrame:
    return keys.join(sized(counts).toDF(column, name), column)


def _named_phrases(texts: DataFrame, counts: Materialized, longest: int) -> DataFrame:
    """``key, lang, phrase, left, right, a`` for every counted phrase of two words or more.

    The texts are read in shares of doubling size, each for the phrases that
    those before it didn't have.  So most phrases are found once or twice, not
    in every task that meets them.
    """
    share = F.pmod(F.xxhash64("text"), F.lit(_SHARES))
    context, found, left = texts.sparkSession.sparkContext, None, counts
    for start in [0, *(1 << i for i in range(_SHARES.bit_length() - 1))]:
        if found is not None:
            left = materialize(counts.df.join(found.select("key"), "key", "left_anti"))
        marks = context.broadcast(key_marks(left.df, "key"))
        own = texts.where((share >= start) & (share < max(1, 2 * start)))
        new = own.mapInArrow(_name(marks, longest), "key long, lang string, phrase string, left array<long>, right array<long>")
        new = materialize(_counted(new, "key", left, "a").dropDuplicates(["key"])).df
        found = new if found is None else found.unionByName(new)
    return found


def _passages(edges: DataFrame, counts: Materialized) -> DataFrame:
    """``key, head, passed``: for every longest phrase the first one of its unary path, and how many lie before it.

    Each round doubles how far back every phrase sees, so that few are needed.
    """
    into = _counted(edges.select("key", "a", F.element_at("right", 1).alias("node")), "node", counts, "flow").where("a = flow")
    out = _counted(edges.select("key", "a", F.element_at("left", -1).alias("node")), "node", counts, "flow").where("a = flow")
    back = out.select("node", "key").join(into.select("node", F.col("key").alias("head")), "node").select("key", "head", F.lit(1).cast("long").alias("passed"))
    back, moved = materialize(back), 1
    while moved:
        further = back.df.toDF("head", "further", "more")
        back = materialize(back.df.join(further, "head", "left").select("key", F.coalesce("further", "head").alias("head"), (F.col("passed") + F.coalesce("more", F.lit(0))).alias("passed"), F.col("more").isNotNull().alias("moved")))
        moved = back.df.where("moved").count()
        back = Materialized(back.df.drop("moved"), back.rows)
    return back.df


def rank_phrases(docs: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score, passage, passage_words``: the ``top`` phrases of every language.

    Phrases have 2 to ``longest`` words, A-Z in lower case, and lie within one
    piece of text.  ``a`` counts a phrase, ``l`` and ``r`` its two parts where
    it is cut at its loosest, ``n`` all words of the language, and ``score`` is
    a million times ``a * a / (l * r)``, rounded down.  Phrases with ``a`` below
    ``least_count`` are left out, as are those that mostly occur within a
    longer one.  ``passage`` is how the fixed passage around the phrase begins
    and ``passage_words`` how long it is.

    Rows without a language count as ``und``.  Null and empty texts have no
    words, repeated rows count again.  Phrases are told apart by 64-bit hashes.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("seed"))
    counted = texts.select("text", "seed").mapInArrow(_count(longest), "key long, n long")
    # Most runs of words are rare: summing them before the shuffle would cost more than it saves.
    counts = materialize(counted.repartition("key").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))
    named = _named_phrases(texts, counts, longest)

    cuts = named.select("key", "a", F.posexplode(F.arrays_zip("left", "right")).alias("cut", "parts")).select("key", "a", "cut", "parts.*")
    cuts = _counted(_counted(cuts, "left", counts, "l"), "right", counts, "r")
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    million = F.lit(1_000_000).cast("decimal(7,0)")
    cuts = cuts.withColumns({"upper": a * a * million, "lower": l * r}).withColumn("score", F.expr("upper div lower"))
    loosest = cuts.groupBy("key").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    # The phrases with one word more on either side are the first to cover a phrase.
    around = named.where(F.size("left") > 1).select(F.explode(F.array(F.element_at("left", -1), F.element_at("right", 1))).alias("key"), F.col("a").alias("around"))
    around = around.groupBy("key").agg(F.max("around").alias("around"))
    free = F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a"))
    kept = named.select("key", "lang", "phrase", "a").join(loosest, "key").join(around, "key", "left").where(free)

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    kept = kept.select("key", "lang", "phrase", "a", "best.l", "best.r", "best.score").withColumn("part", F.pmod("key", F.lit(_PARTS)))
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    first = materialize(first)

    back = _passages(named.where(F.size("left") == longest - 1), counts)
    lengths = back.groupBy("head").agg(F.max("passed").alias("length"))
    wanted = sized(first).join(back, "key", "left").withColumn("head", F.coalesce("head", "key"))
    wanted = wanted.join(lengths, "head", "left").join(named.select(F.col("key").alias("head"), F.col("phrase").alias("passage")), "head")
    totals = counts.df.toDF("seed", "n")
    size = F.size(F.split("passage", " ")) + F.coalesce("length", F.lit(0))
    return wanted.withColumn("seed", F.xxhash64("lang")).join(totals, "seed").select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "passage", size.cast("long").alias("passage_words"))
