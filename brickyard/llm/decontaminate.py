"""Benchmark passages in documents, so that a model isn't tested on what it has read.

Windows of the size of a benchmark item get a SimHash of their words.  The 64
bits are cut into 32 blocks: two hashes that differ in at most 31 bits agree
in some block, so an index of blocks finds every item within that distance,
which is about that of unrelated texts.  The candidates' similarity is then
counted exactly, on runs of five words, each weighing as often as it occurs,
and alone decides.

A window as similar as asked for shares runs of words with its item, and these
tell where the window begins.  Only such windows are hashed; others can't match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.llm.rows import row_key, sized
from brickyard.operators.materialize import materialize

WIDTH = 5
SIMILARITY = 0.75
BITS, BLOCKS = 64, 32

_BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"


def _words(text: str) -> Column:
    return F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_BLANKS)), r"[\x20\x09-\x0D]+")


def _run_hash(words: str, at: str) -> Column:
    """Hash of the five words from place ``at`` (from 1) on."""
    return F.xxhash64(*[F.get(words, F.col(at) + (i - 1)) for i in range(WIDTH)])


def _simhash(words: Column) -> Column:
    """Bit b is set if most words have it set in their hash."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def bit(b: int) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, F.lit(b)).cast("int"))
        return F.when(ones * 2 > F.size(hashes), F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(BITS)))


def _blocks(simhash: str) -> Column:
    width = BITS // BLOCKS
    return F.array(*[F.shiftrightunsigned(simhash, i * width).bitwiseAND(F.lit((1 << width) - 1)) + (i << width) for i in range(BLOCKS)])


def _runs(words: str) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.size(words) - (WIDTH - 1), F.lit(1)))
    return F.transform(places, lambda i: F.concat_ws(" ", F.slice(words, i, WIDTH)))


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two lists of runs."""
    count = lambda runs, x: F.size(runs) - F.size(F.array_remove(runs, x))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(F.col(a), x), count(F.col(b), x)))
    return common / (F.size(a) + F.size(b) - common)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, start, n_words, similarity, row`` for every document and item it holds a near copy of.

    ``start`` is the first word of the most similar window, from 0.  Items of
    fewer than five words match nothing, as do null and empty texts; repeated
    documents have one row.  Benchmark items are few against documents: their runs are broadcast if counted few.
    """
    items = materialize(
        benchmark.select("item_id", _words("text").alias("item_words")).where(F.size("item_words") >= WIDTH)
        .withColumn("n_words", F.size("item_words")).withColumn("item_hash", _simhash(F.col("item_words"))).withColumn("item_runs", _runs("item_words"))
    )
    places = F.explode(F.sequence(F.lit(1), F.col("n_words") - (WIDTH - 1)))
    runs = items.df.select("item_words", "n_words", places.alias("offset")).select(_run_hash("item_words", "offset").alias("run"), "offset", "n_words")
    runs = sized(materialize(runs.distinct()))

    texts = docs.select("doc_id", row_key().alias("row"), _words("text").alias("words")).where(F.size("words") >= WIDTH)
    placed = texts.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - (WIDTH - 1))).alias("place")).withColumn("run", _run_hash("words", "place"))
    begin = F.col("place") - F.col("offset")
    first = F.greatest(begin, F.lit(0))
    window = F.slice("words", first + 1, F.col("n_words") + begin - first)
    # Windows that would begin before the text all start at 0 and differ in length, so the unclipped place tells them apart.
    windows = placed.join(runs, "run").select("doc_id", "row", "n_words", begin.alias("begin"), first.alias("start"), window.alias("window"))
    windows = materialize(windows.dropDuplicates(["row", "n_words", "begin"])).df

    hashed = windows.withColumn("hash", _simhash(F.col("window"))).withColumn("block", F.explode(_blocks("hash")))
    index = sized(items).withColumn("block", F.explode(_blocks("item_hash"))).select("item_id", "n_words", "item_runs", "block")
    near = hashed.join(index, ["n_words", "block"])
    checked = near.dropDuplicates(["row", "n_words", "begin", "item_id"]).withColumn("runs", _runs("window")).withColumn("similarity", _similarity("runs", "item_runs"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n_words")).alias("best")
    found = checked.where(F.col("similarity") >= similarity).groupBy("doc_id", "row", "item_id").agg(best)
    return found.select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.n_words", "best.similarity", "row")
