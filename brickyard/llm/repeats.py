"""Passages that documents repeat from others, found by content-defined chunks.

A gear hash rolls over the bytes of a text.  Where it is lower than at all
``REACH`` positions on either side, the text is cut.  The cuts depend on
nearby bytes only, so a passage is cut alike wherever it stands and whatever
was inserted before it.  Chunks are compared by digest; a run of chunks that
an earlier document holds too is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.llm.words import slices, text_bytes

REACH = 16

# Characters of whole repeated chunks that make a passage.  The chunks at either end of a passage are
# cut in part by what surrounds it, so about 50 words in common leave this much at least.
LEAST_CHARS = 120

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash at every byte, over the 16 bytes up to it."""
    value = _GEAR[data]
    for step in (1, 2, 4, 8):
        value[step:] += value[:-step] << np.uint32(step)
    return value


def cut_points(data: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Positions where the hash is lower than at ``reach`` positions before and no higher than at those after.

    Text that repeats one word over and over has equal lows instead; it is cut at every few of these.
    """
    value = gear_hash(data)
    if len(value) <= 2 * reach:
        return np.zeros(0, np.int64)
    lowest, width = value, 1
    while width < reach:
        step = min(width, reach - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    middle = value[reach:-reach]
    lows = np.flatnonzero((middle <= lowest[: len(middle)]) & (middle <= lowest[reach + 1 :])) + reach
    cuts = lows[value[lows] < lowest[lows - reach]]
    edges, more = np.r_[0, cuts, len(value)], []
    for gap in np.flatnonzero(np.diff(edges) > 8 * reach):
        at = np.searchsorted(lows, edges[gap] + reach)
        while at < len(lows) and lows[at] < edges[gap + 1] - reach:
            more.append(lows[at])
            at = np.searchsorted(lows, lows[at] + 4 * reach)
    return np.sort(np.r_[cuts, np.array(more, np.int64)])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in slices(batch["text"]):
            data, offsets = text_bytes(batch["text"][first:last])
            heads = np.r_[(data & 0xC0) != 0x80, True]
            cuts = cut_points(data)
            # Near its ends a text isn't cut, as the neighbouring text would have a say there.
            text = np.searchsorted(offsets, cuts, side="right")
            cuts = cuts[(cuts - offsets[text - 1] >= 2 * REACH) & (offsets[text] - cuts > REACH)]
            # A cut within a character moves to the next one.
            for _ in range(3):
                cuts = np.where(heads[cuts], cuts, cuts + 1)
            edges = np.unique(np.r_[cuts, offsets])
            starts, stops = edges[:-1], edges[1:]
            text = np.searchsorted(offsets, starts, side="right") - 1
            chars = np.r_[0, np.cumsum(heads[:-1])]
            view = memoryview(data)
            digests = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), stops.tolist())), np.uint64, len(starts))
            yield pa.RecordBatch.from_pydict(
                {
                    "digest": digests.view(np.int64),
                    "doc_id": batch["doc_id"][first:last].take(pa.array(text)),
                    "version": batch["version"][first:last].take(pa.array(text)),
                    "no": (np.arange(len(starts)) - np.searchsorted(starts, offsets)[text]).astype(np.int32),
                    "start": (chars[starts] - chars[offsets[text]]).astype(np.int32),
                    "stop": (chars[stops] - chars[offsets[text]]).astype(np.int32),
                }
            )


def find_repeats(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc_id, start, stop, first_doc_id`` of every passage that a document with a lower id holds too.

    Positions are code points.  A passage counts if its whole repeated chunks
    have ``least_chars`` characters; it may be a whole document.  Documents
    that repeat nothing have no row, nor have those without id or text.
    Repetitions within one document don't count.  A row that occurs twice is
    reported once; texts that share an id are searched each by itself.
    """
    chunks = docs.where("doc_id is not null and text is not null").select("doc_id", F.hash("text").alias("version"), "text")
    chunks = chunks.mapInArrow(_chunks, "digest long, doc_id long, version int, no int, start int, stop int")
    shared = chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).where("first_doc_id < last").drop("last")
    repeated = chunks.join(shared, "digest").where("doc_id > first_doc_id")
    run = F.col("no") - F.dense_rank().over(Window.partitionBy("doc_id", "version").orderBy("no"))
    passages = repeated.withColumn("run", run).groupBy("doc_id", "version", "run")
    found = passages.agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min_by("first_doc_id", "no").alias("first_doc_id"))
    return found.where(F.col("stop") - F.col("start") >= least_chars).drop("run", "version")


def cut_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``doc_id, text`` of every document without its repeated passages, so that each passage stays once."""
    spans = repeats.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    begins = F.concat(F.array(F.lit(0)), F.col("spans.stop"))
    ends = F.concat(F.col("spans.start"), F.array(F.char_length("text")))
    kept = F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")), lambda p: F.substring("text", p["a"] + 1, p["b"] - p["a"]))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.concat_ws("", kept)).alias("text"))
