"""Document fingerprints from prefix polynomial hashes.

The hash of a span is the difference of two entries of its text's prefix
array, so any two spans compare at once and the longest common extension of
two places is found by binary search.  A fingerprint keeps, for each of 64
ranges of hash values, the least hash of all spans of ``SPAN`` characters:
equal texts have equal fingerprints, and the share of equal entries estimates
how many spans two texts have in common.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.llm.words import mix

SPAN = 24
CELLS = 64
_PRIME = (1 << 31) - 1
_BASES = (1_103_515_245, 1_664_525_013)
_NONE = "----"


@lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, modulo the prime."""
    tables = []
    for b in (base, pow(base, -1, _PRIME)):
        out = np.ones(size, np.int64)
        done = 1
        while done < size:
            more = min(done, size - done)
            out[done : done + more] = out[:more] * pow(b, done, _PRIME) % _PRIME
            done += more
        tables.append(out)
    return tables[0], tables[1]


class PrefixHash:
    """Hashes of all spans of a text, counted in code points."""

    def __init__(self, text: str, bases: tuple[int, ...] = _BASES):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        self.length = len(codes)
        tables = [_power_table(b, 1 << max(12, self.length.bit_length())) for b in bases]
        self.inverse = [inverse for _, inverse in tables]
        self.prefix = [np.r_[0, np.cumsum(codes * power[: self.length] % _PRIME) % _PRIME] for power, _ in tables]

    def span(self, start: int, stop: int) -> tuple[int, ...]:
        return tuple(int((p[stop] - p[start]) * i[start] % _PRIME) for p, i in zip(self.prefix, self.inverse))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width``; a shorter text is one span."""
        width = min(width, self.length)
        p, i = self.prefix[0], self.inverse[0]
        return (p[width:] - p[: self.length + 1 - width]) * i[: self.length + 1 - width] % _PRIME

    def common_extension(self, other: PrefixHash, here: int = 0, there: int = 0) -> int:
        """How many characters agree from ``here`` on with the other text's from ``there`` on."""
        low, high = 0, min(self.length - here, other.length - there)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(here, here + middle) == other.span(there, there + middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(hashed: PrefixHash) -> str:
    """Four hex digits for each cell; a cell that no span fell into has dashes."""
    if not hashed.length:
        return _NONE * CELLS
    values = np.sort(mix(hashed.windows(SPAN).astype(np.uint64)))
    edges = np.searchsorted(values, np.arange(CELLS, dtype=np.uint64) << np.uint64(58))
    filled = np.diff(np.r_[edges, len(values)]) > 0
    least = values[np.minimum(edges, len(values) - 1)] & np.uint64(0xFFFF)
    return "".join(f"{v:04x}" if f else _NONE for v, f in zip(least.tolist(), filled.tolist()))


def likeness(a: str, b: str) -> float:
    """Share of equal cells among those that either fingerprint fills; 1 for two empty texts."""
    x, y = (np.frombuffer(v.encode(), "S4") for v in (a, b))
    filled = (x != _NONE.encode()) | (y != _NONE.encode())
    return float((x == y)[filled].mean()) if filled.any() else 1.0


_PACKED = T.StructType().add("fingerprint", T.StringType()).add("packed", T.BinaryType())


@F.pandas_udf(_PACKED)
def _pack(texts: pd.Series) -> pd.DataFrame:
    """The fingerprint of each text, and the text compressed, as it is about to be shuffled."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    rows = [(fingerprint(PrefixHash(t, _BASES[:1])), squeeze(t.encode("utf-8", "surrogatepass"))) for t in texts.fillna("")]
    return pd.DataFrame(rows, columns=_PACKED.names)


_COMPARED = (
    T.StructType()
    .add("n_chars", T.LongType())
    .add("edited_sha256", T.StringType())
    .add("edited_fingerprint", T.StringType())
    .add("near_edited", T.DoubleType())
    .add("near_next", T.DoubleType())
    .add("common_start", T.LongType())
)


@F.pandas_udf(_COMPARED)
def _compare(packed: pd.Series, prints: pd.Series, next_packed: pd.Series, next_prints: pd.Series) -> pd.DataFrame:
    unpack = zstandard.ZstdDecompressor().decompress
    rows = []
    for own_bytes, own, next_bytes, following in zip(packed, prints, next_packed, next_prints):
        text, other = (unpack(b).decode("utf-8", "surrogatepass") for b in (own_bytes, next_bytes))
        edited = text[: len(text) - len(text) // 4] + other[: len(text) // 4]
        before, after = PrefixHash(text), PrefixHash(edited)
        changed = fingerprint(after)
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        rows.append((len(text), digest, changed, likeness(own, changed), likeness(own, following), before.common_extension(after)))
    return pd.DataFrame(rows, columns=_COMPARED.names)


def with_next(docs: DataFrame, order: str, value: str, made: Column) -> DataFrame:
    """``order``, ``own`` and ``next``: what ``made`` gives for each row and for the one that follows by ``order``.

    The first row follows the last.  ``order`` is a number, null last; ties go
    by ``value``.  Rows are dealt by ranges of ``order``, and the first row of
    each range is also sent to the range before it, so no task sees more than
    one range and only what is made moves, once.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce(F.col(order), F.lit((1 << 63) - 1)).cast("long").alias("id"))
    total = ids.count()
    picked = np.sort(ids.sample(min(1.0, 20 * ranges / max(total, 1)), seed=1).toPandas()["id"].to_numpy(np.int64))
    edges = np.unique(picked[np.arange(1, ranges) * len(picked) // ranges]) if len(picked) else picked
    shared = spark.sparkContext.broadcast(edges)

    @F.pandas_udf(T.IntegerType())
    def range_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, at.to_numpy(np.int64), side="right").astype(np.int32))

    keys = ["range", "guest", "id", "row"]
    rows = docs.withColumn("id", F.coalesce(F.col(order), F.lit((1 << 63) - 1)).cast("long")).withColumn("row", F.xxhash64(order, value))
    rows = rows.withColumn("range", range_of("id")).withColumn("guest", F.lit(False))
    firsts = sorted(rows.groupBy("range").agg(F.min(F.struct("id", "row")).alias("first")).collect())
    before = [(r["first"]["row"], firsts[i - 1]["range"]) for i, r in enumerate(firsts)]
    guests = F.broadcast(spark.createDataFrame(before, "row long, home int"))
    sent = rows.join(guests, "row").dropDuplicates(["row", "home"]).withColumn("range", F.col("home")).withColumn("guest", F.lit(True))
    every = rows.unionByName(sent.select(rows.columns)).select(order, *keys, made.alias("own"))
    following = F.lead("own").over(Window.partitionBy("range").orderBy(*keys[1:]))
    return every.withColumn("next", following).where("not guest").select(order, "own", "next")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of the next document's and of an edited text, and how alike they are.

    The edited text has its last quarter replaced by as much of the next
    document's beginning, by ascending ``doc_id`` (null last).
    ``common_start`` counts the characters up to the first difference.  Null texts are empty; repeated rows each count.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts, "doc_id", "text", _pack("text"))
    compared = paired.withColumn("c", _compare("own.packed", "own.fingerprint", "next.packed", "next.fingerprint"))
    names = ["edited_fingerprint", "near_edited", "near_next", "common_start"]
    return compared.select("doc_id", "c.n_chars", "c.edited_sha256", "own.fingerprint", *[f"c.{c}" for c in names])
