"""Drawing the documents of a corpus that look most like a target corpus.

Words come from the ``tokenizers`` library's regular-expression split, which
needs no training.  Every run of words is a feature and falls into a bucket by
its checksum.  Documents gain where the target has more of a bucket than the
corpus.  A draw without replacement, in proportion to these gains, keeps the
highest sums of gain and Gumbel noise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from brickyard.operators.keys import dense_number
from brickyard.operators.materialize import materialize

#: Everything but a-z, 0-9 and characters beyond ASCII parts words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

# Characters of a text that are split at once, and buckets of words that a task remembers.
_PART = 1 << 19
_KNOWN = 1 << 19


def _parts(text: str) -> Iterator[str]:
    """A text in parts of about ``_PART`` characters, none of which ends within a word."""
    start = 0
    while len(text) - start > _PART:
        stop = start + _PART
        while stop < len(text) and (text[stop].isalnum() or text[stop] > "\x7f"):
            stop += 1
        yield text[start:stop]
        start = stop
    yield text[start:]


def word_spans(text: str, split: Split | None = None) -> Iterator[list[tuple[str, tuple[int, int]]]]:
    """The words of a text and where they begin and end, part by part; A-Z count as a-z.  Places count from the part's start."""
    split = split or Split(Regex(GAP), "removed")
    for part in _parts(text.encode().lower().decode()):
        yield split.pre_tokenize_str(part)


def _bucket_texts(buckets: int, longest: int):
    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = Split(Regex(GAP), "removed"), {}
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                n_words, found, before = 0, [], []
                for spans in word_spans(text.as_py() or "", split):
                    words = [word for word, _ in spans]
                    n_words += len(words)
                    window = before + words
                    for length in range(1, longest + 1):
                        # Runs that end before this part's first word were seen with the last part.
                        runs = window[max(0, len(before) - length + 1) :]
                        if length > 1:
                            runs = [" ".join(run) for run in zip(*[runs[i:] for i in range(length)])]
                        new = set(runs).difference(known)
                        if len(known) + len(new) > _KNOWN:
                            known, new = {}, set(runs)
                        known.update((run, crc32(run.encode()) % buckets) for run in new)
                        found.append(np.fromiter(map(known.__getitem__, runs), np.int32, len(runs)))
                    before = window[len(window) - longest + 1 :] if longest > 1 else []
                own = np.concatenate(found)
                kept = batch.slice(row, 1).drop_columns(["text"])
                lists = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), pa.array(own))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([n_words]), lists], names=[*kept.schema.names, "n_words", "buckets"])

    return bucketed


def _histogram(bucketed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.asarray(batch["buckets"].flatten()), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})

    rows = bucketed.select("buckets").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    for row in rows:
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more of the target than of the corpus each bucket holds, rounded down."""
    n, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    buckets: int = BUCKETS,
    longest_run: int = LONGEST_RUN,
    least_words: int = LEAST_WORDS,
    percent: int = DRAWN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document; ``rank`` counts the drawn ones from 1 and is null for the others.

    Features are runs of 1 to ``longest_run`` words.  Of the documents with at
    least ``least_words`` words, ``percent`` in a hundred are drawn, those with
    the highest scores; ties go to the smaller id, null ids last.  Null and
    empty texts have no words and weight 0.  Repeated rows are drawn each by itself.
    """

    def bucketed(texts: DataFrame) -> DataFrame:
        kept = [c for c in texts.columns if c != "text"]
        schema = ", ".join([*(f"{c} long" for c in kept), "n_words long, buckets array<int>"])
        return materialize(texts.mapInArrow(_bucket_texts(buckets, longest_run), schema)).df

    corpus, wanted = bucketed(docs.select(F.col("doc_id").cast("long"), "text")), bucketed(target.select("text"))
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(_histogram(corpus, buckets), _histogram(wanted, buckets)))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["buckets"]
            sums = np.r_[0, np.cumsum(gains.value[np.asarray(lists.flatten())])]
            ends = np.cumsum(np.asarray(lists.value_lengths()))
            n = np.diff(ends, prepend=0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], pa.array(n, pa.int64()), pa.array(sums[ends] - sums[ends - n])], names=["doc_id", "n_words", "n_features", "weight"])

    weights = corpus.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = materialize(weights.withColumn("score", F.col("weight") + noise)).df

    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = dense_number(scored.where(able).withColumn("_fall", -F.col("score")), ["_fall", "doc_id"], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(rest.select(*columns))
