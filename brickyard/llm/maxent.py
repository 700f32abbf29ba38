"""Scoring texts with a hashed maximum-entropy language model.

The probability of a word is that of its class, given the words before it,
times that of the word within its class.  Classes are the most frequent word
beginnings, in groups: first the group, then the class within it is a softmax
over the sum of weights of the context's features (the words and classes
before it, adjacent or skipping some).  So a token has a few weights to look
up, not one for every class.  Features hash into a table that grows with the vocabulary.  Within a class, words count
as often as the training texts have them, plus one.

Words and weights are learned from all training texts.  Each task takes
gradient steps on its own part, starting from the same weights; the results
are averaged block by block, each row by how often a task met it, and are the
next round's start.  Every task holds the table, about 16 bytes for each
distinct word.  The most frequent words are sent to every task; the others,
however many, are looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.rows import row_key
from brickyard.llm.words import Words, mix, slices, words_of
from brickyard.operators.materialize import materialize

SIDE = 8  # groups, and classes in each
END, START = SIDE * SIDE - 1, SIDE * SIDE
CLASSES = END  # of words; the last holds all words with a rarer beginning
# Rows of weights for each feature: one for the groups, and one for the classes of each group.
LEVELS = 1 + SIDE
# Distinct words for each row of the table, and the rows of the smallest one.
WORDS_PER_ROW = 16
LEAST_ROWS = 1 << 12
FREQUENT_WORDS = 250_000

ROUNDS = 3
STEP_TOKENS = 16_384
RATE = 0.3
# Rows of the table that are averaged together, about 1 MB.
BLOCK_ROWS = 1 << 15


@dataclass
class Model:
    """``classes`` maps a word's first two bytes to its class; ``members[c]`` is log10 of a class's tokens, words and one."""

    classes: np.ndarray
    weights: np.ndarray
    members: np.ndarray
    frequent: np.ndarray
    counts: np.ndarray


def _beginnings(words: Words) -> np.ndarray:
    second = np.where(words.stops - words.starts > 1, words.data[np.minimum(words.starts + 1, max(len(words.data) - 1, 0))], 0)
    return words.data[words.starts].astype(np.int64) << 8 | second


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch["text"]):
            words = words_of(batch["text"][start:stop])
            found, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": found.view(np.int64), "beginning": _beginnings(words)[first].astype(np.int32), "n": n})


def table_rows(vocabulary: int) -> int:
    """Features that the weight table tells apart, for so many distinct words."""
    return max(LEAST_ROWS, vocabulary // WORDS_PER_ROW)


def _tokens(texts: pa.Array, classes: np.ndarray, table: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, then for each token (the words and one end per text) its class, its context's features, and the text bounds."""
    words = words_of(texts)
    counts = np.diff(words.bounds)
    bounds = words.bounds + np.arange(len(words.bounds))
    ends = bounds[1:] - 1
    is_word = np.ones(bounds[-1], bool)
    is_word[ends] = False
    hashes, kind = np.zeros(len(is_word), np.uint64), np.full(len(is_word), END)
    hashes[is_word], kind[is_word] = words.hashes, classes[_beginnings(words)]
    place = np.arange(len(is_word)) - np.repeat(bounds[:-1], counts + 1)

    def before(values: np.ndarray, steps: int, none: int) -> np.ndarray:
        return np.where(place >= steps, np.r_[np.full(steps, none, values.dtype), values[:-steps]][: len(values)], values.dtype.type(none))

    near = [before(hashes, k, 0) for k in (1, 2, 3)]
    pair = (before(kind, 1, START) * (START + 1) + before(kind, 2, START)).astype(np.uint64)
    rows = [mix(v * np.uint64(2 * i + 3) + np.uint64(i)) % np.uint64(table) for i, v in enumerate([*near, pair])]
    # The first row of the table belongs to the feature that all contexts have.
    features = np.stack([np.zeros(len(kind), np.int64), *[np.maximum(r.astype(np.int64), 1) for r in rows]])
    return words, kind, features, bounds


def _levels(features: np.ndarray, kind: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For the groups and for the classes within the tokens' groups: the rows of the weights, and what is right."""
    group, member = np.divmod(kind, SIDE)
    rows = features * LEVELS
    return [(rows, group), (rows + 1 + group, member)]


def _log_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = weights.take(rows[0], axis=0)
    for more in rows[1:]:
        total += weights.take(more, axis=0)
    total -= total.max(1, keepdims=True)
    return total - np.log(np.exp(total).sum(1, keepdims=True))


def _descend(weights: np.ndarray, seen: np.ndarray, times: np.ndarray, kind: np.ndarray, features: np.ndarray) -> None:
    """One gradient step on the given tokens; rows that have moved much move less."""
    levels = _levels(features, kind)
    # Sorted by the rows of the second level, the slots are also sorted by those of the first.
    slots = levels[1][0].ravel()
    order = np.argsort(slots)
    tokens = order % len(kind)
    for rows, right in levels:
        slope = np.exp(_log_probabilities(weights, rows))
        slope[np.arange(len(kind)), right] -= 1
        # The slopes are summed row by row.
        rows = rows.ravel()[order]
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        met, step = rows[first], np.add.reduceat(slope.take(tokens, axis=0), first, axis=0)
        times[met] += np.diff(first, append=len(rows))
        seen[met] += (step * step).sum(1)
        weights[met] -= RATE * step / np.sqrt(seen[met, None])


def _average(parts: pd.DataFrame) -> pd.DataFrame:
    """One block's rows, each task's weighing as often as it met them; rows that no task met are 0 and have no times."""
    times, total = 0, 0
    for t, w in zip(parts["times"], parts["weights"]):
        own = np.frombuffer(t, np.float32)
        times = times + own
        total = total + np.frombuffer(w, np.float32).reshape(len(own), -1) * own[:, None]
    mean = (total / np.maximum(times, 1)[:, None]).astype(np.float32)
    return pd.DataFrame({"block": parts["block"][:1], "times": [times.tobytes()], "weights": [mean.tobytes()]})


def _train(texts: DataFrame, classes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights after every text was seen once, in ``ROUNDS`` turns."""
    schema = "block int, times binary, weights binary"
    context = texts.sparkSession.sparkContext
    for turn in range(ROUNDS):
        shared = context.broadcast((classes, weights))

        def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = None
            for batch in batches:
                for first, last in slices(batch["text"]):
                    if own is None:
                        kinds, own = shared.value[0], shared.value[1].copy()
                        seen, times = np.ones(len(own), np.float32), np.zeros(len(own), np.float32)
                    _, kind, features, _ = _tokens(batch["text"][first:last], kinds, len(own) // LEVELS)
                    for at in range(0, len(kind), STEP_TOKENS):
                        _descend(own, seen, times, kind[at : at + STEP_TOKENS], features[:, at : at + STEP_TOKENS])
            for block in range(0, 0 if own is None else len(own), BLOCK_ROWS):
                part = slice(block, block + BLOCK_ROWS)
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "times": [times[part].tobytes()], "weights": [own[part].tobytes()]})

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        # As many tables are trained and sent as tasks can run at once, however many files there are.
        learned = share.coalesce(context.defaultParallelism).mapInArrow(steps, schema)
        averaged = materialize(learned.groupBy("block").applyInPandas(_average, schema)).df
        weights = weights.copy()
        for row in averaged.toLocalIterator():
            met = np.frombuffer(row["times"], np.float32) > 0
            weights[row["block"] : row["block"] + len(met)][met] = np.frombuffer(row["weights"], np.float32).reshape(len(met), -1)[met]
        shared.destroy()
    return weights


def _score(shared):
    """For every text: what the frequent words and the classes give, and the words that are left to look up."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, stop in slices(batch["text"]):
                words, kind, features, bounds = _tokens(batch["text"][start:stop], model.classes, len(model.weights) // LEVELS)
                chance = np.zeros(len(kind))
                for at in range(0, len(kind), STEP_TOKENS):
                    part = slice(at, at + STEP_TOKENS)
                    for own, right in _levels(features[:, part], kind[part]):
                        chance[part] += _log_probabilities(model.weights, own)[np.arange(len(right)), right]
                by_class = np.add.reduceat(chance / math.log(10) - model.members[kind], bounds[:-1])
                place = np.minimum(np.searchsorted(model.frequent, words.hashes), max(len(model.frequent) - 1, 0))
                known = model.frequent[place] == words.hashes if len(model.frequent) else np.zeros(len(place), bool)
                counted = np.zeros(len(place))
                counted[known] = np.log10(model.counts[place[known]] + 1.0)
                sums, hits = (np.r_[0, np.cumsum(v)][words.bounds] for v in (counted, known))
                left = np.r_[0, np.cumsum(~known)][words.bounds]
                rest = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), pa.array(words.hashes[~known].view(np.int64)))
                rows = batch.slice(start, stop - start).drop_columns(["text"])
                more = {"n_tokens": np.diff(bounds), "n_frequent": np.diff(hits), "frequent": np.diff(sums), "by_class": by_class, "rest": rest}
                yield pa.RecordBatch.from_arrays([*rows.columns, *[pa.array(v) for v in more.values()]], names=[*rows.schema.names, *more])

    return score


def score_documents(docs: DataFrame, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    Trains on the documents whose ``held_out`` is false and scores all.  Scores
    are log10 probabilities of the whole text and its end: ``base_score`` by
    word counts alone, ``score`` by the model.  Null texts are empty, that is
    one end.  Without training documents all tokens are unknown.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "held_out", row_key().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    training = texts.where("not held_out").select("text")
    counted = training.mapInArrow(_count_words, "word long, beginning int, n long").groupBy("word", "beginning").agg(F.sum("n").alias("n"))
    vocabulary = materialize(counted)
    by_beginning = vocabulary.df.groupBy("beginning").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas().sort_values(["n", "beginning"], ascending=[False, True])
    trained = training.count()

    classes = np.full(1 << 16, CLASSES - 1)
    top = by_beginning["beginning"].to_numpy()[: CLASSES - 1]
    classes[top] = np.arange(len(top))
    kind = classes[by_beginning["beginning"].to_numpy(np.int64)]
    sizes = np.bincount(kind, by_beginning["n"], CLASSES)
    # The end is the only member of its class.
    members = np.r_[np.log10(sizes + np.bincount(kind, by_beginning["words"], CLASSES) + 1), math.log10(trained + 1)]
    weights = np.zeros((table_rows(vocabulary.rows) * LEVELS, SIDE), np.float32)
    all_sizes = (np.r_[sizes, trained] + 1).reshape(SIDE, SIDE)
    weights[:LEVELS] = np.log(np.vstack([all_sizes.sum(1), all_sizes]))
    weights = _train(training, classes, weights)

    # The least count whose words are few enough to send everywhere.
    by_count = vocabulary.df.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().toPandas().sort_values("n", ascending=False)
    few = by_count["n"][by_count["count"].cumsum() <= frequent_words]
    least = int(few.min()) if len(few) else 1 << 62
    frequent = vocabulary.df.where(F.col("n") >= least).select("word", "n").toPandas()
    frequent["word"] = frequent["word"].to_numpy(np.int64).view(np.uint64)
    frequent = frequent.sort_values("word")
    model = Model(classes, weights, members, frequent["word"].to_numpy(np.uint64), frequent["n"].to_numpy(np.float64))
    partial = "doc_id long, held_out boolean, row long, n_tokens long, n_frequent long, frequent double, by_class double, rest array<long>"
    scored = materialize(texts.mapInArrow(_score(spark.sparkContext.broadcast(model)), partial)).df

    rare = vocabulary.df.where(F.col("n") < least).select("word", "n")
    left = scored.where(F.size("rest") > 0).dropDuplicates(["row"]).select("row", F.explode("rest").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    found = left.join(rare, "word").groupBy("row").agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare"))
    total = int(sizes.sum()) + trained
    distinct = vocabulary.rows + (trained > 0)
    counts = F.col("frequent") + F.coalesce("rare", F.lit(0.0)) + math.log10(trained + 1)
    return scored.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(trained > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counts - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (counts + F.col("by_class")).alias("score"),
    )
