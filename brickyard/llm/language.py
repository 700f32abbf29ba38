"""Language of texts, span by span.

Every word is scored under each language by its letter triples.  The script
of a word leaves only the languages that are written in it.  A Viterbi search
then labels the words of a text so that the scores are high and the language
seldom changes, as each change costs a penalty; runs of one label are spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.llm.words import SLICE_BYTES, slices, text_bytes

UNKNOWN = "und"
BUCKETS = 1 << 16

# Log-score that a change of language costs.
SWITCH_PENALTY = 12.0

#: First UTF-8 byte of a character: the script that most characters from there on belong to.
SCRIPTS = {0x41: "Latin", 0xCE: "Greek", 0xD0: "Cyrillic", 0xD5: "Armenian", 0xD6: "Hebrew", 0xD8: "Arabic", 0xE0: "Indic", 0xE3: "East Asian", 0xEA: "Hangul", 0xEE: "other"}

# Bytes of letters, in lower case; everything else is a space.
_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_SCRIPT = np.searchsorted(list(SCRIPTS), np.arange(256), side="right").clip(1) - 1

_SPAN = T.StructType().add("start", T.IntegerType()).add("stop", T.IntegerType()).add("lang", T.StringType())
LABELS = T.StructType().add("lang", T.StringType()).add("score", T.DoubleType()).add("known", T.DoubleType()).add("spans", T.ArrayType(_SPAN))
_LABELS = pa.struct([
    ("lang", pa.string()), ("score", pa.float64()), ("known", pa.float64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("lang", pa.string())]))),
])
_NOTHING = {"lang": UNKNOWN, "score": 0.0, "known": 0.0, "spans": []}


@dataclass
class LanguageModel:
    """``triples[l]`` holds log-probabilities by hash bucket; ``scripts[l]`` tells the scripts in use."""

    names: list[str]
    triples: np.ndarray
    scripts: np.ndarray


@dataclass
class _Scanned:
    """Words of some texts: their bytes, the buckets of their letters, and where each word begins."""

    buckets: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    scripts: np.ndarray
    data: np.ndarray


def _scan(texts: pa.Array) -> _Scanned:
    raw, offsets = text_bytes(texts)
    data = np.r_[np.uint8(0x20), _LETTER[raw], np.uint8(0x20)].astype(np.uint32)
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    solid = data[1:-1] != 0x20
    starts = np.flatnonzero(solid & ((data[:-2] == 0x20) | cut[:-1]))
    stops = np.flatnonzero(solid & ((data[2:] == 0x20) | cut[1:])) + 1
    left, right = data[:-2].copy(), data[2:].copy()
    left[starts], right[stops - 1] = 0x20, 0x20
    at = np.flatnonzero(solid)
    hashed = left[at] * np.uint32(0x9E3779B1) + data[1:-1][at] * np.uint32(0x85EBCA6B) + right[at] * np.uint32(0xC2B2AE35)
    lengths = stops - starts
    return _Scanned(hashed >> np.uint32(16), np.cumsum(lengths) - lengths, starts, stops, np.searchsorted(starts, offsets), _SCRIPT[raw[starts]], raw)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.asarray(batch["lang"].to_pylist())
        for lang in np.unique(langs):
            texts = batch["text"].filter(pa.array(langs == lang))
            for start, stop in slices(texts):
                seen = _scan(texts[start:stop])
                counts = np.r_[np.bincount(seen.buckets, minlength=BUCKETS), np.bincount(seen.scripts, minlength=len(SCRIPTS))]
                feature = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"lang": [str(lang)] * len(feature), "feature": feature, "n": counts[feature]})


def fit_languages(labelled: DataFrame, rows_per_language: int = 2_000) -> LanguageModel:
    """A model of the languages in ``lang``, from about ``rows_per_language`` texts of each.

    Rows are chosen by a hash of the text, the same ones each time.  Rows
    without a text or language teach nothing.  The number of languages is taken to fit the driver.
    """
    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros((0, len(SCRIPTS)), bool))
    shares = labelled.sparkSession.createDataFrame([(x, min(1.0, rows_per_language / sizes[x])) for x in names], "lang string, part double")
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    chosen = known.join(F.broadcast(shares), "lang").where(chance < F.col("part")).select("lang", "text")
    counted = chosen.mapInArrow(_counts, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((len(names), BUCKETS + len(SCRIPTS)))
    table[np.searchsorted(names, counted["lang"].to_numpy(str)), counted["feature"]] = counted["n"]
    triples, scripts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    used = scripts >= np.maximum(1, 0.01 * scripts.sum(1, keepdims=True))
    return LanguageModel(names, np.log(triples / triples.sum(1, keepdims=True)).astype(np.float32), used)


def _search(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word; all texts step forward together, the longest first."""
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    begin, active = bounds[:-1][order], np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    back = np.zeros(scores.shape, np.uint8)
    here = np.arange(scores.shape[1], dtype=np.uint8)
    best = np.zeros((len(order), scores.shape[1]))
    for t, k in enumerate(active):
        if t:
            top = best[:k].argmax(1)
            change = best[np.arange(k), top] - penalty
            stays = best[:k] >= change[:, None]
            back[begin[:k] + t] = np.where(stays, here, top[:, None])
            best[:k] = np.where(stays, best[:k], change[:, None])
        best[:k] += scores[begin[:k] + t]
    labels, now = np.zeros(len(scores), np.int64), best.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        at = begin[: active[t]] + t
        labels[at] = now[: active[t]]
        now[: active[t]] = back[at, now[: active[t]]]
    return labels


def viterbi(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The labels with the highest sum of scores less a penalty for each change within a text.

    A text where no stretch of words favours another language by more than
    the penalty keeps its best language throughout; only the others are searched.
    """
    counts = np.diff(bounds)
    full = np.flatnonzero(counts)
    labels = np.zeros(len(scores), np.int64)
    if not len(full):
        return labels
    text = np.repeat(np.arange(len(full)), counts[full])
    sums = np.add.reduceat(scores, bounds[full], axis=0)
    main = sums.argmax(1)
    gain = np.cumsum(scores - scores[np.arange(len(scores)), main[text]][:, None], axis=0)
    # Each text's lowest sum so far: texts are set apart so far that a new one starts its own.
    apart = text[:, None] * (2 * np.abs(gain).max() + 1.0)
    before = np.vstack([np.zeros((1, scores.shape[1])), gain[:-1]])
    lowest = np.minimum.accumulate(before - apart, axis=0) + apart
    mixed = np.maximum.reduceat((gain - lowest).max(1), bounds[full]) > penalty
    labels[:] = main[text]
    if mixed.any():
        rows = mixed[text]
        labels[rows] = _search(scores[rows], np.r_[0, np.cumsum(counts[full][mixed])], penalty)
    return labels


def label_texts(texts: pa.Array, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> pa.StructArray:
    """Main language, its share of the text without blanks, that of all languages, and the spans (code points) of every text."""
    seen = _scan(texts)
    unfit = ~model.scripts.T[seen.scripts]
    unfit[unfit.all(1)] = False
    scores = np.empty((len(seen.starts), len(model.names)))
    for i, triples in enumerate(model.triples):
        scores[:, i] = np.add.reduceat(triples[seen.buckets], seen.firsts) if len(seen.firsts) else 0
    scores[unfit] -= 1_000
    labels = viterbi(scores, seen.bounds, penalty)
    heads = np.r_[0, np.cumsum((seen.data & 0xC0) != 0x80)]
    solid = np.r_[0, np.cumsum(seen.data > 0x20)]
    offsets = np.r_[0, np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)))]
    out = []
    for i, text in enumerate(texts.to_pylist()):
        a, b = seen.bounds[i], seen.bounds[i + 1]
        if a == b or not (text.isascii() or any(map(str.isalpha, text))):
            out.append(_NOTHING)
            continue
        own, letters = labels[a:b], (seen.stops - seen.starts)[a:b]
        shares = np.bincount(own, letters, len(model.names)) / (solid[offsets[i + 1]] - solid[offsets[i]])
        turns = np.r_[0, np.flatnonzero(np.diff(own)) + 1, b - a]
        spans = [
            {"start": int(heads[seen.starts[a + x]] - heads[offsets[i]]), "stop": int(heads[seen.stops[a + y - 1]] - heads[offsets[i]]), "lang": model.names[own[x]]}
            for x, y in zip(turns[:-1], turns[1:])
        ]
        out.append({"lang": model.names[int(shares.argmax())], "score": float(shares.max()), "known": float(shares.sum()), "spans": spans})
    return pa.array(out, _LABELS)


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY, text: str = "text") -> DataFrame:
    """All columns of ``docs`` but ``text``, then ``lang, score, known, spans`` for every row.

    ``text`` may also name a field of a structure, such as ``doc.text``; the structure is then kept whole.

    The other columns may be any, also none; they shouldn't have these names.

    ``lang`` is ``und`` with score 0 if the text is null, has no letter or the
    model knows no language.  Otherwise ``score`` is the part of the text, blanks aside, that words of ``lang`` make,
    and ``known`` the part that words of all languages make.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    first, _, field = text.partition(".")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch[first].field(field) if field else batch[first]
            kept = batch if field else batch.drop_columns([first])
            for start, stop in slices(column, limit=SLICE_BYTES // 4):
                texts = column[start:stop]
                if shared.value.names:
                    found = label_texts(texts, shared.value, penalty)
                else:
                    found = pa.array([_NOTHING] * len(texts), _LABELS)
                rows = kept.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*rows.columns, *found.flatten()], names=[*rows.schema.names, *LABELS.names])

    fields = [f for f in docs.schema if field or f.name != first] + LABELS.fields
    return docs.mapInArrow(label, T.StructType(fields))
