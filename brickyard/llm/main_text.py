"""The main text of web pages, by a recurrent network that labels every block of a page.

The network reads each block as the hashed elements around it and its hashed
words, once from the top of the page and once from the bottom.  So a block is
judged with the whole page in view: a list within an article differs from the
same list in a menu.  It is trained on the driver in a few seconds, on
practice pages made from the texts of a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.markup import Block, blocks
from brickyard.llm.page_layouts import marked_labels, practice_pages
from brickyard.llm.words import slices

# Pages whose texts the network learns from, the characters read of each, and the practice pages made of them.
SAMPLE_PAGES = 200
SAMPLE_CHARS = 50_000
PRACTICE_PAGES = 2_000
TURNS = 6

NEAR, FAR, WORDS, SHAPE = 512, 256, 96, 5
INPUTS = NEAR + FAR + WORDS + SHAPE
UNITS = 24
# Pages that are labelled together, in bytes of markup.
_SLICE_BYTES = 1 << 20


def _hashed(lists: list[list[str]], size: int, known: dict[str, int]) -> np.ndarray:
    """One row per list: how often its items fall to each of ``size`` places, half of them with a minus."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    items = [item for one in lists for item in one]
    for item in set(items).difference(known):
        if len(known) > 500_000:
            known.clear()
        known[item] = crc32(item.encode())
    codes = np.fromiter((known.get(i) or crc32(i.encode()) for i in items), np.int64, len(items))
    at = np.repeat(np.arange(len(lists)), counts) * size + codes % size
    return np.bincount(at, 1.0 - 2.0 * (codes >> 31), len(lists) * size).reshape(len(lists), size)


def _signs(path: tuple[tuple[str, ...], ...]) -> list[str]:
    """Tags and names of some elements, each in two spellings: two that share one place then differ in the other."""
    return [sign for tag, *names in path for sign in (f"<{tag}", f"{tag}>", *names, *[name + "." for name in names])]


def features(page_blocks: list[Block], known: dict[str, int]) -> np.ndarray:
    """The inputs for every block: the elements next to it, those farther out, its words and its shape."""
    near, far, words, shape = [], [], [], []
    for b in page_blocks:
        near.append(_signs(b.path[-2:]))
        far.append(_signs(b.path[:-2]))
        own = b.text.lower().split()
        words.append(own)
        shape.append([np.log1p(len(own)) / 4, b.linked / max(len(b.text), 1), b.text[-1:] in ".!?", len(own) < 5, 1.0])
    known_words, known_names = known.setdefault("words", {}), known.setdefault("names", {})
    # A long text says little by each word, a short one much.
    said = _hashed(words, WORDS, known_words) / np.array([max(len(w), 1) for w in words]).reshape(-1, 1)
    return np.hstack([_hashed(near, NEAR, known_names), _hashed(far, FAR, known_names), said, np.array(shape, float).reshape(-1, SHAPE)]).astype(np.float32)


@dataclass
class Direction:
    """Weights of one reading direction: inputs and state to the gates (in, forget, out, new), and state to the label."""

    inputs: np.ndarray
    state: np.ndarray
    label: np.ndarray


@dataclass
class Labeller:
    forth: Direction
    back: Direction
    bias: np.ndarray


def _steps(bounds: np.ndarray, backwards: bool) -> list[np.ndarray]:
    """The blocks that are read at each step, one of every page that has so many; longest pages first."""
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    begin = (bounds[1:] - 1 if backwards else bounds[:-1])[order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    return [begin[:k] + (-t if backwards else t) for t, k in enumerate(active)]


def _read(x: np.ndarray, steps: list[np.ndarray], d: Direction) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gates, cells and states at every block."""
    h = d.state.shape[0]
    gates, cells, states = x @ d.inputs, np.empty((len(x), h), np.float32), np.empty((len(x), h), np.float32)
    most = len(steps[0]) if steps else 0
    cell, state = np.zeros((most, h), np.float32), np.zeros((most, h), np.float32)
    for rows in steps:
        k = len(rows)
        z = gates[rows] + state[:k] @ d.state
        z[:, : 3 * h] = 1 / (1 + np.exp(-z[:, : 3 * h].clip(-30, 30)))
        z[:, 3 * h :] = np.tanh(z[:, 3 * h :])
        cell[:k] = z[:, h : 2 * h] * cell[:k] + z[:, :h] * z[:, 3 * h :]
        state[:k] = z[:, 2 * h : 3 * h] * np.tanh(cell[:k])
        gates[rows], cells[rows], states[rows] = z, cell[:k], state[:k]
    return gates, cells, states


def _slopes(x: np.ndarray, steps: list[np.ndarray], d: Direction, read: tuple, wrong: np.ndarray) -> list[np.ndarray]:
    """How the loss changes with each weight of a direction, given how wrong each block's label is."""
    (gates, cells, states), h = read, d.state.shape[0]
    slopes, own = np.zeros_like(gates), np.zeros_like(d.state)
    most = len(steps[0])
    later_state, later_cell = np.zeros((most, h), np.float32), np.zeros((most, h), np.float32)
    for t in range(len(steps) - 1, -1, -1):
        rows, k = steps[t], len(steps[t])
        enter, keep, give, new = np.split(gates[rows], 4, axis=1)
        before_cell, before_state = (cells[steps[t - 1][:k]], states[steps[t - 1][:k]]) if t else (np.zeros((k, h), np.float32),) * 2
        flat = np.tanh(cells[rows])
        state = wrong[rows, None] * d.label + later_state[:k]
        cell = state * give * (1 - flat * flat) + later_cell[:k]
        z = np.hstack([cell * new * enter * (1 - enter), cell * before_cell * keep * (1 - keep), state * flat * give * (1 - give), cell * enter * (1 - new * new)])
        slopes[rows], later_cell[:k], later_state[:k] = z, cell * keep, z @ d.state.T
        own += before_state.T @ z
    return [x.T @ slopes, own, states.T @ wrong]


def chances(x: np.ndarray, bounds: np.ndarray, model: Labeller) -> np.ndarray:
    """How likely each block is part of its page's article; ``bounds`` part the pages."""
    total = np.full(len(x), model.bias[0], np.float32)
    for d, backwards in ((model.forth, False), (model.back, True)):
        total += _read(x, _steps(bounds, backwards), d)[2] @ d.label
    return 1 / (1 + np.exp(-total.clip(-30, 30)))


def train_labeller(sample: list[list[Block]], pages: int = PRACTICE_PAGES, turns: int = TURNS, together: int = 50, rate: float = 0.01) -> Labeller:
    """A labeller fitted to practice pages made of these pages' texts, and to those that mark their article; the same pages give the same one."""
    draw, known = np.random.default_rng(3), {}
    labelled = [(page, labels) for page in sample if (labels := marked_labels(page))]
    labelled += practice_pages([b.text for page in sample for b in page], pages)
    practice = [(features(b, known), np.array(labels, np.float32)) for b, labels in labelled]

    def direction() -> Direction:
        inputs = (draw.standard_normal((INPUTS, 4 * UNITS)) * 0.1).astype(np.float32)
        state = (draw.standard_normal((UNITS, 4 * UNITS)) * 0.1).astype(np.float32)
        return Direction(inputs, state, (draw.standard_normal(UNITS) * 0.1).astype(np.float32))

    model = Labeller(direction(), direction(), np.zeros(1, np.float32))
    weights = [model.forth.inputs, model.forth.state, model.forth.label, model.back.inputs, model.back.state, model.back.label, model.bias]
    mean, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for turn in range(turns):
        order = draw.permutation(len(practice))
        for first in range(0, len(order), together):
            some = [practice[i] for i in order[first : first + together]]
            x, wanted = np.vstack([s[0] for s in some]), np.concatenate([s[1] for s in some])
            bounds = np.r_[0, np.cumsum([len(s[1]) for s in some])]
            both = [(d, _steps(bounds, b)) for d, b in ((model.forth, False), (model.back, True))]
            reads = [_read(x, steps, d) for d, steps in both]
            total = model.bias[0] + sum(r[2] @ d.label for (d, _), r in zip(both, reads))
            wrong = ((1 / (1 + np.exp(-total.clip(-30, 30))) - wanted) / len(wanted)).astype(np.float32)
            slopes = [s for (d, steps), r in zip(both, reads) for s in _slopes(x, steps, d, r, wrong)] + [wrong.sum(keepdims=True)]
            step += 1
            now = rate * (1 - turn / turns) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for w, s, m, v in zip(weights, slopes, mean, spread):
                m += 0.1 * (s - m)
                v += 0.001 * (s * s - v)
                w -= now * m / (np.sqrt(v) + 1e-8)
    return model


def fit_labeller(pages: DataFrame, sample: int = SAMPLE_PAGES) -> Labeller:
    """A labeller that learns from the texts of ``sample`` pages, the same ones each time.

    They are chosen by a hash of id and url, so that only the chosen pages leave their tasks.
    """
    full = pages.where("html is not null").select(F.xxhash64("page_id", "url").alias("draw"), "html")
    last = full.select("draw").orderBy("draw").limit(sample).agg(F.max("draw")).first()[0]
    chosen = full.where(F.col("draw") <= last).select(F.substring("html", 1, SAMPLE_CHARS).alias("html")).limit(sample) if last is not None else full.limit(0)
    return train_labeller([blocks(html) for html in sorted(row["html"] for row in chosen.collect())])


def extract_main_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """``page_id, url, text, n_chars``: the article of every page, its blocks parted by an empty line.

    Menus, headers, footers, sidebars, notices, adverts, forms and readers'
    comments are left out.  Null, empty and textless pages have an empty text.
    Rows are judged one by one, so repeated pages have the same text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            for start, stop in slices(batch["html"], limit=_SLICE_BYTES):
                found = [blocks(html or "") for html in batch["html"][start:stop].to_pylist()]
                bounds = np.r_[0, np.cumsum([len(b) for b in found])]
                kept = chances(features([b for page in found for b in page], known), bounds, shared.value) > 0.5
                texts = ["\n\n".join(b.text for b, k in zip(page, kept[a:]) if k) for page, a in zip(found, bounds.tolist())]
                rows = batch.slice(start, stop - start).select(["page_id", "url"])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
