"""Documents drawn by likeness to a target, against the same sums in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from brickyard.llm import importance


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs: list[tuple], target: list[str | None], buckets: int, longest: int, percent: int) -> Counter:
    def features(text: str | None) -> list[int]:
        w = words(text)
        return [crc32(" ".join(w[i : i + k]).encode()) % buckets for k in range(1, longest + 1) for i in range(len(w) - k + 1)]

    found = [(i, len(words(t)), features(t)) for i, t, *_ in docs]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for x in target for b in features(x))
    s_all, t_all = s.total() + buckets, t.total() + buckets
    rows = []
    for i, n_words, f in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in f)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((n_words >= 20, (i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))))
    able = sorted((r for ok, r in rows if ok), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = percent * len(able) // 100
    return Counter([(*r, k if k <= drawn else None) for k, r in enumerate(able, 1)] + [(*r, None) for ok, r in rows if not ok])


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_plain_sums(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "_PART", 1_000)
    draw = random.Random(1)
    vocabulary = ["Apple", "été", "x1", "ÄB", "\U0001f600", "b2b", "the", "of", "ein"]
    texts = ["".join(draw.choice(vocabulary) + draw.choice([" ", "-", "\x00", "\n\n", "."]) for _ in range(draw.randint(0, 90))) for _ in range(60)]
    texts += [None, "", "?!", texts[3], "w " * 20, " ".join(draw.choices(vocabulary, k=20_000))]
    docs = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(5, texts[5], "x", 1), (None, texts[6], None, None)]
    target = [texts[1], None, "Apple of the " * 9, ""]
    got = importance.draw_like_target(
        spark.createDataFrame(docs, "doc_id long, text string, buckets string, rank int").repartition(3),
        spark.createDataFrame([(t,) for t in target], "text string"),
        buckets=50, longest_run=longest, percent=30,
    )
    assert Counter(map(tuple, got.collect())) == expected(docs, target, 50, longest, 30)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_like_target(none, docs).count() == 0
    assert [r["rank"] for r in importance.draw_like_target(docs, none, percent=100).collect()] == [1]


def test_spans_lead_back_to_the_words():
    text = "Ça va, x2?"
    assert [(w, text[a:b].lower()) for part in importance.word_spans(text) for w, (a, b) in part] == [("Ça", "ça"), ("va", "va"), ("x2", "x2")]
