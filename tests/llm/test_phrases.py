"""Phrases against counting every run of words in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from brickyard.llm.phrases import rank_phrases

SCHEMA = "text string, lang string, phrase string, key string, n int"


def expected(rows: list[tuple], least: int, longest: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            for k in range(1, longest + 1):
                own.update(zip(*[words[i:] for i in range(k)]))
    out = set()
    for lang, own in counts.items():
        grams = {g: a for g, a in own.items() if len(g) > 1 and a >= least}
        kept = []
        for g, a in grams.items():
            around = [b for h, b in grams.items() if len(h) > len(g) and any(h[i : i + len(g)] == g for i in range(len(h) - len(g) + 1))]
            if not any(100 * b >= 50 * a for b in around):
                score, cut = min((10**6 * a * a // (own[g[:k]] * own[g[k:]]), k) for k in range(1, len(g)))
                kept.append((-score, -a, " ".join(g).encode(), own[g[:cut]], own[g[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, own[()], -score))
    return out


def made() -> list[tuple]:
    draw = random.Random(4)
    words = ["New", "york", "of", "the", "été", "x1", "\U0001f600", "a-b"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(draw.randint(0, 60))) for _ in range(80)]
    texts += ["in spite of the rain today"] * 12 + [None, "", " .,! ", "one"] + [" ".join(draw.choices(words, k=30_000))]
    # Columns with the names that the result has are ignored.
    return [(t, [None, "en", "fr"][i % 3], "x", "y", 1) for i, t in enumerate(texts)]


def test_phrases_match_plain_counts(spark):
    rows = made()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for longest, top in ((3, 2_000), (3, 7), (4, 50)):
        got = rank_phrases(docs, least_count=4, longest=longest, top=top)
        assert {tuple(r)[:8] for r in got.collect()} == expected(rows, 4, longest, top)


def test_fixed_passages_are_found_whole(spark):
    rows = [(f"{i} when all is said and done {i}", "en") for i in range(10)]
    got = rank_phrases(spark.createDataFrame(rows, "text string, lang string"), least_count=10).collect()
    assert {(r["passage"], r["passage_words"]) for r in got} == {("when all is", 6)}
    assert {r["phrase"] for r in got} == {"when all is", "all is said", "is said and", "said and done"}


def test_no_documents_have_no_phrases(spark):
    assert rank_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
