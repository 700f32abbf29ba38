"""Each corpus operator against a brute-force version, on small rows that hold the odd cases too."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brickyard.llm import decontaminate, fingerprints, jaccard, language, maxent, mixing, repeats, rows, secrets, sharding, url_rules
from brickyard.llm.components import connected_components
from brickyard.llm.words import WORD

DOCS = "doc_id long, text string, lang string, source string, row string, key string"


def words(n: int, seed: int, letters: str = "abcdefghij") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n)]


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingles(text: str | None) -> set:
    w = re.findall(WORD, lower(text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}


@pytest.fixture(scope="module")
def made() -> list[tuple]:
    """Invented texts: near and exact copies, shared passages, nulls, repeated ids, and one very long text."""
    texts = [" ".join(words(random.Random(i).randint(3, 160), i)) for i in range(60)]
    for i in range(12):
        w = texts[i].split()
        w[len(w) // 2] = "changed"
        texts.append(" ".join(w))
    shared = " ".join(words(70, 999))
    texts += [f"{' '.join(words(40, 500 + i))} {shared} {' '.join(words(50, 600 + i))}" for i in range(4)]
    texts += [texts[3]] * 5 + [None, "", "   ", "one", "one", "12 34 !?", " ".join(words(20_000, 77)), "Été. \U0001f600 größer"]
    table = [(i, t, "aa" if i % 2 else None, [None, "web", "books"][i % 3], "x", "y") for i, t in enumerate(texts)]
    return [*table, table[5], (None, texts[7], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, made):
    return spark.createDataFrame(made, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_all_pairs(docs, made, empty):
    sets = [shingles(r[1]) for r in made]
    parent = list(range(len(made)))

    def find(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                parent[find(i)] = find(j)
    least = collections.defaultdict(list)
    for i, r in enumerate(made):
        least[find(i)].append(r[0])
    smallest = {k: min((x for x in v if x is not None), default=None) for k, v in least.items()}
    expected = collections.Counter((r[0], len(s), smallest[find(i)]) for i, (r, s) in enumerate(zip(made, sets)))
    got = jaccard.near_duplicates(docs).collect()
    assert collections.Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == expected
    assert jaccard.near_duplicates(empty).count() == 0


def test_light_bound_follows_cost():
    assert jaccard.light_bound({5: 100, 10: 100}, met=0.0) == 0
    assert jaccard.light_bound({5: 100, 10: 100}, met=1_000.0) >= 10


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert len({found[i] for i in range(1, 31)}) == 1
    assert found[100] == found[101] != found[1]


def test_repeats_find_shared_passages(docs, made, empty):
    found = {r["doc_id"] for r in repeats.find_repeats(docs).collect()}
    shared = [i for i, r in enumerate(made[:-2]) if r[1] and " ".join(words(70, 999)) in r[1]]
    assert set(shared[1:]) <= found and shared[0] not in found
    assert not found & set(range(12, 60))
    cut = {r["doc_id"]: r["text"] for r in repeats.cut_repeats(docs.where("doc_id >= 72"), repeats.find_repeats(docs)).collect()}
    assert len(cut[shared[1]]) < len(made[shared[1]][1]) - 250
    assert cut[shared[1]].startswith(" ".join(words(40, 501))[:150])
    assert repeats.find_repeats(empty).count() == 0


def test_repeats_of_rows_that_occur_twice(spark):
    shared = " ".join(words(60, 1))
    texts = [f"{' '.join(words(30, 10 + i))} {shared} {' '.join(words(30, 20 + i))}" for i in range(3)]
    once = [(i, t) for i, t in enumerate(texts)]
    # The second one again, and its id once more with another text.
    twice = [*once, once[1], (1, " ".join(words(90, 5)))]
    found = [sorted(map(tuple, repeats.find_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect())) for rows in (once, twice)]
    assert found[0] == found[1] and [r[0] for r in found[0]] == [1, 2]


def test_secrets_match_patterns(spark, empty):
    # Invented credentials.
    key = "9fQz3LkX0vTb7RmW2yHc5NpJ8sDgE4uA"
    texts = ["password = 'hunter22' and Token:abc", f"é AKIA{'Q7' * 9} x", "0123456789abcdef" * 2 + "Z", None, "", "token:token:abcdef", f"see {key} there", "donaudampfschifffahrtsgesellschaft"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in secrets.scan_secrets(table).collect()}
    assert got[0]["spans"] == "assign:0:20"
    assert got[1]["spans"] == "access:2:24"
    assert got[2]["spans"] == "hex:0:32"
    assert [got[i]["spans"] for i in (3, 4, 5, 7)] == [""] * 4
    assert got[6]["spans"] == "random:4:36" and got[6]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert secrets.scan_secrets(empty).count() == 0


def test_keys_in_one_case_are_found_among_long_words(spark):
    # Invented keys in base32 and upper-case hex, among made-up paths.
    draw = random.Random(8)
    keys = ["".join(draw.choices(letters, k=32)) for letters in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEF") for _ in range(20)]
    paths = ["/".join(words(6, i, "etaoinshrdlu")) + "/page2" for i in range(2_000)]
    table = spark.createDataFrame(list(enumerate(keys + paths)), "doc_id long, text string")
    found = {r["doc_id"] for r in secrets.scan_secrets(table).where("n_random > 0").collect()}
    assert len(found & set(range(20))) >= 18 and len(found & set(range(20, 40))) >= 18
    assert len(found) <= 42


def test_fingerprints_of_edited_texts(docs, made, empty):
    got = fingerprints.fingerprint_documents(docs).collect()
    assert len(got) == len(made)
    order = sorted((r for r in made if r[0] not in (5, None)), key=lambda r: r[0])
    by_id = {r["doc_id"]: r for r in got}
    for here, there in zip(order, order[1:]):
        if here[0] + 1 == there[0]:
            text, following = here[1] or "", there[1] or ""
            edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
            row = by_id[here[0]]
            assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
            assert row["common_start"] >= len(text) - len(text) // 4
    assert by_id[3]["fingerprint"] == by_id[76]["fingerprint"]
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_common_extension():
    a, b = fingerprints.PrefixHash("xxhello world"), fingerprints.PrefixHash("hello word")
    assert a.common_extension(b, 2, 0) == 9
    assert a.span(2, 7) == b.span(0, 5) != b.span(1, 6)


def test_url_rules(spark):
    urls = ["https://A.Example.NET/en/x?q", "http://example.net", "http://net/", "x.example.com/de/", None, "ftp://my.org/fr/#a", "http://spam-a.io/", "http://notexample.net/en/", "http://x.net/EN/", "http://b.org/casino/1"]
    table = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(table).collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[1] == ("example.net", "", None, "allow")
    assert got[2][2:] == ("net/", "block")
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[5] == ("my.org", "/fr/", "org/fr/", "allow")
    assert got[6][2:] == got[9][2:] == (None, "block")
    assert got[7][2:] == got[8][2:] == ("net/", "block")
    assert url_rules.judge_urls(table).count() == len(urls) + 1


def test_mixture_meets_its_targets(docs, made, empty):
    got = mixing.mix_sources(docs, group_rows=8).collect()
    assert len(got) == len(made)
    by_target = collections.defaultdict(list)
    for r in got:
        assert r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
        by_target[r["target"]].append(r)
    for target, own in by_target.items():
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own)
    key = lambda rows: sorted((str(r["doc_id"]), r["taken"]) for r in rows)
    assert key(mixing.mix_sources(docs.repartition(5), group_rows=8).collect()) == key(got)
    assert mixing.mix_sources(empty).count() == 0


def test_excess_is_shared_again():
    targets = mixing.source_targets({"a": 10, "b": 100, None: 100}, (3, 1, 2), 1.5, 2.0)
    assert targets["a"] == 20 and sum(targets.values()) == pytest.approx(315)
    assert targets[None] == pytest.approx(2 * targets["b"]) or targets[None] == 200


def test_shards_are_even_and_gapless(docs, made, empty):
    short = docs.where("doc_id is null or length(text) is null or length(text) < 5000")
    got = sharding.shard_documents(short, shards=4).collect()
    loads, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(loads.values()) - min(loads.values()) < 300
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in got if r["text_crc32"] == zlib.crc32(made[3][1].encode())}) == 1
    assert sharding.shard_documents(empty).count() == 0


def test_small_groups_stay_whole_beside_a_large_one(spark):
    groups = [[" ".join(words(20, 3000 + i))] * (2 + i % 5) for i in range(300)]
    texts = [t for g in groups for t in g]
    texts += [" ".join(words(20, 2999))] * 900 + [" ".join(words(20, 5000 + i)) for i in range(600)]
    got = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    loads, places = collections.Counter(), collections.defaultdict(set)
    for r in got:
        loads[r["shard"]] += r["size"]
        places[texts[r["doc_id"]]].add(r["shard"])
    assert len(got) == len(texts) and max(loads.values()) - min(loads.values()) < 300
    assert [len(places[g[0]]) for g in groups] == [1] * 300


def test_languages_on_held_out_and_mixed_texts(spark, empty):
    one, other = (lambda n, s: " ".join(words(n, s, "abcdefgh")), lambda n, s: " ".join(words(n, s, "mnopqrstü")))
    table = [("aa", one(60, i)) for i in range(20)] + [("bb", other(60, 100 + i)) for i in range(20)] + [(None, "x"), ("aa", None)]
    model = language.fit_languages(spark.createDataFrame(table, "lang string, text string"))
    tests = [one(30, 900), other(30, 901), f"{one(40, 902)} {other(20, 903)}", None, "", "12 !?", "дом"]
    found = {r["id"]: r for r in language.identify_languages(spark.createDataFrame(list(enumerate(tests)), "id long, text string"), model).collect()}
    assert [found[i]["lang"] for i in range(6)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert found[6]["lang"] in ("aa", "bb") and all(0 <= r["score"] <= 1 for r in found.values())
    spans = found[2]["spans"]
    assert [s["lang"] for s in spans] == ["aa", "bb"] and spans[1]["start"] == len(one(40, 902)) + 1
    nothing = language.fit_languages(empty.select("lang", "text"))
    assert language.identify_languages(spark.createDataFrame([("a b",)], "text string"), nothing).first()["lang"] == "und"


def test_texts_in_several_languages_are_kept(spark):
    letters = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx"}
    table = [(lang, " ".join(words(60, i, own))) for lang, own in letters.items() for i in range(20)]
    tests = [" ".join(" ".join(words(40, 900, own)) for own in letters.values()), "12 34 !?", "1234567890 " * 9 + "abc", None]
    labelled = spark.createDataFrame(table + [(None, t) for t in tests], "lang string, text string")
    kept = [r["text"] for r in corpus_pipeline.keep_known_languages(spark, labelled, "").where("lang is null").collect()]
    assert kept == tests[:1]
    unlabelled = labelled.where("lang is null")
    assert {r["text"] for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()} == {tests[0], tests[2]}


def test_benchmark_passages(spark, docs, empty):
    items = [" ".join(words(30, 4000 + i)) for i in range(5)]
    changed = items[1].split()
    changed[-1] = "other"
    texts = [f"{' '.join(words(30, 1))} {items[0].upper()} {' '.join(words(9, 2))}", " ".join(changed), items[2][: len(items[2]) // 2], None, "", items[3]]
    table = spark.createDataFrame([*enumerate(texts), (5, items[3])], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontaminate.find_benchmark_passages(table, benchmark).collect()}
    assert found.keys() == {(0, 0), (1, 1), (5, 3)}
    assert found[0, 0]["start"] == 30 and found[0, 0]["similarity"] == 1.0 and 0.9 < found[1, 1]["similarity"] < 1
    assert decontaminate.find_benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_benchmark_passages(empty, benchmark).count() == 0


def test_benchmark_passages_that_repeat_a_run(spark):
    # Made-up questions of one template: each holds the same words twice.
    asked = "which of these words is"
    items = [f"{asked} {' '.join(words(4 + i, 50 + i))} {asked} {' '.join(words(16 - i, 70 + i))}" for i in range(12)]
    table = spark.createDataFrame([(i, f"{t} {' '.join(words(20, 90 + i))}") for i, t in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_benchmark_passages(table, benchmark).where("similarity = 1 and start = 0").collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(12)]


def test_benchmark_passages_with_a_changed_end(spark):
    items = [words(30, 7000 + i) for i in range(95, 105)]
    texts = [" ".join(w[:-3] + words(3, 8095 + i)) for i, w in enumerate(items)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_benchmark_passages(table, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(10)]


def test_language_model_beats_word_counts(spark, empty):
    draw = random.Random(3)
    texts = [" ".join(f"{'ab'[(i + j) % 2]}{draw.choice('xyz')}{draw.randint(0, 9)}" for j in range(80)) for i in range(120)] + [None, ""]
    table = spark.createDataFrame([(i, t, i % 7 == 2) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    got = maxent.score_documents(table, frequent_words=20).collect()
    counts = collections.Counter()
    for i, t in enumerate(texts):
        if i % 7 != 2:
            counts.update([*(t or "").split(), None])
    total = sum(counts.values())
    for r in got:
        tokens = [*(texts[r["doc_id"]] or "").split(), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        from math import log10

        assert r["base_score"] == pytest.approx(sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens))
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert maxent.score_documents(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_language_model_learns_from_every_text(spark):
    # Made-up texts: each of the longer ones has a word of its own that tells the next word, and has a held-out twin.
    pairs = [" ".join([f"c{i}", "ab"[i % 2] * 2] * 200) for i in range(40)]
    table = [(i, t, held) for held in (False, True) for i, t in enumerate(pairs)] + [(100 + i, f"x{i % 50}", False) for i in range(60_000)]
    got = maxent.score_documents(spark.createDataFrame(table, "doc_id long, text string, held_out boolean")).where("held_out").collect()
    gains = [(r["score"] - r["base_score"]) / r["n_tokens"] for r in got]
    assert len(gains) == 40 and min(gains) > 0.5
    assert maxent.table_rows(10_000_000) > 9 * maxent.table_rows(1_000_000)


def test_attach_repeats_and_drops(docs, made):
    decisions = docs.select(rows.row_key().alias("row"), F.lit(1).alias("n")).where("row is not null").distinct()
    assert rows.attach(docs, decisions.unionByName(decisions)).count() == 2 * decisions.count()
