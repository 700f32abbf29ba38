"""Secrets in texts: known forms by pattern, unknown ones by their randomness.

Passwords after their name, access keys and long hex strings have patterns.
Other keys are found by a battery of tests on every long token.  Its encoding
(hex, base32 or base64) gives the alphabet that a random key draws from.  A
chi-squared test tells whether letters are as evenly used as chance has them,
a runs test whether cases and digits alternate as often, and a serial
correlation test rules out sequences such as the alphabet itself.  How unlike
an ordinary token of its encoding it is becomes a p-value, and the tokens
reported are limited to a share of false discoveries, for each encoding and for
short, medium and long tokens apart.

All steps are SQL functions; positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.operators.materialize import materialize

#: kind: pattern, group that has a least length, that length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = (*PATTERNS, "random")
TOKEN = r"[A-Za-z0-9+/_-]{20,}"

FALSE_SHARE = 0.01
BANDS = (32, 64)

# Ordinary tokens in hex, base32 and base64: the first are mostly decimal numbers, the others words of European languages.
# Two of their letters are equal with the first chance, three with the second.
_PAIRS, _TRIPLES = (0.1, 0.066, 0.066), (0.01, 0.0057, 0.0057)
# Chance that they go from one of lower case, upper case, digits and signs to another; hex and base32 have one case and no signs.
_TURNS = (0.05, 0.05, 0.15)
# Standard deviations by which a random token may miss what chance expects.
_LIMIT = 3.5

_HEX, _BASE32 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as ``struct<start, stop, value>``, ``value`` being the group."""
    between = F.split(text, pattern, -1)
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    steps = F.zip_with(
        F.slice(between, 1, F.size(whole)),
        F.arrays_zip(whole.alias("whole"), value.alias("value")),
        lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["whole"]).alias("size"), m["value"].alias("value")),
    )
    none = F.array().cast("array<struct<start:int,stop:int,value:string>>")

    def step(done: Column, m: Column) -> Column:
        start = done["at"] + m["gap"]
        match = F.struct(start.alias("start"), (start + m["size"]).alias("stop"), m["value"].alias("value"))
        return F.struct((start + m["size"]).alias("at"), F.concat(done["found"], F.array(match)).alias("found"))

    listed = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])
    return F.when(F.rlike(text, F.lit(pattern)), listed).otherwise(none)


def _by_encoding(token: Column, values: Sequence) -> Column:
    """The first value for hex, the second for base32 and the last for base64."""
    is_hex, is_base32 = F.rlike(F.lower(token), F.lit("^[0-9a-f]+$")), F.rlike(token, F.lit("^[A-Z2-7]+$"))
    return F.when(is_hex, F.lit(values[0])).when(is_base32, F.lit(values[1])).otherwise(F.lit(values[2]))


def _random_p(token: Column) -> Column:
    """Bound on the chance that an ordinary token of its encoding looks as random as ``token``; 1 if it isn't random."""
    alphabet = _by_encoding(token, (_HEX, _BASE32, _BASE64))
    pair, triple, turn = (_by_encoding(token, x) for x in (_PAIRS, _TRIPLES, _TURNS))
    k, n = F.length(alphabet).cast("double"), F.length(token).cast("double")
    letters = F.split(F.when(alphabet == _HEX, F.lower(token)).otherwise(F.translate(token, "-_", "+/")), "")

    def total(values: Column, of) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + of(x))

    squares = total(F.array_distinct(letters), lambda c: F.pow(n - F.size(F.array_remove(letters, c)), F.lit(2.0)))
    uneven = k / n * squares - n
    even = (uneven - (k - 1)) / F.sqrt(2 * (k - 1))
    # The same statistic for an ordinary token of this length.
    expected = k * (1 + (n - 1) * pair) - n
    spread = k / n * F.sqrt(2 * n * (n - 1) * pair * (1 - pair) + 4 * n * (n - 1) * (n - 2) * (triple - pair * pair))
    unlike_word = (expected - uneven) / spread

    kinds = F.split(F.translate(token, _BASE64 + "-_", "A" * 26 + "a" * 26 + "0" * 10 + "++++"), "")
    ahead = lambda values: F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))
    here = lambda values: F.slice(values, 1, F.greatest(F.size(values) - 1, F.lit(0)))
    turns = total(F.zip_with(here(kinds), ahead(kinds), lambda a, b: (a != b).cast("double")), lambda x: x)
    alternating = (turns - (n - 1) * turn) / F.sqrt((n - 1) * turn * (1 - turn))

    codes = F.transform(letters, lambda c: (F.instr(alphabet, c) - (k + 1) / 2) / F.sqrt((k * k - 1) / 12))
    serial = total(F.zip_with(here(codes), ahead(codes), lambda a, b: a * b), lambda x: x) / F.sqrt(n - 1)

    z = (unlike_word + alternating) / F.sqrt(F.lit(2.0))
    random = (even <= _LIMIT) & (F.abs(serial) <= _LIMIT) & F.rlike(token, F.lit("[0-9]")) & F.rlike(token, F.lit("[A-Za-z]")) & (z > 0)
    return F.when(random, F.exp(-z * z / 2) / 2).otherwise(F.lit(1.0))


def _thresholds(tokens: DataFrame, share: float) -> dict[int, float]:
    """The highest p-value to report in each band of an encoding, by the Benjamini-Hochberg rule.

    P-values are counted by their order of magnitude to a hundredth, so the table is small at any number of tokens.
    """
    step = F.ceil(F.log10(F.greatest("p", F.lit(1e-300))) * 100)
    counted = tokens.groupBy("band", step.alias("step")).count()
    order = Window.partitionBy("band").orderBy("step")
    ranked = counted.select("band", "step", F.sum("count").over(order).alias("rank"), F.sum("count").over(Window.partitionBy("band")).alias("all"))
    passing = ranked.where(F.pow(F.lit(10.0), F.col("step") / 100) <= share * F.col("rank") / F.col("all"))
    return {r["band"]: 10 ** (r["top"] / 100) for r in passing.groupBy("band").agg(F.max("step").alias("top")).collect()}


def _written(spans: Column) -> Column:
    ordered = F.array_sort(spans)
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(ordered, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])))


def _at_least(size: int):
    return lambda match: F.length(match["value"]) >= size


def scan_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random`` for every document.

    ``spans`` lists ``kind:start:end`` of all secrets by start; ``base_sha256``
    is the checksum of the same list without the random tokens.  A null text is
    empty and has none.  Random tokens never overlap the others.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id",
        *[F.filter(find_all(text, p, group), _at_least(least)).alias(kind) for kind, (p, group, least) in PATTERNS.items()],
        find_all(text, TOKEN).alias("token"),
    )

    def kind_of(number: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["stop"].alias("stop")))

    base = F.concat(*[kind_of(i, F.col(k)) for i, k in enumerate(PATTERNS)])
    apart = F.filter("token", lambda t: ~F.exists("base", lambda b: (b["start"] < t["stop"]) & (t["start"] < b["stop"])))
    band = lambda t: reduce(lambda a, b: a + b, [(F.length(t["value"]) >= size).cast("int") for size in BANDS], _by_encoding(t["value"], [i * (len(BANDS) + 1) for i in range(3)]))
    tested = F.transform(apart, lambda t: F.struct(t["start"].alias("start"), t["stop"].alias("stop"), band(t).alias("band"), _random_p(t["value"]).alias("p")))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS]
    rows = materialize(found.withColumn("base", base).select("doc_id", *counts, "base", tested.alias("token"))).df
    limits = _thresholds(rows.select(F.inline("token")), false_share)
    limit = F.array(*[F.lit(limits.get(b, -1.0)) for b in range(3 * (len(BANDS) + 1))])
    random = kind_of(len(PATTERNS), F.filter("token", lambda t: t["p"] <= F.element_at(limit, t["band"] + 1)))
    return rows.select(
        "doc_id", *[f"n_{k}" for k in PATTERNS], F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.concat("base", random)).alias("spans"), F.size(random).cast("long").alias("n_random"),
    )
