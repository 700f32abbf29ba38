"""Allowing and blocking urls by rules, found through each rule's rarest word.

A rule is a site and the start of a path, such as ``example.net/en/``; it fits
the site, its subdomains and all paths that begin so.  ``*`` stands for any
characters.  Testing every rule on every url would be a cross product, so each
rule is filed under the one of its literal words that the urls hold least
often.  A url's own words then fetch the few rules that can fit it, and only
those run as regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    rule: str
    verdict: str


#: Site rules; the longest that fits a url decides.
SITE_RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)

#: Patterns that decide where no site rule fits.
PATTERN_RULES = (
    Rule("spam-*", "block"),
    Rule("adult-*", "block"),
    Rule("ads-*", "block"),
    Rule("casino.*", "block"),
    Rule("*/casino/*", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def rule_regex(rule: str) -> str:
    """A regular expression over host and path, as Java and Python read it."""
    host, slash, path = rule.partition("/")
    site = "[^/]*".join(re.sub(r"([^A-Za-z0-9])", r"\\\1", part) for part in host.split("*"))
    rest = ".*".join(re.sub(r"([^A-Za-z0-9])", r"\\\1", part) for part in (slash + path).split("*"))
    return rf"(?s)^([^/]*\.)?{site}{rest}"


def rule_words(rule: str) -> list[str]:
    """Literal words that every fitting url holds whole: those that touch neither ``*`` nor an open end."""
    return re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", rule)


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    text = F.coalesce(F.col(url), F.lit(""))
    return F.translate(F.regexp_extract(text, _URL, 1), _UPPER, _LOWER), F.regexp_extract(text, _URL, 2)


def _filed_rules(spark: SparkSession, words: DataFrame, rules: Sequence[tuple[int, Rule]]) -> DataFrame:
    """The rules beside their rarest literal word; rules without one go under the empty word."""
    literal = sorted({w for _, r in rules for w in rule_words(r.rule)})
    known = spark.createDataFrame([(w,) for w in literal], "word string")
    counts = {r["word"]: r["count"] for r in words.join(F.broadcast(known), "word").groupBy("word").count().collect()}
    rows = [
        (min(rule_words(r.rule), key=lambda w: (counts.get(w, 0), w), default=""), rank, r.rule, r.verdict, rule_regex(r.rule))
        for rank, r in rules
    ]
    return spark.createDataFrame(rows, "word string, rank int, rule string, verdict string, regex string")


def judge_urls(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    site_rules: Sequence[Rule] = SITE_RULES,
    pattern_rules: Sequence[Rule] = PATTERN_RULES,
    otherwise: str = "allow",
) -> DataFrame:
    """``page_id, host, path, rule, verdict, pattern`` for every page.

    The longest fitting site rule decides (``rule``), else the longest fitting
    pattern (``pattern``), else ``otherwise``.  Urls that are null or lack
    ``://`` have an empty host and path, which no rule fits.  Repeated pages
    and urls each keep their row; equal sites and paths are judged once.  The
    rules are given as a list, so they are few enough to send everywhere.
    """
    host, path = host_and_path(url)
    seen = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    spark = pages.sparkSession
    sites = seen.select("host", "path").distinct().withColumn("site", F.concat("host", "path"))
    words = sites.select("*", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), F.split("site", "[^A-Za-z0-9]+")))).alias("word"))
    rules = [(1, r) for r in site_rules] + [(0, r) for r in pattern_rules]
    fitting = words.join(F.broadcast(_filed_rules(spark, words, rules)), "word").where(F.rlike("site", F.col("regex")))
    best = F.max(F.struct("rank", F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    judged = fitting.groupBy("host", "path").agg(best)
    return seen.join(judged, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.rank") == 1, F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
        F.when(F.col("best.rank") == 0, F.col("best.rule")).alias("pattern"),
    )
