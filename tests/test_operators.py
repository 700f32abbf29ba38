"""Generic operators against brute-force versions on small rows built here."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brickyard.operators.joins import left_lookup, not_in
from brickyard.operators.keys import dense_number, rank_desc_within
from brickyard.operators.versions import derive_end_dates, latest_per_key


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dense_number_matches_global_row_number(spark):
    rnd = random.Random(3)
    # A hot key (7) holds a third of the rows; NULL keys and repeated rows are included.
    rows = [(rnd.choice([7, 7, 7, None, 1, 2, 3, 4, 5, 6, 8, 9]), rnd.choice(["a", "b", None, "c"]), rnd.randint(0, 5))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "k int, s string, v int")
    numbered = dense_number(df, ["k", "s"], "n")
    w = Window.orderBy(F.col("k").asc_nulls_last(), F.col("s").asc_nulls_last(), F.col("v").asc_nulls_last())
    expected = df.select(F.row_number().over(w).cast("long").alias("n"), "k", "s", "v")
    assert _rows(numbered) == _rows(expected)


def test_rank_desc_within_matches_window_rank(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "x", "x", "y", None]), rnd.choice([None, 1, 2, 2, 3, 10, 10]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v long, id int")
    got = rank_desc_within(df, "g", "v", "r")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = df.withColumn("r", F.rank().over(w))
    assert _rows(got.select("id", "r")) == _rows(expected.select("id", "r"))


@pytest.mark.parametrize("known_rows", [None, 5, 10**12])
def test_lookup_keeps_misses_and_repeats_matches(spark, known_rows):
    rnd = random.Random(9)
    facts = [(i, rnd.choice([1, 1, 1, 1, 2, 3, None, 99])) for i in range(4000)]
    names = [(1, "one"), (2, "two"), (2, "two again"), (3, "three"), (None, "null")]
    dim = spark.createDataFrame(names, "dk int, name string")
    found = left_lookup(spark.createDataFrame(facts, "id int, k int"), dim, "k", "dk", right_rows=known_rows)
    expected = [(i, k, name) for i, k in facts for name in ([n for dk, n in names if dk == k and k is not None] or [None])]
    assert Counter(_rows(found)) == Counter(expected)


def test_not_in_follows_three_valued_logic(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")

    def keys(values):
        return spark.createDataFrame([(v,) for v in values], "k int")

    assert _rows(not_in(left, F.col("k"), keys([1]), "k")) == [(2,)]
    assert _rows(not_in(left, F.col("k"), keys([1, None]), "k")) == []
    assert _rows(not_in(left, F.col("k"), keys([]), "k")) == _rows(left)
    assert _rows(not_in(left, F.col("k"), keys([1, None]), "k", null_aware=False)) == [(2,)]


def test_latest_per_key_prefers_null_dates_and_keeps_one_null_id(spark):
    import datetime as dt

    rows = [
        (1, "a", dt.date(2024, 1, 1)), (1, "b", dt.date(2024, 2, 1)),
        (2, "c", dt.date(2024, 1, 1)), (2, "d", None),
        (None, "e", dt.date(2020, 1, 1)), (None, "f", dt.date(2021, 1, 1)), (None, "g", dt.date(2019, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id int, v string, d date")
    got = {r["id"]: r["v"] for r in latest_per_key(df, ["id"], "d").collect()}
    assert got == {1: "b", 2: "d", None: "f"}


def test_derive_end_dates(spark):
    import datetime as dt

    d = dt.datetime
    rows = [
        (1, "A", d(2023, 3, 1)), (2, "A", d(2024, 3, 1)),
        (3, "B", d(2023, 3, 1)), (4, "B", d(2023, 3, 1)),
        (5, "C", d(2023, 3, 1)), (6, "C", None),
    ]
    df = spark.createDataFrame(rows, "id int, k string, s timestamp_ntz")
    got = {r["id"]: r["e"] for r in derive_end_dates(df, ["k"], "s", ["id"], end="e").collect()}
    assert got == {1: dt.date(2024, 2, 29), 2: None, 3: dt.date(2023, 2, 28), 4: None, 5: None, 6: None}

def test_neighbor_values_match_lead_and_lag_across_ranges(spark):
    from brickyard.operators.versions import neighbor_values

    rnd = random.Random(12)
    # Key "hot" holds about a third of the rows, NULL keys another large share.
    rows = [(i, rnd.choice(["hot", "hot", None, "a", "b", "c"]), rnd.choice([None, 1, 2, 3, 4, 5, 6]), rnd.randint(0, 99))
            for i in range(1500)]
    df = spark.createDataFrame(rows, "id int, k string, s int, v int")
    got = neighbor_values(df, ["k"], ["s", "id"], ["v"])
    w = Window.partitionBy("k").orderBy(F.col("s").asc_nulls_last(), F.col("id").asc_nulls_last())
    expected = df.select("id", "k", "s", "v", F.lag("v").over(w).alias("_prev_v"), F.lead("v").over(w).alias("_next_v"))
    assert _rows(got) == _rows(expected)
