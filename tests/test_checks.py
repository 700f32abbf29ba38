"""Checks that report nothing on a correct load, shown to report injected faults."""

from __future__ import annotations

import datetime as dt

from brickyard.plans import checks


def test_product_cost_check_fails_negatives_and_nulls_only(spark):
    df = spark.createDataFrame([(0,), (-1,), (None,), (5,)], "prdCost int")
    got = sorted(checks.check_product_cost(df).collect(), key=lambda r: (r[0] is not None, r[0]))
    assert [r[0] for r in got] == [None, -1]


def test_value_lengths_counts_code_points(spark):
    # Made-up names: 50 and 51 characters, one with accented letters.
    ok, long, accented = "a" * 50, "b" * 51, "é" * 51
    df = spark.createDataFrame([(ok,), (long,), (accented,), (None,)], "cstFirstName string")
    rows = checks.check_value_lengths({"crm_cust_info": df}, 50).collect()
    assert [tuple(r) for r in rows] == [("crm_cust_info", "cstFirstName", 2, 51)]


def test_birth_date_range_and_sales_date_order(spark):
    as_of = dt.date(2025, 1, 1)
    births = spark.createDataFrame(
        [(dt.date(1923, 12, 31),), (dt.date(1924, 1, 1),), (dt.date(2025, 1, 2),), (None,), (dt.date(1923, 12, 31),)],
        "bDate date",
    )
    assert sorted(r[0] for r in checks.check_birth_date_range(births, as_of).collect()) == [dt.date(1923, 12, 31), dt.date(2025, 1, 2)]
    lines = spark.createDataFrame(
        [("SO1", "P", 1, 20240105, 20240104, 20240110, 1, 1, 1),
         ("SO2", "P", 1, 20240105, 20240106, 0, 1, 1, 1),
         ("SO3", "P", 1, None, 20240101, 20240101, 1, 1, 1),
         ("SO4", "P", 1, 20240105, 20240106, 20240110, 1, 1, 1)],
        "slsOrdNum string, slsPrdKey string, slsCustId long, slsOrderDt int, slsShipDt int, slsDueDt int, "
        "slsSales int, slsQuantity int, slsPrice int",
    )
    assert sorted(r["slsOrdNum"] for r in checks.check_sales_date_order(lines).collect()) == ["SO1", "SO2"]


def test_only_lines_with_a_repeated_hash_are_compared_in_full(spark, capsys):
    schema = "slsOrdNum string, slsPrdKey string, slsCustId int, slsOrderDt int, slsShipDt int, slsDueDt int, slsSales int, slsQuantity int, slsPrice int"
    twice, missing = ("A", "P", 1, 2, 3, 4, 5, 6, 7), (None,) * 9
    # The last two lines differ, but share a hash, because it leaves out NULLs.
    other = [("A", "P", 1, 2, 3, 4, 5, 6, 8), ("B", "P", 9, None, 3, 4, 5, 6, 7), ("B", "P", None, 9, 3, 4, 5, 6, 7)]
    found = checks.duplicate_sales_lines(spark.createDataFrame([twice, missing, *other, missing, twice, missing], schema))
    assert sorted((tuple(r) for r in found.collect()), key=str) == [(*twice, 2), (*missing, 3)]
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out
