"""Recommendations, demand forecasts and extract comparison, on made-up rows and held-out orders."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np

from brickyard.plans.analytics import forecast_product_demand
from brickyard.plans.extracts import compare_extracts


def test_forecast_uses_earlier_lines_only(spark):
    day = dt.date
    lines = [("P", day(2024, 1, 5), 31), ("P", day(2024, 2, 5), 29), ("P", day(2024, 3, 1), 900), ("Q", day(2024, 2, 1), None), ("R", None, 5), ("S", day(2024, 2, 1), -4), ("T", day(2024, 2, 1), 1)]
    sales = spark.createDataFrame(lines, "slsPrdKey string, slsOrderDt date, slsQuantity int")
    products = spark.createDataFrame([(p,) for p in "PPQRS"], "prdKey string")
    got = {(r[0], r[1]): round(r[2], 9) for r in forecast_product_demand(sales, products, day(2024, 3, 1), months=2).collect()}
    assert got == {(p, m): v for p, values in {"P": (31, 30), "Q": (0, 0), "S": (0, 0)}.items() for m, v in zip((day(2024, 3, 1), day(2024, 4, 1)), values)}


def test_compared_extracts_equal_brute_force(spark):
    draw = random.Random(5)
    line = lambda: (draw.choice(["a", "b", "c", "d", "e", None]), draw.choice([1, 2, None]))
    old, new = [line() for _ in range(12)] + [("gone", 1)], [line() for _ in range(12)] + [("new", None)] * 2
    expected = set()
    for key in {k for k, _ in old + new}:
        a, b = (Counter(x for x in side if x[0] == key) for side in (old, new))
        if a != b:
            sums = [sum(v) if (v := [n for _, n in side.elements() if n is not None]) else None for side in (a, b)]
            expected.add((key, "new" if not a else "changed" if b else "gone", (a - b).total(), (b - a).total(), *sums))
    schema = "slsOrdNum string, slsSales int"
    got = compare_extracts(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert {tuple(r) for r in got.collect()} == expected
