"""Reports on made-up rows that the sample tables don't hold: one huge order, one customer with most lines."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from brickyard.plans import reports


def test_pairs_of_one_huge_order_equal_brute_force(spark):
    draw = random.Random(2)
    products = [f"P{i}" for i in range(40)]
    lines = [("huge", p) for p in products] * 2
    lines += [(f"o{draw.randint(0, 30)}", draw.choice([*products[:9], "p1", "P1 ", None])) for _ in range(200)] + [(None, "P1"), (None, "P2")]
    orders = defaultdict(set)
    for order, product in lines:
        if order and product in products:
            orders[order].add(product)
    single = Counter(p for o in orders.values() for p in o)
    pairs = Counter(pair for o in orders.values() for pair in combinations(sorted(o), 2))
    expected = {(a, b, n, single[a], single[b], float(n) * len(orders) / (float(single[a]) * single[b])) for (a, b), n in pairs.items()}
    sales = spark.createDataFrame(lines, "slsOrdNum string, slsPrdKey string").repartition(3)
    known = spark.createDataFrame([(p,) for p in [*products, "P1", None]], "prdKey string")
    for block in (3, 64):
        assert {tuple(r) for r in reports.products_bought_together(sales, known, block).collect()} == expected


def test_lapsed_customers_equal_brute_force(spark):
    draw, start = random.Random(3), dt.date(2024, 1, 1)
    lines = [(7, start + dt.timedelta(draw.randint(0, 200))) for _ in range(3_000)]
    lines += [(draw.randint(1, 60), start + dt.timedelta(draw.randint(0, 300))) for _ in range(200)]
    lines += [(None, start + dt.timedelta(310)), (99, start), (98, None), (97, start), (97, start)]
    last = max(d for _, d in lines if d)
    days = defaultdict(set)
    for c, d in lines:
        if c and d:
            days[c].add(d)
    expected = set()
    for c, own in days.items():
        ordered = sorted(own)
        gaps = [(b - a).days for a, b in zip(ordered, ordered[1:])]
        if gaps and (last - ordered[-1]).days > max(gaps):
            expected.add((c, len(own), max(gaps), ordered[-1], (last - ordered[-1]).days))
    got = reports.lapsed_customers(spark.createDataFrame(lines, "slsCustId long, slsOrderDt date").repartition(4))
    assert {tuple(r) for r in got.collect()} == expected and expected


def test_share_of_no_sales_is_null(spark):
    sales = spark.createDataFrame([("A", 1, 0)], "slsPrdKey string, slsCustId long, slsSales int")
    products = spark.createDataFrame([("A", "Bikes")], "productNumber string, category string")
    customers = spark.createDataFrame([(1,)], "customerId long")
    assert [tuple(r) for r in reports.category_share(sales, products, customers).collect()] == [("Bikes", 0, None)]
