"""Queries through the paths taken at scale: no broadcast, shuffled lookups, many ranges.

Broadcasts are turned off, so lookups shuffle, and surrogate keys and ranks are numbered
over many ranges.  Results must still equal the SQL statements.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brickyard.operators import joins
from brickyard.plans import reports as report_plans
from tests.compare import diff


@pytest.fixture
def scale_paths(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_frequent_and_missing_keys_are_dealt_over_tasks(spark, scale_paths):
    # Half of these made-up lines have one key, a quarter none; the lookup holds that key twice.
    lines = spark.range(8000).selectExpr("id", "case when id % 4 < 2 then 7 when id % 4 = 2 then id end as k")
    names = spark.createDataFrame([(7, "a"), (7, "b"), (2, "c"), (None, "d")], "dk long, name string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = joins.left_lookup(lines, names, "k", "dk", right_rows=4, keys_from=lines)
        assert found.columns == ["id", "k", "name"]
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    expected = [(i, n) for i in range(8000) for n in (("a", "b") if i % 4 < 2 else ("c",) if i == 2 else (None,))]
    assert sorted(((r["id"], r["name"]) for r in rows), key=str) == sorted(expected, key=str)
    for wanted in (7, None):
        assert len({r["task"] for r in rows if r["k"] == wanted}) == 4


@pytest.mark.parametrize("key,dates", [("productKey", False), ("customerKey", True)])
def test_orders_are_counted_after_lines_are_dealt_out(spark, key, dates):
    # Made-up lines: two for each of 500 orders, 100 without an order number, and 10 without the key.
    numbered = "'SO' || id % 500"
    lines = spark.range(1110).selectExpr(
        f"case when id < 1000 then {numbered} when id >= 1100 then 'SO1' end as orderNumber", f"case when id < 1100 then id % 2 end as {key}",
        "date_add(date'2024-01-01', cast(id % 500 as int)) as orderDate", "cast(3 as int) as salesAmount", "case when id % 2 = 0 then 1 end as quantity",
    )
    found = report_plans.totals_per_key(lines, key, dates)
    ends = [(dt.date(2024, 1, 1) + dt.timedelta(a), dt.date(2024, 1, 1) + dt.timedelta(b)) for a, b in ((0, 498), (1, 499))]
    expected = [(0, 250, 1650, 550, *ends[0] * dates), (1, 250, 1650, None, *ends[1] * dates)]
    assert sorted(tuple(r) for r in found.collect()) == expected
    before_first_shuffle = _explain(found, "simple").rsplit("Exchange", 1)[1]
    assert "Range" in before_first_shuffle and "Aggregate" not in before_first_shuffle


def _explain(df, mode: str = "formatted") -> str:
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()
