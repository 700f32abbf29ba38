"""Cleansing rules on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from brickyard.functions import rules as R
from brickyard.operators.materialize import materialize
from brickyard.plans.checks import check_impossible_dates
from brickyard.sources.schemas import BRONZE_SCHEMAS
from brickyard.streaming.sales import rule_violations

# (sales, quantity, price) -> (repaired sales, repaired price, still inconsistent after repair)
SALES_REPAIR_CASES = [
    ((50, 2, 25), (50, 25, False)),
    ((None, 2, 25), (50, 25, False)),
    ((0, 2, 25), (50, 25, False)),
    ((-50, 2, 25), (50, 25, False)),
    ((40, 2, 25), (50, 25, False)),
    ((50, 2, None), (50, 25, False)),
    ((50, 2, -25), (50, 25, False)),
    ((40, 2, -25), (50, 20, True)),
    ((50, 2, 0), (0, 25, True)),
    ((7, 2, None), (7, 3, True)),
    ((-7, 2, None), (None, -3, True)),
    ((None, 2, -25), (50, None, True)),
    ((None, 2, None), (None, None, True)),
    ((50, 0, None), (50, None, True)),
    ((50, 0, 25), (0, 25, True)),
    ((50, None, 25), (50, 25, True)),
]


def test_sales_and_price_repair(spark):
    rows = [(i, *case) for i, (case, _) in enumerate(SALES_REPAIR_CASES)]
    df = spark.createDataFrame(rows, "i int, s int, q int, p int")
    out = df.select(
        "i",
        R.repaired_sales("s", "q", "p").alias("s2"),
        R.repaired_price("s", "q", "p").alias("p2"),
        "q",
    ).select("i", "s2", "p2", R.is_inconsistent_measures("s2", "q", "p2").alias("bad"))
    got = {r["i"]: (r["s2"], r["p2"], r["bad"]) for r in out.collect()}
    for i, (_, expected) in enumerate(SALES_REPAIR_CASES):
        assert got[i] == expected, (SALES_REPAIR_CASES[i], got[i])


@pytest.mark.parametrize(
    "mapping,values",
    [
        (R.MARITAL_STATUS_CODES, {" s ": "Single", "M": "Married", "Single": "n/a", "": "n/a", None: "n/a"}),
        (R.CRM_GENDER_CODES, {"f": "Female", "Female": "n/a", "\tF": "n/a"}),
        (R.PRODUCT_LINE_CODES, {"R ": "Road", "s": "other Sales", None: "n/a", "Z": "n/a"}),
        (R.ERP_GENDER_CODES, {" female ": "FEMALE", "m": "MALE", "x": "n/a", "": "n/a"}),
    ],
)
def test_decode_code(spark, mapping, values):
    df = spark.createDataFrame([(k,) for k in values], "v string")
    got = {r["v"]: r["d"] for r in df.select("v", R.decode_code("v", mapping).alias("d")).collect()}
    assert got == values


def test_standardize_country(spark):
    values = {" USA": "United States", "US": "United States", "DE": "Germany", "us": "us", " Peru ": "Peru",
              " ": "n/a", "": "n/a", None: "n/a", "Deutschland": "Deutschland"}
    df = spark.createDataFrame([(k,) for k in values], "v string")
    got = {r["v"]: r["d"] for r in df.select("v", R.standardize_country("v").alias("d")).collect()}
    assert got == values


def test_key_rules(spark):
    df = spark.createDataFrame([("AA-BB-X1-9",), ("AA-B",), (None,)], "k string")
    got = df.select(R.category_id("k").alias("c"), R.product_number("k").alias("n")).collect()
    assert [tuple(r) for r in got] == [("AA_BB", "X1-9"), ("AA_B", ""), (None, None)]
    ids = spark.createDataFrame([("NASCU1",), ("NASNAS1",), ("nasCU1",), ("NAS",), (None,)], "c string")
    assert [r[0] for r in ids.select(R.strip_prefix("c", "NAS")).collect()] == ["CU1", "NAS1", "nasCU1", "", None]
    dashed = spark.createDataFrame([("C-U-1",), ("CX--1",)], "c string")
    assert [r[0] for r in dashed.select(R.strip_separator("c", "-")).collect()] == ["CU1", "CX1"]


def test_parse_int_date(spark):
    cases = {20240229: dt.date(2024, 2, 29), 20230229: None, 0: None, 1234: None, 202401011: None, None: None,
             -2019011: None, 20231315: None, 20240431: None, 99991231: dt.date(9999, 12, 31), 10000101: dt.date(1000, 1, 1)}
    df = spark.createDataFrame([(k,) for k in cases], "x int")
    got = {r["x"]: r["d"] for r in df.select("x", R.parse_int_date("x").alias("d")).collect()}
    assert got == cases
    impossible = {r["x"] for r in df.where(R.is_impossible_int_date("x")).collect()}
    assert impossible == {20230229, -2019011, 20231315, 20240431}


def test_parse_int_date_strict_fails(spark):
    df = spark.createDataFrame([(20230229,)], "x int")
    with pytest.raises(Exception):
        df.select(R.parse_int_date("x", strict=True)).collect()


def test_parse_int_date_matches_text_parsing(spark):
    """The arithmetic parser agrees with Spark's text parser on many values."""
    df = spark.range(0, 400_000).select(
        (F.lit(19000000) + F.col("id") * 397 % 2_000_000_000 - 1_000_000_000).cast("int").alias("x")
    ).union(spark.range(0, 40_000).select((F.lit(19990101) + F.col("id") * 7).cast("int").alias("x")))
    text = F.col("x").cast("string")
    expected = F.when((F.col("x") != 0) & (F.length(text) == 8), F.try_to_date(text, "yyyyMMdd"))
    assert df.where(~F.equal_null(R.parse_int_date("x"), expected)).count() == 0


def test_null_after_and_gender_preference(spark):
    as_of = dt.date(2024, 5, 1)
    df = spark.createDataFrame([(as_of + dt.timedelta(days=1),), (as_of,), (dt.date(1910, 1, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(R.null_after("d", as_of)).collect()] == [None, as_of, dt.date(1910, 1, 1), None]
    pairs = spark.createDataFrame(
        [("Male", "FEMALE"), ("n/a", "FEMALE"), ("n/a", None), ("n/a", " Male "), ("n/a", "n/a"), ("Female", None)],
        "m string, f string",
    )
    got = [r[0] for r in pairs.select(R.prefer_master_gender("m", "f")).collect()]
    assert got == ["Male", "Female", "n/a", "Male", "n/a", "Female"]


def test_load_timestamp_does_not_depend_on_session_time_zone(spark):
    from brickyard.plans.silver import with_audit_timestamp

    stamp = dt.datetime(2025, 6, 30, 12, 34, 56)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = with_audit_timestamp(spark.range(1), stamp)
            assert df.collect()[0]["dwhCreateDate"] == stamp
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_dataframe_cleansing_operators(spark):
    from brickyard.operators import cleanse as C

    df = spark.createDataFrame(
        [(" Ann ", "AA-BB-X1", None, "NASCX1", "C-X-1", " USA", dt.date(2999, 1, 1), None)],
        "name string, key string, cost int, cid string, lid string, country string, born date, ended date",
    )
    out = C.trim_columns(df, ["name"])
    out = C.split_composite_key(out, "key", "cat")
    out = C.fill_defaults(out, {"cost": 0})
    out = C.strip_key_prefix(out, "cid", "NAS")
    out = C.strip_key_separator(out, "lid", "-")
    out = C.standardize_aliases(out, "country")
    out = C.null_future_dates(out, "born", dt.date(2025, 1, 1))
    out = C.current_versions(out, "ended")
    row = out.collect()[0]
    assert (row["name"], row["key"], row["cat"], row["cost"], row["cid"], row["lid"], row["country"], row["born"]) == (
        "Ann", "X1", "AA_BB", 0, "CX1", "CX1", "United States", None)
    assert len(out.columns) == 9


def test_date_checks_of_order_lines_compile_to_small_methods(spark, capsys):
    # The JVM never compiles a method of more than 8,000 bytes, and then runs it many times slower.
    lines = spark.range(1).select(*[F.lit(1).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMAS["crm_sales_details"].fields])
    lines = materialize(lines).df
    for df in (check_impossible_dates(lines), rule_violations(lines)):
        capsys.readouterr()
        df.explain(mode="codegen")
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert sizes and max(map(int, sizes)) < 8000


def test_is_int_date_knows_leap_days_and_month_ends(spark):
    real = [20240229, 20000229, 10000101, 99991231, 20230430, 20231231]
    unreal = [20230229, 19000229, 20230431, 20230230, 20231301, 20230100, 20230132, 20230001, 0, -2023010, 2023010, 202301011]
    df = spark.createDataFrame([(v,) for v in [*real, *unreal, None]], "x int")
    assert {r["x"] for r in df.where(R.is_int_date("x")).collect()} == set(real)
    assert {r["x"] for r in df.where(~R.is_int_date("x")).collect()} == set(unreal)
    assert {r["x"] for r in df.where(R.is_impossible_int_date("x")).collect()} == {v for v in unreal if len(str(v)) == 8}
