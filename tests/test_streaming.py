"""Streaming jobs: stopping and restarting gives the batch result, each line once."""

from __future__ import annotations

import datetime as dt
import os

from brickyard.plans import silver
from brickyard.sources.schemas import BRONZE_SCHEMAS
from brickyard.streaming import customers, sales
from brickyard.sources.tables import read_raw
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(spark, table, folder, parts):
    """Write a raw table as ``parts`` groups of files: the first group now, the rest later."""
    raw = read_raw(spark, data_dir("sf0.001"), table)
    pieces = raw.randomSplit([1.0] * parts, seed=4)
    return pieces


def test_monthly_sales_restart_is_exactly_once(spark, scratch):
    pieces = _split(spark, "crm_sales_details", scratch, 3)
    src, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    pieces[0].write.mode("append").parquet(src)
    sales.stream_monthly_sales(spark, src, out, ckpt)
    for p in pieces[1:]:
        p.write.mode("append").parquet(src)
        sales.stream_monthly_sales(spark, src, out, ckpt)
    # Running again with nothing new changes nothing.
    sales.stream_monthly_sales(spark, src, out, ckpt)
    expected = sales.monthly_sales_totals(read_raw(spark, data_dir("sf0.001"), "crm_sales_details"))
    assert _rows(sales.latest_epoch(spark, out)) == _rows(expected)


def test_quality_counts_and_silver_append(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.001"), "crm_sales_details")
    src = os.path.join(scratch, "in")
    raw.write.option("maxRecordsPerFile", 2000).parquet(src)
    sales.stream_sales_quality_counts(spark, src, os.path.join(scratch, "q"), os.path.join(scratch, "qc"))
    got = dict(_rows(sales.latest_epoch(spark, os.path.join(scratch, "q"))))
    assert got == dict(_rows(sales.quality_counts(raw)))
    sales.stream_silver_sales(spark, src, os.path.join(scratch, "s"), os.path.join(scratch, "sc"))
    sales.stream_silver_sales(spark, src, os.path.join(scratch, "s"), os.path.join(scratch, "sc"))
    stored = spark.read.parquet(os.path.join(scratch, "s")).drop("dwhCreateDate")
    assert _rows(stored) == _rows(silver.clean_sales_columns(raw))


def test_customer_upsert_replay_is_harmless(spark, scratch):
    pieces = _split(spark, "crm_cust_info", scratch, 3)
    src, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    for p in pieces:
        p.write.mode("append").parquet(src)
        customers.upsert_silver_customers(spark, src, out, ckpt)
    # Replaying the first piece as a new file changes nothing.
    pieces[0].write.mode("append").parquet(src)
    customers.upsert_silver_customers(spark, src, out, ckpt)
    ts = dt.datetime(2025, 1, 1)
    got = customers.current_silver_customers(spark, out, ts)
    expected = silver.silver_customers(read_raw(spark, data_dir("sf0.001"), "crm_cust_info"), ts)
    assert _rows(got) == _rows(expected)


def test_customer_upsert_writes_only_touched_buckets(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    day = dt.date(2024, 1, 1)

    def arrive(rows, **kw):
        records = [(i, f"CX{i}", name, "Lee", "S", "F", created) for i, name, created in rows]
        spark.createDataFrame(records, BRONZE_SCHEMAS["crm_cust_info"]).coalesce(1).write.mode("append").parquet(src)
        customers.upsert_silver_customers(spark, src, out, ckpt, **kw)
        return customers.bucket_versions(spark, out)

    first = arrive([(i, "old", day) for i in [*range(100), None]], buckets=8)
    assert len(first) == 8
    # One customer is renamed, one gets an older record; the number of buckets stays.
    second = arrive([(7, "new", dt.date(2024, 2, 1))], buckets=5)
    third = arrive([(7, "late", day)])
    assert len(set(second.values()) - set(first.values())) == len(set(third.values()) - set(second.values())) == 1
    rows = customers.current_silver_customers(spark, out, dt.datetime(2025, 1, 1)).collect()
    assert len(rows) == 101 and {r["cstId"] for r in rows if r["cstFirstName"] != "old"} == {7}
    assert [r["cstFirstName"] for r in rows if r["cstId"] == 7] == ["new"]


def test_fact_stream_equals_batch_fact_and_replays_cleanly(spark, scratch):
    from brickyard.queries.common import star

    folder = data_dir("sf0.001")
    s = star(spark, folder, prepare=True)
    raw = read_raw(spark, folder, "crm_sales_details")
    src, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    raw.write.option("maxRecordsPerFile", 3000).parquet(src)
    sales.stream_fact_sales(spark, src, s.dim_products, s.dim_customer, out, ckpt)
    sales.stream_fact_sales(spark, src, s.dim_products, s.dim_customer, out, ckpt)
    got = sales.fact_table(spark, out)
    assert got.columns == s.fact_sales.columns
    assert _rows(got) == _rows(s.fact_sales)
    # The same batch with the narrowing joins forced to shuffle gives the same rows.
    lines = silver.clean_sales_columns(raw)
    assert _rows(sales.fact_batch(lines, s.dim_products, s.dim_customer, max_broadcast_rows=0)) == _rows(s.fact_sales)


def test_an_unreadable_listing_is_not_an_empty_table(spark, scratch, monkeypatch):
    import pytest
    from pyspark.errors import AnalysisException
    from pyspark.sql.readwriter import DataFrameReader

    assert sales.epoch_numbers(spark, os.path.join(scratch, "missing")) == []

    def refuse(self, *paths, **options):
        raise AnalysisException("access denied")

    monkeypatch.setattr(DataFrameReader, "parquet", refuse)
    with pytest.raises(AnalysisException):
        sales.epoch_numbers(spark, scratch)
