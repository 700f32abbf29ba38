"""Loads: CSV round trip, all-or-nothing publication, reruns, one-table reloads and header checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from brickyard.plans import loads
from brickyard.sources.csv import read_source_csv, source_path, write_source_csv
from brickyard.sources.schemas import LOAD_ORDER
from brickyard.sources.tables import read_raw
from tests.conftest import data_dir

AS_OF = dt.date(2025, 6, 30)
LOAD_TS = dt.datetime(2025, 6, 30, 12, 0)


def _extracts(spark, folder, sf="sf0.001"):
    for t in LOAD_ORDER:
        write_source_csv(read_raw(spark, data_dir(sf), t), source_path(folder, t), t)
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_blanks_spaces_quotes_and_nulls(spark, scratch):
    rows = [("CX1", "", None), ("CX2", " padded ", 'say "hi", ok'), (None, "\ttab", "x")]
    df = spark.createDataFrame(rows, "cId string, bDate_text string, gen string").select(
        "cId", F.lit(None).cast("date").alias("bDate"), F.concat_ws("|", "bDate_text", "gen").alias("gen")
    )
    df = df.union(spark.createDataFrame([("CX3", dt.date(1990, 5, 17), "")], "cId string, bDate date, gen string"))
    path = source_path(scratch, "erp_cust_az12")
    write_source_csv(df, path, "erp_cust_az12")
    back = read_source_csv(spark, path, "erp_cust_az12")
    assert _rows(back) == _rows(df)


def test_product_dates_are_day_first(spark, scratch):
    path = os.path.join(scratch, "prd.csv")
    with open(path, "w") as f:
        f.write("prdId,prdKey,prdNm,prdCost,prdLine,prdStartDt,prdEndDt\r\n1,CO-RF-FR-R92B-58,HL Frame ,,R ,01-07-2003,\r\n")
    row = read_source_csv(spark, path, "crm_prd_info").collect()[0]
    assert row["prdStartDt"] == dt.datetime(2003, 7, 1) and row["prdCost"] is None and row["prdLine"] == "R "


def test_unconvertible_field_fails_the_read(spark, scratch):
    path = os.path.join(scratch, "cust.csv")
    # A create date that is no date, made up for this test.
    with open(path, "w") as f:
        f.write("cstId,cstKey,cstFirstName,cstLastName,cstMaritalStatus,cstGndr,cstCreateDate\n1,CX1,A,B,S,F,not-a-date\n")
    with pytest.raises(Exception):
        read_source_csv(spark, path, "crm_cust_info").collect()


def test_header_check_and_reconcile(spark, scratch):
    extracts = _extracts(spark, os.path.join(scratch, "src"))
    assert loads.check_source_header(spark, extracts).count() == 0
    root = os.path.join(scratch, "wh")
    loads.load_bronze(spark, extracts, root)
    rec = loads.reconcile_bronze_counts(spark, extracts, root).collect()
    assert all(r["difference"] == 0 and r["sourceRows"] == r["loadedRows"] for r in rec)
    renamed = os.path.join(scratch, "renamed")
    raw = read_raw(spark, data_dir("sf0.001"), "erp_loc_a101").withColumnRenamed("cntry", "country").withColumn("x", F.lit(1))
    for t in LOAD_ORDER:
        df = raw if t == "erp_loc_a101" else read_raw(spark, data_dir("sf0.001"), t)
        write_source_csv(df, source_path(renamed, t), t)
    got = _rows(loads.check_source_header(spark, renamed))
    assert got == [("erp_loc_a101", 2, "cntry", "country"), ("erp_loc_a101", 3, None, "x")]


def test_init_layers_creates_typed_empty_tables_and_reset_keeps_files(spark, scratch):
    root = os.path.join(scratch, "wh")
    wh = loads.init_layers(spark, root)
    customers = wh.table("silver", "crmCustInfo")
    assert customers.count() == 0 and "dwhCreateDate" in customers.columns
    assert wh.table("bronze", "crmSalesDetails").schema == loads.bronze_schemas()["crmSalesDetails"]
    extracts = _extracts(spark, os.path.join(scratch, "src"))
    loads.load_bronze(spark, extracts, root)
    old_batch = wh.current_batches("bronze")["crmCustInfo"]
    assert wh.table("bronze", "crmCustInfo").count() > 0
    loads.init_layers(spark, root, reset=True)
    assert wh.table("bronze", "crmCustInfo").count() == 0
    assert os.path.isdir(wh.batch_path("bronze", "crmCustInfo", old_batch))


def test_line_count_ignores_headers_blank_trailing_line_and_crlf(spark, scratch):
    from brickyard.sources.csv import data_line_count, header_fields

    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-a.csv"), "w", newline="") as f:
        f.write('id,"cat",subCat,maintenance\r\nA_B,x,y,Yes\r\nA_C,x,y,No\r\n\r\n')
    with open(os.path.join(folder, "part-b.csv"), "w", newline="") as f:
        f.write("id,cat,subCat,maintenance\nA_D,x,y,Yes")
    assert data_line_count(spark, folder) == 3
    fields = {r["file"]: r["fields"] for r in header_fields(spark, folder).collect()}
    assert fields == {"part-a.csv": ["id", "cat", "subCat", "maintenance"], "part-b.csv": ["id", "cat", "subCat", "maintenance"]}


def _without_load_date(df):
    return _rows(df.drop("dwhCreateDate"))


def test_line_breaks_within_quoted_fields(spark, scratch):
    from brickyard.sources.csv import data_line_count

    path = os.path.join(scratch, "cat.csv")
    with open(path, "w") as f:
        f.write('id,cat,subCat,maintenance\nA_B,"two\nlines, ""quoted""",x,Yes\nA_C,y,,No\n')
    assert _rows(read_source_csv(spark, path, "erp_px_cat_g1v2")) == [("A_B", 'two\nlines, "quoted"', "x", "Yes"), ("A_C", "y", None, "No")]
    assert data_line_count(spark, path) == 2
