"""Silver layer: one cleansing transformation per raw extract.

Customers and products each shuffle once on their key (top-1 per id, and
version end dates per product key).  Sales, demographics, locations and
categories are map-only projections, so they run as single scan stages.
Each function also takes the load timestamp stamped into ``dwhCreateDate``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions import rules as R
from brickyard.operators.cleanse import (
    decode_codes,
    fill_defaults,
    null_future_dates,
    split_composite_key,
    standardize_aliases,
    strip_key_prefix,
    strip_key_separator,
    trim_columns,
)
from brickyard.operators.versions import derive_end_dates, latest_per_key, neighbor_values


CUSTOMER_COLUMNS = ["cstId", "cstKey", "cstFirstName", "cstLastName", "cstMaritalStatus", "cstGndr", "cstCreateDate"]
PRODUCT_COLUMNS = ["prdId", "catId", "prdKey", "prdNm", "prdCost", "prdLine", "prdStartDt", "prdEndDt"]


def with_audit_timestamp(df: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Stamp every row with the load's single timestamp."""
    return df.withColumn("dwhCreateDate", R.timestamp_ntz(load_ts))


def silver_customers(raw: DataFrame, load_ts: dt.datetime, drop_null_keys: bool = False) -> DataFrame:
    """The newest record per customer id, names trimmed, status and gender decoded.

    A NULL create date counts as the newest.  Ties are settled by the other
    raw columns so that reruns keep the same record.  ``cstKey`` is kept as
    is, since it is the join key to the ERP extracts.
    """
    latest = latest_per_key(raw, ["cstId"], "cstCreateDate", drop_null_keys=drop_null_keys)
    clean = trim_columns(latest, ["cstFirstName", "cstLastName"])
    clean = decode_codes(clean, "cstMaritalStatus", R.MARITAL_STATUS_CODES)
    clean = decode_codes(clean, "cstGndr", R.CRM_GENDER_CODES)
    return with_audit_timestamp(clean.select(*CUSTOMER_COLUMNS), load_ts)


def silver_products(raw: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Product versions with split keys, default costs, decoded lines and derived end dates.

    The source end date is unreliable and is discarded.  Each version ends the
    day before the next version of the same full source key starts.
    """
    dated = derive_end_dates(raw.drop("prdEndDt"), ["prdKey"], "prdStartDt", ["prdId"], end="prdEndDt")
    clean = split_composite_key(dated, "prdKey", "catId")
    clean = fill_defaults(clean, {"prdCost": 0})
    clean = decode_codes(clean, "prdLine", R.PRODUCT_LINE_CODES)
    clean = clean.withColumn("prdStartDt", F.col("prdStartDt").cast("date"))
    return with_audit_timestamp(clean.select(*PRODUCT_COLUMNS), load_ts)


def clean_sales_columns(raw: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Parsed dates and repaired sales and price, all computed from the raw values."""
    repaired = raw.select(
        "slsOrdNum",
        "slsPrdKey",
        "slsCustId",
        "slsOrderDt",
        "slsShipDt",
        "slsDueDt",
        R.repaired_sales("slsSales", "slsQuantity", "slsPrice").alias("slsSales"),
        "slsQuantity",
        R.repaired_price("slsSales", "slsQuantity", "slsPrice").alias("slsPrice"),
    )
    return R.parse_int_dates(repaired, ["slsOrderDt", "slsShipDt", "slsDueDt"], strict_dates)


def silver_sales(raw: DataFrame, load_ts: dt.datetime, strict_dates: bool = False) -> DataFrame:
    """Order lines with parsed dates and repaired measures; keys and quantity unchanged."""
    return with_audit_timestamp(clean_sales_columns(raw, strict_dates), load_ts)


def silver_demographics(raw: DataFrame, as_of: dt.date, load_ts: dt.datetime) -> DataFrame:
    """ERP demographics: ``NAS`` prefix removed, future birth dates cleared, gender decoded."""
    clean = strip_key_prefix(raw, "cId", "NAS")
    clean = null_future_dates(clean, "bDate", as_of)
    clean = decode_codes(clean, "gen", R.ERP_GENDER_CODES)
    return with_audit_timestamp(clean.select("cId", "bDate", "gen"), load_ts)


def silver_locations(raw: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """ERP locations: dashes removed from the id, country names standardized."""
    clean = standardize_aliases(strip_key_separator(raw, "cId", "-"), "cntry")
    return with_audit_timestamp(clean.select("cId", "cntry"), load_ts)


def silver_categories(raw: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Product categories copied unchanged."""
    return with_audit_timestamp(raw.select("id", "cat", "subCat", "maintenance"), load_ts)


def build_silver(raw: dict[str, DataFrame], as_of: dt.date, load_ts: dt.datetime) -> dict[str, DataFrame]:
    """All six silver tables, keyed by warehouse table name."""
    return {
        "crmCustInfo": silver_customers(raw["crm_cust_info"], load_ts),
        "crmPrdInfo": silver_products(raw["crm_prd_info"], load_ts),
        "crmSalesDetails": silver_sales(raw["crm_sales_details"], load_ts),
        "erpCustAz12": silver_demographics(raw["erp_cust_az12"], as_of, load_ts),
        "erpLocA101": silver_locations(raw["erp_loc_a101"], load_ts),
        "erpPxCatG1V2": silver_categories(raw["erp_px_cat_g1v2"], load_ts),
    }


def product_versions_with_previous_cost(raw: DataFrame) -> DataFrame:
    """Each clean product version with the preceding version's cost and the change.

    Versions are ordered within their full source key exactly as
    ``silver_products`` orders them (start ascending, NULL last, then id).
    """
    prepared = raw.withColumn("_cost", F.coalesce(F.col("prdCost"), F.lit(0)))
    near = neighbor_values(prepared, ["prdKey"], ["prdStartDt", "prdId"], ["prdStartDt", "_cost"])
    return near.select(
        "prdId",
        R.category_id("prdKey").alias("catId"),
        R.product_number("prdKey").alias("prdKey"),
        F.col("prdStartDt").cast("date").alias("prdStartDt"),
        F.date_sub(F.col("_next_prdStartDt").cast("date"), 1).alias("prdEndDt"),
        F.col("_cost").alias("prdCost"),
        F.col("_prev__cost").alias("previousCost"),
        (F.col("_cost") - F.col("_prev__cost")).alias("costChange"),
    )
