"""Declared schemas of the six raw extracts, in source column order.

CSV fields bind by position, so the order of each schema is part of the
contract with the source systems.  Every column is nullable and nothing is
unique: the cleansing rules decide what to keep.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source table name -> warehouse table name (camelCase, prefixed by source system).
WAREHOUSE_NAMES = {
    "crm_cust_info": "crmCustInfo",
    "crm_prd_info": "crmPrdInfo",
    "crm_sales_details": "crmSalesDetails",
    "erp_cust_az12": "erpCustAz12",
    "erp_loc_a101": "erpLocA101",
    "erp_px_cat_g1v2": "erpPxCatG1V2",
}
SOURCE_NAMES = {v: k for k, v in WAREHOUSE_NAMES.items()}

# The order in which the loads process the six tables.
LOAD_ORDER = [
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
]

# Source system of each raw table, for lineage columns.
SOURCE_SYSTEM = {name: name.split("_", 1)[0] for name in WAREHOUSE_NAMES}

# Every stored text value is limited to this many characters.
TEXT_LIMIT = 50


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        ("cstId", T.LongType()),
        ("cstKey", T.StringType()),
        ("cstFirstName", T.StringType()),
        ("cstLastName", T.StringType()),
        ("cstMaritalStatus", T.StringType()),
        ("cstGndr", T.StringType()),
        ("cstCreateDate", T.DateType()),
    ),
    "crm_prd_info": _schema(
        ("prdId", T.LongType()),
        ("prdKey", T.StringType()),
        ("prdNm", T.StringType()),
        ("prdCost", T.IntegerType()),
        ("prdLine", T.StringType()),
        ("prdStartDt", T.TimestampNTZType()),
        ("prdEndDt", T.TimestampNTZType()),
    ),
    "crm_sales_details": _schema(
        ("slsOrdNum", T.StringType()),
        ("slsPrdKey", T.StringType()),
        ("slsCustId", T.LongType()),
        ("slsOrderDt", T.IntegerType()),
        ("slsShipDt", T.IntegerType()),
        ("slsDueDt", T.IntegerType()),
        ("slsSales", T.IntegerType()),
        ("slsQuantity", T.IntegerType()),
        ("slsPrice", T.IntegerType()),
    ),
    "erp_cust_az12": _schema(
        ("cId", T.StringType()),
        ("bDate", T.DateType()),
        ("gen", T.StringType()),
    ),
    "erp_loc_a101": _schema(
        ("cId", T.StringType()),
        ("cntry", T.StringType()),
    ),
    "erp_px_cat_g1v2": _schema(
        ("id", T.StringType()),
        ("cat", T.StringType()),
        ("subCat", T.StringType()),
        ("maintenance", T.StringType()),
    ),
}

# Date and timestamp text formats of each source file (product dates are day-first).
SOURCE_DATE_FORMATS: dict[str, dict[str, str]] = {
    "crm_prd_info": {"timestampNTZFormat": "dd-MM-yyyy"},
}
DEFAULT_DATE_FORMATS = {"dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def date_formats(table: str) -> dict[str, str]:
    """Reader and writer options for the date columns of one source file."""
    return {**DEFAULT_DATE_FORMATS, **SOURCE_DATE_FORMATS.get(table, {})}
