"""Gold layer: the customer and product dimensions and the sales fact.

Dimension rows are numbered with dense surrogate keys (``dense_number``) in
parallel.  The fact looks those keys up with left joins on the natural keys,
broadcasting a dimension only when its counted rows take few bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions import rules as R
from brickyard.operators.cleanse import current_versions
from brickyard.operators.joins import integrate_sources, left_lookup
from brickyard.operators.keys import dense_number

DIM_CUSTOMER_COLUMNS = [
    "customerKey", "customerId", "customerNumber", "firstName", "lastName", "birthDate",
    "maritalStatus", "gender", "country", "createDate",
]
DIM_PRODUCT_COLUMNS = [
    "productKey", "productId", "productNumber", "productName", "categoryId", "category",
    "subCategory", "maintenance", "cost", "productLine", "startDate",
]
FACT_COLUMNS = [
    "orderNumber", "productKey", "customerKey", "orderDate", "shippingDate", "dueDate",
    "salesAmount", "quantity", "price",
]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Clean customers enriched from both ERP extracts, before numbering.

    Both lookups match ``cstKey`` exactly; repeated ERP ids multiply a
    customer's rows, and a customer without matches appears once.
    """
    c = customers.select("cstId", "cstKey", "cstFirstName", "cstLastName", "cstMaritalStatus", "cstGndr", "cstCreateDate")
    d = demographics.select(F.col("cId").alias("_dId"), "bDate", "gen")
    loc = locations.select(F.col("cId").alias("_lId"), "cntry")
    # Both ERP sides are projections of file scans: Spark sizes them from the files.
    joined = integrate_sources(c, "cstKey", [(d, "_dId"), (loc, "_lId")])
    return joined.select(
        F.col("cstId").alias("customerId"),
        F.col("cstKey").alias("customerNumber"),
        F.col("cstFirstName").alias("firstName"),
        F.col("cstLastName").alias("lastName"),
        F.col("bDate").alias("birthDate"),
        F.col("cstMaritalStatus").alias("maritalStatus"),
        R.prefer_master_gender("cstGndr", "gen").alias("gender"),
        F.col("cntry").alias("country"),
        F.col("cstCreateDate").alias("createDate"),
    )


def dim_customer(customers: DataFrame, demographics: DataFrame, locations: DataFrame, **kw) -> DataFrame:
    """Customer dimension numbered 1..N by customer id (NULL last), after the joins."""
    return dense_number(customer_rows(customers, demographics, locations), ["customerId"], "customerKey", **kw)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category attributes, before numbering."""
    current = current_versions(products, "prdEndDt")
    k = categories.select(F.col("id").alias("_kId"), "cat", "subCat", "maintenance")
    joined = left_lookup(current, k, "catId", "_kId")
    return joined.select(
        F.col("prdId").alias("productId"),
        F.col("prdKey").alias("productNumber"),
        F.col("prdNm").alias("productName"),
        F.col("catId").alias("categoryId"),
        F.col("cat").alias("category"),
        F.col("subCat").alias("subCategory"),
        "maintenance",
        F.col("prdCost").alias("cost"),
        F.col("prdLine").alias("productLine"),
        F.col("prdStartDt").alias("startDate"),
    )


def dim_products(products: DataFrame, categories: DataFrame, **kw) -> DataFrame:
    """Product dimension numbered 1..N by start date, then product number (NULLs last)."""
    return dense_number(product_rows(products, categories), ["startDate", "productNumber"], "productKey", **kw)


def dim_date(sales: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest order, ship or due date, with its year, quarter, month and weekday.

    Weekdays count from 1 for Monday.  Without dates there are no rows.
    """
    dates = ["slsOrderDt", "slsShipDt", "slsDueDt"]
    # Least and greatest leave out NULLs.
    span = sales.select(F.least(*dates).alias("low"), F.greatest(*dates).alias("high")).agg(F.min("low").alias("low"), F.max("high").alias("high"))
    days = span.where("low is not null").select(F.explode(F.sequence("low", "high")).alias("dateKey"))
    return days.select(
        "dateKey",
        F.year("dateKey").alias("calendarYear"),
        F.quarter("dateKey").alias("calendarQuarter"),
        F.month("dateKey").alias("calendarMonth"),
        (F.weekday("dateKey") + 1).alias("weekday"),
    )


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product_count: int | None = None,
    customer_count: int | None = None,
    **kw,
) -> DataFrame:
    """Order lines with natural keys replaced by the dimensions' surrogate keys.

    Every line gets the current product version whatever its order date.  Only
    the two key columns of each dimension take part in the joins.  The
    dimensions' row counts, when known, decide the join strategy without
    another pass.
    """
    p = products.select(F.col("productNumber").alias("_pn"), "productKey")
    c = customers.select(F.col("customerId").alias("_cid"), "customerKey")
    with_product = left_lookup(sales, p, "slsPrdKey", "_pn", right_rows=product_count, keys_from=sales, **kw)
    with_customer = left_lookup(with_product, c, "slsCustId", "_cid", right_rows=customer_count, keys_from=sales, **kw)
    return with_customer.select(
        F.col("slsOrdNum").alias("orderNumber"),
        "productKey",
        "customerKey",
        F.col("slsOrderDt").alias("orderDate"),
        F.col("slsShipDt").alias("shippingDate"),
        F.col("slsDueDt").alias("dueDate"),
        F.col("slsSales").alias("salesAmount"),
        F.col("slsQuantity").alias("quantity"),
        F.col("slsPrice").alias("price"),
    )


def sales_with_attributes(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product_columns: list[str],
    customer_columns: list[str],
    product_count: int | None = None,
    customer_count: int | None = None,
    **kw,
) -> DataFrame:
    """Order lines with chosen dimension attributes, looked up on the natural keys.

    A fact row's surrogate key points at exactly the dimension row it matched,
    so reading attributes through the natural keys gives the same rows as
    reading them through the fact, without numbering the dimensions.
    ``products`` and ``customers`` are the unnumbered dimension rows.
    """
    p = products.select(F.col("productNumber").alias("_pn"), *product_columns)
    c = customers.select(F.col("customerId").alias("_cid"), *customer_columns)
    with_product = left_lookup(sales, p, "slsPrdKey", "_pn", right_rows=product_count, keys_from=sales, **kw)
    return left_lookup(with_product, c, "slsCustId", "_cid", right_rows=customer_count, keys_from=sales, **kw)
