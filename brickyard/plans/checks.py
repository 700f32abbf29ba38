"""Data-quality checks of the warehouse, built from the generic operators.

Bronze checks read raw extracts; silver and gold checks read the cleansed
tables and the star schema.  Most checks return the offending rows, and a
correct load leaves some of them non-empty on purpose: a surviving NULL
customer id, repairs that cannot be made consistent, and very old birth dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.functions import rules as R
from brickyard.operators import quality as Q
from brickyard.operators.joins import MAX_BROADCAST_BYTES, estimated_bytes, left_lookup, not_in, rows_missing_any
from brickyard.operators.materialize import materialize

SALES_COLUMNS = ["slsOrdNum", "slsPrdKey", "slsCustId", "slsOrderDt", "slsShipDt", "slsDueDt", "slsSales", "slsQuantity", "slsPrice"]
DATE_COLUMNS = ["slsOrderDt", "slsShipDt", "slsDueDt"]
OLDEST_BIRTH_DATE = dt.date(1924, 1, 1)


def check_customer_id(customers: DataFrame) -> DataFrame:
    return Q.duplicate_keys(customers, ["cstId"])


def check_last_name_spaces(customers: DataFrame) -> DataFrame:
    return Q.untrimmed(customers, ["cstLastName"]).select("cstLastName")


def profile_crm_gender(customers: DataFrame) -> DataFrame:
    return Q.value_domain(customers, ["cstGndr"])


def check_product_name_spaces(products: DataFrame) -> DataFrame:
    return Q.untrimmed(products, ["prdNm"]).select("prdNm")


def check_product_cost(products: DataFrame) -> DataFrame:
    return Q.out_of_range(products, "prdCost", low=0, null_fails=True).select("prdCost")


def profile_product_line(products: DataFrame) -> DataFrame:
    return Q.value_domain(products, ["prdLine"])


def check_product_date_order(products: DataFrame) -> DataFrame:
    return Q.out_of_order(products, [("prdStartDt", "prdEndDt")])


def check_raw_due_date(raw_sales: DataFrame) -> DataFrame:
    bad = raw_sales.where(R.is_malformed_int_date("slsDueDt"))
    return bad.select(F.nullif(F.col("slsDueDt"), F.lit(0)).alias("slsDueDt"))


def check_sales_date_order(raw_sales: DataFrame) -> DataFrame:
    return Q.out_of_order(raw_sales, [("slsOrderDt", "slsShipDt"), ("slsOrderDt", "slsDueDt")]).select(*SALES_COLUMNS)


def preview_sales_repair(raw_sales: DataFrame) -> DataFrame:
    bad = raw_sales.where(R.is_inconsistent_measures("slsSales", "slsQuantity", "slsPrice"))
    return bad.select(
        F.col("slsSales").alias("oldSlsSales"),
        "slsQuantity",
        F.col("slsPrice").alias("oldSlsPrice"),
        R.repaired_sales("slsSales", "slsQuantity", "slsPrice").alias("slsSales"),
        R.repaired_price("slsSales", "slsQuantity", "slsPrice").alias("slsPrice"),
    ).distinct()


def check_sales_consistency(sales: DataFrame) -> DataFrame:
    bad = sales.where(R.is_inconsistent_measures("slsSales", "slsQuantity", "slsPrice"))
    return bad.select("slsSales", "slsQuantity", "slsPrice").distinct()


def check_demographic_orphans(raw_demographics: DataFrame, customers: DataFrame) -> DataFrame:
    normalized = R.strip_prefix("cId", "NAS")
    orphans = not_in(raw_demographics, normalized, customers, "cstKey")
    return orphans.select("cId", normalized.alias("cIdNormalized"), "bDate", "gen")


def check_birth_date_range(demographics: DataFrame, as_of: dt.date) -> DataFrame:
    bad = Q.out_of_range(demographics, "bDate", low=OLDEST_BIRTH_DATE, high=as_of)
    return bad.select("bDate").distinct()


def preview_gender_mapping(raw_demographics: DataFrame) -> DataFrame:
    return Q.value_domain(raw_demographics, ["gen", R.decode_code("gen", R.ERP_GENDER_CODES).alias("genClean")])


def check_location_orphans(raw_locations: DataFrame, customers: DataFrame) -> DataFrame:
    normalized = R.strip_separator("cId", "-")
    orphans = not_in(raw_locations, normalized, customers, "cstKey")
    return orphans.select(normalized.alias("cId"), "cntry")


def profile_country(raw_locations: DataFrame) -> DataFrame:
    return Q.value_domain(raw_locations, [R.standardize_country("cntry").alias("cntry")])


def check_category_spaces(raw_categories: DataFrame) -> DataFrame:
    return Q.untrimmed(raw_categories, ["cat", "subCat", "maintenance"]).select("id", "cat", "subCat", "maintenance")


def profile_maintenance(raw_categories: DataFrame) -> DataFrame:
    return Q.value_domain(raw_categories, ["maintenance"])


def check_customer_key(dim_customer: DataFrame) -> DataFrame:
    return Q.duplicate_keys(dim_customer, ["customerKey"], report_null=False)


def check_product_key(dim_products: DataFrame) -> DataFrame:
    return Q.duplicate_keys(dim_products, ["productKey"], report_null=False)


def check_customer_number_dupes(customer_rows: DataFrame) -> DataFrame:
    return Q.duplicate_keys(customer_rows, ["customerId"])


def check_product_number_dupes(product_rows: DataFrame) -> DataFrame:
    return Q.duplicate_keys(product_rows, ["productNumber"])


def check_fact_integrity(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_products: DataFrame,
    customer_count: int | None = None,
    product_count: int | None = None,
) -> DataFrame:
    """Fact rows that found no customer or no product, with both dimensions' columns alongside.

    Only the misses are joined back to the dimensions, so the lookups see a
    small fraction of the fact.
    """
    misses = rows_missing_any(fact, ["customerKey", "productKey"])
    customer_cols = [c for c in dim_customer.columns if c != "customerKey"]
    product_cols = [c for c in dim_products.columns if c != "productKey"]
    c = dim_customer.select(F.col("customerKey").alias("_ck"), *customer_cols)
    p = dim_products.select(F.col("productKey").alias("_pk"), *product_cols)
    with_customer = left_lookup(misses, c, "customerKey", "_ck", right_rows=customer_count)
    joined = left_lookup(with_customer, p, "productKey", "_pk", right_rows=product_count)
    return joined.select(*fact.columns, *customer_cols, *product_cols)


def check_erp_key_collisions(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Normalized ERP ids held by more than one row of the same extract."""

    def collisions(df: DataFrame, source: str, values: list[str]) -> DataFrame:
        grouped = df.where(F.col("cId").isNotNull()).groupBy("cId").agg(
            F.count(F.lit(1)).alias("rowCount"),
            F.count_distinct(F.struct(*values)).alias("distinctValues"),
        )
        return grouped.where(F.col("rowCount") > 1).select(F.lit(source).alias("source"), "cId", "rowCount", "distinctValues")

    return collisions(demographics, "erpCustAz12", ["bDate", "gen"]).unionByName(collisions(locations, "erpLocA101", ["cntry"]))


def check_impossible_dates(raw_sales: DataFrame) -> DataFrame:
    """One row per line and date column holding an 8-character value that is no calendar date."""
    any_bad = F.lit(False)
    for c in DATE_COLUMNS:
        any_bad = any_bad | F.coalesce(R.is_impossible_int_date(c), F.lit(False))
    suspects = raw_sales.where(any_bad)
    long = suspects.unpivot(["slsOrdNum", "slsPrdKey"], DATE_COLUMNS, "dateColumn", "rawValue")
    return long.where(F.coalesce(R.is_impossible_int_date("rawValue"), F.lit(False))).select(
        "slsOrdNum", "slsPrdKey", "dateColumn", F.col("rawValue").cast("int").alias("rawValue")
    )


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Raw order lines repeated exactly, all nine columns compared with NULL equal to NULL.

    Lines are first counted by a hash, which takes far less memory and shuffles
    less than whole lines.  Only lines whose hash repeats are then compared in full.
    """
    hashed = raw_sales.select(F.xxhash64(*SALES_COLUMNS).alias("_hash"), *SALES_COLUMNS)
    repeated = materialize(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_lines")).where("_lines > 1").select("_hash"))
    hashes = repeated.df
    if estimated_bytes(hashes, repeated.rows) <= MAX_BROADCAST_BYTES:
        hashes = F.broadcast(hashes)
    # With the hash among the keys, lines that the join has shuffled by it stay where they are.
    counted = hashed.join(hashes, "_hash", "left_semi").groupBy("_hash", *SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).drop("_hash")


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def check_value_lengths(tables: dict[str, DataFrame], limit: int) -> DataFrame:
    """Text columns holding values longer than ``limit`` characters: how many, and the longest.

    One aggregate pass per table covers all of its text columns.
    """
    parts = []
    for name, df in tables.items():
        cols = _string_columns(df)
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            length = F.length(F.col(c))
            aggs += [F.count_if(length > limit).alias(f"o{i}"), F.max(length).alias(f"m{i}")]
        stats = df.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("columnName"), F.col(f"o{i}").alias("overLong"), F.col(f"m{i}").alias("maxLength"))
            for i, c in enumerate(cols)
        ])).alias("r")
        parts.append(stats.select(F.lit(name).alias("tableName"), rows).select("tableName", "r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("overLong") > 0).select(
        "tableName", "columnName", F.col("overLong").cast("long"), F.col("maxLength").cast("int")
    )


def bronze_completeness(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blank strings and distinct values of every column of every raw table.

    Each aggregate reads one column, and its distinct values are combined
    map-side before they shuffle.
    """
    parts = []
    for name, df in tables.items():
        strings = set(_string_columns(df))
        for f in df.schema.fields:
            # Exact distinct counts of several columns in one aggregate would copy every row for each.
            c = F.col(f.name)
            blank = F.count_if(F.trim(c) == "") if f.name in strings else F.lit(0)
            parts.append(df.agg(
                F.lit(name).alias("tableName"),
                F.lit(f.name).alias("columnName"),
                F.count(F.lit(1)).cast("long").alias("rowCount"),
                F.count_if(c.isNull()).cast("long").alias("nullCount"),
                blank.cast("long").alias("blankCount"),
                F.count_distinct(c).cast("long").alias("distinctCount"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_sales_orphans(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Clean order lines per kind of unresolved reference: unknown customer id, unknown product number.

    A line counts under a kind when its key is NULL or matches no clean
    record (customers by ``cstId``, current and past product versions by
    product number).  One row per kind with lines, distinct keys and sales.
    """
    known_customers = customers.select(F.col("cstId").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    known_products = products.select(F.col("prdKey").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    lines = sales.select("slsCustId", "slsPrdKey", "slsSales")

    def orphans(kind: str, key: str, known: DataFrame) -> DataFrame:
        counted = lines.groupBy(key).agg(F.count(F.lit(1)).alias("lines"), F.sum("slsSales").alias("sales"))
        missing = counted.join(known, counted[key] == known["_k"], "left_anti")
        return missing.agg(
            F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
            F.count(key).cast("long").alias("distinctKeys"),
            F.sum("sales").cast("long").alias("totalSales"),
        ).select(F.lit(kind).alias("kind"), "*")

    return orphans("unknown_customer", "slsCustId", known_customers).unionByName(
        orphans("unknown_product", "slsPrdKey", known_products)
    )


def check_late_entered_orders(sales: DataFrame, min_days: int = 30) -> DataFrame:
    """Orders dated more than ``min_days`` before both the previous and the next order number.

    Order numbers rise with time, so an order dated well before both
    neighbours was entered late.  Orders are sorted by the digits that end
    their number, however many, and those without digits come first.
    """
    from brickyard.operators.versions import global_neighbors

    numbered = sales.where(F.col("slsOrderDt").isNotNull() & F.col("slsOrdNum").isNotNull())
    digits = F.ltrim(F.regexp_extract("slsOrdNum", "([0-9]*)$", 1), F.lit("0"))
    orders = numbered.groupBy("slsOrdNum").agg(F.min("slsOrderDt").alias("orderDate"))
    orders = orders.withColumn("_digits", digits).withColumn("_length", F.length("_digits"))
    near = global_neighbors(orders, ["_length", "_digits", "slsOrdNum"], "orderDate")
    prev, nxt = F.col("_prev_orderDate"), F.col("_next_orderDate")
    late = near.where((F.col("orderDate") < F.date_sub(prev, min_days)) & (F.col("orderDate") < F.date_sub(nxt, min_days)))
    return late.select(
        "slsOrdNum",
        "orderDate",
        prev.alias("previousOrderDate"),
        nxt.alias("nextOrderDate"),
        F.least(F.datediff(prev, "orderDate"), F.datediff(nxt, "orderDate")).alias("daysEarly"),
    )


#: The pass-or-fail checks, and whether any row at all is a fault; the others' rows are findings to look into.
QUALITY_CHECKS = {
    "check_customer_id": True,
    "check_last_name_spaces": True,
    "check_product_name_spaces": False,
    "check_product_cost": False,
    "check_product_date_order": False,
    "check_raw_due_date": False,
    "check_sales_date_order": False,
    "check_sales_consistency": False,
    "check_demographic_orphans": False,
    "check_birth_date_range": False,
    "check_location_orphans": False,
    "check_category_spaces": False,
    "check_customer_key": True,
    "check_product_key": True,
    "check_fact_integrity": False,
}


def _count_rows(df: DataFrame, **checks: Column) -> DataFrame:
    """``checkName, violations`` for several conditions on the same rows, in one scan."""
    counted = df.agg(*[F.count_if(condition).alias(name) for name, condition in checks.items()])
    return counted.unpivot([], list(checks), "checkName", "violations")


def run_quality_checks(raw: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], dim_customer: DataFrame, dim_products: DataFrame, fact: DataFrame, as_of: dt.date) -> DataFrame:
    """``checkName, violations, expectedEmpty``: how many rows each of the ``QUALITY_CHECKS`` reports, those without any included.

    Checks of one table share its scan, and all are counted in one job.
    """
    customers, products, sales = silver["crmCustInfo"], silver["crmPrdInfo"], silver["crmSalesDetails"]
    raw_sales, raw_categories = raw["crm_sales_details"], raw["erp_px_cat_g1v2"]
    measures = ["slsSales", "slsQuantity", "slsPrice"]
    per_customer = customers.groupBy("cstId").agg(F.count(F.lit(1)).alias("rows"), F.count_if(Q.is_untrimmed("cstLastName")).alias("spaces"))
    by_id = per_customer.agg(
        F.count_if((F.col("rows") > 1) | F.col("cstId").isNull()).alias("check_customer_id"),
        F.coalesce(F.sum("spaces"), F.lit(0)).alias("check_last_name_spaces"),
    )
    late = (F.col("slsOrderDt") > F.col("slsShipDt")) | (F.col("slsOrderDt") > F.col("slsDueDt"))
    # Inconsistent measures and birth dates count once however often they occur.
    inconsistent = check_sales_consistency(sales).agg(F.count(F.lit(1)).alias("check_sales_consistency"))
    births = check_birth_date_range(silver["erpCustAz12"], as_of).agg(F.count(F.lit(1)).alias("check_birth_date_range"))
    single = {
        "check_demographic_orphans": check_demographic_orphans(raw["erp_cust_az12"], customers),
        "check_location_orphans": check_location_orphans(raw["erp_loc_a101"], customers),
        "check_customer_key": check_customer_key(dim_customer),
        "check_product_key": check_product_key(dim_products),
    }
    parts = [
        by_id.unpivot([], by_id.columns, "checkName", "violations"),
        _count_rows(
            products,
            check_product_name_spaces=Q.is_untrimmed("prdNm"),
            check_product_cost=F.col("prdCost").isNull() | (F.col("prdCost") < 0),
            check_product_date_order=F.col("prdStartDt") > F.col("prdEndDt"),
        ),
        _count_rows(raw_sales, check_raw_due_date=R.is_malformed_int_date("slsDueDt"), check_sales_date_order=late),
        _count_rows(raw_categories, check_category_spaces=Q.is_untrimmed("cat") | Q.is_untrimmed("subCat") | Q.is_untrimmed("maintenance")),
        _count_rows(fact, check_fact_integrity=F.col("customerKey").isNull() | F.col("productKey").isNull()),
        inconsistent.unpivot([], inconsistent.columns, "checkName", "violations"),
        births.unpivot([], births.columns, "checkName", "violations"),
        *[_count_rows(df, **{name: F.lit(True)}) for name, df in single.items()],
    ]
    faults = [name for name, empty in QUALITY_CHECKS.items() if empty]
    return reduce(DataFrame.unionByName, parts).select("checkName", "violations", F.col("checkName").isin(faults).alias("expectedEmpty"))
