"""Quality-check and profile queries over the raw extracts, the silver tables and the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brickyard.plans import checks as plan
from brickyard.queries.common import LoadClock, raw, silver_frames, star
from brickyard.queries.gold import GOLD_CTES
from brickyard.queries.silver import REPAIRED_PRICE_SQL, SILVER_CTES
from brickyard.sources.schemas import BRONZE_SCHEMAS, TEXT_LIMIT
from brickyard.sources.tables import read_all_raw


def _silver(spark: SparkSession, folder: str, table: str, as_of: dt.date | None = None) -> DataFrame:
    return silver_frames(spark, folder, LoadClock.of(as_of))[table]


CHECK_CUSTOMER_ID_SQL = f"""WITH {SILVER_CTES}
SELECT cstId, count(*) AS duplicateCount FROM silver_customers GROUP BY cstId HAVING count(*) > 1 OR cstId IS NULL"""

CHECK_LAST_NAME_SPACES_SQL = f"""WITH {SILVER_CTES}
SELECT cstLastName FROM silver_customers WHERE cstLastName <> trim(cstLastName, ' ')"""

PROFILE_CRM_GENDER_SQL = f"WITH {SILVER_CTES} SELECT DISTINCT cstGndr FROM silver_customers"

CHECK_PRODUCT_NAME_SPACES_SQL = f"""WITH {SILVER_CTES}
SELECT prdNm FROM silver_products WHERE prdNm <> trim(prdNm, ' ')"""

CHECK_PRODUCT_COST_SQL = f"""WITH {SILVER_CTES}
SELECT prdCost FROM silver_products WHERE prdCost < 0 OR prdCost IS NULL"""

PROFILE_PRODUCT_LINE_SQL = f"WITH {SILVER_CTES} SELECT DISTINCT prdLine FROM silver_products"

CHECK_PRODUCT_DATE_ORDER_SQL = f"""WITH {SILVER_CTES}
SELECT * FROM silver_products WHERE prdEndDt < prdStartDt"""

CHECK_RAW_DUE_DATE_SQL = """
SELECT nullif(slsDueDt, 0) AS slsDueDt FROM crm_sales_details
WHERE slsDueDt IS NULL OR slsDueDt = 0 OR length(CAST(slsDueDt AS VARCHAR)) <> 8
   OR regexp_matches(CAST(slsDueDt AS VARCHAR), '[^0-9]')"""

CHECK_SALES_DATE_ORDER_SQL = """
SELECT * FROM crm_sales_details WHERE slsOrderDt > slsShipDt OR slsOrderDt > slsDueDt"""

_INCONSISTENT = """(slsSales IS NULL OR slsQuantity IS NULL OR slsPrice IS NULL
   OR slsSales <= 0 OR slsQuantity <= 0 OR slsPrice <= 0 OR slsSales <> slsQuantity * slsPrice)"""

PREVIEW_SALES_REPAIR_SQL = f"""
SELECT DISTINCT slsSales AS oldSlsSales, slsQuantity, slsPrice AS oldSlsPrice,
       CASE WHEN slsSales IS NULL OR slsSales <= 0 OR slsSales <> slsQuantity * abs(slsPrice)
            THEN slsQuantity * abs(slsPrice) ELSE slsSales END AS slsSales,
       {REPAIRED_PRICE_SQL} AS slsPrice
FROM crm_sales_details WHERE {_INCONSISTENT}"""

CHECK_SALES_CONSISTENCY_SQL = f"""WITH {SILVER_CTES}
SELECT DISTINCT slsSales, slsQuantity, slsPrice FROM silver_sales WHERE {_INCONSISTENT}"""

CHECK_DEMOGRAPHIC_ORPHANS_SQL = f"""WITH {SILVER_CTES}
SELECT cId, CASE WHEN cId LIKE 'NAS%' THEN substring(cId, 4) ELSE cId END AS cIdNormalized, bDate, gen
FROM erp_cust_az12
WHERE (CASE WHEN cId LIKE 'NAS%' THEN substring(cId, 4) ELSE cId END) NOT IN (SELECT cstKey FROM silver_customers)"""

CHECK_BIRTH_DATE_RANGE_SQL = f"""WITH {SILVER_CTES}
SELECT DISTINCT bDate FROM silver_demographics WHERE bDate < DATE '1924-01-01' OR bDate > current_date"""

PREVIEW_GENDER_MAPPING_SQL = """
SELECT DISTINCT gen,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'FEMALE'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'MALE' ELSE 'n/a' END AS genClean
FROM erp_cust_az12"""

CHECK_LOCATION_ORPHANS_SQL = f"""WITH {SILVER_CTES}
SELECT replace(cId, '-', '') AS cId, cntry FROM erp_loc_a101
WHERE replace(cId, '-', '') NOT IN (SELECT cstKey FROM silver_customers)"""

PROFILE_COUNTRY_SQL = f"WITH {SILVER_CTES} SELECT DISTINCT cntry FROM silver_locations"

CHECK_CATEGORY_SPACES_SQL = """
SELECT id, cat, subCat, maintenance FROM erp_px_cat_g1v2
WHERE cat <> trim(cat, ' ') OR subCat <> trim(subCat, ' ') OR maintenance <> trim(maintenance, ' ')"""

PROFILE_MAINTENANCE_SQL = "SELECT DISTINCT maintenance FROM erp_px_cat_g1v2"

CHECK_CUSTOMER_KEY_SQL = f"""WITH {GOLD_CTES}
SELECT customerKey, count(*) AS duplicateCount FROM dim_customer GROUP BY customerKey HAVING count(*) > 1"""

CHECK_PRODUCT_KEY_SQL = f"""WITH {GOLD_CTES}
SELECT productKey, count(*) AS duplicateCount FROM dim_products GROUP BY productKey HAVING count(*) > 1"""

CHECK_CUSTOMER_NUMBER_DUPES_SQL = f"""WITH {GOLD_CTES}
SELECT customerId, count(*) AS duplicateCount FROM dim_customer GROUP BY customerId
HAVING count(*) > 1 OR customerId IS NULL"""

CHECK_PRODUCT_NUMBER_DUPES_SQL = f"""WITH {GOLD_CTES}
SELECT productNumber, count(*) AS duplicateCount FROM dim_products GROUP BY productNumber
HAVING count(*) > 1 OR productNumber IS NULL"""

CHECK_FACT_INTEGRITY_SQL = f"""WITH {GOLD_CTES}
SELECT f.*, c.* EXCLUDE (customerKey), p.* EXCLUDE (productKey)
FROM fact_sales f
LEFT JOIN dim_customer c ON c.customerKey = f.customerKey
LEFT JOIN dim_products p ON p.productKey = f.productKey
WHERE f.customerKey IS NULL OR f.productKey IS NULL"""

CHECK_ERP_KEY_COLLISIONS_SQL = f"""WITH {SILVER_CTES}
SELECT 'erpCustAz12' AS source, cId, count(*) AS rowCount, count(DISTINCT {{'b': bDate, 'g': gen}}) AS distinctValues
FROM silver_demographics WHERE cId IS NOT NULL GROUP BY cId HAVING count(*) > 1
UNION ALL
SELECT 'erpLocA101' AS source, cId, count(*) AS rowCount, count(DISTINCT {{'c': cntry}}) AS distinctValues
FROM silver_locations WHERE cId IS NOT NULL GROUP BY cId HAVING count(*) > 1"""

_VALID_DATE = "try_strptime(CAST({c} AS VARCHAR), '%Y%m%d')"
CHECK_IMPOSSIBLE_DATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT slsOrdNum, slsPrdKey, '{c}' AS dateColumn, {c} AS rawValue FROM crm_sales_details
WHERE length(CAST({c} AS VARCHAR)) = 8 AND {_VALID_DATE.format(c=c)} IS NULL"""
    for c in plan.DATE_COLUMNS
)

CHECK_SALES_ORPHANS_SQL = f"""WITH {SILVER_CTES}
SELECT 'unknown_customer' AS kind, count(*) AS lines, count(DISTINCT CAST(slsCustId AS VARCHAR)) AS distinctKeys,
       CAST(sum(slsSales) AS BIGINT) AS totalSales
FROM silver_sales s WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cstId = s.slsCustId)
UNION ALL
SELECT 'unknown_product', count(*), count(DISTINCT slsPrdKey), CAST(sum(slsSales) AS BIGINT)
FROM silver_sales s WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prdKey = s.slsPrdKey)"""

CHECK_LATE_ENTERED_ORDERS_SQL = f"""WITH {SILVER_CTES},
o AS (SELECT slsOrdNum, ltrim(regexp_extract(slsOrdNum, '[0-9]*$'), '0') AS n, min(slsOrderDt) AS d
      FROM silver_sales WHERE slsOrderDt IS NOT NULL AND slsOrdNum IS NOT NULL GROUP BY slsOrdNum),
w AS (SELECT *, lag(d) OVER win AS p, lead(d) OVER win AS nx FROM o WINDOW win AS (ORDER BY length(n), n, slsOrdNum))
SELECT slsOrdNum, d AS orderDate, p AS previousOrderDate, nx AS nextOrderDate,
       CAST(least(p - d, nx - d) AS INTEGER) AS daysEarly
FROM w WHERE d < p - 30 AND d < nx - 30"""

DUPLICATE_SALES_LINES_SQL = f"""
SELECT {', '.join(plan.SALES_COLUMNS)}, count(*) AS copies FROM crm_sales_details
GROUP BY ALL HAVING count(*) > 1"""


def _value_lengths_sql() -> str:
    parts = []
    for table, schema in BRONZE_SCHEMAS.items():
        for f in schema.fields:
            if f.dataType.simpleString() == "string":
                parts.append(
                    f"SELECT '{table}' AS tableName, '{f.name}' AS columnName, "
                    f"count(*) FILTER (WHERE length({f.name}) > {TEXT_LIMIT}) AS overLong, "
                    f"CAST(max(length({f.name})) AS INTEGER) AS maxLength FROM {table}"
                )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE overLong > 0"


CHECK_VALUE_LENGTHS_SQL = _value_lengths_sql()


def _completeness_sql() -> str:
    parts = []
    for table, schema in BRONZE_SCHEMAS.items():
        for f in schema.fields:
            blank = (f"count(*) FILTER (WHERE trim({f.name}, ' ') = '')" if f.dataType.simpleString() == "string" else "0")
            parts.append(
                f"SELECT '{table}' AS tableName, '{f.name}' AS columnName, count(*) AS rowCount, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS nullCount, CAST({blank} AS BIGINT) AS blankCount, "
                f"count(DISTINCT {f.name}) AS distinctCount FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


BRONZE_COMPLETENESS_SQL = _completeness_sql()


def check_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customer ids that are repeated or NULL, with counts."""
    return plan.check_customer_id(_silver(spark, folder, "crmCustInfo"))


def check_last_name_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Clean last names still carrying leading or trailing spaces."""
    return plan.check_last_name_spaces(_silver(spark, folder, "crmCustInfo"))


def profile_crm_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct decoded CRM genders."""
    return plan.profile_crm_gender(_silver(spark, folder, "crmCustInfo"))


def check_product_name_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Product names with leading or trailing spaces."""
    return plan.check_product_name_spaces(_silver(spark, folder, "crmPrdInfo"))


def check_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Clean product costs that are negative or missing."""
    return plan.check_product_cost(_silver(spark, folder, "crmPrdInfo"))


def profile_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct decoded product lines."""
    return plan.profile_product_line(_silver(spark, folder, "crmPrdInfo"))


def check_product_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions that end before they start."""
    return plan.check_product_date_order(_silver(spark, folder, "crmPrdInfo"))


def check_raw_due_date(spark: SparkSession, folder: str) -> DataFrame:
    """Raw due dates that are missing, zero, of the wrong length or not all digits."""
    return plan.check_raw_due_date(raw(spark, folder, "crm_sales_details"))


def check_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines ordered after their ship or due date, compared as integers."""
    return plan.check_sales_date_order(raw(spark, folder, "crm_sales_details"))


def preview_sales_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct inconsistent raw measures beside their repaired values."""
    return plan.preview_sales_repair(raw(spark, folder, "crm_sales_details"))


def check_sales_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clean measures that are still missing, non-positive or inconsistent."""
    return plan.check_sales_consistency(_silver(spark, folder, "crmSalesDetails"))


def check_demographic_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """ERP demographic rows whose normalized id is no clean customer number."""
    return plan.check_demographic_orphans(raw(spark, folder, "erp_cust_az12"), _silver(spark, folder, "crmCustInfo"))


def check_birth_date_range(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct clean birth dates before 1924 or after the as-of date."""
    clock = LoadClock.of(as_of)
    return plan.check_birth_date_range(_silver(spark, folder, "erpCustAz12", clock.as_of), clock.as_of)


def preview_gender_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw ERP genders beside their decoded form."""
    return plan.preview_gender_mapping(raw(spark, folder, "erp_cust_az12"))


def check_location_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """ERP location rows whose dash-free id is no clean customer number."""
    return plan.check_location_orphans(raw(spark, folder, "erp_loc_a101"), _silver(spark, folder, "crmCustInfo"))


def profile_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct standardized countries."""
    return plan.profile_country(raw(spark, folder, "erp_loc_a101"))


def check_category_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Raw category rows with padded category, subcategory or maintenance values."""
    return plan.check_category_spaces(raw(spark, folder, "erp_px_cat_g1v2"))


def profile_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw maintenance flags."""
    return plan.profile_maintenance(raw(spark, folder, "erp_px_cat_g1v2"))


def check_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Customer surrogate keys held by more than one dimension row."""
    return plan.check_customer_key(star(spark, folder).dim_customer)


def check_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Product surrogate keys held by more than one dimension row."""
    return plan.check_product_key(star(spark, folder).dim_products)


def check_customer_number_dupes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids on more than one customer dimension row (join fan-out)."""
    return plan.check_customer_number_dupes(star(spark, folder).customer_rows_once())


def check_product_number_dupes(spark: SparkSession, folder: str) -> DataFrame:
    """Product numbers on more than one current product dimension row."""
    return plan.check_product_number_dupes(star(spark, folder).product_rows_once())


def check_fact_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows without a customer or a product, with all dimension columns alongside."""
    s = star(spark, folder, prepare=True)
    return plan.check_fact_integrity(s.fact_sales, s.dim_customer, s.dim_products, s.customer_count, s.product_count)


def check_erp_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized ERP customer ids held by more than one row of one extract."""
    s = silver_frames(spark, folder, LoadClock.of())
    return plan.check_erp_key_collisions(s["erpCustAz12"], s["erpLocA101"])


def check_impossible_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw 8-character date values that are no calendar date, one row per line and column."""
    return plan.check_impossible_dates(raw(spark, folder, "crm_sales_details"))


def duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines repeated exactly, with their number of copies."""
    return plan.duplicate_sales_lines(raw(spark, folder, "crm_sales_details"))


def check_value_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text columns holding values over the column length limit."""
    return plan.check_value_lengths(read_all_raw(spark, folder), TEXT_LIMIT)


def bronze_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values per column of every raw extract."""
    return plan.bronze_completeness(read_all_raw(spark, folder))


def check_sales_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Clean order lines whose customer id or product number matches no clean record, per kind."""
    s = silver_frames(spark, folder, LoadClock.of())
    return plan.check_sales_orphans(s["crmSalesDetails"], s["crmCustInfo"], s["crmPrdInfo"])


def check_late_entered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders dated more than 30 days before both neighbouring order numbers: late entries."""
    return plan.check_late_entered_orders(_silver(spark, folder, "crmSalesDetails"))


RUN_QUALITY_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS checkName, count(*) AS violations, {str(empty).upper()} AS expectedEmpty FROM ({globals()[name.upper() + '_SQL']})"
    for name, empty in plan.QUALITY_CHECKS.items()
)


def run_quality_checks(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """How many rows each pass-or-fail check of the three layers reports."""
    clock = LoadClock.of(as_of)
    s = star(spark, folder, clock, prepare=True)
    return plan.run_quality_checks(read_all_raw(spark, folder), s.silver, s.dim_customer, s.dim_products, s.fact_sales, clock.as_of)
