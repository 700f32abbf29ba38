"""Report queries over the star schema and the clean order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators.joins import left_lookup
from brickyard.plans import reports as plan
from brickyard.queries.common import LoadClock, raw, star
from brickyard.queries.gold import GOLD_CTES
from brickyard.queries.silver import date_sql

AGG_SALES_MONTHLY_SQL = f"""
WITH {GOLD_CTES},
m AS (
  SELECT CAST(date_trunc('month', orderDate) AS DATE) AS orderMonth,
         CAST(sum(salesAmount) AS BIGINT) AS totalSales, CAST(sum(quantity) AS BIGINT) AS totalQuantity,
         count(DISTINCT orderNumber) AS orders, count(DISTINCT customerKey) AS customers
  FROM fact_sales WHERE orderDate IS NOT NULL GROUP BY 1)
SELECT m.orderMonth, m.totalSales, m.totalQuantity, m.orders, m.customers,
       CAST(sum(m.totalSales) OVER (ORDER BY m.orderMonth ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS runningSales,
       CAST(m.totalSales - p.totalSales AS BIGINT) AS changeFromPrior
FROM m LEFT JOIN m p ON p.orderMonth = CAST(m.orderMonth - INTERVAL 1 MONTH AS DATE)
"""

_CUSTOMER_ORDERS_CTE = """
customer_orders AS (
  SELECT f.customerKey, c.customerId, c.customerNumber, count(DISTINCT f.orderNumber) AS orders,
         CAST(sum(f.salesAmount) AS BIGINT) AS totalSales, CAST(sum(f.quantity) AS BIGINT) AS totalQuantity,
         min(f.orderDate) AS firstOrderDate, max(f.orderDate) AS lastOrderDate
  FROM fact_sales f JOIN dim_customer c ON f.customerKey = c.customerKey
  GROUP BY f.customerKey, c.customerId, c.customerNumber)"""

REPORT_CUSTOMER_ORDERS_SQL = f"WITH {GOLD_CTES}, {_CUSTOMER_ORDERS_CTE} SELECT * FROM customer_orders"

CUSTOMER_SEGMENTS_RULE_SQL = f"""
WITH {GOLD_CTES}, {_CUSTOMER_ORDERS_CTE},
s AS (SELECT customerKey,
             CAST((year(lastOrderDate) - year(firstOrderDate)) * 12 + month(lastOrderDate) - month(firstOrderDate) AS INTEGER) AS lifespanMonths,
             totalSales FROM customer_orders)
SELECT *, CASE WHEN lifespanMonths >= 12 AND totalSales > 5000 THEN 'VIP'
               WHEN lifespanMonths >= 12 AND (totalSales <= 5000 OR totalSales IS NULL) THEN 'Regular'
               ELSE 'New' END AS segment
FROM s
"""

_PERFORMANCE_CTE = """
perf0 AS (
  SELECT f.productKey, d.productNumber, d.productName, d.category,
         CAST(sum(f.salesAmount) AS BIGINT) AS totalSales, CAST(sum(f.quantity) AS BIGINT) AS totalQuantity,
         count(DISTINCT f.orderNumber) AS orders, CAST(sum(CAST(f.quantity AS BIGINT) * d.cost) AS BIGINT) AS totalCost
  FROM fact_sales f JOIN dim_products d ON f.productKey = d.productKey
  GROUP BY f.productKey, d.productNumber, d.productName, d.category),
perf AS (
  SELECT *, totalSales - totalCost AS margin,
         CAST(rank() OVER (PARTITION BY category ORDER BY totalSales DESC NULLS LAST) AS INTEGER) AS salesRank
  FROM perf0)"""

PRODUCT_PERFORMANCE_SQL = f"WITH {GOLD_CTES}, {_PERFORMANCE_CTE} SELECT * FROM perf"

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {GOLD_CTES}, {_PERFORMANCE_CTE}
SELECT category, productKey, productNumber, totalSales, salesRank FROM perf WHERE salesRank <= 5"""

_BY_CATEGORY = "fact_sales f LEFT JOIN dim_products p ON f.productKey = p.productKey"

CATEGORY_SHARE_SQL = f"""
WITH {GOLD_CTES},
c AS (SELECT p.category, CAST(sum(f.salesAmount) AS BIGINT) AS totalSales FROM {_BY_CATEGORY} GROUP BY p.category)
SELECT category, totalSales, CAST(totalSales AS DOUBLE) / (SELECT sum(salesAmount) FROM fact_sales) AS share FROM c
"""

SALES_YOY_BY_CATEGORY_SQL = f"""
WITH {GOLD_CTES},
y AS (SELECT p.category, CAST(year(f.orderDate) AS INTEGER) AS orderYear, CAST(sum(f.salesAmount) AS BIGINT) AS totalSales
      FROM {_BY_CATEGORY} WHERE f.orderDate IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.orderYear, a.totalSales, b.totalSales AS priorYearSales,
       a.totalSales - b.totalSales AS yoyChange,
       CASE WHEN b.totalSales <> 0 THEN CAST(a.totalSales - b.totalSales AS DOUBLE) / b.totalSales END AS yoyPct
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.orderYear = a.orderYear - 1
"""

SALES_TREND_FIT_SQL = f"""
WITH {GOLD_CTES},
m AS (SELECT p.category, CAST((year(f.orderDate) - 2019) * 12 + month(f.orderDate) - 1 AS DOUBLE) AS x,
             CAST(sum(f.salesAmount) AS DOUBLE) AS y
      FROM {_BY_CATEGORY} WHERE f.orderDate IS NOT NULL GROUP BY 1, 2)
SELECT category, count(*) AS months,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM m WHERE y IS NOT NULL GROUP BY category
"""

FULFILMENT_LEAD_TIMES_SQL = f"""
WITH {GOLD_CTES}
SELECT CAST(date_trunc('month', slsOrderDt) AS DATE) AS orderMonth, count(*) AS lines,
       avg(slsShipDt - slsOrderDt) AS avgDaysToShip, CAST(max(slsShipDt - slsOrderDt) AS INTEGER) AS maxDaysToShip,
       count(*) FILTER (WHERE slsShipDt < slsOrderDt) AS shipBeforeOrder,
       count(*) FILTER (WHERE slsShipDt > slsDueDt) AS shippedAfterDue
FROM silver_sales WHERE slsOrderDt IS NOT NULL GROUP BY 1
"""

_CUSTOMER_MONTHS_CTE = """
cm AS (SELECT DISTINCT slsCustId, CAST(date_trunc('month', slsOrderDt) AS DATE) AS om
       FROM silver_sales WHERE slsOrderDt IS NOT NULL AND slsCustId IS NOT NULL),
first_month AS (SELECT slsCustId, min(om) AS fm FROM cm GROUP BY slsCustId)"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {GOLD_CTES}, {_CUSTOMER_MONTHS_CTE},
sizes AS (SELECT fm, count(*) AS n FROM first_month GROUP BY fm)
SELECT f.fm AS cohortMonth,
       CAST((year(cm.om) - year(f.fm)) * 12 + month(cm.om) - month(f.fm) AS INTEGER) AS monthsSince,
       count(*) AS activeCustomers, s.n AS cohortSize, count(*) / s.n AS retention
FROM cm JOIN first_month f USING (slsCustId) JOIN sizes s ON s.fm = f.fm
GROUP BY f.fm, 2, s.n
"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""
WITH {GOLD_CTES}, {_CUSTOMER_MONTHS_CTE}
SELECT cm.om AS orderMonth, count(*) AS activeCustomers,
       count(*) FILTER (WHERE f.fm = cm.om) AS newCustomers,
       count(*) - count(*) FILTER (WHERE f.fm = cm.om) AS returningCustomers
FROM cm JOIN first_month f USING (slsCustId) GROUP BY cm.om
"""

CUSTOMER_AGE_BANDS_SQL = f"""
WITH {GOLD_CTES},
aged AS (
  SELECT customerKey, birthDate,
         year(current_date) - year(birthDate)
           - CASE WHEN month(current_date) < month(birthDate)
                    OR (month(current_date) = month(birthDate) AND day(current_date) < day(birthDate)) THEN 1 ELSE 0 END AS age
  FROM dim_customer),
banded AS (
  SELECT customerKey,
         CASE WHEN birthDate IS NULL THEN 'unknown' WHEN age < 30 THEN 'under 30' WHEN age < 40 THEN '30-39'
              WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' ELSE '60 and over' END AS ageBand
  FROM aged),
counts AS (SELECT ageBand, count(*) AS customers FROM banded GROUP BY ageBand),
sold AS (SELECT b.ageBand, CAST(sum(f.salesAmount) AS BIGINT) AS totalSales
         FROM fact_sales f JOIN banded b ON f.customerKey = b.customerKey GROUP BY b.ageBand)
SELECT c.ageBand, c.customers, s.totalSales FROM counts c LEFT JOIN sold s ON s.ageBand = c.ageBand
"""

CUSTOMERS_BY_COUNTRY_GENDER_SQL = f"""WITH {GOLD_CTES}
SELECT country, gender, count(*) AS customers FROM dim_customer GROUP BY country, gender"""

PRODUCT_COST_HISTORY_SQL = """
SELECT prdId, replace(substring(prdKey, 1, 5), '-', '_') AS catId, substring(prdKey, 7) AS prdKey,
       CAST(prdStartDt AS DATE) AS prdStartDt,
       CAST(CAST(lead(prdStartDt) OVER w AS DATE) - INTERVAL 1 DAY AS DATE) AS prdEndDt,
       coalesce(prdCost, 0) AS prdCost,
       lag(coalesce(prdCost, 0)) OVER w AS previousCost,
       coalesce(prdCost, 0) - lag(coalesce(prdCost, 0)) OVER w AS costChange
FROM crm_prd_info
WINDOW w AS (PARTITION BY prdKey ORDER BY prdStartDt ASC NULLS LAST, prdId ASC)
"""

SALES_BY_MONTH_COUNTRY_SQL = f"""
WITH {GOLD_CTES}
SELECT CAST(date_trunc('month', f.orderDate) AS DATE) AS orderMonth, c.country,
       CAST(sum(f.salesAmount) AS BIGINT) AS totalSales, CAST(sum(f.quantity) AS BIGINT) AS totalQuantity,
       count(*) AS orderLines
FROM fact_sales f LEFT JOIN dim_customer c ON f.customerKey = c.customerKey
WHERE f.orderDate IS NOT NULL GROUP BY 1, 2
"""

FACT_SALES_AS_OF_VERSION_SQL = f"""
WITH {GOLD_CTES}
SELECT s.slsOrdNum, s.slsPrdKey, s.slsOrderDt, s.slsSales, s.slsQuantity, v.prdId, v.catId, v.prdCost
FROM silver_sales s
LEFT JOIN silver_products v
  ON v.prdKey = s.slsPrdKey AND v.prdStartDt <= s.slsOrderDt AND (v.prdEndDt IS NULL OR s.slsOrderDt <= v.prdEndDt)
"""


def agg_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales, units, orders and customers with running total and month-over-month change."""
    s = star(spark, folder, prepare=True)
    return plan.agg_sales_monthly_from_lines(s.sales, s.product_rows, s.customer_rows, **s.counts())


def report_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, spend, units and first and last order date per customer."""
    s = star(spark, folder, prepare=True)
    return plan.report_customer_orders(s.fact_sales, s.dim_customer, s.customer_count)


def customer_segments_rule(spark: SparkSession, folder: str) -> DataFrame:
    """VIP, Regular or New segment per customer from relationship length and spend."""
    s = star(spark, folder, prepare=True)
    return plan.customer_segments_rule(plan.report_customer_orders(s.fact_sales, s.dim_customer, s.customer_count))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units, orders, cost, margin and in-category rank per sold product."""
    s = star(spark, folder, prepare=True)
    return plan.product_performance(s.fact_sales, s.dim_products, s.product_count)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-selling products of each category, ties included."""
    s = star(spark, folder, prepare=True)
    return plan.top_products_per_category(plan.product_performance(s.fact_sales, s.dim_products, s.product_count))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each product category's share of all sales."""
    s = star(spark, folder, prepare=True)
    return plan.category_share(s.sales, s.product_rows, s.customer_rows, **s.counts())


def sales_yoy_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per category with prior-year sales and the change."""
    s = star(spark, folder, prepare=True)
    return plan.sales_yoy_by_category(s.sales, s.product_rows, s.customer_rows, **s.counts())


def sales_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line through each category's monthly sales."""
    s = star(spark, folder, prepare=True)
    return plan.sales_trend_fit(s.sales, s.product_rows, s.customer_rows, **s.counts())


def fulfilment_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Days to ship, early shipments and late shipments per order month."""
    return plan.fulfilment_lead_times(star(spark, folder).sales)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-order cohort ordering again in each later month."""
    return plan.customer_cohort_retention(star(spark, folder).sales)


def new_vs_returning_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per month split into first-time and returning."""
    return plan.new_vs_returning_monthly(star(spark, folder).sales)


def customer_age_bands(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers and sales by age band on the as-of date."""
    clock = LoadClock.of(as_of)
    s = star(spark, folder, clock, prepare=True)
    return plan.customer_age_bands(s.sales, s.product_rows, s.customer_rows, clock.as_of, **s.counts())


def customers_by_country_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Customer counts by country and resolved gender."""
    return plan.customers_by_country_gender(star(spark, folder).customer_rows_once())


def product_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product version with validity dates and the cost change from the previous version."""
    from brickyard.plans.silver import product_versions_with_previous_cost

    return product_versions_with_previous_cost(raw(spark, folder, "crm_prd_info"))


def fact_sales_as_of_version(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines matched to the product version valid on their order date."""
    s = star(spark, folder)
    v = s.silver["crmPrdInfo"].select(
        F.col("prdKey").alias("_vk"), F.col("prdStartDt").alias("_vs"), F.col("prdEndDt").alias("_ve"), "prdId", "catId", "prdCost"
    )
    lines = s.sales.select("slsOrdNum", "slsPrdKey", "slsOrderDt", "slsSales", "slsQuantity")
    valid = (F.col("_vs") <= F.col("slsOrderDt")) & (F.col("_ve").isNull() | (F.col("slsOrderDt") <= F.col("_ve")))
    joined = left_lookup(lines, v, "slsPrdKey", "_vk", extra=valid)
    return joined.select("slsOrdNum", "slsPrdKey", "slsOrderDt", "slsSales", "slsQuantity", "prdId", "catId", "prdCost")


def sales_by_month_country(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units and order lines per order month and customer country."""
    s = star(spark, folder, prepare=True)
    return plan.sales_by_month_country(s.sales, s.product_rows, s.customer_rows, **s.counts())


LAPSED_CUSTOMERS_SQL = f"""WITH {GOLD_CTES},
days AS (SELECT DISTINCT slsCustId, slsOrderDt AS d FROM silver_sales WHERE slsCustId IS NOT NULL AND slsOrderDt IS NOT NULL),
gaps AS (SELECT slsCustId, d, d - lag(d) OVER (PARTITION BY slsCustId ORDER BY d) AS gap FROM days),
per AS (SELECT slsCustId, count(*) AS orderDays, CAST(max(gap) AS INTEGER) AS longestGapDays, max(d) AS lastOrderDate FROM gaps GROUP BY slsCustId),
silent AS (SELECT *, CAST((SELECT max(slsOrderDt) FROM silver_sales) - lastOrderDate AS INTEGER) AS silentDays FROM per)
SELECT * FROM silent WHERE silentDays > longestGapDays"""

CUSTOMER_FIRST_CATEGORY_SQL = f"""WITH {GOLD_CTES},
lines AS (SELECT slsCustId, slsPrdKey, slsOrderDt, coalesce(slsSales, 0) AS amount, min(slsOrderDt) OVER (PARTITION BY slsCustId) AS firstOrderDate
          FROM silver_sales WHERE slsCustId IS NOT NULL AND slsOrderDt IS NOT NULL),
categories AS (SELECT DISTINCT productNumber, category FROM dim_products),
totals AS (SELECT slsCustId, firstOrderDate, category, sum(amount) AS amount
           FROM lines LEFT JOIN categories ON slsPrdKey = productNumber WHERE slsOrderDt = firstOrderDate GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY slsCustId ORDER BY amount DESC, category NULLS LAST) AS place FROM totals)
SELECT slsCustId, firstOrderDate, category FROM ranked WHERE place = 1"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {GOLD_CTES},
bought AS (SELECT DISTINCT slsOrdNum AS o, slsPrdKey AS p FROM crm_sales_details
           WHERE slsOrdNum IS NOT NULL AND slsPrdKey IN (SELECT prdKey FROM silver_products WHERE prdKey IS NOT NULL)),
per AS (SELECT p, count(*) AS orders FROM bought GROUP BY p),
pairs AS (SELECT a.p AS productA, b.p AS productB, count(*) AS ordersTogether FROM bought a JOIN bought b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT productA, productB, ordersTogether, x.orders AS ordersA, y.orders AS ordersB,
       CAST(ordersTogether AS DOUBLE) * (SELECT count(DISTINCT o) FROM bought) / (CAST(x.orders AS DOUBLE) * y.orders) AS lift
FROM pairs JOIN per x ON x.p = productA JOIN per y ON y.p = productB"""


def lapsed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers gone quiet for longer than they ever paused between orders."""
    return plan.lapsed_customers(star(spark, folder).sales)


def customer_first_category(spark: SparkSession, folder: str) -> DataFrame:
    """The product category of each customer's first order."""
    s = star(spark, folder)
    return plan.customer_first_category(s.sales, s.product_rows_once())


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that share orders, with how much more often they do than by chance."""
    return plan.products_bought_together(raw(spark, folder, "crm_sales_details"), star(spark, folder).silver["crmPrdInfo"])


RECONCILE_SALES_TOTALS_SQL = f"""WITH {GOLD_CTES},
raw AS (SELECT CAST(date_trunc('month', {date_sql('slsOrderDt')}) AS DATE) AS orderMonth, sum(coalesce(slsSales, 0)) AS amount FROM crm_sales_details GROUP BY 1),
clean AS (SELECT CAST(date_trunc('month', slsOrderDt) AS DATE) AS orderMonth, sum(coalesce(slsSales, 0)) AS amount FROM silver_sales GROUP BY 1),
fact AS (SELECT CAST(date_trunc('month', orderDate) AS DATE) AS orderMonth, sum(coalesce(salesAmount, 0)) AS amount,
                sum(CASE WHEN customerKey IS NULL OR productKey IS NULL THEN coalesce(salesAmount, 0) ELSE 0 END) AS unmatched FROM fact_sales GROUP BY 1)
SELECT raw.orderMonth, CAST(raw.amount AS BIGINT) AS rawSales, CAST(clean.amount - raw.amount AS BIGINT) AS repairChange,
       CAST(fact.amount - clean.amount AS BIGINT) AS repeatChange, CAST(fact.amount AS BIGINT) AS factSales, CAST(fact.unmatched AS BIGINT) AS unmatchedSales
FROM raw JOIN clean ON raw.orderMonth IS NOT DISTINCT FROM clean.orderMonth JOIN fact ON raw.orderMonth IS NOT DISTINCT FROM fact.orderMonth"""


def reconcile_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """What repairs, repeated dimension rows and missing matches do to each month's sales total."""
    s = star(spark, folder, prepare=True)
    return plan.reconcile_sales_totals(raw(spark, folder, "crm_sales_details"), s.product_rows, s.customer_rows, **s.counts())
