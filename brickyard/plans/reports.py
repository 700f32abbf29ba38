"""Reports over the star schema.

Additive reports (sums and line counts by product or customer attributes)
are computed from the order lines through the natural keys with
``star_rollup``: lines are summed per (group, customer) next to the scan,
before the customer lookup shuffles, so a customer holding a large share of
the lines reaches that shuffle as a handful of rows.  The fact's join
fan-out (a product number or customer id on several dimension rows) is kept
by weighting each line with the number of rows it would match.

Reports that need surrogate keys or distinct counts read the fact itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions import rules as R
from brickyard.operators.joins import left_lookup
from brickyard.operators.keys import rank_desc_within
from brickyard.operators.materialize import materialize


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def months_between_calendar(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``: year difference * 12 + month difference."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def _multiplicity(rows: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more rows, with their row count; any other key matches at most once."""
    counted = rows.groupBy(F.col(key).alias("_mk")).agg(F.count(F.lit(1)).alias("_m"))
    return counted.where((F.col("_m") > 1) & F.col("_mk").isNotNull())


def star_rollup(
    sales: DataFrame,
    product_rows: DataFrame,
    customer_rows: DataFrame,
    product_attrs: list[str],
    customer_attrs: dict[str, Column],
    line_keys: dict[str, Column],
    sums: dict[str, Column],
    lines_name: str | None = None,
    product_count: int | None = None,
    customer_count: int | None = None,
) -> DataFrame:
    """Sums over the sales fact grouped by product attributes, customer attributes and line keys.

    The result equals grouping the fact joined to both dimensions, but
    neither dimension is numbered and the fact is never built.  The row
    counts of the dimension rows, when known, bound every lookup side built
    from them, so no lookup needs a counting pass.
    """
    cols = [F.col("slsPrdKey"), F.col("slsCustId")]
    cols += [c.alias(a) for a, c in line_keys.items()] + [c.alias(a) for a, c in sums.items()]
    lines = sales.select(*cols)
    if product_attrs:
        p = product_rows.select(F.col("productNumber").alias("_pn"), *product_attrs)
        lines = left_lookup(lines, p, "slsPrdKey", "_pn", right_rows=product_count).withColumn("_w", F.lit(1).cast("long"))
    else:
        lines = left_lookup(lines, _multiplicity(product_rows, "productNumber"), "slsPrdKey", "_mk", right_rows=product_count)
        lines = lines.withColumn("_w", F.coalesce(F.col("_m"), F.lit(1)).cast("long")).drop("_m")
    group = [*product_attrs, *line_keys]
    partial = lines.groupBy(*group, "slsCustId").agg(
        *[F.sum(F.col(a) * F.col("_w")).alias(a) for a in sums], F.sum("_w").alias("_lines")
    )
    if customer_attrs:
        c = customer_rows.select(F.col("customerId").alias("_cid"), *[e.alias(a) for a, e in customer_attrs.items()])
        joined = left_lookup(partial, c, "slsCustId", "_cid", right_rows=customer_count).withColumn("_cw", F.lit(1).cast("long"))
    else:
        joined = left_lookup(partial, _multiplicity(customer_rows, "customerId"), "slsCustId", "_mk", right_rows=customer_count)
        joined = joined.withColumn("_cw", F.coalesce(F.col("_m"), F.lit(1)).cast("long"))
    out = joined.groupBy(*group, *customer_attrs).agg(
        *[F.sum(F.col(a) * F.col("_cw")).cast("long").alias(a) for a in sums],
        F.sum(F.col("_lines") * F.col("_cw")).cast("long").alias(lines_name or "_lines"),
    )
    return out if lines_name else out.drop("_lines")


def fact_rows_with(
    sales: DataFrame,
    product_rows: DataFrame,
    customer_rows: DataFrame,
    product_attrs: list[str],
    line_cols: dict[str, Column],
    product_count: int | None = None,
    customer_count: int | None = None,
) -> DataFrame:
    """The fact's row multiset (with fan-out) carrying product attributes and chosen line columns."""
    lines = sales.select("slsPrdKey", "slsCustId", *[c.alias(a) for a, c in line_cols.items()])
    p = product_rows.select(F.col("productNumber").alias("_pn"), *product_attrs)
    lines = left_lookup(lines, p, "slsPrdKey", "_pn", right_rows=product_count)
    lines = left_lookup(lines, _multiplicity(customer_rows, "customerId"), "slsCustId", "_mk", right_rows=customer_count)
    copies = F.explode(F.sequence(F.lit(1), F.coalesce(F.col("_m"), F.lit(1)).cast("int")))
    return lines.select(*product_attrs, *line_cols, copies.alias("_copy")).drop("_copy")


def sales_by_category_country(sales: DataFrame, product_rows: DataFrame, customer_rows: DataFrame, product_count: int | None = None, customer_count: int | None = None) -> DataFrame:
    """Total sales and line count per (product category, customer country); NULL is its own group."""
    return star_rollup(
        sales, product_rows, customer_rows, ["category"], {"country": F.col("country")}, {},
        {"totalSales": F.col("slsSales")}, lines_name="orderLines", product_count=product_count, customer_count=customer_count,
    )


def category_share(sales: DataFrame, product_rows: DataFrame, customer_rows: DataFrame, product_count: int | None = None, customer_count: int | None = None) -> DataFrame:
    """Each category's sales and its share of all sales."""
    per = star_rollup(sales, product_rows, customer_rows, ["category"], {}, {}, {"totalSales": F.col("slsSales")}, product_count=product_count, customer_count=customer_count)
    # One row per category: the grand total over all categories is a small window.
    grand = F.sum("totalSales").over(Window.partitionBy(F.lit(1)))
    return per.select("category", "totalSales", F.try_divide(F.col("totalSales"), grand).cast("double").alias("share"))


def sales_yoy_by_category(sales: DataFrame, product_rows: DataFrame, customer_rows: DataFrame, product_count: int | None = None, customer_count: int | None = None) -> DataFrame:
    """Yearly sales per category with the prior year's sales and the change."""
    dated = sales.where(F.col("slsOrderDt").isNotNull())
    per = star_rollup(
        dated, product_rows, customer_rows, ["category"], {},
        {"orderYear": F.year("slsOrderDt").cast("int")}, {"totalSales": F.col("slsSales")}, product_count=product_count, customer_count=customer_count,
    )
    w = Window.partitionBy("category").orderBy("orderYear")
    prev_year, prev_sales = F.lag("orderYear").over(w), F.lag("totalSales").over(w)
    prior = F.when(prev_year == F.col("orderYear") - 1, prev_sales)
    out = per.withColumn("priorYearSales", prior)
    change = F.col("totalSales") - F.col("priorYearSales")
    pct = F.when(F.col("priorYearSales") != 0, change / F.col("priorYearSales"))
    return out.select(
        "category", "orderYear", "totalSales", "priorYearSales",
        change.alias("yoyChange"), pct.cast("double").alias("yoyPct"),
    )


def sales_trend_fit(sales: DataFrame, product_rows: DataFrame, customer_rows: DataFrame, product_count: int | None = None, customer_count: int | None = None) -> DataFrame:
    """Least-squares line through monthly sales per category; x counts months from January 2019."""
    dated = sales.where(F.col("slsOrderDt").isNotNull())
    x = (F.year("slsOrderDt") - 2019) * 12 + (F.month("slsOrderDt") - 1)
    monthly = star_rollup(dated, product_rows, customer_rows, ["category"], {}, {"x": x}, {"y": F.col("slsSales")}, product_count=product_count, customer_count=customer_count)
    points = monthly.where(F.col("y").isNotNull()).select("category", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    fit = points.groupBy("category").agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.var_pop("y").alias("_vy"),
    )
    enough = F.col("months") >= 2
    return fit.select(
        "category",
        F.col("months").cast("long"),
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
        F.when(enough & (F.col("_vy") > 0), F.col("_r2")).alias("r2"),
    )


def agg_sales_monthly(fact: DataFrame) -> DataFrame:
    """Monthly sales, units, orders and customers with a running total and the change from the prior month."""
    monthly = (
        fact.where(F.col("orderDate").isNotNull())
        .groupBy(month_start("orderDate").alias("orderMonth"))
        .agg(
            F.sum("salesAmount").cast("long").alias("totalSales"),
            F.sum("quantity").cast("long").alias("totalQuantity"),
            F.count_distinct("orderNumber").alias("orders"),
            F.count_distinct("customerKey").alias("customers"),
        )
    )
    return _monthly_trend(monthly)


def agg_sales_monthly_from_lines(
    sales: DataFrame,
    product_rows: DataFrame,
    customer_rows: DataFrame,
    product_count: int | None = None,
    customer_count: int | None = None,
) -> DataFrame:
    """``agg_sales_monthly`` computed from the order lines, without building the fact.

    Sums come from ``star_rollup`` (fan-out kept by weights).  Every line is
    a fact row at least once, so distinct orders are those of the lines.  A
    customer id holding k dimension rows contributes k distinct customer
    keys, so distinct keys per month are the sum of k over the month's
    distinct customer ids.
    """
    dated = sales.where(F.col("slsOrderDt").isNotNull())
    month = month_start("slsOrderDt")
    sums = star_rollup(
        dated, product_rows, customer_rows, [], {}, {"orderMonth": month},
        {"totalSales": F.col("slsSales"), "totalQuantity": F.col("slsQuantity")},
        product_count=product_count, customer_count=customer_count,
    )
    orders = dated.groupBy(month.alias("orderMonth")).agg(F.count_distinct("slsOrdNum").cast("long").alias("orders"))
    active = dated.select(month.alias("orderMonth"), "slsCustId").where(F.col("slsCustId").isNotNull()).distinct()
    keys_per_id = customer_rows.where(F.col("customerId").isNotNull()).groupBy(F.col("customerId").alias("_cid")).agg(
        F.count(F.lit(1)).alias("_keys")
    )
    with_keys = left_lookup(active, keys_per_id, "slsCustId", "_cid", right_rows=customer_count)
    customers = with_keys.groupBy("orderMonth").agg(F.coalesce(F.sum("_keys"), F.lit(0)).cast("long").alias("customers"))
    monthly = sums.join(orders, "orderMonth").join(customers, "orderMonth", "left").fillna(0, ["customers"])
    return _monthly_trend(monthly)


def _monthly_trend(monthly: DataFrame) -> DataFrame:
    """Running total and change from the previous calendar month over one row per month."""
    # One row per month: a window over all months is small.
    w = Window.partitionBy(F.lit(1)).orderBy("orderMonth")
    running = F.sum("totalSales").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev_month, prev_sales = F.lag("orderMonth").over(w), F.lag("totalSales").over(w)
    change = F.when(prev_month == F.add_months("orderMonth", -1), F.col("totalSales") - prev_sales)
    return monthly.select(
        "orderMonth", "totalSales", "totalQuantity", F.col("orders").cast("long"), F.col("customers").cast("long"),
        running.cast("long").alias("runningSales"), change.cast("long").alias("changeFromPrior"),
    )


# Lines without an order number are dealt into so many parts.
ORDERLESS_PARTS = 64


def totals_per_key(fact: DataFrame, key: str, dates: bool = False) -> DataFrame:
    """Sales, units and distinct orders of every ``key`` that isn't NULL, with ``dates`` also its first and last order date.

    Nearly every line has its own pair of key and order, so summing pairs next
    to the scan would fill a task's memory without saving rows.  The lines are
    dealt out by pair first: each task then holds its share of the pairs only.
    """
    orderless = F.when(F.col("orderNumber").isNull(), F.pmod(F.xxhash64(*fact.columns), F.lit(ORDERLESS_PARTS)).cast("int")).otherwise(0)
    pair = [key, "orderNumber", "_part"]
    lines = fact.where(F.col(key).isNotNull()).withColumn("_part", orderless)
    lines = lines.select(*pair, "salesAmount", "quantity", *["orderDate"] * dates).repartition(*pair)
    sums = {"totalSales": "salesAmount", "totalQuantity": "quantity"}
    ends = {"firstOrderDate": F.min, "lastOrderDate": F.max} if dates else {}
    per_order = lines.groupBy(*pair).agg(*[F.sum(c).alias(name) for name, c in sums.items()], *[end("orderDate").alias(name) for name, end in ends.items()])
    return per_order.groupBy(key).agg(
        F.count("orderNumber").alias("orders"), *[F.sum(name).alias(name) for name in sums], *[end(name).alias(name) for name, end in ends.items()]
    )


def report_customer_orders(fact: DataFrame, dim_customer: DataFrame, customer_count: int | None = None) -> DataFrame:
    """Orders, spend, units and first and last order per customer key.

    The fact is aggregated per key first; only the small per-customer result
    meets the dimension.
    """
    per = totals_per_key(fact, "customerKey", dates=True)
    d = dim_customer.select(F.col("customerKey").alias("_ck"), "customerId", "customerNumber")
    joined = left_lookup(per, d, "customerKey", "_ck", right_rows=customer_count)
    return joined.select(
        "customerKey", "customerId", "customerNumber", "orders", "totalSales", "totalQuantity", "firstOrderDate", "lastOrderDate"
    )


def customer_segments_rule(customer_orders: DataFrame, vip_sales: int = 5000, loyal_months: int = 12) -> DataFrame:
    """VIP, Regular or New from relationship length in months and total spend."""
    span = months_between_calendar(F.col("lastOrderDate"), F.col("firstOrderDate"))
    long_enough = F.col("lifespanMonths") >= loyal_months
    segment = (
        F.when(long_enough & (F.col("totalSales") > vip_sales), "VIP")
        .when(long_enough & (F.coalesce(F.col("totalSales") <= vip_sales, F.lit(True))), "Regular")
        .otherwise("New")
    )
    return customer_orders.select("customerKey", span.alias("lifespanMonths"), "totalSales").withColumn("segment", segment)


def product_performance(fact: DataFrame, dim_products: DataFrame, product_count: int | None = None) -> DataFrame:
    """Sales, units, orders, cost, margin and in-category sales rank per sold product.

    Cost is constant per product row, so total cost is cost times the summed
    quantity; the fact is aggregated per key before meeting the dimension.
    """
    per = totals_per_key(fact, "productKey")
    d = dim_products.select(F.col("productKey").alias("_pk"), "productNumber", "productName", "category", "cost")
    joined = left_lookup(per, d, "productKey", "_pk", right_rows=product_count)
    total_cost = (F.col("cost").cast("long") * F.col("totalQuantity")).alias("totalCost")
    out = joined.select(
        "productKey", "productNumber", "productName", "category", "totalSales", "totalQuantity", "orders", total_cost,
    ).withColumn("margin", F.col("totalSales") - F.col("totalCost"))
    return rank_desc_within(out, "category", "totalSales", "salesRank")


def top_products_per_category(performance: DataFrame, top: int = 5) -> DataFrame:
    """Products ranked within the top ``top`` of their category, ties included."""
    return performance.where(F.col("salesRank") <= top).select("category", "productKey", "productNumber", "totalSales", "salesRank")


def fulfilment_lead_times(sales: DataFrame) -> DataFrame:
    """Per order month: lines, days to ship, shipments before order and after due date."""
    dated = sales.where(F.col("slsOrderDt").isNotNull())
    days = F.datediff("slsShipDt", "slsOrderDt")
    return dated.groupBy(month_start("slsOrderDt").alias("orderMonth")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(days).cast("double").alias("avgDaysToShip"),
        F.max(days).cast("int").alias("maxDaysToShip"),
        F.count_if(F.col("slsShipDt") < F.col("slsOrderDt")).cast("long").alias("shipBeforeOrder"),
        F.count_if(F.col("slsShipDt") > F.col("slsDueDt")).cast("long").alias("shippedAfterDue"),
    )


def customer_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer, order month) pairs of dated lines with a customer id."""
    active = sales.where(F.col("slsOrderDt").isNotNull() & F.col("slsCustId").isNotNull())
    return active.select("slsCustId", month_start("slsOrderDt").alias("orderMonth")).distinct()


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers of each first-order month still ordering 0, 1, 2, ... months later."""
    months = customer_months(sales)
    cohorts = months.groupBy("slsCustId").agg(F.min("orderMonth").alias("cohortMonth"))
    sizes = cohorts.groupBy("cohortMonth").agg(F.count(F.lit(1)).alias("cohortSize"))
    activity = months.join(cohorts, "slsCustId").select(
        "cohortMonth", months_between_calendar(F.col("orderMonth"), F.col("cohortMonth")).alias("monthsSince")
    )
    counts = activity.groupBy("cohortMonth", "monthsSince").agg(F.count(F.lit(1)).alias("activeCustomers"))
    out = counts.join(sizes, "cohortMonth")
    return out.select(
        "cohortMonth", "monthsSince", F.col("activeCustomers").cast("long"), F.col("cohortSize").cast("long"),
        (F.col("activeCustomers") / F.col("cohortSize")).cast("double").alias("retention"),
    )


def new_vs_returning_monthly(sales: DataFrame) -> DataFrame:
    """Active customers per month split into first-time and returning."""
    months = customer_months(sales)
    cohorts = months.groupBy("slsCustId").agg(F.min("orderMonth").alias("orderMonth"))
    new = cohorts.groupBy("orderMonth").agg(F.count(F.lit(1)).alias("newCustomers"))
    active = months.groupBy("orderMonth").agg(F.count(F.lit(1)).alias("activeCustomers"))
    out = active.join(new, "orderMonth", "left").fillna(0, ["newCustomers"])
    return out.select(
        "orderMonth", F.col("activeCustomers").cast("long"), F.col("newCustomers").cast("long"),
        (F.col("activeCustomers") - F.col("newCustomers")).cast("long").alias("returningCustomers"),
    )


def age_in_years(birth: Column, as_of: dt.date) -> Column:
    """Whole years from ``birth`` to ``as_of``."""
    ref = F.lit(as_of)
    before_birthday = (F.month(ref) < F.month(birth)) | ((F.month(ref) == F.month(birth)) & (F.dayofmonth(ref) < F.dayofmonth(birth)))
    return F.year(ref) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(birth: Column, as_of: dt.date) -> Column:
    age = age_in_years(birth, as_of)
    return (
        F.when(birth.isNull(), "unknown").when(age < 30, "under 30").when(age < 40, "30-39")
        .when(age < 50, "40-49").when(age < 60, "50-59").otherwise("60 and over")
    )


def customer_age_bands(sales: DataFrame, product_rows: DataFrame, customer_rows: DataFrame, as_of: dt.date, product_count: int | None = None, customer_count: int | None = None) -> DataFrame:
    """Customer dimension rows and fact sales per age band on ``as_of``."""
    band = age_band(F.col("birthDate"), as_of)
    customers = customer_rows.groupBy(band.alias("ageBand")).agg(F.count(F.lit(1)).cast("long").alias("customers"))
    sold = star_rollup(sales, product_rows, customer_rows, [], {"ageBand": band}, {}, {"totalSales": F.col("slsSales")}, product_count=product_count, customer_count=customer_count)
    return customers.join(sold, "ageBand", "left").select("ageBand", "customers", "totalSales")


def customers_by_country_gender(customer_rows: DataFrame) -> DataFrame:
    """Customer dimension rows per (country, gender)."""
    return customer_rows.groupBy("country", "gender").agg(F.count(F.lit(1)).cast("long").alias("customers"))


def sales_by_month_country(sales: DataFrame, product_rows: DataFrame, customer_rows: DataFrame,
                           product_count: int | None = None, customer_count: int | None = None) -> DataFrame:
    """Sales, units and lines per order month and customer country, over the fact's rows."""
    dated = sales.where(F.col("slsOrderDt").isNotNull())
    return star_rollup(
        dated, product_rows, customer_rows, [], {"country": F.col("country")},
        {"orderMonth": month_start("slsOrderDt")}, {"totalSales": F.col("slsSales"), "totalQuantity": F.col("slsQuantity")},
        lines_name="orderLines", product_count=product_count, customer_count=customer_count,
    ).select("orderMonth", "country", "totalSales", "totalQuantity", "orderLines")


def lapsed_customers(sales: DataFrame) -> DataFrame:
    """Customers whose time since their last order is longer than every gap between their earlier ones.

    A customer has at most one order day per calendar day, however many lines,
    so the set of days stays small; sets are merged next to the scan before
    they meet.  Time ends at the latest order date of all lines.
    """
    dated = sales.where("slsOrderDt is not null")
    last_day = dated.agg(F.max("slsOrderDt").alias("lastDay"))
    per = dated.where("slsCustId is not null").groupBy("slsCustId").agg(F.array_sort(F.collect_set("slsOrderDt")).alias("days"))
    count = F.size("days")
    gaps = F.zip_with(F.slice("days", 2, count - 1), F.slice("days", 1, count - 1), lambda later, earlier: F.date_diff(later, earlier))
    measured = per.where(count > 1).select("slsCustId", count.cast("long").alias("orderDays"), F.array_max(gaps).alias("longestGapDays"), F.element_at("days", -1).alias("lastOrderDate"))
    silent = F.date_diff("lastDay", "lastOrderDate")
    return measured.join(F.broadcast(last_day)).withColumn("silentDays", silent).drop("lastDay").where("silentDays > longestGapDays")


def customer_first_category(sales: DataFrame, product_rows: DataFrame) -> DataFrame:
    """The category that brought the most sales on each customer's first order day.

    Lines are summed per customer, day and product next to the scan, so a
    customer with a large share of all lines reaches the lookup as few rows.  A
    product in several categories counts for each; ties go to the first
    category by name, NULL last.
    """
    lines = sales.where("slsCustId is not null and slsOrderDt is not null")
    amount = F.coalesce(F.col("slsSales").cast("long"), F.lit(0))
    daily = lines.groupBy("slsCustId", "slsOrderDt", "slsPrdKey").agg(F.sum(amount).alias("amount"))
    first = lines.groupBy("slsCustId").agg(F.min("slsOrderDt").alias("firstOrderDate")).withColumnRenamed("slsCustId", "_id")
    opening = daily.join(first, (F.col("slsCustId") == F.col("_id")) & (F.col("slsOrderDt") == F.col("firstOrderDate")))
    categories = product_rows.select(F.col("productNumber").alias("_pn"), "category").distinct()
    found = left_lookup(opening.select("slsCustId", "firstOrderDate", "slsPrdKey", "amount"), categories, "slsPrdKey", "_pn")
    totals = found.groupBy("slsCustId", "firstOrderDate", "category").agg(F.sum("amount").alias("amount"))
    best = F.min(F.struct(-F.col("amount"), F.col("category").isNull(), F.col("category")))
    return totals.groupBy("slsCustId", "firstOrderDate").agg(best.alias("best")).select("slsCustId", "firstOrderDate", "best.category")


# Products of one order that are paired in one task, with all products of that order.
PAIR_BLOCK = 64


def products_bought_together(sales: DataFrame, products: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Pairs of products that share an order, with the orders of each and how much more often they meet than by chance.

    An order's products are dealt into blocks of about ``block``; a task pairs
    one block with the whole order.  So even an order of the whole catalogue
    is spread over many tasks, and usual orders are one block.
    """
    known = products.select(F.col("prdKey").alias("product")).distinct()
    bought = sales.select(F.col("slsOrdNum").alias("order"), F.col("slsPrdKey").alias("product")).where("order is not null")
    bought = materialize(bought.distinct().join(known, "product", "left_semi")).df
    large = materialize(bought.groupBy("order").count().where(F.col("count") > block))
    blocks = large.df.select(F.col("order").alias("_order"), F.ceil(F.col("count") / block).cast("int").alias("_blocks"))
    dealt = left_lookup(bought, blocks, "order", "_order", right_rows=large.rows).withColumn("blocks", F.coalesce("_blocks", F.lit(1)))
    one = dealt.select("order", F.col("product").alias("productA"), F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int").alias("block"))
    whole = dealt.select("order", F.col("product").alias("productB"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = one.join(whole, ["order", "block"]).where("productA < productB").groupBy("productA", "productB").agg(F.count(F.lit(1)).alias("ordersTogether"))

    orders = materialize(bought.groupBy("product").agg(F.count(F.lit(1)).alias("orders")))
    for side in ("A", "B"):
        counted = orders.df.select(F.col("product").alias(f"_{side}"), F.col("orders").alias(f"orders{side}"))
        pairs = left_lookup(pairs, counted, f"product{side}", f"_{side}", right_rows=orders.rows)
    total = F.broadcast(bought.agg(F.count_distinct("order").alias("total")))
    lift = F.col("ordersTogether").cast("double") * F.col("total") / (F.col("ordersA").cast("double") * F.col("ordersB"))
    return pairs.join(total).select("productA", "productB", "ordersTogether", "ordersA", "ordersB", lift.alias("lift"))


def reconcile_sales_totals(raw_sales: DataFrame, product_rows: DataFrame, customer_rows: DataFrame, product_count: int | None = None, customer_count: int | None = None) -> DataFrame:
    """Per order month, what leads from the raw sales total to that of the fact.

    ``repairChange`` comes from repaired amounts and ``repeatChange`` from lines
    that match several dimension rows; ``unmatchedSales`` is what the fact holds
    without a product or a customer.  NULL amounts count as 0.
    """
    repaired = R.repaired_sales("slsSales", "slsQuantity", "slsPrice").alias("repaired")
    lines = R.parse_int_dates(raw_sales.select("slsOrderDt", "slsPrdKey", "slsCustId", F.col("slsSales").alias("raw"), repaired), ["slsOrderDt"])
    products = product_rows.groupBy(F.col("productNumber").alias("_pn")).agg(F.count(F.lit(1)).alias("_products"))
    customers = customer_rows.groupBy(F.col("customerId").alias("_cid")).agg(F.count(F.lit(1)).alias("_customers"))
    found = left_lookup(lines, products, "slsPrdKey", "_pn", right_rows=product_count)
    sums = [F.sum(F.coalesce(F.col(c).cast("long"), F.lit(0))).alias(c) for c in ("raw", "repaired")]
    per_customer = found.groupBy(month_start("slsOrderDt").alias("orderMonth"), "slsCustId", "_products").agg(*sums)
    found = left_lookup(per_customer, customers, "slsCustId", "_cid", right_rows=customer_count)
    fact = F.col("repaired") * F.coalesce("_products", F.lit(1)) * F.coalesce("_customers", F.lit(1))
    unmatched = F.when(F.col("_products").isNull() | F.col("_customers").isNull(), fact).otherwise(0)
    totals = found.groupBy("orderMonth").agg(F.sum("raw").alias("rawSales"), F.sum("repaired").alias("repaired"), F.sum(fact).alias("factSales"), F.sum(unmatched).alias("unmatchedSales"))
    return totals.select(
        "orderMonth", "rawSales", (F.col("repaired") - F.col("rawSales")).alias("repairChange"),
        (F.col("factSales") - F.col("repaired")).alias("repeatChange"), "factSales", "unmatchedSales",
    )
