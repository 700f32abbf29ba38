"""Approximate and statistical analyses of the sales data.

These trade exactness for one pass and bounded memory: HyperLogLog distinct
counts, quantile sketches, the most frequent products, and k-means
segments from Spark's machine-learning library.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.plans.reports import month_start


def approx_distinct_customers_monthly(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct customers and exact line counts per order month."""
    active = sales.where(F.col("slsOrderDt").isNotNull() & F.col("slsCustId").isNotNull())
    return active.groupBy(month_start("slsOrderDt").alias("orderMonth")).agg(
        F.approx_count_distinct("slsCustId", relative_error).cast("double").alias("approxCustomers"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


def approx_sales_quantiles(fact_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per category.

    ``percentile_approx`` keeps a bounded sketch per group; each returned
    value is an actual amount whose rank is within n / accuracy of the exact one.
    """
    rows = fact_rows.where(F.col("salesAmount").isNotNull())
    q = F.percentile_approx("salesAmount", [0.5, 0.9], accuracy)
    out = rows.groupBy("category").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    return out.select(
        "category", "n", F.col("_q")[0].cast("double").alias("medianSales"), F.col("_q")[1].cast("double").alias("p90Sales")
    )


# Stands for a missing product number while lines are counted.
_NO_PRODUCT = "\x00"


def approx_heavy_products(raw_sales: DataFrame, report_share: float = 0.01, max_error: float = 0.001) -> DataFrame:
    """Product numbers holding at least ``report_share`` of all lines, from one pass."""
    # At most 1 / report_share products hold that share; the sketch keeps enough others to count them closely.
    named = F.coalesce("slsPrdKey", F.lit(_NO_PRODUCT))
    top = F.call_function("approx_top_k", named, F.lit(int(1 / report_share) + 1), F.lit(int(4 / max_error)))
    found = raw_sales.agg(top.alias("top"), F.count(F.lit(1)).alias("lines")).select("lines", F.inline("top"))
    return found.where((F.col("count") >= report_share * F.col("lines") - max_error * F.col("lines") / 2) & (F.col("item") != _NO_PRODUCT)).select(
        F.col("item").alias("slsPrdKey"), F.col("count").alias("estimatedLines")
    )


def customer_rfm(sales: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency (days since last order), frequency (orders) and spend per known customer."""
    dated = sales.where(F.col("slsCustId").isNotNull() & F.col("slsOrderDt").isNotNull())
    per = dated.groupBy("slsCustId").agg(
        F.max("slsOrderDt").alias("lastOrderDate"),
        F.count_distinct("slsOrdNum").alias("orders"),
        F.sum("slsSales").alias("totalSales"),
    )
    known = customers.select(F.col("cstId").alias("slsCustId")).where(F.col("slsCustId").isNotNull())
    rfm = per.join(known, "slsCustId", "left_semi")
    return rfm.select(
        F.col("slsCustId").alias("cstId"),
        F.datediff(F.lit(as_of), "lastOrderDate").alias("recencyDays"),
        F.col("orders").cast("long"),
        F.coalesce(F.col("totalSales"), F.lit(0)).cast("long").alias("totalSales"),
    )


def customer_segments_kmeans(rfm: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """Behavioural segments: k-means over standardized log recency, frequency and spend.

    The features are persisted for the iterations of the fit; a lost block is
    recomputed from its deterministic lineage.  Segment 0 is the cluster with
    the highest mean spend, then descending.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = rfm.select(
        "*",
        F.log1p(F.greatest(F.col("recencyDays"), F.lit(0))).alias("_r"),
        F.log1p(F.col("orders")).alias("_f"),
        F.log1p(F.greatest(F.col("totalSales"), F.lit(0))).alias("_m"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter),
    ])
    scored = pipeline.fit(features).transform(features)
    order = scored.groupBy("_cluster").agg(F.avg("_m").alias("_spend"))
    # One row per cluster: ranking the k clusters in one window is tiny.
    ranked = order.select("_cluster", F.row_number().over(Window.orderBy(F.desc("_spend"), "_cluster")).alias("_rank"))
    out = scored.join(F.broadcast(ranked), "_cluster")
    return out.select("cstId", "recencyDays", "orders", "totalSales", (F.col("_rank") - 1).cast("int").alias("segment"))


def forecast_product_demand(sales: DataFrame, products: DataFrame, first_month: dt.date, months: int = 3, monthly_decay: float = 0.93) -> DataFrame:
    """``productNumber, forecastMonth, forecastQuantity`` for ``months`` months from ``first_month``.

    The forecast is each product's units a day, averaged from its first sale on,
    times the days of the month.  A month weighs ``monthly_decay`` of the one
    after it, so that lasting changes count and single months hardly do.  Lines
    from ``first_month`` on are not used.
    """
    known = products.select("prdKey").where("prdKey is not null").distinct()
    past = sales.where(F.col("slsOrderDt") < F.lit(first_month)).select("slsPrdKey", month_start("slsOrderDt").alias("month"), F.col("slsQuantity").cast("long").alias("units"))
    start = F.lit(first_month)
    weight = lambda month: F.pow(F.lit(monthly_decay), F.months_between(start, month))
    days = lambda month: F.dayofmonth(F.last_day(month))
    monthly = past.groupBy("slsPrdKey", "month").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    per = monthly.groupBy("slsPrdKey").agg(F.sum(F.col("units") * weight(F.col("month"))).alias("units"), F.min("month").alias("since"))
    span = F.sequence("since", F.add_months(start, -1), F.expr("interval 1 month"))
    per_day = F.col("units") / F.aggregate(span, F.lit(0.0), lambda total, month: total + days(month) * weight(month))
    ahead = F.explode(F.sequence(start, F.add_months(start, months - 1), F.expr("interval 1 month")))
    rates = per.join(known, F.col("slsPrdKey") == F.col("prdKey"), "left_semi").select("slsPrdKey", F.greatest(per_day, F.lit(0.0)).alias("rate"), ahead.alias("forecastMonth"))
    return rates.select(F.col("slsPrdKey").alias("productNumber"), "forecastMonth", (F.col("rate") * days(F.col("forecastMonth"))).alias("forecastQuantity"))
