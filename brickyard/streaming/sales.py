"""Streaming jobs over raw order lines arriving as Parquet files.

* ``stream_silver_sales`` appends the cleansed form of each new line to a
  Parquet table; the file sink's commit log makes each micro-batch land once.
* ``stream_monthly_sales`` and ``stream_sales_quality_counts`` keep running
  totals in Spark's state store.  Late lines, dated long before lines already
  seen, simply update their month: no watermark drops them, and the state is
  one row per month or rule, so it stays small.
* ``stream_fact_sales`` looks up surrogate keys in the published dimensions
  when each micro-batch arrives.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brickyard.functions import rules as R
from brickyard.plans import silver
from brickyard.plans.reports import month_start
from brickyard.sources.schemas import BRONZE_SCHEMAS

RULES = [
    "bad_order_date", "bad_ship_date", "bad_due_date", "order_after_ship", "inconsistent_measures",
    "null_customer", "null_product",
]


def read_sales_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Raw order lines from the Parquet files of ``folder``, oldest files first."""
    reader = spark.readStream.schema(BRONZE_SCHEMAS["crm_sales_details"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query: StreamingQuery, until_done: bool) -> None:
    if until_done:
        query.awaitTermination()


def stream_silver_sales(spark: SparkSession, source: str, target: str, checkpoint: str, until_done: bool = True,
                        files_per_batch: int | None = 1) -> StreamingQuery:
    """Append the cleansed form of every new raw order line to the Parquet table at ``target``.

    ``dwhCreateDate`` is the micro-batch's timestamp.
    """
    clean = silver.clean_sales_columns(read_sales_stream(spark, source, files_per_batch))
    stamped = clean.withColumn("dwhCreateDate", F.current_timestamp().cast("timestamp_ntz"))
    query = (
        stamped.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    _run(query, until_done)
    return query


def monthly_sales_totals(lines: DataFrame) -> DataFrame:
    """Lines, repaired sales and quantity per order month of the parsed order date."""
    clean = silver.clean_sales_columns(lines).where(F.col("slsOrderDt").isNotNull())
    return clean.groupBy(month_start("slsOrderDt").alias("orderMonth")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("slsSales").cast("long").alias("totalSales"),
        F.sum("slsQuantity").cast("long").alias("totalQuantity"),
    )


def _overwrite_sink(target: str):
    """A micro-batch writer replacing ``target`` with the complete result of the batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/epoch={batch_id:012d}")

    return write


def _merge_sink(target: str, key: str):
    """A micro-batch writer merging updated rows into the stored table by ``key``.

    The merged table is written as the batch's own epoch, built from the
    epoch before it, so a replayed batch rebuilds the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [e for e in epoch_numbers(spark, target) if e < batch_id] if batch_id > 0 else []
        merged = batch
        if earlier:
            stored = spark.read.parquet(f"{target}/epoch={earlier[-1]:012d}")
            merged = stored.join(batch.select(key), key, "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{target}/epoch={batch_id:012d}")

    return write


def stream_monthly_sales(spark: SparkSession, source: str, target: str, checkpoint: str, until_done: bool = True,
                         files_per_batch: int | None = 1) -> StreamingQuery:
    """Keep monthly totals current as order lines stream in, late lines included.

    The aggregate's state is checkpointed with the stream's progress, so a
    restart resumes exactly once.  Each micro-batch emits only the months it
    changed, merged into the stored totals under a new epoch folder (see
    ``latest_epoch``).  No line is ever dropped, whatever order the files
    arrive in; the state holds one row per calendar month.
    """
    totals = monthly_sales_totals(read_sales_stream(spark, source, files_per_batch))
    query = (
        totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_sink(target, "orderMonth")).trigger(availableNow=True).start()
    )
    _run(query, until_done)
    return query


def rule_violations(lines: DataFrame) -> DataFrame:
    """One row per (line, violated rule) of the running quality counts."""
    raw = lines.select(*BRONZE_SCHEMAS["crm_sales_details"].fieldNames())
    checks = {
        "bad_order_date": ~F.coalesce(R.is_int_date("slsOrderDt"), F.lit(False)),
        "bad_ship_date": ~F.coalesce(R.is_int_date("slsShipDt"), F.lit(False)),
        "bad_due_date": ~F.coalesce(R.is_int_date("slsDueDt"), F.lit(False)),
        "order_after_ship": F.coalesce(F.col("slsOrderDt") > F.col("slsShipDt"), F.lit(False)),
        "inconsistent_measures": R.is_inconsistent_measures("slsSales", "slsQuantity", "slsPrice"),
        "null_customer": F.col("slsCustId").isNull(),
        "null_product": F.col("slsPrdKey").isNull(),
    }
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return raw.select(F.explode(F.array_compact(flags)).alias("rule"))


def quality_counts(lines: DataFrame) -> DataFrame:
    return rule_violations(lines).groupBy("rule").agg(F.count(F.lit(1)).cast("long").alias("violations"))


def stream_sales_quality_counts(spark: SparkSession, source: str, target: str, checkpoint: str, until_done: bool = True,
                                files_per_batch: int | None = 1) -> StreamingQuery:
    """Running violation counts per data-quality rule over streaming order lines."""
    counts = quality_counts(read_sales_stream(spark, source, files_per_batch))
    query = (
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_sink(target)).trigger(availableNow=True).start()
    )
    _run(query, until_done)
    return query


def epoch_folders(spark: SparkSession, target: str, pattern: str) -> set:
    """What the groups of ``pattern`` match in the folders of the files under ``target``, from the file listing alone."""
    import re

    try:
        files = spark.read.schema("epoch int").parquet(target).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {m.groups() for f in files if (m := re.search(f"/{pattern}/", f))}


def epoch_numbers(spark: SparkSession, target: str) -> list[int]:
    """The epochs written under ``target``."""
    return sorted(int(epoch) for (epoch,) in epoch_folders(spark, target, r"epoch=(\d+)"))


def latest_epoch(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete result written by a complete-mode job; older epochs are not read."""
    newest = epoch_numbers(spark, target)[-1]
    return spark.read.parquet(f"{target}/epoch={newest:012d}")


def keys_of(batch: DataFrame, column: str, max_broadcast_rows: int) -> tuple[DataFrame, bool]:
    """The distinct non-NULL values of ``column`` in a micro-batch, and whether they are few enough to broadcast."""
    keys = batch.select(F.col(column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return keys, keys.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows


def narrowed(dim: DataFrame, dim_key: str, keys: DataFrame, small: bool) -> DataFrame:
    """The dimension rows whose key occurs in ``keys``: a semi join, broadcasting the keys when few."""
    right = F.broadcast(keys) if small else keys
    return dim.join(right, dim[dim_key] == right["_key"], "left_semi")


def fact_batch(lines: DataFrame, dim_products: DataFrame, dim_customer: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """The fact rows of one micro-batch of clean order lines.

    Each dimension is first narrowed to the keys the batch holds, so a large
    dimension is filtered where it is stored instead of being shuffled for
    every batch; the lookups then use the usual size-checked joins.
    """
    from brickyard.plans import gold

    product_keys, few_products = keys_of(lines, "slsPrdKey", max_broadcast_rows)
    customer_keys, few_customers = keys_of(lines, "slsCustId", max_broadcast_rows)
    products = narrowed(dim_products.select("productNumber", "productKey"), "productNumber", product_keys, few_products)
    customers = narrowed(dim_customer.select("customerId", "customerKey"), "customerId", customer_keys, few_customers)
    return gold.fact_sales(lines, products, customers)


def stream_fact_sales(
    spark: SparkSession,
    source: str,
    dim_products: DataFrame,
    dim_customer: DataFrame,
    target: str,
    checkpoint: str,
    until_done: bool = True,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Append new order lines to the sales fact, looking up surrogate keys as they arrive.

    The dimensions are those given when the job starts; a line whose product or customer is not yet known keeps a NULL key.  A
    batch writes its rows under its own batch id, so a batch replayed after a
    stop replaces its own output instead of adding to it.
    """
    clean = silver.clean_sales_columns(read_sales_stream(spark, source, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is read for the keys it holds and again for its rows.
        batch.persist()
        try:
            fact_batch(batch, dim_products, dim_customer).write.mode("overwrite").parquet(f"{target}/batch={batch_id:012d}")
        finally:
            batch.unpersist()

    query = (
        clean.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
        .trigger(availableNow=True).start()
    )
    _run(query, until_done)
    return query


def fact_table(spark: SparkSession, target: str) -> DataFrame:
    """All fact rows appended by ``stream_fact_sales``."""
    return spark.read.parquet(target).drop("batch")
