"""The warehouse loads: source extracts to bronze, bronze to silver, silver to gold.

Each load writes all tables of its layer under a new batch and publishes
them together (see ``warehouse.Warehouse``), appends one audit row per table,
and returns one row per table written.  A failure leaves the layer as it
was, records the error in the audit log and raises.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.functions.rules import timestamp_ntz
from brickyard.plans import gold, silver
from brickyard.plans.warehouse import TableResult, Warehouse, new_batch_id
from brickyard.sources.csv import broken_records, read_source_csv, sound_records, source_path
from brickyard.sources.schemas import LOAD_ORDER, SOURCE_NAMES, SOURCE_SYSTEM, WAREHOUSE_NAMES

SILVER_TABLES = [WAREHOUSE_NAMES[t] for t in LOAD_ORDER]
GOLD_TABLES = ["dimCustomer", "dimProducts", "factSales"]
LAYER_TABLES = {"bronze": SILVER_TABLES, "silver": SILVER_TABLES, "gold": GOLD_TABLES}


def _results_frame(spark: SparkSession, results: list[TableResult], name_col: str, count_col: str, layer: bool = False) -> DataFrame:
    rows = [((r.layer,) if layer else ()) + (r.table, r.rows) for r in results]
    cols = (["layer"] if layer else []) + [name_col, count_col]
    schema = ", ".join(f"{c} {'bigint' if c == count_col else 'string'}" for c in cols)
    return spark.createDataFrame(rows, schema)


def with_lineage(df: DataFrame, system: str, batch_id: int, load_ts: dt.datetime, file_col: str = "_sourceFile") -> DataFrame:
    """Add the source file name, source system, batch id and load timestamp to every row."""
    return df.select(
        *[c for c in df.columns if c != file_col],
        F.col(file_col).alias("dwhSource"),
        F.lit(system).alias("dwhSystem"),
        F.lit(batch_id).cast("long").alias("dwhBatchId"),
        timestamp_ntz(load_ts).alias("dwhLoadDate"),
    )


def read_extract(spark: SparkSession, source_folder: str, table: str, lineage: tuple[int, dt.datetime] | None = None) -> DataFrame:
    """One source extract as typed rows, optionally stamped with lineage columns."""
    df = read_source_csv(spark, source_path(source_folder, table), table, with_file_name=lineage is not None)
    if lineage is not None:
        df = with_lineage(df, SOURCE_SYSTEM[table], *lineage)
    return df


def bronze_schemas() -> dict[str, T.StructType]:
    """Declared schemas of the six bronze tables, by warehouse table name."""
    from brickyard.sources.schemas import BRONZE_SCHEMAS

    return {WAREHOUSE_NAMES[t]: BRONZE_SCHEMAS[t] for t in LOAD_ORDER}


def silver_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Schemas of the six silver tables, as the cleansing transforms produce them."""
    from brickyard.sources.schemas import BRONZE_SCHEMAS

    empty = {t: spark.createDataFrame([], BRONZE_SCHEMAS[t]) for t in LOAD_ORDER}
    frames = silver.build_silver(empty, dt.date(2000, 1, 1), dt.datetime(2000, 1, 1))
    return {t: frames[t].schema for t in SILVER_TABLES}


def init_layers(spark: SparkSession, root: str, reset: bool = False) -> Warehouse:
    """Create the warehouse under ``root`` with typed, empty bronze and silver tables where missing.

    ``reset`` publishes every bronze and silver table empty; no files are deleted.
    """
    wh = Warehouse(spark, root)
    wh.init_layers({"bronze": bronze_schemas(), "silver": silver_schemas(spark)}, reset=reset)
    return wh


def load_bronze(
    spark: SparkSession,
    source_folder: str,
    root: str,
    run_id: str | None = None,
    lineage: tuple[int, dt.datetime] | None = None,
) -> list[TableResult]:
    """Reload the six bronze tables from the CSV extracts in ``source_folder``, all or nothing."""
    wh = Warehouse(spark, root)
    wh.init_layers({"bronze": bronze_schemas()})
    frames = {WAREHOUSE_NAMES[t]: (lambda t=t: read_extract(spark, source_folder, t, lineage)) for t in LOAD_ORDER}
    results = wh.write_layer("bronze", frames, run_id or uuid.uuid4().hex, names=SOURCE_NAMES)
    wh.register_views("bronze")
    return results


QUARANTINE = "quarantine"


def load_with_quarantine(spark: SparkSession, source_folder: str, root: str, run_id: str | None = None) -> list[TableResult]:
    """Reload the six bronze tables from all sound records, and set the broken ones aside.

    Broken records go to the bronze table ``quarantine`` with the reason and
    their whole text.  It replaces that of the load before, and is published
    together with the six tables or not at all.
    """
    wh = Warehouse(spark, root)
    wh.init_layers({"bronze": bronze_schemas()})
    frames = {WAREHOUSE_NAMES[t]: (lambda t=t: sound_records(spark, source_path(source_folder, t), t)) for t in LOAD_ORDER}
    broken = lambda: reduce(DataFrame.unionByName, [broken_records(spark, source_path(source_folder, t), t) for t in LOAD_ORDER])
    results = wh.write_layer("bronze", {**frames, QUARANTINE: broken}, run_id or uuid.uuid4().hex, names=SOURCE_NAMES, beside=[QUARANTINE])
    wh.register_views("bronze")
    return results


def load_silver(spark: SparkSession, root: str, as_of: dt.date, load_ts: dt.datetime, run_id: str | None = None) -> list[TableResult]:
    """Rebuild the six silver tables from the published bronze layer, all or nothing."""
    wh = Warehouse(spark, root)
    wh.init_layers()
    frames = {t: (lambda t=t: _silver_frame(wh, t, as_of, load_ts)) for t in SILVER_TABLES}
    results = wh.write_layer("silver", frames, run_id or uuid.uuid4().hex)
    wh.register_views("silver")
    return results


def _silver_frame(wh: Warehouse, table: str, as_of: dt.date, load_ts: dt.datetime, raw: DataFrame | None = None) -> DataFrame:
    """One silver table from its published bronze table, or from the given rows of it."""
    raw = wh.table("bronze", table) if raw is None else raw
    builders = {
        "crmCustInfo": lambda: silver.silver_customers(raw, load_ts),
        "crmPrdInfo": lambda: silver.silver_products(raw, load_ts),
        "crmSalesDetails": lambda: silver.silver_sales(raw, load_ts),
        "erpCustAz12": lambda: silver.silver_demographics(raw, as_of, load_ts),
        "erpLocA101": lambda: silver.silver_locations(raw, load_ts),
        "erpPxCatG1V2": lambda: silver.silver_categories(raw, load_ts),
    }
    return builders[table]()


def reload_silver_table(
    spark: SparkSession, root: str, table: str, as_of: dt.date, load_ts: dt.datetime, run_id: str | None = None
) -> list[TableResult]:
    """Rebuild one silver table from its bronze table; the other tables keep their rows."""
    if table not in SILVER_TABLES:
        raise ValueError(f"unknown silver table {table}")
    wh = Warehouse(spark, root)
    results = wh.write_layer("silver", {table: lambda: _silver_frame(wh, table, as_of, load_ts)}, run_id or uuid.uuid4().hex)
    wh.register_views("silver")
    return results


def publish_gold(spark: SparkSession, root: str, run_id: str | None = None) -> list[TableResult]:
    """Materialize the star, its date dimension and its stored reports from one silver snapshot and publish them together.

    The fact is built from the dimensions as stored in the new batch, so every
    non-NULL fact key exists in the stored dimension.  The monthly trend, the
    customer report and the flat table hold keys of the same batch.  The
    results name the two dimensions and the fact.
    """
    from brickyard.plans import reports as R

    wh = Warehouse(spark, root)
    wh.init_layers()
    s = wh.tables("silver", SILVER_TABLES)
    batch = new_batch_id()

    def stored(table: str) -> DataFrame:
        return spark.read.parquet(wh.batch_path("gold", table, batch))

    frames = {
        "dimCustomer": lambda: gold.dim_customer(s["crmCustInfo"], s["erpCustAz12"], s["erpLocA101"]),
        "dimProducts": lambda: gold.dim_products(s["crmPrdInfo"], s["erpPxCatG1V2"]),
        "factSales": lambda: gold.fact_sales(s["crmSalesDetails"], stored("dimProducts"), stored("dimCustomer")),
        "dimDate": lambda: gold.dim_date(s["crmSalesDetails"]),
        "aggSalesMonthly": lambda: R.agg_sales_monthly(stored("factSales")),
        "reportCustomerOrders": lambda: R.report_customer_orders(stored("factSales"), stored("dimCustomer")),
        "flatSales": lambda: flat_from_star(stored("factSales"), stored("dimCustomer"), stored("dimProducts")),
    }
    beside = [t for t in frames if t not in GOLD_TABLES]
    results = wh.write_layer("gold", frames, run_id or uuid.uuid4().hex, batch_id=batch, beside=beside)
    wh.register_views("gold")
    return results


def flat_from_star(fact: DataFrame, dim_customer: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Every fact row with all customer and product attributes, surrogate keys dropped."""
    from brickyard.operators.joins import left_lookup

    c = dim_customer.select(F.col("customerKey").alias("_ck"), *[x for x in gold.DIM_CUSTOMER_COLUMNS if x != "customerKey"])
    p = dim_products.select(F.col("productKey").alias("_pk"), "productNumber", "productName", "category", "subCategory",
                            "maintenance", "cost", "productLine")
    joined = left_lookup(left_lookup(fact, c, "customerKey", "_ck"), p, "productKey", "_pk")
    return joined.drop("customerKey", "productKey", "createDate")


def refresh_warehouse(
    spark: SparkSession,
    source_folder: str,
    root: str,
    as_of: dt.date,
    load_ts: dt.datetime,
    start_from: str = "bronze",
    run_id: str | None = None,
) -> list[TableResult]:
    """Source extracts to star schema: bronze, then silver, then gold, each published all or nothing.

    ``start_from`` resumes a stopped run at the layer that failed; earlier
    layers keep what they published.  A failure stops the run with the error,
    which the audit log records.
    """
    run_id = run_id or uuid.uuid4().hex
    steps = ["bronze", "silver", "gold"]
    results: list[TableResult] = []
    for step in steps[steps.index(start_from):]:
        if step == "bronze":
            results += load_bronze(spark, source_folder, root, run_id)
        elif step == "silver":
            results += load_silver(spark, root, as_of, load_ts, run_id)
        else:
            results += publish_gold(spark, root, run_id)
    return results


def refresh_increment(spark: SparkSession, source_folder: str, root: str, batch_id: str, as_of: dt.date, load_ts: dt.datetime) -> list[TableResult]:
    """Add a batch of new extract rows to a loaded warehouse; it then holds what a full refresh of all rows would give.

    Raw rows and those cleaned one by one are added beside the stored ones.
    Customers and product versions are decided anew for the keys that the
    batch names, and kept as they are for all others.  The star is rebuilt,
    because new customers and products move its surrogate keys.

    Each layer is published once under ``batch_id``: a finished batch changes
    nothing when it is repeated, and a stopped one goes on at the layer it
    didn't publish.  Returns the rows of every table afterwards.
    """
    wh = Warehouse(spark, root)
    done = {row["layer"]: row["batchId"] for row in wh.publications() if row["runId"] == batch_id}
    if "bronze" not in done:
        frames = {WAREHOUSE_NAMES[t]: (lambda t=t: read_extract(spark, source_folder, t)) for t in LOAD_ORDER}
        done["bronze"] = new_batch_id()
        wh.write_layer("bronze", frames, batch_id, batch_id=done["bronze"], added=list(frames), names=SOURCE_NAMES)
    if "silver" not in done:
        frames = {t: (lambda t=t: _silver_increment(wh, t, done["bronze"], as_of, load_ts)) for t in SILVER_TABLES}
        wh.write_layer("silver", frames, batch_id, added=[t for t in SILVER_TABLES if t in _CLEANED_ROW_BY_ROW])
    if "gold" not in done:
        publish_gold(spark, root, batch_id)
    wh.open()
    counted = {layer: wh.tables(layer, tables) for layer, tables in LAYER_TABLES.items()}
    return [TableResult(layer, SOURCE_NAMES[t] if layer == "bronze" else t, df.count()) for layer, tables in counted.items() for t, df in tables.items()]


# Silver tables whose rows depend on one raw row each, and on nothing else that a later load may change.
_CLEANED_ROW_BY_ROW = {"crmSalesDetails", "erpLocA101", "erpPxCatG1V2"}
# Silver tables whose rows depend on all raw rows of one key, as SQL: the key in the raw table and in the silver one.
_DECIDED_BY_KEY = {
    "crmCustInfo": ("cstId", "cstId"),
    "crmPrdInfo": ("struct(replace(substring(prdKey, 1, 5), '-', '_'), substring(prdKey, 7))", "struct(catId, prdKey)"),
}


def _silver_increment(wh: Warehouse, table: str, bronze_batch: str, as_of: dt.date, load_ts: dt.datetime) -> DataFrame:
    """The rows that a bronze batch adds to a silver table, or the whole table where it changes stored rows."""
    new = wh.spark.read.parquet(wh.batch_path("bronze", table, bronze_batch))
    if table in _CLEANED_ROW_BY_ROW:
        return _silver_frame(wh, table, as_of, load_ts, new)
    if table not in _DECIDED_BY_KEY:
        return _silver_frame(wh, table, as_of, load_ts)
    raw_key, silver_key = (F.expr(key) for key in _DECIDED_BY_KEY[table])
    touched = new.select(raw_key.alias("_key")).distinct()
    raw, stored = wh.table("bronze", table), wh.table("silver", table)
    again = raw.join(touched, raw_key.eqNullSafe(F.col("_key")), "left_semi")
    kept = stored.join(touched, silver_key.eqNullSafe(F.col("_key")), "left_anti")
    return kept.unionByName(_silver_frame(wh, table, as_of, load_ts, again))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Open a stored warehouse in this session and count every table of its layers by name."""
    Warehouse(spark, root).open()
    rows = [(layer, t, spark.table(f"{layer}.{t}").count()) for layer, tables in LAYER_TABLES.items() for t in tables]
    return spark.createDataFrame(rows, "schemaName string, tableName string, rowCount bigint")


def results_frame(spark: SparkSession, results: list[TableResult], name_col: str = "tableName", count_col: str = "rowCount",
                  layer: bool = False) -> DataFrame:
    """The per-table results of a load as a small DataFrame."""
    return _results_frame(spark, results, name_col, count_col, layer)


def reconcile_bronze_counts(spark: SparkSession, source_folder: str, root: str) -> DataFrame:
    """Rows in each source file against rows in its published bronze table."""
    from brickyard.sources.csv import data_line_count

    wh = Warehouse(spark, root)
    stored = wh.tables("bronze", SILVER_TABLES)
    rows = []
    for t in LOAD_ORDER:
        source_rows = data_line_count(spark, source_path(source_folder, t))
        loaded = stored[WAREHOUSE_NAMES[t]].count()
        rows.append((t, source_rows, loaded, loaded - source_rows))
    return spark.createDataFrame(rows, "tableName string, sourceRows bigint, loadedRows bigint, difference bigint")


def check_source_header(spark: SparkSession, source_folder: str) -> DataFrame:
    """Header fields of each source file that differ from the declared column at their position.

    A position past the end of either side reports NULL for the missing name.
    """
    from brickyard.sources.csv import header_fields
    from brickyard.sources.schemas import BRONZE_SCHEMAS

    parts = []
    for t in LOAD_ORDER:
        declared = [f.name for f in BRONZE_SCHEMAS[t].fields]
        headers = header_fields(spark, source_path(source_folder, t)).select("fields").distinct()
        decl = F.array(*[F.lit(n) for n in declared])
        width = F.greatest(F.size("fields"), F.lit(len(declared)))
        positions = headers.select(
            "fields", F.explode(F.sequence(F.lit(1), width)).alias("position")
        )
        cmp = positions.select(
            F.lit(t).alias("tableName"),
            F.col("position").cast("int"),
            F.when(F.col("position") <= len(declared), F.element_at(decl, F.col("position"))).alias("declaredName"),
            F.when(F.col("position") <= F.size("fields"), F.element_at("fields", F.col("position"))).alias("headerName"),
        )
        parts.append(cmp.where(~F.equal_null(F.col("declaredName"), F.col("headerName"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
