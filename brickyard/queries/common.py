"""Shared inputs of the named queries: load dates, raw tables, silver and gold frames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from brickyard.operators.keys import dense_number
from brickyard.operators.materialize import Materialized, materialize
from brickyard.plans import gold, silver
from brickyard.sources.tables import read_all_raw, read_raw


def default_as_of() -> dt.date:
    """Today's date in UTC: the default as-of date of a load."""
    return dt.datetime.now(dt.timezone.utc).date()


def default_load_ts(as_of: dt.date) -> dt.datetime:
    """Midnight of ``as_of``: the load timestamp used when none is given."""
    return dt.datetime.combine(as_of, dt.time())


@dataclass(frozen=True)
class LoadClock:
    as_of: dt.date
    load_ts: dt.datetime

    @staticmethod
    def of(as_of: dt.date | None = None, load_ts: dt.datetime | None = None) -> "LoadClock":
        as_of = as_of or default_as_of()
        return LoadClock(as_of, load_ts or default_load_ts(as_of))


def raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_raw(spark, folder, table)


class SilverFrames(Mapping):
    """The six silver tables over the raw extracts in ``folder``, each built on first use.

    A query that needs one table reads one extract; ``prefetch`` opens several
    extracts concurrently when a query needs them all.
    """

    _SOURCES = {
        "crmCustInfo": "crm_cust_info",
        "crmPrdInfo": "crm_prd_info",
        "crmSalesDetails": "crm_sales_details",
        "erpCustAz12": "erp_cust_az12",
        "erpLocA101": "erp_loc_a101",
        "erpPxCatG1V2": "erp_px_cat_g1v2",
    }

    def __init__(self, spark: SparkSession, folder: str, clock: LoadClock):
        self.spark, self.folder, self.clock = spark, folder, clock
        self._built: dict[str, DataFrame] = {}

    def prefetch(self, names: list[str] | None = None) -> "SilverFrames":
        wanted = [n for n in (names or list(self._SOURCES)) if n not in self._built]
        if wanted:
            raw = read_all_raw(self.spark, self.folder, [self._SOURCES[n] for n in wanted])
            for n in wanted:
                self._built[n] = self._build(n, raw[self._SOURCES[n]])
        return self

    def _build(self, name: str, raw: DataFrame) -> DataFrame:
        c = self.clock
        builders = {
            "crmCustInfo": lambda: silver.silver_customers(raw, c.load_ts),
            "crmPrdInfo": lambda: silver.silver_products(raw, c.load_ts),
            "crmSalesDetails": lambda: silver.silver_sales(raw, c.load_ts),
            "erpCustAz12": lambda: silver.silver_demographics(raw, c.as_of, c.load_ts),
            "erpLocA101": lambda: silver.silver_locations(raw, c.load_ts),
            "erpPxCatG1V2": lambda: silver.silver_categories(raw, c.load_ts),
        }
        return builders[name]()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._SOURCES:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name, read_raw(self.spark, self.folder, self._SOURCES[name]))
        return self._built[name]

    def __iter__(self):
        return iter(self._SOURCES)

    def __len__(self) -> int:
        return len(self._SOURCES)


def silver_frames(spark: SparkSession, folder: str, clock: LoadClock) -> SilverFrames:
    """The six silver tables over the raw extracts in ``folder``, built on first use."""
    return SilverFrames(spark, folder, clock)


class Star:
    """Silver tables, dimension rows and the fact over one folder, built on first use.

    The rows of each dimension are computed once and checkpointed, with their
    exact count; every later use (numbering, lookups, checks) reads those rows
    and takes its join strategy from that count.
    """

    def __init__(self, silver_tables: SilverFrames):
        self.silver = silver_tables

    def prepare(self) -> "Star":
        """Open all extracts concurrently and materialize both dimensions' rows as concurrent jobs."""
        from concurrent.futures import ThreadPoolExecutor

        self.silver.prefetch()
        with ThreadPoolExecutor(max_workers=2) as pool:
            done = [pool.submit(lambda: self._customers), pool.submit(lambda: self._products)]
            for f in done:
                f.result()
        return self

    @property
    def sales(self) -> DataFrame:
        return self.silver["crmSalesDetails"]

    @cached_property
    def _customers(self) -> Materialized:
        s = self.silver
        return materialize(gold.customer_rows(s["crmCustInfo"], s["erpCustAz12"], s["erpLocA101"]))

    @cached_property
    def _products(self) -> Materialized:
        return materialize(gold.product_rows(self.silver["crmPrdInfo"], self.silver["erpPxCatG1V2"]))

    def customer_rows_once(self) -> DataFrame:
        """The enriched customer rows for a query that reads them once: not checkpointed."""
        s = self.silver
        return gold.customer_rows(s["crmCustInfo"], s["erpCustAz12"], s["erpLocA101"])

    def product_rows_once(self) -> DataFrame:
        """The current product rows for a query that reads them once: not checkpointed."""
        return gold.product_rows(self.silver["crmPrdInfo"], self.silver["erpPxCatG1V2"])

    @property
    def customer_rows(self) -> DataFrame:
        return self._customers.df

    @property
    def product_rows(self) -> DataFrame:
        return self._products.df

    @property
    def customer_count(self) -> int:
        return self._customers.rows

    @property
    def product_count(self) -> int:
        return self._products.rows

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dense_number(self.customer_rows, ["customerId"], "customerKey")

    @cached_property
    def dim_products(self) -> DataFrame:
        return dense_number(self.product_rows, ["startDate", "productNumber"], "productKey")

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.sales, self.dim_products, self.dim_customer, self.product_count, self.customer_count)

    def counts(self) -> dict[str, int]:
        """Known row counts of the dimension rows, for the lookups of reports."""
        return {"product_count": self.product_count, "customer_count": self.customer_count}


def star(spark: SparkSession, folder: str, clock: LoadClock | None = None, prepare: bool = False) -> Star:
    """The star schema over the raw extracts in ``folder``.

    Parts are built on first use; with ``prepare`` both dimensions are built
    now, concurrently, for queries that need both.
    """
    s = Star(silver_frames(spark, folder, clock or LoadClock.of()))
    return s.prepare() if prepare else s
