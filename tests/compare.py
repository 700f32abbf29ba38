"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2",
]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows; otherwise a short description."""
    cols, expected = duck_rows(folder, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    a, b = normalize(got_rows), normalize(expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return f"rows differ ({sum(a.values())} vs {sum(b.values())}): spark-only={only_spark} sql-only={only_sql}"
