"""Readers for the raw extracts stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.sources.schemas import BRONZE_SCHEMAS


def raw_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw extract, cast to its declared schema and column order.

    Casting is a projection over the scan, so filters and column pruning of a
    later plan still reach the Parquet reader.
    """
    schema = BRONZE_SCHEMAS[table]
    df = spark.read.parquet(raw_path(folder, table))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_all_raw(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Several raw extracts, opened concurrently: listing files and reading footers
    are driver-side round trips, so they overlap instead of adding up."""
    from concurrent.futures import ThreadPoolExecutor

    names = list(names or BRONZE_SCHEMAS)
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        frames = list(pool.map(lambda n: read_raw(spark, folder, n), names))
    return dict(zip(names, frames))
