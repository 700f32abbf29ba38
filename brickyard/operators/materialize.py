"""Computing an intermediate result once and cutting its lineage.

Multi-pass operators (dense numbering, ranking, repeated lookups into one
dimension) would otherwise recompute their whole input for every pass.  The
rows are written once, as Parquet, below the cluster's shared checkpoint
folder (``spark.checkpoint.dir``); later passes read only the columns they
need, and a lost executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brickyard.session import scratch_path


@dataclass
class Materialized:
    """Rows computed once, with their exact count."""

    df: DataFrame
    rows: int


def materialize(df: DataFrame) -> Materialized:
    """Store ``df`` as Parquet in the shared folder, counting its rows on the way."""
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    observation = Observation(f"materialize-{uuid.uuid4().hex[:8]}")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd").parquet(path)
    return Materialized(spark.read.schema(df.schema).parquet(path), int(observation.get["rows"]))
