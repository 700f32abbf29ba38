"""Comparing two extracts of one source before the newer one replaces the older."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_extracts(old: DataFrame, new: DataFrame, key: str = "slsOrdNum", amount: str = "slsSales") -> DataFrame:
    """One row for every ``key`` whose lines differ between two extracts with the same columns.

    ``change`` is new, gone or changed; ``linesRemoved`` and ``linesAdded``
    count the lines left over after pairing equal ones, and ``salesBefore`` and
    ``salesAfter`` sum ``amount``.  NULLs equal each other, also as a key.
    Equal lines are counted next to the scan and then by whole line, so even a
    key with most of the lines, such as NULL, is spread over many tasks.
    """
    both = old.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(new.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    counted = both.groupBy(*old.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))

    def left_over(side: str, other: str):
        return F.sum(F.greatest(F.col(side) - F.col(other), F.lit(0)))

    def total(side: str):
        return F.sum(F.when(F.col(side) > 0, F.col(amount) * F.col(side))).cast("long")

    per_key = counted.groupBy(key).agg(
        left_over("_old", "_new").alias("linesRemoved"), left_over("_new", "_old").alias("linesAdded"),
        total("_old").alias("salesBefore"), total("_new").alias("salesAfter"),
        F.sum("_old").alias("_before"), F.sum("_new").alias("_after"),
    )
    change = F.when(F.col("_before") == 0, "new").when(F.col("_after") == 0, "gone").otherwise("changed")
    return per_key.where("linesRemoved > 0 or linesAdded > 0").select(key, change.alias("change"), "linesRemoved", "linesAdded", "salesBefore", "salesAfter")
