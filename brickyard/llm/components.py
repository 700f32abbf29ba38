"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b`` (long); connected nodes share a root.

    In each round every node joins its least neighbour and the links are drawn
    anew between the joined nodes, until none is left.  A round removes at
    least half of the nodes that aren't least among their neighbours, so few are needed.
    """
    found = None
    left = materialize(links.select("a", "b").where("a <> b").distinct())
    while found is None or left.rows:
        ends = left.df.unionByName(left.df.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))
        above = least.select(F.col("node").alias("to"), F.col("to").alias("top"))
        joined = materialize(least.join(above, "to").select("node", "top")).df
        if found is None:
            found = joined.withColumnRenamed("top", "root")
        else:
            moved = joined.withColumnRenamed("node", "root")
            found = materialize(found.join(moved, "root", "left").select("node", F.coalesce("top", "root").alias("root"))).df
        for end in ("a", "b"):
            moved = joined.withColumnRenamed("node", end)
            left_links = (left.df if end == "a" else left_links).join(moved, end)
            left_links = left_links.drop(end).withColumnRenamed("top", end)
        left = materialize(left_links.select("a", "b").where("a <> b").distinct())
    return found
