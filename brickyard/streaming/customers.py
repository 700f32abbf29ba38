"""Merge customer extracts into the silver customer table, batch by batch.

Each micro-batch of raw customer records is merged with the stored newest
record per id using the same top-1 rule as the batch load, so the stored
table always equals ``silver_customers`` over every record seen so far.

The table is dealt into buckets by id.  A batch writes an epoch folder, named
by the batch id, with new versions of the buckets that its ids fall in; of the
others nothing is read or written.  The table is the newest version of every
bucket.  A replayed batch rebuilds its epoch from those before it, so replays
change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brickyard.operators.materialize import materialize
from brickyard.operators.versions import latest_per_key
from brickyard.plans import silver
from brickyard.sources.schemas import BRONZE_SCHEMAS
from brickyard.streaming.sales import epoch_folders

_RAW_COLUMNS = BRONZE_SCHEMAS["crm_cust_info"].fieldNames()


def bucket_versions(spark: SparkSession, target: str, before: int | None = None) -> dict[str, str]:
    """The folder with the newest version of every bucket, of all epochs or those ``before`` one, from the file listing alone."""
    found = {}
    for epoch, bucket in sorted(epoch_folders(spark, target, r"epoch=(\d+)/bucket=(\w+)")):
        if before is None or int(epoch) < before:
            found[bucket] = f"{target}/epoch={epoch}/bucket={bucket}"
    return found


def _merge_writer(target: str, buckets: int):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = bucket_versions(spark, target, before=batch_id)
        # A bucket's name ends with the number of buckets that the table began with.
        count = int(next(iter(stored)).split("of")[1]) if stored else buckets
        bucket = F.concat(F.pmod(F.xxhash64("cstId"), F.lit(count)), F.lit(f"of{count}"))
        incoming = materialize(latest_per_key(batch.select(*_RAW_COLUMNS), ["cstId"], "cstCreateDate").withColumn("bucket", bucket)).df
        touched = [stored[r["bucket"]] for r in incoming.select("bucket").distinct().collect() if r["bucket"] in stored]
        merged = incoming.drop("bucket")
        if touched:
            merged = latest_per_key(merged.unionByName(spark.read.schema(merged.schema).parquet(*touched)), ["cstId"], "cstCreateDate")
        merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").mode("overwrite").parquet(f"{target}/epoch={batch_id:012d}")

    return merge


def upsert_silver_customers(spark: SparkSession, source: str, target: str, checkpoint: str, until_done: bool = True,
                            files_per_batch: int | None = 1, buckets: int = 16) -> StreamingQuery:
    """Merge each arriving file of customer records into the newest-record table at ``target``.

    A new table gets so many ``buckets``, each of which one task writes; an existing one keeps its own number.
    """
    reader = spark.readStream.schema(BRONZE_SCHEMAS["crm_cust_info"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_writer(target, buckets)).trigger(availableNow=True).start()
    )
    if until_done:
        query.awaitTermination()
    return query


def current_silver_customers(spark: SparkSession, target: str, load_ts: dt.datetime) -> DataFrame:
    """The clean customer table from the newest version of every bucket: names trimmed, codes decoded."""
    stored = spark.read.schema(BRONZE_SCHEMAS["crm_cust_info"]).parquet(*bucket_versions(spark, target).values())
    return silver.silver_customers(stored, load_ts)
