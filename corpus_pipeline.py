"""From raw documents to training shards, stage by stage.

Each stage takes the documents that the one before kept, as a stored table,
and returns those it keeps with all their columns; the last one adds the
shard and the place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.decontaminate import find_benchmark_passages
from brickyard.llm.jaccard import near_duplicates
from brickyard.llm.language import UNKNOWN, fit_languages, identify_languages
from brickyard.llm.mixing import mix_sources
from brickyard.llm.rows import attach, row_key, sized
from brickyard.llm.sharding import shard_documents
from brickyard.operators.materialize import materialize

# Least part of a text's characters that must be words of known languages.
LEAST_LANGUAGE_SHARE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in no language, such as numbers and signs, or in none for the most part.

    A text may be in several languages.  If no document has a label to learn from, all texts with letters are kept.
    """
    model = fit_languages(docs.select("lang", "text"))
    if not model.names:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    found = identify_languages(docs.select(F.struct("*").alias("doc")), model, text="doc.text")
    return found.where((F.col("lang") != UNKNOWN) & (F.col("known") >= LEAST_LANGUAGE_SHARE)).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates."""
    found = near_duplicates(docs)
    alone = found.where("group is null").select("row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")
    return attach(docs, found.where("group is not null").groupBy("group").agg(first).select("row").unionByName(alone)).select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a near copy of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = materialize(find_benchmark_passages(docs, benchmark).select("row").distinct())
    packed = docs.select(F.struct("*").alias("doc"), row_key().alias("row"))
    return packed.join(sized(found), "row", "left_anti").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    taken = mix_sources(docs).select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return attach(docs, taken.select("row")).select("doc.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``shard`` and ``slot``: sixteen shards of equal bytes, equal texts together."""
    placed = shard_documents(docs).select("row", "shard", "slot")
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    return attach(docs, placed).select(*kept, "shard", "slot")


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mixture", mix_to_weights),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each one's result stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).df
    return docs
