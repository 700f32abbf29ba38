"""The corpus operators applied to the tables of a folder, one function of ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm import decontaminate, fingerprints, importance, jaccard, language, main_text, maxent, mixing, phrases, repeats, secrets, sharding, url_rules


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(folds: int) -> Column:
    """True for the documents that models don't learn from: one part in ``folds``, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == 2


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document shares with an earlier one."""
    return repeats.find_repeats(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and other secrets in all documents."""
    return secrets.scan_secrets(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and how near they are to an edited copy and to the next document."""
    return fingerprints.fingerprint_documents(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled, by site rules and patterns."""
    return url_rules.judge_urls(_table(spark, folder, "pages"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links between near duplicates connect."""
    return jaccard.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that the sources reach their target weights."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of them."""
    docs = _table(spark, folder, "documents").withColumn("held_out", held_out(4))
    model = language.fit_languages(docs.where("not held_out").select("lang", "text"))
    found = language.identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("lang").alias("lang_pred"), "score", "spans")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a near copy of a benchmark item."""
    found = decontaminate.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.drop("row")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal bytes, equal texts together."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to a language model that learns from six sevenths of them."""
    return maxent.score_documents(_table(spark, folder, "documents").withColumn("held_out", held_out(7)))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents that is most like the benchmark's texts, by weight and chance."""
    return importance.draw_like_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages")
    return main_text.extract_main_text(pages, main_text.fit_labeller(pages))


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.rank_phrases(_table(spark, folder, "documents"))
