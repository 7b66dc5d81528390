"""Corpus jobs over the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``.

Each function takes a session and the folder with the tables, runs one operator
over its whole table and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import benchmark, html, language, minhash, mixing, neighbours, passages, quality, ranking, simhash, warc
from tidepool.session import scratch_path
from tidepool.sources.tables import read_table


def _held_out(parts: int, part: int):
    """Whether a document belongs to the share that models are tested on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def web_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page as WARC captures, and list the captures read back."""
    path, boundary = scratch_path(spark, "archive"), warc.new_boundary()
    warc.write_captures(read_table(spark, sf_dir, "pages", "page_id", "url", "html"), path, boundary)
    return warc.page_captures(warc.read_records(spark, path, boundary))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents, with how much of each is there."""
    return benchmark.find_benchmark_items(
        read_table(spark, sf_dir, "documents", "doc_id", "text"), read_table(spark, sf_dir, "benchmark")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix_counts(read_table(spark, sf_dir, "documents", "doc_id", "source", "text"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has too."""
    return passages.cut_repeats(read_table(spark, sf_dir, "documents", "doc_id", "text"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text")
    labels = read_table(spark, sf_dir, "labels", "doc_id", "quality").where(~_held_out(5, 0))
    score = quality.quality_score(docs, quality.fit_quality(docs, labels))
    return docs.select("doc_id", _held_out(5, 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents", "doc_id", "text"))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~_held_out(4, 2)))
    found = docs.select("doc_id", _held_out(4, 2).alias("held_out"), language.language(docs, model).alias("_found"))
    return found.select("doc_id", "held_out", "_found.*")


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, sf_dir, "pages", "page_id", "url", "html")
    return pages.select("page_id", "url", html.main_text_column().alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(vectors, vectors.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def benchmark_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best, by full-text search."""
    return ranking.rank_documents(
        read_table(spark, sf_dir, "documents", "doc_id", "text"), read_table(spark, sf_dir, "benchmark", "item_id", "text")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return minhash.near_duplicates(read_table(spark, sf_dir, "documents", "doc_id", "text"), width=3, percent=85)
