"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix.

Each stage takes ``(spark, docs, sf_dir)`` and works on what the stage before it
kept. All but the last return the columns of ``documents``; the last returns the
mixed blocks of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import benchmark, mixing, passages, quality, simhash
from tidepool.session import scratch_path
from tidepool.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_first(docs)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those left without text go."""
    return passages.keep_new_text(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of text drawn from the sources by weight."""
    return mixing.mix_blocks(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", first_copies),
    ("repeated_passages", new_passages),
    ("decontamination", clean_of_benchmarks),
    ("mixing", mixed_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
