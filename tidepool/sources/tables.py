"""Readers for the project's Parquet tables, with explicit column lists.

Selecting the needed columns right at the scan lets Parquet skip the rest
(column pruning shows as ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
