"""Headed TSV files of a temporal property graph, renamed by position.

Header names are ignored; columns take the given names in order. Declared
types skip the inference pass, and FAILFAST makes a row with another column
count fail the job instead of being padded or cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.operators.graph import Graph

VERTEX_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("type", T.StringType())]
)
ACTION_SCHEMA = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed TSV file, naming its columns by position from ``schema``."""
    header = spark.read.text(path).limit(1).collect()
    if header and len(header[0].value.split("\t")) != len(schema.fields):
        raise ValueError(
            f"{path}: header has {len(header[0].value.split(chr(9)))} columns, "
            f"expected {len(schema.fields)}"
        )
    return (
        spark.read.schema(schema)
        .options(header="true", sep="\t", nullValue="", mode="FAILFAST")
        .csv(path)
    )


def read_property_graph(spark: SparkSession, vertex_path: str, action_path: str) -> Graph:
    """Vertices ``(id, type)`` and actions ``(src, dst, timestamp)`` from two TSV files."""
    return Graph(
        read_tsv(spark, vertex_path, VERTEX_SCHEMA), read_tsv(spark, action_path, ACTION_SCHEMA)
    )
