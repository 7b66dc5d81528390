"""Graph basics on edge DataFrames: vertices, degrees, profiles, slices, subgraphs.

A graph is a pair of DataFrames, ``vertices(id, ...)`` and ``edges(src, dst, ...)``.
Every edge row is an edge, so parallel edges and self-loops count everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    """An immutable pair of vertex and edge tables."""

    vertices: DataFrame
    edges: DataFrame


def vertex_ids(edges: DataFrame) -> DataFrame:
    """Distinct endpoints of the edges as ``id``."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
    )


def in_degrees(edges: DataFrame, name: str = "in_degree") -> DataFrame:
    """Incoming edge rows per vertex; vertices without one have no row."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias(name))


def out_degrees(edges: DataFrame, name: str = "out_degree") -> DataFrame:
    """Outgoing edge rows per vertex; vertices without one have no row."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias(name))


def _argmax(value: Column, key: Column) -> Column:
    # Largest value, ties to the smallest key: compare (value, -key) structs.
    return F.max(F.when(value > 0, F.struct(value.alias("v"), (-key).alias("k"))))


def graph_profile(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """One row: vertex and edge counts and the vertices of largest in- and out-degree.

    Without ``vertices`` the vertex set is the distinct endpoints; with it, the
    vertex count is its row count while degrees still count every edge row.
    Both degrees come from one ``groupBy(id)`` whose partial aggregation absorbs
    a hot vertex before the shuffle; the final aggregate is a single row.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ).alias("e")
    ).select("e.id", "e.i", "e.o", F.lit(0).alias("v"))
    if vertices is not None:
        ends = ends.unionByName(
            vertices.select("id", F.lit(0).alias("i"), F.lit(0).alias("o"), F.lit(1).alias("v"))
        )
    per_vertex = ends.groupBy("id").agg(
        F.sum("i").alias("i"), F.sum("o").alias("o"), F.sum("v").alias("v")
    )
    vertex_count = F.sum("v") if vertices is not None else F.count(F.lit(1))
    prof = per_vertex.agg(
        vertex_count.cast("long").alias("vertex_count"),
        F.sum("o").cast("long").alias("edge_count"),
        _argmax(F.col("i"), F.col("id")).alias("mi"),
        _argmax(F.col("o"), F.col("id")).alias("mo"),
    )
    return prof.select(
        "vertex_count",
        F.coalesce("edge_count", F.lit(0)).cast("long").alias("edge_count"),
        (-F.col("mi.k")).cast("long").alias("max_in_vertex"),
        F.col("mi.v").cast("long").alias("max_in_degree"),
        (-F.col("mo.k")).cast("long").alias("max_out_vertex"),
        F.col("mo.v").cast("long").alias("max_out_degree"),
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Sorted out-neighbour list of every source, repeats kept, with its length."""
    return edges.groupBy("src").agg(
        F.sort_array(F.collect_list("dst")).alias("dsts"),
        F.count(F.lit(1)).alias("out_degree"),
    )


def time_slice(
    edges: DataFrame, lo: float = 10000, hi: float = 50000, column: str = "timestamp"
) -> DataFrame:
    """Edges whose time lies in [lo, hi], both ends inclusive; null times are out."""
    return edges.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def endpoints(edges: DataFrame) -> DataFrame:
    """Every endpoint of every edge (with repeats) as ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def drop_isolated(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices that touch at least one edge."""
    return vertices.join(endpoints(edges), "id", "left_semi")


def induced_edges(edges: DataFrame, ids: DataFrame, bounded: bool = False) -> DataFrame:
    """Edges with both ends in ``ids`` (one ``id`` column; repeats in it don't matter).

    Pass ``bounded=True`` only when the id set has a known small size (a top-k
    list); it is then broadcast and both semi-joins run without a shuffle.
    """
    keep = ids.select(F.col("id")).distinct()
    if bounded:
        keep = F.broadcast(keep)
    src_in = edges.join(keep.withColumnRenamed("id", "src"), "src", "left_semi")
    return src_in.join(keep.withColumnRenamed("id", "dst"), "dst", "left_semi").select(
        *edges.columns
    )


def restrict_to_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose two ends are both ids of ``vertices``."""
    return induced_edges(edges, vertices.select("id"))
