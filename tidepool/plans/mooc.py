"""Interaction-graph jobs over ``mooc_vertices`` and ``mooc_actions``.

Actions are timed edges between learners and course items; the motif jobs work
on the slice of actions between 10000 and 50000 seconds whose two ends are
known vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.graph import (
    drop_isolated,
    graph_profile,
    in_degrees,
    out_degrees,
    time_slice,
)
from tidepool.operators.incidents import count_by
from tidepool.operators.iteration import materialize
from tidepool.operators import motifs as M
from tidepool.operators.reach import busiest_source, earliest_reach
from tidepool.operators.sessions import sessions
from tidepool.sources.property_graph import read_property_graph
from tidepool.sources.tables import read_table

LO, HI = 10000, 50000

# Equivalent SQL (DuckDB dialect) over views mooc_vertices and mooc_actions.
MOOC_IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM mooc_actions GROUP BY dst"
MOOC_OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_degree FROM mooc_actions GROUP BY src"
MOOC_VERTEX_TYPE_COUNTS_SQL = "SELECT type, count(*) AS count FROM mooc_vertices GROUP BY type"
TIME_SLICE_EDGES_SQL = """
SELECT src, dst, timestamp FROM mooc_actions WHERE timestamp BETWEEN 10000 AND 50000
"""
TIME_SLICE_VERTICES_SQL = """
SELECT id, type FROM mooc_vertices WHERE id IN (
  SELECT src FROM mooc_actions WHERE timestamp BETWEEN 10000 AND 50000
  UNION SELECT dst FROM mooc_actions WHERE timestamp BETWEEN 10000 AND 50000)
"""
MOOC_TIME_SLICE_SQL = f"""
SELECT (SELECT count(*) FROM ({TIME_SLICE_VERTICES_SQL})) AS vertex_count,
       (SELECT count(*) FROM mooc_actions WHERE timestamp BETWEEN 10000 AND 50000) AS edge_count
"""
MOOC_GRAPH_PROFILE_SQL = """
WITH i AS (SELECT dst AS id, count(*) AS d FROM mooc_actions GROUP BY dst),
o AS (SELECT src AS id, count(*) AS d FROM mooc_actions GROUP BY src)
SELECT (SELECT count(*) FROM mooc_vertices) AS vertex_count,
       (SELECT count(*) FROM mooc_actions) AS edge_count,
       (SELECT id FROM i ORDER BY d DESC, id LIMIT 1) AS max_in_vertex,
       (SELECT max(d) FROM i) AS max_in_degree,
       (SELECT id FROM o ORDER BY d DESC, id LIMIT 1) AS max_out_vertex,
       (SELECT max(d) FROM o) AS max_out_degree
"""
_SLICE = """(SELECT src, dst, timestamp AS t FROM mooc_actions
  WHERE timestamp BETWEEN 10000 AND 50000
    AND src IN (SELECT id FROM mooc_vertices) AND dst IN (SELECT id FROM mooc_vertices))"""
MOTIF_CONVERGE_BY_SOURCE_SQL = f"""
SELECT e1.src AS a, count(*) AS matches FROM {_SLICE} e1 JOIN {_SLICE} e2 ON e1.dst = e2.dst
WHERE e1.src <> e2.src AND e1.t <= e2.t GROUP BY 1
"""
MOTIF_CHAIN_BY_SOURCE_SQL = f"""
SELECT e1.src AS a, count(*) AS matches FROM {_SLICE} e1 JOIN {_SLICE} e2 ON e1.dst = e2.src
WHERE e1.src <> e2.dst AND e1.t <= e2.t GROUP BY 1
"""
MOTIF_BUTTERFLY_BY_SOURCE_SQL = f"""
SELECT e1.src AS a, count(*) AS matches
FROM {_SLICE} e1 JOIN {_SLICE} e3 ON e3.src = e1.src AND e1.t <= e3.t AND e1.dst <> e3.dst
JOIN {_SLICE} e2 ON e2.dst = e3.dst AND e2.src <> e1.src AND e1.t <= e2.t AND e2.t <= e3.t
JOIN {_SLICE} e4 ON e4.src = e2.src AND e4.dst = e1.dst AND e3.t <= e4.t
GROUP BY 1
"""
MOTIF_ZIGZAG_BY_SOURCE_SQL = f"""
SELECT e1.src AS a, count(*) AS matches
FROM {_SLICE} e1 JOIN {_SLICE} e3 ON e3.src = e1.src AND e1.t <= e3.t AND e1.dst <> e3.dst
JOIN {_SLICE} e4 ON e4.dst = e3.dst AND e4.src <> e1.src AND e3.t <= e4.t
JOIN {_SLICE} e2 ON e2.src = e4.src AND e1.t <= e2.t AND e2.t <= e3.t
  AND e2.dst <> e3.dst AND e2.dst <> e1.dst
GROUP BY 1
"""
MOOC_MOTIF_COUNTS_SQL = f"""
SELECT 'converge' AS motif, coalesce(sum(matches), 0) AS matches FROM ({MOTIF_CONVERGE_BY_SOURCE_SQL})
UNION ALL SELECT 'chain', coalesce(sum(matches), 0) FROM ({MOTIF_CHAIN_BY_SOURCE_SQL})
UNION ALL SELECT 'butterfly', coalesce(sum(matches), 0) FROM ({MOTIF_BUTTERFLY_BY_SOURCE_SQL})
UNION ALL SELECT 'zigzag', coalesce(sum(matches), 0) FROM ({MOTIF_ZIGZAG_BY_SOURCE_SQL})
"""

LEARNER_SESSIONS_SQL = """
WITH a AS (
  SELECT src, dst, timestamp AS t, timestamp - lag(timestamp) OVER (PARTITION BY src ORDER BY timestamp) AS gap
  FROM mooc_actions WHERE timestamp IS NOT NULL AND src IN (SELECT id FROM mooc_vertices WHERE type = 'user')),
s AS (
  SELECT *, sum(CASE WHEN gap <= 1800 THEN 0 ELSE 1 END) OVER (PARTITION BY src ORDER BY t) AS session FROM a)
SELECT src AS learner, session::BIGINT AS session, min(t) AS start_time, max(t) AS end_time,
       count(*) AS actions, count(DISTINCT dst) AS targets
FROM s GROUP BY 1, 2
"""


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mooc_vertices", "id", "type")


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mooc_actions", "src", "dst", "timestamp")


def property_graph_scan(spark: SparkSession, vertex_path: str, action_path: str) -> DataFrame:
    """Actions ``(src, dst, timestamp)`` of a graph read from two headed TSV files."""
    return read_property_graph(spark, vertex_path, action_path).edges


def mooc_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and action counts and the vertices of largest in- and out-degree."""
    return graph_profile(actions(spark, data_dir), vertices(spark, data_dir))


def mooc_vertex_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per type."""
    return count_by(vertices(spark, data_dir), "type")


def mooc_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming actions per vertex that receives any."""
    return in_degrees(actions(spark, data_dir))


def mooc_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing actions per vertex that performs any."""
    return out_degrees(actions(spark, data_dir))


def time_slice_edges(
    spark: SparkSession, data_dir: str, lo: float = LO, hi: float = HI
) -> DataFrame:
    """Actions with ``lo <= timestamp <= hi``."""
    return time_slice(actions(spark, data_dir), lo, hi)


def time_slice_vertices(
    spark: SparkSession, data_dir: str, lo: float = LO, hi: float = HI
) -> DataFrame:
    """Vertices touching at least one action of the slice."""
    return drop_isolated(vertices(spark, data_dir), time_slice_edges(spark, data_dir, lo, hi))


def mooc_time_slice(
    spark: SparkSession, data_dir: str, lo: float = LO, hi: float = HI
) -> DataFrame:
    """One row: vertices left after dropping isolated ones, and edges of the slice."""
    edges = time_slice_edges(spark, data_dir, lo, hi)
    kept = drop_isolated(vertices(spark, data_dir), edges)
    both = edges.select(F.lit(0).alias("v"), F.lit(1).alias("e")).unionByName(
        kept.select(F.lit(1).alias("v"), F.lit(0).alias("e"))
    )
    return both.agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("vertex_count"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("edge_count"),
    )


def motif_slice(spark: SparkSession, data_dir: str, lo: float = LO, hi: float = HI) -> DataFrame:
    """The motif input: slice actions with both ends in mooc_vertices, saved once."""
    return materialize(M.slice_edges(actions(spark, data_dir), vertices(spark, data_dir), lo, hi))


def motif_converge_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first source, matches of a->b, c->b (a != c, t1 <= t2)."""
    return M.converge_by_source(motif_slice(spark, data_dir))


def motif_chain_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first source, matches of a->b, b->c (a != c, t1 <= t2)."""
    return M.chain_by_source(motif_slice(spark, data_dir))


def motif_butterfly_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first source, matches of the four-edge butterfly."""
    return M.butterfly_by_source(motif_slice(spark, data_dir))


def motif_zigzag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first source, matches of the four-edge zigzag."""
    return M.zigzag_by_source(motif_slice(spark, data_dir))


def mooc_motif_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total matches of each of the four motifs."""
    return M.motif_counts(motif_slice(spark, data_dir))


def motif_counts_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the four motifs as estimates, which here are exact."""
    return M.estimate_motif_counts(motif_slice(spark, data_dir))


def learner_sessions(spark: SparkSession, data_dir: str, longest_break: float = 1800.0) -> DataFrame:
    """Every learner's actions split into sessions at breaks of more than half an hour."""
    learners = vertices(spark, data_dir).where("type = 'user'").select(F.col("id").alias("src"))
    theirs = actions(spark, data_dir).join(learners, "src", "left_semi")
    return sessions(theirs, longest_break).withColumnRenamed("src", "learner")


def mooc_earliest_reach(spark: SparkSession, data_dir: str, start: int | None = None) -> DataFrame:
    """When something that ``start`` knows could first have reached every other vertex.

    Without ``start``, it begins at the vertex with most actions; no actions, no rows.
    """
    acts = actions(spark, data_dir)
    start = busiest_source(acts) if start is None else start
    return earliest_reach(acts, -1 if start is None else start)
