"""Web-graph jobs over ``web_links`` (and the raw crawl export ``link_lines``).

Vertices are the distinct endpoints of the links; every link row is an edge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.components import (
    component_sizes,
    connected_components,
    label_propagation,
    label_summary,
    strong_components,
)
from tidepool.operators.graph import (
    adjacency,
    graph_profile,
    in_degrees,
    induced_edges,
    out_degrees,
)
from tidepool.operators.iteration import materialize
from tidepool.operators.neighbourhoods import click_depths, clustering
from tidepool.operators.pagerank import pagerank, top_ranked, write_ranking
from tidepool.operators.ppr import ppr_scores as _ppr_scores
from tidepool.operators.ppr import related
from tidepool.operators.reach import bow_tie
from tidepool.session import scratch_path
from tidepool.sources.links import split_edge_list, split_link_pairs, write_rejected
from tidepool.sources.tables import read_table

# Equivalent SQL (DuckDB dialect) over a view named web_links.
WEB_IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM web_links GROUP BY dst"
WEB_OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_degree FROM web_links GROUP BY src"
ADJACENCY_LISTS_SQL = """
SELECT src, list_sort(list(dst)) AS dsts, count(*) AS out_degree FROM web_links GROUP BY src
"""
WEB_GRAPH_PROFILE_SQL = """
WITH i AS (SELECT dst AS id, count(*) AS d FROM web_links GROUP BY dst),
o AS (SELECT src AS id, count(*) AS d FROM web_links GROUP BY src)
SELECT (SELECT count(*) FROM (SELECT src FROM web_links UNION SELECT dst FROM web_links))
         AS vertex_count,
       (SELECT count(*) FROM web_links) AS edge_count,
       (SELECT id FROM i ORDER BY d DESC, id LIMIT 1) AS max_in_vertex,
       (SELECT max(d) FROM i) AS max_in_degree,
       (SELECT id FROM o ORDER BY d DESC, id LIMIT 1) AS max_out_vertex,
       (SELECT max(d) FROM o) AS max_out_degree
"""

LINK_PAIRS_SCAN_SQL = r"""
SELECT line_no, split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst
FROM link_lines
WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*') AND NOT starts_with(line, '#')
  AND strpos(line, chr(9)) > 0 AND split_part(line, chr(9), 2) <> ''
"""
EDGE_LIST_SCAN_SQL = r"""
WITH f AS (
  SELECT line_no, line, regexp_split_to_array(line, '[ \t\n\x0B\f\r]+') AS p FROM link_lines
  WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*') AND NOT starts_with(line, '#'))
SELECT line_no, TRY_CAST(p[1] AS BIGINT) AS src, TRY_CAST(p[2] AS BIGINT) AS dst FROM f
WHERE len(p) >= 2 AND regexp_full_match(p[1], '-?[0-9]+') AND regexp_full_match(p[2], '-?[0-9]+')
  AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
"""
WEB_PAGE_CLUSTERING_SQL = """
WITH e AS (SELECT DISTINCT src AS a, dst AS b FROM (
             SELECT src, dst FROM web_links UNION ALL SELECT dst, src FROM web_links) WHERE src <> dst),
n AS (SELECT a AS id, count(*) AS neighbours FROM e GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS triangles
      FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b WHERE x.b < y.b GROUP BY x.a)
SELECT id, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2)
            ELSE 0.0::DOUBLE END AS clustering
FROM (SELECT src AS id FROM web_links UNION SELECT dst FROM web_links) LEFT JOIN n USING (id) LEFT JOIN t USING (id)
"""

DEFAULT_SEEDS = (4330, 5730)


def web_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_links", "src", "dst")


def web_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree of every page with an in-link."""
    return in_degrees(web_links(spark, data_dir))


def web_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree of every page with an out-link."""
    return out_degrees(web_links(spark, data_dir))


def web_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts and the pages of largest in- and out-degree."""
    return graph_profile(web_links(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted out-neighbour list of every page with an out-link."""
    return adjacency(web_links(spark, data_dir))


def pagerank_ranks(
    spark: SparkSession, data_dir: str, rounds: int = 10, reset: float = 0.15
) -> DataFrame:
    """Ten-round unnormalised PageRank of every page still ranked at the end."""
    ranks = pagerank(web_links(spark, data_dir), rounds=rounds, reset=reset)
    return ranks.select(F.col("id").alias("page"), "rank")


def pagerank_top100(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked pages, numbered from 1."""
    return top_ranked(pagerank(web_links(spark, data_dir)), k)


def _text_links(spark: SparkSession, data_dir: str, rejected: str | None) -> DataFrame:
    lines = read_table(spark, data_dir, "link_lines", "line_no", "line")
    good, bad = split_link_pairs(lines)
    write_rejected(bad, rejected or scratch_path(spark, "link-lines-rejected"))
    return good.select("src", "dst")


def pagerank_text_top100(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rejected: str | None = None,
    k: int = 100,
) -> DataFrame:
    """PageRank over the raw crawl lines (string ids); the top ``k`` as one text file."""
    links = _text_links(spark, data_dir, rejected)
    top = materialize(top_ranked(pagerank(links), k))
    write_ranking(top, output or scratch_path(spark, "pagerank-top"))
    return top


def pagerank_partitioned_top100(
    spark: SparkSession,
    data_dir: str,
    partitions: int = 8,
    output: str | None = None,
    k: int = 100,
) -> DataFrame:
    """The text PageRank top ``k`` with the links held in ``partitions`` partitions by source."""
    links = _text_links(spark, data_dir, None)
    top = materialize(top_ranked(pagerank(links, partitions=partitions), k))
    write_ranking(top, output or scratch_path(spark, "pagerank-partitioned"))
    return top


def link_pairs_scan(
    spark: SparkSession, data_dir: str, rejected: str | None = None
) -> DataFrame:
    """Crawl lines parsed to ``(line_no, src, dst)`` strings; bad lines to a side table."""
    lines = read_table(spark, data_dir, "link_lines", "line_no", "line")
    good, bad = split_link_pairs(lines)
    write_rejected(bad, rejected or scratch_path(spark, "link-pairs-rejected"))
    return good


def edge_list_scan(
    spark: SparkSession, data_dir: str, rejected: str | None = None
) -> DataFrame:
    """Crawl lines parsed as a whitespace edge list of 64-bit ids; bad lines to a side table."""
    lines = read_table(spark, data_dir, "link_lines", "line_no", "line")
    good, bad = split_edge_list(lines)
    write_rejected(bad, rejected or scratch_path(spark, "edge-list-rejected"))
    return good


def web_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak component of every page, labelled by its smallest page id."""
    return connected_components(web_links(spark, data_dir))


def web_components_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of weak components and the size of the largest."""
    s = label_summary(web_components(spark, data_dir), "component")
    return s.select(
        F.col("groups").alias("component_count"), F.col("largest").alias("largest_size")
    )


def web_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weak component with its vertex and edge counts."""
    links = web_links(spark, data_dir)
    return component_sizes(links, connected_components(links))


def web_scc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong component of every page, labelled by its smallest page id."""
    labels = strong_components(web_links(spark, data_dir), rounds=None)
    return labels.select("id", F.col("label").alias("component"))


def web_scc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of exact strong components and the size of the largest."""
    s = label_summary(web_scc_exact(spark, data_dir), "component")
    return s.select(
        F.col("groups").alias("component_count"), F.col("largest").alias("largest_size")
    )


def web_scc_bounded(spark: SparkSession, data_dir: str, rounds: int = 2) -> DataFrame:
    """Strong-component labels under a round budget (unresolved pages keep their id)."""
    return strong_components(web_links(spark, data_dir), rounds=rounds)


def web_scc_bounded_count(spark: SparkSession, data_dir: str, rounds: int = 2) -> DataFrame:
    """Number of distinct labels under the round budget: an upper bound on the true count."""
    labels = web_scc_bounded(spark, data_dir, rounds)
    return labels.agg(F.count_distinct("label").alias("label_count"))


def web_communities(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """Label-propagation community of every page after ``rounds`` rounds."""
    return label_propagation(web_links(spark, data_dir), rounds)


def web_community_summary(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """Number of communities and the size of the largest."""
    s = label_summary(web_communities(spark, data_dir, rounds))
    return s.select(
        F.col("groups").alias("community_count"), F.col("largest").alias("largest_size")
    )


def top_pages_per_community(
    spark: SparkSession, data_dir: str, rounds: int = 50, rank_rounds: int = 10
) -> DataFrame:
    """Per community: its size and its highest-ranked page (ties to the smaller id)."""
    links = web_links(spark, data_dir)
    labels = label_propagation(links, rounds)
    ranks = pagerank(links, rounds=rank_rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    best = (
        labels.join(ranks, "id")
        .groupBy("label")
        .agg(F.max(F.struct(F.col("rank"), (-F.col("id")).alias("neg"))).alias("b"))
    )
    return best.join(sizes, "label").select(
        "label", "size", (-F.col("b.neg")).alias("top_page"), F.col("b.rank").alias("rank")
    )


def ppr_scores(spark: SparkSession, data_dir: str, seed: int = 4330) -> DataFrame:
    """Personalized PageRank of every page relative to ``seed``."""
    return _ppr_scores(web_links(spark, data_dir), seed)


def ppr_top20(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = DEFAULT_SEEDS, k: int = 20
) -> DataFrame:
    """The ``k`` pages most related to each seed, seed excluded."""
    return related(web_links(spark, data_dir), seeds, k)


def ppr_many_seeds(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] | None = None, k: int = 20
) -> DataFrame:
    """Top ``k`` related pages for many seeds in one run.

    Without a seed list, the 100 pages of largest out-degree are used (ties to
    the smaller id): a bounded list chosen from the data.
    """
    links = web_links(spark, data_dir)
    if seeds is None:
        seeds = [
            r.id
            for r in out_degrees(links)
            .orderBy(F.col("out_degree").desc(), F.col("id"))
            .limit(100)
            .collect()
        ]
    return related(links, seeds, k)


def induced_links(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Links whose two ends lie in ``ids`` (default: the top 2000 related to page 5730)."""
    links = web_links(spark, data_dir)
    if ids is None:
        ids = materialize(related(links, [5730], 2000).select("id"))
        return induced_edges(links, ids, bounded=True)
    return induced_edges(links, ids)


def ppr_subgraph_edges(
    spark: SparkSession, data_dir: str, seed: int = 5730, k: int = 2000
) -> DataFrame:
    """Size of the subgraph induced by the ``k`` pages most related to ``seed``."""
    links = web_links(spark, data_dir)
    top = materialize(related(links, [seed], k).select("id"))
    vertex_count = top.count()
    # The set holds at most k ids, so broadcasting it is safe.
    sub = induced_edges(links, top, bounded=True)
    return sub.agg(
        F.lit(vertex_count).cast("long").alias("vertex_count"),
        F.count(F.lit(1)).alias("edge_count"),
    )


def web_click_depth(spark: SparkSession, data_dir: str, seeds: Sequence[int] = DEFAULT_SEEDS) -> DataFrame:
    """Fewest clicks from each start page to every page that can be reached from it."""
    return click_depths(web_links(spark, data_dir), seeds)


def web_page_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours, triangles and clustering coefficient of every page."""
    return clustering(web_links(spark, data_dir))


def web_bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's place in the web: core, leading to it, led to from it, or beside it."""
    return bow_tie(web_links(spark, data_dir))
