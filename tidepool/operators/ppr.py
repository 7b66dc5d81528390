"""Personalized PageRank by delta propagation, for one or many seeds at once.

Each seed ``s`` starts with rank 1 and delta 1. In every step each vertex whose
delta exceeds ``tol`` sends ``delta / outdeg`` along each of its edge rows; a
receiver's next delta is ``(1 - reset) * sum(messages)`` and is added to its
rank; everyone else goes idle. When nobody sends, a seed's ranks are divided by
their sum. Unreached vertices have rank 0.

All seeds run in the same loop, keyed by ``(seed, id)``, so a hundred seeds
cost the same number of Spark jobs as one. Only the frontier of each step is
shuffled against the persisted link weights; each frontier is kept (cached,
checkpointed every few steps) and the ranks are the sum of all frontiers. The
total delta shrinks by ``1 - reset`` per step, so the loop ends after at most
``log(tol) / log(1 - reset)`` steps (43 for the defaults).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.graph import vertex_ids
from tidepool.operators.hubs import SplitLinks
from tidepool.operators.iteration import Rounds, discard, materialize
from tidepool.operators.pagerank import link_weights


def _seed_frame(edges: DataFrame, seeds: Sequence[int]) -> DataFrame:
    spark = edges.sparkSession
    unique = sorted(set(int(s) for s in seeds))
    return spark.createDataFrame([(s,) for s in unique], "seed long")


def check_seeds(vertices: DataFrame, seeds: Sequence[int]) -> None:
    """Raise ``ValueError`` when a seed is not a vertex (a filtered scan, no shuffle)."""
    wanted = set(int(s) for s in seeds)
    found = {r.id for r in vertices.where(F.col("id").isin(list(wanted))).select("id").distinct().collect()}
    missing = wanted - found
    if missing:
        raise ValueError(f"seed vertices not in the graph: {sorted(missing)}")


def personalized_ranks(
    edges: DataFrame,
    seeds: Sequence[int],
    tol: float = 0.001,
    reset: float = 0.15,
) -> DataFrame:
    """``(seed, id, rank)`` for every vertex each seed reaches (rank > 0), normalised."""
    weights = SplitLinks(link_weights(edges), "src")
    saver = Rounds(checkpoint_every=4)
    frontier = saver.save(
        _seed_frame(edges, seeds).select("seed", F.col("seed").alias("id"), F.lit(1.0).alias("delta"))
    )
    parts = [frontier]
    while True:
        active = frontier.where(F.col("delta") > F.lit(tol))
        sent = weights.join(active).select(
            "seed", F.col("dst").alias("id"), (F.col("delta") * F.col("weight")).alias("m")
        )
        frontier = saver.save(
            sent.groupBy("seed", "id").agg((F.lit(1.0 - reset) * F.sum("m")).alias("delta"))
        )
        if frontier.isEmpty():
            break
        parts.append(frontier)
    weights.unpersist()
    ranks = reduce(DataFrame.unionByName, parts).groupBy("seed", "id").agg(
        F.sum("delta").alias("rank")
    )
    ranks = materialize(ranks)
    for part in parts:
        discard(part)
    totals = ranks.groupBy("seed").agg(F.sum("rank").alias("total"))
    # One row per seed: the seed list is the caller's, so its size is known.
    return ranks.join(F.broadcast(totals), "seed").select(
        "seed", "id", (F.col("rank") / F.col("total")).alias("rank")
    )


def ppr_scores(edges: DataFrame, seed: int, tol: float = 0.001, reset: float = 0.15) -> DataFrame:
    """``(id, rank)`` for every vertex of the graph; unreached vertices get 0."""
    vertices = vertex_ids(edges)
    check_seeds(vertices, [seed])
    ranks = personalized_ranks(edges, [seed], tol, reset).select("id", "rank")
    return vertices.join(ranks, "id", "left").select(
        "id", F.coalesce("rank", F.lit(0.0)).alias("rank")
    )


def related(
    edges: DataFrame,
    seeds: Sequence[int],
    k: int = 20,
    tol: float = 0.001,
    reset: float = 0.15,
) -> DataFrame:
    """``(seed, position, id, rank)``: each seed's ``k`` highest-ranked other vertices.

    Ties, rank 0 included, go to the smaller id. When a seed reaches fewer than
    ``k`` vertices the list is padded with unreached vertices of smallest id; the
    ``k + 1`` smallest ids of the graph always suffice for that, so only those
    are added as zero-rank candidates. Each seed's best are first found within
    slices of the candidates, so that no task sorts all pages a seed reaches.
    """
    vertices = vertex_ids(edges)
    check_seeds(vertices, seeds)
    ranks = personalized_ranks(edges, seeds, tol, reset)
    each_seed = F.explode(F.array(*[F.lit(int(s)).cast("long") for s in sorted(set(seeds))]))
    pad = vertices.orderBy("id").limit(k + 1).select(each_seed.alias("seed"), "id", F.lit(0.0).alias("rank"))
    candidates = (
        ranks.unionByName(pad)
        .where(F.col("id") != F.col("seed"))
        .groupBy("seed", "id")
        .agg(F.max("rank").alias("rank"))
    )
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = [F.col("rank").desc(), F.col("id").asc()]
    in_slice = Window.partitionBy("seed", F.pmod(F.xxhash64("id"), F.lit(parts))).orderBy(*best)
    few = candidates.withColumn("position", F.row_number().over(in_slice)).where(F.col("position") <= k)
    return (
        few.withColumn("position", F.row_number().over(Window.partitionBy("seed").orderBy(*best)).cast("int"))
        .where(F.col("position") <= k)
        .select("seed", "position", "id", "rank")
    )
