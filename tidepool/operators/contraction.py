"""Connected components by contraction: few rounds even for long chains.

Each round every vertex moves to its neighbour of smallest random rank (or stays
where it is smallest), and links are rewritten to the places their ends moved
to. Links that become loops or repeat vanish, so a path of a thousand vertices
needs about ten rounds where spreading labels needs a thousand. Ranks change
every round, so no arrangement of ids is slow. Hubs are harmless: a vertex's
neighbours are reduced to one minimum before the shuffle, and joins on a hot
vertex are ordinary joins that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.iteration import SavedStates


def _moves(links: DataFrame, seed: int) -> DataFrame:
    """``(id, to)``: each vertex with itself or its neighbour, whichever ranks first."""
    ranked = links.select(
        "a", "b", F.xxhash64(F.lit(seed), "a").alias("ra"), F.xxhash64(F.lit(seed), "b").alias("rb")
    )
    ends = ranked.select("a", "b", "rb").union(ranked.select("b", "a", "ra")).toDF("id", "near", "rank")
    nearest = ends.groupBy("id").agg(F.min("rank").alias("rank"), F.min_by("near", "rank").alias("near"))
    own = F.xxhash64(F.lit(seed), "id")
    return nearest.select("id", F.when(F.col("rank") < own, F.col("near")).otherwise(F.col("id")).alias("to"))


def contract_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every vertex of ``edges(src, dst)``, named by its smallest id.

    Direction, repeated edges and loops make no difference. Edges with a null end
    are ignored. No edges give no rows.
    """
    edges = edges.where("src is not null and dst is not null")
    states = SavedStates(edges.sparkSession, keep=None)
    pairs = states.save(edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    vertices = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    links = pairs.where("a <> b")
    moves = []
    while not links.isEmpty():
        moves.append(states.save(_moves(links, len(moves))))
        at_a, at_b = moves[-1].toDF("a", "to_a"), moves[-1].toDF("b", "to_b")
        links = states.save(
            links.join(at_a, "a")
            .join(at_b, "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
    # A place of the last round is final; earlier rounds look up where their places went.
    places = None
    for step in reversed(moves):
        if places is not None:
            onward = places.toDF("to", "end")
            step = step.join(onward, "to", "left").select("id", F.coalesce("end", "to").alias("to"))
        places = states.save(step)
    if places is None:
        return states.finish(vertices.select("id", F.col("id").alias("component")))
    names = places.groupBy("to").agg(F.min("id").alias("component"))
    placed = places.join(names, "to").select("id", "component")
    return states.finish(vertices.join(placed, "id", "left").select("id", F.coalesce("component", "id").alias("component")))
