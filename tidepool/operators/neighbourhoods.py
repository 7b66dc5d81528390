"""What lies around a vertex: click distances from start pages, and triangles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.graph import vertex_ids
from tidepool.operators.hubs import SplitLinks
from tidepool.operators.iteration import materialize

# Steps of a search that are kept apart before they are written as one table.
_STEPS_APART = 8


def click_depths(edges: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """``(seed, id, clicks)``: fewest links from each seed to every vertex it reaches.

    A breadth-first search of all seeds at once; a step joins only the vertices
    that the step before reached first. Seeds without any link give no rows.
    """
    links = SplitLinks(edges.select("src", "dst").where("src <> dst").distinct(), "src")
    wanted = vertex_ids(edges).where(F.col("id").isin([int(s) for s in seeds]))
    newest = materialize(wanted.select(F.col("id").alias("seed"), "id", F.lit(0).alias("clicks")))
    reached = [newest]
    while not newest.isEmpty():
        onward = links.join(newest).select("seed", F.col("dst").alias("id"), (F.col("clicks") + 1).alias("clicks"))
        known = reduce(DataFrame.unionByName, reached)
        newest = materialize(onward.distinct().join(known, ["seed", "id"], "left_anti"))
        reached.append(newest)
        if len(reached) > _STEPS_APART:
            reached = [materialize(reduce(DataFrame.unionByName, reached))]
    links.unpersist()
    return reduce(DataFrame.unionByName, reached)


def clustering(edges: DataFrame) -> DataFrame:
    """``(id, neighbours, triangles, clustering)`` of every vertex, direction and repeats ignored.

    Each link points from its end with fewer neighbours to the other. No vertex
    then has more than ``sqrt(2 * links)`` links out, hubs included, and every
    triangle is found once, where the lists of a link's two ends overlap.
    """
    pairs = materialize(
        edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    )
    degrees = materialize(
        pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))
    )
    ranked = pairs.join(degrees.toDF("a", "na"), "a").join(degrees.toDF("b", "nb"), "b")
    low, high = F.struct("na", "a"), F.struct("nb", "b")
    pointed = ranked.select(
        F.when(low < high, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(low < high, F.col("b")).otherwise(F.col("a")).alias("v"),
    )
    lists = materialize(pointed.groupBy("u").agg(F.collect_list("v").alias("out")))
    ends = lists.select("u", "out", F.explode("out").alias("v")).join(lists.toDF("v", "out_v"), "v")
    third = F.array_intersect("out", "out_v")
    corners = ends.select("u", "v", third.alias("third")).where(F.size("third") > 0)
    shares = corners.select(
        F.explode(
            F.concat(
                F.array(
                    F.struct(F.col("u").alias("id"), F.size("third").cast("long").alias("n")),
                    F.struct(F.col("v").alias("id"), F.size("third").cast("long").alias("n")),
                ),
                F.transform("third", lambda w: F.struct(w.alias("id"), F.lit(1).cast("long").alias("n"))),
            )
        ).alias("s")
    )
    triangles = shares.groupBy("s.id").agg(F.sum("s.n").alias("triangles"))
    none = F.lit(0).cast("long")
    counted = vertex_ids(edges).join(degrees, "id", "left").join(triangles, "id", "left").select(
        "id", F.coalesce("neighbours", none).alias("neighbours"), F.coalesce("triangles", none).alias("triangles")
    )
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return counted.withColumn(
        "clustering", F.when(F.col("neighbours") < 2, F.lit(0.0)).otherwise(F.col("triangles") / F.greatest(possible, F.lit(1.0)))
    )
