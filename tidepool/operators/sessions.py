"""Sessions of timed actions: runs without a long break.

An actor with very many actions is no problem: breaks are found inside blocks of
time in parallel, and a small summary per block tells where its first action
continues an earlier session and how many sessions came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(actions: DataFrame, longest_break: float = 1800.0, block: float = 21600.0) -> DataFrame:
    """``(src, session, start_time, end_time, actions, targets)`` from ``actions(src, dst, timestamp)``.

    An action more than ``longest_break`` after the one before starts a session.
    Actions without a time are left out. ``targets`` counts different ``dst`` values.
    """
    timed = actions.where("timestamp is not null").withColumn("block", F.floor(F.col("timestamp") / F.lit(block)))
    inside = Window.partitionBy("src", "block").orderBy("timestamp")
    gap = F.col("timestamp") - F.lag("timestamp").over(inside)
    marked = timed.withColumn("starts", F.coalesce((gap > longest_break).cast("long"), F.lit(0)))
    blocks = marked.groupBy("src", "block").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.sum("starts").alias("inner")
    )
    in_order = Window.partitionBy("src").orderBy("block")
    idle = F.col("first") - F.lag("last").over(in_order)
    opened = blocks.withColumn("opens", F.coalesce((idle > longest_break).cast("long"), F.lit(1)))
    before = F.sum(F.col("opens") + F.col("inner")).over(in_order) - F.col("inner")
    numbered = marked.withColumn("nth", F.sum("starts").over(inside)).join(
        opened.select("src", "block", before.alias("before")), ["src", "block"]
    )
    return numbered.groupBy("src", (F.col("before") + F.col("nth")).alias("session")).agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("dst").alias("targets"),
    )
