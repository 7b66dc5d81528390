"""Links kept in memory for repeated joins, with hot vertices split over many tasks.

A loop that joins the same links with new vertex states every round keeps them
cached and partitioned by vertex. All links of a hub would then sit in one task,
and adaptive execution cannot split what is not shuffled. So a hub's links are
dealt over several slices, and its state row is copied to each of them. Links are
kept in the order that joins need, so that no round sorts them again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A vertex is a hub when it holds more than this share of an average partition.
_HUB_SHARE = 0.25


class SplitLinks:
    """``links`` cached by ``key``; :meth:`join` brings vertex states to them.

    Vertices with at most ``smallest`` links stay whole, as splitting them gains nothing.
    """

    def __init__(self, links: DataFrame, key: str, smallest: int = 10_000):
        self.key = key
        parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        degrees = links.groupBy(F.col(key).alias("_hub")).agg(F.count(F.lit(1)).alias("_links"))
        degrees = degrees.persist(StorageLevel.MEMORY_AND_DISK)
        total = degrees.agg(F.sum("_links")).first()[0] or 0
        most = max(total * _HUB_SHARE / parts, smallest, 1)
        # Each hub holds more than `most` links, so there are fewer than parts / _HUB_SHARE.
        hubs = degrees.where(F.col("_links") > F.lit(most)).select(
            "_hub", F.ceil(F.col("_links") / F.lit(most)).cast("int").alias("_slices")
        )
        self.hubs = links.sparkSession.createDataFrame(hubs.collect(), hubs.schema)
        degrees.unpersist()
        others = [c for c in links.columns if c != key]
        self.links = (
            self._with_slices(links, key)
            .withColumn("_slice", F.pmod(F.xxhash64(*others), F.col("_slices")).cast("int"))
            .drop("_slices")
            .repartition(parts, key, "_slice")
            .sortWithinPartitions(key, "_slice")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

    def _with_slices(self, df: DataFrame, column: str) -> DataFrame:
        found = df.join(F.broadcast(self.hubs), F.col(column) == F.col("_hub"), "left")
        return found.withColumn("_slices", F.coalesce("_slices", F.lit(1))).drop("_hub")

    def join(self, states: DataFrame, column: str = "id") -> DataFrame:
        """Every link with the row of ``states`` whose ``column`` equals the link's key."""
        copies = self._with_slices(states, column).select(
            *[F.col(c) for c in states.columns if c != column],
            F.col(column).alias(self.key),
            F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"),
        )
        return self.links.join(copies, [self.key, "_slice"]).drop("_slice")

    def unpersist(self) -> None:
        self.links.unpersist()
