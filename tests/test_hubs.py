"""Cached links stay spread over the tasks when one vertex holds most of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.operators.hubs import SplitLinks


def test_a_hub_is_spread_and_every_link_meets_its_state_once(spark):
    links = spark.range(40_000).select(F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(7).alias("a"), F.col("id").alias("b"))
    split = SplitLinks(links, "a", smallest=100)
    sizes = sorted(r["count"] for r in split.links.groupBy(F.spark_partition_id()).count().collect())
    assert sizes[-1] < 3 * sizes[len(sizes) // 2]
    states = links.select(F.col("a").alias("id")).distinct().withColumn("state", F.col("id") * 2)
    joined = split.join(states)
    assert joined.where("state = 2 * a").select("a", "b").exceptAll(links).isEmpty()
    assert joined.count() == 40_000
    split.unpersist()


def test_no_links(spark):
    split = SplitLinks(spark.createDataFrame([], "a long, b long"), "a")
    assert split.join(spark.createDataFrame([(1, 2)], "id long, state long")).isEmpty()
