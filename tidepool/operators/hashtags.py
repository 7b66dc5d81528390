"""Hashtag occurrences and their counts over sliding windows of time.

Every function works on batch and streaming DataFrames alike, except the
per-window top-k, which Spark only allows on a batch (or a micro-batch).
Window counts are one ``groupBy(window, hashtag)`` whose partial aggregation
absorbs a hot hashtag in every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import hashtags


def hashtag_occurrences(
    records: DataFrame, value: str = "value", time: str = "timestamp", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per hashtag occurrence: ``keep`` columns, ``seq`` (1-based), ``hashtag``, ``ts``."""
    tags = F.posexplode(hashtags(F.col(value).cast("string")))
    return records.select(*keep, F.col(time).alias("ts"), tags.alias("pos", "hashtag")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("seq"), "hashtag", "ts"
    )


def window_counts(
    tags: DataFrame,
    length: str = "5 minutes",
    slide: str = "2 minutes",
    offset: str | None = None,
) -> DataFrame:
    """``(window, hashtag, count)`` per sliding window of ``ts``.

    Windows start on multiples of ``slide`` since the epoch, shifted by ``offset``.
    """
    win = F.window("ts", length, slide, offset) if offset else F.window("ts", length, slide)
    return tags.groupBy(win.alias("window"), "hashtag").agg(F.count(F.lit(1)).alias("count"))


def flat_windows(counts: DataFrame) -> DataFrame:
    """Flatten the window struct into ``window_start`` and ``window_end``."""
    rest = [c for c in counts.columns if c != "window"]
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def top_per_window(counts: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` most frequent hashtags of each window, ties by hashtag (binary order).

    The ``row_number`` filter becomes a window-group limit, so each map task
    keeps only its own top ``k`` per window before the shuffle.
    """
    order = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("hashtag"))
    ranked = flat_windows(counts).withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= k).select(
        "window_start", "window_end", "position", "hashtag", "count"
    )


def top_latest(counts: DataFrame, k: int = 30) -> DataFrame:
    """The first ``k`` rows by newest window, then count, then hashtag, numbered from 1."""
    flat = flat_windows(counts)
    order = [F.col("window_start").desc(), F.col("count").desc(), F.col("hashtag")]
    top = flat.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "window_start",
        "window_end",
        "hashtag",
        "count",
    )


def hashtag_pairs(records: DataFrame, value: str = "value") -> DataFrame:
    """``(tag_a, tag_b, records)``: how many records hold both of two different hashtags."""
    tags = records.select(F.sort_array(F.array_distinct(hashtags(F.col(value).cast("string")))).alias("tags"))
    first = tags.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("pos", "tag_a"))
    both = first.select("tag_a", F.explode(F.slice("tags", F.col("pos") + 2, F.size("tags"))).alias("tag_b"))
    return both.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("records"))


def window_changes(counts: DataFrame, slide: str = "2 minutes") -> DataFrame:
    """Each hashtag's count per window beside that of the window one ``slide`` earlier.

    Every count is given to its own window and to the next one, so one sum per
    window and hashtag replaces a join.
    """
    flat = flat_windows(counts)
    step, none = F.expr(f"INTERVAL {slide}"), F.lit(0).cast("long")
    own = flat.select("window_start", "window_end", "hashtag", "count", none.alias("previous_count"))
    later = flat.select(
        (F.col("window_start") + step).alias("window_start"),
        (F.col("window_end") + step).alias("window_end"),
        "hashtag",
        none.alias("count"),
        F.col("count").alias("previous_count"),
    )
    sums = own.unionByName(later).groupBy("window_start", "window_end", "hashtag").agg(
        F.sum("count").alias("count"), F.sum("previous_count").alias("previous_count")
    )
    return sums.withColumn("change", F.col("count") - F.col("previous_count"))
