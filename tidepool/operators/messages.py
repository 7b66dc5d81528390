"""Message-log operators: parse each line's time, measure gaps in log order, publish.

The log is a table of ``(line_no, line)``; ``line_no`` gives the order. Gaps
between consecutive accepted lines need a ``lag`` in that order, which over the
whole log would run in a single task. Instead the log is cut into blocks of
``line_no``: the lag runs inside each block in parallel, and each block's first
line takes its predecessor from the last accepted line of the nearest earlier
block, found in a small per-block summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import last_field, millis_between, parse_log_time


def message_times(lines: DataFrame) -> DataFrame:
    """``(line_no, line, ts)`` for every line whose last field is a valid log time."""
    return (
        lines.select("line_no", "line", parse_log_time(last_field("line")).alias("ts"))
        .where(F.col("ts").isNotNull())
    )


def message_gaps(times: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """``(line_no, ts, gap_ms)``: milliseconds since the previous accepted line (null first)."""
    blocked = times.select(
        "line_no", "ts", F.floor(F.col("line_no") / F.lit(block_size)).alias("block")
    )
    inside = blocked.withColumn(
        "prev", F.lag("ts").over(Window.partitionBy("block").orderBy("line_no"))
    )
    # One row per non-empty block; the lag over this summary is small.
    summary = blocked.groupBy("block").agg(F.max_by("ts", "line_no").alias("last_ts"))
    carried = summary.select(
        "block", F.lag("last_ts").over(Window.orderBy("block")).alias("carry")
    )
    return inside.join(carried, "block").select(
        "line_no",
        "ts",
        millis_between(F.coalesce("prev", "carry"), "ts").cast("long").alias("gap_ms"),
    )


def as_records(times: DataFrame) -> DataFrame:
    """Keyless topic records ``(line_no, key, value)`` carrying each whole line as UTF-8."""
    return times.select(
        "line_no",
        F.lit(None).cast("binary").alias("key"),
        F.encode("line", "UTF-8").alias("value"),
    )


def topic_stretches(records: DataFrame, topic_partitions: int) -> DataFrame:
    """``(key, value, partition)``: the log cut into one ordered stretch per topic partition."""
    stretches = records.repartitionByRange(topic_partitions, "line_no").sortWithinPartitions("line_no")
    return stretches.select("key", "value", F.spark_partition_id().alias("partition"))


def publish_records(
    records: DataFrame,
    topic: str | None = None,
    format: str = "kafka",
    path: str | None = None,
    topic_partitions: int = 12,
    **options: str,
) -> None:
    """Write ``(key, value)`` records to a topic, or to a folder with the same record shape.

    Records are range-partitioned by ``line_no`` and sorted inside each task, so
    every writer publishes one contiguous stretch of the log in order. In a topic,
    which must have ``topic_partitions`` partitions, each stretch goes to its own:
    reading partition after partition gives the whole log in order.
    """
    if topic is None:
        ordered = records.repartitionByRange("line_no").sortWithinPartitions("line_no").select("key", "value")
    else:
        ordered = topic_stretches(records, topic_partitions)
    writer = ordered.write.format(format).options(**options)
    if topic is not None:
        writer = writer.option("topic", topic)
    if path is not None:
        writer.mode("errorifexists").save(path)
    else:
        writer.save()
