"""Structured Streaming jobs for trending hashtags in a topic feed.

Sources: a Kafka topic (``format="kafka"`` with its usual options), or a folder
of files holding records of the same shape, read as a file stream. Either way a
record becomes ``(value string, ts timestamp)``; ``ts`` is the record time, or
the arrival time for ``read_arrivals``.

Sinks: every query writes through ``foreachBatch`` into one folder per batch id
with overwrite, so a batch that is retried after a failure replaces its own
output instead of adding rows twice. Progress and window state live in the
checkpoint location, so a stopped query resumes where it left off.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.text import last_field, parse_log_time
from tidepool.operators.hashtags import (
    flat_windows,
    hashtag_occurrences,
    top_latest,
    top_per_window,
    window_counts,
)

# Record shape of a topic subscription (what the Kafka source yields).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

WINDOW = "5 minutes"
SLIDE = "2 minutes"
TRIGGER = "2 minutes"
_LENGTH = timedelta(minutes=5)
_COUNTS_BY_HOUR = "window_start timestamp, window_end timestamp, hashtag string, count bigint, hour bigint, batch bigint"


def read_messages(
    spark: SparkSession,
    format: str = "kafka",
    path: str | None = None,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream of ``(value, ts)``: record text and record time."""
    raw = _raw(spark, format, path, files_per_batch, **options)
    return raw.select(
        F.col("value").cast("string").alias("value"), F.col("timestamp").cast("timestamp").alias("ts")
    )


def by_log_time(messages: DataFrame) -> DataFrame:
    """``(value, ts)`` of replayed log lines, timed by the time written at each line's end.

    Spark's topic sinks stamp a record when they write it, so a replayed log has
    its own times in the text only. Lines without a valid time drop out.
    """
    return messages.select("value", parse_log_time(last_field("value")).alias("ts")).where("ts is not null")


def read_arrivals(
    spark: SparkSession,
    format: str = "kafka",
    path: str | None = None,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream of ``(value, ts)`` where ``ts`` is the time of the batch that received it."""
    raw = _raw(spark, format, path, files_per_batch, **options)
    return raw.select(F.col("value").cast("string").alias("value"), F.current_timestamp().alias("ts"))


def _raw(
    spark: SparkSession, format: str, path: str | None, files_per_batch: int | None, **options: str
) -> DataFrame:
    reader = spark.readStream.format(format).options(**options)
    if format == "kafka":
        return reader.load()
    reader = reader.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def tags_of(messages: DataFrame) -> DataFrame:
    """Hashtag occurrences ``(seq, hashtag, ts)`` of a message stream.

    Declare the watermark on the messages, not on the tags: then records
    without a hashtag still move event time forward.
    """
    return hashtag_occurrences(messages, value="value", time="ts")


def _batch_writer(output: str, shape: Callable[[DataFrame], DataFrame], show: int = 0):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch)
        if show:
            out.show(show, truncate=False)
        out.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    return write


def _start(
    frame: DataFrame,
    mode: str,
    writer,
    checkpoint: str,
    name: str,
    trigger: str | None,
) -> StreamingQuery:
    stream = (
        frame.writeStream.outputMode(mode)
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer)
    )
    stream = stream.trigger(processingTime=trigger) if trigger else stream.trigger(availableNow=True)
    return stream.start()


def finish_batch(query: StreamingQuery) -> None:
    """Stop a query on a processing-time trigger once it has dealt with what was there when it started.

    The first trigger fires at once and takes all the input, unless the source
    limits what a batch reads.
    """
    try:
        while query.lastProgress is None and not query.awaitTermination(0.2):
            pass
    finally:
        query.stop()


def start_window_counts(
    messages: DataFrame,
    checkpoint: str,
    output: str,
    trigger: str | None = TRIGGER,
    watermark: str = "5 minutes",
    name: str = "hashtag_window_counts",
) -> StreamingQuery:
    """Counts per (sliding window, hashtag), re-emitting the whole table every trigger.

    Complete mode keeps every window, so the declared lateness bound drops
    nothing; each batch's snapshot is the full result so far. ``trigger=None``
    processes what is available and stops.
    """
    counts = window_counts(tags_of(messages.withWatermark("ts", watermark)), WINDOW, SLIDE)
    return _start(counts, "complete", _batch_writer(output, flat_windows), checkpoint, name, trigger)


def start_top_latest(
    messages: DataFrame,
    checkpoint: str,
    output: str,
    k: int = 30,
    trigger: str | None = TRIGGER,
    watermark: str = "5 minutes",
    name: str = "top30_query",
    show: bool = True,
) -> StreamingQuery:
    """Each trigger, the first ``k`` rows of the full counts: newest window, then count."""
    counts = window_counts(tags_of(messages.withWatermark("ts", watermark)), WINDOW, SLIDE)
    writer = _batch_writer(output, lambda b: top_latest(b, k), show=k if show else 0)
    return _start(counts, "complete", writer, checkpoint, name, trigger)


def start_top_per_window(
    messages: DataFrame,
    checkpoint: str,
    output: str,
    k: int = 30,
    trigger: str | None = TRIGGER,
    name: str = "top_per_window",
) -> StreamingQuery:
    """Each trigger, the first ``k`` hashtags of every window so far, however late their records are."""
    counts = window_counts(tags_of(messages), WINDOW, SLIDE)
    return _start(counts, "complete", _batch_writer(output, lambda b: top_per_window(b, k)), checkpoint, name, trigger)


def start_trailing_top(
    messages: DataFrame,
    checkpoint: str,
    output: str,
    k: int = 30,
    trigger: str | None = TRIGGER,
    name: str = "trailing_top",
) -> StreamingQuery:
    """Each closed window ``[e - 5 min, e)`` (``e`` on 2-minute marks): its top ``k`` tags.

    A window is emitted once a record from its end or later has arrived, and
    again whenever a later batch brings more records for it, however late;
    :func:`latest_windows` reads the last version of each. Counts are kept in a
    table divided by hour and batch, so a batch reads only the hours whose windows
    it changes or closes, and a repeated batch replaces what it wrote.
    """
    counts_path = f"{output}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        try:
            counts = flat_windows(window_counts(tags_of(batch), WINDOW, SLIDE, offset="1 minute"))
            own = counts.withColumns({"hour": F.floor(F.unix_seconds("window_start") / 3600), "batch": F.lit(batch_id)}).persist()
            own.write.partitionBy("hour", "batch").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(counts_path)
            changed = [r.window_start for r in own.select("window_start").distinct().collect()]
            own.unpersist()
            latest = batch.agg(F.max("ts")).first()[0]
        finally:
            batch.unpersist()
        # The latest time seen, after each batch; that of the last one bounds what has closed since.
        before = spark.read.parquet(f"{output}/times/batch={batch_id - 1:012d}").first()[0] if batch_id else None
        now = max((t for t in (before, latest) if t is not None), default=None)
        spark.createDataFrame([(now,)], "latest timestamp").coalesce(1).write.mode("overwrite").parquet(f"{output}/times/batch={batch_id:012d}")

        closing = F.lit(before is None) | (F.col("window_end") > F.lit(before))
        due = (F.col("window_end") <= F.lit(now)) & (closing | F.col("window_start").isin(changed))
        hours = {int(t.timestamp() // 3600) for t in changed}
        open_from = (before - _LENGTH).timestamp() // 3600 if before else math.inf
        written = {int(f.rsplit("=", 1)[-1]): f for f in _folders(spark, counts_path, "hour=")}
        folders = [f for hour, f in written.items() if hour in hours or hour >= open_from]
        table = spark.read.option("basePath", counts_path).schema(_COUNTS_BY_HOUR)
        total = table.parquet(*folders).where(due & (F.col("batch") <= batch_id)) if folders else spark.createDataFrame([], _COUNTS_BY_HOUR)
        window = F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end"))
        total = total.groupBy(window.alias("window"), "hashtag").agg(F.sum("count").alias("count"))
        top_per_window(total, k).write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    return _start(messages.select("value", "ts"), "append", write, checkpoint, name, trigger)


def latest_windows(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The last version of every window that a query wrote, over all batches."""
    rows = all_batches(spark, output, schema)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)/", 1)
    if not _batch_dirs(spark, output):
        return rows
    rows = rows.select("*", batch.alias("_batch"))
    last = rows.groupBy("window_start").agg(F.max("_batch").alias("_batch"))
    return rows.join(last, ["window_start", "_batch"], "left_semi").drop("_batch")


def start_closed_window_counts(
    messages: DataFrame,
    checkpoint: str,
    output: str,
    lateness: str = "5 minutes",
    trigger: str | None = TRIGGER,
    name: str = "closed_window_counts",
) -> StreamingQuery:
    """Counts per (sliding window, hashtag), emitted once when the window closes.

    Records older than the watermark (latest time seen minus ``lateness``) are dropped.
    """
    counts = window_counts(tags_of(messages.withWatermark("ts", lateness)), WINDOW, SLIDE)
    return _start(counts, "append", _batch_writer(output, flat_windows), checkpoint, name, trigger)


def start_arrival_scan(
    arrivals: DataFrame, checkpoint: str, output: str, trigger: str | None = "5 seconds"
) -> StreamingQuery:
    """Write ``(value, ts)`` arrivals as they come, exactly once, to a Parquet folder."""
    stream = (
        arrivals.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    stream = stream.trigger(processingTime=trigger) if trigger else stream.trigger(availableNow=True)
    return stream.start()


def latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The output of the highest batch id written by a complete-mode query."""
    batches = _batch_dirs(spark, output)
    if not batches:
        raise ValueError(f"no batch written under {output}")
    return spark.read.parquet(batches[-1])


def all_batches(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """Everything an append-mode query wrote, over all batches."""
    batches = _batch_dirs(spark, output)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*batches)


def _batch_dirs(spark: SparkSession, output: str) -> list[str]:
    return _folders(spark, output, "batch=")


def _folders(spark: SparkSession, output: str, prefix: str) -> list[str]:
    """Folders right under ``output`` whose names start with ``prefix``, in order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(output)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    names = [s.getPath().toString() for s in fs.listStatus(root) if s.isDirectory()]
    return sorted(n for n in names if n.rsplit("/", 1)[-1].startswith(prefix))


WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("hashtag", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
WINDOW_TOP_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("hashtag", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
