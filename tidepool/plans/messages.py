"""Message-log and topic-feed jobs over ``message_log`` and ``topic_records``.

The log jobs parse each line's trailing time, measure replay gaps and publish
lines as keyless topic records. The feed jobs extract hashtags from record
values and count them over 5-minute windows sliding every 2 minutes of record
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.hashtags import (
    flat_windows,
    hashtag_occurrences,
    hashtag_pairs as _pairs,
    top_per_window,
    window_changes,
    window_counts,
)
from tidepool.operators.messages import (
    as_records,
    message_gaps as _gaps,
    message_times as _times,
    publish_records,
)
from tidepool.session import scratch_path, use_utc
from tidepool.sources.tables import read_table
from tidepool.streaming import trends

# Equivalent SQL (DuckDB dialect) over views message_log and topic_records.
_ACCEPTED = r"""
WITH f AS (
  SELECT line_no, line,
         string_split(regexp_replace(line, ',+$', ''), ',')[-1] AS field
  FROM message_log)
SELECT line_no, line, try_strptime(field, '%Y-%m-%d %H:%M:%S') AS ts FROM f
WHERE regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(field, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""
MESSAGE_TIMES_SQL = _ACCEPTED
MESSAGE_GAPS_SQL = f"""
SELECT line_no, ts,
       CAST(epoch_ms(ts) - epoch_ms(lag(ts) OVER (ORDER BY line_no)) AS BIGINT) AS gap_ms
FROM ({_ACCEPTED})
"""
MESSAGE_REPLAY_PUBLISH_SQL = f"""
SELECT line_no, line AS value, ts,
       CAST(epoch_ms(ts) - epoch_ms(lag(ts) OVER (ORDER BY line_no)) AS BIGINT) AS gap_ms
FROM ({_ACCEPTED})
"""
MESSAGE_PUBLISH_SQL = f"""
SELECT line_no, CAST(NULL AS BLOB) AS key, encode(line) AS value FROM ({_ACCEPTED})
"""
_OCCURRENCES = r"""
WITH t AS (
  SELECT "partition", "offset", timestamp AS ts,
         list_filter(regexp_split_to_array(decode(value), '[ \t\n\x0B\f\r,.]+'),
                     lambda x: starts_with(x, '#')) AS tags
  FROM topic_records WHERE value IS NOT NULL)
SELECT "partition", "offset", CAST(generate_subscripts(tags, 1) AS INTEGER) AS seq,
       unnest(tags) AS hashtag, ts
FROM t
"""
HASHTAG_TOKENS_SQL = _OCCURRENCES
HASHTAG_WINDOW_COUNTS_SQL = f"""
WITH o AS ({_OCCURRENCES}),
w AS (
  SELECT hashtag, ts,
         to_timestamp(floor(epoch(ts) / 120) * 120 - k * 120) AS window_start
  FROM o, (VALUES (0), (1), (2)) AS ks(k))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, hashtag, count(*) AS count
FROM w WHERE ts < window_start + INTERVAL 5 MINUTE
GROUP BY 1, 2, 3
"""
HASHTAG_TOP_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, position, hashtag, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start
                                    ORDER BY count DESC, hashtag) AS INTEGER) AS position
  FROM ({HASHTAG_WINDOW_COUNTS_SQL}))
WHERE position <= 30
"""
LOG_REPLAY_TRENDS_SQL = rf"""
WITH a AS ({_ACCEPTED}),
o AS (SELECT ts, unnest(list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r,.]+'),
                                    lambda x: starts_with(x, '#'))) AS hashtag FROM a),
w AS (
  SELECT hashtag, ts, to_timestamp(floor(epoch(ts) / 120) * 120 - k * 120) AS window_start
  FROM o, (VALUES (0), (1), (2)) AS ks(k)),
c AS (
  SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, hashtag, count(*) AS count
  FROM w WHERE ts < epoch_ms(CAST(epoch(window_start) * 1000 AS BIGINT) + 300000) GROUP BY 1, 2, 3)
SELECT window_start, window_end, position, hashtag, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag)
                 AS INTEGER) AS position FROM c)
WHERE position <= 30
"""
HASHTAG_PAIRS_SQL = r"""
WITH r AS (SELECT row_number() OVER () AS record, value FROM topic_records WHERE value IS NOT NULL),
t AS (
  SELECT DISTINCT record, unnest(regexp_split_to_array(decode(value), '[ \t\n\x0B\f\r,.]+')) AS tag FROM r)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS records
FROM t a JOIN t b ON a.record = b.record AND a.tag < b.tag
WHERE starts_with(a.tag, '#') AND starts_with(b.tag, '#')
GROUP BY 1, 2
"""
HASHTAG_TREND_CHANGES_SQL = f"""
WITH c AS ({HASHTAG_WINDOW_COUNTS_SQL}),
p AS (SELECT window_start + INTERVAL 2 MINUTE AS window_start, hashtag, count FROM c)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, hashtag,
       coalesce(c.count, 0) AS count, coalesce(p.count, 0) AS previous_count,
       coalesce(c.count, 0) - coalesce(p.count, 0) AS change
FROM c FULL JOIN p USING (window_start, hashtag)
"""


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_log", "line_no", "line")


def message_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted log lines with their parsed UTC time."""
    use_utc(spark)
    return _times(message_log(spark, data_dir))


def message_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds between consecutive accepted lines, in log order."""
    use_utc(spark)
    return _gaps(_times(message_log(spark, data_dir)))


def message_publish(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    format: str = "parquet",
    path: str | None = None,
    **options: str,
) -> DataFrame:
    """Publish every accepted line as a keyless record; returns the records.

    By default the records go to a Parquet folder with the record shape;
    pass ``format="kafka"``, a ``topic`` and ``kafka.bootstrap.servers`` to
    publish to a broker instead.
    """
    use_utc(spark)
    records = as_records(_times(message_log(spark, data_dir)))
    if format != "kafka" and path is None:
        path = scratch_path(spark, "published")
    publish_records(records, topic, format, path, **options)
    return records


def message_replay_publish(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    format: str = "parquet",
    path: str | None = None,
    rejected: str | None = None,
    **options: str,
) -> DataFrame:
    """Replay the log: publish accepted lines in order and report each replay delay.

    Lines without a valid time are written, with their ``line_no``, to ``rejected``.
    """
    use_utc(spark)
    lines = message_log(spark, data_dir)
    times = _times(lines)
    bad = lines.join(times.select("line_no"), "line_no", "left_anti")
    bad.write.mode("errorifexists").parquet(rejected or scratch_path(spark, "replay-rejected"))
    if format != "kafka" and path is None:
        path = scratch_path(spark, "replayed")
    publish_records(as_records(times), topic, format, path, **options)
    gaps = _gaps(times)
    return times.join(gaps.select("line_no", "gap_ms"), "line_no").select(
        "line_no", F.col("line").alias("value"), "ts", "gap_ms"
    )


def log_replay_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 30 hashtags of every sliding window, from a stream that reads the replayed log.

    Accepted lines are published as records, and a stream on its usual trigger
    counts what was delivered by the time in each line, however far out of order.
    """
    topic = scratch_path(spark, "replayed-log")
    message_publish(spark, data_dir, path=topic)
    delivered = trends.by_log_time(trends.read_messages(spark, format="parquet", path=topic))
    output = scratch_path(spark, "replay-trends")
    trends.finish_batch(trends.start_top_per_window(delivered, scratch_path(spark, "replay-progress"), output))
    return trends.latest_snapshot(spark, output)


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records", "partition", "offset", "value", "timestamp")


def hashtag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag occurrence with its record's partition, offset, place and time."""
    use_utc(spark)
    return hashtag_occurrences(topic_records(spark, data_dir), keep=("partition", "offset"))


def hashtag_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag counts per 5-minute window sliding every 2 minutes, in batch."""
    use_utc(spark)
    tags = hashtag_occurrences(topic_records(spark, data_dir))
    return flat_windows(window_counts(tags))


def hashtag_top_per_window(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` most frequent hashtags of every sliding window."""
    use_utc(spark)
    tags = hashtag_occurrences(topic_records(spark, data_dir))
    return top_per_window(window_counts(tags), k)


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each two hashtags share, to show which topics trend together."""
    return _pairs(topic_records(spark, data_dir))


def hashtag_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every hashtag's count from each sliding window to the next, to flag rising tags."""
    use_utc(spark)
    return window_changes(window_counts(hashtag_occurrences(topic_records(spark, data_dir))))
