"""Hashtags, log times, gaps and windows: small exact cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidepool.functions.text import hashtags, last_field, parse_log_time
from tidepool.operators.hashtags import (
    flat_windows,
    hashtag_occurrences,
    top_per_window,
    window_counts,
)
from tidepool.operators.messages import message_gaps, message_times
from tidepool.sources.links import numbered_lines


def test_hashtag_rules(spark):
    df = spark.createDataFrame(
        [("#a,#A. # x#no #b!  #c#d",), ("a\x0b#b",), (" #nb ＃full #ok\t#t",), (None,), ("",)],
        "v string",
    )
    got = [r.h for r in df.select(hashtags("v").alias("h")).collect()]
    assert got[0] == ["#a", "#A", "#", "#b!", "#c#d"]
    assert got[1] == ["#b"]
    assert got[2] == ["#ok", "#t"]
    assert got[3] is None
    assert got[4] == []


def test_occurrences_number_tags_per_record(spark):
    df = spark.createDataFrame(
        [(0, 7, bytearray(b"#x hello #y #x"), dt.datetime(2026, 3, 2, 18, 0))],
        "partition int, offset long, value binary, timestamp timestamp",
    )
    rows = hashtag_occurrences(df, keep=("partition", "offset")).collect()
    assert [(r.seq, r.hashtag) for r in rows] == [(1, "#x"), (2, "#y"), (3, "#x")]


def test_last_field_and_strict_time(spark):
    lines = [
        ("a, b,2026-03-02 18:00:05", "2026-03-02 18:00:05", True),
        ("msg,2026-03-02 18:00:05,,", "2026-03-02 18:00:05", True),
        ("msg, 2026-03-02 18:00:05", " 2026-03-02 18:00:05", False),
        ("msg,2026-02-30 18:00:05", "2026-02-30 18:00:05", False),
        ("msg,2026-3-02 18:00:05", "2026-3-02 18:00:05", False),
        ("2026-03-02 18:00:05", "2026-03-02 18:00:05", True),
        ("msg,", "msg", False),
        ("msg,2026-03-02 24:00:00", "2026-03-02 24:00:00", False),
    ]
    df = spark.createDataFrame([(l,) for l, _, _ in lines], "line string")
    got = df.select(last_field("line").alias("f"), parse_log_time(last_field("line")).alias("ts"))
    for (line, field, ok), r in zip(lines, got.collect()):
        assert r.f == field, line
        assert (r.ts is not None) == ok, line


def test_gaps_skip_rejected_lines_and_cross_blocks(spark):
    lines = [(1, "a,2024-01-01 00:00:00"), (2, "b,garbage"), (3, "c,2024-01-01 00:00:05"),
             (4, "d,2024-01-01 00:00:03"), (9, "e,2024-01-01 00:00:04")]
    df = spark.createDataFrame(lines, "line_no long, line string")
    for block in (1, 2, 1 << 20):
        got = [(r.line_no, r.gap_ms) for r in
               message_gaps(message_times(df), block_size=block).orderBy("line_no").collect()]
        assert got == [(1, None), (3, 5000), (4, -2000), (9, 1000)]


def test_sliding_window_membership(spark):
    tags = spark.createDataFrame(
        [("#a", dt.datetime(2024, 1, 1, 0, 4, 30)), ("#b", dt.datetime(2024, 1, 1, 0, 5, 30))],
        "hashtag string, ts timestamp",
    )
    rows = flat_windows(window_counts(tags)).collect()
    starts = {(r.hashtag, r.window_start.minute) for r in rows}
    assert starts == {("#a", 0), ("#a", 2), ("#a", 4), ("#b", 2), ("#b", 4)}


def test_top_per_window_ties_by_tag(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, 30)
    tags = spark.createDataFrame([("#b", t), ("#a", t), ("#c", t), ("#c", t)], "hashtag string, ts timestamp")
    top = top_per_window(window_counts(tags), k=2).where(F.minute("window_start") == 0).collect()
    assert [(r.position, r.hashtag, r["count"]) for r in top] == [(1, "#c", 2), (2, "#a", 1)]


def test_text_lines_are_numbered_over_files_and_splits(spark, tmp_path):
    # Made-up log text for the test, with every kind of line end.
    texts = ["a\r\nb\rc\n\n", "d\x0be\n f \n", "".join(f"line {i}\n" for i in range(500))]
    for i, text in enumerate(texts):
        (tmp_path / f"log-{i}.txt").write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = sorted(tuple(r) for r in numbered_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = ["a", "b", "c", "", "d\x0be", " f ", *(f"line {i}" for i in range(500))]
    assert got == list(enumerate(want, 1))
