"""Stream jobs on a file source, one small file per micro-batch."""

from __future__ import annotations

import datetime as dt
import os

from tidepool.plans.messages import log_replay_trends
from tidepool.streaming import trends as S


def write_batches(spark, folder, times):
    # Made-up records for the test: one record per file, each with hashtag #a.
    for i, t in enumerate(times):
        row = [("feed", 0, i, None, bytearray(b"hello #a"), t, 0)]
        spark.createDataFrame(row, S.RECORD_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:04d}")
        )


def first_window_count(df):
    rows = [r for r in df.collect() if r.window_start == dt.datetime(2024, 1, 1, 0, 0)]
    return rows[0]["count"] if rows else 0


def test_late_row_counts_in_complete_mode_only(spark, tmp_path):
    times = [dt.datetime(2024, 1, 1, 0, 0, 30), dt.datetime(2024, 1, 1, 0, 30),
             dt.datetime(2024, 1, 1, 0, 31), dt.datetime(2024, 1, 1, 0, 0, 40)]
    src = str(tmp_path / "src")
    write_batches(spark, src, times)
    msgs = S.read_messages(spark, format="parquet", path=src, files_per_batch=1)

    out, ckpt = str(tmp_path / "complete"), str(tmp_path / "complete-ckpt")
    S.start_window_counts(msgs, ckpt, out, trigger=None).awaitTermination()
    assert first_window_count(S.latest_snapshot(spark, out)) == 2

    out, ckpt = str(tmp_path / "append"), str(tmp_path / "append-ckpt")
    S.start_closed_window_counts(msgs, ckpt, out, trigger=None).awaitTermination()
    assert first_window_count(S.all_batches(spark, out, S.WINDOW_COUNT_SCHEMA)) == 1


def test_restart_counts_nothing_twice(spark, tmp_path):
    base = dt.datetime(2024, 1, 1, 0, 0, 10)
    times = [base + dt.timedelta(seconds=20 * i) for i in range(6)]
    src = str(tmp_path / "src")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_batches(spark, src, times[:3])
    msgs = S.read_messages(spark, format="parquet", path=src, files_per_batch=1)
    S.start_window_counts(msgs, ckpt, out, trigger=None).awaitTermination()
    assert first_window_count(S.latest_snapshot(spark, out)) == 3
    for i, t in enumerate(times[3:], start=3):
        row = [("feed", 0, i, None, bytearray(b"hello #a"), t, 0)]
        spark.createDataFrame(row, S.RECORD_SCHEMA).coalesce(1).write.parquet(
            os.path.join(src, f"part-{i:04d}")
        )
    msgs = S.read_messages(spark, format="parquet", path=src, files_per_batch=1)
    S.start_window_counts(msgs, ckpt, out, trigger=None).awaitTermination()
    assert first_window_count(S.latest_snapshot(spark, out)) == 6


def test_trailing_windows_count_records_hours_late(spark, tmp_path):
    times = [dt.datetime(2024, 1, 1, 0, 0, 30), dt.datetime(2024, 1, 1, 5, 0),
             dt.datetime(2024, 1, 1, 0, 0, 40), dt.datetime(2024, 1, 1, 5, 30)]
    src, out, ckpt = (str(tmp_path / name) for name in ("src", "out", "ckpt"))
    write_batches(spark, src, times)
    msgs = S.read_messages(spark, format="parquet", path=src, files_per_batch=1)
    S.start_trailing_top(msgs, ckpt, out, trigger=None).awaitTermination()
    first = dt.datetime(2023, 12, 31, 23, 59)
    seen = [r["count"] for r in S.all_batches(spark, out, S.WINDOW_TOP_SCHEMA).collect() if r.window_start == first]
    assert sorted(seen) == [1, 2]
    last = S.latest_windows(spark, out, S.WINDOW_TOP_SCHEMA)
    assert [r["count"] for r in last.collect() if r.window_start == first] == [2]
    # The newest record's own windows are still open.
    assert last.where("window_end > '2024-01-01 05:30:00'").isEmpty()


def test_trigger_name_and_display(spark, tmp_path, capsys):
    times = [dt.datetime(2024, 1, 1, 0, 0, 30), dt.datetime(2024, 1, 1, 0, 0, 40)]
    src, out, ckpt = (str(tmp_path / name) for name in ("src", "out", "ckpt"))
    write_batches(spark, src, times)
    query = S.start_top_latest(S.read_messages(spark, format="parquet", path=src), ckpt, out)
    assert query.name == "top30_query"
    S.finish_batch(query)
    assert not query.isActive
    assert first_window_count(S.latest_snapshot(spark, out)) == 2
    assert "#a" in capsys.readouterr().out


def test_repeated_batch_counts_nothing_twice(spark, tmp_path):
    times = [dt.datetime(2024, 1, 1, 0, 0, 30), dt.datetime(2024, 1, 1, 0, 0, 40), dt.datetime(2024, 1, 1, 1, 0)]
    src, out, ckpt = (str(tmp_path / name) for name in ("src", "out", "ckpt"))
    write_batches(spark, src, times)
    msgs = S.read_messages(spark, format="parquet", path=src, files_per_batch=1)
    S.start_trailing_top(msgs, ckpt, out, trigger=None).awaitTermination()
    # Without its commit, the last batch runs again.
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    S.start_trailing_top(msgs, ckpt, out, trigger=None).awaitTermination()
    assert first_window_count_at(S.latest_windows(spark, out, S.WINDOW_TOP_SCHEMA), dt.datetime(2023, 12, 31, 23, 59)) == [2]


def first_window_count_at(rows, start):
    return [r["count"] for r in rows.collect() if r.window_start == start]


def test_replayed_log_far_out_of_order(spark, tmp_path):
    # Made-up log lines: the second is hours older than the first, the third has no valid time.
    lines = [(1, "@a #x, #x,2024-01-01 09:00:10"), (2, "@b #y. #x,2024-01-01 00:00:10,,"), (3, "@c #x,2024-13-01 00:00:00")]
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(str(tmp_path / "message_log.parquet"))
    got = log_replay_trends(spark, str(tmp_path)).collect()
    assert {(r.window_start.hour, r.window_start.minute, r.position, r.hashtag, r["count"]) for r in got} == {
        (8, 56, 1, "#x", 2), (8, 58, 1, "#x", 2), (9, 0, 1, "#x", 2),
        *((h, m, i, tag, 1) for h, m in ((23, 56), (23, 58), (0, 0)) for i, tag in ((1, "#x"), (2, "#y"))),
    }
