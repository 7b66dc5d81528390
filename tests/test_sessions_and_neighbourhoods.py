"""Sessions, click depths, triangles, hashtag pairs and corrections against SQL or plain searches."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tests.compare import assert_same, duck
from tidepool.operators.messages import as_records, topic_stretches
from tidepool.operators.neighbourhoods import click_depths
from tidepool.plans import messages, mooc, web

SCHEMA = T.StructType([T.StructField("ccn", T.LongType()), T.StructField("shift", T.StringType())])


@pytest.mark.parametrize(
    "job, sql",
    [
        (messages.hashtag_pairs, messages.HASHTAG_PAIRS_SQL),
        (messages.hashtag_trend_changes, messages.HASHTAG_TREND_CHANGES_SQL),
        (mooc.learner_sessions, mooc.LEARNER_SESSIONS_SQL),
        (web.web_page_clustering, web.WEB_PAGE_CLUSTERING_SQL),
    ],
)
def test_against_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def plain_depths(edges, seed):
    depths, newest = {seed: 0}, {seed}
    while newest:
        depth = depths[min(newest)] + 1
        newest = {b for a, b in edges if a in newest} - depths.keys()
        depths.update(dict.fromkeys(newest, depth))
    return {(seed, page, depth) for page, depth in depths.items()}


def test_click_depths_of_a_long_path_with_shortcuts(spark):
    edges = [(i, i + 1) for i in range(12)] + [(0, 5), (5, 5), (3, 0), (3, 0), (20, 0)]
    got = click_depths(spark.createDataFrame(edges, "src long, dst long"), [0, 3, 99])
    assert {tuple(r) for r in got.collect()} == plain_depths(edges, 0) | plain_depths(edges, 3)


def test_topic_partitions_hold_the_log_in_order(spark):
    lines = spark.range(1000).selectExpr("999 - id as line_no", "string(999 - id) as line")
    rows = topic_stretches(as_records(lines), 4).collect()
    assert {r.partition for r in rows} == {0, 1, 2, 3}
    assert [int(r.value) for r in sorted(rows, key=lambda r: r.partition)] == list(range(1000))
