"""Iterative graph operators against plain-Python models and small exact cases."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from tidepool.operators.ppr import ppr_scores, related


def frame(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


def as_dict(df, key="id", value="label"):
    return {r[key]: r[value] for r in df.collect()}


def test_personalized_rank_small_case(spark):
    got = as_dict(ppr_scores(frame(spark, [(1, 2), (2, 3), (4, 1)]), 1), value="rank")
    assert got == pytest.approx({1: 0.388727, 2: 0.330418, 3: 0.280855, 4: 0.0}, abs=1e-6)


def test_unknown_seed_fails(spark):
    with pytest.raises(ValueError):
        ppr_scores(frame(spark, [(1, 2)]), 99)


def test_related_pads_with_smallest_unreached_ids(spark):
    edges = [(5, 6), (1, 2), (3, 4)]
    rows = related(frame(spark, edges), [5], k=3).orderBy("position").collect()
    assert [(r.id, r.rank) for r in rows] == [(6, pytest.approx(0.85 / 1.85)), (1, 0.0), (2, 0.0)]


edge_lists = st.lists(
    st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=30
)


@pytest.fixture(scope="module")
def small_web(sf001):
    t = pq.read_table(f"{sf001}/web_links.parquet")
    return list(zip(t.column("src").to_pylist(), t.column("dst").to_pylist()))
