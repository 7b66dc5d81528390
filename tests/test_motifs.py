"""Motif counts against brute-force enumeration on small temporal graphs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.operators import interleaving
from tidepool.operators import motifs as M


def brute(edges):
    """Per first source, matches of the four motifs by trying every tuple of rows."""
    out = {m: Counter() for m in M.MOTIFS}
    for e1, e2 in product(edges, repeat=2):
        (a, b, t1), (c, d, t2) = e1, e2
        if b == d and a != c and t1 <= t2:
            out["converge"][a] += 1
        if b == c and a != d and t1 <= t2:
            out["chain"][a] += 1
    for e1, e2, e3, e4 in product(edges, repeat=4):
        (a, c, t1), (b, d, t2), (a3, d3, t3), (b4, x4, t4) = e1, e2, e3, e4
        if not (t1 <= t2 <= t3 <= t4) or a3 != a:
            continue
        if b4 == b and d3 == d and x4 == c and a != b and c != d:
            out["butterfly"][a] += 1
        f = d
        if b4 == b and x4 == d3 and a != b and len({c, d3, f}) == 3:
            out["zigzag"][a] += 1
    return out


def by_source(df):
    return {r.a: r.matches for r in df.collect()}


FNS = {
    "converge": M.converge_by_source,
    "chain": M.chain_by_source,
    "butterfly": M.butterfly_by_source,
    "zigzag": M.zigzag_by_source,
}


def frame(spark, edges):
    rows = [(s, d, float(t)) for s, d, t in edges]
    return spark.createDataFrame(rows, "src long, dst long, t double")


def test_small_case(spark):
    edges = [(1, 10, 1), (2, 11, 2), (1, 11, 3), (2, 10, 4), (2, 12, 2), (3, 12, 2),
             (1, 13, 2), (10, 3, 4)]
    totals = {r.motif: r.matches for r in M.motif_counts(frame(spark, edges)).collect()}
    assert totals == {"converge": 4, "chain": 2, "butterfly": 1, "zigzag": 1}


def test_repeated_rows_multiply(spark):
    edges = [(1, 5, 1.0), (1, 5, 1.0), (2, 5, 1.0)]
    assert by_source(M.converge_by_source(frame(spark, edges))) == {1: 2, 2: 2}


small_edges = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 5), st.sampled_from([1.0, 2.0, 2.0, 3.0, 4.5])),
    min_size=1,
    max_size=14,
)


@settings(max_examples=10, deadline=None)
@given(edges=small_edges)
def test_counts_match_brute_force(spark, edges):
    want = brute(edges)
    df = frame(spark, edges)
    for name, fn in FNS.items():
        assert by_source(fn(df)) == {k: v for k, v in want[name].items() if v}, name


@pytest.mark.parametrize("seed", range(3))
def test_large_groups_count_alike_in_strips(spark, monkeypatch, seed):
    monkeypatch.setattr(interleaving, "GROUP", 12)
    draw = random.Random(seed)
    edges = [(draw.randint(0, 4), draw.choice([7, 7, 8, 9]), draw.randint(0, 12)) for _ in range(26)]
    want = brute(edges)
    for name in ("butterfly", "zigzag"):
        assert by_source(FNS[name](frame(spark, edges))) == {k: v for k, v in want[name].items() if v}, name


def test_hot_target_makes_few_rows_to_count(spark, monkeypatch):
    """A task gets each pair once, however many pairs end in the same target."""
    seen = []
    grouped = interleaving._grouped
    monkeypatch.setattr(interleaving, "_grouped", lambda rows, *more: seen.append(rows.count()) or grouped(rows, *more))
    edges = [(s, 100 + (s + t) % 2, 2 * t) for s in range(40) for t in range(4)]
    assert by_source(M.zigzag_by_source(frame(spark, edges))) == {}
    assert seen == [M.out_pairs(frame(spark, edges))[0].count()]


def test_slice_keeps_both_bounds_and_known_vertices(spark):
    acts = spark.createDataFrame(
        [(1, 2, 9999.0), (1, 2, 10000.0), (1, 2, 50000.0), (1, 2, 50001.0), (1, 9, 20000.0),
         (1, 2, None)],
        "src long, dst long, timestamp double",
    )
    verts = spark.createDataFrame([(1, "user"), (2, "target")], "id long, type string")
    got = sorted(r.t for r in M.slice_edges(acts, verts).collect())
    assert got == [10000.0, 50000.0]


@pytest.mark.parametrize("strict", [False, True])
def test_range_counts(spark, strict):
    pts = spark.createDataFrame([(1, 1.0, 1), (1, 2.0, 2), (1, 2.0, 1), (2, 5.0, 1)],
                                "k long, t double, w long")
    qs = spark.createDataFrame([(1, 0.5), (1, 2.0), (1, 9.0), (2, 5.0)], "k long, t double")
    got = {(r.k, r.t): r.n for r in M.at_or_after(pts, qs, ["k"], strict=strict, buckets=3)
           .collect()}
    if strict:
        assert got[(1, 0.5)] == 4 and got[(1, 2.0)] == 0 and got[(2, 5.0)] == 0
    else:
        assert got[(1, 0.5)] == 4 and got[(1, 2.0)] == 3 and got[(2, 5.0)] == 1
    assert got[(1, 9.0)] == 0


def test_estimate_equals_exact_counts(spark, sf01):
    acts = spark.read.parquet(f"{sf01}/mooc_actions.parquet")
    verts = spark.read.parquet(f"{sf01}/mooc_vertices.parquet")
    edges = M.slice_edges(acts, verts).cache()
    exact = {r.motif: r.matches for r in M.motif_counts(edges).collect()}
    assert {r.motif: r.estimate for r in M.estimate_motif_counts(edges).collect()} == exact
