"""Bow-tie regions and time-ordered reach against plain searches; hot spots against SQL."""

from __future__ import annotations

import random

import pytest
from tidepool.operators.places import hotspots


def closure(edges, start):
    found, newest = set(start), set(start)
    while newest:
        newest = {b for a, b in edges if a in newest} - found
        found |= newest
    return found


def plain_regions(edges):
    ids, back = {v for e in edges for v in e}, [(b, a) for a, b in edges]
    groups = {frozenset(closure(edges, {v}) & closure(back, {v})) for v in ids}
    core = min(groups, key=lambda g: (-len(g), min(g)))
    to, onward = closure(back, core) - core, closure(edges, core) - core
    leaving, arriving = closure(edges, to), closure(back, onward)

    def region(v):
        sides = (v in leaving) + (v in arriving)
        return "core" if v in core else "in" if v in to else "out" if v in onward else ("other", "tendril", "tube")[sides]

    return {v: region(v) for v in ids}


RANDOM = random.Random(5)
EVERY_REGION = [(1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (4, 1), (3, 5), (5, 6), (4, 7), (7, 6), (4, 8), (9, 6), (10, 11), (12, 12), (8, 13)]

# The best-linked vertex, 20, is in a smaller component than the core.
HUB_OUTSIDE = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 1), (20, 21), (21, 20), (20, 22), (22, 20), (3, 20), (30, 20), (30, 31)]


def plain_reach(edges, start):
    """Relax all edges until no time changes."""
    best, changed = {start: float("-inf")}, True
    while changed:
        changed = False
        for a, b, t in edges:
            if t is not None and t == t and a in best and t >= best[a] and t < best.get(b, float("inf")):
                best[b], changed = t, True
    return {k: v for k, v in best.items() if k != start}


def test_hotspots_without_spread_have_no_score(spark):
    rows = [(38.9, -77.0), (38.8, -77.1), (0.0, -77.0), (None, 1.0), (float("nan"), 1.0)]
    places = spark.createDataFrame(rows, "latitude double, longitude double")
    assert sorted(tuple(r) for r in hotspots(places).collect()) == [(7760, -15420, 1, None), (7780, -15400, 1, None)]
    assert hotspots(places.limit(0)).count() == 0
