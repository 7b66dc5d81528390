"""Components by contraction: chains, hubs, loops and odd rows."""

import random

import pytest

from tests.graph_models import weak_components
from tidepool.operators import contraction


def components(spark, edges):
    frame = spark.createDataFrame(edges, "src bigint, dst bigint")
    return {r.id: r.component for r in contraction.contract_components(frame).collect()}


def test_long_path_needs_few_rounds(spark, monkeypatch):
    rounds = []
    moves = contraction._moves
    monkeypatch.setattr(contraction, "_moves", lambda links, seed: rounds.append(seed) or moves(links, seed))
    order = random.Random(1).sample(range(1000), 1000)
    assert set(components(spark, list(zip(order, order[1:]))).values()) == {0}
    assert len(rounds) <= 20


def test_estimated_size_does_not_grow_with_rounds(spark, monkeypatch):
    sizes = []
    moves = contraction._moves

    def measured(links, seed):
        sizes.append(links._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length())
        return moves(links, seed)

    monkeypatch.setattr(contraction, "_moves", measured)
    components(spark, list(zip(range(300), range(1, 301))))
    assert len(sizes) > 3
    assert max(sizes) < 40


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs_match_model(spark, seed):
    pick = random.Random(seed)
    edges = [(pick.randrange(60), pick.randrange(60)) for _ in range(45)] + [(7, i) for i in range(100, 130)]
    assert components(spark, edges) == weak_components(edges)


def test_loops_nulls_and_no_edges(spark):
    assert components(spark, [(3, 3), (None, 4), (5, None), (-2, 9), (9, -2)]) == {3: 3, -2: -2, 9: -2}
    assert components(spark, []) == {}
