"""Ranked search against a plain version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tidepool.llm import ranking
from tidepool.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def plain_ranking(docs, items, k=20):
    counted = [(i, Counter(t), len(t)) for i, t in ((i, terms(text)) for i, text in docs)]
    n, total = sum(length > 0 for *_, length in counted), sum(length for *_, length in counted)
    having = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        asked, scored = Counter(terms(text)), []
        for doc, c, length in counted:
            m = 75 + 25 * length * n // max(total, 1)
            score = sum(
                q * math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, q in asked.items() if t in c
            )
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_small_texts_with_ties(spark):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choice("a B c d É f, g-h i1 j").replace(" ", "x") for _ in range(rng.randint(0, 6)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "zeta " * 5000), (1003, "Zeta"), (1004, "ZETA éa")]
    items = [(1, "a b c"), (2, "zeta É"), (3, "missing"), (4, None), (5, "a a a f g"), (6, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as terms").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = ranking.rank_documents(table, asked, 7).collect()
    assert sorted(map(tuple, got)) == plain_ranking(docs, items, 7)
    assert ranking.rank_documents(table.limit(0), asked).count() == 0
    assert ranking.rank_documents(table, asked.limit(0)).count() == 0


def test_search_over_several_blocks():
    rng = np.random.default_rng(2)
    size, k = 500, 10
    owner, term = np.nonzero(rng.random((size, 6)) < [0.9, 0.5, 0.1, 0.02, 0.3, 0.0])
    impact = rng.integers(1, 9, len(owner))
    ids = rng.permutation(size)
    asked, often = np.array([0, 1, 3, 5]), np.array([1, 2, 5, 1])
    weight = np.zeros(6, np.int64)
    weight[asked] = often
    score = np.bincount(owner, impact * weight[term], size).astype(int)
    want = sorted((-s, i) for s, i in zip(score.tolist(), ids.tolist(), strict=True) if s)[:k]
    best = np.zeros((0, 2), np.int64)
    for part in (owner < 200, owner >= 200):
        low = 0 if part[0] else 200
        block = ranking._Block(ids[low : 200 if low == 0 else size], owner[part] - low, term[part], impact[part])
        best = block.search(asked, often, k, best)
    assert list(map(tuple, best.tolist())) == want


def test_tables(spark, sf001):
    docs, items = read_table(spark, sf001, "documents", "doc_id", "text"), read_table(spark, sf001, "benchmark", "item_id", "text")
    got = sorted(map(tuple, ranking.rank_documents(docs, items).collect()))
    assert got == plain_ranking(list(map(tuple, docs.collect())), list(map(tuple, items.collect())))


def test_rows_without_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "red"), (2, "red"), (2, "red"), (3, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "red"), (1, "red"), (1, "red"), (1, "blue")], "item_id long, text string")
    got = {(r.item_id, r["rank"]): r.doc_id for r in ranking.rank_documents(docs, items).collect()}
    assert got == {(None, 1): 2, (None, 2): 2, (None, 3): None, (1, 1): 3, (1, 2): 2, (1, 3): 2, (1, 4): None}
