"""Near duplicates by MinHash against a plain version that compares all pairs."""

from __future__ import annotations

import random

import numpy as np

from tidepool.llm.minhash import near_duplicates, signature
from tidepool.sources.tables import read_table


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(docs, width, percent):
    sets = [(i, shingles(text, width)) for i, text in docs]
    group = {i: i for i, _ in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    return sorted((i, len(s), top(i), top(i) == i) for i, s in sets)


def edited(rng, words, changes):
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return out


def test_groups_of_edited_copies(spark):
    """Made-up copies with more and more edits, some of them copies of copies."""
    rng, docs = random.Random(4), []
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([1, 2, 3, 8, 60, 200]))]
        made = [base]
        for _ in range(25):
            made.append(edited(rng, rng.choice(made), rng.randint(0, max(1, len(base) // 30))))
        docs += [" ".join(m) for m in made]
    docs = list(enumerate(docs)) + [(1000, None), (1001, ""), (1002, " \n"), (1003, "One word"), (1004, "one WORD")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as bands", "3 as first")
    for width, percent in ((3, 85), (5, 80)):
        assert sorted(map(tuple, near_duplicates(table, width, percent).collect())) == plain_groups(docs, width, percent)


def test_tables(spark, sf001):
    docs = read_table(spark, sf001, "documents", "doc_id", "text")
    assert sorted(map(tuple, near_duplicates(docs, 3, 85).collect())) == plain_groups(list(map(tuple, docs.collect())), 3, 85)


def test_rows_without_ids_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (5, "x y z"), (None, "q"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in near_duplicates(docs).collect())))
    want = [(None, 1, 5, False), (5, 1, 5, True), (5, 1, 5, True), (5, 1, 5, True), (None, 1, None, True), (None, 0, None, True)]
    assert got == sorted(map(str, want))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_signatures_agree_as_often_as_sets(spark):
    rng = np.random.default_rng(1)
    for size in (10, 100, 3000):
        share = []
        for _ in range(200):
            values = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            cut = size // 5
            share.append((signature(np.sort(values[cut:])) == signature(np.sort(values[: size - cut]))).mean())
        assert abs(np.mean(share) - 0.6) < 0.03
