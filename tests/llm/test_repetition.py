"""Periodic runs against a plain version that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tidepool.llm.repetition import collapse_text, find_runs, repetition_report


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_up(rng):
    """Words that repeat at several scales, some repeats inside others, some slightly broken."""
    out = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.randint(0, rng.choice([1, 2, 50])) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 33, 64, 70]))]
        if rng.random() < 0.3:
            unit = unit[:5] * rng.randint(4, 8) + unit
        part = (unit * rng.randint(1, 7))[: rng.randint(1, 500)]
        if rng.random() < 0.3:
            part[rng.randrange(len(part))] = 99
        out += part
    return out


def test_runs_equal_those_of_the_plain_version():
    rng = random.Random(3)
    for _ in range(400):
        words = made_up(rng)
        assert find_runs(np.array(words, np.int64)) == plain_runs(words), words


def test_long_periods_and_long_texts():
    unit = np.random.default_rng(0).integers(0, 1000, 5000)
    words = np.concatenate([[-1], np.tile(unit, 5)[:-7], [-2], np.zeros(100_000, np.int64)])
    assert find_runs(words) == [(1, 24993, 5000), (24995, 100_000, 1)]


def test_collapsing_keeps_one_period():
    assert collapse_text("x a b a b a b a b y") == ([(1, 8, 2)], "x a b y")
    assert collapse_text("go go go go go") == ([], "go go go go go")
    assert collapse_text(None) == ([], "")


def test_report_over_odd_rows(spark):
    rows = [(1, None), (2, " \t\n"), (3, "b " + "a " * 7), (3, "b " + "a " * 7), (None, "é é " * 6), (5, "a " * 6 + "b " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as runs", "1 as start")
    got = {r.doc_id: r for r in repetition_report(docs).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert repetition_report(docs).count() == len(rows)
    assert (got[1].n_runs, got[1].start, got[1].runs_sha256, got[2].collapsed_sha256) == (0, None, digest(""), digest(""))
    assert (got[3].start, got[3].length, got[3].period, got[3].exponent_milli) == (1, 7, 1, 7000)
    assert got[3].collapsed_sha256 == digest("b a") and got[3].runs_sha256 == digest("1,7,1\n")
    assert (got[None].length, got[None].period) == (6, 1)
    assert (got[5].n_runs, got[5].start) == (2, 0)
    assert repetition_report(docs.limit(0)).count() == 0
