"""Runs of words that repeat with a period, found with string synchronising sets.

A run is a stretch that repeats its first ``period`` words at least four times
and cannot be extended. Periods below ``SHORT`` are found by comparing each word
with the ones just before it. Longer ones are found scale by scale, at
``scale = 8, 16, 32, ...`` for periods from ``scale`` to twice that. A
synchronising set picks about one position in ``scale``, by hashes of the words
that follow, so equal contexts are picked alike. Inside a run the next picked
position with the same context is one period away; that distance is proposed and
the run is measured word by word. Positions inside runs of much shorter periods
are left out of the set, as those runs are known from smaller scales.

Every step works on a whole text, in time that grows with its length and the
number of scales.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Periods below this are found by direct comparison.
SHORT = 8
#: Repetitions of its period that a run has at least, and the fewest words of one.
TIMES, LEAST = 4, 6

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FAR = np.uint64(0xFFFFFFFFFFFFFFFF)
_RESULT = pa.struct(
    [("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("text", pa.string())]
)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring stretches as hashes of the whole."""
    value = (left ^ (left >> np.uint64(31))) * _MIX + right
    return (value ^ (value >> np.uint64(29))) * _MIX


def _short_runs(words: np.ndarray) -> dict[tuple[int, int], int]:
    """``{(start, end): period}`` of all runs with a period below ``SHORT``."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(SHORT - 1, len(words) // TIMES) + 1):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        begin, end = edges[::2], edges[1::2] + period
        for run in zip(*(x[end - begin >= TIMES * period].tolist() for x in (begin, end)), strict=True):
            found.setdefault(run, period)
    return found


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    padded = np.concatenate([values, np.full(-len(values) % width, _FAR)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(padded, axis=1).ravel()
    count = len(values) - width + 1
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def _synchronising_set(hashes: np.ndarray, scale: int, runs: dict[tuple[int, int], int]) -> np.ndarray:
    """Positions whose next ``2 * scale`` words put a smallest hash at either end of the first ``scale``.

    ``hashes`` are those of the ``scale`` words from each position on. Positions
    inside ``runs`` of a period of at most a quarter of ``scale`` don't count.
    """
    cover = np.zeros(len(hashes) + 1, np.int64)
    for (start, end), period in runs.items():
        if 4 * period <= scale <= end - start:
            cover[start] += 1
            cover[end - scale + 1] -= 1
    values = np.where(np.cumsum(cover[:-1]) > 0, _FAR, hashes)
    least = _least_ahead(values, scale + 1)
    ends = np.minimum(values[: len(least)], values[scale:])
    return np.flatnonzero((least == ends) & (least != _FAR))


def _same_length(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on are the same, going up or down by ``step``."""
    total, block = 0, 32
    while True:
        left = words[a : a + block] if step > 0 else words[max(0, a - block + 1) : a + 1][::-1]
        right = words[b : b + block] if step > 0 else words[max(0, b - block + 1) : b + 1][::-1]
        width = min(len(left), len(right)) if min(a, b) >= 0 else 0
        differ = np.flatnonzero(left[:width] != right[:width])
        if len(differ) or width < block:
            return total + (int(differ[0]) if len(differ) else width)
        total, a, b, block = total + block, a + step * block, b + step * block, 2 * block


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of an array of word numbers as ``(start, length, period)``, in that order."""
    runs = _short_runs(words)
    hashes, scale = (words.astype(np.uint64) + np.uint64(1)) * _MIX, 1
    while TIMES * scale <= len(words):
        if scale >= SHORT:
            picked = _synchronising_set(hashes, scale, runs)
            context = _joined(hashes[picked], hashes[picked + scale])
            order = np.argsort(context, kind="stable")
            place, context = picked[order], context[order]
            apart = np.diff(place)
            near = np.flatnonzero((context[1:] == context[:-1]) & (apart >= scale) & (apart < 2 * scale))
            reach: dict[int, int] = {}
            for at, period in sorted(zip(place[near].tolist(), apart[near].tolist(), strict=True)):
                if at < reach.get(period, 0):
                    continue
                end = at + period + _same_length(words, at, at + period, 1)
                start = at - _same_length(words, at - 1, at + period - 1, -1)
                reach[period] = end - period
                if end - start >= TIMES * period:
                    runs.setdefault((start, end), period)
        hashes, scale = _joined(hashes[:-scale], hashes[scale:]), 2 * scale
    return sorted((start, end - start, period) for (start, end), period in runs.items() if end - start >= LEAST)


def collapse_text(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """A text's runs, and its words with each run cut down to its first period."""
    words = (text or "").encode().split()
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
    cut = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        cut[start + period] += 1
        cut[start + length] -= 1
    if runs:
        words = [words[i] for i in np.flatnonzero(np.cumsum(cut[:-1]) == 0).tolist()]
    return runs, b" ".join(words).decode()


def repetition(text: str = "text") -> Column:
    """Column expression: ``runs`` of each text and the ``text`` that is left when each keeps one period.

    Words are separated by ASCII white space, and ``runs`` count them from 0. A
    null or empty text has no runs and an empty rest.
    """

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>")
    def collapse(texts: pa.Array) -> pa.Array:
        found = [collapse_text(text.as_py()) for text in texts]
        ends = np.cumsum([0, *(len(runs) for runs, _ in found)])
        rows = np.array([run for runs, _ in found for run in runs], np.int64).reshape(-1, 3)
        runs = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)
        return pa.StructArray.from_arrays([lists, pa.array([rest for _, rest in found], pa.string())], ["runs", "text"])

    return collapse(F.col(text))


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: its runs and what is left without them, as digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a
    period that the run lasts) are those of the longest run, the first if several
    are; null without runs.
    """
    found = docs.select("doc_id", repetition().alias("found")).select("doc_id", "found.*")
    order = F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.array_max(order)["run"].alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
