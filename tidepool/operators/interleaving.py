"""How many time-ordered pairs interleave with others, counted without joining them.

A pair ``(u, v)`` interleaves with ``(x, y)`` where u <= x <= v <= y. As u <= v, these number

    #(x < v + 1 and y >= v) - #(x < u and y >= v)

and each term asks for the points left of one line and above another
(:func:`left_above`). Pairs that can meet lie in one group of bounded size, which a task counts
with sorted arrays. Larger groups are cut into strips of time (:func:`_in_strips`).
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pairs of a key that are counted at once, at most.
GROUP = 400_000
#: Rows of several keys that are counted together, about.
TOGETHER = 100_000
#: Strips of a key at most.
STRIPS = 256
_KEY = ["set", "_a", "_c", "_d"]
_OUT = "a long, n long"


def left_above(x: np.ndarray, y: np.ndarray, w: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """For each ``(p, q)``: the sum of ``w`` over the points with x < p and y >= q."""
    by_x, by_y = np.argsort(x, kind="stable"), np.argsort(y, kind="stable")
    rank = np.empty(len(y), np.int64)
    rank[by_y] = np.arange(len(y))
    rank, w = rank[by_x], w[by_x]
    hi, least = np.searchsorted(x[by_x], p), np.searchsorted(y[by_y], q)
    lo, total = np.zeros_like(hi), np.concatenate([[0], np.cumsum(w)])[hi]
    # Points are parted by one bit of their rank after the other; [lo, hi) stays what is left of p and may be below q.
    for bit in reversed(range(len(y).bit_length())):
        upper = (rank >> bit & 1).astype(bool)
        lower = np.concatenate([[0], np.cumsum(~upper)])
        weight = np.concatenate([[0], np.cumsum(np.where(upper, 0, w))])
        turn = (least >> bit & 1).astype(bool)
        total -= np.where(turn, weight[hi] - weight[lo], 0)
        lo, hi = (np.where(turn, lower[-1] + at - lower[at], lower[at]) for at in (lo, hi))
        order = np.concatenate([np.flatnonzero(~upper), np.flatnonzero(upper)])
        rank, w = rank[order], w[order]
    return total


def _ids(*columns: np.ndarray) -> np.ndarray:
    """A number from 0 for each distinct row of ``columns``."""
    ids = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        values, place = np.unique(column, return_inverse=True)
        ids = np.unique(ids * len(values) + place, return_inverse=True)[1]
    return ids


def _sums(a: np.ndarray, n: np.ndarray) -> pa.Table:
    sources, place = np.unique(a, return_inverse=True)
    sums = np.zeros(len(sources), np.int64)
    np.add.at(sums, place, n)
    return pa.table({"a": sources, "n": sums})


def interleaved(pairs: DataFrame, shared: dict[tuple[str, ...], int], bits: int, turned: bool = False) -> DataFrame:
    """``(a, n)``: parts of the number of pairs that interleave with the pairs of each source ``a``.

    ``pairs`` are ``(a, c, d, u, v, m)`` with u <= v < 2^bits - 1, ``m`` being their number. ``shared``
    lists sets of columns that must be equal in both pairs, with the sign that their
    matches count with; all hold ``d``, and with ``turned`` also ``c``. With ``turned``, ``c`` and ``d`` of
    the second pair change places.
    """
    spark = pairs.sparkSession
    meet = [F.least("c", "d").alias("_k"), F.greatest("c", "d").alias("_l")] if turned else [F.col("d").alias("_k"), F.lit(0).cast("long").alias("_l")]
    rows = pairs.select("*", *meet)
    sizes = rows.groupBy("_k", "_l").agg(F.count("*").alias("n"))
    total = pairs.count()
    # Each holds more than GROUP pairs, so they are few.
    large = spark.createDataFrame(sizes.where(F.col("n") > GROUP).collect(), sizes.schema).drop("n")
    span = 1 << bits

    def count(table: pa.Table) -> pa.Table:
        first = {name: table[name].to_numpy() for name in table.column_names}
        u, v, m, size = first["u"], first["v"], first["m"], len(table)
        second = first | {"c": first["d"], "d": first["c"]} if turned else first
        n = np.zeros(size, np.int64)
        for equal, sign in shared.items():
            ids = _ids(*(np.concatenate([first[c], second[c]]) for c in equal)) * span
            mine, theirs = ids[:size], ids[size:]
            points = theirs + u, theirs + v, m
            both = left_above(*points, np.concatenate([mine + v + 1, mine + u]), np.concatenate([mine + v, mine + v]))
            n += sign * (both[:size] - both[size:])
        return _sums(first["a"], m * n)

    whole = rows.join(F.broadcast(large), ["_k", "_l"], "left_anti")
    counted = _grouped(whole, total, "_k", "_l").groupBy("_group").applyInArrow(_without_group(count), _OUT)
    if large.isEmpty():
        return counted
    return counted.union(_in_strips(rows.join(F.broadcast(large), ["_k", "_l"], "left_semi"), shared, span, turned))


def _grouped(rows: DataFrame, total: int, *keys: str) -> DataFrame:
    groups = ceil(total / TOGETHER) or 1
    # The number is given because counting takes longer than the size of the rows suggests.
    return rows.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups))).repartition(groups, "_group")


def _without_group(count):
    return lambda table: count(table.drop_columns("_group"))


def _in_strips(pairs: DataFrame, shared: dict[tuple[str, ...], int], span: int, turned: bool) -> DataFrame:
    """As :func:`interleaved`, for groups of any size.

    The times of each key are cut into strips. The points left of ``p`` and above ``q`` are those in
    the strip of ``p`` by their x, and those in earlier strips: by their y in the strip of ``q``, or in
    later ones, which only need their number for each strip of x. So every pair goes to two strips.
    """
    spark = pairs.sparkSession

    def keyed(swap: bool) -> DataFrame:
        of = {"_a": "a", "_c": "d" if swap else "c", "_d": "c" if swap else "d"}
        keys = [
            F.struct(
                F.lit(i).alias("set"),
                *[(F.col(c) if k[1:] in equal else F.lit(0)).cast("long").alias(k) for k, c in of.items()],
                F.lit(sign).alias("sign"),
            )
            for i, (equal, sign) in enumerate(shared.items())
        ]
        return pairs.select(F.explode(F.array(*keys)).alias("key"), "a", "u", "v", "m").select("key.*", "a", "u", "v", "m")

    sizes = keyed(turned).groupBy(*_KEY).agg(F.count("*").alias("n"))
    strips = F.least(F.lit(STRIPS), F.ceil(F.col("n") * 4 / GROUP))
    wide = sizes.where(F.col("n") > GROUP).select(*_KEY, F.ceil(F.lit(span) / strips).cast("long").alias("width"))
    widths = F.broadcast(spark.createDataFrame(wide.collect(), wide.schema))

    def cut(rows: DataFrame) -> DataFrame:
        return rows.join(widths, _KEY, "left").fillna(span, ["width"])

    def strip(t: Column) -> Column:
        return F.floor(t / F.col("width"))

    def start(t: Column) -> Column:
        return strip(t) * F.col("width")

    def at(axis: int, place: Column, x: Column, y: Column, m: Column) -> Column:
        return F.struct(F.lit(axis).alias("axis"), place.alias("strip"), x.cast("long").alias("x"), y.cast("long").alias("y"), m.cast("long").alias("m"))

    u, v, m, several = F.col("u"), F.col("v"), F.col("m"), F.col("width") < span
    points = cut(keyed(turned))
    placed = F.array_compact(F.array(at(0, strip(u), u, v, m), F.when(several, at(1, strip(v), u, v, m))))
    exact = points.select(*_KEY, F.explode(placed).alias("at")).select(*_KEY, "at.*")
    cells = points.where(several & (strip(v) > 0)).groupBy(*_KEY, start(u).alias("x"), strip(v).alias("s")).agg(F.sum("m").alias("m"))
    later = cells.select(*_KEY, F.lit(1).alias("axis"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("s") - 1)).alias("strip"), "x", "m")
    later = later.groupBy(*_KEY, "axis", "strip", "x").agg(F.sum("m").alias("m")).withColumn("y", F.lit(span - 1).cast("long"))
    terms = [(v + 1, m * F.col("sign")), (u, -m * F.col("sign"))]
    asked = [x for p, n in terms for x in (at(0, strip(p), p, v, n), F.when(several, at(1, strip(v), start(p), v, n)))]
    asking = cut(keyed(False)).select(*_KEY, "a", F.explode(F.array_compact(F.array(*asked))).alias("at")).select(*_KEY, "a", "at.*")
    rows = asking.withColumn("asks", F.lit(True)).unionByName(
        exact.unionByName(later).withColumns({"a": F.lit(0).cast("long"), "asks": F.lit(False)})
    )

    def count(table: pa.Table) -> pa.Table:
        ids = _ids(*(table[c].to_numpy() for c in (*_KEY, "axis", "strip"))) * (span + 1)
        asks = table["asks"].to_numpy()
        a, x, y, m = (table[c].to_numpy() for c in ("a", "x", "y", "m"))
        x, y = ids + x, ids + y
        n = left_above(x[~asks], y[~asks], m[~asks], x[asks], y[asks])
        return _sums(a[asks], m[asks] * n)

    # A pair has up to six rows for each set.
    total = pairs.count() * len(shared) * 6
    return _grouped(rows, total, *_KEY, "axis", "strip").groupBy("_group").applyInArrow(_without_group(count), _OUT)
