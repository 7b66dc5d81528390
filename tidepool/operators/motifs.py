"""Time-ordered motifs in a temporal graph (after Paranjape et al. 2017).

A match is an ordered tuple of edge rows, so repeated rows multiply matches.
Identical rows are first collapsed into ``(src, dst, t, m)`` with a multiplicity
``m``; every count below multiplies multiplicities instead of re-joining copies.

The two-edge motifs never pair edges up. For each first edge they look up, in
a range-count table, how many edges of a vertex (or of a vertex pair) fall at
or after its time (``at_or_after``), so their cost is a few aggregations and
joins over the edge table, however hot a vertex is. The four-edge motifs are
two time-ordered pairs of edges out of two sources (``out_pairs``). The pairs of
each source are listed once; how they interleave with those of other sources is
counted from sorted times, so the edges into a hot target never meet each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.graph import restrict_to_vertices, time_slice
from tidepool.operators.interleaving import interleaved
from tidepool.operators.iteration import materialize

MOTIFS = ("converge", "chain", "butterfly", "zigzag")


def slice_edges(
    actions: DataFrame,
    vertices: DataFrame,
    lo: float = 10000,
    hi: float = 50000,
    time: str = "timestamp",
) -> DataFrame:
    """Edges with ``lo <= time <= hi`` and both ends in ``vertices``, as ``(src, dst, t)``."""
    cut = time_slice(actions, lo, hi, time).select("src", "dst", F.col(time).alias("t"))
    return restrict_to_vertices(cut, vertices)


def collapse(edges: DataFrame) -> DataFrame:
    """``(src, dst, t, m)``: distinct edge rows with their multiplicity."""
    return edges.groupBy("src", "dst", "t").agg(F.count(F.lit(1)).alias("m"))


def at_or_after(
    points: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    strict: bool = False,
    buckets: int = 1024,
    span: tuple[float, float] | None = None,
) -> DataFrame:
    """For each distinct query ``(keys, t)``: total weight ``w`` of points with the same keys
    and time ``>= t`` (``> t`` when ``strict``), as column ``n``.

    Times are cut into ``buckets`` equal ranges. A window over a key's buckets
    (at most ``buckets + 1`` rows per key) sums the later buckets, and a window
    over one key-and-bucket sums the later times inside it, so even a key that
    holds most of the rows is spread over many tasks. ``span`` is the range of all
    times, if known.
    """
    keys = list(keys)
    rows = points.select(*keys, "t", F.col("w").cast("long").alias("w")).unionByName(
        queries.select(*keys, "t", F.lit(0).cast("long").alias("w"))
    )
    lo, hi = span or rows.agg(F.min("t"), F.max("t")).first()
    if lo is None:
        return queries.select(*keys, "t", F.lit(0).cast("long").alias("n")).distinct()
    width = (float(hi) - float(lo)) / buckets or 1.0
    bucket = F.floor((F.col("t") - F.lit(lo)) / F.lit(width)).cast("long")
    per_t = rows.groupBy(*keys, "t").agg(F.sum("w").alias("c")).withColumn("b", bucket)
    per_b = per_t.groupBy(*keys, "b").agg(F.sum("c").alias("cb"))
    later_buckets = per_b.select(
        *keys,
        "b",
        F.coalesce(
            F.sum("cb").over(
                Window.partitionBy(*keys)
                .orderBy(F.col("b").desc())
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("after"),
    )
    upper = -1 if strict else Window.currentRow
    inside = per_t.select(
        *keys,
        "t",
        "b",
        F.coalesce(
            F.sum("c").over(
                Window.partitionBy(*keys, "b")
                .orderBy(F.col("t").desc())
                .rowsBetween(Window.unboundedPreceding, upper)
            ),
            F.lit(0),
        ).alias("inside"),
    )
    return inside.join(later_buckets, [*keys, "b"]).select(
        *keys, "t", (F.col("inside") + F.col("after")).cast("long").alias("n")
    )


def _lookup(
    rows: DataFrame, table: DataFrame, on: dict[str, str], t: str, name: str
) -> DataFrame:
    """Attach ``table.n`` to ``rows`` as ``name``, matching ``table`` keys to ``rows`` columns."""
    renamed = table.select(
        *[F.col(k).alias(v) for k, v in on.items()], F.col("t").alias(t), F.col("n").alias(name)
    )
    return rows.join(renamed, [*on.values(), t], "left").fillna(0, subset=[name])


def converge_by_source(edges: DataFrame) -> DataFrame:
    """``(a, matches)`` for a->b@t1, c->b@t2 with a != c and t1 <= t2."""
    e = collapse(edges)
    pts = e.select("src", "dst", "t", F.col("m").alias("w"))
    into_b = at_or_after(pts, e, ["dst"])
    into_b_from_a = at_or_after(pts, e, ["dst", "src"])
    rows = _lookup(e, into_b, {"dst": "dst"}, "t", "all")
    rows = _lookup(rows, into_b_from_a, {"dst": "dst", "src": "src"}, "t", "own")
    return _by_source(rows, F.col("m") * (F.col("all") - F.col("own")))


def chain_by_source(edges: DataFrame) -> DataFrame:
    """``(a, matches)`` for a->b@t1, b->c@t2 with a != c and t1 <= t2."""
    e = collapse(edges)
    pts = e.select("src", "dst", "t", F.col("m").alias("w"))
    # Out-edges of b at or after t1, for every first edge a->b.
    out_b = at_or_after(pts, e.select(F.col("dst").alias("src"), "t"), ["src"])
    back = at_or_after(
        pts, e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "t"), ["src", "dst"]
    )
    rows = _lookup(e, out_b, {"src": "dst"}, "t", "all")
    rows = _lookup(rows, back, {"src": "dst", "dst": "src"}, "t", "own")
    return _by_source(rows, F.col("m") * (F.col("all") - F.col("own")))


def _by_source(rows: DataFrame, matches: Column) -> DataFrame:
    return (
        rows.groupBy(F.col("src").alias("a"))
        .agg(F.sum(matches).cast("long").alias("matches"))
        .where(F.col("matches") > 0)
    )


def out_pairs(edges: DataFrame) -> tuple[DataFrame, int]:
    """Pairs of edges a->c at ``u``, a->d at ``v`` with c != d and u <= v, and the bits of a time.

    Times become ranks among all distinct times, from 0. Rows are
    ``(a, c, d, u, v, m)``, ``m`` being the pairs' number.
    """
    e = materialize(collapse(edges))
    times = e.select(F.lit(0).alias("all"), "t").distinct()
    later = at_or_after(times.withColumn("w", F.lit(1)), times, ["all"], strict=True)
    count = later.count()
    e = e.join(later.select("t", (F.lit(count - 1) - F.col("n")).alias("rank")), "t")
    first = e.select(F.col("src").alias("a"), F.col("dst").alias("c"), F.col("rank").alias("u"), F.col("m").alias("m_u"))
    second = e.select(F.col("src").alias("a"), F.col("dst").alias("d"), F.col("rank").alias("v"), F.col("m").alias("m_v"))
    pairs = first.join(second, "a").where((F.col("c") != F.col("d")) & (F.col("u") <= F.col("v")))
    return materialize(pairs.select("a", "c", "d", "u", "v", (F.col("m_u") * F.col("m_v")).alias("m"))), count.bit_length()


def butterfly_by_source(edges: DataFrame) -> DataFrame:
    """``(a, matches)`` for a->c@t1, b->d@t2, a->d@t3, b->c@t4; a != b, c != d, t1<=t2<=t3<=t4."""
    return _butterfly(*out_pairs(edges))


def _butterfly(pairs: DataFrame, bits: int) -> DataFrame:
    # The second pair goes to d first, then to c.
    counts = interleaved(pairs, {("c", "d"): 1, ("a", "c", "d"): -1}, bits, turned=True)
    return _by_source(counts.withColumnRenamed("a", "src"), F.col("n"))


def zigzag_by_source(edges: DataFrame) -> DataFrame:
    """``(a, matches)`` for a->c@t1, b->f@t2, a->d@t3, b->d@t4; a != b; c, d, f distinct;
    t1<=t2<=t3<=t4."""
    return _zigzag(*out_pairs(edges))


def _zigzag(pairs: DataFrame, bits: int) -> DataFrame:
    # All second pairs that end in d, without those of a and those that start in c; both kinds overlap.
    counts = interleaved(pairs, {("d",): 1, ("a", "d"): -1, ("c", "d"): -1, ("a", "c", "d"): 1}, bits)
    return _by_source(counts.withColumnRenamed("a", "src"), F.col("n"))


def motif_counts(edges: DataFrame) -> DataFrame:
    """``(motif, matches)``: total matches of the four motifs, zero included."""
    pairs = out_pairs(edges)
    parts = {
        "converge": converge_by_source(edges),
        "chain": chain_by_source(edges),
        "butterfly": _butterfly(*pairs),
        "zigzag": _zigzag(*pairs),
    }
    totals = None
    for name in MOTIFS:
        one = parts[name].agg(
            F.lit(name).alias("motif"),
            F.coalesce(F.sum("matches"), F.lit(0)).cast("long").alias("matches"),
        )
        totals = one if totals is None else totals.unionByName(one)
    return totals


def estimate_motif_counts(edges: DataFrame) -> DataFrame:
    """``(motif, estimate)``: totals of the four motifs, 0 for one without a match.

    The estimate is the exact count at every size: sampling sources can miss the
    few that hold most matches, whatever its own error bound says.
    """
    return motif_counts(edges).select("motif", F.col("matches").cast("double").alias("estimate"))
