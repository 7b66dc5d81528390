"""Approximate nearest neighbours by inner product: an index of inverted lists.

Equal vectors are merged into one node first. Centres are fitted to a sample of
bounded size, and every node goes to the list of its nearest centre. A query looks
only through the lists whose centres fit it best. Their number is measured
on the sample: few where vectors lie in clusters, over half of them where they have
no structure; all of them in small tables. The best lists go first and give each query a floor, so that the
others return only nodes that beat it.

Lists are looked through with vectors in half precision; final scores are exact.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.operators.iteration import materialize

#: Vectors that centres are fitted to, on average; all of a smaller table.
SAMPLE = 20_000
#: Most nodes of a list, and most queries, that are compared at once, on average.
PART = 8_192
#: Share of the sample's nearest neighbours that must lie in the lists looked through.
FOUND = 0.97
#: Most scores held in memory at once.
SCORES = 1 << 22
_LINKS_DDL = "array<struct<node: bigint, near: bigint, score: float>>"


def _vectors(codes: pa.Array) -> np.ndarray:
    """Half-precision codes of equal length as rows of a matrix."""
    if not len(codes):
        return np.zeros((0, 1), np.float32)
    begin, end = np.frombuffer(codes.buffers()[1], np.int32)[[codes.offset, codes.offset + len(codes)]]
    return np.frombuffer(codes.buffers()[2], np.float16, (end - begin) // 2, begin).astype(np.float32).reshape(len(codes), -1)


def _links(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Array:
    """One list of ``(node, near, score)`` for each row."""
    ends = np.cumsum([0, *(len(x[0]) for x in found)])
    columns = [np.concatenate(c) if c else np.zeros(0) for c in (zip(*found, strict=True) if found else ((), (), ()))]
    rows = pa.StructArray.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float32())], ["node", "near", "score"]
    )
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


def usable(vectors: DataFrame) -> DataFrame:
    """``(id, vector)`` rows that take part.

    Out stay null ids, vectors that are null, zero or hold null or non-finite
    values, and those of another length than most.
    """
    value = F.transform("vector", lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where("id is not null").where(finite & F.exists(value, lambda x: x != 0))
    lengths = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (lengths.n if lengths else 0))


def _nodes(vectors: DataFrame, members: int) -> DataFrame:
    """Distinct vectors: ``node`` (smallest id), ``vector``, ``code`` and the smallest ``members`` ids."""

    @F.arrow_udf("binary")
    def half(arrays: pa.Array) -> pa.Array:
        return pa.array([np.clip(np.array(v, np.float64), -6e4, 6e4).astype(np.float16).tobytes() for v in arrays.to_pylist()], pa.binary())

    smallest = Window.partitionBy("vector").orderBy("id")
    few = vectors.withColumn("_rank", F.row_number().over(smallest)).where(F.col("_rank") <= members)
    merged = few.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("members"))
    return materialize(merged.select("node", "vector", half("vector").alias("code"), "members"))


def _own_list(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each vector."""
    return np.argmax(values @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


def _order(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """All centres for each vector, largest inner product first."""
    return np.argsort(-(values @ centres.T), axis=1, kind="stable")


def fit_lists(sample: np.ndarray, lists: int, tests: int, near: int, seed: int = 0) -> tuple[np.ndarray, int]:
    """Centres of up to ``lists`` lists by k-means, and how many lists a query must look through.

    These hold the share ``FOUND`` of the ``near`` nearest others of ``tests`` sampled vectors.
    """
    random = np.random.default_rng(seed)
    centres = sample[random.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(10):
        own = _own_list(sample, centres)
        sizes, sums = np.bincount(own, minlength=len(centres))[:, None], np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres).astype(np.float32)
    asked = random.choice(len(sample), min(tests, len(sample)), replace=False)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    near = min(near, max(1, len(sample) - 1))
    best = np.argpartition(-scores, near - 1, axis=1)[:, :near]
    place = np.argsort(_order(sample[asked], centres), axis=1)
    needed = np.sort(np.take_along_axis(place, _own_list(sample, centres)[best], axis=1), axis=None)
    return centres, int(needed[ceil(FOUND * len(needed)) - 1]) + 1


def _best(links: DataFrame, width: int) -> DataFrame:
    """The ``width`` best links of each node."""
    best = Window.partitionBy("node").orderBy(F.desc("score"), "near")
    return links.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= width).drop("_rank")


def _compare(width: int):
    """Column function: for each query of a group, up to ``width`` of a list's nodes that beat its floor."""

    @F.arrow_udf(_LINKS_DDL)
    def compare(held: pa.Array, asking: pa.Array) -> pa.Array:
        found = []
        for nodes, queries in zip(held, asking, strict=True):
            ids, values = np.asarray(nodes.values.field("node")), _vectors(nodes.values.field("code"))
            own, wanted = np.asarray(queries.values.field("node")), _vectors(queries.values.field("code"))
            floor, parts, step = np.asarray(queries.values.field("floor")), [], max(1, SCORES // len(ids))
            for a in range(0, len(own), step):
                scores = wanted[a : a + step] @ values.T
                above = scores > floor[a : a + step, None]
                many = np.flatnonzero(above.sum(axis=1) > width)
                if len(many):
                    top = np.argpartition(scores[many], -width, axis=1)[:, -width:]
                    above[many] = False
                    above[many[:, None], top] = True
                i, j = np.nonzero(above)
                parts.append((own[a + i], ids[j], scores[i, j]))
            found.append(tuple(np.concatenate(x) for x in zip(*parts, strict=True)))
        return _links(found)

    return compare


def search_lists(nodes: DataFrame, start: DataFrame, width: int, near: int = 20, lists: int = 20) -> DataFrame:
    """Look for the best nodes of each node of ``start(node)``: ``(node, near, score)``, up to ``width`` each.

    ``near`` of them are what matters, and what the number of lists looked through is measured with.
    """
    number, asked = nodes.count(), start.count()
    if not number or not asked:
        return start.select("node", F.col("node").alias("near"), F.lit(0.0).cast("float").alias("score")).limit(0)
    codes = nodes.select("node", "code")
    sample = codes.where(F.pmod(F.xxhash64("node"), F.lit(number)) < SAMPLE).toArrow().sort_by("node")
    values = np.concatenate([_vectors(c) for c in sample.column("code").chunks if len(c)])
    centres, looked = fit_lists(values, *effort(number, lists), max(1, round(near * len(values) / number)))
    if number <= SAMPLE:
        looked = len(centres)

    @F.arrow_udf("int")
    def own_list(codes: pa.Array) -> pa.Array:
        return pa.array(_own_list(_vectors(codes), centres), pa.int32()) if len(codes) else pa.array([], pa.int32())

    @F.arrow_udf("array<int>")
    def order(codes: pa.Array) -> pa.Array:
        return pa.array(list(_order(_vectors(codes), centres)[:, :looked].astype(np.int32)) if len(codes) else [], pa.list_(pa.int32()))

    placed = materialize(codes.withColumn("list", own_list("code")))
    # One row for each list.
    parts = F.broadcast(materialize(placed.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    held = placed.join(parts, "list").groupBy("list", part.alias("part")).agg(F.collect_list(F.struct("node", "code")).alias("held"))
    held = materialize(held)
    asks = materialize(start.join(codes, "node").withColumn("lists", order("code")))
    compare = _compare(width)

    def look(asks: DataFrame, begin: int, number: int) -> DataFrame:
        each = asks.select("node", "code", "floor", F.explode(F.slice("lists", begin + 1, number)).alias("list")).join(parts, "list")
        each = each.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        some = F.pmod(F.xxhash64("node"), F.lit(ceil(asked / PART)))
        asking = each.groupBy("list", "part", some.alias("some")).agg(F.collect_list(F.struct("node", "code", "floor")).alias("asking"))
        return held.join(asking, ["list", "part"]).select(F.explode(compare("held", "asking")).alias("l")).select("l.*")

    first = ceil(looked / 8)
    best = materialize(_best(look(asks.withColumn("floor", F.lit(float("-inf")).cast("float")), 0, first), width))
    if first == looked:
        return best
    full = F.when(F.count("*") >= width, F.min("score")).otherwise(F.lit(float("-inf"))).cast("float")
    floors = best.groupBy("node").agg(full.alias("floor"))
    return _best(best.union(look(asks.join(floors, "node"), first, looked - first)), width)


def effort(number: int, lists: int = 20) -> tuple[int, int]:
    """Lists that ``number`` nodes are divided into, and sampled vectors that the index is measured with.

    Both grow with the table: lists would get too long, and the measure too coarse for them.
    """
    growth = max(1.0, number / 10_000)
    return ceil(lists * growth**0.5), ceil(200 * growth**0.25)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, lists: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of ``vectors(id, vector)`` for each ``queries(id)`` among them.

    Returns ``(query_id, rank, id, score)``, nearest first by inner product in
    double precision, ties to the smaller id; fewer rows where there are fewer
    candidates. ``lists`` is the number of lists for small tables. Rows that :func:`usable` leaves out neither ask nor answer.
    Repeated ids count once for each different vector.
    """
    good = usable(vectors).select("id", "vector").distinct()
    nodes = _nodes(good, k + 1)
    asked = materialize(good.join(queries.select("id").distinct(), "id").join(nodes.select("vector", "node"), "vector").select(F.col("id").alias("query_id"), "node"))
    # Twice as many as needed, as half precision can change the order of close ones.
    found = search_lists(nodes, asked.select("node").distinct(), 2 * (k + 1), k, lists).select("node", "near")
    product = F.aggregate(
        F.zip_with("_own", "vector", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda total, x: total + x
    )
    scored = (
        found.join(nodes.select("node", F.col("vector").alias("_own")), "node")
        .join(nodes.select(F.col("node").alias("near"), "vector", "members"), "near")
        .select("node", "near", "members", product.alias("score"))
    )
    best = Window.partitionBy("node").orderBy(F.desc("score"), "near")
    few = scored.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k + 1)
    answers = few.select("node", "score", F.explode("members").alias("id"))
    order = Window.partitionBy("node").orderBy(F.desc("score"), "id")
    short = answers.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k + 1).drop("_rank")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        asked.join(short, "node")
        .where("id <> query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
