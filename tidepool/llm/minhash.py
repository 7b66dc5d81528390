"""Near-duplicate documents by MinHash with one permutation, linked by stars.

A text is the set of its word shingles. One hash of each shingle picks its bin
and its rank there; the smallest of each bin make the signature. Empty bins copy
a full one, drawn by a fixed random order, which keeps the estimate unbiased
(optimal densification). Signatures are cut into bands, and texts that
agree in a band share a bucket.

A bucket's members are compared with its centre only, so edges grow with the
bucket and not with its square. The centre is the member that shares most
buckets, which for edited copies is the text that they were made from. Two
members can be alike although one of them is too far from the centre. Then they
share some of what sets each apart from it, so a second round compares those that are
nearly alike to the centre along such differences. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.text import UNBROKEN, text_slices, tokenize
from tidepool.operators.contraction import contract_components
from tidepool.operators.iteration import materialize

BANDS, ROWS = 24, 5
BINS = BANDS * ROWS
#: Differences by which a document offers itself to others in the second round.
OFFERS = 24

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_random = np.random.default_rng(17)
#: Each bin's order of the bins to copy from; its own comes first.
_ORDER = _random.permuted(np.tile(np.arange(1, BINS + 1, dtype=np.uint8), (BINS, 1)), axis=1)
np.fill_diagonal(_ORDER, 0)
_FACTORS = _random.integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    value = (left ^ (left >> np.uint64(31))) * _MIX + right
    return (value ^ (value >> np.uint64(29))) * _MIX


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct hashed shingles of ``width`` words, in order.

    A text of fewer words is one shingle; one without words has none.
    """
    for data, offsets in text_slices(texts):
        words = tokenize(_LOWER[data], offsets, UNBROKEN)
        whole = words.hash
        for step in range(1, width):
            whole = _joined(whole[: len(words.hash) - step], words.hash[step:])
        cuts = np.searchsorted(words.text, np.arange(len(offsets)))
        for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if end - begin >= width:
                yield np.unique(whole[begin : end - width + 1])
            else:
                value = words.hash[begin : min(begin + 1, end)]
                for at in range(begin + 1, end):
                    value = _joined(value, words.hash[at : at + 1])
                yield value


def signature(shingles: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of a sorted, non-empty set of hashes."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    full, first = np.unique(bins, return_index=True)
    full = full.astype(np.int64)
    return shingles[first][_ORDER[:, full].argmin(axis=1)]


def bands(shingles: np.ndarray) -> np.ndarray:
    """One bucket key for each band of the set's signature."""
    mixed = (signature(shingles).reshape(BANDS, ROWS) * _FACTORS).sum(axis=1, dtype=np.uint64)
    return _joined(mixed, np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def set_marks(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, set, n, bands)``: a digest of each text's shingle set, its size and its bucket keys."""

    @F.arrow_udf("struct<set: binary, n: bigint, bands: array<bigint>>")
    def mark(texts: pa.Array) -> pa.Array:
        digests, sizes, keys = [], [], []
        for shingles in shingle_sets(texts, width):
            digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
            sizes.append(len(shingles))
            keys.append(bands(shingles) if len(shingles) else None)
        columns = [pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["set", "n", "bands"])

    return docs.select("doc_id", mark("text").alias("m")).select("doc_id", "m.*")


def stars(buckets: DataFrame) -> DataFrame:
    """Distinct edges ``(centre, node)`` from each bucket's centre to its other members.

    ``buckets(key, node)`` holds each member once. A centre is the member that
    meets most others over all buckets.
    """
    shared = materialize(buckets.join(buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key"))
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    centres = shared.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node")).alias("top"))
    return shared.join(centres, "key").select(F.col("top.node").alias("centre"), "node").where("centre <> node").distinct()


def _compared(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """``edges`` with both ends' sets and what they have in common and in all."""
    ends = edges.join(sets.toDF("node", "own"), "node").join(sets.toDF("centre", "other"), "centre")
    common = F.size(F.array_intersect("own", "other"))
    return ends.withColumn("common", common).withColumn("all", F.size("own") + F.size("other") - F.col("common"))


def _by_differences(border: DataFrame, members: DataFrame) -> DataFrame:
    """Edges from ``border`` nodes to ``members`` of the same centre that differ from it in the same shingles.

    Both hold ``(centre, node, apart)``. Members offer their smallest differences, border nodes ask
    by all of theirs, and each difference has one centre again, so edges don't
    grow with the square of a group.
    """
    key = F.xxhash64("centre", "shingle").alias("key")
    offers = members.select("centre", "node", F.explode(F.slice(F.array_sort("apart"), 1, OFFERS)).alias("shingle"))
    leads = offers.select(key, "node").groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "node").alias("r"), "node")).alias("lead"))
    asks = border.select("centre", "node", F.explode("apart").alias("shingle")).select(key, "node")
    return asks.join(leads, "key").select(F.col("lead.node").alias("centre"), "node").where("centre <> node").distinct()


def similar_pairs(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(src, dst)`` between shingle sets that share at least ``percent`` of what both hold.

    ``classes(set, first, bands)`` holds each distinct set once, with the id of a
    row of ``docs`` that has it.
    """
    edges = materialize(stars(classes.select(F.explode("bands").alias("key"), F.col("set").alias("node"))))
    ends = edges.select("node").union(edges.select("centre")).distinct()
    wanted = classes.select("set", "first").join(ends, F.col("set") == F.col("node"), "left_semi")

    @F.arrow_udf("struct<set: binary, shingles: array<bigint>>")
    def full(texts: pa.Array) -> pa.Array:
        found = list(shingle_sets(texts, width))
        values = pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), values)
        return pa.StructArray.from_arrays([pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in found], pa.binary()), lists], ["set", "shingles"])

    rows = docs.select("doc_id", "text").join(wanted.select("first").distinct(), F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
    sets = materialize(rows.select(full("text").alias("s")).select("s.*").join(wanted.select("set"), "set", "left_semi").dropDuplicates(["set"]))
    near = F.col("common") * (100 + percent) >= percent * (F.size("own") + F.size("other"))
    # Whoever is alike to someone alike to the centre is at most twice as far from it.
    reach = F.col("common") * 100 >= (2 * percent - 100) * F.col("all")
    apart = F.array_union(F.array_except("own", "other"), F.array_except("other", "own")).alias("apart")
    first = materialize(_compared(edges, sets).where(reach).select("centre", "node", near.alias("near"), apart))
    border = first.where("not near")
    members = first.join(border.select("centre").distinct(), "centre", "left_semi")
    second = _compared(_by_differences(border, members), sets).where(near)
    return first.where("near").select("centre", "node").union(second.select("centre", "node")).toDF("src", "dst")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Two rows link when the sets of their ``width``-word shingles share at least ``percent``
    of all that either has. Only ``A-Z`` are lower-cased, and ASCII white space
    separates words. ``component_id`` is the smallest ``doc_id`` reachable over
    links, the row's own included; ``kept`` marks the rows that have it. Null and
    empty texts link with nothing. A null ``doc_id`` names no component unless it has no
    other. Repeated rows stay.
    """
    marked = materialize(set_marks(docs, width))
    classes = materialize(marked.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands")))
    linked = contract_components(similar_pairs(docs, classes, width, percent)).withColumnRenamed("id", "set")
    placed = classes.select("set", "first").join(linked, "set", "left").withColumn("component", F.coalesce("component", "set"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select("set", "component_id")
    found = marked.where("n > 0").join(named, "set").select("doc_id", "n", "component_id")
    alone = marked.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return found.union(alone).select("doc_id", F.col("n").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
