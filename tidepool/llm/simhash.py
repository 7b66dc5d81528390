"""Near-duplicate documents by SimHash, found with the generalised pigeonhole principle.

A fingerprint has 64 bits; documents link when theirs differ in at most
``distance`` bits. The bits are dealt into parts that keep correlated bits
together, and part ``i`` may differ in at most ``t[i]`` bits. If the sum of
``t[i] + 1`` is ``distance + 1``, every linked pair agrees so far in at least one
part. Dynamic programming picks the ``t`` that promises the fewest rows, from
the counts of equal values in each part. One side of the search holds the exact
value of each part, the other all values within ``t[i]`` bits; pairs that meet
are verified on all 64 bits. Equal fingerprints are merged first, so groups of
copies never pair up.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.contraction import contract_components
from tidepool.operators.iteration import materialize

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles (XXH64, seed 42), ASCII letters lower-cased.

    Words are separated by ASCII white space. A text of fewer words is one
    shingle; a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64)
    ones = sum(
        np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        for i in range(0, len(hashes), 4096)
    )
    return int(np.packbits(ones * 2 > len(hashes)).view(np.int64)[0])


def fingerprint_column(text: str = "text", shingle_words: int = 4):
    """Column expression: the fingerprint of column ``text`` as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(F.col(text))


def bit_parts(prints: DataFrame, parts: int) -> list[list[int]]:
    """Deal the 64 bits of column ``print`` into equal parts, each of correlated bits.

    A part starts with the first bit left and takes those that correlate with it
    most, so that likely combinations meet in one part and not in all of them.
    """

    def sums(batches):
        both, n = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
            n += len(values)
        yield pa.record_batch({"at": pa.array(range(BITS * BITS + 1)), "n": pa.array([*both.ravel().tolist(), n])})

    rows = prints.select("print").mapInArrow(sums, "at bigint, n bigint").groupBy("at").agg(F.sum("n")).collect()
    total = np.zeros(BITS * BITS + 1)
    for at, n in rows:
        total[at] = n
    n = max(total[-1], 1)
    joint = total[:-1].reshape(BITS, BITS) / n
    ones = joint.diagonal()
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    likeness = np.abs(joint - np.outer(ones, ones)) / np.outer(spread, spread)
    left, dealt = list(range(BITS)), []
    for k in range(parts, 0, -1):
        width = len(left) // k
        near = sorted(left, key=lambda b: (b != left[0], -likeness[left[0], b], b))[:width]
        dealt.append(sorted(near))
        left = [b for b in left if b not in near]
    return dealt


def allocate(costs: list[list[float]], distance: int) -> list[int]:
    """Thresholds of least total cost whose ``t + 1`` add up to ``distance + 1``.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` in part ``i``; -1 leaves a part out.
    """
    best = {0: (0.0, [])}
    for part in costs:
        best = {
            used: min((best[used - u][0] + part[u], [*best[used - u][1], u - 1]) for u in range(used + 1) if used - u in best)
            for used in range(distance + 2)
        }
    return best[distance + 1][1]


def _gather(value: str, bits: list[int]):
    """The given bits of a column as one number, built from runs of neighbouring bits."""
    out, done = F.lit(0).cast("bigint"), 0
    while done < len(bits):
        run = 1
        while done + run < len(bits) and bits[done + run] == bits[done] + run:
            run += 1
        piece = F.shiftrightunsigned(value, bits[done]).bitwiseAND(F.lit((1 << run) - 1))
        out = out.bitwiseOR(F.shiftleft(piece, done))
        done += run
    return out


def near_pairs(prints: DataFrame, distance: int = 4, parts: int = 3) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct fingerprints that differ in at most ``distance`` bits.

    ``prints(print)`` holds each fingerprint once. The result is complete: parts
    and thresholds change the work, never the pairs.
    """
    dealt = bit_parts(prints, parts)
    exact = prints.select(
        "print", F.posexplode(F.array(*[_gather("print", bits) for bits in dealt])).alias("part", "value")
    )
    same = exact.groupBy("part", "value").count().groupBy("part").agg(F.sum(F.col("count").cast("double") * F.col("count")), F.sum("count"))
    meet = {part: pairs / max(n, 1) for part, pairs, n in same.collect()}
    balls = [[sum(comb(len(bits), k) for k in range(t + 1)) for t in range(-1, distance + 1)] for bits in dealt]
    thresholds = allocate([[ball * (1 + meet.get(i, 0)) for ball in row] for i, row in enumerate(balls)], distance)
    flips = [
        [sum(1 << b for b in picked) for k in range(most + 1) for picked in combinations(range(len(bits)), k)]
        for bits, most in zip(dealt, thresholds, strict=True)
    ]
    masks = F.array(*[F.array(*map(F.lit, part)).cast("array<bigint>") for part in flips])[F.col("part")]
    near = F.transform(masks, lambda mask: mask.bitwiseXOR(F.col("value")))
    probing = exact.select(F.col("print").alias("a"), "part", F.explode(near).alias("value"))
    return (
        probing.join(exact.withColumnRenamed("print", "b"), ["part", "value"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        .select("a", "b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, parts: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest ``doc_id``
    reachable over links, the row's own included. Null and empty texts share
    fingerprint zero. A null ``doc_id`` stays null and names no component unless
    its component has no other. Repeated rows stay. No rows give no rows.
    """
    prints = materialize(docs.select("doc_id", fingerprint_column("text", shingle_words).alias("print")))
    groups = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    pairs = near_pairs(groups.select("print"), distance, parts)
    linked = contract_components(pairs.toDF("src", "dst")).withColumnRenamed("id", "print")
    placed = groups.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is the smallest of its near-duplicate component.

    All columns stay. Rows with a null ``doc_id`` cannot be told apart and stay.
    """
    found = near_duplicates(docs, shingle_words, distance)
    later = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_later")).distinct()
    return docs.join(later, docs.doc_id == F.col("_later"), "left_anti")
