"""Mixing text sources to target weights, in fixed-length blocks of words.

Each source's documents form one long stream of words, cut into blocks. The mix
is a sequence of slots, dealt out in shards: each shard draws how many slots
every source gets from a multinomial distribution. A source's slots run through
its blocks in a pseudorandom order, computed from the slot's number alone, and
start over in a new order when all were used. Slots and blocks then meet in an
ordinary join on source and block number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.llm.text import BLANK
from tidepool.operators.iteration import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Most times that the mix takes any word.
REPEATS = 3
_GROUPS = 512


def targets(sizes: list[int], weights: list[float], most: float = REPEATS) -> list[float]:
    """Share the total of ``sizes`` by weight, none above ``most`` times its own size.

    What a full source leaves over goes to the others by weight until none is above.
    """
    total, out, open_ = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left, share = total - sum(out[i] for i in range(len(sizes)) if i not in open_), sum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] / share > most * sizes[i]}
        for i in over or open_:
            out[i] = float(most * sizes[i]) if over else left * weights[i] / share
        open_ -= over or set(open_)
    return out


def shard_counts(slots: list[int], shard_slots: int, seed: int = 0) -> np.ndarray:
    """Slots of each source in each shard: multinomial draws that use up ``slots`` exactly."""
    random, left, rows = np.random.default_rng(seed), np.array(slots, np.int64), []
    while left.any():
        row, need = np.zeros_like(left), min(shard_slots, int(left.sum()))
        while need:
            rest = left - row
            row += np.minimum(random.multinomial(need, rest / rest.sum()), rest)
            need = min(shard_slots, int(left.sum())) - int(row.sum())
        left = left - row
        rows.append(row)
    return np.array(rows, np.int64).reshape(-1, len(slots))


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` sends each index: a Feistel cipher.

    The cipher works on an even number of bits; a result outside the range is
    sent on until it falls inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 1 << 63, 6, dtype=np.uint64)
    out, outside = index.astype(np.uint64), np.arange(len(index))
    while len(outside):
        left, right = out[outside] >> np.uint64(half), out[outside] & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(7) & low)
        out[outside] = left << np.uint64(half) | right
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def _sized(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with the number of words of each text as ``size``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return docs.select("doc_id", "source", size.alias("size"), *columns)


def place_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Rows of ``docs(doc_id, source, size)`` with ``begin``, the words before them in their source.

    The order within a source depends on ids, sizes and hashes of the columns
    only. Running sums are taken in hashed groups, then over the groups, so a
    large source spreads over many tasks.
    """
    sized = docs.withColumn("_group", F.pmod(F.xxhash64("doc_id", "size"), F.lit(_GROUPS)))
    within = Window.partitionBy("source", "_group").orderBy("doc_id", "size", F.xxhash64(*(columns or ("size",))))
    groups = sized.groupBy("source", "_group").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(
        F.col("source").alias("_source"), F.col("_group").alias("_in"), F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before")
    )
    placed = sized.withColumn("_own", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    return placed.join(groups, (F.col("_group") == F.col("_in")) & F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", (F.col("_before") + F.col("_own")).alias("begin"), *columns
    )


def plan_mix(docs: DataFrame, block_words: int, shard_slots: int = 1 << 16) -> tuple[DataFrame, DataFrame]:
    """The sources of ``docs(source, size)`` with their targets, and the slots of the mix.

    Sources in order of their names' code points, null last, weigh 1, 2, 3 and
    so on in turn. Returns ``(source, source_size, target)`` and
    ``(shard, slot, from, block)``. One row per source passes through the driver.
    """
    spark = docs.sparkSession
    sizes = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sizes = sorted(sizes, key=lambda r: (r.source is None, r.source or ""))
    goal = targets([r.size for r in sizes], [1.0 + i % 3 for i in range(len(sizes))])
    sources = spark.createDataFrame(
        [(r.source, r.size, t) for r, t in zip(sizes, goal, strict=True)], "source string, source_size bigint, target double"
    )
    blocks = [-(-r.size // block_words) for r in sizes]
    slots = [min(REPEATS * n, round(t * n / r.size)) if r.size else 0 for r, t, n in zip(sizes, goal, blocks, strict=True)]
    counts = shard_counts(slots, shard_slots)
    firsts = np.cumsum(counts, axis=0) - counts
    starts = np.cumsum(counts, axis=1) - counts
    draws = [
        (shard, i, sizes[i].source, blocks[i], int(firsts[shard, i]), int(starts[shard, i]), int(counts[shard, i]))
        for shard in range(len(counts))
        for i in np.flatnonzero(counts[shard]).tolist()
    ]

    def deal(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for a in range(0, row["count"], 1 << 16):
                    number = np.arange(a, min(a + (1 << 16), row["count"]))
                    turn, index = np.divmod(row["first"] + number, row["blocks"])
                    block = np.empty_like(index)
                    for t in np.unique(turn).tolist():
                        block[turn == t] = permute(index[turn == t], row["blocks"], row["number"] * REPEATS + t)
                    slot = permute(row["start"] + number, row["slots"], row["shard"])
                    yield pa.record_batch(
                        [pa.array([row["shard"]] * len(slot)), pa.array(slot), pa.array([row["source"]] * len(slot), pa.string()), pa.array(block)],
                        names=["shard", "slot", "from", "block"],
                    )

    shape = "shard bigint, number bigint, source string, blocks bigint, first bigint, start bigint, count bigint, slots bigint"
    rows = spark.createDataFrame([(*d, int(counts[d[0]].sum())) for d in draws], shape)
    rows = rows.repartition(max(1, min(len(draws), int(spark.conf.get("spark.sql.shuffle.partitions")))))
    slots = rows.mapInArrow(deal, "shard bigint, slot bigint, from string, block bigint")
    # A few rows become many here, which Spark's estimate misses: without the hint it would broadcast them.
    return sources, slots.hint("merge")


def _pieces(placed: DataFrame, block_words: int, *columns: str) -> DataFrame:
    """One row per document and block that share words, with the number of ``words`` shared."""
    first, last = F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words)
    cut = placed.where("size > 0").select("*", F.posexplode(F.sequence(first, last)).alias("piece", "block"))
    stop = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block_words)
    return cut.withColumn("words", stop - F.greatest("begin", F.col("block") * block_words))


def mix_counts(docs: DataFrame, block_words: int = 64) -> DataFrame:
    """How many words the mix takes of each row of ``docs(doc_id, source, text)``.

    Returns ``(doc_id, source, size, source_size, target, taken)``. ``taken``
    counts repeats and is at most three times ``size``. Texts that are null or
    without words have size and ``taken`` 0. Ids may be null or repeat. Runs over
    the same rows agree.
    """
    sized = materialize(_sized(docs))
    sources, slots = plan_mix(sized, block_words)
    uses = slots.groupBy("from", "block").agg(F.count("*").alias("uses")).toDF("_from", "_block", "uses").hint("merge")
    placed = place_documents(sized)
    pieces = _pieces(placed, block_words)
    used = pieces.join(uses, pieces.source.eqNullSafe(F.col("_from")) & (pieces.block == F.col("_block")), "left")
    taken = (
        used.groupBy("source", "begin", "size", "doc_id")
        .agg(F.coalesce(F.sum(F.col("words") * F.col("uses")), F.lit(0)).alias("taken"))
        .select("doc_id", "source", "size", "taken")
        .union(placed.where("size = 0").select("doc_id", "source", "size", F.lit(0).cast("bigint")))
    )
    named = sources.withColumnRenamed("source", "_source")
    return taken.join(named, taken.source.eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )


def _cut(block_words: int):
    """Column expression: a text cut where its source's blocks end, given the words before it."""

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array, begins: pa.Array) -> pa.Array:
        out = []
        for text, begin in zip(texts, begins, strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            word = ~BLANK[data]
            word[1:] &= BLANK[data[:-1]]
            starts = np.flatnonzero(word)
            ends = [0, *starts[block_words - begin.as_py() % block_words :: block_words].tolist(), len(data)]
            out.append([data[a:b].tobytes().decode() for a, b in zip(ends, ends[1:])])
        return pa.array(out, pa.list_(pa.string()))

    return cut(F.col("text"), F.col("begin"))


def mix_blocks(docs: DataFrame, block_words: int = 1024) -> DataFrame:
    """The mix itself: one row per slot, ``(shard, slot, source, doc_ids, words, text)``.

    ``text`` holds one block of its source, documents in order and separated by
    a blank line; ``doc_ids`` names them in the same order. Documents without
    words are in no block. No words give no rows.
    """
    _, slots = plan_mix(materialize(_sized(docs)), block_words)
    placed = place_documents(_sized(docs, "text"), "text")
    pieces = _pieces(placed.where("size > 0").withColumn("parts", _cut(block_words)), block_words)
    pieces = pieces.select("source", "block", "begin", "doc_id", "words", F.col("parts")[F.col("piece")].alias("part"))
    blocks = (
        pieces.groupBy("source", "block")
        .agg(F.sort_array(F.collect_list(F.struct("begin", "doc_id", "words", "part"))).alias("parts"))
        .withColumnRenamed("block", "_block")
    )
    joined = slots.join(blocks, slots["from"].eqNullSafe(F.col("source")) & (slots.block == F.col("_block")))
    return joined.select(
        "shard",
        "slot",
        "source",
        F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts.words", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("words"),
        F.array_join("parts.part", "\n\n").alias("text"),
    )
