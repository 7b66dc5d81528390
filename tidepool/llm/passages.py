"""Removal of passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text; a chunk starts at each word where the
hash of the 16 bytes up to it is small. The cuts depend on nearby text only, so
an insertion changes the chunks that it touches and no others, and a passage has
the same inner chunks wherever it stands. Single chunks are short and common, so
passages are compared by runs of neighbouring chunks that hold at least
``min_words`` words, each by a 64-bit digest. A run keeps its place in the
document of smallest id; elsewhere it is cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.text import BLANK, text_slices

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
_POWER = np.random.default_rng(8).integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)
_BYTE = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD1342543DE82EF95
NO_ID = (1 << 63) - 1


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last 16 bytes' gear values, each doubled once per step back."""
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8):
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    return rolled


def chunks(data: np.ndarray, offsets: np.ndarray, mean_words: int = 4):
    """Chunks of a slice of texts: ``(text, start, end, words, digest)`` as arrays.

    White space between words counts as part of a chunk but not of its digest.
    """
    blank = BLANK[data]
    word = ~blank
    word[1:] &= blank[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    word[begins] = ~blank[begins]
    cut = word.copy()
    cut[1:] &= (gear_hash(data)[:-1] >> np.uint32(8)) % np.uint32(mean_words) == 0
    cut[begins] = True
    start = np.flatnonzero(cut)
    if not len(start):
        return (np.zeros(0, np.int64),) * 5
    end = np.append(start[1:], len(data))
    # A byte's place among the visible bytes of its chunk decides its factor.
    seen = np.cumsum(~blank)
    place = seen - np.repeat(seen[start], end - start)
    values = np.where(blank, np.uint64(0), _BYTE[data] * _POWER[place & 4095])
    values[word] *= np.uint64(31)
    digest = np.add.reduceat(values, start).view(np.int64)
    words = np.add.reduceat(word.astype(np.int64), start)
    return np.searchsorted(offsets, start, "right") - 1, start, end, words, digest


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 to ``n - 1``, modulo 2^64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def runs(text: np.ndarray, words: np.ndarray, digest: np.ndarray, min_words: int):
    """Shortest runs of a text's neighbouring chunks with ``min_words`` words: ``(first, end, digest)``.

    There is one from each chunk on and one up to each chunk, so that the runs
    inside a repeated passage cover all of its whole chunks. Which they are
    depends on their own chunks only. Equal runs stand in the order of the text.
    """
    n = len(words)
    before = np.concatenate([[0], np.cumsum(words)])
    places = np.arange(n)
    ends = np.searchsorted(before, before[:-1] + min_words)
    onward = np.flatnonzero(ends <= np.searchsorted(text, text, "right"))
    firsts = np.searchsorted(before, before[1:] - min_words, "right") - 1
    upto = np.flatnonzero(firsts >= np.searchsorted(text, text))
    upto = upto[ends[firsts[upto]] != upto + 1]
    first, end = np.concatenate([places[onward], firsts[upto]]), np.concatenate([ends[onward], upto + 1])
    value = digest.view(np.uint64)
    value = (value ^ (value >> np.uint64(29))) * _MIX
    value = (value ^ (value >> np.uint64(32))) * _powers(_STEP, n)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])
    return first, end, ((total[end] - total[first]) * _powers(pow(_STEP, -1, 1 << 64), n)[first]).view(np.int64)


def _digests(text: str, mean_words: int, min_words: int):
    """Column expression: the distinct digests of each text's runs of chunks."""

    @F.arrow_udf("array<bigint>")
    def digests(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in text_slices(texts):
            row, _, _, words, digest = chunks(data, offsets, mean_words)
            first, _, digest = runs(row, words, digest, min_words)
            row = row[first]
            order = np.lexsort((digest, row))
            row, digest = row[order], digest[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (digest[1:] != digest[:-1])
            ends = np.searchsorted(row[new], np.arange(len(offsets)))
            out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(digest[new])))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))

    return digests(F.col(text))


def _without(text: str, repeated: str, mean_words: int, min_words: int):
    """Column expression: the text without repeated runs of chunks, and the words cut.

    It is declared nondeterministic, though it is not: otherwise Spark would run it
    a second time for every filter on its result.
    """

    @F.arrow_udf("struct<text: string, cut_words: bigint>")
    def without(texts: pa.Array, digests: pa.Array) -> pa.Array:
        kept, cut = [], []
        for text, elsewhere in zip(texts, digests, strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            row, start, end, words, digest = chunks(data, np.array([0, len(data)]), mean_words)
            first, last, digest = runs(row, words, digest, min_words)
            again = np.ones(len(digest), bool)
            again[np.unique(digest, return_index=True)[1]] = False
            if elsewhere.is_valid:
                again |= np.isin(digest, elsewhere.values.to_numpy(zero_copy_only=False))
            depth = np.bincount(first[again], minlength=len(words) + 1) - np.bincount(last[again], minlength=len(words) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            kept.append(data[np.repeat(~gone, end - start)].tobytes().decode() if gone.any() else text.as_py())
            cut.append(int(words[gone].sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(cut, pa.int64())], ["text", "cut_words"])

    return without.asNondeterministic()(F.col(text), F.col(repeated))


def cut_repeats(docs: DataFrame, min_words: int = 20, mean_words: int = 4) -> DataFrame:
    """``docs`` with repeated passages cut from column ``text``, plus ``cut_words``.

    A run of chunks with at least ``min_words`` words goes where a document of
    smaller ``doc_id``, or an earlier place of the same text, has the whole run
    too; rows of one ``doc_id`` count as one document, and null ids come last. A
    repeated passage of over 50 words has such a run in all but about one case in
    a thousand, and up to a few words at its ends stay.
    Null texts stay null. All other columns stay, in order.
    """
    key = F.coalesce("doc_id", F.lit(NO_ID))
    found = docs.select(key.alias("doc"), F.explode(_digests("text", mean_words, min_words)).alias("digest"))
    firsts = (
        found.groupBy("digest")
        .agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        .where("first < last")
        .select("digest", "first")
    )
    repeats = (
        found.join(firsts, "digest")
        .where("doc > first")
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_set("digest").alias("_repeated"))
    )
    joined = docs.join(repeats, key == F.col("_doc"), "left")
    cleaned = joined.withColumn("_cut", _without("text", "_repeated", mean_words, min_words))
    columns = [F.col("_cut.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "cut_words"]
    return cleaned.select(*columns, F.col("_cut.cut_words").alias("cut_words"))


def keep_new_text(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut, in the same columns; ``n_chars`` follows the text.

    Documents of which nothing but white space is left go, if a passage was cut.
    """
    cleaned = cut_repeats(docs, min_words).where((F.col("cut_words") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        kept = F.when(F.col("cut_words") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", kept.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)
