"""Ranked full-text search: best documents for each query, found best-first over posting lists.

Postings are kept for the queries' terms only. Tasks hold them in blocks of
documents in the order of their ids. Every posting list of a block gets a sparse table that
answers where the largest impact between two documents is. The search starts with all
documents of a block as one interval. The sum over a query's terms of the
largest impacts in an interval bounds what any of its documents can score. The
intervals of highest bound are split first, at the document of largest impact,
which is scored. The search ends once no interval can beat the documents found.
What a task has found so far counts for its next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.llm.text import WORD, text_slices, tokenize
from tidepool.operators.iteration import materialize

#: Most postings of a block (a single longer document gets its own), and how many intervals are split at a time.
BLOCK, SPLITS = 1 << 20, 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_NO_ID = np.iinfo(np.int64).max
_POSTINGS = "struct<n: bigint, terms: array<int>, times: array<int>>"


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield number of rows, and text number and hash of every term, a slice at a time."""
    for data, offsets in text_slices(texts):
        tokens = tokenize(_LOWER[data], offsets)
        word = tokens.kind == WORD
        yield len(offsets) - 1, tokens.text[word], tokens.hash[word]


class Queries:
    """The texts to search for: their distinct terms, and how often each text has each."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = ids
        found, row = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
        for rows, text, value in _terms(pa.array(texts, pa.string())):
            found.append((text + row, value))
            row += rows
        text, value = (np.concatenate(x) for x in zip(*found, strict=True))
        self.terms, number = np.unique(value, return_inverse=True)
        each, often = np.unique(text * (len(self.terms) + 1) + number, return_counts=True)
        cuts = np.searchsorted(each, np.arange(1, len(ids)) * (len(self.terms) + 1))
        self.rows = [(e % (len(self.terms) + 1), n) for e, n in zip(np.split(each, cuts), np.split(often, cuts), strict=True)]


def postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``(doc_id, n, terms, times)``: each text's number of terms, and which of ``terms`` it has how often."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    @F.arrow_udf(_POSTINGS)
    def count(texts: pa.Array) -> pa.Array:
        known, parts = sent.value, []
        for rows, text, value in _terms(texts):
            at = np.minimum(np.searchsorted(known, value), max(len(known) - 1, 0))
            hit = known[at] == value if len(known) else np.zeros(len(value), bool)
            each, often = np.unique(text[hit] * max(len(known), 1) + at[hit], return_counts=True)
            owner, term = np.divmod(each, max(len(known), 1))
            ends = pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, often)]
            parts.append(pa.StructArray.from_arrays([pa.array(np.bincount(text, minlength=rows)), *lists], ["n", "terms", "times"]))
        return pa.concat_arrays(parts) if parts else pa.nulls(0, pa.struct([("n", pa.int64()), *[(x, pa.list_(pa.int32())) for x in ("terms", "times")]]))

    return docs.select("doc_id", count("text").alias("p")).select("doc_id", "p.*")


class _Block:
    """Posting lists of some documents, with a sparse table of the largest impacts."""

    def __init__(self, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.size = ids[order], len(ids)
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        key = term.astype(np.int64) * self.size + place[owner]
        order = np.argsort(key)
        self.key, self.impact = key[order], np.append(impact[order], 0)
        longest = int(np.bincount(term).max(initial=1))
        self.largest = [np.arange(len(key), dtype=np.int32)]
        for level in range(longest.bit_length() - 1):
            last = self.largest[-1]
            left, right = last, np.append(last[1 << level :], last[len(last) - (1 << level) :])[: len(last)]
            self.largest.append(np.where(self.impact[left] >= self.impact[right], left, right))
        self.largest = np.stack(self.largest)

    def bounds(self, begin: np.ndarray, end: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals by terms: the most a document can score, and the document of largest impact."""
        width = end - begin
        level = np.frexp(np.maximum(width, 1))[1] - 1
        first = self.largest[level, np.minimum(begin, len(self.key) - 1)]
        second = self.largest[level, np.maximum(end - (1 << level), 0)]
        at = np.where(self.impact[first] >= self.impact[second], first, second)
        value = np.where(width > 0, self.impact[at] * often, 0)
        top = value.argmax(1)
        return value.sum(1), self.key[at[np.arange(len(at)), top]] % self.size

    def search(self, terms: np.ndarray, often: np.ndarray, k: int, best: np.ndarray) -> np.ndarray:
        """The ``k`` best ``(-score, id)`` among ``best`` and this block's documents, in order."""
        base = terms * self.size
        begin, end = (np.searchsorted(self.key, base + x)[None] for x in (0, self.size))
        first, (bound, split) = np.zeros(1, np.int64), self.bounds(begin, end, often)
        while True:
            floor, last = (-best[k - 1, 0], best[k - 1, 1]) if len(best) >= k else (0, -1)
            open_ = np.flatnonzero((bound > floor) | (bound == floor) & (floor > 0) & (self.ids[np.minimum(first, self.size - 1)] < last))
            if not len(open_):
                return best
            begin, end, first, bound, split = (x[open_] for x in (begin, end, first, bound, split))
            now = np.zeros(len(bound), bool)
            now[np.argpartition(-bound, SPLITS)[:SPLITS] if len(bound) > SPLITS else slice(None)] = True
            at = np.searchsorted(self.key, base + split[now, None])
            has = self.key[np.minimum(at, len(self.key) - 1)] == base + split[now, None]
            score = np.where(has, self.impact[np.minimum(at, len(self.key) - 1)] * often, 0).sum(1)
            best = np.concatenate([best, np.stack([-score, self.ids[split[now]]], axis=1)])
            best = best[np.lexsort(best.T[::-1])][:k]
            inner = np.concatenate([begin[now], at + has]), np.concatenate([at, end[now]])
            starts = np.concatenate([first[now], split[now] + 1])
            begin, end = (np.concatenate([x[~now], y]) for x, y in zip((begin, end), inner, strict=True))
            more, where = self.bounds(*inner, often)
            first, bound, split = (np.concatenate([x[~now], y]) for x, y in ((first, starts), (bound, more), (split, where)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of postings gathered until they hold about ``BLOCK`` of them."""
    held, size = [], 0
    for batch in batches:
        ends = np.append(0, np.cumsum(np.asarray(batch.column("terms").value_lengths().fill_null(0))))
        row = 0
        while row < len(batch):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK - size, "right")) - 1)
            if held and ends[stop] - ends[row] + size > BLOCK:
                yield pa.Table.from_batches(held)
                held, size = [], 0
                continue
            held.append(batch.slice(row, stop - row))
            size, row = size + int(ends[stop] - ends[row]), stop
    if held:
        yield pa.Table.from_batches(held)


def term_weights(found: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """Weight of each term from how many texts of ``found`` have it; number of texts with terms; of all terms."""
    texts, total = found.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    having = np.zeros(terms, np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[term] = n
    return np.floor(1000 * np.log((2 * texts + 2) / (2 * having + 1))).astype(np.int64), texts, max(total or 0, 1)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents of highest score above 0 for each query: ``(item_id, rank, doc_id, score)``.

    Terms are runs of ASCII letters and digits and all characters beyond ASCII,
    with only ``A-Z`` lower-cased. A term counts for each time the query has it,
    with ``w * ((10**9 * tf) div (1000 * tf + 12 * m))``: ``w`` falls with the number
    of documents that have it, ``tf`` is how often this one does, and ``m`` is
    75 plus 25 times the document's length over the mean length. Equal scores go
    by ``doc_id``, null last. Repeated rows of ``docs(doc_id, text)`` are documents of their
    own. The different texts of a repeated ``item_id`` count as one. Empty and null
    texts find nothing and are not found.

    Every task holds the queries and their terms, so ``queries(item_id, text)`` is
    a table of questions, not one that grows with the corpus.
    """
    asked = queries.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")).orderBy("item_id").collect()
    questions = Queries([r.item_id for r in asked], [r.text for r in asked])
    found = materialize(postings(docs, questions.terms))
    weights, texts, total = term_weights(found, len(questions.terms))
    sent = docs.sparkSession.sparkContext.broadcast((questions.rows, weights, texts, total))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, weights, texts, total = sent.value
        best = [np.zeros((0, 2), np.int64) for _ in rows]
        for table in _blocks(batches):
            table = table.combine_chunks()
            lists, times = table["terms"].combine_chunks(), np.asarray(table["times"].combine_chunks().flatten(), np.int64)
            owner, term = np.asarray(pc.list_parent_indices(lists)), np.asarray(lists.flatten())
            length = np.asarray(table["n"])
            if not len(term):
                continue
            slow = 12 * (75 + 25 * length * texts // total)
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + slow[owner]))
            block = _Block(np.asarray(table["doc_id"].fill_null(_NO_ID)), owner, term, impact)
            best = [block.search(*query, k, top) if len(query[0]) else top for query, top in zip(rows, best, strict=True)]
        item = np.repeat(np.arange(len(rows)), [len(x) for x in best])
        score, doc = np.concatenate([*best, np.zeros((0, 2), np.int64)]).T
        yield pa.record_batch({"item": pa.array(item, pa.int64()), "doc_id": pa.array(doc, mask=doc == _NO_ID), "score": pa.array(-score)})

    each = found.select(F.col("doc_id").cast("bigint"), "n", "terms", "times").mapInArrow(search, "item bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    top = each.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(list(enumerate(questions.ids)), f"item bigint, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return top.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
