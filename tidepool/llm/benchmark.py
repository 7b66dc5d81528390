"""Training passages that hold benchmark items, by BM25 search and an overlap check.

Items are cut into parts of at most ``PASSAGE`` words and indexed by word. Each
document is read as overlapping passages of twice that length, so every part
lies whole in some passage. A passage queries the index for all parts whose BM25
score is at least a share of the part's score for its own words. A first look at
rare terms alone rules out the passages that can reach the threshold for no part.
For the others, posting lists carry the highest score of each block, which lets
the search (block-max WAND) skip parts that stay below it. What is found counts only if the
item's question and answer both overlap with the text around the passage.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.text import WORD, text_slices, tokenize

PASSAGE, BLOCK, SHINGLE = 64, 32, 5
#: Terms in at most so many parts are always looked up first.
RARE = 4
K1, B = 1.2, 0.75
_FACTORS = np.random.default_rng(3).integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def _word_hashes(texts: pa.Array):
    """Yield, by slice, ``(rows, text of each word, hash of each word)``, case ignored."""
    for data, offsets in text_slices(pc.utf8_lower(texts)):
        tokens = tokenize(data, offsets)
        word = tokens.kind == WORD
        yield len(offsets) - 1, tokens.text[word], tokens.hash[word]


def _hashes(text: str) -> np.ndarray:
    return np.concatenate([h for _, _, h in _word_hashes(pa.array([text]))])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words."""
    n = max(len(words) - width + 1, 0)
    return sum((words[i : i + n] * _FACTORS[i] for i in range(width)), np.zeros(n, np.uint64))


def split_item(text: str) -> tuple[str, str]:
    """An item's question and answer: the answer is its last sentence, or its last quarter if it has one."""
    ends = [m.end() for m in re.finditer(r"[.?!:]\s+(?=\S)", text)]
    if not ends:
        words = [m.start() for m in re.finditer(r"\S+", text)]
        ends = words[len(words) * 3 // 4 :][:1] or [0]
    return text[: ends[-1]], text[ends[-1] :]


def overlap(part: np.ndarray, text: np.ndarray) -> float:
    """Share of a part's five-word runs that the text has; shorter parts are one run; 1 if empty."""
    if not len(part):
        return 1.0
    width = min(SHINGLE, len(part))
    return float(np.isin(shingles(part, width), shingles(text, width)).mean())


@dataclass
class Index:
    """Postings of each term: parts in order, their shares of the full score, and block maxima."""

    terms: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    item: np.ndarray
    question: list[np.ndarray]
    answer: list[np.ndarray]
    ids: list[int | None]

    @cached_property
    def _seen(self) -> np.ndarray:
        seen = np.zeros(1 << 20, bool)
        seen[self.terms >> np.uint64(44)] = True
        return seen

    def find(self, words: np.ndarray) -> np.ndarray:
        """The term number of each word hash, -1 for words that no item has."""
        out = np.full(len(words), -1)
        maybe = np.flatnonzero(self._seen[words >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.terms, words[maybe]), len(self.terms) - 1)
        hit = self.terms[at] == words[maybe]
        out[maybe[hit]] = at[hit]
        return out

    @cached_property
    def rare(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Postings of the rare terms end to end, and what common terms add to each part at most.

        Returns ``(first posting of each term, part, share, rest)``; common terms
        have no postings here. ``rest`` stays under a quarter, so a part that
        reaches a threshold has most of it from rare terms: terms become rare,
        in order of frequency, until that holds for all parts that have them.
        """
        order = np.argsort([len(parts) for parts, _, _ in self.postings], kind="stable")
        rest = np.ones(len(self.item))
        chosen = []
        for term in order:
            parts, shares, _ = self.postings[term]
            if len(parts) <= RARE or (rest[parts] >= 0.25).any():
                rest[parts] -= shares
                chosen.append(term)
        count = np.zeros(len(self.terms) + 1, np.int64)
        count[np.array(chosen) + 1] = [len(self.postings[t][0]) for t in chosen]
        chosen.sort()
        return (
            np.cumsum(count),
            np.concatenate([self.postings[t][0] for t in chosen]),
            np.concatenate([self.postings[t][1] for t in chosen]),
            np.maximum(rest, 0) + 1e-9,
        )

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All parts that score at least ``threshold`` for a set of terms, by block-max WAND."""
        lists = [self.postings[t] for t in terms]
        bound = [float(tops.max()) for _, _, tops in lists]
        at, end, found = [0] * len(lists), np.iinfo(np.int64).max, []
        here = [int(parts[0]) for parts, _, _ in lists]

        def skip(k: int, part: int) -> None:
            parts = lists[k][0]
            at[k] += int(np.searchsorted(parts[at[k] :], part))
            here[k] = int(parts[at[k]]) if at[k] < len(parts) else end

        while True:
            order = sorted((k for k in range(len(lists)) if here[k] < end), key=here.__getitem__)
            reach = 0.0
            for pivot, k in enumerate(order):
                reach += bound[k]
                if reach >= threshold:
                    break
            else:
                return found
            part = here[order[pivot]]
            while pivot + 1 < len(order) and here[order[pivot + 1]] == part:
                pivot += 1
            ahead, limit, stop = order[: pivot + 1], 0.0, here[order[pivot + 1]] if pivot + 1 < len(order) else end
            for k in ahead:
                parts, _, tops = lists[k]
                place = at[k] + int(np.searchsorted(parts[at[k] :], part))
                if place < len(parts):
                    limit += float(tops[place // BLOCK])
                    last = min((place // BLOCK + 1) * BLOCK, len(parts)) - 1
                    stop = min(stop, int(parts[last]) + 1)
            if limit < threshold:
                for k in ahead:
                    skip(k, max(stop, part + 1))
                continue
            for k in ahead:
                skip(k, part)
            score = sum(float(lists[k][1][at[k]]) for k in ahead if here[k] == part)
            if score >= threshold:
                found.append((part, score))
            for k in ahead:
                skip(k, part + 1)


def build_index(items: list[tuple[int | None, str]], frequency: dict[int, int], count: int, mean_words: float) -> Index:
    """Index items; ``frequency`` and ``count`` describe the whole benchmark, of which these may be a part."""
    item, found, question, answer = [], {}, [], []
    for number, (_, text) in enumerate(items):
        ask, reply = split_item(text)
        question.append(_hashes(ask))
        answer.append(_hashes(reply))
        words = np.concatenate([question[-1], answer[-1]])
        for a in range(0, len(words), PASSAGE):
            terms, times = np.unique(words[a : a + PASSAGE], return_counts=True)
            often = np.array([frequency[int(t)] for t in terms])
            weight = np.log1p((count - often + 0.5) / (often + 0.5))
            weight *= times * (K1 + 1) / (times + K1 * (1 - B + B * len(words[a : a + PASSAGE]) / mean_words))
            for term, share in zip(terms.tolist(), (weight / weight.sum()).tolist(), strict=True):
                found.setdefault(term, []).append((len(item), share))
            item.append(number)
    postings = []
    for term in sorted(found):
        parts, shares = map(np.array, zip(*found[term], strict=True))
        postings.append((parts, shares, np.maximum.reduceat(shares, np.arange(0, len(shares), BLOCK))))
    return Index(np.array(sorted(found), np.uint64), postings, np.array(item), question, answer, [i for i, _ in items])


def _promising(passage: np.ndarray, term: np.ndarray, index: Index, threshold: float) -> np.ndarray:
    """Passages that may reach the threshold for some part: rare terms' scores plus the most that common ones add."""
    begin, part, share, rest = index.rare
    times = begin[term + 1] - begin[term]
    ends = np.cumsum(times)
    posting = np.arange(ends[-1]) + np.repeat(begin[term] - ends + times, times)
    keys, where = np.unique(np.repeat(passage, times) * len(rest) + part[posting], return_inverse=True)
    reached = np.bincount(where, share[posting], len(keys)) + rest[keys % len(rest)] >= threshold
    return np.unique(keys[reached] // len(rest))


def find_items(words: np.ndarray, text: np.ndarray, rows: int, index: Index, threshold: float, least: float):
    """``(row, item, score, question overlap, answer overlap)`` of each item verified in a slice of texts."""
    first = np.searchsorted(text, np.arange(rows + 1))
    # A row of n stretches has n + 1 passages; passage p holds stretches p - 1 and p.
    base = np.concatenate([[0], np.cumsum(-(-np.diff(first) // PASSAGE) + 1)])
    term = index.find(words)
    known = np.flatnonzero(np.append(np.diff(index.rare[0]) > 0, False)[term])
    if not len(known):
        return []
    passage = base[text[known]] + (known - first[text[known]]) // PASSAGE
    count = len(index.terms)
    pairs = np.unique(np.concatenate([passage, passage + 1]) * count + np.tile(term[known], 2))
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for number in _promising(pairs // count, pairs % count, index, threshold).tolist():
        row = int(np.searchsorted(base, number, "right")) - 1
        begin = first[row] + (number - base[row] - 1) * PASSAGE
        terms = np.unique(term[max(first[row], begin) : min(first[row + 1], begin + 2 * PASSAGE)])
        for part, score in index.search(terms[terms >= 0], threshold):
            item = int(index.item[part])
            question, answer = index.question[item], index.answer[item]
            around = len(question) + len(answer)
            near = words[max(first[row], begin - around) : min(first[row + 1], begin + 2 * PASSAGE + around)]
            shares = overlap(question, near), overlap(answer, near)
            if min(shares) >= least:
                best[row, item] = max(best.get((row, item), (0.0, 0.0, 0.0)), (score, *shares))
    return [(row, item, *values) for (row, item), values in sorted(best.items())]


_FOUND = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


def _indexes(items: DataFrame, index_bytes: int):
    """Yield indexes of the benchmark, each over items of about ``index_bytes`` of text."""
    items = items.where("text is not null").select("item_id", "text").distinct()

    @F.arrow_udf("array<bigint>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([_hashes(t.as_py()).view(np.int64).tolist() for t in texts], pa.list_(pa.int64()))

    worded = items.withColumn("terms", terms("text")).where(F.size("terms") > 0)
    count, words, size = worded.agg(
        F.count("*"), F.sum(F.size("terms")), F.sum(F.octet_length("text"))
    ).first()
    if not count:
        return
    frequency = worded.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count()
    blocks = -(-size // index_bytes)
    for block in range(blocks):
        chosen = worded.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        own = chosen.select(F.explode("terms").alias("term")).distinct()
        often = {t % (1 << 64): n for t, n in frequency.join(own, "term").collect()}
        texts = sorted(chosen.select("item_id", "text").collect(), key=lambda r: (r.item_id is None, r.item_id or 0, r.text))
        yield build_index([(r.item_id, r.text) for r in texts], often, count, words / count)


def _search(sent, threshold: float, least: float):
    """Column expression: the items of a broadcast index that each text holds."""
    shares = ("score", "question_overlap", "answer_overlap")
    kind = pa.list_(pa.struct([("item_id", pa.int64()), *((name, pa.float64()) for name in shares)]))

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        index, out = sent.value, []
        for rows, text, words in _word_hashes(texts):
            lists: list[list[dict]] = [[] for _ in range(rows)]
            for row, item, *values in find_items(words, text, rows, index, threshold, least):
                lists[row].append({"item_id": index.ids[item], **dict(zip(shares, values, strict=True))})
            out += lists
        return pa.array(out, kind)

    return search(F.col("text"))


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.5, least: float = 0.8, index_bytes: int = 32 << 20
) -> DataFrame:
    """One row per document row of ``docs(doc_id, text)`` and item of ``items(item_id, text)`` found in it.

    ``score`` is the best passage's share of the BM25 score that the item's own
    words reach; ``question_overlap`` and ``answer_overlap`` are shares of their
    five-word runs, both at least ``least``. A benchmark larger than
    ``index_bytes`` is searched piece by piece, with the same result. Null texts
    and items without words match nothing. Documents without items give no row.
    """
    found = None
    for index in _indexes(items, index_bytes):
        sent = docs.sparkSession.sparkContext.broadcast(index)
        hits = docs.select("doc_id", F.explode(_search(sent, threshold, least)).alias("found")).select("doc_id", "found.*")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.sparkSession.createDataFrame(
            [], "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
        )
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item, with all their columns.

    Rows that share a ``doc_id`` with a contaminated one go too.
    """
    found = find_benchmark_items(docs, items).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs.doc_id.eqNullSafe(F.col("_found")), "left_anti")
