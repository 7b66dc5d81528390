"""Language of a text by unigram pieces, summed over all ways to segment it.

The pieces come from a public SentencePiece vocabulary; each language has its own
probabilities for them, counted over all texts known to be in it. A word's
probability is the sum over every segmentation into pieces, by the forward
algorithm; a text's is the product over its words. Pieces do not cross white
space, so each distinct word of a batch is scored once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Characters of words worked on at once, and how many places apart forward sums are scaled up again.
GROUP, SCALED = 1 << 18, 16
#: Probability of a character that no piece covers, alike in all languages.
STRANGE = 1e-7
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 21


@dataclass
class Pieces:
    """Piece hashes in order, with tables that rule out most strings that are none or begin none."""

    keys: np.ndarray
    seen: np.ndarray
    begins: np.ndarray
    longest: int

    def leads(self, hashes: np.ndarray) -> np.ndarray:
        """Whether a longer piece may begin with each string."""
        return self.begins[hashes >> np.uint64(64 - _FILTER_BITS)]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``hashes`` that are pieces, and which."""
        rows = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.keys, hashes[rows]), len(self.keys) - 1)
        hit = self.keys[at] == hashes[rows]
        return rows[hit], at[hit]


def _grow(hashes, points):
    return (hashes + points + np.uint64(1)) * _FACTOR


def load_pieces(model_file: str | None = None) -> Pieces:
    """The lower-case pieces of a SentencePiece model, by default that in ``TOKENIZER_DIR``."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i))}
    keys, begins = [], []
    for text in texts:
        if text == text.lower():
            value = np.zeros(1, np.uint64)
            for point in text:
                begins.append(value[0])
                value = _grow(value, np.uint64(ord(point)))
            keys.append(value[0])
    keys = np.unique(np.array(keys, np.uint64))
    tables = np.zeros((2, 1 << _FILTER_BITS), bool)
    for table, hashes in zip(tables, (keys, np.array(begins, np.uint64)), strict=True):
        table[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return Pieces(keys, *tables, max(map(len, texts), default=1))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """For each word of each text: the text's row and the word's number; and the distinct words."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    coded = words.flatten().dictionary_encode()
    return pc.list_parent_indices(words).to_numpy(), coded.indices.to_numpy(), coded.dictionary.to_pylist()


def _lattices(words: list[str], pieces: Pieces) -> Iterator[tuple[np.ndarray, np.ndarray, Iterator]]:
    """Yield groups of words of alike length: their rows, lengths, and the pieces found in them.

    Pieces come as ``(begin, end, places in group, piece numbers)``, in the order of ``begin``.
    """
    marked = sorted(((i, "▁" + word) for i, word in enumerate(words) if word), key=lambda x: len(x[1]))
    a = 0
    while a < len(marked):
        b = a + 1
        while b < len(marked) and (b - a + 1) * len(marked[b][1]) <= GROUP:
            b += 1
        group, a = marked[a:b], b
        length = np.array([len(w) for _, w in group])
        longest = int(length[-1])
        points = np.frombuffer("".join(w.ljust(longest, "\0") for _, w in group).encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.ascontiguousarray(points.reshape(-1, longest).T).astype(np.uint64)

        def found(points=points, longest=longest, length=length):
            for begin in range(longest):
                # Shorter words come first.
                left = np.arange(np.searchsorted(length, begin, "right"), len(length))
                value = np.zeros(len(left), np.uint64)
                for end in range(begin + 1, longest + 1):
                    value = _grow(value, points[end - 1][left])
                    rows, piece = pieces.find(value)
                    yield begin, end, left[rows], piece
                    more = pieces.leads(value)
                    left, value = left[more], value[more]
                    if not len(left):
                        break

        yield np.array([i for i, _ in group]), length, found()


def word_scores(words: list[str], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language; ``chances`` is pieces by languages."""
    out = np.zeros((len(words), chances.shape[1]))
    for rows, length, found in _lattices(words, pieces):
        forward = np.zeros((int(length[-1]) + 1, len(rows), chances.shape[1]))
        forward[0] = 1
        scale = np.zeros(forward.shape[1:])
        for begin, end, at, piece in found:
            if end == begin + 1:
                if begin and begin % SCALED == 0:
                    # Sums that later places build on are scaled alike, so that those of long words don't vanish.
                    first = int(np.searchsorted(length, begin))
                    reached = forward[begin : begin + pieces.longest, first:]
                    most = reached.max(axis=0)
                    reached /= most
                    scale[first:] += np.log(most)
                forward[end] += forward[begin] * STRANGE
            forward[end, at] += forward[begin, at] * chances[piece]
        out[rows] = np.log(forward[length, np.arange(len(rows))]) + scale
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    chances: np.ndarray


def fit_languages(docs: DataFrame, model_file: str | None = None, smoothing: float = 0.5) -> LanguageModel:
    """Piece probabilities per language from every row of ``docs(text, lang)`` that has both.

    What reaches the driver is one count per language and piece.
    """
    pieces = load_pieces(model_file)
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            row, word, words = _words(batch.column(0))
            coded = batch.column(1).dictionary_encode()
            names, lang = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            often = np.bincount(word * len(names) + lang[row], minlength=len(words) * len(names)).reshape(-1, len(names))
            for rows, _, found in _lattices(words, sent.value):
                weight = often[rows]
                for _, _, at, piece in found:
                    for k, name in enumerate(names):
                        total = totals.setdefault(name, np.zeros(len(sent.value.keys)))
                        np.add.at(total, piece, weight[at, k])
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([name] * len(used), pa.string()), "piece": pa.array(used), "n": pa.array(total[used].astype(np.int64))})

    counts = known.mapInArrow(count, "lang string, piece bigint, n bigint").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.full((len(pieces.keys), len(languages)), smoothing)
    number = {name: i for i, name in enumerate(languages)}
    table[counts["piece"].to_numpy(), [number[x] for x in counts["lang"].to_pylist()]] += counts["n"].to_numpy()
    return LanguageModel(languages, pieces, table / table.sum(0))


def language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Column expression: ``lang_pred`` and its probability ``score`` for each whole text.

    A text that is null or has no letter is ``und`` with score 0, as is any text
    if the model knows no language. Ties go to the first language by name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = sent.value
        known = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        names, best = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if model.languages and known.any():
            row, word, words = _words(texts)
            each = word_scores(words, model.pieces, model.chances)
            total = np.stack([np.bincount(row, column[word], len(texts)) for column in each.T], axis=1)
            share = np.exp(total - total.max(1, keepdims=True))
            names[known] = np.array(model.languages, object)[share.argmax(1)[known]]
            best[known] = (1 / share.sum(1))[known]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best)], ["lang_pred", "score"])

    return predict(F.col(text))
