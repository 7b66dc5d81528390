"""Document quality from random-indexing word vectors and a small neural network.

Every word owns a fixed sparse random vector. A word's meaning is the sum of the
random vectors of its neighbours over the whole corpus, so words used alike get
alike vectors. Words share a table of ``SLOTS`` hashed places, which bounds what
travels whatever the vocabulary. A document is the mean and the spread of its
words' vectors, with the likeness of adjacent words; a two-layer network turns that into a probability, and one
temperature, fitted on rows that training leaves out, calibrates it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.text import Tokens, text_slices, tokenize

SLOTS, WIDTH, NEIGHBOURS = 1 << 13, 32, 2
#: Pooled numbers of a text: mean and spread of each place, and the likeness of adjacent words.
FEATURES = 2 * WIDTH + 1

_random = np.random.default_rng(5)
#: Each slot's random vector: two places, with a sign each.
_PLACES = _random.integers(0, WIDTH, (2, SLOTS))
_SIGNS = _random.choice([-1, 1], (2, SLOTS)).astype(np.float32)


def _slots(tokens: Tokens) -> np.ndarray:
    return (tokens.hash >> np.uint64(64 - 13)).astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all word slots, ``SLOTS x WIDTH``, learned from every text of ``docs``.

    The sums are whole numbers, so the result is the same in any order. Slots
    without words are zero.
    """

    def sums(batches):
        total = np.zeros(SLOTS * WIDTH)
        for batch in batches:
            for data, offsets in text_slices(batch.column(0)):
                tokens = tokenize(data, offsets)
                slot = _slots(tokens)
                for step in range(1, NEIGHBOURS + 1):
                    same = tokens.text[step:] == tokens.text[:-step]
                    left, right = slot[:-step][same], slot[step:][same]
                    for word, near in ((left, right), (right, left)):
                        for places, signs in zip(_PLACES, _SIGNS, strict=True):
                            total += np.bincount(word * WIDTH + places[near], signs[near], SLOTS * WIDTH)
        rows = total.reshape(SLOTS, WIDTH).astype(np.int64)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.record_batch([pa.array(used), *map(pa.array, rows[used].T.copy())], names=["slot", *names])

    names = [f"v{i}" for i in range(WIDTH)]
    parts = docs.select("text").mapInArrow(sums, "slot bigint, " + ", ".join(f"{n} bigint" for n in names))
    vectors = np.zeros((SLOTS, WIDTH), np.float32)
    for slot, *values in parts.groupBy("slot").agg(*[F.sum(n) for n in names]).collect():
        vectors[slot] = values
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Each text's word vectors as ``FEATURES`` numbers; zeros for a text without words."""
    out = []
    for data, offsets in text_slices(texts):
        tokens = tokenize(data, offsets)
        slot, rows = _slots(tokens), len(offsets) - 1
        first = np.searchsorted(tokens.text, np.arange(rows))
        count = np.diff(np.append(first, len(slot)))
        full = count > 0
        (mean, square), alike = np.zeros((2, rows, WIDTH)), np.zeros(rows)
        if full.any():
            values = vectors[slot]
            mean[full] = np.add.reduceat(values, first[full]) / count[full, None]
            square[full] = np.add.reduceat(values * values, first[full]) / count[full, None]
            adjacent = np.einsum("ij,ij->i", values, np.roll(values, 1, axis=0))
            adjacent[first[full]] = 0
            alike[full] = np.add.reduceat(adjacent, first[full]) / count[full]
        out.append(np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)), alike[:, None]]))
    return np.vstack(out) if out else np.zeros((0, FEATURES))


@dataclass
class Network:
    """Two layers over standardised features, and a temperature for the last one's output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = np.hstack([(features - self.centre) / self.scale, np.ones((len(features), 1))])
        active = np.hstack([np.tanh(inputs @ self.hidden), np.ones((len(features), 1))])
        return inputs, active, active @ self.output

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        return _sigmoid(self._layers(features)[2] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(features: np.ndarray, labels: np.ndarray, units: int = 24, passes: int = 60, decay: float = 1e-3) -> Network:
    """Fit a network with Adam on four fifths of the rows and its temperature on the rest.

    Without rows every score is one half.
    """
    random = np.random.default_rng(11)
    width = features.shape[1]
    if not len(features):
        return Network(np.zeros(width), np.ones(width), np.zeros((width + 1, units)), np.zeros(units + 1))
    net = Network(
        features.mean(0), features.std(0) + 1e-3, random.normal(0, width**-0.5, (width + 1, units)), np.zeros(units + 1)
    )
    order = random.permutation(len(features))
    held, fitted = order[: len(order) // 5], order[len(order) // 5 :]
    state = [(w, np.zeros_like(w), np.zeros_like(w)) for w in (net.hidden, net.output)]
    step = 0
    for _ in range(passes):
        for rows in np.array_split(random.permutation(fitted), max(1, len(fitted) // 128)):
            inputs, active, out = net._layers(features[rows])
            error = (_sigmoid(out) - labels[rows]) / len(rows)
            back = np.outer(error, net.output[:-1]) * (1 - active[:, :-1] ** 2)
            step += 1
            for (weight, m, v), slope in zip(state, (inputs.T @ back, active.T @ error), strict=True):
                slope = slope + decay * weight
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                weight -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        out, wanted = net._layers(features[held])[2], labels[held]

        def loss(t: float) -> float:
            p = np.clip(_sigmoid(out / t), 1e-9, 1 - 1e-9)
            return -np.mean(wanted * np.log(p) + (1 - wanted) * np.log(1 - p))

        net.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Learn word vectors from all texts of ``docs`` and quality from ``labels(doc_id, quality)``.

    The network sees at most ``max_rows`` labelled documents, those of smallest
    hashed id; the vectors cover every document. Null ids and labels are left
    out, and a document labelled more than once counts with its lowest label.
    """
    vectors = word_vectors(docs)
    sent = docs.sparkSession.sparkContext.broadcast(vectors)
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        values = pooled(texts, sent.value).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), FEATURES).cast(pa.list_(pa.float32()))

    table = (
        docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", features("text").alias("x")).toArrow()
    )
    table = table.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    x = np.array(table["x"].to_pylist(), np.float64).reshape(-1, FEATURES)
    return QualityModel(vectors, train(x, table["quality"].to_numpy().astype(np.float64)))


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Column expression: the probability that each text is of good quality.

    Only the text counts. Null and empty texts get the network's score for a
    document without words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.network.score(pooled(texts, sent.value.vectors)))

    return scores(F.col(text))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Rows of ``docs`` that score at least ``threshold``, with all their columns."""
    return docs.where(quality_score(docs, fit_quality(docs, labels)) >= threshold)
