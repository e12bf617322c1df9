"""Text quality scores from word vectors and a small neural network.

Words get vectors by random indexing: every word has a fixed sparse random
vector, and a word's meaning is the sum of the random vectors of the words
around it.  A document is the average of its words' vectors.  A network with
one hidden layer scores it, and a temperature fitted on texts that the network
didn't train on makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.labelled import fold, labelled_texts, score_column
from flowtally.llm.textbatch import chunks, span_hashes, tokens
from flowtally.sources.tables import read_table

WORD_BITS = 14
SIZE = 48
NONZERO = 6
REACH = 2
TRAINING_ROWS = 10_000
HIDDEN = 32


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and their rows; punctuation runs are words, case matters."""
    starts, ends, row = tokens(data, offsets, marks=True)
    return (span_hashes(data, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64), row


def random_index() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of every word's random vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, SIZE, (1 << WORD_BITS, NONZERO)), rng.choice([-1.0, 1.0], (1 << WORD_BITS, NONZERO))


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all hashed words, learned from the contexts in ``texts``.

    Each task returns one table of fixed size, and the tables are added up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sign = random_index()
        total = np.zeros((1 << WORD_BITS) * SIZE)
        for batch in batches:
            for _, _, data, offsets in chunks(batch["text"]):
                word, row = _words(data, offsets)
                for step in range(1, REACH + 1):
                    near = np.flatnonzero(row[step:] == row[:-step])
                    for a, b in ((near, near + step), (near + step, near)):
                        for k in range(NONZERO):
                            total += np.bincount(word[a] * SIZE + place[word[b], k], sign[word[b], k], len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["part"])

    total = np.zeros(((1 << WORD_BITS), SIZE), np.float32)
    for r in texts.select("text").coalesce(8).mapInArrow(run, "part binary").toLocalIterator():
        total += np.frombuffer(r["part"], np.float32).reshape(total.shape)
    place, sign = random_index()
    np.add.at(total, (np.arange(len(total))[:, None], place), sign)  # unseen words keep their own random vector
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row for each text: the mean of its word vectors and how alike neighbours are."""
    out = np.zeros((len(texts), SIZE + 2), np.float32)
    for first, end, data, offsets in chunks(texts, 1 << 18):
        word, row = _words(data, offsets)
        if not len(word):
            continue
        cut = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        own, vector = row[cut] + first, vectors[word]
        count = np.diff(np.r_[cut, len(row)])[:, None]
        out[own, :SIZE] = np.add.reduceat(vector, cut) / count
        same = row[1:] == row[:-1]
        alike = np.r_[np.einsum("ij,ij->i", vector[1:], vector[:-1]) * same, 0]
        equal = np.r_[(word[1:] == word[:-1]) & same, False]
        out[own, SIZE:] = np.add.reduceat(np.c_[alike, equal], cut) / count
    return out


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, network layers and temperature."""

    vectors: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    centre: np.ndarray
    spread: np.ndarray
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.centre) / self.spread @ w1 + b1, 0) @ w2 + b2

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of good quality, for every text."""
        return _probability(self.logits(pooled(texts, self.vectors)).astype(float) / self.temperature)


def _probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _train(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128) -> tuple[np.ndarray, ...]:
    """Layers of the network, trained with Adam on the log loss."""
    rng = np.random.default_rng(5)
    prior = np.clip(y.mean(), 0.01, 0.99)
    layers = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.array(np.log(prior / (1 - prior)))]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            part = order[at:at + batch]
            hidden = np.maximum(x[part] @ layers[0] + layers[1], 0)
            error = (_probability(hidden @ layers[2] + layers[3]) - y[part]) / len(part)
            back = np.outer(error, layers[2]) * (hidden > 0)
            grads = [x[part].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
            step += 1
            for i, g in enumerate(grads):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                scale = np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8
                layers[i] = layers[i] - 3e-3 * (1 - epoch / epochs) * first[i] / (1 - 0.9 ** step) / scale
    return tuple(p.astype(np.float32) for p in layers)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                rows: int = TRAINING_ROWS) -> QualityModel:
    """A model trained on at most ``rows`` labelled texts, a fifth of them for the temperature.

    Labels other than 0 and 1 are ignored.  Without texts of both labels, the
    model gives every text about the same score.
    """
    texts = labelled_texts(docs, labels, label, rows)
    vectors = word_vectors(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pooled(batch["text"], vectors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), pa.list_(pa.float32())), batch["label"]], ["x", "label"])

    sample = texts.mapInArrow(run, "x array<float>, label int").toArrow()
    x = sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, SIZE + 2)
    y = sample["label"].to_numpy().astype(float)
    if len(y) < 10 or y.min() == y.max():
        level = 3.0 if len(y) and y.mean() > 0.5 else -3.0
        flat = (np.zeros((SIZE + 2, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(level))
        return QualityModel(vectors, flat, np.zeros(SIZE + 2), np.ones(SIZE + 2), 1.0)
    order = np.lexsort((*x.T, y))  # the same order whatever tasks the rows came from
    x, y = x[order], y[order]
    centre, spread = x.mean(0), x.std(0) + 1e-4
    kept_back = np.arange(len(y)) % 5 == 0
    layers = _train((x[~kept_back] - centre) / spread, y[~kept_back])
    model = QualityModel(vectors, layers, centre, spread, 1.0)
    z, truth = model.logits(x[kept_back]).astype(float), y[kept_back]
    loss = [(-np.mean(np.log(np.where(truth == 1, p, 1 - p) + 1e-12)), t)
            for t in np.geomspace(0.25, 8, 60) for p in [_probability(z / t)]]
    return QualityModel(vectors, layers, centre, spread, min(loss)[1])


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, score): the probability of good quality for every row of ``docs``.

    Null and empty texts are scored as texts without words.  Repeated rows and
    null ids are scored like any other.
    """
    return docs.select(F.col(id_col).alias("id"), score_column(text_col, model.score).alias("score"))


def score_documents(spark: SparkSession, data_dir: str, folds: int = 4, held_fold: int = 2) -> DataFrame:
    """Quality of every document, by a model that never saw ``held_fold`` of the labels."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where(fold(F.col("doc_id"), folds) != held_fold))
    return quality_scores(docs, model).select(
        F.col("id").alias("doc_id"), (fold(F.col("id"), folds) == held_fold).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
