"""Toxicity scores from a linear classifier over character n-grams.

A feature says whether an n-gram occurs in a text.  Its value is scaled by the
n-gram's naive Bayes log-count ratio: the logarithm of how much larger its
share among toxic texts is than among others.  A logistic regression is
trained on the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.labelled import fold, labelled_texts, score_column
from flowtally.llm.textbatch import chunks
from flowtally.sources.tables import read_table

NGRAMS = (3, 4, 5, 6)
HASH_BITS = 20
TRAINING_ROWS = 10_000
FEATURES = 2_048

# Lower case of the characters of the basic plane whose lower case is one character.
_LOWER = np.array([ord(c) if len(c := chr(i).lower()) == 1 else i for i in range(1 << 16)], np.uint32)


def ngrams(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, rows, features): the distinct n-grams of each text.

    N-grams of characters, lower-cased, as hashes of ``HASH_BITS`` bits.
    ``wanted`` maps hashes to feature numbers, below 0 for those to leave out.
    """
    for first, end, data, offsets in chunks(texts):
        lead = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=lead[1:])
        chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        chars = np.where(chars < 1 << 16, _LOWER[np.minimum(chars, 0xFFFF)], chars)
        ends = lead[offsets]
        found, state = [np.zeros(0, np.int64)], chars
        for n in range(2, max(NGRAMS) + 1):
            if len(chars) < n:
                break
            state = state[:len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1:]
            if n not in NGRAMS:
                continue
            feature = (((state ^ (state >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS))
            if wanted is not None:
                feature = wanted[feature]
                at = np.flatnonzero(feature >= 0)
            else:
                at = np.arange(len(feature))
            row = np.searchsorted(ends, at, "right") - 1
            inside = at + n <= ends[row + 1]
            found.append((row[inside] << HASH_BITS) + feature[at[inside]])
        both = np.unique(np.concatenate(found))
        yield first, end, (both >> HASH_BITS) + first, both & ((1 << HASH_BITS) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Chosen n-gram hashes with their weights, log-count ratios multiplied in."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of being toxic, for every text."""
        wanted = np.full(1 << HASH_BITS, -1, np.int32)
        wanted[self.hashes] = np.arange(len(self.hashes))
        total = np.full(len(texts), self.bias)
        for _, _, row, feature in ngrams(texts, wanted):
            np.add.at(total, row, self.weights[feature])
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _feature_counts(texts: DataFrame) -> DataFrame:
    """(feature, toxic, clean): texts of each label that hold a feature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int64)
        for batch in batches:
            label = batch["label"].to_numpy()
            for _, _, row, feature in ngrams(batch["text"]):
                for value in (0, 1):
                    counts[value] += np.bincount(feature[label[row] == value], minlength=1 << HASH_BITS)
        seen = np.flatnonzero(counts.sum(0))
        for part in np.array_split(seen, 1 + len(seen) // 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, counts[1, part], counts[0, part])],
                                             ["feature", "toxic", "clean"])

    parts = texts.mapInArrow(run, "feature long, toxic long, clean long")
    return parts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of an L2-regularised logistic regression (accelerated gradient steps)."""
    weights, bias = np.zeros(x.shape[1], np.float32), float(np.log(y.mean() / (1 - y.mean())))
    ahead, ahead_bias = weights, bias
    top = np.ones(x.shape[1], np.float32)  # direction of the steepest curvature, by power iteration
    for _ in range(20):
        top = x.T @ (x @ (top / (np.linalg.norm(top) + 1e-9)))
    rate = 3.0 / (np.linalg.norm(top) / len(y) + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(x @ ahead + ahead_bias))) - y
        new = ahead - rate * (x.T @ error / len(y) + penalty * ahead)
        new_bias = ahead_bias - rate * float(error.mean())
        push = (step - 1) / (step + 2)
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new.astype(np.float32), new_bias
    return weights, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS,
                 features: int = FEATURES) -> ToxicityModel:
    """A model trained on at most ``rows`` labelled texts.

    The features kept are those whose shares among toxic and clean texts differ
    most for their frequency.  Labels other than 0 and 1 are ignored.  Without
    texts of both labels, the model gives every text the same score.
    """
    texts = labelled_texts(docs, labels, label, rows)
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 3.0 if 1 in sizes else -3.0)
    toxic, clean = F.col("toxic") / sizes[1], F.col("clean") / sizes[0]
    gap = F.pow(toxic - clean, F.lit(2)) / (F.col("toxic") + F.col("clean"))
    best = _feature_counts(texts).orderBy(gap.desc(), "feature").limit(features).toPandas()
    hashes = best["feature"].to_numpy()
    held_toxic, held_clean = best["toxic"].to_numpy() + 1.0, best["clean"].to_numpy() + 1.0
    ratio = np.log(held_toxic / held_toxic.sum()) - np.log(held_clean / held_clean.sum())
    wanted = np.full(1 << HASH_BITS, -1, np.int32)
    wanted[hashes] = np.arange(len(hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int16)] * batch.num_rows
            for first, end, row, feature in ngrams(batch["text"], wanted):
                found[first:end] = np.split(feature.astype(np.int16), np.searchsorted(row, np.arange(first + 1, end)))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int16())), batch["label"]], ["seen", "label"])

    sample = texts.mapInArrow(run, "seen array<smallint>, label int").toArrow()
    seen = sample["seen"].combine_chunks()
    x = np.zeros((len(seen), len(hashes)), np.float32)
    x[np.repeat(np.arange(len(seen)), seen.value_lengths().to_numpy()), seen.flatten().to_numpy()] = 1
    weights, bias = _fit_logistic(x * ratio.astype(np.float32), sample["label"].to_numpy().astype(np.float32))
    return ToxicityModel(hashes, weights * ratio, bias)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, score): the probability of being toxic for every row of ``docs``.

    Null and empty texts get the score of a text without any known n-gram.
    Repeated rows and null ids are scored like any other.
    """
    return docs.select(F.col(id_col).alias("id"), score_column(text_col, model.score).alias("score"))


def score_documents(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Toxicity of every document, by a model that never saw fold 0 of the labels."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(fold(F.col("doc_id"), folds) != 0))
    return toxicity_scores(docs, model).select(
        F.col("id").alias("doc_id"), (fold(F.col("id"), folds) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
