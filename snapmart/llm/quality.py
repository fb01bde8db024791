"""Text quality by positive-unlabelled learning.

Trusted good documents and plain unlabelled ones are enough: the classifier
minimises the non-negative unbiased risk

    prior * R(good as good) + max(0, R(unlabelled as bad) - prior * R(good as bad))

with an estimated share of good documents, the class prior. Features describe
how a text is written - signs, capitals, repeated words and shingles, line
shape - and hold no words, so the classifier carries over between languages.

Rules: NULL and empty texts are scored by their (zero) features; repeated rows
are scored alike; extra columns are dropped; without trusted documents every
score is the class prior.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.blocks import TextBlock, bound_batches, shingle_hashes, text_blocks, word_hashes
from snapmart.llm.labels import MAX_FITTED, labelled_sample, sample_by_hash

#: Byte classes whose shares are features.
CLASSES = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:", "loud": b"!?", "bar": b"|",
    "sign": b"#$%&*+<=>@\\^_`{}~/[]", "quote": b"'\"()-", "line": b"\n",
}
N_FEATURES = 2 * (len(CLASSES) + 5)


def text_features(block: TextBlock) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers for each text of a block."""
    class_of = np.zeros(256, np.int64)
    for k, members in enumerate(CLASSES.values(), 1):
        class_of[np.frombuffer(members, np.uint8)] = k
    n, width = len(block), len(CLASSES) + 1
    size = np.diff(block.offsets)
    seen = np.bincount(np.repeat(np.arange(n) * width, size) + class_of[block.data], minlength=n * width).reshape(n, width)
    words, _, first = word_hashes(block)
    n_words, text_of = np.diff(first), np.repeat(np.arange(n), np.diff(first))
    again = (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])
    repeats = np.bincount(text_of[1:][again], minlength=n) / np.maximum(n_words, 1)
    shingles, start = shingle_hashes(words, first, 5)
    owner = np.repeat(np.arange(n), np.diff(start))
    order = np.lexsort((shingles, owner))
    copy = (shingles[order][1:] == shingles[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    copies = np.bincount(owner[order][1:][copy], minlength=n) / np.maximum(np.diff(start), 1)
    shares = seen[:, 1:] / np.maximum(size, 1)[:, None]
    per_word = seen[:, 5:7].sum(1) / np.maximum(n_words, 1)
    base = np.column_stack([10 * shares, repeats, copies, per_word, size / np.maximum(n_words, 1) / 10, np.log1p(n_words) / 10])
    return np.column_stack([base, np.tanh(10 * base)])


@dataclass
class QualityModel:
    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.spread, -8, 8) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            yield pa.RecordBatch.from_arrays([
                batch["trusted"].slice(block.first_row, len(block)),
                pa.array(list(text_features(block)), pa.list_(pa.float64())),
            ], names=["trusted", "features"])


def _scores(model: QualityModel) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(block.first_row, len(block)), pa.array(model.probability(text_features(block)))], names=["doc_id", "score"])
    return score


def minimise_risk(good: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 1500, rate: float = 0.05) -> np.ndarray:
    """Weights (the last is the constant) that minimise the non-negative risk under the logistic loss.

    Where the part that stands for bad documents falls below zero, the step
    goes the other way on that part, which keeps it from being fitted below
    what is possible.
    """
    good, unlabelled = (np.column_stack([x, np.ones(len(x))]) for x in (good, unlabelled))
    weights = np.zeros(good.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1):
        zg, zu = np.clip(good @ weights, -30, 30), np.clip(unlabelled @ weights, -30, 30)
        pg, pu = 1 / (1 + np.exp(-zg)), 1 / (1 + np.exp(-zu))
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zg).mean()
        as_good = prior * (good.T @ (pg - 1)) / len(good)
        as_bad = unlabelled.T @ pu / len(unlabelled) - prior * (good.T @ pg) / len(good)
        gradient = (as_good + as_bad if bad_risk >= 0 else -as_bad) + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return weights


def fit_quality(documents: DataFrame, labels: DataFrame, max_fitted: int = MAX_FITTED) -> QualityModel:
    """Fit on ``labels`` (doc_id, quality) and ``documents`` (doc_id, text).

    Trusted good documents are those labelled 1; the class prior is their
    share of the labelled ones. At most ``max_fitted`` labelled and as many
    unlabelled documents are used.
    """
    bound_batches(documents.sparkSession)
    sample = labelled_sample(labels, "quality", max_fitted)
    good, n = sample.agg(F.sum("label"), F.count("*")).first()
    prior = min(max((good or 0) / n, 0.01), 0.99) if n else 0.5
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    plain = sample_by_hash(rows.where("doc_id IS NOT NULL").select("doc_id"), "doc_id", max_fitted).distinct()
    wanted = sample.where("label = 1").select("doc_id", F.lit(1).alias("trusted")).unionByName(plain.select("doc_id", F.lit(0).alias("trusted")))
    # Both samples are bounded by max_fitted, and so is what comes back of them.
    found = rows.join(F.broadcast(wanted), "doc_id").select("text", "trusted").mapInArrow(_features, "trusted int, features array<double>").toPandas()
    weights = np.zeros(N_FEATURES + 1)
    weights[-1] = np.log(prior / (1 - prior))
    if not len(found) or not (found["trusted"] == 1).any():
        return QualityModel(weights, np.zeros(N_FEATURES), np.ones(N_FEATURES), prior)
    features, trusted = np.stack(found["features"]), found["trusted"].to_numpy() == 1
    model = QualityModel(weights, features.mean(0), features.std(0) + 1e-3, prior)
    scaled = np.clip((features - model.mean) / model.spread, -8, 8)
    model.weights = minimise_risk(scaled[trusted], scaled[~trusted], prior)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score``, the probability of being good, of every whole text of ``documents``."""
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scores(model), "doc_id long, score double")


def keep_good(documents: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """``documents`` without those scored below ``least``; all columns stay."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                good = model.probability(text_features(block)) >= least
                yield batch.slice(block.first_row, len(block)).filter(pa.array(good))
    return documents.mapInArrow(keep, documents.schema)
