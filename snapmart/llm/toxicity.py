"""Toxic passages by maximum-scoring segment search.

1. Token log-odds between toxic and clean labelled documents, with a Dirichlet
   prior in proportion to the tokens' counts over the whole corpus. Tokens are
   words and word stems, so the many forms of one slur count together. Which
   log-odds count is judged on the labelled documents alone, so a slur may be
   rare in the corpus.
2. Every word scores the greatest significant log-odds of its tokens, less a
   small cost, so ordinary text runs downhill. One linear scan finds all maximal
   segments: passages no extension or cut can better.
3. The best segment of clean text follows an extreme-value law whose scale
   follows from the word scores and the corpus frequencies. Segment scores less
   that law's expectation for the text's length are summed, and a logistic curve
   fitted on the labelled sample turns the sum into a probability.

Rules: NULL and empty texts have no segments and get the score of an
unremarkable text; repeated rows are scored alike; extra columns are dropped;
without labels of both kinds every score is the share of toxic labels (0 if none).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.blocks import PUNCTUATION, TextBlock, bound_batches, text_blocks, word_hashes
from snapmart.llm.labels import MAX_FITTED, labelled_sample

#: Lengths of the stems, in bytes.
STEMS = (5, 7)
#: Times a token must occur in toxic documents to be judged.
LEAST_COUNT = 3
#: Words of prior weight, spread over the tokens like the corpus.
PRIOR_WORDS = 10_000.0
#: Least prior weight of a token, so that one never seen in clean text has finite odds.
LEAST_PRIOR = 0.5
#: Standard deviations from which log-odds count, as the root of a likelihood ratio.
SIGNIFICANT = 4.0
#: Least cost of every word of a passage.
WORD_COST = 0.15


class TokenTable:
    """Values by token hash: sorted hashes behind a small bit table that most tokens fail."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the tokens that are in the table, and their rows in it."""
        at = np.flatnonzero(self.seen[(tokens & np.uint64((1 << 20) - 1)).astype(np.int64)])
        if not len(self.hashes):
            return at[:0], at[:0]
        row = np.minimum(np.searchsorted(self.hashes, tokens[at]), len(self.hashes) - 1)
        real = self.hashes[row] == tokens[at]
        return at[real], row[real]


@dataclass
class ToxicityModel:
    table: TokenTable
    cost: float = WORD_COST
    scale: float = 1.0
    constant: float = 1.0
    slope: float = 0.0
    intercept: float = -30.0

    def gains(self, tokens: np.ndarray) -> np.ndarray:
        """What each word adds to a passage, 0 for words that lower it."""
        gain = np.zeros(tokens.shape[1])
        for level in tokens:
            at, row = self.table.find(level)
            gain[at] = np.maximum(gain[at], self.table.values[row] - self.cost)
        return gain

    def excess(self, segment_scores: np.ndarray, n_words: int) -> float:
        """Sum of segment scores beyond what a clean text of ``n_words`` is expected to reach."""
        over = self.scale * segment_scores - np.log(max(self.constant * n_words, 1.0))
        return float(over[over > 0].sum())


def maximal_segments(places: np.ndarray, scores: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) of a text.

    ``places`` and ``scores`` are the words that raise the sum; every other
    word lowers it by ``cost``. Linear in the number of given words.
    """
    stack: list[list] = []  # first, last, sum before, sum behind, place in the stack of the next lower start
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist(), strict=True):
        total -= cost * (place - last - 1)
        segment = [place, place, total, total + score, 0]
        total, last = total + score, place
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= segment[2]:
                j = stack[j][4]
            segment[4] = j
            if j < 0 or stack[j][3] >= segment[3]:
                stack.append(segment)
                break
            segment = [stack[j][0], segment[1], stack[j][2], segment[3], 0]
            del stack[j:]
    return [(s[0], s[1], s[3] - s[2]) for s in stack]


def _tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    tokens, _, first = word_hashes(block, PUNCTUATION, STEMS)
    return tokens, first


def _toxic_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            tokens, first = _tokens(block)
            by_text = [np.unique(tokens[:, a:b], return_counts=True) for a, b in pairwise(first)]
            tokens, place, texts = np.unique(np.concatenate([t for t, _ in by_text]), return_inverse=True, return_counts=True)
            counts = np.bincount(place, np.concatenate([n for _, n in by_text]), len(tokens)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts), pa.array(texts)], names=["token", "n", "texts"])


def likelihood_ratio(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float) -> np.ndarray:
    """Twice the log-likelihood ratio of two shares to one common share, 0 where the toxic share is not the greater."""
    both, words = toxic + clean, n_toxic + n_clean
    ratio = 2 * sum(n * np.log(np.maximum(n, 1) * words / (both * of)) for n, of in ((toxic, n_toxic), (clean, n_clean)))
    return np.where(toxic * n_clean > clean * n_toxic, ratio, 0.0)


def _count_tokens(table: TokenTable) -> Callable:
    """Counts of the table's tokens in clean sampled documents and in all; the last row counts words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(table.hashes)
        counts = np.zeros((3, size + 1), np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for block in text_blocks(batch["text"]):
                tokens, first = _tokens(block)
                label = np.repeat(labels[block.first_row:block.first_row + len(block)], np.diff(first))
                counts[:, size] += [(label == 1).sum(), (label == 0).sum(), len(label)]
                for level in tokens:
                    at, row = table.find(level)
                    counts[1, :size] += np.bincount(row[label[at] == 0], minlength=size)
                    counts[2, :size] += np.bincount(row, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), *map(pa.array, counts)], names=["row", "toxic", "clean", "n"])
    return count


def _segments(model: ToxicityModel) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                tokens, first = _tokens(block)
                gain = model.gains(tokens)
                rising = np.flatnonzero(gain > 0)
                cut = np.searchsorted(rising, first)
                excess, spans = np.zeros(len(block)), [[] for _ in range(len(block))]
                for i in np.flatnonzero(np.diff(cut)):
                    own = rising[cut[i]:cut[i + 1]]
                    found = maximal_segments(own - first[i], gain[own], model.cost)
                    n_words = int(first[i + 1] - first[i])
                    excess[i] = model.excess(np.array([s for _, _, s in found]), n_words)
                    spans[i] = [{"first_word": a, "last_word": b, "score": s} for a, b, s in found if model.excess(np.array([s]), n_words) > 0]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(block.first_row, len(block)), pa.array(np.diff(first)), pa.array(excess),
                    pa.array([max((s["score"] for s in x), default=0.0) for x in spans]),
                    pa.array(1 / (1 + np.exp(-np.clip(model.slope * excess + model.intercept, -30, 30)))),
                    pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))),
                ], names=["doc_id", "n_words", "excess", "best", "score", "passages"])
    return find


SCORED = "doc_id long, n_words long, excess double, best double, score double, passages array<struct<first_word:long,last_word:long,score:double>>"


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_fitted: int = MAX_FITTED) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, toxic) and the texts of ``documents`` (doc_id, text).

    At most ``max_fitted`` labelled documents are used; corpus frequencies
    come from every document.
    """
    bound_batches(documents.sparkSession)
    sample = F.broadcast(labelled_sample(labels, "toxic", max_fitted))  # bounded by max_fitted
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    fitted = rows.join(sample, "doc_id").select("doc_id", "text", "label")
    toxic = (fitted.where("label = 1").select("text").mapInArrow(_toxic_tokens, "token long, n long, texts long")
             .groupBy("token").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")).where(F.col("n") >= LEAST_COUNT)).toPandas()  # bounded by the sample
    hashes = toxic["token"].to_numpy(np.int64).view(np.uint64)
    table = TokenTable(hashes, toxic["n"].to_numpy(np.float64))
    counted = (rows.join(sample, "doc_id", "left").select("text", F.coalesce("label", F.lit(-1)).alias("label"))
               .mapInArrow(_count_tokens(table), "row long, toxic long, clean long, n long")
               .groupBy("row").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean", "n"))).orderBy("row")).toPandas()
    model = ToxicityModel(TokenTable(np.empty(0, np.uint64), np.empty(0)))
    if not len(counted) or not len(toxic) or not counted["clean"].iloc[-1]:
        return model
    clean, everything = (counted[c].to_numpy(np.float64) for c in ("clean", "n"))
    prior = np.maximum(PRIOR_WORDS * everything[:-1] / everything[-1], LEAST_PRIOR)
    a, b = table.values + prior, clean[:-1] + prior
    n_toxic, n_clean = counted["toxic"].iloc[-1] + PRIOR_WORDS, clean[-1] + PRIOR_WORDS
    odds = np.log(a / (n_toxic - a)) - np.log(b / (n_clean - b))
    # Uses within one text come together, so they count as one piece of evidence.
    share = TokenTable(hashes, (toxic["texts"] / toxic["n"]).to_numpy(np.float64)).values
    ratio = share * likelihood_ratio(table.values, clean[:-1], counted["toxic"].iloc[-1], clean[-1])
    significant = (odds > 0) & (ratio >= SIGNIFICANT**2)
    model.table = TokenTable(table.hashes[significant], odds[significant])
    if not significant.any():
        return model
    # Clean text must run downhill: a word costs twice what clean words gain on average.
    p = (b / n_clean)[significant]
    model.cost = max(WORD_COST, 2 * float((p * odds[significant]).sum()))
    # Scale of the extreme-value law: the positive root of sum(p * exp(scale * gain)) = 1 over the words of clean text.
    gain, rest = odds[significant] - model.cost, max(1 - p.sum(), 0)
    low, high = 0.0, 1.0

    def grows(x: float) -> bool:
        return float((p * np.exp(np.minimum(x * gain, 500))).sum() + rest * np.exp(-x * model.cost)) > 1

    while not grows(high) and high < 64:
        high *= 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if grows(middle) else (middle, high)
    model.scale, model.constant = max(high, 1e-3), 0.0
    scored = fitted.mapInArrow(_segments(model), SCORED).select("doc_id", "n_words", "best").join(sample, "doc_id").toPandas()  # a few numbers for each of the sample
    own = scored[scored["label"] == 0]
    model.constant = len(own) / max(float((own["n_words"] * np.exp(-model.scale * own["best"])).sum()), 1e-9)
    scored = fitted.mapInArrow(_segments(model), SCORED).select("doc_id", "excess").join(sample, "doc_id").toPandas()
    x, y = scored["excess"].to_numpy(), scored["label"].to_numpy()
    model.slope, model.intercept = _logistic(x, y)
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (not below 0) and intercept of a lightly regularised logistic curve, by Newton's method."""
    features, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (p - y) + 0.01 * weights
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(weights[0]), 0.0), float(weights[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``documents`` (doc_id, text).

    Returns doc_id, n_words, ``excess``, ``best`` (the best passage's score),
    ``score`` (probability of being toxic) and ``passages``, the significant
    toxic passages by word number.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_segments(model), SCORED)
