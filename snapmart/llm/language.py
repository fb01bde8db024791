"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of character 4-grams,
counted over all its training documents and kept as sorted arrays of packed
grams with their log-probabilities. A text belongs to the language whose
model gives it the lowest cross-entropy per character. Texts whose best
cross-entropy is above what the language's own documents reach are marked as
rejected.

Text is read in lower case; a run of anything but letters is one blank.

Rules: a NULL text or one without letters is ``und`` with score 0; rows with a
NULL language are not learned from; repeated rows count each time; equal
cross-entropies go to the first language by name; without training documents
every text is ``und``; extra columns are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.blocks import bound_batches

ORDER = 4
UNKNOWN = "und"
DISCOUNT = 0.75
#: Codes of a blank and of a letter that would otherwise be packed as a blank.
BLANK, OTHER_LETTER = 32, 33
#: Share of a language's training documents that may lie above its limit before a tenth is added to it.
REJECTED_SHARE = 0.001
#: Characters a text's evidence is counted for; neighbouring characters are not independent.
EVIDENCE_CHARS = 50
BLOCK_CHARS = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts as (first row, packed grams, offsets of each text's grams).

    A gram packs four characters of 16 bits, the last one lowest. Blanks stand
    before every text and one follows its last word, so a text's grams do not
    depend on its neighbours; one without letters has none.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    total = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(total, total[row] + BLOCK_CHARS, "right")) - 1)
        gap = "\n" * (ORDER - 1)
        chars = np.frombuffer((gap + gap.join(texts.slice(row, end - row).to_pylist()) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[chars]
        own = letter.copy()
        own[1:] |= letter[:-1]
        gaps = total[row:end + 1] - total[row] + len(gap) * np.arange(end - row + 1)
        keep = own.copy()
        for k in range(1, len(gap)):
            keep[gaps + k] = True
        packed = (chars ^ (chars >> 16)) & 0xFFFF
        codes = np.where(letter, np.where(packed == BLANK, OTHER_LETTER, packed), BLANK)[keep].astype(np.uint64)
        grams = codes.copy()
        for k in range(1, ORDER):
            grams[k:] |= codes[:-k] << np.uint64(16 * k)
            grams[:k] |= np.uint64(BLANK << (16 * k))
        yield row, grams[own[keep]], np.concatenate([[0], np.cumsum(own)])[gaps + len(gap)]
        row = end


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        codes, grams = pd.factorize(np.concatenate([g for g, _ in parts]))
        return grams, np.bincount(codes, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)

    def rows(lang: str) -> pa.RecordBatch:
        grams, n = merged(held.pop(lang))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    for batch in batches:
        langs = batch["lang"].to_numpy(zero_copy_only=False)
        for row, grams, offsets in gram_blocks(batch["text"]):
            own = np.repeat(langs[row:row + len(offsets) - 1], np.diff(offsets))
            grams = grams[offsets[0]:offsets[-1]]
            for lang in set(langs[row:row + len(offsets) - 1]):
                codes, unique = pd.factorize(grams[own == lang])
                held.setdefault(lang, []).append((unique, np.bincount(codes, minlength=len(unique))))
                if len(held[lang]) >= 16:
                    held[lang] = [merged(held[lang])]
                    if len(held[lang][0][0]) > 1_000_000:
                        yield rows(lang)
    for lang in list(held):
        yield rows(lang)


@dataclass
class CharModel:
    """Log-probabilities of one language's grams, and of shorter ones to fall back on."""

    grams: dict[int, np.ndarray] = field(default_factory=dict)
    logs: dict[int, np.ndarray] = field(default_factory=dict)
    contexts: dict[int, np.ndarray] = field(default_factory=dict)
    weights: dict[int, np.ndarray] = field(default_factory=dict)
    floor: float = float(np.log(1e-4))
    limit: float = np.inf

    @classmethod
    def of_counts(cls, grams: np.ndarray, counts: np.ndarray) -> CharModel:
        """Interpolated Kneser-Ney: below the top order, a gram counts once for each character before it."""
        model, levels = cls(), []
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order].astype(np.float64)
        for k in range(ORDER, 0, -1):
            levels.append((k, grams, counts))
            if k > 1:
                grams, counts = np.unique(grams & np.uint64((1 << (16 * (k - 1))) - 1), return_counts=True)
                counts = counts.astype(np.float64)
        for k, grams, counts in reversed(levels):
            contexts, at, follow = np.unique(grams >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(at, counts)
            weight = DISCOUNT * follow / total
            below = np.exp(model.score(grams & np.uint64((1 << (16 * (k - 1))) - 1), k - 1)) if k > 1 else np.full(len(grams), np.exp(model.floor))
            model.grams[k], model.logs[k] = grams, np.log((counts - DISCOUNT) / total[at] + weight[at] * below)
            model.contexts[k], model.weights[k] = contexts, np.log(weight)
        return model

    def score(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of each gram's last character given those before it."""
        if order == 0:
            return np.full(len(grams), self.floor)
        known = self.grams[order]
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        out, missing = self.logs[order][at], np.flatnonzero(known[at] != grams)
        if len(missing):
            rest, contexts = grams[missing], self.contexts[order]
            c = np.minimum(np.searchsorted(contexts, rest >> np.uint64(16)), len(contexts) - 1)
            weight = np.where(contexts[c] == rest >> np.uint64(16), self.weights[order][c], 0.0)
            out[missing] = weight + self.score(rest & np.uint64((1 << (16 * (order - 1))) - 1), order - 1)
        return out


def _predict(models: dict[str, CharModel]) -> Callable:
    names = sorted(models)
    limits = np.array([models[n].limit for n in names])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, grams, offsets in gram_blocks(batch["text"]):
                codes, unique = pd.factorize(grams)
                n = np.diff(offsets)
                entropy = np.empty((len(n), len(names)))
                for k, name in enumerate(names):
                    total = np.concatenate([[0.0], np.cumsum(-models[name].score(unique)[codes])])
                    entropy[:, k] = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(n, 1)
                written = np.concatenate([[0], np.cumsum(grams & np.uint64(0xFFFF) != BLANK)])
                has_letter = written[offsets[1:]] > written[offsets[:-1]]
                best = entropy.argmin(1) if names else np.zeros(len(n), int)
                lowest = entropy.min(1) if names else np.zeros(len(n))
                share = 1 / np.exp(-(entropy - lowest[:, None]) * np.minimum(n, EVIDENCE_CHARS)[:, None]).sum(1) if names else np.zeros(len(n))
                known = has_letter & bool(names)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, len(n)),
                    pa.array(np.where(known, np.array(names or [UNKNOWN], object)[best], UNKNOWN), pa.string()),
                    pa.array(np.where(known, share, 0.0)), pa.array(np.where(known, lowest, np.nan), from_pandas=True),
                    pa.array(~known | (lowest > (limits[best] if names else 0))),
                ], names=["doc_id", "lang_pred", "score", "cross_entropy", "rejected"])
    return predict


PREDICTED = "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean"


def fit_languages(documents: DataFrame) -> dict[str, CharModel]:
    """A character model for each language of ``documents`` (doc_id, text, lang), from all their texts.

    Every gram is kept, so a model grows with the number of different grams in
    its language: 16 bytes for each, of which a corpus finds ever fewer new
    ones. The rejection limits are taken from all training documents, whose
    cross-entropies are counted to four decimals.
    """
    bound_batches(documents.sparkSession)
    rows = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text", "lang")
    counts = rows.select("text", "lang").mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counts.toArrow()  # one row for each different gram
    names = found["lang"].combine_chunks().dictionary_encode()
    models = {}
    for k, lang in enumerate(names.dictionary.to_pylist()):
        own = found.filter(pc.equal(names.indices, k))
        models[lang] = CharModel.of_counts(own["gram"].to_numpy().view(np.uint64), own["n"].to_numpy())
    if models:
        seen = rows.select("doc_id", "text").mapInArrow(_predict(models), PREDICTED).where(F.col("cross_entropy").isNotNull())
        counted = seen.groupBy("lang_pred", F.round("cross_entropy", 4).alias("reached")).agg(F.count("*").alias("n"))
        limits = counted.groupBy("lang_pred").agg(F.percentile("reached", 1 - REJECTED_SHARE, F.col("n")).alias("reached"))
        for lang, reached in limits.collect():  # one row for each language
            models[lang].limit = 1.1 * reached
    return models


def identify_languages(documents: DataFrame, models: dict[str, CharModel]) -> DataFrame:
    """Language of every whole text of ``documents`` (doc_id, text).

    Returns doc_id, lang_pred, score (0 to 1, the language's share of the
    likelihood), cross_entropy (nats per character) and rejected.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_predict(models), PREDICTED)
