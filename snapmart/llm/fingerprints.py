"""Document fingerprints by consistent weighted sampling.

The terms of a text are its words in lower case, weighted by how often they
occur. In every slot of the fingerprint, each term draws gamma-distributed
numbers from its own hash; the term with the smallest draw for its weight is
the slot's sample. Two texts agree in a slot with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum of
the greater ones.

Rules: NULL counts as empty; texts without words share one fingerprint; equal
texts have equal fingerprints; rows with equal ids count as one text; extra
columns are dropped; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.blocks import bound_batches

#: Slots of a fingerprint. The standard error of a likeness is at most 0.5 / sqrt(SLOTS), here 0.044.
SLOTS = 128
WHITE_SPACE = " \t\n\r\x0b\x0c"
#: Words that are sampled together, and terms whose draws are held at a time.
BLOCK_WORDS, BLOCK_TERMS = 1 << 20, 1 << 13

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
_SEED = np.array([42], np.uint64)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    high = x << np.uint64(bits)
    high |= x >> np.uint64(64 - bits)
    return high


def _finish(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(33)
    x *= _P2
    x ^= x >> np.uint64(29)
    x *= _P3
    x ^= x >> np.uint64(32)
    return x


def _spread(value: np.ndarray) -> np.ndarray:
    return _turn(value * _P2, 31) * _P1


def _join(spread: np.ndarray, seed: np.ndarray) -> np.ndarray:
    return _finish(_turn((seed + (_P5 + np.uint64(8))) ^ spread, 27) * _P1 + _P4)


def hash_long(value: np.ndarray, seed: np.ndarray = _SEED) -> np.ndarray:
    """xxHash64 of 64-bit numbers, as the SQL function has it, so that stored fingerprints stay comparable."""
    return _join(_spread(value), seed)


def hash_int(value: np.ndarray, seed: np.ndarray = _SEED) -> np.ndarray:
    """xxHash64 of 32-bit numbers."""
    return _finish(_turn((seed + (_P5 + np.uint64(4))) ^ (value * _P1), 23) * _P2 + _P3)


def _unit(bits: np.ndarray) -> np.ndarray:
    return ((bits & np.uint64(0x7FFFFFFF)).view(np.int64) + 0.5) * 2.0**-31


def draw(hashes: np.ndarray, spread: np.ndarray, log_counts: np.ndarray, slot: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The draw of each term with its count in a slot, the hash it comes from and the term's level.

    With r and c drawn from Gamma(2, 1) and b from the unit interval, a term's
    level is floor(log(weight) / r + b) and the logarithm of its draw
    log(c) - r * (level - b + 1).
    """
    number = np.array([slot], np.uint64)
    first, second = hash_int(number, hashes), _join(spread, hash_int(number))
    r = -np.log(_unit(first) * _unit(first >> np.uint64(33)))
    log_c = np.log(-np.log(_unit(second) * _unit(second >> np.uint64(33))))
    b = _unit((first ^ second) >> np.uint64(17))
    level = np.floor(log_counts / r + b)
    return ((log_c - r * (level - b + 1) + 192) * 2.0**23).astype(np.int64), first, level


def sample_terms(words: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """Samples (text, slot) of texts given by the hashes of their words and each text's first word; no text is empty."""
    codes, terms = pd.factorize(words)
    held, counts = np.unique(np.repeat(np.arange(len(first) - 1) * len(terms), np.diff(first)) + codes, return_counts=True)
    text, term = np.divmod(held, len(terms))
    starts = np.searchsorted(text, np.arange(len(first) - 1))
    lengths = np.diff(starts, append=len(text))
    # Most texts share their terms and counts, so each of these is drawn once.
    which, weighted = pd.factorize(term * (int(counts.max()) + 1) + counts)
    term, count = np.divmod(weighted, int(counts.max()) + 1)
    spread, logs, samples = _spread(terms[term].view(np.uint64)), np.log(count), np.empty((len(starts), slots), np.int64)
    hashes, blocks = _join(spread, _SEED), [slice(i, i + BLOCK_TERMS) for i in range(0, len(term), BLOCK_TERMS)]
    for slot in range(slots):
        drawn, first_hash, level = (np.concatenate(x) for x in zip(*(draw(hashes[k], spread[k], logs[k], slot) for k in blocks), strict=True))
        offered = drawn[which]
        least = np.flatnonzero(offered == np.repeat(np.minimum.reduceat(offered, starts), lengths))
        chosen = which[least]
        marks = hash_long(level[chosen].astype(np.int64).view(np.uint64), hash_long(first_hash[chosen])) & np.uint64(0xFFFFFFFF)
        samples[:, slot] = np.minimum.reduceat(marks, np.searchsorted(least, starts))
    return samples


def _sample(texts: list[str], slots: int) -> Callable:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, row = np.cumsum(sum(batch[c].value_lengths().to_numpy() for c in texts), dtype=np.int64), 0
            while row < len(batch):
                end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + BLOCK_WORDS, "right")))
                part, n = batch.slice(row, end - row), end - row
                lengths = np.concatenate([part[c].value_lengths().to_numpy() for c in texts])
                words = np.concatenate([part[c].flatten().to_numpy() for c in texts])
                found = sample_terms(words, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), slots)
                offsets = pa.array(np.arange(n + 1, dtype=np.int32) * slots)
                samples = [pa.ListArray.from_arrays(offsets, pa.array(found[v * n:(v + 1) * n].ravel())) for v in range(len(texts))]
                kept = [name for name in part.schema.names if name not in texts]
                yield pa.RecordBatch.from_arrays([*(part[k] for k in kept), *samples], names=[*kept, *(f"samples_{c}" for c in texts)])
                row = end
    return sample


def fingerprint_documents(documents: DataFrame, keys: list[str], texts: list[str], slots: int = SLOTS, keep: list[str] | None = None) -> DataFrame:
    """``keys`` and, for each of the text columns, ``samples_<column>``: an array of ``slots`` numbers.

    Everything is grouped by ``keys``: rows that are already partitioned by one
    of them are not shuffled again. With ``keep``, the array ``rows`` holds
    those columns of every row of the group. The sample of a slot is the (term, level)
    of the smallest draw, kept as the hash below it.
    """
    bound_batches(documents.sparkSession)

    def words(text: str) -> Column:
        clean = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITE_SPACE))
        return F.transform(F.split(clean, r"\s+"), lambda word: F.xxhash64(word))

    hashed = documents.select(*keys, *(keep or []), *(words(c).alias(c) for c in texts))
    kept = [F.collect_list(F.struct(*keep)).alias("rows")] if keep else []
    whole = hashed.groupBy(*keys).agg(*kept, *(F.flatten(F.collect_list(c)).alias(c) for c in texts))
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in whole.drop(*texts).schema.fields]
    return whole.mapInArrow(_sample(texts, slots), ", ".join([*columns, *(f"`samples_{c}` array<bigint>" for c in texts)]))


def as_text(samples: str) -> Column:
    """A fingerprint as hexadecimal text, eight digits a slot."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Share of slots in which two fingerprints agree, an estimate of the texts' similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)
