"""Vectorised word hashing over the raw bytes of Arrow text columns.

Operators that score or compare words in Python tasks share these helpers.
A batch is cut into blocks of whole texts of a few megabytes, so memory stays
bounded by the longest single text, and every step is a NumPy operation over
the block's bytes, never a loop over words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 2 << 20
#: Rows that Spark hands to a Python task at a time, where the session leaves Spark's default of 10,000.
BATCH_ROWS = "1000"

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(b for b in range(0x80) if not chr(b).isalnum())

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 & ~7 | 5)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)


def bound_batches(spark: SparkSession) -> None:
    """Have texts reach Python tasks in small batches, unless the session sets its own size."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, BATCH_ROWS)


def release_memory() -> None:
    """Hand the memory that finished arrays left behind back to the system, where the C library can.

    Python workers wait for their next task with all they once held, and
    count towards their executor's memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


@dataclass
class TextBlock:
    """Whole texts laid end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow string column into blocks of whole texts; NULL counts as empty."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield TextBlock(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(block: TextBlock, separators: bytes = WHITE_SPACE, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word of a block: its 64-bit hash, its first byte, and per text the first word.

    With ``stems``, the hashes have a further row for each length given: those
    of the words' first so many bytes, different from the hash of any word.

    A word is a longest run of bytes outside ``separators``; A-Z count as a-z.
    The third array has one entry more than there are texts. Hashes depend on
    the word alone, so they agree between tasks and runs.
    """
    global _powers
    is_word = np.ones(256, bool)
    is_word[np.frombuffer(separators, np.uint8)] = False
    codes = _BYTE_CODES.copy()
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[~is_word] = 0
    inside = is_word[block.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = block.offsets[:-1][np.diff(block.offsets) > 0]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty((1 + len(stems), 0) if stems else 0, np.uint64), starts, np.zeros(len(block) + 1, np.int64)
    lengths = np.diff(starts, append=len(block.data))
    place = np.arange(starts[0], len(block.data)) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    powers = _powers
    if longest > len(powers):
        powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(longest, _MULTIPLIER)]), dtype=np.uint64)
        if longest <= BLOCK_BYTES:
            _powers = powers
    values = codes[block.data[starts[0]:]] * powers[place]
    hashes = mix(np.add.reduceat(values, starts - starts[0]))
    if stems:
        heads = [mix(np.add.reduceat(np.where(place < k, values, 0), starts - starts[0]) + np.uint64(k)) for k in stems]
        hashes = np.stack([hashes, *heads])
    return hashes, starts, np.searchsorted(starts, block.offsets)


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within one text, and per text the first of them.

    A text with fewer words gives one shingle of them all; one without words gives none.
    """
    counts = np.diff(first_word)
    combined = words.copy()
    for k in range(1, min(size, len(words))):
        n = len(words) - k
        combined[:n] = mix(combined[:n] * np.uint64(3)) + words[k:]
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(per_text)])
    take = np.arange(first[-1]) - np.repeat(first[:-1], per_text) + np.repeat(first_word[:-1], per_text)
    out = mix(combined[take])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.array([counts[i]], np.uint64)
        for k in range(first_word[i], first_word[i + 1]):
            value = mix(value * np.uint64(3) + words[k:k + 1])
        out[first[i]] = value[0]
    return out, first
