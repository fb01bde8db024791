"""Alignment of the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into tokens that cover its bytes. Where a token of
each ends at the same byte, the two are linked and the text is cut: between
two cuts lies a group of tokens that say the same in both vocabularies. How
often an id pair is linked in the whole corpus tells which ids stand for each
other, for instance to carry embeddings over to a new vocabulary.

Rules: texts that are NULL or empty, and texts whose bytes the tokens of
either side don't give back, have no tokens: zeros and empty lists. Repeated
documents count each time; a NULL id is kept; an empty table gives an empty
result; further columns are ignored. Memory is bounded by the longest text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.blocks import bound_batches, text_blocks

#: Bytes of a text that one pair of pointers walks; longer texts get several pairs.
SPAN = 1024

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, linked_a array<int>, linked_b array<int>"


class Vocabulary:
    """The bytes of every token of a tokenizer file, and an encoder of texts.

    A ``.json`` file is a byte-level tokenizer that encodes " " + text; a ``.model`` file is
    a piece tokenizer that adds the blank itself. Special tokens inside texts
    are plain text to both.
    """

    def __init__(self, path: str):
        if path.endswith(".json"):
            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            model = Tokenizer.from_file(path)
            model.encode_special_tokens = True
            plain = bytes([*range(33, 127), *range(161, 173), *range(174, 256)])
            # Bytes without a sign of their own are written as the characters from 256 on.
            signs = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
            self.pieces = [b""] * model.get_vocab_size()
            for token, i in model.get_vocab().items():
                self.pieces[i] = bytes(signs[c] for c in token) if all(c in signs for c in token) else token.encode()
            self.encode = lambda texts: [e.ids for e in model.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        else:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            self.pieces = [piece.replace("▁", " ").encode() for piece in model.id_to_piece(list(range(model.get_piece_size())))]
            for i, piece in enumerate(self.pieces):
                if re.fullmatch(rb"<0x[0-9A-F]{2}>", piece) and model.is_byte(i):
                    self.pieces[i] = bytes([int(piece[3:5], 16)])
            self.encode = lambda texts: model.encode(texts, num_threads=1)
        self.lengths = np.array([len(p) for p in self.pieces], np.int64)
        self.table = pa.array(self.pieces, pa.large_binary())


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary per file and worker."""
    return Vocabulary(path)


def merge_ends(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of A and of B end at a byte where one of the other side ends too.

    ``ends_*`` ascend over all texts laid end to end. Every range of bytes
    that begins at ``starts`` has a pointer into A and one into B; each step
    moves all of them at once, the one that is behind or, where both tokens end
    together, both. Finished ranges drop out.
    """
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    a, b = np.searchsorted(ends_a, starts, "right"), np.searchsorted(ends_b, starts, "right")
    stop_a, stop_b = np.append(a[1:], len(ends_a)), np.append(b[1:], len(ends_b))
    while True:
        live = (a < stop_a) & (b < stop_b)
        if not live.all():
            a, b, stop_a, stop_b = a[live], b[live], stop_a[live], stop_b[live]
        if not len(a):
            return cut_a, cut_b
        end_a, end_b = ends_a[a], ends_b[b]
        met = end_a == end_b
        cut_a[a[met]] = True
        cut_b[b[met]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)


@lru_cache(maxsize=1)
def _written(size: int) -> pa.Array:
    """Every id below ``size`` in decimal digits, followed by each of the three signs."""
    return pa.array([b"%d%c" % (i, sign) for i in range(size) for sign in b",|;"], pa.large_binary())


def _joined(table: pa.Array, places: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The entries of ``table`` at ``places``, joined for each text; ``counts`` says how many are whose."""
    if not len(places):
        return [b""] * len(counts)
    _, offsets, data = table.take(pa.array(places)).buffers()
    data, bounds = data.to_pybytes(), np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(counts))].tolist()
    return [data[s:e] for s, e in zip(bounds, bounds[1:])]


def _align_texts(texts: list[str | None], a: Vocabulary, b: Vocabulary) -> dict:
    """Columns of ``ALIGNED`` but for the ids, for texts that are held together."""
    filled = [i for i, t in enumerate(texts) if t]
    sent = [b" " + texts[i].encode() for i in filled]
    flat, n_tokens, whole = [], [], np.ones(len(filled), bool)
    for v in (a, b):
        ids = v.encode([texts[i] for i in filled])
        flat.append(np.fromiter(chain.from_iterable(ids), np.int32))
        n_tokens.append(np.fromiter(map(len, ids), np.int64, len(ids)))
        whole &= np.fromiter(map(bytes.__eq__, _joined(v.table, flat[-1], n_tokens[-1]), sent), bool, len(sent))
    counts = np.zeros((3, len(texts)), np.int64)  # tokens of A, of B, groups
    told = np.array(filled, np.int64)[whole]
    for side, n in enumerate(n_tokens):
        counts[side, told] = n[whole]
        flat[side] = flat[side][np.repeat(whole, n)]
    ends = [np.cumsum(v.lengths[own]) for v, own in zip((a, b), flat, strict=True)]
    size = np.fromiter(map(len, sent), np.int64, len(sent))[whole]
    first = np.cumsum(size) - size
    spans = -(-size // SPAN)
    starts = np.repeat(first, spans) + SPAN * (np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans))
    cut = merge_ends(*ends, starts)
    # A group is written as its A ids, then its B ids; every token's place follows from the groups before it.
    last = [np.append(0, np.flatnonzero(c) + 1) for c in cut]
    group = [np.cumsum(c) - c for c in cut]
    place = [np.arange(len(flat[0])) + last[1][group[0]], np.arange(len(flat[1])) + last[0][group[1] + 1]]
    signs = np.empty(len(flat[0]) + len(flat[1]), np.int64)
    for own, c, p, sign in zip(flat, cut, place, (1, 2), strict=True):
        signs[p] = own.astype(np.int64) * 3 + sign * c
    counts[2, told] = np.diff(np.searchsorted(np.flatnonzero(cut[0]), np.append(0, np.cumsum(counts[0, told]))))
    written = _joined(_written(max(len(a.pieces), len(b.pieces))), signs, counts[0] + counts[1])
    digests = [hashlib.sha256(w[:-1]).hexdigest() if w else "" for w in written]
    offsets = np.append(0, np.cumsum(counts[2])).astype(np.int32)
    links = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(own[c])) for own, c in zip(flat, cut, strict=True)]
    return {"n_a": counts[0], "n_b": counts[1], "n_groups": counts[2], "groups_sha256": digests, "linked_a": links[0], "linked_b": links[1]}


def align_tokens(documents: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Tokens, groups and links of every document between two tokenizer files.

    ``linked_a`` and ``linked_b`` hold the ids of the linked tokens in order:
    the last tokens of each group. ``groups_sha256`` is the digest of all
    groups, written as ``a1,a2|b1;a3|b2,b3``; '' without tokens.
    """
    bound_batches(documents.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = vocabulary(file_a), vocabulary(file_b)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                rows = batch.slice(block.first_row, len(block))
                yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], **_align_texts(rows["text"].to_pylist(), a, b)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def _pair_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs of a batch as one number each, and where each document's begin."""
    a, b = (batch[name] for name in ("linked_a", "linked_b"))
    offsets = np.asarray(a.offsets, np.int64)
    return np.asarray(a.flatten(), np.int64) << 32 | np.asarray(b.flatten(), np.int64), offsets - offsets[0]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids: a_id, b_id, links.

    Of two tokens that end together, one's bytes are the end of the other's.
    So the number of pairs is bounded by the summed token lengths of the two
    vocabularies, however large the corpus, and a task can hold them all.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            found, n = np.unique(_pair_keys(batch)[0], return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, found]), return_inverse=True)
            totals = np.bincount(place, np.concatenate([totals, n]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"a_id": (pairs >> 32).astype(np.int32), "b_id": pairs.astype(np.int32), "links": totals})

    return aligned.select("linked_a", "linked_b").mapInArrow(count, "a_id int, b_id int, links long").groupBy("a_id", "b_id").agg(
        F.sum("links").alias("links"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """How usual the links of each document are, by the corpus-wide ``counts`` of their pairs.

    Adds ``n_links``, ``n_best`` (links whose pair is the most frequent one of
    its B id, ties included) and ``count_sum``, and leaves the lists out. The
    counts go to all tasks; ``link_counts`` says why they are few.
    """
    table = counts.orderBy("a_id", "b_id").toArrow()
    a, b, links = (table[name].to_numpy() for name in ("a_id", "b_id", "links"))
    best = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(best, b, links)
    known = aligned.sparkSession.sparkContext.broadcast((a.astype(np.int64) << 32 | b, links, links == best[b]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, usual = known.value
        for batch in batches:
            keys, offsets = _pair_keys(batch)
            place = np.searchsorted(pairs, keys)
            sums = [np.append(0, np.cumsum(values[place], dtype=np.int64))[offsets] for values in (usual, links)]
            yield pa.RecordBatch.from_pydict({
                **{name: batch[name] for name in ("doc_id", "n_a", "n_b", "n_groups")},
                "n_links": np.diff(offsets), "n_best": np.diff(sums[0]), "count_sum": np.diff(sums[1]), "groups_sha256": batch["groups_sha256"]})

    return aligned.mapInArrow(rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
