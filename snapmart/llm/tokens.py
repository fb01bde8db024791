"""Token files: documents as token ids in Parquet list columns.

``write_tokens`` encodes whole texts and writes one row per document in
ascending id order. Token ids are dictionary encoded (a vocabulary of up to
65,536 ids packs into two bytes or less before compression), document ids and
offsets are delta encoded, row groups have a set size, and pages carry an
index, so a reader of a few documents or of the metadata alone touches only
their pages. ``read_tokens`` reads the files back with every document's place
in the whole id stream.

Rules: a NULL text counts as empty and gives the end id alone; repeated
documents are kept; rows with equal ids are ordered by text; a NULL id comes
first; an empty table gives an empty file set. Extra columns are not written.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.llm.blocks import bound_batches, release_memory, text_blocks

END_ID = 1
#: Words of a worker's cache of encoded words, about 50 MB.
CACHED_WORDS = 300_000
#: Words encoded in one call of the tokenizer.
WORDS_PER_CALL = 64

FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",   # delta encoding of integers
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}

TOKEN_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"


class WordEncoder:
    """Encodes texts word by word through a tokenizer file, remembering each word's ids.

    Only for tokenizers that fold case, drop white space, split letters from
    signs and close words with ``</w>``: a text's ids are then the ids of its
    white-space-separated words in order. Texts for which that does not hold,
    ``unsplittable``, are encoded whole and not remembered.
    """

    def __init__(self, tokenizer_file: str, separator: str = "<|endoftext|>"):
        from tokenizers import Tokenizer

        # Threads of its own would each keep memory and share the cores with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.separator = separator
        self.separator_id = self.tokenizer.token_to_id(separator)
        # Arrow splits at U+001C to U+001F, which have ids of their own; lower case would turn other text into special tokens.
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unsplittable = "(?i)" + "|".join([r"[\x1c-\x1f]", *special])
        self.closes_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes_word[[i for w, i in self.tokenizer.get_vocab().items() if w.endswith("</w>")]] = True
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.starts = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]

    def forget_all_but(self, words: list[str]) -> None:
        """Drop the cache but for the given words, which are the likeliest to come again."""
        kept = [w for w in words if w in self.places]
        ids, ends = self._ids_of(np.fromiter((self.places[w] for w in kept), np.int64, len(kept)))
        self.clear()
        self._add(kept, [ids], np.diff(ends))
        self.ids, self.starts = [np.concatenate(self.ids)], [np.concatenate(self.starts)]

    def learn(self, words: list[str]) -> None:
        """Encode new words, many in one call.

        A word of letters alone is one unit to the tokenizer, so its ids end
        at the first id that closes a word. A word of letters followed by
        ASCII signs has the ids of its two parts. Others are kept apart by a
        special token, and so are words whose lower case has more than letters,
        such as those with a Turkish capital İ: its dot becomes a sign.
        """
        letters, joined, rest = {w: None for w in words if w.lower().isalpha()}, [], []
        signs: dict[str, None] = {}
        for w in words:
            if w not in letters:
                stem = w.rstrip(string.punctuation)
                if stem.lower().isalpha() and self.separator not in w:
                    joined.append((w, stem, w[len(stem):]))
                    if stem not in self.places:
                        letters[stem] = None
                    if w[len(stem):] not in self.places:
                        signs[w[len(stem):]] = None
                else:
                    rest.append(w)
        self._add_encoded(list(letters), " ", self.closes_word)
        self._add_encoded(list(dict.fromkeys([*signs, *rest])), f" {self.separator} ", None)
        self.ids, self.starts = [np.concatenate(self.ids)], [np.concatenate(self.starts)]
        parts = np.fromiter(map(self.places.__getitem__, chain.from_iterable(pair[1:] for pair in joined)), np.int64, 2 * len(joined))
        ids, ends = self._ids_of(parts)
        self._add([w for w, _, _ in joined], [ids], np.diff(ends[::2]))

    def _add_encoded(self, words: list[str], between: str, closes: np.ndarray | None) -> None:
        groups = [words[i:i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
        encoded = self.tokenizer.encode_batch_fast([between.join(g) + between for g in groups], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.int32)
        if closes is not None:
            ends = np.flatnonzero(closes[ids])
            if len(ends) == len(words):
                self._add(words, [ids], np.diff(ends, prepend=-1))
                return
        elif np.count_nonzero(ids == self.separator_id) == len(words):
            ends = np.flatnonzero(ids == self.separator_id)
            self._add(words, [ids[ids != self.separator_id]], np.diff(ends, prepend=-1) - 1)
            return
        single = [np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, np.int32) for w in words]
        self._add(words, single, np.array([len(x) for x in single], np.int64))

    def _add(self, words: list[str], ids: list[np.ndarray], lengths: np.ndarray) -> None:
        if not words:
            return
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words)), strict=True))
        self.ids += ids
        self.starts.append(self.starts[-1][-1] + np.cumsum(lengths))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, each closed by ``end_id``, and the texts' offsets."""
        texts = pc.fill_null(texts, "")
        unsplittable = pc.match_substring_regex(texts, self.unsplittable)
        split = pc.utf8_split_whitespace(pc.ascii_lower(pc.if_else(unsplittable, "", texts)))
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.places) + len(words) > CACHED_WORDS:
            self.forget_all_but(words)
        place = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        if len(missing := np.flatnonzero(place < 0)):
            new = [words[i] for i in missing.tolist()]
            self.learn(new)
            self.ids, self.starts = [np.concatenate(self.ids)], [np.concatenate(self.starts)]
            place[missing] = np.fromiter(map(self.places.__getitem__, new), np.int64, len(new))
        ids, ends = self._ids_of(place[coded.indices.to_numpy()])
        ends = ends[np.cumsum(per_text)]
        if len(rows := np.flatnonzero(unsplittable.to_numpy(zero_copy_only=False))):
            whole = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts.take(pa.array(rows)).to_pylist(), add_special_tokens=False)]
            lengths = np.zeros(len(ends), np.int64)
            lengths[rows] = [len(x) for x in whole]
            ids = np.insert(ids, np.repeat(ends, lengths), np.concatenate(whole))
            ends = ends + np.cumsum(lengths)
        return np.insert(ids, ends, end_id), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])

    def _ids_of(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of known words, given by their places, laid end to end, and the words' offsets."""
        ids, starts = self.ids[0], self.starts[0]
        lengths = starts[place + 1] - starts[place]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        return ids[np.arange(offsets[-1]) + np.repeat(starts[place] - offsets[:-1], lengths)], offsets


_encoders: dict[str, WordEncoder] = {}


def _encode_partition(tokenizer_file: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, WordEncoder(tokenizer_file))
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in text_blocks(batch["text"], 2 << 20):
                rows = batch.slice(block.first_row, len(block))
                ids, offsets = encoder.encode(rows["text"], end_id)
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"], pa.array(np.full(len(rows), part, np.int32)), pa.array(seen + offsets[:-1]),
                    pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32())),
                ], names=["doc_id", "part", "part_start", "n_tokens", "tokens"])
                seen += int(offsets[-1])
        release_memory()
    return encode


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                 row_group_bytes: int = 32 << 20) -> None:
    """Encode every whole text of ``documents`` (doc_id, text) and write the token files under ``path``.

    Texts are dealt to tasks by ranges of ids, so file order is id order; each
    row keeps its offset within its file, and ``<path>/parts`` the offset of
    each file. For the tokenizers that suit, see ``WordEncoder``.
    """
    bound_batches(documents.sparkSession)
    spark = documents.sparkSession
    (documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_encode_partition(tokenizer_file, end_id), TOKEN_SCHEMA)
     .write.options(**FILE_OPTIONS, **{"parquet.block.size": str(row_group_bytes)}).parquet(f"{path}/tokens"))
    totals = spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per file
    totals.select("part", F.coalesce(before, F.lit(0)).alias("first")).coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str, columns: tuple[str, ...] = ("n_tokens", "tokens")) -> DataFrame:
    """Rows of written token files: doc_id, ``start`` (ids of all documents before it) and ``columns``.

    Name only the columns needed: without ``tokens`` no token page is read. A
    filter on ``doc_id`` skips files, row groups and pages.
    """
    rows = spark.read.parquet(f"{path}/tokens").select("doc_id", "part", "part_start", *columns)
    return rows.join(spark.read.parquet(f"{path}/parts"), "part").select(
        "doc_id", (F.col("first") + F.col("part_start")).alias("start"), *columns)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["tokens"]
        ids, offsets = tokens.values.to_numpy(zero_copy_only=False).astype("<u4"), tokens.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the crc32 of each row's ids as little-endian 32-bit integers."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
