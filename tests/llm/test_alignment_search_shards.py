"""Token alignment, ranked search and sharding against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapmart.llm import alignment, search, sharding

DOCS = "doc_id long, text string, lang string"
ODD = [None, "", " \n\t ", "one", "...", "<s></s> <|endoftext|> <unk> <0x41>", "Ünï çödé ß İ 漢字 👍🏽", "a▁b", "two  blanks\tand\x00more\r\n", "long " * 30_000]


def texts(seed=3, n=60):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwyzäß", k=rng.randint(1, 9))) for _ in range(80)]
    prose = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(80)], k=rng.randint(1, 90))) for _ in range(n)]
    return ODD + prose + prose[:7]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(rows)], DOCS).withColumn("shard", F.lit("x")).withColumn("item_id", F.lit(1)).repartition(3)


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_alignment_equals_walking_byte_by_byte(spark, files, tmp_path):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    rows, links, told = texts(), Counter(), {}
    for i, text in enumerate(rows):
        whole = b" " + (text or "").encode()
        pieces = b.encode(text or "")
        tokens = a.encode(" " + (text or ""), add_special_tokens=False).ids
        raw = [bytes([int(p[3:5], 16)]) if b.is_byte(t) else p.replace("▁", " ").encode() for t, p in zip(pieces, b.id_to_piece(pieces), strict=True)]
        if not text or b"".join(raw) != whole:
            told[i] = None
            continue
        assert decoders.ByteLevel().decode(a.encode(" " + text, add_special_tokens=False).tokens).encode() == whole
        ends_b = dict(zip(np.cumsum([len(p) for p in raw]).tolist(), range(len(raw)), strict=True))
        groups, last_a, last_b, done = [], 0, 0, 0
        signs = {c: n for n, c in _byte_signs().items()}
        for k, token in enumerate(tokens):
            done += sum(1 for c in a.id_to_token(token) if c in signs)
            if done in ends_b:
                groups.append((tokens[last_a:k + 1], pieces[last_b:ends_b[done] + 1]))
                last_a, last_b = k + 1, ends_b[done] + 1
        told[i] = (len(tokens), len(pieces), groups)
        links.update((g[0][-1], g[1][-1]) for g in groups)
    assert told[7] is None and told[5] and told[8] and told[9]  # a text with the blank's own sign can't be given back
    best = Counter()
    for (_, right), n in links.items():
        best[right] = max(best[right], n)
    alignment.align_tokens(frame(spark, rows), *files).write.parquet(f"{tmp_path}/aligned")
    aligned = spark.read.parquet(f"{tmp_path}/aligned")
    found = {r.doc_id: tuple(r)[1:] for r in alignment.rate_links(aligned, alignment.link_counts(aligned)).collect()}
    assert len(found) == len(rows)
    for i, want in told.items():
        if want is None:
            assert found[i] == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups = want
        pairs = [(g[0][-1], g[1][-1]) for g in groups]
        line = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert found[i] == (n_a, n_b, len(groups), len(groups), sum(links[p] == best[p[1]] for p in pairs), sum(links[p] for p in pairs),
                            hashlib.sha256(line.encode()).hexdigest()), i


def _byte_signs():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def test_alignment_of_nothing(spark, files):
    aligned = alignment.align_tokens(frame(spark, []), *files)
    assert alignment.rate_links(aligned, alignment.link_counts(aligned)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_ranking(documents, items, k):
    docs = [(i, Counter(terms(t))) for i, t in documents]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    total, held = sum(n for *_, n in docs), Counter(t for _, c, _ in docs for t in c)
    out = []
    for item, text in items.items():
        weight = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1))) for t in set(terms(text))}
        scores = []
        for i, c, n in docs:
            mean = 50 + 50 * n * len(docs) // total
            scores.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * mean)) for t, w in weight.items() if t in c), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("k", "leaf", "at_once", "block"), [(50, 16, 1024, 1000), (3, 2, 10, 4)])
def test_search_equals_scoring_every_document(spark, tmp_path, monkeypatch, k, leaf, at_once, block):
    for name, value in (("LEAF", leaf), ("BRANCH", 2), ("DOCUMENTS_AT_ONCE", at_once), ("ITEM_BLOCK", block)):
        monkeypatch.setattr(search, name, value)
    rows = texts(4, 150)
    items = {n: " ".join(t.split()[:12]).upper() for n, t in enumerate(texts(4, 150)[10:30])} | {90: "", 91: None, 92: "...", 93: "ONE one İ"}
    asked = spark.createDataFrame([*items.items(), (93, "ONE one İ")], "item_id long, text string").withColumn("doc_id", F.lit(0))
    found = search.rank_documents(frame(spark, rows), asked, str(tmp_path / "work"), k)
    assert sorted(map(tuple, found.collect())) == brute_ranking(enumerate(rows), items, k)


def test_search_without_documents_or_items(spark, tmp_path):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search.rank_documents(frame(spark, []), items, str(tmp_path / "a")).count() == 0
    assert search.rank_documents(frame(spark, ODD), items.limit(0), str(tmp_path / "b")).count() == 0
    assert search.rank_documents(frame(spark, ODD), items.withColumn("text", F.lit("?")), str(tmp_path / "c")).count() == 0


def test_shards_are_even_and_places_gapless(spark, tmp_path):
    rows = texts(5, 3000)[:9] + texts(5, 3000)[10:]
    records = sharding.describe_records(frame(spark, rows))
    placed = sharding.assign_shards(records, sharding.update_map(records, f"{tmp_path}/map", 7)).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in placed) == [(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(rows)]
    bytes_held, held = Counter(), {}
    for r in placed:
        bytes_held[r.shard] += r.size
        held.setdefault(r.shard, []).append(r.slot)
    assert set(held) == set(range(7)) and max(bytes_held.values()) < 1.01 * min(bytes_held.values())
    assert all(sorted(slots) == list(range(len(slots))) for slots in held.values())


def test_an_edited_map_moves_few_records(spark, tmp_path):
    records = sharding.describe_records(frame(spark, texts(6, 2000)[10:]))

    def shards(n):
        return {r.doc_id: r.shard for r in sharding.assign_shards(records, sharding.update_map(records, f"{tmp_path}/map", n)).collect()}

    before, same, more, fewer = shards(5), shards(5), shards(6), shards(4)
    assert before == same
    moved = {i for i in before if more[i] != before[i]}
    assert sum(more[i] == 5 for i in moved) > 0.95 * len(moved) and len(moved) < len(before) / 4
    assert set(fewer.values()) == set(range(4)) and sum(fewer[i] == more[i] for i in more if more[i] < 4) > 0.95 * sum(s < 4 for s in more.values())
    sizes = Counter()
    for r in records.collect():
        sizes[fewer[r.doc_id]] += r.size
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_shards_of_odd_rows_and_written_files(spark, tmp_path):
    empty = sharding.describe_records(frame(spark, []))
    assert sharding.assign_shards(empty, sharding.update_map(empty, f"{tmp_path}/none", 3)).count() == 0
    odd = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (1, None, None)], DOCS)
    records = sharding.describe_records(odd)
    slot_map = sharding.update_map(records, f"{tmp_path}/map", 3)
    assert sharding.assign_shards(records, slot_map).count() == 3
    sharding.write_shards(odd, slot_map, f"{tmp_path}/files")
    stored = spark.read.parquet(f"{tmp_path}/files")
    assert stored.select(*odd.columns).exceptAll(odd).isEmpty() and stored.count() == 3
