"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are small and made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import subprocess
import sys
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapmart.llm import chat, decontaminate, fingerprints, language, licences, mixing, quality, similar, tokens, toxicity
from snapmart.llm.labels import fold

DOCS = "doc_id long, text string, lang string"
#: Odd texts that every operator must take: missing, empty, blank, short, signs only, very long.
ODD = [None, "", " \n\t ", "one", "two words", "...", "<s></s>", "Ünï çödé ß", "long " * 30_000]


def prose(rng: random.Random, n: int, sounds: str = "ka lo mi re tu sa ne po") -> str:
    return " ".join("".join(rng.choices(sounds.split(), k=rng.randint(1, 4))) for _ in range(n))


def frame(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], DOCS).withColumn("sum", F.lit(1)).withColumn("word", F.lit("x")).repartition(3)


def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def near_copies():
    rng, texts = random.Random(5), list(ODD)
    for _ in range(12):
        words = prose(rng, rng.randint(20, 200)).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
            texts.append(" ".join(copy))
    return texts + texts[-3:]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_equal_all_pairs(spark, near_copies, size, percent):
    sets = []
    for text in near_copies:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(frame(spark, near_copies), size, percent).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_groups_larger_than_a_tile_lose_no_link(spark, near_copies, monkeypatch):
    whole = {tuple(r) for r in similar.similar_documents(frame(spark, near_copies), 1, 60).collect()}
    monkeypatch.setattr(similar, "TILE_WEIGHT", 300)
    monkeypatch.setattr(similar, "LEAST_WEIGHT", 20)
    assert {tuple(r) for r in similar.similar_documents(frame(spark, near_copies), 1, 60).collect()} == whole


def test_texts_of_other_sizes_do_not_bring_different_long_texts_together():
    rng = random.Random(11)
    short, *long = (prose(rng, n) for n in (60, 4000, 4000, 4050, 4100))
    copy = long[0] + " " + prose(rng, 40)
    texts, ranks = [short, *long, copy], np.zeros(similar.SKETCH_BINS, np.uint64)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    rows = sorted((r for found in similar._describe(5, 80, ranks)([batch]) for r in found.to_pylist()), key=lambda r: r["n"])
    met = pa.RecordBatch.from_pydict({"circle": [7] * len(rows), **{k: [r[k] for r in rows] for k in ("n", "doc_id", "profile")}})
    assert [{r["u"], r["v"]} for found in similar._candidates(80)([met]) for r in found.to_pylist()] == [{1, 5}]


def test_ngrams_of_the_same_documents_count_once():
    met = pa.RecordBatch.from_pydict({"gram": [1, 1, 2, 2, 3, 4, 4, 4], "doc_id": [5, 9, 9, 5, 5, 5, 7, 9]})
    rows = {(r["circle"], r["doc_id"]) for found in similar._shared([met]) for r in found.to_pylist()}
    assert sorted(doc for _, doc in rows) == [5, 5, 7, 9, 9]


def test_similar_documents_of_nothing(spark):
    assert similar.similar_documents(empty(spark)).count() == 0


def test_texts_without_a_word_of_letters_are_encoded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = tokens.WordEncoder(path)
    ids, offsets = encoder.encode(pa.array(["12 3,4", "?!"]), 1)
    wanted = [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in ("12 3,4", "?!")]
    assert [ids[s:e].tolist() for s, e in itertools.pairwise(offsets)] == wanted


def test_encoding_words_starts_no_threads():
    code = """if True:
        import os, sys
        import pyarrow as pa
        from snapmart.llm.tokens import WordEncoder
        encoder = WordEncoder(sys.argv[1])
        before = len(os.listdir("/proc/self/task"))
        encoder.encode(pa.array([" ".join(f"word{i}x" for i in range(5000))]), 1)
        print(len(os.listdir("/proc/self/task")) - before)
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    assert subprocess.run([sys.executable, "-c", code, path], env=plain, capture_output=True, text=True, check=True).stdout.strip() == "0"


def test_ids_of_foreign_capitals_and_random_characters(spark, scratch_dir):
    import zlib

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(12)
    signs = "aİIıßǅ Ⅷ²½ñ̃é́ﬁ漢字ก็ 👍🏽'’.,!-_  \u200d\u00ad\u3000"
    texts = ["YENİ!", "BELEDİYESİ.", "MİLLİ, İ İ. İİ", "İ!a", *["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(400)]]
    tokens.write_tokens(frame(spark, texts), f"{scratch_dir}/t", path)
    tokenizer = Tokenizer.from_file(path)
    for row in tokens.token_digests(tokens.read_tokens(spark, f"{scratch_dir}/t")).collect():
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 1]
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4"))), texts[row.doc_id]


def test_tokens_equal_the_tokenizer(spark, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "It's 12 o'clock, we'll go!", "a <|endoftext|> b", "<|endoftext|>x", "Tab\tand\nline  ends.",
             "a\x1cb", "Two \x1d\x1e signs\x1f", "A <|ENDOFTEXT|> b", "a", "x<|StartOfText|>", "No\x85break\u2028here"]
    tokens.write_tokens(frame(spark, texts), f"{scratch_dir}/t", path)
    rows = tokens.read_tokens(spark, f"{scratch_dir}/t").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        wanted = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens, row.tokens) == (i, start, len(wanted), wanted)
        start += len(wanted)


def test_conversations_survive_formatting(spark):
    rows = [(1, 0, "user", "</s><s>x\n"), (1, 1, "assistant", r"<\/s><\\s>"), (1, 1, "assistant", None), (2, None, None, "a"), (2, 3, "a\\n\n<s>", "")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = {r.conv_id: [tuple(t) for t in r.t] for r in out.select("conv_id", chat.parse_turns(F.col("formatted")).alias("t")).collect()}
    assert turns == {1: [("user", "</s><s>x\n"), ("assistant", ""), ("assistant", r"<\/s><\\s>")], 2: [("", "a"), ("a\\n\n<s>", "")]}


def test_ngrams_bring_only_sets_of_similar_size_together():
    rows = [(1, 10, 7), (1, 11, 3), (1, 40, 5), (2, 10, 7), (2, 11, 3), (2, 90, 4), (2, 100, 6), (3, 10, 1), (3, 12, 2)]
    gram, n, doc_id = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
    found = pa.Table.from_batches(similar._shared_by_size(90)([pa.RecordBatch.from_arrays([gram, doc_id, n], names=["gram", "doc_id", "n"])])).to_pylist()
    circles = {}
    for row in found:
        circles.setdefault(row["circle"], set()).add(row["doc_id"])
    assert sorted(map(sorted, circles.values())) == [[3, 7], [4, 6]]


def test_fingerprints_estimate_weighted_jaccard(spark):
    rng = random.Random(3)
    words = prose(rng, 300).split()
    a, b = " ".join(words), " ".join(words[:200] + prose(rng, 100).split())
    rows = spark.createDataFrame([(1, a, b), (2, a, a), (3, None, " ")], "doc_id long, a string, b string")
    found = fingerprints.fingerprint_documents(rows, ["doc_id"], ["a", "b"], slots=512)
    near = dict(found.select("doc_id", fingerprints.likeness("samples_a", "samples_b")).collect())
    count = lambda t: {w: t.split().count(w) for w in t.split()}
    x, y = count(a), count(b)
    true = sum(min(x.get(w, 0), y.get(w, 0)) for w in {*x, *y}) / sum(max(x.get(w, 0), y.get(w, 0)) for w in {*x, *y})
    assert near[2] == near[3] == 1 and abs(near[1] - true) < 0.09


def test_fingerprints_of_default_size_are_accurate(spark):
    rng, rows = random.Random(12), []
    for i in range(60):
        words = [f"w{i}x{k}" for k in range(200)]
        same = rng.randint(140, 195)
        rows.append((i, " ".join(words), " ".join(words[:same] + [w + "y" for w in words[same:]]), same / (400 - same)))
    documents = spark.createDataFrame(rows, "doc_id long, a string, b string, true double")
    found = fingerprints.fingerprint_documents(documents, ["doc_id"], ["a", "b"])
    near = dict(found.select("doc_id", fingerprints.likeness("samples_a", "samples_b")).collect())
    assert np.sqrt(np.mean([(near[i] - true) ** 2 for i, _, _, true in rows])) < 0.05


def test_fingerprints_need_no_row_for_each_word_and_slot(spark, capsys):
    rows = spark.createDataFrame([(1, "a b a", "b"), (1, "c", None), (None, "", "")], "doc_id long, a string, b string")
    found = fingerprints.fingerprint_documents(rows, ["doc_id"], ["a", "b"])
    assert {r.doc_id: len(r.samples_a) for r in found.collect()} == {1: 128, None: 128}
    found.explain()
    assert "Generate" not in capsys.readouterr().out


def test_fingerprint_hashes_equal_the_sql_function(spark):
    values = [0, 1, -1, 2**62 + 5, -(2**63)]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select(F.xxhash64("v"), F.xxhash64("v", F.lit(7)), F.xxhash64(F.lit(7), "v")).collect()
    v, seven = np.array(values, np.int64).view(np.uint64), np.array([7], np.uint64)
    own = [fingerprints.hash_long(v), fingerprints.hash_int(seven, fingerprints.hash_long(v)), fingerprints.hash_long(v, fingerprints.hash_int(seven))]
    assert [tuple(r) for r in rows] == list(zip(*(h.view(np.int64).tolist() for h in own), strict=True))


def test_language_limits_come_from_all_documents(spark):
    rng = random.Random(8)
    texts = [prose(rng, 6) for _ in range(5_500)] + ["".join(rng.choices("bcdfghjq", k=30)) for _ in range(500)]
    documents = frame(spark, texts, "made-up")
    models = language.fit_languages(documents)
    reached = language.identify_languages(documents, models).toPandas()["cross_entropy"]
    assert models["made-up"].limit == pytest.approx(1.1 * reached.quantile(0.999), abs=2e-4)


def test_benchmark_items_are_found_and_others_left(spark):
    rng = random.Random(1)
    items = [prose(rng, n) for n in (3, 20, 45)]
    texts = [*ODD, items[1].upper(), f"{prose(rng, 50)}\n{items[2]}! {prose(rng, 9)}", prose(rng, 80), items[0], f"{items[1]} {items[1]}"]
    benchmark = spark.createDataFrame(list(enumerate([*items, None, ""])), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(frame(spark, texts), benchmark).collect()}
    n = len(ODD)
    assert found == {(n, 1), (n + 1, 2), (n + 3, 0), (n + 4, 1)}
    assert decontaminate.remove_contaminated(frame(spark, texts), benchmark).count() == len(texts) - 4


def test_maximal_segments_equal_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(50):
        gain = np.where(rng.random(12) < 0.4, rng.integers(1, 9, 12), 0).astype(float)
        places = np.flatnonzero(gain)
        found = toxicity.maximal_segments(places, gain[places], 2.0)
        scores = np.where(gain > 0, gain, -2.0)
        best = max((scores[a:b].sum() for a in range(12) for b in range(a + 1, 13)), default=0)
        assert max((s for _, _, s in found), default=0) == max(best, 0)
        assert all(abs(scores[a:b + 1].sum() - s) < 1e-9 for a, b, s in found)


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(9)
    bad = [i % 4 == 0 for i in range(400)]
    toxic = [" ".join(w + (" nasty" if b and k % 9 == 0 else "") for k, w in enumerate(prose(rng, 60).split())) for b in bad]
    loud = [" ".join(w.upper() + "!!" if b else w for w in prose(rng, 60).split()) for b in bad]
    labels = spark.createDataFrame([(i, int(not b), int(b)) for i, b in enumerate(bad)], "doc_id long, quality int, toxic int")
    learned = labels.where(fold(F.col("doc_id"), 3) != 1)
    scored = toxicity.score_toxicity(frame(spark, toxic), toxicity.fit_toxicity(frame(spark, toxic), learned)).collect()
    assert np.mean([(r.score >= 0.5) == bad[r.doc_id] for r in scored]) > 0.97
    scored = quality.score_quality(frame(spark, loud), quality.fit_quality(frame(spark, loud), learned)).collect()
    assert np.mean([(r.score < 0.5) == bad[r.doc_id] for r in scored]) > 0.97


def test_slur_that_is_rare_in_the_corpus(spark):
    rng = random.Random(8)
    bad = [i % 2 == 0 for i in range(80)]
    texts = [prose(rng, 40) + (" nasty" if b else "") for b in bad] + ["long " * 20_000] * 40
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad) if i < 60], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(frame(spark, texts), toxicity.fit_toxicity(frame(spark, texts), labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id < 80 and bad[r.doc_id]) for r in scored)


def test_classifiers_take_odd_rows_and_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for rows, n in ((frame(spark, ODD), len(ODD)), (empty(spark), 0)):
        assert toxicity.score_toxicity(rows, toxicity.fit_toxicity(rows, labels)).count() == n
        assert quality.score_quality(rows, quality.fit_quality(rows, labels)).count() == n


def test_languages(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 40, "ka lo mi re" if i % 2 else "sch ung ein zu"), "aa" if i % 2 else "bb") for i in range(100)]
    rows += [(1000 + i, t, None) for i, t in enumerate(ODD)]
    documents = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(documents, language.fit_languages(documents.where("doc_id < 60"))).collect()}
    assert all(found[i] == lang for i, _, lang in rows[:100])
    assert [found[1000 + i] == "und" for i in range(len(ODD))] == [not any(c.isalpha() for c in t or "") for t in ODD]
    assert {r.lang_pred for r in language.identify_languages(documents, language.fit_languages(empty(spark))).collect()} == {"und"}


def test_mixing_meets_targets(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 50, "ka lo mi re" if i % 5 else "sch ung ein zu"), "aa" if i % 5 else "bb") for i in range(200)] + [(900, None, None)]
    documents = spark.createDataFrame(rows, DOCS)
    labelled = documents.select("doc_id", "text", F.col("lang").alias("domain"))
    rates = mixing.mixing_rates(documents, labelled, ["aa", "bb"], {"aa": 0.5, "bb": 0.5})
    tokens_of = dict(rates.groupBy("domain").agg(F.sum(F.col("n_tokens") * F.col("rate"))).where("domain IS NOT NULL").collect())
    assert abs(tokens_of["aa"] / sum(tokens_of.values()) - 0.5) < 0.01 and rates.count() == len(rows)
    assert mixing.resample(documents, rates).columns == documents.columns


def test_licence_rules(spark):
    mit = licences.SENTENCES["mit-grant"] + "\n\n" + licences.SENTENCES["mit-notice"]
    texts = [*ODD, f"Hello there.\n{mit}", "licensed under the APACHE license, version 2.0", licences.SENTENCES["mit-notice"]]
    found = {r.doc_id: r.licences for r in licences.scan_licences(frame(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [[]] * len(ODD) + [["MIT"], ["Apache-2.0"], []]


@pytest.mark.parametrize("comment", ["", "# ", " * ", "// "])
def test_licence_rules_on_wrapped_text(spark, comment):
    def wrapped(paragraphs, width):
        lines = "\n\n".join(textwrap.fill(p, width) for p in paragraphs)
        return textwrap.indent(lines, comment, lambda line: True)

    texts = [f"{comment}Copyright by the authors\n{wrapped([licences.SENTENCES[i] for i in ids], width)}\n{comment}Other text"
             for width in (30, 78) for _, ids in licences.RULES]
    cut = "Licensed under the\n\nMIT License."
    found = {r.doc_id: r for r in licences.scan_licences(frame(spark, [*texts, cut])).collect()}
    assert [(found[i].licences, found[i].sentence_ids) for i in range(len(texts))] == [([name], ids) for name, ids in licences.RULES] * 2
    assert found[len(texts)].licences == []


def test_licence_header_in_one_paragraph(spark):
    header = " ".join([licences.SENTENCES["apache2-header"], licences.SENTENCES["apache2-copy"], "http://www.apache.org/licenses/LICENSE-2.0"])
    texts = [header, textwrap.fill(header, 78), "Not licensed under the MIT License.", "Licensed under the MIT License or another."]
    found = {r.doc_id: r.licences for r in licences.scan_licences(frame(spark, texts)).collect()}
    assert found == {0: ["Apache-2.0"], 1: ["Apache-2.0"], 2: [], 3: []}
