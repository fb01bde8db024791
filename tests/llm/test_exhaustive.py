"""Decontamination against a search of all windows, and language models against plain Kneser-Ney.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from snapmart.llm import decontaminate, language
from tests.llm.test_corpus_operators import ODD, empty, frame, prose


def _shingles(words: list[str], size: int) -> Counter:
    return Counter(tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1)))


def test_contamination_equals_a_search_of_all_windows(spark):
    rng = random.Random(3)
    items = [prose(rng, n) for n in (1, 2, 3, 4, 5, 6, 9, 12, 20, 40, 40)] + ["red green blue", "", None, "Red, green: BLUE!"]
    texts = list(ODD)
    for item in filter(None, items):
        for changed in (0, 1, 2, 4):
            words = item.split()
            for _ in range(changed if len(words) > 4 else 0):
                words[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(" ".join([prose(rng, rng.randint(0, 30)), *words, prose(rng, rng.randint(0, 30))]))
    texts += texts[-2:] + [prose(rng, 50) for _ in range(10)]
    wanted = {}
    for i, item in enumerate(items):
        words = tuple(re.findall(r"[^\W_]+", (item or "").lower()))
        if words and words not in wanted:
            wanted[words] = i
    expected = set()
    for doc, text in enumerate(texts):
        said = re.findall(r"[^\W_]+", (text or "").lower())[:500]
        for words, i in wanted.items():
            size, own = min(5, len(words)), _shingles(list(words), min(5, len(words)))
            for at in range(max(len(said) - len(words), 0) + 1 if said else 0):
                held = _shingles(said[at:at + len(words)], size)
                if sum((own & held).values()) >= 0.8 * sum((own | held).values()):
                    expected.add((doc, i))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_contamination(frame(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert decontaminate.find_contamination(frame(spark, texts), benchmark.limit(0)).count() == 0
    assert decontaminate.find_contamination(empty(spark), benchmark).count() == 0


def _plain_model(texts: list[str]):
    """Log-probability of a character after three others, by interpolated Kneser-Ney over dictionaries."""
    counts = Counter()
    for text in texts:
        padded = "   " + re.sub(r"[^a-z]+", " ", f"{text} ")
        counts.update(padded[i:i + 4] for i in range(len(padded) - 3))
    levels = {4: counts}
    for k in (3, 2, 1):
        levels[k] = Counter(gram[1:] for gram in levels[k + 1])
    totals, follow = defaultdict(int), Counter()
    for own in levels.values():
        for gram, n in own.items():
            totals[len(gram), gram[:-1]] += n
            follow[len(gram), gram[:-1]] += 1

    def chance(gram: str) -> float:
        if not gram:
            return 1e-4
        at = len(gram), gram[:-1]
        if not totals[at]:
            return chance(gram[1:])
        return max(levels[len(gram)][gram] - language.DISCOUNT, 0) / totals[at] + language.DISCOUNT * follow[at] / totals[at] * chance(gram[1:])

    return lambda gram: math.log(chance(gram))


def test_models_keep_every_gram_and_equal_plain_kneser_ney(spark):
    rng = random.Random(8)
    texts = [prose(rng, 400) for _ in range(40)] + ["q xylophone, zzz"]
    model = language.fit_languages(frame(spark, texts, "xx"))["xx"]
    plain = _plain_model(texts)
    grams = ["xylo", "zzz ", " qqq", "kalo", "okal", "bbbb", "lo k", "   k", "one "]
    packed = np.array([sum(ord(c) << (16 * (3 - i)) for i, c in enumerate(g)) for g in grams], np.uint64)
    assert model.score(packed) == pytest.approx([plain(g) for g in grams])


def test_a_letter_packed_like_a_blank_is_a_letter():
    (_, grams, _), = language.gram_blocks(pa.array([chr(0x20022)]))
    assert (grams & np.uint64(0xFFFF) != language.BLANK).any()
