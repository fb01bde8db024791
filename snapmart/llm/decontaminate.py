"""Benchmark decontamination by fingerprints of item-sized windows.

A document is contaminated where a window as long as a benchmark item holds
nearly the item's text. Windows and items get 64-bit SimHash fingerprints of
their five-word shingles. Fingerprints are cut into one block more than the
allowed distance in bits, so any two within that distance agree in a block and
meet in a join on (length, block, bits); the pairs met are verified by the
exact weighted similarity of their shingles.

Work narrows without loss. A text similar enough to an item holds at least one
of any fifth of the item's shingles (and one more), hence the longest word of
one of them; texts without such a word are left at one look at their words,
and the others unless they share a shingle with an item. Both are decided while
a text is read, by bit sets of a fixed size, so texts are never shuffled to
learn it. Only windows that share a shingle with an item are fingerprinted: the
rest have similarity 0 to all items.

Rules: NULL or empty texts hold nothing; an item with fewer words than a
shingle is one shingle of them all and is found wherever a text has these words
in a row; items with the same words count once, under the smallest id; repeated
documents are each reported; an empty benchmark leaves every document clean;
extra columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.sinks.work import new_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Greatest distance of fingerprints that are compared. At a similarity of 0.8 the expected distance is 10 with a deviation of 3.
RADIUS = 20
BITS = 64
#: Size of a bit set that tells which words or shingles the benchmark has: 1 MB, whatever the benchmark's size.
SET_BITS = 1 << 23


def split_words(text: Column) -> Column:
    """Words of a text: runs of letters and digits in lower case (an empty one may stand at either end)."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def shingles(words: str, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of the runs of ``size`` words in a column of words; all words as one where there are fewer."""
    count = F.size(words)
    return F.when(count == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(count - size + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, size))))


def simhash(shingle: str) -> Column:
    """Aggregate giving the SimHash of a group's shingles: every bit as most of them have it."""
    value = F.lit(0).cast("bigint")
    for b in range(BITS):
        votes = F.sum(F.shiftright(shingle, b).bitwiseAND(F.lit(1)) * 2 - 1)
        value = value.bitwiseOR(F.shiftleft((votes > 0).cast("bigint"), b))
    return value


def blocks(fingerprint: str, radius: int = RADIUS) -> Column:
    """The fingerprint's ``radius`` + 1 blocks as (block number, bits)."""
    edges = [BITS * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
                     for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))))


def anchor_words(items: DataFrame, similarity: float) -> DataFrame:
    """Words of which every text similar to an item holds one: the longest word of enough of its shingles."""
    count = F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1))
    longest = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_max(
        F.transform(F.slice("words", i, SHINGLE_WORDS), lambda w: F.struct(F.char_length(w).alias("length"), w.alias("word")))))
    enough = F.floor(count * (1 - similarity) + 1e-9).cast("int") + 1
    return items.select(F.explode(F.slice(F.sort_array(longest, asc=False), F.lit(1), enough)).alias("a")).select("a.word").distinct()


def _bit_places(value: Column) -> list[Column]:
    """The two bits that stand for a 64-bit hash."""
    return [F.pmod(v, F.lit(SET_BITS)).cast("int") for v in (value, F.shiftright(value, 32))]


def bit_set(hashes: DataFrame) -> Column:
    """One array of ``SET_BITS`` bits with those of all values in the only column of ``hashes`` set."""
    place, bit = F.col("place"), F.lit(1).cast("bigint")
    taken = hashes.toDF("hash").select(F.explode(F.array(*_bit_places(F.col("hash")))).alias("place")).groupBy(
        F.shiftright(place, 6).cast("bigint").alias("id")).agg(F.bit_or(F.call_function("shiftleft", bit, place % 64)).alias("bits"))
    every = hashes.sparkSession.range(SET_BITS // 64).join(taken, "id", "left").select("id", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda w: w["bits"])).scalar()


def may_hold(bits: str, value: Column) -> Column:
    """Whether the bit set in column ``bits`` has a hash; very rarely also true for one it does not have."""
    first, second = (F.call_function("getbit", F.get(F.col(bits), F.shiftright(p, 6)), p % 64) == 1 for p in _bit_places(value))
    return first & second


def find_contamination(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Every benchmark item (item_id, text) that a document (doc_id, text) holds.

    Returns doc_id, item_id, first_word, n_words and similarity, one row per
    document and item, for the item's most similar window. The texts that may
    hold an item are kept in a table under the shared work folder, so a lost
    executor costs no second pass over the corpus.
    """
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "decontaminate")
    words = F.filter(split_words(F.col("text")), lambda w: w != "")
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0).groupBy("words").agg(F.min("item_id").alias("item_id"))
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    sizes = sorted(r[0] for r in items.select(size).distinct().collect())  # 1 to SHINGLE_WORDS
    by_size = F.coalesce(*(F.when(size == k, shingles("words", k)) for k in sizes or [SHINGLE_WORDS]))
    item_shingles = items.select("item_id", F.size("words").alias("n_words"), size.alias("size"), by_size.alias("shingles"))
    views = F.array(*(F.struct(F.lit(k).alias("size"), shingles("words", k).alias("shingles")) for k in sizes or [SHINGLE_WORDS]))
    (documents.select("doc_id", words.alias("words"))
     .withColumn("anchors", bit_set(anchor_words(items, similarity).select(F.xxhash64("word"))))
     .where(F.exists("words", lambda w: may_hold("anchors", F.xxhash64(w))))
     .select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").alias("doc_words"), F.inline(views))
     .withColumn("known", bit_set(item_shingles.select(F.explode("shingles"))))
     .where(F.exists("shingles", lambda s: may_hold("known", s))).drop("known")
     .write.parquet(f"{work}/texts"))
    texts = spark.read.parquet(f"{work}/texts")

    # Windows: an item's length, placed so that a shared shingle lies where it lies in the item.
    shared = texts.select("row", "doc_words", "size", F.posexplode("shingles").alias("place", "shingle")).join(
        item_shingles.select("n_words", "size", F.posexplode("shingles").alias("at", "shingle")).distinct(), ["size", "shingle"])
    last = F.greatest(F.col("doc_words") - F.col("n_words"), F.lit(0))
    # Few are left of many texts: written, their size is known, and the texts need not be shuffled to meet them.
    shared.select("row", "size", "n_words", F.least(F.greatest(F.col("place") - F.col("at"), F.lit(0)), last).alias("first_word")).distinct().write.parquet(f"{work}/places")
    length = F.greatest(F.col("n_words") - SHINGLE_WORDS + 1, F.lit(1))
    (spark.read.parquet(f"{work}/places").join(texts, ["row", "size"])
     .select("row", "doc_id", "n_words", "first_word", F.slice("shingles", F.col("first_word") + 1, length).alias("held")).write.parquet(f"{work}/windows"))
    windows = spark.read.parquet(f"{work}/windows")

    key = ["row", "n_words", "first_word"]
    prints = windows.select(*key, F.explode("held").alias("shingle")).groupBy(*key).agg(simhash("shingle").alias("print"))
    item_prints = item_shingles.select("item_id", "n_words", F.explode("shingles").alias("shingle")).groupBy("item_id", "n_words").agg(simhash("shingle").alias("item_print"))
    near = prints.select(*key, "print", F.inline(blocks("print", radius))).join(
        item_prints.select("item_id", "n_words", "item_print", F.inline(blocks("item_print", radius))), ["n_words", "block", "bits"])
    near = near.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius).select(*key, "item_id").distinct()

    # Exact similarity: smaller over greater counts, summed over the shingles of both.
    pairs = near.join(windows, key).join(item_shingles.select("item_id", F.col("shingles").alias("wanted")), "item_id")
    both = F.concat(F.transform("held", lambda s: F.struct(s.alias("shingle"), F.lit(1).alias("w"), F.lit(0).alias("i"))),
                    F.transform("wanted", lambda s: F.struct(s.alias("shingle"), F.lit(0).alias("w"), F.lit(1).alias("i"))))
    counted = pairs.select(*key, "doc_id", "item_id", F.inline(both)).groupBy(*key, "doc_id", "item_id", "shingle").agg(F.sum("w").alias("w"), F.sum("i").alias("i"))
    alike = counted.groupBy(*key, "doc_id", "item_id").agg((F.sum(F.least("w", "i")) / F.sum(F.greatest("w", "i"))).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "n_words")).alias("b")
    return alike.where(F.col("similarity") >= similarity).groupBy("row", "doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("b.before")).alias("first_word"), "b.n_words", "b.similarity")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; all columns and clean rows stay."""
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "contaminated")
    find_contamination(documents, benchmark).select("doc_id").distinct().write.parquet(work)
    return documents.join(spark.read.parquet(work), "doc_id", "left_anti").select(*documents.columns)
