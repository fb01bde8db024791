"""N-gram Jaccard join: groups of documents that share nearly all word n-grams.

Documents by n-grams form a sparse 0/1 matrix; the product with its transpose
counts the n-grams each pair shares, and two documents are linked where

    100 * shared >= percent * (n-grams of either)

The product is never taken over all pairs. Bounds that follow from the set
sizes cut it into small blocks without losing a link:

1. Documents with equal sets are one row of the matrix.
2. Two linked documents share one of their first ``n - needed + 1`` n-grams in
   any common order. The order puts frequent n-grams last, so only rare ones
   bring documents together, and only documents with sets of similar size.
3. Documents brought together are compared by a histogram of their n-gram
   hashes, finer the larger a set is: sets that differ too much in it cannot be
   linked. What remains are small candidate groups. N-grams that bring the
   same documents together count once.
4. In each group the product is taken block by block of n-grams, overlaps are
   accumulated and pairs below the bound are dropped. Large groups are dealt
   into tiles by size, and every pair of tiles that can hold a link is a task
   of its own.

Links are passed on as trees, never as all pairs of a group, and joined to
components by rounds of star contractions.

Rules: A-Z count as a-z; a NULL text or one without words has no n-grams and is
linked with nothing; one with fewer than ``size`` words is a single n-gram of
them all; repeated rows are each returned; extra columns are dropped; ids must
be whole numbers and not NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.blocks import bound_batches, mix, release_memory, shingle_hashes, text_blocks, word_hashes
from snapmart.sinks.work import new_work_dir

#: Bins of the frequency sketch that orders the n-grams.
SKETCH_BINS = 1 << 18
#: N-grams of a tile; a document counts as at least LEAST_WEIGHT of them, which bounds a tile's documents to 1,500.
TILE_WEIGHT, LEAST_WEIGHT = 1_500_000, 1_000
#: Documents that one n-gram brings together and that are compared pair by pair; more are passed on as one group.
COMPARED = 2_000
#: N-grams in a block of the matrix product.
BLOCK_COLUMNS = 4_096


def needed_overlap(a, b, percent: int):
    """Least number of shared n-grams at which sets of sizes ``a`` and ``b`` are linked."""
    return -(-percent * (a + b) // (100 + percent))


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for block in text_blocks(texts):
        words, _, first = word_hashes(block)
        yield block.first_row, *shingle_hashes(words, first, size)


def _sketch(size: int) -> Callable:
    """Counts, by bin, of the n-grams that occur more than once in a stretch of text: frequent ones do so everywhere."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH_BINS, np.int64)
        for batch in batches:
            for _, grams, _ in _sets(batch["text"], size):
                codes, unique = pd.factorize(grams)
                seen = np.bincount(codes, minlength=len(unique))
                often = seen > 1
                np.add.at(total, (unique[often] & np.uint64(SKETCH_BINS - 1)).astype(np.int64), seen[often])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bin", "n"])
    return count


SETS = "doc_id long, n long, sum long, blend long, profile binary, prefix array<long>"


def _describe(size: int, percent: int, ranks: np.ndarray) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, grams, first in _sets(batch["text"], size):
                rows, prefixes = [], []
                for a, b in zip(first[:-1], first[1:], strict=True):
                    own = np.unique(grams[a:b])
                    n = len(own)
                    bins = 1 << min(max(n // 4, 32).bit_length(), 13)
                    order = (ranks[(own & np.uint64(SKETCH_BINS - 1)).astype(np.int64)] << np.uint64(56)) | (own >> np.uint64(8))
                    prefixes.append(own[np.argsort(order)[:n - -(-percent * n // 100) + 1 if n else 0]].view(np.int64))
                    profile = np.minimum(np.bincount((own >> np.uint64(40)).astype(np.int64) & (bins - 1), minlength=bins), 255).astype(np.uint8).tobytes()
                    rows.append((n, own.sum(dtype=np.uint64).view(np.int64), np.bitwise_xor.reduce(mix(own), initial=np.uint64(0)).view(np.int64), profile))
                n, total, blend, profile = zip(*rows, strict=True)
                offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, len(rows)), pa.array(n, pa.int64()), pa.array(np.array(total, np.int64)), pa.array(np.array(blend, np.int64)),
                    pa.array(profile, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(prefixes), pa.int64())),
                ], names=["doc_id", "n", "sum", "blend", "profile", "prefix"])
    return describe


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``: a group cut by a batch's end waits for its rest."""
    waiting: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        start, end = np.searchsorted(keys, keys[0], "right"), np.searchsorted(keys, keys[-1], "left")
        table = pa.Table.from_batches([batch])
        if waiting and waiting[0][key][0].as_py() != keys[0]:
            yield pa.concat_tables(waiting)
            waiting = []
        if end == 0:
            waiting.append(table)
            continue
        yield pa.concat_tables([*waiting, table.slice(0, start)])
        if end > start:
            yield table.slice(start, end - start)
        waiting = [table.slice(end)]
    if waiting:
        yield pa.concat_tables(waiting)


def _borders(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (circle, doc_id, root) of the n-grams that more than one document has.

    ``circle`` is a hash of all documents that have the n-gram, so n-grams of
    the same documents give equal rows. ``root`` is the smallest document where
    there are too many to compare, else NULL.
    """
    for table in _whole_groups(batches, "gram"):
        ids, borders = table["doc_id"].to_numpy(), _borders(table["gram"].to_numpy())
        sizes = np.diff(borders)
        circles = np.repeat(np.add.reduceat(mix(ids.view(np.uint64)), borders[:-1]).view(np.int64), sizes)
        roots, sizes = np.repeat(np.minimum.reduceat(ids, borders[:-1]), sizes), np.repeat(sizes, sizes)
        several = sizes > 1
        yield pa.RecordBatch.from_arrays([pa.array(circles[several]), pa.array(ids[several]), pa.array(roots[several], mask=sizes[several] <= COMPARED)],
                                         names=["circle", "doc_id", "root"])


def _shared_by_size(percent: int) -> Callable:
    """As ``_shared``, for the documents of an n-gram that have sets of similar size.

    The documents of an n-gram, ordered by the size ``n`` of their sets, are
    parted wherever the next set is over 100 / percent times as large: none
    before that place can be linked with one after it.
    """
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = 0
        for table in _whole_groups(batches, "gram"):
            gram, n = table["gram"].to_numpy(), table["n"].to_numpy()
            parts = last + 1 + np.cumsum(np.concatenate([[False], (gram[1:] != gram[:-1]) | (percent * n[1:] > 100 * n[:-1])]))
            last = int(parts[-1])
            yield pa.RecordBatch.from_arrays([pa.array(parts), table["doc_id"].combine_chunks()], names=["gram", "doc_id"])
    return lambda batches: _shared(part(batches))


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A tree over each connected group of a symmetric adjacency matrix: members and their group's first row."""
    left, members, roots = np.ones(len(linked), bool), [], []
    for start in range(len(linked)):
        if left[start]:
            group = frontier = np.array([start])
            left[start] = False
            while len(frontier):
                frontier = np.flatnonzero(linked[frontier].any(0) & left)
                left[frontier] = False
                group = np.concatenate([group, frontier])
            members.append(group[1:])
            roots.append(np.full(len(group) - 1, start))
    return np.concatenate(members), np.concatenate(roots)


def _edges(members: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(members, others), pa.int64()), pa.array(np.minimum(members, others), pa.int64())], names=["u", "v"])


def may_link(n: np.ndarray, profiles: list[bytes], percent: int) -> np.ndarray:
    """Which pairs of sets their histograms allow to be linked; sizes ``n`` ascend.

    Each pair is compared as finely as the smaller set's histogram is, whatever
    other sets are there. Sets over 100 / percent times as large are left out.
    """
    near, widths = np.zeros((len(n), len(n)), bool), np.array([len(p) for p in profiles])
    stops = np.searchsorted(n, n * 100 // percent, "right")
    borders = _borders(widths)
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        counts = np.stack([np.frombuffer(p, np.uint8).reshape(-1, widths[a]).sum(0, dtype=np.int16) for p in profiles[a:stops[b - 1]]])
        for i in range(a, b):
            differ = np.abs(counts[i + 1 - a:stops[i] - a] - counts[i - a]).sum(1, dtype=np.int64)
            total = n[i] + n[i + 1:stops[i]]
            near[i, i + 1:stops[i]] = differ <= total - 2 * needed_overlap(total, 0, percent)
    return near | near.T


def _candidates(percent: int) -> Callable:
    """Trees over the documents that share an n-gram and whose histograms allow a link."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "circle"):
            ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
            profiles, borders = table["profile"].to_pylist(), _borders(table["circle"].to_numpy())
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for a, b in zip(borders[:-1], borders[1:], strict=True):
                members, roots = spanning_links(may_link(n[a:b], profiles[a:b], percent))
                found.append((ids[a:b][members], ids[a:b][roots]))
            yield _edges(*(np.concatenate(x) for x in zip(*found, strict=True)))
    return compare


def overlaps(grams: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of n-grams shared by each pair of ``n`` documents: the matrix product, block by block of n-grams."""
    codes, unique = pd.factorize(grams)
    several = np.bincount(codes, minlength=len(unique)) > 1
    column = np.cumsum(several) - 1
    keep = several[codes]
    codes, owner = column[codes[keep]], owner[keep]
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    shared = np.zeros((n, n), np.float32)
    for start in range(0, int(several.sum()), BLOCK_COLUMNS):
        a, b = np.searchsorted(codes, [start, start + BLOCK_COLUMNS])
        block = np.zeros((n, min(BLOCK_COLUMNS, int(codes[b - 1]) - start + 1)), np.float32)
        block[owner[a:b], codes[a:b] - start] = 1
        shared += block @ block.T
    return shared


def _links(size: int, percent: int) -> Callable:
    """Trees over the linked documents of each candidate group or pair of tiles."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "task"):
            ids, borders = table["doc_id"].to_numpy(), _borders(table["task"].to_numpy())
            sets = [np.unique(grams[a:b]) for _, grams, first in _sets(table["text"].combine_chunks(), size) for a, b in zip(first[:-1], first[1:], strict=True)]
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for a, b in zip(borders[:-1], borders[1:], strict=True):
                n = np.array([len(s) for s in sets[a:b]])
                shared = overlaps(np.concatenate(sets[a:b]), np.repeat(np.arange(b - a), n), b - a)
                linked = np.stack([row >= needed_overlap(own + n, 0, percent) for own, row in zip(n, shared, strict=True)])
                members, roots = spanning_links(linked)
                found.append((ids[a:b][members], ids[a:b][roots]))
            yield _edges(*(np.concatenate(x) for x in zip(*found, strict=True)))
            del table, sets
            release_memory()
    return link


def connected_components(edges: DataFrame, path: str) -> DataFrame:
    """(node, component) of every node of ``edges`` (u, v), the component being its smallest node.

    Alternating star contractions: every node's greater neighbours, then its
    smaller ones, are tied to the smallest it knows. Each round is written
    under ``path``; the number of rounds grows with the logarithm of the size.
    """
    spark = edges.sparkSession
    # Written first: a round reads its edges several times, and they may come from a long plan.
    edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().write.parquet(f"{path}/edges")
    state, last = spark.read.parquet(f"{path}/edges"), None
    for turn in range(100):
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
        small.where("u <> v").distinct().write.parquet(f"{path}/{turn}")
        state = spark.read.parquet(f"{path}/{turn}")
        now = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first())
        if now == last:
            break
        last = now
    else:
        raise RuntimeError("components did not settle")
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _deal(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """doc_id and the ``tasks`` that compare it, for every document of the candidate groups (node, component).

    A group that fits one tile is one task. The documents of a larger one are
    dealt by the size of their sets into bands so wide that linked documents
    lie in the same or in adjacent ones, and by hash into tiles of a band. A
    task then compares two such tiles, and tiles further apart never meet.
    """
    width = float(np.log(100 / percent) * 1.0001)  # a little more than needed, against rounding
    sized = groups.join(sets.select(F.col("doc_id").alias("node"), F.greatest("n", F.lit(LEAST_WEIGHT)).alias("w"),
                                    F.floor(F.log(F.col("n")) / width).cast("int").alias("band")), "node")
    bands = sized.groupBy("component", "band").agg(F.sum("w").alias("w"))
    tiles = F.struct("band", F.ceil(F.col("w") / TILE_WEIGHT).cast("int").alias("tiles"))
    shape = bands.groupBy("component").agg(F.sum("w").alias("weight"), F.map_from_entries(F.collect_list(tiles)).alias("tiles"))  # a size has few bands
    own = F.struct("band", F.pmod(F.xxhash64("node"), F.col("tiles")[F.col("band")]).cast("int").alias("tile"))

    def tiles_of(band):
        count = F.try_element_at("tiles", band)
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(band.alias("band"), i.cast("int").alias("tile")))) \
            .otherwise(F.array().cast("array<struct<band:int,tile:int>>"))

    # A task compares all its documents, so a tile needs none of its own once it meets another.
    met = F.array_except(F.concat(*[tiles_of(F.col("band") + step) for step in (-1, 0, 1)]), F.array(F.col("own")))
    pairs = F.transform(F.when(F.size(met) > 0, met).otherwise(F.array("own")),
                        lambda other: F.xxhash64("component", F.least("own", other), F.greatest("own", other)))
    return sized.join(shape, "component").withColumn("own", own).select(
        F.col("node").alias("doc_id"), F.when(F.col("weight") <= TILE_WEIGHT, F.array(F.xxhash64("component"))).otherwise(pairs).alias("tasks"))


def similar_documents(documents: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id`` of every document of (doc_id, text).

    ``component_id`` is the smallest id reachable over links, the document's
    own included; documents without links keep their own.
    """
    bound_batches(documents.sparkSession)
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "similar")
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    sketch = rows.select("text").mapInArrow(_sketch(size), "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()  # at most SKETCH_BINS rows
    ranks = np.zeros(SKETCH_BINS, np.uint64)
    ranks[sketch["bin"].to_numpy(np.int64)] = np.ceil(np.log2(sketch["n"].to_numpy(np.float64) + 1)).astype(np.uint64)
    rows.mapInArrow(_describe(size, percent, ranks), SETS).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")

    equal = ["n", "sum", "blend"]
    first = sets.where("n > 0").groupBy(*equal).agg(F.min("doc_id").alias("first"))
    first.write.parquet(f"{work}/first")
    first = spark.read.parquet(f"{work}/first")
    distinct = sets.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    grams = distinct.select(F.explode("prefix").alias("gram"), "doc_id", "n").repartition("gram").sortWithinPartitions("gram", "n")
    grams.mapInArrow(_shared_by_size(percent), "circle long, doc_id long, root long").distinct().write.parquet(f"{work}/circles")
    circles = spark.read.parquet(f"{work}/circles")
    met = circles.where("root IS NULL").join(sets.select("doc_id", "n", "profile"), "doc_id").select("circle", "n", "doc_id", "profile")
    near = met.repartition("circle").sortWithinPartitions("circle", "n").mapInArrow(_candidates(percent), "u long, v long").unionByName(
        circles.where("root IS NOT NULL").select(F.col("doc_id").alias("u"), F.col("root").alias("v")))
    groups = connected_components(near, f"{work}/near")

    tasks = _deal(groups, sets, percent)
    tasks.write.parquet(f"{work}/tasks")
    dealt = rows.join(spark.read.parquet(f"{work}/tasks"), "doc_id").select("doc_id", "text", F.explode("tasks").alias("task"))
    links = dealt.repartition("task").sortWithinPartitions("task", "doc_id").select("task", "doc_id", "text").mapInArrow(_links(size, percent), "u long, v long")
    components = connected_components(links, f"{work}/links").select(F.col("node").alias("first"), "component")

    reached = first.join(components, "first", "left").select(*equal, F.coalesce("component", "first").alias("component"))
    return sets.select("doc_id", *equal).join(reached, equal, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with only the smallest id of every group of similar ones; all columns stay."""
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "similar")
    similar_documents(documents, size, percent).where("component_id <> doc_id").select("doc_id").write.parquet(f"{work}/repeats")
    return documents.join(spark.read.parquet(f"{work}/repeats"), "doc_id", "left_anti").select(*documents.columns)
