"""Ranked lexical search of a set of query items in all documents.

A document's score for an item sums, over the item's terms, the weight of the
term in the corpus times its impact in the document, in whole numbers. The
search is exact and compares trees instead of single rows: documents and
items are put in nodes that hold, for each term, the largest impact or weight
below them. The product of two such nodes bounds all scores between them, so
a pair of nodes is left out as a whole once the bound is below the weakest
score that its items' lists of best documents still hold.

Rules: documents without a term are never found; repeated documents are
ranked one by one; an item without terms finds nothing; texts of equal item
ids make up one item; an empty table on either side gives an empty result;
further columns are ignored. Items are searched in blocks, so what each task
holds doesn't grow with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.blocks import PUNCTUATION, bound_batches, text_blocks, word_hashes

#: Items that are searched together.
ITEM_BLOCK = 1000
#: Documents or items in a leaf of a tree, and leaves in a branch.
LEAF, BRANCH = 16, 8
#: Documents whose impacts are laid out at a time.
DOCUMENTS_AT_ONCE = 1024

POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def _terms_of(texts: pa.Array) -> list[np.ndarray]:
    """The distinct terms of each text, by hash."""
    out = []
    for block in text_blocks(texts):
        words, _, first = word_hashes(block, PUNCTUATION)
        out += [np.unique(words[s:e]) for s, e in zip(first, first[1:])]
    return out


def count_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each document its number of terms, and how often each term of the sorted ``vocabulary`` occurs.

    Terms are the longest runs of letters, digits and characters outside
    ASCII; only A-Z count as a-z.
    """
    bound_batches(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words, _, first = word_hashes(block, PUNCTUATION)
                place = np.searchsorted(vocabulary, words)
                place[place == len(vocabulary)] = 0
                known = np.flatnonzero(vocabulary[place] == words) if len(vocabulary) else np.empty(0, np.int64)
                text = np.repeat(np.arange(len(block)), np.diff(first))
                pairs, counts = np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(block) + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(block.first_row, len(block)), "n_terms": np.diff(first),
                    "terms": pa.ListArray.from_arrays(offsets, pa.array((pairs % max(len(vocabulary), 1)).astype(np.int32))),
                    "counts": pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, POSTINGS)


@dataclass
class ItemTree:
    """Items side by side in an order that keeps alike ones together, with their nodes' largest weights.

    ``weights`` has a row per term and a column per item; ``leaves`` and
    ``branches`` have a column per node of ``leaf`` items or ``branch`` leaves.
    """

    order: np.ndarray
    weights: np.ndarray
    leaves: np.ndarray
    branches: np.ndarray
    leaf: int
    branch: int

    @classmethod
    def of(cls, item_terms: list[np.ndarray], weight: np.ndarray) -> ItemTree:
        rarest = [max(((weight[t], t) for t in terms), default=(0, 0)) for terms in item_terms]
        order = np.array(sorted(range(len(item_terms)), key=rarest.__getitem__))
        weights = np.zeros((len(weight), len(order)))
        for column, item in enumerate(order):
            weights[item_terms[item], column] = weight[item_terms[item]]
        leaves = np.maximum.reduceat(weights, np.arange(0, len(order), LEAF), axis=1)
        branches = np.maximum.reduceat(leaves, np.arange(0, leaves.shape[1], BRANCH), axis=1)
        return cls(order, weights, leaves, branches, LEAF, BRANCH)


class BestDocuments:
    """The best documents found so far for each item, at most ``k``; equal scores by ascending id."""

    def __init__(self, items: int, k: int):
        self.k, self.weakest = k, np.ones(items)
        self.found = np.empty((3, 0), np.int64)  # item, score, document

    def add(self, new: list[np.ndarray]) -> None:
        rows = np.concatenate([self.found, *new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], np.arange(len(self.weakest) + 1))
        rank = np.arange(rows.shape[1]) - np.repeat(first[:-1], np.diff(first))
        full = np.flatnonzero(np.diff(first) >= self.k)
        self.weakest[full] = rows[1, first[full] + self.k - 1]
        self.found = rows[:, rank < self.k]


def _search(ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray, tree: ItemTree, best: BestDocuments) -> None:
    """Compare a batch of documents with all items, nodes first. ``row`` ascends.

    All sums are whole numbers below 2^53, so floating point adds them exactly.
    """
    impacts = np.zeros((len(ids), tree.weights.shape[0]))
    impacts[row, term] = impact
    top = np.zeros(len(ids), np.int64)
    strength = impact * tree.weights.max(axis=1)[term]
    by_strength = np.lexsort((strength, row))
    top[row[by_strength]] = term[by_strength]  # the last one written is the strongest
    order = np.argsort(top, kind="stable")
    impacts, ids = impacts[order], ids[order]
    leaves = np.maximum.reduceat(impacts, np.arange(0, len(ids), tree.leaf))
    branches = np.maximum.reduceat(leaves, np.arange(0, len(leaves), tree.branch))
    item_leaf = np.arange(len(tree.order)) // tree.leaf
    weakest = [np.minimum.reduceat(best.weakest, np.arange(0, len(best.weakest), tree.leaf))]
    weakest.append(np.minimum.reduceat(weakest[0], np.arange(0, len(weakest[0]), tree.branch)))
    for branch, open_branches in enumerate(branches @ tree.branches >= weakest[1]):
        columns = np.flatnonzero(np.repeat(open_branches, tree.branch)[:len(weakest[0])])
        if not len(columns):
            continue
        found = []
        for leaf in range(branch * tree.branch, min((branch + 1) * tree.branch, len(leaves))):
            used = np.flatnonzero(leaves[leaf])
            bounds = leaves[leaf, used] @ tree.leaves[np.ix_(used, columns)]
            near = np.zeros(len(weakest[0]), bool)
            near[columns[bounds >= weakest[0][columns]]] = True
            items = np.flatnonzero(near[item_leaf])
            if not len(items):
                continue
            rows = slice(leaf * tree.leaf, (leaf + 1) * tree.leaf)
            scores = impacts[rows, used] @ tree.weights[np.ix_(used, items)]
            document, item = np.nonzero(scores >= best.weakest[items])
            found.append(np.stack([items[item], scores[document, item].astype(np.int64), ids[rows][document]]))
        if found:
            best.add(found)
            weakest[0] = np.minimum.reduceat(best.weakest, np.arange(0, len(best.weakest), tree.leaf))


def _rank_block(documents: DataFrame, items: list, k: int, work: str) -> DataFrame:
    """The best ``k`` documents of each of the given items (item_id, texts)."""
    spark = documents.sparkSession
    item_hashes = [np.unique(np.concatenate([np.empty(0, np.uint64), *_terms_of(pa.array(texts, pa.string()))])) for _, texts in items]
    vocabulary = np.unique(np.concatenate(item_hashes))
    count_terms(documents, vocabulary).write.parquet(work)
    postings = spark.read.parquet(work)
    n_docs, n_terms = postings.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(len(vocabulary))
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1)))
    tree, at_once = ItemTree.of([np.searchsorted(vocabulary, own) for own in item_hashes], weight), DOCUMENTS_AT_ONCE

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(tree.order), k)
        for whole in batches:
            for start in range(0, len(whole), at_once):
                batch = whole.slice(start, at_once)
                row = np.repeat(np.arange(len(batch)), np.asarray(batch["terms"].value_lengths()))
                mean = 50 + 50 * np.asarray(batch["n_terms"]) * n_docs // n_terms
                count = np.asarray(batch["counts"].flatten(), np.int64)
                impact = 1_000_000_000 * count // (1000 * count + 20 * mean[row])
                _search(np.asarray(batch["doc_id"]), row, np.asarray(batch["terms"].flatten()), impact.astype(float), tree, best)
        item, score, document = best.found
        yield pa.RecordBatch.from_pydict({"item": tree.order[item].astype(np.int32), "doc_id": document, "score": score})

    found = postings.where(F.size("terms") > 0).mapInArrow(search, "item int, doc_id long, score long")
    numbered = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(items)], "item int, item_id long")
    best_first = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(numbered), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, work: str, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    ``documents`` has doc_id and text, ``items`` item_id and text. Term counts of
    the documents are kept under the folder ``work``, so each text is read once per
    block of items.
    """
    wanted = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.collect_set("text").alias("texts"))
    blocks = -(-wanted.count() // ITEM_BLOCK)
    found = [documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if rows:
            found.append(_rank_block(documents, rows, k, f"{work}/terms_{block}"))
    return reduce(DataFrame.unionByName, found[1:] or found)
