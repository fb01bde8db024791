"""Bounded, repeatable samples of labelled or plain documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents a classifier is fitted on.
MAX_FITTED = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample_by_hash(rows: DataFrame, key: str = "doc_id", limit: int = MAX_FITTED) -> DataFrame:
    """At most ``limit`` rows, those with the smallest key hashes; all rows where there are no more."""
    return rows.orderBy(F.xxhash64(key), key).limit(limit)


def labelled_sample(labels: DataFrame, label: str, limit: int = MAX_FITTED) -> DataFrame:
    """(doc_id, label as 0 or 1) of a bounded sample of rows whose label is set; repeated ids count once."""
    rows = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    return sample_by_hash(rows, "doc_id", limit).groupBy("doc_id").agg(F.max("label").alias("label"))
