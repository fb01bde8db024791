"""Sharding by fixed virtual slots.

Every record belongs to one of a few thousand slots by the hash of its key,
for good. A small map says which shard holds each slot. It is chosen so that
shards hold nearly the same number of bytes, kept in versions, and edited when
data or the number of shards has changed: then a few slots move, and with
them only their records.

Rules: a NULL text has no bytes but the overhead of a record; rows with equal
keys, NULL keys among them, share a slot; an empty table gives an empty result;
further columns are ignored. A record larger than a fair share makes its shard
larger than others, as records are never cut.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.sinks.versions import read_versioned, replace_table

SLOTS = 8192
#: Bytes that a record takes besides its text.
OVERHEAD = 16
#: An existing map is left alone where shards differ by less than this share of their mean size.
TOLERANCE = 0.01


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a key; it never changes."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def describe_records(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, virtual slot, size in bytes and checksum of every document."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", slot_of(F.col("doc_id"), slots).alias("virtual_slot"),
                            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))


def balance(sizes: list[int], shards: int, current: list[int] | None = None) -> list[int]:
    """The shard of every slot, so that shards hold nearly equal bytes.

    Without a ``current`` map the largest slots are dealt first, each to the
    shard that holds least. An existing map is edited: slots of shards that no
    longer exist are dealt anew, then slots move from the fullest to the
    emptiest shard until the two are close or no slot brings them closer.
    """
    mapped = list(current) if current else [shards] * len(sizes)
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(mapped):
        if shard < shards:
            held[shard].append((sizes[slot], slot))
    loads = [(sum(size for size, _ in slots), shard) for shard, slots in enumerate(held)]
    heapq.heapify(loads)
    for size, slot in sorted(((sizes[s], s) for s, shard in enumerate(mapped) if shard >= shards), reverse=True):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        held[shard].append((size, slot))
        mapped[slot] = shard
    if current:
        while True:
            (low, to), (high, source) = min(loads), max(loads)
            movable = [entry for entry in held[source] if 0 < entry[0] < high - low]
            if not movable or high - low <= TOLERANCE * sum(sizes) / shards:
                break
            size, slot = min(movable, key=lambda entry: (abs(high - low - 2 * entry[0]), entry[1]))
            held[source].remove((size, slot))
            held[to].append((size, slot))
            mapped[slot] = to
            loads = [(load + size * ((shard == to) - (shard == source)), shard) for load, shard in loads]
    return mapped


def update_map(records: DataFrame, path: str, shards: int, slots: int = SLOTS) -> DataFrame:
    """Choose or edit the slot map at ``path`` for ``records`` and store it as its next version.

    One row per slot: virtual_slot, shard, and ``first``, the place of the
    slot's first record within its shard. Only these rows, a fixed number,
    reach the driver.
    """
    spark = records.sparkSession
    sizes, rows = [0] * slots, [0] * slots
    for slot, size, n in records.groupBy("virtual_slot").agg(F.sum("size"), F.count(F.lit(1))).collect():
        sizes[slot], rows[slot] = size, n
    before = read_versioned(spark, path)
    current = [r.shard for r in before.orderBy("virtual_slot").collect()] if before is not None else None
    mapped, filled, first = balance(sizes, shards, current), [0] * shards, []
    for slot, shard in enumerate(mapped):
        first.append(filled[shard])
        filled[shard] += rows[slot]
    entries = F.from_json(F.lit(json.dumps([{"shard": s, "first": f} for s, f in zip(mapped, first)])), "array<struct<shard:int,first:long>>")
    table = spark.range(1, numPartitions=1).select(F.posexplode(entries).alias("virtual_slot", "entry"))
    return replace_table(table.select("virtual_slot", "entry.shard", "entry.first"), path)


def assign_shards(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add the shard of every record and its ``slot``, its place there: from 0 and without gaps.

    Places are counted within virtual slots, so no task sees a whole shard.
    """
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return records.withColumn("__place", place).join(F.broadcast(slot_map), "virtual_slot").select(
        *records.columns, "shard", (F.col("first") + F.col("__place")).alias("slot"))


def write_shards(documents: DataFrame, slot_map: DataFrame, path: str) -> None:
    """Write whole documents into one folder per shard; no row is shuffled to find its shard."""
    slots = slot_of(F.col("doc_id"), slot_map.count())
    documents.withColumn("virtual_slot", slots).join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot") \
        .drop("virtual_slot").write.partitionBy("shard").parquet(path)


def read_map(spark: SparkSession, path: str) -> DataFrame | None:
    """The current slot map at ``path``, or None."""
    return read_versioned(spark, path)
