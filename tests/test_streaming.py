"""Streams end equal to the batch jobs, whatever the arrival order and restarts.

Each test lands a table as several files in shuffled order, with a slice of
rows landed a second time in a later file, runs the stream over part of the
files, stops, lands the rest and restarts from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from table_sets import tables
from oracle import normalized
from snapmart import queries
from snapmart.plans import core
from snapmart.sinks.versions import read_versioned
from snapmart.streaming import core as stream_core
from snapmart.streaming import ingest as stream_ingest


def _land(df, folder, start, parts):
    """Write ``df`` as ``parts`` files named part-<n> in ``folder``, in random row order."""
    shuffled = df.orderBy(F.rand(11)).repartition(parts)
    tmp = f"{folder}-staging-{start}"
    shuffled.write.parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files):
        os.replace(os.path.join(tmp, f), os.path.join(folder, f"part-{start + i:04d}.parquet"))


def _arrive(spark, table, folder):
    """Land the first half of ``table`` now; return a function landing the rest."""
    df = spark.read.parquet(f"{tables('odd')}/{table}.parquet")
    first, second = df.randomSplit([0.5, 0.5], seed=5)
    _land(first, folder, 0, 3)

    def rest():
        _land(second, folder, 10, 3)
        _land(df.sample(fraction=0.05, seed=9), folder, 20, 1)

    return rest


def _same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


def test_raw_to_core_stream(spark, scratch_dir):
    land = f"{scratch_dir}/landing"
    rest = _arrive(spark, "raw_assets", land)
    stream_core.stream_raw_to_core(spark, land, f"{scratch_dir}/core", f"{scratch_dir}/cp", batch_bytes=1)
    rest()
    stream_core.stream_raw_to_core(spark, land, f"{scratch_dir}/core", f"{scratch_dir}/cp", batch_bytes=1)
    raw = spark.read.parquet(f"{tables('odd')}/raw_assets.parquet")
    got = read_versioned(spark, f"{scratch_dir}/core").select(*core.CORE_COLUMNS)
    _same(got, core.build_core(raw))


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_ingest_stream_is_exactly_once(spark, scratch_dir, sf):
    land = f"{scratch_dir}/landing"
    df = spark.read.parquet(f"{tables(sf)}/api_responses.parquet")
    first, second = df.randomSplit([0.5, 0.5], seed=3)
    _land(first, land, 0, 2)
    stream_ingest.stream_ingest(spark, land, f"{scratch_dir}/log", f"{scratch_dir}/raw", f"{scratch_dir}/cp", batch_bytes=1)
    _land(second, land, 10, 2)
    _land(df.sample(fraction=0.3, seed=1), land, 20, 1)
    stream_ingest.stream_ingest(spark, land, f"{scratch_dir}/log", f"{scratch_dir}/raw", f"{scratch_dir}/cp", close=True)
    _same(stream_ingest.read_raw(spark, f"{scratch_dir}/raw"), queries.ingest_raw_snapshots(spark, tables(sf)))


def _attempt(spark, number, succeeded):
    """Made up for the test: an attempt of one request for one asset, named after the attempt."""
    body = f'{{"timestamp": 1, "data": [{{"id": "asset{number}", "priceUsd": "1"}}]}}'
    row = (number, 7, number, dt.datetime(2026, 2, 1, 5, number), dt.date(2026, 2, 1), "/assets",
           200 if succeeded else 503, None, 10, body if succeeded else "busy")
    return spark.createDataFrame([row], stream_ingest.RESPONSE_SCHEMA)


@pytest.mark.parametrize("close", [False, True])
@pytest.mark.parametrize("first_succeeded", [False, True])
def test_an_earlier_attempt_arriving_after_a_restart_does_not_double_the_request(spark, scratch_dir, close, first_succeeded):
    land, raw = f"{scratch_dir}/landing", f"{scratch_dir}/raw"
    for i, attempt in enumerate([_attempt(spark, 2, True), _attempt(spark, 1, first_succeeded)]):
        _land(attempt, land, i, 1)
        stream_ingest.stream_ingest(spark, land, f"{scratch_dir}/log", raw, f"{scratch_dir}/cp", close=close)
        if i == 0:
            assert stream_ingest.read_raw(spark, raw).count() == int(close)
    assert [r["id"] for r in stream_ingest.read_raw(spark, raw).collect()] == ["asset1" if first_succeeded else "asset2"]


def test_attempts_after_a_closing_leave_other_decisions_in_place(spark, scratch_dir):
    land, raw = f"{scratch_dir}/landing", f"{scratch_dir}/raw"
    other = _attempt(spark, 2, True).withColumns({"request_id": F.lit(77).cast("long"), "response_id": F.lit(770).cast("long")})
    for i, attempt in enumerate([_attempt(spark, 2, True).unionByName(other), _attempt(spark, 1, True)]):
        _land(attempt, land, i, 1)
        stream_ingest.stream_ingest(spark, land, f"{scratch_dir}/log", raw, f"{scratch_dir}/cp", close=i == 0)
    assert sorted(r["id"] for r in stream_ingest.read_raw(spark, raw).collect()) == ["asset1", "asset2"]
