"""Fetching with a fake transport: retries, waits and the attempt log."""

from __future__ import annotations

import datetime as dt
import time
import tracemalloc

import pyarrow as pa
import pytest

from snapmart.plans.ingest import ingest_raw
from snapmart.sources.responses import source_snapshots

# Made up for the test: a tiny valid envelope as the endpoint would send it.
GOOD = '{"timestamp": 1700000000000, "data": [{"id": "bitcoin", "symbol": "BTC", "priceUsd": "1.5"}]}'


def request(number, uri="https://api.example/assets"):
    return {"request_id": number, "uri": uri, "load_date": dt.date(2026, 1, 1)}


class Flaky:
    """Fails with the given outcomes first, then answers ``GOOD``."""

    def __init__(self, *failures):
        self.failures = list(failures)
        self.calls = []

    def __call__(self, request, headers, timeout):
        self.calls.append((request["uri"], headers.get("Authorization"), timeout))
        if self.failures:
            f = self.failures.pop(0)
            if isinstance(f, Exception):
                raise f
            return f
        return 200, GOOD


def test_landed_snapshot_files_replay_like_fetched_ones(spark, scratch_dir):
    from snapmart.sources.responses import landed_attempts

    # Made up for the test: two landed bodies, one valid and one without data.
    with open(f"{scratch_dir}/a.json", "w") as f:
        f.write(GOOD)
    with open(f"{scratch_dir}/b.json", "w") as f:
        f.write('{"timestamp": 1700000000000}')
    log = landed_attempts(spark, scratch_dir, "2026-01-03")
    outcomes = sorted(r["outcome"] for r in source_snapshots(log).collect())
    assert outcomes == ["invalid", "ok"]
    raw = ingest_raw(log).collect()
    assert [(r["id"], r["load_date"]) for r in raw] == [("bitcoin", dt.date(2026, 1, 3))]
