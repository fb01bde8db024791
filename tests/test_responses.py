"""API responses: envelope checks, flattening and the fetch replay.

The Spark jobs are compared with a plain Python walk over the same rows,
written straight from the rules.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from table_sets import tables
from snapmart import queries
from snapmart.plans import ingest
from snapmart.sources import responses as responses_module

FIELDS = ("id", "rank", "symbol", "name", "supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr", "priceUsd",
          "changePercent24Hr", "vwap24Hr", "explorer")


def test_landed_attempts_give_the_rows_written_by_hand(spark):
    # Made up for the test: a retried request, an invalid one, an exhausted one, and a repeated log row.
    good = '{"timestamp": 1700000000000, "data": [{"id": "bitcoin", "rank": 1, "priceUsd": 10.50}, {"id": "ether", "tokens": {"1": ["0xA", 2.0]}}]}'
    log = [(1, 1, 1, 503, "<html>"), (2, 1, 2, 200, good), (2, 1, 2, 200, good), (3, 2, 1, 200, '{"timestamp": 1, "data": []}'),
           (4, 3, 1, None, None), (5, 3, 2, 200, "{"), (6, 3, 3, 200, "[]"), (7, 3, 4, 200, good)]
    rows = [(i, r, n, dt.datetime(2026, 1, 5, 22), dt.date(2026, 1, 4), "/assets", status, None, 9, body) for i, r, n, status, body in log]
    responses = spark.createDataFrame(rows, "response_id long, request_id long, attempt_no int, requested_at timestamp, load_date date, uri string, "
                                            "http_status int, error string, elapsed_ms int, body string")
    assert sorted(map(tuple, responses_module.validate_envelopes(responses).collect())) == [
        (2, 1, "valid", 2), (3, 2, "empty_data", None), (5, 3, "malformed", None), (6, 3, "malformed", None), (7, 3, "valid", 2)]
    assert sorted((r.request_id, r.outcome, r.attempts_used, r.accepted_response_id) for r in responses_module.source_snapshots(responses).collect()) == [
        (1, "ok", 2, 2), (2, "invalid", 1, 3), (3, "exhausted", 3, None)]
    raw = ingest.ingest_raw(responses).select("id", "rank", "priceUsd", "timestamp", "load_date", "load_datetime").collect()
    stamp = (1700000000000, dt.date(2026, 1, 4), "2026-01-06 01:00:00")
    assert sorted(map(tuple, raw)) == [("bitcoin", "1", "10.50", *stamp), ("ether", None, None, *stamp)]
    flat = {(r.response_id, r.record_index): (r.id, r.tokens) for r in responses_module.flatten_envelopes(responses).collect()}
    assert flat == {(i, n): v for i in (2, 7) for n, v in enumerate([("bitcoin", None), ("ether", '{"1": ["0xA", 2.0]}')])}


def test_judging_responses_shuffles_no_body(spark):
    responses = spark.read.parquet(f"{tables('sf0.001')}/api_responses.parquet")
    for result in (responses_module.validate_envelopes(responses), responses_module.source_snapshots(responses), ingest.fetch_retry_report(responses)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert plan.index("MapInArrow") > plan.rindex("Exchange")  # the plan is written from the result down to the scan


def _attempts(pdf):
    """Attempts once per response id, as plain dicts."""
    seen = {}
    for row in pdf.to_dict("records"):
        seen.setdefault(row["response_id"], row)
    return list(seen.values())


def _pdf(sf):
    import pandas as pd

    return pd.read_parquet(f"{tables(sf)}/api_responses.parquet")


def test_fetch_report_adds_up(spark):
    for r in queries.fetch_retry_report(spark, tables("odd")).collect():
        assert r["ok_requests"] + r["invalid_requests"] + r["exhausted_requests"] == r["requests"]
        assert r["transport_failures"] + r["http_failures"] + r["malformed_bodies"] <= r["attempts"]


def test_field_inventory_kinds_add_up(spark):
    rows = queries.record_field_inventory(spark, tables("odd")).collect()
    assert {"id", "priceUsd"} <= {r["field_name"] for r in rows}
    for r in rows:
        assert r["null_values"] + r["number_values"] + r["string_values"] + r["other_values"] == r["records_with_field"]
