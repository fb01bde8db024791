"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import duckdb
import pytest

from table_sets import tables
from snapmart import queries


def _rank_ok(values, v, q, n):
    """v occurs in values, and some rank of it lies within 1% of n from q * n."""
    values = sorted(values)
    if v not in values:
        return False
    lo = values.index(v) + 1
    hi = len(values) - values[::-1].index(v)
    return lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_assets_within_five_percent(spark, sf):
    exact = dict(duckdb.sql(f"SELECT load_date, count(DISTINCT id) FROM '{tables(sf)}/raw_assets.parquet' GROUP BY 1").fetchall())
    for r in queries.approx_distinct_assets_daily(spark, tables(sf)).collect():
        true = exact[r["load_date"]]
        assert abs(r["approx_assets"] - true) <= 0.05 * true
        assert r["approx_assets"] <= r["row_total"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_change_quantiles_within_one_percent_of_rank(spark, sf):
    staging = queries.staging_assets(spark, tables(sf)).select("load_date", "price_change_24h_pct").collect()
    by_day = {}
    for d, c in staging:
        by_day.setdefault(d, []).append(float(c))
    for r in queries.approx_change_quantiles_daily(spark, tables(sf)).collect():
        values = by_day[r["load_date"]]
        assert r["row_total"] == len(values)
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert _rank_ok(values, v, q, len(values))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_latency_quantiles_within_one_percent_of_rank(spark, sf):
    rows = duckdb.sql(f"SELECT DISTINCT ON (response_id) load_date, elapsed_ms FROM '{tables(sf)}/api_responses.parquet'").fetchall()
    by_day = {}
    for d, ms in rows:
        by_day.setdefault(d, []).append(ms)
    for r in queries.approx_latency_quantiles(spark, tables(sf)).collect():
        values = by_day[r["load_date"]]
        assert r["attempts"] == len(values)
        assert _rank_ok(values, r["p50_ms"], 0.5, len(values))
        assert _rank_ok(values, r["p95_ms"], 0.95, len(values))
