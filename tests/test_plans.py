"""Physical plans: pruning, no single-task windows, Python only where needed."""

from __future__ import annotations

import re

from table_sets import tables
from snapmart import queries
from snapmart.plans import building_blocks
from snapmart.sources.tables import read_day


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_read_prunes_partitions(spark, scratch_dir):
    raw = spark.read.parquet(f"{tables('sf0.001')}/raw_assets.parquet")
    raw.write.partitionBy("load_date").parquet(f"{scratch_dir}/raw")
    plan = _plan(read_day(spark, f"{scratch_dir}/raw", "2025-09-26"))
    assert "PartitionFilters: [isnotnull(load_date" in plan and "2025-09-26" in plan


def _rows_to_one_task(plan: str) -> bool:
    """True when some exchange to a single partition carries rows, not partial aggregates."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "partial_" not in child and "keys=[]" not in child:
                return True
    return False


def test_overview_reads_only_the_newest_day(spark):
    plan = _plan(queries.mart_market_overview(spark, tables("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "market_cap" in line]
    assert scans
    for scan in scans:
        assert re.search(r"DataFilters: \[.*load_date#\d+L? = (Scalar)?[Ss]ubquery", scan), scan


def test_benchmark_reports_resolve_history_once(spark):
    for query in (building_blocks.filter_symbol, building_blocks.cross_join_benchmarks):
        assert _plan(query(spark, tables("sf0.001"))).count("row_number(), 1, Final") == 1, query.__name__


def test_dedups_limit_each_key_before_the_shuffle(spark):
    t = tables("sf0.001")
    for name in ("build_core", "upsert_latest_version", "staging_assets", "responses_to_core"):
        plan = _plan(getattr(queries, name)(spark, t))
        assert "row_number(), 1, Partial" in plan, name


def test_hot_key_is_resolved_correctly(spark):
    # Made up for the test: one asset-day holding most rows of the table, in many versions.
    rows = [("bitcoin", "BTC", "Bitcoin", 1, i % 97, i) for i in range(3000)] + \
           [(f"a{i}", f"A{i}", f"A {i}", i + 2, 1, 10**9 + i) for i in range(50)]
    df = spark.createDataFrame(rows, "asset_id string, symbol string, asset_name string, rank int, v int, batch long")
    hist = df.selectExpr(
        "asset_id", "symbol", "asset_name", "rank", "cast(v + 1 as decimal(28,8)) as price_usd",
        "cast(0 as decimal(18,8)) as change_24h", "cast(v + 10 as decimal(38,2)) as market_cap",
        "timestamp_seconds(1700000000 + v) as load_datetime", "date'2026-01-01' as load_date", "batch as batch_id",
    ).repartition(8)
    from snapmart.plans import models

    got = {r["asset_id"]: r for r in models.current_history(hist).collect()}
    assert len(got) == 51
    best = max(((i % 97, i) for i in range(3000)))
    assert (got["bitcoin"]["batch_id"], int(got["bitcoin"]["price_usd"])) == (best[1], best[0] + 1)
