"""Each operator on its own agrees with the jobs built from it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_sets import tables
from oracle import normalized
from snapmart import queries
from snapmart.plans import building_blocks as bb


@pytest.fixture(scope="module")
def t():
    return tables("odd")


def _same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


def test_scans_and_sinks_round_trip(spark, t):
    raw = spark.read.parquet(f"{t}/raw_assets.parquet")
    newest = raw.select(F.max("load_date")).first()[0]
    _same(bb.scan_partition(spark, t), raw.where(F.col("load_date") == newest))
    assert bb.scan_catalog_table(spark, t).count() == spark.read.parquet(f"{t}/asset_history.parquet").count()
    _same(bb.sink_partition_overwrite(spark, t), queries.build_core(spark, t))
    _same(bb.sink_warehouse_append(spark, t).select(*queries.load_history(spark, t).columns), queries.load_history(spark, t))
    _same(bb.materialize_model(spark, t), queries.mart_top_assets(spark, t))


def test_labels_and_shares_agree_with_enriched(spark, t):
    enriched = queries.enriched_assets(spark, t)
    _same(bb.market_share(spark, t).select("asset_id", "load_date", "market_share_pct"),
          enriched.select("asset_id", "load_date", "market_share_pct"))
    _same(bb.rank_category_labels(spark, t).select("asset_id", "load_date", "rank_category"),
          enriched.select("asset_id", "load_date", "rank_category"))
    _same(bb.movement_category_labels(spark, t).select("asset_id", "load_date", "price_movement_category"),
          enriched.select("asset_id", "load_date", "price_movement_category"))
    _same(bb.price_change_usd(spark, t).select("asset_id", "load_date", "price_change_usd"),
          enriched.select("asset_id", "load_date", "price_change_usd"))
    _same(bb.dominance_pct(spark, t), queries.benchmark_caps_daily(spark, t).select(
        "load_date", "asset_id", "symbol", "dominance_pct"))
    rows = bb.rank_cutoff_sorted(spark, t).collect()
    assert [(r["load_date"], r["market_rank"]) for r in rows] == sorted(
        [(r["load_date"], r["market_rank"]) for r in rows], key=lambda x: (-x[0].toordinal(), x[1]))


def test_clock_and_month_keys(spark, t):
    assert all(r["clock_text"] == r["load_datetime"] for r in bb.load_clock(spark, t).collect())
    hist = spark.read.parquet(f"{t}/asset_history.parquet")
    assert bb.month_keys(spark, t).agg(F.sum("rows")).first()[0] == hist.count()


def test_checks_on_their_own(spark, t):
    assert bb.check_not_null(spark, t).count() == 0
    assert bb.check_unique_combination(spark, t).count() == 0
    assert bb.check_accepted_values(spark, t).count() == 0
    assert all(r["market_rank"] < 1 for r in bb.check_accepted_range(spark, t).collect())


def test_benchmark_rows(spark, t):
    pairs = bb.cross_join_benchmarks(spark, t)
    assert pairs.count() == queries.market_overview_by_day(spark, t).count()
    assert {r["symbol"] for r in bb.filter_symbol(spark, t).collect()} <= {"BTC", "ETH"}


def test_ingest_and_stamp(spark, t):
    responses = spark.read.parquet(f"{t}/api_responses.parquet")
    newest = responses.select(F.max("load_date")).first()[0]
    _same(bb.ingest_raw(spark, t), queries.ingest_raw_snapshots(spark, t).where(F.col("load_date") == newest))
    stamped = bb.stamp_load(spark, t)
    assert stamped.select("load_date").distinct().count() <= 1
    assert stamped.count() == queries.ingest_raw_snapshots(spark, t).count()
