"""The models over a hand-built raw layer with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixture import raw_fixture
from snapmart.plans import core, history, models
from snapmart.plans.checks import published_models
from snapmart.operators.quality import Check, run_checks


@pytest.fixture(scope="module")
def layers(spark):
    raw = raw_fixture(spark)
    core_rows = core.build_core(raw)
    hist = history.history_rows(core_rows, 1).drop("load_month")
    staging = models.staging_assets(hist)
    return raw, core_rows, hist, staging


def test_refine_counts(layers):
    raw, core_rows, _, _ = layers
    audit = {r["load_date"].isoformat(): r for r in core.audit_counts(raw).collect()}
    assert (audit["2026-02-16"]["rows_read"], audit["2026-02-16"]["rows_valid"], audit["2026-02-16"]["rows_kept"]) == (13, 9, 8)
    assert core_rows.count() == 10
    reasons = sorted(r["reason"] for r in core.rejected_raw_rows(raw).collect())
    assert reasons == sorted(["bad_price", "nonpositive_price", "missing_cap", "nonpositive_cap", "superseded"])


def test_newest_and_older_valid_rows_win(layers):
    _, core_rows, _, _ = layers
    rows = {(r["asset_id"], r["load_date"].isoformat()): r for r in core_rows.collect()}
    assert rows[("bitcoin", "2026-02-16")]["price_usd"] == Decimal("52000")
    assert rows[("ethereum", "2026-02-16")]["price_usd"] == Decimal("2700")
    assert rows[("tail", "2026-02-16")]["change_24h"] is None


def test_enriched_rows(layers):
    *_, staging = layers
    got = {(r["asset_id"], r["load_date"].isoformat()): r for r in models.enriched_assets(staging).collect()}
    expected = {
        ("bitcoin", "2026-02-15"): ("30.00", "Top_10", "Growth", "1000.00"),
        ("ethereum", "2026-02-15"): ("20.00", "Top_10", "Decline", "-60.00"),
        ("bitcoin", "2026-02-16"): ("31.25", "Top_10", "Growth", "5200.00"),
        ("ethereum", "2026-02-16"): ("12.50", "Top_10", "Strong_Decline", "-270.00"),
        ("alpha", "2026-02-16"): ("3.00", "Top_10", "Strong_Growth", "0.20"),
        ("beta", "2026-02-16"): ("1.50", "Top_50", "Decline", "0.00"),
        ("gamma", "2026-02-16"): ("1.00", "Top_50", "Decline", "-0.05"),
        ("delta", "2026-02-16"): ("0.40", "Top_100", "Strong_Growth", "0.06"),
        ("omega", "2026-02-16"): ("0.25", "Top_100", "Strong_Decline", "-0.03"),
        ("tail", "2026-02-16"): ("0.10", "Other", "Decline", "0.00"),
    }
    assert set(got) == set(expected)
    for key, (share, rank_label, move_label, usd) in expected.items():
        r = got[key]
        assert (r["market_share_pct"], r["rank_category"], r["price_movement_category"], r["price_change_usd"]) == \
            (Decimal(share), rank_label, move_label, Decimal(usd)), key


def test_per_day_share(layers):
    *_, staging = layers
    got = {(r["asset_id"], r["load_date"].isoformat()): r["market_share_pct"]
           for r in models.market_share_by_day(staging).collect()}
    assert got[("bitcoin", "2026-02-15")] == Decimal("60.00")
    assert got[("bitcoin", "2026-02-16")] == Decimal("62.50")
    assert got[("delta", "2026-02-16")] == Decimal("0.80")


def test_top_assets_drops_rank_above_100(layers):
    *_, staging = layers
    top = models.top_assets(models.enriched_assets(staging)).collect()
    assert len(top) == 9 and "tail" not in {r["asset_id"] for r in top}
    assert [r["load_date"] for r in top] == sorted([r["load_date"] for r in top], reverse=True)


def test_market_overview(layers):
    _, _, hist, _ = layers
    rows = models.market_overview(hist).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["load_date"] == dt.date(2026, 2, 16)
    assert r["total_market_cap"] == Decimal("1000.00")
    assert (r["btc_dominance_pct"], r["eth_dominance_pct"]) == (Decimal("62.50"), Decimal("25.00"))
    assert r["avg_change_24h"] == pytest.approx(-0.6249999975)
    assert (r["highest_price_symbol"], r["top_gainer_symbol"], r["top_loser_symbol"]) == ("BTC", "DLT", "OMG")
    assert r["market_sentiment"] == "Bearish"


def test_checks_pass_on_clean_models(layers):
    _, _, hist, _ = layers
    tables = published_models(hist)
    checks = [
        Check(1, "staging_assets", "unique_combination", ("asset_id", "load_date")),
        Check(2, "staging_assets", "not_null", ("symbol",)),
        Check(3, "staging_assets", "accepted_range", ("price_usd",), 0.0, None, False),
        Check(4, "enriched_assets", "accepted_values", ("rank_category",), accepted=("Top_10", "Top_50", "Top_100", "Other")),
        Check(5, "market_overview", "accepted_range", ("btc_dominance_pct",), 0.0, 100.0, True),
    ]
    assert all(r["passed"] for r in run_checks(tables, checks).collect())


def test_each_check_kind_fails_on_dirty_rows(spark):
    # Made up for the test: one NULL symbol, one rank 0, one unknown label and one repeated key.
    df = spark.createDataFrame(
        [("a", None, 1, "Top_10"), ("b", "B", 0, "Top_10"), ("c", "C", 5, "Top_5"), ("c", "C", 6, "Top_10")],
        "asset_id string, symbol string, market_rank int, rank_category string")
    checks = [
        Check(1, "m", "not_null", ("symbol",)),
        Check(2, "m", "accepted_range", ("market_rank",), 1.0, None, True),
        Check(3, "m", "accepted_values", ("rank_category",), accepted=("Top_10", "Top_50", "Top_100", "Other")),
        Check(4, "m", "unique_combination", ("asset_id",)),
    ]
    got = {r["rule_id"]: (r["failures"], r["passed"]) for r in run_checks({"m": df}, checks).collect()}
    assert got == {1: (1, False), 2: (1, False), 3: (1, False), 4: (1, False)}


def test_empty_model_passes_every_check(spark):
    df = spark.createDataFrame([], "asset_id string, symbol string, market_rank int")
    checks = [Check(1, "m", "not_null", ("symbol",)), Check(2, "m", "unique_combination", ("asset_id",)),
              Check(3, "m", "accepted_range", ("market_rank",), 1.0, 100.0, True)]
    assert all(r["passed"] and r["failures"] == 0 for r in run_checks({"m": df}, checks).collect())


def _overview_of(spark, rows):
    # Made up for the test: current history rows of one day (asset, symbol, cap).
    df = spark.createDataFrame(
        [(a, s, a, 1, Decimal("1"), Decimal("0"), Decimal(c), dt.datetime(2026, 3, 1, 6), dt.date(2026, 3, 1), 1)
         for a, s, c in rows],
        "asset_id string, symbol string, asset_name string, rank int, price_usd decimal(28,8), "
        "change_24h decimal(18,8), market_cap decimal(38,2), load_datetime timestamp, load_date date, batch_id long")
    return models.market_overview(df).collect()


def test_overview_without_eth_has_no_rows(spark):
    assert _overview_of(spark, [("bitcoin", "BTC", "60"), ("other", "OTH", "40")]) == []


def test_overview_repeats_for_a_shared_benchmark_symbol(spark):
    rows = _overview_of(spark, [("bitcoin", "BTC", "50"), ("btc-bridged", "BTC", "10"), ("ethereum", "ETH", "39.98"),
                                ("lower", "btc", "0.01"), ("blank", "BTC ", "0.01")])
    assert sorted(r["btc_dominance_pct"] for r in rows) == [Decimal("10.00"), Decimal("50.00")]
    assert {r["eth_dominance_pct"] for r in rows} == {Decimal("39.98")}
    assert {r["total_market_cap"] for r in rows} == {Decimal("100.00")}
