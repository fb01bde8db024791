"""Index, returns, comovement, asset periods and layer comparison on small made-up histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapmart.plans import core, dimension, history, models, performance, reconcile
from snapmart.schemas import HISTORY_SCHEMA, RAW_SCHEMA

DAY = dt.date(2026, 1, 1)


def staging(spark, rows):
    """Staging rows from (asset, day number, price, cap, change, symbol, rank); later ones have defaults."""
    full = []
    for asset, day, *rest in rows:
        price, cap, change, symbol, rank = (*rest, *("1", "1", "0", asset[:3].upper(), 1)[len(rest):])
        full.append((asset, symbol, asset, rank, Decimal(price), Decimal(change), Decimal(cap), dt.datetime(2026, 2, 1),
                     DAY + dt.timedelta(days=day), 1))
    return models.staging_assets(spark.createDataFrame(full, HISTORY_SCHEMA))


def test_listings_delistings_and_gaps_do_not_move_the_index(spark):
    rows = [("a", 0, "10", "300"), ("b", 0, "10", "100"),
            ("a", 2, "11", "330"), ("b", 2, "10", "100"), ("new", 2, "500", "9000"),
            ("a", 3, "22", "660"), ("new", 3, "500", "9000"),  # b is delisted
            ("other", 5, "1", "1"),  # nobody stays
            ("a", 6, "1", "1"), ("other", 6, "2", "1")]
    got = {(r.load_date - DAY).days: r for r in performance.market_index(staging(spark, rows)).collect()}
    assert [(d, r.members) for d, r in sorted(got.items())] == [(0, 0), (2, 2), (3, 2), (5, 0), (6, 1)]
    assert got[0].growth is None and got[5].growth is None
    assert got[2].growth == pytest.approx((300 * 1.1 + 100) / 400)
    assert got[3].growth == pytest.approx((330 * 2 + 9000) / 9330)
    assert got[5].index_value == got[3].index_value == pytest.approx(100 * got[2].growth * got[3].growth)
    assert got[6].index_value == pytest.approx(2 * got[5].index_value)


def test_returns_use_the_newest_row_old_enough(spark):
    rows = [("a", 0, "0"), ("a", 10, "4"), ("a", 16, "100"), ("a", 17, "5"), ("a", 200, "4.99975")]
    got = {(r.load_date - DAY).days: r for r in performance.period_returns(staging(spark, rows)).collect()}
    assert (got[10].change_7d_pct, got[16].change_7d_pct) == (None, None)  # the only base has no price
    assert got[17].change_7d_pct == Decimal("25.00") and got[17].change_30d_pct is None
    assert got[200].change_7d_pct == got[200].change_90d_pct == Decimal("-0.01")  # -0.005 % away from zero


def test_comovement_is_undefined_without_movement(spark):
    rows = [("bitcoin", d, "1", "1", c) for d, c in enumerate(("1", "2", "4"))]
    rows += [("half", d, "1", "1", c) for d, c in enumerate(("0.5", "1", "2"))]
    rows += [("still", d, "1", "1", "3") for d in range(3)] + [("once", 1), ("elsewhere", 9)]
    rows += [("tiny", d, "1", "1", c) for d, c in enumerate(("9000000000", "9000000000.00000001", "9000000000.00000003"))]
    got = {r.asset_id: r for r in performance.comovement(staging(spark, rows)).collect()}
    assert set(got) == {"half", "still", "once", "tiny"}
    assert got["half"].correlation == pytest.approx(1) and got["half"].beta == pytest.approx(0.5)
    assert got["tiny"].correlation == pytest.approx(1) and got["tiny"].beta == pytest.approx(1e-8)
    assert {(got[a].correlation, got[a].beta) for a in ("still", "once")} == {(None, None)}


def test_periods_hold_missing_values_and_reopen(spark):
    said = [(0, "", 5), (1, "AA", 5), (2, "", 0), (5, "AA", 9), (6, "BB", 9), (7, "AA", 9), (8, "AA", 11)]
    rows = [("a", d, "1", "1", "0", symbol, rank) for d, symbol, rank in said]
    got = sorted(dimension.asset_periods(staging(spark, rows)).collect(), key=lambda r: r.valid_from)

    def day(d):
        return None if d is None else DAY + dt.timedelta(days=d)

    assert [(r.valid_from, r.valid_to, r.symbol, r.rank_category, r.snapshots) for r in got] == [
        (day(a), day(b), s, c, n) for a, b, s, c, n in [
            (0, 0, None, "Top_10", 1), (1, 5, "AA", "Top_10", 3), (6, 6, "BB", "Top_10", 1), (7, 7, "AA", "Top_10", 1), (8, None, "AA", "Top_50", 1)]]


def _raw(spark, rows):
    names = [f.name for f in RAW_SCHEMA.fields]
    return spark.createDataFrame([tuple({**dict.fromkeys(names), "load_datetime": "2026-01-02 03:00:00", **r}[n] for n in names) for r in rows], RAW_SCHEMA)


def test_layers_are_compared_per_date(spark):
    def record(asset, day, price="1", cap="5"):
        return {"id": asset, "priceUsd": price, "marketCapUsd": cap, "load_date": DAY + dt.timedelta(days=day)}

    core_rows = core.build_core(_raw(spark, [record("a", 0), record("a", 0), record("b", 0), record("c", 1), record("d", 2)]))
    stored = history.history_rows(core_rows, 1).where("asset_id != 'b'").withColumn(
        "market_cap", F.when(F.col("asset_id") == "c", F.lit(2)).otherwise(F.col("market_cap")).cast("decimal(38,2)"))
    moved = stored.where("asset_id = 'd'").withColumn("load_date", F.date_add("load_date", 1))
    got = reconcile.reconcile_core(core_rows, stored.where("asset_id != 'd'").unionByName(moved).unionByName(stored.where("asset_id = 'a'")))
    rows = {(r.load_date - DAY).days: tuple(r)[1:] for r in got.collect()}
    assert rows == {0: (2, 1, 1, 0, 0, Decimal(5)), 1: (1, 1, 0, 0, 1, Decimal(3)), 2: (1, 0, 1, 0, 0, Decimal(5)), 3: (0, 1, 0, 1, 0, Decimal(-5))}


def test_lost_days_fall_through_to_the_next_layer(spark):
    # Made up for the test: a job that ran on day 0 and day 6 only.
    runs = spark.createDataFrame([(i, dag, DAY + dt.timedelta(days=d), "fetch_snapshot", 1, "success", None, None) for i, (dag, d) in enumerate([("x", 0), ("x", 6), ("y", 0), ("y", 2)])],
                                 "task_run_id long, dag_id string, logical_date date, task_name string, try_number int, state string, started_at timestamp, ended_at timestamp")
    day = [DAY + dt.timedelta(days=d) for d in range(7)]
    stored = spark.createDataFrame([(a, "S", a, 1, Decimal(1), Decimal(0), Decimal(1), dt.datetime(2026, 2, 1), day[1], b) for a, b in [("a", 1), ("a", 2), ("b", 1)]], HISTORY_SCHEMA)
    raw = _raw(spark, [{"id": "a", "priceUsd": p, "marketCapUsd": "1", "load_date": d} for p, d in [("1", day[1]), ("1", day[2]), ("n/a", day[3]), ("0", day[4])]])

    def response(i, d, price):
        body = f'{{"timestamp": 1, "data": [{{"id": "a", "priceUsd": {price}, "marketCapUsd": "3"}}]}}'
        return i, i, 1, dt.datetime(2026, 1, 5), d, "u", 200, None, 5, body

    responses = spark.createDataFrame([response(1, day[3], "2.50"), response(2, day[4], "null"), response(3, day[2], "7")],
                                      "response_id long, request_id long, attempt_no int, requested_at timestamp, load_date date, uri string, http_status int, error string, elapsed_ms int, body string")
    got = {(r.dag_id, (r.missed_date - DAY).days): (r.rebuild_from, r.asset_count) for r in reconcile.backfill_plan(runs, stored, raw, responses).collect()}
    assert got == {("x", 1): ("history", 2), ("x", 2): ("raw", 1), ("x", 3): ("responses", 1), ("x", 4): ("none", 0), ("x", 5): ("none", 0), ("y", 1): ("history", 2)}
