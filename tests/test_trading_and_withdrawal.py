"""Exact ratios of any size, drawdowns, candles by the loader's clock, and batches withdrawn and put back."""

from __future__ import annotations

import datetime as dt
import decimal
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from oracle import normalized
from snapmart.functions.exact import amount_product, ratio_digits, ratio_percent
from snapmart.plans import  performance, trading
from snapmart.schemas import RAW_SCHEMA
from test_market_reports import DAY, staging


def same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


def _rounded(value: Decimal) -> Decimal | None:
    value = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 36 else None


def test_ratios_and_products_of_any_size_are_exact(spark):
    decimal.getcontext().prec = 120
    rnd = random.Random(11)

    def number(digits, scale, least=1):
        return Decimal(rnd.randint(least, 10 ** rnd.randint(1, digits) - 1)).scaleb(-scale)

    rows = [(number(38, 2, 0) * rnd.choice([1, -1]), number(38, 2), number(38, 8, 0) * rnd.choice([1, -1]), number(38, 8), number(28, 8)) for _ in range(800)]
    rows += [(Decimal("9" * 36 + ".99"),) * 2 + (Decimal("9" * 30 + "." + "9" * 8),) * 2 + (Decimal("9" * 20 + "." + "9" * 8),),
             (Decimal("9" * 36 + ".99"), Decimal("0.01"), Decimal("0.00000001"), Decimal("9" * 30), Decimal("0.00000001"))]
    df = spark.createDataFrame(rows, "v decimal(38,2), c decimal(38,2), s decimal(38,8), m decimal(38,8), p decimal(28,8)")
    for r in df.select("*", ratio_percent(F.col("v"), F.col("c"), 2).alias("turnover"), ratio_percent(F.col("s"), F.col("m"), 8).alias("issued"),
                       amount_product(F.col("p"), F.col("s")).alias("diluted")).collect():
        assert r.turnover == _rounded(100 * r.v / r.c), r
        assert r.issued == _rounded(100 * r.s / r.m), r
        assert r.diluted == _rounded(r.p * r.s), r


def test_close_ratios_keep_their_order(spark):
    top = 10 ** 28 - 1
    pairs = [(top - 1, top), (top - 2, top - 1), (1, 3), (3333333333, 10 ** 10), (2, 6), (top, top), (1, top), (1, top - 1)]
    rows = [(Decimal(a).scaleb(-8), Decimal(b).scaleb(-8)) for a, b in pairs]
    got = [tuple(r[0]) for r in spark.createDataFrame(rows, "a decimal(28,8), b decimal(28,8)").select(ratio_digits(F.col("a"), F.col("b"))).collect()]
    for (a, b), x in zip(pairs, got, strict=True):
        for (c, d), y in zip(pairs, got, strict=True):
            assert (x < y, x == y) == (Fraction(a, b) < Fraction(c, d), Fraction(a, b) == Fraction(c, d))


def test_drawdowns_take_the_first_of_equal_falls(spark):
    prices = {"twice": ["10", "10", "5", "10", "20", "10", "15"], "rising": ["1", "1", "2"], "lost": ["0", "8", "7.99999", "2"], "free": ["0"]}
    rows = [(a, d, p) for a, own in prices.items() for d, p in enumerate(own)]
    got = {r.asset_id: (r.snapshots, str(r.max_drawdown_pct), *[None if x is None else (x - DAY).days for x in r[3:]])
           for r in performance.drawdowns(staging(spark, rows)).collect()}
    assert got == {"twice": (7, "50.00", 1, 2, 3), "rising": (3, "0.00", None, None, None), "lost": (3, "75.00", 1, 3, None)}


def _raw(spark, rows):
    names = [f.name for f in RAW_SCHEMA.fields]
    return spark.createDataFrame([tuple({**dict.fromkeys(names), "id": "a", "marketCapUsd": "50", "load_date": DAY, **r}[n] for n in names) for r in rows], RAW_SCHEMA)


def test_candles_follow_the_loaders_clock(spark):
    said = [("2026-02-01 00:00:00", "5"), ("2026-02-01 00:00:00", "6"), ("2026-02-01 23:59:59", "4"), ("2026-02-02 00:00:00", "9"),
            ("2026-02-02 00:00:00", "9"), ("no clock", "100"), ("2026-02-02 05:00:00", "n/a")]
    got = {(r.grain, str(r.period_start)): tuple(int(x) for x in r[3:])
           for r in trading.price_candles(_raw(spark, [{"load_datetime": t, "priceUsd": p} for t, p in said])).collect()}
    assert got == {("day", "2026-02-01"): (6, 6, 4, 4, 2), ("day", "2026-02-02"): (9, 9, 9, 9, 1), ("week", "2026-01-26"): (6, 6, 4, 4, 2),
                   ("week", "2026-02-02"): (9, 9, 9, 9, 1), ("month", "2026-02-01"): (6, 9, 4, 9, 3)}


def test_a_trading_day_is_replaced_alone(spark, scratch_dir):
    base = {"load_datetime": "2026-02-01 00:00:00", "priceUsd": "2", "volumeUsd24Hr": "-5", "supply": "n/a", "maxSupply": "0"}
    raw = _raw(spark, [base, {**base, "load_date": DAY + dt.timedelta(1)}])
    raw.write.partitionBy("load_date").parquet(f"{scratch_dir}/raw")
    trading.build_trading_activity(raw.withColumn("volumeUsd24Hr", F.lit("1")), f"{scratch_dir}/activity")
    trading.refresh_trading_day(spark, f"{scratch_dir}/raw", f"{scratch_dir}/activity", DAY)
    got = {(r.load_date - DAY).days: r for r in spark.read.parquet(f"{scratch_dir}/activity").collect()}
    assert {d: str(r.turnover_pct) for d, r in got.items()} == {0: "-10.00", 1: "2.00"}
    assert (got[0].supply, got[0].issued_pct, got[0].diluted_cap) == (None, None, Decimal("0.00"))
