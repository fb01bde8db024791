"""Column functions: exact arithmetic, text casts, labels and the loader clock."""

from __future__ import annotations

import datetime as dt
import decimal
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from snapmart.functions.exact import mean_half_away, percent_half_up, percent_of_amount, whole_percent
from snapmart.functions.labels import market_sentiment, month_key, movement_category, rank_category, sentiment_of_sum
from snapmart.functions.text import clock_from_instant, decimal_from_text, instant_from_clock, int_from_text


def _round(x: Decimal, places: str) -> Decimal:
    return x.quantize(Decimal(places), rounding=ROUND_HALF_UP)


def test_exact_arithmetic_matches_decimal_rounding(spark):
    decimal.getcontext().prec = 100
    rnd = random.Random(7)
    rows = [(Decimal("1.00000000"), Decimal("0.50000000"), Decimal("1234496"), Decimal("10000000")),
            (Decimal("0.50000000"), Decimal("-1.00000000"), Decimal("0.01"), Decimal("0.02")),
            (Decimal("99999999999.99999999"), Decimal("-9999999.99999999"), Decimal("1"), Decimal("3"))]
    for _ in range(500):
        p = Decimal(rnd.randint(1, 10 ** rnd.randint(1, 20))).scaleb(-8)
        c = Decimal(rnd.randint(-10 ** rnd.randint(1, 12), 10 ** rnd.randint(1, 12))).scaleb(-8)
        part = Decimal(rnd.randint(0, 10 ** rnd.randint(1, 16))).scaleb(-2)
        rows.append((p, c, part, part + Decimal(rnd.randint(1, 10 ** rnd.randint(1, 16))).scaleb(-2)))
    df = spark.createDataFrame(rows, "p decimal(28,8), c decimal(18,8), part decimal(38,2), tot decimal(38,2)")
    out = df.select("*",
                    percent_of_amount(F.col("p"), F.col("c")).alias("usd"),
                    percent_half_up(F.col("part"), F.col("tot")).alias("pct"),
                    whole_percent(F.col("part"), F.col("tot")).alias("whole"),
                    mean_half_away(F.col("c"), F.lit(7).cast("long"), 8).alias("m8"),
                    mean_half_away(F.col("part"), F.lit(3).cast("long"), 2).alias("m2")).collect()
    for r in out:
        assert r.usd == _round(r.p * r.c / 100, "0.01")
        assert r.pct == _round(100 * r.part / r.tot, "0.01")
        assert r.whole == int(100 * r.part / r.tot)
        assert r.m8 == _round(r.c / 7, "0.00000001")
        assert r.m2 == _round(r.part / 3, "0.01")
    assert out[0].pct == Decimal("12.34")


def test_shares_and_means_are_exact_for_the_largest_values(spark):
    decimal.getcontext().prec = 100
    rnd, rows = random.Random(8), []
    for _ in range(500):
        total = Decimal(rnd.randint(1, 10 ** rnd.randint(20, 38) - 1)).scaleb(-2)
        part = Decimal(int(total * 100) * rnd.randint(0, 20000) // 20000).scaleb(-2)  # often next to a half
        rows.append((rnd.choice([1, -1]) * part, total, rnd.choice([1, 3, 1000, 10 ** 12 + 7])))
    largest = Decimal("9" * 36 + ".99")
    df = spark.createDataFrame([*rows, (largest, largest, 1)], "part decimal(38,2), tot decimal(38,2), n long")
    for r in df.select("*", percent_half_up(F.col("part"), F.col("tot")).alias("pct"), whole_percent(F.col("part"), F.col("tot")).alias("whole"),
                       mean_half_away(F.col("part"), F.col("n"), 2).alias("mean")).collect():
        assert (r.pct, r.whole, r["mean"]) == (_round(100 * r.part / r.tot, "0.01"), int(100 * r.part / r.tot), _round(r.part / r.n, "0.01"))


def test_shares_need_a_positive_total(spark):
    df = spark.createDataFrame([(Decimal("1"), Decimal("0")), (Decimal("1"), None)], "p decimal(38,2), t decimal(38,2)")
    assert [r[0] for r in df.select(percent_half_up(F.col("p"), F.col("t"))).collect()] == [None, None]


def test_text_casts(spark):
    # Made up for the test: the kinds of dirty text the provider sends.
    texts = [" 1.5e-3 ", "1.594723e+00", "\t12.345678905\t", "n/a", "NaN", "", "-", "null", "Infinity", "1e400",
             "0.000000004", "-0.000000005", "+3", "1.", ".5", "1,5", "0x10", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(decimal_from_text(F.col("s"), 28, 8).alias("d"), int_from_text(F.col("s")).alias("i")).collect()
    want = [Decimal("0.0015"), Decimal("1.594723"), Decimal("12.34567891"), None, None, None, None, None, None, None,
            Decimal("0"), Decimal("-0.00000001"), Decimal("3"), Decimal("1"), Decimal("0.5"), None, None, None]
    assert [r.d for r in got] == want
    assert [r.i for r in got][12] == 3 and all(r.i is None for i, r in enumerate(got) if i != 12)
    ranks = spark.createDataFrame([(" 7 ",), ("3.7",), ("",), ("2147483648",), ("-12",)], "s string")
    assert [r[0] for r in ranks.select(int_from_text(F.col("s"))).collect()] == [7, None, None, None, -12]


def test_loader_clock_round_trip(spark):
    df = spark.createDataFrame([("2025-07-23 09:07:33",), ("2025-12-31 23:59:59",), ("garbage",)], "t string")
    out = df.select(instant_from_clock(F.col("t")).alias("ts")).select(
        "ts", clock_from_instant(F.col("ts")).alias("back")).collect()
    assert out[0].ts == dt.datetime(2025, 7, 23, 6, 7, 33)  # the session runs on UTC
    assert [r.back for r in out] == ["2025-07-23 09:07:33", "2025-12-31 23:59:59", None]


def test_clock_text_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2025-03-30 02:30:00",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        texts = []
        for z in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", z)
            texts.append(df.select(clock_from_instant(instant_from_clock(F.col("t")))).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert texts == ["2025-03-30 02:30:00"] * 3


def test_labels_at_their_boundaries(spark):
    ranks = [0, 10, 11, 50, 51, 100, 101, None]
    changes = [Decimal(x) if x is not None else None for x in ("10.00000001", "10", "0.00000001", "0", "-9.99999999", "-10", None)]
    r = spark.createDataFrame([(x,) for x in ranks], "x int").select(rank_category(F.col("x"))).collect()
    assert [x[0] for x in r] == ["Top_10", "Top_10", "Top_50", "Top_50", "Top_100", "Top_100", "Other", "Other"]
    m = spark.createDataFrame([(x,) for x in changes], "x decimal(18,8)").select(movement_category(F.col("x"))).collect()
    assert [x[0] for x in m] == ["Strong_Growth", "Growth", "Growth", "Decline", "Decline", "Strong_Decline", "Strong_Decline"]
    s = spark.createDataFrame([(5.0,), (0.0,), (-5.0,), (5.01,), (0.001,)], "x double").select(market_sentiment(F.col("x"))).collect()
    assert [x[0] for x in s] == ["Bullish", "Bearish", "Very Bearish", "Very Bullish", "Bullish"]
    tiny = spark.createDataFrame([(Decimal("0.00000001"), 3)], "t decimal(28,8), n long")
    assert tiny.select(sentiment_of_sum(F.col("t"), F.col("n"))).first()[0] == "Bullish"
    d = spark.createDataFrame([(dt.date(2025, 11, 3),)], "d date")
    assert d.select(month_key(F.col("d"))).first()[0] == 202511
