"""Prices and trading figures straight from the raw layer: price candles and trading activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.exact import amount_product, ratio_percent
from snapmart.functions.text import LOADER_ZONE, decimal_from_text
from snapmart.operators.dedup import keep_latest
from snapmart.plans.core import cast_raw_assets, core_order, is_valid, typed_fields
from snapmart.schemas import CORE_KEY
from snapmart.sinks.tables import overwrite_partitions
from snapmart.sources.tables import read_day

#: Start of a date's period for each grain of the candles.
GRAINS = ("day", "week", "month")
ACTIVITY_COLUMNS = ("asset_id", "load_date", "price_usd", "market_cap", "volume_usd", "supply", "max_supply", "vwap_usd",
                    "turnover_pct", "issued_pct", "diluted_cap")


def price_candles(raw: DataFrame) -> DataFrame:
    """Open, high, low and close price per asset and day, week (from Monday) and month.

    Every run's valid rows count, by the date on the loader's clock at which
    they were loaded; rows without a readable load time are left out, and
    repeated rows change nothing. Where one load time has several prices, the
    greatest opens or closes. A hot asset is cut down to one row per load time,
    then per day, before its longer periods are formed.
    """
    typed = cast_raw_assets(raw).where(is_valid(F.col("price_usd"), F.col("market_cap")) & F.col("load_datetime").isNotNull())
    quotes = typed.groupBy("asset_id", "load_datetime").agg(F.max("price_usd").alias("high"), F.min("price_usd").alias("low"))
    zone_hours = int(LOADER_ZONE[:3])
    local_day = F.date_from_unix_date(F.floor((F.unix_seconds("load_datetime") + 3600 * zone_hours) / 86400).cast("int"))
    at = F.struct("load_datetime", F.col("high").alias("price"))
    days = quotes.groupBy("asset_id", local_day.alias("day")).agg(
        F.min(at).alias("open"), F.max(at).alias("close"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.count(F.lit(1)).alias("quotes"))
    periods = F.array(*(F.struct(F.lit(g).alias("grain"), F.trunc("day", g).alias("period_start")) if g != "day"
                        else F.struct(F.lit(g).alias("grain"), F.col("day").alias("period_start")) for g in GRAINS))
    return days.select("asset_id", F.inline(periods), "open", "close", "high", "low", "quotes") \
        .groupBy("asset_id", "grain", "period_start").agg(
            F.min("open")["price"].alias("open_price"), F.max("high").alias("high_price"), F.min("low").alias("low_price"),
            F.max("close")["price"].alias("close_price"), F.sum("quotes").cast("long").alias("quotes"))


def trading_activity(raw: DataFrame) -> DataFrame:
    """Volume, supply and average price of every row of core, with the figures that follow from them.

    The raw row is the one core keeps; among rows that are equal in all core
    columns the greatest volume, supply, greatest possible supply and average
    price win, in this order. ``turnover_pct`` is the volume in percent of the
    market cap, ``issued_pct`` the supply in percent of what can ever exist,
    ``diluted_cap`` the cap if all of that existed. They are NULL where an
    input is missing or the result is too wide; no row is dropped for it.
    """
    own = {"volume_usd": decimal_from_text(F.col("volumeUsd24Hr"), 38, 2), "supply": decimal_from_text(F.col("supply"), 38, 8),
           "max_supply": decimal_from_text(F.col("maxSupply"), 38, 8), "vwap_usd": decimal_from_text(F.col("vwap24Hr"), 28, 8)}
    typed = raw.select(*[e.alias(n) for n, e in {**typed_fields(raw), **own}.items()])
    valid = typed.where(is_valid(F.col("price_usd"), F.col("market_cap")))
    kept = keep_latest(valid, CORE_KEY, [*core_order(), *(F.col(name).desc_nulls_last() for name in own)])
    return kept.withColumns({
        "turnover_pct": ratio_percent(F.col("volume_usd"), F.col("market_cap"), 2),
        "issued_pct": ratio_percent(F.col("supply"), F.col("max_supply"), 8),
        "diluted_cap": amount_product(F.col("price_usd"), F.col("max_supply")),
    }).select(*ACTIVITY_COLUMNS)


def build_trading_activity(raw: DataFrame, path: str) -> None:
    """Write the trading activity of ``raw`` to ``path`` by load date, replacing only the dates present."""
    overwrite_partitions(trading_activity(raw), path)


def refresh_trading_day(spark, raw_path: str, path: str, load_date) -> None:
    """Build one load date from the date-partitioned raw layer, reading only that day."""
    build_trading_activity(read_day(spark, raw_path, load_date), path)
