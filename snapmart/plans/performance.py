"""How prices developed: a market index, returns over periods, and movement with bitcoin.

All functions take staging rows (one per asset and day). Windows run per
asset over its days or over one row per date, so no group grows beyond the
calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.exact import percent_half_up, ratio_digits


def market_index(staging: DataFrame) -> DataFrame:
    """Chain-linked index of all prices, weighted by market cap, 100 on the first date.

    A date's growth is the mean price ratio to the snapshot date before it,
    weighted by the caps of that earlier date, over the assets present on
    both. An asset that is listed, delisted or left out of a snapshot is no
    member there and moves nothing. Assets without a positive earlier price
    and cap are no members either. A date without members has no growth and
    keeps the index as it was.
    """
    by_date = Window.orderBy("load_date")  # one row per date
    dates = staging.select("load_date").distinct().withColumn("__before", F.lag("load_date").over(by_date))
    by_asset = Window.partitionBy("asset_id").orderBy("load_date")
    pairs = staging.select(
        "load_date", F.col("price_usd").alias("price"), F.lag("load_date").over(by_asset).alias("__before"),
        F.lag("price_usd").over(by_asset).alias("base"), F.lag("market_cap").over(by_asset).alias("cap"),
    ).where((F.col("base") > 0) & (F.col("cap") > 0))
    weight = F.col("cap").cast("double")
    ratio = F.col("price").cast("double") / F.col("base").cast("double")
    # An asset's last row may be older than the snapshot before: such pairs meet no date.
    growth = pairs.groupBy("load_date", "__before").agg(
        F.count(F.lit(1)).alias("members"), (F.sum(weight * ratio) / F.sum(weight)).alias("growth"))
    linked = dates.join(growth, ["load_date", "__before"], "left")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return linked.select(
        "load_date", F.coalesce("members", F.lit(0)).cast("long").alias("members"), "growth",
        (F.lit(100.0) * F.product(F.coalesce("growth", F.lit(1.0))).over(so_far)).alias("index_value"))


def period_returns(staging: DataFrame, days: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Price change of every asset and date over each number of ``days``, in percent.

    The base of a change is the asset's newest row at least so many days
    back, however old. Changes are exact, rounded half away from zero to 2
    places, and NULL without a base of a positive price. The bases are looked
    up by range frames of one window, so staging is sorted once for all periods.
    """
    day = F.unix_date("load_date")
    by_day = Window.partitionBy("asset_id").orderBy(day)
    bases = [F.last("price_usd").over(by_day.rangeBetween(Window.unboundedPreceding, -n)).alias(f"__base_{n}") for n in days]
    rows = staging.select("asset_id", "load_date", "symbol", "price_usd", *bases)
    return rows.select("asset_id", "load_date", "symbol", "price_usd", *[
        percent_half_up(F.col("price_usd") - F.col(f"__base_{n}"), F.col(f"__base_{n}")).alias(f"change_{n}d_pct")
        for n in days])


def comovement(staging: DataFrame, benchmark: str = "bitcoin") -> DataFrame:
    """Correlation and beta of each asset's daily change with that of ``benchmark``.

    Dates on which both have a row are compared. Both figures are NULL for a
    single date or if either change is the same on all these dates, which is
    decided on the stored decimals. Changes are taken relative to the least
    one before they become doubles, so small moves around a large value count
    in full.
    """
    change = F.col("price_change_24h_pct")
    market = staging.where(F.col("asset_id") == benchmark).select("load_date", change.alias("__market"))
    both = staging.where(F.col("asset_id") != benchmark).select("asset_id", "load_date", change.alias("__own")) \
        .join(market, "load_date")
    all_dates = Window.partitionBy("asset_id")

    def relative(name: str):
        return (F.col(name) - F.min(name).over(all_dates)).cast("double").alias(name)

    moves = both.select("asset_id", relative("__own"), relative("__market"))
    figures = moves.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("days"), F.max("__own").alias("own_range"), F.max("__market").alias("market_range"),
        F.covar_pop("__own", "__market").alias("shared"), F.stddev_pop("__own").alias("own"), F.stddev_pop("__market").alias("market"))
    moved = (F.col("own_range") > 0) & (F.col("market_range") > 0)
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("shared") / (F.col("own") * F.col("market"))))
    return figures.select(
        "asset_id", F.col("days").cast("long").alias("days"), F.when(moved, correlation).alias("correlation"),
        F.when(moved, F.col("shared") / (F.col("market") * F.col("market"))).alias("beta"))


def drawdowns(staging: DataFrame) -> DataFrame:
    """The worst fall of every asset from an earlier peak, one row per asset.

    A date's fall is measured from the greatest price up to that date. The
    trough is the first date of the greatest fall, told apart exactly and not
    by the rounded percentage; the peak is the latest earlier date with that
    greatest price, and the recovery the first later date that reaches it. An
    asset that never fell has 0 and no dates. Rows without a positive price
    are left out.
    """
    price, day = F.col("price_usd"), F.col("load_date")
    by_day = Window.partitionBy("asset_id").orderBy("load_date")
    newest_first = Window.partitionBy("asset_id").orderBy(day.desc())
    rows = staging.where(price > 0).select("asset_id", "load_date", "price_usd") \
        .withColumn("peak", F.max("price_usd").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    at_peak = F.when(price == F.col("peak"), day)
    rows = rows.select(
        "asset_id", "load_date", "price_usd", "peak",
        F.last(at_peak, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("peak_date"),
        # The next date that is a peak itself is the first to reach this row's peak again.
        F.last(at_peak, ignorenulls=True).over(newest_first.rowsBetween(Window.unboundedPreceding, -1)).alias("recovery_date"))
    # Below one peak the lowest price is the greatest fall; only these are compared as ratios.
    lowest = rows.groupBy("asset_id", "peak").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("price_usd", "load_date", "peak_date", "recovery_date")).alias("low"))
    worst = lowest.groupBy("asset_id").agg(F.sum("n").alias("snapshots"), F.min(F.struct(
        ratio_digits(F.col("low.price_usd"), F.col("peak")).alias("ratio"), F.col("low.load_date").alias("trough_date"),
        "peak", "low")).alias("w"))
    fell = F.col("w.low.price_usd") < F.col("w.peak")
    return worst.select(
        "asset_id", F.col("snapshots").cast("long").alias("snapshots"),
        percent_half_up(F.col("w.peak") - F.col("w.low.price_usd"), F.col("w.peak")).cast("decimal(5,2)").alias("max_drawdown_pct"),
        F.when(fell, F.col("w.low.peak_date")).alias("peak_date"), F.when(fell, F.col("w.trough_date")).alias("trough_date"),
        F.when(fell, F.col("w.low.recovery_date")).alias("recovery_date"))
