"""Reporting models over the warehouse history.

``staging_assets`` resolves appended history to one current row per asset and
day and renames it to the reporting vocabulary; everything else here is built
on it. Each function takes and returns DataFrames, so a chain of models is
one Catalyst plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.exact import percent_half_up, percent_of_amount
from snapmart.functions.labels import month_key, movement_category, rank_category, sentiment_of_sum
from snapmart.operators.dedup import resolve_versions
from snapmart.operators.extremes import arg_max, arg_min
from snapmart.operators.shares import share_of_total, with_group_total
from snapmart.operators.snapshot import newest_date
from snapmart.schemas import (
    CORE_COLUMNS, ENRICHED_COLUMNS, HISTORY_COLUMNS, OVERVIEW_COLUMNS, SHARE, STAGING_COLUMNS,
    STAGING_RENAMES, TOP_ASSETS_COLUMNS,
)

# Benchmark symbols of the market overview and the columns of their dominance.
BENCHMARKS = (("BTC", "btc_dominance_pct"), ("ETH", "eth_dominance_pct"))


def current_history(history: DataFrame) -> DataFrame:
    """Appended history resolved to one row per (asset_id, load_date)."""
    return resolve_versions(history.select(*HISTORY_COLUMNS))


def rename_to_staging(current: DataFrame) -> DataFrame:
    """Rename resolved history columns to the reporting vocabulary."""
    return current.withColumnsRenamed(STAGING_RENAMES).select(*STAGING_COLUMNS)


def staging_assets(history: DataFrame) -> DataFrame:
    """Staging model: current history, one row per asset and day, renamed.

    Values are kept as stored, including the '' and 0 that stand for missing
    values in history.
    """
    return rename_to_staging(current_history(history))


def latest_staging(history: DataFrame) -> DataFrame:
    """Staging rows of the newest date in the whole history.

    The date is found on the history itself (a one-column aggregate) and the
    filter is applied before versions are resolved, which is equivalent
    because versions are resolved per (asset_id, load_date); only that
    date's rows are read and shuffled.
    """
    day = newest_date(history)
    newest = F.col("load_date") == day
    if "load_month" in history.columns:
        # History stored by month: the same date as a partition filter, which
        # Spark evaluates once the subquery ran and uses to skip every other month.
        newest = newest & (F.col("load_month") == month_key(day))
    return staging_assets(history.where(newest))


def enriched_assets(staging: DataFrame, share_partition: Sequence[str] = ()) -> DataFrame:
    """Staging plus market share, rank and movement labels and USD change.

    ``market_share_pct`` is the share of the sum of market cap over all rows
    of all dates, so shares shrink as dates accumulate; pass
    ``share_partition=("load_date",)`` for a per-day share instead.
    ``price_change_usd`` applies the 24-hour percentage to the current
    price, rounded half away from zero to cents.
    """
    shared = share_of_total(staging, "market_cap", "market_share_pct", share_partition)
    return shared.select(
        *STAGING_COLUMNS,
        F.col("market_share_pct").cast(SHARE).alias("market_share_pct"),
        rank_category(F.col("market_rank")).alias("rank_category"),
        movement_category(F.col("price_change_24h_pct")).alias("price_movement_category"),
        percent_of_amount(F.col("price_usd"), F.col("price_change_24h_pct")).alias("price_change_usd"),
    ).select(*ENRICHED_COLUMNS)


def top_assets(enriched: DataFrame, max_rank: int = 100) -> DataFrame:
    """Rows ranked ``max_rank`` or better on every date, newest date first.

    A rank threshold, not a row limit: ranks filtered out upstream leave
    gaps. Shares were computed on all rows before the cut.
    """
    return (
        enriched.where(F.col("market_rank") <= max_rank)
        .select(*TOP_ASSETS_COLUMNS)
        .orderBy(F.col("load_date").desc(), F.col("market_rank").asc())
    )


def _day_figures(staging: DataFrame, benchmarks=BENCHMARKS) -> DataFrame:
    """Per date: market totals, mean change, leading symbols and benchmark caps.

    The market caps of each benchmark symbol's rows are gathered in the same
    aggregate (only rows whose symbol is exactly that benchmark, a handful a
    day), so the overview needs one pass and one shuffle over staging.
    """
    change = F.col("price_change_24h_pct")
    caps = [F.collect_list(F.when(F.col("symbol") == F.lit(symbol), F.col("market_cap"))).alias(f"__{column}_caps")
            for symbol, column in benchmarks]
    return staging.groupBy("load_date").agg(
        F.try_sum("market_cap").alias("total_market_cap"),
        F.sum(change).alias("__change_sum"),
        F.count(change).alias("__change_n"),
        F.avg(change).cast("double").alias("avg_change_24h"),
        arg_max(F.col("symbol"), F.col("price_usd")).alias("highest_price_symbol"),
        arg_max(F.col("symbol"), change).alias("top_gainer_symbol"),
        arg_min(F.col("symbol"), change).alias("top_loser_symbol"),
        *caps,
    )


def overview_by_day(staging: DataFrame, benchmarks=BENCHMARKS) -> DataFrame:
    """The market overview computed for every date of ``staging``.

    One row per date and per combination of one row of each benchmark
    symbol on that date (exact, case-sensitive symbols): none when a
    benchmark is missing, several when a symbol is shared by several assets.
    """
    out = _day_figures(staging, benchmarks)
    for _, column in benchmarks:
        out = out.withColumn(f"__{column}_cap", F.explode(f"__{column}_caps"))
    return out.select(
        "load_date",
        F.col("total_market_cap").cast("decimal(38,2)").alias("total_market_cap"),
        *[percent_half_up(F.col(f"__{c}_cap"), F.col("total_market_cap")).cast(SHARE).alias(c)
          for _, c in benchmarks],
        "avg_change_24h",
        "highest_price_symbol",
        "top_gainer_symbol",
        "top_loser_symbol",
        sentiment_of_sum(F.col("__change_sum"), F.col("__change_n")).alias("market_sentiment"),
    )


def market_overview(history: DataFrame, benchmarks=BENCHMARKS) -> DataFrame:
    """Flagship mart: the newest day's market overview.

    Total market cap, each benchmark's dominance (rounded half up to 2
    places), mean 24-hour change, the symbols with the highest price,
    greatest and least change (ties to the smallest symbol) and a sentiment
    label on the mean change.
    """
    return overview_by_day(latest_staging(history), benchmarks).select(*OVERVIEW_COLUMNS)


def market_overview_of_staging(staging: DataFrame, benchmarks=BENCHMARKS) -> DataFrame:
    """The market overview of an already resolved staging table."""
    day = newest_date(staging)
    return overview_by_day(staging.where(F.col("load_date") == day), benchmarks).select(*OVERVIEW_COLUMNS)


def overview_of_core(core_rows: DataFrame, benchmarks=BENCHMARKS) -> DataFrame:
    """The market overview of a core table (one row per asset and day, no versions)."""
    staging = core_rows.select(*CORE_COLUMNS).withColumnsRenamed(STAGING_RENAMES).select(*STAGING_COLUMNS)
    return market_overview_of_staging(staging, benchmarks)


def market_share_by_day(staging: DataFrame) -> DataFrame:
    """Each row's share of its own day's total market cap."""
    with_total = with_group_total(staging, "market_cap", "day_market_cap", ("load_date",))
    return with_total.select(
        "asset_id", "load_date", "market_cap",
        F.col("day_market_cap").cast("decimal(38,2)").alias("day_market_cap"),
        percent_half_up(F.col("market_cap"), F.col("day_market_cap")).cast(SHARE).alias("market_share_pct"),
    )


def benchmark_caps_daily(staging: DataFrame, symbols: Sequence[str] = ("BTC", "ETH")) -> DataFrame:
    """Daily series of the benchmark rows with their share of the day's total cap."""
    totals = staging.groupBy("load_date").agg(F.try_sum("market_cap").alias("day_market_cap"))
    rows = staging.where(F.col("symbol").isin(*symbols)).select("load_date", "asset_id", "symbol", "market_cap")
    return rows.join(totals, "load_date", "inner").select(
        "load_date", "asset_id", "symbol", "market_cap",
        F.col("day_market_cap").cast("decimal(38,2)").alias("day_market_cap"),
        percent_half_up(F.col("market_cap"), F.col("day_market_cap")).cast(SHARE).alias("dominance_pct"),
    )


def category_matrix_daily(enriched: DataFrame) -> DataFrame:
    """Per date, assets and market cap in each (rank, movement) label pair present."""
    return enriched.groupBy("load_date", "rank_category", "price_movement_category").agg(
        F.count(F.lit(1)).alias("assets"),
        F.try_sum("market_cap").cast("decimal(38,2)").alias("market_cap"),
    )


def symbol_collisions(staging: DataFrame) -> DataFrame:
    """(date, symbol) pairs shared by more than one asset, with the assets.

    Symbols compare exactly, so '' is a symbol too and 'btc' differs from
    'BTC'. Staging holds one row per asset and day, so rows are assets.
    """
    return (
        staging.groupBy("load_date", "symbol")
        .agg(F.count(F.lit(1)).alias("asset_count"), F.sort_array(F.collect_list("asset_id")).alias("asset_ids"))
        .where(F.col("asset_count") > 1)
    )


def change_quantiles_daily(staging: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the 24-hour change per date.

    ``percentile_approx`` keeps a mergeable sketch per date, so the work is
    one partial aggregate however many rows a date holds; with the default
    accuracy the rank error is at most 1/10000 of the date's rows.
    """
    change = F.col("price_change_24h_pct").cast("double")
    q = F.percentile_approx(change, [0.1, 0.5, 0.9], accuracy)
    return staging.groupBy("load_date").agg(F.count(F.lit(1)).alias("row_total"), q.alias("__q")).select(
        "load_date", "row_total",
        F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p90"),
    )


def price_change_drift(staging: DataFrame) -> DataFrame:
    """Provider's 24-hour change next to the change seen in history.

    For every staging row with an earlier date of the same asset: the
    previous date and price, the days between, the change from that price
    in percent (exact, half up to 2 places) and the drift of the reported
    change from it. The reported change uses the provider's own base, so
    drift flags stale or inconsistent quotes when ``days_between`` is 1.
    The window runs per asset over its days, so a group is at most one row
    per calendar day.
    """
    w = Window.partitionBy("asset_id").orderBy("load_date")
    prev = staging.select(
        "asset_id", "load_date", "price_usd", "price_change_24h_pct",
        F.lag("load_date").over(w).alias("prev_load_date"),
        F.lag("price_usd").over(w).alias("prev_price_usd"),
    ).where(F.col("prev_load_date").isNotNull())
    actual = percent_half_up(F.col("price_usd") - F.col("prev_price_usd"), F.col("prev_price_usd"))
    return prev.select(
        "asset_id", "load_date", "prev_load_date",
        F.datediff("load_date", "prev_load_date").alias("days_between"),
        "price_usd", "prev_price_usd",
        F.col("price_change_24h_pct").alias("reported_change_pct"),
        actual.cast("decimal(38,2)").alias("actual_change_pct"),
    ).withColumn("drift_pct", (F.col("reported_change_pct") - F.col("actual_change_pct").cast("decimal(30,2)"))
                 .cast("decimal(38,8)"))
