"""Each operator of the library applied on its own to the stored tables.

These are the building blocks of the jobs in ``snapmart.queries``, each run
over whole tables so that it can be inspected, timed and tested by itself:
scans and sinks, projections and filters, the benchmark join, aggregates,
windows, the rank cut-off, column functions, and the four check kinds.
Sinks write under a new folder of the session's shared checkpoint folder
and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.exact import percent_of_amount
from snapmart.functions.labels import market_sentiment, month_key, movement_category, rank_category
from snapmart.functions.text import clock_from_instant, instant_from_clock
from snapmart.operators import quality
from snapmart.operators.dedup import keep_latest
from snapmart.operators.extremes import arg_max, arg_min
from snapmart.operators.shares import share_of_total
from snapmart.plans import core, history, ingest, jobs, models, summary
from snapmart.schemas import CAP, RAW_SCHEMA
from snapmart.sinks.tables import append_to_warehouse, overwrite_partitions, publish_table, publish_view
from snapmart.sinks.work import new_work_dir
from snapmart.sources.tables import read_catalog_table, read_day, read_if_exists, read_table, table_path


def _raw(spark, d):
    return read_table(spark, d, "raw_assets")


def _history(spark, d):
    return read_table(spark, d, "asset_history")


def _staging(spark, d):
    return models.staging_assets(_history(spark, d))


def scan_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows of the newest load date, read with a filter on the date column."""
    raw = _raw(spark, tables_dir)
    day = raw.select(F.max("load_date")).first()[0]
    return read_day(spark, table_path(tables_dir, "raw_assets"), day)


def scan_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history entered in the catalog as a table and read by its name; no row is copied."""
    name = f"asset_history_{uuid.uuid4().hex}"
    spark.catalog.createTable(name, path=table_path(tables_dir, "asset_history"), source="parquet")
    return read_catalog_table(spark, name)


def sink_partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core written twice with partition overwrite by load_date, then read back.

    The second write replaces the same partitions, so the result equals one
    write: reruns are idempotent.
    """
    path = f"{new_work_dir(spark, 'sink_partition_overwrite')}/core"
    rows = core.build_core(_raw(spark, tables_dir))
    overwrite_partitions(rows, path, cluster_by=("asset_id",))
    overwrite_partitions(rows, path, cluster_by=("asset_id",))
    return spark.read.parquet(path).select(*rows.columns)


def sink_warehouse_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core appended as one batch to a catalog table partitioned by month, read back by name."""
    name = f"history_{uuid.uuid4().hex}"
    append_to_warehouse(history.history_rows(core.build_core(_raw(spark, tables_dir)), 1), name,
                        options={"path": f"{new_work_dir(spark, 'sink_warehouse_append')}/history"})
    return spark.table(name)


def materialize_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging published as a view and the top-assets mart as a rebuilt table; the table."""
    staging = _staging(spark, tables_dir)
    publish_view(staging, "staging_assets")
    root = new_work_dir(spark, "materialize_model")
    publish_table(models.top_assets(models.enriched_assets(spark.table("staging_assets"))), root, "top_assets")
    return spark.table("top_assets")


def stamp_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flattened record of the landed responses stamped with its request's date and load time."""
    responses = read_table(spark, tables_dir, "api_responses")
    records = ingest.ingest_raw(responses).drop("load_date", "load_datetime")
    day, loaded_at = responses.select(F.max("load_date"), F.max("requested_at")).first()
    return ingest.stamp_load(records, day, loaded_at)


def cast_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows typed into the nine core columns (bad text becomes NULL)."""
    return core.cast_raw_assets(_raw(spark, tables_dir))


def filter_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw rows whose price and market cap are both present and above zero."""
    typed = core.cast_raw_assets(_raw(spark, tables_dir))
    return typed.where(core.is_valid(F.col("price_usd"), F.col("market_cap")))


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed raw rows kept once per (asset_id, load_date) in the refine step's order."""
    valid = filter_positive(spark, tables_dir)
    return keep_latest(valid, ["asset_id", "load_date"], core.core_order())


def rename_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current history renamed to the reporting vocabulary."""
    return models.rename_to_staging(models.current_history(_history(spark, tables_dir)))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core rows fitted to the never-NULL history columns (NULLs stored as '' or 0)."""
    return history.conform(core.build_core(_raw(spark, tables_dir)))


def filter_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market caps of the exact 'BTC' and 'ETH' rows on the newest date."""
    return models.latest_staging(_history(spark, tables_dir)).where(F.col("symbol").isin("BTC", "ETH")).select("load_date", "asset_id", "symbol", "market_cap")


def cross_join_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date's total market cap paired with every BTC row and every ETH row of that date."""
    def caps(symbol: str):
        return F.collect_list(F.when(F.col("symbol") == symbol, F.col("market_cap")))

    days = _staging(spark, tables_dir).groupBy("load_date").agg(
        F.try_sum("market_cap").cast(CAP).alias("total_market_cap"), caps("BTC").alias("btc"), caps("ETH").alias("eth"))
    with_btc = days.select("load_date", "total_market_cap", F.explode("btc").alias("btc_market_cap"), "eth")
    return with_btc.select("load_date", "total_market_cap", "btc_market_cap", F.explode("eth").alias("eth_market_cap"))


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date of current history: count, cap totals and means, price extremes, mean change."""
    figures = summary.daily_figures(models.current_history(_history(spark, tables_dir)))
    return figures.select("load_date", "total_assets", "total_market_cap", "avg_market_cap", "avg_price",
                          "max_price", "min_price", "avg_change_24h")


def daily_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date of current history: the eight breadth counts."""
    figures = summary.daily_figures(models.current_history(_history(spark, tables_dir)))
    return figures.select("load_date", "growing_count", "declining_count", "top_10_count", "top_50_count",
                          "strong_growth_count", "growth_count", "decline_count", "strong_decline_count")


def market_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total market cap and mean 24-hour change on the newest date."""
    latest = models.latest_staging(_history(spark, tables_dir))
    return latest.groupBy("load_date").agg(
        F.try_sum("market_cap").cast(CAP).alias("total_market_cap"),
        F.avg("price_change_24h_pct").cast("double").alias("avg_change_24h"))


def arg_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: symbols with the highest price, greatest and least change (ties to the smallest)."""
    staging = _staging(spark, tables_dir)
    change = F.col("price_change_24h_pct")
    return staging.groupBy("load_date").agg(
        arg_max(F.col("symbol"), F.col("price_usd")).alias("highest_price_symbol"),
        arg_max(F.col("symbol"), change).alias("top_gainer_symbol"),
        arg_min(F.col("symbol"), change).alias("top_loser_symbol"))


def market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staging row's share of the market cap of all rows of all dates."""
    shared = share_of_total(_staging(spark, tables_dir), "market_cap", "market_share_pct")
    return shared.select("asset_id", "load_date", "market_cap", "market_share_pct")


def rank_cutoff_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows ranked 100 or better, newest date first, then by rank."""
    staging = _staging(spark, tables_dir)
    return (staging.where(F.col("market_rank") <= 100)
            .orderBy(F.col("load_date").desc(), F.col("market_rank").asc()))


def rank_category_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rank label of every staging row."""
    return _staging(spark, tables_dir).select("asset_id", "load_date", "market_rank",
                                              rank_category(F.col("market_rank")).alias("rank_category"))


def movement_category_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movement label of every staging row."""
    return _staging(spark, tables_dir).select(
        "asset_id", "load_date", "price_change_24h_pct",
        movement_category(F.col("price_change_24h_pct")).alias("price_movement_category"))


def market_sentiment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment label of each date's mean 24-hour change."""
    staging = _staging(spark, tables_dir)
    mean = staging.groupBy("load_date").agg(F.avg("price_change_24h_pct").alias("avg_change_24h"))
    return mean.select("load_date", F.col("avg_change_24h").cast("double"),
                       market_sentiment(F.col("avg_change_24h")).alias("market_sentiment"))


def price_change_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price times 24-hour change over 100, rounded half away from zero to cents, per staging row."""
    return _staging(spark, tables_dir).select(
        "asset_id", "load_date", "price_usd", "price_change_24h_pct",
        percent_of_amount(F.col("price_usd"), F.col("price_change_24h_pct")).alias("price_change_usd"))


def dominance_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark row's share of its date's total market cap, half up to 2 places."""
    return models.benchmark_caps_daily(_staging(spark, tables_dir)).select(
        "load_date", "asset_id", "symbol", "dominance_pct")


def load_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw runs' clock text read as instants on UTC+3 and written back as text."""
    runs = _raw(spark, tables_dir).select("load_date", "load_datetime").distinct()
    instant = instant_from_clock(F.col("load_datetime"))
    return runs.select("load_date", "load_datetime", instant.alias("loaded_at"),
                       clock_from_instant(instant).alias("clock_text"))


def month_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of appended history per month partition key."""
    return (_history(spark, tables_dir).groupBy(month_key(F.col("load_date")).alias("load_month"))
            .agg(F.count(F.lit(1)).alias("rows")))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows whose symbol is NULL (none, since history never holds NULL)."""
    return _staging(spark, tables_dir).where(quality.not_null("symbol"))


def check_accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows whose rank is below 1 (ranks stored as 0 for a missing rank)."""
    return _staging(spark, tables_dir).where(quality.accepted_range("market_rank", min_value=1))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct movement labels of enriched rows outside the accepted list, with their rows."""
    enriched = models.enriched_assets(_staging(spark, tables_dir))
    bad = quality.accepted_values("price_movement_category", ("Strong_Growth", "Growth", "Decline", "Strong_Decline"))
    return enriched.where(bad).groupBy("price_movement_category").agg(F.count(F.lit(1)).alias("rows"))


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(asset_id, load_date) pairs occurring more than once in staging (none once resolved)."""
    return quality.duplicate_combinations(_staging(spark, tables_dir), ["asset_id", "load_date"])


def ingest_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest execution date's accepted snapshots landed in a raw layer and read back."""
    responses = read_table(spark, tables_dir, "api_responses")
    day = responses.select(F.max("load_date")).first()[0]
    root = new_work_dir(spark, "ingest_raw")
    jobs.ingest_day(responses, root, day)
    raw = read_if_exists(spark, f"{root}/raw")
    if raw is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    return raw.select(*ingest.RAW_COLUMNS)
