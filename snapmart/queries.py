"""Every job and report bound to a directory of input tables.

Each function takes a session and the directory that holds the input tables
(``<dir>/<table>.parquet``) and returns the result as a DataFrame. Reports
are lazy plans. Whole jobs and streams (``build_models``, ``daily_refresh``,
``backfill_replay``, ``summary_incremental``, ``streaming_*``) and the data
checks run their writes when called, under a new folder of the session's
``spark.checkpoint.dir``, and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.plans import (
    checks, compaction, core, dimension, history, ingest, models, performance, reconcile, scheduler_log,
    summary_versions, trading, withdrawal,
)
from snapmart.sinks.versions import read_versioned
from snapmart.sinks.work import new_work_dir
from snapmart.sources import responses as api
from snapmart.sources.tables import read_table
from snapmart.streaming import core as stream_core
from snapmart.streaming import ingest as stream_ingest


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "asset_history")


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.staging_assets(_history(spark, tables_dir))


def upsert_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appended history merged to one current row per asset and day."""
    return models.current_history(_history(spark, tables_dir))


def staging_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging model over the history table."""
    return _staging(spark, tables_dir)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of the newest date in the history table."""
    return models.latest_staging(_history(spark, tables_dir))


def enriched_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched model: staging plus shares, labels and USD change."""
    return models.enriched_assets(_staging(spark, tables_dir))


def mart_top_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-assets mart: ranks 100 or better on every date."""
    return models.top_assets(models.enriched_assets(_staging(spark, tables_dir)))


def mart_market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship mart: the newest day's market overview."""
    return models.market_overview(_history(spark, tables_dir))


def market_overview_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market overview for every date."""
    return models.overview_by_day(_staging(spark, tables_dir))


def market_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's share of its own day's market cap."""
    return models.market_share_by_day(_staging(spark, tables_dir))


def benchmark_caps_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily BTC and ETH rows with their share of the day's market cap."""
    return models.benchmark_caps_daily(_staging(spark, tables_dir))


def category_matrix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets and market cap per date and label pair."""
    return models.category_matrix_daily(models.enriched_assets(_staging(spark, tables_dir)))


def symbol_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates where several assets share one ticker symbol."""
    return models.symbol_collisions(_staging(spark, tables_dir))


def price_change_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported 24-hour change against the day-over-day change in history."""
    return models.price_change_drift(_staging(spark, tables_dir))


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cap-weighted price index of the whole market, chained from date to date."""
    return performance.market_index(_staging(spark, tables_dir))


def asset_period_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price change of every asset over the past 7, 30 and 90 days, on every date."""
    return performance.period_returns(_staging(spark, tables_dir))


def bitcoin_comovement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation and beta of every asset's daily change with bitcoin's."""
    return performance.comovement(_staging(spark, tables_dir))


def asset_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The worst fall of every asset from an earlier peak, and its recovery."""
    return performance.drawdowns(_staging(spark, tables_dir))


def asset_dimension_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which symbol, name and rank category each asset had, and from when to when."""
    return dimension.asset_periods(_staging(spark, tables_dir))


def approx_change_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the 24-hour change per date."""
    return models.change_quantiles_daily(_staging(spark, tables_dir))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_assets")


def cast_raw_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row typed into the nine core columns."""
    return core.cast_raw_assets(_raw(spark, tables_dir))


def build_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean core table of the whole raw layer."""
    return core.build_core(_raw(spark, tables_dir))


def price_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low and close price of every asset per day, week and month, from all raw runs."""
    return trading.price_candles(_raw(spark, tables_dir))


def build_trading_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, supply and average price per asset and date, written by load date and read back."""
    path = f"{new_work_dir(spark, 'trading_activity')}/activity"
    trading.build_trading_activity(_raw(spark, tables_dir), path)
    return spark.read.parquet(path).select(*trading.ACTIVITY_COLUMNS)


def audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, valid and kept per load date."""
    return core.audit_counts(_raw(spark, tables_dir))


def rejected_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows the refine step drops, with the reason."""
    return core.rejected_raw_rows(_raw(spark, tables_dir))


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unreadable values per date and field."""
    return core.raw_null_profile(_raw(spark, tables_dir))


def late_labelled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs labelled with a date other than the day they ran."""
    return core.late_labelled_runs(_raw(spark, tables_dir))


def approx_distinct_assets_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct assets per raw load date."""
    return core.approx_distinct_assets_daily(_raw(spark, tables_dir))


def raw_day_overwrite_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw layer left after replaying every run with partition overwrite."""
    return core.last_run_per_date(_raw(spark, tables_dir))


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def envelope_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every HTTP-200 response body."""
    return api.validate_envelopes(_responses(spark, tables_dir))


def envelope_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every valid envelope."""
    return api.flatten_envelopes(_responses(spark, tables_dir))


def record_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record fields and their JSON kinds across valid envelopes."""
    return api.record_field_inventory(_responses(spark, tables_dir))


def source_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: accepted attempt, attempts used and outcome."""
    return api.source_snapshots(_responses(spark, tables_dir))


def ingest_raw_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw layer built from the landed responses."""
    return ingest.ingest_raw(_responses(spark, tables_dir))


def responses_to_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The core table built straight from the landed responses."""
    return ingest.responses_to_core(_responses(spark, tables_dir))


def fetch_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes, attempts and failure kinds per execution date."""
    return ingest.fetch_retry_report(_responses(spark, tables_dir))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p95 attempt duration per execution date."""
    return ingest.latency_quantiles(_responses(spark, tables_dir))


def _task_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "task_runs")


def resume_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily run, the task to restart from."""
    return scheduler_log.resume_points(_task_runs(spark, tables_dir))


def restart_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks each unfinished daily run still has to run, runs in date order."""
    return scheduler_log.restart_plan(_task_runs(spark, tables_dir))


def missed_logical_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates each job instance skipped."""
    return scheduler_log.missed_logical_dates(_task_runs(spark, tables_dir))


def task_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, outcomes, retries and mean duration per task."""
    return scheduler_log.task_attempt_summary(_task_runs(spark, tables_dir))


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core rows of the whole raw layer fitted to history, as one first load (batch 1)."""
    return history.history_rows(core.build_core(_raw(spark, tables_dir)), 1)


def history_null_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core rows a strict history load would reject, with their NULL columns."""
    return history.null_rejects(core.build_core(_raw(spark, tables_dir)))


def history_month_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a version merge would remove, per month partition."""
    return history.month_stats(_history(spark, tables_dir))


def history_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset-days written by more than one batch."""
    return history.version_conflicts(_history(spark, tables_dir))


def check_unique_asset_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (asset_id, load_date) uniqueness check on history as appended."""
    return history.duplicate_keys(_history(spark, tables_dir))


def reconcile_core_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, how the clean core table and the stored history differ."""
    return reconcile.reconcile_core(core.build_core(_raw(spark, tables_dir)), _history(spark, tables_dir))


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The furthest layer that holds each skipped date's data."""
    return reconcile.backfill_plan(_task_runs(spark, tables_dir), _history(spark, tables_dir), _raw(spark, tables_dir),
                                   _responses(spark, tables_dir))


def summary_version_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's summary figures after every history batch."""
    return history.summary_version_log(_history(spark, tables_dir))


def check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enabled data check on the models built from history."""
    models_ = checks.published_models(_history(spark, tables_dir))
    return checks.check_suite(models_, read_table(spark, tables_dir, "quality_rules"))


def check_violation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows breaking a row-level data check."""
    models_ = checks.published_models(_history(spark, tables_dir))
    return checks.check_violations(models_, read_table(spark, tables_dir, "quality_rules"))


def history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table appended by month and then compacted to its current rows."""
    path = f"{new_work_dir(spark, 'history_compaction')}/history"
    compaction.append_batches(_history(spark, tables_dir), path)
    compaction.compact_history(spark, path)
    return read_versioned(spark, path)


def withdraw_history_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changes when the newest batch of every date loaded more than once is withdrawn from history."""
    work = new_work_dir(spark, "withdraw_history_batches")
    compaction.append_batches(_history(spark, tables_dir), f"{work}/history")
    return withdrawal.withdraw_batches(spark, f"{work}/history", f"{work}/quarantine",
                                       withdrawal.newest_reloads(_history(spark, tables_dir)))


def summary_batches_applied(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dates each history batch recomputed in the daily summary, and whether their figures changed."""
    path = f"{new_work_dir(spark, 'summary_batches_applied')}/summary"
    summary_versions.apply_batches(_history(spark, tables_dir), path)
    return read_versioned(spark, path).select(
        "batch_id", "load_date", "batch_order", "summary_version", "total_assets", "figures_changed")
