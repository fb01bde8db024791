"""Undoing bad loads: batches taken out of appended history, and put back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.labels import month_key
from snapmart.plans.compaction import ORDER
from snapmart.plans.history import HISTORY_KEY
from snapmart.plans.models import current_history
from snapmart.plans.summary import daily_summary
from snapmart.sinks.tables import materialize
from snapmart.sinks.versions import append_rows, read_versioned, replace_partitions

ROW_KEY = (*HISTORY_KEY, "batch_id")


def newest_reloads(history: DataFrame) -> DataFrame:
    """The greatest batch of every date that several batches loaded (batch_id)."""
    dates = history.groupBy("load_date").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("batch_id"))
    return dates.where("first < batch_id").select("batch_id").distinct()


def withdrawal_changes(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Every asset and date whose current row changes when ``batches`` (batch_id) are withdrawn.

    ``restored_batch_id`` is the batch whose row becomes current instead, NULL
    if none is left; ``cap_change`` is its market cap less that of the row
    withdrawn, an absent row counting 0. Both current rows come from one
    aggregate, so a key with very many versions is cut down before the shuffle.
    """
    listed = batches.select("batch_id", F.lit(True).alias("listed")).distinct()
    row = F.struct("load_datetime", "batch_id", "market_cap", "listed")
    current = history.join(listed, "batch_id", "left").groupBy(*HISTORY_KEY).agg(
        F.max(row).alias("was"), F.max(F.when(F.col("listed").isNull(), row)).alias("now"))
    return current.where("was.listed").select(
        *HISTORY_KEY, F.col("was.batch_id").alias("withdrawn_batch_id"), F.col("now.batch_id").alias("restored_batch_id"),
        (F.coalesce("now.market_cap", F.lit(0).cast("decimal(38,2)")) - F.col("was.market_cap")).cast("decimal(38,2)").alias("cap_change"))


def withdraw_batches(spark: SparkSession, path: str, quarantine: str, batches: DataFrame, summary_path: str | None = None,
                     refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Take ``batches`` (batch_id) out of the history table at ``path``; return what changed.

    Withdrawn rows go to the table at ``quarantine`` first, so a job that stops
    midway loses none and can be run again. Only months that hold such rows are
    written anew. With ``summary_path`` the daily summary of the changed dates
    is computed again, stamped ``refreshed_at``; a date without rows leaves it.
    Withdrawing the same batches again changes nothing.
    """
    stored = read_versioned(spark, path)
    batches = materialize(batches.select("batch_id").distinct())
    withdrawn = stored.join(batches, "batch_id", "left_semi").select(*stored.columns)
    months = [f"load_month={r[0]}" for r in withdrawn.select("load_month").distinct().collect()]  # bounded by the calendar
    affected = read_versioned(spark, path, months)
    changes = materialize(withdrawal_changes(affected, batches))
    if months:
        _move(withdrawn, quarantine)
        replace_partitions(affected.join(batches, "batch_id", "left_anti").select(*affected.columns), path, "load_month", months, ORDER)
        if summary_path is not None:
            _refresh_dates(spark, path, changes.select("load_date").distinct(), summary_path, refreshed_at)
    return changes


def restore_batches(spark: SparkSession, path: str, quarantine: str, batches: DataFrame, summary_path: str | None = None,
                    refreshed_at: dt.datetime | None = None) -> None:
    """Append the quarantined rows of ``batches`` (batch_id) to the history table at ``path`` again.

    They stay in quarantine as well, as a record; restoring them twice adds nothing.
    """
    kept = read_versioned(spark, quarantine)
    if kept is None:
        return
    back = kept.join(batches.select("batch_id").distinct(), "batch_id", "left_semi").select(*kept.columns)
    dates = materialize(back.select("load_date").distinct())
    _move(back, path)
    if summary_path is not None:
        _refresh_dates(spark, path, dates, summary_path, refreshed_at)


def _move(rows: DataFrame, path: str) -> None:
    """Append history rows that the table at ``path`` does not hold yet, each once."""
    there = read_versioned(rows.sparkSession, path)
    rows = rows.dropDuplicates(ROW_KEY)
    if there is not None:
        rows = rows.join(there.select(*ROW_KEY), list(ROW_KEY), "left_anti").select(*rows.columns)
    append_rows(rows, path, "load_month", ORDER)


def _refresh_dates(spark: SparkSession, path: str, dates: DataFrame, summary_path: str, refreshed_at: dt.datetime | None) -> None:
    """Compute the summary of ``dates`` anew; other dates of their months keep their rows."""
    months = [f"load_month={r[0]}" for r in dates.select(month_key(F.col("load_date"))).distinct().collect()]
    if not months:
        return
    rows = read_versioned(spark, path, months).join(dates, "load_date", "left_semi")
    fresh = daily_summary(current_history(rows), refreshed_at or dt.datetime.now(dt.timezone.utc)) \
        .withColumn("load_month", month_key(F.col("load_date")))
    stored = read_versioned(spark, summary_path, months)
    if stored is not None:
        fresh = stored.join(dates, "load_date", "left_anti").select(*fresh.columns).unionByName(fresh)
    replace_partitions(fresh, summary_path, "load_month", months, ["load_date"])
