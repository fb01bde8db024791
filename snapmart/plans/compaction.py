"""Compaction: appended history cut down to its current rows, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.labels import month_key
from snapmart.plans.history import HISTORY_KEY
from snapmart.plans.models import current_history
from snapmart.schemas import HISTORY_COLUMNS
from snapmart.sinks.versions import append_rows, read_versioned, replace_partitions

ORDER = ("load_date", "asset_id")


def append_batches(history: DataFrame, path: str) -> None:
    """Append history rows to the month partitions of the table at ``path``."""
    append_rows(history.select(*HISTORY_COLUMNS, month_key(F.col("load_date")).alias("load_month")), path, "load_month", ORDER)


def compact_history(spark: SparkSession, path: str) -> list[int]:
    """Leave one row per asset and date in every month of the table at ``path``.

    Only months that hold repeated or superseded rows are written anew, in
    order of date and asset; readers switch to all of them at once, so a job
    that stops midway changes nothing. Rows keep their load time and batch:
    an older version appended later still loses at the next compaction.
    Returns the months rewritten.
    """
    stored = read_versioned(spark, path)
    if stored is None:
        return []
    repeated = stored.groupBy("load_month", *HISTORY_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    months = sorted(r[0] for r in repeated.select("load_month").distinct().collect())
    if months:
        names = [f"load_month={m}" for m in months]
        rows = current_history(read_versioned(spark, path, names))
        replace_partitions(rows.withColumn("load_month", month_key(F.col("load_date"))), path, "load_month", names, ORDER)
    return months
