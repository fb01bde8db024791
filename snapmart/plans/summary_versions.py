"""The daily summary kept in versions: one for every history batch that touched a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.functions.labels import month_key
from snapmart.operators.dedup import keep_latest
from snapmart.operators.numbering import number_rows
from snapmart.plans.history import HISTORY_KEY
from snapmart.plans.summary import daily_figures
from snapmart.schemas import HISTORY_COLUMNS, SUMMARY_COLUMNS
from snapmart.sinks.tables import materialize
from snapmart.sinks.versions import append_rows, read_versioned

FIGURES = [c for c in SUMMARY_COLUMNS if c not in ("load_date", "load_datetime")]


def _new_versions(history: DataFrame, orders: DataFrame, first_new: int) -> DataFrame:
    """Figures of every date after each batch of it whose order is ``first_new`` or later.

    A row is current from the batch that brought it until a batch brings a
    newer version of its key. It is laid out once for each batch of its date
    in between, so that all versions come out of one aggregate: the same
    rows that applying the batches one after another would read.
    """
    rows = history.select(*HISTORY_COLUMNS).dropDuplicates([*HISTORY_KEY, "batch_id"])
    by_order = Window.partitionBy("load_date").orderBy("batch_order")  # one row per batch of a date
    steps = materialize(
        rows.groupBy("load_date", "batch_id").agg(F.max("load_datetime").alias("stamp")).join(orders, "batch_id")
        .withColumn("summary_version", F.row_number().over(by_order).cast("long")))
    last = steps.groupBy("load_date").agg(
        F.max("summary_version").alias("last"), F.min(F.when(F.col("batch_order") >= first_new, F.col("summary_version"))).alias("first")).where("first IS NOT NULL")
    placed = rows.join(steps.select("load_date", "batch_id", "summary_version"), ["load_date", "batch_id"]).join(last, "load_date")
    of_key = Window.partitionBy(*HISTORY_KEY).orderBy("summary_version")
    version = F.struct("load_datetime", "batch_id")
    best = F.max(version).over(of_key.rowsBetween(Window.unboundedPreceding, -1))
    winners = placed.withColumn("__best", best).where(F.col("__best").isNull() | (version > F.col("__best"))).withColumn(
        "__until", F.coalesce(F.lead("summary_version").over(of_key) - 1, F.col("last")))
    since = F.greatest("summary_version", "first")
    current = winners.where(F.col("__until") >= since).withColumn("summary_version", F.explode(F.sequence(since, F.col("__until"))))
    figures = daily_figures(current, ("load_date", "summary_version"))
    return steps.where(F.col("batch_order") >= first_new).join(figures, ["load_date", "summary_version"]) \
        .withColumnRenamed("stamp", "load_datetime")


def apply_batches(history: DataFrame, path: str) -> None:
    """Apply the batches of ``history`` that the summary at ``path`` has not seen, in order of batch_id.

    ``history`` holds all rows appended so far. Each batch recomputes exactly
    the dates it holds, over all rows applied until then, and adds the next
    version of each, stamped with the batch's load time. Batches applied
    earlier keep their versions and are not applied again.
    """
    spark = history.sparkSession
    stored = read_versioned(spark, path)
    batches, known = history.select("batch_id").distinct(), None
    applied = 0
    if stored is not None:
        known = stored.select("batch_id", "batch_order").distinct()
        batches = batches.join(known, "batch_id", "left_anti")
        applied = known.select(F.max("batch_order")).first()[0] or 0
    orders = number_rows(batches, ["batch_id"], "n").select("batch_id", (F.col("n") + applied + 1).alias("batch_order"))
    if orders.isEmpty():
        return
    fresh = _new_versions(history, orders if known is None else orders.unionByName(known), applied + 1)
    columns = ["batch_id", "load_date", "batch_order", "summary_version", *FIGURES, "load_datetime"]
    log = fresh.select(*columns, F.lit(True).alias("__fresh"))
    if stored is not None:
        log = log.unionByName(newest_versions(stored).select(*columns, F.lit(False).alias("__fresh")))
    before = F.lag(F.struct(*FIGURES)).over(Window.partitionBy("load_date").orderBy("summary_version"))
    told = log.withColumn("figures_changed", before.isNull() | ~before.eqNullSafe(F.struct(*FIGURES))).where("__fresh").drop("__fresh")
    append_rows(told.withColumn("load_month", month_key(F.col("load_date"))), path, "load_month", ("load_date", "summary_version"))


def newest_versions(versions: DataFrame) -> DataFrame:
    """The newest summary of each date, as readers see it."""
    return keep_latest(versions, ["load_date"], [F.col("summary_version").desc()])


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The current daily summary in its usual columns."""
    return newest_versions(read_versioned(spark, path)).select(*SUMMARY_COLUMNS)
