"""Load step and reports over the warehouse history table.

History is append-only: every load appends a batch, reruns append new
versions of a day, and readers resolve versions (greatest load_datetime,
then batch). These functions fit core rows to the history schema and
explain what the appended table holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.exact import mean_half_away
from snapmart.functions.labels import month_key
from snapmart.schemas import CAP, CHANGE, CORE_COLUMNS, HISTORY_COLUMNS, HISTORY_DEFAULTS, HISTORY_SCHEMA

HISTORY_KEY = ("asset_id", "load_date")
# Columns the history table cannot hold NULL in but core may, in report order.
NULLABLE_IN_CORE = ("symbol", "asset_name", "rank", "change_24h")


def conform(df: DataFrame, schema=HISTORY_SCHEMA, defaults=HISTORY_DEFAULTS, on_null: str = "default") -> DataFrame:
    """Fit rows to ``schema``, whose listed columns are never NULL.

    ``on_null="default"`` stores a NULL as its column's default ('' or 0);
    ``on_null="error"`` fails the job on the first such NULL instead.
    Columns of ``schema`` missing from ``df`` are not added.
    """
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            continue
        c = F.col(field.name).cast(field.dataType)
        if field.name in defaults:
            if on_null == "default":
                c = F.coalesce(c, F.lit(defaults[field.name]).cast(field.dataType))
            elif on_null == "error":
                c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in never-NULL column {field.name}"))
                           .cast(field.dataType)).otherwise(c)
            else:
                raise ValueError(f"unknown on_null {on_null!r}")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def history_rows(core: DataFrame, batch_id: int | Column, on_null: str = "default") -> DataFrame:
    """Core rows fitted to history, with their month key and append batch."""
    batch = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    fitted = conform(core.select(*CORE_COLUMNS), on_null=on_null)
    return fitted.select(
        *CORE_COLUMNS,
        month_key(F.col("load_date")).alias("load_month"),
        batch.cast("long").alias("batch_id"),
    )


def null_rejects(core: DataFrame) -> DataFrame:
    """Core rows a strict history load rejects, with the columns that are NULL."""
    names = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in NULLABLE_IN_CORE]),
        lambda x: x.isNotNull(),
    )
    return core.select("asset_id", "load_date", names.alias("null_columns")).where(F.size("null_columns") > 0)


def duplicate_keys(history: DataFrame) -> DataFrame:
    """Keys (asset_id, load_date) held by more than one row of appended history.

    Run on history as appended, without resolving versions, as a reader
    that skips the merge sees it: no rows means the uniqueness check passes.
    """
    return (history.groupBy(*HISTORY_KEY).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def month_stats(history: DataFrame) -> DataFrame:
    """Per month partition: rows, distinct keys, batches and rows a merge removes.

    Keys and batches are counted by two partial aggregates (per key, per
    batch) rather than two distinct counts over every row.
    """
    with_month = history.withColumn("load_month", month_key(F.col("load_date")))
    per_key = with_month.groupBy("load_month", *HISTORY_KEY).agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.groupBy("load_month").agg(F.sum("n").alias("row_total"), F.count(F.lit(1)).alias("keys"))
    batches = (with_month.select("load_month", "batch_id").distinct()
               .groupBy("load_month").agg(F.count(F.lit(1)).alias("batches")))
    return keys.join(batches, "load_month", "inner").select(
        F.col("load_month").cast("int").alias("load_month"),
        F.col("row_total").cast("long").alias("row_total"),
        F.col("keys").cast("long").alias("keys"),
        F.col("batches").cast("long").alias("batches"),
        (F.col("row_total") - F.col("keys")).cast("long").alias("redundant_rows"),
    )


def _batch_rows(history: DataFrame) -> DataFrame:
    """One row per (asset_id, load_date, batch_id): rows of one append are copies."""
    return history.select(*HISTORY_COLUMNS).dropDuplicates([*HISTORY_KEY, "batch_id"])


def version_conflicts(history: DataFrame) -> DataFrame:
    """Asset-days written by more than one batch, with their versions.

    ``late_batches`` counts batches that arrived after a batch with a newer
    version (a smaller batch_id with a greater load_datetime); the winner is
    the row with the greatest (load_datetime, batch_id). The window runs
    over one row per batch of a key, so its groups are as small as the
    number of reruns of that day.
    """
    rows = _batch_rows(history)
    by_batch = Window.partitionBy(*HISTORY_KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    flagged = rows.withColumn("__late", F.col("load_datetime") < F.max("load_datetime").over(by_batch))

    def differs(c: str) -> Column:
        return F.min(c) != F.max(c)

    return flagged.groupBy(*HISTORY_KEY).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_distinct("load_datetime").alias("versions"),
        F.max_by("batch_id", F.struct("load_datetime", "batch_id")).alias("winning_batch_id"),
        F.count_if(F.col("__late")).cast("long").alias("late_batches"),
        (differs("price_usd") | differs("market_cap") | differs("change_24h")).alias("values_differ"),
    ).where(F.col("batches") > 1).select(
        "asset_id", "load_date", F.col("batches").cast("long"), F.col("versions").cast("long"),
        "winning_batch_id", "late_batches", "values_differ")


def summary_version_log(history: DataFrame) -> DataFrame:
    """How a day's summary figures changed as each history batch arrived.

    Each batch holds one load date. After batch b the figures of its date are
    those of history with batch_id <= b, versions resolved. Rather than
    recomputing every prefix, each batch row that becomes its key's new
    winner contributes the difference to the winner it replaces; running
    sums of those differences per date, in batch order, give every batch's
    figures in one pass.
    """
    rows = _batch_rows(history)
    key_order = Window.partitionBy(*HISTORY_KEY).orderBy("batch_id")
    before = key_order.rowsBetween(Window.unboundedPreceding, -1)
    wins = rows.withColumn("__prev_max", F.max("load_datetime").over(before)).where(
        F.col("__prev_max").isNull() | (F.col("load_datetime") >= F.col("__prev_max")))

    def lagged(c: str) -> Column:
        return F.lag(c).over(key_order)

    c, pc = F.col("change_24h"), lagged("change_24h")
    growing = (c > 0).cast("int") - F.coalesce((pc > 0).cast("int"), F.lit(0))
    declining = (c < 0).cast("int") - F.coalesce((pc < 0).cast("int"), F.lit(0))
    deltas = wins.select(
        "load_date", "batch_id",
        F.when(lagged("batch_id").isNull(), 1).otherwise(0).alias("d_assets"),
        (F.col("market_cap") - F.coalesce(lagged("market_cap"), F.lit(0))).alias("d_cap"),
        (c - F.coalesce(pc, F.lit(0))).alias("d_change"),
        growing.alias("d_growing"), declining.alias("d_declining"),
    )
    per_batch = deltas.groupBy("load_date", "batch_id").agg(
        F.sum("d_assets").alias("d_assets"), F.try_sum("d_cap").alias("d_cap"), F.sum("d_change").alias("d_change"),
        F.sum("d_growing").alias("d_growing"), F.sum("d_declining").alias("d_declining"))
    batches = history.select("batch_id", "load_date").distinct()
    filled = batches.join(per_batch, ["load_date", "batch_id"], "left").na.fill(0)
    running = Window.partitionBy("load_date").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    totals = filled.select(
        "batch_id", "load_date",
        F.sum("d_assets").over(running).alias("total_assets"),
        F.try_sum("d_cap").over(running).alias("total_market_cap"),
        F.sum("d_change").over(running).alias("__change_sum"),
        F.sum("d_growing").over(running).alias("growing_count"),
        F.sum("d_declining").over(running).alias("declining_count"),
    )
    return totals.select(
        "batch_id", "load_date",
        F.col("total_assets").cast("long").alias("total_assets"),
        F.col("total_market_cap").cast(CAP).alias("total_market_cap"),
        mean_half_away(F.col("__change_sum"), F.col("total_assets"), 8).cast(CHANGE).alias("avg_change_24h"),
        F.col("growing_count").cast("long").alias("growing_count"),
        F.col("declining_count").cast("long").alias("declining_count"),
    )
