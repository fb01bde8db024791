"""Comparing layers: which days are missing, partial or stale, and where lost days can be rebuilt from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.plans.core import build_core
from snapmart.plans.history import HISTORY_KEY, conform
from snapmart.plans.ingest import responses_to_core
from snapmart.plans.models import current_history
from snapmart.plans.scheduler_log import missed_logical_dates
from snapmart.schemas import CAP, CORE_COLUMNS

# Columns whose stored values have to agree between core and history.
COMPARED = ("symbol", "asset_name", "rank", "price_usd", "change_24h", "market_cap")


def reconcile_core(core: DataFrame, history: DataFrame) -> DataFrame:
    """Per date, how the clean core table and current history differ.

    Core is compared as it would be loaded (missing values stored as '' or
    0), history with its versions resolved. Rows match by (asset_id,
    load_date); load times are not compared. Both sides are already spread by
    that key when their repeats are resolved, so the comparison adds no
    further shuffle of rows.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*HISTORY_KEY, F.struct(*COMPARED).alias(name))

    pairs = side(conform(core.select(*CORE_COLUMNS)), "core").join(
        side(current_history(history), "stored"), list(HISTORY_KEY), "full_outer")
    in_core, in_history = F.col("core").isNotNull(), F.col("stored").isNotNull()
    zero = F.lit(0).cast(CAP)
    difference = F.coalesce("core.market_cap", zero) - F.coalesce("stored.market_cap", zero)
    counts = {
        "core_rows": in_core, "history_rows": in_history, "missing_rows": in_core & ~in_history, "extra_rows": in_history & ~in_core,
        "differing_rows": in_core & in_history & (F.col("core") != F.col("stored")),
    }
    return pairs.groupBy("load_date").agg(
        *[F.count_if(test).cast("long").alias(name) for name, test in counts.items()],
        F.try_sum(difference).cast(CAP).alias("cap_difference"))


def backfill_plan(task_runs: DataFrame, history: DataFrame, raw: DataFrame, responses: DataFrame) -> DataFrame:
    """For every date a scheduled job skipped, the furthest layer that holds its data.

    History is asked first, then the raw layer, then the landed responses;
    ``none`` means that the date is lost. Rows that refining would drop don't
    count as data, so a date whose raw rows are all invalid falls through to
    the responses. Only dates that the earlier layers lack are refined or
    parsed.
    """
    missed = missed_logical_dates(task_runs)
    wanted = missed.select(F.col("missed_date").alias("load_date")).distinct()

    def assets(rows: DataFrame, layer: str) -> DataFrame:
        return rows.groupBy("load_date").agg(F.count_distinct("asset_id").alias("asset_count")).withColumn("rebuild_from", F.lit(layer))

    stored = assets(history.join(wanted, "load_date", "left_semi"), "history")
    wanted = wanted.join(stored, "load_date", "left_anti")
    in_raw = assets(build_core(raw.join(wanted, "load_date", "left_semi")), "raw")
    wanted = wanted.join(in_raw, "load_date", "left_anti")
    # A request belongs to the earliest date its attempts name.
    requests = responses.groupBy("request_id").agg(F.min("load_date").alias("load_date")).join(wanted, "load_date", "left_semi")
    landed = assets(responses_to_core(responses.join(requests.select("request_id"), "request_id", "left_semi")), "responses")
    found = reduce(DataFrame.unionByName, (stored, in_raw, landed)).withColumnRenamed("load_date", "missed_date")
    return missed.join(found, "missed_date", "left").select(
        "dag_id", "missed_date", F.coalesce("rebuild_from", F.lit("none")).alias("rebuild_from"),
        F.coalesce("asset_count", F.lit(0)).cast("long").alias("asset_count"))
