"""The asset dimension: what each asset was called and how it ranked, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.labels import rank_category

ATTRIBUTES = ("symbol", "asset_name", "rank_category")


def asset_periods(staging: DataFrame) -> DataFrame:
    """One row per asset and unbroken run of dates with the same attributes.

    Followed are the symbol, the name and the rank category. A stored '' or
    rank 0 stands for a missing value: the asset's latest earlier one holds on,
    NULL if there is none. A run ends only where an attribute differs from
    the asset's previous date, so days without a row end nothing, and a value
    that returns later opens a new run. ``valid_to`` is the day before the
    next run begins, NULL for the last.
    """
    present = {
        "symbol": F.nullif("symbol", F.lit("")),
        "asset_name": F.nullif("asset_name", F.lit("")),
        "rank_category": F.when(F.col("market_rank") != 0, rank_category(F.col("market_rank"))),
    }
    by_day = Window.partitionBy("asset_id").orderBy("load_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = staging.select("asset_id", "load_date", *[
        F.last(value, ignorenulls=True).over(so_far).alias(name) for name, value in present.items()])
    current = F.struct(*ATTRIBUTES)
    begins = F.lag(current).over(by_day).isNull() | ~F.lag(current).over(by_day).eqNullSafe(current)
    numbered = filled.withColumn("__begins", begins).withColumn("__run", F.count_if("__begins").over(so_far))
    runs = numbered.groupBy("asset_id", "__run").agg(
        F.min("load_date").alias("valid_from"), *[F.any_value(name).alias(name) for name in ATTRIBUTES],
        F.count(F.lit(1)).alias("snapshots"))
    following = F.lead("valid_from").over(Window.partitionBy("asset_id").orderBy("valid_from"))
    return runs.select("asset_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), *ATTRIBUTES,
                       F.col("snapshots").cast("long").alias("snapshots"))
