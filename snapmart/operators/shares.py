"""Shares of a total, exact to the cent of a percent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.exact import percent_half_up, whole_percent


def with_group_total(df: DataFrame, value: str, total_name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the sum of ``value`` over ``partition_by`` (over all rows if empty).

    A window over the whole table would move every row to one task, and a
    window per group moves a hot group's rows to one task. Instead the totals
    are aggregated with map-side partial sums and joined back: one scalar for
    the whole table, one small row per group otherwise, which adaptive
    execution broadcasts once it has measured it.
    """
    if not partition_by:
        total = df.select(F.try_sum(value)).scalar()
        return df.withColumn(total_name, total)
    totals = df.groupBy(*partition_by).agg(F.try_sum(value).alias(total_name))
    return df.join(totals, list(partition_by), "left").select(*df.columns, total_name)


def share_of_total(df: DataFrame, value: str, out: str, partition_by: Sequence[str] = (),
                   mode: str = "half_up", scale: int = 2) -> DataFrame:
    """Add ``out`` = 100 * value / total, the total over ``partition_by``.

    ``mode="half_up"`` rounds half away from zero to ``scale`` places (typed
    ``decimal(5, scale)`` when the share is a percentage); ``mode="whole"``
    cuts to a whole percentage.
    """
    total = "__share_total"
    with_total = with_group_total(df, value, total, partition_by)
    if mode == "half_up":
        share = percent_half_up(F.col(value), F.col(total), scale).cast(f"decimal({3 + scale},{scale})")
    elif mode == "whole":
        share = whole_percent(F.col(value), F.col(total))
    else:
        raise ValueError(f"unknown share mode {mode!r}")
    return with_total.withColumn(out, share).drop(total)
