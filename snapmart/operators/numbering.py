"""Positions of rows in a whole table, without gathering it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.sinks.tables import materialize


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name``: each row's place under ``order``, from 0 and without gaps.

    The sorted rows are stored once; then a row's place is its place in its
    partition after all rows of earlier partitions. Only one count per
    partition is gathered.
    """
    part, row = "__part", "__row"
    rows = materialize(df.orderBy(*order)).select("*", F.spark_partition_id().alias(part), F.monotonically_increasing_id().alias(row))
    sizes = rows.groupBy(part).agg(F.count(F.lit(1)).alias("__size"), F.min(row).alias("__first"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = sizes.select(part, "__first", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__start"))
    return rows.join(F.broadcast(starts), part).select(*df.columns, (F.col("__start") + F.col(row) - F.col("__first")).alias(name))
