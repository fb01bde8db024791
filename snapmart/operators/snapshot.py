"""The newest snapshot of a daily table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_date(df: DataFrame, date_col: str = "load_date") -> Column:
    """The greatest ``date_col`` of the whole table, as a lazy scalar subquery.

    Spark runs the subquery once and uses its value as a filter constant, so
    a scan of a date-partitioned table reads only that date's files.
    """
    return df.select(F.max(date_col)).scalar()


def latest_snapshot(df: DataFrame, date_col: str = "load_date", *, dates_from: DataFrame | None = None) -> DataFrame:
    """Rows of the newest date of the whole table (not each key's newest).

    ``dates_from`` may name a cheaper table with the same set of dates (for
    example the raw history under a deduplicated view) to find that date.
    """
    source = df if dates_from is None else dates_from
    return df.where(F.col(date_col) == newest_date(source, date_col))
