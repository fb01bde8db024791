"""Arg-max and arg-min with deterministic ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def arg_max(value: Column, by: Column) -> Column:
    """``value`` of the row with the greatest ``by``; ties go to the smallest ``value``.

    Rows whose ``by`` is NULL never win.
    """
    return F.min_by(value, F.when(by.isNotNull(), F.struct((-by).alias("k"), value.alias("v"))))


def arg_min(value: Column, by: Column) -> Column:
    """``value`` of the row with the least ``by``; ties go to the smallest ``value``.

    Rows whose ``by`` is NULL never win.
    """
    return F.min_by(value, F.when(by.isNotNull(), F.struct(by.alias("k"), value.alias("v"))))
