"""Readers for the warehouse tables and for partitioned layers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir else f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``tables_dir``.

    Any Hadoop file system URI works (``hdfs://``, ``s3a://``, local paths).
    """
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view registered in the session catalog."""
    return spark.table(name)


def read_day(spark: SparkSession, path: str, load_date: dt.date | str, date_col: str = "load_date",
             schema=None) -> DataFrame:
    """One day of a dataset partitioned by ``date_col``.

    The filter is on the bare partition column, so Spark lists and reads only
    that day's directory. The date is required: a missing date is an error,
    not an empty read. With ``schema`` a dataset without any rows yet is empty.
    """
    if load_date is None or load_date == "":
        raise ValueError("a load date is required")
    day = dt.date.fromisoformat(load_date) if isinstance(load_date, str) else load_date
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).where(F.col(date_col) == F.lit(day))
