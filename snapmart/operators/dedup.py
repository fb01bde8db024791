"""Keep one row per key: the newest version, with an explicit tie order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per ``keys``, keep the first row under ``order`` (best first).

    Written as ``row_number() == 1`` so that Spark plans a partial group limit
    before the shuffle: each map task forwards at most one row per key, which
    keeps a hot key (one asset-day holding a large share of all rows) from
    piling up in one reduce task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__keep_latest_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def resolve_versions(history: DataFrame, keys: Sequence[str] = ("asset_id", "load_date"),
                     version: Sequence[str] = ("load_datetime", "batch_id")) -> DataFrame:
    """One row per key: the row with the greatest ``version`` tuple.

    Appended history may hold several versions of a key, from reruns and from
    several loaders, and copies of the same append. The greatest
    (load_datetime, batch_id) wins, so a later batch wins on an equal
    load_datetime and an older version appended late never wins. The result
    does not depend on the order rows were appended in.
    """
    return keep_latest(history, keys, [F.col(c).desc_nulls_last() for c in version])
