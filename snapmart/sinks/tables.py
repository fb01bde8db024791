"""Writers: partition overwrite, history append, keyed merges and publishing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from snapmart.operators.dedup import keep_latest
from snapmart.sinks.versions import read_versioned, replace_partitions, replace_table
from snapmart.sinks.work import shared_root


def replace_day(df: DataFrame, path: str, day: dt.date, by: str = "load_date") -> None:
    """Replace one day's partition with ``df``, also when it has no rows.

    For reports: a day that was repaired must not keep its old findings.
    """
    df.drop(by).write.mode("overwrite").parquet(f"{path}/{by}={day.isoformat()}")


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str] = ("load_date",),
                         cluster_by: Sequence[str] = ()) -> None:
    """Replace only the partitions present in ``df``; all others stay.

    Reruns of a day are idempotent, and a run with no rows changes nothing
    (no partition is present, so none is replaced). For writes spanning
    many partitions, ``cluster_by`` range-partitions the rows by the
    partition columns and those keys first: each task then writes a
    contiguous run of partitions (few files per partition instead of one per
    task), and a partition holding most rows is still split between tasks
    by the key.
    """
    out = df.repartitionByRange(*by, *cluster_by) if cluster_by else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def append_partitioned(df: DataFrame, path: str, by: Sequence[str], order: Sequence[str] = ()) -> None:
    """Append ``df`` as new files of the ``by`` partitions, rows sorted by ``order``.

    Sorting within each task's partitions keeps files clustered on the
    order key, so readers can skip row groups by their statistics.
    """
    out = df.sortWithinPartitions(*by, *order) if order else df
    out.write.mode("append").partitionBy(*by).parquet(path)


def append_history(df: DataFrame, path: str) -> None:
    """Append a load to the history table: month partitions, ordered by (load_date, asset_id)."""
    append_partitioned(df, path, ("load_month",), ("load_date", "asset_id"))


def append_to_warehouse(df: DataFrame, table: str, format: str = "parquet", options: dict | None = None) -> None:
    """Append history rows to a named warehouse table, creating it if absent.

    For file formats the table is partitioned by ``load_month`` and rows are
    ordered by (load_date, asset_id) within each task; for ``format="jdbc"``
    the rows go to an external database whose connection ``options`` (url,
    user, password, dbtable, ...) come from the caller or the environment,
    and partitioning is that database's.
    """
    out = df.sortWithinPartitions("load_month", "load_date", "asset_id")
    if format == "jdbc":
        out.write.format("jdbc").options(**(options or {})).mode("append").save()
        return
    out.write.format(format).options(**(options or {})).mode("append").partitionBy("load_month").saveAsTable(table)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and cut its lineage.

    A lost executor then recomputes from the checkpoint, not from the whole
    history.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def merge_partitions(incoming: DataFrame, path: str, keys: Sequence[str], part_col: str,
                     order=None) -> DataFrame:
    """Upsert ``incoming`` into the versioned table at ``path`` by ``keys``.

    Only partitions of ``part_col`` that ``incoming`` touches are read and
    written anew, and they are replaced at once, so a job that dies midway
    leaves the stored rows as they were. With ``order`` (best first) the best
    row per key wins among the stored and incoming rows, so a late, older
    version never replaces a newer one and re-applying the same rows changes
    nothing; without it an incoming row replaces the stored one. Returns the
    merged rows of the touched partitions.
    """
    spark = incoming.sparkSession
    incoming = materialize(incoming)
    # The partitions one batch touches are few (bounded by the calendar).
    touched = [f"{part_col}={'__HIVE_DEFAULT_PARTITION__' if r[0] is None else r[0]}"
               for r in incoming.select(part_col).distinct().collect()]
    stored = read_versioned(spark, path, touched)
    if order is not None:
        merged = keep_latest(incoming if stored is None else stored.unionByName(incoming), keys, order)
    elif stored is not None:
        merged = stored.join(incoming.select(*keys), list(keys), "left_anti").unionByName(incoming)
    else:
        merged = incoming
    replace_partitions(merged.select(*incoming.columns), path, part_col, touched, keys)
    return read_versioned(spark, path, touched)


def publish_view(df: DataFrame, name: str) -> None:
    """Publish ``df`` as a view named ``name`` in the session catalog."""
    df.createOrReplaceTempView(name)


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Rebuild table ``name`` under ``root`` in full and publish it as a view over the new version.

    Readers move to the new version only after it was written, so a failed
    rebuild leaves the previous one published. Any later session finds it
    with ``read_versioned``. Returns the published rows.
    """
    published = replace_table(df, f"{root.rstrip('/')}/{name}")
    publish_view(published, name)
    return published
