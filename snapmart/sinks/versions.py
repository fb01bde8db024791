"""Tables kept as versions: new files first, then one log row that makes them current.

Layout under a table's folder::

    data/version=<id>/[<partition>/]part-*.parquet
    log/part-*.parquet        one row per commit: the versions each partition is read from

A write never touches files that readers use. Its rows go to a folder of
their own, and only then one file is added to the log. A job that dies
before that leaves the table as it was, and one that dies after it has
replaced all its partitions at once. A table has one writer at a time.
Superseded folders stay for readers still on them; expire them by age.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapmart.sources.tables import read_if_exists

LOG_SCHEMA = "number long, schema string, versions map<string,string>"
# Partition name of a table that is replaced as a whole.
WHOLE_TABLE = ""


def newest_commit(spark: SparkSession, path: str) -> Row | None:
    """The last log row of the table at ``path``, or None when it was never written."""
    log = read_if_exists(spark, f"{path}/log", LOG_SCHEMA)
    return None if log is None else log.orderBy(F.col("number").desc()).first()


def commit(spark: SparkSession, path: str, schema: StructType, versions: dict[str, str]) -> None:
    """Make ``versions`` (partition to version) what readers of the table see from now on."""
    last = newest_commit(spark, path)
    spark.range(1, numPartitions=1).select(
        F.lit(last["number"] + 1 if last else 0).cast("long").alias("number"), F.lit(schema.json()).alias("schema"),
        F.from_json(F.lit(json.dumps(versions)), "map<string,string>").alias("versions")).write.mode("append").parquet(f"{path}/log")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole table at ``path`` by ``df``; return the stored rows."""
    version = f"v{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/data/version={version}")
    commit(df.sparkSession, path, df.schema, {WHOLE_TABLE: version})
    return read_versioned(df.sparkSession, path)


def replace_partitions(df: DataFrame, path: str, by: str, partitions: Collection[str],
                       cluster_by: Sequence[str]) -> None:
    """Replace the named ``partitions`` (``<by>=<value>``) by the rows of ``df``, all at once.

    Rows are put in order of partition and ``cluster_by``, so a task writes
    few partitions and a large partition is split between tasks.
    """
    spark, version = df.sparkSession, f"v{uuid.uuid4().hex}"
    if partitions:
        _write_partitions(df, f"{path}/data/version={version}", by, cluster_by)
    last = newest_commit(spark, path)
    commit(spark, path, df.schema, {**(last["versions"] if last else {}), **dict.fromkeys(partitions, version)})


def append_rows(df: DataFrame, path: str, by: str, cluster_by: Sequence[str]) -> None:
    """Add the rows of ``df`` to the partitions they belong to, all at once."""
    spark, version = df.sparkSession, f"v{uuid.uuid4().hex}"
    _write_partitions(df, f"{path}/data/version={version}", by, cluster_by)
    written = read_if_exists(spark, f"{path}/data/version={version}")
    # The partitions of one write are few (bounded by the calendar).
    names = [f"{by}={r[0]}" for r in written.select(by).distinct().collect()] if written is not None else []
    last = newest_commit(spark, path)
    versions = last["versions"] if last else {}
    commit(spark, path, df.schema, {**versions, **{n: f"{versions.get(n, '')} {version}".strip() for n in names}})


def _write_partitions(df: DataFrame, folder: str, by: str, cluster_by: Sequence[str]) -> None:
    order = (by, *cluster_by)
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(by).parquet(folder)


def read_versioned(spark: SparkSession, path: str, partitions: Collection[str] | None = None) -> DataFrame | None:
    """The current rows of the table at ``path``, or None when it was never written.

    With ``partitions`` only those are read. A table whose last write had no
    rows is an empty DataFrame.
    """
    last = newest_commit(spark, path)
    if last is None:
        return None
    schema = StructType.fromJson(json.loads(last["schema"]))
    folders = [f"{path}/data/version={version}/{name}" for name, versions in last["versions"].items()
               for version in versions.split() if partitions is None or name in partitions]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders).select(*schema.names)
