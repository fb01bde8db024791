"""Session settings for running the jobs.

Every job is a plain DataFrame plan; these settings are what it needs from
the session. Adaptive execution sizes shuffles from measured data, converts
joins with a small measured side to broadcasts, and splits skewed shuffle
partitions (a hot asset or day) in joins. The shared checkpoint folder is
taken from the cluster's configuration and never invented on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large runs; override any of them per deployment.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "snapmart", master: str | None = None, shuffle_partitions: int | None = None,
                  settings: dict | None = None) -> SparkSession:
    """A session with the cluster settings, the given shuffle width and overrides.

    ``shuffle_partitions`` is the starting width that adaptive execution
    coalesces from; size it to the largest shuffle (about its bytes over
    256 MB). On a local master without ``spark.checkpoint.dir`` the jobs
    set up a local folder themselves.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(CLUSTER_SETTINGS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(settings or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
