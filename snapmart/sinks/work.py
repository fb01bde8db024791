"""Working folders for jobs that write intermediate tables.

Jobs that keep tables between steps (stream state, published models, the
layers of a daily run) write them under the shared folder the cluster names
in ``spark.checkpoint.dir``, so every executor sees them and a lost executor
loses nothing. Where the session names none - a local session in a test -
a folder is made under the system temporary folder and set for the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on local sessions only."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="snapmart-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    root = shared_root(spark)
    return f"{root.rstrip('/')}/snapmart/{job}-{uuid.uuid4().hex[:12]}" if "://" in root else \
        os.path.join(root, "snapmart", f"{job}-{uuid.uuid4().hex[:12]}")
