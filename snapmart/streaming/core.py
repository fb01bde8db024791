"""The refine step over raw rows arriving as a stream.

Raw rows of one run may arrive apart and runs may arrive out of order. Each
micro-batch is typed and filtered, and its valid rows are merged into core
by (asset_id, load_date) under the refine step's total order (newest load
time, then price, cap, change, symbol, name, rank), so an older run
arriving late never replaces a newer run's row and the final core equals the
batch refine of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.plans.core import cast_raw_assets, core_order, is_valid
from snapmart.schemas import CORE_KEY, RAW_SCHEMA
from snapmart.sinks.tables import merge_partitions
from snapmart.streaming.runner import BATCH_BYTES, read_arrivals, run_batches


def merge_raw_batch(batch: DataFrame, core_path: str) -> DataFrame:
    """Merge a micro-batch of raw rows into the core table (partitioned by load_date)."""
    typed = cast_raw_assets(batch)
    valid = typed.where(is_valid(F.col("price_usd"), F.col("market_cap")))
    return merge_partitions(valid, core_path, list(CORE_KEY), "load_date", core_order())


def stream_raw_to_core(spark: SparkSession, source: str, core_path: str, checkpoint: str,
                       batch_bytes: int = BATCH_BYTES):
    """Keep core current from raw rows arriving under ``source``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        merge_raw_batch(batch, core_path)

    return run_batches(read_arrivals(spark, source, RAW_SCHEMA, batch_bytes), process,
                       checkpoint, "raw_to_core")
