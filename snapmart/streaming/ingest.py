"""The ingest step over the API attempt log arriving as a stream.

Attempts arrive in any order and in any number of micro-batches, and a
repeated log row may arrive in a later batch than its twin. Every arriving
attempt is parsed once and stored in an attempt log partitioned by execution
date and arrival batch. A request is decided as soon as its accepted attempt
and every earlier attempt have arrived, or three failures have; it is
emitted in the micro-batch that decided it, and never again.

Each micro-batch writes only partitions named by its own batch id (dynamic
partition overwrite), so a batch replayed after a failure or a restart
rewrites the same files: rows are never lost or doubled. When the input is
complete, ``close_log`` decides what is left (a missing attempt then counts
as a failure, as in the batch ingest). Those rows are a table of their own:
if attempts arrive after all and decide one of its requests, that request
leaves the table first, so none is in the raw layer twice.

The raw layer is the rows of ``decided/`` and ``closing/`` together (``read_raw``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.operators.dedup import keep_latest
from snapmart.plans.ingest import RAW_COLUMNS, raw_rows_of
from snapmart.schemas import RAW_SCHEMA
from snapmart.sinks.tables import overwrite_partitions
from snapmart.sinks.versions import read_versioned, replace_table
from snapmart.sources.responses import attempt_outcomes, decide_requests
from snapmart.sources.tables import read_if_exists
from snapmart.streaming.runner import BATCH_BYTES, read_arrivals, run_batches

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("attempt_no", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("uri", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def _first_arrivals(log: DataFrame) -> DataFrame:
    """Each attempt once, as of the batch it first arrived in."""
    return keep_latest(log, ["response_id"], [F.col("arrival").asc()])


def ingest_batch(batch: DataFrame, batch_id: int, log_path: str, raw_path: str, zone: str = "+03:00") -> None:
    """Log one micro-batch of attempts and emit the requests it decides."""
    spark = batch.sparkSession
    arrivals = attempt_outcomes(batch).withColumn("arrival", F.lit(batch_id).cast("long"))
    overwrite_partitions(arrivals, log_path, ("load_date", "arrival"))
    touched = batch.select("request_id", "load_date").distinct()
    # The execution dates one batch touches are few (bounded by the calendar);
    # as a static partition filter they keep each batch from scanning the whole log.
    days = [r[0] for r in touched.select("load_date").distinct().collect()]
    log = (spark.read.parquet(log_path)
           .where(F.col("load_date").isin(days) & (F.col("arrival") <= batch_id))
           .join(touched.select("request_id"), "request_id", "left_semi"))
    attempts = _first_arrivals(log)
    now = decide_requests(attempts, final=False)
    before = decide_requests(attempts.where(F.col("arrival") < batch_id), final=False)
    newly = now.join(before.select("request_id"), "request_id", "left_anti")
    closed = read_versioned(spark, f"{raw_path}/closing")
    if closed is not None:
        revised = closed.join(newly.select("request_id"), "request_id", "left_semi")
        if not revised.isEmpty():
            replace_table(closed.join(newly.select("request_id"), "request_id", "left_anti"), f"{raw_path}/closing")
    rows = raw_rows_of(newly, attempts, zone).withColumn("ingest_batch", F.lit(batch_id).cast("long"))
    overwrite_partitions(rows, f"{raw_path}/decided", ("load_date", "ingest_batch"))


def close_log(spark: SparkSession, log_path: str, raw_path: str, zone: str = "+03:00") -> None:
    """Decide the requests still open once the input is complete.

    A request whose earlier attempt never arrived is decided by the batch
    rules (the missing attempt is a failure). Their rows replace those of an
    earlier closing in full.
    """
    log = read_if_exists(spark, log_path)
    if log is None:
        return
    attempts = _first_arrivals(log)
    open_requests = decide_requests(attempts, final=True).join(
        decide_requests(attempts, final=False).select("request_id"), "request_id", "left_anti")
    replace_table(raw_rows_of(open_requests, attempts, zone, ("request_id",)), f"{raw_path}/closing")


def stream_ingest(spark: SparkSession, source: str, log_path: str, raw_path: str, checkpoint: str,
                  batch_bytes: int = BATCH_BYTES, close: bool = False):
    """Ingest attempts arriving under ``source`` into the raw layer, exactly once.

    With ``close`` the input is taken to be complete afterwards.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, log_path, raw_path)

    query = run_batches(read_arrivals(spark, source, RESPONSE_SCHEMA, batch_bytes), process,
                        checkpoint, "ingest_responses")
    if close:
        close_log(spark, log_path, raw_path)
    return query


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw layer the stream wrote, in the raw layer's columns."""
    decided = read_if_exists(spark, f"{raw_path}/decided", RAW_SCHEMA)
    closing = read_versioned(spark, f"{raw_path}/closing")
    parts = [part.select(*RAW_COLUMNS) for part in (decided, closing) if part is not None]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], RAW_SCHEMA))
