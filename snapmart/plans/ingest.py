"""Ingest step: landed API responses to the raw layer, and fetch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.text import clock_from_instant
from snapmart.plans.core import build_core
from snapmart.schemas import RAW_SCHEMA
from snapmart.sources.responses import (
    MALFORMED, attempt_outcomes, attempt_statuses, decide_requests, flatten_records, source_snapshots,
)

RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)


def stamp_load(records: DataFrame, load_date, loaded_at, zone: str = "+03:00") -> DataFrame:
    """Stamp a batch of records with its load date and the loader's clock text.

    ``load_date`` is the execution date the batch is for (a label, not the
    data's date) and ``loaded_at`` the instant of the load, written as
    ``yyyy-MM-dd HH:mm:ss`` on ``zone``. Both are arguments, so a rerun
    stamps the same values.
    """
    day = F.lit(load_date).cast("date")
    clock = clock_from_instant(F.lit(loaded_at).cast("timestamp"), zone)
    return records.withColumns({"load_date": day, "load_datetime": clock})


def raw_rows_of(requests: DataFrame, attempts: DataFrame, zone: str = "+03:00", keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw-layer rows of the ``ok`` requests among ``requests``, with their columns ``keep``.

    ``attempts`` are parsed attempts; each ok request contributes the
    records of its accepted attempt with the request's load date and the
    attempt's start time as wall-clock text on ``zone``.
    """
    accepted = attempts.select(
        F.col("response_id").alias("accepted_response_id"),
        clock_from_instant(F.col("requested_at"), zone).alias("load_datetime"),
        "status", "envelope_timestamp", "records",
    )
    ok = requests.where(F.col("outcome") == "ok").select("accepted_response_id", "load_date", *keep)
    joined = ok.join(accepted, "accepted_response_id", "inner")
    return flatten_records(joined.withColumnRenamed("accepted_response_id", "response_id"),
                           keep=("load_date", "load_datetime", *keep)).select(*RAW_COLUMNS, *keep)


def ingest_raw(responses: DataFrame, zone: str = "+03:00") -> DataFrame:
    """Raw-layer rows of every request whose snapshot was accepted and valid.

    Each accepted envelope contributes its records, fields as text, with the
    envelope timestamp, the request's load date and the accepted attempt's
    start time as wall-clock text on the loader's clock (``zone``). Records
    repeated in one body stay repeated; nothing is cast or filtered.
    Invalid and exhausted requests add nothing, and only accepted bodies are
    taken apart into records.
    """
    requests = source_snapshots(responses)
    accepted = requests.where(F.col("outcome") == "ok").select(F.col("accepted_response_id").alias("response_id"))
    return raw_rows_of(requests, attempt_outcomes(responses.join(accepted, "response_id", "left_semi")), zone)


def responses_to_core(responses: DataFrame) -> DataFrame:
    """Ingest and refine in one plan: responses straight to the core table."""
    return build_core(ingest_raw(responses))


def fetch_retry_report(responses: DataFrame) -> DataFrame:
    """Per execution date: request outcomes, attempts and failure kinds.

    Attempts are counted once per response id and only up to the third;
    ok, invalid and exhausted requests add up to all requests. Attempt
    counts are taken in the same per-request aggregate that decides the
    outcome, so every body is parsed once.
    """
    status = F.col("http_status")
    within = F.col("attempt_no") <= 3
    extra = {
        "n_attempts": F.count_if(within),
        "n_transport": F.count_if(within & status.isNull()),
        "n_http": F.count_if(within & (status != 200)),
        "n_malformed": F.count_if(within & (status == 200) & (F.col("status") == MALFORMED)),
    }
    per_request = decide_requests(attempt_statuses(responses), final=True, extra=extra)
    o = F.col("outcome")
    return per_request.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(o == "ok").cast("long").alias("ok_requests"),
        F.count_if(o == "invalid").cast("long").alias("invalid_requests"),
        F.count_if(o == "exhausted").cast("long").alias("exhausted_requests"),
        F.sum("n_attempts").cast("long").alias("attempts"),
        F.sum("n_transport").cast("long").alias("transport_failures"),
        F.sum("n_http").cast("long").alias("http_failures"),
        F.sum("n_malformed").cast("long").alias("malformed_bodies"),
    )


def latency_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per execution date: attempts and approximate median and p95 duration.

    Each attempt counts once. ``percentile_approx`` returns values that occur
    in the data, with a rank error of at most 1/``accuracy`` of the rows.
    """
    attempts = responses.select("response_id", "load_date", "elapsed_ms").dropDuplicates(["response_id"])
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy)
    return attempts.groupBy("load_date").agg(F.count(F.lit(1)).alias("attempts"), q.alias("__q")).select(
        "load_date", "attempts", F.col("__q")[0].cast("int").alias("p50_ms"), F.col("__q")[1].cast("int").alias("p95_ms"))

