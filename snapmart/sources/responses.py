"""Landed API responses: envelope checks, record extraction and fetch replay.

The API answers with an envelope ``{"timestamp": ms, "data": [record, ...]}``.
Records carry numbers mostly as quoted text and sometimes as bare JSON
numbers, and the raw layer must keep a bare number's text exactly as
written (``1749341863819.590`` must not become ``1.74934186381959E12``).
Spark's JSON reader turns bare numbers into doubles, so bodies are parsed
once, batch by batch, with Python's standard ``json`` module keeping number
text, inside ``mapInArrow``. Everything after that - deduplication,
flattening, joins and aggregates - runs as ordinary Spark operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.schemas import RECORD_FIELDS
from snapmart.sources.envelope_parser import (
    KIND_NULL, KIND_NUMBER, KIND_OTHER, KIND_STRING, MALFORMED, PARSED_SCHEMA, VALID, classify_batches, parse_batches,
)

# Fetch rules: attempts per request and the waits before the 2nd and 3rd attempt.
MAX_ATTEMPTS = 3
BACKOFF_SECONDS = (1, 2)
#: Bytes of rows that reach a Python task at a time, where the session leaves Spark's default of 64 MB.
BATCH_BYTES = "4m"


def bound_batches(responses: DataFrame) -> None:
    """Have bodies reach Python tasks in batches of a few megabytes, unless the session sets its own size.

    A task holds up to two batches, so its memory does not follow the size of the log.
    """
    conf, name = responses.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(name) == "67108864b":
        conf.set(name, BATCH_BYTES)


def unique_attempts(responses: DataFrame) -> DataFrame:
    """The attempt log with repeated log rows of one response_id kept once."""
    return responses.dropDuplicates(["response_id"])


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse the body of every response row (one output row per input row)."""
    bound_batches(responses)
    return responses.select("response_id", "body").mapInArrow(parse_batches, PARSED_SCHEMA)


def attempt_statuses(responses: DataFrame) -> DataFrame:
    """Every attempt once, with the status and record count of its envelope instead of its body.

    Bodies are judged where they are read; only the narrow rows that remain
    are shuffled to drop repeats.
    """
    bound_batches(responses)
    rows = responses.select("response_id", "request_id", "attempt_no", "load_date", "http_status", "body")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("body").schema.fields)
    return unique_attempts(rows.mapInArrow(classify_batches, f"{columns}, status string, record_count int"))


def validate_envelopes(responses: DataFrame) -> DataFrame:
    """Status of every HTTP-200 response body, once per response_id.

    ``record_count`` is the number of records of a valid envelope, else NULL.
    """
    return attempt_statuses(responses.where(F.col("http_status") == 200)).select("response_id", "request_id", "status", "record_count")


def flatten_records(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of valid envelopes: the record fields as text.

    ``keep`` names columns of ``parsed`` to carry along.
    """
    return parsed.where(F.col("status") == VALID).select(
        "response_id", *keep, F.col("envelope_timestamp").alias("timestamp"), F.inline("records"))


def flatten_envelopes(responses: DataFrame) -> DataFrame:
    """Every valid HTTP-200 envelope turned into one row per record.

    Columns: response_id, the 0-based record_index, the twelve record fields
    as text, ``tokens`` as JSON text and the envelope timestamp.
    """
    ok = unique_attempts(responses.where(F.col("http_status") == 200))
    return flatten_records(parse_responses(ok)).select(
        "response_id", "record_index", *RECORD_FIELDS, "tokens", "timestamp")


def record_field_inventory(responses: DataFrame) -> DataFrame:
    """Which record fields valid envelopes carry, and as which JSON kinds.

    Field names are exact; the kinds of one field add up to the records
    carrying it.
    """
    ok = unique_attempts(responses.where(F.col("http_status") == 200))
    records = flatten_records(parse_responses(ok))
    kinds = records.select(F.inline("field_kinds"))
    k = F.col("kind")
    return kinds.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("records_with_field"),
        F.count_if(k == KIND_NULL).cast("long").alias("null_values"),
        F.count_if(k == KIND_NUMBER).cast("long").alias("number_values"),
        F.count_if(k == KIND_STRING).cast("long").alias("string_values"),
        F.count_if(k == KIND_OTHER).cast("long").alias("other_values"),
    )


def attempt_outcomes(responses: DataFrame) -> DataFrame:
    """Each unique attempt with whether the transport succeeded.

    An attempt succeeds when it got HTTP 200 and a body that is a JSON
    object; its envelope may still be invalid. Bodies are parsed only for
    HTTP 200 rows.
    """
    attempts = unique_attempts(responses)
    ok = attempts.where(F.col("http_status") == 200)
    parsed = parse_responses(ok).select("response_id", "status", "record_count", "envelope_timestamp", "records")
    return attempts.drop("body").join(parsed, "response_id", "left")


def _succeeded(status: Column, http_status: Column) -> Column:
    return (http_status == 200) & status.isNotNull() & (status != MALFORMED)


def decide_requests(attempts: DataFrame, final: bool = True, extra: dict[str, Column] | None = None) -> DataFrame:
    """Apply the fetch rules to parsed attempts; one row per request.

    With ``final`` the log is complete, so an attempt missing from it counts
    as a failure and every request is decided. Without it (attempts still
    arriving) a request is decided only once its accepted attempt and every
    earlier attempt have arrived, or once three failures have; undecided
    requests are left out. ``extra`` maps output names to aggregates computed
    in the same per-request aggregate.
    """
    within = F.col("attempt_no") <= MAX_ATTEMPTS
    good = within & _succeeded(F.col("status"), F.col("http_status"))
    accepted = F.min(F.when(good, F.struct(F.col("attempt_no").alias("n"), F.col("response_id").alias("id"),
                                           F.col("status").alias("status"))))
    seen = [F.max(F.when(F.col("attempt_no") == k, True)).alias(f"seen{k}") for k in range(1, MAX_ATTEMPTS + 1)]
    per_request = attempts.groupBy("request_id").agg(
        F.min("load_date").alias("load_date"), accepted.alias("acc"), *seen,
        *[agg.alias(name) for name, agg in (extra or {}).items()])
    n_used = F.coalesce(F.col("acc.n"), F.lit(MAX_ATTEMPTS))
    waits = F.when(n_used >= 3, BACKOFF_SECONDS[0] + BACKOFF_SECONDS[1]).when(n_used == 2, BACKOFF_SECONDS[0]).otherwise(0)
    outcome = F.when(F.col("acc").isNull(), "exhausted").when(F.col("acc.status") == VALID, "ok").otherwise("invalid")
    out = per_request
    if not final:
        earlier_seen = F.lit(True)
        for k in range(1, MAX_ATTEMPTS + 1):
            earlier_seen = earlier_seen & ((F.lit(k) >= n_used) | F.coalesce(F.col(f"seen{k}"), F.lit(False)))
        three_failed = F.lit(True)
        for k in range(1, MAX_ATTEMPTS + 1):
            three_failed = three_failed & F.coalesce(F.col(f"seen{k}"), F.lit(False))
        decided = F.when(F.col("acc").isNotNull(), earlier_seen).otherwise(three_failed)
        out = out.where(decided)
    return out.select(
        "request_id", "load_date", outcome.alias("outcome"), n_used.cast("int").alias("attempts_used"),
        F.col("acc.id").alias("accepted_response_id"), waits.cast("int").alias("wait_seconds"),
        *(extra or {}).keys(),
    )


def source_snapshots(responses: DataFrame) -> DataFrame:
    """Replay the attempt log under the fetch rules, one row per request.

    Attempts 1 to 3 are walked in order; the first that succeeded is
    accepted and ends the walk, and an attempt missing from the log counts
    as a failure. The outcome is ``ok`` for a valid accepted envelope,
    ``invalid`` for an accepted envelope without data or timestamp (not
    retried), and ``exhausted`` after three failures. ``wait_seconds`` is the
    backoff spent before the attempts used: 0, 1 or 3 seconds.
    """
    return decide_requests(attempt_statuses(responses), final=True)


class InvalidSnapshot(RuntimeError):
    """Raised when a request's snapshot is invalid or its attempts are exhausted."""


def landed_attempts(spark, path: str, load_date, pattern: str = "*.json"):
    """Snapshot files landed under ``path`` as attempt-log rows, one accepted attempt per file.

    Each file holds one response body. The file's path stands for the
    request (its id is a hash of the path) and its modification time for
    the request time, so landed snapshots replay through the same replay,
    ingest and reports as fetched ones.
    """
    import datetime as dt

    day = dt.date.fromisoformat(load_date) if isinstance(load_date, str) else load_date
    files = spark.read.option("pathGlobFilter", pattern).text(path, wholetext=True)
    meta = files.select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("uri"),
                        F.col("_metadata.file_modification_time").alias("requested_at"))
    # A non-negative id below 2**58, so attempt ids (id * 16 + attempt) fit a long.
    request = F.abs(F.xxhash64("uri") % F.lit(1 << 58))
    return meta.select(
        (request * 16 + 1).alias("response_id"), request.alias("request_id"), F.lit(1).alias("attempt_no"),
        "requested_at", F.lit(day).alias("load_date"), "uri", F.lit(200).alias("http_status"),
        F.lit(None).cast("string").alias("error"), F.lit(0).alias("elapsed_ms"), "body",
    )
