"""The daily jobs: reruns, partition overwrite, incremental summary, publishing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from table_sets import tables
from fixture import raw_fixture
from snapmart import queries
from snapmart.plans import checks, core, models
from snapmart.sinks.tables import publish_table

LOADED_AT = dt.datetime(2026, 2, 17, 9, 0, tzinfo=dt.timezone.utc)


def test_failed_publish_leaves_previous_version(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "x int")
    publish_table(df, scratch_dir, "m")
    with pytest.raises(Exception):
        publish_table(df.select(F.raise_error(F.lit("boom")).alias("x")), scratch_dir, "m")
    assert spark.table("m").collect()[0]["x"] == 1


def test_failing_checks_fail_the_job_after_the_report(spark):
    # Made up for the test: a rule no rank can pass.
    rules = spark.read.parquet(f"{tables('sf0.001')}/quality_rules.parquet")
    impossible = rules.where("enabled and model = 'staging_assets' and check_kind = 'accepted_range'").limit(1).withColumns(
        {"column_names": F.array(F.lit("market_rank")), "min_value": F.lit(1e9), "max_value": F.lit(None).cast("double")})
    staging = queries.staging_assets(spark, tables("sf0.001"))
    report = checks.check_suite({"staging_assets": staging}, impossible).collect()
    assert [(r["failures"], r["passed"]) for r in report] == [(staging.count(), False)]
    with pytest.raises(checks.ChecksFailed):
        checks.enforce(report)


def test_append_to_warehouse_creates_then_appends(spark):
    from snapmart.plans import history
    from snapmart.sinks.tables import append_to_warehouse

    rows = history.history_rows(core.build_core(raw_fixture(spark)), 1)
    spark.sql("DROP TABLE IF EXISTS history_test")
    append_to_warehouse(rows, "history_test")
    append_to_warehouse(rows.withColumn("batch_id", F.lit(2).cast("long")), "history_test")
    table = spark.table("history_test")
    assert table.count() == 20 and models.current_history(table.drop("load_month")).count() == 10
    assert {r[0] for r in table.select("batch_id").distinct().collect()} == {1, 2}


def test_stamp_load(spark):
    from snapmart.plans.ingest import stamp_load

    df = spark.createDataFrame([("bitcoin",)], "id string")
    r = stamp_load(df, "2026-02-16", dt.datetime(2026, 2, 16, 6, 0, 5, tzinfo=dt.timezone.utc)).first()
    assert (r["load_date"], r["load_datetime"]) == (dt.date(2026, 2, 16), "2026-02-16 09:00:05")


def test_strict_history_load_rejects_nulls(spark):
    from snapmart.plans import history

    core_rows = core.build_core(raw_fixture(spark))
    with pytest.raises(Exception, match="NULL in never-NULL column change_24h"):
        history.history_rows(core_rows, 1, on_null="error").collect()
    assert history.null_rejects(core_rows).collect()[0]["null_columns"] == ["change_24h"]


def test_a_huge_group_of_identical_copies_is_rejected_but_one(spark, scratch_dir):
    # Made up for the test: one raw record repeated 5000 times next to the fixture rows.
    raw = raw_fixture(spark)
    hot = (raw.where("id = 'alpha'")
           .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(4999)))).drop("copy"))
    raw.unionByName(hot).write.parquet(f"{scratch_dir}/raw")
    stored = spark.read.parquet(f"{scratch_dir}/raw")
    rejected = core.rejected_raw_rows(stored)
    reasons = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert reasons["superseded"] == 1 + 4999
    assert rejected.count() + core.build_core(stored).count() == stored.count()


def _responses(spark, bodies):
    """Made up for the test: one successful attempt a day, with the given body."""
    from snapmart.streaming.ingest import RESPONSE_SCHEMA

    rows = [(i, i, 1, dt.datetime.combine(day, dt.time(6)), day, "/assets", 200, None, 5, body)
            for i, (day, body) in enumerate(bodies.items(), 1)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def _body(price):
    return ('{"timestamp": 1, "data": [{"id": "bitcoin", "symbol": "BTC", "name": "Bitcoin", "rank": "1", '
            f'"priceUsd": "{price}", "marketCapUsd": "600", "changePercent24Hr": "1"}}]}}')


DAYS = [dt.date(2026, 2, d) for d in (1, 2, 3)]


def test_the_daily_command_fetches_and_fills_a_named_table(spark, scratch_dir):
    from snapmart import daily

    rules = f"{scratch_dir}/rules"
    spark.read.parquet(f"{tables('sf0.001')}/quality_rules.parquet").where("model = 'staging_assets' and enabled").limit(3).write.parquet(rules)
    table = f"history_of_{os.path.basename(scratch_dir).replace('-', '_')}"
    answer = _body(5)
    for day in DAYS[:2]:
        args = daily.parse(["--date", str(day), "--uri", "https://api.example/assets", "--root", scratch_dir, "--rules", rules, "--warehouse-table", table])
        assert daily.run(spark, args, lambda request, headers, timeout: (200, answer)).count() == 3
    assert sorted(r[0] for r in spark.table(table).select("load_date").collect()) == DAYS[:2]
    assert spark.read.parquet(f"{scratch_dir}/responses").count() == 2
