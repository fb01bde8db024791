"""Reports over the scheduler's log of the daily job's task attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tasks of the daily job, in the order they run.
DAILY_TASKS = ("fetch_snapshot", "refine_core", "append_history", "install_packages", "build_models", "test_models")
SUCCESS = "success"


def unique_task_runs(task_runs: DataFrame) -> DataFrame:
    """The log with repeated rows of one attempt kept once."""
    return task_runs.dropDuplicates(["task_run_id"])


def resume_points(task_runs: DataFrame, tasks=DAILY_TASKS) -> DataFrame:
    """For every run (dag_id, logical_date), the task to restart from.

    A task's final state is the state of its attempt with the highest try
    number (NULL when it never ran). The run resumes from the first task in
    job order whose final state is not ``success`` - failed, upstream
    failed, stopped while ``running`` or never started - and earlier
    successful tasks are not rerun. NULL when every task succeeded.
    """
    runs = unique_task_runs(task_runs)
    latest = F.struct(F.col("try_number"), F.col("task_run_id"))
    aggs = []
    for i, t in enumerate(tasks):
        mine = F.col("task_name") == t
        aggs.append(F.max_by(F.col("state"), F.when(mine, latest)).alias(f"s{i}"))
        aggs.append(F.max(F.when(mine, F.col("try_number"))).alias(f"t{i}"))
    per_run = runs.groupBy("dag_id", "logical_date").agg(*aggs)
    resume, state, tries = F, F, F
    for i, t in enumerate(tasks):
        blocked = F.col(f"s{i}").isNull() | (F.col(f"s{i}") != SUCCESS)
        resume = resume.when(blocked, F.lit(t))
        state = state.when(blocked, F.col(f"s{i}"))
        tries = tries.when(blocked, F.col(f"t{i}"))
    return per_run.select(
        "dag_id", "logical_date",
        resume.otherwise(F.lit(None).cast("string")).alias("resume_from"),
        state.otherwise(F.lit(None).cast("string")).alias("blocking_state"),
        tries.otherwise(F.lit(None).cast("int")).cast("int").alias("tries"),
    )


def missed_logical_dates(task_runs: DataFrame) -> DataFrame:
    """Per job instance, the dates strictly inside its span that have no row.

    Missed runs are not caught up by the scheduler, so these are the dates
    to backfill. The calendar between each instance's first and last date is
    generated and the dates present are anti-joined away.
    """
    present = task_runs.select("dag_id", "logical_date").distinct()
    span = present.groupBy("dag_id").agg(F.min("logical_date").alias("lo"), F.max("logical_date").alias("hi"))
    days = span.where(F.datediff("hi", "lo") > 1).select(
        "dag_id",
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1), F.expr("interval 1 day"))).alias("missed_date"),
    )
    return days.join(present.withColumnRenamed("logical_date", "missed_date"), ["dag_id", "missed_date"], "left_anti")


def task_attempt_summary(task_runs: DataFrame) -> DataFrame:
    """Per task: attempts, successes, failures, runs retried and mean duration.

    Attempts are rows that started. Duration is ended minus started, in
    seconds, over attempts that have both.
    """
    runs = unique_task_runs(task_runs)
    started = F.col("started_at").isNotNull()
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    run_key = F.when(F.col("try_number") > 1, F.struct("dag_id", "logical_date"))
    return runs.groupBy("task_name").agg(
        F.count_if(started).cast("long").alias("attempts"),
        F.count_if(started & (F.col("state") == "success")).cast("long").alias("successes"),
        F.count_if(started & (F.col("state") == "failed")).cast("long").alias("failures"),
        F.count_distinct(run_key).cast("long").alias("retried_runs"),
        F.avg(seconds).cast("double").alias("mean_seconds"),
    )


def restart_plan(task_runs: DataFrame, tasks=DAILY_TASKS) -> DataFrame:
    """The tasks each unfinished run still has to run, in order.

    For every run with a resume point: its tasks from the resume point to
    the end of the job (successful earlier tasks are not rerun), numbered by
    ``task_order``. Runs of one job instance are numbered by ``run_order``
    in date order, so they can be restarted one at a time.
    """
    resume = resume_points(task_runs, tasks).where(F.col("resume_from").isNotNull())
    order = F.array(*[F.lit(t) for t in tasks])
    start = F.array_position(order, F.col("resume_from"))
    runs = resume.select(
        "dag_id", "logical_date", "resume_from",
        F.dense_rank().over(Window.partitionBy("dag_id").orderBy("logical_date")).alias("run_order"),
        F.posexplode(F.slice(order, start.cast("int"), F.lit(len(tasks)))).alias("step", "task_name"),
    )
    return runs.select("dag_id", "run_order", "logical_date", (F.col("step") + 1).alias("task_order"), "task_name")
