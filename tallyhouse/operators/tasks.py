"""Reports on scheduled tasks: failures, durations, outages and overruns."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.frames import since
from tallyhouse.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    count_second_boundaries,
    timestamp,
)
from tallyhouse.operators.timeline import Timeline

FAILED = "FAILED"
SUCCEEDED = "SUCCEEDED"


def failed_tasks(runs: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Return the failed runs from the last ``days`` days, newest first."""
    return _filter_recent_runs(runs, FAILED, as_of, days).orderBy(
        desc("query_start_time"), *_tiebreaker_columns()
    )


def long_running_tasks(runs: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Return the successful runs from the last ``days`` days with their duration, longest first."""
    duration = count_second_boundaries(
        col("query_start_time"), col("completed_time")
    ).alias("duration_seconds")
    with_duration = _filter_recent_runs(runs, SUCCEEDED, as_of, days).select(
        duration, "*"
    )
    return with_duration.orderBy(
        desc_nulls_last("duration_seconds"), *_tiebreaker_columns()
    )


def task_failure_streaks(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failed runs of a task, with its recovery time.

    Failures are grouped into streaks by the next successful run that follows them.
    Skipped and cancelled runs are ignored, and redelivered runs are deduplicated.
    """
    state = col("state")
    run_key = struct("scheduled_time", "run_id")
    completed_runs = runs.filter(state.isin(FAILED, SUCCEEDED)).select(
        "task_name", "scheduled_time", "run_id", "state"
    )
    timeline = Timeline(completed_runs, ["task_name"], ["scheduled_time", "run_id"])
    return (
        timeline.running(
            completed_runs.distinct(),
            "recovery",
            "min",
            when(state == SUCCEEDED, run_key),
            "after",
        )
        .filter(state == FAILED)
        .groupBy("task_name", "recovery")
        .agg(
            F.min(run_key).alias("first"),
            F.max("scheduled_time").alias("last_failed_at"),
            count("*").alias("failures"),
        )
        .select(
            "task_name",
            col("first.run_id").alias("first_run_id"),
            col("first.scheduled_time").alias("first_failed_at"),
            "last_failed_at",
            "failures",
            col("recovery.scheduled_time").alias("recovered_at"),
        )
    )


def task_schedule_overruns(runs: DataFrame) -> DataFrame:
    """Return the tasks with runs that were still in progress at the task's next scheduled time.

    Each scheduled time is added to the timeline as a marker row that sorts just before its runs.
    The first marker after a run then gives the next scheduled time, even when several runs tie.
    """
    scheduled_time = col("scheduled_time")
    is_run = col("is_run")
    run_events = runs.select(
        "task_name",
        scheduled_time,
        lit(True).alias("is_run"),
        "run_id",
        "completed_time",
    )
    markers = runs.select("task_name", scheduled_time, lit(False), lit(0), lit(None))
    timeline = Timeline(
        run_events, ["task_name"], ["scheduled_time", "is_run", "run_id"]
    )
    with_next_slot = timeline.running(
        run_events.union(markers).distinct(),
        "next_slot",
        "min",
        when(~is_run, scheduled_time),
        "after",
    )

    overrun_micros = epoch_micros(col("completed_time")) - epoch_micros(
        col("next_slot")
    )
    return (
        with_next_slot.filter(is_run)
        .groupBy("task_name")
        .agg(
            count("*").alias("runs"),
            count_if(overrun_micros > 0).alias("overruns"),
            (F.max(overrun_micros) / MICROS_PER_SECOND).alias("worst_overrun_seconds"),
        )
        .filter(col("overruns") > 0)
    )


def task_status(runs: DataFrame) -> DataFrame:
    """Return each task's latest run, run counts and last success time. ``runs`` must be deduplicated."""
    state = col("state")
    run_statuses = runs.select(
        "task_name",
        col("run_id").alias("last_run_id"),
        state.alias("last_state"),
        col("scheduled_time").alias("last_scheduled_time"),
        lit(1).alias("runs"),
        (state == FAILED).cast("int").alias("failed_runs"),
        when(state == SUCCEEDED, col("scheduled_time")).alias("last_success_at"),
    )
    return merge_task_statuses(run_statuses)


def merge_task_statuses(statuses: DataFrame) -> DataFrame:
    """Merge ``task_status`` rows covering disjoint sets of runs into one per task, regardless of input order."""
    latest_run = F.max(struct("last_scheduled_time", "last_run_id", "last_state"))
    return statuses.groupBy("task_name").agg(
        *(
            latest_run[name].alias(name)
            for name in ("last_run_id", "last_state", "last_scheduled_time")
        ),
        F.sum("runs").alias("runs"),
        F.sum("failed_runs").alias("failed_runs"),
        F.max("last_success_at").alias("last_success_at"),
    )


def _filter_recent_runs(
    runs: DataFrame, state: str, as_of: datetime, days: int
) -> DataFrame:
    return since(
        runs, "query_start_time", timestamp(as_of - timedelta(days=days))
    ).filter(col("state") == state)


def _tiebreaker_columns() -> list[Column]:
    """Return sort tiebreakers. Equal keys go to one Spark task, so the partition ID spreads out duplicate runs."""
    return [col("run_id"), spark_partition_id()]
