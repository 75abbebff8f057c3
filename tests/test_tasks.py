from datetime import datetime, timedelta

from tallyhouse.operators import tasks
from tallyhouse.plans import AS_OF
from tests.support import assert_rows_equal, at, make_table_from_tuples


def timestamp_at_minute(minutes: float) -> datetime:
    """Return the timestamp `minutes` after the start of the seven-day lookback window."""
    return at("2025-06-11 12:00") + timedelta(minutes=minutes)


def test_recent_runs_include_cutoff_and_keep_duplicates(spark):
    run_times = [
        (1, timestamp_at_minute(-0.01), timestamp_at_minute(1)),
        (2, timestamp_at_minute(0), timestamp_at_minute(2)),
        (3, timestamp_at_minute(5), None),
        (4, None, timestamp_at_minute(9)),
    ]
    rows = [
        (*run, state)
        for run in [*run_times, run_times[1]]
        for state in ("FAILED", "SUCCEEDED", "SKIPPED")
    ]
    runs_df = make_table_from_tuples(
        spark, "task_history", "run_id query_start_time completed_time state", *rows
    )
    assert_rows_equal(
        tasks.failed_tasks(runs_df, AS_OF).select("run_id"),
        [(3,), (2,), (2,)],
        ordered=True,
    )
    durations_df = tasks.long_running_tasks(runs_df, AS_OF).select(
        "run_id", "duration_seconds"
    )
    assert_rows_equal(durations_df, [(2, 120), (2, 120), (3, None)], ordered=True)


def test_failure_streaks_ignore_skipped_runs_and_break_ties_by_run_id(spark):
    runs_df = make_table_from_tuples(
        spark,
        "task_history",
        "run_id scheduled_time state",
        (1, timestamp_at_minute(0), "FAILED"),
        (1, timestamp_at_minute(0), "FAILED"),
        (2, timestamp_at_minute(1), "SKIPPED"),
        (3, timestamp_at_minute(2), "FAILED"),
        (4, timestamp_at_minute(2), "SUCCEEDED"),
        (5, timestamp_at_minute(2), "FAILED"),
        task_name="PRUNE",
    )
    expected = [
        (
            "PRUNE",
            1,
            timestamp_at_minute(0),
            timestamp_at_minute(2),
            2,
            timestamp_at_minute(2),
        ),
        ("PRUNE", 5, timestamp_at_minute(2), timestamp_at_minute(2), 1, None),
    ]
    assert_rows_equal(tasks.task_failure_streaks(runs_df), expected)


def test_overrun_is_measured_against_next_distinct_scheduled_time(spark):
    runs_df = make_table_from_tuples(
        spark,
        "task_history",
        "task_name run_id scheduled_time completed_time",
        ("SLOW", 1, timestamp_at_minute(0), timestamp_at_minute(10.125)),
        ("SLOW", 1, timestamp_at_minute(0), timestamp_at_minute(10.125)),
        ("SLOW", 2, timestamp_at_minute(0), timestamp_at_minute(5)),
        ("SLOW", 3, timestamp_at_minute(10), timestamp_at_minute(99)),
        ("PUNCTUAL", 4, timestamp_at_minute(0), timestamp_at_minute(10)),
        ("PUNCTUAL", 5, timestamp_at_minute(10), None),
    )
    assert_rows_equal(tasks.task_schedule_overruns(runs_df), [("SLOW", 3, 1, 7.5)])
