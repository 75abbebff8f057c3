"""Named queries that audit the account's warehouses, users, roles, streams and tasks."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import reports
from tallyhouse.operators import audit, tasks
from tallyhouse.plans import AS_OF
from tallyhouse.sources.folders import new_scratch_path
from tallyhouse.sources.parquet import read_table, read_tables


def audit_account(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all warehouse, user, role and stream audits, and write the findings by audit date."""
    objects, queries, usage = read_tables(
        spark, data_dir, "account_objects", "query_history", "usage_history"
    )
    return reports.audit_account(
        objects, queries, usage, as_of, output_dir or new_scratch_path(spark, "audit")
    )


def warehouse_settings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's auto-suspend timeout and flag a missing auto-resume, auto-suspend or resource monitor."""
    return audit.warehouse_settings_audit(
        read_table(spark, data_dir, "account_objects")
    )


def warehouses_without_auto_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouses with auto-resume disabled."""
    return audit.warehouses_without_auto_resume(
        read_table(spark, data_dir, "account_objects")
    )


def warehouses_without_auto_suspend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouses that consume credits continuously because auto-suspend is disabled."""
    return audit.warehouses_without_auto_suspend(
        read_table(spark, data_dir, "account_objects")
    )


def warehouses_without_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouses with no resource monitor to limit their credit usage."""
    return audit.warehouses_without_monitor(
        read_table(spark, data_dir, "account_objects")
    )


def warehouse_suspend_settings(
    spark: SparkSession, data_dir: str, min_seconds: int | None = None
) -> DataFrame:
    """Return each warehouse's auto-suspend timeout, longest first."""
    return audit.warehouse_suspend_settings(
        read_table(spark, data_dir, "account_objects"), min_seconds
    )


def inactive_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return users who have not logged in during the last month or have never logged in."""
    return audit.inactive_users(read_table(spark, data_dir, "account_objects"), as_of)


def idle_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return users whose last login was over a month ago, as candidates for removal."""
    return audit.idle_users(read_table(spark, data_dir, "account_objects"), as_of)


def users_never_logged_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who have never logged in, as candidates for onboarding or removal."""
    return audit.users_never_logged_in(read_table(spark, data_dir, "account_objects"))


def idle_roles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return roles that ran no queries in the last month."""
    return audit.idle_roles(
        *read_tables(spark, data_dir, "account_objects", "query_history"), as_of
    )


def idle_warehouses(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return warehouses with no metered usage in the last month."""
    return audit.idle_warehouses(
        *read_tables(spark, data_dir, "account_objects", "usage_history"), as_of
    )


def stale_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change streams that are stale and can no longer be read."""
    return audit.stale_streams(read_table(spark, data_dir, "account_objects"))


def find_parameters(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = (audit.TIMEOUT_PARAMETER, "%NETWORK%"),
) -> DataFrame:
    """Return account, warehouse and user parameters matching ``patterns`` (timeout and network settings by default)."""
    return audit.find_parameters(
        read_table(spark, data_dir, "account_objects"), patterns
    )


def effective_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective statement timeout for each user on each warehouse they have used."""
    return audit.effective_timeouts(
        *read_tables(spark, data_dir, "query_history", "account_objects")
    )


def queries_over_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical queries whose elapsed time exceeds the current statement timeout."""
    return audit.queries_over_timeout(
        *read_tables(spark, data_dir, "query_history", "account_objects")
    )


def failed_tasks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return failed task runs from the last ``days`` days, newest first."""
    return tasks.failed_tasks(read_table(spark, data_dir, "task_history"), as_of, days)


def long_running_tasks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return successful task runs from the last ``days`` days, slowest first."""
    return tasks.long_running_tasks(
        read_table(spark, data_dir, "task_history"), as_of, days
    )


def task_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's streaks of consecutive failures, with the time of the next successful run."""
    return tasks.task_failure_streaks(read_table(spark, data_dir, "task_history"))


def task_schedule_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks with runs that completed after the next scheduled start time."""
    return tasks.task_schedule_overruns(read_table(spark, data_dir, "task_history"))
