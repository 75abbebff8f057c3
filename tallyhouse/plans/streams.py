"""Named queries that backfill each streaming job's table from historical data.

History is replayed in arrival order: first the rows that arrived before the month of ``as_of``,
then the rest. The job's checkpoint and landing directory persist in ``output_dir``, so a later run
processes only the rows added since, or the job can resume with live files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import start_of_month
from tallyhouse.jobs.loading import get_employee_table
from tallyhouse.operators.changes import split_by_arrival
from tallyhouse.plans import AS_OF
from tallyhouse.policies import EMPLOYEE_FILE_FORMAT
from tallyhouse.sources.folders import new_scratch_path
from tallyhouse.sources.parquet import read_table, read_tables
from tallyhouse.sources.stage import stage_new_files
from tallyhouse.streaming.files import load_new_files
from tallyhouse.streaming.registry import create_stream_job


def stream_employee_files(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Load each employee file exactly once as it is staged, and return the table with each row's source file."""
    base_dir = output_dir or new_scratch_path(spark, "stream")
    stage_dir = f"{base_dir}/stage"
    table = get_employee_table(spark, base_dir)
    lines_df = read_table(spark, data_dir, "employee_stage")
    for batch_df in split_by_arrival(lines_df, "staged_at", [start_of_month(as_of)]):
        stage_new_files(batch_df, stage_dir, f"{base_dir}/staged", EMPLOYEE_FILE_FORMAT)
        load_new_files(table, stage_dir).awaitTermination()
    return table.rows()


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate revenue and order count per day and country from the order stream."""
    return _backfill("daily_revenue", spark, data_dir, as_of, output_dir)


def stream_menu_item_revenue(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate monthly revenue per menu item from the order header and line item streams."""
    return _backfill("menu_item_revenue", spark, data_dir, as_of, output_dir)


def stream_ingest_volume(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate load attempts, failures and bytes per day and table from the copy history stream."""
    return _backfill("ingest_volume", spark, data_dir, as_of, output_dir)


def stream_queue_windows(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the one-hour windows, sliding every 15 minutes, in which each warehouse queued queries."""
    return _backfill("queue_windows", spark, data_dir, as_of, output_dir)


def stream_task_status(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each task's latest state and failure count from the task history stream."""
    return _backfill("task_status", spark, data_dir, as_of, output_dir)


def stream_query_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for every full scan and heavy spill in the query history stream."""
    return _backfill("query_alerts", spark, data_dir, as_of, output_dir)


def stream_warehouse_sessions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize each warehouse's queries, assuming it auto-suspends after three idle minutes."""
    return _backfill("warehouse_sessions", spark, data_dir, as_of, output_dir)


def stream_credit_quota_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Track when each resource monitor reached its monthly quota, correcting for late-arriving metering data."""
    return _backfill("credit_quota_alerts", spark, data_dir, as_of, output_dir)


def _backfill(
    name: str,
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    output_dir: str | None,
) -> DataFrame:
    job = create_stream_job(
        name, spark, data_dir, output_dir or new_scratch_path(spark, "stream")
    )
    history_dfs = dict(
        zip(job.inputs, read_tables(spark, data_dir, *job.inputs), strict=True)
    )
    return job.backfill(history_dfs, f"{job.folder}/landing", [start_of_month(as_of)])
