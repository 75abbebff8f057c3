"""Registry of streaming jobs, keyed by name."""

from pyspark.sql import SparkSession

from tallyhouse.sources.parquet import read_tables
from tallyhouse.streaming import monitoring, sales
from tallyhouse.streaming.base import StreamJob

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "daily_revenue": sales.DailyRevenueStream,
    "menu_item_revenue": sales.MenuItemRevenueStream,
    "ingest_volume": monitoring.IngestVolumeStream,
    "queue_windows": monitoring.QueueWindowStream,
    "task_status": monitoring.TaskStatusStream,
    "query_alerts": monitoring.QueryAlertStream,
    "warehouse_sessions": monitoring.WarehouseSessionStream,
    "credit_quota_alerts": monitoring.CreditQuotaStream,
}


def create_stream_job(
    name: str, spark: SparkSession, data_dir: str, folder: str
) -> StreamJob:
    """Create the named job, with its checkpoint and result in ``folder`` and its lookup tables from ``data_dir``."""
    job_class = STREAM_JOBS[name]
    return job_class(spark, folder, *read_tables(spark, data_dir, *job_class.lookups))
