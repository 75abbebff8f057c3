"""Named queries on warehouse utilization, query performance and data ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import count_rows
from tallyhouse.functions.statements import FULL_SCAN_THRESHOLD, HEAVY_SPILL_FACTOR
from tallyhouse.jobs import reports
from tallyhouse.operators import activity, estimates, ingest, workload
from tallyhouse.plans import AS_OF
from tallyhouse.sources.folders import new_scratch_path
from tallyhouse.sources.parquet import read_table, read_tables


def review_workload(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the nine workload and cost reports, and return the row count of each."""
    history_dfs = read_tables(
        spark, data_dir, "query_history", "usage_history", "copy_history"
    )
    return count_rows(
        reports.review_workload(
            *history_dfs, as_of, output_dir or new_scratch_path(spark, "review")
        ),
        "report",
    )


def multi_role_warehouses(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return query count and execution time per role for warehouses shared by multiple roles."""
    return workload.multi_role_warehouses(
        read_table(spark, data_dir, "query_history"), as_of
    )


def queued_warehouse_days(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the days on which a warehouse queued queries and would have benefited from more clusters."""
    return workload.queued_warehouse_days(
        read_table(spark, data_dir, "usage_history"), as_of
    )


def spill_heavy_queries(
    spark: SparkSession, data_dir: str, factor: float = HEAVY_SPILL_FACTOR
) -> DataFrame:
    """Return queries that spilled over ``factor`` times the bytes they scanned, indicating an undersized warehouse."""
    return workload.spill_heavy_queries(
        read_table(spark, data_dir, "query_history"), factor
    )


def warehouse_cache_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the share of data each warehouse scanned from cache in the last month."""
    return workload.warehouse_cache_usage(
        read_table(spark, data_dir, "query_history"), as_of
    )


def heavy_scanners(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 45
) -> DataFrame:
    """Rank users and warehouses by the fraction of a table their queries typically scan."""
    return workload.heavy_scanners(
        read_table(spark, data_dir, "query_history"), as_of, days
    )


def full_scans_by_user(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    threshold: float = FULL_SCAN_THRESHOLD,
) -> DataFrame:
    """Count full or near-full table scans per user in the last month."""
    return workload.full_scans_by_user(
        read_table(spark, data_dir, "query_history"), as_of, threshold
    )


def top_full_scans(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    threshold: float = FULL_SCAN_THRESHOLD,
    top: int = 50,
) -> DataFrame:
    """Return the largest full or near-full table scans in the last month."""
    return workload.top_full_scans(
        read_table(spark, data_dir, "query_history"), as_of, threshold, top
    )


def full_scan_query_shapes(
    spark: SparkSession, data_dir: str, threshold: float = FULL_SCAN_THRESHOLD
) -> DataFrame:
    """Group full scans by normalized statement, ignoring literals, to identify recurring queries."""
    return workload.full_scan_query_shapes(
        read_table(spark, data_dir, "query_history"), threshold
    )


def top_remote_spillers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = 45,
    top: int = 10,
) -> DataFrame:
    """Return the largest spills to remote storage in the lookback window."""
    return workload.top_remote_spillers(
        read_table(spark, data_dir, "query_history"), as_of, days, top
    )


def warehouse_scaling_advice(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recommend which warehouses should scale out, scale up or both."""
    return workload.warehouse_scaling_advice(
        *read_tables(spark, data_dir, "usage_history", "query_history"), as_of
    )


def oversized_warehouses(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return warehouses with no spilling or queuing in the last month, as candidates for downsizing."""
    objects_df, usage_df, queries_df = read_tables(
        spark, data_dir, "account_objects", "usage_history", "query_history"
    )
    return workload.oversized_warehouses(objects_df, usage_df, queries_df, as_of)


def warehouse_cold_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each warehouse's auto-suspend timeout causes a query to start with a cold cache."""
    return activity.warehouse_cold_starts(
        *read_tables(spark, data_dir, "query_history", "account_objects")
    )


def recommend_auto_suspend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an auto-suspend timeout for each warehouse's workload type, with idle hours before and after."""
    return activity.recommend_auto_suspend(
        *read_tables(spark, data_dir, "query_history", "account_objects")
    )


def warehouse_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak query concurrency for each warehouse."""
    return activity.warehouse_peak_concurrency(
        read_table(spark, data_dir, "query_history")
    )


def warehouse_contention_by_user(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the users whose queries ran while others were queued, per warehouse and day in the last month."""
    return activity.warehouse_contention_by_user(
        *read_tables(spark, data_dir, "usage_history", "query_history"), as_of
    )


def approx_execution_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 95th and 99th percentiles of execution time per warehouse and role."""
    return estimates.approx_execution_time_quantiles(
        read_table(spark, data_dir, "query_history")
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily ingestion per table by load status and load method (bulk or pipe)."""
    return ingest.ingest_summary(read_table(spark, data_dir, "copy_history"))


def unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that were never fully loaded into their target table."""
    return ingest.unloaded_files(read_table(spark, data_dir, "copy_history"))


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of file size per table to identify undersized or oversized files."""
    return estimates.approx_file_size_quantiles(
        read_table(spark, data_dir, "copy_history")
    )
