"""Streaming jobs that monitor the load, usage, task and query logs.

Each micro-batch rewrites the affected partitions of the result. Where a job takes a
``partitioning``, choose it for the table size before the first run and do not change it afterwards.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.amounts import CREDIT_TOTAL, sum_credits
from tallyhouse.operators.activity import (
    DEFAULT_AUTO_SUSPEND,
    build_active_spans,
    merge_sessions,
)
from tallyhouse.operators.credits import quota_alerts
from tallyhouse.operators.ingest import TABLE_KEY, ingest_volume
from tallyhouse.operators.objects import WAREHOUSE_METERING, filter_service_usage
from tallyhouse.operators.tasks import merge_task_statuses, task_status
from tallyhouse.operators.workload import load_windows, query_alerts
from tallyhouse.sources import folders
from tallyhouse.sources.incremental import (
    JoinStateStore,
    MergedTable,
    PartitionedTable,
    Partitioning,
    make_aggregate_merge,
    by_month,
)
from tallyhouse.streaming.base import StreamJob, for_each_batch


class IngestVolumeStream(StreamJob):
    """Aggregates daily load attempts, failures and volume per table.

    Each batch's totals are added to the stored totals, so the streaming query is stateless.
    """

    inputs = {
        "copy_history": (
            "last_load_time",
            "status",
            "table_catalog_name",
            "table_schema_name",
            "table_name",
            "pipe_name",
            "row_count",
            "file_size",
        )
    }

    def __init__(
        self, spark: SparkSession, folder: str, partitioning: Partitioning = by_month
    ):
        super().__init__(spark, folder)
        schema = (
            "load_date date, database_name string, schema_name string, table_name string, attempts bigint, "
            "failed_attempts bigint, piped_attempts bigint, row_count bigint, total_bytes bigint"
        )
        self.table = MergedTable(
            spark, f"{folder}/table", schema, partitioning("load_date")
        )

    def writer(self, loads_df: DataFrame) -> DataStreamWriter:
        return _merge_batch_totals(
            loads_df, ingest_volume, self.table, ["load_date", *TABLE_KEY]
        )

    def result(self) -> DataFrame:
        return self.table.read()


class QueueWindowStream(StreamJob):
    """Tracks the one-hour sliding windows in which queries were queued, per warehouse.

    All windows are stored because a late sample can add queued load to any of them. The streaming query is stateless.
    """

    inputs = {
        "usage_history": (
            "service_type",
            "entity_name",
            "start_time",
            "avg_running",
            "avg_queued_load",
        )
    }

    def __init__(
        self, spark: SparkSession, folder: str, partitioning: Partitioning = by_month
    ):
        super().__init__(spark, folder)
        schema = "warehouse_name string, window_start timestamp_ntz, sum_running double, sum_queued double"
        self.table = MergedTable(
            spark, f"{folder}/table", schema, partitioning("window_start")
        )

    def writer(self, usage_df: DataFrame) -> DataStreamWriter:
        return _merge_batch_totals(
            usage_df, load_windows, self.table, ["warehouse_name", "window_start"]
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(col("sum_queued") > 0)


class TaskStatusStream(StreamJob):
    """Tracks each task's latest run, run counts and last success, handling duplicate and out-of-order runs.

    The table is hash-partitioned by task into ``buckets`` partitions. The bucket count must not change later.
    """

    inputs = {"task_history": ("run_id", "task_name", "state", "scheduled_time")}

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 8):
        super().__init__(spark, folder)
        self.seen = JoinStateStore(spark, f"{folder}/seen_runs", key="scheduled_time")
        schema = (
            "task_name string, last_run_id bigint, last_state string, last_scheduled_time timestamp_ntz, "
            "runs bigint, failed_runs bigint, last_success_at timestamp_ntz"
        )
        self.table = MergedTable(
            spark, f"{folder}/table", schema, pmod(F.hash("task_name"), lit(buckets))
        )

    def writer(self, runs_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(runs_df.select(*self.inputs["task_history"]), self._merge)

    def result(self) -> DataFrame:
        return self.table.read()

    def _merge(self, runs_df: DataFrame, batch_id: int) -> None:
        batch_runs_df = self.seen.record(runs_df.distinct(), batch_id)
        new_runs_df = batch_runs_df.join(
            self.seen.earlier(batch_id, batch_runs_df), "run_id", "left_anti"
        )
        self.table.merge(
            task_status(new_runs_df),
            batch_id,
            lambda stored_df, new_df: merge_task_statuses(
                stored_df.unionByName(new_df)
            ),
        )


class QueryAlertStream(StreamJob):
    """Emits an alert for each full scan and heavy spill. Spark's file sink guarantees exactly-once appends."""

    inputs = {
        "query_history": (
            "query_id",
            "query_type",
            "user_name",
            "warehouse_name",
            "start_time",
            "bytes_scanned",
            "partitions_scanned",
            "partitions_total",
            "bytes_spilled_to_remote_storage",
        )
    }

    def writer(self, queries_df: DataFrame) -> DataStreamWriter:
        return (
            query_alerts(queries_df)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/table/rows")
        )

    def result(self) -> DataFrame:
        folders.make_folder(self.spark, f"{self.folder}/table/rows")
        schema = "query_id string, alert string, user_name string, warehouse_name string, start_time timestamp_ntz"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/table/rows")


class WarehouseSessionStream(StreamJob):
    """Sessionizes query activity per warehouse. A late-arriving query can extend or merge sessions.

    Sessions are partitioned by end time. A new query can only affect sessions that end at or
    after its start, so earlier partitions are neither read nor rewritten.
    """

    inputs = {"query_history": ("warehouse_name", "start_time", "end_time")}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioning: Partitioning = by_month,
        auto_suspend: timedelta = DEFAULT_AUTO_SUSPEND,
    ):
        super().__init__(spark, folder)
        self.auto_suspend = auto_suspend
        self.first_touched = partitioning("session_start")
        schema = "warehouse_name string, session_start timestamp_ntz, session_end timestamp_ntz, query_count bigint"
        self.table = MergedTable(
            spark, f"{folder}/table", schema, partitioning("session_end")
        )

    def writer(self, queries_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(queries_df, self._merge)

    def result(self) -> DataFrame:
        return self.table.read()

    def _merge(self, queries_df: DataFrame, batch_id: int) -> None:
        def combine_sessions(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return merge_sessions(stored_df.unionByName(new_df))

        self.table.merge(
            build_active_spans(queries_df, self.auto_suspend),
            batch_id,
            combine_sessions,
            onward_from=self.first_touched,
        )


class CreditQuotaStream(StreamJob):
    """Tracks when each resource monitor reached its monthly quota.

    Late data or a refund can shift or retract an alert, so the alerts for every month affected
    by a batch are recomputed from that month's metering data.
    """

    inputs = {
        "usage_history": ("service_type", "entity_name", "start_time", "credits_used")
    }
    lookups = ("account_objects",)

    def __init__(self, spark: SparkSession, folder: str, objects_df: DataFrame):
        super().__init__(spark, folder)
        self.objects = objects_df
        self.metering = JoinStateStore(spark, f"{folder}/metering", key="month")
        schema = (
            "object_id bigint, monitor_name string, month_start date, credit_quota bigint, "
            f"reached_at timestamp_ntz, month_credits {CREDIT_TOTAL}"
        )
        self.table = PartitionedTable(
            spark, f"{folder}/table", schema, by_month("month_start")
        )

    def writer(self, usage_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            filter_service_usage(usage_df, WAREHOUSE_METERING), self._merge
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _merge(self, metering_df: DataFrame, batch_id: int) -> None:
        intervals = metering_df.groupBy(
            by_month("start_time").alias("month"), "entity_name", "start_time"
        )
        new_df = self.metering.record(
            intervals.agg(sum_credits("credits_used").alias("credits_used")), batch_id
        )
        affected_months = new_df.agg(collect_set("month")).first()[0]
        combined_df = new_df.union(
            self.metering.earlier(batch_id, new_df).filter(
                col("month").isin(affected_months)
            )
        )
        self.table.overwrite(quota_alerts(combined_df, self.objects), affected_months)


def _merge_batch_totals(
    stream_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    table: MergedTable,
    keys: list[str],
) -> DataStreamWriter:
    """Aggregate each batch with ``aggregate_fn`` and merge it into ``table``, summing all non-key columns."""
    merge_fn = make_aggregate_merge(
        keys, **{name: F.sum(name) for name in table.schema.names if name not in keys}
    )
    return for_each_batch(
        stream_df,
        lambda batch_df, batch_id: table.merge(
            aggregate_fn(batch_df), batch_id, merge_fn
        ),
    )
