"""Streaming job tests covering late data, micro-batch boundaries and crash recovery."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans import streams_sql
from tallyhouse.sources.incremental import by_day, by_month
from tallyhouse.sources.parquet import read_table
from tallyhouse.streaming import monitoring, sales
from tallyhouse.streaming.base import StreamJob
from tallyhouse.streaming.registry import STREAM_JOBS, create_stream_job
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    data_dir,
    make_table_from_tuples,
    settings,
    stopping_after,
)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def ingest_and_run(job: StreamJob, **tables) -> StreamingQuery:
    """Append rows to the landing directory and run the job until all available data is processed."""
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{job.folder}/landing/{name}", mode="append")
    query = job.start(f"{job.folder}/landing")
    query.awaitTermination()
    return query


def remove_checkpoint_commit(job: StreamJob, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash between writing its output and committing."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_result_is_unaffected_by_out_of_order_data_and_batch_replay(
    spark, folder, name
):
    input_dir = data_dir("sf0.001")
    splits_by_table = {
        table: read_table(spark, input_dir, table).randomSplit([1.0] * 3, 1)
        for table in STREAM_JOBS[name].inputs
    }
    for batch_id in range(3):
        job = create_stream_job(name, spark, input_dir, folder)
        ingest_and_run(
            job,
            **{table: splits[batch_id] for table, splits in splits_by_table.items()},
        )
        if batch_id == 1:
            remove_checkpoint_commit(job, batch_id)
    assert (
        assert_matches_sql(
            job.result(), getattr(streams_sql, f"STREAM_{name.upper()}"), input_dir
        )
        > 0
    )


def test_interrupted_backfill_resumes(spark, folder):
    input_dir = data_dir("sf0.001")
    job = monitoring.IngestVolumeStream(spark, folder)
    history = {"copy_history": read_table(spark, input_dir, "copy_history")}
    cutoffs = [at("2025-01-01"), at("2030-01-01")]
    with stopping_after(job.table, "overwrite"):
        job.backfill(history, f"{folder}/landing", cutoffs)
    assert_matches_sql(
        job.backfill(history, f"{folder}/landing", cutoffs),
        streams_sql.STREAM_INGEST_VOLUME,
        input_dir,
    )


def test_order_lines_join_late_and_duplicate_headers(spark, folder):
    menu = make_table_from_tuples(
        spark, "menu_item_dim", "menu_item_id menu_item_name", (1, "Soup")
    )
    detail = make_table_from_tuples(
        spark, "order_detail_fact", "order_id menu_item_id quantity", (7, 1, 3)
    )
    header = make_table_from_tuples(
        spark,
        "order_header_fact",
        "order_id order_ts",
        (7, at("2020-02-29")),
        (7, None),
    )
    job = sales.MenuItemRevenueStream(spark, folder, menu)

    ingest_and_run(job, order_detail_fact=detail)
    assert job.result().isEmpty()
    ingest_and_run(job, order_header_fact=header)
    assert_rows_equal(job.result(), [(date(2020, 2, 1), "Soup", None, 3)])
    ingest_and_run(job, order_header_fact=header, order_detail_fact=detail)
    assert_rows_equal(job.result(), [(date(2020, 2, 1), "Soup", None, 12)])


@pytest.mark.parametrize("partitioning", [by_month, by_day])
def test_late_query_merges_sessions_across_partitions(spark, folder, partitioning):
    def at_minute(offset: int):
        return at("2025-06-01") + timedelta(minutes=offset)

    def make_queries(*intervals: tuple[int, int]):
        rows = [("BI", at_minute(start), at_minute(end)) for start, end in intervals]
        return make_table_from_tuples(
            spark, "query_history", "warehouse_name start_time end_time", *rows
        )

    job = monitoring.WarehouseSessionStream(spark, folder, partitioning)
    ingest_and_run(job, query_history=make_queries((-20, -10), (10, 20)))
    assert job.result().count() == 2
    ingest_and_run(job, query_history=make_queries((-7, 7)))
    assert_rows_equal(job.result(), [("BI", at_minute(-20), at_minute(23), 3)])


def test_late_metering_updates_quota_alert_and_refund_retracts_it(spark, folder):
    def make_metering(day: int, credits: int):
        row = ("WAREHOUSE_METERING", "BI", at(f"2025-06-{day:02}"), Decimal(credits))
        return make_table_from_tuples(
            spark,
            "usage_history",
            "service_type entity_name start_time credits_used",
            row,
        )

    objects = make_table_from_tuples(
        spark,
        "account_objects",
        "object_type object_name resource_monitor credit_quota",
        ("WAREHOUSE", "BI", "BUDGET", None),
        ("WAREHOUSE", "BI", "BUDGET", None),
        ("RESOURCE_MONITOR", "BUDGET", None, 10),
    )
    job = monitoring.CreditQuotaStream(spark, folder, objects)
    ingest_and_run(job, usage_history=make_metering(10, 6).union(make_metering(20, 4)))
    assert_rows_equal(
        job.result().select("reached_at", "month_credits"),
        [(at("2025-06-20"), Decimal(10))],
    )
    ingest_and_run(job, usage_history=make_metering(5, 4))
    assert_rows_equal(
        job.result().select("reached_at", "month_credits"),
        [(at("2025-06-10"), Decimal(14))],
    )
    ingest_and_run(job, usage_history=make_metering(1, -5))
    assert job.result().isEmpty()


def test_late_queued_sample_emits_windows_with_previously_ingested_running_load(
    spark, folder
):
    def make_load_sample(
        minute: int, avg_running: float | None, avg_queued: float | None
    ):
        row = (
            "WAREHOUSE_LOAD",
            "BI",
            at("2025-06-01") + timedelta(minutes=minute),
            avg_running,
            avg_queued,
        )
        return make_table_from_tuples(
            spark,
            "usage_history",
            "service_type entity_name start_time avg_running avg_queued_load",
            row,
        )

    job = monitoring.QueueWindowStream(spark, folder)
    ingest_and_run(job, usage_history=make_load_sample(30, 2.0, None))
    assert job.result().isEmpty()
    assert not ingest_and_run(
        job, usage_history=make_load_sample(0, None, 0.5)
    ).lastProgress.stateOperators
    running_by_window = {
        "05-31 23:15": None,
        "05-31 23:30": None,
        "05-31 23:45": 2.0,
        "06-01 00:00": 2.0,
    }
    assert_rows_equal(
        job.result(),
        [
            ("BI", at(f"2025-{start}"), load, 0.5)
            for start, load in running_by_window.items()
        ],
    )


def test_ingest_volume_accumulates_across_batches_and_preserves_null_sums(
    spark, folder
):
    def make_copy_history(*rows: tuple):
        return make_table_from_tuples(
            spark,
            "copy_history",
            "status pipe_name file_size",
            *rows,
            last_load_time=at("2025-06-01"),
        )

    job = monitoring.IngestVolumeStream(spark, folder)
    ingest_and_run(job, copy_history=make_copy_history(("LOAD_FAILED", None, None)))
    query = ingest_and_run(
        job,
        copy_history=make_copy_history(
            ("LOADED", "", 5), ("LOADED", "", 5), ("PARTIALLY_LOADED", None, None)
        ),
    )
    assert not query.lastProgress.stateOperators
    assert_rows_equal(
        job.result(), [(date(2025, 6, 1), None, None, None, 4, 1, 2, None, 10)]
    )


def test_task_status_deduplicates_runs_and_breaks_ties_by_run_id(spark, folder):
    def make_task_history(*rows: tuple):
        return make_table_from_tuples(
            spark, "task_history", "run_id state scheduled_time", *rows, task_name="T"
        )

    job = monitoring.TaskStatusStream(spark, folder)
    earlier_ts = at("2025-06-01")
    later_ts = at("2025-06-02")
    ingest_and_run(job, task_history=make_task_history((5, "FAILED", later_ts)))
    ingest_and_run(
        job,
        task_history=make_task_history(
            (5, "FAILED", later_ts),
            (4, "SKIPPED", later_ts),
            (9, "SUCCEEDED", earlier_ts),
        ),
    )
    assert_rows_equal(job.result(), [("T", 5, "FAILED", later_ts, 3, 1, earlier_ts)])
