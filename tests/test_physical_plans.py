"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql.functions import to_date

from tallyhouse.plans import audit, credits, sales, workload
from tallyhouse.sources.parquet import read_table, write_table
from tests.support import assert_rows_equal, get_executed_plan, settings


def get_query_plan(query, spark, input_dir: str) -> str:
    return get_executed_plan(query(spark, input_dir))


@pytest.mark.parametrize(
    "query, pushed",
    [
        (sales.daily_revenue, "GreaterThanOrEqual(order_ts,2025-05-19T00:00)"),
        (sales.recent_orders, "EqualTo(city,Port Velmora)"),
        (audit.idle_roles, "GreaterThan(start_time,2025-05-18T12:00)"),
        (audit.failed_tasks, "EqualTo(state,FAILED)"),
        (workload.heavy_scanners, "GreaterThanOrEqual(start_time,2025-05-05T00:00)"),
        (credits.weekly_pipe_credits, "EqualTo(service_type,PIPE)"),
    ],
)
def test_predicates_are_pushed_down(spark, sample_dir, query, pushed):
    assert pushed in get_query_plan(query, spark, sample_dir)


def test_date_partitions_are_pruned_to_lookback_window(spark, rough_dir, folder):
    queries = read_table(spark, rough_dir, "query_history").withColumn(
        "start_time_date", to_date("start_time")
    )
    write_table(
        queries.filter("start_time_date > '2025-05-10'"),
        f"{folder}/query_history.parquet",
        ["start_time_date"],
    )
    pruned_df = workload.warehouse_cache_usage(spark, folder)
    assert re.search(
        r"PartitionFilters: \[[^]]*start_time_date#\d+ >= 2025-05-18",
        get_executed_plan(pruned_df),
    )
    assert_rows_equal(pruned_df, workload.warehouse_cache_usage(spark, rough_dir))


def test_min_order_id_is_pushed_down_to_order_detail_scan(
    spark, no_broadcast, sample_dir
):
    assert "GreaterThanOrEqual(order_id," in get_query_plan(
        sales.top_menu_items, spark, sample_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        workload.warehouse_cold_starts,
        workload.warehouse_peak_concurrency,
        credits.credits_by_role,
        audit.queries_over_timeout,
    ],
)
def test_temporal_reports_avoid_cross_joins_python_udfs_and_query_text(
    spark, no_broadcast, sample_dir, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|query_text",
        get_query_plan(query, spark, sample_dir),
    )


@pytest.mark.parametrize(
    "query", [sales.top_cities, workload.top_full_scans, workload.top_remote_spillers]
)
def test_top_n_queries_avoid_global_sort(spark, sample_dir, query):
    plan = get_query_plan(query, spark, sample_dir)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [sales.revenue_by_country, sales.orders_by_channel, sales.approx_sales_kpis],
)
def test_grand_totals_reuse_shuffle_exchange(spark, sample_dir, query):
    assert re.search(
        r"ReusedExchange .*Exchange hashpartitioning",
        get_query_plan(query, spark, sample_dir),
    )


def test_recent_orders_avoid_shuffling_large_customer_table(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "12kb"}):
        assert re.search(
            r"BroadcastHashJoin \[customer_id.*LeftSemi",
            get_query_plan(sales.recent_orders, spark, sample_dir),
        )


def test_star_schema_validation_uses_no_joins(spark, sample_dir):
    assert "Join" not in get_query_plan(sales.validate_sales_star, spark, sample_dir)
