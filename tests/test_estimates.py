"""Test sketch-based estimates against exact results computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators import estimates
from tallyhouse.plans import sales, workload
from tests.support import collect_tuples


@pytest.fixture(params=["sample", "rough", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_non_null_values(rows: Iterable[dict], column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def group_orders_by_country(data_dir: str) -> dict[str, list[dict]]:
    valid_locations = (
        row
        for row in read_records(data_dir, "location_dim")
        if None not in (row["city"], row["country"])
    )
    locations_by_id = group_rows(valid_locations, lambda row: row["location_id"])
    orders = (
        order | location
        for order in read_records(data_dir, "order_header_fact")
        for location in locations_by_id[order["location_id"]]
    )
    return group_rows(orders, lambda order: order["country"])


def is_near(estimate: int, count: int) -> bool:
    return abs(estimate - count) <= max(0.05 * count, 2)


def is_approx_quantile(estimate: int, probability: float, values: list[int]) -> bool:
    lower_rank = bisect_left(values, estimate)
    upper_rank = bisect_right(values, estimate)
    return (
        lower_rank < upper_rank
        and lower_rank / len(values) <= probability + 0.01
        and upper_rank / len(values) >= probability - 0.01
    )


def assert_quantiles(
    result_df,
    groups: dict[tuple, list[dict]],
    column: str,
    probabilities: tuple[float, ...],
) -> None:
    estimated = {row[:-4]: row[-4:] for row in collect_tuples(result_df)}
    exact = {
        key: values
        for key, rows in groups.items()
        if (values := sorted(get_non_null_values(rows, column)))
    }
    assert estimated.keys() == exact.keys()
    for key, values in exact.items():
        count, *quantiles = estimated[key]
        assert count == len(values) and quantiles == sorted(quantiles)
        assert all(
            is_approx_quantile(*pair, values)
            for pair in zip(quantiles, probabilities, strict=True)
        )


def test_sales_kpi_counts_are_within_five_percent_and_revenue_is_exact(spark, tables):
    orders_by_country = group_orders_by_country(tables)
    orders_by_country[None] = [
        order for orders in orders_by_country.values() for order in orders
    ]
    estimated = {
        country: metrics
        for country, *metrics in collect_tuples(sales.approx_sales_kpis(spark, tables))
    }
    assert estimated.keys() == orders_by_country.keys()
    for country, (revenue, *counts) in estimated.items():
        totals = get_non_null_values(orders_by_country[country], "order_total")
        assert revenue == (sum(totals) if totals else None)
        for count, column in zip(
            counts, ("order_id", "customer_id", "location_id", "truck_id"), strict=True
        ):
            assert is_near(
                count, len(set(get_non_null_values(orders_by_country[country], column)))
            )


def test_rolling_customer_counts_are_within_five_percent(spark, tables):
    daily_orders = {
        country: group_rows(
            (order for order in orders if order["order_ts"]),
            lambda order: order["order_ts"].date(),
        )
        for country, orders in group_orders_by_country(tables).items()
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(sales.approx_rolling_customers(spark, tables))
    }
    assert estimated.keys() == {
        (country, day) for country in daily_orders for day in daily_orders[country]
    }
    for (country, window_end), counts in estimated.items():
        for count, lookback_days in zip(counts, (7, 30, 90), strict=True):
            window_orders = (
                orders
                for day, orders in daily_orders[country].items()
                if 0 <= (window_end - day).days <= lookback_days
            )
            assert is_near(
                count,
                len(
                    {
                        customer_id
                        for orders in window_orders
                        for customer_id in get_non_null_values(orders, "customer_id")
                    }
                ),
            )


def test_execution_time_quantile_rank_error_is_within_one_percent(spark, tables):
    groups = group_rows(
        read_records(tables, "query_history"),
        lambda row: (row["warehouse_name"], row["role_name"]),
    )
    result_df = workload.approx_execution_time_quantiles(spark, tables)
    assert_quantiles(result_df, groups, "execution_time", (0.5, 0.95, 0.99))


def test_file_size_quantile_rank_error_is_within_one_percent(spark, tables):
    def get_group_key(row: dict) -> tuple:
        return (
            row["table_catalog_name"],
            row["table_schema_name"],
            row["table_name"],
            row["pipe_name"] is not None,
        )

    groups = group_rows(read_records(tables, "copy_history"), get_group_key)
    assert_quantiles(
        workload.approx_file_size_quantiles(spark, tables),
        groups,
        "file_size",
        (0.1, 0.5, 0.9),
    )


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    row_count, row_id = 300_000, col("id")
    id_columns = {
        "order_id": row_id,
        "customer_id": row_id % 40_000,
        "location_id": row_id % 900,
        "truck_id": row_id % 3,
    }
    group_columns = {
        name: lit("A") for name in ("country", "warehouse_name", "role_name")
    }
    df = spark.range(row_count).withColumns(
        id_columns | group_columns | {"order_total": lit(1), "execution_time": row_id}
    )

    [(_, revenue, *counts)] = collect_tuples(
        estimates.approx_sales_kpis(df).filter("country IS NULL")
    )
    assert revenue == row_count and all(
        map(is_near, counts, (row_count, 40_000, 900, 3))
    )
    [row] = estimates.approx_execution_time_quantiles(df).collect()
    assert is_approx_quantile(row.p50_ms, 0.5, range(row_count)) and is_approx_quantile(
        row.p99_ms, 0.99, range(row_count)
    )
