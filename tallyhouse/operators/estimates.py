"""Approximate distinct counts and quantiles from mergeable sketches.

Each task builds sketches from its own partition, so only the fixed-size sketches are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_date,
    unix_date,
)

from tallyhouse.functions.amounts import sum_money
from tallyhouse.operators.ingest import table_key_columns
from tallyhouse.operators.sales import DISTINCT_COUNTS

# 2**14 HyperLogLog buckets give a standard error of 0.8%, so 5% is six standard errors.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_sales_kpis(orders: DataFrame) -> DataFrame:
    """Compute exact revenue and approximate distinct counts per country, plus a grand total with a null country."""
    per_country = orders.groupBy("country").agg(
        sum_money("order_total").alias("total_revenue"),
        *(
            hll_sketch_agg(column, SKETCH_BITS).alias(name)
            for name, column in DISTINCT_COUNTS.items()
        ),
    )
    grand_total = per_country.agg(
        sum_money("total_revenue").alias("total_revenue"),
        *(hll_union_agg(name).alias(name) for name in DISTINCT_COUNTS),
    )
    return per_country.unionByName(grand_total, allowMissingColumns=True).select(
        "country",
        "total_revenue",
        *(hll_sketch_estimate(name).alias(name) for name in DISTINCT_COUNTS),
    )


def approx_rolling_customers(
    orders: DataFrame, lookback_days: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Estimate distinct customers per country over each order date and the preceding ``lookback_days``.

    Orders are pre-aggregated to one sketch per country and day, so each window partition has
    at most one row per calendar day.
    """
    daily_sketches = (
        orders.filter(col("order_ts").isNotNull())
        .groupBy("country", to_date("order_ts").alias("order_date"))
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
    )
    window = Window.partitionBy("country").orderBy(unix_date("order_date"))

    def estimate_customers(days: int) -> Column:
        merged_sketch = hll_union_agg("customers").over(window.rangeBetween(-days, 0))
        return hll_sketch_estimate(merged_sketch).alias(f"customers_{days}d")

    return daily_sketches.select(
        "country", "order_date", *map(estimate_customers, lookback_days)
    )


def approx_execution_time_quantiles(queries: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 execution times per warehouse and role."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return _approx_quantiles(
        queries,
        ["warehouse_name", "role_name"],
        "execution_time",
        "query_count",
        quantiles,
    )


def approx_file_size_quantiles(loads: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 file sizes per table, separately for pipe and bulk loads."""
    group_cols = [*table_key_columns(), col("pipe_name").isNotNull().alias("piped")]
    return _approx_quantiles(
        loads,
        group_cols,
        "file_size",
        "file_count",
        {"p10_bytes": 0.1, "p50_bytes": 0.5, "p90_bytes": 0.9},
    )


def _approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    value_col: str,
    count_alias: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Estimate quantiles of ``value_col`` per group. Using one sketch per group keeps them non-decreasing."""
    percentiles = percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    grouped = df.filter(col(value_col).isNotNull()).groupBy(*group_cols)
    aggregated = grouped.agg(
        count("*").alias(count_alias), percentiles.alias("estimates")
    )
    quantile_cols = {
        name: col("estimates")[index] for index, name in enumerate(quantiles)
    }
    return aggregated.withColumns(quantile_cols).drop("estimates")
