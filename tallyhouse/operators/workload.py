"""Workload reports: shared warehouses, queueing, spilling, cache usage and table scans."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    get,
    lit,
    substring,
    to_date,
    try_divide,
    when,
    window,
)

from tallyhouse.frames import since
from tallyhouse.functions.amounts import sum_credits
from tallyhouse.functions.statements import (
    FULL_SCAN_THRESHOLD,
    HEAVY_SPILL_FACTOR,
    is_full_scan,
    is_heavy_spill,
    query_shape,
)
from tallyhouse.functions.times import (
    start_of_last_n_days,
    month_ago,
    month_ago_ceil_to_day,
)
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.objects import (
    WAREHOUSE_LOAD,
    WAREHOUSE_METERING,
    WAREHOUSE_SIZES,
    filter_service_usage,
    filter_undeleted,
)
from tallyhouse.sources.parquet import materialize_if_large


def multi_role_warehouses(queries: DataFrame, as_of: datetime) -> DataFrame:
    """Return last month's query statistics per role for warehouses shared by multiple roles.

    Roles with very different query counts or execution times may need dedicated warehouses.
    Queries with a null role are included but do not contribute to the role count.
    """
    role_stats = (
        since(queries, "start_time", month_ago_ceil_to_day(as_of))
        .groupBy("warehouse_name", "role_name")
        .agg(
            avg("execution_time").alias("average_execution_time"),
            count("*").alias("count_of_queries"),
        )
    )
    # Wrap the warehouse name in an array to make the join key null-safe.
    role_stats = materialize_if_large(role_stats, "warehouse-roles").withColumn(
        "warehouse", array("warehouse_name")
    )
    role_counts = role_stats.groupBy("warehouse").agg(
        count("role_name").alias("roles_per_warehouse")
    )
    return (
        skew_safe_join(
            role_stats,
            role_counts.filter(col("roles_per_warehouse") > 1),
            ["warehouse"],
        )
        .drop("warehouse")
        .orderBy(
            desc("roles_per_warehouse"),
            asc_nulls_last("warehouse_name"),
            asc_nulls_last("role_name"),
        )
    )


def queued_warehouse_days(usage: DataFrame, as_of: datetime) -> DataFrame:
    """Return each warehouse's daily load for the days in the last month on which queries were queued."""
    return (
        since(
            filter_service_usage(usage, WAREHOUSE_LOAD),
            "start_time",
            month_ago_ceil_to_day(as_of),
        )
        .groupBy(
            to_date("start_time").alias("date"),
            col("entity_name").alias("warehouse_name"),
        )
        .agg(
            F.sum("avg_running").alias("sum_running"),
            F.sum("avg_queued_load").alias("sum_queued"),
        )
        .filter(col("sum_queued") > 0)
    )


def load_windows(
    usage: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Sum running and queued load per warehouse and sliding window. Supports batch and streaming input."""
    return (
        filter_service_usage(usage, WAREHOUSE_LOAD)
        .filter(col("entity_name").isNotNull())
        .groupBy(
            col("entity_name").alias("warehouse_name"),
            window("start_time", length, slide),
        )
        .agg(
            F.sum("avg_running").alias("sum_running"),
            F.sum("avg_queued_load").alias("sum_queued"),
        )
        .select(
            "warehouse_name",
            col("window.start").alias("window_start"),
            "sum_running",
            "sum_queued",
        )
    )


def spill_heavy_queries(
    queries: DataFrame, factor: float = HEAVY_SPILL_FACTOR
) -> DataFrame:
    """Return queries that spilled more than ``factor`` times the bytes they scanned, highest ratio first.

    Queries that spilled without scanning any bytes are included with a null ratio.
    """
    bytes_spilled = col("bytes_spilled_to_remote_storage")
    bytes_scanned = col("bytes_scanned")
    return (
        queries.filter(is_heavy_spill(factor))
        .select(
            "query_id",
            "user_name",
            "warehouse_name",
            "warehouse_size",
            bytes_scanned,
            bytes_spilled,
        )
        .withColumn("spilling_read_ratio", try_divide(bytes_spilled, bytes_scanned))
        .orderBy(desc_nulls_last("spilling_read_ratio"), "query_id")
    )


def warehouse_cache_usage(queries: DataFrame, as_of: datetime) -> DataFrame:
    """Return each warehouse's cache hit ratio by bytes scanned over the last month, lowest first."""
    bytes_scanned = col("bytes_scanned")
    return (
        since(queries, "start_time", month_ago(as_of))
        .filter(bytes_scanned > 0)
        .groupBy("warehouse_name")
        .agg(
            count("*").alias("query_count"),
            F.sum(bytes_scanned).alias("bytes_scanned"),
            F.sum(bytes_scanned * col("percentage_scanned_from_cache")).alias(
                "bytes_scanned_from_cache"
            ),
        )
        .withColumn(
            "percent_scanned_from_cache",
            col("bytes_scanned_from_cache") / bytes_scanned,
        )
        .orderBy(asc_nulls_last("percent_scanned_from_cache"), "warehouse_name")
    )


def heavy_scanners(queries: DataFrame, as_of: datetime, days: int = 45) -> DataFrame:
    """Return the mean fraction of partitions scanned per user and warehouse, highest first.

    A query with no partitions to scan counts as 0.
    """
    partitions_total = col("partitions_total")
    return (
        since(queries, "start_time", start_of_last_n_days(as_of, days))
        .groupBy("user_name", "warehouse_name")
        .agg(
            avg(
                when(
                    partitions_total > 0, col("partitions_scanned") / partitions_total
                ).otherwise(0.0)
            ).alias("avg_pct_scanned")
        )
        .orderBy(desc_nulls_last("avg_pct_scanned"), "user_name", "warehouse_name")
    )


def full_scans_by_user(
    queries: DataFrame, as_of: datetime, threshold: float = FULL_SCAN_THRESHOLD
) -> DataFrame:
    """Count full scans per user over the last month, highest count first."""
    scans_by_user = _full_scans_last_month(queries, as_of, threshold).groupBy(
        "user_name"
    )
    return scans_by_user.agg(count("*").alias("count_of_queries")).orderBy(
        desc("count_of_queries"), "user_name"
    )


def top_full_scans(
    queries: DataFrame,
    as_of: datetime,
    threshold: float = FULL_SCAN_THRESHOLD,
    n: int = 50,
) -> DataFrame:
    """Return the top ``n`` full scans of the last month by partitions scanned."""
    return (
        _full_scans_last_month(queries, as_of, threshold)
        .orderBy(desc("partitions_scanned"), "query_id")
        .limit(n)
    )


def top_remote_spillers(
    queries: DataFrame, as_of: datetime, days: int = 45, n: int = 10
) -> DataFrame:
    """Return the top ``n`` recent queries by remote spill, with truncated query text and elapsed seconds."""
    bytes_spilled = col("bytes_spilled_to_remote_storage")
    return (
        since(queries, "start_time", start_of_last_n_days(as_of, days))
        .filter(bytes_spilled > 0)
        .select(
            "query_id",
            substring("query_text", 1, 50).alias("partial_query_text"),
            "user_name",
            "warehouse_name",
            "warehouse_size",
            bytes_spilled,
            "start_time",
            "end_time",
            (col("total_elapsed_time") / 1000).alias("total_elapsed_time"),
        )
        .orderBy(bytes_spilled.desc(), "query_id")
        .limit(n)
    )


def warehouse_scaling_advice(
    usage: DataFrame, queries: DataFrame, as_of: datetime
) -> DataFrame:
    """Recommend scaling out (for queueing), scaling up (for spilling) or both, based on the last month."""
    queued_days = queued_warehouse_days(usage, as_of).select(
        "warehouse_name", lit(True).alias("queued")
    )
    heavy_spills = since(queries, "start_time", month_ago_ceil_to_day(as_of)).filter(
        is_heavy_spill()
    )
    advice = when(col("spill_heavy_queries") == 0, "scale_out").when(
        col("queued_days") == 0, "scale_up"
    )
    return (
        queued_days.union(heavy_spills.select("warehouse_name", lit(False)))
        .filter(col("warehouse_name").isNotNull())
        .groupBy("warehouse_name")
        .agg(
            count_if("queued").alias("queued_days"),
            count_if(~col("queued")).alias("spill_heavy_queries"),
        )
        .withColumn("advice", advice.otherwise("both"))
    )


def oversized_warehouses(
    objects: DataFrame, usage: DataFrame, queries: DataFrame, as_of: datetime
) -> DataFrame:
    """Return downsizing candidates: warehouses that ran queries last month with no remote spill or queueing.

    The next size down costs half as much per hour, so it can save up to half of the month's ``credits``.
    """
    lookback_start = month_ago_ceil_to_day(as_of)
    has_spill = col("bytes_spilled_to_remote_storage") > 0
    underutilized = (
        since(queries, "start_time", lookback_start)
        .groupBy("warehouse_name")
        .agg(count("*").alias("query_count"), count_if(has_spill).alias("spills"))
        .filter(col("spills") == 0)
        .join(queued_warehouse_days(usage, as_of), "warehouse_name", "left_anti")
    )
    metering = since(
        filter_service_usage(usage, WAREHOUSE_METERING), "start_time", lookback_start
    )
    credit_totals = (
        metering.groupBy("entity_name")
        .agg(sum_credits("credits_used"))
        .toDF("warehouse_name", "credits")
    )

    sizes = lit(list(WAREHOUSE_SIZES))
    smaller_size = get(
        sizes, array_position(sizes, col("warehouse_size")).cast("int") - 2
    )
    downsizable = filter_undeleted(objects, "WAREHOUSE").filter(
        smaller_size.isNotNull()
    )
    downsizable = downsizable.select(
        "object_id",
        col("object_name").alias("warehouse_name"),
        "warehouse_size",
        smaller_size.alias("smaller_size"),
    )
    oversized = skew_safe_join(
        downsizable,
        underutilized.join(credit_totals, "warehouse_name", "left"),
        ["warehouse_name"],
    )
    return oversized.select(*downsizable.columns, "query_count", "credits")


def full_scan_query_shapes(
    queries: DataFrame, threshold: float = FULL_SCAN_THRESHOLD
) -> DataFrame:
    """Group full scans by normalized query text (literals removed) to find recurring queries worth tuning."""
    return (
        queries.filter(is_full_scan(threshold) & col("query_text").isNotNull())
        .groupBy(query_shape(col("query_text")).alias("query_shape"))
        .agg(
            count("*").alias("query_count"),
            count_distinct("user_name").alias("user_count"),
            F.sum("partitions_scanned").alias("partitions_scanned"),
        )
    )


def query_alerts(queries: DataFrame) -> DataFrame:
    """Emit one alert per full scan and per heavy spill. Supports batch and streaming input."""
    alerts = array_compact(
        array(when(is_full_scan(), "full_scan"), when(is_heavy_spill(), "heavy_spill"))
    )
    return queries.filter(is_full_scan() | is_heavy_spill()).select(
        "query_id",
        explode(alerts).alias("alert"),
        "user_name",
        "warehouse_name",
        "start_time",
    )


def _full_scans_last_month(
    queries: DataFrame, as_of: datetime, threshold: float
) -> DataFrame:
    return since(queries, "start_time", month_ago(as_of)).filter(
        is_full_scan(threshold)
    )
