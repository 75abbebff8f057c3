"""Credit usage by service over time, and cost attribution by role and cost center."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    nullif,
    sequence,
    stack,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tallyhouse.frames import since
from tallyhouse.functions.amounts import sum_credits
from tallyhouse.functions.times import (
    MICROS_PER_HOUR,
    epoch_hour,
    epoch_micros,
    month_start,
    floor_divide,
    year_ago,
)
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.objects import (
    BACKGROUND_SERVICES,
    COST_CENTER_TAG,
    WAREHOUSE_METERING,
    filter_billable_usage,
    filter_service_usage,
    filter_undeleted,
)

HOURS_PER_WEEK = 7 * 24


def daily_credits(usage: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``credits`` by service, any additional ``group_cols`` and ``usage_date``."""
    grouped = usage.groupBy(
        "service_type", *group_cols, to_date("start_time").alias("usage_date")
    )
    return grouped.agg(sum_credits("credits_used").alias("credits"))


def weekly_service_credits(
    usage: DataFrame, as_of: datetime, services: Sequence[str] = BACKGROUND_SERVICES
) -> DataFrame:
    """Compute average daily credits per service and week (starting Monday) over the last year.

    The average covers only the days with recorded credits, rather than all seven.
    """
    daily_totals = daily_credits(
        since(filter_service_usage(usage, *services), "start_time", year_ago(as_of))
    )
    return (
        daily_totals.groupBy(
            "service_type", trunc("usage_date", "week").alias("week_start")
        )
        .agg(
            try_divide(F.sum("credits").cast("double"), count("credits")).alias(
                "avg_daily_credits"
            )
        )
        .orderBy("service_type", "week_start")
    )


def rolling_service_credits(
    usage: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Compare each service's daily credits over the last year with its average over the preceding ``days`` days.

    The window runs over daily totals, so each partition has at most one row per calendar day.
    """
    billable = since(
        filter_billable_usage(usage), "start_time", year_ago(as_of)
    ).filter(col("credits_used").isNotNull())
    window = (
        Window.partitionBy("service_type")
        .orderBy(unix_date("usage_date"))
        .rangeBetween(-days, -1)
    )
    prior_avg = try_divide(
        F.sum("credits").over(window).cast("double"), count("credits").over(window)
    )
    with_prior_avg = daily_credits(billable).withColumn("prior_avg", prior_avg)
    return with_prior_avg.withColumn(
        "spike_ratio", try_divide(col("credits").cast("double"), col("prior_avg"))
    )


def credits_by_role(usage: DataFrame, queries: DataFrame) -> DataFrame:
    """Allocate each warehouse's hourly credits to roles in proportion to their query run time.

    Hours with no queries are assigned to a row with ``idle`` set, so a warehouse's rows sum to its
    billed credits. Run time is pre-aggregated by role and hour before the join to hourly credits.
    """
    keys = ["warehouse_name", "hour"]
    metering = filter_service_usage(usage, WAREHOUSE_METERING).filter(
        col("entity_name").isNotNull()
    )
    metering = metering.withColumns(
        {"warehouse_name": col("entity_name"), "hour": epoch_hour(col("start_time"))}
    )
    hourly_credits = metering.groupBy(*keys).agg(
        coalesce(F.sum("credits_used").cast("double"), lit(0.0)).alias("credits")
    )
    run_time_share = col("micros") / F.sum("micros").over(Window.partitionBy(*keys))
    return (
        hourly_credits.join(_hourly_run_time(queries, metering), keys, "left")
        .withColumn("charged", col("credits") * coalesce(run_time_share, lit(1.0)))
        .groupBy("warehouse_name", "role_name", col("micros").isNull().alias("idle"))
        .agg(F.sum("charged").alias("credits"))
    )


def credits_by_cost_center(usage: DataFrame, objects: DataFrame) -> DataFrame:
    """Sum monthly credits per cost center and service. Untagged usage has a null cost center.

    An object tagged with multiple cost centers is charged once, to the first by name.
    """
    cost_centers = (
        filter_undeleted(objects)
        .select(col("object_name").alias("entity_name"), inline("tags"))
        .filter((col("tag_name") == COST_CENTER_TAG) & col("column_name").isNull())
        .groupBy("entity_name")
        .agg(F.min("tag_value").alias("cost_center"))
    )
    grouped = filter_billable_usage(usage).groupBy(
        month_start("start_time").alias("month_start"), "service_type", "entity_name"
    )
    return (
        grouped.agg(sum_credits("credits_used").alias("credits"))
        .join(cost_centers, "entity_name", "left")
        .groupBy("month_start", "cost_center", "service_type")
        .agg(
            sum_credits("credits").alias("credits"),
            count("entity_name").alias("entities"),
        )
    )


def quota_alerts(metering: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the months in which each resource monitor's quota was reached, and when it was first reached.

    ``metering`` holds the ``entity_name``, ``start_time`` and ``credits_used`` of warehouses. Credits are
    pre-aggregated per monitor, so each window partition has one row per metered hour of a single month.
    """
    warehouse_monitors = (
        filter_undeleted(objects, "WAREHOUSE")
        .select("object_name", "resource_monitor")
        .dropna()
        .distinct()
    )
    monitors = filter_undeleted(objects, "RESOURCE_MONITOR").filter(
        col("credit_quota").isNotNull()
    )
    monitors = monitors.select(
        "object_id", col("object_name").alias("monitor_name"), "credit_quota"
    )

    month_to_date_window = Window.partitionBy("monitor_name", "month_start").orderBy(
        "start_time"
    )
    hourly_credits = (
        skew_safe_join(
            metering,
            warehouse_monitors.toDF("entity_name", "monitor_name"),
            ["entity_name"],
        )
        .groupBy(
            "monitor_name", month_start("start_time").alias("month_start"), "start_time"
        )
        .agg(coalesce(sum_credits("credits_used"), lit(0)).alias("credits"))
        .withColumn("total", F.sum("credits").over(month_to_date_window))
    )
    reached_at = F.min(when(col("total") >= col("credit_quota"), col("start_time")))
    return (
        hourly_credits.join(monitors, "monitor_name")
        .groupBy("object_id", "monitor_name", "month_start", "credit_quota")
        .agg(
            reached_at.alias("reached_at"),
            sum_credits("credits").alias("month_credits"),
        )
        .filter(col("reached_at").isNotNull())
    )


def _hourly_run_time(queries: DataFrame, metering: DataFrame) -> DataFrame:
    """Return up to two rows per warehouse, role and hour. For metered hours, ``micros`` sums to the total run time."""
    start = epoch_micros(col("start_time"))
    end = epoch_micros(col("end_time"))
    runs = queries.filter(
        col("warehouse_name").isNotNull() & (col("end_time") > col("start_time"))
    ).select(
        "warehouse_name",
        "role_name",
        start.alias("start"),
        end.alias("end"),
        floor_divide(start, MICROS_PER_HOUR).alias("first_hour"),
        floor_divide(end - 1, MICROS_PER_HOUR).alias("last_hour"),
    )
    return _boundary_hour_run_time(runs).unionByName(
        _full_hour_run_time(runs, metering)
    )


def _boundary_hour_run_time(runs: DataFrame) -> DataFrame:
    hour_start = col("hour") * MICROS_PER_HOUR
    overlap_micros = least("end", hour_start + MICROS_PER_HOUR) - greatest(
        "start", hour_start
    )
    return (
        runs.withColumn(
            "hour", explode(array("first_hour", nullif("last_hour", "first_hour")))
        )
        .filter(col("hour").isNotNull())
        .groupBy("warehouse_name", "role_name", "hour")
        .agg(F.sum(overlap_micros.cast("double")).alias("micros"))
    )


def _full_hour_run_time(runs: DataFrame, metering: DataFrame) -> DataFrame:
    """Compute run time for the metered hours strictly between each query's first and last hour.

    A running count per role converts the queries into non-overlapping intervals. These are joined to
    metered hours on weekly buckets, which avoids row explosion from long intervals or many queries.
    """
    keys = ["warehouse_name", "role_name"]
    hour = col("hour")
    first = col("first_hour")
    last = col("last_hour")
    window = Window.partitionBy(*keys).orderBy("since")
    weeks = sequence(
        floor_divide(col("since"), HOURS_PER_WEEK),
        floor_divide(col("until"), HOURS_PER_WEEK),
    )
    intervals = (
        runs.filter(last - first > 1)
        .select(
            *keys,
            stack(lit(2), first + 1, lit(1), last, lit(-1)).alias("since", "change")
        )
        .groupBy(*keys, "since")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "running": F.sum("change").over(window),
                "until": lead("since").over(window),
            }
        )
        .filter(col("running") > 0)
        .withColumn("week", explode(weeks))
    )
    hours = (
        metering.select("warehouse_name", hour)
        .distinct()
        .withColumn("week", floor_divide(hour, HOURS_PER_WEEK))
    )
    return (
        intervals.join(hours, ["warehouse_name", "week"])
        .filter((hour >= col("since")) & (hour < col("until")))
        .select(
            *keys,
            hour,
            (col("running").cast("double") * MICROS_PER_HOUR).alias("micros")
        )
    )
