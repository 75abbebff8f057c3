"""Warehouse activity metrics: cold starts, auto-suspend, peak concurrency, contention and sessionization."""

from datetime import datetime, timedelta
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    stack,
    to_date,
    when,
)

from tallyhouse.frames import since, union_all
from tallyhouse.functions.statements import is_simple_select, is_write
from tallyhouse.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    month_ago_ceil_to_day,
    floor_divide,
)
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.objects import (
    WAREHOUSE_LOAD,
    filter_service_usage,
    filter_undeleted,
)
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.parquet import materialize

DEFAULT_AUTO_SUSPEND = timedelta(seconds=180)

# Recommended auto-suspend delay per workload type. Loads do not benefit from a warm cache, so they
# suspend immediately (0 would disable auto-suspend); recurring reports benefit the most.
AUTO_SUSPEND_SECONDS_BY_WORKLOAD = {"loading": 1, "ad_hoc": 300, "reporting": 600}


def with_idle_seconds(queries: DataFrame) -> DataFrame:
    """Return finished queries with ``idle_seconds``, the warehouse's idle time before each query started.

    The value is negative if earlier queries were still running, and null for a warehouse's first query.
    """
    queries = queries.filter(col("end_time").isNotNull())
    timeline = Timeline(queries, ["warehouse_name"], ["start_time", "query_id"])
    with_busy_until = timeline.running(
        queries, "busy_until", "max", col("end_time"), "before"
    )
    idle_micros = epoch_micros(col("start_time")) - epoch_micros(col("busy_until"))
    return with_busy_until.withColumn(
        "idle_seconds", idle_micros / MICROS_PER_SECOND
    ).drop("busy_until")


def warehouse_cold_starts(queries: DataFrame, objects: DataFrame) -> DataFrame:
    """Count cold starts per warehouse and compute the cache hit ratios of cold and warm queries.

    A warehouse drops its cache when it suspends, so frequent cold starts with a low cache hit
    ratio suggest increasing the auto-suspend delay.
    """
    warehouses = filter_undeleted(objects, "WAREHOUSE").filter(col("auto_suspend") > 0)
    warehouses = warehouses.select(
        "object_id", col("object_name").alias("warehouse_name"), "auto_suspend"
    )
    cache_pct = col("percentage_scanned_from_cache")
    bytes_scanned = col("bytes_scanned")
    is_cold = coalesce(col("idle_seconds") > col("auto_suspend"), lit(True))

    def cache_hit_ratio(condition: Column) -> Column:
        weight = when(
            condition & (bytes_scanned > 0) & cache_pct.isNotNull(),
            bytes_scanned.cast("double"),
        )
        return F.sum(weight * cache_pct) / F.sum(weight)

    metrics = {
        "query_count": count("*"),
        "cold_starts": count_if(is_cold),
        "cold_cache_share": cache_hit_ratio(is_cold),
        "warm_cache_share": cache_hit_ratio(~is_cold),
    }
    return _with_query_metrics(
        warehouses, ["auto_suspend"], queries, [cache_pct, bytes_scanned], metrics
    )


def warehouse_workloads(queries: DataFrame) -> DataFrame:
    """Classify each warehouse's ``workload`` from its statement mix.

    The workload is ``loading`` if most queries are writes, ``reporting`` if at least 80% are simple selects, and
    otherwise ``ad_hoc`` (e.g. analysts mixing table builds with window functions). Both thresholds are ratios,
    so query volume does not affect the classification.
    """
    query_count = count("*")
    workload = when(2 * count_if(is_write()) > query_count, "loading")
    workload = workload.when(
        5 * count_if(is_simple_select()) >= 4 * query_count, "reporting"
    )
    warehouse_queries = queries.filter(col("warehouse_name").isNotNull())
    return warehouse_queries.groupBy("warehouse_name").agg(
        workload.otherwise("ad_hoc").alias("workload")
    )


def recommend_auto_suspend(queries: DataFrame, objects: DataFrame) -> DataFrame:
    """Recommend an auto-suspend delay for each queried warehouse's workload and estimate its impact.

    For both the current and the recommended delay, ``idle_hours`` is the billed idle time between
    logged queries, and ``resumes`` counts the gaps long enough for the warehouse to suspend and
    lose its cache.
    """
    delay_map = create_map(
        *(
            lit(item)
            for entry in AUTO_SUSPEND_SECONDS_BY_WORKLOAD.items()
            for item in entry
        )
    )
    warehouses = filter_undeleted(objects, "WAREHOUSE").withColumnRenamed(
        "object_name", "warehouse_name"
    )
    recommendations = warehouses.join(
        warehouse_workloads(queries), "warehouse_name"
    ).select(
        "object_id",
        "warehouse_name",
        "workload",
        "auto_suspend",
        delay_map[col("workload")].alias("new_auto_suspend"),
    )
    # Treat disabled auto-suspend as an infinite delay: the warehouse keeps running through every gap.
    current_delay = when(
        col("auto_suspend") > 0, col("auto_suspend").cast("double")
    ).otherwise(inf)
    recommendations = materialize(recommendations, "suspend-advice").withColumn(
        "delay", current_delay
    )

    gap = greatest("idle_seconds", lit(0.0))
    metrics = {
        "idle_hours": F.sum(least(gap, "delay")) / 3600,
        "resumes": count_if(gap > col("delay")),
        "new_idle_hours": F.sum(least(gap, "new_auto_suspend")) / 3600,
        "new_resumes": count_if(gap > col("new_auto_suspend")),
    }
    return _with_query_metrics(
        recommendations, ["delay", "new_auto_suspend"], queries, [], metrics
    ).drop("delay")


def warehouse_peak_concurrency(queries: DataFrame) -> DataFrame:
    """Return the peak query concurrency per warehouse and day, and when it was first reached.

    A query is in flight over ``[start_time, end_time)``. Concurrency is a running sum of +1 per
    start and -1 per end, which avoids a self-join. At equal timestamps, end events sort first,
    so the last start event holds the full count.
    """
    valid_queries = queries.filter(col("end_time") > col("start_time"))
    events = valid_queries.select(
        "warehouse_name",
        stack(lit(2), "start_time", lit(1), "end_time", lit(-1)).alias(
            "instant", "change"
        ),
        # The tie-breaker lets the timeline split large groups of queries with the same timestamp.
        F.hash("query_id").alias("tie_break"),
    )
    timeline = Timeline(events, ["warehouse_name"], ["instant", "change", "tie_break"])
    starts = timeline.running(
        events, "in_flight", "sum", col("change"), "through"
    ).filter(col("change") > 0)
    return (
        starts.groupBy(
            "warehouse_name", to_date("instant").alias("start_date"), "in_flight"
        )
        .agg(count("*").alias("started"), F.min("instant").alias("first_at"))
        .groupBy("warehouse_name", "start_date")
        .agg(
            F.sum("started").alias("queries_started"),
            F.max("in_flight").alias("peak_concurrency"),
            max_by("first_at", "in_flight").alias("peak_at"),
        )
    )


def warehouse_contention_by_user(
    usage: DataFrame, queries: DataFrame, as_of: datetime
) -> DataFrame:
    """Sum query run time while other work was queued, per day, warehouse and user over the last month.

    Each sampled interval's queued load is allocated to users in proportion to their run time in that
    interval, so ``queued_load`` is the load attributed to the user.
    """
    interval_keys = ["warehouse_name", "opens", "closes"]
    daily_keys = ["date", "warehouse_name", "user_name"]
    overlaps = materialize(
        _queued_interval_overlaps(usage, queries, month_ago_ceil_to_day(as_of)),
        "contention",
    )
    per_user = overlaps.groupBy(*interval_keys, "date", "load", "user_name").agg(
        F.sum("seconds").alias("seconds")
    )
    load_share = (
        col("load")
        * col("seconds")
        / F.sum("seconds").over(Window.partitionBy(interval_keys))
    )
    user_shares = per_user.select(*daily_keys, "seconds", load_share.alias("share"))
    return (
        union_all([user_shares, overlaps.select(*daily_keys, "query_id").distinct()])
        .groupBy(daily_keys)
        .agg(
            count("seconds").alias("queued_intervals"),
            count("query_id").alias("query_count"),
            F.sum("seconds").alias("running_seconds"),
            F.sum("share").alias("queued_load"),
        )
    )


def build_active_spans(
    queries: DataFrame, auto_suspend: timedelta = DEFAULT_AUTO_SUSPEND
) -> DataFrame:
    """Build each warehouse's active spans, from a query's start until ``auto_suspend`` after its end.

    Spans that start in the same ``auto_suspend``-sized time bucket always overlap, so they are aggregated
    before the shuffle. Each warehouse yields at most one span per bucket, regardless of query volume.
    """
    if auto_suspend < timedelta(seconds=1):
        raise ValueError(
            f"auto_suspend must be at least one second, got {auto_suspend}"
        )
    time_bucket = floor_divide(
        epoch_micros(col("start_time")), auto_suspend // timedelta(microseconds=1)
    )
    return (
        queries.filter(
            col("warehouse_name").isNotNull() & (col("end_time") >= col("start_time"))
        )
        .groupBy("warehouse_name", time_bucket.alias("interval"))
        .agg(
            F.min("start_time").alias("session_start"),
            (F.max("end_time") + lit(auto_suspend)).alias("session_end"),
            count("*").alias("query_count"),
        )
        .drop("interval")
    )


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans from ``build_active_spans`` per warehouse, summing ``query_count``.

    Window partition size is bounded by elapsed time, at 480 spans per day with the default delay. The
    output has the same columns as the input, so stored sessions can be merged with new spans.
    """
    start = col("session_start")
    end = col("session_end")
    window = Window.partitionBy("warehouse_name").orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("wakes_up", coalesce(start > prev_max_end, lit(True)))
        .withColumn("awake_since", F.max(when(col("wakes_up"), start)).over(window))
        .groupBy("warehouse_name", col("awake_since").alias("session_start"))
        .agg(F.max(end).alias("session_end"), F.sum("query_count").alias("query_count"))
    )


def _queued_interval_overlaps(
    usage: DataFrame, queries: DataFrame, cutoff: Column
) -> DataFrame:
    """Compute the overlap in ``seconds`` between each query's execution and each queued interval since ``cutoff``.

    The join keys are warehouse and hour. To avoid duplicates, a pair is kept only in the hour its overlap starts.
    """
    start_us, end_us = (epoch_micros(col(name)) for name in ("start_time", "end_time"))
    samples = since(filter_service_usage(usage, WAREHOUSE_LOAD), "start_time", cutoff)
    intervals = samples.groupBy(
        "entity_name", to_date("start_time"), start_us, end_us
    ).agg(F.sum("avg_queued_load"))
    intervals = intervals.toDF("warehouse_name", "date", "opens", "closes", "load")
    intervals = materialize(intervals.filter(col("load") > 0), "queued-intervals")
    min_start, max_end = (
        intervals.agg(F.min("opens"), F.max("closes")).fillna(0).first()
    )

    # Cast to decimal to avoid overflow on extreme execution times.
    run_start = greatest(
        end_us - col("execution_time").cast("decimal(19)") * 1000,
        start_us,
        lit(min_start),
    )
    run_bounds = run_start.cast("long").alias("began"), least(
        end_us, lit(max_end)
    ).alias("ended")
    runs = queries.filter((col("execution_time") > 0) & (col("end_time") > cutoff))
    runs = runs.select("query_id", "user_name", "warehouse_name", *run_bounds)

    def explode_hours(spans: DataFrame, start: str, end: str) -> DataFrame:
        hours = sequence(
            floor_divide(col(start), MICROS_PER_HOUR),
            floor_divide(col(end) - 1, MICROS_PER_HOUR),
        )
        return spans.filter(col(start) < col(end)).withColumn("hour", explode(hours))

    queued_hours = materialize(
        explode_hours(intervals, "opens", "closes"), "queued-hours"
    )
    pairs = skew_safe_join(
        explode_hours(runs, "began", "ended"), queued_hours, ["warehouse_name", "hour"]
    )
    overlap_start = greatest("began", "opens")
    pairs = pairs.withColumn(
        "seconds", (least("ended", "closes") - overlap_start) / MICROS_PER_SECOND
    )
    is_first_overlap_hour = (col("seconds") > 0) & (
        floor_divide(overlap_start, MICROS_PER_HOUR) == col("hour")
    )
    return pairs.filter(is_first_overlap_hour).drop("hour", "began", "ended")


def _with_query_metrics(
    warehouses: DataFrame,
    setting_cols: list[str],
    queries: DataFrame,
    input_cols: list[Column],
    metrics: dict[str, Column],
) -> DataFrame:
    """Return the ``warehouses`` that ran queries, with ``metrics`` aggregated over ``idle_seconds`` and ``input_cols``.

    Queries are joined to distinct combinations of ``setting_cols``, so duplicate warehouse names do not inflate metrics.
    """
    keys = ["warehouse_name", *setting_cols]
    query_gaps = with_idle_seconds(queries).select(
        "warehouse_name", "idle_seconds", *input_cols
    )
    aggregated = (
        skew_safe_join(
            query_gaps,
            warehouses.select(keys).distinct(),
            ["warehouse_name"],
            keys_like=queries,
        )
        .groupBy(keys)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return skew_safe_join(warehouses, aggregated, keys).select(
        *warehouses.columns, *metrics
    )
