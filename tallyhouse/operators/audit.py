"""Account audits: misconfigured or idle warehouses, users, roles and streams, and timeouts.

Logs are deduplicated by name before they are joined to the object listing, so a heavily used
role or warehouse contributes only one row to the join.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    inline,
    least,
    lit,
    when,
)

from tallyhouse.frames import since, union_all
from tallyhouse.functions.times import month_ago
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.objects import (
    WAREHOUSE_METERING,
    filter_service_usage,
    filter_undeleted,
)
from tallyhouse.sources.parquet import materialize_if_large

PARAMETER_LEVELS = ("ACCOUNT", "WAREHOUSE", "USER")
TIMEOUT_PARAMETER = "STATEMENT_TIMEOUT_IN_SECONDS"

# Sentinel strings in the object listing for a disabled option and an unset monitor. SQL NULL means neither.
DISABLED_VALUE = "false"
NO_MONITOR = "null"


def warehouse_settings_audit(objects: DataFrame) -> DataFrame:
    """Return each warehouse's auto-suspend delay, longest first, with a flag for each risky setting."""
    return _get_warehouse_settings(objects).orderBy(
        desc_nulls_last("auto_suspend_sec"), "object_id"
    )


def warehouses_without_auto_resume(objects: DataFrame) -> DataFrame:
    """Return warehouses with auto-resume disabled. Queries fail while these are suspended."""
    return _filter_warehouses_by_flag(objects, "no_auto_resume")


def warehouses_without_auto_suspend(objects: DataFrame) -> DataFrame:
    """Return warehouses with auto-suspend disabled. These keep consuming credits while idle."""
    return _filter_warehouses_by_flag(objects, "no_auto_suspend")


def warehouses_without_monitor(objects: DataFrame) -> DataFrame:
    """Return warehouses with no resource monitor to limit their spending."""
    return _filter_warehouses_by_flag(objects, "no_monitor").withColumn(
        "resource_monitor_name", lit(NO_MONITOR)
    )


def warehouse_suspend_settings(
    objects: DataFrame, min_seconds: int | None = None
) -> DataFrame:
    """Return auto-suspend delays, longest first, optionally filtered to those of at least ``min_seconds``."""
    delays = warehouse_settings_audit(objects).drop(
        "no_auto_resume", "no_auto_suspend", "no_monitor"
    )
    return (
        delays
        if min_seconds is None
        else delays.filter(col("auto_suspend_sec") >= min_seconds)
    )


def inactive_users(objects: DataFrame, as_of: datetime) -> DataFrame:
    """Return inactive users with a ``reason`` of ``idle`` (no login for a month) or ``never_logged_in``.

    Dropped users are never reported as idle, but are included if they never logged in.
    """
    last_login = col("last_success_login")
    is_idle = col("deleted_on").isNull() & (last_login < month_ago(as_of))
    users = objects.filter(
        (col("object_type") == "USER") & (is_idle | last_login.isNull())
    )
    return users.select(
        "object_id",
        col("object_name").alias("user_name"),
        when(is_idle, "idle").otherwise("never_logged_in").alias("reason"),
        "created_at",
        "deleted_on",
        last_login,
    )


def idle_users(objects: DataFrame, as_of: datetime) -> DataFrame:
    """Return undeleted users whose last login was more than a month ago."""
    return (
        inactive_users(objects, as_of)
        .filter(col("last_success_login").isNotNull())
        .drop("reason")
    )


def users_never_logged_in(objects: DataFrame) -> DataFrame:
    """Return users who never logged in, including dropped users."""
    users = objects.filter(
        (col("object_type") == "USER") & col("last_success_login").isNull()
    )
    return users.select(
        "object_id", col("object_name").alias("user_name"), "created_at", "deleted_on"
    )


def idle_roles(objects: DataFrame, queries: DataFrame, as_of: datetime) -> DataFrame:
    """Return roles that were not used directly by any query started in the last month."""
    active_roles = (
        since(queries, "start_time", month_ago(as_of), inclusive=False)
        .select("role_name")
        .distinct()
    )
    roles = filter_undeleted(objects, "ROLE").select(
        "object_id", col("object_name").alias("role_name"), "created_at"
    )
    return skew_safe_join(roles, active_roles, ["role_name"], "left_anti").select(
        roles.columns
    )


def idle_warehouses(objects: DataFrame, usage: DataFrame, as_of: datetime) -> DataFrame:
    """Return warehouses with no metering records in the last month."""
    metering = since(
        filter_service_usage(usage, WAREHOUSE_METERING),
        "start_time",
        month_ago(as_of),
        inclusive=False,
    )
    active_warehouses = metering.select(
        col("entity_name").alias("warehouse_name")
    ).distinct()
    setting_cols = ["warehouse_size", "auto_resume", "auto_suspend", "resource_monitor"]
    warehouses = filter_undeleted(objects, "WAREHOUSE")
    warehouses = warehouses.select(
        "object_id", col("object_name").alias("warehouse_name"), *setting_cols
    )
    return skew_safe_join(
        warehouses, active_warehouses, ["warehouse_name"], "left_anti"
    ).select(warehouses.columns)


def stale_streams(objects: DataFrame) -> DataFrame:
    """Return change streams that the account reports as stale. These must be recreated."""
    streams = filter_undeleted(objects, "STREAM").filter("stale")
    return streams.select(
        "object_id",
        col("object_name").alias("stream_name"),
        col("parent_name").alias("schema_name"),
        col("root_name").alias("database_name"),
        "created_at",
    )


def account_findings(
    objects: DataFrame, queries: DataFrame, usage: DataFrame, as_of: datetime
) -> DataFrame:
    """Union all audit results, with one row per ``finding`` and object."""
    findings = {
        "no_auto_resume": (warehouses_without_auto_resume(objects), "warehouse_name"),
        "no_auto_suspend": (warehouses_without_auto_suspend(objects), "warehouse_name"),
        "no_monitor": (warehouses_without_monitor(objects), "warehouse_name"),
        "idle_warehouse": (idle_warehouses(objects, usage, as_of), "warehouse_name"),
        "idle_user": (idle_users(objects, as_of), "user_name"),
        "never_logged_in": (users_never_logged_in(objects), "user_name"),
        "idle_role": (idle_roles(objects, queries, as_of), "role_name"),
        "stale_stream": (stale_streams(objects), "stream_name"),
    }
    return union_all(
        df.select(
            lit(finding).alias("finding"),
            "object_id",
            col(name_col).alias("object_name"),
        )
        for finding, (df, name_col) in findings.items()
    )


def find_parameters(
    objects: DataFrame,
    patterns: Sequence[str],
    level: str | None = None,
    object_name: str | None = None,
) -> DataFrame:
    """Return settings whose key matches any LIKE pattern, optionally filtered by level and object name."""
    matches = _explode_parameters(objects).filter(
        reduce(or_, map(col("setting_key").like, patterns), lit(False))
    )
    if level is not None:
        matches = matches.filter(col("level") == level)
    if object_name is not None:
        matches = matches.filter(col("object_name") == object_name)
    return matches


def with_statement_timeout(df: DataFrame, objects: DataFrame) -> DataFrame:
    """Add ``timeout_seconds``, the statement timeout for each row's user and warehouse.

    The lower of the two applies, falling back to the account-level value if neither is set.
    Zero and malformed values are treated as unset.
    """
    timeouts = _get_statement_timeouts(objects)
    joined = input_df = materialize_if_large(df, "timed-rows")
    for level in ("user", "warehouse"):
        min_timeouts = (
            timeouts.filter(col("level") == level.upper())
            .groupBy("object_name")
            .agg(F.min("seconds"))
        )
        min_timeouts = min_timeouts.toDF(f"{level}_name", f"{level}_timeout")
        joined = skew_safe_join(
            joined, min_timeouts, [f"{level}_name"], "left", keys_like=input_df
        )
    account_timeout = (
        timeouts.filter(col("level") == "ACCOUNT").agg(F.min("seconds")).scalar()
    )
    timeout = coalesce(least("user_timeout", "warehouse_timeout"), account_timeout)
    return joined.select(*df.columns, timeout.alias("timeout_seconds"))


def effective_timeouts(queries: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the effective timeout for each user and warehouse pair in the query log."""
    return with_statement_timeout(
        queries.select("user_name", "warehouse_name").distinct(), objects
    )


def queries_over_timeout(queries: DataFrame, objects: DataFrame) -> DataFrame:
    """Return past queries that exceed the current timeouts, with the excess in milliseconds."""
    elapsed = col("total_elapsed_time")
    # Most queries finish within the global minimum timeout, so filter them out before the joins.
    min_timeout_ms = (
        _get_statement_timeouts(objects).agg(F.min("seconds") * 1000).scalar()
    )
    slow_queries = queries.filter(elapsed > min_timeout_ms).select(
        "query_id", "user_name", "warehouse_name", elapsed
    )
    with_excess = with_statement_timeout(slow_queries, objects).withColumn(
        "excess_ms", elapsed - 1000 * col("timeout_seconds")
    )
    return with_excess.filter(col("excess_ms") > 0)


def _get_warehouse_settings(objects: DataFrame) -> DataFrame:
    auto_suspend = col("auto_suspend")
    return filter_undeleted(objects, "WAREHOUSE").select(
        "object_id",
        col("object_name").alias("warehouse_name"),
        "warehouse_size",
        auto_suspend.alias("auto_suspend_sec"),
        F.round(auto_suspend.cast("decimal(20,0)") / 60)
        .cast("bigint")
        .alias("auto_suspend_min"),
        col("auto_resume").eqNullSafe(DISABLED_VALUE).alias("no_auto_resume"),
        (coalesce(auto_suspend, lit(0)) == 0).alias("no_auto_suspend"),
        col("resource_monitor").eqNullSafe(NO_MONITOR).alias("no_monitor"),
    )


def _filter_warehouses_by_flag(objects: DataFrame, flag_col: str) -> DataFrame:
    return (
        _get_warehouse_settings(objects)
        .filter(flag_col)
        .select("object_id", "warehouse_name", "warehouse_size")
    )


def _explode_parameters(objects: DataFrame) -> DataFrame:
    configurable_objects = filter_undeleted(objects, *PARAMETER_LEVELS)
    return configurable_objects.select(
        "object_id",
        col("object_type").alias("level"),
        "object_name",
        inline("settings"),
    )


def _get_statement_timeouts(objects: DataFrame) -> DataFrame:
    value = col("setting_value")
    seconds = when(value.rlike(r"\A[0-9]{1,9}\z"), value.try_cast("bigint"))
    timeouts = (
        _explode_parameters(objects)
        .filter(col("setting_key") == TIMEOUT_PARAMETER)
        .withColumn("seconds", seconds)
    )
    return timeouts.filter(col("seconds") > 0)
