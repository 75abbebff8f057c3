"""DuckDB reference SQL for the audit queries."""


def undeleted_objects_sql(object_type: str) -> str:
    """Build a subquery that selects non-deleted objects of the given type."""
    return f"(FROM account_objects WHERE object_type = '{object_type}' AND deleted_on IS NULL)"


MONTH_AGO = "TIMESTAMP '2025-05-18 12:00:00'"
_WEEK_AGO = "TIMESTAMP '2025-06-11 12:00:00'"
_WAREHOUSES = f"SELECT object_id, object_name AS warehouse_name, warehouse_size FROM {undeleted_objects_sql('WAREHOUSE')}"

WAREHOUSE_SETTINGS_AUDIT = f"""
SELECT object_id, object_name AS warehouse_name, warehouse_size, auto_suspend AS auto_suspend_sec,
       (sign(auto_suspend) * ((abs(auto_suspend) + 30) // 60))::BIGINT AS auto_suspend_min,
       (auto_resume = 'false') IS TRUE AS no_auto_resume,
       (auto_suspend <> 0) IS NOT TRUE AS no_auto_suspend,
       (resource_monitor = 'null') IS TRUE AS no_monitor
FROM {undeleted_objects_sql("WAREHOUSE")}
ORDER BY auto_suspend DESC, object_id
"""

WAREHOUSES_WITHOUT_AUTO_RESUME = f"{_WAREHOUSES} WHERE auto_resume = 'false'"
WAREHOUSES_WITHOUT_AUTO_SUSPEND = (
    f"{_WAREHOUSES} WHERE auto_suspend IS NULL OR auto_suspend = 0"
)

WAREHOUSES_WITHOUT_MONITOR = f"""
SELECT object_id, object_name AS warehouse_name, warehouse_size, resource_monitor AS resource_monitor_name
FROM {undeleted_objects_sql("WAREHOUSE")} WHERE resource_monitor = 'null'
"""

WAREHOUSE_SUSPEND_SETTINGS = f"""
SELECT * EXCLUDE (no_auto_resume, no_auto_suspend, no_monitor) FROM ({WAREHOUSE_SETTINGS_AUDIT})
ORDER BY auto_suspend_sec DESC, object_id
"""

IDLE_USERS = f"""
SELECT object_id, object_name AS user_name, created_at, deleted_on, last_success_login
FROM {undeleted_objects_sql("USER")} WHERE last_success_login < {MONTH_AGO}
"""

USERS_NEVER_LOGGED_IN = """
SELECT object_id, object_name AS user_name, created_at, deleted_on
FROM account_objects WHERE object_type = 'USER' AND last_success_login IS NULL
"""

INACTIVE_USERS = f"""
SELECT object_id, user_name, 'idle' AS reason, created_at, deleted_on, last_success_login FROM ({IDLE_USERS})
UNION ALL
SELECT object_id, user_name, 'never_logged_in', created_at, deleted_on, NULL FROM ({USERS_NEVER_LOGGED_IN})
"""

IDLE_ROLES = f"""
SELECT object_id, object_name AS role_name, created_at FROM {undeleted_objects_sql("ROLE")} o
WHERE NOT EXISTS (FROM query_history h WHERE h.role_name = o.object_name AND h.start_time > {MONTH_AGO})
"""

IDLE_WAREHOUSES = f"""
SELECT object_id, object_name AS warehouse_name, warehouse_size, auto_resume, auto_suspend, resource_monitor
FROM {undeleted_objects_sql("WAREHOUSE")} o
WHERE NOT EXISTS (
    FROM usage_history
    WHERE service_type = 'WAREHOUSE_METERING' AND entity_name = o.object_name AND start_time > {MONTH_AGO}
)
"""

STALE_STREAMS = f"""
SELECT object_id, object_name AS stream_name, parent_name AS schema_name, root_name AS database_name, created_at
FROM {undeleted_objects_sql("STREAM")} WHERE stale
"""

AUDIT_ACCOUNT = " UNION ALL ".join(
    f"SELECT '{finding}' AS finding, object_id, object_name FROM account_objects SEMI JOIN ({subquery}) USING (object_id)"
    for finding, subquery in {
        "no_auto_resume": WAREHOUSES_WITHOUT_AUTO_RESUME,
        "no_auto_suspend": WAREHOUSES_WITHOUT_AUTO_SUSPEND,
        "no_monitor": WAREHOUSES_WITHOUT_MONITOR,
        "idle_warehouse": IDLE_WAREHOUSES,
        "idle_user": IDLE_USERS,
        "never_logged_in": USERS_NEVER_LOGGED_IN,
        "idle_role": IDLE_ROLES,
        "stale_stream": STALE_STREAMS,
    }.items()
)

_SETTINGS = """(
    SELECT object_id, object_type AS level, object_name, unnest(settings, recursive := true)
    FROM account_objects WHERE deleted_on IS NULL AND object_type IN ('ACCOUNT', 'WAREHOUSE', 'USER')
)"""

FIND_PARAMETERS = f"""
SELECT * FROM {_SETTINGS} WHERE setting_key LIKE 'STATEMENT_TIMEOUT_IN_SECONDS' OR setting_key LIKE '%NETWORK%'
"""

_QUERIES_WITH_TIMEOUT = f"""(
    WITH timeouts AS (
        SELECT level, object_name, TRY_CAST(setting_value AS BIGINT) AS seconds FROM {_SETTINGS}
        WHERE setting_key = 'STATEMENT_TIMEOUT_IN_SECONDS' AND regexp_full_match(setting_value, '[0-9]{{1,9}}')
          AND seconds > 0
    )
    SELECT q.*, coalesce(
        (SELECT min(seconds) FROM timeouts
         WHERE level = 'USER' AND object_name = q.user_name OR level = 'WAREHOUSE' AND object_name = q.warehouse_name),
        (SELECT min(seconds) FROM timeouts WHERE level = 'ACCOUNT')
    ) AS timeout_seconds
    FROM query_history q
)"""

EFFECTIVE_TIMEOUTS = f"SELECT DISTINCT user_name, warehouse_name, timeout_seconds FROM {_QUERIES_WITH_TIMEOUT}"

QUERIES_OVER_TIMEOUT = f"""
SELECT query_id, user_name, warehouse_name, total_elapsed_time, timeout_seconds,
       total_elapsed_time - 1000 * timeout_seconds AS excess_ms
FROM {_QUERIES_WITH_TIMEOUT} WHERE excess_ms > 0
"""

FAILED_TASKS = f"""
FROM task_history WHERE query_start_time >= {_WEEK_AGO} AND state = 'FAILED'
ORDER BY query_start_time DESC, run_id
"""

LONG_RUNNING_TASKS = f"""
SELECT (floor(epoch(completed_time)) - floor(epoch(query_start_time)))::BIGINT AS duration_seconds, *
FROM task_history WHERE query_start_time >= {_WEEK_AGO} AND state = 'SUCCEEDED'
ORDER BY duration_seconds DESC, run_id
"""

TASK_FAILURE_STREAKS = """
WITH runs AS (
    SELECT *, count(*) FILTER (state = 'SUCCEEDED') OVER history AS successes,
           lead(scheduled_time) OVER history AS next_time
    FROM (SELECT DISTINCT * FROM task_history WHERE state IN ('FAILED', 'SUCCEEDED'))
    WINDOW history AS (PARTITION BY task_name ORDER BY scheduled_time, run_id)
)
SELECT task_name, first(run_id ORDER BY scheduled_time, run_id) AS first_run_id,
       min(scheduled_time) AS first_failed_at, max(scheduled_time) AS last_failed_at, count(*) AS failures,
       last(next_time ORDER BY scheduled_time, run_id) AS recovered_at
FROM runs WHERE state = 'FAILED' GROUP BY task_name, successes
"""

TASK_SCHEDULE_OVERRUNS = """
WITH slots AS (
    SELECT *, lead(scheduled_time) OVER (PARTITION BY task_name ORDER BY scheduled_time) AS next_slot
    FROM (SELECT DISTINCT task_name, scheduled_time FROM task_history)
)
SELECT task_name, count(*) AS runs, count(*) FILTER (completed_time > next_slot) AS overruns,
       max(epoch_us(completed_time) - epoch_us(next_slot)) / 1e6 AS worst_overrun_seconds
FROM (SELECT DISTINCT * FROM task_history) JOIN slots USING (task_name, scheduled_time)
GROUP BY 1 HAVING overruns > 0
"""
