"""DuckDB SQL for the expected output tables of the streaming jobs after all input is processed."""

from tallyhouse.plans.audit_sql import undeleted_objects_sql
from tallyhouse.plans.loading_sql import EMPLOYEES_CTE
from tallyhouse.plans.sales_sql import ALL_ORDERS, LINE_TOTALS
from tallyhouse.plans.workload_sql import IS_FULL_SCAN, IS_HEAVY_SPILL

STREAM_EMPLOYEE_FILES = (
    f"WITH {EMPLOYEES_CTE} SELECT * EXCLUDE (line_no, staged_at) FROM employees"
)

STREAM_DAILY_REVENUE = f"""
SELECT order_ts::DATE AS order_date, country, sum(order_total)::DECIMAL(28, 2) AS daily_revenue,
       count(DISTINCT order_id) AS daily_orders
FROM {ALL_ORDERS} WHERE order_ts IS NOT NULL GROUP BY ALL
"""

STREAM_MENU_ITEM_REVENUE = f"""
SELECT date_trunc('month', order_ts)::DATE AS month_start, menu_item_name, {LINE_TOTALS}
FROM order_header_fact JOIN order_detail_fact USING (order_id) JOIN menu_item_dim USING (menu_item_id)
WHERE order_ts IS NOT NULL GROUP BY ALL
"""

STREAM_INGEST_VOLUME = """
SELECT last_load_time::DATE AS load_date, table_catalog_name AS database_name, table_schema_name AS schema_name,
       table_name, count(*) AS attempts, count(*) FILTER (status = 'LOAD_FAILED') AS failed_attempts,
       count(pipe_name) AS piped_attempts, sum(row_count)::BIGINT AS row_count, sum(file_size)::BIGINT AS total_bytes
FROM copy_history GROUP BY ALL
"""

STREAM_QUEUE_WINDOWS = """
SELECT entity_name AS warehouse_name,
       time_bucket(INTERVAL 15 MINUTE, start_time) - to_minutes(minutes_back) AS window_start,
       fsum(avg_running) AS sum_running, fsum(avg_queued_load) AS sum_queued
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM usage_history)
WHERE service_type = 'WAREHOUSE_LOAD' AND entity_name IS NOT NULL GROUP BY ALL HAVING sum_queued > 0
"""

STREAM_TASK_STATUS = """
SELECT task_name, last(run_id ORDER BY scheduled_time, run_id) AS last_run_id,
       last(state ORDER BY scheduled_time, run_id) AS last_state, max(scheduled_time) AS last_scheduled_time,
       count(DISTINCT run_id) AS runs, count(DISTINCT run_id) FILTER (state = 'FAILED') AS failed_runs,
       max(scheduled_time) FILTER (state = 'SUCCEEDED') AS last_success_at
FROM task_history GROUP BY ALL
"""

STREAM_QUERY_ALERTS = f"""
SELECT query_id, 'full_scan' AS alert, user_name, warehouse_name, start_time FROM query_history WHERE {IS_FULL_SCAN}
UNION ALL
SELECT query_id, 'heavy_spill', user_name, warehouse_name, start_time FROM query_history WHERE {IS_HEAVY_SPILL}
"""

STREAM_WAREHOUSE_SESSIONS = """
WITH spans AS (
    SELECT warehouse_name, query_id, start_time, end_time + INTERVAL 180 SECOND AS awake_until FROM query_history
    WHERE warehouse_name IS NOT NULL AND end_time >= start_time
), marked AS (
    SELECT *, (start_time <= max(awake_until) OVER (
        PARTITION BY warehouse_name ORDER BY start_time, query_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE AS wakes
    FROM spans
), numbered AS (
    SELECT *, count(*) FILTER (wakes) OVER (PARTITION BY warehouse_name ORDER BY start_time, query_id) AS number
    FROM marked
)
SELECT warehouse_name, min(start_time) AS session_start, max(awake_until) AS session_end, count(*) AS query_count
FROM numbered GROUP BY warehouse_name, number
"""

STREAM_CREDIT_QUOTA_ALERTS = f"""
WITH watched AS (
    SELECT DISTINCT m.object_id, m.object_name AS monitor_name, m.credit_quota, w.object_name AS entity_name
    FROM {undeleted_objects_sql("RESOURCE_MONITOR")} m JOIN {undeleted_objects_sql("WAREHOUSE")} w ON w.resource_monitor = m.object_name
), charged AS (
    SELECT *, date_trunc('month', start_time)::DATE AS month_start, coalesce(credits_used, 0) AS credits
    FROM usage_history JOIN watched USING (entity_name) WHERE service_type = 'WAREHOUSE_METERING'
)
SELECT object_id, monitor_name, month_start, credit_quota,
       min(start_time) FILTER (total >= credit_quota) AS reached_at, sum(credits)::DECIMAL(28, 6) AS month_credits
FROM (SELECT *, sum(credits) OVER (PARTITION BY object_id, month_start ORDER BY start_time) AS total FROM charged)
GROUP BY ALL HAVING reached_at IS NOT NULL
"""
