"""DuckDB SQL for the results of the workload queries."""

from tallyhouse.plans.audit_sql import MONTH_AGO, undeleted_objects_sql
from tallyhouse.plans.credits_sql import WEEKLY_SERVICE_CREDITS

IS_FULL_SCAN = "20 * partitions_scanned::HUGEINT > 19 * partitions_total::HUGEINT AND query_type[:6] <> 'CREATE'"
IS_HEAVY_SPILL = "bytes_spilled_to_remote_storage > 2 * bytes_scanned::HUGEINT"
_IN_LAST_30_DAYS = "start_time >= TIMESTAMP '2025-05-19'"
_IN_LAST_45_DAYS = "start_time >= TIMESTAMP '2025-05-05'"
_FULL_SCANS = f"query_history WHERE start_time >= {MONTH_AGO} AND {IS_FULL_SCAN}"

MULTI_ROLE_WAREHOUSES = f"""
SELECT warehouse_name, role_name, avg(execution_time) AS average_execution_time, count(*) AS count_of_queries,
       any_value(roles) AS roles_per_warehouse
FROM (
    SELECT *, count(DISTINCT role_name) OVER (PARTITION BY warehouse_name) AS roles
    FROM query_history WHERE {_IN_LAST_30_DAYS}
)
WHERE roles > 1 GROUP BY ALL
ORDER BY roles_per_warehouse DESC, warehouse_name, role_name
"""

QUEUED_WAREHOUSE_DAYS = f"""
SELECT start_time::DATE AS date, entity_name AS warehouse_name,
       fsum(avg_running) AS sum_running, fsum(avg_queued_load) AS sum_queued
FROM usage_history WHERE service_type = 'WAREHOUSE_LOAD' AND {_IN_LAST_30_DAYS}
GROUP BY ALL HAVING sum_queued > 0
"""

SPILL_HEAVY_QUERIES = f"""
SELECT query_id, user_name, warehouse_name, warehouse_size, bytes_scanned, bytes_spilled_to_remote_storage,
       bytes_spilled_to_remote_storage / nullif(bytes_scanned, 0) AS spilling_read_ratio
FROM query_history WHERE {IS_HEAVY_SPILL}
ORDER BY spilling_read_ratio DESC, query_id
"""

WAREHOUSE_CACHE_USAGE = f"""
WITH reads AS (
    SELECT warehouse_name, bytes_scanned AS bytes, bytes_scanned * percentage_scanned_from_cache AS cached
    FROM query_history WHERE start_time >= {MONTH_AGO} AND bytes_scanned > 0
)
SELECT warehouse_name, count(*) AS query_count, sum(bytes)::BIGINT AS bytes_scanned,
       sum(cached) AS bytes_scanned_from_cache, sum(cached) / sum(bytes) AS percent_scanned_from_cache
FROM reads GROUP BY ALL
"""

HEAVY_SCANNERS = f"""
SELECT user_name, warehouse_name,
       avg(if(partitions_total > 0, partitions_scanned / partitions_total, 0)) AS avg_pct_scanned
FROM query_history WHERE {_IN_LAST_45_DAYS} GROUP BY ALL
"""

FULL_SCANS_BY_USER = f"""
SELECT user_name, count(*) AS count_of_queries FROM {_FULL_SCANS} GROUP BY ALL
ORDER BY count_of_queries DESC, user_name NULLS FIRST
"""

TOP_FULL_SCANS = f"""
FROM {_FULL_SCANS}
ORDER BY partitions_scanned DESC, query_id LIMIT 50
"""

_NORMALIZED_QUERY_TEXT = r"""query_text
    .regexp_replace('''[^'']*''', '?', 'g')
    .regexp_replace('\b[0-9]+\b', '?', 'g')
    .regexp_replace('[\s\v]+', ' ', 'g')
    .trim(' ')
    .regexp_replace('\?[?, ]*\?', '?', 'g')
    .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

FULL_SCAN_QUERY_SHAPES = f"""
SELECT {_NORMALIZED_QUERY_TEXT} AS query_shape, count(*) AS query_count, count(DISTINCT user_name) AS user_count,
       sum(partitions_scanned)::BIGINT AS partitions_scanned
FROM query_history WHERE {IS_FULL_SCAN} AND query_text IS NOT NULL GROUP BY 1
"""

TOP_REMOTE_SPILLERS = f"""
SELECT query_id, query_text[:50] AS partial_query_text, user_name, warehouse_name, warehouse_size,
       bytes_spilled_to_remote_storage, start_time, end_time, total_elapsed_time / 1000 AS total_elapsed_time
FROM query_history WHERE {_IN_LAST_45_DAYS} AND bytes_spilled_to_remote_storage > 0
ORDER BY bytes_spilled_to_remote_storage DESC, query_id LIMIT 10
"""

WAREHOUSE_SCALING_ADVICE = f"""
WITH queueing AS (SELECT warehouse_name, count(*) AS days FROM ({QUEUED_WAREHOUSE_DAYS}) GROUP BY ALL),
spilling AS (
    SELECT warehouse_name, count(*) AS spills FROM query_history
    WHERE {_IN_LAST_30_DAYS} AND {IS_HEAVY_SPILL} GROUP BY ALL
)
SELECT warehouse_name, coalesce(days, 0) AS queued_days, coalesce(spills, 0) AS spill_heavy_queries,
       CASE WHEN spills IS NULL THEN 'scale_out' WHEN days IS NULL THEN 'scale_up' ELSE 'both' END AS advice
FROM queueing FULL JOIN spilling USING (warehouse_name) WHERE warehouse_name IS NOT NULL
"""

OVERSIZED_WAREHOUSES = f"""
WITH steps(warehouse_size, smaller_size) AS (
    VALUES ('Small', 'X-Small'), ('Medium', 'Small'), ('Large', 'Medium'), ('X-Large', 'Large'), ('2X-Large', 'X-Large')
    UNION ALL SELECT n || 'X-Large', (n - 1) || 'X-Large' FROM range(3, 7) sizes(n)
), calm AS (
    SELECT warehouse_name, count(*) AS query_count FROM query_history WHERE {_IN_LAST_30_DAYS}
    GROUP BY 1 HAVING (max(bytes_spilled_to_remote_storage) > 0) IS NOT TRUE
)
SELECT object_id, warehouse_name, warehouse_size, smaller_size, query_count, (
    SELECT sum(credits_used)::DECIMAL(28, 6) FROM usage_history
    WHERE service_type = 'WAREHOUSE_METERING' AND entity_name = warehouse_name AND {_IN_LAST_30_DAYS}
) AS credits
FROM {undeleted_objects_sql("WAREHOUSE")} JOIN steps USING (warehouse_size) JOIN calm ON warehouse_name = object_name
ANTI JOIN ({QUEUED_WAREHOUSE_DAYS}) USING (warehouse_name)
"""

WAREHOUSE_COLD_STARTS = f"""
WITH arrivals AS (
    SELECT object_id, warehouse_name, auto_suspend, percentage_scanned_from_cache AS cached,
           CASE WHEN bytes_scanned > 0 AND cached IS NOT NULL THEN bytes_scanned END AS bytes,
           (start_time <= max(end_time) OVER earlier + to_seconds(auto_suspend)) IS NOT TRUE AS cold
    FROM query_history JOIN {undeleted_objects_sql("WAREHOUSE")} ON object_name = warehouse_name
    WHERE auto_suspend > 0 AND end_time IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY object_id ORDER BY start_time, query_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT object_id, warehouse_name, auto_suspend, count(*) AS query_count, count(*) FILTER (cold) AS cold_starts,
       sum(bytes * cached) FILTER (cold) / sum(bytes) FILTER (cold) AS cold_cache_share,
       sum(bytes * cached) FILTER (NOT cold) / sum(bytes) FILTER (NOT cold) AS warm_cache_share
FROM arrivals GROUP BY ALL
"""

RECOMMEND_AUTO_SUSPEND = f"""
WITH kinds AS (
    SELECT warehouse_name, CASE
        WHEN avg((query_type ~ '(COPY|CREATE|DELETE|INSERT|MERGE|UPDATE).*' IS TRUE)::INTEGER) > 0.5 THEN 'loading'
        WHEN count(*) FILTER (query_type = 'SELECT' AND query_text !~ '(?is).*\\)\\s*OVER\\b.*') / count(*) >= 0.8
            THEN 'reporting'
        ELSE 'ad_hoc'
    END AS workload
    FROM query_history GROUP BY 1
), gaps AS (
    SELECT warehouse_name, greatest((epoch_us(start_time) - epoch_us(max(end_time) OVER earlier)) / 1e6, 0) AS gap
    FROM query_history WHERE end_time IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY warehouse_name ORDER BY start_time, query_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT object_id, warehouse_name, workload, auto_suspend, new_auto_suspend,
       sum(if(auto_suspend > 0 AND gap > auto_suspend, auto_suspend, gap)) / 3600 AS idle_hours,
       count(*) FILTER (auto_suspend > 0 AND gap > auto_suspend) AS resumes,
       sum(least(gap, new_auto_suspend)) / 3600 AS new_idle_hours,
       count(*) FILTER (gap > new_auto_suspend) AS new_resumes
FROM gaps JOIN kinds USING (warehouse_name) JOIN {undeleted_objects_sql("WAREHOUSE")} ON object_name = warehouse_name
JOIN (VALUES ('loading', 1), ('ad_hoc', 300), ('reporting', 600)) advice(workload, new_auto_suspend) USING (workload)
GROUP BY ALL
"""

WAREHOUSE_PEAK_CONCURRENCY = """
WITH timed AS (FROM query_history WHERE warehouse_name IS NOT NULL AND end_time > start_time),
counted AS (
    SELECT q.query_id, warehouse_name, q.start_time, count(*) AS in_flight
    FROM timed q JOIN timed other USING (warehouse_name)
    WHERE other.start_time <= q.start_time AND other.end_time > q.start_time GROUP BY ALL
)
SELECT warehouse_name, start_time::DATE AS start_date, count(*) AS queries_started, max(in_flight) AS peak_concurrency,
       first(start_time ORDER BY in_flight DESC, start_time) AS peak_at
FROM counted GROUP BY ALL
"""

INGEST_SUMMARY = """
WITH totals AS (
    SELECT last_load_time::DATE AS load_date, status, table_catalog_name AS database_name,
           table_schema_name AS schema_name, table_name, if(pipe_name IS NULL, 'COPY', 'SNOWPIPE') AS ingest_method,
           sum(row_count)::BIGINT AS row_count, sum(row_parsed)::BIGINT AS rows_parsed,
           avg(file_size) AS avg_file_size_bytes, sum(file_size)::BIGINT AS total_file_size_bytes
    FROM copy_history GROUP BY ALL
)
SELECT *, total_file_size_bytes / 1024 AS total_file_size_kb, total_file_size_kb / 1024 AS total_file_size_mb,
       total_file_size_mb / 1024 AS total_file_size_gb, total_file_size_gb / 1024 AS total_file_size_tb
FROM totals
ORDER BY database_name, schema_name, table_name, load_date, status, ingest_method
"""

UNLOADED_FILES = """
SELECT table_catalog_name AS database_name, table_schema_name AS schema_name, table_name, file_name,
       count(*) AS attempts, min(last_load_time) AS first_failed_at, max(last_load_time) AS last_failed_at,
       max(row_parsed) - coalesce(max(row_count), 0) AS missing_rows
FROM copy_history ANTI JOIN (FROM copy_history WHERE status = 'LOADED')
     USING (table_catalog_name, table_schema_name, table_name, file_name)
WHERE status IN ('LOAD_FAILED', 'PARTIALLY_LOADED') GROUP BY ALL
"""

REVIEW_WORKLOAD = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count FROM ({query})"
    for report, query in {
        "ingest_summary": INGEST_SUMMARY,
        "queued_warehouse_days": QUEUED_WAREHOUSE_DAYS,
        "spill_heavy_queries": SPILL_HEAVY_QUERIES,
        "warehouse_cache_usage": WAREHOUSE_CACHE_USAGE,
        "heavy_scanners": HEAVY_SCANNERS,
        "full_scans_by_user": FULL_SCANS_BY_USER,
        "top_full_scans": TOP_FULL_SCANS,
        "top_remote_spillers": TOP_REMOTE_SPILLERS,
        "weekly_service_credits": WEEKLY_SERVICE_CREDITS,
    }.items()
)

WAREHOUSE_CONTENTION_BY_USER = f"""
WITH queued AS (
    SELECT entity_name AS warehouse_name, start_time AS opens, end_time AS closes, fsum(avg_queued_load) AS waiting
    FROM usage_history WHERE service_type = 'WAREHOUSE_LOAD' AND {_IN_LAST_30_DAYS} GROUP BY ALL HAVING waiting > 0
), shared AS (
    SELECT warehouse_name, user_name, query_id, opens, closes, waiting,
        (epoch_us(least(end_time, closes))
            - greatest(epoch_us(end_time) - 1000 * execution_time, epoch_us(start_time), epoch_us(opens))) / 1e6 AS ran
    FROM queued JOIN query_history USING (warehouse_name) WHERE execution_time IS NOT NULL AND end_time IS NOT NULL
)
SELECT opens::DATE AS date, warehouse_name, user_name, count(DISTINCT (opens, closes)) AS queued_intervals,
       count(DISTINCT query_id) AS query_count, fsum(ran) AS running_seconds, fsum(waiting * ran / total) AS queued_load
FROM (SELECT *, sum(ran) OVER (PARTITION BY warehouse_name, opens, closes) AS total FROM shared WHERE ran > 0)
GROUP BY ALL
"""
