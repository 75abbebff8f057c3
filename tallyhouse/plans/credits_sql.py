"""DuckDB reference SQL for the credit queries."""

_IN_LAST_YEAR = "start_time >= TIMESTAMP '2024-06-18 12:00:00'"

WEEKLY_SERVICE_CREDITS = f"""
SELECT service_type, start_time::DATE - (isodow(start_time) - 1)::INTEGER AS week_start,
       sum(credits_used)::DOUBLE / count(DISTINCT start_time::DATE) FILTER (credits_used IS NOT NULL)
           AS avg_daily_credits
FROM usage_history
WHERE service_type IN ('AUTO_CLUSTERING', 'MATERIALIZED_VIEW', 'SEARCH_OPTIMIZATION', 'PIPE', 'REPLICATION')
  AND {_IN_LAST_YEAR}
GROUP BY ALL
ORDER BY service_type, week_start
"""


def _weekly_credits_sql(service: str) -> str:
    return f"""
SELECT week_start, avg_daily_credits FROM ({WEEKLY_SERVICE_CREDITS}) WHERE service_type = '{service}'
ORDER BY week_start
"""


WEEKLY_CLUSTERING_CREDITS = _weekly_credits_sql("AUTO_CLUSTERING")
WEEKLY_VIEW_REFRESH_CREDITS = _weekly_credits_sql("MATERIALIZED_VIEW")
WEEKLY_SEARCH_CREDITS = _weekly_credits_sql("SEARCH_OPTIMIZATION")
WEEKLY_PIPE_CREDITS = _weekly_credits_sql("PIPE")
WEEKLY_REPLICATION_CREDITS = _weekly_credits_sql("REPLICATION")

ROLLING_SERVICE_CREDITS = f"""
WITH days AS (
    SELECT service_type, start_time::DATE AS usage_date, sum(credits_used)::DECIMAL(28, 6) AS credits
    FROM usage_history WHERE service_type <> 'WAREHOUSE_LOAD' AND credits_used IS NOT NULL AND {_IN_LAST_YEAR}
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT avg(credits) FROM days earlier
        WHERE earlier.service_type = d.service_type AND d.usage_date - earlier.usage_date BETWEEN 1 AND 7
    )::DOUBLE AS prior_avg
    FROM days d
)
SELECT *, credits::DOUBLE / nullif(prior_avg, 0) AS spike_ratio FROM compared
"""

CREDITS_BY_ROLE = """
WITH bill AS (
    SELECT entity_name, date_trunc('hour', start_time) AS opens, opens + INTERVAL 1 HOUR AS closes,
           coalesce(sum(credits_used), 0)::DOUBLE AS credits
    FROM usage_history WHERE service_type = 'WAREHOUSE_METERING' AND entity_name IS NOT NULL GROUP BY 1, 2
), overlap AS (
    SELECT entity_name, opens, credits, role_name, query_id IS NULL AS idle,
           epoch_us(least(end_time, closes)) - epoch_us(greatest(start_time, opens)) AS micros
    FROM bill LEFT JOIN (FROM query_history WHERE end_time > start_time)
      ON warehouse_name = entity_name AND start_time < closes AND end_time > opens
)
SELECT entity_name AS warehouse_name, role_name, idle, sum(charged) AS credits
FROM (SELECT *, credits * micros / sum(micros) OVER (PARTITION BY entity_name, opens) AS charged FROM overlap)
GROUP BY ALL
"""

CREDITS_BY_COST_CENTER = """
WITH tagged AS (SELECT object_name, unnest(tags, recursive := true) FROM account_objects WHERE deleted_on IS NULL),
charged AS (
    SELECT *, (
        SELECT min(tag_value) FROM tagged
        WHERE object_name = entity_name AND tag_name = 'COST_CENTER' AND column_name IS NULL
    ) AS cost_center
    FROM usage_history WHERE service_type <> 'WAREHOUSE_LOAD'
)
SELECT date_trunc('month', start_time)::DATE AS month_start, cost_center, service_type,
       sum(credits_used)::DECIMAL(28, 6) AS credits, count(DISTINCT entity_name) AS entities
FROM charged GROUP BY ALL
"""

INGEST_CREDITS_PER_TB = """
WITH loads AS (
    SELECT *, file_size / sum(file_size) OVER (PARTITION BY pipe_name) * (
        SELECT coalesce(sum(credits_used), 0) FROM usage_history WHERE service_type = 'PIPE' AND entity_name = pipe_name
    )::DOUBLE AS charged
    FROM copy_history WHERE pipe_name IS NOT NULL AND file_size > 0
)
SELECT table_catalog_name AS database_name, table_schema_name AS schema_name, table_name, count(*) AS file_count,
       sum(file_size)::BIGINT AS total_bytes, sum(charged) AS credits,
       sum(charged) * 2 ** 40 / sum(file_size) AS credits_per_tb
FROM loads GROUP BY ALL
"""
