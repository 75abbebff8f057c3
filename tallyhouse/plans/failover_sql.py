"""DuckDB reference SQL for the failover queries."""

from tallyhouse.plans.audit_sql import MONTH_AGO, undeleted_objects_sql
from tallyhouse.plans.governance_sql import ADMIN_SEGMENTS, ANALYST_SEGMENTS, bfs_sql
from tallyhouse.plans.loading_sql import LOAD_EMPLOYEE_FILES

_UNDELETED = "(FROM account_objects WHERE deleted_on IS NULL)"
_RULES = f"""(
    SELECT object_id AS group_id, object_name AS group_name, unnest(group_rules) AS rule FROM {undeleted_objects_sql("FAILOVER_GROUP")}
)"""
MEMBERS_CTE = f"""
admitted AS (
    SELECT group_name, o.* FROM {_RULES} JOIN {_UNDELETED} o ON o.object_type = rule.object_type
    WHERE rule.allowed_name IS NULL OR rule.allowed_name = o.object_name
), members AS (
    FROM admitted
    UNION ALL
    SELECT group_name, o.* FROM admitted a JOIN {_UNDELETED} o ON o.root_name = a.object_name AND a.object_type = 'DATABASE'
)"""

REPLICATION_MEMBERS = f"WITH {MEMBERS_CTE} SELECT DISTINCT group_name, object_type, object_name FROM members"

DANGLING_REFERENCES = f"""
WITH {MEMBERS_CTE}
SELECT DISTINCT *, referenced_name IN (SELECT object_name FROM {_UNDELETED}) AS target_exists
FROM (SELECT group_name, object_name, unnest(depends_on) AS referenced_name FROM members) r
WHERE referenced_name IS NOT NULL
  AND NOT EXISTS (FROM members m WHERE m.group_name = r.group_name AND m.object_name = r.referenced_name)
"""

_DATABASE_DEPENDENCY_EDGES = f"""
    SELECT DISTINCT a.root_name AS src, b.root_name AS dst
    FROM (SELECT root_name, unnest(depends_on) AS needed FROM {_UNDELETED}) a JOIN {_UNDELETED} b ON b.object_name = needed
    WHERE a.root_name IS NOT NULL AND b.root_name IS NOT NULL
"""
_LISTED_DATABASES = f"""
    SELECT group_id, rule.allowed_name, 0 FROM {_RULES} WHERE rule.object_type = 'DATABASE'
    QUALIFY bool_and(rule.allowed_name IS NOT NULL) OVER (PARTITION BY group_id)
"""

FAILOVER_MISSING_DATABASES = f"""
SELECT object_id, object_name AS group_name, node AS database_name, depth
FROM {bfs_sql(_LISTED_DATABASES, _DATABASE_DEPENDENCY_EDGES)} JOIN account_objects ON object_id = origin WHERE depth > 0
"""

DATABASE_DEPENDENCY_CLUSTERS = f"""
WITH RECURSIVE names AS (SELECT DISTINCT object_name AS name FROM {undeleted_objects_sql("DATABASE")}),
needs AS (FROM ({_DATABASE_DEPENDENCY_EDGES}) WHERE src IN (FROM names) AND dst IN (FROM names)),
links AS (FROM needs UNION SELECT dst, src FROM needs),
connected(database_name, other) AS (
    SELECT name, name FROM names UNION SELECT database_name, dst FROM connected JOIN links ON src = other
)
SELECT database_name, min(other) AS cluster_name, count(*) AS cluster_size FROM connected GROUP BY ALL
"""

REPLICATION_LAG = f"""
WITH refreshes AS (
    SELECT entity_name AS object_name, start_time,
           date_diff('hour', lag(start_time) OVER (PARTITION BY entity_name ORDER BY start_time), start_time) AS gap
    FROM usage_history WHERE service_type = 'REPLICATION' AND start_time <= TIMESTAMP '2025-06-18 12:00:00'
)
SELECT object_name AS group_name, max(start_time) AS last_refresh_at,
       date_diff('hour', last_refresh_at, TIMESTAMP '2025-06-18 12:00:00') AS lag_hours,
       max(gap) FILTER (gap > 0) AS longest_gap_hours, count(*) FILTER (gap > 3) AS late_refreshes,
       (lag_hours <= 3) IS NOT TRUE AS is_overdue
FROM (SELECT DISTINCT object_name FROM {undeleted_objects_sql("FAILOVER_GROUP")}) LEFT JOIN refreshes USING (object_name) GROUP BY 1
"""

RECOVER_GOVERNED_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{role}' AS reader_role, 'employee_detail' AS table_name, count(*) AS visible_rows,
           sum({salary_expr})::DECIMAL(38, 0) AS salary_total
    FROM ({LOAD_EMPLOYEE_FILES})
    UNION ALL SELECT '{role}', 'customer', count(*), NULL FROM customer WHERE {row_filter}
    """
    for role, salary_expr, row_filter in (
        ("SALES_ANALYST", "0", ANALYST_SEGMENTS),
        ("SALES_ADMIN", "0", ADMIN_SEGMENTS),
        ("HR_ADMIN", "salary", "false"),
        ("PRODUCT_MANAGER", "salary", "true"),
    )
)

_DEPENDENCIES = f"""
    SELECT a.object_id, b.object_id
    FROM (SELECT object_id, unnest(depends_on) AS needed FROM {_UNDELETED}) a JOIN {_UNDELETED} b ON b.object_name = needed
"""

UNREPLICATED_OBJECTS_IN_USE = f"""
WITH {MEMBERS_CTE},
recent AS (FROM query_history WHERE start_time >= {MONTH_AGO}),
words AS (SELECT query_id, upper(unnest(regexp_extract_all(query_text, '[A-Za-z0-9_.]+'))) AS word FROM recent),
named(query_id, object_type, object_name) AS (
    SELECT query_id, unnest(['USER', 'ROLE', 'WAREHOUSE']), unnest([user_name, role_name, warehouse_name]) FROM recent
    UNION SELECT query_id, unnest(['TABLE', 'VIEW']), word FROM words
)
SELECT object_id, object_type, object_name, count(*) AS query_count, count(DISTINCT user_name) AS user_count,
       max(start_time) AS last_used_at
FROM {bfs_sql(f"SELECT query_id, object_id, 0 FROM named JOIN {_UNDELETED} USING (object_type, object_name)", _DEPENDENCIES)}
JOIN recent ON query_id = origin JOIN {_UNDELETED} ON object_id = node
WHERE object_id NOT IN (SELECT object_id FROM members) GROUP BY ALL
"""
