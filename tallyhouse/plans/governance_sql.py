"""DuckDB reference SQL for the governance queries."""

from tallyhouse.plans.audit_sql import MONTH_AGO, undeleted_objects_sql
from tallyhouse.plans.loading_sql import LOAD_EMPLOYEE_FILES

ANALYST_SEGMENTS = "c_mktsegment IN ('AUTOMOBILE', 'MACHINERY')"
ADMIN_SEGMENTS = "c_mktsegment IN ('AUTOMOBILE', 'MACHINERY', 'BUILDING', 'HOUSEHOLD')"


def _employees_by_role_sql(exempt_role: str, masked_role: str) -> str:
    return f"""
    SELECT '{exempt_role}' AS reader_role, * FROM ({LOAD_EMPLOYEE_FILES})
    UNION ALL
    SELECT '{masked_role}', * REPLACE (
        if(contains(email[2:], '@'), '*****@' || string_split(email, '@')[-1], email) AS email,
        '********' AS ssn, '********' AS iban, '********' AS cc, 0::DECIMAL(38, 0) AS salary
    )
    FROM ({LOAD_EMPLOYEE_FILES})
    """


GOVERN_EMPLOYEE_TABLE = _employees_by_role_sql("HR_ADMIN", "DATA_SCIENCE")

MASKED_PAYROLL_SUMMARY = f"""
SELECT reader_role, occupation, count(*) AS employees, count(salary) AS salary_count, sum(salary) AS total_salary,
       count(DISTINCT ssn) AS distinct_ssns, count(DISTINCT email) AS distinct_emails
FROM ({_employees_by_role_sql("PRODUCT_MANAGER", "HR_ANALYST")}) GROUP BY ALL
"""

CUSTOMER_ROW_POLICY = f"""
SELECT 'PRODUCT_MANAGER' AS reader_role, * FROM customer
UNION ALL SELECT 'SALES_ANALYST', * FROM customer WHERE {ANALYST_SEGMENTS}
UNION ALL SELECT 'SALES_ADMIN', * FROM customer WHERE {ADMIN_SEGMENTS}
"""

GOVERNED_SEGMENT_REVENUE = f"""
SELECT n_name, c_mktsegment, count(DISTINCT c_custkey) AS customers, count(*) AS order_count,
       sum(o_totalprice) AS revenue
FROM customer JOIN orders ON o_custkey = c_custkey JOIN nation ON n_nationkey = c_nationkey
WHERE {ADMIN_SEGMENTS} GROUP BY ALL
"""

PUBLISH_SALES_SHARE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (DESCRIBE {table}))::INTEGER AS column_count, count(DISTINCT {key}) AS distinct_keys
    FROM {table} WHERE {row_filter}
    """
    for table, key, row_filter in (
        ("customer", "c_custkey", ANALYST_SEGMENTS),
        ("lineitem", "l_orderkey", "true"),
        ("nation", "n_nationkey", "true"),
    )
)

_TAGS = """(
    SELECT object_id, object_type, object_name, masks, unnest(tags, recursive := true)
    FROM account_objects WHERE deleted_on IS NULL
)"""
_IS_SENSITIVE = "tag_name = 'SECURITY_CLASSIFICATION' AND tag_value IN ('sensitive', 'confidential')"
_SENSITIVE_TABLES = f"(FROM {undeleted_objects_sql('TABLE')} SEMI JOIN (FROM {_TAGS} WHERE {_IS_SENSITIVE}) USING (object_id))"

TAG_INVENTORY = f"""
SELECT DISTINCT object_id, object_name, column_name, tag_name, tag_value,
       EXISTS (
           FROM {undeleted_objects_sql("TAG")} d WHERE d.object_name = t.tag_name AND list_contains(d.allowed_values, t.tag_value)
       ) AS is_allowed,
       list_contains([m.column_name FOR m IN masks IF m.policy_name IS NOT NULL], column_name) IS TRUE AS is_masked
FROM {_TAGS} t WHERE tag_name IS NOT NULL
"""


def bfs_sql(seeds: str, edges: str) -> str:
    """Build a breadth-first search subquery from ``seeds`` (origin, node, depth) along ``edges`` (src, dst)."""
    return f"""(
        WITH RECURSIVE links(src, dst) AS ({edges}),
        reached(origin, node, depth) USING KEY (origin, node) AS (
            SELECT DISTINCT * FROM ({seeds})
            UNION ALL
            SELECT DISTINCT r.origin, dst, r.depth + 1 FROM reached r JOIN links ON src = r.node
            WHERE NOT EXISTS (FROM recurring.reached known WHERE known.origin = r.origin AND known.node = dst)
        )
        FROM reached
    )"""


_VIEW_LINEAGE_EDGES = f"SELECT unnest(depends_on) AS src, object_name AS dst FROM {undeleted_objects_sql('VIEW')}"
_DIRECT_SENSITIVE_VIEWS = f"SELECT src, dst, 1 FROM ({_VIEW_LINEAGE_EDGES}) WHERE src IN (SELECT object_name FROM {_SENSITIVE_TABLES})"

SENSITIVE_VIEW_LINEAGE = f"SELECT node AS view_name, origin AS table_name, depth FROM {bfs_sql(_DIRECT_SENSITIVE_VIEWS, _VIEW_LINEAGE_EDGES)}"

_ROLE_GRANTS = (
    "SELECT grantee_name, target_name FROM account_grants WHERE object_type = 'ROLE'"
)
_ROLE_INHERITANCE_EDGES = f"{_ROLE_GRANTS} AND grantee_type = 'ROLE'"

ROLE_CLOSURE = f"""
SELECT origin AS role_name, node AS inherited_role, depth
FROM {bfs_sql(f"SELECT *, 1 FROM ({_ROLE_INHERITANCE_EDGES})", _ROLE_INHERITANCE_EDGES)} WHERE origin <> node
"""


def _privileges_sql(objects: str, grantee_type: str = "ROLE") -> str:
    return f"""
    WITH items AS (
        SELECT *, upper(trim(unnest(string_split(privilege_list, ',')), ' ')) AS privilege
        FROM account_grants WHERE grantee_type = '{grantee_type}' AND object_type <> 'ROLE'
    ), named AS (SELECT *, unnest([object_name, parent_name, root_name]) AS target_name FROM {objects})
    SELECT DISTINCT grantee_name AS role_name, privilege, object_type, object_name
    FROM items JOIN named USING (object_type, target_name)
    WHERE privilege <> '' AND CASE grant_scope
        WHEN 'DIRECT' THEN target_name = object_name
        WHEN 'ALL' THEN target_name IN (parent_name, root_name) AND created_at <= granted_at
        WHEN 'FUTURE' THEN target_name IN (parent_name, root_name) AND created_at > granted_at
    END
    """


def _user_roles_sql(users: str) -> str:
    return f"""
    WITH RECURSIVE held(user_name, role_name) AS (
        (
            SELECT object_name, 'PUBLIC' FROM {users}
            UNION {_ROLE_GRANTS} AND grantee_type = 'USER' AND grantee_name IN (SELECT object_name FROM {users})
        )
        UNION SELECT user_name, target_name FROM held JOIN ({_ROLE_INHERITANCE_EDGES}) ON grantee_name = role_name
    )
    FROM held
    """


_UNDELETED = "(FROM account_objects WHERE deleted_on IS NULL)"

EXPAND_GRANTS = _privileges_sql(_UNDELETED)

SHARE_EXPOSURE = f"""
WITH granted(share_name, privilege, kind, name) AS ({_privileges_sql(_UNDELETED, "SHARE")}),
personal AS (FROM ({TAG_INVENTORY}) WHERE {_IS_SENSITIVE})
SELECT share_name, object_id, name AS table_name,
       EXISTS (
           FROM granted u
           WHERE u.share_name = s.share_name AND u.privilege = 'USAGE' AND u.kind = 'DATABASE' AND u.name = t.root_name
       ) AS is_reachable,
       object_id IN (SELECT object_id FROM personal) AS is_sensitive,
       (SELECT count(DISTINCT column_name) FROM personal p WHERE p.object_id = t.object_id AND NOT is_masked)::INTEGER
           AS unmasked_columns
FROM granted s JOIN {undeleted_objects_sql("TABLE")} t ON object_name = name WHERE privilege = 'SELECT' AND kind = 'TABLE'
"""

EFFECTIVE_PRIVILEGES = f"""
SELECT DISTINCT user_name, privilege, object_type, object_name
FROM ({_user_roles_sql(undeleted_objects_sql("USER"))}) JOIN ({EXPAND_GRANTS}) USING (role_name)
"""

_INACTIVE_USERS = f"(FROM {undeleted_objects_sql('USER')} WHERE (last_success_login >= {MONTH_AGO}) IS NOT TRUE)"

INACTIVE_USERS_WITH_SENSITIVE_ACCESS = f"""
SELECT user_name, object_name AS table_name, count(DISTINCT role_name) AS granting_roles
FROM ({_user_roles_sql(_INACTIVE_USERS)}) JOIN ({_privileges_sql(_SENSITIVE_TABLES)}) USING (role_name)
WHERE privilege = 'SELECT' GROUP BY ALL
"""

UNUSED_ROLE_MEMBERSHIPS = f"""
SELECT grantee_name AS user_name, target_name AS role_name, min(granted_at) AS first_granted_at,
       max(start_time) AS last_used_at
FROM account_grants LEFT JOIN query_history q ON q.user_name = grantee_name AND q.role_name = target_name
WHERE grantee_type = 'USER' AND object_type = 'ROLE'
GROUP BY grantee_name, target_name HAVING (last_used_at > {MONTH_AGO}) IS NOT TRUE
"""

_SELF_AND_PUBLIC_SEEDS = (
    "SELECT grantee_name, unnest([grantee_name, 'PUBLIC']), 0 FROM account_grants"
)

UNUSABLE_GRANTS = f"""
WITH privileges AS ({EXPAND_GRANTS}), needs AS (
    SELECT role_name, object_type, object_name, unnest(['DATABASE', 'SCHEMA']) AS container_type,
           unnest([root_name, parent_name]) AS container_name
    FROM privileges JOIN {_UNDELETED} USING (object_type, object_name) WHERE object_type IN ('TABLE', 'VIEW')
), usable(role_name, container_type, container_name) AS (
    SELECT origin, object_type, object_name
    FROM {bfs_sql(_SELF_AND_PUBLIC_SEEDS, _ROLE_INHERITANCE_EDGES)} JOIN privileges ON role_name = node WHERE privilege = 'USAGE'
)
SELECT DISTINCT * FROM needs ANTI JOIN usable USING (role_name, container_type, container_name)
WHERE container_name IS NOT NULL
"""

ORPHANED_GRANTS = f"""
WITH known(kind, name) AS (SELECT object_type, object_name FROM {_UNDELETED} UNION SELECT 'ROLE', 'PUBLIC'),
checked AS (
    SELECT *, NOT EXISTS (FROM known WHERE kind = grantee_type AND name = grantee_name) AS no_grantee,
           NOT EXISTS (
               FROM known WHERE name = target_name
               AND if(grant_scope = 'DIRECT', kind = object_type, kind IN ('DATABASE', 'SCHEMA'))
           ) AS no_target
    FROM account_grants
)
SELECT DISTINCT * FROM checked WHERE no_grantee OR no_target
"""

REDUNDANT_ROLE_GRANTS = """
WITH RECURSIVE given AS MATERIALIZED (
    SELECT row_number() OVER () AS id, grantee_type, grantee_name, target_name AS role_name, count(*) AS statements
    FROM account_grants WHERE object_type = 'ROLE' AND grantee_type IN ('USER', 'ROLE') GROUP BY 2, 3, 4
), held(revoked, kind, name, depth) USING KEY (revoked, kind, name) AS (
    FROM (
        SELECT id, grantee_type, grantee_name, 0 FROM given
        UNION SELECT id, 'ROLE', 'PUBLIC', 0 FROM given WHERE grantee_type = 'USER'
    )
    UNION ALL
    SELECT DISTINCT h.revoked, 'ROLE', g.role_name, h.depth + 1
    FROM held h JOIN given g ON g.grantee_type = h.kind AND g.grantee_name = h.name AND g.id <> h.revoked
    WHERE NOT EXISTS (FROM recurring.held k WHERE k.revoked = h.revoked AND k.kind = 'ROLE' AND k.name = g.role_name)
)
SELECT grantee_type, grantee_name, role_name, statements, depth AS other_depth
FROM given JOIN held ON revoked = id AND kind = 'ROLE' AND name = role_name
"""

_IDLE_ROLE_GRANTEES = """
    SELECT [grantee_type, grantee_name], target_name, 0 FROM flagged
    WHERE gives_idle AND NOT of_idle AND grantee_type IN ('USER', 'ROLE')
"""

RETIRE_IDLE_ROLES = f"""
WITH idle AS (
    SELECT object_name FROM {undeleted_objects_sql("ROLE")} WHERE object_name <> 'PUBLIC'
    EXCEPT SELECT role_name FROM query_history WHERE start_time > {MONTH_AGO}
), flagged AS (
    SELECT *, object_type = 'ROLE' AND target_name IN (FROM idle) AS gives_idle,
        grantee_type = 'ROLE' AND grantee_name IN (FROM idle) AS of_idle
    FROM account_grants
), taken AS (
    SELECT origin[1], origin[2], privilege_list, grant_scope, object_type, target_name, granted_at
    FROM {bfs_sql(_IDLE_ROLE_GRANTEES, "SELECT grantee_name, target_name FROM flagged WHERE gives_idle AND of_idle")}
    JOIN flagged ON of_idle AND grantee_name = node AND NOT gives_idle
    WHERE if(object_type = 'ROLE', origin <> ['ROLE', target_name], origin[1] = 'ROLE')
)
SELECT DISTINCT * EXCLUDE (gives_idle, of_idle), 'kept' AS origin FROM flagged WHERE NOT gives_idle AND NOT of_idle
UNION ALL
SELECT *, 'taken_over' FROM (FROM taken EXCEPT FROM account_grants)
"""
