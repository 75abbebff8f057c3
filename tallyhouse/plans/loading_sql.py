"""DuckDB SQL for the expected results of the loading queries."""

from tallyhouse.sources.schemas import EMPLOYEE_SCHEMA

_LINES_CTE = """
fields AS (
    SELECT *, [CASE WHEN x NOT IN ('', 'NULL', 'null') THEN x END FOR x IN string_split(line_text, ',')] AS f
    FROM employee_stage
), lines AS (
    SELECT *, CASE
        WHEN line_no = 1 THEN NULL
        WHEN len(f) <> 21 THEN 'field_count'
        WHEN length(f[11]) <> 10 OR f[11] <> coalesce(TRY_CAST(f[11] AS DATE)::VARCHAR, '') THEN 'birthday'
        WHEN NOT regexp_full_match(f[17], '-?[0-9]{1,38}') THEN 'salary'
        WHEN NOT regexp_full_match(f[20], '-?[0-9]{1,38}') THEN 'credit_score'
    END AS reason
    FROM fields
)"""
_TYPED_FIELDS = ", ".join(
    f"TRY_CAST(f[{position}] AS {field.dataType.simpleString()}) AS {field.name}"
    for position, field in enumerate(EMPLOYEE_SCHEMA, start=1)
)
EMPLOYEES_CTE = f"""{_LINES_CTE}, employees AS (
    SELECT file_name, line_no, staged_at, {_TYPED_FIELDS} FROM lines
    WHERE line_no > 1 AND file_name NOT IN (SELECT file_name FROM lines WHERE reason IS NOT NULL)
)"""

LOAD_EMPLOYEE_FILES = f"WITH {EMPLOYEES_CTE} SELECT * EXCLUDE (file_name, line_no, staged_at) FROM employees"

EMPLOYEE_LOAD_RECEIPTS = f"""
WITH {_LINES_CTE}
SELECT file_name, sum(strlen(line_text) + 1)::BIGINT AS file_size, count(*) FILTER (line_no > 1) AS rows_parsed,
       count(reason) AS errors_seen, min(line_no) FILTER (reason IS NOT NULL) AS first_error_line,
       if(errors_seen > 0, 'LOAD_FAILED', 'LOADED') AS status, if(errors_seen > 0, 0, rows_parsed) AS row_count
FROM lines GROUP BY 1
"""

EMPLOYEE_LOAD_ERRORS = f"WITH {_LINES_CTE} SELECT file_name, line_no, reason, line_text FROM lines WHERE reason IS NOT NULL"

REDATE_LATEST_ORDERS = """
SELECT * REPLACE (if(o_orderdate = max(o_orderdate) OVER (), TIMESTAMP '2025-06-17', o_orderdate) AS o_orderdate)
FROM orders
"""

_REDATED_ORDER_COUNT = f"(SELECT count(*) FROM ({REDATE_LATEST_ORDERS}) WHERE o_orderdate = TIMESTAMP '2025-06-17')"
_COPIED_TABLE_STATS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (DESCRIBE {table}))::INTEGER AS column_count,
           {_REDATED_ORDER_COUNT if table == "orders" else "NULL::BIGINT"} AS redated_rows
    FROM {table}
    """
    for table in (
        "customer",
        "lineitem",
        "nation",
        "orders",
        "part",
        "region",
        "supplier",
    )
)

PROVISION_RETAIL_TABLES = (
    f"{_COPIED_TABLE_STATS} UNION ALL SELECT 'mkt_segment_mapping', 6, 2, NULL"
)
