"""DuckDB SQL for the expected results of the sales queries."""

ALL_ORDERS = """(
    SELECT h.*, l.city, l.country
    FROM order_header_fact h JOIN location_dim l USING (location_id)
    WHERE l.city IS NOT NULL AND l.country IS NOT NULL
)"""
_ORDERS = f"(SELECT * FROM {ALL_ORDERS} WHERE order_ts >= TIMESTAMP '2025-05-19')"

_REVENUE = "sum(order_total)::DECIMAL(28, 2)"
# Truncating the mean to tenths of a cent before rounding to cents gives the same result as rounding the exact mean.
_AVG_ORDER_VALUE = "round((sum(order_total) * 1000)::HUGEINT // nullif(count(order_total), 0) * 0.001, 2)::DECIMAL(18, 2)"
_KPIS = f"""
    count(DISTINCT order_id) AS total_orders, {_REVENUE} AS total_revenue, {_AVG_ORDER_VALUE} AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers, count(DISTINCT location_id) AS active_locations,
    count(DISTINCT truck_id) AS active_trucks
"""
LINE_TOTALS = "sum(total_revenue_usd)::DECIMAL(28, 2) AS total_revenue, sum(quantity)::BIGINT AS total_quantity"
_ORDER_LISTING = f"""(
    SELECT order_id, order_ts, city, country, order_channel, order_total,
           first_name || ' ' || last_name AS customer_name
    FROM {_ORDERS} LEFT JOIN customer_dim USING (customer_id)
)"""

ORDERS_WITH_GEOGRAPHY = (
    f"SELECT * FROM {ALL_ORDERS} WHERE order_ts >= TIMESTAMP '2024-06-18'"
)

LOCATION_OPTIONS = f"""
SELECT DISTINCT city, country, city || ', ' || country AS location FROM {_ORDERS}
ORDER BY country, city
"""

SALES_KPIS = f"SELECT {_KPIS} FROM {_ORDERS}"

DAILY_REVENUE = f"""
SELECT order_ts::DATE AS order_date, {_REVENUE} AS daily_revenue, count(DISTINCT order_id) AS daily_orders
FROM {_ORDERS} GROUP BY 1
ORDER BY order_date
"""

TOP_MENU_ITEMS = f"""
SELECT menu_item_name, {LINE_TOTALS}
FROM {_ORDERS} JOIN order_detail_fact USING (order_id) JOIN menu_item_dim USING (menu_item_id)
GROUP BY 1
ORDER BY total_revenue DESC, menu_item_name LIMIT 10
"""

REVENUE_BY_COUNTRY = f"""
SELECT *, total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0)::DOUBLE AS revenue_share
FROM (SELECT country, {_REVENUE} AS total_revenue, count(DISTINCT order_id) AS total_orders FROM {_ORDERS} GROUP BY 1)
ORDER BY total_revenue DESC, country
"""

TOP_CITIES = f"""
SELECT city, country, {_REVENUE} AS total_revenue, count(DISTINCT order_id) AS total_orders,
       city || ', ' || country AS location
FROM {_ORDERS} GROUP BY 1, 2
ORDER BY total_revenue DESC, city, country LIMIT 10
"""

ORDERS_BY_HOUR = f"""
SELECT hour(order_ts)::INTEGER AS hour_of_day, count(DISTINCT order_id) AS order_count, {_AVG_ORDER_VALUE} AS avg_order_value
FROM {_ORDERS} GROUP BY 1
ORDER BY hour_of_day
"""

ORDERS_BY_CHANNEL = f"""
SELECT *, order_count / sum(order_count) OVER () AS order_share
FROM (
    SELECT coalesce(order_channel, 'Unknown') AS channel, count(DISTINCT order_id) AS order_count,
           {_REVENUE} AS total_revenue
    FROM {_ORDERS} GROUP BY 1
)
ORDER BY order_count DESC, channel
"""

RECENT_ORDERS = f"""
SELECT * FROM {_ORDER_LISTING} WHERE city = 'Port Velmora' AND country = 'Ostrevia'
ORDER BY order_ts DESC, order_id, order_channel, order_total, customer_name LIMIT 100
"""

SALES_KPIS_ALL_FILTERS = " UNION ALL ".join(
    f"""
    SELECT '{period}' AS period, city, country, {_KPIS}
    FROM {ALL_ORDERS} WHERE {condition} GROUP BY GROUPING SETS ((city, country), ())
    """
    for period, condition in {
        "7d": "order_ts >= TIMESTAMP '2025-06-11'",
        "30d": "order_ts >= TIMESTAMP '2025-05-19'",
        "90d": "order_ts >= TIMESTAMP '2025-03-20'",
        "1y": "order_ts >= TIMESTAMP '2024-06-18'",
        "all": "true",
    }.items()
)

TOP_MENU_ITEMS_PER_CITY = f"""
SELECT city, country,
       row_number() OVER (PARTITION BY city, country ORDER BY total_revenue DESC, menu_item_name)::INTEGER AS item_rank,
       menu_item_name, total_revenue, total_quantity
FROM (
    SELECT city, country, menu_item_name, {LINE_TOTALS}
    FROM {ALL_ORDERS} JOIN order_detail_fact USING (order_id) JOIN menu_item_dim USING (menu_item_id)
    GROUP BY 1, 2, 3
)
QUALIFY item_rank <= 10
"""


def _validation_check_sql(table: str, check_name: str, condition: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{check_name}' AS problem,
           (SELECT count(*) FROM {table} t WHERE {condition}) AS bad_rows,
           (SELECT count(*) FROM {table}) AS total_rows
    """


def _duplicate_key_check_sql(table: str, key: str) -> str:
    return _validation_check_sql(
        table,
        "repeated_key",
        f"{key} IN (SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) > 1)",
    )


def _not_exists_sql(referenced_table: str, join_key: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {referenced_table} o WHERE o.{join_key} = t.{join_key})"


_VALID_LOCATIONS = "(FROM location_dim WHERE city IS NOT NULL AND country IS NOT NULL)"
_IS_UNKNOWN_CUSTOMER = (
    f"customer_id IS NOT NULL AND {_not_exists_sql('customer_dim', 'customer_id')}"
)

VALIDATE_SALES_STAR = " UNION ALL ".join(
    [
        _duplicate_key_check_sql("order_header_fact", "order_id"),
        _duplicate_key_check_sql("location_dim", "location_id"),
        _duplicate_key_check_sql("menu_item_dim", "menu_item_id"),
        _duplicate_key_check_sql("customer_dim", "customer_id"),
        _validation_check_sql("order_header_fact", "no_time", "order_ts IS NULL"),
        _validation_check_sql(
            "order_header_fact",
            "no_place",
            _not_exists_sql(_VALID_LOCATIONS, "location_id"),
        ),
        _validation_check_sql(
            "order_header_fact", "unknown_customer", _IS_UNKNOWN_CUSTOMER
        ),
        _validation_check_sql(
            "order_detail_fact",
            "no_header",
            _not_exists_sql("order_header_fact", "order_id"),
        ),
        _validation_check_sql(
            "order_detail_fact",
            "no_menu_item",
            _not_exists_sql("menu_item_dim", "menu_item_id"),
        ),
    ]
)

RECONCILE_ORDER_TOTALS = f"""
WITH headers AS (SELECT order_id, count(*) AS n, {_REVENUE} AS total FROM order_header_fact GROUP BY 1),
lines AS (
    SELECT order_id, count(*) AS n, sum(total_revenue_usd)::DECIMAL(28, 2) AS total FROM order_detail_fact GROUP BY 1
)
SELECT order_id, coalesce(h.n, 0) AS header_rows, coalesce(l.n, 0) AS line_rows, h.total AS header_total,
       l.total AS line_total, (coalesce(h.total, 0) - coalesce(l.total, 0))::DECIMAL(28, 2) AS difference,
       CASE WHEN h.n IS NULL THEN 'no_header' WHEN l.n IS NULL THEN 'no_lines'
            WHEN h.n = 1 THEN 'amounts_differ' ELSE 'repeated_header' END AS cause
FROM headers h FULL JOIN lines l USING (order_id) WHERE difference <> 0
"""

EXPORT_ORDERS_CSV = f"""
SELECT * REPLACE (nullif(city, '') AS city, nullif(country, '') AS country, nullif(order_channel, '') AS order_channel)
FROM {_ORDER_LISTING}
"""

REFRESH_SALES_DASHBOARD = f"""
SELECT 'kpis' AS report, 'all' AS label, total_orders AS order_count, total_revenue AS revenue, avg_order_value
FROM ({SALES_KPIS})
UNION ALL SELECT 'daily', order_date::VARCHAR, daily_orders, daily_revenue, NULL FROM ({DAILY_REVENUE})
UNION ALL SELECT 'country', country, total_orders, total_revenue, NULL FROM ({REVENUE_BY_COUNTRY})
UNION ALL SELECT 'hour', hour_of_day::VARCHAR, order_count, NULL, avg_order_value FROM ({ORDERS_BY_HOUR})
UNION ALL SELECT 'channel', channel, order_count, total_revenue, NULL FROM ({ORDERS_BY_CHANNEL})
"""

UPSERT_DAILY_REVENUE = f"""
SELECT order_ts::DATE AS order_date, city, country, {_REVENUE} AS daily_revenue,
       count(DISTINCT order_id) AS daily_orders,
       CASE WHEN max(loaded_at) < TIMESTAMP '2025-06-01' THEN 'kept'
            WHEN min(loaded_at) >= TIMESTAMP '2025-06-01' THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM {ALL_ORDERS} WHERE order_ts IS NOT NULL GROUP BY 1, 2, 3
"""
