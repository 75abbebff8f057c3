"""Helpers for writing dirty or empty copies of the sample tables for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns of each input table.
NON_NULL_COLUMNS = {
    "order_header_fact": "order_id loaded_at",
    "order_detail_fact": "order_id loaded_at",
    "location_dim": "location_id",
    "menu_item_dim": "menu_item_id",
    "customer_dim": "customer_id",
    "employee_stage": "file_name line_no line_text staged_at",
    "query_history": "query_id start_time logged_at",
    "usage_history": "service_type start_time end_time logged_at",
    "task_history": "run_id task_name state scheduled_time logged_at",
    "copy_history": "file_name last_load_time status table_catalog_name table_schema_name table_name logged_at",
    "account_objects": "object_id object_type object_name created_at",
    "account_grants": "grantee_type grantee_name privilege_list grant_scope object_type target_name granted_at",
    "customer": "c_custkey",
    "supplier": "s_suppkey",
    "part": "p_partkey",
    "orders": "o_orderkey",
    "lineitem": "l_orderkey",
    "nation": "n_nationkey n_name n_regionkey",
    "region": "r_regionkey r_name",
}
TABLES_WITHOUT_DUPLICATES = "employee_stage query_history account_objects customer supplier part orders nation region".split()

# Columns to skew by assigning one hot value to a third of the rows.
SKEWED_COLUMNS = {
    "order_header_fact": "order_id customer_id location_id",
    "order_detail_fact": "order_id menu_item_id",
    "query_history": "warehouse_name user_name start_time",
    "usage_history": "entity_name",
    "task_history": "task_name scheduled_time",
    "copy_history": "pipe_name",
    "orders": "o_custkey",
}


def write_dirty_tables(source_dir: str, target_dir: str, seed: int = 0) -> str:
    """Copy the tables, injecting hot keys, duplicate rows and nulls in every nullable column."""
    rng = random.Random(seed)
    for table_name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = table.to_pylist()
        for column in SKEWED_COLUMNS.get(table_name, "").split():
            hot_value = next(
                row[column] for row in reversed(rows) if row[column] is not None
            )
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_value
        for row in rows:
            row.update(
                {
                    column: _inject_nulls(row[column], rng)
                    for column in row
                    if column not in non_null_columns.split()
                }
            )
        if table_name == "task_history":
            # Rows with the same run_id must be identical, so deduplicate the modified rows before adding duplicates.
            rows = list({row["run_id"]: row for row in rows}.values())
        if table_name not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            f"{target_dir}/{table_name}.parquet",
        )
    return target_dir


def write_empty_tables(source_dir: str, target_dir: str) -> str:
    """Write empty tables with the same schemas as the source tables."""
    for table_name in NON_NULL_COLUMNS:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{table_name}.parquet").empty_table(),
            f"{target_dir}/{table_name}.parquet",
        )
    return target_dir


def _inject_nulls(value, rng: random.Random):
    if rng.random() < 0.06:
        return None
    if isinstance(value, list):
        return [_inject_nulls(entry, rng) for entry in value + value[:1]]
    if isinstance(value, dict):
        return {field: _inject_nulls(entry, rng) for field, entry in value.items()}
    return value
