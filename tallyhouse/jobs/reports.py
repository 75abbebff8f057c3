"""Scheduled reporting jobs: the sales dashboard, the account audit and the workload review."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.frames import require_columns
from tallyhouse.operators import audit, credits, ingest, sales, workload
from tallyhouse.operators.sales import OrderSelection
from tallyhouse.operators.star import STAR_COLUMNS, SalesStar
from tallyhouse.session import cached
from tallyhouse.sources.delimited import export_csv
from tallyhouse.sources.parquet import write_table, write_tables

_AUDIT_REQUIRED_COLUMNS = {
    "account_objects": (
        "object_id object_type object_name parent_name root_name created_at deleted_on warehouse_size "
        "auto_resume auto_suspend resource_monitor last_success_login stale"
    ),
    "query_history": "role_name start_time",
    "usage_history": "service_type entity_name start_time",
}
_REVIEW_REQUIRED_COLUMNS = {
    "query_history": (
        "query_id query_text query_type user_name warehouse_name warehouse_size start_time end_time "
        "total_elapsed_time bytes_scanned percentage_scanned_from_cache partitions_scanned partitions_total "
        "bytes_spilled_to_remote_storage"
    ),
    "usage_history": "service_type entity_name start_time credits_used avg_running avg_queued_load",
    "copy_history": (
        "last_load_time status table_catalog_name table_schema_name table_name pipe_name row_count row_parsed file_size"
    ),
}


def refresh_sales_dashboard(
    star: SalesStar, selection: OrderSelection, folder: str
) -> dict[str, DataFrame]:
    """Overwrite the dashboard's nine reports and its CSV export under ``folder``.

    The period's orders are joined to the location dimension once and cached for all reports. The
    location options ignore the location filter so that users can select a different one. Returns
    the stored reports by name.
    """
    header_df = star.order_header_fact.select(*STAR_COLUMNS["order_header_fact"])
    with cached(
        selection.everywhere().orders(header_df, star.location_dim)
    ) as period_orders_df:
        period_orders_df.count()
        orders_df = sales.filter_location(
            period_orders_df, selection.city, selection.country
        )
        reports = {
            "top_menu_items": sales.top_menu_items(
                orders_df, star.order_detail_fact, star.menu_item_dim
            ),
            "recent_orders": sales.recent_orders(orders_df, star.customer_dim),
            "kpis": sales.sales_kpis(orders_df),
            "country": sales.revenue_by_country(orders_df),
            "channel": sales.orders_by_channel(orders_df),
            "daily": sales.daily_revenue(orders_df),
            "hour": sales.orders_by_hour(orders_df),
            "top_cities": sales.top_cities(orders_df),
            "location_options": sales.location_options(period_orders_df),
        }
        stored_reports = write_tables(header_df.sparkSession, reports, folder)
    export_csv(stored_reports["recent_orders"], folder, selection.as_of)
    return stored_reports


def audit_account(
    objects: DataFrame,
    queries: DataFrame,
    usage: DataFrame,
    as_of: datetime,
    folder: str,
) -> DataFrame:
    """Write the audit findings to the ``as_of`` date partition, leaving other partitions unchanged."""
    _validate_required_columns(
        _AUDIT_REQUIRED_COLUMNS,
        account_objects=objects,
        query_history=queries,
        usage_history=usage,
    )
    return write_table(
        audit.account_findings(objects, queries, usage, as_of),
        f"{folder}/as_of_date={as_of.date()}",
    )


def review_workload(
    queries: DataFrame, usage: DataFrame, loads: DataFrame, as_of: datetime, folder: str
) -> dict[str, DataFrame]:
    """Overwrite the nine workload and cost reports under ``folder`` and return the stored reports by name."""
    _validate_required_columns(
        _REVIEW_REQUIRED_COLUMNS,
        query_history=queries,
        usage_history=usage,
        copy_history=loads,
    )
    reports = {
        "ingest_summary": ingest.ingest_summary(loads),
        "weekly_service_credits": credits.weekly_service_credits(usage, as_of),
        "queued_warehouse_days": workload.queued_warehouse_days(usage, as_of),
        "spill_heavy_queries": workload.spill_heavy_queries(queries),
        "warehouse_cache_usage": workload.warehouse_cache_usage(queries, as_of),
        "heavy_scanners": workload.heavy_scanners(queries, as_of),
        "full_scans_by_user": workload.full_scans_by_user(queries, as_of),
        "top_full_scans": workload.top_full_scans(queries, as_of),
        "top_remote_spillers": workload.top_remote_spillers(queries, as_of),
    }
    return write_tables(queries.sparkSession, reports, folder)


def _validate_required_columns(
    required_columns: dict[str, str], **tables: DataFrame
) -> None:
    for name, df in tables.items():
        require_columns(df, name, required_columns[name].split())
