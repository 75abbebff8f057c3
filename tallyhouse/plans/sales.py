"""Named queries over the sales star schema."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.frames import union_all
from tallyhouse.functions.times import start_of_month
from tallyhouse.jobs import reports
from tallyhouse.jobs.daily_revenue import DailyRevenueTable
from tallyhouse.operators import estimates, sales, star
from tallyhouse.operators.sales import OrderSelection
from tallyhouse.plans import AS_OF
from tallyhouse.sources.arrivals import discover_batches
from tallyhouse.sources.delimited import export_csv
from tallyhouse.sources.folders import new_scratch_path
from tallyhouse.sources.parquet import read_table, read_tables

LAST_30_DAYS = OrderSelection(AS_OF, "30d")
LAST_YEAR = OrderSelection(AS_OF, "1y")
ALL_TIME = OrderSelection(AS_OF, "all")
HOME_CITY = OrderSelection(AS_OF, "30d", city="Port Velmora", country="Ostrevia")


def orders_with_geography(
    spark: SparkSession, data_dir: str, selection: OrderSelection = LAST_YEAR
) -> DataFrame:
    """Return the selected orders with their city and country, the base dataset for all sales reports."""
    return selection.orders(
        *read_tables(spark, data_dir, "order_header_fact", "location_dim")
    )


def location_options(
    spark: SparkSession, data_dir: str, selection: OrderSelection = LAST_30_DAYS
) -> DataFrame:
    """Return the locations with orders in the period, for use as filter options."""
    return sales.location_options(
        orders_with_geography(spark, data_dir, selection.everywhere())
    )


def sales_kpis(
    spark: SparkSession, data_dir: str, selection: OrderSelection = LAST_30_DAYS
) -> DataFrame:
    """Return one row of KPIs for the period: orders, revenue, average order value, customers, locations and trucks."""
    return sales.sales_kpis(orders_with_geography(spark, data_dir, selection))


def daily_revenue(
    spark: SparkSession, data_dir: str, selection: OrderSelection = LAST_30_DAYS
) -> DataFrame:
    """Return revenue and order count for each day of the period."""
    return sales.daily_revenue(orders_with_geography(spark, data_dir, selection))


def top_menu_items(
    spark: SparkSession,
    data_dir: str,
    selection: OrderSelection = LAST_30_DAYS,
    top: int = 10,
) -> DataFrame:
    """Return the top menu items by revenue for the period."""
    detail_df, menu_item_df = read_tables(
        spark, data_dir, "order_detail_fact", "menu_item_dim"
    )
    return sales.top_menu_items(
        orders_with_geography(spark, data_dir, selection), detail_df, menu_item_df, top
    )


def revenue_by_country(
    spark: SparkSession, data_dir: str, selection: OrderSelection = LAST_30_DAYS
) -> DataFrame:
    """Return revenue, order count and revenue share per country for the period."""
    return sales.revenue_by_country(orders_with_geography(spark, data_dir, selection))


def top_cities(
    spark: SparkSession,
    data_dir: str,
    selection: OrderSelection = LAST_30_DAYS,
    top: int = 10,
) -> DataFrame:
    """Return the top cities by revenue for the period."""
    return sales.top_cities(orders_with_geography(spark, data_dir, selection), top)


def orders_by_hour(
    spark: SparkSession, data_dir: str, selection: OrderSelection = LAST_30_DAYS
) -> DataFrame:
    """Return order count and average order value by hour of day."""
    return sales.orders_by_hour(orders_with_geography(spark, data_dir, selection))


def orders_by_channel(
    spark: SparkSession, data_dir: str, selection: OrderSelection = LAST_30_DAYS
) -> DataFrame:
    """Return order count, revenue and order share per sales channel for the period."""
    return sales.orders_by_channel(orders_with_geography(spark, data_dir, selection))


def recent_orders(
    spark: SparkSession,
    data_dir: str,
    selection: OrderSelection = HOME_CITY,
    top: int = 100,
) -> DataFrame:
    """Return the most recent orders in the selection, with customer names."""
    orders_df = orders_with_geography(spark, data_dir, selection)
    return sales.recent_orders(
        orders_df, read_table(spark, data_dir, "customer_dim"), top
    )


def sales_kpis_all_filters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Precompute sales KPIs for every combination of period and location, for dashboard lookups."""
    return sales.sales_kpis_all_filters(
        orders_with_geography(spark, data_dir, ALL_TIME), as_of
    )


def top_menu_items_per_city(
    spark: SparkSession,
    data_dir: str,
    selection: OrderSelection = ALL_TIME,
    top: int = 10,
) -> DataFrame:
    """Return the top menu items by revenue for each city."""
    detail_df, menu_item_df = read_tables(
        spark, data_dir, "order_detail_fact", "menu_item_dim"
    )
    return sales.top_menu_items_per_city(
        orders_with_geography(spark, data_dir, selection), detail_df, menu_item_df, top
    )


def approx_sales_kpis(
    spark: SparkSession, data_dir: str, selection: OrderSelection = ALL_TIME
) -> DataFrame:
    """Return sales KPIs per country and overall, using single-pass approximate distinct counts."""
    return estimates.approx_sales_kpis(
        orders_with_geography(spark, data_dir, selection)
    )


def approx_rolling_customers(
    spark: SparkSession, data_dir: str, selection: OrderSelection = ALL_TIME
) -> DataFrame:
    """Estimate distinct customers per country and day over rolling 7-, 30- and 90-day windows."""
    return estimates.approx_rolling_customers(
        orders_with_geography(spark, data_dir, selection)
    )


def validate_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count star schema rows with duplicate keys, missing timestamps or orphaned foreign keys."""
    return star.validate_sales_star(_read_star(spark, data_dir))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header total differs from the sum of their line items, with the cause."""
    return star.reconcile_order_totals(
        *read_tables(spark, data_dir, "order_header_fact", "order_detail_fact")
    )


def export_orders_csv(
    spark: SparkSession,
    data_dir: str,
    selection: OrderSelection = LAST_30_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the period's full order listing to CSV, and return the rows read back from the export."""
    orders_df = orders_with_geography(spark, data_dir, selection)
    listing_df = sales.with_customer_names(
        orders_df, read_table(spark, data_dir, "customer_dim")
    )
    return export_csv(
        listing_df, output_dir or new_scratch_path(spark, "export"), selection.as_of
    )


def refresh_sales_dashboard(
    spark: SparkSession,
    data_dir: str,
    selection: OrderSelection = LAST_30_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all dashboard reports and the CSV export, and return the chart metrics in one table."""
    base_dir = output_dir or new_scratch_path(spark, "dashboard")
    report_dfs = reports.refresh_sales_dashboard(
        _read_star(spark, data_dir), selection, base_dir
    )

    def select_metrics(report_name: str, label: Column, **metrics: str) -> DataFrame:
        metric_columns = [col(column).alias(alias) for alias, column in metrics.items()]
        return report_dfs[report_name].select(
            lit(report_name).alias("report"),
            label.cast("string").alias("label"),
            *metric_columns,
        )

    avg_metric = {"avg_order_value": "avg_order_value"}
    return union_all(
        [
            select_metrics(
                "kpis",
                lit("all"),
                order_count="total_orders",
                revenue="total_revenue",
                **avg_metric,
            ),
            select_metrics(
                "daily",
                col("order_date"),
                order_count="daily_orders",
                revenue="daily_revenue",
            ),
            select_metrics(
                "country",
                col("country"),
                order_count="total_orders",
                revenue="total_revenue",
            ),
            select_metrics(
                "hour", col("hour_of_day"), order_count="order_count", **avg_metric
            ),
            select_metrics(
                "channel",
                col("channel"),
                order_count="order_count",
                revenue="total_revenue",
            ),
        ]
    )


def upsert_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally upsert daily revenue per city, and return the table with this month's merge actions."""
    header_df, location_df = read_tables(
        spark, data_dir, "order_header_fact", "location_dim"
    )
    base_dir = output_dir or new_scratch_path(spark, "daily-revenue")
    month_start = start_of_month(as_of)
    table = DailyRevenueTable(spark, base_dir, by=["city", "country"])
    batches = discover_batches(
        header_df, "loaded_at", f"{base_dir}/deliveries", [month_start]
    )
    for batch in batches:
        table.merge(sales.orders_with_geography(batch.rows, location_df), batch.number)
    return table.read_with_actions(
        since=sum(batch.until < month_start for batch in batches)
    )


def _read_star(spark: SparkSession, data_dir: str) -> star.SalesStar:
    return star.SalesStar(*read_tables(spark, data_dir, *star.STAR_COLUMNS))
