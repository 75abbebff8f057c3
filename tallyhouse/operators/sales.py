"""Sales reports over the order star schema.

Every report takes ``orders``: header rows enriched with their location's city and country, as
returned by ``OrderSelection.orders``. Key uniqueness is not enforced, so every join match
counts. Order counts use distinct IDs, while revenue and averages are computed over all rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    desc_nulls_last,
    hour,
    lit,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
)

from tallyhouse.frames import create_literal_df, since, union_all
from tallyhouse.functions.amounts import mean_money, sum_money
from tallyhouse.functions.bitmaps import count_ids, id_bitmap, id_bucket
from tallyhouse.functions.times import start_of_day, subtract_months, timestamp
from tallyhouse.operators.joins import skew_safe_join, filter_by_key_range
from tallyhouse.session import is_small
from tallyhouse.sources.parquet import materialize

# Supported reporting periods.
PERIODS = ("7d", "30d", "90d", "1y", "all")

# Maps each distinct-count KPI to its source column.
DISTINCT_COUNTS = {
    "total_orders": "order_id",
    "unique_customers": "customer_id",
    "active_locations": "location_id",
    "active_trucks": "truck_id",
}
KPI_COLUMNS = (
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "unique_customers",
    "active_locations",
    "active_trucks",
)
LOCATION_COLUMNS = ("city", "country")
UNKNOWN_CHANNEL = "Unknown"


def period_start(as_of: datetime, period: str) -> datetime | None:
    """Return the start of a period (midnight), or None for all time. Periods have no upper bound."""
    if period not in PERIODS:
        raise ValueError(
            f"unknown period {period!r}; choose one of {', '.join(PERIODS)}"
        )
    if period == "all":
        return None
    if period == "1y":
        return subtract_months(start_of_day(as_of), 12)
    return start_of_day(as_of) - timedelta(days=int(period.removesuffix("d")))


def filter_period(orders: DataFrame, as_of: datetime, period: str = "30d") -> DataFrame:
    """Filter orders to a period. Orders with a null timestamp are included only in the ``all`` period."""
    start = period_start(as_of, period)
    return orders if start is None else since(orders, "order_ts", timestamp(start))


def filter_location(
    df: DataFrame, city: str | None = None, country: str | None = None
) -> DataFrame:
    """Filter rows by exact match on city, country or both."""
    if city is not None:
        df = df.filter(col("city") == city)
    if country is not None:
        df = df.filter(col("country") == country)
    return df


def build_location_dim(
    location: DataFrame, city: DataFrame, country: DataFrame
) -> DataFrame:
    """Build ``location_dim`` from separate city and country lookups.

    The country is joined on the location's ``country_id``, not the city's.
    """
    with_city = skew_safe_join(
        location, city.select("city_id", "city"), ["city_id"], "left"
    )
    denormalized = skew_safe_join(
        with_city, country.select("country_id", "country"), ["country_id"], "left"
    )
    return denormalized.select(
        "location_id", "city_id", "city", "country_id", "country"
    )


def has_city_and_country() -> Column:
    """Return a predicate that is true when both city and country are non-null."""
    return col("city").isNotNull() & col("country").isNotNull()


def orders_with_geography(header: DataFrame, location: DataFrame) -> DataFrame:
    """Enrich orders with city and country, dropping orders for which either is unknown."""
    valid_locations = location.select("location_id", *LOCATION_COLUMNS).filter(
        has_city_and_country()
    )
    return skew_safe_join(header, valid_locations, ["location_id"]).select(
        *header.columns, *LOCATION_COLUMNS
    )


@dataclass(frozen=True)
class OrderSelection:
    """Period and location filters for a report."""

    as_of: datetime
    period: str = "30d"
    city: str | None = None
    country: str | None = None

    def everywhere(self) -> "OrderSelection":
        """Return a selection with the same period and no location filter."""
        return OrderSelection(self.as_of, self.period)

    def orders(self, header: DataFrame, location: DataFrame) -> DataFrame:
        """Return the selected orders with their city and country. Both sides are filtered before the join."""
        return orders_with_geography(
            filter_period(header, self.as_of, self.period),
            filter_location(location, self.city, self.country),
        )


def location_options(orders: DataFrame) -> DataFrame:
    """Return the distinct city and country pairs that have orders, labelled for the location filter."""
    return (
        orders.select(*LOCATION_COLUMNS)
        .distinct()
        .select("*", _location_label())
        .orderBy("country", "city")
    )


def sales_kpis(orders: DataFrame) -> DataFrame:
    """Return a single row of sales KPIs. For empty input, counts are 0 and amounts are null."""
    ids = orders.unpivot("order_total", list(DISTINCT_COUNTS.values()), "counted", "id")
    # Unpivoting repeats each order per counted column, so keep the amount on one row to avoid double counting.
    amount = when(col("counted") == "order_id", col("order_total"))
    buckets = ids.groupBy("counted", id_bucket(col("id"))).agg(
        id_bitmap(col("id")).alias("ids"), *_subtotal_aggregates(amount)
    )
    counts = [
        count_ids(when(col("counted") == column, col("ids"))).alias(name)
        for name, column in DISTINCT_COUNTS.items()
    ]
    return buckets.agg(*counts, *_total_aggregates()).select(*KPI_COLUMNS)


def order_totals(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the exact ``order_count``, ``total_revenue`` and ``avg_order_value`` per group."""
    order_id = col("order_id")
    buckets = orders.groupBy(*group_cols, id_bucket(order_id))
    buckets = buckets.agg(
        id_bitmap(order_id).alias("ids"), *_subtotal_aggregates(col("order_total"))
    )
    return buckets.groupBy(*group_cols).agg(
        count_ids("ids").alias("order_count"), *_total_aggregates()
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Return revenue and order count for each day with orders, oldest first."""
    daily_totals = order_totals(
        orders.withColumn("order_date", to_date("order_ts")), "order_date"
    )
    return daily_totals.select(
        "order_date",
        col("total_revenue").alias("daily_revenue"),
        col("order_count").alias("daily_orders"),
    ).orderBy("order_date")


def revenue_by_country(orders: DataFrame) -> DataFrame:
    """Return revenue, order count and share of total revenue per country, highest revenue first."""
    country_totals = order_totals(orders, "country")
    country_totals = country_totals.select(
        "country", "total_revenue", col("order_count").alias("total_orders")
    )
    with_share = country_totals.withColumn(
        "revenue_share", _share_of_total(country_totals, "total_revenue")
    )
    return with_share.orderBy(desc_nulls_last("total_revenue"), "country")


def top_cities(orders: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` cities by revenue."""
    return (
        order_totals(orders, *LOCATION_COLUMNS)
        .select(
            *LOCATION_COLUMNS,
            "total_revenue",
            col("order_count").alias("total_orders"),
            _location_label(),
        )
        .orderBy(desc_nulls_last("total_revenue"), *LOCATION_COLUMNS)
        .limit(n)
    )


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Return order count and average order value for each hour of the day with orders."""
    hourly_totals = order_totals(
        orders.withColumn("hour_of_day", hour("order_ts")), "hour_of_day"
    )
    return hourly_totals.select(
        "hour_of_day", "order_count", "avg_order_value"
    ).orderBy("hour_of_day")


def orders_by_channel(orders: DataFrame) -> DataFrame:
    """Return order count, revenue and share of orders per sales channel, highest order count first."""
    with_channel = orders.withColumn(
        "channel", coalesce("order_channel", lit(UNKNOWN_CHANNEL))
    )
    channel_totals = order_totals(with_channel, "channel").select(
        "channel", "order_count", "total_revenue"
    )
    with_share = channel_totals.withColumn(
        "order_share", _share_of_total(channel_totals, "order_count")
    )
    return with_share.orderBy(desc("order_count"), "channel")


def with_customer_names(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """List orders with ``customer_name``, which is null if the customer or either name part is missing."""
    order_cols = [
        "order_id",
        "order_ts",
        "city",
        "country",
        "order_channel",
        "order_total",
    ]
    names = customer.select(
        "customer_id",
        concat("first_name", lit(" "), "last_name").alias("customer_name"),
    )
    enriched = skew_safe_join(
        orders.select(*order_cols, "customer_id"), names, ["customer_id"], "left"
    )
    return enriched.select(*order_cols, "customer_name")


def recent_orders(orders: DataFrame, customer: DataFrame, n: int = 100) -> DataFrame:
    """Return the latest ``n`` order rows with customer names.

    Only orders at or after the ``n``-th latest timestamp can qualify. There are usually few, so
    a large customer table is first semi-joined to their customer IDs to avoid shuffling it.
    """
    latest_timestamps = (
        orders.select("order_ts").orderBy(desc_nulls_last("order_ts")).limit(n)
    )
    cutoff_ts = latest_timestamps.agg(
        when(count("order_ts") == n, F.min("order_ts"))
    ).scalar()
    candidates = orders.filter(cutoff_ts.isNull() | (col("order_ts") >= cutoff_ts))
    if not is_small(customer):
        candidates = materialize(candidates, "latest-orders")
        customer = skew_safe_join(
            customer, candidates.select("customer_id"), ["customer_id"], "left_semi"
        )
    tiebreakers = map(
        asc_nulls_last,
        [
            "order_id",
            "order_channel",
            "order_total",
            "customer_name",
            "city",
            "country",
        ],
    )
    return (
        with_customer_names(candidates, customer)
        .orderBy(desc_nulls_last("order_ts"), *tiebreakers)
        .limit(n)
    )


def count_order_headers(orders: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the header rows per order and group as ``copies``."""
    return orders.groupBy("order_id", *group_cols).agg(count("*").alias("copies"))


def menu_item_sales(
    header_counts: DataFrame,
    detail: DataFrame,
    menu_item: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate revenue and quantity per group and item name, combining items that share a name.

    ``header_counts`` comes from ``count_order_headers``. Each line item is weighted by its header
    count to avoid join fan-out, and names are joined only after aggregating per item.
    """
    line_items = detail.select(
        "order_id", "menu_item_id", "total_revenue_usd", "quantity"
    )
    item_sales = (
        skew_safe_join(line_items, header_counts, ["order_id"])
        .groupBy(*group_cols, "menu_item_id")
        .agg(
            F.sum(col("total_revenue_usd") * col("copies")).alias("revenue"),
            F.sum(col("quantity") * col("copies")).alias("quantity"),
        )
    )
    return (
        item_sales.join(
            menu_item.select("menu_item_id", "menu_item_name"), "menu_item_id"
        )
        .groupBy(*group_cols, "menu_item_name")
        .agg(
            sum_money("revenue").alias("total_revenue"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


def top_menu_items(
    orders: DataFrame, detail: DataFrame, menu_item: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` menu items by revenue. Line items outside the orders' ID range are not read."""
    item_sales = menu_item_sales(
        count_order_headers(orders),
        filter_by_key_range(detail, orders, "order_id"),
        menu_item,
    )
    return item_sales.orderBy(*_menu_item_sort_order()).limit(n)


def top_menu_items_per_city(
    orders: DataFrame, detail: DataFrame, menu_item: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` menu items by revenue in each city, ranked from 1.

    Ranking runs after aggregation, so each city's window partition has at most one row per menu item.
    """
    item_sales = menu_item_sales(
        count_order_headers(orders, LOCATION_COLUMNS),
        detail,
        menu_item,
        LOCATION_COLUMNS,
    )
    rank = row_number().over(
        Window.partitionBy(*LOCATION_COLUMNS).orderBy(*_menu_item_sort_order())
    )
    ranked = item_sales.select(
        *LOCATION_COLUMNS,
        rank.alias("item_rank"),
        "menu_item_name",
        "total_revenue",
        "total_quantity",
    )
    return ranked.filter(col("item_rank") <= n)


def sales_kpis_all_filters(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the sales KPIs for every period, per location and overall (null city and country).

    Periods are aggregated as separate columns and unpivoted to rows only at the end, so each
    order is shuffled once instead of once per period it falls in.
    """
    for period in PERIODS:
        start = period_start(as_of, period)
        orders = orders.withColumn(
            period, lit(True) if start is None else col("order_ts") >= timestamp(start)
        )
    period_spine = create_literal_df(
        orders.sparkSession, [(period,) for period in PERIODS], "period string"
    )
    counts = [
        coalesce(F.sum(when(col("counted") == column, col("id_count"))), lit(0)).alias(
            name
        )
        for name, column in DISTINCT_COUNTS.items()
    ]
    return (
        union_all(
            [
                _distinct_counts_per_filter(orders),
                _subtotals_per_filter(orders),
                period_spine,
            ]
        )
        .groupBy("period", *LOCATION_COLUMNS)
        .agg(*counts, *_total_aggregates())
        .select("period", *LOCATION_COLUMNS, *KPI_COLUMNS)
    )


def _distinct_counts_per_filter(orders: DataFrame) -> DataFrame:
    """Compute ``id_count`` per period, location and ``counted`` column. ``orders`` must have a flag per period."""
    ids = orders.unpivot(
        [*LOCATION_COLUMNS, *PERIODS], list(DISTINCT_COUNTS.values()), "counted", "id"
    )
    return (
        ids.withColumn("block", id_bucket(col("id")))
        .groupingSets(
            [[*LOCATION_COLUMNS, "counted", "block"], ["counted", "block"]],
            *LOCATION_COLUMNS,
            "counted",
            "block",
        )
        .agg(
            *(
                id_bitmap(when(col(period), col("id"))).alias(period)
                for period in PERIODS
            )
        )
        .groupBy(*LOCATION_COLUMNS, "counted")
        .agg(*(count_ids(period).alias(period) for period in PERIODS))
        .unpivot([*LOCATION_COLUMNS, "counted"], list(PERIODS), "period", "id_count")
        .filter(col("id_count") > 0)
    )


def _subtotals_per_filter(orders: DataFrame) -> DataFrame:
    """Compute partial revenue aggregates per period and location. ``orders`` must have a flag per period."""
    return (
        orders.groupingSets(
            [[*LOCATION_COLUMNS, *PERIODS], list(PERIODS)], *LOCATION_COLUMNS, *PERIODS
        )
        .agg(*_subtotal_aggregates(col("order_total")))
        .unpivot(
            [*LOCATION_COLUMNS, "revenue", "priced_rows"],
            list(PERIODS),
            "period",
            "is_within",
        )
        .filter("is_within")
    )


def _subtotal_aggregates(amount: Column) -> list[Column]:
    return [sum_money(amount).alias("revenue"), count(amount).alias("priced_rows")]


def _total_aggregates() -> list[Column]:
    """Return expressions that roll up ``_subtotal_aggregates`` into total revenue and average order value."""
    revenue = sum_money("revenue")
    return [
        revenue.alias("total_revenue"),
        mean_money(revenue, F.sum("priced_rows")).alias("avg_order_value"),
    ]


def _location_label() -> Column:
    return concat("city", lit(", "), "country").alias("location")


def _menu_item_sort_order() -> list[Column]:
    return [desc_nulls_last("total_revenue"), asc_nulls_last("menu_item_name")]


def _share_of_total(report: DataFrame, measure: str) -> Column:
    """Return each row's fraction of a measure's total. Expects one dimension column followed by measures.

    Summing every measure keeps the subquery's input identical to the report's, so Spark
    reuses the shuffle instead of scanning the orders again.
    """
    totals = report.agg(
        struct(*(F.sum(name).alias(name) for name in report.columns[1:]))
    ).scalar()
    return try_divide(col(measure).cast("double"), totals[measure].cast("double"))
