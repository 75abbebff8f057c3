"""Sales report tests on a small set of orders. All names are fictional."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.frames import MissingColumnsError, create_literal_df
from tallyhouse.jobs.daily_revenue import DailyRevenueTable
from tallyhouse.jobs.reports import refresh_sales_dashboard
from tallyhouse.operators import sales
from tallyhouse.operators.sales import OrderSelection
from tallyhouse.operators.star import (
    SalesStar,
    reconcile_order_totals,
    validate_sales_star,
)
from tallyhouse.plans import AS_OF
from tallyhouse.sources.incremental import BatchOrderError, PartitionedTable
from tests.support import (
    assert_rows_equal,
    at,
    collect_tuples,
    make_table_from_tuples,
    stopping_after,
)

ORDER_HEADER_COLUMNS = (
    "order_id order_ts customer_id location_id order_channel order_total"
)


@pytest.fixture(scope="module")
def star(spark) -> SalesStar:
    header = make_table_from_tuples(
        spark,
        "order_header_fact",
        ORDER_HEADER_COLUMNS,
        (1, at("2025-05-19 00:00"), 10, 1, "App", Decimal("10.00")),
        (1, at("2025-05-19 00:00"), 10, 1, "App", Decimal("10.00")),
        (2, at("2025-06-20 09:30"), 11, 2, None, Decimal("-4.99")),
        (3, at("2025-06-20 09:30"), None, 2, "Unknown", None),
        (4, at("2025-05-18 23:59:59.999999"), 99, 1, "", Decimal("7.00")),
        (5, None, 10, 1, "App", Decimal("1.00")),
        (6, at("2025-06-01"), 10, 3, "App", Decimal("50.00")),
        (7, at("2025-06-01"), 10, None, "App", Decimal("50.00")),
    )
    detail = make_table_from_tuples(
        spark,
        "order_detail_fact",
        "order_id menu_item_id quantity total_revenue_usd",
        (1, 1, 1, Decimal("4.00")),
        (1, 3, 2, Decimal("6.00")),
        (2, 2, 1, Decimal("4.00")),
        (2, 9, 1, Decimal("1.00")),
        (8, 1, 1, Decimal("1.00")),
    )
    locations = [
        (1, "Alder, East", "Norland"),
        (2, "Birch", "Souland"),
        (3, "Cedar", None),
    ]
    customers = [(10, "Ada", "Test"), (11, None, "Test")]
    return SalesStar(
        header,
        detail,
        make_table_from_tuples(
            spark, "location_dim", "location_id city country", *locations
        ),
        make_table_from_tuples(
            spark,
            "menu_item_dim",
            "menu_item_id menu_item_name",
            (1, "Soup"),
            (2, "Soup"),
            (3, None),
        ),
        make_table_from_tuples(
            spark, "customer_dim", "customer_id first_name last_name", *customers
        ),
    )


def select_orders(star: SalesStar, **filters):
    return OrderSelection(AS_OF, **filters).orders(
        star.order_header_fact, star.location_dim
    )


@pytest.mark.parametrize(
    "choice, order_ids",
    [
        ({"period": "7d"}, [2, 3]),
        ({"period": "30d"}, [1, 1, 2, 3]),
        ({"period": "90d"}, [1, 1, 2, 3, 4]),
        ({"period": "all"}, [1, 1, 2, 3, 4, 5]),
        ({"period": "1y", "city": "Alder, East", "country": "Norland"}, [1, 1, 4]),
        ({"country": "souland"}, []),
    ],
)
def test_selection_starts_at_midnight_has_no_upper_bound_and_matches_locations_exactly(
    star, choice, order_ids
):
    assert (
        sorted(row.order_id for row in select_orders(star, **choice).collect())
        == order_ids
    )


def test_rejects_unknown_period():
    with pytest.raises(ValueError, match="choose one of"):
        sales.period_start(AS_OF, "2w")


def test_location_dim_resolves_country_from_location_not_city(spark):
    location = create_literal_df(
        spark, [(1, 5, 8), (2, 6, 7)], "location_id int, city_id int, country_id int"
    )
    city = create_literal_df(
        spark, [(5, "Alder", 7)], "city_id int, city string, country_id int"
    )
    country = create_literal_df(
        spark, [(7, "Norland"), (8, "Souland")], "country_id int, country string"
    )
    location_dim = sales.build_location_dim(location, city, country)
    assert_rows_equal(
        location_dim, [(1, 5, "Alder", 8, "Souland"), (2, 6, None, 7, "Norland")]
    )


def test_kpis_count_distinct_ids_but_sum_all_rows(star):
    assert_rows_equal(
        sales.sales_kpis(select_orders(star)),
        [(3, Decimal("15.01"), Decimal("5.00"), 2, 2, 0)],
    )
    assert_rows_equal(
        sales.sales_kpis(select_orders(star, city="Nowhere")),
        [(0, None, None, 0, 0, 0)],
    )


def test_null_channel_is_grouped_with_unknown(star):
    expected = [
        ("Unknown", 2, Decimal("-4.99"), 2 / 3),
        ("App", 1, Decimal("20.00"), 1 / 3),
    ]
    assert_rows_equal(
        sales.orders_by_channel(select_orders(star)), expected, ordered=True
    )


def test_revenue_shares_are_null_when_total_revenue_is_zero(spark):
    rows = [(1, "Norland", Decimal(5)), (2, "Souland", Decimal(-5))]
    orders = create_literal_df(
        spark, rows, "order_id bigint, country string, order_total decimal(18,2)"
    )
    assert_rows_equal(
        sales.revenue_by_country(orders),
        [("Norland", 5, 1, None), ("Souland", -5, 1, None)],
        ordered=True,
    )


def test_top_menu_items_group_by_name_and_count_lines_once_per_header_row(star):
    items = sales.top_menu_items(
        select_orders(star), star.order_detail_fact, star.menu_item_dim
    )
    assert_rows_equal(
        items,
        [("Soup", Decimal("12.00"), 3), (None, Decimal("12.00"), 4)],
        ordered=True,
    )


@pytest.mark.parametrize("n", [1, 3, 6])
def test_recent_orders_break_ties_by_id_and_return_null_for_incomplete_names(star, n):
    recent_orders = sales.recent_orders(
        select_orders(star, period="all"), star.customer_dim, n
    )
    expected = [
        (2, None),
        (3, None),
        (1, "Ada Test"),
        (1, "Ada Test"),
        (4, None),
        (5, "Ada Test"),
    ]
    assert_rows_equal(
        recent_orders.select("order_id", "customer_name"), expected[:n], ordered=True
    )


def test_validation_counts_violations_per_check(star):
    assert {row[:2]: row[2:] for row in collect_tuples(validate_sales_star(star))} == {
        ("order_header_fact", "repeated_key"): (2, 8),
        ("order_header_fact", "no_time"): (1, 8),
        ("order_header_fact", "no_place"): (2, 8),
        ("order_header_fact", "unknown_customer"): (1, 8),
        ("order_detail_fact", "no_header"): (1, 5),
        ("order_detail_fact", "no_menu_item"): (1, 5),
        ("location_dim", "repeated_key"): (0, 3),
        ("menu_item_dim", "repeated_key"): (0, 3),
        ("customer_dim", "repeated_key"): (0, 2),
    }


def test_reconciliation_reports_cause_of_each_mismatch(star):
    mismatches = reconcile_order_totals(
        star.order_header_fact.filter("order_id <= 4"), star.order_detail_fact
    )
    assert_rows_equal(
        mismatches.select("order_id", "difference", "cause"),
        [
            (1, Decimal("10.00"), "repeated_header"),
            (2, Decimal("-9.99"), "amounts_differ"),
            (4, Decimal("7.00"), "no_lines"),
            (8, Decimal("-1.00"), "no_header"),
        ],
    )


def test_schema_error_lists_missing_columns(star):
    with pytest.raises(
        MissingColumnsError, match="location_dim lacks the columns: city, country"
    ):
        replace(star, location_dim=star.location_dim.select("location_id"))


def test_dashboard_rerun_overwrites_reports_and_keeps_all_location_options(
    spark, star, tmp_path
):
    refresh_sales_dashboard(star, OrderSelection(AS_OF), str(tmp_path))
    reports = refresh_sales_dashboard(
        star, OrderSelection(AS_OF, "30d", "Birch", "Souland"), str(tmp_path)
    )

    assert len(reports) == 9 and {path.name for path in tmp_path.iterdir()} == {
        *reports,
        "orders_20250618",
    }
    assert_rows_equal(reports["daily"], [(date(2025, 6, 20), Decimal("-4.99"), 2)])
    assert_rows_equal(
        reports["location_options"].select("location"),
        [("Alder, East, Norland",), ("Birch, Souland",)],
    )
    assert_rows_equal(
        spark.read.csv(f"{tmp_path}/orders_20250618", header=True).select("order_id"),
        [("2",), ("3",)],
    )


def test_daily_revenue_merge_is_idempotent_and_counts_distinct_orders_across_batches(
    spark, folder
):
    def make_batch(*rows):
        records = [
            (order_id, at(order_ts), None, Decimal(1)) for order_id, order_ts in rows
        ]
        return create_literal_df(
            spark,
            records,
            "order_id bigint, order_ts timestamp_ntz, city string, order_total dec(9)",
        )

    first_batch = make_batch((1, "2025-04-30"), (2, "2025-05-01"))
    second_batch = make_batch(
        (2, "2025-05-01 18:00"), (3, "2025-05-01"), (2, "2025-06-02")
    )
    table = DailyRevenueTable(spark, folder, by=["city"])
    table.merge(first_batch, 0)
    with stopping_after(PartitionedTable, "overwrite"):
        table.merge(second_batch, 1)
    with pytest.raises(BatchOrderError):
        table.merge(second_batch, 2)
    for batch_id, orders in [(1, second_batch), (1, second_batch), (0, first_batch)]:
        table.merge(orders, batch_id)

    assert_rows_equal(
        table.read_with_actions(since=1),
        [
            (date(2025, 4, 30), None, Decimal(1), 1, "kept"),
            (date(2025, 5, 1), None, Decimal(3), 2, "updated"),
            (date(2025, 6, 2), None, Decimal(1), 1, "inserted"),
        ],
    )


def make_orders(spark, *rows: tuple):
    """Build orders for a single customer and country from ``(order_id, order_ts, city, order_total)`` tuples."""
    orders = create_literal_df(
        spark,
        rows,
        "order_id long, order_ts timestamp_ntz, city string, order_total decimal(18,2)",
    )
    id_columns = {"customer_id": lit(1), "location_id": lit(1), "truck_id": lit(None)}
    return orders.withColumns(
        {name: value.cast("long") for name, value in id_columns.items()}
        | {"country": lit("X")}
    )


def test_top_cities_break_ties_by_name_and_sort_null_revenue_last(spark):
    totals = {
        "b": Decimal(2),
        "a": Decimal(2),
        "B": Decimal(2),
        "c": Decimal(1),
        "A": None,
    }
    orders = make_orders(
        spark, *((1, None, city, total) for city, total in totals.items())
    )
    top_cities = sales.top_cities(orders).select("location", "total_revenue")
    assert_rows_equal(
        top_cities,
        [("B, X", 2), ("a, X", 2), ("b, X", 2), ("c, X", 1), ("A, X", None)],
        ordered=True,
    )
    assert_rows_equal(sales.top_cities(orders, n=1).select("city"), [("B",)])


def test_orders_by_hour_counts_distinct_orders_but_averages_all_non_null_totals(spark):
    cent = Decimal("0.01")
    end_of_hour = at("2025-03-09 02:59:59.999999")
    rows = [
        (1, at("2025-06-01 02:00"), "a", cent),
        (1, end_of_hour, "a", 2 * cent),
        (2, end_of_hour, "a", None),
    ]
    rows += [(3, AS_OF, "a", None)]
    assert_rows_equal(
        sales.orders_by_hour(make_orders(spark, *rows)),
        [(2, 2, 2 * cent), (12, 1, None)],
        ordered=True,
    )


def test_each_period_has_its_own_cutoff_and_a_grand_total_even_when_empty(spark):
    rows = [
        (1, at("2025-05-19"), "a", Decimal(4)),
        (1, at("2025-05-18 23:59"), "b", Decimal(2)),
        (2, None, "b", None),
    ]
    kpis = sales.sales_kpis_all_filters(make_orders(spark, *rows), AS_OF).filter(
        "period NOT IN ('90d', '1y')"
    )
    expected = [("7d", None, 0, None, 0), ("30d", None, 1, 4, 1), ("30d", "a", 1, 4, 1)]
    expected += [("all", None, 2, 3, 1), ("all", "a", 1, 4, 1), ("all", "b", 2, 2, 1)]
    avg_order_value = col("avg_order_value").cast("int")
    assert_rows_equal(
        kpis.select(
            "period", "city", "total_orders", avg_order_value, "unique_customers"
        ),
        expected,
    )


def test_menu_items_are_ranked_per_city_and_counted_once_per_header_row(spark):
    orders = make_orders(
        spark, (1, None, "a", None), (1, None, "a", None), (2, None, "b", None)
    )
    order_lines = [
        (1, 1, Decimal(3)),
        (1, 2, Decimal(3)),
        (1, 3, Decimal(3)),
        (2, 1, None),
        (2, 3, Decimal(-1)),
    ]
    detail = make_table_from_tuples(
        spark,
        "order_detail_fact",
        "order_id menu_item_id total_revenue_usd",
        *order_lines,
        quantity=1,
    )
    menu = make_table_from_tuples(
        spark,
        "menu_item_dim",
        "menu_item_id menu_item_name",
        (1, "Tea"),
        (2, None),
        (3, "Soup"),
    )
    ranked_items = (
        sales.top_menu_items_per_city(orders, detail, menu, n=2)
        .drop("country")
        .orderBy("city", "item_rank")
    )
    expected = [
        ("a", 1, "Soup", 6, 2),
        ("a", 2, "Tea", 6, 2),
        ("b", 1, "Soup", -1, 1),
        ("b", 2, "Tea", None, 1),
    ]
    assert_rows_equal(ranked_items, expected, ordered=True)
