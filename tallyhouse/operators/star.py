"""The five tables of the order star schema, with referential integrity and reconciliation checks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.frames import require_columns, union_all
from tallyhouse.functions.amounts import MONEY_TOTAL, sum_money
from tallyhouse.operators.sales import has_city_and_country

# Columns that the sales reports require from each table, with the join key first.
STAR_COLUMNS = {
    "order_header_fact": (
        "order_id",
        "order_ts",
        "customer_id",
        "location_id",
        "truck_id",
        "order_channel",
        "order_total",
    ),
    "order_detail_fact": ("order_id", "menu_item_id", "quantity", "total_revenue_usd"),
    "location_dim": ("location_id", "city", "country"),
    "menu_item_dim": ("menu_item_id", "menu_item_name"),
    "customer_dim": ("customer_id", "first_name", "last_name"),
}


@dataclass(frozen=True)
class SalesStar:
    """Fact and dimension tables of the star schema. Required columns are validated on construction."""

    order_header_fact: DataFrame
    order_detail_fact: DataFrame
    location_dim: DataFrame
    menu_item_dim: DataFrame
    customer_dim: DataFrame

    def __post_init__(self):
        for table_name, columns in STAR_COLUMNS.items():
            require_columns(getattr(self, table_name), table_name, columns)


def validate_sales_star(star: SalesStar) -> DataFrame:
    """Count the rows that the report joins would drop, duplicate or leave with a null name.

    Returns one row per table and problem, with ``bad_rows`` and the table's ``total_rows``.
    """
    header = "order_header_fact"
    detail = "order_detail_fact"
    null_ts_finding = _finding_struct(
        header, "no_time", count_if(col("order_ts").isNull()), count("*")
    )
    return union_all(
        [
            star.order_header_fact.agg(null_ts_finding.alias("finding")).select(
                "finding.*"
            ),
            _check_referential_integrity(
                star, header, "location_dim", "no_place", usable=has_city_and_country()
            ),
            _check_referential_integrity(
                star, header, "customer_dim", "unknown_customer", optional=True
            ),
            _check_referential_integrity(star, detail, header, "no_header"),
            _check_referential_integrity(star, detail, "menu_item_dim", "no_menu_item"),
        ]
    )


def reconcile_order_totals(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Return the orders whose header and line item totals differ, with the likely ``cause``.

    Revenue reports sum headers and menu reports sum line items, so these orders explain the
    discrepancy between them. The tables are unioned and aggregated once, with no join.
    """
    headers = header.select("order_id", "order_total", lit(True).alias("is_header"))
    line_items = detail.select(
        "order_id", "total_revenue_usd", lit(False).alias("is_header")
    )
    difference = coalesce("header_total", lit(0)) - coalesce("line_total", lit(0))
    cause = (
        when(col("header_rows") == 0, "no_header")
        .when(col("line_rows") == 0, "no_lines")
        .when(col("header_rows") > 1, "repeated_header")
        .otherwise("amounts_differ")
    )
    return (
        union_all([headers, line_items])
        .groupBy("order_id")
        .agg(
            count_if("is_header").alias("header_rows"),
            count_if(~col("is_header")).alias("line_rows"),
            sum_money("order_total").alias("header_total"),
            sum_money("total_revenue_usd").alias("line_total"),
        )
        .withColumns({"difference": difference.cast(MONEY_TOTAL), "cause": cause})
        .filter(col("difference") != 0)
    )


def _check_referential_integrity(
    star: SalesStar,
    child_table: str,
    parent_table: str,
    problem: str,
    usable: Column | bool = True,
    optional: bool = False,
) -> DataFrame:
    """Return two findings: child rows without a ``usable`` parent row, and parent rows with duplicate keys.

    Both come from a single per-key count over the union of the tables, which avoids a join and partially
    aggregates hot keys before the shuffle. Null foreign keys are valid only if ``optional`` is true.
    """
    key = STAR_COLUMNS[parent_table][0]
    child_keys = getattr(star, child_table).select(key, lit(True).alias("use"))
    parent_keys = getattr(star, parent_table).select(key, lit(usable).alias("usable"))
    key_counts = union_all([child_keys, parent_keys]).groupBy(key)
    key_counts = key_counts.agg(
        count("use").alias("uses"),
        count("usable").alias("rows"),
        count_if("usable").alias("usable"),
    )

    is_unmatched = when(col(key).isNull(), not optional).otherwise(col("usable") == 0)
    findings = array(
        _finding_struct(
            child_table, problem, F.sum(when(is_unmatched, col("uses"))), F.sum("uses")
        ),
        _finding_struct(
            parent_table,
            "repeated_key",
            F.sum(when(col("rows") > 1, col("rows"))),
            F.sum("rows"),
        ),
    )
    return key_counts.agg(findings.alias("findings")).select(inline("findings"))


def _finding_struct(
    table_name: str, problem: str, bad_rows: Column, total_rows: Column
) -> Column:
    return struct(
        lit(table_name).alias("table_name"),
        lit(problem).alias("problem"),
        coalesce(bad_rows, lit(0)).alias("bad_rows"),
        coalesce(total_rows, lit(0)).alias("total_rows"),
    )
