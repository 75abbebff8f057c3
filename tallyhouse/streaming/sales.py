"""Streaming jobs that maintain revenue tables from the order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.frames import union_all
from tallyhouse.functions.amounts import MONEY_TOTAL, sum_money
from tallyhouse.functions.times import month_start
from tallyhouse.jobs.daily_revenue import DailyRevenueTable
from tallyhouse.operators.sales import (
    count_order_headers,
    menu_item_sales,
    orders_with_geography,
)
from tallyhouse.sources.incremental import (
    JoinStateStore,
    MergedTable,
    make_aggregate_merge,
)
from tallyhouse.streaming.base import StreamJob, for_each_batch


class DailyRevenueStream(StreamJob):
    """Aggregates revenue and exact order counts by day and country."""

    inputs = {
        "order_header_fact": ("order_id", "order_ts", "location_id", "order_total")
    }
    lookups = ("location_dim",)

    def __init__(self, spark: SparkSession, folder: str, location_df: DataFrame):
        super().__init__(spark, folder)
        self.location = location_df
        self.table = DailyRevenueTable(spark, folder, by=["country"])

    def writer(self, header_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(header_df, self._merge)

    def result(self) -> DataFrame:
        return self.table.read()

    def _merge(self, header_df: DataFrame, batch_id: int) -> None:
        self.table.merge(orders_with_geography(header_df, self.location), batch_id)


class MenuItemRevenueStream(StreamJob):
    """Aggregates monthly revenue and quantity per menu item from headers and lines that arrive in any order.

    Either side of the join can arrive arbitrarily late, and a later duplicate on either side joins again.
    A stream-stream join would need unbounded state for both tables, so they are persisted in a
    ``JoinStateStore`` instead. Each batch adds only the matches that involve its own rows.
    """

    inputs = {
        "order_header_fact": ("order_id", "order_ts"),
        "order_detail_fact": (
            "order_id",
            "menu_item_id",
            "quantity",
            "total_revenue_usd",
        ),
    }
    lookups = ("menu_item_dim",)

    def __init__(self, spark: SparkSession, folder: str, menu_item_df: DataFrame):
        super().__init__(spark, folder)
        self.menu_item = menu_item_df
        self.arrivals = JoinStateStore(spark, f"{folder}/arrivals", key="order_id")
        schema = f"month_start date, menu_item_name string, total_revenue {MONEY_TOTAL}, total_quantity bigint"
        self.table = MergedTable(spark, f"{folder}/table", schema, year("month_start"))

    def writer(self, header_df: DataFrame, detail_df: DataFrame) -> DataStreamWriter:
        headers = header_df.select(
            "order_id", month_start("order_ts").alias("month_start")
        ).dropna()
        lines = detail_df.select(*self.inputs["order_detail_fact"]).filter(
            col("menu_item_id").isNotNull()
        )
        return for_each_batch(union_all([headers, lines]), self._merge)

    def result(self) -> DataFrame:
        return self.table.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.arrivals.record(batch_df, batch_id)
        prior_df = self.arrivals.earlier(batch_id, new_df)
        changes_df = self._sales(headers=new_df, lines=prior_df.union(new_df)).union(
            self._sales(headers=prior_df, lines=new_df)
        )
        merge_fn = make_aggregate_merge(
            ["month_start", "menu_item_name"],
            total_revenue=sum_money("total_revenue"),
            total_quantity=F.sum("total_quantity"),
        )
        self.table.merge(changes_df, batch_id, merge_fn)

    def _sales(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        """Compute sales by joining state rows: headers have a ``month_start`` and lines have a ``menu_item_id``."""
        header_counts_df = count_order_headers(
            headers.filter(col("month_start").isNotNull()), ["month_start"]
        )
        return menu_item_sales(
            header_counts_df,
            lines.filter(col("menu_item_id").isNotNull()),
            self.menu_item,
            ["month_start"],
        )
