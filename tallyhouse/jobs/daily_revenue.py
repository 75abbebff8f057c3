"""A daily revenue table that merges new and late-arriving orders incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bitwise_not, coalesce, col, lit, to_date, when

from tallyhouse.frames import union_all
from tallyhouse.functions.amounts import MONEY_TOTAL, sum_money
from tallyhouse.functions.bitmaps import count_ids, id_bitmap, id_bucket
from tallyhouse.sources.incremental import (
    JoinStateStore,
    MergedTable,
    make_aggregate_merge,
    by_month,
)


class DailyRevenueTable:
    """Revenue and distinct order counts, grouped by day and the string columns in ``by``.

    Revenue is additive across batches. Distinct order counts are not, because an id may be redelivered,
    so a state store keeps bitmaps of the ids already seen for each day and group.
    """

    def __init__(self, spark: SparkSession, folder: str, by: Sequence[str]):
        self.keys = ["order_date", *by]
        columns = [
            "order_date date",
            *(f"{name} string" for name in by),
            f"daily_revenue {MONEY_TOTAL}",
            "daily_orders bigint",
            "first_delivery bigint",
            "last_delivery bigint",
        ]
        self._table = MergedTable(
            spark, f"{folder}/table", ", ".join(columns), by_month("order_date")
        )
        self._seen = JoinStateStore(spark, f"{folder}/seen_orders", key="order_date")

    def merge(self, orders_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of orders idempotently. Replaying a batch is a no-op or completes an interrupted merge."""
        if not self._table.is_due(batch_id):
            return
        merge_fn = make_aggregate_merge(
            self.keys,
            daily_revenue=sum_money("daily_revenue"),
            daily_orders=F.sum("daily_orders"),
            first_delivery=F.min("first_delivery"),
            last_delivery=F.max("last_delivery"),
        )
        self._table.merge(self._additions(orders_df, batch_id), batch_id, merge_fn)

    def read(self) -> DataFrame:
        """Read the current table."""
        return self._table.read().drop("first_delivery", "last_delivery")

    def read_with_actions(self, since: int) -> DataFrame:
        """Read the current table with each row's ``merge_action`` for batches from id ``since`` onward."""
        action = when(col("last_delivery") < since, "kept").when(
            col("first_delivery") < since, "updated"
        )
        df = self._table.read().withColumn("merge_action", action.otherwise("inserted"))
        return df.drop("first_delivery", "last_delivery")

    def _additions(self, orders_df: DataFrame, batch_id: int) -> DataFrame:
        """Compute a batch's revenue and count of previously unseen order ids, per day and group."""
        order_id = col("order_id")
        bucket_keys = [*self.keys, "block"]
        buckets_df = (
            orders_df.filter(col("order_ts").isNotNull())
            .withColumns(
                {"order_date": to_date("order_ts"), "block": id_bucket(order_id)}
            )
            .groupBy(*bucket_keys)
            .agg(
                id_bitmap(order_id).alias("ids"),
                sum_money("order_total").alias("revenue"),
            )
        )
        current_df = self._seen.record(buckets_df, batch_id)
        previous_df = self._seen.earlier(batch_id, current_df).select(
            *bucket_keys, col("ids").alias("old_ids")
        )
        unseen_bitmap = bit_or("ids").bitwiseAND(
            bitwise_not(coalesce(bit_or("old_ids"), lit(0)))
        )
        return (
            union_all([current_df, previous_df])
            .groupBy(*bucket_keys)
            .agg(unseen_bitmap.alias("unseen"), sum_money("revenue").alias("revenue"))
            .filter(col("unseen").isNotNull())
            .groupBy(*self.keys)
            .agg(
                sum_money("revenue").alias("daily_revenue"),
                count_ids("unseen").alias("daily_orders"),
            )
            .withColumns(
                {"first_delivery": lit(batch_id), "last_delivery": lit(batch_id)}
            )
        )
