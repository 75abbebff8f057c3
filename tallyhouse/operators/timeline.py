"""Skew-resistant running aggregates over each key's ordered history.

``Window.partitionBy(key).orderBy(time)`` sorts all rows of a hot key, such as a busy warehouse,
on one core. This module range-partitions large keys into slices of roughly equal size. Each slice
is processed independently, then combined with a small table of per-slice partial aggregates.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.session import get_shuffle_partitions

# Slices are hash-partitioned, so several per task balance the load better than one.
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 10


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


# Maps each name to (aggregate function, function that merges two partial results).
_AGGREGATES = {
    "sum": (F.sum, _null_safe_add),
    "max": (F.max, greatest),
    "min": (F.min, least),
}


class Timeline:
    """A per-key row ordering, with range boundaries that balance the rows across tasks.

    As in range partitioning, the boundaries are sampled from ``df`` and affect only performance.
    ``running`` is exact for any DataFrame with the same ``keys`` and ``order_cols``, so boundaries
    sampled from a raw log can be reused for data derived from it. Rows with a null key are
    dropped. Tied rows fall in the same slice, and their relative order is nondeterministic.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order_cols)
        self._max_cuts = SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession) - 1
        self._cuts = self._choose_cuts(self._keyed(df).select(*self.keys, *self.order))

    def running(
        self,
        df: DataFrame,
        output_col: str,
        aggregate: Literal["sum", "max", "min"],
        value: Column,
        frame: Literal["before", "through", "after"],
    ) -> DataFrame:
        """Add ``output_col``: the aggregate of ``value`` over the key's rows before, through or after each row.

        Nulls are ignored, and the result is null if the window frame has no non-null values.
        """
        agg_fn, merge_fn = _AGGREGATES[aggregate]
        direction = desc if frame == "after" else asc
        sliced = self._with_slice(self._keyed(df))

        prior_slices_window = Window.partitionBy(*self.keys).orderBy(
            direction("_slice")
        )
        prior_slices_window = prior_slices_window.rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_aggregates = (
            sliced.filter("_is_cut")
            .groupBy(*self.keys, "_slice")
            .agg(agg_fn(value).alias("_total"))
            .select(
                *self.keys,
                "_slice",
                agg_fn("_total").over(prior_slices_window).alias("_carried")
            )
        )

        local_window = Window.partitionBy(*self.keys, "_slice").orderBy(
            *map(direction, self.order)
        )
        local_window = local_window.rowsBetween(
            Window.unboundedPreceding, 0 if frame == "through" else -1
        )
        # Safe to broadcast: ``prefix_aggregates`` covers only keys with boundaries, at most two rows per boundary.
        return (
            sliced.withColumn("_local", agg_fn(value).over(local_window))
            .join(broadcast(prefix_aggregates), [*self.keys, "_slice"], "left")
            .select(
                *df.columns, merge_fn(col("_carried"), col("_local")).alias(output_col)
            )
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        for key in self.keys:
            df = df.filter(col(key).isNotNull())
        return df

    def _choose_cuts(self, sort_keys: DataFrame) -> DataFrame:
        """Pick evenly spaced boundaries from a sample, grouped by key. Sample size and boundary count are capped."""
        target_sample_size = self._max_cuts * SAMPLES_PER_SLICE
        fraction = min(1.0, target_sample_size / max(sort_keys.count(), 1))
        sample = (
            sort_keys.sample(fraction, seed=0)
            .orderBy(*sort_keys.columns)
            .limit(2 * target_sample_size)
            .toArrow()
        )
        if sample.num_rows > self._max_cuts:
            sample = sample.take(
                [i * sample.num_rows // self._max_cuts for i in range(self._max_cuts)]
            )
        boundaries = sort_keys.sparkSession.createDataFrame(sample, sort_keys.schema)
        return boundaries.groupBy(*self.keys).agg(
            sort_array(collect_set(struct(*self.order))).alias("_cuts")
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice index by binary search over its key's boundaries."""
        sort_key = struct(*self.order)
        sliced = df.join(broadcast(self._cuts), self.keys, "left").withColumn(
            "_slice", lit(0)
        )
        for power in reversed(range(self._max_cuts.bit_length())):
            step = 1 << power
            at_or_after_boundary = get("_cuts", col("_slice") + (step - 1)) <= sort_key
            sliced = sliced.withColumn(
                "_slice", col("_slice") + when(at_or_after_boundary, step).otherwise(0)
            )
        return sliced.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts")
