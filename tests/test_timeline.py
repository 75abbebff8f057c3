import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from tallyhouse.operators.timeline import Timeline
from tests.support import assert_rows_equal, settings

ROW_COUNT = 3000
WINDOW_FRAMES = {
    "before": (Window.unboundedPreceding, -1),
    "through": (Window.unboundedPreceding, 0),
    "after": (1, Window.unboundedFollowing),
}


@pytest.fixture
def history(spark):
    """Return skewed data with half of the rows on one hot key and a long run of null values."""
    tick = col("id")
    key = when(tick % 2 == 0, "busy").otherwise((tick % 50).cast("string"))
    value = when(~tick.between(500, 1500) & (tick % 7 != 0), F.hash(tick) % 100)
    return spark.range(ROW_COUNT).select(
        key.alias("key"), tick.alias("tick"), value.alias("value")
    )


@pytest.mark.parametrize(
    "aggregate, over",
    [("sum", "through"), ("sum", "after"), ("max", "before"), ("min", "after")],
)
def test_running_aggregate_matches_window_partitioned_by_key(history, aggregate, over):
    key_window = (
        Window.partitionBy("key").orderBy("tick").rowsBetween(*WINDOW_FRAMES[over])
    )
    actual_df = Timeline(history, ["key"], ["tick"]).running(
        history, "result", aggregate, col("value"), over
    )
    assert_rows_equal(
        actual_df,
        history.withColumn("result", getattr(F, aggregate)("value").over(key_window)),
    )


@pytest.mark.parametrize("sampled", ["tick < 10", "false"])
def test_unrepresentative_range_boundaries_do_not_change_result(history, sampled):
    timeline = Timeline(history.filter(sampled), ["key"], ["tick"])
    expected_df = history.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("tick"))
    )
    assert_rows_equal(
        timeline.running(history, "total", "sum", col("value"), "through"), expected_df
    )


def test_hot_key_is_distributed_across_partitions(spark, history):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        totals_df = Timeline(history, ["key"], ["tick"]).running(
            history, "total", "sum", col("value"), "through"
        )
        partition_stats_df = totals_df.groupBy(spark_partition_id()).agg(
            count_if(col("key") == "busy"), F.max("total")
        )
        assert max(row[1] for row in partition_stats_df.collect()) < ROW_COUNT / 2 / 2
