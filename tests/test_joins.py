import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tallyhouse.frames import create_literal_df
from tallyhouse.operators.joins import skew_safe_join, filter_by_key_range
from tallyhouse.session import is_small
from tallyhouse.sources.parquet import write_table
from tests.support import assert_rows_equal, at, get_executed_plan, settings

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the keys are 7, a sixth are null, and the rest are evenly distributed."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 1000)
    return spark.range(ROW_COUNT, numPartitions=16).select(
        key.alias("key"), row_id.alias("left_id")
    )


@pytest.fixture
def lookup(spark):
    """Return a lookup table covering half of the join keys, with two rows per key."""
    return spark.range(1000).select(
        (col("id") % 500).alias("key"), col("id").alias("right_id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcast, skewed, lookup, how):
    salted_df = skew_safe_join(skewed, lookup, ["key"], how)
    assert "_left_salt" in get_executed_plan(salted_df)
    assert_rows_equal(salted_df, skewed.join(lookup, "key", how))


def test_join_with_hot_keys_on_both_sides_emits_each_pair_once(
    spark, no_broadcast, skewed
):
    key = when(col("id") % 2 == 0, 8).otherwise(col("id") % 1000)
    right_df = spark.range(6000, numPartitions=4).select(
        key.alias("key"), col("id").alias("right_id")
    )
    salted_df = skew_safe_join(skewed, right_df, ["key"], many_to_many=True)

    def compute_checksums(df):
        return df.groupBy("key").agg(count("*"), F.sum(F.hash("left_id", "right_id")))

    assert "_right_salt" in get_executed_plan(compute_checksums(salted_df))
    assert_rows_equal(
        compute_checksums(salted_df), compute_checksums(skewed.join(right_df, "key"))
    )


def test_hot_key_is_spread_across_partitions(spark, no_broadcast, skewed, lookup):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        by_partition = (
            skew_safe_join(skewed, lookup, ["key"], "left_semi")
            .filter("key = 7")
            .groupBy(spark_partition_id())
        )
        max_partition_size = max(row["count"] for row in by_partition.count().collect())
    assert max_partition_size < ROW_COUNT / 3 / 4


def test_key_with_few_rows_but_high_fan_out_is_spread_across_partitions(
    spark, no_broadcast
):
    df = spark.range(ROW_COUNT).select(
        greatest(col("id"), lit(299)).alias("key"), col("id")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_safe_join(
            df, df.toDF("key", "other"), ["key"], many_to_many=True
        ).filter("key = 299")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 300 * 300
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_int_and_bigint_join_keys_match(no_broadcast, skewed, lookup):
    int_key_df = lookup.withColumn("key", col("key").cast("int"))
    assert_rows_equal(
        skew_safe_join(skewed, int_key_df, ["key"]), skewed.join(int_key_df, "key")
    )


def test_small_table_is_broadcast_without_salting(skewed, lookup):
    assert is_small(lookup)
    plan = get_executed_plan(skew_safe_join(skewed, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "_left_salt" not in plan


def test_is_small_respects_session_broadcast_threshold(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert not is_small(skewed)


def test_is_small_is_false_after_join_or_explode_fan_out(spark, skewed, lookup):
    joined_df = skewed.join(lookup.withColumn("key", col("key") % 8), "key")
    exploded_df = lookup.withColumn("copy", explode(sequence(lit(0), "right_id")))
    assert is_small(skewed) and not is_small(joined_df) and not is_small(exploded_df)
    assert "_left_salt" in get_executed_plan(
        skew_safe_join(joined_df, exploded_df, ["key"], "left_semi").agg(count("*"))
    )


@pytest.mark.parametrize(
    "how, many_to_many", [("full", False), ("right", False), ("left", True)]
)
def test_rejects_join_types_that_are_unsafe_to_salt(skewed, lookup, how, many_to_many):
    with pytest.raises(ValueError, match="cannot split"):
        skew_safe_join(skewed, lookup, ["key"], how, many_to_many=many_to_many)


def test_key_range_filter_is_pushed_down_to_scan(spark, no_broadcast, folder):
    stored_df = write_table(spark.range(100), folder)
    filtered_df = filter_by_key_range(stored_df, spark.range(40, 43), "id")
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,42)" in get_executed_plan(
        filtered_df
    )
    assert_rows_equal(filtered_df, [(40,), (41,), (42,)])
    assert filter_by_key_range(stored_df, spark.range(0), "id").isEmpty()


def test_key_range_filter_preserves_microseconds_and_dst_gap_timestamps(
    spark, no_broadcast
):
    timestamps = [
        (at("2025-03-09 02:30:00.000001"),),
        (at("2025-03-09 02:30:00.000002"),),
    ]
    df, other_df = (
        create_literal_df(spark, rows, "moment timestamp_ntz")
        for rows in (timestamps, timestamps[:1])
    )
    assert_rows_equal(filter_by_key_range(df, other_df, "moment"), timestamps[:1])
