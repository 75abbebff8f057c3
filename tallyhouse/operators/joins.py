"""Equi-joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
nothing downstream relies on its partitioning. Most joins here have an aggregate on one side or
downstream, so their hot keys are salted explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.frames import create_literal_df
from tallyhouse.session import fits_broadcast, is_small, get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. Sampling only affects partitioning; every row is joined.
SAMPLE_FRACTION = 0.01
# A key whose count is at or below this threshold is never hot.
MIN_HOT_ROWS = 10
# Salts are hash-partitioned, so several per task spread more evenly than one.
SALTS_PER_TASK = 3

_FILTERING_JOINS = ("left_semi", "left_anti")


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    many_to_many: bool = False,
    keys_like: DataFrame | None = None,
    compressible: bool = False,
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, salting the hot keys of ``left`` to avoid skew.

    If either side is known to be under the session's broadcast threshold, the join is left to Spark and
    stays lazy. Otherwise, one extra pass over the join keys finds those that would overload a task.
    Their rows are salted across several tasks, and the matching rows are replicated to each.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        many_to_many: whether keys repeat on both sides. Each key is then weighted by its output
            row count and salted on the side where it has more rows. Inner joins only.
        keys_like: a cheaper DataFrame with a similar key distribution, used to detect hot keys
            when ``left`` is expensive to compute.
        compressible: whether the rows are mostly repeated names. Spark estimates size from the compressed
            files and would broadcast hundreds of megabytes. A side that looks small is therefore
            measured and broadcast only if it fits. Otherwise, both sides are shuffled.
    """
    if how not in ("inner", "left", *_FILTERING_JOINS) or (
        many_to_many and how != "inner"
    ):
        raise ValueError(f"cannot split the hot keys of this {how} join")
    join_keys = list(on)
    can_broadcast = fits_broadcast if compressible else is_small
    can_broadcast_right = can_broadcast(right)
    if can_broadcast_right or can_broadcast(left):
        if many_to_many and is_small(left) and is_small(right):
            # Small inputs have few partitions, but a many-to-many join can still produce a very large output.
            num_partitions = left.sparkSession.sparkContext.defaultParallelism
            left, right = left.repartition(num_partitions), right.repartition(
                num_partitions
            )
        if not compressible:
            return left.join(right, join_keys, how)
        if how == "inner" and not can_broadcast_right:
            return broadcast(left).join(right, join_keys)
        return left.join(
            right.hint("broadcast" if can_broadcast_right else "merge"), join_keys, how
        )

    if how in _FILTERING_JOINS:
        right = right.select(join_keys).distinct()
    # Hashes depend on the data type, so cast the keys of both sides to the left side's types.
    key_hash = xxhash64(
        *(col(key).try_cast(dtype) for key, dtype in left.select(join_keys).dtypes)
    ).alias("_key_hash")
    hashed_keys = (left if keys_like is None else keys_like).select(
        key_hash, lit(True).alias("_is_left")
    )
    if many_to_many:
        left_hot_keys, right_hot_keys = _find_hot_keys(
            hashed_keys.union(right.select(key_hash, lit(False)))
        )
    else:
        left_hot_keys, right_hot_keys = _find_hot_keys(
            hashed_keys.sample(SAMPLE_FRACTION, seed=0)
        )

    salt_cols = []
    if left_hot_keys:
        left, right = _salt_hot_keys(left, right, key_hash, left_hot_keys, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot_keys:
        right, left = _salt_hot_keys(
            right, left, key_hash, right_hot_keys, "_right_salt"
        )
        salt_cols.append("_right_salt")
    return left.join(
        right.hint("merge") if compressible else right, join_keys + salt_cols, how
    ).drop(*salt_cols)


def filter_by_key_range(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter a large ``df`` to the range of ``key`` in ``other`` before joining them.

    The bounds become literals and are pushed down to the Parquet scan. When keys increase over time,
    as order numbers do, old row groups are neither read nor shuffled.
    """
    if is_small(df):
        return df
    # Collect the bounds as strings to avoid conversion through the driver's local time zone.
    bounds = other.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    lower_bound, upper_bound = (
        lit(bound).cast(other.schema[key].dataType) for bound in bounds
    )
    return df.filter(col(key).between(lower_bound, upper_bound))


def _find_hot_keys(hashed_keys: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Return the hot keys to salt on the left and on the right, each as a mapping of key hash to salt count.

    A hot key has more than one task's share of the work, so there are fewer hot keys than shuffle
    partitions. This bounds the data collected to the driver and broadcast later.
    """
    left_count = count_if("_is_left")
    right_count = count_if(~col("_is_left"))
    input_output_rows = (
        left_count + right_count + left_count.cast("double") * right_count
    )
    key_loads = hashed_keys.groupBy("_key_hash").agg(
        input_output_rows.alias("load"), (left_count >= right_count).alias("is_left")
    )

    load_per_partition = F.sum("load") / get_shuffle_partitions(
        hashed_keys.sparkSession
    )
    tasks = ceil(
        col("load")
        / key_loads.agg(greatest(load_per_partition, lit(MIN_HOT_ROWS))).scalar()
    )
    left_hot_keys, right_hot_keys = {}, {}
    for key_hash, is_left, num_tasks in (
        key_loads.filter(tasks > 1).select("_key_hash", "is_left", tasks).collect()
    ):
        (left_hot_keys if is_left else right_hot_keys)[key_hash] = (
            SALTS_PER_TASK * num_tasks
        )
    return left_hot_keys, right_hot_keys


def _salt_hot_keys(
    skewed: DataFrame,
    replicated: DataFrame,
    key_hash: Column,
    hot_keys: dict[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each hot-key row of ``skewed``, and copy the matching rows of ``replicated`` once per salt.

    The salt is a hash of the row and its input partition ID. Unlike a random salt, it is deterministic
    across task retries, and duplicate rows stay as spread out as they were in the input.
    """
    lookup = broadcast(
        create_literal_df(
            skewed.sparkSession, hot_keys.items(), "_key_hash bigint, _salts int"
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(lookup, "_key_hash", "left")
        return joined.withColumn(salt_col, salt_expr).drop(*lookup.columns)

    hashable_cols = [
        name
        for name, dtype in skewed.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_salt = pmod(F.hash(spark_partition_id(), *hashable_cols), num_salts)
    return add_salt(skewed, row_salt), add_salt(
        replicated, explode(sequence(lit(0), num_salts - 1))
    )
