"""Row-level changes to tables without primary keys: conditional updates, arrival batches and diffs."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when, xxhash64
from pyspark.sql.types import AtomicType

from tallyhouse.frames import require_columns
from tallyhouse.functions.times import timestamp, start_of_previous_day

INSERT = "insert"
DELETE = "delete"


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply a SQL-style ``UPDATE ... SET ... WHERE``, preserving column types.

    Expressions are evaluated against the original row. Rows where the condition is false or null are unchanged.
    """
    require_columns(df, "the updated table", assignments)
    return df.withColumns(
        {
            name: when(
                condition, value.cast(df.select(name).schema[0].dataType)
            ).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def redate_latest_orders(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Move all orders on the latest order date to the day before ``as_of``."""
    latest_date = orders.agg(F.max("o_orderdate")).scalar()
    return update_where(
        orders,
        col("o_orderdate") == latest_date,
        {"o_orderdate": start_of_previous_day(as_of)},
    )


def arrival_batch_index(arrival_col: str, cutoffs: Sequence[datetime]) -> Column:
    """Return the number of ``cutoffs`` at or before a row's arrival time, or 0 if the arrival time is null."""
    cutoff_flags = (
        when(col(arrival_col) >= timestamp(cutoff), 1).otherwise(0)
        for cutoff in cutoffs
    )
    return sum(cutoff_flags, lit(0))


def split_by_arrival(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` into one DataFrame per ``arrival_batch_index``. The range filters are pushed down to the scan."""
    batches = []
    for cutoff in map(timestamp, sorted(cutoffs)):
        batches.append(
            df.filter((col(arrival_col) < cutoff) | col(arrival_col).isNull())
        )
        df = df.filter(col(arrival_col) >= cutoff)
    return [*batches, df]


def diff_replica(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the rows to insert into or delete from ``replica`` to match ``primary``, with counts in ``copies``.

    Tables are compared as multisets of rows with null-safe equality. A single signed count covers
    both sides, so duplicates are aggregated before the shuffle and no join is needed.
    """
    signed_df = primary.withColumn("_sign", lit(1)).unionByName(
        replica.withColumn("_sign", lit(-1))
    )
    count_diff = col("_surplus")
    return (
        signed_df.groupBy(*primary.columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter(count_diff != 0)
        .select(
            *primary.columns,
            when(count_diff > 0, INSERT).otherwise(DELETE).alias("change"),
            F.abs(count_diff).alias("copies"),
        )
    )


def count_changes_by(primary: DataFrame, replica: DataFrame, key: Column) -> DataFrame:
    """Count the missing (``inserted``) and extra (``deleted``) rows in ``replica``, grouped by ``key``.

    If the schemas differ, every row counts as changed.
    """
    # Wrap each row in a struct to avoid column name collisions with ``change`` and ``copies``.
    row_exprs = (
        [struct("*")] * 2
        if primary.dtypes == replica.dtypes
        else [lit("primary"), lit("replica")]
    )
    dfs = (
        df.select(key, row_expr).toDF("group", "row")
        for df, row_expr in zip((primary, replica), row_exprs)
    )
    totals = (
        F.sum(when(col("change") == change, col("copies")).otherwise(0))
        for change in (INSERT, DELETE)
    )
    return (
        diff_replica(*dfs)
        .groupBy("group")
        .agg(*totals)
        .toDF(*primary.select(key).columns, "inserted", "deleted")
    )


def count_changes(primary: DataFrame, replica: DataFrame) -> tuple[int, int]:
    """Return the ``(inserted, deleted)`` counts for the whole table. See ``count_changes_by``."""
    return tuple(
        count_changes_by(primary, replica, lit(0).alias("all")).drop("all").first()
        or (0, 0)
    )


def checksums_match(primary: DataFrame, replica: DataFrame) -> bool:
    """Check table equality without shuffling rows, by comparing row counts and the sums of two row hashes.

    Spark's hash skips nulls, so each column is hashed with a null flag. The flag does not cover nulls inside
    nested values, so tables with nested columns always return False.
    """
    is_flat = all(isinstance(field.dataType, AtomicType) for field in primary.schema)
    if (
        not is_flat
        or primary.dtypes != replica.dtypes
        or primary.count() != replica.count()
    ):
        return False
    col_names = [f"column_{index}" for index in range(len(primary.columns))]
    hash_inputs = [expr for name in col_names for expr in (isnull(name), col(name))]
    checksums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28)"))
        for seed in range(2)
    ]
    return (
        primary.toDF(*col_names).agg(*checksums).first()
        == replica.toDF(*col_names).agg(*checksums).first()
    )
