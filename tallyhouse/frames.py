"""Shared DataFrame utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, lit, raise_error, to_date, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, VarcharType


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, table_name: str, columns: Iterable[str]
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing all missing columns."""
    input_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in input_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table_name} lacks the columns: {', '.join(missing_columns)}"
        )
    return df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` with ``schema`` by column name, casting values and filling missing columns with null.

    Columns that are not in the schema raise an error immediately. Values that cannot be cast or that
    exceed their ``varchar`` length fail at write time.
    """
    input_columns = {name.lower() for name in df.columns}
    extra_columns = input_columns - {name.lower() for name in schema.names}
    if extra_columns:
        raise ValueError(
            f"the table has no columns named: {', '.join(sorted(extra_columns))}"
        )

    def cast_column(field: StructField) -> Column:
        value = col(field.name) if field.name.lower() in input_columns else lit(None)
        if isinstance(field.dataType, VarcharType):
            cast_value = when(
                length(value) <= field.dataType.length, value.cast("string")
            )
        else:
            cast_value = value.try_cast(field.dataType)
        cast_error = raise_error(
            f"a value of {field.name} does not fit {field.dataType.simpleString()}"
        )
        return (
            when(value.isNotNull() & cast_value.isNull(), cast_error)
            .otherwise(cast_value)
            .alias(field.name)
        )

    return df.select(*map(cast_column, schema))


def since(
    df: DataFrame, column: str, lower_bound: Column, inclusive: bool = True
) -> DataFrame:
    """Filter to rows whose timestamp ``column`` is after ``lower_bound``, or equal to it if ``inclusive``.

    If the table has a ``<column>_date`` partition column, it is filtered too, so that partition
    pruning skips older files.
    """
    if f"{column}_date" in df.columns:
        df = df.where(col(f"{column}_date") >= to_date(lower_bound))
    return df.where(
        col(column) >= lower_bound if inclusive else col(column) > lower_bound
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. settings or counts) via Arrow, so reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(
    tables: Mapping[str, DataFrame],
    label_column: str,
    extra_aggs: Callable[[DataFrame], Iterable[Column]] = lambda _: (),
) -> DataFrame:
    """Return one row per table with its name in ``label_column``, its ``row_count`` and any extra aggregates."""
    return union_all(
        df.agg(
            lit(name).alias(label_column),
            count("*").alias("row_count"),
            *extra_aggs(df),
        )
        for name, df in tables.items()
    )
