"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from functools import cache
from importlib import import_module
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import from_arrow_schema

# Disable automatic broadcast joins to simulate tables that are too large to broadcast.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class Stopped(Exception):
    """Raised by a test to simulate a crash in the middle of a job."""


def data_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@cache
def arrow_schema(table_name: str) -> pa.Schema:
    return pq.read_schema(f"{data_dir('sf0.001')}/{table_name}.parquet")


def make_table(
    spark: SparkSession, table_name: str, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of a sample table. Columns that a record omits are null."""
    records = list(records)
    schema = pa.schema(
        [field.with_nullable(True) for field in arrow_schema(table_name)]
    )
    assert all(record.keys() <= set(schema.names) for record in records)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema), from_arrow_schema(schema, True)
    )


def make_table_from_tuples(
    spark: SparkSession, table_name: str, columns: str, *rows: Sequence, **defaults
) -> DataFrame:
    """Call ``make_table`` with tuples for the space-separated ``columns``, applying ``defaults`` to every row."""
    return make_table(
        spark,
        table_name,
        (defaults | dict(zip(columns.split(), row, strict=True)) for row in rows),
    )


@contextmanager
def stopping_after(owner, method: str) -> Iterator[None]:
    """Simulate a crash right after the first call to a method or module function, and assert that the block raises."""
    original = getattr(owner, method)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise Stopped("stopped by the test")

    with patch.object(owner, method, call_then_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def inject_failure(df: DataFrame, column: str, value) -> DataFrame:
    """Return a copy of ``df`` that fails the job when it evaluates a row where ``column`` equals ``value``."""
    return df.withColumn(
        column,
        when(col(column) == value, raise_error("stopped")).otherwise(col(column)),
    )


def list_data_files(folder: str) -> set[Path]:
    """Return the Spark part files under ``folder``. Each write generates new file names."""
    return set(Path(folder).rglob("part-*"))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Execute ``df`` and sum a metric, such as ``shuffleRecordsWritten`` or ``dataSize``, across all shuffles."""

    def sum_subtree(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_subtree(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value() if plan.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(plan.children().apply(index))
            for index in range(plan.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Sequence[tuple], ordered: bool = False
) -> None:
    """Assert that both sides have the same rows, including duplicates. Floats are compared with a tolerance."""
    actual_rows = collect_tuples(actual)
    expected_rows = (
        collect_tuples(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def get_reference_sql(query) -> str:
    """Return a named query's reference SQL from its sibling ``_sql`` module."""
    return getattr(import_module(f"{query.__module__}_sql"), query.__name__.upper())


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL with a view for each table in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> int:
    """Assert that columns, types and rows match the SQL result, including row order if the SQL ends with ORDER BY.

    Returns the number of rows.
    """
    expected = run_sql(sql, folder)
    expected_dtypes = [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema, True)
    ]
    assert actual.dtypes == expected_dtypes, (actual.dtypes, expected_dtypes)
    assert_rows_equal(
        actual,
        collect_tuples(expected),
        ordered=sql.strip().splitlines()[-1].startswith("ORDER BY"),
    )
    return expected.num_rows


def _sort_key(row: tuple) -> list:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | Decimal)
    ]
    return [
        exact_values,
        [float(value) for value in row if isinstance(value, float | Decimal)],
    ]


def _same(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
