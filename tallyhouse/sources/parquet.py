"""Parquet table I/O: validated reads, idempotent writes and materialization of intermediate results."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import require_columns
from tallyhouse.session import is_small, run_concurrently
from tallyhouse.sources import folders


def scan_table(
    spark: SparkSession, source: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet path (any name with a slash) or a catalog table or view, and check for required columns."""
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    return require_columns(df, source, required_columns)


def read_table(
    spark: SparkSession, data_dir: str, name: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``."""
    return scan_table(spark, f"{data_dir}/{name}.parquet", required_columns)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, listing their files concurrently."""
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return folders.exists(spark, f"{path}/_SUCCESS")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. The schema is preserved even if the table is empty."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_once(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` only if the table at ``path`` is missing or incomplete, and return the stored table."""
    spark = rows.sparkSession
    return (
        spark.read.parquet(path)
        if is_complete(spark, path)
        else write_table(rows, path)
    )


def append_once(rows: DataFrame, path: str, delivery: str) -> None:
    """Atomically append ``rows`` to ``path`` as the subdirectory ``delivery``, unless it already exists."""
    spark = rows.sparkSession
    target_path = folders.safe_join_path(path, delivery)
    temp_path = f"{path}/_{delivery}"
    if not folders.exists(spark, target_path):
        rows.write.parquet(temp_path, mode="overwrite")
        folders.atomic_rename(spark, temp_path, target_path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Concurrently overwrite ``<folder>/<name>`` for each table, and return the stored tables by name."""
    stored_dfs = run_concurrently(
        spark,
        lambda name: write_table(tables[name], folders.safe_join_path(folder, name)),
        tables,
    )
    return dict(zip(tables, stored_dfs, strict=True))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back.

    This truncates the lineage, survives executor loss, and gives the planner accurate
    size statistics.
    """
    return write_table(rows, folders.new_scratch_path(rows.sparkSession, label))


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` unless they are known to be small and therefore cheap to recompute."""
    return rows if is_small(rows) else materialize(rows, label)
