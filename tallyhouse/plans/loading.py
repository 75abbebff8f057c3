"""Named queries that load files and maintain persisted tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.frames import count_rows
from tallyhouse.functions.times import start_of_previous_day
from tallyhouse.jobs import provisioning
from tallyhouse.jobs.loading import get_employee_table
from tallyhouse.operators import changes, records
from tallyhouse.plans import AS_OF
from tallyhouse.policies import EMPLOYEE_FILE_FORMAT
from tallyhouse.sources.folders import new_scratch_path
from tallyhouse.sources.parquet import read_table, read_tables, write_table
from tallyhouse.sources.site import Site
from tallyhouse.sources.stage import stage_new_files


def load_employee_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage new employee files as gzip CSV, load the valid ones, and return the typed table.

    Failed files are logged and recorded in the table's load history. The load repeats until no
    new files remain, so files staged in the meantime are picked up and no file is loaded twice.
    """
    base_dir = output_dir or new_scratch_path(spark, "employee-load")
    stage_dir = f"{base_dir}/stage"
    stage_new_files(
        read_table(spark, data_dir, "employee_stage"),
        stage_dir,
        f"{base_dir}/staged",
        EMPLOYEE_FILE_FORMAT,
    )
    table = get_employee_table(spark, base_dir)
    while table.load_files(stage_dir):
        continue
    return table.rows().drop("file_name")


def employee_load_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a load history record for each staged employee file with its size, row counts and load status."""
    load_history_df = records.summarize_file_loads(
        read_table(spark, data_dir, "employee_stage"), EMPLOYEE_FILE_FORMAT
    )
    return write_table(
        load_history_df,
        f"{output_dir or new_scratch_path(spark, 'receipts')}/load_history",
    )


def employee_load_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the staged employee lines that fail validation, with the rejection reason."""
    rejected_df = records.rejected_lines(
        read_table(spark, data_dir, "employee_stage"), EMPLOYEE_FILE_FORMAT
    )
    return write_table(
        rejected_df, f"{output_dir or new_scratch_path(spark, 'errors')}/quarantine"
    )


def provision_retail_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Provision the retail tables and the segment mapping at a site, and return row and column counts for each."""
    table_names = list(provisioning.RETAIL_TABLES)
    source_dfs = dict(
        zip(table_names, read_tables(spark, data_dir, *table_names), strict=True)
    )
    site = Site(spark, output_dir or new_scratch_path(spark, "retail"))

    def build_metrics(df: DataFrame) -> list[Column]:
        redated_count = (
            count_if(col("o_orderdate") == start_of_previous_day(as_of))
            if "o_orderdate" in df.columns
            else lit(None)
        )
        return [
            lit(len(df.columns)).alias("column_count"),
            redated_count.cast("bigint").alias("redated_rows"),
        ]

    return count_rows(
        provisioning.provision_retail_tables(source_dfs, site, as_of),
        "table_name",
        build_metrics,
    )


def redate_latest_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the latest order date to yesterday in a persisted copy of the orders table, and return the copy."""
    table = Site(spark, output_dir or new_scratch_path(spark, "retail")).table("orders")
    orders_df = table.create_if_missing(
        read_table(spark, data_dir, "orders", ["o_orderdate"])
    )
    return table.replace(changes.redate_latest_orders(orders_df, as_of))
