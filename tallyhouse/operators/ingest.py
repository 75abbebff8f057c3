"""Reports on the file load log: volume per table, unloaded files and pipe ingestion cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    to_date,
    when,
)

from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.objects import PIPE, filter_service_usage
from tallyhouse.sources.parquet import materialize_if_large

# Load statuses and ingest method labels, as consumers of the load log expect them.
LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"
PARTIALLY_LOADED = "PARTIALLY_LOADED"
BULK_METHOD = "COPY"
PIPED_METHOD = "SNOWPIPE"

BYTES_PER_UNIT = {"kb": 1024, "mb": 1024**2, "gb": 1024**3, "tb": 1024**4}
TABLE_KEY = ("database_name", "schema_name", "table_name")


def table_key_columns() -> list[Column]:
    """Return the three load log columns that identify a table, aliased to the names in ``TABLE_KEY``."""
    source_cols = ("table_catalog_name", "table_schema_name", "table_name")
    return [
        col(column).alias(name)
        for column, name in zip(source_cols, TABLE_KEY, strict=True)
    ]


def ingest_summary(loads: DataFrame) -> DataFrame:
    """Aggregate row counts, mean file size and volume by day, status, table and ingest method."""
    method = (
        when(col("pipe_name").isNull(), BULK_METHOD)
        .otherwise(PIPED_METHOD)
        .alias("ingest_method")
    )
    return (
        loads.groupBy(
            to_date("last_load_time").alias("load_date"),
            "status",
            *table_key_columns(),
            method,
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("row_parsed").alias("rows_parsed"),
            avg("file_size").alias("avg_file_size_bytes"),
            F.sum("file_size").alias("total_file_size_bytes"),
            *(
                (F.sum("file_size") / size).alias(f"total_file_size_{unit}")
                for unit, size in BYTES_PER_UNIT.items()
            ),
        )
        .orderBy(*TABLE_KEY, "load_date", "status", "ingest_method")
    )


def ingest_volume(loads: DataFrame) -> DataFrame:
    """Aggregate attempts, failures, rows and bytes by day and table. Supports batch and streaming input."""
    return loads.groupBy(
        to_date("last_load_time").alias("load_date"), *table_key_columns()
    ).agg(
        count("*").alias("attempts"),
        count_if(col("status") == LOAD_FAILED).alias("failed_attempts"),
        count("pipe_name").alias("piped_attempts"),
        F.sum("row_count").alias("row_count"),
        F.sum("file_size").alias("total_bytes"),
    )


def unloaded_files(loads: DataFrame) -> DataFrame:
    """Return the failed or partially loaded files that were never fully loaded into their target table.

    ``missing_rows`` is the maximum rows parsed minus the maximum rows loaded across all attempts.
    """
    status = col("status")
    loaded_rows = coalesce(F.max("row_count"), lit(0))
    return (
        loads.filter(status.isin(LOADED, LOAD_FAILED, PARTIALLY_LOADED))
        .groupBy(*table_key_columns(), "file_name")
        .agg(
            bool_or(status == LOADED).alias("is_loaded"),
            count("*").alias("attempts"),
            F.min("last_load_time").alias("first_failed_at"),
            F.max("last_load_time").alias("last_failed_at"),
            (F.max("row_parsed") - loaded_rows).alias("missing_rows"),
        )
        .filter(~col("is_loaded"))
        .drop("is_loaded")
    )


def ingest_credits_per_tb(loads: DataFrame, usage: DataFrame) -> DataFrame:
    """Return each table's pipe credits, in total and per terabyte. A pipe's credits are allocated by bytes loaded."""
    pipe_volumes = (
        loads.filter(col("pipe_name").isNotNull() & (col("file_size") > 0))
        .groupBy("pipe_name", *table_key_columns())
        .agg(count("*").alias("files"), F.sum("file_size").alias("bytes"))
    )
    pipe_volumes = materialize_if_large(pipe_volumes, "pipe-routes")
    pipe_usage = filter_service_usage(usage, PIPE).select(
        col("entity_name").alias("pipe_name"), "credits_used"
    )
    total_credits = coalesce(F.sum("credits_used").cast("double"), lit(0.0))
    pipe_rates = (
        pipe_volumes.unionByName(pipe_usage, allowMissingColumns=True)
        .groupBy("pipe_name")
        .agg((total_credits / F.sum("bytes")).alias("credits_per_byte"))
    )
    return (
        skew_safe_join(pipe_volumes, pipe_rates, ["pipe_name"])
        .groupBy(*TABLE_KEY)
        .agg(
            F.sum("files").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            F.sum(col("bytes") * col("credits_per_byte")).alias("credits"),
        )
        .withColumn(
            "credits_per_tb",
            col("credits") / (col("total_bytes") / BYTES_PER_UNIT["tb"]),
        )
    )
