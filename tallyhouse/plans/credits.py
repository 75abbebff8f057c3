"""Named queries for credit usage and cost attribution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import credits, ingest
from tallyhouse.operators.objects import (
    AUTO_CLUSTERING,
    MATERIALIZED_VIEW,
    PIPE,
    REPLICATION,
    SEARCH_OPTIMIZATION,
)
from tallyhouse.plans import AS_OF
from tallyhouse.sources.parquet import read_table, read_tables


def weekly_service_credits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return average daily credits by week over the last year for all five background services."""
    return credits.weekly_service_credits(
        read_table(spark, data_dir, "usage_history"), as_of
    )


def weekly_clustering_credits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return average daily credits by week over the last year for automatic clustering."""
    return _weekly_credits(spark, data_dir, as_of, AUTO_CLUSTERING)


def weekly_view_refresh_credits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return average daily credits by week over the last year for materialized view refreshes."""
    return _weekly_credits(spark, data_dir, as_of, MATERIALIZED_VIEW)


def weekly_search_credits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return average daily credits by week over the last year for search optimization."""
    return _weekly_credits(spark, data_dir, as_of, SEARCH_OPTIMIZATION)


def weekly_pipe_credits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return average daily credits by week over the last year for pipe ingestion."""
    return _weekly_credits(spark, data_dir, as_of, PIPE)


def weekly_replication_credits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return average daily credits by week over the last year for replication."""
    return _weekly_credits(spark, data_dir, as_of, REPLICATION)


def rolling_service_credits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ratio of each service's daily credits to its average over the previous seven days."""
    return credits.rolling_service_credits(
        read_table(spark, data_dir, "usage_history"), as_of
    )


def credits_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each warehouse's credits to the roles that used it and to idle hours."""
    return credits.credits_by_role(
        *read_tables(spark, data_dir, "usage_history", "query_history")
    )


def credits_by_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly credit usage by cost center and service."""
    return credits.credits_by_cost_center(
        *read_tables(spark, data_dir, "usage_history", "account_objects")
    )


def ingest_credits_per_tb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's credits per terabyte ingested through pipes."""
    return ingest.ingest_credits_per_tb(
        *read_tables(spark, data_dir, "copy_history", "usage_history")
    )


def _weekly_credits(
    spark: SparkSession, data_dir: str, as_of: datetime, service: str
) -> DataFrame:
    usage = read_table(spark, data_dir, "usage_history")
    return credits.weekly_service_credits(usage, as_of, [service]).drop("service_type")
