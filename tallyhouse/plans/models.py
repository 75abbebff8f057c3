"""Named queries that run models on query and usage history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import subtract_months
from tallyhouse.models import anomalies, clustering, forecast, segments, spill
from tallyhouse.plans import AS_OF
from tallyhouse.sources.parquet import read_table, read_tables


def predict_remote_spill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict the remote spill probability of each query in the last month, training on earlier queries."""
    return spill.predict_remote_spill(
        read_table(spark, data_dir, "query_history"), subtract_months(as_of, 1)
    )


def segment_user_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four workload segments to guide warehouse assignment."""
    return segments.segment_user_workloads(read_table(spark, data_dir, "query_history"))


def forecast_service_credits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backtest the daily credit forecast for each service against the last four weeks of actuals."""
    usage_df = read_table(spark, data_dir, "usage_history")
    return forecast.forecast_service_credits(
        usage_df, as_of.date() - timedelta(days=28), horizon_days=28
    )


def detect_credit_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and level shifts in credit usage for each warehouse, table, view and pipe."""
    return anomalies.detect_credit_anomalies(
        read_table(spark, data_dir, "usage_history")
    )


def recommend_clustering_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend tables to cluster and a clustering key for each, weighed against the clustering cost."""
    queries_df, usage_df, objects_df = read_tables(
        spark, data_dir, "query_history", "usage_history", "account_objects"
    )
    return clustering.recommend_clustering_keys(queries_df, usage_df, objects_df)
