"""User segmentation by workload on each warehouse."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.session import run_concurrently
from tallyhouse.sources.parquet import materialize

FEATURES = ("log_queries", "log_time", "log_bytes")
# A standard deviation below this is rounding error, so the feature is treated as constant.
MIN_SPREAD = 1e-9


def workload_profiles(queries: DataFrame) -> DataFrame:
    """Compute log-scaled query count, execution time and bytes scanned features per user and warehouse."""
    valid_queries = queries.dropna(subset=["user_name", "warehouse_name"])
    valid_queries = valid_queries.filter(
        (col("execution_time") >= 0) & (col("bytes_scanned") >= 0)
    )
    return valid_queries.groupBy("user_name", "warehouse_name").agg(
        log1p(count("*")).alias("log_queries"),
        avg(log1p("execution_time")).alias("log_time"),
        avg(log1p("bytes_scanned")).alias("log_bytes"),
    )


def segment_user_workloads(
    queries: DataFrame, num_segments: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Assign each workload profile a ``segment`` using k-means on the standardized features.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is used.
    Segments are numbered from the lightest workload to the heaviest to keep labels consistent
    across runs.
    """
    profiles = materialize(workload_profiles(queries), "workload-profiles")
    feature_stats = profiles.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    standardized = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
        if stddev and stddev > MIN_SPREAD
    ]
    if not standardized:
        return profiles.withColumn("segment", lit(0))

    training_data = profiles.withColumn(
        "features", array_to_vector(array(*standardized))
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=1e-2) for seed in range(num_restarts)
    ]
    models = run_concurrently(
        queries.sparkSession, lambda estimator: estimator.fit(training_data), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    center_sums = [float(center.sum()) for center in best_model.clusterCenters()]
    cluster_order = sorted(range(len(center_sums)), key=center_sums.__getitem__)
    segment = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    return best_model.transform(training_data).select(
        *profiles.columns, segment.alias("segment")
    )
