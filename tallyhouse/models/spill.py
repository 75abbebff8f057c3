"""Predict which queries will spill to remote storage.

A query spills when a memory-intensive operation, such as a join or sort, exceeds the warehouse's
capacity. The features therefore cover operation type, data volume and warehouse size.
"""

from dataclasses import dataclass
from datetime import datetime
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lit,
    log2,
    upper,
)

from tallyhouse.functions.statements import WRITE_QUERY_TYPES
from tallyhouse.functions.times import timestamp
from tallyhouse.operators.objects import WAREHOUSE_SIZES
from tallyhouse.sources.parquet import materialize

# SQL keywords indicating an operation that buffers its input.
MEMORY_INTENSIVE_OPERATIONS = (
    "JOIN",
    "MERGE",
    "DISTINCT",
    "OVER",
    "GROUP",
    "ORDER",
    "UNION",
)


@dataclass(frozen=True)
class SpillModel:
    """Logistic regression model. With single-class training data, it has no weights and predicts the base rate."""

    intercept: float
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, queries: DataFrame) -> "SpillModel":
        """Train on all queries with a non-null spill label.

        Queries with the same features and label are aggregated into one weighted example. The log is
        scanned once, and the optimizer iterates over a table whose size is largely independent of the log's.
        """
        labeled = queries.filter(_has_remote_spill().isNotNull())
        examples = labeled.groupBy(
            _has_remote_spill().cast("int").alias("label"),
            array(*_feature_columns()).alias("features"),
        ).count()
        examples = materialize(examples, "spill-examples")
        label_counts = dict(examples.groupBy("label").sum("count").collect())
        if len(label_counts) < 2:
            return cls(
                intercept=log(
                    (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)
                )
            )
        estimator = LogisticRegression(
            weightCol="count", maxIter=30, regParam=1e-3, tol=1e-4
        )
        model = estimator.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        return cls(model.intercept, tuple(map(float, model.coefficients.toArray())))

    def probability(self) -> Column:
        """Return the spill probability as a non-null column, usable in batch or streaming queries."""
        log_odds = sum(
            (
                weight * feature
                for weight, feature in zip(self.weights, _feature_columns())
            ),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def predict_remote_spill(queries: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on queries before ``cutoff`` and return predictions and actual labels for the later ones."""
    is_training = col("start_time") < timestamp(cutoff)
    model = SpillModel.fit(queries.filter(is_training))
    holdout = queries.filter(~is_training & _has_remote_spill().isNotNull())
    return holdout.select(
        "query_id",
        _has_remote_spill().alias("spilled"),
        model.probability().alias("spill_probability"),
    )


def _has_remote_spill() -> Column:
    return col("bytes_spilled_to_remote_storage") > 0


def _feature_columns() -> list[Column]:
    """Build low-cardinality double features with nulls as 0. Scan metrics use log2 buckets, like warehouse sizes."""
    size_index = array_position(lit(list(WAREHOUSE_SIZES)), col("warehouse_size"))
    scan_metrics = [
        col(name)
        for name in ("bytes_scanned", "partitions_scanned", "partitions_total")
    ]
    features = [
        size_index,
        size_index > 0,
        *(floor(log2(greatest(metric, lit(1)))) for metric in scan_metrics),
        *(metric > 0 for metric in scan_metrics),
        *map(_contains_keyword, MEMORY_INTENSIVE_OPERATIONS),
        *(col("query_type").startswith(prefix) for prefix in WRITE_QUERY_TYPES),
    ]
    return [coalesce(feature.cast("double"), lit(0.0)) for feature in features]


def _contains_keyword(keyword: str) -> Column:
    """Check the query text for a whole word. The substring check runs first as it is much faster than the regex."""
    text = upper("query_text")
    return text.contains(keyword) & text.rlike(rf"\b{keyword}\b")
