"""Filters on the account's object listing and usage log, shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists

# Service types in ``usage_history``.
WAREHOUSE_METERING = "WAREHOUSE_METERING"
WAREHOUSE_LOAD = "WAREHOUSE_LOAD"
AUTO_CLUSTERING = "AUTO_CLUSTERING"
MATERIALIZED_VIEW = "MATERIALIZED_VIEW"
SEARCH_OPTIMIZATION = "SEARCH_OPTIMIZATION"
PIPE = "PIPE"
REPLICATION = "REPLICATION"
BACKGROUND_SERVICES = (
    AUTO_CLUSTERING,
    MATERIALIZED_VIEW,
    SEARCH_OPTIMIZATION,
    PIPE,
    REPLICATION,
)

# Warehouse sizes, smallest first. Each has twice the capacity of the one before.
WAREHOUSE_SIZES = (
    "X-Small",
    "Small",
    "Medium",
    "Large",
    "X-Large",
    *(f"{n}X-Large" for n in range(2, 7)),
)

# Tags used by reports, and the classifications that mark personal data.
COST_CENTER_TAG = "COST_CENTER"
CLASSIFICATION_TAG = "SECURITY_CLASSIFICATION"
SENSITIVE_CLASSES = ("sensitive", "confidential")


def filter_undeleted(objects: DataFrame, *object_types: str) -> DataFrame:
    """Return the objects that have not been dropped, optionally limited to ``object_types``."""
    objects = objects.filter(col("deleted_on").isNull())
    return (
        objects.filter(col("object_type").isin(*object_types))
        if object_types
        else objects
    )


def marks_sensitive_data(tag: Column) -> Column:
    """Return whether an entry of ``tags`` classifies its table or column as personal data."""
    return (tag["tag_name"] == CLASSIFICATION_TAG) & tag["tag_value"].isin(
        *SENSITIVE_CLASSES
    )


def masked_columns() -> Column:
    """Return the names of an object's columns that have a masking policy."""
    return F.filter("masks", lambda mask: mask["policy_name"].isNotNull())[
        "column_name"
    ]


def sensitive_tables(objects: DataFrame) -> DataFrame:
    """Return the undeleted tables classified as personal data at the table or column level."""
    return filter_undeleted(objects, "TABLE").filter(
        exists("tags", marks_sensitive_data)
    )


def filter_service_usage(usage: DataFrame, *service_types: str) -> DataFrame:
    """Return the usage rows for the given service types."""
    return usage.filter(col("service_type").isin(*service_types))


def filter_billable_usage(usage: DataFrame) -> DataFrame:
    """Return the billable usage rows: everything except warehouse load samples."""
    return usage.filter(col("service_type") != WAREHOUSE_LOAD)
