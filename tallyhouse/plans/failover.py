"""Named queries for replication and disaster recovery."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import count_rows
from tallyhouse.jobs.governance import POLICY_TABLE, GovernedReader, store_policies
from tallyhouse.jobs.provisioning import reset_segment_mapping, snapshot_tables
from tallyhouse.jobs.replication import refresh_replica
from tallyhouse.operators import failover
from tallyhouse.operators.governance import union_by_role
from tallyhouse.plans import AS_OF
from tallyhouse.policies import (
    CUSTOMER_POLICY,
    EMPLOYEE_POLICY,
    EMPLOYEE_TABLE,
    SEGMENT_MAPPING_TABLE,
    parse_employee_records,
)
from tallyhouse.sources.folders import new_scratch_path
from tallyhouse.sources.parquet import read_table, read_tables
from tallyhouse.sources.site import Site


def replication_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects covered by each failover group's rules."""
    return failover.replication_members(read_table(spark, data_dir, "account_objects"))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dependencies that would break on the replica because their target is not replicated."""
    return failover.dangling_references(read_table(spark, data_dir, "account_objects"))


def failover_missing_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the databases to add to each failover group to make it self-contained."""
    return failover.failover_missing_databases(
        read_table(spark, data_dir, "account_objects")
    )


def database_dependency_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of the database dependency graph; each must fail over as a unit."""
    return failover.database_dependency_clusters(
        read_table(spark, data_dir, "account_objects")
    )


def unreplicated_objects_in_use(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return unreplicated objects used in the last month, with query and user counts to show outage impact."""
    queries, objects = read_tables(spark, data_dir, "query_history", "account_objects")
    return failover.unreplicated_objects_in_use(queries, objects, as_of)


def replication_lag(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each failover group's current and worst replication lag in hours, to measure potential data loss."""
    return failover.replication_lag(
        *read_tables(spark, data_dir, "usage_history", "account_objects"), as_of
    )


def recover_governed_tables(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = (
        "SALES_ANALYST",
        "SALES_ADMIN",
        "HR_ADMIN",
        "PRODUCT_MANAGER",
    ),
    output_dir: str | None = None,
) -> DataFrame:
    """Write and replicate the employee and customer tables with their policies, then summarize the replica per role."""
    base_dir = output_dir or new_scratch_path(spark, "recovery")
    primary = Site(spark, f"{base_dir}/primary")
    replica = Site(spark, f"{base_dir}/replica")
    raw_employees, customer = read_tables(spark, data_dir, "employee_stage", "customer")
    policies = {EMPLOYEE_TABLE: EMPLOYEE_POLICY, "customer": CUSTOMER_POLICY}

    store_policies(primary, policies)
    reset_segment_mapping(primary)
    snapshot_tables(
        {EMPLOYEE_TABLE: parse_employee_records(raw_employees), "customer": customer},
        primary,
    )
    refresh_replica(primary, replica, [POLICY_TABLE, SEGMENT_MAPPING_TABLE, *policies])

    reader = GovernedReader(replica)

    def build_salary_aggregates(df: DataFrame) -> list[Column]:
        return [F.sum("salary").alias("salary_total")] if "salary" in df.columns else []

    def summarize_for_role(role: str) -> DataFrame:
        return count_rows(
            {name: reader.read_as(name, role) for name in policies},
            "table_name",
            build_salary_aggregates,
        )

    return union_by_role(roles, summarize_for_role).withColumnRenamed(
        "row_count", "visible_rows"
    )
