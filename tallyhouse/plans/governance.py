"""Named queries for masking policies, row access policies, tags, shares and privileges."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from tallyhouse.frames import count_rows
from tallyhouse.jobs.governance import GovernedReader, publish_share, store_policies
from tallyhouse.jobs.provisioning import reset_segment_mapping, build_segment_mapping
from tallyhouse.operators import access, governance, grants
from tallyhouse.operators.audit import idle_roles
from tallyhouse.plans import AS_OF
from tallyhouse.policies import (
    CUSTOMER_POLICY,
    EMPLOYEE_POLICY,
    EMPLOYEE_TABLE,
    SEGMENT_MAPPING_TABLE,
    SEGMENT_POLICY,
    parse_employee_records,
)
from tallyhouse.sources.folders import new_scratch_path
from tallyhouse.sources.parquet import read_table, read_tables, write_table
from tallyhouse.sources.site import Site


def govern_employee_table(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = ("HR_ADMIN", "DATA_SCIENCE"),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the employee table with its tags and masking policies, and return each role's view of it."""
    site = Site(spark, output_dir or new_scratch_path(spark, "payroll"))
    store_policies(site, {EMPLOYEE_TABLE: EMPLOYEE_POLICY})
    site.table(EMPLOYEE_TABLE).replace(
        parse_employee_records(read_table(spark, data_dir, "employee_stage"))
    )
    reader = GovernedReader(site)
    return governance.union_by_role(
        roles, lambda role: reader.read_as(EMPLOYEE_TABLE, role)
    )


def masked_payroll_summary(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = ("PRODUCT_MANAGER", "HR_ANALYST"),
) -> DataFrame:
    """Return payroll totals by occupation after applying the masking policies for each role."""
    employees = parse_employee_records(read_table(spark, data_dir, "employee_stage"))
    return governance.payroll_summary(
        governance.mask_for_roles(employees, EMPLOYEE_POLICY.masks, roles),
        "reader_role",
    )


def customer_row_policy(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = (
        "SALES_ANALYST",
        "SALES_ADMIN",
        "PRODUCT_MANAGER",
        "DATA_SCIENCE",
    ),
    output_dir: str | None = None,
) -> DataFrame:
    """Reset the stored segment mapping and return the customers visible to each role under the row access policy."""
    mapping = reset_segment_mapping(
        Site(spark, output_dir or new_scratch_path(spark, "retail"))
    )
    customer = read_table(spark, data_dir, "customer")
    return governance.union_by_role(
        roles,
        lambda role: governance.apply_row_policy(
            customer, SEGMENT_POLICY, mapping, role
        ),
    )


def governed_segment_revenue(
    spark: SparkSession, data_dir: str, role: str = "SALES_ADMIN"
) -> DataFrame:
    """Return revenue by nation and market segment for the customers visible to ``role``."""
    customer, orders, nation = read_tables(
        spark, data_dir, "customer", "orders", "nation"
    )
    visible_customers = governance.apply_row_policy(
        customer, SEGMENT_POLICY, build_segment_mapping(spark), role
    )
    return governance.segment_revenue(visible_customers, orders, nation)


def publish_sales_share(
    spark: SparkSession,
    data_dir: str,
    members: Sequence[str] = ("customer", "lineitem", "nation"),
    role: str = "SALES_ANALYST",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the shared retail tables with policies applied for the consumer role, and return per-table counts."""
    tables = dict(zip(members, read_tables(spark, data_dir, *members), strict=True))
    tables[SEGMENT_MAPPING_TABLE] = build_segment_mapping(spark)
    destination = output_dir or new_scratch_path(spark, "share")
    published_tables = publish_share(
        tables, {"customer": CUSTOMER_POLICY}, members, role, destination
    )

    def build_table_metrics(df: DataFrame) -> list[Column]:
        distinct_key_count = count_distinct(df.columns[0])
        return [
            lit(len(df.columns)).alias("column_count"),
            distinct_key_count.alias("distinct_keys"),
        ]

    return count_rows(published_tables, "table_name", build_table_metrics)


def share_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tables exposed externally through shares, and whether they contain unmasked sensitive data."""
    return grants.share_exposure(
        *read_tables(spark, data_dir, "account_grants", "account_objects")
    )


def tag_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tag assignment, flagging whether its value is allowed and its column is masked."""
    return governance.tag_inventory(read_table(spark, data_dir, "account_objects"))


def sensitive_view_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downstream views of each table that contains sensitive data."""
    return governance.sensitive_view_lineage(
        read_table(spark, data_dir, "account_objects")
    )


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of the role hierarchy: each role paired with every role it inherits."""
    return access.role_closure(read_table(spark, data_dir, "account_grants"))


def expand_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand grant statements into one row per role, privilege and object."""
    return grants.expand_grants(
        *read_tables(spark, data_dir, "account_grants", "account_objects")
    )


def effective_privileges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's effective privileges, from both direct and inherited roles, for access review."""
    privileges = access.effective_privileges(
        *read_tables(spark, data_dir, "account_grants", "account_objects")
    )
    return write_table(
        privileges,
        f"{output_dir or new_scratch_path(spark, 'access')}/effective_privileges",
    )


def inactive_users_with_sensitive_access(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return inactive users who still have read access to sensitive data."""
    tables = read_tables(spark, data_dir, "account_objects", "account_grants")
    return access.inactive_users_with_sensitive_access(*tables, as_of)


def unused_role_memberships(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return user role memberships not used in the last month, as candidates for revocation."""
    return access.unused_role_memberships(
        *read_tables(spark, data_dir, "account_grants", "query_history"), as_of
    )


def redundant_role_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return role grants that are individually safe to revoke because the grantee has another path to the role."""
    return access.redundant_role_grants(read_table(spark, data_dir, "account_grants"))


def retire_idle_roles(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the roles not used in the last month and the grants that would result from retiring them."""
    objects, grants_df, queries = read_tables(
        spark, data_dir, "account_objects", "account_grants", "query_history"
    )
    base_dir = output_dir or new_scratch_path(spark, "retirement")
    idle_df = (
        idle_roles(objects, queries, as_of)
        .select("role_name")
        .filter(col("role_name") != grants.PUBLIC_ROLE)
    )
    retired_df = write_table(idle_df.distinct(), f"{base_dir}/retired_roles")
    return write_table(
        access.remove_retired_roles(grants_df, retired_df), f"{base_dir}/cleaned_grants"
    )


def unusable_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table and view privileges that have no effect because the role lacks USAGE on the schema or database."""
    return access.unusable_grants(
        *read_tables(spark, data_dir, "account_grants", "account_objects")
    )


def orphaned_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grants whose grantee or target object no longer exists."""
    return grants.orphaned_grants(
        *read_tables(spark, data_dir, "account_grants", "account_objects")
    )
