"""Column masking, row access policies and tags.

Policies are transformations, not a security boundary: anyone who can read a table's files can
bypass them. Give readers the governed DataFrame or a published share instead.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
)

from tallyhouse.frames import require_columns, union_all
from tallyhouse.functions.masks import EXEMPT_ROLES, MASKS, is_role_in
from tallyhouse.operators import graph
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.objects import (
    masked_columns,
    sensitive_tables,
    filter_undeleted,
)


@dataclass(frozen=True)
class Tag:
    """A label on a column, or on the whole table when ``column_name`` is None."""

    column_name: str | None
    tag_name: str
    tag_value: str


@dataclass(frozen=True)
class ColumnMask:
    """Binds one of ``functions.masks.MASKS`` to a column."""

    column_name: str
    mask: str
    exempt_roles: Sequence[str] = EXEMPT_ROLES

    def __post_init__(self):
        if self.mask not in MASKS:
            raise ValueError(
                f"unknown mask {self.mask!r}; choose one of {', '.join(MASKS)}"
            )


@dataclass(frozen=True)
class RowPolicy:
    """Restricts a role to rows whose ``column_name`` value a mapping table allows. Exempt roles see all rows."""

    column_name: str
    mapping_table: str
    role_column: str
    value_column: str
    exempt_roles: Sequence[str] = ()


@dataclass(frozen=True)
class TablePolicy:
    """The tags, column masks and row access policy of one table."""

    tags: Sequence[Tag] = ()
    masks: Sequence[ColumnMask] = ()
    row_policy: RowPolicy | None = None


def apply_masks(
    df: DataFrame, masks: Iterable[ColumnMask], role: str | None
) -> DataFrame:
    """Apply column masks for ``role``. Downstream filters and joins see only the masked values."""
    masks = list(masks)
    require_columns(df, "the masked table", (spec.column_name for spec in masks))
    return df.withColumns(
        {
            spec.column_name: MASKS[spec.mask](
                col(spec.column_name), role, spec.exempt_roles
            )
            for spec in masks
        }
    )


def mask_for_roles(
    df: DataFrame, masks: Iterable[ColumnMask], roles: Iterable[str]
) -> DataFrame:
    """Apply column masks for several roles in one pass, identifying each by a leading ``reader_role`` column."""
    masks = {spec.column_name: spec for spec in masks}
    require_columns(df, "the masked table", masks)

    def build_masked_struct(role: str) -> Column:
        masked = (
            MASKS[spec.mask](col(name), role, spec.exempt_roles).alias(name)
            for name, spec in masks.items()
        )
        return struct(lit(role).alias("reader_role"), *masked)

    exploded = df.select(
        *df.drop(*masks).columns, inline(array(*map(build_masked_struct, roles)))
    )
    return exploded.select("reader_role", *df.columns)


def apply_row_policy(
    df: DataFrame, policy: RowPolicy, mapping: DataFrame, role: str | None
) -> DataFrame:
    """Return the rows visible to ``role``. An unmapped or missing role gets no rows."""
    if is_role_in(role, policy.exempt_roles):
        return df
    role_mapping = mapping.filter(col(policy.role_column) == lit(role and role.upper()))
    allowed_values = role_mapping.select(
        col(policy.value_column).alias(policy.column_name)
    )
    return skew_safe_join(df, allowed_values, [policy.column_name], "left_semi").select(
        *df.columns
    )


def apply_policy(
    df: DataFrame,
    policy: TablePolicy,
    role: str | None,
    load_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Apply a table policy for ``role``: filter rows on their unmasked values, then mask columns.

    ``load_table`` returns a mapping table by name.
    """
    if policy.row_policy:
        df = apply_row_policy(
            df, policy.row_policy, load_table(policy.row_policy.mapping_table), role
        )
    return apply_masks(df, policy.masks, role)


def union_by_role(
    roles: Iterable[str], read_as_role: Callable[[str], DataFrame]
) -> DataFrame:
    """Union the rows visible to each role, identifying the role by a leading ``reader_role`` column."""
    return union_all(
        read_as_role(role).select(lit(role).alias("reader_role"), "*") for role in roles
    )


def payroll_summary(employees: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate headcount, salaries and distinct identifier counts by ``group_cols`` and occupation."""
    return employees.groupBy(*group_cols, "occupation").agg(
        count("*").alias("employees"),
        count("salary").alias("salary_count"),
        F.sum("salary").alias("total_salary"),
        count_distinct("ssn").alias("distinct_ssns"),
        count_distinct("email").alias("distinct_emails"),
    )


def segment_revenue(
    customer: DataFrame, orders: DataFrame, nation: DataFrame
) -> DataFrame:
    """Aggregate order revenue by nation and market segment for the given customers.

    Orders are pre-aggregated per customer, so high-volume customers do not skew the join.
    """
    customer_totals = orders.groupBy(col("o_custkey").alias("c_custkey")).agg(
        count("*").alias("order_count"), F.sum("o_totalprice").alias("revenue")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("order_count", "revenue")]
    return (
        customer.join(customer_totals, "c_custkey")
        .groupBy(col("c_nationkey").alias("n_nationkey"), "c_mktsegment")
        .agg(count("*").alias("customers"), *sum_exprs)
        .join(nation, "n_nationkey")
        .groupBy("n_name", "c_mktsegment")
        .agg(F.sum("customers").alias("customers"), *sum_exprs)
    )


def tag_inventory(objects: DataFrame) -> DataFrame:
    """List every tag assignment, flagging whether the tag allows its value and whether the column is masked."""
    join_keys = ["tag_name", "tag_value"]
    allowed = (
        filter_undeleted(objects, "TAG")
        .select("object_name", explode("allowed_values"))
        .toDF(*join_keys)
        .distinct()
    )
    assignments = (
        filter_undeleted(objects)
        .withColumn("masked_columns", masked_columns())
        .select(
            "object_id", "object_name", "masked_columns", inline(array_distinct("tags"))
        )
        .filter(col("tag_name").isNotNull())
        .withColumn("is_masked", array_contains("masked_columns", col("column_name")))
    )
    return (
        skew_safe_join(
            assignments, allowed.withColumn("is_allowed", lit(True)), join_keys, "left"
        )
        .select(
            "object_id",
            "object_name",
            "column_name",
            *join_keys,
            "is_allowed",
            "is_masked",
        )
        .fillna(False, ["is_allowed", "is_masked"])
    )


def sensitive_view_lineage(objects: DataFrame) -> DataFrame:
    """Return the views that read each sensitive table, directly (depth 1) or through other views.

    The traversal starts at the sensitive tables and follows their lineage downstream.
    """
    view_edges = filter_undeleted(objects, "VIEW").select(
        explode("depends_on").alias("src"), col("object_name").alias("dst")
    )
    tables = sensitive_tables(objects).select(col("object_name").alias("src"))
    direct_views = skew_safe_join(view_edges, tables, ["src"], "left_semi").toDF(
        "origin", "node"
    )
    return graph.reachable(direct_views, view_edges).select(
        col("node").alias("view_name"),
        col("origin").alias("table_name"),
        (col("depth") + 1).alias("depth"),
    )
