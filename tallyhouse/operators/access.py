"""Access reviews of role memberships and privileges."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    lit,
    stack,
    struct,
    when,
)

from tallyhouse.frames import union_all
from tallyhouse.functions.times import month_ago
from tallyhouse.operators import graph
from tallyhouse.operators.grants import PUBLIC_ROLE, expand_grants
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.objects import sensitive_tables, filter_undeleted
from tallyhouse.session import side_by_side
from tallyhouse.sources.parquet import materialize

_CONTAINER_COLUMNS = ("container_type", "container_name")


def role_grants(grants: DataFrame, *grantee_types: str) -> DataFrame:
    """Filter to grants of a role (``target_name``) to the given grantee types."""
    return grants.filter(
        col("grantee_type").isin(*grantee_types) & (col("object_type") == "ROLE")
    )


def role_closure(grants: DataFrame) -> DataFrame:
    """Compute the transitive closure of role inheritance, with the shortest path length as ``depth``."""
    return graph.shortest_paths(_role_inheritance_edges(grants)).toDF(
        "role_name", "inherited_role", "depth"
    )


def held_roles(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Return (``user_name``, ``role_name``) pairs for each user's direct, inherited and public roles."""
    user_names = users.select(col("object_name").alias("origin"))
    user_grants = (
        role_grants(grants, "USER")
        .select("grantee_name", "target_name")
        .toDF("origin", "node")
    )
    public_grants = user_names.withColumn("node", lit(PUBLIC_ROLE))
    seeds = skew_safe_join(
        user_grants, user_names, ["origin"], "left_semi", compressible=True
    ).union(public_grants)
    return (
        graph.reachable(seeds, _role_inheritance_edges(grants))
        .select("origin", "node")
        .toDF("user_name", "role_name")
    )


def effective_privileges(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each non-deleted user's distinct object privileges across all of their roles."""
    return _resolve_user_privileges(
        filter_undeleted(objects, "USER"), grants, expand_grants(grants, objects)
    ).distinct()


def inactive_users_with_sensitive_access(
    objects: DataFrame, grants: DataFrame, as_of: datetime
) -> DataFrame:
    """Find users with no login in the last month who can read sensitive tables, and count the granting roles."""
    last_login = col("last_success_login")
    inactive_users = filter_undeleted(objects, "USER").filter(
        last_login.isNull() | (last_login < month_ago(as_of))
    )
    select_grants = expand_grants(grants, sensitive_tables(objects)).filter(
        col("privilege") == "SELECT"
    )
    user_access = _resolve_user_privileges(
        inactive_users,
        grants,
        select_grants.select("role_name", col("object_name").alias("table_name")),
    )
    return user_access.groupBy("user_name", "table_name").agg(
        count("*").alias("granting_roles")
    )


def unused_role_memberships(
    grants: DataFrame, queries: DataFrame, as_of: datetime
) -> DataFrame:
    """Find role memberships where the user has run no queries under that role in the last month."""
    memberships = role_grants(grants, "USER").groupBy(
        col("grantee_name").alias("user_name"), col("target_name").alias("role_name")
    )
    last_usage = queries.groupBy("user_name", "role_name").agg(
        F.max("start_time").alias("last_used_at")
    )
    return (
        memberships.agg(F.min("granted_at").alias("first_granted_at"))
        .join(last_usage, ["user_name", "role_name"], "left")
        .filter(
            col("last_used_at").isNull() | (col("last_used_at") <= month_ago(as_of))
        )
    )


def unusable_grants(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Find table and view grants that a role cannot use because it lacks USAGE on the parent database or schema.

    Returns one row per role, object and blocking container. USAGE may be granted directly,
    inherited or held through the public role.
    """
    privileges = materialize(expand_grants(grants, objects), "role-privileges")
    object_grants = privileges.filter(col("object_type").isin("TABLE", "VIEW")).drop(
        "privilege"
    )
    ancestors = stack(
        lit(2), lit("DATABASE"), "root_name", lit("SCHEMA"), "parent_name"
    )
    containers = filter_undeleted(objects, "TABLE", "VIEW").select(
        "object_type", "object_name", ancestors.alias(*_CONTAINER_COLUMNS)
    )
    required_usage = skew_safe_join(
        object_grants,
        containers.dropna().distinct(),
        ["object_type", "object_name"],
        compressible=True,
    )

    seeds = object_grants.select(
        "role_name", explode(array("role_name", lit(PUBLIC_ROLE)))
    ).toDF("origin", "node")
    effective_roles = materialize(
        graph.reachable(seeds, _role_inheritance_edges(grants)), "held-roles"
    )
    usage_grants = (
        privileges.filter(col("privilege") == "USAGE")
        .drop("privilege")
        .toDF("node", *_CONTAINER_COLUMNS)
    )
    effective_usage = skew_safe_join(
        effective_roles, usage_grants, ["node"], many_to_many=True, compressible=True
    )
    effective_usage = effective_usage.withColumnRenamed("origin", "role_name")

    missing_usage = skew_safe_join(
        required_usage, effective_usage, ["role_name", *_CONTAINER_COLUMNS], "left_anti"
    )
    return missing_usage.select(*object_grants.columns, *_CONTAINER_COLUMNS).distinct()


def redundant_role_grants(grants: DataFrame) -> DataFrame:
    """Find role grants where the grantee also holds the role through an alternate path of ``other_depth`` grants.

    Each grant is evaluated with all others in place, so two mutually redundant grants cannot both be revoked.
    An alternate path starts from another of the grantee's roles and never cycles back through the grantee.
    """
    grantee_keys = ["grantee_type", "grantee_name"]
    is_user = col("grantee_type") == "USER"
    direct_grants = role_grants(grants, "USER", "ROLE").groupBy(
        *grantee_keys, col("target_name").alias("role_name")
    )
    direct_grants = materialize(
        direct_grants.agg(count("*").alias("statements")), "role-grants"
    )
    multi_role_grantees = (
        direct_grants.groupBy(grantee_keys).count().filter(col("count") > 1)
    )
    first_hops = skew_safe_join(
        direct_grants, multi_role_grantees, grantee_keys, "left_semi"
    ).select(*grantee_keys, col("role_name").alias("first"))
    # A null first hop represents the public role, which requires no grant.
    first_hops = union_all(
        [first_hops, direct_grants.filter(is_user).select(grantee_keys)]
    )
    seeds = first_hops.select(
        struct("*").alias("origin"), coalesce("first", lit(PUBLIC_ROLE)).alias("node")
    )
    grantee_role = when(
        col("origin.grantee_type") == "ROLE", col("origin.grantee_name")
    )
    reachable_roles = graph.reachable(
        seeds, _role_inheritance_edges(grants), barrier=grantee_role
    ).select("origin.*", "node", "depth")

    depth = col("depth") + col("first").isNotNull().cast("int")
    alternate_paths = reachable_roles.filter(~col("first").eqNullSafe(col("node")))
    alternate_paths = alternate_paths.select(
        *grantee_keys, col("node").alias("role_name"), depth.alias("depth")
    )
    candidates = direct_grants.withColumn(
        "depth", when(~is_user & (col("grantee_name") == col("role_name")), 0)
    )
    grouped = union_all([candidates, alternate_paths]).groupBy(
        *grantee_keys, "role_name"
    )
    return grouped.agg(
        F.max("statements").alias("statements"), F.min("depth").alias("other_depth")
    ).dropna()


def remove_retired_roles(grants: DataFrame, retired_roles: DataFrame) -> DataFrame:
    """Remove ``retired_roles`` and return the resulting distinct grants, tagged with their ``origin``.

    A retired role's grants are reassigned to grantees that held it directly or only through other retired roles.
    Roles receive all of its grants and users only its remaining roles, so no remaining role loses a privilege.
    Reassigned rows are tagged ``taken_over``, unless an identical row already existed and is tagged ``kept``.
    """
    is_role_grant = col("object_type") == "ROLE"
    is_role_grantee = col("grantee_type") == "ROLE"
    flagged = grants
    for join_keys, flag in (
        (["object_type", "target_name"], "gives"),
        (["grantee_type", "grantee_name"], "is_held_by"),
    ):
        retired_lookup = (
            retired_roles.select(lit("ROLE"), "role_name", lit(True))
            .distinct()
            .toDF(*join_keys, flag)
        )
        flagged = skew_safe_join(
            flagged, retired_lookup, join_keys, "left", keys_like=grants
        ).fillna({flag: False})
    flagged = materialize(flagged, "flagged-grants")
    is_target_retired = col("gives")
    is_grantee_retired = col("is_held_by")

    retired_memberships = flagged.filter(
        is_target_retired
        & ~is_grantee_retired
        & col("grantee_type").isin("USER", "ROLE")
    )
    inherited = graph.reachable(
        retired_memberships.select(
            struct("grantee_type", "grantee_name").alias("origin"),
            col("target_name").alias("node"),
        ),
        _role_inheritance_edges(flagged.filter(is_target_retired & is_grantee_retired)),
    )
    inherited = materialize(inherited.select("origin.*", "node"), "heirs")
    grants_to_reassign = flagged.filter(
        is_grantee_retired & ~is_target_retired
    ).withColumnRenamed("grantee_name", "node")
    reassigned = skew_safe_join(
        inherited, grants_to_reassign.drop("grantee_type"), ["node"], many_to_many=True
    ).drop("node")
    is_self_grant = is_role_grant & (col("target_name") == col("grantee_name"))
    reassigned = reassigned.filter(
        when(is_role_grantee, ~is_self_grant).otherwise(is_role_grant)
    )

    result = (
        flagged.filter(~is_target_retired & ~is_grantee_retired)
        .unionByName(reassigned)
        .groupBy(grants.columns)
    )
    return result.agg(
        when(bool_and(is_grantee_retired), "taken_over")
        .otherwise("kept")
        .alias("origin")
    )


def _role_inheritance_edges(grants: DataFrame) -> DataFrame:
    return role_grants(grants, "ROLE").select(
        col("grantee_name").alias("src"), col("target_name").alias("dst")
    )


def _resolve_user_privileges(
    users: DataFrame, grants: DataFrame, privileges: DataFrame
) -> DataFrame:
    """Join ``privileges`` to the users who hold each role, replacing ``role_name`` with ``user_name``."""
    user_roles, role_privileges = side_by_side(
        users.sparkSession,
        lambda: materialize(held_roles(users, grants), "held-roles"),
        lambda: materialize(privileges, "role-privileges"),
    )
    return skew_safe_join(
        user_roles, role_privileges, ["role_name"], many_to_many=True, compressible=True
    ).drop("role_name")
