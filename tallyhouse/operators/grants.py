"""Resolve grant statements to object privileges, before role inheritance is applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    posexplode,
    size,
    split,
    trim,
    upper,
    when,
)

from tallyhouse.frames import create_literal_df
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.objects import (
    marks_sensitive_data,
    masked_columns,
    filter_undeleted,
)
from tallyhouse.sources.parquet import materialize

# Every user has this role implicitly, without a grant.
PUBLIC_ROLE = "PUBLIC"

# Join keys for a grant's target: a single object, or all objects of a type in a schema or database.
_TARGET_JOIN_KEYS = ("object_type", "target_name", "is_direct")


def expand_grants(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Expand each role's own grants into one row per role, privilege and object.

    A DIRECT grant names its object. ALL covers the objects that existed in a schema or database
    at grant time, and FUTURE covers those created later.
    """
    return _resolve_privileges(grants, objects, "ROLE").withColumnRenamed(
        "grantee_name", "role_name"
    )


def orphaned_grants(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the grants whose grantee or target was dropped or never existed, as candidates for cleanup."""
    existing = filter_undeleted(objects).select("object_type", "object_name")
    containers = filter_undeleted(objects, "DATABASE", "SCHEMA").select(
        lit("CONTAINER"), "object_name"
    )
    builtin_roles = create_literal_df(
        grants.sparkSession, [("ROLE", PUBLIC_ROLE)], existing.schema
    )
    known_objects = (
        existing.union(containers)
        .union(builtin_roles)
        .distinct()
        .withColumn("is_missing", lit(False))
    )

    target_type = when(col("grant_scope") == "DIRECT", col("object_type")).otherwise(
        "CONTAINER"
    )
    joined = typed_grants = grants.withColumn("target_type", target_type)
    for side in ("grantee", "target"):
        keys = [f"{side}_type", f"{side}_name"]
        joined = skew_safe_join(
            joined,
            known_objects.toDF(*keys, f"no_{side}"),
            keys,
            "left",
            keys_like=typed_grants,
        )
    flagged = joined.fillna(True, ["no_grantee", "no_target"]).select(
        *grants.columns, "no_grantee", "no_target"
    )
    return flagged.filter(col("no_grantee") | col("no_target")).distinct()


def share_exposure(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the tables on which each share has SELECT, with their personal data exposure.

    ``unmasked_columns`` counts a table's sensitive columns that have no mask. ``is_reachable`` is
    false when the share lacks USAGE on the table's database, so consumers cannot query it yet.
    """
    privileges = materialize(
        _resolve_privileges(
            grants, filter_undeleted(objects, "DATABASE", "TABLE"), "SHARE"
        ),
        "shared",
    )

    def get_granted_objects(
        privilege: str, object_type: str, name_col: str
    ) -> DataFrame:
        matching = privileges.filter(
            (col("privilege") == privilege) & (col("object_type") == object_type)
        )
        return matching.select("grantee_name", "object_name").toDF(
            "share_name", name_col
        )

    sensitive_cols = coalesce(
        F.filter("tags", marks_sensitive_data)["column_name"], array()
    )
    unmasked_cols = array_except(
        array_compact(sensitive_cols), coalesce(masked_columns(), array())
    )
    tables = filter_undeleted(objects, "TABLE").select(
        "object_id",
        col("object_name").alias("table_name"),
        "root_name",
        (size(sensitive_cols) > 0).alias("is_sensitive"),
        size(unmasked_cols).alias("unmasked_columns"),
    )
    select_grants = get_granted_objects("SELECT", "TABLE", "table_name")
    shared_tables = skew_safe_join(
        tables, select_grants, ["table_name"], many_to_many=True, compressible=True
    )
    usage_grants = get_granted_objects("USAGE", "DATABASE", "root_name").withColumn(
        "is_reachable", lit(True)
    )
    return (
        skew_safe_join(
            shared_tables,
            usage_grants,
            ["share_name", "root_name"],
            "left",
            compressible=True,
        )
        .fillna(False, ["is_reachable"])
        .select(
            "share_name",
            "object_id",
            "table_name",
            "is_reachable",
            "is_sensitive",
            "unmasked_columns",
        )
    )


def _resolve_privileges(
    grants: DataFrame, objects: DataFrame, grantee_type: str
) -> DataFrame:
    """Resolve grants to distinct rows of ``grantee_name``, ``privilege``, ``object_type`` and ``object_name``."""
    object_grants = grants.filter(
        (col("grantee_type") == grantee_type) & (col("object_type") != "ROLE")
    )
    covered_by_all = col("first_created_at") <= col("all_granted_at")
    covered_by_future = col("last_created_at") > col("future_granted_at")
    targets = _grant_targets(objects)
    normalized_grants = _normalize_grants(object_grants)
    return (
        skew_safe_join(
            targets,
            normalized_grants,
            _TARGET_JOIN_KEYS,
            many_to_many=True,
            compressible=True,
        )
        .filter(col("is_direct") | covered_by_all | covered_by_future)
        .select("grantee_name", "privilege", "object_type", "object_name")
        .distinct()
    )


def _normalize_grants(grants: DataFrame) -> DataFrame:
    """Deduplicate by grantee, privilege and target, keeping the broadest grants: latest ALL and earliest FUTURE."""
    scope = col("grant_scope")
    granted_at = col("granted_at")
    return (
        grants.withColumn("item", explode(split("privilege_list", ",")))
        .withColumns({"privilege": upper(trim("item")), "is_direct": scope == "DIRECT"})
        .filter(col("privilege") != "")
        .groupBy("grantee_name", "privilege", *_TARGET_JOIN_KEYS)
        .agg(
            F.max(when(scope == "ALL", granted_at)).alias("all_granted_at"),
            F.min(when(scope == "FUTURE", granted_at)).alias("future_granted_at"),
        )
    )


def _grant_targets(objects: DataFrame) -> DataFrame:
    """Explode each object into one row per grant target that covers it: itself, its schema and its database."""
    target_names = array(
        "object_name", "parent_name", nullif(col("root_name"), col("parent_name"))
    )
    return (
        filter_undeleted(objects)
        .groupBy("object_type", "object_name", "parent_name", "root_name")
        .agg(
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .select("*", posexplode(target_names).alias("level", "target_name"))
        .filter(col("target_name").isNotNull())
        .withColumn("is_direct", col("level") == 0)
        .drop("parent_name", "root_name", "level")
    )
