"""Failover group membership, and the dependencies that would break on the secondary site.

Dropped objects are ignored throughout.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    inline,
    lag,
    lit,
    regexp_extract_all,
    struct,
    transform,
    upper,
    when,
)

from tallyhouse.frames import since
from tallyhouse.functions.times import epoch_hour, month_ago, timestamp
from tallyhouse.operators import graph
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.objects import (
    REPLICATION,
    filter_service_usage,
    filter_undeleted,
)
from tallyhouse.sources.parquet import materialize

# Expected refresh interval of a failover group.
REPLICATION_SCHEDULE = timedelta(minutes=180)

# Columns that determine whether a grant belongs to a failover group.
GRANT_KEY_COLUMNS = ("grantee_type", "grantee_name", "target_name")


def replication_members(objects: DataFrame) -> DataFrame:
    """Return the member objects of each failover group.

    A rule matches one named object or all objects of a type. Matching a database also includes its contents.
    """
    return (
        _resolve_members(objects)
        .select("group_name", "object_type", "object_name")
        .distinct()
    )


def dangling_references(objects: DataFrame) -> DataFrame:
    """Return each member's direct dependencies outside its group, flagging whether the target exists."""
    members = materialize(
        _resolve_members(objects).select("group_name", "object_name", "depends_on"),
        "members",
    )
    references = members.select(
        "group_name", "object_name", explode("depends_on").alias("referenced_name")
    )
    references = references.filter(col("referenced_name").isNotNull())
    member_names = members.select(
        "group_name", col("object_name").alias("referenced_name")
    )
    existing_names = (
        filter_undeleted(objects)
        .select(col("object_name").alias("referenced_name"))
        .distinct()
    )

    dangling = skew_safe_join(
        references, member_names, ["group_name", "referenced_name"], "left_anti"
    )
    flagged = skew_safe_join(
        dangling,
        existing_names.withColumn("found", lit(True)),
        ["referenced_name"],
        "left",
        keys_like=references,
    )
    return flagged.select(
        *references.columns, col("found").isNotNull().alias("target_exists")
    ).distinct()


def group_members(objects: DataFrame, groups: DataFrame) -> DataFrame:
    """Filter ``objects`` to the members of any of ``groups``, keeping all columns."""
    return objects.join(
        _resolve_members(objects, groups).select("object_id"), "object_id", "left_semi"
    ).select(objects.columns)


def filter_grants_by_members(grants: DataFrame, members: DataFrame) -> DataFrame:
    """Return the grants whose grantee (by type and name) and target (by name) are both in ``members``."""
    grantees = members.select("object_type", "object_name").toDF(*GRANT_KEY_COLUMNS[:2])
    member_grants = skew_safe_join(grants, grantees, GRANT_KEY_COLUMNS[:2], "left_semi")
    targets = members.select(col("object_name").alias("target_name"))
    return skew_safe_join(
        member_grants, targets, ["target_name"], "left_semi", keys_like=grants
    ).select(grants.columns)


def external_references(members: DataFrame) -> DataFrame:
    """Return one row per member ``object_id`` and distinct dependency name that is not in ``members``."""
    dependency = explode(array_distinct(array_compact("depends_on")))
    references = members.select("object_id", dependency.alias("object_name"))
    return skew_safe_join(
        references, members.select("object_name"), ["object_name"], "left_anti"
    )


def unreplicated_objects_in_use(
    queries: DataFrame, objects: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the unreplicated objects used by queries in the past month, with affected query and user counts.

    A query uses its user, role and warehouse, every table and view matching a token in its text, and their
    transitive dependencies. The dependency graph is traversed once, in reverse from the unreplicated objects, so
    the query log is joined only to the result.
    """
    active = filter_undeleted(objects)
    key_type = when(col("object_type") == "VIEW", "TABLE").otherwise(col("object_type"))
    # Queries reference an object by type and name, whereas a dependency matches every object with that name.
    node_keys = array(
        _object_key(key_type, "object_name"), _object_key(lit(""), "object_name")
    )
    unreplicated = active.join(
        _resolve_members(objects).select("object_id"), "object_id", "left_anti"
    )
    dependents = active.select(
        explode("depends_on").alias("needed"), node_keys.alias("handles")
    )
    downstream = graph.reachable(
        unreplicated.select(
            col("object_id").alias("origin"), explode(node_keys).alias("node")
        ),
        dependents.select(
            _object_key(lit(""), "needed").alias("src"), explode("handles").alias("dst")
        ),
    )
    downstream = materialize(
        downstream.filter(~col("node").startswith(":")).drop("depth"), "needed-objects"
    )

    tokens = regexp_extract_all(
        coalesce("query_text", lit("")), lit("[A-Za-z0-9_.]+"), 0
    )
    session_keys = array(
        *(
            _object_key(lit(name.upper()), f"{name}_name")
            for name in ("user", "role", "warehouse")
        )
    )
    query_keys = array_union(
        session_keys,
        transform(tokens, lambda token: _object_key(lit("TABLE"), upper(token))),
    )
    recent_queries = since(queries, "start_time", month_ago(as_of))
    references = recent_queries.select(
        "query_id", "user_name", "start_time", explode(query_keys).alias("node")
    )
    usage_stats = (
        skew_safe_join(references, downstream, ["node"], many_to_many=True)
        .groupBy(col("origin").alias("object_id"), "user_name")
        .agg(
            count_distinct("query_id").alias("queries"),
            F.max("start_time").alias("latest"),
        )
        .groupBy("object_id")
        .agg(F.sum("queries"), count("user_name"), F.max("latest"))
        .toDF("object_id", "query_count", "user_count", "last_used_at")
    )
    return active.select("object_id", "object_type", "object_name").join(
        usage_stats, "object_id"
    )


def database_dependency_edges(objects: DataFrame) -> DataFrame:
    """Return cross-database dependency edges, where an object in ``src`` depends on an object in ``dst``."""
    database_objects = filter_undeleted(objects).filter(col("root_name").isNotNull())
    references = database_objects.select(
        col("root_name").alias("src"), explode("depends_on").alias("object_name")
    )
    database_lookup = database_objects.select(
        "object_name", col("root_name").alias("dst")
    ).distinct()
    dependencies = skew_safe_join(
        references.distinct(), database_lookup, ["object_name"], many_to_many=True
    )
    return dependencies.select("src", "dst").filter(col("src") != col("dst"))


def failover_missing_databases(objects: DataFrame) -> DataFrame:
    """Return the databases that each group omits but that its own databases depend on, directly or transitively."""
    includes_all_databases = exists(
        "group_rules",
        lambda rule: rule["object_type"].eqNullSafe("DATABASE")
        & rule["allowed_name"].isNull(),
    )
    groups = filter_undeleted(objects, "FAILOVER_GROUP").filter(~includes_all_databases)
    listed_databases = (
        groups.select(
            struct("object_id", "object_name").alias("origin"), inline("group_rules")
        )
        .filter(col("object_type") == "DATABASE")
        .select("origin", col("allowed_name").alias("node"))
    )
    missing = graph.reachable(
        listed_databases, database_dependency_edges(objects)
    ).filter(col("depth") > 0)
    return missing.select("origin.*", "node", "depth").toDF(
        "object_id", "group_name", "database_name", "depth"
    )


def database_dependency_clusters(objects: DataFrame) -> DataFrame:
    """Split the databases into the smallest sets that can fail over independently of one another.

    Each cluster is a connected component, named after the database that sorts first.
    """
    databases = filter_undeleted(objects, "DATABASE").select("object_name").distinct()
    database_objects = objects.select(
        "root_name", "object_name", "depends_on", "deleted_on"
    )
    database_objects = skew_safe_join(
        database_objects, databases.toDF("root_name"), ["root_name"], "left_semi"
    )
    labels = graph.connected_components(
        database_dependency_edges(database_objects)
    ).toDF("database_name", "cluster_name")

    cluster_sizes = labels.groupBy("cluster_name").agg(count("*").alias("others"))
    labelled = databases.toDF("database_name").join(labels, "database_name", "left")
    labelled = labelled.withColumn(
        "cluster_name", coalesce("cluster_name", "database_name")
    )
    return skew_safe_join(
        labelled, cluster_sizes, ["cluster_name"], "left", keys_like=labels
    ).select(
        "database_name",
        "cluster_name",
        (coalesce("others", lit(0)) + 1).alias("cluster_size"),
    )


def replication_lag(
    usage: DataFrame,
    objects: DataFrame,
    as_of: datetime,
    schedule: timedelta = REPLICATION_SCHEDULE,
) -> DataFrame:
    """Return each group's replication lag (its data loss window in an outage) and number of late refreshes.

    Usage within one clock hour counts as one refresh, so each window partition has at most one row per hour.
    A group that was never refreshed is overdue, with a null lag.
    """
    hour = col("hour")
    max_lag_hours = schedule / timedelta(hours=1)
    refreshes = filter_service_usage(usage, REPLICATION).filter(
        col("start_time") <= timestamp(as_of)
    )
    refresh_stats = (
        refreshes.groupBy(
            col("entity_name").alias("group_name"),
            epoch_hour(col("start_time")).alias("hour"),
        )
        .agg(F.max("start_time").alias("refreshed_at"))
        .withColumn(
            "gap", hour - lag(hour).over(Window.partitionBy("group_name").orderBy(hour))
        )
        .groupBy("group_name")
        .agg(
            F.max("refreshed_at").alias("last_refresh_at"),
            (epoch_hour(timestamp(as_of)) - F.max(hour)).alias("lag_hours"),
            F.max("gap").alias("longest_gap_hours"),
            count_if(col("gap") > max_lag_hours).alias("late_refreshes"),
        )
    )
    groups = (
        filter_undeleted(objects, "FAILOVER_GROUP")
        .select(col("object_name").alias("group_name"))
        .distinct()
    )
    return (
        groups.join(refresh_stats, "group_name", "left")
        .fillna(0, ["late_refreshes"])
        .withColumn("is_overdue", coalesce(col("lag_hours") > max_lag_hours, lit(True)))
    )


def _object_key(object_type: Column, name: Column | str) -> Column:
    return concat(object_type, lit(":"), name)


def _resolve_members(objects: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Return the members of ``groups`` (default: all groups) with their ``group_name``, once per matching rule."""
    columns = ["group_name", "object_id", "object_type", "object_name", "depends_on"]
    candidates = filter_undeleted(objects).select(*columns[1:], "root_name")
    rules = (
        filter_undeleted(objects if groups is None else groups, "FAILOVER_GROUP")
        .select(col("object_name").alias("group_name"), inline("group_rules"))
        .withColumnRenamed("allowed_name", "object_name")
        .distinct()
    )
    wildcard_rules = rules.filter(col("object_name").isNull()).drop("object_name")
    name_matches = skew_safe_join(candidates, rules, ["object_type", "object_name"])
    type_matches = skew_safe_join(candidates, wildcard_rules, ["object_type"])
    direct_members = name_matches.select(columns).union(type_matches.select(columns))

    databases = direct_members.filter(col("object_type") == "DATABASE")
    databases = databases.select(
        "group_name", col("object_name").alias("root_name")
    ).distinct()
    return direct_members.union(
        skew_safe_join(candidates, databases, ["root_name"], many_to_many=True).select(
            columns
        )
    )
