import pytest
from pyspark.sql.functions import col, concat, lit, spark_partition_id, when

from tallyhouse.frames import create_literal_df
from tallyhouse.operators import access
from tallyhouse.operators.grants import expand_grants, orphaned_grants, share_exposure
from tallyhouse.plans import AS_OF
from tests.support import (
    assert_rows_equal,
    at,
    make_table_from_tuples,
    make_table,
    settings,
)

GRANTED_AT = at("2025-01-01")


def grants(spark, *rows: tuple):
    columns = (
        "grantee_type grantee_name privilege_list grant_scope object_type target_name"
    )
    return make_table_from_tuples(
        spark, "account_grants", columns, *rows, granted_at=GRANTED_AT
    )


def make_role_grant(grantee_type: str, grantee: str, role: str) -> tuple:
    return (grantee_type, grantee, "usage", "DIRECT", "ROLE", role)


@pytest.fixture(scope="module")
def objects(spark):
    table_defaults = {
        "object_type": "TABLE",
        "parent_name": "D.S",
        "root_name": "D",
        "created_at": GRANTED_AT,
    }
    sensitive_tags = [
        {
            "column_name": name,
            "tag_name": "SECURITY_CLASSIFICATION",
            "tag_value": "sensitive",
        }
        for name in "AB"
    ]
    masks = [{"column_name": "A", "policy_name": "HIDE"}]
    records = [
        {"object_type": "DATABASE", "object_name": "D", "created_at": GRANTED_AT},
        table_defaults
        | {"object_name": "D.S.OLD", "tags": sensitive_tags, "masks": masks},
        table_defaults
        | {"object_name": "D.S.NEW", "created_at": at("2025-01-01 00:00:00.000001")},
        table_defaults | {"object_name": "D.S.DROPPED", "deleted_on": AS_OF},
        {"object_type": "USER", "object_name": "ANN"},
        {"object_type": "USER", "object_name": "BO", "last_success_login": AS_OF},
        {"object_type": "USER", "object_name": "GONE", "deleted_on": AS_OF},
    ]
    return make_table(spark, "account_objects", records)


@pytest.fixture(scope="module")
def hierarchy(spark):
    return grants(
        spark,
        make_role_grant("USER", "ANN", "LEAD"),
        make_role_grant("USER", "GONE", "LEAD"),
        make_role_grant("ROLE", "LEAD", "CLERK"),
        make_role_grant("ROLE", "CLERK", "LEAD"),
        make_role_grant("ROLE", "PUBLIC", "VISITOR"),
        make_role_grant("ROLE", "BO", "LEAD"),
        ("ROLE", "CLERK", "select,insert", "DIRECT", "TABLE", "D.S.OLD"),
        ("ROLE", "VISITOR", "select", "ALL", "TABLE", "D"),
    )


def test_all_grants_cover_existing_objects_and_future_grants_cover_new_objects(
    spark, objects
):
    grants_df = grants(
        spark,
        ("ROLE", "PAST", " Select ,,select,", "ALL", "TABLE", "D.S"),
        ("ROLE", "LATER", "create view", "FUTURE", "TABLE", "D"),
        ("ROLE", "NOTHING", "select", "DIRECT", "TABLE", "D.S"),
        ("ROLE", "NOTHING", "select", "ALL", "TABLE", "D.S.OLD"),
        ("ROLE", "NOTHING", "select", "ALL", "VIEW", "D"),
        ("ROLE", "NOTHING", "select", "SOME", "TABLE", "D"),
        ("SHARE", "NOTHING", "select", "DIRECT", "TABLE", "D.S.OLD"),
    )
    expected = [
        ("PAST", "SELECT", "TABLE", "D.S.OLD"),
        ("LATER", "CREATE VIEW", "TABLE", "D.S.NEW"),
    ]
    assert_rows_equal(expand_grants(grants_df, objects), expected)


def test_users_inherit_privileges_from_their_roles_and_public(hierarchy, objects):
    privileges_df = access.effective_privileges(hierarchy, objects).select(
        "user_name", "privilege", "object_name"
    )
    assert_rows_equal(
        privileges_df,
        [
            ("ANN", "SELECT", "D.S.OLD"),
            ("ANN", "INSERT", "D.S.OLD"),
            ("BO", "SELECT", "D.S.OLD"),
        ],
    )


def test_inactive_users_are_listed_with_the_roles_that_give_access(hierarchy, objects):
    assert_rows_equal(
        access.inactive_users_with_sensitive_access(objects, hierarchy, AS_OF),
        [("ANN", "D.S.OLD", 2)],
    )


def test_membership_last_used_on_the_cutoff_is_unused(spark):
    grants_df = grants(
        spark, *(make_role_grant("USER", "ANN", role) for role in ("A", "A", "B", "C"))
    )
    cutoff = at("2025-05-18 12:00")
    query_rows = [("ANN", "A", cutoff), ("ANN", "B", AS_OF), ("BO", "C", AS_OF)]
    queries_df = make_table_from_tuples(
        spark, "query_history", "user_name role_name start_time", *query_rows
    )
    unused_df = access.unused_role_memberships(grants_df, queries_df, AS_OF)
    assert_rows_equal(
        unused_df, [("ANN", "A", GRANTED_AT, cutoff), ("ANN", "C", GRANTED_AT, None)]
    )


def test_table_privilege_requires_direct_or_inherited_usage_on_schema_and_database(
    spark, objects
):
    schemas_df = make_table_from_tuples(
        spark, "account_objects", "object_type object_name", ("SCHEMA", "D.S")
    )
    grants_df = grants(
        spark,
        ("ROLE", "PUBLIC", "usage", "DIRECT", "DATABASE", "D"),
        ("ROLE", "BROWSER", "usage", "DIRECT", "SCHEMA", "D.S"),
        ("ROLE", "LEAD", "select", "DIRECT", "TABLE", "D.S.OLD"),
        make_role_grant("ROLE", "LEAD", "BROWSER"),
        ("ROLE", "CLERK", "select,insert", "DIRECT", "TABLE", "D.S.OLD"),
        ("ROLE", "CLERK", "modify", "DIRECT", "SCHEMA", "D.S"),
    )
    assert_rows_equal(
        access.unusable_grants(grants_df, objects.union(schemas_df)),
        [("CLERK", "TABLE", "D.S.OLD", "SCHEMA", "D.S")],
    )


def test_grant_is_orphaned_when_grantee_or_target_is_missing(spark, objects):
    grants_df = grants(
        spark,
        make_role_grant("USER", "ANN", "PUBLIC"),
        make_role_grant("USER", "GONE", "PUBLIC"),
        ("ROLE", "PUBLIC", "select", "ALL", "TABLE", "D"),
        ("ROLE", "PUBLIC", "select", "DIRECT", "TABLE", "D.S.DROPPED"),
        ("ROLE", "ANN", "select", "DIRECT", "TABLE", "D"),
    )
    orphaned_df = orphaned_grants(grants_df, objects).select(
        "grantee_name", "no_grantee", "no_target"
    )
    assert_rows_equal(
        orphaned_df,
        [("GONE", True, False), ("PUBLIC", False, True), ("ANN", True, True)],
    )


def test_share_exposure_counts_unmasked_sensitive_columns(spark, objects):
    grants_df = grants(
        spark,
        ("SHARE", "OPEN", "usage", "DIRECT", "DATABASE", "D"),
        ("SHARE", "OPEN", "select", "ALL", "TABLE", "D.S"),
        ("SHARE", "SHUT", "select", "DIRECT", "TABLE", "D.S.NEW"),
        ("ROLE", "SHUT", "usage", "DIRECT", "DATABASE", "D"),
    )
    exposure_df = share_exposure(grants_df, objects).drop("object_id")
    assert_rows_equal(
        exposure_df,
        [("OPEN", "D.S.OLD", True, True, 1), ("SHUT", "D.S.NEW", False, False, 0)],
    )


def test_skewed_role_is_spread_across_partitions(spark, no_broadcast):
    users_df = make_table_from_tuples(
        spark,
        "account_objects",
        "object_name",
        *((f"U{number}",) for number in range(60)),
    )
    memberships_df = grants(
        spark,
        *(
            make_role_grant("USER", f"U{n}", role)
            for n in range(60)
            for role in ("HOT", f"R{n}")
        ),
    )
    role_col = when(col("id") % 3 == 0, "HOT").otherwise(
        concat(lit("R"), (col("id") % 60).cast("string"))
    )
    privileges_df = spark.range(3000).withColumn("role_name", role_col)
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        hot_role_df = access._resolve_user_privileges(
            users_df, memberships_df, privileges_df
        ).filter("id % 3 = 0")
        partition_sizes = [
            row["count"]
            for row in hot_role_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 60_000
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_grant_is_redundant_only_if_role_is_reachable_without_it(spark):
    diamond_edges = ["TOP A", "TOP B", "A LOW", "B LOW", "TOP LOW", "TOP LOW"]
    cycle_edges = ["X Y", "Y X", "X Z", "X Z", "SELF SELF", "PUBLIC B"]
    user_edges = ["TOP PUBLIC", "TOP B", "X Z"]
    rows = [
        make_role_grant("ROLE", *edge.split()) for edge in diamond_edges + cycle_edges
    ]
    redundant_df = access.redundant_role_grants(
        grants(
            spark,
            *rows,
            *(make_role_grant("USER", *edge.split()) for edge in user_edges),
        )
    )
    expected_role_rows = [("ROLE", "TOP", "LOW", 2, 2), ("ROLE", "SELF", "SELF", 1, 0)]
    assert_rows_equal(
        redundant_df,
        [
            *expected_role_rows,
            ("USER", "TOP", "PUBLIC", 1, 0),
            ("USER", "TOP", "B", 1, 1),
        ],
    )


def test_grantees_retain_grants_inherited_through_retired_roles(spark):
    role_edges = [
        "BOSS OLD",
        "OLD OLDER",
        "OLDER OLD",
        "OLDER CLERK",
        "OLDER BOSS",
        "BOSS CLERK",
    ]
    rows = [make_role_grant("ROLE", *edge.split()) for edge in role_edges]
    rows += [
        make_role_grant("USER", "ANN", "OLD"),
        make_role_grant("SHARE", "OUT", "OLD"),
        make_role_grant("USER", "OLD", "CLERK"),
    ]
    rows += [
        ("ROLE", "OLDER", "select", "DIRECT", "TABLE", "T"),
        ("ROLE", "CLERK", "select", "DIRECT", "TABLE", "OLD"),
    ]
    retired_df = create_literal_df(spark, [("OLD",), ("OLDER",)], "role_name string")
    cleaned_df = access.remove_retired_roles(grants(spark, *rows), retired_df)
    unchanged = [
        ("BOSS", "CLERK", "kept"),
        ("OLD", "CLERK", "kept"),
        ("CLERK", "OLD", "kept"),
    ]
    transferred = [
        ("BOSS", "T", "taken_over"),
        ("ANN", "CLERK", "taken_over"),
        ("ANN", "BOSS", "taken_over"),
    ]
    assert_rows_equal(
        cleaned_df.select("grantee_name", "target_name", "origin"),
        unchanged + transferred,
    )
