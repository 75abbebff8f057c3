import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from tallyhouse.frames import create_literal_df
from tallyhouse.jobs import replication
from tallyhouse.jobs.governance import POLICY_TABLE, GovernedReader, store_policies
from tallyhouse.jobs.provisioning import reset_segment_mapping
from tallyhouse.operators import failover
from tallyhouse.operators.changes import count_changes, checksums_match, diff_replica
from tallyhouse.plans import AS_OF
from tallyhouse.policies import CUSTOMER_POLICY, SEGMENT_MAPPING_TABLE
from tallyhouse.sources import site
from tallyhouse.sources.site import Site
from tests.support import (
    assert_rows_equal,
    at,
    list_data_files,
    make_table_from_tuples,
    make_table,
    stopping_after,
)


@pytest.fixture
def primary(spark, folder) -> Site:
    return Site(spark, f"{folder}/primary")


@pytest.fixture
def replica(spark, folder) -> Site:
    return Site(spark, f"{folder}/replica")


@pytest.fixture(scope="module")
def objects(spark):
    """Account objects where database A depends on B, B and C depend on each other, and D is isolated."""

    def make_group(object_id: int, name: str, *rules: tuple) -> dict:
        group_rules = [
            None,
            *(
                {"object_type": object_type, "allowed_name": allowed_name}
                for object_type, allowed_name in rules
            ),
        ]
        return {
            "object_id": object_id,
            "object_type": "FAILOVER_GROUP",
            "object_name": name,
            "group_rules": group_rules,
        }

    def make_view(database: str, *dependencies: str | None) -> dict:
        return {
            "object_type": "VIEW",
            "object_name": f"{database}.V",
            "root_name": database,
            "depends_on": dependencies,
        }

    records = [
        make_group(
            1,
            "PART",
            ("DATABASE", "A"),
            ("DATABASE", "A"),
            ("SHARE", None),
            ("ROLE", "NONE"),
        ),
        make_group(2, "WHOLE", ("DATABASE", None), ("DATABASE", "A")),
        *({"object_type": "DATABASE", "object_name": name} for name in "ABCD"),
        {"object_type": "SHARE", "object_name": "OUT", "depends_on": ["A.V", "D.V"]},
        make_view("A", "B.V", "B.V", "LOST", None),
        make_view("B", "C.V"),
        make_view("C", "B.V"),
        make_view("D", "A.V") | {"deleted_on": AS_OF},
    ]
    return make_table(spark, "account_objects", records)


def test_members_include_database_contents_but_not_share_contents(objects):
    members = failover.replication_members(objects).filter("group_name = 'PART'")
    assert_rows_equal(members.select("object_name"), [("A",), ("A.V",), ("OUT",)])


def test_dependencies_outside_group_are_dangling_references(objects):
    assert_rows_equal(
        failover.dangling_references(objects),
        [
            ("PART", "A.V", "B.V", True),
            ("PART", "A.V", "LOST", False),
            ("PART", "OUT", "D.V", False),
            ("WHOLE", "A.V", "LOST", False),
        ],
    )


def test_database_dependencies_are_resolved_transitively(objects):
    assert_rows_equal(
        failover.failover_missing_databases(objects),
        [(1, "PART", "B", 1), (1, "PART", "C", 2)],
    )
    clusters = failover.database_dependency_clusters(objects)
    assert_rows_equal(
        clusters, [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]
    )


def test_objects_in_use_include_query_references_and_transitive_dependencies(
    spark, objects
):
    objects_with_ids = objects.filter("object_name != 'WHOLE'").withColumn(
        "object_id", xxhash64("object_name")
    )
    rows = [
        ("q1", "ANN", AS_OF, "select * from a.v, B.V"),
        ("q2", None, at("2025-05-18 12:00"), "-- 'c.v'"),
    ]
    rows += [
        ("q3", "ANN", AS_OF, "select C.V.col from D"),
        ("q4", "BO", at("2025-05-18 11:59"), "from B.V"),
    ]
    queries = make_table_from_tuples(
        spark,
        "query_history",
        "query_id user_name start_time query_text",
        *rows,
        role_name="B.V",
    )
    unreplicated_df = failover.unreplicated_objects_in_use(
        queries, objects_with_ids, AS_OF
    ).drop("object_id")
    assert_rows_equal(
        unreplicated_df, [("VIEW", "B.V", 2, 1, AS_OF), ("VIEW", "C.V", 2, 1, AS_OF)]
    )


def test_lag_ignores_future_refreshes_and_flags_never_refreshed_groups(spark, objects):
    start_times = [(at(f"2025-06-18 {hour:02}:00"),) for hour in (1, 4, 4, 9, 13)]
    usage = make_table_from_tuples(
        spark,
        "usage_history",
        "start_time",
        *start_times,
        service_type="REPLICATION",
        entity_name="PART",
    )
    expected = [
        ("PART", at("2025-06-18 09:00"), 3, 5, 1, False),
        ("WHOLE", None, None, None, 0, True),
    ]
    assert_rows_equal(failover.replication_lag(usage, objects, AS_OF), expected)


def test_diff_compares_tables_as_multisets_of_rows(spark):
    primary_rows = [("a", None), ("a", None), ("a", None), (None, None), ("b", "")]
    replica_rows = [("a", None), (None, "a"), (None, None), ("b", None)]
    diff = diff_replica(
        *(
            create_literal_df(spark, rows, "x string, y string")
            for rows in (primary_rows, replica_rows)
        )
    )
    inserts = [("a", None, "insert", 2), ("b", "", "insert", 1)]
    assert_rows_equal(
        diff, [*inserts, (None, "a", "delete", 1), ("b", None, "delete", 1)]
    )


def test_count_changes_handles_conflicting_and_dotted_column_names(spark):
    schema = "change int, copies int, `a.b` map<string,int>"
    primary_rows, replica_rows = (
        [(1, 2, {"k": value}) for value in values] for values in ([1, 1, 2], [1, 3])
    )
    assert count_changes(
        create_literal_df(spark, primary_rows, schema),
        create_literal_df(spark, replica_rows, schema),
    ) == (2, 1)


def test_checksums_ignore_row_order_but_not_null_positions_or_duplicate_counts(spark):
    def make_df(*rows: tuple):
        return create_literal_df(spark, rows, "x string, y string")

    row_a, row_b = ("a", None), (None, "a")
    assert checksums_match(make_df(row_a, row_b, row_b), make_df(row_b, row_a, row_b))
    assert not checksums_match(
        make_df(row_a, row_b, row_b), make_df(row_a, row_a, row_b)
    )
    assert not checksums_match(
        *(make_df(row).select(array("x", "y")) for row in (row_a, row_b))
    )


def test_refresh_rewrites_only_changed_tables(spark, primary, replica):
    members = ["same", "grown", "retyped"]
    for name in [*members, "private"]:
        primary.table(name).replace(spark.range(3))
    replication.refresh_replica(primary, replica, members)
    files_before = list_data_files(replica.table("same").path)

    primary.table("same").replace(spark.range(2, -1, -1))
    primary.table("grown").replace(spark.range(1, 5))
    primary.table("retyped").replace(spark.range(3).select(col("id").cast("int")))
    report = replication.refresh_replica(primary, replica, members)

    assert_rows_equal(
        report,
        [
            ("same", 0, 0, 3, False),
            ("grown", 2, 1, 4, True),
            ("retyped", 3, 3, 3, True),
        ],
    )
    assert list_data_files(replica.table("same").path) == files_before
    assert not replica.table("private").exists()
    for name in members:
        replication.verify_replica(primary, replica, name)


def test_interrupted_refresh_preserves_old_replica_until_rerun(spark, primary, replica):
    replica.table("numbers").replace(spark.range(1))
    primary.table("numbers").replace(spark.range(2))
    with stopping_after(site, "write_table"):
        replication.refresh_replica(primary, replica, ["numbers"])
    assert_rows_equal(replica.read("numbers"), [(0,)])
    with pytest.raises(replication.ReplicaMismatchError):
        replication.verify_replica(primary, replica, "numbers")
    assert_rows_equal(
        replication.refresh_replica(primary, replica, ["numbers"]),
        [("numbers", 1, 0, 2, True)],
    )


def test_failback_reports_inserted_and_deleted_rows(spark, primary, replica):
    primary.table("numbers").replace(spark.range(3))
    replica.table("numbers").replace(
        create_literal_df(spark, [(0,), (0,), (1,), (None,)], "id bigint")
    )
    report = replication.fail_back(
        replica, primary, "numbers", by=(col("id") % 2).alias("parity")
    )
    assert_rows_equal(report, [(0, 2, 1, 1, 2), (1, 1, 0, 0, 1), (None, 0, 1, 0, 1)])
    assert_rows_equal(primary.read("numbers"), replica.read("numbers"))


@pytest.mark.parametrize("rows", [0, 2])
def test_failback_propagates_column_added_on_replica(spark, primary, replica, rows):
    primary.table("numbers").replace(spark.range(rows))
    replica.table("numbers").replace(spark.range(rows).withColumn("note", lit("new")))
    report = replication.fail_back(replica, primary, "numbers", by=col("id"))
    assert_rows_equal(report, [(row_id, 1, 1, 1, 1) for row_id in range(rows)])
    replication.verify_replica(replica, primary, "numbers")


def test_simulated_failover_loses_only_unreplicated_rows_and_is_repeatable(spark):
    outage = replication.OutageScenario(
        replicated=spark.range(4),
        stranded=spark.range(4, 6),
        diverted=spark.range(6, 7),
    )
    for _ in range(2):
        report = replication.simulate_failover(
            "numbers", outage, by=lit("all").alias("scope")
        )
        assert_rows_equal(report, [("all", 6, 1, 2, 5)])


def test_governed_tables_replicate_only_with_their_policies(spark, primary, replica):
    primary.table("customer").replace(
        make_table_from_tuples(
            spark, "customer", "c_mktsegment", ("MACHINERY",), ("BUILDING",)
        )
    )
    store_policies(primary, {"customer": CUSTOMER_POLICY})
    reset_segment_mapping(primary)
    members = {"customer", POLICY_TABLE, SEGMENT_MAPPING_TABLE}
    for missing_table in (POLICY_TABLE, SEGMENT_MAPPING_TABLE):
        with pytest.raises(
            replication.IncompleteGroupError, match=f"without: {missing_table}"
        ):
            replication.refresh_replica(
                primary, replica, sorted(members - {missing_table})
            )
    assert not list_data_files(replica.path)

    replication.refresh_replica(primary, replica, sorted(members))
    visible_df = GovernedReader(replica).read_as("customer", "SALES_ANALYST")
    assert (visible_df.count(), replica.read("customer").count()) == (1, 2)
    assert all(replica.path in path for path in visible_df.inputFiles())
