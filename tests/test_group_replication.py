"""Test failover group replication between two accounts."""

import pytest
from pyspark.sql.functions import explode, lit, struct

from tallyhouse import cli
from tallyhouse.frames import create_literal_df
from tallyhouse.jobs import group_replication
from tallyhouse.jobs.group_replication import (
    UnknownGroupError,
    build_group_report,
    replicate_group,
)
from tallyhouse.sources.account import GRANTS_TABLE, OBJECTS_TABLE, Account
from tests.support import (
    assert_rows_equal,
    collect_tuples,
    make_table_from_tuples,
    make_table,
    stopping_after,
)

TABLES = ["A.SAME", "A.GROWN", "A.WIDENED", "A.EMPTY", "B.T", "PRIVATE.T"]


def make_account_objects(spark, **groups: str):
    """Build the account objects table. Each group replicates all roles and one database per letter of its value."""
    records = [
        {"object_type": "DATABASE", "object_name": name}
        for name in ("A", "B", "PRIVATE")
    ]
    records += [
        {
            "object_type": "ROLE",
            "object_name": "CLERK",
            "depends_on": ["A", "PRIVATE", "PRIVATE", None],
        }
    ]
    records += [
        {"object_type": "TABLE", "object_name": name, "root_name": name.split(".")[0]}
        for name in TABLES
    ]
    for name, databases in groups.items():
        rules = [
            {"object_type": "ROLE"},
            *({"object_type": "DATABASE", "allowed_name": db} for db in databases),
        ]
        records.append(
            {"object_type": "FAILOVER_GROUP", "object_name": name, "group_rules": rules}
        )
    return make_table(
        spark,
        OBJECTS_TABLE,
        (record | {"object_id": object_id} for object_id, record in enumerate(records)),
    )


def store(account: Account, table_names: list[str], df) -> None:
    table_rows_df = df.select(
        explode(lit(table_names)).alias("table_name"), struct(df.columns).alias("row")
    )
    account.store_tables(
        create_literal_df(
            account.spark, [(name,) for name in table_names], "table_name string"
        ),
        table_rows_df,
    )


def get_batch_by_table(account: Account) -> dict[str, str]:
    return dict(collect_tuples(account.directory().select("table_name", "batch")))


def names(account: Account, table: str, column: str) -> list[str]:
    return sorted(
        name for (name,) in collect_tuples(account.read(table).select(column))
    )


@pytest.fixture
def sites(spark, folder) -> tuple[Account, Account]:
    primary = Account(spark, f"{folder}/primary")
    replica = Account(spark, f"{folder}/replica")
    primary.table(OBJECTS_TABLE).replace(
        make_account_objects(spark, HUB="AB", OTHER="B")
    )
    grants = [
        ("ROLE", "A"),
        ("ROLE", "A"),
        ("ROLE", "B.T"),
        ("ROLE", "PRIVATE"),
        ("USER", "A"),
    ]
    primary.table(GRANTS_TABLE).replace(
        make_table_from_tuples(
            spark,
            GRANTS_TABLE,
            "grantee_type target_name",
            *grants,
            grantee_name="CLERK",
        )
    )
    store(primary, TABLES, spark.range(2))
    store(primary, ["A.EMPTY"], spark.range(0))
    replicate_group("HUB", primary, replica)
    return primary, replica


def test_incremental_refresh_rewrites_only_changed_tables_and_drops_removed_members(
    spark, sites
):
    primary, replica = sites
    report_df = build_group_report(replica, "HUB").filter(
        "object_name IN ('CLERK', 'A.SAME', 'A.EMPTY')"
    )
    expected_counts = [("CLERK", None, 3, 1), ("A.SAME", 2, 0, 0), ("A.EMPTY", 0, 0, 0)]
    assert_rows_equal(report_df.drop("object_id", "object_type"), expected_counts)
    initial_batches = get_batch_by_table(replica)
    assert initial_batches.keys() == set(TABLES[:-1])

    store(primary, ["A.GROWN"], spark.range(3))
    store(primary, ["A.WIDENED"], spark.range(2).withColumn("note", lit("new")))
    primary.table(OBJECTS_TABLE).replace(make_account_objects(spark, HUB="A"))
    with stopping_after(group_replication, "side_by_side"):
        replicate_group("HUB", primary, replica)
    replicate_group("HUB", primary, replica)

    was_rewritten = {
        name: batch != initial_batches[name]
        for name, batch in get_batch_by_table(replica).items()
    }
    assert was_rewritten == {
        "A.SAME": False,
        "A.EMPTY": False,
        "A.GROWN": True,
        "A.WIDENED": True,
    }
    for name in was_rewritten:
        assert_rows_equal(replica.read_rows(name), primary.read_rows(name))
    assert names(replica, OBJECTS_TABLE, "object_name") == sorted(
        ["A", "CLERK", *was_rewritten]
    )
    assert names(replica, GRANTS_TABLE, "target_name") == ["A", "A"]


def test_failback_preserves_primary_objects_outside_the_group(
    spark, sites, monkeypatch
):
    primary, replica = sites
    objects = names(primary, OBJECTS_TABLE, "object_name")
    grants = names(primary, GRANTS_TABLE, "target_name")
    store(replica, ["A.GROWN"], spark.range(5))
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["replicate", "HUB", "--source", replica.path, "--target", primary.path])

    assert (
        primary.read_rows("A.GROWN").count(),
        primary.read_rows("PRIVATE.T").count(),
    ) == (5, 2)
    assert (
        names(primary, OBJECTS_TABLE, "object_name"),
        names(primary, GRANTS_TABLE, "target_name"),
    ) == (objects, grants)


def test_refresh_preserves_members_of_other_groups_and_rejects_unknown_group(
    spark, sites
):
    primary, replica = sites
    replicate_group("OTHER", primary, replica)
    primary.table(OBJECTS_TABLE).replace(make_account_objects(spark, HUB="A"))
    replicate_group("HUB", primary, replica)
    with pytest.raises(UnknownGroupError):
        replicate_group("OTHER", primary, replica)
    assert replica.read_rows("B.T").count() == 2
    assert names(replica, GRANTS_TABLE, "target_name") == ["A", "A", "B.T"]
