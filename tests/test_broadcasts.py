"""Access reviews must not broadcast name tables, which can be small on disk but large in memory."""

import re
from collections.abc import Iterator
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import concat, lit

from tallyhouse.operators import access
from tallyhouse.operators.grants import expand_grants, share_exposure
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.parquet import write_table
from tests.support import assert_rows_equal, at, make_table_from_tuples, settings

TEAM_COUNT = 3000
# Every table here is below this threshold on disk but above it in memory.
BROADCAST_THRESHOLD_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "512kb"}


def name(prefix: str, team: int) -> str:
    return f"{prefix}_{team}".ljust(200, "_")


def get_max_broadcast_rows(df: DataFrame) -> float:
    """Execute ``df`` and return the row count of its largest broadcast, or 0 if there is none."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return max(
        map(float, re.findall(r"BroadcastQueryStage .*rowCount=([\d.E+]+)", plan)),
        default=0,
    )


@pytest.fixture(scope="module")
def account(spark, tmp_path_factory) -> list[DataFrame]:
    """Build grants and objects. Each team's reader has SELECT on its table; all but the first have database USAGE."""
    grants, objects = [], []
    for team in range(TEAM_COUNT):
        user, reader_role, usage_role, database, table = (
            name(prefix, team) for prefix in "URBDT"
        )
        objects += [
            ("USER", user, None),
            ("DATABASE", database, None),
            ("TABLE", table, database),
        ]
        grants += [
            ("USER", user, "usage", "ROLE", reader_role),
            ("ROLE", reader_role, "usage", "ROLE", usage_role),
            ("ROLE", reader_role, "select,insert", "TABLE", table),
            ("ROLE", usage_role, "usage" if team else "monitor", "DATABASE", database),
            ("SHARE", "OUT", "select", "TABLE", table),
        ]
    timestamp = at("2025-01-01")
    columns = "grantee_type grantee_name privilege_list object_type target_name"
    tables = (
        make_table_from_tuples(
            spark,
            "account_grants",
            columns,
            *grants,
            grant_scope="DIRECT",
            granted_at=timestamp,
        ),
        make_table_from_tuples(
            spark,
            "account_objects",
            "object_type object_name root_name",
            *objects,
            created_at=timestamp,
        ),
    )
    with settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        return [
            write_table(df.coalesce(1), str(tmp_path_factory.mktemp("names")))
            for df in tables
        ]


@pytest.fixture
def broadcasts(spark) -> Iterator[list[float]]:
    """Record the largest broadcast row count for each table the test writes, including intermediate tables."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        row_counts.append(get_max_broadcast_rows(writer._df))
        original_parquet(writer, *args, **kwargs)

    with settings(spark, BROADCAST_THRESHOLD_SETTINGS), patch.object(
        DataFrameWriter, "parquet", parquet_spy
    ):
        yield row_counts


def test_unusable_grants_does_not_broadcast_name_tables(account, broadcasts, folder):
    unusable_df = write_table(access.unusable_grants(*account), folder)
    assert_rows_equal(
        unusable_df, [(name("R", 0), "TABLE", name("T", 0), "DATABASE", name("D", 0))]
    )
    assert max(broadcasts) < TEAM_COUNT / 10


@pytest.mark.parametrize(
    "review, per_team",
    [(expand_grants, 3), (access.effective_privileges, 3), (share_exposure, 1)],
)
def test_other_access_reviews_do_not_broadcast_name_tables(
    account, broadcasts, folder, review, per_team
):
    assert write_table(review(*account), folder).count() == per_team * TEAM_COUNT
    assert max(broadcasts) < TEAM_COUNT / 10


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_compressible_join_broadcasts_only_side_that_is_small_in_memory(
    spark, account, how
):
    large_df = account[1].select("object_name", "object_type")
    small_df = spark.range(1).select(
        concat(lit("T_"), "id", lit("_" * 197)).alias("object_name")
    )
    with settings(spark, BROADCAST_THRESHOLD_SETTINGS):
        for left_df, right_df, expected in (
            (large_df, small_df, 1),
            (small_df, large_df, 1 if how == "inner" else 0),
        ):
            joined_df = skew_safe_join(
                left_df, right_df, ["object_name"], how, compressible=True
            )
            assert get_max_broadcast_rows(joined_df) == expected
            assert_rows_equal(joined_df, left_df.join(right_df, "object_name", how))
