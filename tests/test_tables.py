"""Tests for table reads, updates, snapshots, exports and migrations. All personal data is synthetic."""

import shutil
import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import VarcharType

from tallyhouse.frames import MissingColumnsError, conform_to_schema, create_literal_df
from tallyhouse.jobs import migrations, provisioning
from tallyhouse.operators.changes import (
    arrival_batch_index,
    redate_latest_orders,
    split_by_arrival,
    update_where,
)
from tallyhouse.plans import AS_OF
from tallyhouse.sources import folders
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.delimited import export_csv
from tallyhouse.sources.incremental import (
    MergedTable,
    PartitionedTable,
    make_aggregate_merge,
)
from tallyhouse.sources.parquet import materialize, scan_table
from tallyhouse.sources.schemas import BIGINT, DATE, columns
from tallyhouse.sources.site import Site
from tests.support import (
    assert_rows_equal,
    at,
    list_data_files,
    inject_failure,
    make_table_from_tuples,
    make_table,
    stopping_after,
)

YESTERDAY = at("2025-06-17")


def orders(spark, *dates: str | None):
    rows = [(key, date_str and at(date_str)) for key, date_str in enumerate(dates)]
    return make_table_from_tuples(spark, "orders", "o_orderkey o_orderdate", *rows)


def collect_order_dates(df) -> list:
    return [row.o_orderdate for row in df.orderBy("o_orderkey").collect()]


@pytest.fixture
def site(spark, folder) -> Site:
    return Site(spark, folder)


def test_scan_table_reads_by_path_or_name_and_validates_columns(spark, folder):
    spark.range(2).write.parquet(f"{folder}/numbers")
    spark.range(2).createOrReplaceTempView("numbers")
    assert_rows_equal(
        scan_table(spark, f"{folder}/numbers", ["ID"]),
        scan_table(spark, "numbers", ["id"]),
    )
    with pytest.raises(MissingColumnsError, match="numbers lacks the columns: a, b"):
        scan_table(spark, "numbers", ["a", "id", "b"])


def test_conform_to_schema_rejects_unknown_columns_and_invalid_values(spark):
    schema = columns(id=BIGINT, born=DATE)
    with pytest.raises(ValueError, match="no columns named: age"):
        conform_to_schema(create_literal_df(spark, [(1,)], "age int"), schema)
    with pytest.raises(Exception, match="born does not fit date"):
        conform_to_schema(
            create_literal_df(spark, [("soon",)], "BORN string"), schema
        ).collect()


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = create_literal_df(spark, [(1, 2), (4, 3), (None, 5)], "a int, b int")
    swapped_df = update_where(
        df, col("a") < col("b"), {"a": col("b"), "b": col("a") * 1.0}
    )
    assert swapped_df.dtypes == df.dtypes
    assert_rows_equal(swapped_df, [(2, 1), (4, 3), (None, 5)])


def test_redate_moves_all_orders_with_latest_timestamp_to_yesterday(spark):
    redated_df = redate_latest_orders(
        orders(spark, "2030-01-01 08:00", "2030-01-01 08:00", "2030-01-01", None), AS_OF
    )
    assert collect_order_dates(redated_df) == [
        YESTERDAY,
        YESTERDAY,
        at("2030-01-01"),
        None,
    ]
    assert collect_order_dates(redate_latest_orders(orders(spark, None), AS_OF)) == [
        None
    ]


def test_each_row_is_assigned_to_exactly_one_arrival_batch(spark):
    orders_df = orders(spark, None, "2025-01-31", "2025-02-01", "2025-03-01")
    cutoffs = [at("2025-03-01"), at("2025-02-01")]
    assert [
        batch_df.count()
        for batch_df in split_by_arrival(orders_df, "o_orderdate", cutoffs)
    ] == [2, 1, 1]
    assert_rows_equal(
        orders_df.select(arrival_batch_index("o_orderdate", cutoffs)),
        [(0,), (0,), (1,), (2,)],
        ordered=True,
    )


def test_table_supports_self_overwrite_and_survives_failed_write(spark, site):
    table = site.table("numbers")
    table.replace(spark.range(3))
    table.replace(table.read().withColumn("id", col("id") + 10))
    with pytest.raises(Exception, match="stopped"):
        table.replace(inject_failure(table.read(), "id", 12))
    for _ in range(2):
        table.append(spark.range(1), "late")
    assert_rows_equal(table.read(), [(0,), (10,), (11,), (12,)])


def test_snapshot_skips_completed_tables_and_retries_partial_ones(spark, site):
    with pytest.raises(Exception, match="stopped"):
        provisioning.snapshot_tables(
            {"a": spark.range(1), "b": inject_failure(spark.range(50), "id", 49)}, site
        )
    assert not site.table("b").exists()
    snapshots = provisioning.snapshot_tables(
        {"a": spark.range(9), "b": spark.range(50)}, site
    )
    assert {name: df.count() for name, df in snapshots.items()} == {"a": 1, "b": 50}


def test_provisioning_rerun_does_not_redate_more_orders(spark, site):
    sources = {name: make_table(spark, name, []) for name in provisioning.RETAIL_TABLES}
    sources["orders"] = orders(spark, "2030-01-02", "2030-01-01")
    for _ in range(2):
        tables = provisioning.provision_retail_tables(sources, site, AS_OF)
    assert collect_order_dates(tables["orders"]) == [YESTERDAY, at("2030-01-01")]
    assert tables["mkt_segment_mapping"].count() == 6


def test_provisioning_validates_all_sources_before_writing(spark, site):
    sources = {name: make_table(spark, name, []) for name in provisioning.RETAIL_TABLES}
    with pytest.raises(
        MissingColumnsError, match="supplier lacks the columns: s_suppkey"
    ):
        provisioning.provision_retail_tables(
            sources | {"supplier": spark.range(1)}, site, AS_OF
        )
    del sources["part"]
    with pytest.raises(ValueError, match="part is missing"):
        provisioning.provision_retail_tables(sources, site, AS_OF)
    assert not list_data_files(site.path)


def test_varchar_overflow_preserves_existing_segment_mapping(site):
    provisioning.reset_segment_mapping(site, {"CLERK": ["é" * 30]})
    with pytest.raises(Exception, match=r"market_segment does not fit varchar\(30\)"):
        provisioning.reset_segment_mapping(site, {"CLERK": ["x" * 31]})
    assert_rows_equal(site.read("mkt_segment_mapping"), [("CLERK", "é" * 30)])


def test_csv_export_preserves_special_characters_and_precision(spark, folder):
    texts = [
        "a,b",
        '"',
        '""',
        "back\\",
        '\\"',
        "1\n2",
        "1\r\n2",
        "1\r2",
        "\r",
        " ",
        " x\t",
        "#",
        "NULL",
        "﻿🚚",
    ]
    texts += ["\x00", " ", "x" * 100_000]
    rows = [
        (text, at("2025-03-09 02:30:00.000001"), Decimal("-0.01"), text)
        for text in texts
    ]
    schema = "first string, moment timestamp_ntz, amount decimal(18,2), last string"
    export_csv(spark.range(100), folder, AS_OF)
    exported_df = export_csv(
        create_literal_df(spark, [*rows, ("", None, None, None)], schema), folder, AS_OF
    )
    assert_rows_equal(exported_df, [*rows, (None, None, None, None)])
    assert all(
        part_file.read_text().startswith("first,moment,amount,last\n")
        for part_file in list_data_files(folder)
    )
    assert [path.name for path in Path(folder).iterdir()] == ["orders_20250618"]


def test_append_creates_table_and_evolves_schema_without_rewriting_files(spark, folder):
    database = Database(spark, f"people_{uuid.uuid4().hex}", folder)
    database.append_rows("people", spark.range(1), "first", columns(id=BIGINT))
    initial_files = list_data_files(folder)
    second_batch_df = create_literal_df(
        spark, [("2000-02-29", 7)], "BORN string, id int"
    )
    for _ in range(2):
        database.append_rows(
            "people", second_batch_df, "second", columns(id=BIGINT, born=DATE)
        )
    assert_rows_equal(database.read("people"), [(0, None), (7, date(2000, 2, 29))])
    assert initial_files < list_data_files(folder)


def test_append_enforces_varchar_length(spark, folder):
    database = Database(spark, f"codes_{uuid.uuid4().hex}", folder)
    database.create_table("codes", columns(code=VarcharType(2)))
    with pytest.raises(Exception, match=r"code does not fit varchar\(2\)"):
        database.append_rows(
            "codes",
            create_literal_df(spark, [("ab",), ("abc",)], "code string"),
            "first",
        )
    assert database.read("codes").isEmpty()


def test_migrations_apply_once_across_restarts_and_view_masks_ssn(spark, folder):
    first_batch_df = create_literal_df(
        spark, [("1990-01-31", 1, "000-00-0001")], "dob string, id int, ssn string"
    )
    second_batch_df = create_literal_df(spark, [("Bo", 2)], "name string, id int")
    database = Database(spark, f"people_{uuid.uuid4().hex}", folder)
    with stopping_after(Database, "append_rows"):
        migrations.migrate_employee_schema(database, first_batch_df, second_batch_df)
    migrations.migrate_employee_schema(database, first_batch_df, second_batch_df)
    assert migrations.schema_version(database) == 2
    assert migrations.migrate(database, [migrations.Migration(2, pytest.fail)]) == []

    # Simulate losing the catalog and rebuilding it from the existing files.
    database = Database(spark, f"people_{uuid.uuid4().hex}", folder)
    view_df = migrations.migrate_employee_schema(
        database, first_batch_df, second_batch_df
    )
    birth_date = date(1990, 1, 31)
    assert_rows_equal(
        view_df,
        [(1, None, birth_date, "*********", None), (2, "Bo", None, "*********", None)],
    )
    assert_rows_equal(
        database.read("employee").select("ssn", "created_at"),
        [("000-00-0001", None), (None, None)],
    )


def test_merge_rewrites_only_affected_partitions_and_recovers_missing_partition(
    spark, folder
):
    schema = "key int, total bigint"
    merge_totals = make_aggregate_merge(["key"], total=F.sum("total"))
    table = MergedTable(spark, folder, schema, col("key") % 2)
    table.merge(
        create_literal_df(spark, [(0, 1), (1, 1), (3, 1)], schema), 0, merge_totals
    )
    unaffected_files = list_data_files(f"{folder}/rows/part=0")

    changes_df = create_literal_df(spark, [(1, 10)], schema)
    with stopping_after(PartitionedTable, "overwrite"):
        table.merge(changes_df, 1, merge_totals)
    shutil.rmtree(f"{folder}/rows/part=1")
    table.merge(changes_df, 1, merge_totals)

    assert_rows_equal(table.read(), [(0, 1), (1, 11), (3, 1)])
    assert list_data_files(f"{folder}/rows/part=0") == unaffected_files


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        folders.get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("name", ["..", "a/b", "", "_hidden", "*"])
def test_rejects_path_unsafe_table_names(site, name):
    with pytest.raises(ValueError, match="must start with"):
        site.table(name)
