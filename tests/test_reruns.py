"""Tests for incremental reruns of scheduled jobs in the same output directory after new input arrives."""

from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.plans import registry
from tallyhouse.sources.arrivals import HistoryChangedError, discover_batches
from tests.rough_tables import NON_NULL_COLUMNS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    data_dir,
    list_data_files,
    get_reference_sql,
)


@pytest.fixture(scope="module")
def earlier_dir(tmp_path_factory) -> str:
    """Write a snapshot of the smallest dataset as of 2025-04-10 and return its directory."""
    snapshot_dir = tmp_path_factory.mktemp("earlier")
    for name in NON_NULL_COLUMNS:
        table = pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
        for arrival_col in {"loaded_at", "logged_at", "staged_at"}.intersection(
            table.column_names
        ):
            table = table.filter(pc.field(arrival_col) < datetime(2025, 4, 10))
        pq.write_table(table, snapshot_dir / f"{name}.parquet")
    return str(snapshot_dir)


@pytest.mark.parametrize(
    "name",
    [
        "upsert_daily_revenue",
        "load_employee_files",
        "stream_employee_files",
        "stream_ingest_volume",
        "stream_menu_item_revenue",
    ],
)
def test_rerun_processes_new_rows_and_is_idempotent(spark, earlier_dir, folder, name):
    query = registry.get_queries_by_name()[name]
    full_dir = data_dir("sf0.001")
    initial_count = assert_matches_sql(
        query(spark, earlier_dir, output_dir=folder),
        get_reference_sql(query),
        earlier_dir,
    )
    assert (
        0
        < initial_count
        < assert_matches_sql(
            query(spark, full_dir, output_dir=folder),
            get_reference_sql(query),
            full_dir,
        )
    )
    files_before = list_data_files(folder)
    assert_matches_sql(
        query(spark, full_dir, output_dir=folder), get_reference_sql(query), full_dir
    )
    assert list_data_files(folder) == files_before


def log(spark, *arrival_times: str | None):
    return create_literal_df(
        spark,
        [(ts and at(f"2025-{ts}"),) for ts in arrival_times],
        "logged_at timestamp_ntz",
    )


def test_batch_ids_are_stable_when_rows_arrive_and_expire(spark, folder):
    initial_batches = discover_batches(
        log(spark, None, "03-09 02:30", "06-01"),
        "logged_at",
        folder,
        [at("2025-06-01")],
    )
    assert [batch.rows.count() for batch in initial_batches] == [2, 1]
    rerun_batches = discover_batches(
        log(spark, "06-01", "06-01 00:00:00.000001"), "logged_at", folder
    )
    assert [batch[:2] for batch in rerun_batches[:2]] == [
        (0, at("2025-03-09 02:30")),
        (1, at("2025-06-01")),
    ]
    assert_rows_equal(rerun_batches[2].rows, [(at("2025-06-01 00:00:00.000001"),)])


@pytest.mark.parametrize("backdated", [None, "05-01", "06-01 08:00"])
def test_rejects_rows_backdated_into_existing_batches(spark, folder, backdated):
    discover_batches(log(spark, "06-01 08:00"), "logged_at", folder)
    with pytest.raises(HistoryChangedError):
        discover_batches(
            log(spark, "06-01 08:00", backdated, "06-02"), "logged_at", folder
        )
