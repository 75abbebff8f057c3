"""Test that the join state store returns each prior batch exactly once, reading from few directories."""

from pathlib import Path

import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.sources.incremental import JoinStateStore
from tests.support import assert_rows_equal, list_data_files


@pytest.fixture
def ledger(spark, folder) -> JoinStateStore:
    return JoinStateStore(spark, folder, key="day", fan_in=2)


def record_batch(state_store: JoinStateStore, batch_id: int):
    """Record a batch of two identical rows, using the same key for every batch."""
    return state_store.record(
        create_literal_df(
            state_store.spark, [(1, batch_id)] * 2, "day int, number int"
        ),
        batch_id,
    )


def rows_before(batch_id: int) -> list[tuple]:
    return [(1, prior_id) for prior_id in range(batch_id)] * 2


def test_each_batch_reads_exactly_the_prior_rows_even_on_replay(ledger):
    for batch_id in [*range(7), 6, 4, 1]:
        assert_rows_equal(
            ledger.earlier(batch_id, record_batch(ledger, batch_id)),
            rows_before(batch_id),
        )


def test_old_batches_are_read_from_compacted_ranges_written_once(
    ledger, folder, no_broadcast
):
    latest_df = [record_batch(ledger, batch_id) for batch_id in range(9)][-1]
    prior_df = ledger.earlier(8, latest_df)
    input_dirs = {Path(name).parent.name for name in prior_df.inputFiles()}
    assert input_dirs == {
        "delivery=0",
        "deliveries-1-4",
        "deliveries-5-6",
        "delivery=7",
    }
    files_before = list_data_files(folder)
    assert_rows_equal(ledger.earlier(8, latest_df), rows_before(8))
    assert list_data_files(folder) == files_before


def test_interrupted_compaction_is_retried(ledger, folder):
    batches = [record_batch(ledger, batch_id) for batch_id in range(4)]
    writer_without_marker = batches[1].write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{folder}/deliveries-1-2")
    assert_rows_equal(ledger.earlier(3, batches[3]), rows_before(3))


def test_compaction_handles_empty_batches(ledger):
    first_df = record_batch(ledger, 0)
    for batch_id in (1, 2):
        ledger.record(first_df.limit(0), batch_id)
    assert_rows_equal(ledger.earlier(3, record_batch(ledger, 3)), rows_before(1))
