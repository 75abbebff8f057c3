"""Check that exiting a scratch scope deletes its intermediate tables and leaves all other data intact."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.session import side_by_side
from tallyhouse.sources import folders
from tallyhouse.sources.parquet import materialize, write_table
from tallyhouse.streaming.base import for_each_batch, start_stream


def intermediate_file(spark) -> str:
    return materialize(spark.range(1), "numbers").inputFiles()[0]


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark, folder):
    existing_file = intermediate_file(spark)
    with folders.temporary_scratch(spark):
        outer_file = intermediate_file(spark)
        with folders.temporary_scratch(spark):
            (inner_file,) = side_by_side(spark, lambda: intermediate_file(spark))
        assert folders.exists(spark, outer_file) and not folders.exists(
            spark, inner_file
        )
        second_outer_file = intermediate_file(spark)
        persistent_path = folders.new_scratch_path(spark, "kept", lasting=True)
        for path in (persistent_path, f"{folder}/result"):
            write_table(spark.range(1), path)
        with ThreadPoolExecutor(1) as pool:
            other_thread_file = pool.submit(intermediate_file, spark).result()
    assert not any(
        folders.exists(spark, path) for path in (outer_file, second_outer_file)
    )
    assert all(
        folders.exists(spark, path)
        for path in (
            existing_file,
            persistent_path,
            other_thread_file,
            f"{folder}/result",
        )
    )


def test_scratch_scope_cleans_up_on_exception(spark):
    with pytest.raises(InterruptedError), folders.temporary_scratch(spark):
        scratch_file = intermediate_file(spark)
        raise InterruptedError
    assert not folders.exists(spark, scratch_file)


def test_stream_cleans_up_intermediate_tables(spark, folder):
    spark.range(2, numPartitions=2).write.parquet(f"{folder}/landing")
    stream = folders.create_file_stream_reader(
        spark, f"{folder}/landing", max_files=1
    ).load(format="parquet", schema="id long")
    scratch_files = []
    writer = for_each_batch(
        stream,
        lambda batch_df, _: scratch_files.append(
            materialize(batch_df, "batch").inputFiles()[0]
        ),
    )
    start_stream(writer, folder, every=None).awaitTermination()
    assert len(scratch_files) == 2 and not any(
        folders.exists(spark, path) for path in scratch_files
    )
