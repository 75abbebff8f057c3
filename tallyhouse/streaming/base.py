"""Shared support for streaming jobs: input declarations, checkpointing and backfills from stored tables.

Events can arrive arbitrarily late, so no job sets a watermark and late data is never
dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import zip_longest
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.frames import require_columns
from tallyhouse.session import side_by_side
from tallyhouse.sources import folders, schemas
from tallyhouse.sources.arrivals import discover_batches
from tallyhouse.sources.parquet import append_once


def start_stream(
    writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query checkpointed in ``folder``, with trigger interval ``every`` or ``availableNow`` if unset."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def for_each_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch and its ID, then clean up the scratch tables it wrote."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with folders.temporary_scratch(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``<landing_dir>/<table>`` into a result under ``folder``.

    A job restarted with the same folder resumes from its checkpoint without losing or
    double-counting rows.
    """

    # Streaming input tables, mapped to the columns the job reads.
    inputs: ClassVar[Mapping[str, Sequence[str]]]
    # Static lookup tables passed to the constructor after ``folder``.
    lookups: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer from one streaming DataFrame per input, regardless of source."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, landing_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start streaming from the landing directories, reading at most ``max_files`` files per input per batch."""
        streams = []
        for table, columns in self.inputs.items():
            reader = folders.create_file_stream_reader(
                self.spark, f"{landing_dir}/{table}", max_files
            )
            streams.append(
                reader.load(
                    format="parquet",
                    schema=schemas.select_fields(
                        schemas.STREAM_TABLE_SCHEMAS[table], columns
                    ),
                )
            )
        return start_stream(self.writer(*streams), self.folder, every)

    def backfill(
        self,
        tables: Mapping[str, DataFrame],
        landing_dir: str,
        cutoffs: Sequence[datetime] = (),
    ) -> DataFrame:
        """Replay historical data through the job in arrival order, and return the result.

        The history is split into batches at ``cutoffs``, and the stream runs once after each batch lands.
        Calling this again resumes an interrupted backfill and picks up new rows without reprocessing
        earlier ones. Alternatively, ``start`` continues from the same checkpoint with live files.
        """
        pending_writes = [
            self._waiting(tables[name], name, landing_dir, cutoffs)
            for name in self.inputs
        ]
        # Run once even if no writes are pending, to finish any interrupted batch.
        for batch_writes in list(zip_longest(*pending_writes)) or [()]:
            side_by_side(self.spark, *filter(None, batch_writes))
            self.start(landing_dir).awaitTermination()
        return self.result()

    def _waiting(
        self,
        history_df: DataFrame,
        table: str,
        landing_dir: str,
        cutoffs: Sequence[datetime],
    ) -> list[Callable]:
        """Return one callable per pending batch of ``table`` that atomically writes it to the landing directory."""
        columns = self.inputs[table]
        arrival_column = schemas.STREAM_TABLE_SCHEMAS[table].names[-1]
        require_columns(history_df, table, [*columns, arrival_column])
        landed_batch_ids = folders.list_numbered_paths(
            self.spark, f"{landing_dir}/{table}", "backfill-"
        )
        return [
            partial(
                append_once,
                batch_df.select(*columns),
                f"{landing_dir}/{table}",
                f"backfill-{batch_id}",
            )
            for batch_id, _, batch_df in discover_batches(
                history_df, arrival_column, f"{self.folder}/deliveries/{table}", cutoffs
            )
            if batch_id not in landed_batch_ids
        ]
