"""Continuous ingestion of staged files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.loading import FILES_PER_LOAD, StageLoadTable
from tallyhouse.sources.stage import stream_staged_files
from tallyhouse.streaming.base import start_stream


def load_new_files(
    table: StageLoadTable,
    stage_dir: str,
    every: str | None = None,
    max_files: int = FILES_PER_LOAD,
) -> StreamingQuery:
    """Watch the stage and load each new file into ``table``; a failed file does not block the others.

    A backlog is processed in separately committed loads of at most ``max_files`` whole files. The table's load history
    determines which files are pending, so replaying a batch after a restart is idempotent. A failed file that is
    fixed in place does not trigger a batch; it is retried when the next new file arrives.
    """

    def load_pending_files(batch_df: DataFrame, batch_id: int) -> None:
        while table.load_files(stage_dir, max_files) == max_files:
            continue

    return start_stream(
        stream_staged_files(table.spark, stage_dir).writeStream.foreachBatch(
            load_pending_files
        ),
        table.folder,
        every,
    )
