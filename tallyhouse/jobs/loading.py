"""Load staged files into a typed table exactly once."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from tallyhouse.operators.ingest import LOAD_FAILED, LOADED
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.records import FileFormat, parse_lines
from tallyhouse.policies import EMPLOYEE_FILE_FORMAT, EMPLOYEE_TABLE
from tallyhouse.sources import folders
from tallyhouse.sources.delimited import add_line_numbers, read_lines
from tallyhouse.sources.parquet import is_complete, materialize, write_table
from tallyhouse.sources.schemas import BIGINT, TEXT, columns
from tallyhouse.sources.stage import (
    summarize_file_loads,
    compute_split_totals,
    list_staged_files,
)

logger = logging.getLogger(__name__)

FILES_PER_LOAD = 100_000
# Broadcast a load's file paths only up to this many input splits, which keeps the broadcast under 100 MB.
MAX_BROADCAST_SPLITS = 250_000

RECEIPT = columns(
    file_name=TEXT,
    staged_at=TimestampType(),
    file_size=BIGINT,
    rows_parsed=BIGINT,
    errors_seen=BIGINT,
    first_error_line=BIGINT,
    status=TEXT,
    row_count=BIGINT,
    last_load_time=TimestampType(),
)


class StageLoadTable:
    """A typed table loaded from a stage, with a load history record for every file attempted.

    Each load writes its rows under ``<folder>/rows`` and then its history records under
    ``<folder>/history``. The history write commits the load: an uncommitted load is invisible to
    readers and is overwritten by the next one. A successfully loaded file name is never reloaded.
    A failed file is retried once a newer file is staged under the same name.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: FileFormat):
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self.schema = StructType([StructField("file_name", TEXT), *file_format.schema])

    def rows(self) -> DataFrame:
        """Return the loaded records with their source file names."""
        return self._committed("rows", self.schema)

    def history(self) -> DataFrame:
        """Return the load history, with one record per file and attempt."""
        return self._committed("history", RECEIPT)

    def failed_files(self) -> DataFrame:
        """Return the history records of files that failed and have not loaded successfully since."""
        history_df = self.history()
        loaded_df = history_df.filter(col("status") == LOADED).select("file_name")
        return history_df.filter(col("status") == LOAD_FAILED).join(
            loaded_df, "file_name", "left_anti"
        )

    def load_files(self, stage_path: str, max_files: int = FILES_PER_LOAD) -> int:
        """Load up to ``max_files`` pending files, oldest first, and return the number attempted.

        Call repeatedly until it returns 0 to drain a backlog. Files staged outside the batch's time range
        are not opened.
        """
        files_df = list_staged_files(self.spark, stage_path).groupBy("file_name")
        files_df = files_df.agg(
            F.min("staged_at").alias("begun_at"), F.max("staged_at").alias("staged_at")
        )
        pending_df = (
            self._unsettled(files_df).orderBy("staged_at", "file_name").limit(max_files)
        )
        with folders.temporary_scratch(self.spark):
            batch_df = materialize(pending_df, "due-files")
            bounds = batch_df.agg(
                unix_micros(F.min("begun_at")), unix_micros(F.max("staged_at"))
            ).first()
            if bounds[0] is None:
                return 0
            in_time_range = col("staged_at").between(
                *(timestamp_micros(lit(bound)) for bound in bounds)
            )
            return self.load_lines(
                read_lines(self.spark, stage_path).filter(in_time_range),
                stage_path,
                batch_df.select("file_name"),
            )

    def load_lines(
        self, lines: DataFrame, stage_path: str, file_names_df: DataFrame
    ) -> int:
        """Load the files listed in ``file_names_df`` and return the number attempted.

        ``lines`` must contain every line of those files. Each line is read and parsed once. Both the history
        records and the table rows are derived from the parsed lines, which are not shuffled.
        """
        load_id = self._loads()
        is_loaded = col("status") == LOADED
        parsed_df = write_table(
            parse_lines(add_line_numbers(lines), self.file_format),
            f"{self.folder}/parsed",
        )
        splits_df = materialize(
            compute_split_totals(parsed_df, stage_path).join(
                file_names_df, "file_name", "left_semi"
            ),
            "splits",
        )
        history_df = summarize_file_loads(splits_df)
        valid_files_df = (
            splits_df.join(history_df.filter(is_loaded), "file_name", "left_semi")
            .select("path", "file_name")
            .distinct()
        )
        records_df = parsed_df.filter("is_record").select("path", "record")
        if splits_df.count() <= MAX_BROADCAST_SPLITS:
            records_df = records_df.join(broadcast(valid_files_df), "path")
        else:
            records_df = skew_safe_join(records_df, valid_files_df, ["path"])
        write_table(
            records_df.select("file_name", "record.*"),
            f"{self.folder}/rows/load={load_id}",
        )

        history_path = f"{self.folder}/history/load={load_id}"
        history_df = write_table(
            history_df.withColumn("last_load_time", current_timestamp()), history_path
        )
        attempted_count, failed_count = history_df.agg(
            count("*"), count_if(~is_loaded)
        ).first()
        if failed_count:
            logger.warning(
                "%d of %d files failed to load; their receipts are in %s",
                failed_count,
                attempted_count,
                history_path,
            )
        return attempted_count

    def _unsettled(self, files_df: DataFrame) -> DataFrame:
        """Filter to pending files: those never loaded successfully and not attempted since they were staged."""
        if self._loads() == 0:
            return files_df
        attempts_df = (
            self.history()
            .select("file_name", "staged_at", "status")
            .toDF("tried_name", "tried_at", "outcome")
        )
        is_processed = (col("outcome") == LOADED) | (
            col("tried_at") >= col("staged_at")
        )
        return files_df.join(
            attempts_df,
            (col("file_name") == col("tried_name")) & is_processed,
            "left_anti",
        )

    def _loads(self) -> int:
        """Return the number of committed loads. Load ids start at 0."""
        started_count = len(
            folders.list_numbered_paths(self.spark, f"{self.folder}/history", "load=")
        )
        if started_count and not is_complete(
            self.spark, f"{self.folder}/history/load={started_count - 1}"
        ):
            return started_count - 1
        return started_count

    def _committed(self, name: str, schema: StructType) -> DataFrame:
        path = f"{self.folder}/{name}"
        folders.make_folder(self.spark, path)
        df = self.spark.read.schema(
            StructType([*schema, StructField("load", IntegerType())])
        ).parquet(path)
        return df.filter(col("load") < self._loads()).drop("load")


def get_employee_table(spark: SparkSession, folder: str) -> StageLoadTable:
    """Return the target table under ``folder`` for staged employee files."""
    return StageLoadTable(spark, f"{folder}/{EMPLOYEE_TABLE}", EMPLOYEE_FILE_FORMAT)
