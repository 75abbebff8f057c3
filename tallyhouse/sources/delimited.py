"""Read delimited files directly, and export CSV without losing characters or numeric precision."""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from tallyhouse.operators.records import FileFormat, parse_records_strict
from tallyhouse.sources import folders

# Quotes are doubled as in RFC 4180, so a backslash is an ordinary character.
_CSV_EXPORT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def read_delimited(
    spark: SparkSession, path: str, file_format: FileFormat
) -> DataFrame:
    """Read plain or compressed delimited files in place as typed rows.

    This is a single lazy scan for files that are expected to be valid. The header is a file's first line, even if
    it is blank. Any other line that would fail a load fails the query. To reject invalid files and load the rest,
    use ``jobs.loading.StageLoadTable``.
    """
    return parse_records_strict(
        add_line_numbers(read_lines(spark, path)).withColumnRenamed(
            "path", "file_name"
        ),
        file_format,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line under ``path`` as ``line_text``, with ``file_metadata_columns`` and its ``split`` offset."""
    text_df = spark.read.text(path, recursiveFileLookup=True)
    split_offset = col("_metadata.file_block_start").alias("split")
    return text_df.select(
        *file_metadata_columns(), split_offset, col("value").alias("line_text")
    )


def file_metadata_columns() -> list[Column]:
    """Return columns for the source file's ``path`` and modification time (``staged_at``)."""
    return [
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time").alias("staged_at"),
    ]


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of ``read_lines``, starting at 1 in a file's first split and at 2 in the others.

    Line 1 is therefore always the header. Text files have no row index, and a window would shuffle all lines.
    Splits are read in order, so a counter that resets per split suffices. Only the split's hash is sent to Python.
    """

    @arrow_udf("bigint")
    def number_split_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_split, rows_seen = None, 0
        for split_hashes in (batch.to_numpy() for batch in batches if len(batch)):
            indices = np.arange(len(split_hashes))
            is_split_start = np.append(
                split_hashes[0] != current_split, split_hashes[1:] != split_hashes[:-1]
            )
            row_numbers = (
                indices
                + 1
                - np.maximum.accumulate(np.where(is_split_start, indices, -rows_seen))
            )
            current_split = split_hashes[-1]
            rows_seen = row_numbers[-1]
            yield pa.array(row_numbers)

    split_row_number = number_split_rows.asNondeterministic()(xxhash64("path", "split"))
    return lines_df.withColumn(
        "line_no", split_row_number + (col("split") > 0).cast("int")
    )


def export_csv(
    df: DataFrame, folder: str, as_of: datetime, prefix: str = "orders"
) -> DataFrame:
    """Overwrite the CSV folder ``<prefix>_<yyyyMMdd>`` with ``df`` and read the exported rows back.

    Every part file has a header. Nulls and empty strings are both written as empty fields and read back as null.
    """
    path = folders.safe_join_path(folder, f"{prefix}_{as_of:%Y%m%d}")
    df.write.options(**_CSV_EXPORT_OPTIONS, emptyValue="").csv(path, mode="overwrite")
    return df.sparkSession.read.options(**_CSV_EXPORT_OPTIONS).csv(
        path, df.schema, multiLine=True, mode="FAILFAST"
    )
