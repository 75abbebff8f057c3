"""Parse and validate the lines of delimited files into typed records.

All functions take ``lines`` with the columns ``file_name``, ``line_no`` (1-based) and
``line_text``. Fields map to schema columns by position, with no quoting or trimming. Loads
are all-or-nothing per file: a single malformed line fails the whole file.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    format_string,
    get,
    octet_length,
    raise_error,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructType

from tallyhouse.operators.ingest import LOAD_FAILED, LOADED
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.parquet import materialize


@dataclass(frozen=True)
class FileFormat:
    """Format options for a delimited file: schema, separator, header flag and null tokens."""

    schema: StructType
    separator: str = ","
    header: bool = True
    null_tokens: tuple[str, ...] = ("", "NULL", "null")


def rejected_lines(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return malformed lines with a ``reason``: ``field_count``, or the first column that fails to parse."""
    # Use explode because a filter would be pushed below the split, re-evaluating the split for every field.
    reason = explode(when(col("reason").isNotNull(), array("reason"))).alias("reason")
    return _with_rejection_reason(lines, file_format).select(
        "file_name", "line_no", reason, "line_text"
    )


def summarize_file_loads(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return one row per file with its uncompressed size, record and error counts, and load status."""
    return with_load_status(
        parse_lines(lines, file_format).groupBy("file_name").agg(*line_aggregates())
    )


def parse_lines(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse each line, replacing ``line_text`` with ``size``, ``is_record``, ``reason`` and a typed ``record``."""
    return _with_rejection_reason(lines, file_format).select(
        *(name for name in lines.columns if name != "line_text"),
        (octet_length("line_text") + 1).alias("size"),
        _is_record(file_format).alias("is_record"),
        "reason",
        struct(*_typed_fields(file_format)).alias("record"),
    )


def line_aggregates() -> list[Column]:
    """Return the aggregate expressions that build a file's load summary from ``parse_lines`` output."""
    return [
        F.sum("size").alias("file_size"),
        count_if("is_record").alias("rows_parsed"),
        count("reason").alias("errors_seen"),
        F.min(when(col("reason").isNotNull(), col("line_no"))).alias(
            "first_error_line"
        ),
    ]


def with_load_status(file_stats: DataFrame) -> DataFrame:
    """Add the load ``status`` and loaded ``row_count`` to each file's ``line_aggregates`` results."""
    is_valid = col("errors_seen") == 0
    status = when(is_valid, LOADED).otherwise(LOAD_FAILED)
    return file_stats.withColumns(
        {"status": status, "row_count": when(is_valid, col("rows_parsed")).otherwise(0)}
    )


def parse_records_strict(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return only the typed fields. A malformed line fails the query regardless of which columns are selected."""
    message = format_string(
        "a line of %s is malformed: %s does not fit", "file_name", "reason"
    )
    # Explode determines the row count, so the optimizer can neither prune the check nor push filters below it.
    validated_fields = explode(
        when(col("reason").isNull(), array("_fields")).otherwise(raise_error(message))
    )
    validated = _with_rejection_reason(
        lines.filter(_is_record(file_format)), file_format
    ).select(validated_fields.alias("_fields"))
    return validated.select(*_typed_fields(file_format))


def accepted_lines(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return the lines of files that have no malformed lines.

    The failed file names are materialized first, so the planner knows how small that side of
    the join is and can avoid shuffling the lines.
    """
    failed_files = materialize(
        rejected_lines(lines, file_format).select("file_name").distinct(),
        "failed-files",
    )
    return skew_safe_join(lines, failed_files, ["file_name"], "left_anti")


def accepted_records(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return the typed records of files that have no malformed lines."""
    return typed_records(accepted_lines(lines, file_format), file_format)


def typed_records(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Drop headers and replace ``line_text`` with typed fields. Assumes the files are already validated."""
    records = _split_fields(lines.filter(_is_record(file_format)), file_format)
    return records.select(
        *(name for name in lines.columns if name != "line_text"),
        *_typed_fields(file_format),
    )


def _typed_fields(file_format: FileFormat) -> list[Column]:
    columns = enumerate(file_format.schema)
    return [
        _field(index, file_format).try_cast(column.dataType).alias(column.name)
        for index, column in columns
    ]


def _is_record(file_format: FileFormat) -> Column:
    return col("line_no") > int(file_format.header)


def _split_fields(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    return lines.withColumn(
        "_fields", split("line_text", re.escape(file_format.separator))
    )


def _field(index: int, file_format: FileFormat) -> Column:
    raw_value = get("_fields", index)
    return when(~raw_value.isin(*file_format.null_tokens), raw_value)


def _with_rejection_reason(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Add a ``reason`` column, which is null for headers and valid lines."""
    reason = when(~_is_record(file_format), None).when(
        size("_fields") != len(file_format.schema), "field_count"
    )
    for index, column in enumerate(file_format.schema):
        if not isinstance(column.dataType, StringType):
            raw_value = _field(index, file_format)
            reason = reason.when(
                raw_value.isNotNull() & ~_is_parseable(raw_value, column.dataType),
                column.name,
            )
    return _split_fields(lines, file_format).withColumn("reason", reason)


def _is_parseable(raw_value: Column, data_type: DataType) -> Column:
    """Check that ``raw_value`` is valid for the type. A cast alone would accept '2024' as a date and round '1.5'."""
    is_castable = raw_value.try_cast(data_type).isNotNull()
    if isinstance(data_type, DateType):
        return raw_value.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & is_castable
    if isinstance(data_type, DecimalType):
        integer_pattern = f"[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}"
        fraction_pattern = (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return (
            raw_value.rlike(rf"\A-?{integer_pattern}{fraction_pattern}\z") & is_castable
        )
    return is_castable
