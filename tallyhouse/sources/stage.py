"""Read and write the stage, a directory of delimited files to be loaded.

Any plain or compressed text file in the stage is a staged file, identified by its relative path.
``stage_files`` writes gzip files from a DataFrame of lines. Gzip is not splittable, so large
files are written in chunks, which readers reassemble under the original file name::

    <stage>/west/hires.csv.gz                                    the file west/hires.csv.gz
    <stage>/<delivery>/shard=7/piece=0-staff.csv.gz/part-*.gz    the first chunk of staff.csv.gz
    <stage>/<delivery>/shard=3/piece=1-staff.csv.gz/part-*.gz    the second chunk of staff.csv.gz
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    try_url_decode,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.records import FileFormat, line_aggregates, with_load_status
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources import folders
from tallyhouse.sources.delimited import file_metadata_columns
from tallyhouse.sources.parquet import append_once, materialize

LINES_PER_CHUNK = 100_000
# Chunks are hashed into at least this many shard directories, so Spark lists a delivery with
# one task per shard instead of one per chunk.
MIN_SHARDS = 64

# Captures the delivery directory, chunk index and escaped file name from a chunk's path.
_CHUNK_PATH_PATTERN = r"\A(.*)/shard=[0-9]+/piece=([0-9]+)-([^/]+)/[^/]+\z"


def stage_files(
    lines_df: DataFrame,
    stage_dir: str,
    delivery: str,
    file_format: FileFormat,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Write ``lines_df`` (``file_name``, ``line_no``, ``line_text``) to the stage as gzip files.

    The write is atomic and idempotent per ``delivery``. If the format has a header, every chunk
    after a file's first also gets a header row, so each chunk is a standalone CSV file.
    """
    spark = lines_df.sparkSession
    target_path = folders.safe_join_path(stage_dir, delivery)
    temp_path = f"{stage_dir}/_{delivery}"
    if folders.exists(spark, target_path):
        return
    num_partitions = get_shuffle_partitions(spark)
    (
        _split_into_chunks(lines_df, file_format, lines_per_piece)
        .withColumn(
            "shard", pmod(xxhash64("piece"), lit(max(num_partitions, MIN_SHARDS)))
        )
        .repartition(num_partitions, "shard")
        .sortWithinPartitions("shard", "piece", "line_no")
        .select("shard", "piece", "line_text")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
        .partitionBy("shard", "piece")
        .text(temp_path, compression="gzip")
    )
    folders.atomic_rename(spark, temp_path, target_path)


def stage_new_files(
    lines_df: DataFrame, stage_dir: str, manifest_path: str, file_format: FileFormat
) -> None:
    """Stage the files in ``lines_df`` whose (``file_name``, ``staged_at``) key is not yet in the manifest table.

    The manifest is updated last. A crash before then only restages the files; no file name is loaded twice.
    """
    spark = lines_df.sparkSession
    key_columns = ["file_name", "staged_at"]
    if folders.exists(spark, manifest_path):
        manifest_df = spark.read.schema(lines_df.select(key_columns).schema).parquet(
            manifest_path, recursiveFileLookup=True
        )
        new_files_df = materialize(
            lines_df.select(key_columns).subtract(manifest_df).select("file_name"),
            "new-files",
        )
        lines_df = skew_safe_join(lines_df, new_files_df, ["file_name"], "left_semi")
    if not lines_df.isEmpty():
        delivery = uuid.uuid4().hex
        stage_files(lines_df, stage_dir, delivery, file_format)
        append_once(lines_df.select(key_columns).distinct(), manifest_path, delivery)


def list_staged_files(spark: SparkSession, stage_dir: str) -> DataFrame:
    """List the ``file_name`` and ``staged_at`` of each staged file or chunk without reading its contents."""
    folders.make_folder(spark, stage_dir)
    return _parse_stage_listing(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(stage_dir),
        stage_dir,
    )


def stream_staged_files(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Return the streaming equivalent of ``list_staged_files``."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _parse_stage_listing(
        folders.create_file_stream_reader(spark, stage_dir).load(
            format="binaryFile", schema=schema
        ),
        stage_dir,
    )


def compute_split_totals(parsed_df: DataFrame, stage_dir: str) -> DataFrame:
    """Compute ``line_aggregates`` for each input split of the parsed files, with its ``path`` and ``file_name``.

    ``first_error_line`` is offset by the line counts of preceding splits, making it relative to the whole file.
    Only the aggregates are sorted, never the lines. If a file name was staged more than once, the latest copy is used.
    """
    splits_df = parsed_df.groupBy("path", "split", "staged_at").agg(
        *line_aggregates(),
        count("*").alias("lines"),
        F.max("line_no").alias("last_line"),
        F.sum(when(col("line_no") == 1, col("size")).otherwise(0)).alias("header_size"),
    )
    has_repeated_header = (
        (col("piece") > 0) & (col("lines") > col("rows_parsed"))
    ).cast("int")
    latest_copy = F.max(struct("staged_at", "copy")).over(
        Window.partitionBy("file_name")
    )
    file_window = Window.partitionBy("file_name").orderBy("piece", "split")
    cumulative_lines = F.sum(col("lines") - has_repeated_header).over(file_window)
    latest_df = (
        _parse_staged_paths(splits_df, stage_dir)
        .withColumn("newest", latest_copy)
        .filter(col("copy") == col("newest.copy"))
    )
    return latest_df.select(
        "path",
        "file_name",
        "newest.staged_at",
        (col("file_size") - has_repeated_header * col("header_size")).alias(
            "file_size"
        ),
        "rows_parsed",
        "errors_seen",
        (col("first_error_line") + cumulative_lines - col("last_line")).alias(
            "first_error_line"
        ),
    )


def summarize_file_loads(splits_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_split_totals`` into one load result per file."""
    sum_exprs = (
        F.sum(name).alias(name) for name in ("file_size", "rows_parsed", "errors_seen")
    )
    first_error = F.min("first_error_line").alias("first_error_line")
    return with_load_status(
        splits_df.groupBy("file_name", "staged_at").agg(*sum_exprs, first_error)
    )


def _split_into_chunks(
    lines_df: DataFrame, file_format: FileFormat, lines_per_piece: int
) -> DataFrame:
    """Assign each line a chunk ID (``piece``) and add the header, if any, as line 0 of each continuation chunk."""
    line_index = col("line_no") - 1
    chunk_id = concat_ws(
        "-", call_function("div", line_index, lit(lines_per_piece)), "file_name"
    )
    needs_header = (
        (line_index > 0) & (line_index % lines_per_piece == 0) & file_format.header
    )
    header = file_format.separator.join(file_format.schema.names)
    line_numbers = when(needs_header, array(lit(0), "line_no")).otherwise(
        array("line_no")
    )
    chunked_df = lines_df.select(
        chunk_id.alias("piece"), "line_text", explode(line_numbers).alias("line_no")
    )
    return chunked_df.withColumn(
        "line_text", when(col("line_no") == 0, header).otherwise(col("line_text"))
    )


def _parse_stage_listing(listing_df: DataFrame, stage_dir: str) -> DataFrame:
    return _parse_staged_paths(
        listing_df.select(*file_metadata_columns()), stage_dir
    ).select("file_name", "staged_at")


def _parse_staged_paths(files_df: DataFrame, stage_dir: str) -> DataFrame:
    """Derive ``file_name``, ``piece`` and ``copy`` from ``path``. All chunks of a staged file share one ``copy``."""
    delivery_dir, chunk_index, escaped_name = (
        regexp_extract("path", _CHUNK_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    is_chunk = col("path").rlike(_CHUNK_PATH_PATTERN)
    # Paths are URIs: strip the scheme, optional host and stage directory to get the relative file name.
    stage_prefix = rf"\A[^/]*(//[^/]*)?+(/[^/]+){{{folders.depth(files_df.sparkSession, stage_dir)}}}/"
    relative_path = _percent_decode(regexp_replace("path", stage_prefix, ""))
    # A chunk's file name is escaped twice: as a partition value, and as part of the URI.
    source_file_name = _percent_decode(_percent_decode(escaped_name))
    return files_df.withColumns(
        {
            "file_name": when(is_chunk, source_file_name).otherwise(relative_path),
            "piece": when(is_chunk, chunk_index.try_cast("bigint")).otherwise(0),
            "copy": when(is_chunk, delivery_dir).otherwise(col("path")),
        }
    )


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Unlike form decoding, this preserves ``+`` as a literal."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
