"""Helpers for running NumPy code in Spark tasks: input columns, bounded chunks and intermediate tables."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import tallyhouse
from tallyhouse.session import estimate_size_bytes, setting
from tallyhouse.sources import folders

BATCH_BYTES = 4 << 20
# Texts are processed in chunks of about this size, so that per-byte arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# A table below this size may be a single Parquet row group, which cannot be split across tasks.
ONE_ROW_GROUP_BYTES = 64 << 20

_BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARCHIVE = "tallyhouse.zip"


def to_valid_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, repartitioning small inputs across the cluster."""
    return spread(
        documents.select(
            col("doc_id").cast("long").alias("doc_id"), to_valid_text().alias("text")
        )
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame to the default parallelism. A large one keeps its input partitioning."""
    if estimate_size_bytes(df) > ONE_ROW_GROUP_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as zstd Parquet in the shared scratch folder and clean up its obsolete shuffle files."""
    spark = df.sparkSession
    path = folders.new_scratch_path(df.sparkSession, label)
    with setting(spark, _RELEASE_SHUFFLES, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes, or list items, of ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        chunk_ids = (
            np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64) // size
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, count in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, count)


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields the columns of ``schema`` as arrays or lists."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in work(batches)
        )

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame, key: str, work: Callable[[pa.Table], Iterable], schema: str
) -> DataFrame:
    """Wrap ``applyInArrow`` for a function that returns the columns of ``schema``. Callers must bound group size."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.table(list(work(group)), schema=arrow_schema)

    return df.groupBy(key).applyInArrow(run, schema)


def map_group_batches(
    df: DataFrame,
    key: str,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but stream one group at a time, so a whole group need not fit in memory."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in work(batches)
        )

    return df.groupBy(key).applyInArrow(run, schema)


def map_texts(
    spark: SparkSession,
    text: Column,
    work: Callable[[list], Iterable],
    result_type: str,
) -> Column:
    """Apply ``work`` to chunks of texts in an Arrow UDF, returning a column with one value per text."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def run(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], "text")
        results = [
            pa.array(work(chunk["text"].to_pylist()), arrow_type) for chunk in chunks
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return run(text)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to Python workers, and set a small Arrow batch size unless one is already configured.

    The JVM and the worker hold several off-heap copies of each batch, which is costly at Spark's default size.
    """
    if spark.conf.get(_BATCH_SIZE, None) is None:
        spark.conf.set(_BATCH_SIZE, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(tallyhouse.__file__).parent
    if not package_dir.is_dir() or any(
        path.endswith(f"/{_ARCHIVE}") for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{folders.new_scratch_path(spark, 'library', lasting=True)}/{_ARCHIVE}"
    folders.write_marker(spark, path, buffer.getvalue())
    sc.addPyFile(folders.qualify_path(spark, path))
