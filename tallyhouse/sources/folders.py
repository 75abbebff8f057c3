"""Folder and marker file utilities for any Hadoop-compatible file system.

Scratch folders are created under ``spark.checkpoint.dir``. Those created in a ``temporary_scratch`` block are
deleted on exit, and the rest are subject to the cluster's retention policy. This module deletes nothing else.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# File streams stop tracking files older than this, so a low value would skip new files with old timestamps.
MAX_FILE_AGE = "36500d"

# SparkContext local property, scoped to one thread and inherited by the concurrent jobs it starts.
_TEMPORARY_FOLDER_KEY = "tallyhouse.temporaryFolder"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Return a unique path in the shared folder. Set ``lasting`` to exempt it from ``temporary_scratch`` cleanup."""
    sc = spark.sparkContext
    temp_folder = None if lasting else sc.getLocalProperty(_TEMPORARY_FOLDER_KEY)
    parent = temp_folder or f"{get_shared_folder(spark)}/tallyhouse-{sc.applicationId}"
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Create a folder for a ``with`` block's intermediate tables and delete it on exit, even on failure.

    DataFrames built in the block may depend on those tables, so write them out before it exits. Blocks can be
    nested and are isolated between threads.
    """
    sc = spark.sparkContext
    folder = new_scratch_path(spark, "step", lasting=True)
    outer_folder = sc.getLocalProperty(_TEMPORARY_FOLDER_KEY)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    sc.setLocalProperty(_TEMPORARY_FOLDER_KEY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_TEMPORARY_FOLDER_KEY, outer_folder)
        file_system.delete(hadoop_path, True)


def safe_join_path(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, rejecting names that could allow path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '_', '.' and '-'"
        )
    return f"{folder}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_numbered_paths(
    spark: SparkSession, folder: str, prefix: str = ""
) -> dict[int, str]:
    """Return the paths in ``folder`` named ``<prefix><number>``, keyed by number."""
    matches = (
        re.fullmatch(rf"{re.escape(prefix)}(-?[0-9]+)", name)
        for name in list_names(spark, folder)
    )
    return {int(match[1]): f"{folder}/{match[0]}" for match in matches if match}


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def create_file_stream_reader(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader for ``folder``, limited to ``max_files`` per micro-batch."""
    make_folder(spark, folder)
    reader = spark.readStream.options(
        path=folder, recursiveFileLookup="true", maxFileAge=MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def atomic_rename(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Atomically rename ``source_path`` to ``target_path``, failing if the target exists."""
    file_system, hadoop_target = _resolve_hadoop_path(spark, target_path)
    if file_system.exists(hadoop_target):
        raise FileExistsError(target_path)
    file_system.mkdirs(hadoop_target.getParent())
    if not file_system.rename(
        _resolve_hadoop_path(spark, source_path)[1], hadoop_target
    ):
        raise OSError(f"could not rename {source_path} to {target_path}")


def write_marker(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Atomically create a small marker file."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    atomic_rename(spark, temp_path, path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text of a marker file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
