"""Spark session utilities: configuration, size estimation and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when neither the caller nor the cluster has set a value.
DEFAULT_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which do not affect query results."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return _estimate_plan_size_bytes(rows._jdf.queryExecution().optimizedPlan())


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold, without triggering a job.

    The optimizer's estimate accounts for join fan-out but not for exploded rows, so plans with a generator
    never count as small. To check derived rows by their actual size, ``materialize`` them first.
    """
    spark = rows.sparkSession
    plan = rows._jdf.queryExecution().optimizedPlan()
    if _estimate_plan_size_bytes(plan) > _get_broadcast_threshold(spark):
        return False
    return not plan.containsPattern(
        getattr(
            spark._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
        ).GENERATE()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` fit the broadcast threshold uncompressed. Triggers a job if ``is_small`` passes.

    ``is_small`` relies on file size, which can be a hundredth of the uncompressed size. This check uses the
    JSON-encoded length instead, where the column names approximate Spark's per-value overhead.
    """
    if not is_small(rows):
        return False
    row_bytes = octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_threshold(
        rows.sparkSession
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``job`` for each item in a thread pool, so that short jobs share the cluster.

    Results preserve the order of ``items``. The threads inherit the caller's job group and
    scheduler pool, and the first failure is raised once all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def side_by_side(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using ``run_concurrently``."""
    return run_concurrently(spark, lambda job: job(), jobs)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimate_plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
