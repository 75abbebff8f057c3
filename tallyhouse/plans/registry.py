"""Registry of named queries for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    audit,
    credits,
    failover,
    governance,
    loading,
    models,
    sales,
    streams,
    workload,
)

Query = Callable[..., DataFrame]

TOPICS = (
    sales,
    audit,
    workload,
    credits,
    loading,
    governance,
    failover,
    streams,
    models,
)


def get_topic_queries(topic: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a topic module, in definition order."""
    return {
        name: member
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }


def get_description(query_or_topic: Query | ModuleType) -> str:
    """Return the first line of a query's or topic's docstring."""
    return inspect.getdoc(query_or_topic).splitlines()[0]
