"""Check every exact query against its DuckDB reference SQL.

Each query runs on sample tables, empty tables, and dirty ("rough") tables with nulls, duplicates and
skewed keys. Broadcast joins are disabled for the dirty tables to exercise the join strategies used at scale.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tallyhouse.plans import models, registry
from tests.support import NO_BROADCAST, assert_matches_sql, settings, get_reference_sql

QUERIES = registry.get_queries_by_name()
EXACT_QUERY_NAMES = [
    name
    for name in QUERIES
    if not name.startswith("approx_") and name not in registry.get_topic_queries(models)
]


def compare(spark: SparkSession, name: str, tables: str, min_rows: int) -> None:
    query = QUERIES[name]
    assert (
        assert_matches_sql(query(spark, tables), get_reference_sql(query), tables)
        >= min_rows
    )


@pytest.fixture(scope="module", params=["sample", "rough", "empty"])
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons on one dataset concurrently, since each uses only one core."""
    input_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    min_rows = 1 if request.param == "sample" else 0
    with settings(
        spark, NO_BROADCAST if request.param == "rough" else {}
    ), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, spark, name, input_dir, min_rows)
            for name in EXACT_QUERY_NAMES
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
