"""Replicate tables from a primary site to a replica, and fail back after a failover."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.frames import create_literal_df, union_all
from tallyhouse.jobs.governance import POLICY_TABLE, load_policies
from tallyhouse.operators.changes import (
    count_changes_by,
    count_changes,
    checksums_match,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import new_scratch_path
from tallyhouse.sources.parquet import materialize
from tallyhouse.sources.site import Site

logger = logging.getLogger(__name__)


class IncompleteGroupError(ValueError):
    """A replication group is missing a table required by its members' policies."""


class ReplicaMismatchError(RuntimeError):
    """A table's schema or rows differ between the primary and the replica."""


class OutageScenario(NamedTuple):
    """A table's rows split by write time: before the last refresh, after it, and after the failover."""

    replicated: DataFrame
    stranded: DataFrame
    diverted: DataFrame


class _RefreshResult(NamedTuple):
    table_name: str
    inserted: int
    deleted: int
    row_count: int
    rewritten: bool


def validate_group(primary: Site, table_names: Sequence[str]) -> None:
    """Raise an error if a replication group has governed tables but omits their policy or mapping tables."""
    if not primary.table(POLICY_TABLE).exists():
        return
    policies = load_policies(primary)
    for name in sorted(policies.keys() & set(table_names)):
        row_policy = policies[name].row_policy
        required_tables = (
            {POLICY_TABLE, row_policy.mapping_table} if row_policy else {POLICY_TABLE}
        )
        if missing := sorted(required_tables.difference(table_names)):
            raise IncompleteGroupError(
                f"{name} cannot be replicated without: {', '.join(missing)}"
            )


def refresh_replica(
    primary: Site, replica: Site, table_names: Sequence[str]
) -> DataFrame:
    """Sync the given tables from the primary to the replica, rewriting only those that differ.

    Returns one row per table with the ``inserted`` and ``deleted`` counts (including duplicates), the
    replica's ``row_count`` and whether it was ``rewritten``. Policies are replicated first so that no
    table is ever unprotected. A replica table keeps its old contents until the new write completes,
    and a rerun syncs any tables that still differ.
    """
    table_names = list(dict.fromkeys(table_names))
    validate_group(primary, table_names)

    def refresh(name: str) -> _RefreshResult:
        result = _refresh_table(primary, replica, name)
        logger.info(
            "refreshed %s at %s: %d rows in, %d out",
            name,
            replica.path,
            result.inserted,
            result.deleted,
        )
        return result

    results = [refresh(name) for name in table_names if name == POLICY_TABLE]
    results += run_concurrently(
        primary.spark, refresh, [name for name in table_names if name != POLICY_TABLE]
    )
    schema = "table_name string, inserted bigint, deleted bigint, row_count bigint, rewritten boolean"
    return create_literal_df(primary.spark, results, schema)


def fail_back(standby: Site, primary: Site, table_name: str, by: Column) -> DataFrame:
    """Resync the original primary's table from the standby after an outage and return a reconciliation report.

    The report has one row per value of ``by`` with the primary's ``rows_before``, ``rows_gained``,
    ``rows_lost`` (writes never replicated to the standby) and ``rows_after``. A single diff drives
    both the report and the refresh; a second verifies that the sites match afterwards. If the
    standby's schema changed, all rows count as replaced, as they do in ``refresh_replica``.
    """
    standby_df = standby.read(table_name)
    before_df = primary.read(table_name)
    changes_df = count_changes_by(standby_df, before_df, by).withColumnsRenamed(
        {"inserted": "rows_gained", "deleted": "rows_lost"}
    )
    report_df = materialize(
        union_all(
            [before_df.groupBy(by).agg(F.count("*").alias("rows_before")), changes_df]
        ),
        "failback",
    )

    after_df = before_df
    if (
        standby_df.dtypes != before_df.dtypes
        or not report_df.filter(col("rows_gained") + col("rows_lost") > 0).isEmpty()
    ):
        after_df = primary.table(table_name).replace(standby_df)
        verify_replica(standby, primary, table_name)

    count_columns = ("rows_before", "rows_gained", "rows_lost", "rows_after")
    return (
        union_all(
            [report_df, after_df.groupBy(by).agg(F.count("*").alias("rows_after"))]
        )
        .groupBy(report_df.columns[0])
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns))
    )


def simulate_failover(table_name: str, outage: OutageScenario, by: Column) -> DataFrame:
    """Simulate an outage using two scratch sites and return the reconciliation report from ``fail_back``.

    A drill with real data measures the data loss caused by replication lag and verifies that failback works.
    """
    spark = outage.replicated.sparkSession
    primary, standby = (
        Site(spark, new_scratch_path(spark, label))
        for label in ("drill-primary", "drill-standby")
    )
    primary.table(table_name).replace(outage.replicated)
    refresh_replica(primary, standby, [table_name])
    primary.table(table_name).append(outage.stranded, "before-outage")
    standby.table(table_name).append(outage.diverted, "after-outage")
    return fail_back(standby, primary, table_name, by)


def verify_replica(primary: Site, replica: Site, table_name: str) -> None:
    """Raise an error unless the table has the same schema and rows at both sites, including duplicate counts."""
    primary_df = primary.read(table_name)
    replica_df = replica.read(table_name)
    if primary_df.dtypes != replica_df.dtypes or any(
        count_changes(primary_df, replica_df)
    ):
        raise ReplicaMismatchError(
            f"{table_name} differs between {primary.path} and {replica.path}"
        )


def _refresh_table(primary: Site, replica: Site, name: str) -> _RefreshResult:
    primary_df = primary.read(name)
    target = replica.table(name)
    if not target.exists():
        count = target.replace(primary_df).count()
        return _RefreshResult(
            name, inserted=count, deleted=0, row_count=count, rewritten=True
        )

    replica_df = target.read()
    inserted, deleted = (
        (0, 0)
        if checksums_match(primary_df, replica_df)
        else count_changes(primary_df, replica_df)
    )
    needs_rewrite = inserted + deleted > 0 or primary_df.dtypes != replica_df.dtypes
    if needs_rewrite:
        replica_df = target.replace(primary_df)
    return _RefreshResult(
        name, inserted, deleted, replica_df.count(), rewritten=needs_rewrite
    )
