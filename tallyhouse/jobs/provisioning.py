"""Provision the retail tables at a site."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import create_literal_df, require_columns
from tallyhouse.operators.changes import redate_latest_orders
from tallyhouse.policies import (
    SEGMENT_MAPPING_SCHEMA,
    SEGMENT_MAPPING_TABLE,
    SEGMENTS_BY_ROLE,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.site import Site

# The retail tables and the columns that downstream jobs require.
RETAIL_TABLES = {
    "customer": ("c_custkey", "c_nationkey", "c_mktsegment"),
    "lineitem": ("l_orderkey",),
    "nation": ("n_nationkey", "n_name"),
    "orders": ("o_orderkey", "o_custkey", "o_orderdate"),
    "part": ("p_partkey",),
    "region": ("r_regionkey",),
    "supplier": ("s_suppkey",),
}


def snapshot_tables(
    sources: Mapping[str, DataFrame], site: Site
) -> dict[str, DataFrame]:
    """Copy each source table that is missing or incomplete at the site, and return all snapshots by name."""
    snapshots = run_concurrently(
        site.spark,
        lambda name: site.table(name).create_if_missing(sources[name]),
        sources,
    )
    return dict(zip(sources, snapshots, strict=True))


def build_segment_mapping(
    spark: SparkSession, segments: Mapping[str, Sequence[str]] = SEGMENTS_BY_ROLE
) -> DataFrame:
    """Return one row per sales role and market segment that the role can access."""
    pairs = [
        (role, segment) for role, allowed in segments.items() for segment in allowed
    ]
    return create_literal_df(spark, pairs, "sales_role string, market_segment string")


def reset_segment_mapping(
    site: Site, segments: Mapping[str, Sequence[str]] = SEGMENTS_BY_ROLE
) -> DataFrame:
    """Overwrite the mapping table. A value over 30 characters fails the write and leaves the table unchanged."""
    mapping_df = build_segment_mapping(site.spark, segments).coalesce(1)
    return site.table(SEGMENT_MAPPING_TABLE).overwrite_rows(
        mapping_df, SEGMENT_MAPPING_SCHEMA
    )


def provision_retail_tables(
    sources: Mapping[str, DataFrame], site: Site, as_of: datetime
) -> dict[str, DataFrame]:
    """Snapshot the source tables and reset the segment mapping.

    The latest orders are redated to the day before ``as_of`` during the copy, so they are written
    once and a rerun cannot redate additional orders. Returns the stored tables by name.
    """
    for name, required_columns in RETAIL_TABLES.items():
        if name not in sources:
            raise ValueError(f"the source table {name} is missing")
        require_columns(sources[name], name, required_columns)
    snapshots = snapshot_tables(
        {**sources, "orders": redate_latest_orders(sources["orders"], as_of)}, site
    )
    return {**snapshots, SEGMENT_MAPPING_TABLE: reset_segment_mapping(site)}
