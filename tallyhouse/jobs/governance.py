"""Store governance policies alongside their tables, enforce them on read, and publish data shares."""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.frames import create_literal_df
from tallyhouse.operators.governance import (
    ColumnMask,
    RowPolicy,
    TablePolicy,
    Tag,
    apply_policy,
)
from tallyhouse.policies import ALLOWED_TAG_VALUES
from tallyhouse.sources import folders
from tallyhouse.sources.parquet import write_tables
from tallyhouse.sources.site import Site

# One row per governed table. Stored as a regular site table, so it is replicated like any other.
POLICY_TABLE = "table_policies"
_POLICY_SCHEMA = """
    table_name string,
    tags array<struct<column_name string, tag_name string, tag_value string>>,
    masks array<struct<column_name string, mask string, exempt_roles array<string>>>,
    row_policy struct<
        column_name string, mapping_table string, role_column string, value_column string, exempt_roles array<string>
    >
"""


def store_policies(
    site: Site,
    policies: Mapping[str, TablePolicy],
    allowed_tags: Mapping[str, Collection[str]] = ALLOWED_TAG_VALUES,
) -> None:
    """Upsert policies by table name. Raise ``ValueError`` if a tag value is not allowed."""
    for table_name, policy in policies.items():
        for tag in policy.tags:
            if tag.tag_value not in allowed_tags.get(tag.tag_name, ()):
                raise ValueError(
                    f"{table_name}: {tag.tag_value!r} is not an allowed value of the tag {tag.tag_name}"
                )
    table = site.table(POLICY_TABLE)
    merged_policies = {**(load_policies(site) if table.exists() else {}), **policies}
    rows = [
        (table_name, *asdict(policy).values())
        for table_name, policy in merged_policies.items()
    ]
    table.replace(create_literal_df(site.spark, rows, _POLICY_SCHEMA).coalesce(1))


def load_policies(site: Site) -> dict[str, TablePolicy]:
    """Load the site's policies by table name. Fail closed: a missing policy table raises an error."""
    return {
        row.table_name: _policy_from_row(row)
        for row in site.read(POLICY_TABLE).collect()
    }


class GovernedReader:
    """Reads a site's tables as a given role, enforcing the policies loaded when the reader was created."""

    def __init__(self, site: Site):
        self.site = site
        self.policies = load_policies(site)

    def read_as(self, table_name: str, role: str | None) -> DataFrame:
        """Read a table with the role's row filters and masks applied. Tables without a policy are unrestricted."""
        policy = self.policies.get(table_name, TablePolicy())
        return apply_policy(self.site.read(table_name), policy, role, self.site.read)


def publish_share(
    tables: Mapping[str, DataFrame],
    policies: Mapping[str, TablePolicy],
    members: Sequence[str],
    role: str,
    share_path: str,
) -> dict[str, DataFrame]:
    """Publish ``members`` as a new share version with policies applied for ``role``, and return the written tables.

    ``tables`` also supplies the mapping tables that row policies need; those are not shared. Version ``n`` has
    one directory per member under ``<share_path>/<n>`` and is committed by a single marker file once all members
    are written. Tables in earlier versions are then truncated, since the consumer may no longer be authorized
    to read their rows.
    """
    shared_tables = {
        name: apply_policy(
            tables[name], policies.get(name, TablePolicy()), role, tables.get
        )
        for name in members
    }
    spark = next(iter(tables.values())).sparkSession
    start_markers = folders.list_numbered_paths(spark, f"{share_path}/_begun")
    version = max(start_markers, default=0) + 1
    manifest = json.dumps(
        {name: df.schema.json() for name, df in shared_tables.items()}
    )
    folders.write_marker(spark, f"{share_path}/_begun/{version}", manifest)
    published_tables = write_tables(spark, shared_tables, f"{share_path}/{version}")
    folders.write_marker(spark, f"{share_path}/_current/{version}", manifest)

    for old_version in sorted(
        start_markers.keys()
        - folders.list_numbered_paths(spark, f"{share_path}/_withdrawn").keys()
    ):
        schemas = _read_manifest_schemas(spark, start_markers[old_version])
        empty_tables = {
            name: create_literal_df(spark, [], schema)
            for name, schema in schemas.items()
        }
        write_tables(spark, empty_tables, f"{share_path}/{old_version}")
        folders.write_marker(spark, f"{share_path}/_withdrawn/{old_version}")
    return published_tables


def read_share(spark: SparkSession, share_path: str) -> dict[str, DataFrame]:
    """Read the tables in a share's current version, keyed by name."""
    commit_markers = folders.list_numbered_paths(spark, f"{share_path}/_current")
    if not commit_markers:
        raise FileNotFoundError(f"nothing has been published at {share_path}")
    version_path = f"{share_path}/{max(commit_markers)}"
    schemas = _read_manifest_schemas(spark, commit_markers[max(commit_markers)])
    return {
        name: spark.read.schema(schema).parquet(f"{version_path}/{name}")
        for name, schema in schemas.items()
    }


def _read_manifest_schemas(
    spark: SparkSession, marker_path: str
) -> dict[str, StructType]:
    manifest = json.loads(folders.read_marker(spark, marker_path))
    return {
        name: StructType.fromJson(json.loads(schema_json))
        for name, schema_json in manifest.items()
    }


def _policy_from_row(row: Row) -> TablePolicy:
    def to_kwargs(entry: Row) -> dict:
        return entry.asDict() | {"exempt_roles": tuple(entry.exempt_roles)}

    return TablePolicy(
        tags=tuple(Tag(**tag.asDict()) for tag in row.tags),
        masks=tuple(ColumnMask(**to_kwargs(mask)) for mask in row.masks),
        row_policy=row.row_policy and RowPolicy(**to_kwargs(row.row_policy)),
    )
