"""Replicate a failover group from one account to another."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyhouse.frames import union_all
from tallyhouse.operators.changes import diff_replica
from tallyhouse.operators.failover import (
    GRANT_KEY_COLUMNS,
    filter_grants_by_members,
    group_members,
    external_references,
)
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.objects import filter_undeleted
from tallyhouse.session import run_concurrently, side_by_side
from tallyhouse.sources.account import (
    DIRECTORY_TABLE,
    GRANTS_TABLE,
    OBJECTS_TABLE,
    RECEIVED_GROUPS_TABLE,
    Account,
)
from tallyhouse.sources.parquet import materialize

logger = logging.getLogger(__name__)


class UnknownGroupError(ValueError):
    """Raised when a group exists on the target but not the source, since a refresh would delete the replica."""


def replicate_group(group_name: str, source: Account, target: Account) -> DataFrame:
    """Sync a group from ``source`` to ``target`` and return the target's ``build_group_report``.

    Membership is resolved from the source's rules on every call. Members' catalog entries, their tables and the
    grants between them are written, and former members are removed. Everything else on the target is preserved,
    so the sites can swap roles after a failover. A table is written only if its rows or schema differ.

    The object catalog identifies former members, so it is overwritten after the tables and grants. This makes an
    interrupted refresh safe to rerun.
    """
    matches_group = col("object_name") == group_name
    definition_df = materialize(_read_groups(source).filter(matches_group), "group")
    is_initial_sync = not target.table(OBJECTS_TABLE).exists()
    if definition_df.isEmpty():
        if (
            not is_initial_sync
            and not _read_groups(target).filter(matches_group).isEmpty()
        ):
            raise UnknownGroupError(f"{source.path} does not define {group_name}")
        logger.warning(
            "neither site defines %s, so there is nothing to replicate", group_name
        )

    members = _resolve_members(source, definition_df)
    source_metadata = _read_member_metadata(source, members)
    retained_metadata = (
        {} if is_initial_sync else _get_retained_metadata(target, group_name, members)
    )
    if target.table(RECEIVED_GROUPS_TABLE).exists():
        retained_metadata[RECEIVED_GROUPS_TABLE] = target.read(
            RECEIVED_GROUPS_TABLE
        ).filter(~matches_group)

    def write_metadata(name: str, df: DataFrame) -> None:
        target.table(name).replace(
            union_all([df, retained_metadata[name]])
            if name in retained_metadata
            else df
        )

    side_by_side(
        source.spark,
        lambda: write_metadata(
            DIRECTORY_TABLE,
            _copy_changed_tables(source, target, source_metadata[DIRECTORY_TABLE]),
        ),
        lambda: write_metadata(GRANTS_TABLE, source_metadata[GRANTS_TABLE]),
    )
    write_metadata(OBJECTS_TABLE, members)
    write_metadata(RECEIVED_GROUPS_TABLE, definition_df)
    return build_group_report(target, group_name)


def build_group_report(site: Account, group_name: str) -> DataFrame:
    """Return each group member at ``site`` with its counts of table rows, grants held and external references."""
    members = _resolve_members(
        site, _read_groups(site).filter(col("object_name") == group_name)
    )
    metadata = _read_member_metadata(site, members)
    join_keys = ["object_type", "object_name"]
    table_dfs = site.rows_by_schema(metadata[DIRECTORY_TABLE]).values()
    grants_and_rows_df = union_all(
        [
            metadata[GRANTS_TABLE]
            .select("grantee_type", "grantee_name", lit(False))
            .toDF(*join_keys, "is_row"),
            *(
                df.select(lit("TABLE"), "table_name", lit(True)).toDF(
                    *join_keys, "is_row"
                )
                for df in table_dfs
            ),
        ]
    )
    counts_df = grants_and_rows_df.groupBy(join_keys).agg(
        count_if("is_row").alias("rows"), count_if(~col("is_row")).alias("grants")
    )
    dangling_df = (
        external_references(members)
        .groupBy("object_id")
        .agg(count("*").alias("dangling_count"))
    )
    report_df = skew_safe_join(members, counts_df, join_keys, "left").join(
        dangling_df, "object_id", "left"
    )
    return report_df.fillna(0, ["rows", "grants", "dangling_count"]).select(
        "object_id",
        *join_keys,
        when(col("object_type") == "TABLE", col("rows")).alias("row_count"),
        col("grants").alias("grant_count"),
        "dangling_count",
    )


def _read_groups(site: Account) -> DataFrame:
    """Read a site's local and replicated groups. Local definitions take precedence on name conflicts."""
    local_groups_df = filter_undeleted(site.read(OBJECTS_TABLE), "FAILOVER_GROUP")
    if not site.table(RECEIVED_GROUPS_TABLE).exists():
        return local_groups_df
    return union_all(
        [
            local_groups_df,
            site.read(RECEIVED_GROUPS_TABLE).join(
                local_groups_df, "object_name", "left_anti"
            ),
        ]
    )


def _resolve_members(site: Account, groups_df: DataFrame) -> DataFrame:
    return materialize(group_members(site.read(OBJECTS_TABLE), groups_df), "members")


def _read_member_metadata(site: Account, members: DataFrame) -> dict[str, DataFrame]:
    """Return a site's object catalog, grants and table directory, filtered to ``members``."""
    table_names_df = members.filter(col("object_type") == "TABLE").select(
        col("object_name").alias("table_name")
    )
    entries_df = site.directory().join(
        table_names_df.distinct(), "table_name", "left_semi"
    )
    return {
        OBJECTS_TABLE: members,
        GRANTS_TABLE: filter_grants_by_members(site.read(GRANTS_TABLE), members),
        DIRECTORY_TABLE: entries_df,
    }


def _get_retained_metadata(
    target: Account, group_name: str, members: DataFrame
) -> dict[str, DataFrame]:
    """Return the target's metadata, excluding incoming ``members`` and former members in no other replicated group."""
    matches_group = col("object_name") == group_name
    previous_metadata = _read_member_metadata(
        target, _resolve_members(target, _read_groups(target).filter(matches_group))
    )
    received_df = (
        target.read(RECEIVED_GROUPS_TABLE)
        if target.table(RECEIVED_GROUPS_TABLE).exists()
        else members.limit(0)
    )
    other_metadata = _read_member_metadata(
        target, _resolve_members(target, received_df.filter(~matches_group))
    )
    incoming_metadata = _read_member_metadata(target, members)

    def get_retained_rows(name: str, existing_df: DataFrame, *keys: str) -> DataFrame:
        excluded_keys_df = (
            previous_metadata[name]
            .select(*keys)
            .subtract(other_metadata[name].select(*keys))
            .union(incoming_metadata[name].select(*keys))
        )
        return skew_safe_join(existing_df, excluded_keys_df, keys, "left_anti")

    return {
        OBJECTS_TABLE: get_retained_rows(
            OBJECTS_TABLE, target.read(OBJECTS_TABLE), "object_id"
        ),
        GRANTS_TABLE: get_retained_rows(
            GRANTS_TABLE, target.read(GRANTS_TABLE), *GRANT_KEY_COLUMNS
        ),
        DIRECTORY_TABLE: get_retained_rows(
            DIRECTORY_TABLE, target.directory(), "table_name"
        ),
    }


def _copy_changed_tables(
    source: Account, target: Account, entries_df: DataFrame
) -> DataFrame:
    """Copy new or changed tables to the target, and return its directory entries for all tables in ``entries_df``."""
    same_schema_df = target.directory().join(
        entries_df, ["table_name", "row_schema"], "left_semi"
    )
    source_dfs = source.rows_by_schema(entries_df)
    target_dfs = target.rows_by_schema(same_schema_df)

    def sync_tables(row_schema: str) -> DataFrame:
        source_df = source_dfs[row_schema]
        tables_df = entries_df.filter(col("row_schema") == row_schema)
        if row_schema not in target_dfs:
            return target.write_batch(tables_df, source_df)
        changed_df = (
            diff_replica(source_df, target_dfs[row_schema])
            .select("table_name")
            .distinct()
        )
        unchanged_df = same_schema_df.filter(col("row_schema") == row_schema).join(
            changed_df, "table_name", "left_anti"
        )
        unchanged_df = materialize(unchanged_df, "unchanged-tables")
        stale_df = tables_df.join(unchanged_df, "table_name", "left_anti")
        if stale_df.isEmpty():
            return unchanged_df
        return unchanged_df.union(
            target.write_batch(
                stale_df,
                skew_safe_join(source_df, stale_df, ["table_name"], "left_semi"),
            )
        )

    return union_all(
        [entries_df.limit(0), *run_concurrently(source.spark, sync_tables, source_dfs)]
    )
