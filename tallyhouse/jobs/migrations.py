"""Versioned schema migrations for a catalog database, including the employee table migrations."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.sources.catalog import Database
from tallyhouse.sources.schemas import BIGINT, DATE, TEXT, TIME, columns

logger = logging.getLogger(__name__)

VERSION_VIEW = "schema_version"

EMPLOYEE_TABLE = "employee"
EMPLOYEE_VIEW = "employee_vw"
# Initial schema of the employee table, and the mask that replaces every SSN in the view.
EMPLOYEE_COLUMNS = columns(id=BIGINT, name=TEXT, dob=DATE, ssn=TEXT, department=TEXT)
MASKED_SSN = "*********"


@dataclass(frozen=True)
class Migration:
    """A versioned migration. It must be idempotent, since a run may fail before recording its version."""

    version: int
    apply: Callable[[Database], None]


def schema_version(database: Database) -> int:
    """Return the version of the last applied migration, or 0 for a new database."""
    return (
        database.read(VERSION_VIEW).first().version if database.has(VERSION_VIEW) else 0
    )


def migrate(database: Database, migrations: Sequence[Migration]) -> list[int]:
    """Apply pending migrations in version order and return their versions.

    The version is stored as a view, so it has the same lifetime as the catalog definitions it describes.
    """
    by_version = {migration.version: migration for migration in migrations}
    if len(by_version) < len(migrations):
        raise ValueError("two migrations have the same version")
    current_version = schema_version(database)
    pending_versions = sorted(
        version for version in by_version if version > current_version
    )
    for version in pending_versions:
        logger.info("migrating %s to version %d", database.name, version)
        by_version[version].apply(database)
        database.replace_view(VERSION_VIEW, f"SELECT {version:d} AS version")
    return pending_versions


def migrate_employee_schema(
    database: Database, v1_seed_df: DataFrame, v2_seed_df: DataFrame
) -> DataFrame:
    """Migrate the employee table to the latest version and return its SSN-masked view.

    Version 1 creates the table and inserts ``v1_seed_df``. Version 2 adds ``created_at`` and inserts
    ``v2_seed_df``. The view is recreated on every run.
    """

    def create_employee_table(target: Database) -> None:
        target.create_table(EMPLOYEE_TABLE, EMPLOYEE_COLUMNS)
        target.append_rows(EMPLOYEE_TABLE, v1_seed_df, "version-1")

    def add_created_at_column(target: Database) -> None:
        target.add_columns(EMPLOYEE_TABLE, columns(created_at=TIME))
        target.append_rows(EMPLOYEE_TABLE, v2_seed_df, "version-2")

    migrate(
        database,
        [Migration(1, create_employee_table), Migration(2, add_created_at_column)],
    )
    database.redacted_view(
        EMPLOYEE_VIEW, EMPLOYEE_TABLE, EMPLOYEE_COLUMNS.names, {"ssn": MASKED_SSN}
    )
    return database.read(EMPLOYEE_VIEW)
