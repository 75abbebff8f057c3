"""Idempotent operations on tables and views in the Spark catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.frames import conform_to_schema
from tallyhouse.sources import folders
from tallyhouse.sources.parquet import append_once


class Database:
    """A catalog database with Parquet tables stored under ``location``. Created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_string_literal(location)}"
        )

    def has(self, name: str) -> bool:
        """Return whether a table or view with this name exists in the database."""
        return self.spark.catalog.tableExists(self._qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self._qualified(name))

    def create_table(self, table: str, schema: StructType) -> None:
        """Create an external table if it does not exist. The table includes any files already in its folder."""
        folder = folders.safe_join_path(self.location, table)
        folders.make_folder(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._qualified(table)} ({schema.toDDL()}) "
            f"USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION {_quote_string_literal(folder)}"
        )

    def add_columns(self, table: str, schema: StructType) -> None:
        """Add any missing columns without rewriting files. The new columns are null for existing rows."""
        existing_columns = {name.lower() for name in self.read(table).columns}
        missing_fields = StructType(
            [field for field in schema if field.name.lower() not in existing_columns]
        )
        if missing_fields.names:
            self.spark.sql(
                f"ALTER TABLE {self._qualified(table)} ADD COLUMNS ({missing_fields.toDDL()})"
            )

    def append_rows(
        self, table: str, df: DataFrame, batch_id: str, schema: StructType | None = None
    ) -> None:
        """Insert by column name, casting values and leaving omitted columns null.

        The append is idempotent per ``batch_id``. If ``schema`` is given, the table is first created
        if needed and any missing columns are added.
        """
        if schema is not None:
            self.create_table(table, schema)
            self.add_columns(table, schema)
        append_once(
            conform_to_schema(df, self._declared_schema(table)),
            folders.safe_join_path(self.location, table),
            batch_id,
        )
        self.spark.catalog.refreshTable(self._qualified(table))

    def redacted_view(
        self,
        view: str,
        table: str,
        columns: Sequence[str],
        redactions: Mapping[str, str],
    ) -> None:
        """Create or replace a view of ``columns``, masking those in ``redactions`` with a constant for all readers."""
        expressions = {
            name: (
                _quote_string_literal(redactions[name])
                if name in redactions
                else _quote_identifier(name)
            )
            for name in columns
        }
        select_list = ", ".join(
            f"{expr} AS {_quote_identifier(name)}" for name, expr in expressions.items()
        )
        self.replace_view(view, f"SELECT {select_list} FROM {self._qualified(table)}")

    def replace_view(self, view: str, query: str) -> None:
        """Create or replace a view from a SQL query."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(view)} AS {query}")

    def _declared_schema(self, table: str) -> StructType:
        """Return the catalog schema, which preserves ``varchar`` lengths unlike the DataFrame schema."""
        column_rows = self.spark.sql(
            f"DESCRIBE TABLE {self._qualified(table)}"
        ).collect()
        return StructType.fromDDL(
            ", ".join(
                f"{_quote_identifier(row.col_name)} {row.data_type}"
                for row in column_rows
            )
        )

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
