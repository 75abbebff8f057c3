"""Sites: directories of Parquet tables that support atomic replacement."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.frames import conform_to_schema
from tallyhouse.sources import folders
from tallyhouse.sources.parquet import append_once, write_table

_SLOTS = ("blue", "green")


class SiteTable:
    """A versioned table that alternates between blue and green directories.

    New data is written to the inactive directory, then committed with a marker file containing its schema.
    A failed write therefore leaves the table unchanged, and a new version can be derived from
    the current one. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @property
    def version(self) -> int:
        """The current version, incremented on each replace; 0 if the table does not exist."""
        return max(
            folders.list_numbered_paths(self.spark, f"{self.path}/versions"), default=0
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version > 0

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays valid until the table has been replaced twice."""
        version = self.version
        if not version:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(
            json.loads(
                folders.read_marker(self.spark, f"{self.path}/versions/{version}")
            )
        )
        return self.spark.read.schema(schema).parquet(
            self._folder(version), recursiveFileLookup=True
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's data and schema with those of ``df``, and return the stored table."""
        version = self.version + 1
        stored_df = write_table(df, self._folder(version))
        folders.write_marker(
            self.spark, f"{self.path}/versions/{version}", stored_df.schema.json()
        )
        return stored_df

    def create_if_missing(self, df: DataFrame) -> DataFrame:
        """Create the table from ``df`` if it does not exist, and return its contents."""
        return self.read() if self.exists() else self.replace(df)

    def overwrite_rows(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Overwrite the data, enforcing ``schema``. A schema mismatch leaves the table unchanged."""
        return self.replace(conform_to_schema(df, schema))

    def append(self, df: DataFrame, delivery: str) -> None:
        """Append rows, matching columns by name. Idempotent per ``delivery`` within a table version."""
        append_once(
            conform_to_schema(df, self.read().schema),
            self._folder(self.version),
            delivery,
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_SLOTS[version % 2]}"


class Site:
    """A collection of tables under one directory, such as a primary account or its replica."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> SiteTable:
        """Return a handle to the named table, which may not exist yet."""
        return SiteTable(self.spark, folders.safe_join_path(self.path, name))

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table without applying any policies."""
        return self.table(name).read()
