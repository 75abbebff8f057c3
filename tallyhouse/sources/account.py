"""A site that stores an entire account: its object listing, grants and table data."""

import hashlib
import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from tallyhouse.frames import create_literal_df
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.parquet import write_table
from tallyhouse.sources.schemas import TEXT, columns
from tallyhouse.sources.site import Site

OBJECTS_TABLE = "account_objects"
GRANTS_TABLE = "account_grants"
# Definitions of the groups replicated to a site. A group is not one of its own members.
RECEIVED_GROUPS_TABLE = "received_groups"
DIRECTORY_TABLE = "table_directory"


class Account(Site):
    """Account storage that groups tables by row schema, since there are too many to run a Spark job per table.

    Rows consist of ``table_name`` and a ``row`` struct. Each write creates a new batch, and the directory
    table maps each table to its current batch. A write is committed by replacing the directory table.
    """

    def directory(self) -> DataFrame:
        """Return the ``table_name``, ``row_schema`` and ``batch`` of every table, including empty tables."""
        if self.table(DIRECTORY_TABLE).exists():
            return self.read(DIRECTORY_TABLE)
        return create_literal_df(
            self.spark, [], "table_name string, row_schema string, batch string"
        )

    def store_tables(self, names_df: DataFrame, df: DataFrame) -> None:
        """Create or replace the tables whose ``table_name`` is in ``names_df``, using the rows in ``df``."""
        unchanged_df = self.directory().join(names_df, "table_name", "left_anti")
        self.table(DIRECTORY_TABLE).replace(
            unchanged_df.union(self.write_batch(names_df, df))
        )

    def read_rows(self, table_name: str) -> DataFrame:
        """Read a single table, expanding the ``row`` struct into top-level columns."""
        for df in self.rows_by_schema(
            self.directory().filter(col("table_name") == table_name)
        ).values():
            return df.filter(col("table_name") == table_name).select("row.*")
        raise FileNotFoundError(f"no table {table_name} at {self.path}")

    def rows_by_schema(self, entries_df: DataFrame) -> dict[str, DataFrame]:
        """Return the rows for the given directory entries, keyed by ``row_schema``. Collects only batch metadata."""
        dfs_by_schema = {}
        for row_schema, batch_ids in (
            entries_df.groupBy("row_schema").agg(collect_set("batch")).collect()
        ):
            folder = self._folder(row_schema)
            schema = columns(
                table_name=TEXT,
                row=StructType.fromJson(json.loads(row_schema)),
                batch=TEXT,
            )
            reader = self.spark.read.schema(schema).option("basePath", folder)
            stored_df = reader.parquet(
                *(f"{folder}/batch={batch_id}" for batch_id in batch_ids)
            )
            current_df = skew_safe_join(
                stored_df, entries_df, ["table_name", "batch"], "left_semi"
            )
            dfs_by_schema[row_schema] = current_df.select("table_name", "row")
        return dfs_by_schema

    def write_batch(self, names_df: DataFrame, df: DataFrame) -> DataFrame:
        """Write ``df`` as an uncommitted batch and return the directory entries for ``names_df``."""
        row_schema = df.schema["row"].dataType.toNullable().json()
        batch_id = uuid.uuid4().hex
        sorted_df = df.select("table_name", "row").sortWithinPartitions("table_name")
        write_table(sorted_df, f"{self._folder(row_schema)}/batch={batch_id}")
        return names_df.select(
            "table_name",
            lit(row_schema).alias("row_schema"),
            lit(batch_id).alias("batch"),
        ).distinct()

    def _folder(self, row_schema: str) -> str:
        return (
            f"{self.path}/table_rows/{hashlib.sha256(row_schema.encode()).hexdigest()}"
        )
