"""A warehouse directory of output tables, exposed to SQL through a catalog database."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhall.sources import extracts, files
from tallyhall.sources.catalog import fingerprint
from tallyhall.sources.partitioning import Partitioning, open_table
from tallyhall.sources.schemas import SCHEMAS
from tallyhall.sources.scratch import get_checkpoint_dir
from tallyhall.sources.sql_text import quote_identifier, quote_text
from tallyhall.sources.table import Table, TableExistsError

_ALIAS_TARGET_PROPERTY = "tallyhall.alias_of"


class Warehouse:
    """Tables, views and aliases that share a root directory and a catalog database.

    Tables are stored under the root directory and do not require a metastore. Views and aliases
    are stored in the catalog and persist only as long as it does.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = database or f"tallyhall_{fingerprint(self.root)}"
        location = quote_text(self.path("_catalog"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)} LOCATION {location}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the cluster's checkpoint directory."""
        return cls(
            spark,
            files.join(
                get_checkpoint_dir(spark), "tallyhall", files.generate_unique_name()
            ),
        )

    def path(self, *segments: str) -> str:
        """Return a path under the warehouse root."""
        return files.join(self.root, *segments)

    def sql_name(self, name: str) -> str:
        """Return the database-qualified name of a table, view or alias."""
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"{name!r} must consist of lower-case letters, digits and underscores"
            )
        return f"{quote_identifier(self.database)}.{name}"

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table, view or alias."""
        return self.spark.table(self.sql_name(name))

    def table(self, name: str, partition_by: Partitioning = None) -> Table:
        """Open a table by name or alias. The table does not have to exist yet."""
        name = self._resolve(name)
        table = open_table(
            self.spark, self.root, name, partition_by, self.sql_name(name)
        )
        if table.exists():
            # The catalog may be new, or an earlier job may have failed between commit and publish.
            table.publish()
        return table

    def private_table(self, name: str, partition_by: Partitioning = None) -> Table:
        """Open a table for internal job state without registering it in the catalog."""
        return open_table(self.spark, self.root, name, partition_by, None)

    def attach(self, data_dir: str, *table_names: str) -> None:
        """Register input tables as external tables with their declared schemas."""
        for name in table_names:
            extracts.require_columns(self.spark, data_dir, name)
            self.register_files(
                name, extracts.table_path(data_dir, name), SCHEMAS[name].toDDL()
            )

    def register_files(
        self, name: str, path: str, schema_ddl: str, layout_clause: str = ""
    ) -> None:
        """Register Parquet files as an external table, so the catalog never manages the files."""
        sql_name = self.sql_name(name)
        if self.spark.catalog.tableExists(sql_name):
            if self.spark.catalog.getTable(sql_name).tableType != "EXTERNAL":
                raise TableExistsError(name)
            self.spark.sql(f"DROP TABLE {sql_name}")
        location = quote_text(files.qualify_path(self.spark, path))
        self.spark.sql(
            f"CREATE TABLE {sql_name} ({schema_ddl}) USING parquet {layout_clause} LOCATION {location}"
        )

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._view_name(name)} AS {query}")
        return self.read(name)

    def drop_view(self, name: str) -> None:
        """Drop a view or alias if it exists. The underlying data is not affected."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self._view_name(name)}")

    def create_alias(self, alias: str, table_name: str) -> None:
        """Create or replace an alias that can be used to read and write a table."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._view_name(alias)} WITH SCHEMA EVOLUTION"
            f" TBLPROPERTIES ({quote_text(_ALIAS_TARGET_PROPERTY)} = {quote_text(table_name)})"
            f" AS SELECT * FROM {self.sql_name(table_name)}"
        )

    def store_screened(
        self, df: DataFrame, error_column: str, valid_table: str, quarantine_table: str
    ) -> None:
        """Write valid and quarantined rows to separate tables in a single pass.

        A row is valid if its ``error_column`` is null.
        """
        folder = files.join(valid_table, files.generate_unique_name())
        flagged_df = df.withColumn("_faulty", col(error_column).isNotNull())
        flagged_df.write.partitionBy("_faulty").parquet(self.path(folder))
        written_names = files.list_names(self.spark, self.path(folder))
        for name, partition, schema in [
            (quarantine_table, "_faulty=true", df.schema),
            (valid_table, "_faulty=false", df.drop(error_column).schema),
        ]:
            self.table(name).adopt(
                [files.join(folder, partition)] if partition in written_names else [],
                schema,
            )

    def _view_name(self, name: str) -> str:
        sql_name = self.sql_name(name)
        if self.private_table(name).exists():
            raise TableExistsError(f"{name} is a stored table, not a view")
        return sql_name

    def _resolve(self, name: str) -> str:
        sql_name = self.sql_name(name)
        if not self.spark.catalog.tableExists(sql_name):
            return name
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {sql_name}").collect())
        return (
            self._resolve(properties[_ALIAS_TARGET_PROPERTY])
            if _ALIAS_TARGET_PROPERTY in properties
            else name
        )
