"""Register a set of Parquet folders as a single view in the catalog."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhall.sources import files
from tallyhall.sources.sql_text import quote_text


def fingerprint(text: str) -> str:
    """Return a short, deterministic hash of ``text`` that is safe in a catalog identifier."""
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def register_partitions(
    spark: SparkSession,
    sql_name: str,
    root: str,
    folders: Sequence[str],
    schema: StructType,
    derived_columns: Sequence[str] = (),
) -> None:
    """Create or replace the view ``sql_name`` over exactly these folders under ``root``.

    The folders are added as partitions of an external table, and the view filters on them.
    Replacing a view is atomic, so readers never see a partial update. ``derived_columns`` adds
    columns computed from ``_folder``, and filters on them enable partition pruning.
    """
    external_table = _external_table_name(sql_name, root, schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({schema.toNullable().toDDL()}) USING parquet"
        f" PARTITIONED BY (_folder string) LOCATION {quote_text(files.join(root, '_catalog'))}"
    )
    partition_specs = " ".join(
        f"{_partition(folder)} LOCATION {quote_text(files.join(root, folder))}"
        for folder in folders
    )
    if partition_specs:
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_specs}")
    partition_filter = (
        f"_folder IN ({', '.join(map(quote_text, folders))})" if folders else "false"
    )
    columns = ", ".join(["* EXCEPT (_folder)", *derived_columns])
    spark.sql(
        f"CREATE OR REPLACE VIEW {sql_name} AS SELECT {columns} FROM {external_table} WHERE {partition_filter}"
    )


def unregister_partitions(
    spark: SparkSession,
    sql_name: str,
    root: str,
    folders: Sequence[str],
    schema: StructType,
) -> None:
    """Drop the catalog partitions for folders that the view ``sql_name`` no longer references."""
    partition_specs = ", ".join(map(_partition, folders))
    spark.sql(
        f"ALTER TABLE {_external_table_name(sql_name, root, schema)} DROP IF EXISTS {partition_specs}"
    )


def _external_table_name(sql_name: str, root: str, schema: StructType) -> str:
    return f"{sql_name}_parts_{fingerprint(root + schema.toNullable().toDDL())}"


def _partition(folder: str) -> str:
    return f"PARTITION (_folder = {quote_text(folder)})"
