"""Read input tables from ``<data_dir>/<name>.parquet``, either a single file or a folder."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tallyhall.sources import files
from tallyhall.sources.schemas import SCHEMAS

# Split a backlog into micro-batches of this size, so that a failure loses at most one batch.
MAX_BATCH_BYTES = 256 * 2**30


class MissingColumnsError(ValueError):
    """An extract is missing columns declared in its schema."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return files.join(data_dir, f"{name}.parquet")


def require_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if an extract lacks a declared column, which Spark would silently read as nulls."""
    path = table_path(data_dir, name)
    actual_columns = _read_column_names(
        spark, path, files.get_modification_time(spark, path)
    )
    missing = [column for column in SCHEMAS[name].names if column not in actual_columns]
    if missing:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    require_columns(spark, data_dir, name)
    schema = SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path = table_path(data_dir, name)
    if not spark.read.schema(SCHEMAS[name]).parquet(path).isEmpty():
        require_columns(spark, data_dir, name)
    if files.is_file(spark, path):
        # The file stream source needs a folder or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name])
    # Do not skip extracts that were copied in with their original, older modification times.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*SCHEMAS[name].names)


@lru_cache(maxsize=128)
def _read_column_names(
    spark: SparkSession, path: str, modified_at: int
) -> frozenset[str]:
    """Return an extract's lowercase column names.

    Reading a Parquet footer triggers a Spark job, so results are cached by modification time.
    """
    return frozenset(column.lower() for column in spark.read.parquet(path).columns)
