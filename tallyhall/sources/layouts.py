"""Partitioned, sorted or bucketed table copies, which serve as Spark's equivalent of an index.

Each copy is written to a new folder and registered only once it is complete, so a rerun
replaces it and a failed run leaves the previous copy intact. The write is skipped if the
current copy already has the given ``label``.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, spark_partition_id, year

from tallyhall.functions.dates import truncate_to_month
from tallyhall.functions.periods import (
    day_column_name,
    month_column_name,
    year_column_name,
)
from tallyhall.operators.lookups import lookup
from tallyhall.operators.sizing import estimate_size_bytes
from tallyhall.operators.sketches import frequent_values
from tallyhall.sources import files
from tallyhall.sources.commits import CommitLog
from tallyhall.sources.scratch import materialize
from tallyhall.sources.sql_text import quote_identifier
from tallyhall.sources.warehouse import Warehouse

MIN_BUCKETS = 8
MAX_BUCKETS = 2**16
TARGET_BUCKET_BYTES = 256 * 2**20


@dataclass(frozen=True)
class BucketedCopy:
    """A bucketed copy, split into two DataFrames with disjoint keys to handle skew.

    Each bucket is read by a single task, so ``ordinary`` excludes hot keys, which have more rows
    than an average bucket. Hot and null keys have separate files, which ``hot`` reads in evenly
    sized splits.
    """

    key: str
    is_hot: Column
    ordinary: DataFrame
    hot: DataFrame

    def per_key(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a per-key transform such as a groupBy. Only hot-key partial aggregates shuffle."""
        return transform(self.ordinary).unionByName(transform(self.hot))

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``other`` on the bucket key without shuffling this copy."""
        hot_joined = lookup(
            self.hot, materialize(other.filter(self.is_hot)), self.key, how
        )
        return self.ordinary.join(other, self.key, how).unionByName(hot_joined)


def store_by_year(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    time_column: str,
    label: str | None = None,
) -> DataFrame:
    """Write a copy partitioned by year, so that a period filter scans only one partition."""
    year_column = year_column_name(time_column)
    rebalanced_df = rows.withColumn(year_column, year(time_column)).hint(
        "rebalance", year_column
    )
    return _write_partitioned(warehouse, name, rebalanced_df, year_column, label)


def write_sorted_by_time(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    time_columns: Sequence[str],
    label: str | None = None,
) -> DataFrame:
    """Write a copy sorted by ``time_columns``, optimized for range scans on the first one.

    Spark can skip Parquet row groups on dates but not on TIMESTAMP_NTZ values, so the copy adds
    a date column derived from the first time column and is partitioned by month.
    """
    leading_column = time_columns[0]
    day_column = day_column_name(leading_column)
    month_column = month_column_name(leading_column)
    with_dates = rows.withColumns(
        {
            day_column: col(leading_column).cast("date"),
            month_column: truncate_to_month(leading_column),
        }
    )
    # Break ties by input partition ID, so that a skewed timestamp is split across several files.
    repartitioned_df = with_dates.repartitionByRange(
        *time_columns, spark_partition_id()
    )
    sorted_df = repartitioned_df.sortWithinPartitions(month_column, *time_columns)
    return _write_partitioned(warehouse, name, sorted_df, month_column, label)


def read_date_range(
    df: DataFrame, time_column: str, start_date: date, end_date: date
) -> DataFrame:
    """Filter a ``write_sorted_by_time`` copy to an inclusive date range."""
    day_column = day_column_name(time_column)
    month_column = month_column_name(time_column)
    partition_filter = col(month_column).between(start_date.replace(day=1), end_date)
    return df.filter(
        partition_filter & col(day_column).between(start_date, end_date)
    ).drop(day_column, month_column)


def write_bucketed_by_key(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    key: str,
    buckets: int | None = None,
    label: str | None = None,
) -> DataFrame:
    """Write a copy bucketed by ``key``, so that joins and aggregations on it avoid a shuffle.

    ``buckets`` defaults to an estimate based on the data size. The key must be an integer or
    string column. Read the copy with ``open_bucketed_copy`` so that no hot key overloads a task.
    """
    spark, buckets = warehouse.spark, buckets or _estimate_bucket_count(rows)

    def write_buckets(path: str) -> dict[str, Any]:
        hot_keys = [
            row.value for row in frequent_values(rows, key, 1 / buckets).collect()
        ]
        is_hot = _is_hot_key(key, hot_keys)
        # Rebalancing by key uses the same hash as bucketing. Hot-key rows are not shuffled.
        non_hot_df = rows.filter(~is_hot).hint("rebalance", buckets, key)
        writer = non_hot_df.union(rows.filter(is_hot)).write.format("parquet")
        # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        staging_table = warehouse.sql_name(f"{name}_{files.generate_unique_name()}")
        writer.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(
            staging_table
        )
        spark.sql(f"DROP TABLE {staging_table}")
        return {"key": key, "buckets": buckets, "hot_keys": hot_keys}

    quoted_key = quote_identifier(key)
    layout = (
        f"CLUSTERED BY ({quoted_key}) SORTED BY ({quoted_key}) INTO {buckets} BUCKETS"
    )
    return _write_with_layout(warehouse, name, rows, write_buckets, layout, label)


def open_bucketed_copy(warehouse: Warehouse, name: str) -> BucketedCopy:
    """Open a ``write_bucketed_by_key`` copy for aggregations or joins on its bucket key."""
    spark = warehouse.spark
    bucketed_df = warehouse.read(name)
    _, entry = _log(warehouse, name).latest()
    key = entry["key"]
    is_hot = _is_hot_key(entry["key"], entry["hot_keys"])
    hot_key = explode(lit([*entry["hot_keys"], None])).alias(key)
    bucket = pmod(
        F.hash(col(key).cast(bucketed_df.schema[key].dataType)), lit(entry["buckets"])
    )
    hot_buckets = (
        spark.range(1, numPartitions=1).select(hot_key).select(bucket).collect()
    )
    # Spark suffixes each file name with its bucket ID.
    file_glob = (
        "*_{" + ",".join({f"{bucket_id:05d}" for (bucket_id,) in hot_buckets}) + "}.*"
    )
    reader = spark.read.schema(bucketed_df.schema).option("pathGlobFilter", file_glob)
    hot_buckets_df = reader.parquet(warehouse.path(entry["folder"]))
    return BucketedCopy(
        key, is_hot, bucketed_df.filter(~is_hot), hot_buckets_df.filter(is_hot)
    )


def _is_hot_key(key: str, hot_keys: list[int | str]) -> Column:
    return col(key).isNull() | col(key).isin(hot_keys)


def _estimate_bucket_count(rows: DataFrame) -> int:
    target_count = min(
        max(estimate_size_bytes(rows) // TARGET_BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS
    )
    return 2 ** math.ceil(math.log2(target_count))


def _log(warehouse: Warehouse, name: str) -> CommitLog:
    return CommitLog(warehouse.spark, warehouse.path("arranged-copies", name))


def _write_partitioned(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    partition_column: str,
    label: str | None,
) -> DataFrame:
    write_fn = rows.write.partitionBy(partition_column).parquet
    return _write_with_layout(
        warehouse,
        name,
        rows,
        write_fn,
        f"PARTITIONED BY ({quote_identifier(partition_column)})",
        label,
    )


def _write_with_layout(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    write_fn: Callable[[str], dict[str, Any] | None],
    layout: str,
    label: str | None,
) -> DataFrame:
    sql_name = warehouse.sql_name(name)
    commit_log = _log(warehouse, name)
    version, entry = commit_log.latest()
    if entry is None or label is None or entry["label"] != label:
        entry = {
            "folder": files.join("arranged-copies", name, files.generate_unique_name()),
            "columns": rows.schema.toNullable().toDDL(),
            "layout": layout,
            "label": label,
        }
        entry |= write_fn(warehouse.path(entry["folder"])) or {}
        commit_log.add(entry, after=version)
    path = warehouse.path(entry["folder"])
    warehouse.register_files(name, path, entry["columns"], entry["layout"])
    if entry["layout"].startswith("PARTITIONED"):
        warehouse.spark.catalog.recoverPartitions(sql_name)
    return warehouse.read(name)
