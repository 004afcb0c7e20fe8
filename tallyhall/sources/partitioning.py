"""Table partitioning strategies that need more than a single static expression."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    year,
)

from tallyhall.functions.columns import ColumnOrName, as_column
from tallyhall.functions.periods import year_column_name
from tallyhall.sources.scratch import cached
from tallyhall.sources.table import PARTITION, PartitionFolders, Table

_MIN_KEY = -(2**63)
_RANGE_PREFIX = "from_"

# A table with n ranges targets _RANGE_SCALE * n**2 rows per range: about 5 ranges for a thousand
# rows, 50 for a million and 5,000 for a trillion.
_RANGE_SCALE = 8


@dataclass(frozen=True)
class KeyRangePartitioning:
    """Partition by ranges of an integer key, splitting the ranges as the table grows."""

    key: ColumnOrName


@dataclass(frozen=True)
class YearAndKeyPartitioning:
    """Partition by the year of a time column, clustering each write by key within the year."""

    time: str
    key: str


Partitioning = ColumnOrName | KeyRangePartitioning | YearAndKeyPartitioning | None


def open_table(
    spark: SparkSession,
    root: str,
    name: str,
    partition_by: Partitioning,
    sql_name: str | None,
) -> Table:
    """Open a table using the ``Table`` class that matches its partitioning strategy."""
    table_class = {
        KeyRangePartitioning: _RangePartitionedTable,
        YearAndKeyPartitioning: _YearPartitionedTable,
    }.get(type(partition_by), Table)
    return table_class(spark, root, name, partition_by, sql_name)


class _RangePartitionedTable(Table):
    """A table whose partitions are named by their lower bounds, which persists the key ranges."""

    _new_bounds: Collection[int] = ()

    def _partition_text(self) -> Column:
        partitions = self._version().folders
        if not all(partition.startswith(_RANGE_PREFIX) for partition in partitions):
            raise ValueError(f"{self.name} was made with another partition_by")
        existing_bounds = (
            int(partition.removeprefix(_RANGE_PREFIX)) for partition in partitions
        )
        sorted_bounds = sorted({_MIN_KEY, *existing_bounds, *self._new_bounds})
        bounds = from_json(lit(str(sorted_bounds)), "array<bigint>")
        key = as_column(self._partition_by.key)

        def binary_search_step(index: Column, step: Column) -> Column:
            return when(get(bounds, index + step) <= key, index + step).otherwise(index)

        step_sizes = lit(
            [2**power for power in reversed(range(len(sorted_bounds).bit_length()))]
        )
        lower_bound = get(bounds, aggregate(step_sizes, lit(0), binary_search_step))
        return concat(lit(_RANGE_PREFIX), lower_bound.cast("string"))

    def _write(
        self, df: DataFrame, retained_partitions: Collection[str] = ()
    ) -> PartitionFolders:
        with cached(df):
            self._new_bounds = self._split_points(df, retained_partitions)
            try:
                return super()._write(df, retained_partitions)
            finally:
                self._new_bounds = ()

    def _split_points(
        self, df: DataFrame, retained_partitions: Collection[str]
    ) -> list[int]:
        """Return split points for fully rewritten ranges that exceed twice the target size."""
        key = as_column(self._partition_by.key).alias("key")
        partition_keys = df.select(self._partition_text().alias("part"), key)
        counts = partition_keys.groupBy("part").count().collect()
        partition_sizes = {
            partition: n
            for partition, n in counts
            if partition not in retained_partitions
        }
        estimated_retained_rows = (
            len(retained_partitions) * _RANGE_SCALE * len(self._version().folders) ** 2
        )
        target_size = _RANGE_SCALE * (
            (estimated_retained_rows + sum(partition_sizes.values())) / _RANGE_SCALE
        ) ** (2 / 3)
        oversized = {
            partition: n
            for partition, n in partition_sizes.items()
            if n > 2 * target_size
        }
        if not oversized:
            return []
        num_ranges = round(sum(oversized.values()) / target_size)
        quantiles = percentile_approx(
            "key", [i / num_ranges for i in range(1, num_ranges)]
        )
        return (
            partition_keys.filter(col("part").isin(*oversized))
            .agg(quantiles)
            .first()[0]
            or []
        )


class _YearPartitionedTable(Table):
    """A year-partitioned table whose SQL view exposes a year column for partition pruning."""

    def _partition_text(self) -> Column:
        return coalesce(year(self._partition_by.time).cast("string"), lit("none"))

    def _arrange(self, df: DataFrame) -> DataFrame:
        sort_columns = [PARTITION, self._partition_by.key]
        # Break ties by input partition ID, so that a hot key is split across several files.
        return df.repartitionByRange(
            *sort_columns, spark_partition_id()
        ).sortWithinPartitions(*sort_columns)

    def _derived_columns(self) -> list[str]:
        year_column = year_column_name(self._partition_by.time)
        return [f"try_cast(substring_index(_folder, '=', -1) AS int) AS {year_column}"]
