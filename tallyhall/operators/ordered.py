"""Skew-resistant sorting, row numbering and running aggregates.

A standard window function sends all rows for a partition key to a single task. This module
instead range-partitions the rows into evenly sized slices of the sort order. Each slice is
processed independently, then adjusted using one summary row from each of the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyhall.functions.columns import ColumnOrName
from tallyhall.sources.scratch import materialize

# Maximum number of rows per task when computing running aggregates.
MAX_SLICE_ROWS = 500_000

_SLICE_COL = "_slice"
_POSITION_COL = "_position"
_GLOBAL_GROUP_COL = "_whole_table"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1

Aggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


class WindowFrame(Enum):
    """Frame bounds for a running aggregate, including or excluding the current row."""

    SO_FAR = (Window.unboundedPreceding, Window.currentRow)
    BEFORE = (Window.unboundedPreceding, -1)


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_MERGE_FUNCTIONS = {F.sum: _add, F.min: least, F.max: greatest}


@dataclass(frozen=True)
class OrderedRows:
    """Rows in a fixed total order, with support for row numbers and running aggregates."""

    _stored: DataFrame
    _rows: DataFrame
    _short_slices: int | None = None

    @classmethod
    def sort(cls, df: DataFrame, *order_by: ColumnOrName) -> OrderedRows:
        """Sort and materialize the rows, so that executor loss cannot change the slices."""
        partitioned_df = df.repartitionByRange(*order_by, spark_partition_id())
        position_cols = {
            _SLICE_COL: spark_partition_id(),
            _POSITION_COL: monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
            _GLOBAL_GROUP_COL: lit(True),
        }
        sorted_df = materialize(
            partitioned_df.sortWithinPartitions(*order_by).withColumns(position_cols)
        )
        return cls(sorted_df, sorted_df)

    def with_column(self, name: str, value: Column) -> OrderedRows:
        """Add a derived column for use in later aggregates."""
        return replace(self, _rows=self._rows.withColumn(name, value))

    def with_row_number(self, output_col: str) -> OrderedRows:
        """Add a 1-based global row number without reshuffling the rows."""
        slice_sizes_df = self._stored.groupBy(_GLOBAL_GROUP_COL, _SLICE_COL).count()
        preceding_window = _slice_window([_GLOBAL_GROUP_COL]).rowsBetween(
            *WindowFrame.BEFORE.value
        )
        offsets_df = slice_sizes_df.select(
            _SLICE_COL, F.sum("count").over(preceding_window).alias(output_col)
        )
        row_number = coalesce(output_col, lit(0)) + col(_POSITION_COL) + 1
        return replace(
            self,
            _rows=_join_slice_summaries(self._rows, offsets_df).withColumn(
                output_col, row_number
            ),
        )

    def with_running(
        self,
        partition_by: Sequence[str] = (),
        frame: WindowFrame = WindowFrame.SO_FAR,
        **aggregates: Aggregate,
    ) -> OrderedRows:
        """Add running aggregates, given as ``name=(F.sum | F.min | F.max, value)``.

        Aggregates reset for each group in ``partition_by``, which must be the leading sort columns.
        """
        is_split = self._short_slices is not None
        split_rows = self if is_split else self._in_short_slices()
        keys = list(partition_by) or [_GLOBAL_GROUP_COL]
        df = split_rows._rows
        num_slices = split_rows._short_slices
        local_window = (
            Window.partitionBy(_SLICE_COL, *keys)
            .orderBy(_POSITION_COL)
            .rowsBetween(*frame.value)
        )
        running_cols = {
            name: agg_fn(value).over(local_window)
            for name, (agg_fn, value) in aggregates.items()
        }
        if num_slices > 1:
            if not is_split:
                df = df.repartitionById(num_slices, _SLICE_COL)
            df = _join_slice_summaries(df, split_rows._carries(keys, aggregates))
            carry = when(struct(*keys) == col("_first_group"), col("_carry"))
            for name, (agg_fn, _) in aggregates.items():
                running_cols[name] = _MERGE_FUNCTIONS[agg_fn](
                    running_cols[name], carry[name]
                )
        result_df = df.withColumns(running_cols).drop("_first_group", "_carry")
        return replace(split_rows, _rows=result_df)

    def result(self) -> DataFrame:
        """Return the rows with the added columns. Row order is not guaranteed."""
        return self._rows.drop(_SLICE_COL, _POSITION_COL, _GLOBAL_GROUP_COL)

    def _in_short_slices(self) -> OrderedRows:
        """Split into slices of at most ``MAX_SLICE_ROWS``, preserving order, and record their count.

        Spark sizes sort partitions by compressed bytes and caps their number at the session's
        limit, so a single partition can hold many millions of narrow rows.
        """
        max_slice, max_position = self._stored.agg(
            F.max(_SLICE_COL), F.max(_POSITION_COL)
        ).first()
        splits_per_slice = (max_position or 0) // MAX_SLICE_ROWS + 1
        position_cols = {
            _SLICE_COL: col(_SLICE_COL) * splits_per_slice
            + (col(_POSITION_COL) / MAX_SLICE_ROWS).cast("int"),
            _POSITION_COL: col(_POSITION_COL) % MAX_SLICE_ROWS,
        }
        num_slices = ((max_slice or 0) + 1) * splits_per_slice
        return OrderedRows(
            self._stored.withColumns(position_cols),
            self._rows.withColumns(position_cols),
            num_slices,
        )

    def _carries(self, keys: list[str], aggregates: dict[str, Aggregate]) -> DataFrame:
        """Return each slice's first group and that group's aggregates over the preceding slices.

        Groups are contiguous, so only rows in the first group of their own slice or of the next
        slice can contribute to the carry-over.
        """
        group_key = struct(*keys)
        first_groups_df = self._stored.filter(col(_POSITION_COL) == 0).select(
            _SLICE_COL,
            group_key.alias("_first_group"),
            lead(group_key)
            .over(_slice_window([_GLOBAL_GROUP_COL]))
            .alias("_next_group"),
        )
        is_first_group = group_key == col("_first_group")
        preceding_window = _slice_window(keys).rowsBetween(*WindowFrame.BEFORE.value)
        carry_cols = (
            agg_fn(name).over(preceding_window).alias(name)
            for name, (agg_fn, _) in aggregates.items()
        )
        return (
            _join_slice_summaries(self._rows, first_groups_df)
            .filter(is_first_group | (group_key == col("_next_group")))
            .groupBy(_SLICE_COL, *keys, is_first_group.alias("_is_first"))
            .agg(
                *(
                    agg_fn(value).alias(name)
                    for name, (agg_fn, value) in aggregates.items()
                )
            )
            .withColumn("_carry", struct(*carry_cols))
            .filter("_is_first")
            .select(_SLICE_COL, group_key.alias("_first_group"), "_carry")
        )


def sort_rows(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort rows for output, breaking ties by input partition id so that hot keys can be split."""
    return df.orderBy(*order_by, spark_partition_id())


def ascending(key: ColumnOrName) -> Column:
    """Return the ascending sort expression used in reports, with nulls last."""
    return asc_nulls_last(key)


def desc_nulls_first(key: ColumnOrName) -> Column:
    """Return the descending sort expression used in reports, with nulls first."""
    return F.desc_nulls_first(key)


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Add sequence numbers in the given order, from ``start`` in increments of ``step``."""
    numbered_df = OrderedRows.sort(df, *order_by).with_row_number(output_col).result()
    return numbered_df.withColumn(output_col, (col(output_col) - 1) * step + start)


def rank_rows(
    df: DataFrame, key: str, output_col: str, highest_first: bool = False
) -> DataFrame:
    """Rank rows by one column. As with SQL ``RANK``, ties share a rank and leave a gap."""
    ordered = OrderedRows.sort(
        df, desc_nulls_first(key) if highest_first else ascending(key)
    )
    ranked = ordered.with_row_number("_row").with_running(
        [key], **{output_col: (F.min, "_row")}
    )
    return ranked.result().drop("_row")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle, so large groups shuffle few rows.
    This holds for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over slice summaries, which have at most one row per group and slice."""
    return Window.partitionBy(*keys).orderBy(_SLICE_COL)


def _join_slice_summaries(df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Join each row to its slice's summary. With one row per slice, these are safe to broadcast."""
    return df.join(broadcast(summaries_df), _SLICE_COL)
