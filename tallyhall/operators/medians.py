"""Exact medians of groups too large for one task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhall.functions.arithmetic import unrounded_mean
from tallyhall.operators.lookups import lookup
from tallyhall.operators.ordered import OrderedRows


def group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median as a double, ignoring null values but keeping null keys.

    Groups with only null values are omitted. Spark's built-in ``median`` holds all of a group's
    distinct values in one buffer, so this finds the median from cumulative value counts instead.
    """
    counts_df = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_count"))
    )
    ordered = OrderedRows.sort(counts_df, *keys, value_col)
    group_sizes_df = ordered.result().groupBy(*keys).agg(F.sum("_count").alias("_size"))
    cumulative_df = ordered.with_running(keys, _reached=(F.sum, "_count")).result()
    preceding_count = col("_reached") - col("_count")
    return (
        lookup(
            cumulative_df,
            group_sizes_df,
            keys,
            nulls_match=True,
            skew_from=ordered.result(),
        )
        .filter(col("_size").between(2 * preceding_count, 2 * col("_reached")))
        .groupBy(*keys)
        .agg(unrounded_mean(value_col).alias(output_col))
    )
