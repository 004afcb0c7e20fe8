"""Approximate aggregations using bounded-size sketches, in one pass without shuffling input rows.

Each input partition produces one sketch per group. Sketches are merged in two stages so that no
single task receives the sketches of all input files.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
    theta_sketch_agg,
    theta_union_agg,
)
from pyspark.sql.group import GroupedData

from tallyhall.functions.columns import ColumnOrName, as_column

# A Theta sketch is exact up to 2**14 distinct values, with about 0.8% relative error above that.
THETA_SIZE_LOG2 = 14

# A KLL sketch of this size has a rank error of about 0.1%.
KLL_SIZE = 4096

_MERGE_GROUPS = 256


def build_distinct_sketches(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Build a ``sketch`` of the distinct non-null values in each group.

    Uses Theta sketches because, unlike HyperLogLog, their estimates do not depend on row order.
    """
    sketch = theta_sketch_agg(value, THETA_SIZE_LOG2).alias("sketch")
    return _pre_aggregate(rows, keys, sketch).agg(
        merge_distinct_sketches("sketch").alias("sketch")
    )


def merge_distinct_sketches(sketch_col: str) -> Column:
    """Return an aggregate expression for the union of a group's Theta sketches."""
    return theta_union_agg(sketch_col, THETA_SIZE_LOG2)


def approx_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return an ``estimate`` per group and percentile ``level``, with the group's ``count``.

    Values must be non-null integers. Each estimate is a value that occurs in the group.
    """
    sketch = kll_sketch_agg_bigint(value, KLL_SIZE).alias("sketch")
    merged_sketch = kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch")
    estimates = kll_sketch_get_quantile_bigint(
        "sketch", lit([p / 100 for p in percentiles])
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), estimates))
    count = kll_sketch_get_n_bigint("sketch").alias("count")
    sketches_df = _pre_aggregate(rows, keys, sketch).agg(merged_sketch)
    return sketches_df.select(*keys, by_percentile.alias("level", "estimate"), count)


def frequent_values(
    rows: DataFrame, value: ColumnOrName, min_share: float
) -> DataFrame:
    """Find the non-null values whose estimated relative frequency is at least ``min_share``.

    Returns at most ``2 / min_share`` rows with the ``value``, its count ``estimate`` and the exact
    ``total`` of non-null values. The estimation error is below a quarter of ``min_share * total``.
    """
    # A frequent-items sketch tracking n values has an error below 3.5 / n of the total.
    max_items_tracked = lit(math.ceil(14 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    # Group by a constant key; otherwise an empty partition yields a sketch that cannot be merged.
    values_df = rows.select(
        as_column(value).alias("value"), lit(True).alias("table")
    ).dropna()
    sketch = call_function("approx_top_k_accumulate", "value", max_items_tracked).alias(
        "sketch"
    )
    merged_sketch = call_function(
        "approx_top_k_combine", "sketch", max_items_tracked
    ).alias("sketch")
    return (
        _pre_aggregate(values_df, ["table"], sketch, F.count("*").alias("total"))
        .agg(merged_sketch, F.sum("total").alias("total"))
        .select(
            inline(call_function("approx_top_k_estimate", "sketch", top_k)), "total"
        )
        .toDF("value", "estimate", "total")
        .filter(col("estimate") >= col("total") * min_share)
    )


def _pre_aggregate(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> GroupedData:
    merge_group = spark_partition_id() % _MERGE_GROUPS
    return rows.groupBy(*keys, merge_group).agg(*agg_exprs).groupBy(*keys)
