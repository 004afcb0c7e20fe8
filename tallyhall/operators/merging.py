"""Updates and upserts as DataFrame transformations that return the table's new contents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyhall.operators.lookups import join_null_safe, lookup

_MATCHED_COL = "_matched"


def update_where(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Apply ``assignments`` to rows whose key is in ``source_df``, leaving other rows unchanged.

    ``source_df`` must have one row per key. Assignments may reference its columns, and are
    applied even if all of those columns are null.
    """
    joined_df = lookup(
        target_df, source_df.withColumn(_MATCHED_COL, lit(True)), key, "left"
    )
    updates = {
        name: when(
            col(_MATCHED_COL), value.cast(target_df.schema[name].dataType)
        ).otherwise(col(name))
        for name, value in assignments.items()
    }
    return joined_df.withColumns(updates).select(*target_df.columns)


def upsert(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that replaces rows with matching keys and inserts the rest."""

    def merge(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return join_null_safe(
            target_df, updates_df.select(*keys), keys, "left_anti"
        ).unionByName(updates_df)

    return merge


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the keys and ``order_by`` columns of each group's maximum row. Nulls sort lowest.

    Partial aggregation keeps only one row per group in each task before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by)).alias("best"))
        .select(*keys, "best.*")
    )
