"""Salt rows into blocks that fit in one task, even when rows are heavily duplicated."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from tallyhall.sources.scratch import materialize


def assign_salt(
    df: DataFrame, row_load: Column, block_load: int
) -> tuple[DataFrame, int]:
    """Add a salt column, ``lot``, and compute how many blocks of ``block_load`` the rows need.

    The salt must be deterministic across task retries, so it is a hash of the row's content. This
    puts identical rows in the same block. If the duplicates of one row exceed ``block_load``, all
    rows are salted by a generated ID instead and materialized to keep the salts stable. Empty
    input has a block count of 1.
    """
    salted = df.withColumn("lot", xxhash64(*df.columns))
    salt_loads = salted.groupBy("lot").agg(
        F.sum(row_load).alias("load"), F.max(row_load).alias("one_row")
    )
    total_load, max_duplicate_load = salt_loads.agg(
        F.sum("load"), F.max(col("load") - col("one_row"))
    ).first()
    if (max_duplicate_load or 0) > block_load:
        salted = materialize(
            df.withColumn("lot", xxhash64(monotonically_increasing_id()))
        )
    return salted, math.ceil((total_load or 1) / block_load)


def block_id_from_salt(num_blocks: int) -> Column:
    """Map the ``lot`` salt column to a block ID in ``[0, num_blocks)``."""
    return pmod("lot", lit(num_blocks))
