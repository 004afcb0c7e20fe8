"""Exact co-occurrence counts for item pairs, with skew handling for very large baskets."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhall.operators.lookups import lookup
from tallyhall.operators.sizing import get_shuffle_partitions
from tallyhall.sources.scratch import materialize

MAX_SMALL_BASKET_SIZE = 64
PAIRS_PER_TASK = 2_000_000

_TILE_COLUMNS = ["low_block", "high_block"]
_TILES_PER_TASK = 3


def shared_baskets(
    items_df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_shared: int = 1,
    max_small_basket: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_shared`` baskets.

    ``items_df`` must have one row per basket and item, with no nulls, and is scanned several times.
    The result has the co-occurrence count in ``shared`` and each item's basket count in
    ``count_a`` and ``count_b``. Pairs are generated per basket unless any basket exceeds
    ``max_small_basket``, in which case they are generated per tile.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    basket_cols = list(basket_cols)
    items_df = items_df.select(*basket_cols, col(item_col).alias("item"))
    basket_sizes_df = items_df.groupBy(*basket_cols).agg(count("*").alias("size"))
    large_baskets_df = basket_sizes_df.filter(col("size") > max_small_basket)
    if large_baskets_df.isEmpty():
        pair_counts_df = _count_pairs_by_basket(items_df, basket_cols)
    else:
        pair_counts_df = _count_pairs_by_tile(
            _with_primary_basket(items_df, large_baskets_df, basket_cols, min_shared),
            basket_cols,
        )

    frequent_pairs_df = materialize(pair_counts_df.filter(col("shared") >= min_shared))
    item_counts_df = items_df.groupBy("item").count()
    with_count_a_df = lookup(
        frequent_pairs_df, item_counts_df.toDF("item_a", "count_a"), "item_a"
    )
    with_counts_df = lookup(
        with_count_a_df,
        item_counts_df.toDF("item_b", "count_b"),
        "item_b",
        skew_from=frequent_pairs_df,
    )
    return with_counts_df.select("item_a", "item_b", "shared", "count_a", "count_b")


def _count_pairs_by_basket(items_df: DataFrame, basket_cols: list[str]) -> DataFrame:
    later_items = F.slice("items", col("index") + 2, size("items"))
    return (
        items_df.groupBy(*basket_cols)
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("index", "item_a"))
        .select("item_a", explode(later_items).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("shared"))
    )


def _with_primary_basket(
    items_df: DataFrame,
    large_baskets_df: DataFrame,
    basket_cols: list[str],
    min_shared: int,
) -> DataFrame:
    """Add each item's primary (largest) basket as ``home`` and flag its other rows as ``away``.

    Two items that share several baskets must co-occur in one that is non-primary for at least one
    of them. Pairs within a common primary basket can therefore be skipped: if the items co-occur
    elsewhere, that basket adds one to their count. A single huge basket is thus never expanded
    into pairs. Items in fewer than ``min_shared`` baskets are dropped. The optimization does not
    apply when ``min_shared`` is 1.
    """
    if min_shared == 1:
        return items_df.withColumns(
            {"home": lit(None).cast("bigint"), "away": lit(True)}
        )
    basket_ids_df = materialize(
        large_baskets_df.withColumn("number", monotonically_increasing_id())
    )
    with_size_df = lookup(items_df, basket_ids_df, basket_cols, "left")
    primary_baskets_df = (
        with_size_df.groupBy("item")
        .agg(
            F.max(struct("size", "number"))["number"].alias("home"),
            count("*").alias("count"),
        )
        .filter(col("count") >= min_shared)
    )
    is_non_primary = coalesce(col("home") != col("number"), lit(True))
    with_primary_df = lookup(
        with_size_df, materialize(primary_baskets_df), "item", skew_from=items_df
    )
    return materialize(
        with_primary_df.select(
            *basket_cols, "item", "home", is_non_primary.alias("away")
        )
    )


def _count_pairs_by_tile(items_df: DataFrame, basket_cols: list[str]) -> DataFrame:
    """Count pairs per tile, without shuffling pairs or collecting a whole basket in one task.

    Items are hashed into blocks, and each pair of blocks forms a tile. A tile receives its two
    blocks from every basket, so all occurrences of an item pair are in the same partition.
    """
    pair_estimates_df = items_df.groupBy(*basket_cols).agg(
        (count("*") / 2 * count_if("away")).alias("pairs")
    )
    (estimated_pairs,) = pair_estimates_df.agg(F.sum("pairs")).first()
    num_partitions = max(
        get_shuffle_partitions(items_df),
        math.ceil((estimated_pairs or 0) / PAIRS_PER_TASK),
    )
    tiles_df = _build_tiles(items_df, basket_cols, num_partitions)

    candidate_items = when(col("one.away"), col("high_items")).otherwise(
        col("high_items_away")
    )
    left_item = col("one.item")
    right_item = col("other.item")
    shared_primary_count = when(col("one.home") == col("other.home"), 1).otherwise(0)
    return (
        tiles_df.withColumn(
            "high_items_away", F.filter("high_items", lambda item: item["away"])
        )
        .withColumn("one", explode("low_items"))
        .withColumn("other", explode(candidate_items))
        .filter((col("low_block") < col("high_block")) | (left_item < right_item))
        .withColumns(
            {
                "item_a": least(left_item, right_item),
                "item_b": greatest(left_item, right_item),
            }
        )
        .groupBy(*_TILE_COLUMNS, "item_a", "item_b")
        .agg((count("*") + F.max(shared_primary_count)).alias("shared"))
        .drop(*_TILE_COLUMNS)
    )


def _build_tiles(
    items_df: DataFrame, basket_cols: list[str], num_partitions: int
) -> DataFrame:
    """Return one row per tile and basket with candidate pairs, partitioned by tile."""
    block_count = math.ceil(math.sqrt(2 * _TILES_PER_TASK * num_partitions))
    block = col("block")
    hashed_df = items_df.withColumn("block", pmod(xxhash64("item"), lit(block_count)))
    blocks_df = hashed_df.groupBy(*basket_cols, block).agg(
        collect_list(struct("item", "home", "away")).alias("items"),
        bool_or("away").alias("any_away"),
    )
    basket_blocks_df = hashed_df.groupBy(*basket_cols).agg(
        collect_set(block).alias("all_blocks"),
        collect_set(when(col("away"), block)).alias("away_blocks"),
    )
    candidate_blocks = when(col("any_away"), col("all_blocks")).otherwise(
        col("away_blocks")
    )

    def get_block_items(block_col: str) -> Column:
        return first(when(block == col(block_col), col("items")), ignorenulls=True)

    return (
        lookup(blocks_df, basket_blocks_df, basket_cols, skew_from=items_df)
        .repartition(get_shuffle_partitions(items_df), *basket_cols, block)
        .withColumn("partner", explode(candidate_blocks))
        .withColumn("low_block", least(block, "partner"))
        .withColumn("high_block", greatest(block, "partner"))
        .repartition(num_partitions, *_TILE_COLUMNS)
        .groupBy(*_TILE_COLUMNS, *basket_cols)
        .agg(
            get_block_items("low_block").alias("low_items"),
            get_block_items("high_block").alias("high_items"),
        )
    )
