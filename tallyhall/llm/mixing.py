"""Mix data sources to target weights using block-level sampling.

Each source's words are concatenated and split into fixed-size blocks. Every output shard samples
its per-source block counts from a multinomial distribution. A source's slots, numbered across all
shards, are mapped to its blocks by a pseudorandom permutation that changes every epoch, and the
blocks are then joined by index. No step sends a whole source to a single task, and document text
is shuffled only when requested.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    rtrim,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhall.llm.arrays import lengths_to_offsets, mix64
from tallyhall.llm.texts import (
    WORD_PATTERN,
    unpack_row_with_text,
    document_key,
    let,
    split_words,
)
from tallyhall.llm.workers import ship_library
from tallyhall.operators.lookups import join_null_safe, lookup
from tallyhall.operators.ordered import OrderedRows, ascending, number_rows
from tallyhall.sources.scratch import materialize

# One task samples this many consecutive shards, which together hold each source's exact share.
SHARDS_PER_GROUP = 64

_FEISTEL_ROUNDS = 4
_SLOT_SCHEMA = "shard long, position long, source_id long, epoch long, block long, block_words long"


@dataclass(frozen=True)
class Mixture:
    """The documents and word ranges selected by source mixing.

    ``documents`` has one row per input row. ``pieces`` has one row per range of a document's words
    in a sampled block: ``shard``, the block's ``position`` in the shard, the range's ``offset`` in
    the block, ``epoch``, ``document``, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return word usage per input row.

        Columns: doc_id, size, source_size, target, taken (including repeats) and source.
        """
        row_keys = ["document", "source_id", "start"]
        word_counts = self.pieces.groupBy(*row_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(word_counts, row_keys, "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus with the columns of ``docs``, one row per document and epoch.

        A document that is only partly sampled in an epoch is reduced to the sampled words.
        """
        sampled = self.pieces.groupBy(
            "document", "source_id", "start", "size", "epoch"
        ).agg(
            sort_array(collect_list(struct("first_word", "n_words"))).alias("runs"),
            (F.sum("n_words") == col("size")).alias("is_whole"),
        )
        unique_docs = docs.groupBy(
            document_key("text", "source").alias("document")
        ).agg(first(struct("*")).alias("row"))
        word_slices = let(
            regexp_extract_all("row.text", lit(WORD_PATTERN + r"\s*"), 0),
            lambda words: transform(
                "runs",
                lambda run: F.slice(words, run["first_word"] + 1, run["n_words"]),
            ),
        )
        text = when(col("is_whole"), col("row.text"))
        text = text.otherwise(rtrim(array_join(flatten(word_slices), "")))
        mixed = lookup(sampled, unique_docs, "document", skew_from=self.documents)
        return mixed.select(*unpack_row_with_text(docs, text))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [ascending("source")], "place", start=0
    )
    weight = lit([float(weight) for weight in cycle])[col("place") % len(cycle)]
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` times the corpus word count from the sources according to ``weights``.

    ``weights`` has one ``weight`` per ``source``; sources without a weight are excluded. Each
    source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others.
    Each source contributes its target, rounded to a whole word. The result depends only on the
    rows and the seed, not on partitioning.

    A null source is treated as a separate source, and null or empty texts contribute no words.
    Rows with null or duplicate ids each count. Other columns are ignored, and empty input gives an
    empty mixture.
    """
    ship_library(docs.sparkSession)
    size = F.size(split_words("text")).cast("long").alias("size")
    document = document_key("text", "source").alias("document")
    sizes = materialize(docs.select(document, "source", size))
    sources = _allocate_budget(sizes, weights, budget, max_epochs)
    # Sort documents by hash so that each block is an unbiased sample of its source.
    sorted_docs = OrderedRows.sort(
        lookup(sizes, sources, "source", nulls_match=True),
        "source_id",
        xxhash64(lit(seed), "document"),
        "document",
    ).with_running(["source_id"], end=(F.sum, "size"))
    documents = materialize(
        sorted_docs.result().withColumn("start", col("end") - col("size"))
    )
    slots = _sample_slots(sources, block_words, shard_blocks, seed)
    return Mixture(documents, _join_blocks(documents, slots, block_words))


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by ``key``.

    A Feistel network permutes values up to the next power of four, and is reapplied until the
    result is in range (cycle walking). The permutation is never stored, so it can be of any size.
    """
    values = index.astype(np.uint64)
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        round_key = key[pending]
        for _ in range(_FEISTEL_ROUNDS):
            round_key = mix64(round_key + np.uint64(1))
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= size[pending]]
    return values.astype(np.int64)


def sample_source_counts(
    rng: np.random.Generator, remaining: np.ndarray, total: int
) -> np.ndarray:
    """Draw multinomial counts weighted and capped by ``remaining``, resampling any excess."""
    counts = np.zeros_like(remaining)
    while shortfall := total - counts.sum():
        available = remaining - counts
        counts += np.minimum(
            rng.multinomial(shortfall, available / available.sum()), available
        )
    return counts


def _allocate_budget(
    sizes: DataFrame, weights: DataFrame, budget: float, epochs: int
) -> DataFrame:
    """Return each source's id, size and target, allocating the budget by water-filling."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = join_null_safe(
        totals, weights.select("source", "weight"), ["source"], "left"
    )
    sources = materialize(
        number_rows(weighted.fillna({"weight": 0}), ["source"], "source_id")
    )
    weight = col("weight")
    cap = epochs * col("source_size")
    level = 0.0
    while True:
        is_capped = level * weight >= cap
        remaining = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (new_level,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if new_level is None or new_level <= level:
            return sources.withColumn("target", least(level * weight, cap)).drop(
                "weight"
            )
        level = new_level


def _sample_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per output block, with its shard, position, source and source block index."""
    size = col("source_size")
    quota = F.round("target").cast("long")
    full_epoch_slots = _floor_div(quota, size) * _floor_div(
        size + block_words - 1, block_words
    )
    n_slots = full_epoch_slots + _floor_div(quota % size + block_words - 1, block_words)
    quotas = sources.where(quota > 0).select(
        "source_id", size, quota.alias("quota"), n_slots.alias("n_slots")
    )
    n_shards = math.ceil((quotas.agg(F.sum("n_slots")).first()[0] or 1) / shard_blocks)
    n_groups = math.ceil(n_shards / SHARDS_PER_GROUP)

    def sample_group(slot_ranges: pd.DataFrame) -> pd.DataFrame:
        slots = _assign_slots_to_shards(
            slot_ranges, math.ceil(n_shards / n_groups), seed
        )
        return _map_slots_to_blocks(slots, block_words, seed)

    return (
        _split_quotas(quotas, n_groups)
        .groupBy("stretch")
        .applyInPandas(sample_group, _SLOT_SCHEMA)
    )


def _split_quotas(quotas: DataFrame, n_groups: int) -> DataFrame:
    """Split each source's slots evenly across shard groups (``stretch``), omitting empty ranges."""
    n_slots, part = col("n_slots"), col("part")
    n_parts = least(n_slots, lit(n_groups))
    group_offset = pmod(xxhash64("source_id"), lit(n_groups))
    return quotas.withColumn("part", explode(sequence(lit(0), n_parts - 1))).select(
        "source_id",
        "source_size",
        "quota",
        ((_floor_div(part * n_groups, n_parts) + group_offset) % n_groups).alias(
            "stretch"
        ),
        _floor_div(part * n_slots, n_parts).alias("first_slot"),
        _floor_div((part + 1) * n_slots, n_parts).alias("end_slot"),
    )


def _assign_slots_to_shards(
    slot_ranges: pd.DataFrame, n_shards: int, seed: int
) -> pd.DataFrame:
    """Assign one shard group's slots to its shards, and randomize the order within each shard."""
    slot_ranges = slot_ranges.sort_values("source_id")
    group_id = slot_ranges["stretch"].iloc[0]
    rng = np.random.default_rng([seed, group_id])
    next_slot = slot_ranges["first_slot"].to_numpy()
    end_slot = slot_ranges["end_slot"].to_numpy()
    shards = []
    for shard in range(n_shards):
        remaining = end_slot - next_slot
        total = math.ceil(remaining.sum() / (n_shards - shard))
        counts = sample_source_counts(rng, remaining, total)
        source_idx = np.repeat(np.arange(len(counts)), counts)
        shards.append(
            slot_ranges.iloc[source_idx].assign(
                shard=group_id * n_shards + shard,
                position=rng.permutation(total),
                slot=(next_slot - lengths_to_offsets(counts)[:-1])[source_idx]
                + np.arange(total),
            )
        )
        next_slot = next_slot + counts
    return pd.concat(shards, ignore_index=True)


def _map_slots_to_blocks(
    slots: pd.DataFrame, block_words: int, seed: int
) -> pd.DataFrame:
    """Map slots to source blocks.

    A source's partial block comes last in each epoch, and its final slot is truncated to the quota.
    """
    size = slots["source_size"].to_numpy()
    source_id = slots["source_id"].to_numpy(np.uint64)
    epoch, epoch_slot = np.divmod(slots["slot"].to_numpy(), -(-size // block_words))
    key = mix64(mix64(source_id) + np.uint64(seed)) ^ epoch.astype(np.uint64)
    full_blocks = size // block_words
    block = epoch_slot.copy()
    is_full = epoch_slot < full_blocks
    block[is_full] = permute(epoch_slot[is_full], full_blocks[is_full], key[is_full])
    remaining = (
        np.minimum(size, slots["quota"].to_numpy() - epoch * size)
        - epoch_slot * block_words
    )
    return slots[["shard", "position", "source_id"]].assign(
        epoch=epoch, block=block, block_words=np.minimum(remaining, block_words)
    )


def _join_blocks(documents: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    start, end = col("start"), col("end")
    block_ids = sequence(
        _floor_div(start, block_words), _floor_div(end - 1, block_words)
    )
    blocks = documents.where("size > 0").withColumn("block", explode(block_ids))
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    n_words = least(end, block_start + col("block_words")) - piece_start
    return (
        slots.join(blocks, ["source_id", "block"])
        .where(n_words > 0)
        .select(
            "shard",
            "position",
            (piece_start - block_start).alias("offset"),
            "epoch",
            "document",
            (piece_start - start).alias("first_word"),
            n_words.alias("n_words"),
            "source_id",
            "start",
            "size",
        )
    )


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide non-negative integers exactly, avoiding the cast to double that ``/`` makes."""
    return call_function("div", dividend, lit(divisor))
