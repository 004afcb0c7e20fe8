"""Build each document's set of word shingles, ordered by corpus-wide frequency.

Exploding to one row per shingle would be many times the size of the texts. Instead, documents are
partitioned into blocks, each block sends its distinct shingles to counter shards as packed arrays,
and the shards respond with one frequency byte per shingle. Every shingle of every document is
counted.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhall.llm.arrays import lengths_to_offsets, mix64, tokenize_words
from tallyhall.llm.blocks import block_id_from_salt, assign_salt
from tallyhall.operators.sizing import get_shuffle_partitions

_BYTES_PER_ROW = 100
_BLOCKS_PER_COUNTER = 2
_KEY_BITS = np.uint64(32)
_LEVELS_PER_DOUBLING = 4
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "set_id": pa.binary(),
        "group_id": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "n_prefix": pa.int32(),
        "commonness": pa.float64(),
    }
)


def build_shingle_sets(
    docs: DataFrame, ngram_size: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    """Return one row per document with its shingle set's ``size`` and prefix-filtering columns.

    Two sets that are ``threshold_pct`` percent similar must share a shingle in their prefixes,
    the rarest few shingles of each. Most prefixes hold only unique shingles, so those documents
    cannot match and get only ``size``. The others also get:

    - ``shared``: the 64-bit hashes of their non-unique shingles, rarest first;
    - ``n_prefix``: how many of these belong to the prefix;
    - ``set_id`` and ``group_id``: fingerprints of the whole set, and of its size and prefix;
    - ``commonness``: the mean log frequency of their shingles.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    row_bytes = coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW
    texts, min_blocks = assign_salt(texts, row_bytes, block_bytes)
    n_blocks = max(min_blocks, get_shuffle_partitions(docs))
    n_counters = math.ceil(min_blocks / _BLOCKS_PER_COUNTER)

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_count_requests(block, ngram_size, n_counters)

    def build_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows = _build_set_records(
            block, responses, ngram_size, threshold_pct, n_counters
        )
        return pa.Table.from_pylist(list(rows), _SET_SCHEMA)

    # Both consumers of the blocks reuse the same shuffle of the texts.
    by_block = texts.select(
        block_id_from_salt(n_blocks).alias("block"), "doc_id", "text"
    ).groupBy("block")
    requests = by_block.applyInArrow(
        build_requests, "counter long, asker long, keys binary, counts binary"
    )
    responses = requests.groupBy("counter").applyInArrow(
        _compute_frequency_levels, "counter long, asker long, levels binary"
    )
    return by_block.cogroup(responses.groupBy("asker")).applyInArrow(
        build_sets, from_arrow_schema(_SET_SCHEMA)
    )


def hash_shingles(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted hashes.

    A text with at least one but fewer than ``ngram_size`` words forms a single shingle.
    """
    words, offsets = tokenize_words(pc.ascii_lower(texts))
    vocab = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    word_hashes = vocab_hashes[words.indices.to_numpy()]
    ngram_hashes = _hash_ngrams(word_hashes, ngram_size)
    return [
        (
            _sorted_unique(ngram_hashes[start : end - ngram_size + 1])
            if end - start >= ngram_size
            else _hash_ngrams(word_hashes[start:end], end - start)
        )
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    combined = word_hashes
    for offset in range(1, ngram_size):
        combined = mix64(combined[:-1]) + word_hashes[offset:]
    return combined


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _compute_counter_slots(
    shingle_sets: list[np.ndarray], n_counters: int
) -> np.ndarray:
    """Map each shingle to a slot: the counter shard id followed by a 32-bit key in that shard.

    Rare hash collisions inflate a shingle's frequency, but do so consistently across documents.
    That can add a false-positive candidate, but never causes a false negative.
    """
    return np.concatenate(shingle_sets) % (np.uint64(n_counters) << _KEY_BITS)


def _build_count_requests(
    block: pa.Table, ngram_size: int, n_counters: int
) -> pa.Table:
    shingle_sets = hash_shingles(block["text"].combine_chunks(), ngram_size)
    slots, counts = np.unique(
        _compute_counter_slots(shingle_sets, n_counters), return_counts=True
    )
    counter_ids, sizes = np.unique(slots >> _KEY_BITS, return_counts=True)
    return pa.table(
        {
            "counter": counter_ids.astype(np.int64),
            "asker": np.full(len(counter_ids), block["block"][0].as_py()),
            "keys": _pack(slots.astype(np.uint32), sizes),
            "counts": _pack(np.minimum(counts, 2**16 - 1).astype(np.uint16), sizes),
        }
    )


def _compute_frequency_levels(requests: pa.Table) -> pa.Table:
    """Return each requested key's total count as a log-scale level. Only a count of 1 maps to 0."""
    _, slot_indices = np.unique(
        _unpack(requests["keys"], np.uint32), return_inverse=True
    )
    totals = np.bincount(slot_indices, _unpack(requests["counts"], np.uint16))
    levels = (_LEVELS_PER_DOUBLING * np.log2(totals)).astype(np.uint8)
    sizes = (
        pc.binary_length(requests["keys"]).to_numpy() // np.dtype(np.uint32).itemsize
    )
    responses = requests.select(["counter", "asker"])
    return responses.append_column("levels", _pack(levels[slot_indices], sizes))


def _build_set_records(
    block: pa.Table,
    responses: pa.Table,
    ngram_size: int,
    threshold_pct: int,
    n_counters: int,
) -> Iterator[dict]:
    shingle_sets = hash_shingles(block["text"].combine_chunks(), ngram_size)
    _, slot_indices = np.unique(
        _compute_counter_slots(shingle_sets, n_counters), return_inverse=True
    )
    all_levels = _unpack(responses.sort_by("counter")["levels"], np.uint8)[slot_indices]
    levels_by_set = np.split(
        all_levels,
        lengths_to_offsets([len(shingles) for shingles in shingle_sets])[1:-1],
    )
    for doc_id, shingles, levels in zip(
        block["doc_id"].to_pylist(), shingle_sets, levels_by_set
    ):
        size = len(shingles)
        n_shared = np.count_nonzero(levels)
        min_overlap = -(-size * threshold_pct // 100)
        if size == 0 or n_shared < min_overlap:
            yield {"doc_id": doc_id, "size": size}
            continue
        shared = shingles[np.argsort(levels, kind="stable")[size - n_shared :]].view(
            np.int64
        )
        n_prefix = n_shared - min_overlap + 1
        yield {
            "doc_id": doc_id,
            "size": size,
            "set_id": xxhash.xxh3_128_digest(shingles),
            "group_id": xxhash.xxh3_128_digest(shared[:n_prefix], seed=size),
            "shared": shared,
            "n_prefix": n_prefix,
            "commonness": levels.mean(),
        }


def _pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(sizes)
    return pa.array(
        [values[start:end].tobytes() for start, end in zip(offsets, offsets[1:])],
        pa.binary(),
    )


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)
