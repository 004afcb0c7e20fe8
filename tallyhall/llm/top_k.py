"""Exact top-k search by inner product, with the threshold algorithm of Fagin, Lotem and Naor.

The candidates are partitioned into blocks, and each block is sorted once per dimension. A query
scans those lists, descending where its component is non-negative and ascending otherwise, and
scores every candidate it visits. The values at the current depth give an upper bound on the score
of all unvisited candidates, and the scan stops when that bound falls below the k-th best score.
Early termination depends on the data: a few dominant dimensions end the scan quickly, while evenly
spread vectors require nearly a full scan.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    transform,
    when,
)

from tallyhall.functions.columns import ColumnOrName
from tallyhall.llm.blocks import block_id_from_salt, assign_salt
from tallyhall.llm.workers import ship_library
from tallyhall.operators.ordered import top_n_per_group

_QUERY_BATCH_SIZE = 128
_DEPTH_GROWTH = 2
_SENTINEL_SCORE = np.iinfo(np.int64).min
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        as_double = value.cast("double")
        return when(F.abs(as_double) < math.inf, floor(scale * as_double))

    return transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    rows_per_block: int = 16_384,
    queries_per_block: int = 4_096,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, breaking ties by smaller id.

    Both inputs have ``vec_id`` and an integer ``vector``. Returns ``query_id``, 1-based ``rank``,
    ``vec_id`` and ``score``. Each pair of query block and candidate block is searched separately,
    so neither side is broadcast and the block sizes bound a task's memory.

    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded.
    Candidates with duplicate ids are ranked separately; queries with duplicate ids share one
    result list. Other columns are ignored, and an empty input gives an empty result. Scores are
    exact within the 64-bit range and saturate beyond it.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, exclude_self)

    ship_library(candidates.sparkSession)
    queries, n_query_blocks = assign_salt(
        _filter_valid_vectors(queries).distinct(), lit(1), queries_per_block
    )
    candidates, n_row_blocks = assign_salt(
        _filter_valid_vectors(candidates), lit(1), rows_per_block
    )
    tiled_queries = _assign_tiles(
        queries,
        query_block=_assign_block(n_query_blocks),
        row_block=_replicate_to_blocks(n_row_blocks),
    )
    tiled_candidates = _assign_tiles(
        candidates,
        query_block=_replicate_to_blocks(n_query_blocks),
        row_block=_assign_block(n_row_blocks),
    )
    tile_keys = ["query_block", "row_block"]
    hits = (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_candidates.groupBy(*tile_keys))
        .applyInArrow(search_tile, _HIT_SCHEMA)
    )
    ranked = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


class SortedListIndex:
    """A block of vectors sorted along each dimension. ``scored`` counts the scores computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._order = np.argsort(vectors, axis=0)
        self._sorted = np.take_along_axis(vectors, self._order, axis=0)
        self.scored = 0

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the top ``k`` hits per query as rows of (query index, id, score).

        The queries scan the lists in lockstep and share visited candidates, which turns the random
        accesses into one matrix product per step. Each query stops as soon as its own bound allows.
        """
        n_vectors = len(self._ids)
        best_scores = np.full((len(queries), k), _SENTINEL_SCORE)
        best_ids = np.zeros_like(best_scores)
        active = np.arange(len(queries))
        seen = np.zeros(n_vectors, bool)
        prev_depth, depth = 0, 1
        while len(active) and not seen.all():
            active_queries = queries[active]
            step_mask = np.zeros(n_vectors, bool)
            step_mask[
                self._order[::-1][prev_depth:depth, (active_queries >= 0).any(axis=0)]
            ] = True
            step_mask[
                self._order[prev_depth:depth, (active_queries < 0).any(axis=0)]
            ] = True
            new_indices = np.flatnonzero(step_mask & ~seen)
            seen |= step_mask
            scores = _to_scores(active_queries @ self._vectors[new_indices].T)
            self.scored += scores.size
            if exclude_ids is not None:
                scores[exclude_ids[active, None] == self._ids[new_indices]] = (
                    _SENTINEL_SCORE
                )
            best_scores[active], best_ids[active] = _merge_top_k(
                best_scores[active], best_ids[active], scores, self._ids[new_indices]
            )
            frontier = np.where(
                active_queries >= 0, self._sorted[-depth], self._sorted[depth - 1]
            )
            upper_bound = _to_scores((active_queries * frontier).sum(axis=1))
            # Continue on equality: a candidate tied with the k-th best could still win on id.
            active = active[upper_bound >= best_scores[active, -1]]
            prev_depth = depth
            depth = min(depth * _DEPTH_GROWTH, n_vectors)
        query_idx, rank_idx = np.nonzero(best_scores > _SENTINEL_SCORE)
        return np.column_stack(
            [query_idx, best_ids[query_idx, rank_idx], best_scores[query_idx, rank_idx]]
        )


def _to_scores(products: np.ndarray) -> np.ndarray:
    if products.dtype == object:
        products = np.clip(products, _SENTINEL_SCORE + 1, -_SENTINEL_SCORE - 1)
    return products.astype(np.int64)


def _merge_top_k(
    best_scores: np.ndarray, best_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new scores into each query's top k. Scores below the k-th best skip the sort."""
    n_queries, k = best_scores.shape
    query_idx, candidate_idx = np.nonzero(scores >= best_scores[:, -1:])
    all_query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
    all_scores = np.concatenate([best_scores.ravel(), scores[query_idx, candidate_idx]])
    all_ids = np.concatenate([best_ids.ravel(), ids[candidate_idx]])
    order = np.lexsort([all_ids, ~all_scores, all_query_idx])
    top_k_idx = order[
        np.searchsorted(all_query_idx[order], np.arange(n_queries))[:, None]
        + np.arange(k)
    ]
    return all_scores[top_k_idx], all_ids[top_k_idx]


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    hits = [np.empty((0, 3), np.int64)]
    if len(query_table) and len(candidate_table):
        query_ids = query_table["vec_id"].to_numpy()
        queries, vectors = _to_matrices(
            query_table["vector"], candidate_table["vector"]
        )
        index = SortedListIndex(candidate_table["vec_id"].to_numpy(), vectors)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            batch_hits = index.search(
                queries[batch_slice],
                k,
                query_ids[batch_slice] if exclude_self else None,
            )
            batch_hits[:, 0] = query_ids[batch_slice][batch_hits[:, 0]]
            hits.append(batch_hits)
    return pa.table(list(np.concatenate(hits).T), names=["query_id", "vec_id", "score"])


def _to_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> list[np.ndarray]:
    """Zero-pad both sides to the same width, in the fastest dtype that keeps products exact."""
    vectors = pa.concat_arrays([*queries.chunks, *candidates.chunks])
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    as_doubles = np.split(matrix.astype(np.float64), [len(queries)])
    score_bound = np.dot(*(np.abs(side).max(axis=0) for side in as_doubles))
    if score_bound < 2.0**52:
        return as_doubles
    return np.split(
        matrix if score_bound < 2.0**62 else matrix.astype(object), [len(queries)]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _assign_tiles(vectors: DataFrame, **block_cols: Column) -> DataFrame:
    tile_cols = (column.alias(name) for name, column in block_cols.items())
    return vectors.select("vec_id", "vector", *tile_cols)


def _assign_block(n_blocks: int) -> Column:
    return block_id_from_salt(n_blocks).cast("int")


def _replicate_to_blocks(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
