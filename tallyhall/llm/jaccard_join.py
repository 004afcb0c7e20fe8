"""Find exact near-duplicate components using a grouped prefix-filter join on word shingles.

Documents with the same size and prefix pass or fail every filter together, so they are collapsed
into a group (Bouros, Ge and Mamoulis, 2012). Group pairs are pruned by prefix, size and positional
filters, and only the remaining pairs are expanded into members and verified.

Pairs are processed in two passes to avoid a quadratic self-join on large sets of near duplicates.
The first pass compares each group only with its *anchor*: the most representative set that shares
a prefix shingle with it. Sets that match the same anchor are already connected. The second pass
covers all other pairs in tiles of bounded size, and emits only edges that merge components.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.group import GroupedData

from tallyhall.llm.arrays import lengths_to_offsets
from tallyhall.llm.shingles import build_shingle_sets
from tallyhall.llm.workers import ship_library
from tallyhall.operators.graphs import connected_components
from tallyhall.operators.lookups import lookup
from tallyhall.sources.scratch import materialize

SHINGLES_PER_CHUNK = 500_000

ColumnOrArray = Column | np.ndarray


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_bytes: int = 4 * 2**20,
    sets_per_chunk: int = 512,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Each document is represented by its set of ``width``-word shingles, with ASCII letters
    lowercased. Two documents match if their Jaccard similarity is at least ``percent`` percent.
    Shingles are compared by 64-bit hash. Block and chunk sizes bound task memory and do not affect
    the result.

    ``count_links`` adds ``n_links``, the number of other rows that each row matches. Pairs are
    still never emitted, but every pair within a set of near duplicates must then be verified.

    A text shorter than ``width`` words is a single shingle. Null text or text without words has no
    shingles and matches nothing. A row with a null id matches nothing and has a null component.
    Rows with duplicate ids each produce an output row, with the same component. Other columns are
    ignored, and empty input produces an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be 1 to 100 percent"
        )
    ship_library(docs.sparkSession)
    shingled_docs = materialize(build_shingle_sets(docs, width, percent, block_bytes))
    candidates = shingled_docs.dropna(subset=["doc_id", "set_id"])
    sets = materialize(_link_to_anchors(_deduplicate_sets(candidates), percent))
    pairs = _candidate_cluster_pairs(sets, percent)
    chunked_sets = _assign_chunks(sets, sets_per_chunk, percent)
    memberships = (
        candidates.select("doc_id", "set_id")
        .union(sets.filter("cluster.is_linked").select("doc_id", "cluster.anchor"))
        .union(
            _find_spanning_edges(
                _group_by_tile(chunked_sets, pairs.filter("NOT is_known")), percent
            )
        )
    )
    components = connected_components(materialize(memberships), "doc_id", "set_id")
    columns = [
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("cluster_id", "doc_id").alias("component_id"),
    ]
    if count_links:
        edge_counts = _count_edges(
            candidates, _group_by_tile(chunked_sets, pairs), percent
        )
        shingled_docs = lookup(shingled_docs, edge_counts, "set_id", "left")
        n_links = when(col("doc_id").isNotNull(), col("n_links"))
        columns.append(coalesce(n_links, lit(0)).alias("n_links"))
    return lookup(shingled_docs, components, "doc_id", "left").select(*columns)


def keep_one_per_component(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate component, with all columns.

    Unmatched rows are kept, and rows with the same id and text are deduplicated.
    """
    duplicates = jaccard_components(docs, width, percent).filter(
        "doc_id != component_id"
    )
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    retained_docs = lookup(
        keyed_docs, duplicates.select("doc_id").distinct(), "doc_id", "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "version"]).select("row.*")


def meets_jaccard_threshold(
    overlap: ColumnOrArray, total_size: ColumnOrArray, percent: int
) -> ColumnOrArray:
    """Return whether two sets meet the threshold, given their overlap and the sum of their sizes."""
    return 100 * overlap >= percent * (total_size - overlap)


def max_candidate_size(
    size: ColumnOrArray, max_overlap: ColumnOrArray, percent: int
) -> ColumnOrArray:
    """Return the maximum size of a matching set, given an upper bound on the overlap."""
    return max_overlap * (100 + percent) / percent - size


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    """Return one row per shingle set, with its smallest doc id and its row count as ``copies``."""
    representatives = candidates.groupBy("set_id").agg(
        min_by(struct("*"), "doc_id").alias("first"), count("*").alias("copies")
    )
    return materialize(representatives.select("first.*", "copies"))


def _link_to_anchors(sets: DataFrame, percent: int) -> DataFrame:
    """Verify each set against its group's anchor and assign a ``cluster`` based on the result.

    Sets that share no prefix shingle with another set have no anchor and are dropped. ``is_roomy``
    is false for a set with so many unique shingles that it can only match a smaller set.
    """
    anchor_sort_key = struct(-col("commonness"), "set_id")
    groups = sets.groupBy("group_id").agg(
        F.min(anchor_sort_key).alias("leader"),
        count("*").alias("members"),
        first(F.slice("shared", 1, col("n_prefix"))).alias("prefix"),
    )
    postings = groups.select(
        "group_id", "leader", "members", explode("prefix").alias("shingle")
    )
    anchor_candidates = (
        postings.groupBy("shingle")
        .agg(F.min("leader").alias("leader"), F.sum("members").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    anchors = (
        lookup(postings.select("group_id", "shingle"), anchor_candidates, "shingle")
        .groupBy("group_id")
        .agg(F.min("leader")["set_id"].alias("anchor"))
    )
    sets_with_anchor = materialize(lookup(sets, anchors, "group_id"))
    anchor_sets = sets.select("set_id", "size", "shared").toDF(
        "anchor", "its_size", "its_shared"
    )
    overlap = F.size(array_intersect("shared", "its_shared")).cast("long")
    matches_anchor = meets_jaccard_threshold(
        overlap, col("size") + col("its_size"), percent
    )
    can_match_same_size = meets_jaccard_threshold(
        F.size("shared").cast("long"), 2 * col("size"), percent
    )
    cluster = struct(
        "anchor",
        ((col("anchor") == col("set_id")) | matches_anchor).alias("is_linked"),
        can_match_same_size.alias("is_roomy"),
    )
    return lookup(sets_with_anchor, anchor_sets, "anchor").select(
        *sets.columns, cluster.alias("cluster")
    )


def _candidate_cluster_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return the cluster pairs, including self-pairs, that may contain a match.

    ``is_known`` flags pairs whose sets are all already connected through their anchor.
    """
    prefix = F.slice("shared", 1, col("n_prefix")).alias("prefix")
    # Positional filter: two sets can only overlap from their first common shingle onward.
    max_overlap = (col("n_shared") - col("at")).cast("long")
    max_size = max_candidate_size(col("size"), max_overlap, percent)
    bounds = (
        sets.select("cluster", "size", F.size("shared").alias("n_shared"), prefix)
        .select(
            "cluster", "size", "n_shared", posexplode("prefix").alias("at", "shingle")
        )
        .groupBy("shingle", "cluster")
        .agg(F.min("size").alias("size"), F.max(max_size).alias("reach"))
    )
    # The smaller set in a pair must be able to match a set of its own size.
    smaller_bounds = bounds.filter("reach >= size").toDF(
        "shingle", "other", "other_size", "other_reach"
    )
    cluster, other = col("cluster"), col("other")
    is_connected = (
        (cluster["anchor"] == other["anchor"])
        & cluster["is_linked"]
        & other["is_linked"]
    )
    return (
        bounds.join(smaller_bounds, "shingle")
        .filter("size <= other_reach AND other_size <= reach")
        .select(least(cluster, other), greatest(cluster, other), is_connected)
        .toDF("left", "right", "is_known")
        .distinct()
    )


def _assign_chunks(sets: DataFrame, sets_per_chunk: int, percent: int) -> DataFrame:
    """Split each cluster into bounded chunks of sets with similar ``reach`` (maximum match size).

    This lets the size filter prune most chunk pairs within a large cluster outright.
    """
    max_size = max_candidate_size(col("size"), F.size("shared").cast("long"), percent)
    bucketed_sets = sets.withColumn("reach", floor(max_size))
    load = greatest(count("*") / sets_per_chunk, F.sum("size") / SHINGLES_PER_CHUNK)
    # Each window partition has one row per distinct reach, regardless of cluster size.
    cumulative_load = F.sum("load").over(Window.partitionBy("cluster").orderBy("reach"))
    buckets = (
        bucketed_sets.groupBy("cluster", "reach")
        .agg(load.alias("load"))
        .withColumn("filled", cumulative_load)
    )
    hash_fraction = (pmod(xxhash64("set_id"), lit(2**32)) + 1) / (2**32 + 1)
    chunk_index = floor(col("filled") - hash_fraction * col("load")).alias("number")
    sets_with_load = lookup(bucketed_sets, materialize(buckets), ["cluster", "reach"])
    return sets_with_load.withColumn("chunk", struct("cluster", chunk_index))


def _group_by_tile(sets: DataFrame, pairs: DataFrame) -> GroupedData:
    """Group sets by tile: a pair of chunks from paired clusters that passes the size filter."""
    chunks = sets.groupBy("chunk").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    chunks = materialize(chunks.select("chunk.cluster", struct("*").alias("bounds")))
    tile_chunks = (
        pairs.join(chunks.toDF("left", "a"), "left")
        .join(chunks.toDF("right", "b"), "right")
        .filter("a.chunk <= b.chunk AND a.size <= b.reach AND b.size <= a.reach")
        .select(col("a.chunk").alias("left"), col("b.chunk").alias("right"))
        .withColumn("chunk", explode(array_distinct(array("left", "right"))))
    )
    members = tile_chunks.join(sets, "chunk").select(
        xxhash64("left", "right").alias("tile"),
        *(
            (col("chunk") == col(side)).alias(f"is_{side}")
            for side in ("left", "right")
        ),
        *("doc_id", "set_id", "group_id", "size", "shared", "n_prefix", "copies"),
    )
    return members.groupBy("tile")


def _find_spanning_edges(tiles: GroupedData, percent: int) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_Tile(tile, percent).spanning_links()), np.int64).reshape(
            -1, 2
        )
        return pa.table(
            {
                "doc_id": tile["doc_id"].take(edges[:, 0]),
                "set_id": tile["set_id"].take(edges[:, 1]),
            }
        )

    return tiles.applyInArrow(find_tile_edges, "doc_id long, set_id binary")


def _count_edges(candidates: DataFrame, tiles: GroupedData, percent: int) -> DataFrame:
    """Return each set's per-document degree: its exact duplicates plus documents in matching sets."""

    def count_tile_edges(tile: pa.Table) -> pa.Table:
        counts = _Tile(tile, percent).link_counts(tile["copies"].to_numpy())
        return pa.table({"set_id": tile["set_id"], "n_links": counts})

    duplicate_counts = candidates.groupBy("set_id").agg(count("*") - 1)
    counts = tiles.applyInArrow(count_tile_edges, "set_id binary, n_links long").union(
        duplicate_counts
    )
    return counts.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))


class _Tile:
    """An in-memory similarity join between two chunks, or a self-join of a single chunk."""

    def __init__(self, members: pa.Table, percent: int):
        shared = members["shared"].combine_chunks()
        shingles, codes = np.unique(shared.flatten().to_numpy(), return_inverse=True)
        self._percent = percent
        self._held = np.zeros(len(shingles), bool)
        self._n_shared = shared.value_lengths().to_numpy().astype(np.int64)
        self._sets = np.split(codes, lengths_to_offsets(self._n_shared)[1:-1])
        self._sizes, self._n_prefix, self._is_left, self._is_right = (
            members[name].to_numpy()
            for name in ("size", "n_prefix", "is_left", "is_right")
        )
        _, self._first_members, self._group_of = np.unique(
            members["group_id"].to_numpy(), return_index=True, return_inverse=True
        )

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the matches, without verifying already connected pairs."""
        component = np.arange(len(self._sets))
        for member, candidates in self._candidates():
            for neighbor in self._verify(
                member, candidates[component[candidates] != component[member]]
            ):
                if component[neighbor] != component[member]:
                    component[component == component[neighbor]] = component[member]
                    yield member, neighbor

    def link_counts(self, doc_counts: np.ndarray) -> np.ndarray:
        """Return, for each member, the total document count of the members it matches."""
        counts = np.zeros_like(doc_counts)
        for member, candidates in self._candidates():
            matches = self._verify(member, candidates)
            counts[member] += doc_counts[matches].sum()
            counts[matches] += doc_counts[member]
        return counts

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Expand candidate group pairs into member pairs, yielding each pair once."""
        candidate_mask = self._filter_group_pairs()
        pending = self._is_right.copy()
        for member in np.flatnonzero(self._is_left):
            pending[member] = False
            yield member, np.flatnonzero(
                candidate_mask[self._group_of[member]][self._group_of] & pending
            )

    def _filter_group_pairs(self) -> np.ndarray:
        """Return a mask of the group pairs that pass the prefix, size and positional filters."""
        postings = defaultdict(list)
        for group, member in enumerate(self._first_members.tolist()):
            for position, shingle in enumerate(
                self._sets[member][: self._n_prefix[member]].tolist()
            ):
                postings[shingle].append((group, position))
        candidate_mask = np.zeros((len(self._first_members),) * 2, bool)
        for entries in postings.values():
            groups, positions = np.array(entries).T
            members = self._first_members[groups]
            sizes = self._sizes[members]
            max_sizes = max_candidate_size(
                sizes, self._n_shared[members] - positions, self._percent
            )
            within_bound = sizes <= max_sizes[:, None]
            candidate_mask[groups[:, None], groups] |= within_bound & within_bound.T
        return candidate_mask

    def _verify(self, member: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return candidates
        self._held[self._sets[member]] = True
        hits = self._held[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        self._held[self._sets[member]] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(self._n_shared[candidates])[:-1], dtype=np.int64
        )
        total_sizes = self._sizes[member] + self._sizes[candidates]
        return candidates[meets_jaccard_threshold(overlaps, total_sizes, self._percent)]
