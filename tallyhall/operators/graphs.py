"""Connected components and PageRank, as iterative joins checkpointed to shared storage."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from tallyhall.operators.lookups import lookup
from tallyhall.operators.sizing import estimate_partition_count
from tallyhall.sources.scratch import cached, materialize

EDGES_PER_PARTITION = 100_000
CHECKPOINT_INTERVAL = 5


def connected_components(memberships_df: DataFrame, node: str, link: str) -> DataFrame:
    """Find the components of nodes connected directly or transitively by a shared link value.

    Returns each non-isolated node with its component's minimum node as ``cluster_id`` and the
    component's node count as ``cluster_size``.

    Each iteration merges every node into the neighbour with the lowest hash under a new seed
    (randomised contraction; Bögeholz, Brand and Todor, 2020). The graph shrinks by a constant
    factor each time, so even long chains converge quickly. Nodes that share a link are never
    expanded into pairwise edges.
    """
    contracted_df = memberships_df.select(
        col(node).alias("node"), col(link).alias("link")
    ).dropna()
    root_mappings = []
    for seed in itertools.count():
        linked_df = materialize(_with_link_representatives(contracted_df, seed))
        if root_mappings and linked_df.isEmpty():
            break
        representative = min_by("leader", xxhash64(lit(seed), "leader"))
        root_mappings.append(
            linked_df.groupBy("node").agg(representative.alias("root"))
        )
        contracted_df = lookup(linked_df, root_mappings[-1], "node").select(
            col("root").alias("node"), "link"
        )

    roots_df = root_mappings.pop()
    for mapping_df in reversed(root_mappings):
        resolved_df = lookup(mapping_df, roots_df.toDF("root", "final"), "root", "left")
        roots_df = materialize(
            resolved_df.select("node", coalesce("final", "root").alias("root"))
        )
    components_df = roots_df.groupBy("root").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return (
        lookup(roots_df, components_df, "root")
        .drop("root")
        .withColumnRenamed("node", node)
    )


def _with_link_representatives(memberships_df: DataFrame, seed: int) -> DataFrame:
    """Keep links that connect multiple nodes, adding each link's min-hash node as ``leader``."""
    representatives_df = memberships_df.groupBy("link").agg(
        min_by("node", xxhash64(lit(seed), "node")).alias("leader"),
        (F.min("node") < F.max("node")).alias("joins_several"),
    )
    shared_links_df = representatives_df.filter("joins_several").select(
        "link", "leader"
    )
    return lookup(memberships_df, shared_links_df, "link").distinct()


def bipartite_pagerank(
    edges_df: DataFrame,
    left_col: str,
    right_col: str,
    weight_col: str,
    iterations: int,
    damping: float,
    links_per_part: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Compute weighted PageRank on an undirected bipartite graph.

    ``edges_df`` must have one row per edge. Returns ``is_left``, ``node`` and ``score``. To avoid
    skew, a high-degree node's edges are split into buckets once, and its score is replicated to
    each bucket in every iteration.
    """
    nodes_df, transitions_df = _build_transition_graph(
        edges_df.select(left_col, right_col, weight_col), links_per_part
    )
    uniform_score = 1 / max(nodes_df.count(), 1)
    scores_df = nodes_df.select(
        "is_left", "node", "parts", lit(uniform_score).alias("score")
    )
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    bucket_id = explode(sequence(lit(0), col("parts") - 1))

    # Partition, sort and cache the transitions once so that each iteration shuffles only scores.
    join_keys = ["is_left", "node", "part"]
    partitioned_df = transitions_df.repartition(
        estimate_partition_count(transitions_df), *join_keys
    ).sortWithinPartitions(*join_keys)
    with cached(partitioned_df):
        for iteration in range(1, iterations + 1):
            scores_df = (
                partitioned_df.join(scores_df.withColumn("part", bucket_id), join_keys)
                .groupBy(~col("is_left"), "target", "target_parts")
                .agg(new_score)
                .toDF(*scores_df.columns)
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores_df = materialize(scores_df)
    return scores_df.drop("parts")


def _build_transition_graph(
    edges_df: DataFrame, links_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes, and the edges in both directions with their transition probabilities."""
    undirected_df = materialize(edges_df.toDF("left", "right", "weight"))
    forward_df = undirected_df.select(lit(True), "left", "right", "weight")
    reverse_df = undirected_df.select(lit(False), "right", "left", "weight")
    directed_df = forward_df.union(reverse_df).toDF(
        "is_left", "node", "target", "weight"
    )
    nodes_df = materialize(
        directed_df.groupBy("is_left", "node").agg(
            F.sum("weight").alias("total"),
            ceil(count("*") / links_per_part).alias("parts"),
        )
    )
    targets_df = nodes_df.select(~col("is_left"), "node", "parts")
    targets_df = targets_df.toDF("is_left", "target", "target_parts")
    with_source_df = lookup(directed_df, nodes_df, ["is_left", "node"])
    transitions_df = lookup(
        with_source_df, targets_df, ["is_left", "target"], skew_from=directed_df
    ).select(
        "is_left",
        "node",
        pmod(xxhash64("target"), "parts").alias("part"),
        "target",
        "target_parts",
        (col("weight") / col("total")).alias("share"),
    )
    return nodes_df, materialize(transitions_df)
