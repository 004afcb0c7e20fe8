"""Build a suffix array with longest common prefixes (LCP) by distributed prefix doubling.

Every suffix has an array-valued sort key, the ``name`` column, initialized to its first few
symbols. Each doubling step ranks the keys and extends a key that covers ``h`` symbols with the
rank of the suffix ``h`` positions ahead, so that it covers ``2h`` (Manber and Myers, 1993).
Sequences whose keys cover them in full are excluded from later steps, which keeps those small.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    zip_with,
)

from tallyhall.operators.lookups import lookup
from tallyhall.operators.ordered import number_rows
from tallyhall.sources.scratch import materialize


@dataclass(frozen=True)
class SuffixArray:
    """All suffixes, plus the deduplicated suffixes in sort order.

    ``suffixes`` has each suffix's ``place`` (document and position), ``name`` (sort key) and
    ``length``. ``entries`` has one row per sort key: its ``index`` in sort order, its earliest
    ``place``, its ``length``, the preceding entry's ``place`` as ``previous``, and their ``lcp``.
    """

    suffixes: DataFrame
    entries: DataFrame


def build_suffix_array(symbols: DataFrame, seed_length: int = 16) -> SuffixArray:
    """Sort the suffixes of sequences given as rows of ``document``, ``position`` and ``symbol``.

    Consecutive positions of a document form a sequence, and a gap ends it. ``seed_length`` is
    the number of symbols in the initial sort keys; it affects only the number of steps.
    """
    suffixes = _assign_initial_names(symbols, seed_length)
    # Deduplicate first, so that heavily repeated suffixes cannot skew the sort.
    distinct = suffixes.groupBy("name", "length").agg(F.min("place").alias("place"))
    ordered = number_rows(distinct, ["name"], "index")
    return SuffixArray(suffixes, _with_lcp(ordered, suffixes, seed_length))


def _assign_initial_names(symbols: DataFrame, seed_length: int) -> DataFrame:
    document_window = Window.partitionBy("document").orderBy("position")
    full_window = _sequence_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sequence_id = col("position") - row_number().over(document_window)
    active = materialize(
        symbols.withColumn("sequence", sequence_id).select(
            "document",
            "sequence",
            "position",
            count("*").over(full_window).alias("sequence_length"),
            (F.max("position").over(full_window) - col("position") + 1).alias("length"),
            collect_list("symbol")
            .over(_sequence_window().rowsBetween(0, seed_length - 1))
            .alias("name"),
        )
    )
    max_length = active.agg(F.max("sequence_length")).first()[0] or 0
    finished, prefix_length = [], seed_length
    while prefix_length < max_length:
        is_finished = col("sequence_length") <= prefix_length
        finished.append(active.filter(is_finished))
        active = materialize(
            _prefix_doubling_step(active.filter(~is_finished), prefix_length)
        )
        prefix_length *= 2
    suffixes = reduce(DataFrame.unionByName, finished, active)
    return suffixes.select(
        struct("document", "position").alias("place"), "name", "length"
    )


def _prefix_doubling_step(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Double the prefix each sort key covers. Ranks must preserve order but need not be dense."""
    sorted_keys = suffixes.select("name").distinct().orderBy("name")
    ranks = materialize(sorted_keys.withColumn("rank", monotonically_increasing_id()))
    second_half_rank = lead("rank", prefix_length).over(_sequence_window())
    extended_key = array_compact(array_append("name", second_half_rank))
    return lookup(suffixes, ranks, "name").withColumn("name", extended_key).drop("rank")


def _with_lcp(ordered: DataFrame, suffixes: DataFrame, seed_length: int) -> DataFrame:
    """Add the length of each entry's longest common prefix with its predecessor.

    Sort keys that differ within their initial symbols give the LCP directly. Otherwise the first
    differing rank identifies the longest doubled prefix that they share, and the comparison
    continues with the suffixes that follow that prefix.
    """
    predecessors = ordered.select(
        (col("index") + 1).alias("index"),
        col("place").alias("previous"),
        col("name").alias("theirs"),
    )
    pairs = ordered.join(predecessors, "index", "left")
    pairs = pairs.withColumns({"ours": col("name"), "lcp": lit(0)})

    matches = array_append(
        zip_with("ours", "theirs", lambda a, b: a.eqNullSafe(b)), False
    )
    n_matched = coalesce(array_position(matches, False) - 1, lit(0)).cast("int")
    shared_length = (seed_length * F.pow(2, n_matched - seed_length)).cast("int")
    is_unresolved = n_matched >= seed_length
    updates = {
        "lcp": col("lcp") + when(is_unresolved, shared_length).otherwise(n_matched),
        "goes_on": is_unresolved,
    }

    resolved = []
    while True:
        compared = materialize(pairs.withColumns(updates).drop("ours", "theirs"))
        resolved.append(compared.filter("NOT goes_on"))
        pairs = compared.filter("goes_on")
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, resolved).drop("goes_on")
        for location_col, key_col in (("place", "ours"), ("previous", "theirs")):
            next_location = col(location_col).withField(
                "position", col(f"{location_col}.position") + col("lcp")
            )
            sort_keys = suffixes.select(
                col("place").alias("further"), col("name").alias(key_col)
            )
            pairs = pairs.withColumn("further", next_location).join(
                sort_keys, "further", "left"
            )
        pairs = pairs.drop("further")


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("document", "sequence").orderBy("position")
