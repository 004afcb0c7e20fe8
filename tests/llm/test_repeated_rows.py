"""Skew tests: duplicates making up a third of a table are spread across tasks with correct results."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyhall.llm.blocks import block_id_from_salt, assign_salt
from tallyhall.llm.jaccard_join import jaccard_components, keep_one_per_component
from tallyhall.llm.line_dedup import remove_repeated_lines
from tallyhall.llm.queries import build_default_encoder, build_default_mixture
from tallyhall.llm.token_files import read_documents, read_manifest, write_token_files
from tallyhall.llm.top_k import top_k_search
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows, collect_column, make_df

NUM_DUPLICATES = 64
DUPLICATE_TEXT = prose("crowd", 40)
DISTINCT_ROWS = [(10 + n, prose(n, 40)) for n in range(2 * NUM_DUPLICATES)]


@pytest.fixture
def crowded(spark, large_data_plans):
    rows = [
        (1, DUPLICATE_TEXT),
        *[(2, f"{DUPLICATE_TEXT}\nend")] * NUM_DUPLICATES,
        *DISTINCT_ROWS,
    ]
    return documents(spark, rows).repartition(8)


def count_tasks_with_duplicates(df):
    assignments = df.select("doc_id", spark_partition_id().alias("task")).collect()
    return len({task for doc_id, task in assignments if doc_id == 2})


@pytest.mark.parametrize("repeats", [0, 400])
def test_salting_balances_block_sizes(spark, repeats):
    rows = [(n,) for n in range(1200 - repeats)] + [(None,)] * repeats
    salted_df, num_blocks = assign_salt(
        make_df(spark, "id long", rows), lit(2), block_load=200
    )
    block_sizes = Counter(
        collect_column(
            salted_df.select(block_id_from_salt(num_blocks).alias("block")), "block"
        )
    )
    assert (num_blocks, block_sizes.total()) == (12, 1200)
    assert max(block_sizes.values()) < 150


def test_each_duplicate_gets_component_and_link_count(crowded):
    components_df = jaccard_components(crowded, block_bytes=10_000, count_links=True)
    linked_rows = [(1, 36, 1, NUM_DUPLICATES)] + [
        (2, 37, 1, NUM_DUPLICATES)
    ] * NUM_DUPLICATES
    assert collect_sorted_rows(components_df) == linked_rows + [
        (doc_id, 36, doc_id, 0) for doc_id, _ in DISTINCT_ROWS
    ]


def test_deduplication_keeps_only_earliest_near_duplicate(crowded):
    assert collect_sorted_rows(
        keep_one_per_component(crowded).select("doc_id", "text")
    ) == [(1, DUPLICATE_TEXT), *DISTINCT_ROWS]


def test_repeated_line_is_removed_from_each_duplicate(crowded):
    cleaned_df = remove_repeated_lines(crowded)
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (1, DUPLICATE_TEXT),
        *[(2, "end")] * NUM_DUPLICATES,
        *DISTINCT_ROWS,
    ]
    assert count_tasks_with_duplicates(cleaned_df) > 1


def test_mixture_includes_every_duplicate(crowded):
    mixed_df = build_default_mixture(crowded).texts(crowded)
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(crowded)
    assert count_tasks_with_duplicates(mixed_df) > 1


def test_duplicates_span_multiple_token_files(spark, crowded, tmp_path):
    write_token_files(
        crowded.filter("doc_id = 2"), str(tmp_path), build_default_encoder()
    )
    assert (
        collect_column(read_documents(spark, str(tmp_path)), "doc_id")
        == [2] * NUM_DUPLICATES
    )
    assert read_manifest(spark, str(tmp_path)).count() > 1


def test_top_k_includes_duplicate_vectors_across_blocks(spark):
    rows = [
        (1, [1]),
        (3, [9]),
        *[(2, [5])] * NUM_DUPLICATES,
        *((10 + n, [-n]) for n in range(2 * NUM_DUPLICATES)),
    ]
    vectors_df = make_df(spark, "vec_id long, vector array<long>", rows)
    top_k_df = top_k_search(
        vectors_df.filter("vec_id = 1"), vectors_df, k=3, rows_per_block=16
    )
    assert collect_sorted_rows(top_k_df) == [(1, 1, 3, 9), (1, 2, 2, 5), (1, 3, 2, 5)]
