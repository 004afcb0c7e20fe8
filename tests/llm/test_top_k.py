"""Tests for top-k search with the threshold algorithm, using brute force as reference."""

import math
import random

import numpy as np
import pytest

from tallyhall.llm import expected_sql, queries
from tallyhall.llm.top_k import SortedListIndex, quantize, top_k_search
from tests.llm.corpus import assert_matches_corpus_sql
from tests.support import collect_sorted_rows, collect_column, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>, score string"


def brute_force_top_k(rows, k):
    expected = []
    for query_id, query in rows:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], start=1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(expected)


@pytest.mark.parametrize("scale", [1, 10**9 + 1], ids=["ties", "beyond doubles"])
def test_blocked_search_matches_brute_force(spark, scale):
    rng = random.Random(0)
    rows = [
        (n, rng.choices([-scale, 0, scale], k=rng.randint(0, 4))) for n in range(90)
    ]
    invalid_rows = [(100, None), (101, [1, None]), (None, [5])]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [(*row, "extra") for row in rows + invalid_rows]
    )
    top_k_df = top_k_search(
        vectors_df, vectors_df, k=5, rows_per_block=25, queries_per_block=40
    )
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(rows, 5)


@pytest.mark.parametrize("rows", [[], [(1, [2])], [(1, [2]), (2, [-3]), (2, [-3])]])
def test_handles_fewer_than_k_rows(spark, rows):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(*row, None) for row in rows])
    assert collect_sorted_rows(top_k_search(vectors_df, vectors_df, k=5)) == sorted(
        set(brute_force_top_k(rows, 5))
    )


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [(1, [2**40], None), (2, [2**40], None), (3, [-3], None)]
    )
    top_k_df = top_k_search(vectors_df.filter("vec_id = 1"), vectors_df, k=5)
    assert collect_sorted_rows(top_k_df) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, -3 * 2**40),
    ]


def test_early_termination_returns_exact_results():
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.normal(0, 100, (5000, 3)))
    index = SortedListIndex(np.arange(5000), vectors)
    actual = index.search(vectors[:20], k=3)
    expected = np.argsort(-(vectors[:20] @ vectors.T), axis=1, kind="stable")[:, :3]
    assert actual[:, 1].tolist() == expected.ravel().tolist()
    assert index.scored < 0.3 * 20 * 5000


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    rows = [([0.5, -0.001, math.nan, math.inf, -math.inf, None],), (None,)]
    quantized_df = make_df(spark, "x array<float>", rows).select(
        quantize("x", 256).alias("x")
    )
    assert collect_column(quantized_df, "x") == [
        [128, -1, None, None, None, None],
        None,
    ]


def test_nearest_vectors_match_sql(spark, large_data):
    nearest_df = queries.nearest_vectors(spark, large_data)
    assert_matches_corpus_sql(nearest_df, expected_sql.NEAREST_VECTORS, large_data)
