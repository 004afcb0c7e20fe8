"""Tests for source mixing: word count targets, sampling and permutations."""

from collections import Counter

import numpy as np
import pytest

from tallyhall.llm import queries
from tallyhall.llm.mixing import (
    assign_cyclic_weights,
    sample_source_counts,
    mix_sources,
    permute,
)
from tests.llm.corpus import WORD, documents, make_edge_case_rows, prose
from tests.support import collect_sorted_rows, make_df, collect_rows


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permute_returns_key_dependent_permutation(size):
    index = np.arange(size)
    sizes = np.full(size, size)
    first, second = (
        permute(index, sizes, np.full(size, key, np.uint64)).tolist() for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 64 or first != second


def test_sampled_counts_are_multinomial_and_within_capacity():
    rng = np.random.default_rng(0)
    samples = np.array(
        [
            sample_source_counts(rng, np.array([5000, 3000, 2000]), 100)
            for _ in range(2000)
        ]
    )
    assert samples.mean(axis=0) == pytest.approx([50, 30, 20], rel=0.02)
    assert samples.var(axis=0) == pytest.approx([25, 21, 16], rel=0.15)
    assert sample_source_counts(rng, np.array([3, 0, 9]), 12).tolist() == [3, 0, 9]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = documents(
        spark, [(1, "", source) for source in (None, "é", "a", "Z", "a", "")]
    )
    expected = [(None, 2), ("", 5), ("Z", 2), ("a", 1), ("é", 5)]
    assert collect_sorted_rows(assign_cyclic_weights(docs, (5, 2, 1))) == expected


def test_redistributes_excess_from_capped_sources_and_meets_targets(
    spark, large_data_plans
):
    sizes = {"a": 20, "b": 90, "c": 700, None: 190}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    rows = [
        (doc_id, prose(doc_id, 10), source) for doc_id, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    weights = make_df(
        spark, "source string, weight int", [("a", 5), ("b", 2), ("c", 1), (None, 3)]
    )
    mixture = mix_sources(docs, weights, block_words=7, shard_blocks=2)
    usage = collect_sorted_rows(mixture.usage())

    # "a" hits its cap immediately; "b" does so only after the excess from "a" is redistributed.
    targets = {"a": 60, "b": 270, "c": 167.5, None: 502.5}
    words_by_source = Counter()
    for _, size, source_size, target, n_words, source in usage:
        assert (size, source_size, target) == (10, sizes[source], targets[source])
        assert n_words <= 3 * size
        words_by_source[source] += n_words
    assert words_by_source == {"a": 60, "b": 270, "c": 168, None: 503}

    positions = collect_rows(mixture.pieces, "shard", "position", "offset")
    assert len(set(positions)) == len(positions)
    mixed = mixture.texts(docs)
    words_by_doc = Counter()
    assert mixed.dtypes == docs.dtypes
    for doc_id, text, n_chars in collect_rows(mixed, "doc_id", "text", "n_chars"):
        assert set(text.split()) <= set(rows[doc_id][1].split())
        assert n_chars == len(text)
        words_by_doc[doc_id] += len(text.split())
    assert words_by_doc == Counter({row[0]: row[4] for row in usage})

    repartitioned = mix_sources(
        docs.repartition(5), weights, block_words=7, shard_blocks=2
    )
    assert collect_sorted_rows(repartitioned.usage()) == usage


def test_single_source_of_edge_case_rows_is_fully_sampled(spark):
    docs = documents(spark, make_edge_case_rows())
    mixture = queries.build_default_mixture(docs)
    sizes = [
        (doc_id, len(WORD.findall(text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(collect_rows(mixture.usage(), "doc_id", "taken")) == Counter(sizes)
    assert collect_sorted_rows(mixture.texts(docs)) == collect_sorted_rows(
        docs.where("NOT (doc_id IN (1, 2, 3)) IS TRUE")
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_input_without_words_returns_empty_mixture(spark, rows):
    docs = documents(spark, rows)
    mixture = queries.build_default_mixture(docs)
    assert (
        collect_sorted_rows(mixture.usage()) == [(1, 0, 0, 0.0, 0, "web")][: len(rows)]
    )
    assert mixture.texts(docs).collect() == []


def test_sample_sources_meet_targets(spark, small_data):
    usage = queries.source_mix_usage(spark, small_data).toPandas()
    sources = usage.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert sources["target"].sum() == pytest.approx(sources["size"].sum())
    assert (sources["taken"] - sources["target"]).abs().max() <= 0.5
    assert (usage["taken"] <= 3 * usage["size"]).all()
