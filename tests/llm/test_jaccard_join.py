"""Tests for near-duplicate clustering, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhall.llm import queries
from tallyhall.llm.jaccard_join import jaccard_components, keep_one_per_component
from tests.llm.corpus import (
    WORD,
    documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def brute_force_components(rows, width, percent):
    """Return each document's id, shingle count, connected component and degree."""
    shingles, degrees = {}, Counter()
    for doc_id, text in rows:
        words = WORD.findall((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    component = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= percent * (
            len(left_set) + len(right_set) - overlap
        ):
            degrees.update([left_id, right_id])
            low, high = sorted([component[left_id], component[right_id]])
            component = {
                doc: low if old == high else old for doc, old in component.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


def generate_near_duplicates(seed):
    """Repeatedly copy texts with small edits, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    vocabulary = prose(seed, 25).split()
    texts = [rng.choices(vocabulary, k=size) for size in (2, 9, 30, 60, 60, 90)]
    for _ in range(300):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 100)])
def test_near_duplicates_match_brute_force(spark, large_data_plans, width, percent):
    rows = generate_near_duplicates(width)
    result = jaccard_components(
        documents(spark, rows), width, percent, 20_000, 8, count_links=True
    )
    assert collect_sorted_rows(result) == brute_force_components(rows, width, percent)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    rows = [
        (5, "a b c d e"),
        (4, "A b c d"),
        (3, "a b c d f"),
        (2, "a b c"),
        (1, "É"),
        (0, "é"),
    ]
    result = jaccard_components(documents(spark, rows), width=1, percent=80)
    assert collect_sorted_rows(result) == [
        (0, 1, 0),
        (1, 1, 1),
        (2, 3, 2),
        (3, 5, 3),
        (4, 4, 3),
        (5, 5, 3),
    ]


def test_sample_documents_match_brute_force(spark, small_data):
    rows = read_table_rows(spark, small_data, "documents", "doc_id", "text")
    result = queries.near_duplicate_classes(spark, small_data)
    assert collect_sorted_rows(result) == [
        row[:3] for row in brute_force_components(rows, 3, 90)
    ]


def test_keeps_edge_case_rows_and_removes_their_duplicates(spark):
    rows = make_edge_case_rows()
    docs = documents(
        spark, [*rows, (50, rows[3][1] + " more"), (51, None), (52, "ONE two")]
    )
    deduplicated = keep_one_per_component(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        documents(spark, [*rows, (51, None)]).distinct()
    )


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
