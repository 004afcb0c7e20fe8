"""Tests for the suffix array and line-level deduplication, checked against brute force."""

import os
import random
from collections import defaultdict

import pytest

from tallyhall.llm import queries
from tallyhall.llm.line_dedup import find_duplicate_runs, remove_repeated_lines
from tallyhall.llm.suffix_array import build_suffix_array
from tallyhall.llm.texts import WHITE_SPACE
from tests.llm.corpus import (
    WORD,
    documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support import collect_sorted_rows, make_df, get_physical_plan, collect_rows


def split_lines(text):
    lines = []
    for line in text.split("\n"):
        if lines and not WORD.search(line):
            lines[-1] += f"\n{line}"
        else:
            lines.append(line)
    return lines


def brute_force_line_dedup(rows, min_lines=3, min_chars=50, min_documents=5):
    """Deduplicate by comparing every run of lines in every document with all earlier runs."""
    docs_by_run = defaultdict(set)
    for doc_id, text in rows:
        stripped = tuple(line.strip(WHITE_SPACE) for line in split_lines(text))
        for start in range(len(stripped)):
            for count in range(1, min_lines):
                docs_by_run[stripped[start : start + count]].add((doc_id, text))
    frequent_runs = {
        run
        for run, docs in docs_by_run.items()
        if len(docs) >= min_documents and len(WORD.findall(" ".join(run))) > 1
    }
    run_trie, cleaned = {}, []
    for doc_id, text in sorted(rows):
        lines = split_lines(text)
        stripped = tuple(line.strip(WHITE_SPACE) for line in lines)
        deleted = set()
        for start in range(len(lines)):
            node, n_chars = run_trie, 0
            for end, line in enumerate(stripped[start:], start + 1):
                if not line:
                    break
                n_chars += len(line)
                is_long = end - start >= min_lines or n_chars >= min_chars
                if line in node and (is_long or stripped[start:end] in frequent_runs):
                    deleted.update(range(start, end))
                node = node.setdefault(line, {})
        cleaned.append(
            (doc_id, "\n".join(x for i, x in enumerate(lines) if i not in deleted))
        )
    return cleaned


@pytest.mark.parametrize("seed_length", [1, 3])
def test_suffix_array_is_sorted_with_exact_lcp(spark, seed_length):
    rng = random.Random(seed_length)
    base = rng.choices([0, 1], k=14)
    sequences = [
        base,
        base,
        [*base[:11], 2, 1],
        [0] * 15,
        [1],
        rng.choices([0, 1, 2], k=9),
    ]
    rows = [
        (doc, *pair)
        for doc, symbols in enumerate(sequences)
        for pair in enumerate(symbols)
    ]
    symbols = make_df(spark, "document long, position int, symbol long", rows)
    entries = build_suffix_array(symbols, seed_length).entries.orderBy("index")

    first_occurrences = {}
    for doc, position, _ in rows:
        first_occurrences.setdefault(tuple(sequences[doc][position:]), (doc, position))
    sorted_suffixes = sorted(first_occurrences)
    assert collect_rows(entries, "place", "lcp") == [
        (first_occurrences[suffix], len(os.path.commonprefix([previous, suffix])))
        for previous, suffix in zip([(), *sorted_suffixes], sorted_suffixes)
    ]


def test_removes_later_duplicates_and_keeps_short_matches(spark):
    passage = prose("passage", 60)
    rows = [
        (3, f"Yes.\nthird\n  {passage}\r\n\nend\na\nb"),
        (1, f"first\n{passage}\nYes.\na\nb\nc\nd"),
        (2, "x\na\n\nb\nc\nd\ny"),
        (4, f"first\n{passage}\nYes.\na\nb\nc\nd"),
    ]
    docs = documents(spark, rows)
    runs = find_duplicate_runs(docs).select("document.doc_id", "position", "end")
    assert collect_sorted_rows(runs) == [(2, 1, 5), (3, 2, 3), (4, 0, 7)]
    cleaned = remove_repeated_lines(docs, drop_emptied=True)
    assert collect_sorted_rows(cleaned, "doc_id", "text", "n_chars") == [
        (*rows[1], len(rows[1][1])),
        (2, "x\ny", 3),
        (3, "Yes.\nthird\nend\na\nb", 18),
    ]
    assert not [
        node
        for node in ("Python", "Pandas", "InArrow")
        if node in get_physical_plan(cleaned)
    ]


def test_removes_short_runs_with_high_document_frequency(spark, either_plan):
    rows = [
        (n, f"All rights reserved.\nfirst {n}\nHome\nHelp\nlast {n}\nYes.")
        for n in range(5)
    ]
    # Common words in a new order, and a phrase that occurs often but in only four documents.
    rare_rows = [(10, "Help\nHome\nbetween\nHelp")]
    rare_rows += [(n, f"See you.\nmiddle {n}\nSee you.") for n in (11, 12, 13, 14, 14)]
    cleaned = remove_repeated_lines(documents(spark, rows + rare_rows))
    deduplicated_rows = [(n, f"first {n}\nlast {n}\nYes.") for n in range(1, 5)]
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        rows[0],
        *deduplicated_rows,
        *rare_rows,
    ]


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "min_documents"), [(1, 50, 5), (5, 9, 5), (5, 9, 1000)]
)
def test_random_corpus_matches_brute_force(
    spark, large_data_plans, min_lines, min_chars, min_documents
):
    rng = random.Random(min_lines)
    lines = ["a", "a", "a", "b", " b", "cc", "dddd", "e" * 9, "", " "]
    rows = [
        (doc, "\n".join(rng.choices(lines, k=rng.randint(1, 16)))) for doc in range(80)
    ]
    rows += [(100 + i, rows[5][1]) for i in range(40)]
    thresholds = {
        "min_lines": min_lines,
        "min_chars": min_chars,
        "min_documents": min_documents,
    }
    cleaned = remove_repeated_lines(documents(spark, rows), seed_length=4, **thresholds)
    assert collect_sorted_rows(cleaned, "doc_id", "text") == brute_force_line_dedup(
        rows, **thresholds
    )


def test_sample_documents_match_brute_force(spark, medium_data):
    rows = sorted(read_table_rows(spark, medium_data, "documents", "doc_id", "text"))
    assert collect_sorted_rows(queries.deduplicated_texts(spark, medium_data)) == [
        (doc_id, text, len(original) - len(text))
        for (doc_id, text), (_, original) in zip(brute_force_line_dedup(rows), rows)
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_preserves_schema_and_rows_without_duplicate_lines(spark, rows):
    docs = documents(spark, rows)
    cleaned = remove_repeated_lines(docs, drop_emptied=True)
    assert cleaned.dtypes == docs.dtypes
    assert collect_sorted_rows(cleaned.drop("n_chars")) == collect_sorted_rows(
        docs.drop("n_chars")
    )
