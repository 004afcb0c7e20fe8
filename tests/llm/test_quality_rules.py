"""Tests for text quality metrics, filter rules and rule ordering."""

from pyspark.sql.functions import array, col, inline, raise_error

from tallyhall.llm import expected_sql, queries
from tallyhall.llm.quality_rules import (
    ALL_RULES,
    Rule,
    first_failed_rule,
    greedy_order,
    filter_by_quality,
    order_rules,
    compute_text_metrics,
)
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support import (
    collect_sorted_rows,
    collect_column,
    get_physical_plan,
    collect_rows,
)


def test_text_metrics_match_hand_computed_values(spark):
    texts = [
        None,
        "a a a a",
        "a b c x a b c",
        "é#\n\né#\n \n \né# \n<😀>",
        "ab c d a bc d",
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert collect_rows(
        docs.select(inline(array(compute_text_metrics(col("text")))))
    ) == [
        (0, 0, 0, 0, 0),
        (4, 4, 0, 0, 4),
        (7, 7, 0, 0, 6),
        (4, 9, 5, 1, 0),
        (6, 8, 0, 0, 0),
    ]


def test_each_rule_rejects_matching_low_quality_text(spark):
    # The low-quality samples are synthetic, made by corrupting one clean text in different ways.
    clean_text = prose("clean", 100)
    texts_by_rule = {
        None: clean_text,
        "too_short": prose("short", 49),
        "repeated_phrases": "buy it now " * 40,
        "repeated_lines": clean_text + f"\n{'x' * 400}" * 5,
        "symbols": clean_text.replace(" ", " | "),
        "capitals": clean_text.upper(),
        "exclamations": clean_text.replace(" ", "!! "),
        "digits": " ".join(map(str, range(1000, 1100))),
    }
    docs = documents(spark, list(enumerate(texts_by_rule.values())))
    failed_rules_df = docs.select(
        first_failed_rule(col("text"), ALL_RULES).alias("rule")
    )
    assert collect_column(failed_rules_df, "rule") == list(texts_by_rule)


def test_rules_short_circuit_after_first_failure(spark):
    raising_rule = Rule("never", lambda text: raise_error(text).isNull())
    failed_rule = first_failed_rule(col("text"), [ALL_RULES[0], raising_rule]).alias(
        "rule"
    )
    assert collect_column(
        documents(spark, [(1, "short")]).select(failed_rule), "rule"
    ) == ["too_short"]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcome_counts = {(True, True, False, False): 50, (False, False, True, False): 10}
    assert greedy_order(outcome_counts, costs=[2, 1, 1, 0.1]) == [1, 2, 3, 0]
    assert greedy_order(outcome_counts, costs=[20, 10, 1, 30]) == [2, 1, 0, 3]


def test_order_rules_puts_only_selective_rule_first(spark):
    docs = documents(spark, [(n, prose(n, 60).upper()) for n in range(50)])
    ordered_rules = order_rules(docs, ALL_RULES, sample_size=20)
    assert ordered_rules[0].name == "capitals"
    assert set(ordered_rules) == set(ALL_RULES)


def test_filter_handles_edge_cases_without_shuffle(spark):
    docs = documents(spark, make_edge_case_rows())
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (4,),
        (7,),
        (7,),
        (2**40,),
    ]
    assert not [
        node
        for node in ("Exchange", "Python", "InArrow")
        if node in get_physical_plan(filtered_df)
    ]
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_verdicts_match_sql_filter_and_labels(spark, medium_data):
    verdicts_df = queries.quality_verdicts(spark, medium_data)
    assert_matches_corpus_sql(verdicts_df, expected_sql.QUALITY_VERDICTS, medium_data)
    filtered_df = filter_by_quality(
        queries.read_corpus_table(spark, medium_data, "documents")
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        verdicts_df.filter("kept"), "doc_id"
    )
    predictions = dict(
        collect_rows(verdicts_df.filter("n_words >= 50"), "doc_id", "kept")
    )
    labels = read_table_rows(spark, medium_data, "labels", "doc_id", "quality")
    is_correct = [
        predictions[doc_id] == bool(quality)
        for doc_id, quality in labels
        if doc_id in predictions
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
