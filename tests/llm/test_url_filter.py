"""Tests for URL parsing, rule matching and the tree model's accuracy on held-out URLs."""

import random

import pytest
from pyspark.sql.functions import col

from tallyhall.llm import queries
from tallyhall.llm.url_filter import UrlModel, entropy, filter_urls, label_by_host_words
from tests.llm.corpus import prose
from tests.support import collect_sorted_rows, collect_column, make_df, collect_rows

PAGES_SCHEMA = "page_id long, url string, host string"


def generate_synthetic_urls(seed, count):
    """Yield (url, blocked) pairs: plain article URLs, and blocked ones with noisy hosts or many parameters."""
    rng = random.Random(seed)
    for index in range(count):
        site, section, title = prose(f"{seed} {index}", 3).split()
        noise = rng.randbytes(6).hex()
        yield rng.choice(
            [
                (f"https://www.{site}.example/{section}/{title}.html", False),
                (f"https://{site}.test/{section}/{index}?page=2", False),
                (f"http://{noise}-{site}.test/{title}.exe", True),
                (f"https://{site}.example/{section}?a={noise}&b=1&c=2&d=3", True),
            ]
        )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.COM/en/x?q=/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/fr/a\nb://c", "net", "/fr/a\nb://c", "net/fr/", "block"),
        ("http://É.com?x=/en/", "É.com", "", None),
        ("http://a.com:80/", "a.com:80", "/", None),
        ("http://a.org/" + "é" * 100_000, "a.org", "/" + "é" * 100_000, None),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, case[0], "extra") for n, case in enumerate(cases)] * 2
    )
    verdicts = collect_sorted_rows(
        filter_urls(
            pages_df, queries.URL_RULES, UrlModel.fit(label_by_host_words(pages_df))
        )
    )
    assert len(verdicts) == 2 * len(cases)
    for page_id, *actual in verdicts:
        _, *expected = cases[page_id]
        assert actual[: len(expected)] == expected
        assert actual[3] in ("allow", "block")


def test_entropy_in_bits(spark):
    texts_df = make_df(spark, "text string", [("",), ("aaaa",), ("abab",), ("a😀.é",)])
    bits = collect_column(texts_df.select(entropy(col("text")).alias("bits")), "bits")
    assert bits == pytest.approx([0, 0, 1, 2])


def test_model_classifies_held_out_urls(spark):
    training_df = make_df(
        spark,
        "url string, blocked boolean",
        [*generate_synthetic_urls(1, 600), (None, None)],
    )
    model = UrlModel.fit(training_df, max_per_label=150, n_trees=4)
    held_out = list(generate_synthetic_urls(2, 200))
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, None) for page_id, (url, _) in enumerate(held_out)],
    )
    verdicts = collect_rows(filter_urls(pages_df, [], model), "page_id", "verdict")
    assert (
        sum(
            (verdict == "block") == held_out[page_id][1]
            for page_id, verdict in verdicts
        )
        >= 196
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, "http://a.org/", None)]], ids=["empty", "harmless"]
)
def test_allows_urls_when_training_data_has_no_blocked_labels(spark, rows):
    pages_df = make_df(spark, PAGES_SCHEMA, rows)
    verdicts_df = filter_urls(
        pages_df, queries.URL_RULES, UrlModel.fit(label_by_host_words(pages_df))
    )
    assert collect_column(verdicts_df, "verdict") == ["allow"] * len(rows)


def test_blocks_spam_host_unseen_in_training(spark, large_data):
    pages_df = queries.read_corpus_table(spark, large_data, "pages")
    is_held_out = col("url").rlike("cheap-pills|therou|ththan")
    model = UrlModel.fit(label_by_host_words(pages_df.filter(~is_held_out)), n_trees=4)
    verdicts = collect_rows(
        filter_urls(pages_df.filter(is_held_out), [], model), "host", "verdict"
    )
    assert {("pills" in host, verdict) for host, verdict in verdicts} == {
        (True, "block"),
        (False, "allow"),
    }


def test_url_verdicts_are_deterministic_and_cover_all_pages(spark, small_data):
    first_run, second_run = (
        collect_sorted_rows(queries.url_verdicts(spark, small_data)) for _ in range(2)
    )
    assert first_run == second_run
    assert (
        len(first_run) == queries.read_corpus_table(spark, small_data, "pages").count()
    )
