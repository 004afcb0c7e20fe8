"""Helpers for building small synthetic corpora."""

import random
import re

from tests.support import assert_matches_sql, make_df, collect_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "size",
    "position",
    "document",
    "row",
    "spans",
    "block",
    "ids",
    "start",
    "end",
)


def prose(seed, n_words):
    """Generate text from random pseudo-words that rarely repeat."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def documents(spark, rows):
    """Build a DataFrame from (id, text[, source]) rows, adding columns to test name collisions."""
    extra_ddl = ", ".join(f"{name} string" for name in CLASHING_COLUMNS)
    full_rows = [
        (doc_id, text, (*source, "web")[0], text and len(text) or 0, *CLASHING_COLUMNS)
        for doc_id, text, *source in rows
    ]
    return make_df(
        spark,
        f"doc_id long, text string, source string, n_chars long, {extra_ddl}",
        full_rows,
    )


def make_edge_case_rows():
    """Return null, empty, blank, very long and duplicate rows, 64-bit ids and unusual Unicode."""
    duplicate_row = (7, prose("repeated", 80))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, prose("long", 30_000)),
        (5, "Ünï cödé e\u0301 \u00a0 漢字 😀 it's <|endoftext|> # İ \x00 ſ\u2028end"),
        (-6, " one\r\n\r\ntwo "),
        duplicate_row,
        duplicate_row,
        (None, prose("nameless", 60)),
        (2**40, prose("far", 70)),
    ]


def read_table_rows(spark, data_dir, name, *columns):
    """Read a sample table and return its rows as tuples."""
    return collect_rows(spark.read.parquet(f"{data_dir}/{name}.parquet"), *columns)


def assert_matches_corpus_sql(result, sql, data_dir):
    """Assert that ``result`` matches ``sql`` run over the sample documents and embeddings."""
    table_names = ("documents", "embeddings")
    ctes = (f"{name} AS (FROM '{data_dir}/{name}.parquet')" for name in table_names)
    assert_matches_sql(result, f"WITH {', '.join(ctes)} FROM ({sql})", data_dir)
