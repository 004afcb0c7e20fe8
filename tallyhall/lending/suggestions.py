"""Recommend books to each student based on what similar students have borrowed.

Every student belongs to three audiences: a reader cluster (``circle``) learned from the loan
history, their program, and all students. A book's score (``appeal``) for a student is the largest
share of any of those audiences that borrowed it. There are no pairwise comparisons of students or
books, so the cost scales linearly with the history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    stack,
    struct,
)

from tallyhall.functions.columns import ColumnOrName, as_column
from tallyhall.functions.dates import timestamp_lit
from tallyhall.operators.lookups import KeySkew, lookup
from tallyhall.operators.merging import max_row_per_group
from tallyhall.operators.ordered import OrderedRows, top_n_per_group
from tallyhall.sources.scratch import materialize

# Pseudocount added to each denominator, which shrinks the ratios of small groups toward zero.
SMOOTHING = 10

_RANKS_PER_PAGE = 1_000
_STUDENT_BOOK_KEYS = ["student_id", "book_id"]
_PROGRAM_BOOK_KEYS = ["book_id", "program_id"]
_AUDIENCE_KEYS = ["audience_kind", "audience_id"]


def suggested_books(
    loans: DataFrame,
    students: DataFrame,
    books: DataFrame,
    cutoff: date,
    limit: int = 10,
) -> DataFrame:
    """Return the top-scoring unread books for each borrower, based on loans before ``cutoff``."""
    prior_loans = loans.filter(col("started_at") < timestamp_lit(cutoff)).select(
        *_STUDENT_BOOK_KEYS
    )
    programs = students.select("student_id", "program_id")
    loan_skew = KeySkew(prior_loans, *_STUDENT_BOOK_KEYS)
    known_book_loans = lookup(
        prior_loans.distinct(), books.select("book_id"), "book_id", skew_from=loan_skew
    )
    history = materialize(
        lookup(known_book_loans, programs, "student_id", skew_from=loan_skew)
    )
    skew = KeySkew(history, *_STUDENT_BOOK_KEYS, _PROGRAM_BOOK_KEYS)
    memberships = materialize(_get_audience_memberships(history, skew))
    rankings = materialize(_rank_books_by_audience(history, memberships, skew))
    candidates = lookup(
        _get_candidate_ranks(memberships, limit), rankings, [*_AUDIENCE_KEYS, "place"]
    )
    already_read = history.select(*_STUDENT_BOOK_KEYS, lit(True).alias("read"))
    unread = (
        candidates.unionByName(already_read, allowMissingColumns=True)
        .groupBy(*_STUDENT_BOOK_KEYS)
        .agg(F.max("appeal").alias("appeal"), count("read").alias("readings"))
        .filter(col("readings") == 0)
    )
    top_books = top_n_per_group(
        unread, ["student_id"], [desc("appeal"), "book_id"], limit, "suggestion_rank"
    )
    return top_books.select("student_id", "suggestion_rank", "book_id")


def cluster_readers(history: DataFrame, skew: KeySkew) -> DataFrame:
    """Assign each student to a cluster of similar readers (``circle``), labeled by a book ID.

    Each student's initial label is the book in their history that is most specific to their
    program. One round of label propagation follows: each book takes the most common label among
    its readers, and each student takes the label with the highest weighted vote from their books.
    """
    reader_counts = history.groupBy("book_id").agg(count("*").alias("readers"))
    program_specificity = (
        history.groupBy("book_id", "program_id")
        .count()
        .join(reader_counts, "book_id")
        .select(
            "book_id",
            "program_id",
            _smoothed_ratio("count", "readers").alias("peculiarity"),
        )
    )
    scored_history = lookup(
        history,
        materialize(program_specificity),
        _PROGRAM_BOOK_KEYS,
        nulls_match=True,
        skew_from=skew,
    )
    seed_books = max_row_per_group(
        scored_history, ["student_id"], ["peculiarity", "book_id"]
    )
    initial_labels = materialize(
        seed_books.select("student_id", col("book_id").alias("circle"))
    )

    labeled_history = lookup(history, initial_labels, "student_id", skew_from=skew)
    label_counts = labeled_history.groupBy("book_id", "circle").count()
    book_labels = label_counts.groupBy("book_id").agg(
        F.max(struct("count", "circle"))["circle"].alias("circle"),
        _smoothed_ratio(F.max("count") - 1, F.sum("count")).alias("vote"),
    )
    votes = (
        lookup(history, materialize(book_labels), "book_id", skew_from=skew)
        .groupBy("student_id", "circle")
        .agg(F.sum(col("vote").cast("decimal(8,7)")).alias("votes"))
    )
    return max_row_per_group(votes, ["student_id"], ["votes", "circle"]).drop("votes")


def _smoothed_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return as_column(numerator) / (as_column(denominator) + SMOOTHING)


def _get_audience_memberships(history: DataFrame, skew: KeySkew) -> DataFrame:
    """Return one row per student and audience, with the number of books the student borrowed."""
    audiences = stack(
        lit(3),
        *(lit("circle"), col("circle")),
        *(lit("program"), col("program_id")),
        *(lit("everyone"), lit(0).cast("bigint")),
    )
    return (
        history.groupBy("student_id", "program_id")
        .agg(count("*").alias("books_read"))
        .join(cluster_readers(history, skew), "student_id")
        .select("student_id", "books_read", audiences.alias(*_AUDIENCE_KEYS))
        .dropna()
    )


def _rank_books_by_audience(
    history: DataFrame, memberships: DataFrame, skew: KeySkew
) -> DataFrame:
    """Rank each audience's books by descending ``appeal``, storing the rank in ``place``.

    A book with a single reader scores zero, so it is only kept for the ``everyone`` audience.
    """
    audience_sizes = memberships.groupBy(*_AUDIENCE_KEYS).agg(count("*").alias("size"))
    audience_history = lookup(history, memberships, "student_id", skew_from=skew)
    reader_counts = audience_history.groupBy(*_AUDIENCE_KEYS, "book_id").count()
    eligible_books = reader_counts.filter(
        (col("count") > 1) | (col("audience_kind") == "everyone")
    )
    scores = lookup(
        eligible_books, audience_sizes, _AUDIENCE_KEYS, skew_from=memberships
    ).select(
        *_AUDIENCE_KEYS,
        "book_id",
        _smoothed_ratio(col("count") - 1, "size").alias("appeal"),
    )
    sorted_scores = OrderedRows.sort(scores, *_AUDIENCE_KEYS, desc("appeal"), "book_id")
    return sorted_scores.with_running(_AUDIENCE_KEYS, place=(F.sum, lit(1))).result()


def _get_candidate_ranks(memberships: DataFrame, limit: int) -> DataFrame:
    """Generate the ranks to look up in each audience to cover a student's top unread books.

    For a student who has read n books, the top ``limit + n`` ranks contain ``limit`` unread ones.
    Ranks are repartitioned in pages to spread a heavy borrower across tasks and avoid skew.
    """
    max_rank = col("books_read") + limit
    pages = memberships.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_PAGE)))
    ).repartition("student_id", "first")
    page_end = least(col("first") + _RANKS_PER_PAGE - 1, max_rank)
    ranks = explode(sequence("first", page_end))
    return pages.select("student_id", *_AUDIENCE_KEYS, ranks.alias("place"))
