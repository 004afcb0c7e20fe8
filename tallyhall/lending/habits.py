"""Analytics on student borrowing patterns and late returns."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    explode,
    lit,
    theta_sketch_estimate,
    when,
    year,
)

from tallyhall.functions.arithmetic import safe_divide
from tallyhall.functions.dates import days_between, truncate_to_month
from tallyhall.lending.loans import current_loans, is_returned_late
from tallyhall.operators.intervals import with_session_start
from tallyhall.operators.lookups import lookup
from tallyhall.operators.ordered import top_n_per_group
from tallyhall.operators.pairs import shared_baskets
from tallyhall.operators.sketches import (
    build_distinct_sketches,
    frequent_values,
    merge_distinct_sketches,
)
from tallyhall.sources.scratch import materialize

# Maximum gap between consecutive loans in the same desk visit.
VISIT_SESSION_GAP = timedelta(minutes=30)


def with_program(
    loans: DataFrame, students: DataFrame, skew_from: DataFrame | None = None
) -> DataFrame:
    """Add ``program_id`` to loans, dropping those whose student is unknown or has no program."""
    programs = students.select("student_id", "program_id").filter(
        col("program_id").isNotNull()
    )
    return lookup(loans, programs, "student_id", skew_from=skew_from)


def compute_late_return_trend(loans: DataFrame, students: DataFrame) -> DataFrame:
    """Compute the late return rate and mean days late per program and due month."""
    days_late = when(is_returned_late(), days_between("due_at", "returned_at"))
    return (
        with_program(
            current_loans(loans).dropna(subset=["due_at"]), students, skew_from=loans
        )
        .groupBy("program_id", truncate_to_month("due_at").alias("due_month"))
        .agg(
            count("*").alias("loan_count"),
            count("returned_at").alias("returned_count"),
            count_if(is_returned_late()).alias("late_count"),
            safe_divide(count_if(is_returned_late()), count("returned_at")).alias(
                "late_share"
            ),
            avg(days_late).alias("mean_days_late"),
        )
    )


def get_top_books(
    loans: DataFrame, students: DataFrame, books: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the books with the most distinct borrowers per program and year."""
    group_keys = ["program_id", "start_year"]
    borrower_counts = (
        with_program(loans.dropna(subset=["started_at"]), students)
        .groupBy("program_id", year("started_at").alias("start_year"), "book_id")
        .agg(count_distinct("student_id").alias("borrowers"))
        .join(books, "book_id", "left_semi")
    )
    top_books = top_n_per_group(
        borrower_counts, group_keys, [desc("borrowers"), "book_id"], limit, "book_rank"
    )
    # Titles are long, so join them only after filtering to the top N.
    return top_books.join(books, "book_id").select(
        *group_keys, "book_rank", "book_id", "title", "borrowers"
    )


def find_frequent_book_pairs(loans: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find book pairs that co-occur in at least ``min_baskets`` baskets and compute their lift.

    A basket is the set of books that one student borrowed on one day.
    """
    basket_keys = ["student_id", "day"]
    checkouts = loans.select(
        "student_id", col("started_at").cast("date").alias("day"), "book_id"
    )
    basket_items = materialize(checkouts.dropna().distinct())
    basket_count = basket_items.select(*basket_keys).distinct().agg(count("*")).scalar()
    lift = safe_divide("shared", "count_a") * safe_divide(basket_count, "count_b")
    return (
        shared_baskets(basket_items, basket_keys, "book_id", min_baskets)
        .withColumn("lift", lift)
        .toDF("book_a", "book_b", "shared_baskets", "baskets_a", "baskets_b", "lift")
    )


def sessionize_desk_visits(loans: DataFrame) -> DataFrame:
    """Sessionize each student's checkouts into desk visits and count distinct loans per visit."""
    checkouts = loans.select("student_id", "started_at", "loan_id").dropna()
    return (
        with_session_start(
            checkouts, "student_id", "started_at", VISIT_SESSION_GAP, "visit_start"
        )
        .groupBy("student_id", "visit_start")
        .agg(
            F.max("started_at").alias("visit_end"),
            count_distinct("loan_id").alias("loan_count"),
        )
    )


def popular_books(loans: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find frequently borrowed books using an approximate frequency sketch.

    Includes every book with at least ``min_share`` of all loan rows, and none below half of that.
    """
    # Use the midpoint of the two bounds so that the sketch's error cannot cross either one.
    frequent_books = frequent_values(loans, "book_id", 0.75 * min_share)
    return frequent_books.toDF("book_id", "loan_estimate", "total_loans")


def borrower_sketches(loans: DataFrame, students: DataFrame) -> DataFrame:
    """Build a bounded-size sketch of distinct borrowers per program and month."""
    started_loans = loans.dropna(subset=["started_at"]).withColumn(
        "start_month", truncate_to_month("started_at")
    )
    group_keys = ["program_id", "start_month"]
    return build_distinct_sketches(
        with_program(started_loans, students), group_keys, "student_id"
    )


def active_borrowers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct borrowers per program by month, by year and overall."""
    period_labels = array(
        date_format("start_month", "yyyy-MM"),
        date_format("start_month", "yyyy"),
        lit("all"),
    )
    return (
        sketches.withColumn("period_label", explode(period_labels))
        .groupBy("program_id", "period_label")
        .agg(
            theta_sketch_estimate(merge_distinct_sketches("sketch")).alias("borrowers")
        )
    )
