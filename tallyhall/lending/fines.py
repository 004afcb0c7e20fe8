"""Compute late return fines as a daily fraction of the book price, less the program discount."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    struct,
    when,
    year,
)

from tallyhall.functions.arithmetic import Number, decimal_lit, rounded_quotient
from tallyhall.functions.columns import ColumnOrName
from tallyhall.functions.dates import (
    MICROS_PER_DAY,
    days_between,
    in_year,
    timestamp_lit,
    micros_between,
    year_before,
)
from tallyhall.functions.formats import format_date
from tallyhall.lending.loans import current_loans, is_returned_late
from tallyhall.operators.lookups import KeySkew, get_code_lookup, lookup
from tallyhall.operators.ordered import rank_rows, sort_rows
from tallyhall.sources.scratch import materialize

# Daily fine as a fraction of the book price, and the fines view's lookback in years.
DAILY_RATE = 0.03
LOOKBACK_YEARS = 2

# Inclusive upper bound of each aging bucket, in days overdue.
AGING_BUCKET_LIMITS = (30, 90, 365)


def compute_fine(
    end: ColumnOrName, daily_rate: Number, discount_pct: Column | None = None
) -> Column:
    """Compute the fine from ``due_at`` to ``end`` in whole pesos, discounting before rounding."""
    charged_pct = (
        decimal_lit(100) if discount_pct is None else decimal_lit(100) - discount_pct
    )
    numerator = (
        col("price")
        * micros_between("due_at", end)
        * (decimal_lit(daily_rate) * charged_pct)
    )
    return rounded_quotient(numerator, lit(100 * MICROS_PER_DAY))


def fine_columns(daily_rate: Number) -> list[Column]:
    """Return the days late, fine, discount and final fine columns for a loan.

    The input must also have ``price`` and ``pct`` columns.
    """
    discount = coalesce("pct", decimal_lit(0))
    return [
        days_between("due_at", "returned_at").alias("days_late"),
        compute_fine("returned_at", daily_rate).alias("fine"),
        discount.alias("discount_pct"),
        compute_fine("returned_at", daily_rate, discount).alias("final_fine"),
    ]


def is_late_in_report_year(as_of: date | None) -> Column:
    """Check whether a loan was returned late and was due in the fines view's report year."""
    return in_year("due_at", year_before(as_of, LOOKBACK_YEARS)) & is_returned_late()


def compute_late_return_fines(
    loans: DataFrame,
    students: DataFrame,
    books: DataFrame,
    code_labels: DataFrame,
    rate_rules: DataFrame,
    daily_rate: Number = DAILY_RATE,
) -> DataFrame:
    """Compute the fine for each late loan row with a matching student, program and book.

    As in the fines view, the join produces one row per discount of the student's program.
    """
    late_loans = loans.filter(is_returned_late())
    discounts = _get_program_discounts(code_labels, rate_rules)
    enriched = _with_price_and_program(
        late_loans, books, students, skew_from=late_loans
    )
    with_discounts = lookup(enriched, discounts, "program_id", skew_from=students)
    return with_discounts.select(
        "loan_id", "student_id", "book_id", "returned_at", *fine_columns(daily_rate)
    )


def rank_late_returns(loans: DataFrame, as_of: date | None = None) -> DataFrame:
    """Rank the report year's late returns newest first, by timestamp rather than formatted date."""
    late_loans = loans.filter(is_late_in_report_year(as_of)).select(
        "loan_id", "returned_at"
    )
    ranked = rank_rows(late_loans, "returned_at", "sort_position", highest_first=True)
    return sort_rows(ranked, "sort_position", "loan_id").select(
        "loan_id", format_date("returned_at").alias("return_date"), "sort_position"
    )


def build_fine_statements(
    loans: DataFrame,
    students: DataFrame,
    books: DataFrame,
    rate_rules: DataFrame,
    daily_rate: Number = DAILY_RATE,
) -> DataFrame:
    """Aggregate fines by student and due year.

    Each loan is billed once, using its latest version and the program's maximum discount.
    """
    late_loans = current_loans(loans).filter(is_returned_late())
    enriched = _with_price_and_program(late_loans, books, students, skew_from=loans)
    return (
        lookup(
            enriched,
            _get_max_discounts(rate_rules),
            "program_id",
            "left",
            skew_from=students,
        )
        .select("*", *fine_columns(daily_rate))
        .groupBy("student_id", year("due_at").alias("due_year"))
        .agg(
            count("*").alias("late_loans"),
            count_if(col("price").isNull()).alias("unpriced_loans"),
            F.sum("fine").alias("total_fine"),
            F.sum("final_fine").alias("total_final_fine"),
        )
    )


def compute_overdue_accruals(
    loans: DataFrame,
    books: DataFrame,
    as_of: date | None = None,
    daily_rate: Number = DAILY_RATE,
) -> DataFrame:
    """Compute the fines accrued on unreturned overdue loans, which the fines view excludes."""
    as_of_ts = timestamp_lit(as_of)
    overdue = current_loans(loans).filter(
        col("returned_at").isNull() & (col("due_at") < as_of_ts)
    )
    return lookup(
        overdue, _get_book_prices(books), "book_id", "left", skew_from=loans
    ).select(
        "loan_id",
        "student_id",
        "book_id",
        "due_at",
        days_between("due_at", as_of_ts).alias("days_overdue"),
        compute_fine(as_of_ts, daily_rate).alias("accrued_fine"),
    )


def compute_overdue_aging(
    loans: DataFrame,
    students: DataFrame,
    books: DataFrame,
    code_labels: DataFrame,
    as_of: date | None = None,
    bucket_limits: Sequence[int] = AGING_BUCKET_LIMITS,
) -> DataFrame:
    """Aggregate ``compute_overdue_accruals`` by program and aging bucket.

    Bucket limits are inclusive. Loans with no matching student are grouped under a null program.
    """
    bucket_cases = (
        when(col("days_overdue") <= days, f"up to {days}")
        for days in sorted(bucket_limits)
    )
    age_band = coalesce(*bucket_cases, lit(f"over {max(bucket_limits)}")).alias(
        "age_band"
    )
    aggregations = {
        "loan_count": count("*"),
        "unpriced_loans": count_if(col("accrued_fine").isNull()),
        "accrued_fines": F.sum("accrued_fine"),
    }
    # Pre-aggregate by student to avoid skew in the join with students.
    totals = (
        compute_overdue_accruals(loans, books, as_of)
        .groupBy("student_id", age_band)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(students, "student_id", "left")
        .groupBy("program_id", "age_band")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )
    with_labels = totals.join(
        get_code_lookup(code_labels, "program"), "program_id", "left"
    )
    return with_labels.select("program_id", "program", "age_band", *aggregations)


def restate_fines(
    loans: DataFrame,
    students: DataFrame,
    books: DataFrame,
    rate_rules: DataFrame,
    rate_history: DataFrame,
    daily_rate: Number = DAILY_RATE,
) -> DataFrame:
    """Compute fines at the program's current maximum discount and the one in effect at return time.

    Only late returns for which the two discounts differ are included.
    """
    discount_history = (
        rate_history.filter(col("kind") == "fine_discount")
        .groupBy("program_id")
        .agg(collect_list(struct("valid_from", "valid_to", "pct")).alias("versions"))
    )
    discounts = materialize(
        discount_history.join(_get_max_discounts(rate_rules), "program_id", "full")
    )
    late_loans = current_loans(loans).filter(is_returned_late())
    enriched = _with_price_and_program(late_loans, books, students, skew_from=loans)
    returned_at = col("returned_at")
    effective_rules = F.filter(
        "versions",
        lambda rule: (rule["valid_from"] <= returned_at)
        & (returned_at < rule["valid_to"]),
    )
    current_pct = coalesce("pct", decimal_lit(0))
    historical_pct = coalesce(array_max(effective_rules["pct"]), decimal_lit(0))
    return (
        lookup(enriched, discounts, "program_id", "left", skew_from=students)
        .filter(current_pct != historical_pct)
        .select(
            "loan_id",
            "student_id",
            "program_id",
            "returned_at",
            current_pct.alias("discount_now"),
            historical_pct.alias("discount_then"),
            compute_fine(returned_at, daily_rate, current_pct).alias("fine_now"),
            compute_fine(returned_at, daily_rate, historical_pct).alias("fine_then"),
        )
        .withColumn("correction", col("fine_then") - col("fine_now"))
    )


def reconcile_fines(
    loans: DataFrame,
    students: DataFrame,
    books: DataFrame,
    code_labels: DataFrame,
    rate_rules: DataFrame,
    daily_rate: Number = DAILY_RATE,
) -> DataFrame:
    """Aggregate all late loan rows by due year and by their join outcome in the fines view.

    ``listed_rows`` is the number of rows the view produces: rows with an unmatched foreign key
    are dropped, and rows fan out when a program has multiple discounts. ``total_fine`` counts
    each input row once, before discounts.
    """
    late_loans = loans.filter(is_returned_late())
    rows_per_program = (
        _get_program_discounts(code_labels, rate_rules).groupBy("program_id").count()
    )
    skew = KeySkew(late_loans, "book_id", "student_id")
    book_lookup = _get_book_prices(books).withColumn("has_book", lit(True))
    with_prices = lookup(late_loans, book_lookup, "book_id", "left", skew_from=skew)
    student_lookup = students.select(
        "student_id", "program_id", lit(True).alias("has_student")
    )
    enriched = lookup(with_prices, student_lookup, "student_id", "left", skew_from=skew)
    outcome = (
        when(col("has_book").isNull(), "no_book")
        .when(col("has_student").isNull(), "no_student")
        .when(col("count").isNull(), "no_program")
        .when(col("count") > 1, "listed_repeatedly")
        .otherwise("listed")
    )
    view_row_count = when(col("has_book"), col("count"))
    return (
        lookup(enriched, rows_per_program, "program_id", "left", skew_from=students)
        .groupBy(year("due_at").alias("due_year"), outcome.alias("outcome"))
        .agg(
            count("*").alias("late_rows"),
            coalesce(F.sum(view_row_count), lit(0)).alias("listed_rows"),
            F.sum(compute_fine("returned_at", daily_rate)).alias("total_fine"),
        )
    )


def get_fine_discounts(rate_rules: DataFrame) -> DataFrame:
    """Return fine discounts as ``program_id`` and ``pct``, with zero or more rows per program."""
    return rate_rules.filter(col("kind") == "fine_discount").select("program_id", "pct")


def _get_max_discounts(rate_rules: DataFrame) -> DataFrame:
    return (
        get_fine_discounts(rate_rules)
        .groupBy("program_id")
        .agg(F.max("pct").alias("pct"))
    )


def _get_program_discounts(code_labels: DataFrame, rate_rules: DataFrame) -> DataFrame:
    """Return one row per program and discount, with a null ``pct`` for programs that have none."""
    programs = get_code_lookup(code_labels, "program").select("program_id")
    return lookup(programs, get_fine_discounts(rate_rules), "program_id", "left")


def _get_book_prices(books: DataFrame) -> DataFrame:
    return books.select("book_id", "price")


def _with_price_and_program(
    loans: DataFrame, books: DataFrame, students: DataFrame, skew_from: DataFrame
) -> DataFrame:
    skew = KeySkew(skew_from, "book_id", "student_id")
    with_prices = lookup(loans, _get_book_prices(books), "book_id", skew_from=skew)
    student_programs = students.select("student_id", "program_id")
    return lookup(with_prices, student_programs, "student_id", skew_from=skew)
