"""Entry points for the named lending queries, each of which reads the extracts in ``data_dir``.

Queries that persist data write to ``warehouse``, which defaults to a new scratch warehouse.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhall.functions.arithmetic import Number
from tallyhall.functions.dates import get_session_date
from tallyhall.lending import (
    copies,
    fine_views,
    fines,
    forecast,
    habits,
    late_model,
    loans,
    stock,
    suggestions,
)
from tallyhall.sources.extracts import read_table, read_tables
from tallyhall.sources.layouts import read_date_range
from tallyhall.sources.warehouse import Warehouse

_STOCK_TABLES = ("books", "book_copies", "loans")
_BORROWING_TABLES = ("loans", "students", "books")


def report_stock_control(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the numbered report of copies versus loans to a new table and read it back."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.attach(data_dir, *_STOCK_TABLES)
    stock.set_up_stock_control(warehouse)
    return stock.write_stock_control(warehouse, as_of)


def report_late_fines(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    warehouse: Warehouse | None = None,
    daily_rate: Number = fines.DAILY_RATE,
) -> DataFrame:
    """Publish and read the view of fines, before and after discounts, for loans returned late."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.attach(data_dir, *_BORROWING_TABLES, "code_labels", "rate_rules")
    return fine_views.publish_late_fines(warehouse, as_of, daily_rate=daily_rate)


def layout_loans_by_due_date(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the loans sorted by due date and read back the late returns due two years ago."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sorted_loans = copies.write_sorted_by_due_date(
        warehouse, read_table(spark, data_dir, "loans")
    )
    year = (as_of or get_session_date(spark)).year - fines.LOOKBACK_YEARS
    due_loans = read_date_range(
        sorted_loans, "due_at", date(year, 1, 1), date(year, 12, 31)
    )
    return due_loans.filter(loans.is_returned_late())


def layout_library_by_join_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write loans and students bucketed by their join keys and count each table's rows per key."""
    warehouse = warehouse or Warehouse.scratch(spark)
    copies.write_bucketed_by_join_keys(
        warehouse, *read_tables(spark, data_dir, "loans", "students")
    )
    return copies.count_rows_per_key(warehouse)


def continue_control_ids(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2023,
    last_year: int = 2024,
    start: int = 1,
    step: int = 1,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Assign control IDs to consecutive yearly stock reports from a single sequence."""
    tables = read_tables(spark, data_dir, "books", "loans")
    register = stock.open_control_register_table(warehouse or Warehouse.scratch(spark))
    for year in range(first_year, last_year + 1):
        stock.assign_control_ids(register, *tables, year, start, step)
    return register.read()


def merge_loan_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the loan extracts into the current loans table."""
    table = loans.open_current_loans_table(warehouse or Warehouse.scratch(spark))
    loans.upsert_archive(table, read_table(spark, data_dir, "loans"))
    return table.read()


def loan_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loan state with its validity interval, for point-in-time reporting."""
    return loans.build_state_history(read_table(spark, data_dir, "loans"))


def continuous_holding_spells(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find periods in which a student held a title across consecutive or overlapping loans."""
    return loans.compute_holding_periods(read_table(spark, data_dir, "loans"), as_of)


def stock_on_date(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each book's actual stock at the start of a date, or at an exact datetime."""
    return stock.compute_stock_snapshot(
        *read_tables(spark, data_dir, *_STOCK_TABLES), as_of
    )


def peak_concurrent_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent loans per book, for purchase planning."""
    return stock.compute_peak_demand(*read_tables(spark, data_dir, *_STOCK_TABLES))


def idle_books(
    spark: SparkSession, data_dir: str, as_of: date | None = None, idle_months: int = 12
) -> DataFrame:
    """Find books with no loan activity for ``idle_months``, as candidates for removal."""
    return stock.find_idle_stock(
        *read_tables(spark, data_dir, *_STOCK_TABLES), as_of, idle_months
    )


def reconcile_late_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late returns that the fines view drops or duplicates, by year and reason."""
    tables = read_tables(
        spark, data_dir, *_BORROWING_TABLES, "code_labels", "rate_rules"
    )
    return fines.reconcile_fines(*tables)


def sort_late_returns(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Rank late returns from newest to oldest."""
    return fines.rank_late_returns(read_table(spark, data_dir, "loans"), as_of)


def student_fine_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's fines per year, billing every loan once."""
    return fines.build_fine_statements(
        *read_tables(spark, data_dir, *_BORROWING_TABLES, "rate_rules")
    )


def overdue_loan_accruals(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return unreturned overdue loans with their accrued fines."""
    return fines.compute_overdue_accruals(
        *read_tables(spark, data_dir, "loans", "books"), as_of
    )


def overdue_aging_by_program(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    age_limits: Sequence[int] = fines.AGING_BUCKET_LIMITS,
) -> DataFrame:
    """Aggregate overdue loans and fines by program and aging bucket, for collection or write-off."""
    tables = read_tables(spark, data_dir, *_BORROWING_TABLES, "code_labels")
    return fines.compute_overdue_aging(*tables, as_of, age_limits)


def restate_late_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalculate past fines misstated by current discounts, using the discount then in effect."""
    tables = read_tables(
        spark, data_dir, *_BORROWING_TABLES, "rate_rules", "rate_history"
    )
    return fines.restate_fines(*tables)


def program_late_return_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly late return metrics for each study program."""
    return habits.compute_late_return_trend(
        *read_tables(spark, data_dir, "loans", "students")
    )


def top_books_by_program(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the books with the most distinct borrowers per study program and year."""
    return habits.get_top_books(
        *read_tables(spark, data_dir, *_BORROWING_TABLES), limit
    )


def books_borrowed_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 2
) -> DataFrame:
    """Find pairs of books frequently borrowed together, to guide stocking and shelving."""
    return habits.find_frequent_book_pairs(
        read_table(spark, data_dir, "loans"), min_baskets
    )


def approx_popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate list of the books that account for a large share of all loans."""
    return habits.popular_books(read_table(spark, data_dir, "loans"))


def approx_active_borrowers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct borrowers per program and period from persisted monthly sketches."""
    table = (warehouse or Warehouse.scratch(spark)).table("borrower_sketches")
    table.replace(
        habits.borrower_sketches(*read_tables(spark, data_dir, "loans", "students"))
    )
    return habits.active_borrowers(table.read())


def predict_late_return(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the late return probability of each loan started on or after ``cutoff``."""
    tables = read_tables(spark, data_dir, "loans", "students")
    return late_model.predict_late_returns(*tables, cutoff)


def recommend_books(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 1, 1), limit: int = 10
) -> DataFrame:
    """Return ranked recommendations of books that each student has not yet borrowed."""
    tables = read_tables(spark, data_dir, *_BORROWING_TABLES)
    return suggestions.suggested_books(*tables, cutoff, limit)


def forecast_loan_demand(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2026, 1, 1),
    months: int = 5,
) -> DataFrame:
    """Forecast monthly loan counts for each study program."""
    tables = read_tables(spark, data_dir, "loans", "students")
    return forecast.forecast_demand(*tables, first_month, months)
