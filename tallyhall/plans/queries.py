"""Dry runs of the periodic plans in a scratch warehouse, isolated from production tables.

A dry run stops right after the step that must run exactly once, reopens the warehouse and
resumes. This tests both the extracts in ``data_dir`` and recovery before the production run.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhall.defaults import MAX_INCOME, MIN_AVG_SALARY, MIN_INCOME
from tallyhall.functions.arithmetic import Number
from tallyhall.functions.dates import get_session_date
from tallyhall.plans.fee_review import fee_review, run_fee_reviews
from tallyhall.plans.library_close import library_close
from tallyhall.plans.payroll_close import payroll_close
from tallyhall.plans.real_estate import real_estate_reports
from tallyhall.plans.report_files import export_reports
from tallyhall.sources.warehouse import Warehouse


def run_real_estate_reports(
    spark: SparkSession,
    data_dir: str,
    min_income: Number = MIN_INCOME,
    max_income: Number = MAX_INCOME,
    min_avg_salary: Number = MIN_AVG_SALARY,
) -> DataFrame:
    """Dry-run the rental agency's reports and return the row count of each report table."""
    warehouse = Warehouse.scratch(spark)
    return real_estate_reports(
        warehouse, data_dir, min_income, max_income, min_avg_salary
    )


def run_fee_review(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Dry-run the fee review, restarting after the raise, and return before and after salaries."""
    return _simulate_recovery(fee_review, "raise", spark, data_dir, as_of)


def run_successive_fee_reviews(
    spark: SparkSession, data_dir: str, as_of: date | None = None, years: int = 3
) -> DataFrame:
    """Dry-run consecutive annual raises, then rerun the second-to-last to exercise idempotency."""
    last_year = (as_of or get_session_date(spark)).year
    review_dates = [
        date(year, 6, 15) for year in range(last_year - years + 1, last_year + 1)
    ]
    return run_fee_reviews(
        Warehouse.scratch(spark), data_dir, review_dates + review_dates[-2:-1]
    )


def run_library_close(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Dry-run the library close, restarting after the stock step, and return row counts."""
    return _simulate_recovery(library_close, "stock_control", spark, data_dir, as_of)


def run_payroll_close(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Dry-run the payroll close, restarting after the payroll step, and return row counts."""
    return _simulate_recovery(payroll_close, "payroll", spark, data_dir, as_of)


def export_report_files(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    folder: str | None = None,
    min_income: Number = MIN_INCOME,
    max_income: Number = MAX_INCOME,
    min_avg_salary: Number = MIN_AVG_SALARY,
) -> DataFrame:
    """Export nine reports as text (to scratch by default) and return headers and row counts."""
    folder = folder or Warehouse.scratch(spark).path("export")
    return export_reports(
        spark, data_dir, folder, min_income, max_income, min_avg_salary, as_of
    )


def _simulate_recovery(
    run_plan: Callable[..., DataFrame | None],
    critical_step: str,
    spark: SparkSession,
    data_dir: str,
    as_of: date | None,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    run_plan(warehouse, data_dir, as_of, stop_after=critical_step)
    return run_plan(Warehouse(spark, warehouse.root), data_dir, as_of)
