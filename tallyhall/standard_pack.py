"""The standard reporting pack: every query that takes a reporting date, pinned to ``AS_OF``.

Pinning the date makes results reproducible for the same extracts and matches each package's
``expected_sql``. Elsewhere in the library, the reporting date defaults to today.
"""

from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyhall.consulting import queries as consulting
from tallyhall.lending import queries as lending
from tallyhall.plans import queries as plans
from tallyhall.recipes import calculations, joins, selection, storage

AS_OF = date(2026, 6, 15)


def _held(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str, **kwargs: object) -> DataFrame:
        return query(spark, data_dir, as_of=AS_OF, **kwargs)

    return wrapper


report_monthly_fees = _held(consulting.report_monthly_fees)
report_fee_snapshot = _held(consulting.report_fee_snapshot)
apply_salary_raise = _held(consulting.apply_salary_raise)
report_company_tiers = _held(consulting.report_company_tiers)
professional_year_totals = _held(consulting.professional_year_totals)
list_pay_statements = _held(consulting.list_pay_statements)
raise_payroll_impact = _held(consulting.raise_payroll_impact)
company_tier_changes = _held(consulting.company_tier_changes)
lapsed_companies = _held(consulting.lapsed_companies)
company_trailing_fees = _held(consulting.company_trailing_fees)
company_fee_concentration = _held(consulting.company_fee_concentration)
retained_working_pairs = _held(consulting.retained_working_pairs)
segment_companies = _held(consulting.segment_companies)

report_stock_control = _held(lending.report_stock_control)
report_late_fines = _held(lending.report_late_fines)
layout_loans_by_due_date = _held(lending.layout_loans_by_due_date)
continuous_holding_spells = _held(lending.continuous_holding_spells)
stock_on_date = _held(lending.stock_on_date)
idle_books = _held(lending.idle_books)
sort_late_returns = _held(lending.sort_late_returns)
overdue_loan_accruals = _held(lending.overdue_loan_accruals)
overdue_aging_by_program = _held(lending.overdue_aging_by_program)

run_fee_review = _held(plans.run_fee_review)
run_successive_fee_reviews = _held(plans.run_successive_fee_reviews)
run_library_close = _held(plans.run_library_close)
run_payroll_close = _held(plans.run_payroll_close)
export_report_files = _held(plans.export_report_files)

engagement_ages = _held(calculations.engagement_ages)
company_ages = _held(calculations.company_ages)
company_fees_last_year = _held(joins.company_fees_last_year)
engagements_of_month_last_year = _held(selection.engagements_of_month_last_year)
loan_row_states = _held(selection.loan_row_states)
written_down_books = _held(storage.written_down_books)
loans_started_last_year = _held(storage.loans_started_last_year)
