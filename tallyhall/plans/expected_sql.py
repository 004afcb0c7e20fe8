"""DuckDB reference queries that define the expected results of the plan dry runs in tests."""

from tallyhall.consulting.expected_sql import (
    PAY,
    RAISES,
    REPORT_COMPANY_TIERS,
    REPORT_DUAL_SECTOR,
    REPORT_MONTHLY_FEES,
    REPORT_PAYROLL,
)
from tallyhall.lending.expected_sql import REPORT_LATE_FINES, REPORT_STOCK_CONTROL
from tallyhall.plans.report_files import REPORT_HEADERS
from tallyhall.rentals.expected_sql import (
    REPORT_BRANCH_SALARIES,
    REPORT_CLIENT_INCOME,
    REPORT_PROPERTY_RENTS,
)


def _row_counts_sql(name_column: str, **queries: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {name_column}, count(*) AS row_count FROM ({query})"
        for name, query in queries.items()
    )


RUN_REAL_ESTATE_REPORTS = _row_counts_sql(
    "report",
    client_income=REPORT_CLIENT_INCOME,
    branch_salaries=REPORT_BRANCH_SALARIES,
    property_rents=REPORT_PROPERTY_RENTS,
)

RUN_FEE_REVIEW = f"""
    SELECT professional_id, tax_id, CAST(round(fees) AS BIGINT) AS total_fees,
           salary AS salary_before, raised AS salary_after
    FROM {RAISES}
"""

RUN_SUCCESSIVE_FEE_REVIEWS = f"""
    WITH RECURSIVE march AS (
        SELECT professional_id, year(ended_at) AS fee_year, sum(fee) AS fees,
               if(sum(fee) < 1000000, 1.10, 1.15) AS factor
        FROM engagements WHERE month(ended_at) = 3 GROUP BY ALL
    ), reviews AS (
        SELECT 2023 AS review_year, professional_id, CAST(NULL AS BIGINT) AS total_fees,
               salary AS salary_before, salary AS salary_after, false AS is_raised
        FROM professionals
        UNION ALL
        SELECT review_year + 1, reviews.professional_id, round(fees), salary_after,
               coalesce(round(CAST(salary_after AS DECIMAL(28,2)) * factor), salary_after),
               factor IS NOT NULL
        FROM reviews LEFT JOIN march
        ON march.professional_id = reviews.professional_id AND fee_year = review_year
        WHERE review_year < 2026
    ), staff AS (
        SELECT professionals.* REPLACE (salary_after AS salary)
        FROM professionals JOIN reviews USING (professional_id) WHERE review_year = 2026
    )
    SELECT reviews.* EXCLUDE (is_raised), staff.salary AS current_salary, total_pay AS current_pay
    FROM reviews JOIN staff USING (professional_id)
    LEFT JOIN (WITH professionals AS (FROM staff) FROM {PAY}) USING (professional_id)
    WHERE is_raised
"""

RUN_LIBRARY_CLOSE = _row_counts_sql(
    "output_name",
    stock_control=REPORT_STOCK_CONTROL,
    late_fines=REPORT_LATE_FINES,
    loans_by_due_date="FROM loans",
    loans_by_student="FROM loans",
    loans_by_book="FROM loans",
    students_by_program="FROM students",
)

RUN_PAYROLL_CLOSE = _row_counts_sql(
    "output_name",
    payroll=REPORT_PAYROLL,
    company_tiers=REPORT_COMPANY_TIERS,
    engagements_by_year="FROM engagements",
    engagements_by_company="FROM engagements",
)

_EXPORTED_ROW_COUNTS_SQL = _row_counts_sql(
    "report",
    report_client_income=REPORT_CLIENT_INCOME,
    report_branch_salaries=REPORT_BRANCH_SALARIES,
    report_property_rents=REPORT_PROPERTY_RENTS,
    report_dual_sector=REPORT_DUAL_SECTOR,
    report_monthly_fees=REPORT_MONTHLY_FEES,
    report_stock_control=REPORT_STOCK_CONTROL,
    report_late_fines=REPORT_LATE_FINES,
    report_payroll=REPORT_PAYROLL,
    report_company_tiers=REPORT_COMPANY_TIERS,
)

EXPORT_REPORT_FILES = f"""
    SELECT report, MAP {REPORT_HEADERS}[report] AS header, row_count FROM ({_EXPORTED_ROW_COUNTS_SQL})
"""
