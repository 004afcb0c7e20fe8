"""DuckDB reference queries that define the expected recipe results for the tests."""

from tallyhall.consulting.expected_sql import SURNAMES_FIRST_NAME, OFFER, SALARY_BANDS
from tallyhall.functions import expected_sql as sql
from tallyhall.lending.expected_sql import DISCOUNTS
from tallyhall.quality.expected_sql import check_digit
from tallyhall.rentals.expected_sql import BRANCH, CATEGORY, FULL_NAME, INCOME_BAND


def _late_counts_sql(due_year: int) -> str:
    return f"""
        SELECT {sql.month("due_at")} AS due_month, count(*) AS late_count
        FROM loans WHERE year(due_at) = {due_year} AND due_at < returned_at GROUP BY ALL
    """


# Storage

BOOK_CATALOGUE = "SELECT book_id, title, price FROM books"

STORED_CLERK_WORKLOAD = """
    SELECT employee_id, CAST(year(started_at) AS INTEGER) AS start_year, count(*) AS loan_rows
    FROM loans GROUP BY ALL
"""

TAXPAYER_REGISTER = """
    SELECT company_tax_id AS tax_id, company_name AS name, declared_vat FROM companies
    UNION ALL SELECT tax_id, surname1, NULL FROM professionals
"""

WRITTEN_DOWN_BOOKS = """
    SELECT book_id, title,
           CAST(if(book_id IN (SELECT book_id FROM loans WHERE year(started_at) = 2025),
                   round(price * 0.9), price) AS DECIMAL(18,2)) AS price
    FROM books
"""

LATE_RETURNS_PER_MONTH = _late_counts_sql(2025)

ARCHIVED_LATE_RETURNS = _late_counts_sql(2023)

COPIES_PER_BOOK = (
    "SELECT book_id, count(*) AS total_copies FROM book_copies GROUP BY ALL"
)

LIBRARY_CARD_NUMBERS = """
    SELECT student_id, program_id,
           990 + 10 * row_number() OVER (ORDER BY program_id NULLS LAST, student_id) AS card_number
    FROM students
"""

LOANS_STARTED_LAST_YEAR = (
    "SELECT *, 2025 AS start_year FROM loans WHERE year(started_at) = 2025"
)

ENGAGEMENTS_ENDED_BETWEEN = """
    SELECT * FROM engagements WHERE ended_at >= DATE '2025-03-10' AND ended_at < DATE '2025-05-21'
"""

SHELF_VALUE_PER_BOOK = """
    SELECT book_id, sum(price) AS shelf_value FROM books JOIN book_copies USING (book_id)
    GROUP BY ALL
"""

# Selection

CLIENT_MAILING_LIST = f"""
    SELECT {FULL_NAME} AS "Nombre Completo Cliente", address AS "Dirección Cliente"
    FROM rental_clients
"""

PROPERTIES_WITH_YEARLY_RENT = """
    SELECT *, CAST(round(rent * 12) AS BIGINT) AS yearly_rent,
           yearly_rent / nullif(area, 0) AS yearly_rent_per_m2
    FROM rental_properties
"""

LATE_RETURNS_SINCE = """
    SELECT loan_id, due_at, returned_at FROM loans
    WHERE year(returned_at) >= 2025 AND due_at < returned_at
"""

PROPERTIES_IN_RENT_RANGE = (
    "SELECT * FROM rental_properties WHERE rent >= 300000 AND rent <= 700000"
)

PROFESSIONALS_ON_COMMISSION = """
    SELECT professional_id, salary, commission FROM professionals WHERE commission IS NOT NULL
"""

BANKS_AND_RETAILERS = """
    SELECT company_id, company_name, sector_id FROM companies WHERE sector_id = 3 OR sector_id = 4
"""

ENGAGEMENTS_OF_MONTH_LAST_YEAR = """
    SELECT * FROM engagements WHERE strftime(ended_at, '%Y-%m') = '2025-12'
"""

CLIENT_INCOME_BANDS = (
    f"SELECT tax_id, income, {INCOME_BAND} AS income_band FROM rental_clients"
)

STAFF_ROSTER = (
    f"SELECT employee_id, {CATEGORY} AS category, {BRANCH} AS branch FROM employees"
)

LOAN_ROW_STATES = """
    SELECT loan_id, recorded_at,
           CASE WHEN due_at < returned_at THEN 'returned late'
                WHEN returned_at IS NOT NULL THEN 'returned'
                WHEN due_at < DATE '2026-06-15' THEN 'overdue' ELSE 'out' END AS state
    FROM loans
"""

# Joins

ENGAGEMENTS_WITH_COMPANY = """
    SELECT engagement_id, company_name, fee FROM engagements JOIN companies USING (company_id)
"""

ENGAGEMENT_LEDGER = f"""
    SELECT engagement_id, sector_id, profession, fee
    FROM engagements JOIN companies USING (company_id) JOIN professionals USING (professional_id)
    JOIN {sql.code_lookup("profession")} USING (profession_id) WHERE sector_id IS NOT NULL
"""

STUDENT_DISCOUNTS = f"""
    SELECT student_id, CAST(coalesce(pct, 0) AS DECIMAL(5,2)) AS discount_pct
    FROM students LEFT JOIN {DISCOUNTS} USING (program_id)
"""

STUDENTS_EVER_LATE = """
    SELECT * FROM students
    WHERE student_id IN (SELECT student_id FROM loans WHERE due_at < returned_at)
"""

FEE_RATES = f"""
    SELECT professional_id, salary, pct AS fee_pct
    FROM professionals LEFT JOIN {SALARY_BANDS} ON salary >= salary_min AND salary <= salary_max
"""

LATE_RETURNS_PER_STUDENT = """
    SELECT student_id, count(*) FILTER (due_at < returned_at) AS late_returns
    FROM students LEFT JOIN loans USING (student_id) GROUP BY ALL
"""

COMPANY_FEES_LAST_YEAR = """
    SELECT company_id, CAST(sum(fee) FILTER (year(ended_at) = 2025) AS DECIMAL(28,2)) AS total_fees
    FROM companies LEFT JOIN engagements USING (company_id) GROUP BY ALL
"""

IDS_IN_BANKING_AND_RETAIL = """
    SELECT professional_id FROM engagements JOIN companies USING (company_id)
    GROUP BY professional_id HAVING bool_or(sector_id = 3) AND bool_or(sector_id = 4)
"""

# Aggregations

STAFFING_MIX = """
    SELECT profession_id, insurer_id, contract_type_id, count(*) AS headcount,
           CAST(sum(salary) AS DECIMAL(28,2)) AS salaries
    FROM professionals GROUP BY ALL
"""

RETURNS_PER_BOOK = """
    SELECT book_id, count(*) AS loan_rows, count(returned_at) AS returned_rows
    FROM loans GROUP BY ALL
"""

FEES_PER_MONTH = f"""
    SELECT {sql.month("ended_at")} AS end_month, CAST(sum(fee) AS DECIMAL(28,2)) AS total_fees
    FROM engagements GROUP BY ALL
"""

MEAN_FEE_PER_COMPANY = f"""
    SELECT company_id, avg(fee) AS mean_fee, {sql.mean_pesos("fee")} AS mean_pesos
    FROM engagements GROUP BY ALL
"""

BORROWING_PERIOD_PER_STUDENT = """
    SELECT student_id, min(started_at) AS first_at, max(started_at) AS latest_at
    FROM loans GROUP BY ALL
"""

CHARGES_AND_REFUNDS = """
    SELECT company_id, count(*) FILTER (fee > 0) AS charge_count,
           CAST(sum(greatest(fee, 0)) AS DECIMAL(28,2)) AS charge_total,
           count(*) FILTER (fee < 0) AS refund_count,
           CAST(sum(least(fee, 0)) AS DECIMAL(28,2)) AS refund_total
    FROM engagements GROUP BY ALL
"""

RENT_PER_M2_BY_TYPE = """
    SELECT type_code, favg(rent / area) AS rent_per_m2 FROM rental_properties GROUP BY ALL
"""

HIGH_FEE_PROFESSIONALS = """
    SELECT professional_id, count(fee) AS fee_count, CAST(sum(fee) AS DECIMAL(28,2)) AS total_fees
    FROM engagements GROUP BY professional_id HAVING sum(fee - 900000) >= 0
"""

OFFERS_PER_COMPANY_YEAR = f"""
    SELECT *, (staffed + 6) // 12 AS monthly_engagements, {OFFER} AS offer
    FROM (
        SELECT company_id, CAST(year(ended_at) AS INTEGER) AS end_year,
               count(professional_id) AS staffed
        FROM engagements GROUP BY ALL
    )
"""

WORKING_PAIRS = "SELECT DISTINCT professional_id, company_id FROM engagements"

# Sorting

COMPANIES_BY_NAME = """
    SELECT company_id, company_name, rank() OVER (ORDER BY company_name NULLS LAST) AS sort_position
    FROM companies
"""

COMPANIES_BY_FEES = f"""
    SELECT company_id, {sql.format_money("sum(fee)")} AS total_fees,
           rank() OVER (ORDER BY sum(fee) DESC NULLS FIRST) AS sort_position
    FROM engagements GROUP BY company_id
"""

STAFF_BY_BRANCH_AND_PAY = """
    SELECT *, row_number() OVER (
        ORDER BY branch_id NULLS LAST, category_id NULLS LAST, salary DESC NULLS FIRST, employee_id
    ) AS sort_position
    FROM employees
"""

# Formatting

PROFESSIONAL_NAMES = (
    f"SELECT professional_id, {SURNAMES_FIRST_NAME} AS full_name FROM professionals"
)

_DISPLAY_TITLE_SQL = sql.title("title", in_words=r"\p{L}\p{N}\p{M}")
DISPLAY_TITLES = f"SELECT book_id, {_DISPLAY_TITLE_SQL} AS title FROM books"

COPY_BARCODES = "SELECT copy_id, format('{:0>20}', copy_id) AS barcode FROM book_copies"

STUDENT_INITIALS = """
    SELECT student_id,
           nullif(concat(trim(first_name, ' ')[1], trim(surname1, ' ')[1]), '') AS initials
    FROM students
"""

PRINTED_AREAS = f"""
    SELECT property_id, {sql.format_hundredths(sql.cents("area"))} AS area FROM rental_properties
"""

PRINTED_FEES = (
    f"SELECT engagement_id, {sql.format_money('fee')} AS fee FROM engagements"
)

PRINTED_DUE_DATES = (
    "SELECT loan_id, strftime(due_at, '%d/%m/%Y') AS due_date FROM loans"
)

PRINTED_COMMISSIONS = f"""
    SELECT professional_id, {sql.percent("commission * 100")} AS commission FROM professionals
"""

PRINTED_COMPANY_TAX_IDS = f"""
    SELECT company_id, {sql.tax_id("company_tax_id", check_digit("company_tax_id"))} AS tax_id
    FROM companies
"""

PRINTED_MOBILES = (
    f"SELECT tax_id, {sql.format_phone('mobile')} AS mobile FROM rental_clients"
)

# Calculations

ENGAGEMENT_AGES = """
    SELECT engagement_id, CAST(DATE '2026-06-15' - CAST(ended_at AS DATE) AS INTEGER) AS age_days
    FROM engagements
"""

LENDING_CALENDAR = """
    SELECT CAST(year(started_at) AS INTEGER) AS start_year,
           CAST(month(started_at) AS INTEGER) AS start_month, count(*) AS loan_rows
    FROM loans GROUP BY ALL
"""

FOLLOW_UP_DATES = """
    SELECT engagement_id, CAST(ended_at + INTERVAL 6 MONTH AS DATE) AS follow_up_on FROM engagements
"""

LOAN_DURATIONS = f"SELECT loan_id, {sql.days_between('started_at', 'returned_at')} AS days_kept FROM loans"

COMPANY_AGES = """
    SELECT company_id, CAST(2026 - year(founded_at) AS INTEGER) AS age_years FROM companies
"""

PAY_AFTER_WITHHOLDING = """
    SELECT professional_id,
           CAST(salary AS DECIMAL(38,2)) * (1 + coalesce(commission, 0)) * 0.8775 AS net_pay
    FROM professionals
"""

DAILY_RENTS = f"""
    SELECT property_id, {sql.rounded_quotient(sql.cents("rent"), "3000")} AS daily_pesos,
           CAST({sql.rounded_quotient(sql.cents("rent"), "30")} * 0.01 AS DECIMAL(18,2)) AS daily_rent
    FROM rental_properties
"""

COMMISSION_RATES = """
    SELECT professional_id, CAST(coalesce(commission, 0) AS DECIMAL(5,4)) AS commission
    FROM professionals
"""

AREA_PER_MILLION = """
    SELECT property_id, area * 1000000 / nullif(rent, 0) AS area_per_million FROM rental_properties
"""
