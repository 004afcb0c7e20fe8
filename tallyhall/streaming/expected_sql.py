"""DuckDB reference queries that define each streaming job's expected final output in tests."""

from tallyhall.consulting.expected_sql import FEE_STATISTICS, OFFER
from tallyhall.functions import expected_sql as sql
from tallyhall.lending.expected_sql import CURRENT_LOANS, FINES

STREAM_LOAN_INGEST = """
    SELECT DISTINCT *,
           coalesce(recorded_at > greatest(started_at, returned_at) + INTERVAL 24 HOUR, false)
               AS arrived_late
    FROM loans
"""

STREAM_LATE_FINES = f"""
    SELECT loan_id, student_id, book_id, returned_at, days_late, full_amount AS fine,
           discount AS discount_pct, net_amount AS final_fine
    FROM {FINES}
"""

STREAM_STOCK_LEVELS = f"""
    SELECT *, total_copies - open_loans AS available
    FROM (
        SELECT book_id,
               (SELECT count(*) FROM {CURRENT_LOANS} lent
                WHERE lent.book_id = books.book_id AND returned_at IS NULL) AS open_loans,
               (SELECT count(*) FROM book_copies WHERE book_copies.book_id = books.book_id)
                   AS total_copies
        FROM books SEMI JOIN loans USING (book_id)
    )
"""

STREAM_DESK_VISITS = """
    WITH openings AS (
        SELECT student_id, started_at AS visit_start
        FROM (SELECT DISTINCT student_id, started_at FROM loans WHERE started_at IS NOT NULL)
        QUALIFY coalesce(
            lag(started_at) OVER (PARTITION BY student_id ORDER BY started_at)
                < started_at - INTERVAL 30 MINUTE, true)
    )
    SELECT loans.student_id, visit_start, max(started_at) AS visit_end,
           count(DISTINCT loan_id) AS loan_count
    FROM loans ASOF JOIN openings
        ON openings.student_id = loans.student_id AND started_at >= visit_start
    GROUP BY ALL
"""

STREAM_MONTHLY_FEES = f"""
    SELECT professional_id, {sql.month("ended_at")} AS end_month, {FEE_STATISTICS},
           count(*) FILTER (date_diff('month', ended_at, recorded_at) > 0) AS late_count
    FROM engagements WHERE professional_id IS NOT NULL AND ended_at IS NOT NULL GROUP BY ALL
"""

STREAM_COMPANY_OFFERS = f"""
    WITH counted AS (
        SELECT company_id, CAST(year(ended_at) AS INTEGER) AS end_year, recorded_at,
               row_number() OVER (PARTITION BY company_id, year(ended_at) ORDER BY recorded_at)
                   AS staffed
        FROM engagements JOIN companies USING (company_id)
        WHERE professional_id IS NOT NULL AND ended_at IS NOT NULL
    )
    SELECT company_id, end_year, CAST(staffed AS INTEGER) AS threshold, {OFFER} AS offer,
           recorded_at AS reached_at
    FROM counted WHERE staffed IN (30, 54, 66, 78)
"""

STREAM_DUAL_SECTOR = """
    SELECT professional_id, min(recorded_at) FILTER (sector_id = 3) AS first_banking_at,
           min(recorded_at) FILTER (sector_id = 4) AS first_retail_at,
           greatest(first_banking_at, first_retail_at) AS qualified_at
    FROM engagements JOIN companies USING (company_id) JOIN professionals USING (professional_id)
    GROUP BY professional_id HAVING first_banking_at IS NOT NULL AND first_retail_at IS NOT NULL
"""
