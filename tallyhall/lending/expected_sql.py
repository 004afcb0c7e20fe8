"""DuckDB reference queries that define the expected results for the lending tests."""

from tallyhall.functions import expected_sql as sql

_ORDER_BY_LATEST = """
    ORDER BY recorded_at DESC, returned_at DESC NULLS LAST, due_at DESC NULLS LAST,
             started_at DESC NULLS LAST, book_id DESC NULLS LAST, student_id DESC NULLS LAST,
             employee_id DESC NULLS LAST
"""

CURRENT_LOANS = f"""(
    FROM loans QUALIFY row_number() OVER (PARTITION BY loan_id {_ORDER_BY_LATEST}) = 1
)"""

LATE_IN_REPORT_YEAR = "year(due_at) = 2024 AND due_at < returned_at"

DISCOUNTS = "(SELECT program_id, pct FROM rate_rules WHERE kind = 'fine_discount')"


def _fine_sql(end: str, pct: str = "0") -> str:
    """Return SQL for a daily fine of 3% of the price, using cents, microseconds and basis points."""
    numerator = f"{sql.cents('price')} * 3 * {sql.micros_between('due_at', end)} * (10000 - {sql.cents(pct)})"
    return sql.rounded_quotient(
        numerator, "CAST(86400000000 AS HUGEINT) * 100 * 100 * 10000"
    )


FINES = f"""(
    SELECT *, CAST(coalesce(pct, 0) AS DECIMAL(5,2)) AS discount,
           {sql.days_between("due_at", "returned_at")} AS days_late,
           {_fine_sql("returned_at")} AS full_amount, {_fine_sql("returned_at", "discount")} AS net_amount
    FROM loans JOIN books USING (book_id) JOIN students USING (student_id)
    JOIN {sql.code_lookup("program")} USING (program_id) LEFT JOIN {DISCOUNTS} USING (program_id)
    WHERE due_at < returned_at
)"""

REPORT_STOCK_CONTROL = f"""
    WITH lent AS (
        SELECT book_id, count(*) AS on_loan FROM loans WHERE year(started_at) = 2024
        GROUP BY ALL HAVING list_has_any(list(employee_id), [150, 180, 190])
    ), stocked AS (
        SELECT book_id, title, count(copy_id) AS total_copies, on_loan
        FROM books JOIN lent USING (book_id) LEFT JOIN book_copies USING (book_id) GROUP BY ALL
    )
    SELECT row_number() OVER (ORDER BY book_id) AS control_id, * EXCLUDE (pct),
           total_copies - on_loan AS available, {sql.percent("pct")} AS loan_pct,
           if(available <= 2, 'N', 'S') AS critical_stock
    FROM (SELECT *, {sql.rounded_quotient("10000 * on_loan", "total_copies")} * 0.01 AS pct FROM stocked)
"""

REPORT_LATE_FINES = f"""
    SELECT loan_id, concat(first_name, ' ', surname1) AS student_name, program, book_id,
           {sql.format_money("price")} AS price, strftime(due_at, '%d/%m/%Y') AS due_date,
           strftime(returned_at, '%d/%m/%Y') AS return_date, days_late,
           {sql.format_money("full_amount")} AS fine, {sql.percent("discount")} AS discount_pct,
           {sql.format_money("net_amount")} AS final_fine
    FROM {FINES} WHERE year(due_at) = 2024
"""

LAYOUT_LOANS_BY_DUE_DATE = f"SELECT * FROM loans WHERE {LATE_IN_REPORT_YEAR}"

LAYOUT_LIBRARY_BY_JOIN_KEYS = """
    SELECT layout, key_value, count(*) AS row_count
    FROM (
        SELECT 'loans_by_student' AS layout, student_id AS key_value FROM loans
        UNION ALL SELECT 'loans_by_book', book_id FROM loans
        UNION ALL SELECT 'students_by_program', program_id FROM students
    )
    GROUP BY ALL
"""

CONTINUE_CONTROL_IDS = """
    SELECT row_number() OVER (ORDER BY report_year, book_id) AS control_id, *
    FROM (
        SELECT DISTINCT CAST(year(started_at) AS INTEGER) AS report_year, book_id
        FROM loans JOIN books USING (book_id)
        WHERE year(started_at) IN (2023, 2024) AND employee_id IN (150, 180, 190)
    )
"""

MERGE_LOAN_VERSIONS = f"SELECT * FROM {CURRENT_LOANS}"

LOAN_STATE_HISTORY = f"""
    SELECT *, lead(recorded_at) OVER (PARTITION BY loan_id ORDER BY recorded_at) AS superseded_at
    FROM (SELECT DISTINCT ON (loan_id, recorded_at) * FROM loans {_ORDER_BY_LATEST})
"""

CONTINUOUS_HOLDING_SPELLS = f"""
    WITH periods AS (
        SELECT student_id, book_id, started_at,
               coalesce(returned_at, TIMESTAMP '2026-06-15') AS ended_at
        FROM {CURRENT_LOANS} WHERE started_at <= ended_at
    ), openings AS (
        SELECT DISTINCT student_id, book_id, started_at AS spell_start FROM periods
        WHERE NOT EXISTS (
            FROM periods earlier
            WHERE earlier.student_id = periods.student_id AND earlier.book_id = periods.book_id
              AND earlier.started_at < periods.started_at AND earlier.ended_at >= periods.started_at
        )
    )
    SELECT periods.student_id, periods.book_id, spell_start, max(ended_at) AS spell_end,
           count(*) AS loan_count, {sql.days_between("spell_start", "max(ended_at)")} AS days_held
    FROM periods ASOF JOIN openings
        ON openings.student_id = periods.student_id AND openings.book_id = periods.book_id
        AND started_at >= spell_start
    GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

_COPY_COUNT = (
    "(SELECT count(*) FROM book_copies WHERE book_copies.book_id = books.book_id)"
)

STOCK_ON_DATE = f"""
    WITH lent AS (
        FROM {CURRENT_LOANS} WHERE started_at <= TIMESTAMP '2026-06-15'
          AND (returned_at IS NULL OR returned_at > TIMESTAMP '2026-06-15')
    )
    SELECT book_id, total_copies, count(loan_id) AS on_loan,
           count(*) FILTER (due_at < TIMESTAMP '2026-06-15') AS overdue,
           total_copies - count(loan_id) AS available,
           min(due_at) FILTER (due_at >= TIMESTAMP '2026-06-15') AS next_due_at
    FROM (SELECT book_id, {_COPY_COUNT} AS total_copies FROM books) LEFT JOIN lent USING (book_id)
    GROUP BY book_id, total_copies
"""

PEAK_CONCURRENT_LOANS = f"""
    WITH lasting AS (
        FROM {CURRENT_LOANS} WHERE started_at < coalesce(returned_at, TIMESTAMP 'infinity')
    ), levels AS (
        SELECT book_id, moment,
               CAST(sum(step) OVER (PARTITION BY book_id ORDER BY moment) AS BIGINT) AS level
        FROM (
            SELECT book_id, started_at AS moment, 1 AS step FROM lasting
            UNION ALL SELECT book_id, returned_at, -1 FROM lasting WHERE returned_at IS NOT NULL
        )
    )
    SELECT book_id, level AS peak_loans, moment AS peak_at, total_copies,
           greatest(level - total_copies, 0) AS shortfall
    FROM (SELECT book_id, {_COPY_COUNT} AS total_copies FROM books) JOIN levels USING (book_id)
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY level DESC, moment) = 1
"""

IDLE_BOOKS = f"""
    WITH begun AS (FROM {CURRENT_LOANS} WHERE started_at <= DATE '2026-06-15')
    SELECT book_id, title, count(*) AS total_copies,
           (SELECT max(started_at) FROM begun WHERE begun.book_id = books.book_id) AS last_lent_at,
           CAST(sum(price) AS DECIMAL(28,2)) AS shelf_value
    FROM books JOIN book_copies USING (book_id)
    ANTI JOIN (
        FROM begun
        WHERE (started_at < DATE '2025-06-15' AND returned_at < DATE '2025-06-15') IS NOT TRUE
    ) USING (book_id)
    GROUP BY books.book_id, title
"""

RECONCILE_LATE_FINES = f"""
    WITH judged AS (
        SELECT due_at, {_fine_sql("returned_at")} AS amount,
               (SELECT count(*) FROM {DISCOUNTS} WHERE program_id = students.program_id) AS offers,
               CASE WHEN books.book_id IS NULL THEN 'no_book'
                    WHEN students.student_id IS NULL THEN 'no_student'
                    WHEN programs.program_id IS NULL THEN 'no_program' END AS fault
        FROM loans
        LEFT JOIN books ON books.book_id = loans.book_id
        LEFT JOIN students ON students.student_id = loans.student_id
        LEFT JOIN {sql.code_lookup("program")} programs ON programs.program_id = students.program_id
        WHERE due_at < returned_at
    )
    SELECT CAST(year(due_at) AS INTEGER) AS due_year,
           coalesce(fault, if(offers > 1, 'listed_repeatedly', 'listed')) AS outcome,
           count(*) AS late_rows,
           CAST(sum(if(fault IS NULL, greatest(offers, 1), 0)) AS BIGINT) AS listed_rows,
           CAST(sum(amount) AS BIGINT) AS total_fine
    FROM judged GROUP BY ALL
"""

SORT_LATE_RETURNS = f"""
    SELECT loan_id, strftime(returned_at, '%d/%m/%Y') AS return_date,
           rank() OVER (ORDER BY returned_at DESC) AS sort_position
    FROM loans WHERE {LATE_IN_REPORT_YEAR}
"""

STUDENT_FINE_STATEMENTS = f"""
    SELECT student_id, CAST(year(due_at) AS INTEGER) AS due_year, count(*) AS late_loans,
           count(*) - count(price) AS unpriced_loans,
           CAST(sum({_fine_sql("returned_at")}) AS BIGINT) AS total_fine,
           CAST(sum({_fine_sql("returned_at", "coalesce(pct, 0)")}) AS BIGINT) AS total_final_fine
    FROM {CURRENT_LOANS} JOIN books USING (book_id) JOIN students USING (student_id)
    LEFT JOIN (SELECT program_id, max(pct) AS pct FROM {DISCOUNTS} GROUP BY ALL) USING (program_id)
    WHERE due_at < returned_at GROUP BY ALL
"""

OVERDUE_LOAN_ACCRUALS = f"""
    SELECT loan_id, student_id, book_id, due_at, {sql.days_between("due_at", "as_of")} AS days_overdue,
           {_fine_sql("as_of")} AS accrued_fine
    FROM (SELECT *, TIMESTAMP '2026-06-15' AS as_of FROM {CURRENT_LOANS})
    LEFT JOIN books USING (book_id)
    WHERE returned_at IS NULL AND due_at < as_of
"""

OVERDUE_AGING_BY_PROGRAM = f"""
    SELECT program_id, program,
           CASE WHEN days_overdue > 365 THEN 'over 365' WHEN days_overdue > 90 THEN 'up to 365'
                WHEN days_overdue > 30 THEN 'up to 90' ELSE 'up to 30' END AS age_band,
           count(*) AS loan_count, count(*) - count(accrued_fine) AS unpriced_loans,
           CAST(sum(accrued_fine) AS BIGINT) AS accrued_fines
    FROM ({OVERDUE_LOAN_ACCRUALS}) LEFT JOIN students USING (student_id)
    LEFT JOIN {sql.code_lookup("program")} USING (program_id)
    GROUP BY ALL
"""

RESTATE_LATE_FINES = f"""
    WITH discounted AS (
        SELECT *,
               (SELECT CAST(coalesce(max(pct), 0) AS DECIMAL(5,2)) FROM {DISCOUNTS}
                WHERE program_id = students.program_id) AS discount_now,
               (SELECT CAST(coalesce(max(pct), 0) AS DECIMAL(5,2)) FROM rate_history
                WHERE program_id = students.program_id AND kind = 'fine_discount'
                AND returned_at >= valid_from AND returned_at < valid_to) AS discount_then
        FROM {CURRENT_LOANS} JOIN books USING (book_id) JOIN students USING (student_id)
        WHERE due_at < returned_at
    )
    SELECT loan_id, student_id, program_id, returned_at, discount_now, discount_then,
           {_fine_sql("returned_at", "discount_now")} AS fine_now,
           {_fine_sql("returned_at", "discount_then")} AS fine_then, fine_then - fine_now AS correction
    FROM discounted WHERE discount_now <> discount_then
"""

PROGRAM_LATE_RETURN_TREND = f"""
    SELECT program_id, {sql.month("due_at")} AS due_month, count(*) AS loan_count,
           count(returned_at) AS returned_count,
           count(*) FILTER (due_at < returned_at) AS late_count,
           avg(CAST(due_at < returned_at AS INTEGER)) AS late_share,
           avg({sql.days_between("due_at", "returned_at")}) FILTER (due_at < returned_at) AS mean_days_late
    FROM {CURRENT_LOANS} JOIN students USING (student_id)
    WHERE due_at IS NOT NULL AND program_id IS NOT NULL GROUP BY ALL
"""

TOP_BOOKS_BY_PROGRAM = """
    WITH counts AS (
        SELECT program_id, CAST(year(started_at) AS INTEGER) AS start_year, book_id, title,
               count(DISTINCT student_id) AS borrowers
        FROM loans JOIN books USING (book_id) JOIN students USING (student_id)
        WHERE started_at IS NOT NULL AND program_id IS NOT NULL GROUP BY ALL
    )
    SELECT program_id, start_year,
           CAST(row_number() OVER (PARTITION BY program_id, start_year
                                   ORDER BY borrowers DESC, book_id) AS INTEGER) AS book_rank,
           book_id, title, borrowers
    FROM counts QUALIFY book_rank <= 10
"""

BOOKS_BORROWED_TOGETHER = """
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY book_id) AS baskets,
               count(DISTINCT (student_id, taken_on)) OVER () AS all_baskets
        FROM (
            SELECT DISTINCT student_id, CAST(started_at AS DATE) AS taken_on, book_id FROM loans
            WHERE student_id IS NOT NULL AND started_at IS NOT NULL AND book_id IS NOT NULL
        )
    )
    SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS shared_baskets,
           a.baskets AS baskets_a, b.baskets AS baskets_b,
           sum(a.all_baskets) / (a.baskets * b.baskets) AS lift
    FROM members a JOIN members b USING (student_id, taken_on) WHERE a.book_id < b.book_id
    GROUP BY a.book_id, b.book_id, a.baskets, b.baskets HAVING count(*) >= 2
"""
