"""DuckDB reference queries that define the expected results of the data quality checks in tests."""

from tallyhall.functions import expected_sql as sql


def _foreign_key_audit_sql(
    table: str, column: str, parent_table: str | None = None
) -> str:
    parent_keys_sql = f"SELECT {column} FROM {parent_table or sql.code_lookup(column.removesuffix('_id'))}"
    return f"""
        SELECT '{table}.{column}' AS link, count(*) AS row_count,
               count(*) - count({column}) AS null_rows,
               count({column}) FILTER (is_orphan) AS orphan_rows,
               count(DISTINCT {column}) FILTER (is_orphan) AS orphan_keys
        FROM (SELECT {column}, {column} NOT IN ({parent_keys_sql}) AS is_orphan FROM {table})
    """


AUDIT_REFERENCES = "UNION ALL".join(
    [
        _foreign_key_audit_sql("engagements", "professional_id", "professionals"),
        _foreign_key_audit_sql("engagements", "company_id", "companies"),
        _foreign_key_audit_sql("loans", "book_id", "books"),
        _foreign_key_audit_sql("loans", "student_id", "students"),
        _foreign_key_audit_sql("book_copies", "book_id", "books"),
        _foreign_key_audit_sql("professionals", "profession_id"),
        _foreign_key_audit_sql("professionals", "district_id"),
        _foreign_key_audit_sql("professionals", "insurer_id"),
        _foreign_key_audit_sql("professionals", "contract_type_id"),
        _foreign_key_audit_sql("students", "program_id"),
    ]
)


def check_digit(tax_id: str) -> str:
    """Return SQL for the modulo-11 check digit of a tax ID, or null if the ID is out of range."""
    digit = f"CAST(printf('%08d', abs({tax_id}))[-1 - place] AS INTEGER)"
    weighted_sum = (
        f"CAST(list_sum([{digit} * (2 + place % 6) FOR place IN range(8)]) AS INTEGER)"
    )
    return f"if({tax_id} BETWEEN 1 AND 99999999, '0K987654321'[{weighted_sum} % 11 + 1], NULL)"


VALIDATE_TAX_IDS = f"""
    SELECT *,
           CASE WHEN expected_digit IS NULL THEN 'out_of_range'
                WHEN coalesce(trim(check_digit, ' '), '') = '' THEN 'missing'
                WHEN upper(trim(check_digit, ' ')) = expected_digit THEN 'valid'
                ELSE 'mismatch' END AS status
    FROM (SELECT tax_id, check_digit, {check_digit("tax_id")} AS expected_digit FROM rental_clients)
"""

FIND_DUPLICATE_COMPANIES = """
    SELECT company_id, company_tax_id, min(company_id) OVER entries AS first_company_id,
           count(*) OVER entries AS entry_count,
           details IS NOT DISTINCT FROM arg_min(details, company_id) OVER entries
               AS merges_with_first
    FROM (SELECT *, struct_pack(company_name, declared_vat, founded_at) AS details FROM companies)
    WHERE company_tax_id IS NOT NULL
    WINDOW entries AS (PARTITION BY company_tax_id) QUALIFY entry_count > 1
"""

VALIDATE_LOANS = """
    SELECT loans.*, concat_ws(',',
               if(books.book_id IS NULL, 'bad_book', NULL),
               if(students.student_id IS NULL, 'bad_student', NULL),
               if(started_at IS NULL OR due_at IS NULL, 'missing_time', NULL),
               if(due_at < started_at, 'due_before_start', NULL),
               if(returned_at < started_at, 'returned_before_start', NULL)
           ) AS reasons
    FROM loans
    LEFT JOIN books ON books.book_id = loans.book_id
    LEFT JOIN students ON students.student_id = loans.student_id
    WHERE reasons <> ''
"""

AUDIT_EXTRACT_DELAYS = f"""
    WITH delays AS (
        SELECT fee, {sql.month("ended_at")} AS end_month,
               CAST(greatest(date_diff('month', ended_at, recorded_at), 0) AS INTEGER)
                   AS months_late,
               cume_dist() OVER (PARTITION BY end_month ORDER BY months_late) AS known_share
        FROM engagements WHERE ended_at IS NOT NULL
    )
    SELECT end_month, months_late, count(*) AS engagement_count,
           CAST(sum(fee) AS DECIMAL(28,2)) AS total_fees, known_share
    FROM delays GROUP BY ALL
"""
