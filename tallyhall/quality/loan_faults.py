"""Validate raw loan rows and quarantine invalid ones with their rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from tallyhall.operators.lookups import with_match_flags
from tallyhall.sources.warehouse import Warehouse

ACCEPTED_TABLE = "accepted_loans"
QUARANTINE_TABLE = "quarantined_loans"


def with_rejection_reasons(
    loans: DataFrame, books: DataFrame, students: DataFrame
) -> DataFrame:
    """Add ``reasons``: a comma-separated list of failed checks, or null if the row is valid."""
    started_at = col("started_at")
    rejection_rules = {
        "bad_book": ~col("has_book_id"),
        "bad_student": ~col("has_student_id"),
        "missing_time": started_at.isNull() | col("due_at").isNull(),
        "due_before_start": col("due_at") < started_at,
        "returned_before_start": col("returned_at") < started_at,
    }
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in rejection_rules.items())
    )
    flagged = with_match_flags(loans, book_id=books, student_id=students)
    return flagged.select(*loans.columns, nullif(reasons, lit("")).alias("reasons"))


def quarantine_invalid_loans(
    warehouse: Warehouse, loans: DataFrame, books: DataFrame, students: DataFrame
) -> DataFrame:
    """Write each row to the accepted or quarantine table and return the quarantined rows."""
    warehouse.store_screened(
        with_rejection_reasons(loans, books, students),
        "reasons",
        ACCEPTED_TABLE,
        QUARANTINE_TABLE,
    )
    return warehouse.read(QUARANTINE_TABLE)
