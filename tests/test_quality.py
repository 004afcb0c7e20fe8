"""Tests for the data quality checks, using synthetic rows with hand-computed expected results."""

from datetime import date

from tallyhall.quality import queries
from tests.support import collect_sorted_rows


def test_reference_audit_counts_null_and_orphaned_foreign_keys(spark, extracts):
    data_dir = extracts(
        books=[{}],
        book_copies=[{"book_id": book_id} for book_id in (1, None, 8, 8, 9)],
        students=[{"program_id": 1}, {"program_id": 2}],
        code_labels=[("program", 1, None), ("district", 2, "another list")],
    )
    audit_df = queries.audit_references(spark, data_dir)
    assert collect_sorted_rows(audit_df.filter("row_count > 0")) == [
        ("book_copies.book_id", 5, 1, 3, 2),
        ("students.program_id", 2, 0, 1, 1),
    ]
    assert (
        collect_sorted_rows(audit_df.filter("row_count = 0").drop("link"))
        == [(0, 0, 0, 0)] * 8
    )


def test_duplicate_companies_are_mergeable_only_if_all_attributes_match(
    spark, extracts
):
    records = [
        (7, "Sol"),
        (7, "Sol"),
        (7, "SOL"),
        (8, "Sol"),
        (None, "Sol"),
        (None, "Sol"),
    ]
    companies = [
        {"company_tax_id": tax_id, "company_name": name} for tax_id, name in records
    ]
    assert collect_sorted_rows(
        queries.find_duplicate_companies(spark, extracts(companies=companies))
    ) == [
        (1, 7, 1, 3, True),
        (2, 7, 1, 3, True),
        (3, 7, 1, 3, False),
    ]


def test_extract_delays_use_calendar_months_and_are_never_negative(spark, extracts):
    recorded_dates = ["2024-12-01", "2025-01-31", "2025-02-01", "2025-04-30"]
    engagements = [
        {"fee": 5, "ended_at": "2025-01-31", "recorded_at": day}
        for day in recorded_dates
    ]
    january = date(2025, 1, 1)
    assert collect_sorted_rows(
        queries.audit_extract_delays(spark, extracts(engagements=[*engagements, {}]))
    ) == [
        (january, 0, 2, 10, 0.5),
        (january, 1, 1, 5, 0.75),
        (january, 3, 1, 5, 1.0),
    ]
