"""Tests for the library lending jobs, using synthetic rows with hand-computed expected results."""

from datetime import date, datetime

import pytest

from tallyhall import standard_pack
from tallyhall.lending import loans, queries
from tallyhall.lending.expected_sql import MERGE_LOAN_VERSIONS
from tallyhall.quality import loan_faults
from tallyhall.quality.queries import validate_loans, validate_tax_ids
from tallyhall.recipes.printing import display_titles
from tallyhall.sources.extracts import read_table
from tallyhall.sources.table import TableExistsError
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    collect_column,
    collect_rows,
)


def lent(book_id, employee_id, started_at="2024-05-01"):
    return {"book_id": book_id, "employee_id": employee_id, "started_at": started_at}


def make_loan(started_at, returned_at, **overrides):
    timestamps = {"started_at": started_at, "returned_at": returned_at}
    return {"book_id": 1, "student_id": 1} | timestamps | overrides


@pytest.fixture
def fines_for(spark, extracts):
    """Return a factory that builds the late fines view for one book and the given return times.

    Loans are due on 1 March 2024 by default.
    """

    def build_view(
        price, return_times, discounts=(), as_of=date(2026, 6, 15), due_at="2024-03-01"
    ):
        data_dir = extracts(
            books=[{"price": price}],
            students=[{"first_name": "Ana", "program_id": 1}],
            code_labels=[("program", 1, "Arte")],
            rate_rules=[
                (i, "fine_discount", 1, None, None, pct)
                for i, pct in enumerate(discounts)
            ],
            loans=[
                make_loan(None, returned_at, due_at=due_at)
                for returned_at in return_times
            ],
        )
        return queries.report_late_fines(spark, data_dir, as_of)

    return build_view


def test_stock_control_counts_all_loans_of_books_lent_by_clerks(
    spark, extracts, warehouse
):
    data_dir = extracts(
        books=[{"book_id": book_id} for book_id in (30, 20, 10)],
        book_copies=[{"book_id": 30}] * 5,
        loans=[lent(10, 180), lent(20, 999), lent(30, 150), lent(30, 999)]
        + [lent(30, 150, started_at="2025-01-01")],
    )
    assert collect_sorted_rows(
        standard_pack.report_stock_control(spark, data_dir, warehouse=warehouse)
    ) == [
        (1, 10, None, 0, 1, -1, "%", "N"),
        (2, 30, None, 5, 2, 3, "40%", "S"),
    ]
    with pytest.raises(TableExistsError):
        standard_pack.report_stock_control(spark, data_dir, warehouse=warehouse)


@pytest.mark.parametrize("step", [10, -10])
def test_control_ids_continue_from_stored_sequence(spark, extracts, warehouse, step):
    loan_rows = [
        lent(2, 150, "2023-01-01"),
        lent(2, 150, "2025-01-01"),
        lent(1, 190, "2025-01-01"),
    ]
    data_dir = extracts(books=[{}, {}], loans=loan_rows)
    for year in (2023, 2024, 2025, 2023):
        control_df = queries.continue_control_ids(
            spark, data_dir, year, year, 100, step, warehouse
        )
    actual = collect_sorted_rows(control_df, "report_year", "book_id", "control_id")
    assert actual == [(2023, 2, 100), (2025, 1, 100 + step), (2025, 2, 100 + 2 * step)]


def test_discount_is_applied_before_rounding_fine(fines_for):
    assert collect_rows(fines_for(1050, ["2024-03-02"], discounts=[10])) == [
        (
            1,
            "Ana ",
            "Arte",
            1,
            "$1.050",
            "01/03/2024",
            "02/03/2024",
            1.0,
            "$32",
            "10%",
            "$28",
        )
    ]


def test_fines_use_fractional_days_and_sort_latest_first(fines_for, large_data_plans):
    fines_df = fines_for(
        50, ["2024-03-01 08:00", "2024-04-01", "2024-03-02 12:00", "2024-03-01", None]
    )
    assert collect_rows(
        fines_df, "return_date", "days_late", "fine", "discount_pct"
    ) == [
        ("01/04/2024", 31.0, "$47", "0%"),
        ("02/03/2024", 1.5, "$2", "0%"),
        ("01/03/2024", 1 / 3, "$1", "0%"),
    ]


def test_fines_view_lists_loan_once_per_discount(fines_for):
    assert collect_sorted_rows(
        fines_for(100, ["2024-03-02"], [0.5, None]), "discount_pct"
    ) == [(".5%",), ("0%",)]


def test_fines_view_defaults_to_current_date(spark, fines_for):
    (year,) = spark.sql("SELECT year(current_date()) - 2").first()
    assert (
        fines_for(100, [f"{year}-07-02"], as_of=None, due_at=f"{year}-07-01").count()
        == 1
    )


def test_reconciliation_matches_fines_view_row_count(spark, awkward_data):
    reconciliation_df = queries.reconcile_late_fines(spark, awkward_data).filter(
        "due_year = 2024"
    )
    fines_df = standard_pack.report_late_fines(spark, awkward_data)
    assert sum(collect_column(reconciliation_df, "listed_rows")) == fines_df.count()


def test_late_returns_are_sorted_by_rank(spark, small_data, large_data_plans):
    positions = collect_column(
        standard_pack.sort_late_returns(spark, small_data), "sort_position"
    )
    assert positions[0] == 1 and positions == sorted(positions)


def test_extract_upserts_are_order_independent_and_idempotent(
    spark, awkward_data, warehouse
):
    loans_df = read_table(spark, awkward_data, "loans")
    table = loans.open_current_loans_table(warehouse)
    for years in ("2025", "2026, 2023", "2025", "2024"):
        loans.upsert_extract(table, loans_df.filter(f"year(recorded_at) IN ({years})"))
    assert_matches_sql(table.read(), MERGE_LOAN_VERSIONS, awkward_data)


def test_back_to_back_loans_are_not_concurrent_but_merge_into_one_spell(
    spark, extracts
):
    adjacent_loans = [
        make_loan("2026-06-01", "2026-06-05"),
        make_loan("2026-06-05", None),
    ]
    data_dir = extracts(books=[{}], loans=adjacent_loans)
    start = datetime(2026, 6, 1)
    as_of = datetime(2026, 6, 15)
    assert collect_rows(queries.peak_concurrent_loans(spark, data_dir)) == [
        (1, 1, start, 0, 1)
    ]
    spells_df = standard_pack.continuous_holding_spells(spark, data_dir)
    assert collect_rows(spells_df) == [(1, 1, start, as_of, 2, 14)]


def test_stock_on_date_accepts_any_timestamp(spark, extracts):
    data_dir = extracts(
        books=[{}], loans=[make_loan("2026-06-01 10:00", "2026-06-01 12:00")]
    )
    for hour, expected_on_loan in [(9, 0), (10, 1), (12, 0)]:
        stock_df = queries.stock_on_date(spark, data_dir, datetime(2026, 6, 1, hour))
        assert collect_column(stock_df, "on_loan") == [expected_on_loan]


def test_union_of_accepted_and_quarantined_loans_equals_input(
    spark, awkward_data, warehouse
):
    quarantined_df = validate_loans(spark, awkward_data, warehouse).drop("reasons")
    combined_df = warehouse.read(loan_faults.ACCEPTED_TABLE).unionByName(quarantined_df)
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        read_table(spark, awkward_data, "loans")
    )


def test_check_digit_validation_ignores_case_and_surrounding_spaces(spark, extracts):
    raw_tax_ids = [(11111111, "1"), (6, " k"), (14, "1"), (5, " "), (100000000, "1")]
    data_dir = extracts(
        rental_clients=[{"tax_id": n, "check_digit": digit} for n, digit in raw_tax_ids]
    )
    assert collect_rows(
        validate_tax_ids(spark, data_dir), "expected_digit", "status"
    ) == [
        ("1", "valid"),
        ("K", "valid"),
        ("0", "mismatch"),
        ("1", "missing"),
        (None, "out_of_range"),
    ]


def test_single_row_upsert_rewrites_only_one_file(spark, large_data, warehouse):
    files_before = set(
        queries.merge_loan_versions(spark, large_data, warehouse).inputFiles()
    )
    table = loans.open_current_loans_table(warehouse)
    loans.upsert_extract(
        table, read_table(spark, large_data, "loans").orderBy("loan_id").limit(1)
    )
    assert (
        len(files_before) > 10
        and len(files_before - set(table.read().inputFiles())) == 1
    )


def test_book_is_idle_only_if_no_loan_overlaps_period(spark, extracts):
    loan_rows = [
        make_loan("2022-01-01", None, book_id=1),
        make_loan("2022-01-01", "2025-06-15", book_id=2),
        make_loan("2022-01-01", None, book_id=3, loan_id=9, recorded_at="2022-01-01"),
        make_loan("2022-01-01", "2022-02-01", book_id=3, loan_id=9),
        make_loan("2026-01-01", "2026-01-02", book_id=4),
    ]
    copy_rows = [{"book_id": book_id} for book_id in (1, 2, 3, 3, 4)]
    data_dir = extracts(
        books=[{"price": 10}] * 5, book_copies=copy_rows, loans=loan_rows
    )
    idle_book_row = (3, None, 2, datetime(2022, 1, 1), 20)
    assert collect_sorted_rows(standard_pack.idle_books(spark, data_dir)) == [
        idle_book_row
    ]
    earlier_idle_df = queries.idle_books(spark, data_dir, date(2024, 6, 15))
    assert collect_sorted_rows(earlier_idle_df) == [
        idle_book_row,
        (4, None, 1, None, 10),
    ]


def test_title_case_does_not_treat_combining_accent_as_word_boundary(spark, extracts):
    data_dir = extracts(books=[{"title": "la cancio\u0301n «a\u0301gil»"}])
    assert collect_column(display_titles(spark, data_dir), "title") == [
        "La Cancio\u0301n «A\u0301gil»"
    ]


def test_fine_statement_deduplicates_loans_and_applies_max_discount(spark, extracts):
    late_loan = make_loan(None, "2025-01-01", due_at="2024-12-31")
    data_dir = extracts(
        books=[{"price": 1050}, {}],
        students=[{"program_id": 1}],
        rate_rules=[
            (i, "fine_discount", 1, None, None, pct)
            for i, pct in enumerate([5, 10, None])
        ],
        loans=[late_loan | {"loan_id": 1}] * 2
        + [late_loan, late_loan | {"book_id": 2}, late_loan | {"book_id": 9}],
    )
    assert collect_rows(queries.student_fine_statements(spark, data_dir)) == [
        (1, 2024, 3, 1, 64, 56)
    ]


def test_overdue_loans_accrue_fines_and_use_inclusive_aging_buckets(spark, extracts):
    open_loans = [
        make_loan(None, None, due_at="2026-05-16"),
        make_loan(None, None, due_at="2026-05-15 12:00"),
        make_loan(None, None, due_at="2025-06-14", book_id=9, student_id=9),
        make_loan(None, None, due_at="2026-06-15"),
        make_loan(None, None, due_at="2026-01-01"),
        make_loan(None, "2026-02-01", due_at="2026-01-01", loan_id=5),
    ]
    data_dir = extracts(
        books=[{"price": 100}],
        students=[{"program_id": 1}],
        code_labels=[("program", 1, "Arte")],
        loans=open_loans,
    )
    accruals_df = standard_pack.overdue_loan_accruals(spark, data_dir)
    actual = collect_sorted_rows(accruals_df, "loan_id", "days_overdue", "accrued_fine")
    assert actual == [(1, 30, 90), (2, 30.5, 92), (3, 366, None)]
    assert collect_sorted_rows(
        standard_pack.overdue_aging_by_program(spark, data_dir)
    ) == [
        (None, None, "over 365", 1, 1, None),
        (1, "Arte", "up to 30", 1, 0, 90),
        (1, "Arte", "up to 90", 1, 0, 92),
    ]
    coarse_aging_df = standard_pack.overdue_aging_by_program(
        spark, data_dir, age_limits=[31]
    )
    assert collect_sorted_rows(coarse_aging_df, "age_band", "loan_count") == [
        ("over 31", 1),
        ("up to 31", 2),
    ]


def test_late_return_rate_uses_returned_loans_as_denominator(spark, extracts):
    return_times = ["2025-01-31", "2025-02-01", "2025-02-02", "2025-01-02", None]
    loan_rows = [
        make_loan(None, returned_at, due_at="2025-01-31")
        for returned_at in return_times
    ]
    data_dir = extracts(
        students=[{"program_id": 7}],
        loans=[*loan_rows, make_loan(None, None, due_at="2025-02-01")],
    )
    assert collect_sorted_rows(queries.program_late_return_trend(spark, data_dir)) == [
        (7, date(2025, 1, 1), 5, 4, 2, 0.5, 1.5),
        (7, date(2025, 2, 1), 1, 0, 0, None, None),
    ]


def test_restated_fine_uses_discount_in_effect_at_return_time(spark, extracts):
    rate_versions = [(50, "2024-01-01", "2024-03-03"), (10, "2024-01-01", "2024-03-04")]
    data_dir = extracts(
        books=[{"price": 1000}],
        students=[{"program_id": 1}],
        rate_rules=[(1, "fine_discount", 1, None, None, 10)],
        rate_history=[
            (i, "fine_discount", 1, None, None, *row)
            for i, row in enumerate(rate_versions)
        ],
        loans=[
            make_loan(None, f"2024-03-0{day}", due_at="2024-03-01") for day in (2, 3, 4)
        ],
    )
    assert collect_sorted_rows(queries.restate_late_fines(spark, data_dir)) == [
        (1, 1, 1, datetime(2024, 3, 2), 10, 50, 27, 15, -12),
        (3, 1, 1, datetime(2024, 3, 4), 10, 0, 81, 90, 9),
    ]
