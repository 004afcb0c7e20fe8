"""Tests that approximate queries stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, make_date

from tallyhall.consulting import queries as consulting
from tallyhall.consulting.sectors import estimate_sector_overlap
from tallyhall.lending import queries as lending
from tallyhall.lending.habits import active_borrowers, borrower_sketches
from tests.support import collect_sorted_rows, connect_duckdb, collect_rows


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_borrowers_within_error_bounds(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT (program_id, label), count(DISTINCT student_id)
        FROM (SELECT *, unnest([strftime(started_at, '%Y-%m'), strftime(started_at, '%Y'), 'all'])
                            AS label
              FROM loans WHERE started_at IS NOT NULL)
        JOIN students USING (student_id) WHERE program_id IS NOT NULL GROUP BY ALL
    """)
    rows = collect_rows(lending.approx_active_borrowers(spark, data_dir))
    estimates = {(program, period): borrowers for program, period, borrowers in rows}
    assert estimates == pytest.approx(dict(exact_counts.fetchall()), rel=0.05, abs=2)


def test_borrower_sketches_have_bounded_size_and_ignore_duplicates(spark):
    students = spark.range(300_000).selectExpr("id AS student_id", "1L AS program_id")
    month = make_date(lit(2024), col("student_id") % 2 + 1, lit(1))
    loans = students.select("student_id", month.alias("started_at"))
    sketches = borrower_sketches(loans, students)
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 140_000
    estimates = collect_sorted_rows(active_borrowers(sketches))
    assert [row[2] for row in estimates] == pytest.approx(
        [3e5, 1.5e5, 1.5e5, 3e5], rel=0.03
    )
    duplicated_df = loans.union(loans.filter("student_id % 3 = 0")).repartition(5)
    assert (
        collect_sorted_rows(
            active_borrowers(borrower_sketches(duplicated_df, students))
        )
        == estimates
    )


def test_approx_popular_books_within_error_bounds(spark, data_dir):
    loan_counts = connect_duckdb(data_dir).sql(
        "SELECT book_id, count(book_id) FROM loans GROUP BY ALL"
    )
    exact_counts = dict(loan_counts.fetchall())
    total = sum(exact_counts.values())
    estimates = collect_rows(lending.approx_popular_books(spark, data_dir))
    heavy_hitters = {
        book for book, count in exact_counts.items() if count >= 0.002 * total
    }
    assert heavy_hitters <= {book for book, _, _ in estimates}
    for book, estimate, total_loans in estimates:
        assert exact_counts[book] >= 0.001 * total >= abs(estimate - exact_counts[book])
        assert total_loans == total


def test_approx_fee_quantiles_within_error_bounds(spark, data_dir):
    grouped = connect_duckdb(data_dir).sql("""
        SELECT (sector_id, year(ended_at)), list(fee)
        FROM engagements JOIN companies USING (company_id)
        WHERE fee IS NOT NULL AND ended_at IS NOT NULL AND sector_id IS NOT NULL GROUP BY ALL
    """)
    fees_by_group = dict(grouped.fetchall())
    estimates = collect_sorted_rows(consulting.approx_fee_quantiles(spark, data_dir))
    expected_keys = [
        (*group, percentile)
        for group in sorted(fees_by_group)
        for percentile in (10, 50, 90, 99)
    ]
    assert [row[:3] for row in estimates] == expected_keys
    for sector, year, percentile, count, estimate in estimates:
        fees = fees_by_group[sector, year]
        assert count == len(fees) and estimate in fees
        assert (
            sum(fee < estimate for fee in fees)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(fee <= estimate for fee in fees)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_approx_sector_overlap_within_error_bounds(spark, data_dir):
    grouped = connect_duckdb(data_dir).sql("""
        SELECT sector_id, list(professional_id) FROM engagements JOIN companies USING (company_id)
        WHERE professional_id IS NOT NULL AND sector_id IS NOT NULL GROUP BY ALL ORDER BY sector_id
    """)
    ids_by_sector = {
        sector: set(professional_ids) for sector, professional_ids in grouped.fetchall()
    }
    estimates = collect_sorted_rows(consulting.approx_sector_overlap(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (a, b) for a in ids_by_sector for b in ids_by_sector if a < b
    ]
    for a, b, union_size, intersection_size in estimates:
        exact = len(ids_by_sector[a] | ids_by_sector[b]), len(
            ids_by_sector[a] & ids_by_sector[b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(3, 0.05 * exact[0])
        )


def test_sector_overlap_when_cardinality_exceeds_sketch_size(spark):
    companies = spark.range(3).selectExpr("id AS company_id", "id AS sector_id")
    engagements = spark.range(600_000).selectExpr(
        "id div 200000 AS company_id",
        "id - 100000 * (id div 200000) AS professional_id",
    )
    estimates = collect_sorted_rows(estimate_sector_overlap(companies, engagements))
    exact_sizes = [(3e5, 1e5), (4e5, 0), (3e5, 1e5)]
    for (*_, union_size, intersection_size), exact in zip(
        estimates, exact_sizes, strict=True
    ):
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.03 * exact[0]
        )
    duplicated_df = engagements.union(engagements).repartition(5)
    assert (
        collect_sorted_rows(estimate_sector_overlap(companies, duplicated_df))
        == estimates
    )
