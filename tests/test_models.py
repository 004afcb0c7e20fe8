"""Tests that each model beats a baseline on held-out rows, avoids leakage and handles dirty data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhall.consulting import queries as consulting
from tallyhall.lending import queries as lending
from tallyhall.quality.queries import audit_property_listings
from tallyhall.rentals import queries as rentals
from tallyhall.sources.schemas import SCHEMAS
from tallyhall.standard_pack import segment_companies
from tests.awkward import generate_edge_case_tables
from tests.support import (
    collect_sorted_rows,
    collect_column,
    connect_duckdb,
    collect_rows,
)

LOAN_HISTORY_SQL = """(
    SELECT DISTINCT student_id, book_id FROM loans JOIN students USING (student_id)
    JOIN books USING (book_id) WHERE year(started_at) < 2026
)"""


@pytest.fixture(params=["medium_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_metrics(data_dir, result_df, sql):
    (metrics,) = connect_duckdb(data_dir, result=result_df).sql(sql).fetchall()
    return metrics


def test_rent_estimates_beat_property_type_median_baseline(spark, data_dir):
    sql = """
        SELECT median(abs(estimated_rent / rent - 1)), median(abs(typical / rent - 1))
        FROM (SELECT *, median(rent) FILTER (rent > 0 AND NOT held_out)
                            OVER (PARTITION BY type_code) AS typical
              FROM result JOIN rental_properties USING (property_id, rent))
        WHERE held_out
    """
    error, baseline_error = compute_metrics(
        data_dir, rentals.estimate_property_rent(spark, data_dir), sql
    )
    assert error <= 0.7 * baseline_error


def test_fee_predictions_beat_median_baseline(spark, data_dir):
    sql = """
        SELECT median(abs(predicted_fee / fee - 1)),
               median(abs((SELECT median(fee) FROM engagements
                           WHERE fee > 0 AND year(ended_at) < 2026) / fee - 1))
        FROM result WHERE fee > 0
    """
    error, baseline_error = compute_metrics(
        data_dir, consulting.predict_engagement_fee(spark, data_dir), sql
    )
    assert error <= 0.8 * baseline_error


def test_late_return_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, data_dir
):
    sql = """
        SELECT 0.5 + avg(place) FILTER (was_late) - avg(place) FILTER (NOT was_late),
               avg(late_probability - CAST(was_late AS INTEGER))
        FROM (SELECT *, cume_dist() OVER (ORDER BY late_probability, hash(loan_id)) AS place
              FROM result WHERE was_late IS NOT NULL)
    """
    auc, bias = compute_metrics(
        data_dir, lending.predict_late_return(spark, data_dir), sql
    )
    assert auc >= 0.6
    assert abs(bias) <= 0.05


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    sql = f"""
        WITH
        later AS (SELECT DISTINCT student_id, book_id FROM loans WHERE year(started_at) >= 2026),
        chart AS (
            SELECT book_id, row_number() OVER (ORDER BY count(*) DESC, book_id) AS place
            FROM {LOAN_HISTORY_SQL} GROUP BY book_id
        ), popular AS (
            FROM (SELECT student_id, unnest(range(1, count(*) + 11)) AS place FROM {LOAN_HISTORY_SQL}
                  GROUP BY student_id)
            JOIN chart USING (place) ANTI JOIN {LOAN_HISTORY_SQL} USING (student_id, book_id)
            QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY place) <= 10
        )
        SELECT (SELECT count(*) FROM result JOIN later USING (student_id, book_id)),
               (SELECT count(*) FROM popular JOIN later USING (student_id, book_id))
    """
    hits, baseline_hits = compute_metrics(
        data_dir, lending.recommend_books(spark, data_dir), sql
    )
    assert hits >= 1.2 * baseline_hits > 0


def test_forecasts_beat_prior_year_monthly_average_baseline(spark, data_dir):
    sql = """
        SELECT sum(abs(forecast_loans - actual_loans)), sum(abs(coalesce(flat, 0) - actual_loans))
        FROM result LEFT JOIN (
            SELECT program_id, count(DISTINCT loan_id) / 12 AS flat
            FROM loans JOIN students USING (student_id) WHERE year(started_at) = 2025 GROUP BY ALL
        ) USING (program_id)
    """
    error, baseline_error = compute_metrics(
        data_dir, lending.forecast_loan_demand(spark, data_dir), sql
    )
    assert error <= 0.8 * baseline_error


def test_segments_are_compact_and_ordered_by_frequency(spark, data_dir):
    rows = np.array(collect_rows(segment_companies(spark, data_dir)))
    log_features = np.log1p(rows[:, 1:4])
    labels = rows[:, 4].astype(int) - 1
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.9
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()
    assert centroids[0, 0] == centroids[:, 0].max()


@pytest.mark.parametrize(
    "query, output, limits, known_sql",
    [
        (
            rentals.estimate_property_rent,
            "estimated_rent",
            (0, math.inf),
            """SELECT property_id, rent, coalesce(rent > 0 AND property_id % 5 IN (1, -4), false)
               FROM rental_properties WHERE area > 0""",
        ),
        (
            consulting.predict_engagement_fee,
            "predicted_fee",
            (0, math.inf),
            """SELECT engagement_id, professional_id, company_id, fee
               FROM engagements WHERE year(ended_at) >= 2026""",
        ),
        (
            lending.predict_late_return,
            "late_probability",
            (0, 1),
            """SELECT loan_id, due_at < returned_at FROM loans
               QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY recorded_at DESC,
                                          returned_at DESC, due_at DESC, started_at DESC) = 1
                   AND year(started_at) >= 2025 AND due_at IS NOT NULL""",
        ),
        (
            lending.forecast_loan_demand,
            "forecast_loans",
            (0, math.inf),
            """WITH started AS (FROM loans JOIN students USING (student_id))
               SELECT program_id, make_date(2026, ahead, 1), count(DISTINCT loan_id)
                   FILTER (year(started_at) = 2026 AND month(started_at) = ahead)
               FROM (SELECT DISTINCT program_id, unnest(range(1, 6)) AS ahead FROM started
                     WHERE year(started_at) < 2026)
               JOIN started USING (program_id) GROUP BY program_id, ahead""",
        ),
        (
            segment_companies,
            "segment",
            (0, 6),
            """SELECT company_id, count(*), coalesce(avg(fee) FILTER (fee > 0), 0),
                      (epoch_us(DATE '2026-06-15') - epoch_us(max(ended_at))) / 86400e6
               FROM engagements JOIN companies USING (company_id)
               WHERE ended_at < DATE '2026-06-15' GROUP BY ALL""",
        ),
    ],
    ids=["rent", "fee", "late", "forecast", "segment"],
)
@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
@pytest.mark.usefixtures("large_data_plans")
def test_every_row_is_scored(spark, request, data, query, output, limits, known_sql):
    data_dir = request.getfixturevalue(data)
    result_df = query(spark, data_dir)
    assert all(
        limits[0] < value < limits[1] for value in collect_column(result_df, output)
    )
    expected = (
        connect_duckdb(data_dir)
        .sql(f"FROM ({known_sql}) ORDER BY ALL NULLS FIRST")
        .fetchall()
    )
    assert collect_sorted_rows(result_df.drop(output)) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.usefixtures("large_data_plans")
def test_recommends_ten_unread_books_per_student_unless_fewer_remain(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    books_by_student = dict(
        connect_duckdb(data_dir)
        .sql(f"SELECT #1, list(#2) FROM {LOAN_HISTORY_SQL} GROUP BY 1")
        .fetchall()
    )
    all_books = {book for books in books_by_student.values() for book in books}
    recs = collect_sorted_rows(lending.recommend_books(spark, data_dir))
    assert {student for student, _, _ in recs} <= books_by_student.keys()
    for student, books in books_by_student.items():
        unread_books = all_books - set(books)
        student_recs = [
            (rank, book) for rec_student, rank, book in recs if rec_student == student
        ]
        assert [rank for rank, _ in student_recs] == list(
            range(1, min(10, len(unread_books)) + 1)
        )
        assert len({book for _, book in student_recs} & unread_books) == len(
            student_recs
        )


def _is_in_or_after_year(timestamp, year):
    return timestamp is not None and timestamp.year >= year


@pytest.mark.parametrize(
    "query, outputs, table, is_held_out, change",
    [
        (
            rentals.estimate_property_rent,
            ("property_id", "estimated_rent"),
            "rental_properties",
            lambda row: row["property_id"] % 5 == 1,
            {"rent": 123},
        ),
        (
            consulting.predict_engagement_fee,
            ("engagement_id", "predicted_fee"),
            "engagements",
            lambda row: _is_in_or_after_year(row["ended_at"], 2026),
            {"fee": 123},
        ),
        (
            lending.predict_late_return,
            ("loan_id", "late_probability"),
            "loans",
            lambda row: _is_in_or_after_year(row["started_at"], 2025)
            or _is_in_or_after_year(row["returned_at"], 2025),
            {"returned_at": "2031-01-01"},
        ),
        (
            lending.forecast_loan_demand,
            ("program_id", "forecast_loans"),
            "loans",
            lambda row: _is_in_or_after_year(row["started_at"], 2026),
            {"student_id": 3},
        ),
        (
            lending.recommend_books,
            ("student_id", "suggestion_rank", "book_id"),
            "loans",
            lambda row: _is_in_or_after_year(row["started_at"], 2026),
            {"book_id": 5},
        ),
    ],
    ids=["rent", "fee", "late", "forecast", "suggestions"],
)
def test_held_out_rows_do_not_leak_into_training(
    spark, extracts, query, outputs, table, is_held_out, change
):
    tables = generate_edge_case_tables(seed=3)
    columns = SCHEMAS[table].names
    rows = list(
        {row[0]: dict(zip(columns, row, strict=True)) for row in tables[table]}.values()
    )
    modified_rows = [row | change if is_held_out(row) else row for row in rows]
    assert modified_rows != rows
    results = [
        np.array(
            collect_sorted_rows(
                query(spark, extracts(**tables | {table: input_rows})), *outputs
            )
        )
        for input_rows in (rows, modified_rows)
    ]
    assert len(results[0]) > 0
    np.testing.assert_allclose(*results, rtol=1e-9)


def test_identical_companies_share_one_segment(spark, extracts):
    engagements = [
        {"company_id": company_id, "ended_at": "2025-01-01"} for company_id in (1, 2, 3)
    ]
    segments_df = segment_companies(
        spark, extracts(companies=[{}] * 3, engagements=engagements)
    )
    assert collect_rows(segments_df.agg(count("*"), F.max("segment"))) == [(3, 1)]


def test_listing_audit_detects_injected_errors_without_false_positives(
    spark, extracts, either_plan
):
    valid_rows = [
        (n, "AD"[n % 2], (20 + n) * (9_000, 300)[n % 2], 20 + n) for n in range(100)
    ]
    valid_rows += [(100, None, None, 0), (101, "F", 5, None)]
    injected_errors = {
        (200, "A", 450_000, 0): "zero_area",
        (201, "A", 4_500_000, 50): "doubtful_rent",
        (202, "D", 1_500, 50): "doubtful_rent",
        (203, "A", 0, 50): "doubtful_rent",
        (204, " a", 450_000, 50): "retyped_code",
    }
    audit_df = audit_property_listings(
        spark, extracts(rental_properties=[*valid_rows, *injected_errors])
    )
    assert collect_sorted_rows(audit_df, "property_id", "problem") == [
        (row[0], problem) for row, problem in injected_errors.items()
    ]
