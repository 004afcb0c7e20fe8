"""Tests for the rental reports, using synthetic rows and hand-calculated expected results."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallyhall.rentals import queries
from tests.support import (
    collect_sorted_rows,
    collect_column,
    get_physical_plan,
    collect_rows,
    settings,
)


def test_client_report_formats_fields(spark, extracts):
    client = (9876543, "K", "ANA-MARÍA", "o'neil", None, "", "123456.50", 87654321)
    report = queries.report_client_income(spark, extracts(rental_clients=[client]))
    assert collect_rows(report) == [
        ("9.876.543-K", "Ana-María O'Neil ", None, "$123.457", "08-765-4321", "TRAMO 4")
    ]


def test_fractional_income_between_bands_falls_into_last_band(spark, extracts):
    incomes = [500001, 500000, 400000, "399999.50", 399999, 200000, 199999]
    data_dir = extracts(
        rental_clients=[{"income": income, "mobile": 1} for income in incomes]
    )
    bands = collect_column(queries.report_client_income(spark, data_dir), "income_band")
    assert bands == [f"TRAMO {band}" for band in (1, 2, 2, 4, 3, 3, 4)]


def test_income_bounds_are_inclusive_and_mobile_is_required(spark, extracts):
    clients = [{"income": income, "mobile": 1} for income in (9.99, 10, 20, 20.01)]
    data_dir = extracts(rental_clients=[*clients, {"income": 15}])
    assert collect_column(
        queries.report_client_income(spark, data_dir, 10, 20), "tax_id"
    ) == ["2-", "3-"]
    assert queries.report_client_income(spark, data_dir, 20, 10).count() == 0


def test_client_report_pushes_down_income_filter_and_sorts_by_name(
    spark, small_data, large_data_plans
):
    report = queries.report_client_income(spark, small_data)
    assert "LessThanOrEqual(income,600000.00)" in get_physical_plan(report)
    names = collect_column(report, "full_name")
    assert names == sorted(names)


def test_spanish_collation_sorts_enye_after_n_and_treats_accents_as_secondary(
    spark, extracts
):
    names = ["ana b", "anab", "Ángel", "nube", "Nube", "Nube", "nuez", "ñandú", "Oso"]
    data_dir = extracts(
        rental_clients=[{"first_name": name} for name in reversed(names)]
    )
    sorted_df = queries.sort_clients_spanish(spark, data_dir)
    assert [name.strip() for name in collect_column(sorted_df, "full_name")] == names
    assert collect_column(sorted_df, "spanish_position") == [1, 2, 3, 4, 5, 5, 7, 8, 9]
    assert collect_column(sorted_df, "binary_position") == [4, 5, 8, 6, 1, 1, 7, 9, 3]


def test_composed_and_decomposed_accents_tie_in_spanish_collation(
    spark, extracts, large_data_plans
):
    names = ["é", "e\N{COMBINING ACUTE ACCENT}", "f"] * 4
    data_dir = extracts(rental_clients=[{"first_name": n} for n in names])
    positions = collect_rows(
        queries.sort_clients_spanish(spark, data_dir).drop("tax_id", "full_name")
    )
    assert set(positions) == {(1, 9), (1, 1), (9, 5)}


def test_branch_salaries_are_grouped_by_code_and_sorted_by_unrounded_mean(
    spark, extracts
):
    salaries = [
        (1, 50, 1000),
        (1, 60, 1000.40),
        (1, 60, None),
        (9, None, 20000),
        (2, 10, 999.99),
    ]
    data_dir = extracts(
        employees=[(employee_id, *row) for employee_id, row in enumerate(salaries)]
    )
    assert collect_rows(
        queries.report_branch_salaries(spark, data_dir, min_avg_salary=1000)
    ) == [
        (9, "Otra Categoría", 0, "Otra Sucursal", "$20.000"),
        (1, "Gerente", 2, "Otra Sucursal", "$1.000"),
        (1, "Gerente", 1, "Otra Sucursal", "$1.000"),
    ]


def test_rent_per_square_metre_is_mean_of_ratios(spark, extracts):
    listings = [
        ("A", 100000, 10),
        ("A", 100000, 100),
        ("A", 400000, None),
        ("A", None, 0),
    ]
    listings += [("B", 1000, 1), (None, 10000, 1)]
    listings += [("C", 10000, 3), ("C", 10000, 3), ("C", 25000, 3)]
    data_dir = extracts(
        rental_properties=[
            (property_id, *row) for property_id, row in enumerate(listings)
        ]
    )
    assert collect_rows(queries.report_property_rents(spark, data_dir)) == [
        (None, "OTRO TIPO", 0, "$10.000", "1,00", "$10.000", "Medio"),
        ("A", "CASA", 4, "$200.000", "36,67", "$5.500", "Medio"),
        ("C", "LOCAL", 3, "$15.000", "3,00", "$5.000", "Medio"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rent_report_raises_on_rent_with_zero_area(spark, extracts, ansi):
    data_dir = extracts(rental_properties=[(7, "A", 100, 0)])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(
            PySparkException, match="Property 7 has a rent but a zero area"
        ):
            queries.report_property_rents(spark, data_dir).collect()


def test_affordability_compares_budget_and_rent_without_rounding_up(spark, extracts):
    data_dir = extracts(
        rental_clients=[{"income": income} for income in ("199.99", 200, 600)],
        rental_properties=[
            {"rent": rent, "area": area}
            for rent, area in [(100, 0), (300, 50), (200, 50), (0, 99)]
        ],
    )
    actual = collect_sorted_rows(
        queries.affordable_property_counts(spark, data_dir).drop("income")
    )
    assert actual == [(1, 0, None, None), (2, 1, None, None), (3, 3, 3, Decimal(50))]


def test_price_position_uses_rounded_rent_per_square_metre(spark, extracts):
    listings = [
        ("A", "4999995", 1000),
        ("A", 5000, 1),
        ("A", 20000, 1),
        (None, 1, 2),
        ("A", 9, 0),
    ]
    data_dir = extracts(
        rental_properties=[(n, *row) for n, row in enumerate(listings, start=1)]
    )
    assert collect_sorted_rows(queries.property_price_position(spark, data_dir)) == [
        (1, "A", 5000, "Medio", 10_000, 0),
        (2, "A", 5000, "Medio", 10_000, 0),
        (3, "A", 20_000, "Alto", 10_000, 2 / 3),
        (4, None, 0.5, "Económico", 0.5, 0),
    ]
