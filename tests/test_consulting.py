"""Tests for the consulting jobs, using synthetic rows and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallyhall import standard_pack
from tallyhall.consulting import company_months, payroll, queries
from tallyhall.consulting.expected_sql import MERGE_LATE_ENGAGEMENTS
from tallyhall.sources.extracts import read_table
from tallyhall.sources.table import TableExistsError
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    collect_column,
    get_physical_plan,
    collect_rows,
)

CODE_LISTS = ("profession", "district", "insurer", "contract_type")
CODES = [(name, 1, f"a {name}") for name in CODE_LISTS]


def professional(**overrides):
    return {f"{name}_id": 1 for name in CODE_LISTS} | overrides


def make_engagement(
    professional_id=1, company_id=1, fee=None, ended_at="2025-03-15", **overrides
):
    fields = {"professional_id": professional_id, "company_id": company_id, "fee": fee}
    return fields | {"ended_at": ended_at} | overrides


def make_salary_band(salary_min, salary_max, pct):
    return {
        "kind": "salary_band",
        "salary_min": salary_min,
        "salary_max": salary_max,
        "pct": pct,
    }


def test_dual_sector_report_lists_only_professionals_in_both_sectors(spark, extracts):
    engagements = [
        (1, 3, 5),
        (3, 3, 10),
        (3, 4, -15),
        (3, 5, 999),
        (2, 3, None),
        (2, 4, None),
    ]
    data_dir = extracts(
        professionals=[{}, {"first_name": "ana", "surname1": "SOL"}, {}],
        companies=[{"company_id": sector, "sector_id": sector} for sector in (3, 4, 5)],
        engagements=[make_engagement(*row) for row in engagements],
    )
    assert collect_rows(queries.report_dual_sector(spark, data_dir)) == [
        (2, "SOL , ana", 1, "$0", 1, "$0", 2, None),
        (3, " , ", 1, "$10", 1, "-$15", 2, "-$5"),
    ]


def test_monthly_fees_report_covers_april_and_rejects_overwrite(
    spark, extracts, warehouse
):
    fee_rows = [
        (1, "2025-04-01"),
        (2, "2025-04-30 23:59:59"),
        (None, "2025-04-02"),
        (9, "2025-05-01"),
    ]
    data_dir = extracts(
        professionals=[professional(), professional(district_id=None)],
        engagements=[
            make_engagement(prof_id, 1, *row) for prof_id in (1, 2) for row in fee_rows
        ],
        code_labels=CODES,
    )
    expected = [(1, " , ", "a profession", "a district", 3, 3, 2, 1, 2)]
    report = standard_pack.report_monthly_fees(spark, data_dir, warehouse=warehouse)
    assert collect_rows(report) == expected
    with pytest.raises(TableExistsError):
        queries.report_monthly_fees(spark, data_dir, date(2030, 1, 1), warehouse)
    assert collect_rows(warehouse.read("monthly_fees")) == expected


def test_salary_raise_uses_march_fees_and_compounds_on_rerun(
    spark, extracts, warehouse
):
    data_dir = extracts(
        professionals=[{"salary": 1000}] * 3 + [{"salary": "1000.25"}, {}],
        engagements=[
            make_engagement(1, fee="999999.99"),
            make_engagement(2, fee=1000000),
            make_engagement(3),
        ]
        + [make_engagement(4, ended_at="2025-04-01"), make_engagement(5)],
    )
    for expected in ([1100, 1150, 1150], [1210, 1323, 1323]):
        raised_df = standard_pack.apply_salary_raise(
            spark, data_dir, warehouse=warehouse
        )
        salaries = [
            salary
            for _, salary in collect_sorted_rows(raised_df, "professional_id", "salary")
        ]
        assert salaries == [*expected, Decimal("1000.25"), None]


def test_fee_snapshot_pushes_down_month_range_and_prunes_columns(spark, small_data):
    plan = get_physical_plan(standard_pack.report_fee_snapshot(spark, small_data))
    assert "GreaterThanOrEqual(ended_at,2025-03-01T00:00)" in plan
    assert "LessThan(ended_at,2025-04-01T00:00)" in plan
    assert "recorded_at" not in plan


def test_payroll_rounds_once_and_appends_duplicates_on_rerun(
    spark, extracts, warehouse
):
    data_dir = extracts(
        professionals=[
            professional(salary=1005, commission=0.1),
            professional(salary=5000),
        ],
        code_labels=CODES,
        rate_rules=[make_salary_band(0, 2000, 10)],
    )
    amount_cols = ("commission_amount", "fee_amount", "transport_bonus", "total_pay")
    banded = (101, 101, 0, 1206)
    unbanded = (0, None, 0, None)
    for run_count in (1, 2):
        statements = queries.report_payroll(spark, data_dir, warehouse)
        assert (
            collect_sorted_rows(statements, *amount_cols)
            == [unbanded] * run_count + [banded] * run_count
        )


def test_overlapping_bands_fail_payroll_and_are_reported_by_audit(
    spark, extracts, warehouse
):
    data_dir = extracts(
        professionals=[professional(salary=5), professional(salary=100)],
        code_labels=CODES,
        rate_rules=[make_salary_band(0, 100, 10), make_salary_band(100, 200, 10)],
    )
    with pytest.raises(PySparkException, match="salary 100.00 lies in several bands"):
        queries.report_payroll(spark, data_dir, warehouse)
    assert warehouse.read(payroll.STATEMENT_TABLE).count() == 0
    audit_df = queries.audit_salary_bands(spark, data_dir)
    assert collect_rows(audit_df) == [(2, 100, 2, "overlap", None, None)]


def test_band_overlap_is_ignored_for_professionals_excluded_from_payroll(
    spark, extracts, either_plan
):
    data_dir = extracts(
        professionals=[professional(salary=50), professional(salary=100, insurer_id=9)],
        code_labels=CODES,
        rate_rules=[make_salary_band(0, 100, 10), make_salary_band(100, 200, 10)],
    )
    assert collect_column(queries.report_payroll(spark, data_dir), "total_pay") == [55]


def test_payroll_order_sorts_nulls_as_largest_value(spark, extracts):
    pay_rows = [(100, None), (100, 0.5), (None, 0), (200, 0), (100, 0.5)]
    professionals = [
        professional(salary=salary, commission=commission)
        for salary, commission in pay_rows
    ]
    sorted_df = queries.sort_payroll_order(
        spark, extracts(professionals=professionals, code_labels=CODES)
    )
    assert collect_column(sorted_df, "professional_id") == [3, 4, 2, 5, 1]
    assert collect_column(sorted_df, "sort_position") == [1, 2, 3, 4, 5]


def test_tier_and_offer_thresholds_use_rounded_monthly_mean(spark, extracts):
    counts = [5, 6, 29, 30, 53, 54, 65, 66, 77, 78]
    data_dir = extracts(
        companies=[(n, None, None, f"{n:02}", 50, None) for n in counts],
        engagements=[make_engagement(company_id=n) for n in counts for _ in range(n)],
    )
    view = standard_pack.report_company_tiers(spark, data_dir)
    assert collect_column(view, "monthly_engagements") == [0, 1, 2, 3, 4, 5, 5, 6, 6, 7]
    assert collect_column(view, "vat_refund") == [0, 1, 1, 2, 2, 3, 3, 3, 3, 4]
    tiers = ["CLIENTE POCO CONCURRIDO"] * 3 + ["CLIENTE"] * 4 + ["CLIENTE PREMIUM"] * 3
    assert collect_column(view, "tier") == tiers
    discounts = [f"1 ASESORIA {pct}% DE DESCUENTO" for pct in (20, 20, 30, 30, 40, 40)]
    assert collect_column(view, "offer") == ["CAPTAR CLIENTE"] * 3 + discounts + [
        "1 ASESORIA GRATIS"
    ]


def test_company_tiers_merge_duplicates_and_sort_null_names_last(spark, extracts):
    duplicate = {"company_name": "twin", "founded_at": "2025-12-31"}
    data_dir = extracts(
        companies=[{}, duplicate, duplicate],
        engagements=[make_engagement(company_id=n) for n in (1, 2, 3)] * 3,
    )
    view = queries.report_company_tiers(spark, data_dir, date(2026, 1, 1))
    rows = collect_rows(view, "company_name", "age_years", "monthly_engagements")
    assert rows == [("twin", 1, 1), (None, None, 0)]


def test_company_tiers_view_defaults_to_current_date(spark, extracts, warehouse):
    (year,) = spark.sql("SELECT year(current_date())").first()
    data_dir = extracts(
        companies=[{}], engagements=[make_engagement(ended_at=f"{year - 1}-07-01")]
    )
    assert queries.report_company_tiers(spark, data_dir, None, warehouse).count() == 1
    (view_ddl,) = spark.sql(
        f"SHOW CREATE TABLE {warehouse.sql_name('company_tiers')}"
    ).first()
    assert "current_date()" in view_ddl


def test_backfill_overwrites_only_the_target_month(spark, extracts, warehouse):
    def backfill(*end_dates):
        engagements = [
            make_engagement(fee=10, ended_at=end_date) for end_date in end_dates
        ]
        data_dir = extracts(
            professionals=[professional()], engagements=engagements, code_labels=CODES
        )
        return queries.backfill_monthly_fees(
            spark, data_dir, date(2025, 4, 9), warehouse
        )

    initial_files = backfill("2025-03-01", "2025-04-01").inputFiles()
    rebuilt_df = backfill("2025-03-01", "2025-03-02", "2025-04-01", "2025-04-02")
    assert [
        (month.month, fees) for month, _, _, fees, *_ in collect_sorted_rows(rebuilt_df)
    ] == [(3, 10), (4, 20)]
    assert backfill().inputFiles() == [
        path for path in initial_files if "2025-03-01" in path
    ]


def test_merge_late_engagements_is_idempotent(spark, extracts, warehouse):
    recorded_dates = ("2025-03-16", "2026-01-01", "2026-02-01")
    engagements = [make_engagement(fee=7, recorded_at=day) for day in recorded_dates]
    for row_count, action in [
        (1, "unchanged"),
        (2, "updated"),
        (2, "updated"),
        (3, "updated"),
    ]:
        data_dir = extracts(engagements=engagements[:row_count])
        totals = queries.merge_late_engagements(spark, data_dir, warehouse=warehouse)
        assert collect_rows(totals) == [
            (1, date(2025, 3, 1), row_count, 7 * row_count, action)
        ]


def test_trailing_year_fees_include_inactive_months(spark, extracts):
    data_dir = extracts(
        companies=[{}], engagements=[make_engagement(fee=5, ended_at="2025-05-31")]
    )
    months = collect_sorted_rows(
        standard_pack.company_trailing_fees(spark, data_dir),
        "report_month",
        "total_fees",
    )
    assert [fees for _, fees in months] == [5] * 12 + [0, 0]


def test_merge_handles_overlapping_replayed_and_corrected_batches(
    spark, awkward_data, warehouse
):
    engagements = read_table(spark, awkward_data, "engagements")
    table = company_months.open_company_months_table(warehouse)
    misdated_df = engagements.withColumn(
        "ended_at", engagements["recorded_at"] - timedelta(days=9999)
    )
    company_months.merge_engagements(table, misdated_df, "part 0")
    for batch_id in (2, 0, 2, 1):
        batch = engagements.filter(f"engagement_id % 3 = {batch_id}")
        company_months.merge_engagements(table, batch, f"part {batch_id}")
    totals = company_months.compare_totals_to_close(table, date(2026, 1, 1))
    assert_matches_sql(totals, MERGE_LATE_ENGAGEMENTS, awkward_data)


def test_raise_can_lower_total_pay_or_move_salary_outside_all_bands(spark, extracts):
    data_dir = extracts(
        professionals=[
            {"salary": 1000, "commission": 0.1},
            {"salary": 1900},
            {"salary": 5},
        ],
        engagements=[make_engagement(1, fee=5), make_engagement(2)],
        rate_rules=[make_salary_band(0, 1000, 50), make_salary_band(1001, 2000, 10)],
    )
    assert collect_sorted_rows(standard_pack.raise_payroll_impact(spark, data_dir)) == [
        (1, 1000, 1100, 1600, 1320, -280),
        (2, 1900, 2185, 2090, None, None),
    ]


def test_raises_compound_on_rounded_salaries(spark, extracts):
    engagements = [
        make_engagement(fee=1, ended_at="2024-03-31"),
        make_engagement(ended_at="2026-03-01"),
    ]
    data_dir = extracts(professionals=[{"salary": "104.50"}], engagements=engagements)
    assert collect_sorted_rows(queries.compound_salary_raises(spark, data_dir)) == [
        (1, 2023, 0, 104.5, 104.5),
        (1, 2024, 10, 104.5, 115),
        (1, 2025, 0, 115, 115),
        (1, 2026, 15, 115, 132),
    ]


def test_payroll_cost_counts_unpaid_professionals_at_every_rollup_level(
    spark, extracts
):
    professionals = [
        professional(salary=100),
        professional(salary=900),
        professional(insurer_id=None),
    ]
    data_dir = extracts(
        professionals=[*professionals, professional(salary=200, contract_type_id=2)],
        code_labels=[*CODES, ("contract_type", 2, "Honorarios")],
        rate_rules=[make_salary_band(0, 500, 10)],
    )
    assert collect_sorted_rows(queries.payroll_cost_summary(spark, data_dir)) == [
        ("all", None, None, 3, 1, 50_330),
        ("contract", 1, 1, 2, 1, 110),
        ("contract", 1, 2, 1, 0, 50_220),
        ("profession", 1, None, 3, 1, 50_330),
    ]


def test_tier_changes_report_upgrade_then_downgrade_in_inactive_year(spark, extracts):
    data_dir = extracts(
        companies=[{}], engagements=[make_engagement(ended_at="2024-12-31")] * 30
    )
    base_tier = "CLIENTE POCO CONCURRIDO"
    assert collect_sorted_rows(standard_pack.company_tier_changes(spark, data_dir)) == [
        (1, 2023, 0, base_tier, None, None),
        (1, 2024, 3, "CLIENTE", base_tier, "up"),
        (1, 2025, 0, base_tier, "CLIENTE", "down"),
    ]


def test_distinguishes_lapsed_active_since_and_never_active_companies(spark, extracts):
    engagements = [(1, 5, "2025-01-01"), (2, 7, "2024-12-31"), (2, None, "2023-01-01")]
    engagements.append((3, 9, "2026-01-01"))
    data_dir = extracts(
        companies=[{}] * 4,
        engagements=[make_engagement(1, *row) for row in engagements],
    )
    assert collect_sorted_rows(standard_pack.lapsed_companies(spark, data_dir)) == [
        (2, None, datetime(2024, 12, 31), 7, "lapsed"),
        (3, None, None, None, "active_since"),
        (4, None, None, None, "never"),
    ]


def test_reconciliation_assigns_first_matching_reason_to_unreported_fees(
    spark, extracts
):
    data_dir = extracts(
        professionals=[professional(), professional(district_id=9), {}],
        engagements=[
            make_engagement(prof_id, fee=prof_id) for prof_id in (1, 1, 2, 3, 4)
        ]
        + [{}],
        code_labels=CODES,
    )
    march = date(2025, 3, 1)
    assert collect_sorted_rows(queries.reconcile_monthly_fees(spark, data_dir)) == [
        (None, "no_end", 1, None),
        (march, "no_district", 1, 2),
        (march, "no_profession", 1, 3),
        (march, "no_professional", 1, 4),
        (march, "reported", 2, 2),
    ]


def test_year_totals_distinguish_no_engagements_from_null_fees(spark, extracts):
    engagements = [
        make_engagement(1, fee=30),
        make_engagement(1, fee=-5),
        make_engagement(2),
        make_engagement(3, fee=1),
    ]
    data_dir = extracts(
        professionals=[{"salary": n} for n in (100, 100, 0, 100)],
        engagements=engagements,
    )
    assert collect_sorted_rows(
        standard_pack.professional_year_totals(spark, data_dir)
    ) == [
        (1, 2, 2, 25, 0.25),
        (2, 1, 0, None, None),
        (3, 1, 1, 1, None),
        (4, 0, 0, None, None),
    ]


def test_abc_class_uses_cumulative_share_of_larger_accounts(spark, extracts):
    fees_by_company = {1: 5, 2: 80, 3: 15, 4: -3, 99: 1000}
    engagements = [
        make_engagement(1, company_id, fee)
        for company_id, fee in fees_by_company.items()
    ]
    data_dir = extracts(companies=[{}] * 4, engagements=engagements)
    assert collect_sorted_rows(
        standard_pack.company_fee_concentration(spark, data_dir)
    ) == [
        (1, 3, 5, 1.0, "C"),
        (2, 1, 80, 0.8, "A"),
        (3, 2, 15, 0.95, "B"),
    ]


def test_cohort_retention_is_zero_in_inactive_years(spark, extracts):
    engagements = [
        (1, 1, "2023-01-01"),
        (2, 2, "2023-12-31"),
        (1, 4, "2025-01-01"),
        (3, 8, "2024-01-01"),
    ]
    data_dir = extracts(
        companies=[{}] * 3,
        engagements=[make_engagement(1, *row) for row in engagements],
    )
    assert collect_sorted_rows(queries.company_cohort_retention(spark, data_dir)) == [
        (2023, 2023, 2, 3, 1.0),
        (2023, 2024, 0, None, 0.0),
        (2023, 2025, 1, 4, 0.5),
        (2024, 2024, 1, 8, 1.0),
        (2024, 2025, 0, None, 0.0),
    ]


def test_pay_statement_rerun_overwrites_only_the_target_month(
    spark, extracts, warehouse
):
    professionals = [
        professional(tax_id=7, salary=100),
        professional(tax_id=7, salary=100, commission=0.5),
    ]
    data_dir = extracts(
        professionals=professionals,
        code_labels=CODES,
        rate_rules=[make_salary_band(0, 100, 10)],
    )
    for as_of in (date(2026, 6, 15), date(2026, 5, 31), date(2026, 6, 30)):
        statements = queries.list_pay_statements(spark, data_dir, as_of, warehouse)
    assert collect_rows(
        statements, "pay_month", "statement_number", "professional_id", "total_pay"
    ) == [
        (date(2026, month, 1), *row)
        for month in (5, 6)
        for row in [(1, 2, 160), (2, 1, 110)]
    ]


def terms(professional_id, month, recorded_at, salary, **overrides):
    fields = {
        "professional_id": professional_id,
        "pay_month": f"{month}-01",
        "recorded_at": recorded_at,
    }
    codes = {f"{name}_id": 1 for name in payroll.REQUIRED_CODES}
    return codes | fields | {"salary": salary} | overrides


HISTORICAL_BANDS = [
    make_salary_band(0, 5000, 10)
    | {"valid_from": "2020-01-01", "valid_to": "2026-01-01"},
    make_salary_band(0, 5000, 20)
    | {"valid_from": "2026-01-01", "valid_to": "2100-01-01"},
]


def test_back_pay_uses_terms_recorded_after_month_close(spark, extracts):
    history = [
        terms(1, "2025-11", "2025-11-30 23:59:59", 1000),
        terms(1, "2025-11", "2025-12-01", 2000),
        terms(1, "2025-12", "2025-12-05", 1),
        terms(1, "2025-12", "2025-12-05", 1000),
        terms(1, "2025-12", "2026-01-09", 9000),
        terms(1, "2026-01", "2026-02-01", 1000),
        terms(2, "2026-01", "2026-01-02", 1000),
        terms(2, "2026-01", "2026-02-02", 1000, insurer_id=9),
        terms(3, "2026-01", "2026-01-02", 9000),
    ]
    data_dir = extracts(
        pay_terms=history, rate_history=HISTORICAL_BANDS, code_labels=CODES
    )
    assert collect_sorted_rows(queries.payroll_back_pay(spark, data_dir)) == [
        (1, date(2025, 11, 1), 1100, 2200, 1100, 1100),
        (1, date(2025, 12, 1), 1100, None, None, 1100),
        (1, date(2026, 1, 1), 0, 1200, 1200, 2300),
        (2, date(2026, 1, 1), 1200, 0, -1200, -1200),
    ]
    data_dir = extracts(
        pay_terms=history, rate_history=HISTORICAL_BANDS * 2, code_labels=CODES
    )
    with pytest.raises(PySparkException, match="lies in several bands"):
        queries.payroll_back_pay(spark, data_dir).collect()


def test_late_arriving_terms_move_monthly_cost_between_contract_types(
    spark, extracts, either_plan
):
    history = [
        terms(1, "2025-12", "2025-12-01", 1000),
        terms(1, "2025-12", "2026-01-01", 1000, contract_type_id=2),
        terms(2, "2025-12", "2025-12-01", 2000),
        terms(1, "2026-01", "2026-02-01", 1000),
        terms(2, "2026-01", "2026-01-01", 9000),
        terms(3, "2026-01", "2026-01-01", 1000, insurer_id=9),
    ]
    codes = [*CODES, ("contract_type", 2, "Plazo fijo")]
    data_dir = extracts(
        pay_terms=history, rate_history=HISTORICAL_BANDS, code_labels=codes
    )
    assert collect_sorted_rows(queries.payroll_cost_by_month(spark, data_dir)) == [
        (date(2025, 12, 1), 1, 1, 2, 0, 3300, 1, 0, 2200, -1100),
        (date(2025, 12, 1), 1, 2, 0, 0, 0, 1, 0, 61_100, 61_100),
        (date(2026, 1, 1), 1, 1, 1, 1, 0, 2, 1, 1200, 1200),
    ]


def test_monthly_pay_change_is_broken_down_by_cause(spark, extracts):
    history = [
        terms(1, "2025-12", "2025-12-01", 1000, commission=0.1),
        terms(1, "2026-01", "2026-01-01", 2000, commission=0.15, contract_type_id=2),
        terms(2, "2025-12", "2025-12-01", 1000),
        terms(2, "2026-01", "2026-02-01", 1000),
        terms(3, "2026-01", "2026-01-31", 1000),
        terms(4, "2025-12", "2025-12-01", 1000),
        terms(4, "2026-01", "2026-01-01", 9000),
    ]
    codes = [*CODES, ("contract_type", 2, "Plazo fijo")]
    data_dir = extracts(
        pay_terms=history, rate_history=HISTORICAL_BANDS, code_labels=codes
    )
    assert collect_sorted_rows(queries.payroll_month_changes(spark, data_dir)) == [
        (1, "stayed", 1200, 62_700, 61_500, 1200, 200, 60_000, 100),
        (2, "left", 1100, *[None] * 6),
        (3, "joined", None, 1200, *[None] * 5),
        (4, "stayed", 1100, *[None] * 6),
    ]
