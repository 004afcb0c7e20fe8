"""Tests that periodic runs produce the same output however often they are stopped and resumed."""

import csv
from datetime import date
from pathlib import Path

import pytest

from tallyhall import standard_pack
from tallyhall.consulting.expected_sql import REPORT_COMPANY_TIERS
from tallyhall.lending.expected_sql import REPORT_LATE_FINES
from tallyhall.plans import expected_sql
from tallyhall.plans.fee_review import fee_review, run_fee_reviews
from tallyhall.plans.library_close import library_close
from tallyhall.plans.payroll_close import payroll_close
from tallyhall.plans.real_estate import real_estate_reports
from tallyhall.plans.report_files import get_current_export_path
from tallyhall.plans.run import MONTHLY_FORMAT, PlanRun
from tallyhall.plans.served_views import ServingViews
from tallyhall.rentals.queries import report_client_income
from tallyhall.sources.commits import CommitLog
from tallyhall.sources.extracts import read_table
from tallyhall.sources.warehouse import Warehouse
from tallyhall.standard_pack import AS_OF
from tests.support import (
    Crash,
    assert_matches_sql,
    collect_sorted_rows,
    crash_after_each_commit,
    collect_rows,
    collect_scan_metrics,
)


@pytest.mark.parametrize(
    "plan, sql, commits",
    [
        (fee_review, expected_sql.RUN_FEE_REVIEW, 6),
        (library_close, expected_sql.RUN_LIBRARY_CLOSE, 5),
        (payroll_close, expected_sql.RUN_PAYROLL_CLOSE, 4),
    ],
    ids=["fee_review", "library_close", "payroll_close"],
)
def test_run_commits_exactly_once_despite_crash_after_each_commit(
    spark, warehouse, small_data, monkeypatch, plan, sql, commits
):
    monkeypatch.setattr(CommitLog, "add", crash_after_each_commit())
    for _ in range(commits):
        with pytest.raises(Crash):
            plan(Warehouse(spark, warehouse.root), small_data, AS_OF)
        spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    assert_matches_sql(
        plan(Warehouse(spark, warehouse.root), small_data), sql, small_data
    )


def test_payroll_is_appended_once_per_month(warehouse, small_data):
    def run_payroll_and_count_rows(as_of):
        payroll_close(warehouse, small_data, as_of, stop_after="payroll")
        return warehouse.read("payroll").count()

    june_count = run_payroll_and_count_rows(date(2026, 6, 15))
    assert june_count > 0
    assert run_payroll_and_count_rows(date(2026, 6, 16)) == june_count
    assert run_payroll_and_count_rows(date(2026, 7, 1)) == 2 * june_count


def test_as_of_date_is_reused_only_for_incomplete_run(warehouse):
    initial_as_of = date(2020, 1, 31)
    steps = {"first": list, "second": list}
    assert not PlanRun(warehouse, "close", MONTHLY_FORMAT, initial_as_of).perform(
        steps, stop_after="first"
    )
    resumed_run = PlanRun(warehouse, "close", MONTHLY_FORMAT)
    assert resumed_run.as_of == initial_as_of
    assert resumed_run.perform(steps)
    assert PlanRun(warehouse, "close", MONTHLY_FORMAT).as_of > initial_as_of


def test_unknown_stop_after_raises_before_any_step_runs(warehouse):
    with pytest.raises(ValueError, match="the steps are pay"):
        PlanRun(warehouse, "close", MONTHLY_FORMAT).perform(
            {"pay": pytest.fail}, stop_after="pya"
        )


def test_stored_client_report_uses_display_column_names(warehouse, small_data):
    counts_df = real_estate_reports(
        warehouse, small_data, 0, 10**7, min_avg_salary=10**9
    )
    assert dict(collect_rows(counts_df))["branch_salaries"] == 0
    assert warehouse.read("client_income").select("`Dirección Cliente`").count() > 0


def test_successive_fee_reviews_compound_raises_and_include_new_professionals(
    spark, warehouse, extracts
):
    engagements = [
        {"professional_id": professional_id, "fee": 1, "ended_at": f"{year}-03-01"}
        for professional_id in (1, 2)
        for year in (2024, 2025)
    ]
    first_as_of = date(2025, 6, 15)
    second_as_of = date(2026, 6, 15)
    fee_review(
        warehouse,
        extracts(professionals=[{"salary": 1000}], engagements=engagements),
        first_as_of,
    )
    data_dir = extracts(
        professionals=[{"salary": 1000}, {"salary": 500}], engagements=engagements
    )
    raises_df = fee_review(warehouse, data_dir, second_as_of)
    assert collect_sorted_rows(raises_df, "salary_before", "salary_after") == [
        (500, 550),
        (1100, 1210),
    ]
    assert collect_sorted_rows(
        run_fee_reviews(warehouse, data_dir, [second_as_of, first_as_of])
    ) == [
        (2025, 1, 1, 1000, 1100, 1210, None),
        (2026, 1, 1, 1100, 1210, 1210, None),
        (2026, 2, 1, 500, 550, 550, None),
    ]
    snapshot_df = standard_pack.report_fee_snapshot(
        spark, data_dir, warehouse=warehouse
    )
    assert collect_sorted_rows(snapshot_df, "salary") == [(550,), (1210,)]


def test_serving_views_reflect_new_batches_and_prune_partitions_by_year(
    spark, warehouse, awkward_data
):
    views = ServingViews(warehouse, awkward_data, AS_OF)
    source_dfs = {name: read_table(spark, awkward_data, name) for name in views.copies}
    assert warehouse.read("late_fines").count() == 0
    for batch_id in (1, 0, 1):
        batch_filter = f"pmod(hash(recorded_at), 2) = {batch_id}"
        views.add(
            f"part {batch_id}",
            **{name: df.filter(batch_filter) for name, df in source_dfs.items()},
        )
    for view, sql, source, partition_suffix in [
        ("late_fines", REPORT_LATE_FINES, "loans", "=2024"),
        ("company_tiers", REPORT_COMPANY_TIERS, "engagements", "=2025"),
    ]:
        copy_df = views.copies[source].read()
        assert collect_sorted_rows(copy_df) == collect_sorted_rows(source_dfs[source])
        assert_matches_sql(warehouse.read(view), sql, awkward_data)
        partition_file_count = sum(
            partition_suffix in path for path in copy_df.inputFiles()
        )
        assert (
            0
            < collect_scan_metrics(warehouse.read(view), f"served_{source}").files
            == partition_file_count
        )


def test_csv_export_preserves_values_and_row_order(
    spark, awkward_data, tmp_path, large_data_plans
):
    def read_csv_rows(report):
        report_dir = Path(get_current_export_path(spark, str(tmp_path)), report)
        for path in sorted(report_dir.glob("*.csv")):
            with path.open(newline="", encoding="utf-8") as csv_file:
                yield from list(
                    csv.reader(csv_file, delimiter=";", quoting=csv.QUOTE_NOTNULL)
                )[1:]

    def collect_as_strings(df):
        return [
            [None if value is None else str(value) for value in row]
            for row in collect_rows(df)
        ]

    standard_pack.export_report_files(
        spark, awkward_data, folder=str(tmp_path), max_income=10**7
    )
    summary_df = standard_pack.export_report_files(
        spark, awkward_data, folder=str(tmp_path)
    )
    assert_matches_sql(summary_df, expected_sql.EXPORT_REPORT_FILES, awkward_data)
    stock_df = standard_pack.report_stock_control(spark, awkward_data).orderBy(
        "control_id"
    )
    assert list(read_csv_rows("report_stock_control")) == collect_as_strings(stock_df)
    clients_df = report_client_income(spark, awkward_data)
    assert list(read_csv_rows("report_client_income")) == collect_as_strings(clients_df)
    payroll_df = standard_pack.list_pay_statements(spark, awkward_data).select(
        "full_name", "total_pay"
    )
    assert [
        [row[1], row[-1]] for row in read_csv_rows("report_payroll")
    ] == collect_as_strings(payroll_df)
    fines_df = standard_pack.report_late_fines(spark, awkward_data).select("loan_id")
    assert [
        row[:1] for row in read_csv_rows("report_late_fines")
    ] == collect_as_strings(fines_df)
