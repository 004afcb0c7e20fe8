"""Tests that the CLI passes options to jobs and outputs their results."""

import pytest

from tallyhall.cli import build_parser, main
from tallyhall.rentals.queries import report_client_income
from tests.support import collect_sorted_rows


def test_query_accepts_parameters_and_writes_output(spark, small_data, tmp_path):
    output_path = str(tmp_path / "clients")
    options = [
        "--data-dir",
        small_data,
        "--min-income",
        "450000.50",
        "--output",
        output_path,
    ]
    main(["query", "report_client_income", *options], spark)
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        report_client_income(spark, small_data, 450000.5)
    )


def test_query_exports_csv(spark, extracts, tmp_path):
    options = ["--data-dir", extracts(books=[(1, "a;b", 1234.5)]), "--format", "csv"]
    main(
        ["query", "book_catalogue", *options, "--output", str(tmp_path / "books")],
        spark,
    )
    (csv_file,) = (tmp_path / "books").glob("*.csv")
    assert csv_file.read_text() == 'book_id;title;price\n1;"a;b";1.234,50\n'


def test_run_pauses_and_resumes(spark, small_data, tmp_path, capsys):
    command = [
        "run",
        "payroll_close",
        "--data-dir",
        small_data,
        "--warehouse",
        str(tmp_path),
    ]
    main([*command, "--as-of", "2026-06-15", "--stop-after", "payroll"], spark)
    assert capsys.readouterr().out == "Paused after payroll.\n"
    main([*command, "--database", "closing"], spark)
    assert "engagements_by_company" in capsys.readouterr().out
    assert spark.table("closing.company_tiers").count() > 0


def test_stream_processes_available_data(spark, small_data, tmp_path, capsys):
    main(
        [
            "stream",
            "issued_fines",
            "--data-dir",
            small_data,
            "--warehouse",
            str(tmp_path),
        ],
        spark,
    )
    assert "final_fine" in capsys.readouterr().out


def test_reporting_date_defaults_to_today():
    options = build_parser().parse_args(
        ["query", "report_late_fines", "--data-dir", "x"]
    )
    assert options.as_of is None


def test_list_option_accepts_multiple_values():
    command = [
        "query",
        "overdue_aging_by_program",
        "--data-dir",
        "x",
        "--age-limits",
        "7",
        "60",
    ]
    assert build_parser().parse_args(command).age_limits == [7, 60]


def test_serve_extracts_is_idempotent_per_batch(spark, extracts, tmp_path):
    options = [
        "--data-dir",
        extracts(loans=[{}, {}]),
        "--warehouse",
        str(tmp_path / "served"),
    ]
    for _ in range(2):
        main(
            [
                "run",
                "serve_extracts",
                *options,
                "--batch",
                "noon",
                "--database",
                "served",
            ],
            spark,
        )
    assert spark.table("served.served_loans").count() == 2


def test_rejects_non_numeric_amount(capsys):
    with pytest.raises(SystemExit):
        main(
            ["query", "report_client_income", "--data-dir", "x", "--min-income", "much"]
        )
    assert "'much' is not a number" in capsys.readouterr().err
