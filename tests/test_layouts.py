"""Tests that partitioned, sorted and bucketed copies preserve rows and reduce scans and shuffles."""

import itertools
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, spark_partition_id

from tallyhall.consulting import copies as engagement_copies
from tallyhall.consulting.expected_sql import REPORT_COMPANY_TIERS
from tallyhall.consulting.fees import monthly_fees
from tallyhall.consulting.raises import build_fee_snapshot, compute_raised_salaries
from tallyhall.consulting.tiers import publish_company_tiers
from tallyhall.functions.periods import filter_by_period
from tallyhall.lending import copies as loan_copies
from tallyhall.lending.expected_sql import REPORT_LATE_FINES
from tallyhall.lending.fine_views import publish_late_fines
from tallyhall.lending.stock import stock_control
from tallyhall.plans.library_close import library_close
from tallyhall.plans.payroll_close import payroll_close
from tallyhall.sources import layouts
from tallyhall.sources.extracts import read_table, read_tables
from tallyhall.standard_pack import AS_OF
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    get_physical_plan,
    collect_scan_metrics,
)

LAYOUT_WRITERS = {
    "year": lambda wh, df, **kwargs: layouts.store_by_year(
        wh, "copy", df, "due_at", **kwargs
    ),
    "time": lambda wh, df, **kwargs: layouts.write_sorted_by_time(
        wh, "copy", df, ["due_at"], **kwargs
    ),
    "key": lambda wh, df, **kwargs: layouts.write_bucketed_by_key(
        wh, "copy", df, "book_id", **kwargs
    ),
}
parametrize_layouts = pytest.mark.parametrize(
    "store", LAYOUT_WRITERS.values(), ids=LAYOUT_WRITERS
)


@pytest.fixture
def loans(spark, awkward_data):
    return read_table(spark, awkward_data, "loans")


@parametrize_layouts
def test_rerun_overwrites_copy_and_failed_write_preserves_it(warehouse, loans, store):
    store(warehouse, loans.filter("book_id = 3"))
    store(warehouse, loans)
    with pytest.raises(PySparkException, match="lost"):
        store(
            warehouse, loans.withColumn("loan_id", raise_error("lost").cast("bigint"))
        )
    assert collect_sorted_rows(
        warehouse.read("copy"), *loans.columns
    ) == collect_sorted_rows(loans)


@parametrize_layouts
def test_committed_copy_is_reregistered_in_catalog_without_rewrite(
    spark, warehouse, loans, store
):
    written_files = set(store(warehouse, loans, label="close").inputFiles())
    spark.sql(f"DROP TABLE {warehouse.sql_name('copy')}")
    assert set(store(warehouse, loans, label="close").inputFiles()) == written_files


def test_files_are_sorted_and_overlap_only_at_range_boundaries(
    warehouse, loans, large_data_plans
):
    sorted_df = loan_copies.write_sorted_by_due_date(warehouse, loans)
    ranges = []
    for uri in sorted_df.inputFiles():
        arrow_table = pq.ParquetFile(unquote(urlparse(uri).path)).read(
            ["due_at", "returned_at"]
        )
        timestamps = [
            tuple(row.values()) for row in arrow_table.drop_null().to_pylist()
        ]
        assert timestamps == sorted(timestamps)
        ranges += [(timestamps[0][0], timestamps[-1][0])] if timestamps else []
    assert len(ranges) > 8
    assert all(prev[1] <= curr[0] for prev, curr in itertools.pairwise(sorted(ranges)))


def test_date_range_prunes_partitions_and_pushes_down_to_row_groups(warehouse, loans):
    sorted_df = LAYOUT_WRITERS["time"](warehouse, loans)
    start, end = date(2023, 12, 31), date(2024, 2, 29)
    due_df = layouts.read_date_range(sorted_df, "due_at", start, end)
    partitions = ("=2023-12", "=2024-01", "=2024-02")
    expected_file_count = sum(
        partition in path for partition in partitions for path in sorted_df.inputFiles()
    )
    assert collect_scan_metrics(due_df, "copy").files == expected_file_count
    assert collect_sorted_rows(due_df) == collect_sorted_rows(
        loans.filter(col("due_at").cast("date").between(start, end))
    )
    assert "LessThanOrEqual(due_at_day,2024-02-29)" in get_physical_plan(due_df)


def test_bucketed_copies_group_and_join_without_a_shuffle(
    spark, warehouse, awkward_data, loans, large_data_plans
):
    bucketed_loans = LAYOUT_WRITERS["key"](warehouse, loans)
    books = read_table(spark, awkward_data, "books")
    bucketed_books = layouts.write_bucketed_by_key(
        warehouse, "titles", books, "book_id"
    )
    assert "Exchange" not in get_physical_plan(
        bucketed_loans.join(bucketed_books, "book_id").groupBy("book_id").count()
    )


def test_hot_key_is_spread_across_tasks_and_other_keys_avoid_shuffle(
    spark, warehouse, large_data_plans
):
    skewed_df = spark.range(80_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 100 < 30 THEN 5 WHEN id % 100 > 30 THEN id END AS key",
        "id AS payload",
    )
    lookup_df = layouts.write_bucketed_by_key(
        warehouse, "names", spark.range(500).toDF("key"), "key", 16
    )
    assert (
        layouts.write_bucketed_by_key(
            warehouse, "copy", skewed_df, "key", buckets=16
        ).count()
        == 80_000
    )
    bucketed = layouts.open_bucketed_copy(warehouse, "copy")

    assert "Exchange" not in get_physical_plan(
        bucketed.ordinary.join(lookup_df, "key").groupBy("key").count()
    )
    assert collect_scan_metrics(bucketed.ordinary, "copy").rows == 55_200
    rows_per_task = bucketed.hot.groupBy(spark_partition_id()).count()
    assert max(collect_sorted_rows(rows_per_task, "count")) < (24_800 / 3,)
    key_counts = bucketed.per_key(lambda df: df.groupBy("key").count())
    assert collect_sorted_rows(key_counts) == collect_sorted_rows(
        skewed_df.groupBy("key").count()
    )
    for how in ("inner", "left"):
        assert collect_sorted_rows(
            bucketed.join(lookup_df, how)
        ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "close, view, sql, copy, year",
    [
        (
            payroll_close,
            "company_tiers",
            REPORT_COMPANY_TIERS,
            engagement_copies.BY_YEAR_TABLE,
            "=2025",
        ),
        (
            library_close,
            "late_fines",
            REPORT_LATE_FINES,
            loan_copies.BY_DUE_DATE_TABLE,
            "=2024",
        ),
    ],
    ids=["tiers", "fines"],
)
def test_period_close_view_prunes_partitions_to_one_year(
    warehouse, awkward_data, close, view, sql, copy, year
):
    close(warehouse, awkward_data, AS_OF)
    files = warehouse.read(copy).inputFiles()
    assert (
        0
        < collect_scan_metrics(warehouse.read(view), copy).files
        == sum(year in path for path in files)
    )
    assert_matches_sql(warehouse.read(view), sql, awkward_data)


@pytest.mark.parametrize("layout", ["year", "time"])
def test_period_reports_skip_partitions_of_other_years(
    spark, warehouse, awkward_data, loans, layout
):
    def write_and_corrupt_other_years(df, time_col, year):
        if layout == "year":
            copy_df = layouts.store_by_year(warehouse, f"by_{time_col}", df, time_col)
        else:
            copy_df = layouts.write_sorted_by_time(
                warehouse, f"by_{time_col}", df, [time_col]
            )
        # Deliberately corrupt the other years' files so that reading one fails the test.
        for uri in copy_df.inputFiles():
            if f"={year}" not in uri:
                Path(unquote(urlparse(uri).path)).write_text("not Parquet")
        return copy_df

    table_names = (
        "professionals",
        "engagements",
        "code_labels",
        "books",
        "book_copies",
    )
    professionals, engagements, codes, books, book_copies = read_tables(
        spark, awkward_data, *table_names
    )
    partitioned_dfs = write_and_corrupt_other_years(
        engagements, "ended_at", 2025
    ), write_and_corrupt_other_years(loans, "started_at", 2024)
    for report in (
        lambda engagements, _: monthly_fees(professionals, engagements, codes, AS_OF),
        lambda engagements, _: build_fee_snapshot(professionals, engagements, AS_OF),
        lambda engagements, _: compute_raised_salaries(
            professionals, engagements, AS_OF
        ),
        lambda engagements, _: filter_by_period(
            engagements, "ended_at", 2025, 12
        ).select("engagement_id"),
        lambda _, loans: stock_control(books, book_copies, loans, AS_OF),
    ):
        assert (
            collect_sorted_rows(report(*partitioned_dfs))
            == collect_sorted_rows(report(engagements, loans))
            != []
        )


def test_filters_are_pushed_down_through_views(warehouse, small_data):
    tables = (
        "loans",
        "students",
        "books",
        "companies",
        "engagements",
        "code_labels",
        "rate_rules",
    )
    warehouse.attach(small_data, *tables)
    loan_df = publish_late_fines(warehouse, AS_OF).filter("loan_id = 77")
    assert "EqualTo(loan_id,77)" in get_physical_plan(loan_df)
    company_df = publish_company_tiers(warehouse, AS_OF).filter("company_tax_id = 77")
    assert "EqualTo(company_tax_id,77)" in get_physical_plan(company_df)
