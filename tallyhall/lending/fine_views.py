"""Non-materialized catalog views of late returns and fines, which reflect their source tables."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhall.functions.arithmetic import Number
from tallyhall.functions.dates import in_year, truncate_to_month, year_before
from tallyhall.functions.formats import format_date, format_money, format_percent
from tallyhall.functions.periods import in_period
from tallyhall.functions.text import join_text
from tallyhall.lending.fines import DAILY_RATE, LOOKBACK_YEARS, fine_columns
from tallyhall.lending.loans import is_returned_late
from tallyhall.sources.sql_text import build_select_sql
from tallyhall.sources.warehouse import Warehouse


def publish_late_fines(
    warehouse: Warehouse,
    as_of: date | None = None,
    view_name: str = "late_fines",
    loans: str = "loans",
    daily_rate: Number = DAILY_RATE,
) -> DataFrame:
    """Publish a view of formatted fines for loans due two years ago, latest return first.

    The view reads the attached ``students``, ``books``, ``code_labels`` and ``rate_rules`` tables
    and the table named by ``loans``, which may be a layout-optimized copy. Without ``as_of``, the
    report year rolls over automatically. A view cannot detect hot keys in advance, so it relies
    on Spark's adaptive skew join to split them.
    """
    spark = warehouse.spark
    sql_name = warehouse.sql_name
    is_due_in_year = in_period(
        warehouse.read(loans), "due_at", year_before(as_of, LOOKBACK_YEARS)
    )
    late_loans_sql = build_select_sql(
        spark,
        f"SELECT * FROM {sql_name(loans)}",
        ["loan_id", "student_id", "book_id", "due_at", "returned_at"],
        where=is_due_in_year & is_returned_late(),
    )
    joined_sql = f"""
        WITH programs AS (
            SELECT code AS program_id, label AS program, pct
            FROM {sql_name("code_labels")}
            LEFT JOIN {sql_name("rate_rules")} ON program_id = code AND kind = 'fine_discount'
            WHERE list_name = 'program'
        )
        SELECT loan_id, first_name, surname1, program, pct, book_id, price, due_at, returned_at
        FROM ({late_loans_sql})
        JOIN {sql_name("books")} USING (book_id)
        JOIN {sql_name("students")} USING (student_id)
        JOIN programs USING (program_id)
        ORDER BY returned_at DESC, loan_id
    """
    # Compute and format fines after the sort, which distributes rows evenly across partitions.
    fines_sql = build_select_sql(spark, joined_sql, ["*", *fine_columns(daily_rate)])
    output_columns = [
        "loan_id",
        join_text("first_name", "surname1", separator=" ").alias("student_name"),
        "program",
        "book_id",
        format_money("price").alias("price"),
        format_date("due_at").alias("due_date"),
        format_date("returned_at").alias("return_date"),
        "days_late",
        format_money("fine").alias("fine"),
        format_percent("discount_pct").alias("discount_pct"),
        format_money("final_fine").alias("final_fine"),
    ]
    warehouse.drop_view(view_name)
    return warehouse.create_view(
        view_name, build_select_sql(spark, fines_sql, output_columns)
    )


def publish_late_counts(
    warehouse: Warehouse, view_name: str, loans: str, due_year: int
) -> DataFrame:
    """Publish a view of late return counts by due month for ``due_year``."""
    late_loans_sql = build_select_sql(
        warehouse.spark,
        f"SELECT * FROM {warehouse.sql_name(loans)}",
        [truncate_to_month("due_at").alias("due_month")],
        where=is_returned_late() & in_year("due_at", due_year),
    )
    counts_sql = f"SELECT due_month, count(*) AS late_count FROM ({late_loans_sql}) GROUP BY due_month"
    return warehouse.create_view(view_name, counts_sql)
