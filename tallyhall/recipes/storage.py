"""Recipes for reading, writing, updating and aliasing tables in a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from tallyhall.functions.arithmetic import percent_of
from tallyhall.functions.dates import year_before
from tallyhall.functions.periods import filter_by_period
from tallyhall.lending.fine_views import publish_late_counts
from tallyhall.operators.merging import update_where
from tallyhall.operators.ordered import ascending, number_rows
from tallyhall.sources import layouts
from tallyhall.sources.extracts import read_table, read_tables
from tallyhall.sources.warehouse import Warehouse


def book_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the books extract without copying it and read it by table name."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach(data_dir, "books")
    return warehouse.read("books")


def stored_clerk_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from a query result: loan row counts per clerk and year."""
    workload = (
        read_table(spark, data_dir, "loans")
        .groupBy("employee_id", year("started_at").alias("start_year"))
        .agg(count("*").alias("loan_rows"))
    )
    table = Warehouse.scratch(spark).table("clerk_workload")
    table.create(workload)
    return table.read()


def taxpayer_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append professionals and companies, whose schemas differ, to one table by column list."""
    professionals, companies = read_tables(
        spark, data_dir, "professionals", "companies"
    )
    table = Warehouse.scratch(spark).table("taxpayers")
    table.ensure("tax_id bigint, name string, declared_vat decimal(18,2)")
    table.append(professionals.select("surname1", "tax_id"), columns=["name", "tax_id"])
    table.append(
        companies.select("declared_vat", "company_tax_id", "company_name"),
        columns=["declared_vat", "tax_id", "name"],
    )
    return table.read()


def written_down_books(
    spark: SparkSession, data_dir: str, as_of: date | None = None, kept_pct: int = 90
) -> DataFrame:
    """Update matched rows: reduce books lent last year to ``kept_pct`` percent of their price."""
    books, loans = read_tables(spark, data_dir, "books", "loans")
    loaned_book_ids = (
        filter_by_period(loans, "started_at", year_before(as_of))
        .select("book_id")
        .distinct()
    )
    new_price = F.round(percent_of("price", lit(kept_pct)))
    table = Warehouse.scratch(spark).table("valued_books")
    table.create(books)
    table.rewrite(
        lambda df: update_where(df, loaned_book_ids, "book_id", {"price": new_price})
    )
    return table.read()


def late_returns_per_month(
    spark: SparkSession, data_dir: str, due_year: int = 2025
) -> DataFrame:
    """Create a view of one year's late returns by month, without materializing any rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach(data_dir, "loans")
    return publish_late_counts(warehouse, "late_counts", "loans", due_year)


def archived_late_returns(
    spark: SparkSession, data_dir: str, due_year: int = 2023
) -> DataFrame:
    """Materialize a closed year's late returns view as a table, then drop the view."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach(data_dir, "loans")
    archive = warehouse.table(f"late_counts_{due_year}")
    archive.create(publish_late_counts(warehouse, "late_counts", "loans", due_year))
    warehouse.drop_view("late_counts")
    return archive.read()


def copies_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count copies per book through an alias, decoupling the SQL from the real table name."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach(data_dir, "book_copies")
    warehouse.create_alias("shelf", "book_copies")
    alias_name = warehouse.sql_name("shelf")
    return spark.sql(
        f"SELECT book_id, count(*) AS total_copies FROM {alias_name} GROUP BY book_id"
    )


def library_card_numbers(
    spark: SparkSession, data_dir: str, start: int = 1_000, step: int = 10
) -> DataFrame:
    """Assign each student a sequential card number, ordered by program and student ID."""
    students = read_table(spark, data_dir, "students").select(
        "student_id", "program_id"
    )
    sort_keys = [ascending("program_id"), "student_id"]
    return number_rows(students, sort_keys, "card_number", start, step)


def loans_started_last_year(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Partition loans by start year and read last year's rows with partition pruning."""
    loans = read_table(spark, data_dir, "loans")
    warehouse = Warehouse.scratch(spark)
    partitioned_loans = layouts.store_by_year(warehouse, "loans", loans, "started_at")
    return filter_by_period(partitioned_loans, "started_at", year_before(as_of))


def engagements_ended_between(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 3, 10),
    end_date: date = date(2025, 5, 20),
) -> DataFrame:
    """Write engagements sorted by time and read an inclusive date range with file skipping."""
    warehouse = Warehouse.scratch(spark)
    engagements = read_table(spark, data_dir, "engagements")
    sorted_engagements = layouts.write_sorted_by_time(
        warehouse, "engagements", engagements, ["ended_at", "recorded_at"]
    )
    return layouts.read_date_range(sorted_engagements, "ended_at", start_date, end_date)


def shelf_value_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each book's copies, bucketing by the join key to count them without a shuffle."""
    warehouse = Warehouse.scratch(spark)
    books, copies = read_tables(spark, data_dir, "books", "book_copies")
    layouts.write_bucketed_by_key(warehouse, "copies", copies, "book_id")
    bucketed_copies = layouts.open_bucketed_copy(warehouse, "copies")
    counts = bucketed_copies.per_key(lambda df: df.groupBy("book_id").count())
    shelf_value = (col("price") * col("count")).alias("shelf_value")
    return counts.join(books, "book_id").select("book_id", shelf_value)
