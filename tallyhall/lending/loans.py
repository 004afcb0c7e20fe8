"""Derive the current state and history of each loan from versioned extract records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc

from tallyhall.functions.dates import days_between, in_year, timestamp_lit
from tallyhall.operators.intervals import with_merged_interval_start
from tallyhall.operators.merging import max_row_per_group
from tallyhall.operators.ordered import WindowFrame, OrderedRows
from tallyhall.sources.partitioning import KeyRangePartitioning
from tallyhall.sources.schemas import SCHEMAS
from tallyhall.sources.table import Table
from tallyhall.sources.warehouse import Warehouse

LOAN_COLUMNS = SCHEMAS["loans"].names

# Keep the latest record per loan. The other columns break ties, preferring returned over open.
VERSION_ORDER = [
    "recorded_at",
    "returned_at",
    "due_at",
    "started_at",
    "book_id",
    "student_id",
    "employee_id",
]


def is_returned_late() -> Column:
    """Return whether a loan was returned after it was due, or null if it is still open."""
    return col("returned_at") > col("due_at")


def current_loans(loans: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per loan, taking all columns from that record."""
    return max_row_per_group(loans, ["loan_id"], VERSION_ORDER).select(*LOAN_COLUMNS)


def build_state_history(loans: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each loan, with ``superseded_at`` null for the current state.

    For a point-in-time view, select the states recorded by that time and not yet superseded.
    """
    versions = max_row_per_group(loans, ["loan_id", "recorded_at"], VERSION_ORDER[1:])
    return (
        OrderedRows.sort(versions, "loan_id", desc("recorded_at"))
        .with_running(
            ["loan_id"], WindowFrame.BEFORE, superseded_at=(F.min, "recorded_at")
        )
        .result()
        .select(*LOAN_COLUMNS, "superseded_at")
    )


def open_current_loans_table(
    warehouse: Warehouse, name: str = "current_loans"
) -> Table:
    """Return the current loans table, creating an empty one if it does not exist."""
    return warehouse.table(name, partition_by=KeyRangePartitioning("loan_id")).ensure(
        SCHEMAS["loans"]
    )


def upsert_extract(table: Table, extract: DataFrame) -> None:
    """Upsert an extract into the current loans table. Idempotent and order-independent."""
    table.merge(extract, _merge_latest_versions)


def upsert_archive(table: Table, loans: DataFrame) -> None:
    """Upsert an archive of extracts, committing one year of records at a time."""
    years = loans.select(F.year("recorded_at")).distinct().collect()
    for (year,) in sorted(years):
        upsert_extract(table, loans.filter(in_year("recorded_at", year)))


def compute_holding_periods(
    loans: DataFrame, as_of: date | None = None, min_loans: int = 2
) -> DataFrame:
    """Merge renewals and overlapping loans into continuous holding periods per student and book.

    Open loans are treated as ending at ``as_of``.
    """
    group_keys = ["student_id", "book_id"]
    intervals = (
        current_loans(loans)
        .select(
            *group_keys,
            "started_at",
            coalesce("returned_at", timestamp_lit(as_of)).alias("ended_at")
        )
        .dropna()
        .filter(col("ended_at") >= col("started_at"))
    )
    return (
        with_merged_interval_start(
            intervals, group_keys, "started_at", "ended_at", "spell_start"
        )
        .groupBy(*group_keys, "spell_start")
        .agg(F.max("ended_at").alias("spell_end"), count("*").alias("loan_count"))
        .filter(col("loan_count") >= min_loans)
        .withColumn("days_held", days_between("spell_start", "spell_end"))
    )


def _merge_latest_versions(stored: DataFrame, extract: DataFrame) -> DataFrame:
    """Keep the latest version of each loan in the extract, leaving other stored loans unchanged."""
    incoming_ids = extract.select("loan_id").distinct()
    candidate_versions = stored.join(incoming_ids, "loan_id", "left_semi").unionByName(
        extract
    )
    return stored.join(incoming_ids, "loan_id", "left_anti").unionByName(
        current_loans(candidate_versions)
    )
