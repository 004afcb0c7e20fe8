"""Inventory reports that compare copies owned with copies on loan."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    stack,
    struct,
    when,
)

from tallyhall.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    decimal_lit,
    rounded_quotient,
)
from tallyhall.functions.dates import as_of_date, timestamp_lit, year_before
from tallyhall.functions.formats import format_percent
from tallyhall.functions.periods import filter_by_period
from tallyhall.lending.loans import current_loans
from tallyhall.operators.lookups import with_child_count
from tallyhall.operators.ordered import OrderedRows, number_rows
from tallyhall.sources.table import Table
from tallyhall.sources.warehouse import Warehouse

# The stock report covers books lent by these clerks, LOOKBACK_YEARS before the reporting date.
AUDITED_CLERK_IDS = (150, 180, 190)
LOOKBACK_YEARS = 2

# The stock report reads its inputs only through these aliases, so they can be repointed.
ALIASES = {
    "stock_books": "books",
    "stock_copies": "book_copies",
    "stock_loans": "loans",
}

REGISTER_SCHEMA = "control_id bigint, report_year int, book_id bigint"


def with_total_copies(books: DataFrame, copies: DataFrame) -> DataFrame:
    """Add ``total_copies`` to a DataFrame that has one row per ``book_id``."""
    return with_child_count(books, copies, "book_id", "total_copies")


def stock_control(
    books: DataFrame,
    copies: DataFrame,
    loans: DataFrame,
    as_of: date | None = None,
    clerk_ids: Sequence[int] = AUDITED_CLERK_IDS,
) -> DataFrame:
    """Compare copies with one year's loans for each book the clerks lent, numbered by ``book_id``.

    ``on_loan`` counts all of that year's loan rows, regardless of clerk or return status, so
    ``available`` can be negative; use ``compute_stock_snapshot`` for the actual stock. By the
    library's convention, ``critical_stock`` is ``S`` when more than two copies are available.
    """
    loans_in_year = filter_by_period(
        loans, "started_at", year_before(as_of, LOOKBACK_YEARS)
    )
    inventory = with_total_copies(
        _get_audited_books(books, loans_in_year, clerk_ids), copies
    )
    available = col("total_copies") - col("on_loan")
    loan_pct = rounded_quotient(col("on_loan") * 10_000, "total_copies") * decimal_lit(
        0.01
    )
    return number_rows(inventory, ["book_id"], "control_id").select(
        "control_id",
        "book_id",
        "title",
        "total_copies",
        "on_loan",
        available.alias("available"),
        format_percent(loan_pct).alias("loan_pct"),
        when(available > 2, "S").otherwise("N").alias("critical_stock"),
    )


def set_up_stock_control(warehouse: Warehouse) -> None:
    """Create aliases for the attached books, copies and loans tables."""
    for alias, table_name in ALIASES.items():
        warehouse.create_alias(alias, table_name)


def write_stock_control(
    warehouse: Warehouse,
    as_of: date | None = None,
    name: str = "stock_control",
    label: str | None = None,
) -> DataFrame:
    """Write the stock report to a new table and read it back. Fails if the table exists."""
    report = stock_control(
        warehouse.read("stock_books"),
        warehouse.read("stock_copies"),
        warehouse.read("stock_loans"),
        as_of,
    )
    table = warehouse.table(name)
    table.create(report, label)
    return table.read()


def open_control_register_table(warehouse: Warehouse) -> Table:
    """Return the table of assigned control IDs, creating an empty one if it does not exist."""
    return warehouse.table("control_register").ensure(REGISTER_SCHEMA)


def assign_control_ids(
    register: Table,
    books: DataFrame,
    loans: DataFrame,
    year: int,
    start: int = 1,
    step: int = 1,
    clerk_ids: Sequence[int] = AUDITED_CLERK_IDS,
) -> None:
    """Assign the next control IDs to a year's audited books, unless the year is already registered.

    The next ID is derived from the register itself, so it cannot drift from the stored rows.
    """
    if step == 0:
        raise ValueError("A sequence cannot have a step of 0")
    audited_books = _get_audited_books(
        books, filter_by_period(loans, "started_at", year), clerk_ids
    )

    def build_new_entries(existing_entries: DataFrame) -> DataFrame:
        (last_id,) = existing_entries.agg(
            (F.max if step > 0 else F.min)("control_id")
        ).first()
        next_id = start if last_id is None else last_id + step
        entries = audited_books.select("book_id", lit(year).alias("report_year"))
        return number_rows(entries, ["book_id"], "control_id", next_id, step)

    register.extend(build_new_entries, label=f"year {year}")


def compute_stock_snapshot(
    books: DataFrame, copies: DataFrame, loans: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute each book's stock at ``as_of``, counting only the loans open at that time."""
    snapshot_at = timestamp_lit(as_of)
    due_at = col("due_at")
    is_unreturned = col("returned_at").isNull() | (col("returned_at") > snapshot_at)
    open_loan_stats = (
        current_loans(loans)
        .filter((col("started_at") <= snapshot_at) & is_unreturned)
        .groupBy("book_id")
        .agg(
            count("*").alias("on_loan"),
            count_if(due_at < snapshot_at).alias("overdue"),
            F.min(when(due_at >= snapshot_at, due_at)).alias("next_due_at"),
        )
    )
    return (
        with_total_copies(books, copies)
        .join(open_loan_stats, "book_id", "left")
        .fillna({"on_loan": 0, "overdue": 0})
        .withColumn("available", col("total_copies") - col("on_loan"))
        .select(
            "book_id", "total_copies", "on_loan", "overdue", "available", "next_due_at"
        )
    )


def compute_peak_demand(
    books: DataFrame, copies: DataFrame, loans: DataFrame
) -> DataFrame:
    """Compute each book's peak concurrent loans, when the peak first occurred, and the shortfall.

    Checkouts and returns are netted per timestamp first, so a copy that is returned and lent
    again at the same instant counts once.
    """
    started_at = col("started_at")
    returned_at = col("returned_at")
    has_positive_duration = started_at.isNotNull() & (
        returned_at.isNull() | (returned_at > started_at)
    )
    events = stack(lit(2), started_at, lit(1), returned_at, lit(-1)).alias(
        "at", "change"
    )
    net_changes = (
        current_loans(loans)
        .filter(has_positive_duration)
        .select("book_id", events)
        .dropna()
        .groupBy("book_id", "at")
        .agg(F.sum("change").alias("change"))
    )
    timeline = OrderedRows.sort(net_changes, "book_id", "at")
    running_totals = timeline.with_running(["book_id"], out=(F.sum, "change")).result()
    highest_then_earliest = struct((-col("out")).alias("lowness"), "at", "out")
    peaks = (
        running_totals.groupBy("book_id")
        .agg(F.min(highest_then_earliest).alias("peak"))
        .select(
            "book_id",
            col("peak.out").alias("peak_loans"),
            col("peak.at").alias("peak_at"),
        )
        .join(books, "book_id", "left_semi")
    )
    shortfall = greatest(col("peak_loans") - col("total_copies"), lit(0))
    return with_total_copies(peaks, copies).withColumn("shortfall", shortfall)


def find_idle_stock(
    books: DataFrame,
    copies: DataFrame,
    loans: DataFrame,
    as_of: date | None = None,
    idle_months: int = 12,
) -> DataFrame:
    """Find stocked books with no loan activity in the last ``idle_months``, and their total value.

    A loan that started earlier but was still open during that period counts as activity. Loans
    that started after ``as_of`` are ignored.
    """
    idle_since = add_months(as_of_date(as_of), -idle_months).cast("timestamp_ntz")
    returned_at = col("returned_at")
    is_active_in_period = returned_at.isNull() | (
        greatest("started_at", returned_at) >= idle_since
    )
    loan_activity = (
        current_loans(loans)
        .filter(col("started_at") <= timestamp_lit(as_of))
        .groupBy("book_id")
        .agg(
            F.max("started_at").alias("last_lent_at"),
            bool_or(is_active_in_period).alias("was_out"),
        )
    )
    shelf_value = (col("price") * col("total_copies")).cast(MONEY_TOTAL_TYPE)
    return (
        with_total_copies(books, copies)
        .join(loan_activity, "book_id", "left")
        .filter((col("total_copies") > 0) & ~col("was_out").eqNullSafe(True))
        .select(
            "book_id",
            "title",
            "total_copies",
            "last_lent_at",
            shelf_value.alias("shelf_value"),
        )
    )


def _get_audited_books(
    books: DataFrame, loans: DataFrame, clerk_ids: Sequence[int]
) -> DataFrame:
    """Return books lent at least once by the given clerks, with loan counts across all clerks."""
    loan_counts = loans.groupBy("book_id").agg(
        count("*").alias("on_loan"),
        bool_or(col("employee_id").isin(*clerk_ids)).alias("audited"),
    )
    return books.join(loan_counts.filter("audited"), "book_id").select(
        "book_id", "title", "on_loan"
    )
