"""The library's year-end close pipeline."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhall.lending import copies
from tallyhall.lending.fine_views import publish_late_fines
from tallyhall.lending.stock import set_up_stock_control, write_stock_control
from tallyhall.plans.run import YEARLY_FORMAT, PlanRun, count_output_rows
from tallyhall.sources.warehouse import Warehouse

INPUT_TABLES = (
    "books",
    "book_copies",
    "loans",
    "students",
    "code_labels",
    "rate_rules",
)


def library_close(
    warehouse: Warehouse,
    data_dir: str,
    as_of: date | None = None,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Run or resume the close for the year of ``as_of``. Committed outputs are not rewritten.

    The fines view reads the copy sorted by due date, so it reflects the loans as of the close.
    Returns the row count of each output, or None if the run is paused.
    """
    run = PlanRun(warehouse, "library-close", YEARLY_FORMAT, as_of)
    warehouse.attach(data_dir, *INPUT_TABLES)
    loans_df = warehouse.read("loans")
    students_df = warehouse.read("students")
    stock_table = warehouse.table(f"stock_control_{run.as_of.year}")

    def write_stock_report() -> None:
        if not stock_table.has_applied(run.label):
            write_stock_control(warehouse, run.as_of, stock_table.name, run.label)

    steps = {
        "aliases": lambda: set_up_stock_control(warehouse),
        "stock_control": write_stock_report,
        "by_due_date": lambda: copies.write_sorted_by_due_date(
            warehouse, loans_df, run.label
        ),
        "by_join_keys": lambda: copies.write_bucketed_by_join_keys(
            warehouse, loans_df, students_df, run.label
        ),
        "late_fines": lambda: publish_late_fines(
            warehouse, run.as_of, loans=copies.BY_DUE_DATE_TABLE
        ),
    }
    if not run.perform(steps, stop_after):
        return None
    output_names = ("late_fines", copies.BY_DUE_DATE_TABLE, *copies.BUCKETED_TABLES)
    outputs = {"stock_control": stock_table.read()} | {
        name: warehouse.read(name) for name in output_names
    }
    return count_output_rows(outputs)
