"""The consulting firm's month-end close pipeline."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhall.consulting import copies
from tallyhall.consulting.payroll import append_pay_statements, set_up_payroll
from tallyhall.consulting.tiers import publish_company_tiers
from tallyhall.plans.run import MONTHLY_FORMAT, PlanRun, count_output_rows
from tallyhall.sources.warehouse import Warehouse

INPUT_TABLES = (
    "professionals",
    "companies",
    "engagements",
    "code_labels",
    "rate_rules",
)
OUTPUT_TABLES = (
    "payroll",
    "company_tiers",
    copies.BY_YEAR_TABLE,
    copies.BY_COMPANY_TABLE,
)


def payroll_close(
    warehouse: Warehouse,
    data_dir: str,
    as_of: date | None = None,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Run or resume the close for the month of ``as_of``. Reruns do not duplicate pay statements.

    The tier view reads the year-partitioned copy, so it reflects the engagements as of the close.
    Returns the row count of each output, or None if the run is paused.
    """
    run = PlanRun(warehouse, "payroll-close", MONTHLY_FORMAT, as_of)
    warehouse.attach(data_dir, *INPUT_TABLES)
    engagements_df = warehouse.read("engagements")
    steps = {
        "aliases": lambda: set_up_payroll(warehouse),
        "payroll": lambda: append_pay_statements(warehouse, run.label),
        "by_year": lambda: copies.write_partitioned_by_year(
            warehouse, engagements_df, run.label
        ),
        "by_company": lambda: copies.write_bucketed_by_company(
            warehouse, engagements_df, label=run.label
        ),
        "company_tiers": lambda: publish_company_tiers(
            warehouse, run.as_of, engagements=copies.BY_YEAR_TABLE
        ),
    }
    if not run.perform(steps, stop_after):
        return None
    return count_output_rows({name: warehouse.read(name) for name in OUTPUT_TABLES})
