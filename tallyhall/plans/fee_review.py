"""The consulting firm's annual fee review: reports, salary raises and audit snapshots."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhall.consulting.fees import monthly_fees
from tallyhall.consulting.payroll import with_pay
from tallyhall.consulting.raises import (
    WORKING_TABLE,
    insert_new_professionals,
    apply_raise,
    build_fee_snapshot,
)
from tallyhall.consulting.sectors import dual_sector
from tallyhall.plans.run import YEARLY_FORMAT, PlanRun
from tallyhall.sources.extracts import read_tables
from tallyhall.sources.table import Table
from tallyhall.sources.warehouse import Warehouse


def fee_review(
    warehouse: Warehouse,
    data_dir: str,
    as_of: date | None = None,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Run or resume the review for the year of ``as_of``, applying raises at most once per year.

    Raises are cumulative: each review starts from the salaries persisted by earlier ones. Returns
    the before and after salary of each professional who got a raise, or None if the run is paused.
    """
    review = _AnnualReview(warehouse, data_dir, as_of)
    steps = {
        "working_copy": review.update_staff,
        "dual_sector": review.store_sector_report,
        "monthly_fees": review.store_monthly_report,
        **review.raise_steps(),
    }
    return review.salaries() if review.run.perform(steps, stop_after) else None


def run_fee_reviews(
    warehouse: Warehouse, data_dir: str, review_dates: Sequence[date]
) -> DataFrame:
    """Apply each review's raises in order, and return them with the current salary and pay.

    A year already processed, here or by ``fee_review``, is reported without reapplying its raises.
    """
    raises_by_year = {}
    for as_of in review_dates:
        review = _AnnualReview(warehouse, data_dir, as_of)
        review.run.perform(
            {"working_copy": review.update_staff, **review.raise_steps()}
        )
        raises_by_year[as_of.year] = review.salaries().select(
            lit(as_of.year).alias("review_year"), "*"
        )
    staff_df = warehouse.table(WORKING_TABLE).read()
    payroll_df = with_pay(
        staff_df, *read_tables(warehouse.spark, data_dir, "code_labels", "rate_rules")
    )
    current_salary_df = staff_df.select(
        "professional_id", col("salary").alias("current_salary")
    )
    current_pay_df = payroll_df.select(
        "professional_id", col("total_pay").alias("current_pay")
    )
    history_df = reduce(DataFrame.union, raises_by_year.values()).drop("tax_id")
    return (
        history_df.join(current_salary_df, "professional_id")
        .join(current_pay_df, "professional_id", "left")
        .select(*history_df.columns, "current_salary", "current_pay")
    )


class _AnnualReview:
    """Pipeline steps for a single year's fee review."""

    def __init__(self, warehouse: Warehouse, data_dir: str, as_of: date | None):
        self.run = PlanRun(warehouse, "fee-review", YEARLY_FORMAT, as_of)
        self._warehouse = warehouse
        self._data_dir = data_dir
        self._staff = warehouse.table(WORKING_TABLE)
        self._before, self._after = self._table("snapshot_before"), self._table(
            "snapshot_after"
        )

    def update_staff(self) -> None:
        insert_new_professionals(
            self._staff, *self._read("professionals"), self.run.label
        )

    def store_sector_report(self) -> None:
        report_df = dual_sector(
            self._staff.read(), *self._read("companies", "engagements")
        )
        self._table("dual_sector").create(report_df, self.run.label)

    def store_monthly_report(self) -> None:
        input_dfs = self._read("engagements", "code_labels")
        report_df = monthly_fees(self._staff.read(), *input_dfs, self.run.as_of)
        self._table("monthly_fees").create(report_df, self.run.label)

    def raise_steps(self) -> dict[str, Callable[[], None]]:
        (engagements_df,) = self._read("engagements")
        as_of, label = self.run.as_of, self.run.label

        def write_snapshot(table: Table) -> None:
            table.create(
                build_fee_snapshot(self._staff.read(), engagements_df, as_of), label
            )

        return {
            "snapshot_before": lambda: write_snapshot(self._before),
            "raise": lambda: apply_raise(
                self._staff, engagements_df, as_of, label=f"{label} raise"
            ),
            "snapshot_after": lambda: write_snapshot(self._after),
        }

    def salaries(self) -> DataFrame:
        before_df = self._before.read().select(
            "professional_id",
            "tax_id",
            "total_fees",
            col("salary").alias("salary_before"),
        )
        after_df = self._after.read().select(
            "professional_id", col("salary").alias("salary_after")
        )
        return before_df.join(after_df, "professional_id")

    def _table(self, name: str) -> Table:
        return self._warehouse.table(f"{name}_{self.run.as_of.year}")

    def _read(self, *table_names: str) -> list[DataFrame]:
        return read_tables(self._warehouse.spark, self._data_dir, *table_names)
