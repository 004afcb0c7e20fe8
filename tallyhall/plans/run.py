"""Shared support for periodic plans: reporting date, per-period commit label and pause/resume."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyhall.functions.dates import get_session_date
from tallyhall.sources.commits import CommitLog
from tallyhall.sources.warehouse import Warehouse

YEARLY_FORMAT = "%Y"
MONTHLY_FORMAT = "%Y-%m"


class PlanRun:
    """A resumable run of a plan for one reporting period.

    Each step commits its output with ``label``, an idempotency key made of the plan name and
    period. Progress is committed together with the data, so resuming simply reruns all steps.

    If ``as_of`` is omitted, an unfinished run reuses its original date and a new run uses the
    current date. A restart after midnight therefore cannot roll over into the next period.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        plan_name: str,
        period_format: str,
        as_of: date | None = None,
    ):
        self._log = CommitLog(warehouse.spark, warehouse.path("plan-runs", plan_name))
        self.as_of = (
            as_of or self._unfinished_date() or get_session_date(warehouse.spark)
        )
        self.label = f"{plan_name} {self.as_of.strftime(period_format)}"

    def perform(
        self, steps: Mapping[str, Callable[[], object]], stop_after: str | None = None
    ) -> bool:
        """Run the steps in order. Return True if finished, or False if paused by ``stop_after``."""
        if stop_after is not None and stop_after not in steps:
            raise ValueError(
                f"There is no step {stop_after!r}; the steps are {', '.join(steps)}"
            )
        self._record(finished=False)
        for name, step in steps.items():
            step()
            if name == stop_after:
                return False
        self._record(finished=True)
        return True

    def _unfinished_date(self) -> date | None:
        _, entry = self._log.latest()
        return (
            None
            if entry is None or entry["finished"]
            else date.fromisoformat(entry["as_of"])
        )

    def _record(self, finished: bool) -> None:
        version, _ = self._log.latest()
        self._log.add(
            {"as_of": self.as_of.isoformat(), "finished": finished}, after=version
        )


def count_output_rows(
    outputs: Mapping[str, DataFrame], name_column: str = "output_name"
) -> DataFrame:
    """Return the ``row_count`` of each named output, for use as control totals."""
    count_dfs = (
        df.agg(lit(name).alias(name_column), count("*").alias("row_count"))
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, count_dfs)
