"""Annual salary raises, based on each professional's fees in one qualifying month."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
)

from tallyhall.consulting.payroll import compute_earnings, get_salary_bands
from tallyhall.functions.arithmetic import (
    MONEY_TYPE,
    Number,
    decimal_lit,
    percent_of,
    round_to_pesos,
)
from tallyhall.functions.dates import in_years, year_before
from tallyhall.functions.periods import filter_by_period
from tallyhall.operators.merging import update_where
from tallyhall.sources.table import Table

# Raises are applied to a stored copy of the professionals table, never to the source extract.
WORKING_TABLE = "working_professionals"


@dataclass(frozen=True)
class RaisePolicy:
    """Eligibility rule and percentages for the annual raise.

    Professionals with an engagement ending in ``month`` qualify. Fees at or above ``fee_target``
    earn the higher percentage.
    """

    month: int = 3
    fee_target: Number = 1_000_000
    lower_pct: int = 10
    higher_pct: int = 15

    def pct(self, fees: Column) -> Column:
        """Return the raise percentage for a month's total fees. A null total gets ``higher_pct``."""
        return when(fees < decimal_lit(self.fee_target), self.lower_pct).otherwise(
            self.higher_pct
        )


DEFAULT_POLICY = RaisePolicy()


def build_fee_snapshot(
    professionals: DataFrame,
    engagements: DataFrame,
    as_of: date | None = None,
    policy: RaisePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the qualifying fees and current salary of each professional eligible for a raise."""
    return professionals.join(
        _sum_qualifying_fees(engagements, as_of, policy), "professional_id"
    ).select(
        round_to_pesos("fees").alias("total_fees"),
        "professional_id",
        "tax_id",
        "salary",
    )


def compute_raised_salaries(
    professionals: DataFrame,
    engagements: DataFrame,
    as_of: date | None = None,
    policy: RaisePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return all professionals, with raises applied based on last year's qualifying fees."""
    qualifying_fees = _sum_qualifying_fees(engagements, as_of, policy)
    new_salary = _increase_salary(col("salary"), policy.pct(col("fees")))
    return update_where(
        professionals, qualifying_fees, "professional_id", {"salary": new_salary}
    )


def insert_new_professionals(
    working_table: Table, professionals: DataFrame, label: str | None = None
) -> None:
    """Create the working table, or insert the professionals it is missing. Existing salaries are kept."""
    if working_table.exists():
        working_table.extend(
            lambda existing_df: professionals.join(
                existing_df, "professional_id", "left_anti"
            ),
            label,
        )
    else:
        working_table.create(professionals, label)


def apply_raise(
    working_table: Table,
    engagements: DataFrame,
    as_of: date | None = None,
    policy: RaisePolicy = DEFAULT_POLICY,
    label: str | None = None,
) -> None:
    """Commit the raise to the working table. Without a label, a second call applies it again."""
    working_table.rewrite(
        lambda existing_df: compute_raised_salaries(
            existing_df, engagements, as_of, policy
        ),
        label=label,
    )


def compute_raise_impact(
    professionals: DataFrame,
    engagements: DataFrame,
    rate_rules: DataFrame,
    as_of: date | None = None,
    policy: RaisePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare pay before and after the raise, excluding the bonus. A band change can reduce pay."""
    bands = get_salary_bands(rate_rules)
    eligible_df = professionals.join(
        _sum_qualifying_fees(engagements, as_of, policy), "professional_id"
    ).select(
        "professional_id",
        "commission",
        col("salary").alias("salary_before"),
        _increase_salary(col("salary"), policy.pct(col("fees"))).alias("salary_after"),
    )
    with_rate_before = bands.with_rate(eligible_df, "salary_before", "pct_before")
    return (
        bands.with_rate(with_rate_before, "salary_after", "pct_after")
        .select(
            "professional_id",
            "salary_before",
            "salary_after",
            round_to_pesos(compute_earnings("salary_before", "pct_before")).alias(
                "pay_before"
            ),
            round_to_pesos(compute_earnings("salary_after", "pct_after")).alias(
                "pay_after"
            ),
        )
        .withColumn("pay_change", col("pay_after") - col("pay_before"))
    )


def compute_salary_history(
    professionals: DataFrame,
    engagements: DataFrame,
    first_year: int,
    last_year: int,
    policy: RaisePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compound the annual raise, applying each year's percentage to the previous rounded salary.

    Yearly rounding rules out a cumulative product, so ``F.aggregate`` folds over an array of years
    within each professional's row.
    """
    if last_year < first_year:
        raise ValueError("last_year lies before first_year")
    in_year_range = in_years("ended_at", first_year, last_year)
    raise_pcts = (
        engagements.filter(in_year_range & (F.month("ended_at") == policy.month))
        .groupBy("professional_id", F.year("ended_at").alias("year"))
        .agg(policy.pct(F.sum("fee")).alias("pct"))
        .groupBy("professional_id")
        .agg(map_from_entries(collect_list(struct("year", "pct"))).alias("pct_by_year"))
    )

    def get_raise_pct(year: Column) -> Column:
        return coalesce(try_element_at("pct_by_year", year), lit(0))

    def append_next_salary(salaries: Column, year: Column) -> Column:
        last_salary = element_at(salaries, -1)
        pct = get_raise_pct(year)
        return array_append(
            salaries,
            when(pct == 0, last_salary).otherwise(_increase_salary(last_salary, pct)),
        )

    years = sequence(lit(first_year), lit(last_year))
    return (
        professionals.join(raise_pcts, "professional_id", "left")
        .withColumn(
            "salaries",
            aggregate(years, array(col("salary").cast(MONEY_TYPE)), append_next_salary),
        )
        .select("*", posexplode(years).alias("step", "raise_year"))
        .select(
            "professional_id",
            "raise_year",
            get_raise_pct(col("raise_year")).alias("raise_pct"),
            get("salaries", "step").alias("salary_before"),
            get("salaries", col("step") + 1).alias("salary_after"),
        )
    )


def _sum_qualifying_fees(
    engagements: DataFrame, as_of: date | None, policy: RaisePolicy
) -> DataFrame:
    qualifying_engagements = filter_by_period(
        engagements, "ended_at", year_before(as_of), policy.month
    )
    return qualifying_engagements.groupBy("professional_id").agg(
        F.sum("fee").alias("fees")
    )


def _increase_salary(salary: Column, pct: Column) -> Column:
    return F.round(percent_of(salary, 100 + pct)).cast(MONEY_TYPE)
