"""Forecast monthly loans per program, for stock and desk staffing planning.

Monthly counts for a single program are noisy, but all programs share the same academic
seasonality. The forecast is therefore the library-wide seasonal baseline, multiplied by the annual
trend and the program's share of loans. The baseline and share give more weight to recent years.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    month,
    months_between,
    try_divide,
)

from tallyhall.functions.dates import truncate_to_month
from tallyhall.lending.habits import with_program
from tallyhall.sources.scratch import materialize

# Exponential decay factor: the weight of each year relative to the following year.
YEARLY_DECAY = 0.7

# Annual growth is clamped to this range; more extreme values are assumed to reflect missing data.
GROWTH_LIMITS = (0.8, 1.25)


def compute_monthly_demand(loans: DataFrame, students: DataFrame) -> DataFrame:
    """Count distinct loans by program and start month."""
    return (
        with_program(loans.dropna(subset=["started_at"]), students)
        .groupBy("program_id", truncate_to_month("started_at").alias("month"))
        .agg(count_distinct("loan_id").alias("loans"))
    )


def forecast_demand(
    loans: DataFrame, students: DataFrame, first_month: date, months: int = 5
) -> DataFrame:
    """Return forecast and actual demand from ``first_month`` on, fitting on earlier months only."""
    origin = lit(first_month.replace(day=1))
    years_ahead = months_between("month", origin) / 12
    demand = materialize(compute_monthly_demand(loans, students))
    history = demand.filter(col("month") < origin)
    monthly_totals = history.groupBy("month").agg(F.sum("loans").alias("loans"))

    trend = F.pow(_estimate_yearly_growth(monthly_totals, origin), years_ahead)
    weight = F.pow(YEARLY_DECAY, -years_ahead)
    seasonal_baselines = monthly_totals.groupBy(month("month").alias("season")).agg(
        try_divide(F.sum(weight * col("loans")), F.sum(weight * trend)).alias(
            "usual_loans"
        )
    )
    weighted_loans = F.sum(weight * col("loans"))
    program_totals = history.groupBy("program_id").agg(
        weighted_loans.alias("weighted_loans")
    )
    share = try_divide("weighted_loans", history.agg(weighted_loans).scalar())
    # Fall back to the overall monthly mean for calendar months with no history.
    baseline = coalesce("usual_loans", monthly_totals.agg(avg("loans")).scalar())

    horizon = array(*(add_months(origin, step) for step in range(months)))
    return (
        program_totals.withColumn("month", explode(horizon))
        .join(seasonal_baselines, month("month") == col("season"), "left")
        .join(demand, ["program_id", "month"], "left")
        .select(
            "program_id",
            col("month").alias("forecast_month"),
            coalesce("loans", lit(0)).alias("actual_loans"),
            coalesce(baseline * trend * share, lit(0.0)).alias("forecast_loans"),
        )
    )


def _estimate_yearly_growth(monthly_totals: DataFrame, origin: Column) -> float:
    """Estimate the year-over-year growth factor over the last 24 months.

    A month is included only if both it and the same month of the prior year have loans.
    """
    prior_year = monthly_totals.select(add_months("month", 12), "loans").toDF(
        "month", "earlier_loans"
    )
    recent = monthly_totals.filter(col("month") >= add_months(origin, -24)).join(
        prior_year, "month"
    )
    (growth,) = recent.agg(F.sum("loans") / F.sum("earlier_loans")).first()
    min_growth, max_growth = GROWTH_LIMITS
    return min(max(growth or 1.0, min_growth), max_growth)
