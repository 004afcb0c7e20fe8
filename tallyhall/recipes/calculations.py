"""Recipes for date arithmetic, monetary calculations and null handling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    lit,
    month,
    year,
)

from tallyhall.functions.arithmetic import (
    Number,
    decimal_lit,
    percent_of,
    safe_divide,
    rounded_quotient,
)
from tallyhall.functions.dates import as_of_date, calendar_years_between, days_between
from tallyhall.sources.extracts import read_table


def engagement_ages(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute the days from each engagement's end to ``as_of``, which defaults to today."""
    age = datediff(as_of_date(as_of), "ended_at").alias("age_days")
    return read_table(spark, data_dir, "engagements").select("engagement_id", age)


def lending_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loan rows by the year and month extracted from the start timestamp."""
    date_parts = year("started_at").alias("start_year"), month("started_at").alias(
        "start_month"
    )
    return (
        read_table(spark, data_dir, "loans")
        .groupBy(*date_parts)
        .agg(count("*").alias("loan_rows"))
    )


def follow_up_dates(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Add whole months to each end date, clamping to the last day of the target month."""
    follow_up = add_months("ended_at", months).alias("follow_up_on")
    return read_table(spark, data_dir, "engagements").select("engagement_id", follow_up)


def loan_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract two timestamps to get each loan's duration in fractional days."""
    duration = days_between("started_at", "returned_at").alias("days_kept")
    return read_table(spark, data_dir, "loans").select("loan_id", duration)


def company_ages(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Subtract calendar years to get the age each company reaches in the reporting year."""
    age = calendar_years_between("founded_at", as_of_date(as_of)).alias("age_years")
    return read_table(spark, data_dir, "companies").select("company_id", age)


def pay_after_withholding(
    spark: SparkSession, data_dir: str, withholding_pct: Number = 12.25
) -> DataFrame:
    """Compute net pay with decimal arithmetic to preserve sub-cent precision."""
    gross = col("salary") + col("salary") * coalesce("commission", decimal_lit(0))
    net = gross - percent_of(gross, decimal_lit(withholding_pct))
    professionals = read_table(spark, data_dir, "professionals")
    return professionals.select(
        "professional_id", net.cast("decimal(38,10)").alias("net_pay")
    )


def daily_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round daily rent to whole pesos and to cents, rounding half away from zero."""
    rounded_to_cents = rounded_quotient(col("rent") * 100, lit(30)) * decimal_lit(0.01)
    return read_table(spark, data_dir, "rental_properties").select(
        "property_id",
        rounded_quotient("rent", lit(30)).alias("daily_pesos"),
        rounded_to_cents.cast("decimal(18,2)").alias("daily_rent"),
    )


def commission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null commissions with a decimal zero so the column remains a decimal."""
    commission = coalesce("commission", decimal_lit(0)).alias("commission")
    return read_table(spark, data_dir, "professionals").select(
        "professional_id", commission
    )


def area_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area per million pesos of rent, returning null on division by zero."""
    area = safe_divide(col("area") * 1_000_000, "rent").alias("area_per_million")
    return read_table(spark, data_dir, "rental_properties").select("property_id", area)
