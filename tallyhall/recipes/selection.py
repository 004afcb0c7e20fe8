"""Recipes for selecting columns, filtering rows and deriving conditional labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhall.consulting.sectors import BANKING_SECTOR_ID, RETAIL_SECTOR_ID
from tallyhall.functions.arithmetic import (
    Number,
    decimal_lit,
    safe_divide,
    round_to_pesos,
)
from tallyhall.functions.dates import timestamp_lit, year_before
from tallyhall.functions.periods import filter_by_period
from tallyhall.functions.text import given_name_first
from tallyhall.lending.loans import is_returned_late
from tallyhall.rentals.clients import CLIENT_HEADINGS, income_band
from tallyhall.rentals.staff import branch_name, category_name
from tallyhall.sources.extracts import read_table


def client_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias columns to display headers, which may contain spaces and accents."""
    return read_table(spark, data_dir, "rental_clients").select(
        given_name_first().alias(CLIENT_HEADINGS["full_name"]),
        col("address").alias(CLIENT_HEADINGS["address"]),
    )


def properties_with_yearly_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two derived columns, the second computed from the first."""
    return (
        read_table(spark, data_dir, "rental_properties")
        .withColumn("yearly_rent", round_to_pesos(col("rent") * 12))
        .withColumn("yearly_rent_per_m2", safe_divide("yearly_rent", "area"))
    )


def late_returns_since(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Filter by comparing with a literal and another column. A null operand drops the row."""
    loans = read_table(spark, data_dir, "loans")
    late_returns = loans.filter(
        (col("returned_at") >= timestamp_lit(since)) & is_returned_late()
    )
    return late_returns.select("loan_id", "due_at", "returned_at")


def properties_in_rent_range(
    spark: SparkSession,
    data_dir: str,
    min_rent: Number = 300_000,
    max_rent: Number = 700_000,
) -> DataFrame:
    """Filter properties to rents between ``min_rent`` and ``max_rent``, inclusive."""
    properties = read_table(spark, data_dir, "rental_properties")
    return properties.filter(
        col("rent").between(decimal_lit(min_rent), decimal_lit(max_rent))
    )


def professionals_on_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to professionals with a non-null commission, including zero."""
    professionals = read_table(spark, data_dir, "professionals")
    with_commission = professionals.filter(col("commission").isNotNull())
    return with_commission.select("professional_id", "salary", "commission")


def banks_and_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter companies by a list of sector IDs."""
    companies = read_table(spark, data_dir, "companies")
    filtered = companies.filter(
        col("sector_id").isin(BANKING_SECTOR_ID, RETAIL_SECTOR_ID)
    )
    return filtered.select("company_id", "company_name", "sector_id")


def engagements_of_month_last_year(
    spark: SparkSession, data_dir: str, as_of: date | None = None, month: int = 12
) -> DataFrame:
    """Filter to a month of the year before ``as_of``. An optimized copy allows data skipping."""
    engagements = read_table(spark, data_dir, "engagements")
    return filter_by_period(engagements, "ended_at", year_before(as_of), month)


def client_income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign income bands by threshold. Nulls and values between bands default to the last band."""
    clients = read_table(spark, data_dir, "rental_clients")
    return clients.select("tax_id", "income", income_band().alias("income_band"))


def staff_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map codes to names, with a default for null and unknown codes."""
    return read_table(spark, data_dir, "employees").select(
        "employee_id", category_name().alias("category"), branch_name().alias("branch")
    )


def loan_row_states(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Derive each loan row's state with nested conditions: whether returned, then whether late."""
    unreturned_state = when(col("due_at") < timestamp_lit(as_of), "overdue").otherwise(
        "out"
    )
    returned_state = when(is_returned_late(), "returned late").otherwise("returned")
    state = when(col("returned_at").isNull(), unreturned_state).otherwise(
        returned_state
    )
    loans = read_table(spark, data_dir, "loans")
    return loans.select("loan_id", "recorded_at", state.alias("state"))
