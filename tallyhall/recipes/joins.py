"""Recipes for joins, lookups and set operations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyhall.consulting.payroll import get_salary_bands
from tallyhall.consulting.sectors import (
    BANKING_SECTOR_ID,
    RETAIL_SECTOR_ID,
    with_sector,
)
from tallyhall.functions.arithmetic import decimal_lit
from tallyhall.functions.dates import year_before
from tallyhall.functions.periods import filter_by_period
from tallyhall.lending.fines import get_fine_discounts
from tallyhall.lending.loans import is_returned_late
from tallyhall.operators.lookups import KeySkew, lookup, with_child_count, with_labels
from tallyhall.sources.extracts import read_tables


def engagements_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join engagements to companies. ``lookup`` keeps a skewed key from overloading one task."""
    engagements, companies = read_tables(spark, data_dir, "engagements", "companies")
    company_names = companies.select("company_id", "company_name")
    return lookup(engagements, company_names, "company_id").select(
        "engagement_id", "company_name", "fee"
    )


def engagement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join four tables to list each fee with the payer's sector and the earner's profession."""
    engagements, companies, professionals, code_labels = read_tables(
        spark, data_dir, "engagements", "companies", "professionals", "code_labels"
    )
    labeled_professionals = with_labels(professionals, code_labels, "profession")
    skew = KeySkew(engagements, "company_id", "professional_id")
    ledger = lookup(
        with_sector(engagements, companies, skew=skew),
        labeled_professionals.select("professional_id", "profession"),
        "professional_id",
        skew_from=skew,
    )
    return ledger.select("engagement_id", "sector_id", "profession", "fee")


def student_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join discounts, defaulting to 0. A program with two duplicates its students' rows."""
    students, rate_rules = read_tables(spark, data_dir, "students", "rate_rules")
    joined = lookup(students, get_fine_discounts(rate_rules), "program_id", "left")
    return joined.select(
        "student_id", coalesce("pct", decimal_lit(0)).alias("discount_pct")
    )


def students_ever_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with a late return, using a semi join against deduplicated keys."""
    students, loans = read_tables(spark, data_dir, "students", "loans")
    late_student_ids = loans.filter(is_returned_late()).select("student_id").distinct()
    return students.join(late_student_ids, "student_id", "left_semi")


def fee_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the fee percentage by salary range, returning null if no band matches."""
    professionals, rate_rules = read_tables(
        spark, data_dir, "professionals", "rate_rules"
    )
    salaries = professionals.select("professional_id", "salary")
    return get_salary_bands(rate_rules).with_rate(salaries, "salary", "fee_pct")


def late_returns_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late returns per student, returning 0 for students with none."""
    students, loans = read_tables(spark, data_dir, "students", "loans")
    late_returns = loans.filter(is_returned_late())
    return with_child_count(
        students.select("student_id"), late_returns, "student_id", "late_returns"
    )


def company_fees_last_year(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Sum last year's fees per company, returning null for companies with none."""
    companies, engagements = read_tables(spark, data_dir, "companies", "engagements")
    last_year_engagements = filter_by_period(
        engagements, "ended_at", year_before(as_of)
    )
    fees = last_year_engagements.groupBy("company_id").agg(
        F.sum("fee").alias("total_fees")
    )
    return companies.select("company_id").join(fees, "company_id", "left")


def ids_in_banking_and_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect two sets of professional IDs. Unlike a join, this treats nulls as equal."""
    engagements, companies = read_tables(spark, data_dir, "engagements", "companies")
    banking_ids, retail_ids = (
        with_sector(engagements, companies, only=(sector_id,))
        .select("professional_id")
        .distinct()
        for sector_id in (BANKING_SECTOR_ID, RETAIL_SECTOR_ID)
    )
    return banking_ids.intersect(retail_ids)
