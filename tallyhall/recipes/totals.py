"""Recipes for grouping and aggregation. Spark's partial aggregation makes key skew harmless."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, year

from tallyhall.consulting.tiers import monthly_engagements, offer
from tallyhall.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    Number,
    decimal_lit,
    rounded_mean,
    unrounded_mean,
)
from tallyhall.functions.dates import truncate_to_month
from tallyhall.rentals.properties import mean_rent_per_m2
from tallyhall.sources.extracts import read_table


def staffing_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcount and salaries by multiple keys. Null keys form their own groups."""
    return (
        read_table(spark, data_dir, "professionals")
        .groupBy("profession_id", "insurer_id", "contract_type_id")
        .agg(count("*").alias("headcount"), F.sum("salary").alias("salaries"))
    )


def returns_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all loan rows per book, and those with a non-null ``returned_at``."""
    by_book = read_table(spark, data_dir, "loans").groupBy("book_id")
    return by_book.agg(
        count("*").alias("loan_rows"), count("returned_at").alias("returned_rows")
    )


def fees_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fees per month as exact decimals. A group with only nulls sums to null."""
    engagements = read_table(spark, data_dir, "engagements")
    by_month = engagements.groupBy(truncate_to_month("ended_at").alias("end_month"))
    return by_month.agg(F.sum("fee").alias("total_fees"))


def mean_fee_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average non-null fees per company, both unrounded and rounded once to whole pesos."""
    by_company = read_table(spark, data_dir, "engagements").groupBy("company_id")
    return by_company.agg(
        unrounded_mean("fee").alias("mean_fee"), rounded_mean("fee").alias("mean_pesos")
    )


def borrowing_period_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's earliest and latest loan start time."""
    by_student = read_table(spark, data_dir, "loans").groupBy("student_id")
    return by_student.agg(
        F.min("started_at").alias("first_at"), F.max("started_at").alias("latest_at")
    )


def charges_and_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditionally aggregate charges and refunds in one pass, returning 0 when there are none."""
    fee = col("fee")
    agg_exprs = []
    for fee_type, condition in {"charge": fee > 0, "refund": fee < 0}.items():
        total = F.sum(when(condition, fee).otherwise(0)).cast(MONEY_TOTAL_TYPE)
        agg_exprs += [
            count_if(condition).alias(f"{fee_type}_count"),
            total.alias(f"{fee_type}_total"),
        ]
    return (
        read_table(spark, data_dir, "engagements").groupBy("company_id").agg(*agg_exprs)
    )


def rent_per_m2_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average per-row rent/area ratios by type, so properties have equal weight whatever their size."""
    by_type = read_table(spark, data_dir, "rental_properties").groupBy("type_code")
    return by_type.agg(mean_rent_per_m2().cast("double").alias("rent_per_m2"))


def high_fee_professionals(
    spark: SparkSession, data_dir: str, min_avg_fee: Number = 900_000
) -> DataFrame:
    """Filter professionals by mean fee, comparing sums to avoid rounding error from division."""
    return (
        read_table(spark, data_dir, "engagements")
        .groupBy("professional_id")
        .agg(count("fee").alias("fee_count"), F.sum("fee").alias("total_fees"))
        .filter(col("total_fees") >= decimal_lit(min_avg_fee) * col("fee_count"))
    )


def offers_per_company_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate once per company and year, then derive the monthly average and the offer."""
    return (
        read_table(spark, data_dir, "engagements")
        .groupBy("company_id", year("ended_at").alias("end_year"))
        .agg(count("professional_id").alias("staffed"))
        .withColumn("monthly_engagements", monthly_engagements("staffed"))
        .withColumn("offer", offer("monthly_engagements"))
    )


def working_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate engagements to distinct (professional, company) pairs."""
    engagements = read_table(spark, data_dir, "engagements")
    return engagements.select("professional_id", "company_id").distinct()
