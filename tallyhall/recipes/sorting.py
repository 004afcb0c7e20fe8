"""Recipes for sorting. Each adds ``sort_position`` so the order can be restored after a write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.formats import format_money
from tallyhall.operators.ordered import (
    ascending,
    desc_nulls_first,
    number_rows,
    rank_rows,
    sort_rows,
)
from tallyhall.sources.extracts import read_table


def companies_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort companies by name, with nulls last and ties sharing a rank."""
    names = read_table(spark, data_dir, "companies").select(
        "company_id", "company_name"
    )
    return sort_rows(rank_rows(names, "company_name", "sort_position"), "sort_position")


def companies_by_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort companies by total fees, descending, before formatting the amount as a string."""
    engagements = read_table(spark, data_dir, "engagements")
    totals = engagements.groupBy("company_id").agg(F.sum("fee").alias("total_fees"))
    ranked = rank_rows(totals, "total_fees", "sort_position", highest_first=True)
    return sort_rows(ranked, "sort_position").withColumn(
        "total_fees", format_money("total_fees")
    )


def staff_by_branch_and_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort by multiple keys in mixed directions, treating null as the largest value."""
    sort_keys = [
        ascending("branch_id"),
        ascending("category_id"),
        desc_nulls_first("salary"),
        "employee_id",
    ]
    employees = read_table(spark, data_dir, "employees")
    return number_rows(employees, sort_keys, "sort_position").orderBy("sort_position")
