"""Named queries for the rental agency. Each reads its input extracts from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.defaults import MAX_INCOME, MIN_AVG_SALARY, MIN_INCOME
from tallyhall.functions.arithmetic import Number
from tallyhall.rentals import clients, properties, rent_model, staff
from tallyhall.sources.extracts import read_table, read_tables


def report_client_income(
    spark: SparkSession,
    data_dir: str,
    min_income: Number = MIN_INCOME,
    max_income: Number = MAX_INCOME,
) -> DataFrame:
    """Report clients with a mobile number in an income range, formatted and banded by income."""
    registrations = read_table(spark, data_dir, "rental_clients")
    return clients.client_income(registrations, min_income, max_income)


def report_branch_salaries(
    spark: SparkSession, data_dir: str, min_avg_salary: Number = MIN_AVG_SALARY
) -> DataFrame:
    """Report headcount and mean salary for category/branch groups meeting ``min_avg_salary``."""
    return staff.branch_salaries(
        read_table(spark, data_dir, "employees"), min_avg_salary
    )


def report_property_rents(
    spark: SparkSession,
    data_dir: str,
    min_rent_per_m2: Number = properties.MIN_RENT_PER_M2,
) -> DataFrame:
    """Report mean rent, area, rent per square metre and price class by property type."""
    listings = read_table(spark, data_dir, "rental_properties")
    return properties.property_rents(listings, min_rent_per_m2)


def income_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client counts and mean and median income for each income band."""
    return clients.summarize_income_bands(read_table(spark, data_dir, "rental_clients"))


def sort_clients_spanish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client directory ranked by both Spanish collation and code point order."""
    return clients.build_client_directory(read_table(spark, data_dir, "rental_clients"))


def client_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients by shared mobile numbers so that a campaign calls each household once."""
    return clients.cluster_clients_by_mobile(
        read_table(spark, data_dir, "rental_clients")
    )


def employee_pay_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's salary with peers in the same category and branch."""
    return staff.compute_pay_position(read_table(spark, data_dir, "employees"))


def property_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each property by rent per square metre within its type."""
    return properties.compute_price_position(
        read_table(spark, data_dir, "rental_properties")
    )


def affordable_property_counts(
    spark: SparkSession, data_dir: str, income_share: Number = 0.5
) -> DataFrame:
    """Count the properties each client can afford and find the largest."""
    tables = read_tables(spark, data_dir, "rental_clients", "rental_properties")
    return properties.count_affordable_properties(*tables, income_share)


def estimate_property_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each property's rent from its type and area."""
    return rent_model.estimate_rents(read_table(spark, data_dir, "rental_properties"))
