"""Entry points for the data quality checks. Each reads the extracts in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.quality import delays, identities, links, listings, loan_faults
from tallyhall.sources.extracts import read_table, read_tables
from tallyhall.sources.warehouse import Warehouse


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each report join would drop because of null or orphaned foreign keys."""
    tables = {name: read_table(spark, data_dir, name) for name in links.AUDITED_TABLES}
    return links.check_referential_integrity(tables)


def validate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each client's tax ID against its check digit."""
    return identities.verify_check_digits(read_table(spark, data_dir, "rental_clients"))


def find_duplicate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies registered under multiple IDs and flag the records the tier view merges."""
    return identities.flag_duplicate_companies(read_table(spark, data_dir, "companies"))


def validate_loans(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write valid loans to a table and return the quarantined rows with rejection reasons."""
    tables = read_tables(spark, data_dir, "loans", "books", "students")
    return loan_faults.quarantine_invalid_loans(
        warehouse or Warehouse.scratch(spark), *tables
    )


def audit_property_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero areas, rent outliers and malformed type codes to fix before the rent report."""
    return listings.find_listing_anomalies(
        read_table(spark, data_dir, "rental_properties")
    )


def audit_extract_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's engagement completeness in later months, to schedule month-end close."""
    return delays.compute_monthly_completeness(
        read_table(spark, data_dir, "engagements")
    )
