"""Recipes for string manipulation and for formatting numbers and dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lpad, substring, trim

from tallyhall.functions.formats import (
    format_date,
    format_money,
    format_fixed_width,
    format_percent,
    format_phone,
    format_tax_id,
)
from tallyhall.functions.text import join_text, surnames_first, title_case
from tallyhall.quality.identities import compute_check_digit
from tallyhall.sources.extracts import read_table


def professional_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate name parts, skipping nulls. ``concat`` would return null if any part were."""
    professionals = read_table(spark, data_dir, "professionals")
    return professionals.select("professional_id", surnames_first().alias("full_name"))


def display_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert to title case, also capitalising after a hyphen or an apostrophe."""
    books = read_table(spark, data_dir, "books")
    return books.select(
        "book_id", title_case("title", accents_join=True).alias("title")
    )


def copy_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad copy IDs. ``lpad`` truncates longer strings, so the width must fit any ID."""
    barcode = lpad(col("copy_id").cast("string"), 20, "0")
    return read_table(spark, data_dir, "book_copies").select(
        "copy_id", barcode.alias("barcode")
    )


def student_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract initials for labeling reserved books. ``substring`` counts characters from 1."""
    initials = join_text(
        *(substring(trim(col_name), 1, 1) for col_name in ("first_name", "surname1"))
    )
    return read_table(spark, data_dir, "students").select(
        "student_id", initials.alias("initials")
    )


def printed_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format areas with thousands separators and two decimal places."""
    properties = read_table(spark, data_dir, "rental_properties")
    return properties.select(
        "property_id", format_fixed_width("area", decimals=2).alias("area")
    )


def printed_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format fees in whole pesos, with a sign for refunds and a placeholder on overflow."""
    engagements = read_table(spark, data_dir, "engagements")
    return engagements.select("engagement_id", format_money("fee").alias("fee"))


def printed_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format due dates as day/month/year."""
    loans = read_table(spark, data_dir, "loans")
    return loans.select("loan_id", format_date("due_at").alias("due_date"))


def printed_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format commission rates as percentages without redundant zeros."""
    commission = format_percent(col("commission") * 100).alias("commission")
    return read_table(spark, data_dir, "professionals").select(
        "professional_id", commission
    )


def printed_company_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format tax IDs with a check digit, which is computed because companies do not store it."""
    tax_id = col("company_tax_id")
    formatted_tax_id = format_tax_id(tax_id, compute_check_digit(tax_id)).alias(
        "tax_id"
    )
    return read_table(spark, data_dir, "companies").select(
        "company_id", formatted_tax_id
    )


def printed_mobiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format mobile numbers as three groups of digits."""
    clients = read_table(spark, data_dir, "rental_clients")
    return clients.select("tax_id", format_phone("mobile").alias("mobile"))
