"""Tax ID check digit validation and duplicate company detection."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    trim,
    upper,
    when,
)

from tallyhall.functions.cases import decode
from tallyhall.operators.lookups import lookup

# Modulo-11 weights for a tax ID's digits, right to left, and the two special-case results.
CHECK_DIGIT_WEIGHTS = (2, 3, 4, 5, 6, 7, 2, 3)
SPECIAL_CHECK_DIGITS = {10: "K", 11: "0"}

# The tier view merges records that have the same tax ID and also match on these columns.
TIER_KEY_COLUMNS = ["company_name", "declared_vat", "founded_at"]


def compute_check_digit(tax_id: Column) -> Column:
    """Return a tax ID's check digit, or null unless the ID is positive with at most 8 digits."""
    weighted_digits = (
        call_function("div", tax_id, lit(10**position)) % 10 * weight
        for position, weight in enumerate(CHECK_DIGIT_WEIGHTS)
    )
    digit = 11 - reduce(operator.add, weighted_digits) % 11
    in_range = tax_id.between(1, 10 ** len(CHECK_DIGIT_WEIGHTS) - 1)
    return when(in_range, decode(digit, SPECIAL_CHECK_DIGITS, digit.cast("string")))


def verify_check_digits(clients_df: DataFrame) -> DataFrame:
    """Return each client record's tax ID, actual and expected check digit, and validation status."""
    actual_digit = upper(trim(coalesce("check_digit", lit(""))))
    status = (
        when(col("expected_digit").isNull(), "out_of_range")
        .when(actual_digit == "", "missing")
        .when(actual_digit == col("expected_digit"), "valid")
        .otherwise("mismatch")
    )
    expected_digit = compute_check_digit(col("tax_id")).alias("expected_digit")
    return clients_df.select("tax_id", "check_digit", expected_digit).withColumn(
        "status", status
    )


def flag_duplicate_companies(companies_df: DataFrame) -> DataFrame:
    """Return records with a duplicate tax ID and whether the tier view merges each with the first."""
    with_tax_id_df = companies_df.dropna(subset=["company_tax_id"])
    tier_key = struct(*TIER_KEY_COLUMNS)
    duplicates_df = (
        with_tax_id_df.groupBy("company_tax_id")
        .agg(
            F.min("company_id").alias("first_company_id"),
            count("*").alias("entry_count"),
            min_by(tier_key, "company_id").alias("first_identity"),
        )
        .filter(col("entry_count") > 1)
    )
    return lookup(with_tax_id_df, duplicates_df, "company_tax_id").select(
        "company_id",
        "company_tax_id",
        "first_company_id",
        "entry_count",
        tier_key.eqNullSafe(col("first_identity")).alias("merges_with_first"),
    )
