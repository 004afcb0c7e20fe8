"""Rental client income reports, directory, household clustering and export ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collate, count, count_if, lit, when

from tallyhall.functions.arithmetic import Number, decimal_lit, safe_divide
from tallyhall.functions.formats import format_money, format_phone, format_tax_id
from tallyhall.functions.text import given_name_first, join_text, title_case
from tallyhall.operators.graphs import connected_components
from tallyhall.operators.medians import group_medians
from tallyhall.operators.ordered import ascending, rank_rows, sort_rows
from tallyhall.sources.delimited import PARSE_ERROR_COLUMN, read_delimited
from tallyhall.sources.schemas import SCHEMAS
from tallyhall.sources.warehouse import Warehouse

# Display headers for the client report columns.
CLIENT_HEADINGS = {
    "tax_id": "RUT Cliente",
    "full_name": "Nombre Completo Cliente",
    "address": "Dirección Cliente",
    "income": "Renta Cliente",
    "mobile": "Celular Cliente",
    "income_band": "Tramo Renta Cliente",
}

# Sentinel value that staff enter when a client provides no mobile number.
PLACEHOLDER_MOBILE = 111_111_111


def income_band() -> Column:
    """Return the income band. Bounds are whole pesos, so 399,999.50 defaults to the last band."""
    income = col("income")
    return (
        when(income > 500_000, "TRAMO 1")
        .when(income >= 400_000, "TRAMO 2")
        .when(income.between(200_000, 399_999), "TRAMO 3")
        .otherwise("TRAMO 4")
    )


def client_income(
    clients: DataFrame, min_income: Number, max_income: Number
) -> DataFrame:
    """Format clients with a mobile number and an income in the inclusive range, sorted by name."""
    in_range = col("income").between(decimal_lit(min_income), decimal_lit(max_income))
    eligible_clients = clients.filter(in_range & col("mobile").isNotNull()).withColumn(
        "full_name", title_case(given_name_first())
    )
    return sort_rows(eligible_clients, ascending("full_name"), "tax_id").select(
        format_tax_id("tax_id", "check_digit").alias("tax_id"),
        "full_name",
        title_case(join_text("address")).alias("address"),
        format_money("income").alias("income"),
        format_phone("mobile").alias("mobile"),
        income_band().alias("income_band"),
    )


def summarize_income_bands(clients: DataFrame) -> DataFrame:
    """Return registration, person and reachable-person counts and mean/median income per band."""
    with_band = clients.withColumn("income_band", income_band())
    person_stats = with_band.groupBy("income_band", "tax_id").agg(
        count("*").alias("registrations"),
        count("mobile").alias("mobiles"),
        count("income").alias("incomes"),
        F.sum("income").alias("income"),
    )
    band_stats = person_stats.groupBy("income_band").agg(
        F.sum("registrations").alias("registrations"),
        count("*").alias("people"),
        count_if(col("mobiles") > 0).alias("reachable_people"),
        safe_divide(F.sum("income"), F.sum("incomes")).alias("mean_income"),
    )
    medians = group_medians(with_band, ["income_band"], "income", "median_income")
    return band_stats.join(medians, "income_band", "left")


def build_client_directory(clients: DataFrame) -> DataFrame:
    """Rank each registration by name under both Spanish and binary (code point) collation."""
    names = clients.select("tax_id", given_name_first().alias("full_name"))
    binary_ranked = rank_rows(names, "full_name", "binary_position")
    collated = binary_ranked.withColumn("spanish_name", collate("full_name", "es"))
    ranked = rank_rows(collated, "spanish_name", "spanish_position")
    directory = ranked.select(
        "tax_id", "full_name", "spanish_position", "binary_position"
    )
    return sort_rows(directory, "spanish_position", "tax_id")


def cluster_clients_by_mobile(clients: DataFrame) -> DataFrame:
    """Cluster clients into households using connected components over shared mobile numbers."""
    edges = clients.filter(col("mobile") != PLACEHOLDER_MOBILE)
    components = connected_components(edges, node="tax_id", link="mobile")
    tax_ids = clients.select("tax_id").distinct()
    return tax_ids.join(components, "tax_id", "left").select(
        "tax_id",
        coalesce("cluster_id", "tax_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def load_export(
    warehouse: Warehouse,
    folder: str,
    table: str = "loaded_clients",
    quarantine: str = "rejected_clients",
    line_end: str = "\n",
) -> DataFrame:
    """Load a delimited client export into a typed table, quarantining malformed records.

    Returns all records, read back from both tables, with a ``status`` column.
    """
    records = read_delimited(
        warehouse.spark, folder, SCHEMAS["rental_clients"], line_end=line_end
    )
    warehouse.store_screened(records, PARSE_ERROR_COLUMN, table, quarantine)
    loaded = warehouse.read(table).withColumn("status", lit("loaded"))
    rejected = (
        warehouse.read(quarantine)
        .drop(PARSE_ERROR_COLUMN)
        .withColumn("status", lit("rejected"))
    )
    return loaded.unionByName(rejected)
