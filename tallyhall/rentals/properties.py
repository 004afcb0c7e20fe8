"""Pricing and affordability metrics for rental properties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    raise_error,
    struct,
    try_divide,
    when,
)

from tallyhall.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    Number,
    decimal_lit,
    rounded_mean,
    unrounded_mean,
)
from tallyhall.functions.cases import decode
from tallyhall.functions.formats import format_money, format_fixed_width
from tallyhall.operators.lookups import lookup
from tallyhall.operators.ordered import OrderedRows

# Display names for property types.
PROPERTY_TYPES = {
    "A": "CASA",
    "B": "DEPARTAMENTO",
    "C": "LOCAL",
    "D": "PARCELA SIN CASA",
    "E": "PARCELA CON CASA",
}
OTHER_TYPE = "OTRO TIPO"

# The rent report excludes types whose mean rent per square metre is at or below this threshold.
MIN_RENT_PER_M2 = 1_000


def price_class(rent_per_m2: str) -> Column:
    """Classify a rent per square metre. Both bounds of the middle class are inclusive."""
    price = col(rent_per_m2)
    return (
        when(price < 5_000, "Económico")
        .when(price <= 10_000, "Medio")
        .otherwise("Alto")
    )


def mean_rent_per_m2() -> Column:
    """Return an aggregate for the mean of per-property rent / area, not the ratio of totals.

    A non-null rent with a zero area is invalid data and fails the job.
    """
    rent, area = col("rent"), col("area")
    error_message = concat(
        lit("Property "), "property_id", lit(" has a rent but a zero area")
    )
    rent_per_m2 = when(
        rent.isNotNull() & (area == 0), raise_error(error_message)
    ).otherwise(rent / area)
    # Quotients have scale 13. Round to 12 so that repeating decimals such as thirds cannot shift
    # a mean that falls exactly on a threshold.
    return F.round(avg(rent_per_m2), 12)


def property_rents(
    properties: DataFrame, min_rent_per_m2: Number = MIN_RENT_PER_M2
) -> DataFrame:
    """Return rent metrics for types above ``min_rent_per_m2``, highest rent per m2 first."""
    type_stats = properties.groupBy("type_code").agg(
        count("type_code").alias("property_count"),
        rounded_mean("rent").alias("avg_rent"),
        (rounded_mean(col("area") * 100) * decimal_lit(0.01)).alias("avg_area"),
        mean_rent_per_m2().alias("mean_per_m2"),
    )
    return (
        type_stats.filter(col("mean_per_m2") > decimal_lit(min_rent_per_m2))
        .orderBy(desc("mean_per_m2"), "type_code")
        .select(
            "type_code",
            decode("type_code", PROPERTY_TYPES, OTHER_TYPE).alias("property_type"),
            "property_count",
            format_money("avg_rent").alias("avg_rent"),
            format_fixed_width("avg_area", decimals=2).alias("avg_area"),
            format_money("mean_per_m2").alias("rent_per_m2"),
            price_class("mean_per_m2").alias("price_class"),
        )
    )


def compute_price_position(properties: DataFrame) -> DataFrame:
    """Return each priced property's price class and the share of its type cheaper per m2."""
    priced = properties.filter(col("rent").isNotNull() & (col("area") > 0)).select(
        "property_id",
        "type_code",
        F.round(try_divide("rent", "area"), 2)
        .cast(MONEY_TOTAL_TYPE)
        .alias("rent_per_m2"),
    )
    numbered = OrderedRows.sort(priced, "type_code", "rent_per_m2").with_row_number(
        "row"
    )
    type_stats = (
        numbered.result()
        .groupBy("type_code")
        .agg(
            F.min("row").alias("first_of_type"),
            count("*").alias("type_size"),
            unrounded_mean("rent_per_m2").alias("type_mean"),
        )
    )
    ranked = numbered.with_running(
        ["type_code", "rent_per_m2"], first_at_price=(F.min, "row")
    )
    cheaper_count = col("first_at_price") - col("first_of_type")
    return lookup(
        ranked.result(), type_stats, "type_code", nulls_match=True, skew_from=priced
    ).select(
        "property_id",
        "type_code",
        "rent_per_m2",
        price_class("rent_per_m2").alias("price_class"),
        "type_mean",
        (cheaper_count / col("type_size")).alias("cheaper_share"),
    )


def count_affordable_properties(
    clients: DataFrame, properties: DataFrame, income_share: Number = 0.5
) -> DataFrame:
    """Count the properties each client can afford on ``income_share`` and find the largest.

    Rents and budgets are unioned and sorted by amount, so each budget's result comes from running
    aggregates over the preceding rents. This avoids a range join between clients and properties.
    """
    client_incomes = (
        clients.filter(col("income") > 0).select("tax_id", "income").distinct()
    )
    budgets = client_incomes.withColumns(
        {"amount": col("income") * decimal_lit(income_share), "is_budget": lit(True)}
    )
    ranking_key = struct(
        (-col("area")).alias("smallness"), "rent", "property_id", "area"
    )
    by_rent = properties.filter(col("rent") > 0).groupBy(col("rent").alias("amount"))
    rent_stats = by_rent.agg(
        count("*").alias("offered"),
        F.min(when(col("area") > 0, ranking_key)).alias("best_offered"),
    ).withColumn("is_budget", lit(False))
    sorted_amounts = OrderedRows.sort(
        rent_stats.unionByName(budgets, allowMissingColumns=True), "amount", "is_budget"
    )
    return (
        sorted_amounts.with_running(
            affordable=(F.sum, "offered"), best=(F.min, "best_offered")
        )
        .result()
        .filter("is_budget")
        .select(
            "tax_id",
            "income",
            coalesce("affordable", lit(0)).alias("affordable_count"),
            col("best.property_id").alias("largest_property_id"),
            col("best.area").alias("largest_area"),
        )
    )
