"""Monthly and yearly fee aggregates per professional."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhall.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    safe_divide,
    rounded_mean,
    round_to_pesos,
)
from tallyhall.functions.dates import truncate_to_month, year_before
from tallyhall.functions.periods import filter_by_period
from tallyhall.functions.text import surnames_first
from tallyhall.operators.lookups import get_code_lookup, with_labels, with_match_flags
from tallyhall.sources.table import Table
from tallyhall.sources.warehouse import Warehouse

REPORT_MONTH = 4
FEE_STAT_COLUMNS = ["engagement_count", "total_fees", "avg_fee", "min_fee", "max_fee"]


def fee_stat_aggregates() -> list[Column]:
    """Return aggregate expressions for the engagement count and fee statistics in whole pesos."""
    agg_exprs = [
        count("*"),
        round_to_pesos(F.sum("fee")),
        rounded_mean("fee"),
        round_to_pesos(F.min("fee")),
        round_to_pesos(F.max("fee")),
    ]
    return [
        expr.alias(name) for name, expr in zip(FEE_STAT_COLUMNS, agg_exprs, strict=True)
    ]


def monthly_fees(
    professionals: DataFrame,
    engagements: DataFrame,
    code_labels: DataFrame,
    as_of: date | None = None,
    month: int = REPORT_MONTH,
) -> DataFrame:
    """Compute fee statistics for one month of last year, sorted by professional.

    Professionals with an unknown profession or district are excluded; ``reconcile_fees`` reports
    the excluded amounts.
    """
    month_engagements = filter_by_period(
        engagements, "ended_at", year_before(as_of), month
    )
    fee_stats = month_engagements.groupBy("professional_id").agg(*fee_stat_aggregates())
    return (
        _get_reportable_professionals(professionals, code_labels)
        .join(fee_stats, "professional_id")
        .select(
            "professional_id",
            surnames_first().alias("full_name"),
            "profession",
            "district",
            *FEE_STAT_COLUMNS,
        )
        .orderBy("professional_id")
    )


def fee_history(
    professionals: DataFrame, engagements: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Compute the ``monthly_fees`` statistics for all months."""
    return (
        engagements.filter(col("ended_at").isNotNull())
        .groupBy(truncate_to_month("ended_at").alias("end_month"), "professional_id")
        .agg(*fee_stat_aggregates())
        .join(
            _get_reportable_professionals(professionals, code_labels),
            "professional_id",
            "left_semi",
        )
        .select("end_month", "professional_id", *FEE_STAT_COLUMNS)
    )


def open_fee_history_table(warehouse: Warehouse) -> Table:
    """Open the ``fee_history`` table, which is partitioned by month."""
    return warehouse.table("fee_history", partition_by="end_month")


def rebuild_fee_month(
    history_table: Table,
    professionals: DataFrame,
    engagements: DataFrame,
    code_labels: DataFrame,
    month: date,
) -> None:
    """Recompute and overwrite one month partition without reading or modifying the others."""
    month_engagements = filter_by_period(
        engagements, "ended_at", month.year, month.month
    )
    fee_stats = fee_history(professionals, month_engagements, code_labels)
    history_table.rewrite(
        lambda _: fee_stats, partitions=[month.replace(day=1).isoformat()]
    )


def reconcile_fees(
    professionals: DataFrame, engagements: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Aggregate all engagements and fees by month and outcome (reported, or exclusion reason)."""
    flagged_professionals = with_match_flags(
        professionals,
        profession_id=get_code_lookup(code_labels, "profession"),
        district_id=get_code_lookup(code_labels, "district"),
    )
    outcome = (
        when(col("end_month").isNull(), "no_end")
        .when(col("has_profession_id").isNull(), "no_professional")
        .when(~col("has_profession_id"), "no_profession")
        .when(~col("has_district_id"), "no_district")
        .otherwise("reported")
    )
    return (
        engagements.groupBy(
            "professional_id", truncate_to_month("ended_at").alias("end_month")
        )
        .agg(count("*").alias("engagements"), F.sum("fee").alias("fees"))
        .join(flagged_professionals, "professional_id", "left")
        .groupBy("end_month", outcome.alias("outcome"))
        .agg(
            F.sum("engagements").alias("engagement_count"),
            F.sum("fees").cast(MONEY_TOTAL_TYPE).alias("total_fees"),
        )
    )


def compute_year_totals(
    professionals: DataFrame, engagements: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute last year's engagement and fee totals for every professional.

    Counts default to 0, but ``total_fees`` stays null for professionals with no fees.
    """
    totals = (
        filter_by_period(engagements, "ended_at", year_before(as_of))
        .groupBy("professional_id")
        .agg(
            count("*").alias("engagement_count"),
            count("fee").alias("fee_count"),
            F.sum("fee").alias("total_fees"),
        )
    )
    return (
        professionals.join(totals, "professional_id", "left")
        .select(
            *totals.columns, safe_divide("total_fees", "salary").alias("fees_to_salary")
        )
        .fillna({"engagement_count": 0, "fee_count": 0})
    )


def _get_reportable_professionals(
    professionals: DataFrame, code_labels: DataFrame
) -> DataFrame:
    return with_labels(professionals, code_labels, "profession", "district")
