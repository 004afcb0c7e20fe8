"""Customer tiers and offers, based on a company's average engagements per month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, explode, lag, lit, sequence, when, year

from tallyhall.functions.arithmetic import percent_of, rounded_quotient, round_to_pesos
from tallyhall.functions.cases import label_by_threshold
from tallyhall.functions.columns import ColumnOrName
from tallyhall.functions.dates import (
    as_of_date,
    calendar_years_between,
    in_years,
    year_before,
)
from tallyhall.functions.periods import in_period
from tallyhall.sources.sql_text import build_select_sql
from tallyhall.sources.warehouse import Warehouse

# Tiers and offers, keyed by the minimum number of monthly engagements required.
BASE_TIER = "CLIENTE POCO CONCURRIDO"
TIER_THRESHOLDS = {3: "CLIENTE", 6: "CLIENTE PREMIUM"}
BASE_OFFER = "CAPTAR CLIENTE"
OFFERS = {
    3: "1 ASESORIA 20% DE DESCUENTO",
    5: "1 ASESORIA 30% DE DESCUENTO",
    6: "1 ASESORIA 40% DE DESCUENTO",
    7: "1 ASESORIA GRATIS",
}


def monthly_engagements(yearly_count: ColumnOrName) -> Column:
    """Convert a yearly engagement count to a monthly average, rounded to an integer."""
    return rounded_quotient(yearly_count, lit(12))


def min_yearly_count(monthly_count: int) -> int:
    """Return the smallest yearly engagement count whose monthly average rounds to ``monthly_count``."""
    return 12 * monthly_count - 6


def tier(monthly_count: ColumnOrName) -> Column:
    """Map a monthly engagement count to its tier."""
    return label_by_threshold(monthly_count, TIER_THRESHOLDS, BASE_TIER)


def offer(monthly_count: ColumnOrName) -> Column:
    """Map a monthly engagement count to its offer."""
    return label_by_threshold(monthly_count, OFFERS, BASE_OFFER)


def publish_company_tiers(
    warehouse: Warehouse,
    as_of: date | None = None,
    view_name: str = "company_tiers",
    engagements: str = "engagements",
) -> DataFrame:
    """Publish a view of last year's customers with their VAT refund, tier and offer.

    The view reads the attached ``companies`` table and the table named by ``engagements``, which may
    be a copy with a different storage layout. Without ``as_of``, the reporting year rolls over
    automatically. Rows with the same tax id, name, VAT and founding date are grouped as one company,
    regardless of ``company_id``.
    """
    spark = warehouse.spark
    engagements_sql = build_select_sql(
        spark,
        f"SELECT * FROM {warehouse.sql_name(engagements)}",
        ["company_id", "professional_id"],
        where=in_period(warehouse.read(engagements), "ended_at", year_before(as_of)),
    )
    yearly_counts_sql = f"""
        SELECT company_tax_id, company_name, declared_vat, founded_at, sum(staffed) AS staffed
        FROM (SELECT company_id, count(professional_id) AS staffed FROM ({engagements_sql}) GROUP BY ALL)
        JOIN {warehouse.sql_name("companies")} USING (company_id)
        GROUP BY ALL
    """
    monthly_count = col("monthly_engagements")
    monthly_counts_sql = build_select_sql(
        spark,
        yearly_counts_sql,
        ["*", monthly_engagements("staffed").alias("monthly_engagements")],
    )
    columns = [
        "company_tax_id",
        "company_name",
        "declared_vat",
        calendar_years_between("founded_at", as_of_date(as_of)).alias("age_years"),
        monthly_count,
        round_to_pesos(percent_of("declared_vat", monthly_count)).alias("vat_refund"),
        tier(monthly_count).alias("tier"),
        offer(monthly_count).alias("offer"),
    ]
    report_sql = build_select_sql(spark, monthly_counts_sql, columns)
    return warehouse.create_view(
        view_name, f"{report_sql} ORDER BY company_name NULLS LAST, company_tax_id"
    )


def compute_tier_changes(
    companies: DataFrame,
    engagements: DataFrame,
    as_of: date | None = None,
    num_years: int = 3,
) -> DataFrame:
    """Compute each company's tier and year-over-year movement for the last ``num_years`` full years."""
    first_year = year_before(as_of, num_years)
    last_year = year_before(as_of)
    engagement_counts = (
        engagements.filter(in_years("ended_at", first_year, last_year))
        .groupBy("company_id", year("ended_at").alias("report_year"))
        .agg(monthly_engagements(count("professional_id")).alias("monthly_engagements"))
    )
    company_years = companies.select(
        "company_id",
        explode(sequence(first_year, last_year, lit(1))).alias("report_year"),
    )
    company_window = Window.partitionBy("company_id").orderBy("report_year")
    monthly_count = col("monthly_engagements")
    count_change = monthly_count - lag(monthly_count).over(company_window)
    same_tier = col("tier") == col("previous_tier")
    movement = (
        when(same_tier, "same")
        .when(count_change > 0, "up")
        .when(count_change < 0, "down")
    )
    return (
        company_years.join(engagement_counts, ["company_id", "report_year"], "left")
        .fillna({"monthly_engagements": 0})
        .withColumn("tier", tier(monthly_count))
        .withColumn("previous_tier", lag("tier").over(company_window))
        .withColumn("movement", movement)
    )
