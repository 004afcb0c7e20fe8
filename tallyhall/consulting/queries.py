"""Named queries for the consulting firm. Each reads the extracts in ``data_dir``.

Queries that persist data write to ``warehouse``, or to a new scratch warehouse if none is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhall.consulting import (
    accounts,
    company_months,
    copies,
    fee_model,
    fees,
    pay_history,
    payroll,
    raises,
    sectors,
    segments,
    tiers,
)
from tallyhall.functions.dates import timestamp_lit, get_session_date
from tallyhall.sources.extracts import read_table, read_tables
from tallyhall.sources.layouts import open_bucketed_copy
from tallyhall.sources.warehouse import Warehouse

_ENGAGEMENT_TABLES = ("professionals", "companies", "engagements")
_FEE_TABLES = ("professionals", "engagements", "code_labels")
_PAY_TABLES = ("professionals", "code_labels", "rate_rules")
_PAY_HISTORY_TABLES = ("pay_terms", "rate_history", "code_labels")
_ACCOUNT_TABLES = ("companies", "engagements")


def report_dual_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement counts and fees by sector for professionals active in both banking and retail."""
    return sectors.dual_sector(*read_tables(spark, data_dir, *_ENGAGEMENT_TABLES))


def report_monthly_fees(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    warehouse: Warehouse | None = None,
    month: int = fees.REPORT_MONTH,
) -> DataFrame:
    """Write last April's fee statistics per professional to a new table and read it back."""
    table = (warehouse or Warehouse.scratch(spark)).table("monthly_fees")
    table.create(
        fees.monthly_fees(*read_tables(spark, data_dir, *_FEE_TABLES), as_of, month)
    )
    return table.read()


def report_fee_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Report last March's fees and the current salary, as a check before and after a raise.

    Salaries are read from the warehouse's working copy of the professionals table, if it exists.
    """
    professionals, engagements = read_tables(
        spark, data_dir, "professionals", "engagements"
    )
    if warehouse and (working_table := warehouse.table(raises.WORKING_TABLE)).exists():
        professionals = working_table.read()
    return raises.build_fee_snapshot(professionals, engagements, as_of)


def apply_salary_raise(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Raise salaries in the working copy of the professionals table, creating it on first use."""
    professionals, engagements = read_tables(
        spark, data_dir, "professionals", "engagements"
    )
    table = (warehouse or Warehouse.scratch(spark)).table(raises.WORKING_TABLE)
    if not table.exists():
        table.create(professionals)
    raises.apply_raise(table, engagements, as_of)
    return table.read()


def report_payroll(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append a pay statement for each professional to the statement table, and read it back."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.attach(data_dir, *_PAY_TABLES)
    payroll.set_up_payroll(warehouse)
    return payroll.append_pay_statements(warehouse)


def report_company_tiers(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish and read the view of last year's customers with their VAT refund, tier and offer."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.attach(data_dir, *_ACCOUNT_TABLES)
    return tiers.publish_company_tiers(warehouse, as_of)


def layout_engagements_by_year(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write engagements partitioned by end year to enable partition pruning in yearly reports."""
    engagements = read_table(spark, data_dir, "engagements")
    return copies.write_partitioned_by_year(
        warehouse or Warehouse.scratch(spark), engagements
    )


def layout_engagements_by_company(
    spark: SparkSession,
    data_dir: str,
    num_buckets: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write engagements bucketed by company, and compute per-company totals from that copy."""
    warehouse = warehouse or Warehouse.scratch(spark)
    companies, engagements = read_tables(spark, data_dir, *_ACCOUNT_TABLES)
    copies.write_bucketed_by_company(warehouse, engagements, num_buckets)
    bucketed_copy = open_bucketed_copy(warehouse, copies.BY_COMPANY_TABLE)
    return bucketed_copy.per_key(
        lambda df: accounts.compute_lifetime_totals(companies, df)
    )


def backfill_monthly_fees(
    spark: SparkSession,
    data_dir: str,
    month_to_rebuild: date = date(2025, 4, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill fee statistics for all months if the history table is missing, then rebuild one month."""
    tables = read_tables(spark, data_dir, *_FEE_TABLES)
    history_table = fees.open_fee_history_table(warehouse or Warehouse.scratch(spark))
    if not history_table.exists():
        history_table.create(fees.fee_history(*tables))
    fees.rebuild_fee_month(history_table, *tables, month_to_rebuild)
    return history_table.read()


def merge_late_engagements(
    spark: SparkSession,
    data_dir: str,
    close_date: date = date(2026, 1, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build monthly company totals as of a close date, then merge in late-arriving engagements."""
    engagements = read_table(spark, data_dir, "engagements")
    recorded_before_close = col("recorded_at") < timestamp_lit(close_date)
    table = company_months.open_company_months_table(
        warehouse or Warehouse.scratch(spark)
    )
    company_months.merge_engagements(
        table, engagements.filter(recorded_before_close), "before the close"
    )
    company_months.merge_engagements(
        table, engagements.filter(~recorded_before_close), "since the close"
    )
    return company_months.compare_totals_to_close(table, close_date)


def reconcile_monthly_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the engagements and fees excluded from the monthly fee report, by month and reason."""
    return fees.reconcile_fees(*read_tables(spark, data_dir, *_FEE_TABLES))


def professional_year_totals(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Total last year's engagements and fees per professional, including those with no engagements."""
    return fees.compute_year_totals(
        *read_tables(spark, data_dir, "professionals", "engagements"), as_of
    )


def sort_payroll_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the pay statements in print order."""
    return payroll.compute_print_order(
        *read_tables(spark, data_dir, "professionals", "code_labels")
    )


def list_pay_statements(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the month's numbered pay statements, and return all stored months in print order."""
    listing_table = payroll.open_listing_table(warehouse or Warehouse.scratch(spark))
    statements = payroll.build_numbered_statements(
        *read_tables(spark, data_dir, *_PAY_TABLES)
    )
    payroll.overwrite_month_partition(
        listing_table, statements, as_of or get_session_date(spark)
    )
    return listing_table.read().orderBy("pay_month", "statement_number")


def payroll_back_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute underpayments and overpayments caused by terms recorded or changed after month close."""
    return pay_history.compute_back_pay(
        *read_tables(spark, data_dir, *_PAY_HISTORY_TABLES)
    )


def payroll_cost_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid and owed payroll cost by month, profession and contract type."""
    return pay_history.compute_cost_by_month(
        *read_tables(spark, data_dir, *_PAY_HISTORY_TABLES)
    )


def payroll_month_changes(
    spark: SparkSession,
    data_dir: str,
    month_before: date = date(2025, 12, 1),
    month_after: date = date(2026, 1, 1),
) -> DataFrame:
    """Break down each professional's pay change between two month closes by cause."""
    tables = read_tables(spark, data_dir, *_PAY_HISTORY_TABLES)
    return pay_history.compute_monthly_pay_changes(*tables, month_before, month_after)


def payroll_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payroll cost by profession and contract type, with subtotals."""
    return payroll.summarize_payroll_cost(*read_tables(spark, data_dir, *_PAY_TABLES))


def audit_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salaries that match no band (left unpaid) or multiple bands (failing the payroll job)."""
    return payroll.find_salary_band_violations(
        *read_tables(spark, data_dir, "professionals", "rate_rules")
    )


def raise_payroll_impact(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Preview the effect of the raise on each professional's pay without modifying any data."""
    tables = read_tables(spark, data_dir, "professionals", "engagements", "rate_rules")
    return raises.compute_raise_impact(*tables, as_of)


def compound_salary_raises(
    spark: SparkSession, data_dir: str, first_year: int = 2023, last_year: int = 2026
) -> DataFrame:
    """Compute the salary history that results from compounding the raise each year."""
    tables = read_tables(spark, data_dir, "professionals", "engagements")
    return raises.compute_salary_history(*tables, first_year, last_year)


def company_tier_changes(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report each company's tier over the last three full years, with upgrades and downgrades."""
    return tiers.compute_tier_changes(
        *read_tables(spark, data_dir, *_ACCOUNT_TABLES), as_of
    )


def lapsed_companies(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find companies with no engagements last year, and report their historical value."""
    return accounts.lapsed(*read_tables(spark, data_dir, *_ACCOUNT_TABLES), as_of)


def company_trailing_fees(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Total each company's engagements and fees over a rolling twelve-month window."""
    return accounts.compute_trailing_fees(
        *read_tables(spark, data_dir, *_ACCOUNT_TABLES), as_of
    )


def company_fee_concentration(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Measure the concentration of last year's fees in the largest accounts, with an ABC classification."""
    return accounts.compute_fee_concentration(
        *read_tables(spark, data_dir, *_ACCOUNT_TABLES), as_of
    )


def company_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for cohorts of companies grouped by acquisition year."""
    return accounts.compute_cohort_retention(
        *read_tables(spark, data_dir, *_ACCOUNT_TABLES)
    )


def retained_working_pairs(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find professional-company pairs that kept working together over the last two full years."""
    return accounts.find_retained_pairs(
        read_table(spark, data_dir, "engagements"), as_of
    )


def consulting_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score professionals and companies by their centrality in the engagement graph."""
    return accounts.compute_network_rank(
        *read_tables(spark, data_dir, *_ENGAGEMENT_TABLES)
    )


def top_professionals_by_sector(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top earners per sector and year."""
    return sectors.get_top_earners(
        *read_tables(spark, data_dir, *_ENGAGEMENT_TABLES), limit
    )


def sector_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the professionals shared by each pair of sectors."""
    return sectors.sector_overlap(*read_tables(spark, data_dir, *_ENGAGEMENT_TABLES))


def approx_sector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quickly estimate the number of professionals shared by each pair of sectors."""
    return sectors.estimate_sector_overlap(
        *read_tables(spark, data_dir, *_ACCOUNT_TABLES)
    )


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fee percentiles per sector and year as a guide to pricing."""
    return sectors.fee_quantiles(*read_tables(spark, data_dir, *_ACCOUNT_TABLES))


def predict_engagement_fee(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 1, 1)
) -> DataFrame:
    """Predict the fee of each recent engagement from historical engagements."""
    return fee_model.predict_fees(
        *read_tables(spark, data_dir, *_ENGAGEMENT_TABLES), cutoff
    )


def segment_companies(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Cluster customers into five segments by RFM features, complementing the rule-based tiers."""
    return segments.company_segments(
        *read_tables(spark, data_dir, *_ACCOUNT_TABLES), as_of
    )
