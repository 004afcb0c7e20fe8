"""Named streaming queries: each processes the new data in ``data_dir`` and returns its table.

Given a ``warehouse``, a query resumes where the last call ended. Otherwise it starts from the
beginning in a temporary warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.sources.warehouse import Warehouse
from tallyhall.streaming.engagements import (
    CompanyOffersJob,
    DualSectorJob,
    MonthlyFeesJob,
)
from tallyhall.streaming.loans import (
    DeskVisitsJob,
    LateFinesJob,
    LoanIngestJob,
    StockLevelsJob,
)


def stream_loan_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest each distinct loan row exactly once, flagging late arrivals."""
    return LoanIngestJob(warehouse or Warehouse.scratch(spark), data_dir).catch_up()


def stream_late_fines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Issue a fine for each late return as it arrives."""
    return LateFinesJob(warehouse or Warehouse.scratch(spark), data_dir).catch_up()


def stream_stock_levels(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update each book's open loan count and available copies."""
    return StockLevelsJob(warehouse or Warehouse.scratch(spark), data_dir).catch_up()


def stream_desk_visits(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize each student's incoming loans into desk visits."""
    return DeskVisitsJob(warehouse or Warehouse.scratch(spark), data_dir).catch_up()


def stream_monthly_fees(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update each professional's monthly fee statistics."""
    return MonthlyFeesJob(warehouse or Warehouse.scratch(spark), data_dir).catch_up()


def stream_company_offers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Record when each company qualifies for a higher offer tier."""
    return CompanyOffersJob(warehouse or Warehouse.scratch(spark), data_dir).catch_up()


def stream_dual_sector(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect professionals as soon as they have engagements in both banking and retail."""
    return DualSectorJob(warehouse or Warehouse.scratch(spark), data_dir).catch_up()
