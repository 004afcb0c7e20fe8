"""Partitioned and bucketed copies of engagements, optimized for year filters and company joins."""

from pyspark.sql import DataFrame

from tallyhall.sources import layouts
from tallyhall.sources.warehouse import Warehouse

BY_YEAR_TABLE = "engagements_by_year"
BY_COMPANY_TABLE = "engagements_by_company"


def write_partitioned_by_year(
    warehouse: Warehouse, engagements: DataFrame, label: str | None = None
) -> DataFrame:
    """Write the engagements partitioned by ``end_year``."""
    return layouts.store_by_year(
        warehouse, BY_YEAR_TABLE, engagements, "ended_at", label
    )


def write_bucketed_by_company(
    warehouse: Warehouse,
    engagements: DataFrame,
    num_buckets: int | None = None,
    label: str | None = None,
) -> DataFrame:
    """Write the engagements bucketed by ``company_id``."""
    return layouts.write_bucketed_by_key(
        warehouse, BY_COMPANY_TABLE, engagements, "company_id", num_buckets, label
    )
