"""Monthly totals per company, updated incrementally without rescanning old engagements."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhall.functions.arithmetic import MONEY_TOTAL_TYPE
from tallyhall.functions.dates import timestamp_lit, truncate_to_month
from tallyhall.sources.scratch import cached
from tallyhall.sources.table import Table
from tallyhall.sources.warehouse import Warehouse

SCHEMA = """
    company_id bigint, end_month date, batch string, engagement_count bigint,
    total_fees decimal(28,2), first_recorded_at timestamp_ntz, last_recorded_at timestamp_ntz
"""


def open_company_months_table(warehouse: Warehouse) -> Table:
    """Open the month-partitioned table of per-batch totals, creating it empty if it is missing."""
    return warehouse.table("company_month_shares", partition_by="end_month").ensure(
        SCHEMA
    )


def merge_engagements(table: Table, engagements: DataFrame, batch_id: str) -> None:
    """Merge a batch of engagements into the totals, rewriting only the affected month partitions.

    ``batch_id`` identifies the batch, for example by file name. Batches may arrive out of order and
    overlap in time. Merging a batch again replaces its previous totals, so retries are idempotent
    and an extended or corrected batch is applied in full.
    """
    batch_totals = (
        engagements.dropna(subset=["company_id", "ended_at"])
        .groupBy("company_id", truncate_to_month("ended_at").alias("end_month"))
        .agg(
            lit(batch_id).alias("batch"),
            count("*").alias("engagement_count"),
            F.sum("fee").alias("total_fees"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )
    is_same_batch = col("batch") == batch_id
    with cached(batch_totals):
        if affected_months := table.partitions_of(
            table.read().filter(is_same_batch).unionByName(batch_totals)
        ):
            table.rewrite(
                lambda existing: existing.filter(~is_same_batch).unionByName(
                    batch_totals
                ),
                affected_months,
            )


def compare_totals_to_close(table: Table, closed_on: date) -> DataFrame:
    """Return company-month totals, labeled inserted, updated or unchanged since ``closed_on``."""
    merge_action = (
        when(F.min("first_recorded_at") >= timestamp_lit(closed_on), "inserted")
        .when(F.max("last_recorded_at") >= timestamp_lit(closed_on), "updated")
        .otherwise("unchanged")
    )
    return (
        table.read()
        .groupBy("company_id", "end_month")
        .agg(
            F.sum("engagement_count").alias("engagement_count"),
            F.sum("total_fees").cast(MONEY_TOTAL_TYPE).alias("total_fees"),
            merge_action.alias("merge_action"),
        )
    )
