"""Arrival lag of engagements in the extracts, used to decide when a month can be closed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, months_between

from tallyhall.functions.dates import truncate_to_month


def compute_monthly_completeness(engagements_df: DataFrame) -> DataFrame:
    """Return engagement counts, fees and cumulative completeness by end month and arrival lag.

    ``months_late`` is 0 for rows recorded in or before the month in which the engagement ended.
    """
    lag_months = months_between(
        truncate_to_month("recorded_at"), truncate_to_month("ended_at")
    ).cast("int")
    arrivals_df = (
        engagements_df.filter(col("ended_at").isNotNull())
        .groupBy(
            truncate_to_month("ended_at").alias("end_month"),
            greatest(lag_months, lit(0)).alias("months_late"),
        )
        .agg(F.count("*").alias("engagement_count"), F.sum("fee").alias("total_fees"))
    )
    month_window = Window.partitionBy("end_month")
    count = F.sum("engagement_count")
    cumulative_share = count.over(month_window.orderBy("months_late")) / count.over(
        month_window
    )
    return arrivals_df.withColumn("known_share", cumulative_share)
