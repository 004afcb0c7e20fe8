"""Merge overlapping intervals and sessionize events."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lag, lit, when

from tallyhall.functions.dates import timestamp_lit, micros_between
from tallyhall.operators.lookups import lookup
from tallyhall.operators.ordered import WindowFrame, OrderedRows


def with_merged_interval_start(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """Add the start of the merged interval that each row belongs to.

    Intervals with the same keys are merged if they overlap or touch, directly or transitively.
    """
    ordered = OrderedRows.sort(intervals_df, *keys, start_col)
    overlaps_previous = col(start_col) <= col("_reach")
    return (
        ordered.with_running(keys, WindowFrame.BEFORE, _reach=(F.max, end_col))
        .with_column(
            "_opens_at", when(overlaps_previous, None).otherwise(col(start_col))
        )
        .with_running(keys, **{output_col: (F.max, "_opens_at")})
        .result()
        .drop("_reach", "_opens_at")
    )


def with_session_start(
    events_df: DataFrame, key: str, time_col: str, max_gap: timedelta, output_col: str
) -> DataFrame:
    """Add each event's session start time. A gap longer than ``max_gap`` starts a new session.

    Events are pre-aggregated into time buckets of width ``max_gap``, which cannot contain a
    session boundary. The window then processes one row per bucket, so its size is bounded by the
    time range even for a hot key.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    bucket = call_function(
        "div",
        micros_between(timestamp_lit(date.min), time_col),
        lit(max(gap_micros, 1)),
    )
    bucketed_df = events_df.withColumn("_slot", bucket)
    buckets_df = bucketed_df.groupBy(key, "_slot").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = micros_between(lag("last").over(window), "first") <= gap_micros
    starts_df = buckets_df.withColumn(
        "opens_at", when(is_same_session, None).otherwise(col("first"))
    ).select(key, "_slot", F.max("opens_at").over(window).alias(output_col))
    return lookup(bucketed_df, starts_df, [key, "_slot"]).drop("_slot")
