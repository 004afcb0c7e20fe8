"""Range lookups that match values to the bands of a rate table without a cross join."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    desc,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from tallyhall.operators.lookups import lookup
from tallyhall.operators.ordered import OrderedRows

MAX_INLINE_BANDS = 64

# Sweep event order for equal values. Opening before lookups and closing after them makes both
# bounds inclusive.
_OPENS, _LOOKS_UP, _CLOSES = 0, 1, 2


class Bands:
    """A table of inclusive ranges (``low``, ``high``, ``rate``) that may have gaps or overlaps.

    Up to ``max_inline`` bands are inlined as a column expression, which avoids a shuffle. Larger
    tables are sorted together with the distinct lookup values and matched by a sweep line.
    """

    def __init__(self, bands_df: DataFrame, max_inline: int = MAX_INLINE_BANDS):
        self._bands = bands_df.select("low", "high", "rate").dropna(
            subset=["low", "high"]
        )
        head_rows = self._bands.take(max_inline + 1)
        self._inline = head_rows if len(head_rows) <= max_inline else None

    def locate(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add columns describing the bands that match each row's value.

        ``band_count`` is the number of matching bands, and ``band_rate`` is the rate if exactly
        one matches. ``high_below`` is the nearest upper bound strictly below the value, and
        ``low_above`` is the nearest lower bound strictly above it.
        """
        if self._inline is not None:
            matched_df = _lookup_inline(df, value_col, self._inline, self._bands.schema)
        else:
            matched_df = _lookup_by_sweep(df, value_col, self._bands)
        rate = when(col("band_count") == 1, col("band_rate"))
        return matched_df.withColumn(
            "band_rate", rate.cast(self._bands.schema["rate"].dataType)
        )

    def with_rate(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the matching band's rate, or null if none matches. Multiple matches fail the job."""
        error_message = concat(
            lit(f"{value_col} "), col(value_col), lit(" lies in several bands")
        )
        overlap_check = when(col("band_count") > 1, raise_error(error_message))
        rate = overlap_check.otherwise(col("band_rate"))
        return self.locate(df, value_col).select(*df.columns, rate.alias(output_col))


def _lookup_inline(
    df: DataFrame, value_col: str, bands: list[Row], schema: StructType
) -> DataFrame:
    value = col(value_col)
    null_low, null_high, null_rate = (
        lit(None).cast(field.dataType) for field in schema
    )
    counts = [lit(0)]
    rates = [null_rate]
    highs = [null_high]
    lows = [null_low]
    for band in bands:
        low, high = lit(band.low), lit(band.high)
        in_range = value.between(low, high)
        counts.append(when(in_range, 1).otherwise(0))
        rates.append(when(in_range, band.rate))
        highs.append(when(high < value, high))
        lows.append(when(low > value, low))
    return df.withColumns(
        {
            "band_count": reduce(operator.add, counts).cast("bigint"),
            "band_rate": coalesce(*rates),
            "high_below": array_max(array(*highs)).cast(schema["high"].dataType),
            "low_above": array_min(array(*lows)).cast(schema["low"].dataType),
        }
    )


def _lookup_by_sweep(df: DataFrame, value_col: str, bands_df: DataFrame) -> DataFrame:
    def build_boundary_events(bound_col: str, phase: int, sign: int) -> DataFrame:
        delta = when(col("low") <= col("high"), sign)
        return bands_df.select(
            bound_col,
            col(bound_col).alias("at"),
            lit(phase).alias("phase"),
            delta.alias("step"),
            (col("rate") * delta).alias("rate_step"),
            when(col("rate").isNotNull(), delta).alias("rated_step"),
        )

    values_df = df.select(col(value_col).alias("at")).dropna().distinct()
    events_df = (
        values_df.withColumn("phase", lit(_LOOKS_UP))
        .unionByName(build_boundary_events("low", _OPENS, 1), allowMissingColumns=True)
        .unionByName(
            build_boundary_events("high", _CLOSES, -1), allowMissingColumns=True
        )
    )
    forward_sweep = OrderedRows.sort(events_df, "at", "phase").with_running(
        band_count=(F.sum, "step"),
        rated=(F.sum, "rated_step"),
        rate_sum=(F.sum, "rate_step"),
        high_below=(F.max, "high"),
    )
    backward_sweep = OrderedRows.sort(forward_sweep.result(), desc("at"), desc("phase"))
    lookup_df = (
        backward_sweep.with_running(low_above=(F.min, "low"))
        .result()
        .filter(col("phase") == _LOOKS_UP)
        .select(
            col("at").alias(value_col),
            "band_count",
            when(col("rated") > 0, col("rate_sum")).alias("band_rate"),
            "high_below",
            "low_above",
        )
    )
    matched_df = lookup(df, lookup_df, value_col, "left").fillna({"band_count": 0})
    return matched_df.select(*df.columns, *lookup_df.columns[1:])
