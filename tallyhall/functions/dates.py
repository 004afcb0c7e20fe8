"""Calendar period and elapsed time expressions for ``timestamp_ntz`` columns.

Timestamps in the extracts have no time zone. Spark's ``date_trunc``, ``date_format`` and
``timestamp_diff`` convert them through the session time zone, which shifts values that fall in a
daylight saving gap. The functions in this module avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_date, lit, make_date, trunc

from tallyhall.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def get_session_date(spark: SparkSession) -> date:
    """Return the current date in the session time zone, for jobs that need a fixed run date."""
    return spark.sql("SELECT current_date()").first()[0]


def as_of_date(as_of: date | None = None) -> Column:
    """Return the reporting date, defaulting to the current date at query time."""
    return current_date() if as_of is None else timestamp_lit(as_of).cast("date")


def timestamp_lit(timestamp: date | None = None) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates map to midnight, and the default is today."""
    value = current_date() if timestamp is None else lit(timestamp.isoformat())
    return value.cast("timestamp_ntz")


def year_before(as_of: date | None, years: int = 1) -> Column:
    """Return the calendar year of the reporting date minus ``years``."""
    return F.year(as_of_date(as_of)) - years


def in_years(
    timestamp: ColumnOrName, first_year: Column | int, last_year: Column | int
) -> Column:
    """Check whether a timestamp is in an inclusive year range, using a pushdown-friendly filter."""
    return in_time_range(
        timestamp,
        first_day_of_month(first_year, 1),
        first_day_of_month(last_year + 1, 1),
    )


def in_year(timestamp: ColumnOrName, year: Column | int) -> Column:
    """Check whether a timestamp is in the given calendar year."""
    return in_years(timestamp, year, year)


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed microseconds. For precision, monetary formulas use these and divide last."""
    elapsed = as_column(end).cast("timestamp_ntz") - as_column(start).cast(
        "timestamp_ntz"
    )
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    return micros_between(start, end) / MICROS_PER_DAY


def calendar_years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar years, so 31 December to 1 January counts as one."""
    return F.year(end) - F.year(start)


def first_day_of_month(year: Column | int, month: int) -> Column:
    """Return the first date of the given year and month."""
    return make_date(lit(year), lit(month), lit(1))


def in_time_range(timestamp: ColumnOrName, start: Column, end: Column) -> Column:
    """Check whether a timestamp is in the half-open interval ``[start, end)``."""
    timestamp = as_column(timestamp)
    return (timestamp >= start.cast("timestamp_ntz")) & (
        timestamp < end.cast("timestamp_ntz")
    )
