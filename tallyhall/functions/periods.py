"""Period filters that use partition pruning and data skipping where the table layout allows.

Spark cannot prune partitions or skip Parquet row groups on a ``timestamp_ntz`` column. Partitioned
and sorted copies therefore include the year, or the month and day, derived from the timestamp
they are organized by. These filters add an equivalent predicate on each derived column present.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col

from tallyhall.functions.dates import first_day_of_month, in_time_range

_YEAR_COLUMNS = {
    "started_at": "start_year",
    "due_at": "due_year",
    "ended_at": "end_year",
}


def year_column_name(time_col: str) -> str:
    """Return the name of the year column derived from ``time_col``."""
    return _YEAR_COLUMNS.get(time_col, f"{time_col}_year")


def month_column_name(time_col: str) -> str:
    """Return the name of the month start date column derived from ``time_col``."""
    return f"{time_col}_month"


def day_column_name(time_col: str) -> str:
    """Return the name of the date column derived from ``time_col``."""
    return f"{time_col}_day"


def in_period(
    df: DataFrame, time_col: str, year: Column | int, month: int | None = None
) -> Column:
    """Build a predicate for ``time_col`` being in the given year and, optionally, month."""
    start = first_day_of_month(year, month or 1)
    end = add_months(start, 1 if month else 12)
    predicate = in_time_range(time_col, start, end)
    if year_column_name(time_col) in df.columns:
        predicate &= col(year_column_name(time_col)) == year
    for col_name in (month_column_name(time_col), day_column_name(time_col)):
        if col_name in df.columns:
            predicate &= (col(col_name) >= start) & (col(col_name) < end)
    return predicate


def filter_by_period(
    df: DataFrame, time_col: str, year: Column | int, month: int | None = None
) -> DataFrame:
    """Return the rows where ``time_col`` is in the given year and, optionally, month."""
    return df.filter(in_period(df, time_col, year, month))
