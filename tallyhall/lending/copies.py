"""Sorted and bucketed copies of loans and students for the fines report's filter and joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhall.sources import layouts
from tallyhall.sources.warehouse import Warehouse

BY_DUE_DATE_TABLE = "loans_by_due_date"

# Maps each bucketed table name to its source table and join key.
BUCKETED_TABLES = {
    "loans_by_student": ("loans", "student_id"),
    "loans_by_book": ("loans", "book_id"),
    "students_by_program": ("students", "program_id"),
}


def write_sorted_by_due_date(
    warehouse: Warehouse, loans: DataFrame, label: str | None = None
) -> DataFrame:
    """Write a copy of the loans sorted by ``due_at``, then ``returned_at``."""
    return layouts.write_sorted_by_time(
        warehouse, BY_DUE_DATE_TABLE, loans, ["due_at", "returned_at"], label
    )


def write_bucketed_by_join_keys(
    warehouse: Warehouse,
    loans: DataFrame,
    students: DataFrame,
    label: str | None = None,
) -> None:
    """Write each table in ``BUCKETED_TABLES``, bucketed by its join key."""
    source_dfs = {"loans": loans, "students": students}
    for table_name, (source, join_key) in BUCKETED_TABLES.items():
        layouts.write_bucketed_by_key(
            warehouse, table_name, source_dfs[source], join_key, label=label
        )


def count_rows_per_key(warehouse: Warehouse) -> DataFrame:
    """Count the rows per join key value in each bucketed table."""

    def count_by_key(table_name: str) -> DataFrame:
        table = layouts.open_bucketed_copy(warehouse, table_name)
        return table.per_key(lambda df: df.groupBy(table.key).count()).select(
            lit(table_name), "*"
        )

    count_dfs = map(count_by_key, BUCKETED_TABLES)
    return reduce(DataFrame.union, count_dfs).toDF("layout", "key_value", "row_count")
