"""The fines and tier views, backed by serving tables loaded incrementally from new extracts.

Each table is partitioned by the year of the date its view filters on, and clustered by one of the
view's join keys. Batches are append-only, apart from occasional compaction of a year partition
with too many files.
"""

from datetime import date

from pyspark.sql import DataFrame

from tallyhall.consulting.tiers import publish_company_tiers
from tallyhall.lending.fine_views import publish_late_fines
from tallyhall.plans.run import count_output_rows
from tallyhall.sources.extracts import read_table
from tallyhall.sources.partitioning import YearAndKeyPartitioning
from tallyhall.sources.schemas import SCHEMAS
from tallyhall.sources.warehouse import Warehouse

REFERENCE_TABLES = ("students", "books", "companies", "code_labels", "rate_rules")
TABLE_LAYOUTS = {
    "loans": YearAndKeyPartitioning("due_at", "book_id"),
    "engagements": YearAndKeyPartitioning("ended_at", "company_id"),
}


class ServingViews:
    """Publishes ``late_fines`` and ``company_tiers`` over initially empty serving tables."""

    def __init__(self, warehouse: Warehouse, data_dir: str, as_of: date | None = None):
        warehouse.attach(data_dir, *REFERENCE_TABLES)
        self.copies = {
            source: warehouse.table(f"served_{source}", layout).ensure(SCHEMAS[source])
            for source, layout in TABLE_LAYOUTS.items()
        }
        publish_late_fines(warehouse, as_of, loans=self.copies["loans"].name)
        publish_company_tiers(
            warehouse, as_of, engagements=self.copies["engagements"].name
        )

    def add(self, batch: str, **rows: DataFrame) -> None:
        """Append ``loans`` and ``engagements``, skipping tables that already committed ``batch``."""
        for source, batch_df in rows.items():
            self.copies[source].append(batch_df, label=batch)


def serve_extracts(
    warehouse: Warehouse, data_dir: str, batch: str, as_of: date | None = None
) -> DataFrame:
    """Append a batch of new loans and engagements to the serving tables behind the two views.

    Returns the row count of each table.
    """
    views = ServingViews(warehouse, data_dir, as_of)
    views.add(
        batch,
        **{name: read_table(warehouse.spark, data_dir, name) for name in views.copies},
    )
    return count_output_rows(
        {table.name: table.read() for table in views.copies.values()}
    )
