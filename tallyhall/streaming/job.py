"""Base class for streaming jobs that write each micro-batch to a table exactly once."""

import json
from abc import ABC, abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhall.sources import files
from tallyhall.sources.extracts import read_stream, read_tables
from tallyhall.sources.partitioning import Partitioning
from tallyhall.sources.scratch import cached
from tallyhall.sources.table import StreamBatch, Table
from tallyhall.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Incrementally update the table ``name`` from new files in the input table ``source``.

    After a failure, Spark replays the incomplete micro-batch. Each commit is labelled with its
    batch ID, so commits that already succeeded are skipped. The label also includes the
    checkpoint's query ID, and a table rejects batches from any other checkpoint. If the checkpoint
    is lost, the job therefore fails instead of skipping or duplicating rows.

    A running job deletes the folders it wrote once they have been superseded for ``retention``,
    which must exceed the longest-running read.
    """

    name: ClassVar[str]
    source: ClassVar[str]
    schema: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    retention = timedelta(hours=6)

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self.warehouse = warehouse
        self.data_dir = data_dir
        self.table = warehouse.table(self.name, self.partition_by()).ensure(self.schema)
        self._checkpoint = warehouse.path(self.name, "checkpoint")
        self._states: dict[str, Table] = {}

    def partition_by(self) -> Partitioning:
        """Return the table's partitioning, which lets a batch rewrite only affected partitions."""
        return None

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations to the input before it is written."""

    @abstractmethod
    def store(self, batch_df: DataFrame, label: StreamBatch) -> None:
        """Commit one transformed micro-batch, using ``label`` as the idempotency key."""

    def standing(self, *table_names: str) -> list[DataFrame]:
        """Read the current contents of static (non-streaming) input tables."""
        return read_tables(self.warehouse.spark, self.data_dir, *table_names)

    def state(
        self, name: str, template_df: DataFrame, partition_by: Partitioning
    ) -> Table:
        """Get or create a table with ``template_df``'s schema to hold state between batches."""
        if name not in self._states:
            table = self.warehouse.private_table(f"{self.name}/{name}", partition_by)
            self._states[name] = table.ensure(template_df.schema)
        return self._states[name]

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query with the trigger interval ``every``, such as ``"5 minutes"``.

        Without an interval, the query processes all currently available files and then stops.
        """
        stream_df = read_stream(
            self.warehouse.spark, self.data_dir, self.source, files_per_batch
        )
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._store_batch)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files and return the contents of the output table."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.table.read()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata = files.read_text(
            self.warehouse.spark, files.join(self._checkpoint, "metadata")
        )
        with cached(batch_df):
            # Spark commits streaming state only if the whole batch is evaluated, even on a replay.
            batch_df.count()
            self.store(batch_df, StreamBatch(json.loads(metadata)["id"], batch_id))
        for table in (self.table, *self._states.values()):
            table.release(self.retention)
