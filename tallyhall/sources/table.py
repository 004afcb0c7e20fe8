"""Parquet tables with atomic, retry-safe writes.

Each write goes to a new folder. A small commit log entry then lists the folders that make up the
table, so a job that fails mid-write leaves the table unchanged. Files are never overwritten.
Only one writer per table is supported at a time: concurrent writers are detected only on file
systems where rename fails if the destination exists.

A write may include a ``label``, an idempotency key that is stored with the commit. Later writes
with the same label are skipped, so a restarted job can rerun its steps without duplicating
results such as payments.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from tallyhall.functions.columns import ColumnOrName, as_column
from tallyhall.sources import files
from tallyhall.sources.catalog import unregister_partitions, register_partitions
from tallyhall.sources.commits import CommitLog

PARTITION = "_partition"

# Once a partition has this many folders, the next append compacts the small ones.
MAX_FOLDERS = 32

_UNPARTITIONED_KEY = ""

PartitionFolders = dict[str, list[str]]


class TableExistsError(ValueError):
    """Raised when a table with the given name already exists."""


class TableNotFoundError(LookupError):
    """Raised when no table with the given name exists."""


class ForeignCheckpointError(RuntimeError):
    """Raised when a stream's checkpoint does not match the one used to write its table."""


class StreamBatch(NamedTuple):
    """Commit label for a micro-batch. Batch IDs only increase, so tables store just the latest."""

    query_id: str
    number: int


CommitLabel = str | StreamBatch | None


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: StructType | None = None
    folders: PartitionFolders = field(default_factory=dict)
    labels: Sequence[str] = ()
    batch: StreamBatch | None = None

    def has(self, label: CommitLabel) -> bool:
        if not isinstance(label, StreamBatch):
            return label in self.labels
        if self.batch is None and not self.folders:
            return False
        if (
            self.batch is None
            or self.batch.query_id != label.query_id
            or label < self.batch
        ):
            raise ForeignCheckpointError(
                "The table holds rows that this checkpoint does not know of. Restore the stream's"
                " own checkpoint, or rebuild the table in a new warehouse."
            )
        return label == self.batch

    def live_folders(self) -> list[str]:
        return [folder for folders in self.folders.values() for folder in folders]


class Table:
    """A table stored under ``root/name`` and queryable in SQL as ``sql_name``.

    ``partition_by`` defines partitions that can be read and rewritten independently. It must have
    bounded cardinality (for example, a month) and be the same every time the table is opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        partition_by: ColumnOrName | None = None,
        sql_name: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self._root = root
        self._partition_by = partition_by
        self._sql_name = sql_name
        self._log = CommitLog(spark, files.join(root, name))
        # Maps each folder written by this instance to when it was first seen to be superseded.
        self._written: dict[str, float | None] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even if it is empty."""
        return self._version().number > 0

    def has_applied(self, label: CommitLabel) -> bool:
        """Return whether a write with this label has been committed."""
        return self._version().has(label)

    def partitions(self) -> list[str]:
        """Return the table's partition values as sorted strings."""
        return sorted(self._existing_version().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values for the rows in ``df``."""
        if self._partition_by is None:
            return [_UNPARTITIONED_KEY]
        return [
            value for (value,) in df.select(self._partition_text()).distinct().collect()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the committed rows. Later writes do not affect the result."""
        return self._read(self._existing_version(), partitions)

    def ensure(self, schema: StructType | str) -> Table:
        """Create an empty table if it does not already exist."""
        version = self._version()
        if not version.number:
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._commit(version, parsed_schema, {}, None)
        return self

    def create(self, df: DataFrame, label: CommitLabel = None) -> None:
        """Create the table from ``df``. Fails without writing if the table already exists."""
        version = self._version()
        if version.has(label):
            return
        if version.number:
            raise TableExistsError(self.name)
        self._commit(version, df.schema, self._write(df), label)

    def replace(self, df: DataFrame, label: CommitLabel = None) -> None:
        """Overwrite the table with ``df``, creating it if necessary."""
        version = self._version()
        if not version.has(label):
            self._commit(version, df.schema, self._write(df), label)

    def adopt(self, folders: Sequence[str], schema: StructType) -> None:
        """Commit existing Parquet folders under ``root`` as the table's entire contents."""
        self._commit(self._version(), schema, {_UNPARTITIONED_KEY: list(folders)}, None)

    def append(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        label: CommitLabel = None,
    ) -> None:
        """Append rows to an existing table.

        If ``columns`` is given, values map to those columns by position; otherwise they are
        matched by name. Missing columns are filled with null.
        """
        if columns is not None:
            if len(columns) != len(df.columns):
                raise ValueError(
                    f"{len(columns)} columns listed for {len(df.columns)} values"
                )
            df = df.toDF(*columns)
        self._add(self._existing_version(), df, label)

    def extend(
        self, build_rows: Callable[[DataFrame], DataFrame], label: CommitLabel = None
    ) -> None:
        """Append ``build_rows(existing_df)``. Like all writes, this assumes a single writer."""
        version = self._existing_version()
        if not version.has(label):
            self._add(version, build_rows(self._read(version, None)), label)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        label: CommitLabel = None,
    ) -> None:
        """Overwrite the given partitions (all by default) with ``transform(existing_df)``."""
        version = self._existing_version()
        if version.has(label):
            return
        target_partitions = version.folders if partitions is None else partitions
        retained = {
            key: folders
            for key, folders in version.folders.items()
            if key not in target_partitions
        }
        transformed_df = _conform_to_schema(
            transform(self._read(version, partitions)), version.schema
        )
        written = self._write(transformed_df, retained)
        if conflicts := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"Rows fall in stored partitions that are not rewritten: {conflicts}"
            )
        self._commit(version, version.schema, retained | written, label)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: CommitLabel = None,
    ) -> None:
        """Rewrite only the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        if not self.has_applied(label) and (
            affected_partitions := self.partitions_of(updates_df)
        ):
            self.rewrite(
                lambda existing_df: merge_fn(existing_df, updates_df),
                affected_partitions,
                label,
            )

    def publish(self) -> None:
        """Register the latest committed version in the catalog under the table's SQL name."""
        if self._sql_name is None:
            return
        version = self._existing_version()
        folders = version.live_folders()
        derived_columns = self._derived_columns()
        register_partitions(
            self.spark,
            self._sql_name,
            self._root,
            folders,
            version.schema,
            derived_columns,
        )

    def release(self, retention: timedelta) -> None:
        """Delete folders written by this instance once they have been superseded for ``retention``.

        ``retention`` must exceed the longest-running read. Folders from earlier runs are never
        deleted.
        """
        version = self._existing_version()
        now = time.monotonic()
        superseded = self._written.keys() - version.live_folders()
        self._written |= {
            folder: now for folder in superseded if self._written[folder] is None
        }
        expired = [
            folder
            for folder in superseded
            if now - self._written[folder] >= retention.total_seconds()
        ]
        if expired and self._sql_name:
            unregister_partitions(
                self.spark, self._sql_name, self._root, expired, version.schema
            )
        for folder in expired:
            files.remove_folder(self.spark, files.join(self._root, folder))
            del self._written[folder]

    def _derived_columns(self) -> list[str]:
        return []

    def _version(self) -> _TableVersion:
        version_number, entry = self._log.latest()
        if entry is None:
            return _TableVersion()
        schema = StructType.fromJson(entry["schema"])
        batch = StreamBatch(*entry["batch"]) if entry.get("batch") else None
        return _TableVersion(
            version_number, schema, entry["folders"], entry["labels"], batch
        )

    def _existing_version(self) -> _TableVersion:
        version = self._version()
        if not version.number:
            raise TableNotFoundError(self.name)
        return version

    def _partition_text(self) -> Column:
        partition_value = as_column(self._partition_by).cast("string")
        return when(partition_value != "", partition_value).otherwise("none")

    def _read(
        self, version: _TableVersion, partitions: Collection[str] | None
    ) -> DataFrame:
        paths = [
            files.join(self._root, folder)
            for key, folders in version.folders.items()
            if partitions is None or key in partitions
            for folder in folders
        ]
        return self.spark.read.schema(version.schema).parquet(*paths)

    def _add(self, version: _TableVersion, df: DataFrame, label: CommitLabel) -> None:
        if version.has(label):
            return
        df = _conform_to_schema(df, version.schema)
        retained_counts = {
            key: self._count_settled(folders)
            for key, folders in version.folders.items()
        }
        retained = {
            key: version.folders[key][:count]
            for key, count in retained_counts.items()
            if count
        }
        to_compact = {
            key: version.folders[key][count:] for key, count in retained_counts.items()
        }
        if any(to_compact.values()):
            df = self._read(replace(version, folders=to_compact), None).unionByName(df)
        updated = {
            key: retained.get(key, []) + folders
            for key, folders in self._write(df, retained).items()
        }
        self._commit(version, version.schema, retained | updated, label)

    def _count_settled(self, folders: list[str]) -> int:
        """Return how many of a partition's oldest folders to exclude from compaction.

        Below ``MAX_FOLDERS`` nothing is compacted. Otherwise, compaction starts at the first
        folder that is no larger than all newer folders combined.
        """
        if len(folders) < MAX_FOLDERS:
            return len(folders)
        sizes = [
            files.size(self.spark, files.join(self._root, folder)) for folder in folders
        ]
        candidate_indexes = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return next(candidate_indexes, len(folders) - 1)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance to write small partitions as one file and split large ones across tasks."""
        return df.hint("rebalance", PARTITION)

    def _write(
        self, df: DataFrame, retained_partitions: Collection[str] = ()
    ) -> PartitionFolders:
        """Write ``df`` to a new folder and return the uncommitted folders by partition.

        ``retained_partitions`` lists the partitions whose existing folders stay in the table.
        """
        folder = files.join(self.name, files.generate_unique_name())
        path = files.join(self._root, folder)
        if self._partition_by is None:
            df.write.parquet(path)
            self._written[folder] = None
            return {_UNPARTITIONED_KEY: [folder]}
        partitioned_df = self._arrange(df.withColumn(PARTITION, self._partition_text()))
        partitioned_df.write.partitionBy(PARTITION).parquet(path)
        prefix = f"{PARTITION}="
        folder_by_partition = {
            unquote(name.removeprefix(prefix)): files.join(folder, name)
            for name in files.list_names(self.spark, path)
            if name.startswith(prefix)
        }
        self._written |= dict.fromkeys(folder_by_partition.values())
        return {key: [subfolder] for key, subfolder in folder_by_partition.items()}

    def _commit(
        self,
        base_version: _TableVersion,
        schema: StructType,
        folders: PartitionFolders,
        label: CommitLabel,
    ) -> None:
        if _UNPARTITIONED_KEY in folders and len(folders) > 1:
            raise ValueError(f"{self.name} was made with another partition_by")
        entry = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "labels": (
                [*base_version.labels, label]
                if isinstance(label, str)
                else list(base_version.labels)
            ),
            "batch": label if isinstance(label, StreamBatch) else base_version.batch,
        }
        self._log.add(entry, after=base_version.number)
        self.publish()


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    if len(set(df.columns)) != len(df.columns):
        raise ValueError(f"A column is listed twice in {df.columns}")
    if unknown_columns := [
        column for column in df.columns if column not in schema.names
    ]:
        raise ValueError(f"The table has no columns named {unknown_columns}")
    return df.to(schema.toNullable())
