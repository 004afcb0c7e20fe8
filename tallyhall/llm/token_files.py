"""Store token ids as Arrow stream files that a trainer can memory-map.

A dataset is a directory with ``shards/*.arrows`` and a Parquet ``manifest`` that lists them in
order. A shard holds concatenated documents, packed into fixed-length rows:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
- ``mask``: a fixed-size list of booleans, false for the padding at the end of a shard;
- ``documents``: the documents that end in the row, each with its end offset within the shard.

Every task attempt writes its own file, and only files listed in the manifest are committed, so
retried and speculative tasks cannot corrupt a dataset.
"""

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tallyhall.llm.tokens import ID_TYPE, Encoder
from tallyhall.llm.workers import ship_library
from tallyhall.sources import files

_DOCUMENT_ENDS_TYPE = pa.list_(pa.struct({"doc_id": pa.int64(), "end": pa.int64()}))
_SHARD_SCHEMA = "shard long, file string, n_tokens long, n_sequences long"


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    encoder: Encoder,
    sequence_length: int = 4096,
    rows_per_batch: int = 256,
    pad_id: int = 0,
) -> None:
    """Encode every ``text`` and write the ids as a new dataset, in ascending ``doc_id`` order.

    ``dataset_dir`` must be on storage that every executor can open with Arrow. A null or empty
    text encodes to just the end-of-document token. Null ids sort first, and rows with duplicate
    ids are all written, in a deterministic order. Other columns are ignored, and an empty input
    gives a dataset without shards.
    """
    ship_library(docs.sparkSession)
    shards_dir = files.join(
        files.qualify_path(docs.sparkSession, dataset_dir), "shards"
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        file_name = f"{shard_id:06d}-{files.generate_unique_name()}.arrows"
        id_type = encoder.narrowest_type()
        sequences = (
            _build_sequence_batch(
                ids.astype(id_type), doc_ends, chunk_start, sequence_length, pad_id
            )
            for chunk_start, ids, doc_ends in _chunk_token_stream(
                encoder.documents(batches), sequence_length * rows_per_batch
            )
        )
        if stats := _write_stream(files.join(shards_dir, file_name), sequences):
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "file": file_name, **stats}]
            )

    sort_keys = ["doc_id", xxhash64("text")]
    # Including the input partition id lets even identical rows be split across shards.
    partitioned = docs.select("doc_id", "text").repartitionByRange(
        *sort_keys, spark_partition_id()
    )
    # This unpartitioned window sees only one row per shard.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    manifest = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_shard, _SHARD_SCHEMA
    )
    manifest = manifest.withColumn("first_token", cumulative_tokens - col("n_tokens"))
    manifest.write.parquet(files.join(dataset_dir, "manifest"))


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each shard's ``shard``, ``file``, ``n_tokens``, ``n_sequences`` and ``first_token``."""
    return spark.read.parquet(files.join(dataset_dir, "manifest"))


def read_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read a dataset as rows of ``doc_id``, global token offset ``start``, and token ``ids``."""
    ship_library(spark)
    shards_dir = files.join(files.qualify_path(spark, dataset_dir), "shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                file_system, path = _resolve_filesystem(
                    files.join(shards_dir, shard["file"])
                )
                with file_system.open_input_stream(path) as stream:
                    yield from _reassemble_documents(
                        pa.ipc.open_stream(stream), shard["first_token"]
                    )

    manifest = read_manifest(spark, dataset_dir)
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(read_shards, "doc_id long, start long, ids binary")


class MemoryMappedShard:
    """Zero-copy random access to the sequences of a local shard."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._length = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and mask of the sequence at ``index``."""
        batch_idx, row_idx = divmod(range(self._length)[index], len(self._batches[0]))
        batch = self._batches[batch_idx]
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["mask"][row_idx].values,
        )


def _chunk_token_stream(
    documents: Iterable[tuple[int, np.ndarray]], chunk_size: int
) -> Iterator[tuple[int, np.ndarray, list[tuple[int, int]]]]:
    """Split the token stream into chunks of (start offset, ids, documents ending in the chunk)."""
    chunk_start = 0
    n_tokens = 0
    parts = []
    doc_ends = []
    for doc_id, ids in documents:
        n_tokens += len(ids)
        parts.append(ids)
        while n_tokens - chunk_start > chunk_size:
            buffer = np.concatenate(parts) if len(parts) > 1 else parts[0]
            yield chunk_start, buffer[:chunk_size], doc_ends
            chunk_start = chunk_start + chunk_size
            parts = [buffer[chunk_size:]]
            doc_ends = []
        doc_ends.append((doc_id, n_tokens))
    if parts:
        yield chunk_start, np.concatenate(parts), doc_ends


def _build_sequence_batch(
    ids: np.ndarray,
    doc_ends: list[tuple[int, int]],
    chunk_start: int,
    sequence_length: int,
    pad_id: int,
) -> pa.RecordBatch:
    padding = (0, -len(ids) % sequence_length)
    padded = np.pad(ids, padding, constant_values=pad_id)
    mask = np.pad(np.ones(len(ids), bool), padding)
    ends_by_row = [[] for _ in range(len(padded) // sequence_length)]
    for doc_id, end in doc_ends:
        ends_by_row[(end - 1 - chunk_start) // sequence_length].append((doc_id, end))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(padded), sequence_length
            ),
            "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), sequence_length),
            "documents": pa.array(ends_by_row, _DOCUMENT_ENDS_TYPE),
        }
    )


def _write_stream(uri: str, batches: Iterator[pa.RecordBatch]) -> dict[str, int]:
    """Write a shard and return its token and sequence counts. Empty input creates no file."""
    batch = next(batches, None)
    if batch is None:
        return {}
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    stats = {"n_tokens": 0, "n_sequences": 0}
    with file_system.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, batch.schema
    ) as writer:
        while batch is not None:
            writer.write_batch(batch)
            stats["n_tokens"] += batch["mask"].values.true_count
            stats["n_sequences"] += len(batch)
            batch = next(batches, None)
    return stats


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], first_token: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from a shard's packed sequences."""
    offset, parts = 0, []
    for batch in batches:
        parts.append(batch["input_ids"].values.filter(batch["mask"].values).to_numpy())
        completed_docs = batch["documents"].values
        if len(completed_docs):
            end_offsets = completed_docs.field("end").to_numpy()
            *documents, remainder = np.split(
                np.concatenate(parts, dtype=ID_TYPE), end_offsets - offset
            )
            yield pa.record_batch(
                {
                    "doc_id": completed_docs.field("doc_id"),
                    "start": first_token + np.append(offset, end_offsets[:-1]),
                    "ids": pa.array([ids.tobytes() for ids in documents], pa.binary()),
                }
            )
            offset, parts = end_offsets[-1], [remainder]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path. Hadoop paths are unescaped, but Arrow needs a valid URI."""
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))
