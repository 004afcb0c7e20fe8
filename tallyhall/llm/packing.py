"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition streams its documents through a fixed number of open bins, so neither memory use nor
shuffle volume grows with partition size. Only bins left underfilled at the end are shuffled, to be
merged.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhall.llm.tokens import ID_TYPE, Encoder
from tallyhall.llm.workers import ship_library
from tallyhall.sources.scratch import materialize

PARTITIONS_PER_MERGE = 4

_SEQUENCE_BITS = 32
_BINS_PER_BATCH = 256
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)
_get_free_space = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class Bin:
    """A training sequence being packed, with ``room`` tokens of free space."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece | None:
        """Add as much of ``piece`` as fits, and return the remainder, if any."""
        head = piece.ids[: self.room]
        tail = piece.ids[self.room :]
        self.pieces.append(piece._replace(ids=head))
        self.room -= len(head)
        return (
            piece._replace(start=piece.start + len(head), ids=tail)
            if len(tail)
            else None
        )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 4096,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize each ``text`` and pack the token ids into sequences of at most ``capacity``.

    Returns one row per piece: ``doc_id``, ``start`` within its document, ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Sequence ids are unique
    but not consecutive. A document is split only if it exceeds the capacity, or to fill a bin
    that would close with more than ``max_padding`` padding tokens. At most one sequence per
    ``PARTITIONS_PER_MERGE`` partitions has more padding than that.

    A null or empty text is encoded as just the EOS token. Every row is packed, including rows with
    null or duplicate ids. Other columns are ignored, and empty input gives no pieces.
    """
    if open_windows < 1 or not 0 <= max_padding < capacity:
        raise ValueError("Packing needs an open window, and padding below the capacity")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            Piece(doc_id, 0, len(ids), ids)
            for doc_id, ids in encoder.documents(batches)
        )
        bins = pack_best_fit(pieces, capacity, open_windows, max_padding)
        numbered_bins = enumerate(
            bins, TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
        while chunk := list(islice(numbered_bins, _BINS_PER_BATCH)):
            yield _bins_to_batch(chunk, max_padding)

    def merge_group(rows: pa.Table) -> pa.Table:
        bins = _rows_to_bins(rows, capacity)
        merged = merge_underfilled_bins(bins.values(), max_padding)
        return pa.table(_bins_to_batch(zip(bins, merged), max_padding))

    ship_library(docs.sparkSession)
    schema = from_arrow_schema(_PIECE_SCHEMA)
    # Materialize so that closed and leftover bins come from the same attempt of each task.
    packed = materialize(
        docs.select("doc_id", "text").mapInArrow(pack_partition, schema)
    )
    group_id = floor(shiftright("sequence_id", _SEQUENCE_BITS) / PARTITIONS_PER_MERGE)
    merged = (
        packed.where("leftover").groupBy(group_id).applyInArrow(merge_group, schema)
    )
    return packed.where("NOT leftover").unionByName(merged).drop("leftover")


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into ``sequence_id``, ``ids`` padded to capacity, and ``piece_lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(ID_TYPE.type(pad_id).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int, max_padding: int
) -> Iterator[Bin]:
    """Put each piece in the fullest bin that fits it.

    If none fits and ``open_windows`` bins are already open, emit the fullest to make space.
    """
    open_bins: list[Bin] = []
    for piece in pieces:
        while piece is not None:
            best_fit_idx = bisect_left(open_bins, len(piece.ids), key=_get_free_space)
            if best_fit_idx < len(open_bins):
                target_bin = open_bins.pop(best_fit_idx)
            elif len(open_bins) < open_windows or len(piece.ids) >= capacity:
                target_bin = Bin(capacity)
            elif open_bins[0].room > max_padding:
                target_bin = open_bins.pop(0)
            else:
                yield open_bins.pop(0)
                target_bin = Bin(capacity)
            piece = target_bin.take(piece)
            if target_bin.room:
                insort(open_bins, target_bin, key=_get_free_space)
            else:
                yield target_bin
    yield from open_bins


def merge_underfilled_bins(bins: Iterable[Bin], max_padding: int) -> Iterator[Bin]:
    """Fill the fullest bins from the emptiest until at most one exceeds ``max_padding``."""
    pending = deque(sorted(bins, key=_get_free_space))
    while pending:
        target_bin = pending.popleft()
        while pending and target_bin.room > max_padding:
            source_bin = pending[-1]
            piece = source_bin.pieces.pop()
            source_bin.room += len(piece.ids)
            if remainder := target_bin.take(piece):
                source_bin.take(remainder)
            if not source_bin.pieces:
                pending.pop()
        yield target_bin


def _bins_to_batch(bins: Iterable[tuple[int, Bin]], max_padding: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, packed_bin in bins:
        offset = 0
        leftover = packed_bin.room > max_padding
        for doc_id, start, doc_tokens, ids in packed_bin.pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    ids.tobytes(),
                    doc_tokens,
                    sequence_id,
                    offset,
                    leftover,
                )
            )
            offset += len(ids)
    return pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)


def _rows_to_bins(rows: pa.Table, capacity: int) -> dict[int, Bin]:
    bins: dict[int, Bin] = {}
    for row in rows.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    ).to_pylist():
        ids = np.frombuffer(row["ids"], ID_TYPE)
        target_bin = bins.setdefault(row["sequence_id"], Bin(capacity))
        target_bin.take(Piece(row["doc_id"], row["start"], row["doc_tokens"], ids))
    return bins
