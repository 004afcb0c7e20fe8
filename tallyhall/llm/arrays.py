"""NumPy and Arrow helpers for work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit integers one to one, so that every bit affects every other."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def tokenize_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in one array, and the bounds of each text's words in it."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.greater(pc.binary_length(parts.values), 0)
    blanks = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    bounds = parts.offsets.to_numpy()
    encoded = pc.dictionary_encode(parts.values)
    return encoded.filter(is_word), bounds - np.searchsorted(blanks, bounds)


def split_batches(
    batches: Iterator[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds about ``text_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, starts, counts = np.unique(
            lengths_to_offsets(sizes)[:-1] // text_bytes,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, counts)
