"""Encode texts as token ids on the executors.

In DataFrames, ids are stored as a single binary value of little-endian unsigned 32-bit integers,
which avoids per-element serialization in Spark.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhall.llm.arrays import lengths_to_offsets, split_batches, tokenize_words

ID_TYPE = np.dtype("<u4")
TEXT_BYTES_AT_ONCE = 4 * 2**20
CACHED_WORDS = 1_500_000

_WORDS_PER_CALL = 400
_ID_LISTS = pa.list_(pa.uint32())
_SPACING_PROBE = " It's  42, or\tso...\n\nÉté\r\n(x)\x0b-\x0c'll do "
_SPELLING_PROBE = " The end. It's Señor Inn, I said, e.g. at x.org,'s so..."
# Lowest UTF-8 lead byte of any combining accent.
_FIRST_ACCENT_BYTE = 0xCC


@dataclass(frozen=True)
class Encoder:
    """A ``tokenizers`` file, present on every executor, and the end-of-document token id."""

    path: str
    end_id: int

    @classmethod
    def from_folder(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Encoder":
        """Create an encoder for a file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    def narrowest_type(self) -> np.dtype:
        """Return uint16 if it can hold every token id, otherwise uint32."""
        max_id = max(_load_tokenizer(self.path).largest_id, self.end_id)
        return np.dtype("<u2") if max_id < 2**16 else ID_TYPE

    def documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row's ``doc_id`` and the ids of its full ``text``, with ``end_id`` appended."""
        for batch in split_batches(batches, TEXT_BYTES_AT_ONCE):
            ids, offsets = _load_tokenizer(self.path).encode(batch["text"])
            for doc_id, doc_tokens in zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                yield doc_id, np.append(doc_tokens, ID_TYPE.type(self.end_id))


class _CachingTokenizer:
    """Caches token ids per word when the tokenizer discards whitespace between words.

    Nearly every word in a corpus is a cache hit, which makes this several times faster than
    encoding full texts. Tokenizers that preserve whitespace bypass the cache. If normalization
    changes no ids, ``word``, ``Word``, ``word,`` and ``word.`` share one cache entry.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._by_word = self._same_ids(
            pa.array([_SPACING_PROBE]), pa.array(_SPACING_PROBE.split())
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [
                _SPELLING_PROBE,
                *(f" {token} {token.capitalize()}" for token in added_tokens),
            ]
        )
        self._by_plain_word = self._same_ids(probe, _normalize_words(probe))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offsets into it."""
        if not self._by_word:
            encoded = self._encode_each(texts.fill_null(""))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words, word_offsets = tokenize_words(
            _normalize_words(texts) if self._by_plain_word else texts
        )
        encoded = self._look_up(words.dictionary.cast(pa.string())).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[word_offsets]

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if len(self._words) > CACHED_WORDS:
            # Frequent words tend to be cached early, so keep the oldest entries and evict the rest.
            n_retained = CACHED_WORDS // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        matches = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[
            pc.sort_indices(pc.utf8_is_alpha(distinct_words.take(misses))).to_numpy()
        ]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        new_ids = map(self._encode_words, _iter_word_batches(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode a batch of words as one string, which is cheaper than one call per word.

        Character offsets map tokens back to words. They are costly to track, so all-alphabetic
        batches are split on end-of-word tokens instead, provided each word has exactly one.
        """
        joined = " ".join(words.to_numpy(zero_copy_only=False))
        if self._ends_word.any() and not pc.utf8_is_alpha(words).false_count:
            ids = self._encode_each(pa.array([joined])).values
            word_ends = 1 + np.flatnonzero(self._ends_word[ids.to_numpy()])
            if len(word_ends) == len(words):
                return pa.ListArray.from_arrays(np.append(0, word_ends), ids)
        encoding = self._tokenizer.encode(joined, add_special_tokens=False)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        return pa.ListArray.from_arrays(token_offsets, np.array(encoding.ids, ID_TYPE))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)

    def _same_ids(self, texts: pa.Array, other_texts: pa.Array) -> bool:
        return self._encode_each(texts).values == self._encode_each(other_texts).values


def _normalize_words(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial A-Z, and insert a space between a-z and a following comma or period.

    A capital followed by a combining accent is left unchanged, since its lowercase form may
    compose differently.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    chars = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].copy()
    offsets = offsets - offsets[0]

    upper_indices = 1 + np.flatnonzero(_in_char_range(chars[1:-1], "A", "Z"))
    is_word_start = np.isin(chars[upper_indices - 1], list(b" \n"))
    chars[
        upper_indices[is_word_start & (chars[upper_indices + 1] < _FIRST_ACCENT_BYTE)]
    ] += ord("a") - ord("A")

    punct_indices = 1 + np.flatnonzero(
        (chars[1:] == ord(",")) | (chars[1:] == ord("."))
    )
    insert_indices = punct_indices[_in_char_range(chars[punct_indices - 1], "a", "z")]
    new_offsets = offsets + np.searchsorted(insert_indices, offsets)
    new_chars = np.insert(chars, insert_indices, ord(" "))
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(new_chars)
    )


def _in_char_range(chars: np.ndarray, first: str, last: str) -> np.ndarray:
    return (chars >= ord(first)) & (chars <= ord(last))


def _iter_word_batches(words: pa.Array) -> Iterator[pa.Array]:
    return (
        words.slice(start, _WORDS_PER_CALL)
        for start in range(0, len(words), _WORDS_PER_CALL)
    )


@lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> _CachingTokenizer:
    """Load the tokenizer once per Python worker and reuse it across tasks."""
    # A task has one core, but by default the tokenizer starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingTokenizer(path)
