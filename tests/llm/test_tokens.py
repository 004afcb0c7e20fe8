"""Tests for encoding, sequence packing and token files, using full-text tokenization as reference."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhall.llm import queries, tokens
from tallyhall.llm.packing import (
    Piece,
    pack_best_fit,
    merge_underfilled_bins,
    pack_documents,
    build_padded_sequences,
)
from tallyhall.llm.token_files import (
    MemoryMappedShard,
    read_documents,
    read_manifest,
    write_token_files,
)
from tallyhall.llm.tokens import Encoder
from tests.llm.corpus import documents, make_edge_case_rows, prose, read_table_rows
from tests.support import collect_sorted_rows, collect_rows

ENCODER = queries.build_default_encoder()
load_tokenizer = cache(Tokenizer.from_file)


def ids_of(text, encoder=ENCODER):
    encoding = load_tokenizer(encoder.path).encode(text or "", add_special_tokens=False)
    return [*encoding.ids, encoder.end_id]


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def make_pieces(lengths):
    return [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def layout(bins):
    return [[(piece.doc_id, len(piece.ids)) for piece in bin_.pieces] for bin_ in bins]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    monkeypatch.setattr(tokens, "TEXT_BYTES_AT_ONCE", 300)
    rng = random.Random(0)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85\u00a0\u0301'.!aAéΣ1",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = [text for _, text in make_edge_case_rows()]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    encoder = Encoder.from_folder(name, end_id=2)
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    encoded = [ids.tolist() for _, ids in encoder.documents([batch])]
    assert encoded == [ids_of(text, encoder) for text in texts]


@pytest.mark.parametrize(
    "bits",
    [
        [
            *" \n,.'IJWaszé\u0307\u030a\u030c",
            " J",
            " <|Endoftext|>",
            "<|endoftext|>",
            "The",
            "'S",
        ],
        [*"  aZéßİΣǅ漢ʰ\u0958\u1100\u1161", "the"],
        [*"  aZéß漢", "the"],
    ],
    ids=["capitals and marks", "letters that normalise", "plain letters"],
)
def test_simple_word_fast_paths_preserve_token_ids(monkeypatch, bits):
    monkeypatch.setattr(tokens, "TEXT_BYTES_AT_ONCE", 200)
    rng = random.Random(1)
    texts = ["".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(3000)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    assert [ids.tolist() for _, ids in ENCODER.documents([batch])] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("text", [None, "", "A", "a.", " A"])
def test_encodes_batch_with_single_short_text(text):
    batch = pa.record_batch({"doc_id": [1], "text": pa.array([text], pa.string())})
    assert [ids.tolist() for _, ids in ENCODER.documents([batch])] == [ids_of(text)]


def test_cased_tokenizer_preserves_case_and_punctuation(tmp_path):
    cased_tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "the": 1, "The": 3, "end": 4, "end.": 5}, "?")
    )
    cased_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    cased_tokenizer.save(str(tmp_path / "cased.json"))
    encoder = Encoder.from_folder("cased.json", 2, str(tmp_path))
    batch = pa.record_batch({"doc_id": [1], "text": ["the end The end."]})
    assert [ids.tolist() for _, ids in encoder.documents([batch])] == [[1, 4, 3, 5, 2]]


def test_best_fit_picks_tightest_bin_and_emits_fullest():
    bins = pack_best_fit(
        make_pieces([5, 7, 2, 6, 4]), capacity=10, open_windows=2, max_padding=1
    )
    assert layout(bins) == [[(1, 7), (2, 2)], [(3, 6), (4, 4)], [(0, 5)]]


def test_best_fit_fills_underfilled_bins_and_splits_long_documents():
    bins = pack_best_fit(
        make_pieces([6, 7, 23]), capacity=10, open_windows=1, max_padding=1
    )
    assert layout(bins) == [[(0, 6), (1, 4)], [(2, 10)], [(2, 10)], [(1, 3), (2, 3)]]


def test_merge_leaves_at_most_one_underfilled_bin():
    underfilled_bins = pack_best_fit(
        make_pieces([8, 7, 6]), capacity=10, open_windows=3, max_padding=0
    )
    assert layout(merge_underfilled_bins(underfilled_bins, 0)) == [
        [(0, 8), (2, 2)],
        [(1, 7), (2, 3)],
        [(2, 1)],
    ]


def test_packing_keeps_each_token_of_edge_case_rows_exactly_once(spark):
    rows = make_edge_case_rows() + [(100 + n, prose(n, n)) for n in range(60)]
    pieces_df = pack_documents(
        documents(spark, rows).repartition(3), ENCODER, 128, 4, 2
    )
    token_counts = Counter(
        (doc_id, start + index, token)
        for doc_id, start, ids in collect_rows(pieces_df, "doc_id", "start", "ids")
        for index, token in enumerate(np.frombuffer(ids, "<u4").tolist())
    )
    assert token_counts == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(ids_of(text))
    )

    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "ids"
    ):
        assert 4 * offset == len(sequences[sequence_id])
        sequences[sequence_id] += ids
    assert sum(not 126 <= len(ids) / 4 <= 128 for ids in sequences.values()) <= 1
    padded = dict(
        collect_rows(
            build_padded_sequences(pieces_df, 128, pad_id=9), "sequence_id", "ids"
        )
    )
    assert padded == {
        key: (ids + ids_to_bytes([9] * 128))[:512] for key, ids in sequences.items()
    }


def test_packed_pieces_cover_documents_with_little_padding(spark, medium_data):
    texts = dict(read_table_rows(spark, medium_data, "documents", "doc_id", "text"))
    expected = {doc_id: ids_of(text) for doc_id, text in texts.items()}
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for piece in (
        queries.packed_pieces(spark, medium_data).orderBy("doc_id", "start").collect()
    ):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_to_bytes(ids[piece.start :][: piece.length])
        )
        tokens_per_doc[piece.doc_id] += piece.length
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(tokens_per_sequence.values()) <= 4096
    assert tokens_per_sequence.total() > 0.99 * 4096 * len(tokens_per_sequence)


def test_token_files_round_trip_with_zero_copy_memory_mapping(
    spark, tmp_path, large_data_plans
):
    rows = make_edge_case_rows() + [(100 + n, prose(n, n)) for n in range(60)]
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, rows), str(output_dir), ENCODER, 16, rows_per_batch=3
    )
    # An orphan file from a failed task is not in the manifest, so it is never read.
    (output_dir / "shards" / "000000-lost.arrows").write_bytes(b"half written")

    expected, token_stream = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        expected.append((doc_id, len(token_stream), ids_to_bytes(ids_of(text))))
        token_stream += ids_of(text)
    assert (
        collect_rows(read_documents(spark, str(output_dir)).orderBy("start"))
        == expected
    )

    manifest = read_manifest(spark, str(output_dir)).orderBy("shard").collect()
    mapped_ids = []
    assert len(manifest) > 1
    for entry in manifest:
        shard = MemoryMappedShard(str(output_dir / "shards" / entry.file))
        assert len(shard) == entry.n_sequences
        for ids, mask in shard:
            assert (len(ids), ids.dtype, ids.flags.owndata) == (16, np.uint16, False)
            mapped_ids += ids[mask.to_pylist()].tolist()
    assert mapped_ids == token_stream


def test_token_file_contents_match_source_documents(spark, small_data):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(spark, small_data, "documents", "doc_id", "text")
    ):
        ids = ids_of(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_file_contents(spark, small_data)) == expected
    )


def test_empty_input_produces_no_pieces_or_shards(spark, tmp_path):
    assert pack_documents(documents(spark, []), ENCODER).collect() == []
    write_token_files(documents(spark, []), str(tmp_path), ENCODER)
    assert read_documents(spark, str(tmp_path)).collect() == []
