"""Detect secrets in text with regex patterns and a neural classifier for the other candidates.

A single pass over the texts materializes each document's pattern matches and its candidates with
their context. Training and scoring read only that result, and no shuffle is needed.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, when
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhall.llm.arrays import split_batches
from tallyhall.llm.char_network import Finding
from tallyhall.llm.secret_model import CONTEXT_CHARS, SecretModel
from tallyhall.llm.texts import null_to_empty
from tallyhall.llm.workers import ship_library
from tallyhall.sources.scratch import materialize

LEARNED_KIND = "learned"

# Maps each kind of secret to (regex, minimum secret length). The full match is the reported span,
# and the last capture group is the secret itself.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"""([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

_TEXT_BYTES_PER_BATCH = 4 * 2**20
# A candidate is a run of eight or more key characters that is not a plain word.
_KEY_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w+/.-])(?=[\w+/.-]{8})(?!(?:[A-Z]?[a-z]++|[A-Z]++)\.*+(?![\w+/-]))"
    r"[\w+/.-]{7,}[\w+/-]={0,2}",
    re.ASCII,
)
# Values of eight or more arbitrary characters are also candidates: quoted assignments, unquoted
# assignments up to the next whitespace, and quoted strings without whitespace.
_ASSIGNED_VALUE_PATTERN = re.compile(
    r"""[:=](?!//)[\x20\t]*+(?:"((?:[^"\\\n]|\\.){8,}+)"|'((?:[^'\\\n]|\\.){8,}+)'"""
    r"""|([^\s"']{7,}[^\s"',;.]))"""
)
_QUOTED_VALUE_PATTERN = re.compile(r""""([^\s"]{8,}+)(?=")|'([^\s']{8,}+)(?=')""")
# Numbers, addresses, dates and word-based identifiers, which are labelled as negative examples.
_BENIGN_PATTERN = (
    r"^([0-9+/.-]+|/*(?:(?:[A-Z]?[a-z]{1,24}[0-9]?|[0-9]{1,4})(?:[_./-]+|\z)){2,8})\z"
)

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_CANDIDATE_FIELDS = {"start": pa.int64()} | dict.fromkeys(Finding._fields, pa.string())
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "spans": pa.list_(pa.struct(_SPAN_FIELDS))}
)
_SCAN_SCHEMA = _RESULT_SCHEMA.append(
    pa.field(
        "candidates", pa.list_(pa.struct(_CANDIDATE_FIELDS | {"is_proven": pa.bool_()}))
    )
)


def scan_secrets(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` of ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points, and spans are ordered by start and then by kind. An ``assign``
    span runs from the key name, such as ``token``, to the end of the value. The model adds
    ``learned`` spans for candidates that no pattern confirms, and never removes a span.
    If ``model`` is omitted, one is trained on this corpus using ``assign_weak_labels``.

    A null or empty text has no spans. Every row gets a result, even with a null or duplicate id.
    Other columns are ignored, and an empty input gives an empty result.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    scanned = materialize(
        texts.mapInArrow(_scan_batches, from_arrow_schema(_SCAN_SCHEMA))
    )
    fitted_model = model or SecretModel.fit(
        assign_weak_labels(scanned.select(inline("candidates")))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _add_model_spans(batch, fitted_model)

    return scanned.mapInArrow(score_batches, from_arrow_schema(_RESULT_SCHEMA))


def assign_weak_labels(candidates: DataFrame) -> DataFrame:
    """Add ``is_secret``: true if a pattern confirms it, false if clearly benign, otherwise null."""
    label = when(col("is_proven"), True).when(
        col("value").rlike(_BENIGN_PATTERN), False
    )
    return candidates.withColumn("is_secret", label)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
        texts = batch["text"].to_pylist()
        spans, secret_ranges = [[] for _ in texts], [[] for _ in texts]
        for kind, (pattern, min_length) in PATTERNS.items():
            # Prefilter with Arrow: it is much faster and has no false negatives, but gives no offsets.
            for row_idx in pc.indices_nonzero(
                pc.match_substring_regex(batch["text"], pattern)
            ):
                for match in re.finditer(pattern, texts[row_idx], re.ASCII):
                    start, end = match.span(match.lastindex)
                    if end - start >= min_length:
                        spans[row_idx].append((kind, *match.span()))
                        secret_ranges[row_idx].append((start, end))
        candidates = [
            list(_candidates(text, ranges))
            for text, ranges in zip(texts, secret_ranges)
        ]
        yield pa.record_batch([batch["doc_id"], spans, candidates], schema=_SCAN_SCHEMA)


def _candidates(text: str, secret_ranges: list[tuple[int, int]]) -> Iterator[tuple]:
    """Yield each candidate with its context and whether it lies within a confirmed secret.

    Candidates are ordered by start, longest first, so enclosing spans precede nested ones.
    """
    pending_ranges = sorted(secret_ranges, reverse=True)
    covered_end = 0
    matches = (
        match
        for pattern in (
            _KEY_CANDIDATE_PATTERN,
            _ASSIGNED_VALUE_PATTERN,
            _QUOTED_VALUE_PATTERN,
        )
        for match in pattern.finditer(text)
    )
    spans = {match.span(match.lastindex or 0) for match in matches}
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        while pending_ranges and pending_ranges[-1][0] <= start:
            covered_end = max(covered_end, pending_ranges.pop()[1])
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield start, before, text[start:end], after, end <= covered_end


def _add_model_spans(batch: pa.RecordBatch, model: SecretModel) -> pa.RecordBatch:
    rows = batch.to_pylist()
    findings = [
        Finding(candidate["before"], candidate["value"], candidate["after"])
        for row in rows
        for candidate in row["candidates"]
    ]
    predictions = iter(model.probabilities(findings) >= model.threshold)
    for row in rows:
        last_learned_end = 0
        for candidate, is_secret in zip(row["candidates"], predictions):
            end = candidate["start"] + len(candidate["value"])
            if is_secret and not candidate["is_proven"] and end > last_learned_end:
                last_learned_end = end
                row["spans"].append(
                    {"kind": LEARNED_KIND, "start": candidate["start"], "end": end}
                )
        row["spans"].sort(key=lambda span: span["start"])
    return pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)
