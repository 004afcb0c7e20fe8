"""Tests for secret patterns and the network's gradients and accuracy. All credentials are fake."""

import base64
import hashlib
import random
import re

import numpy as np
import pytest

from tallyhall.llm import queries
from tallyhall.llm.char_network import CharNetwork, Finding
from tallyhall.llm.secret_scan import scan_secrets
from tests.llm.corpus import documents, make_edge_case_rows, prose, read_table_rows
from tests.support import collect_sorted_rows

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = CharNetwork.initial(rng).weights
    weights = {
        name: value + rng.normal(0, 0.01, value.shape)
        for name, value in initial_weights.items()
    }
    findings = [Finding("key: ", "a1B2c3é", ""), Finding("", "aaaaaaaa", " x")]
    labels = np.array([1.0, 0.0])

    def compute_loss(name, delta):
        logits = CharNetwork(weights | {name: weights[name] + delta}).logits(findings)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in CharNetwork(weights).gradients(findings, labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_secrets_have_no_spans(spark, rows):
    docs = documents(spark, rows)
    scanned_df = scan_secrets(docs)
    assert collect_sorted_rows(
        scanned_df.filter("size(spans) = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_finds_exactly_the_injected_secrets_in_sample_documents(spark, large_data):
    expected = []
    for doc_id, text in read_table_rows(
        spark, large_data, "documents", "doc_id", "text"
    ):
        assignment_spans = [
            (*m.span(), "assign") for m in re.finditer(r'(?i)token = "(\w{8,})', text)
        ]
        hex_spans = [(*m.span(), "hex") for m in re.finditer("[0-9a-f]{32,}", text)]
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for start, end, kind in sorted(assignment_spans + hex_spans)
        )
        digest = hashlib.sha256(spans.encode()).hexdigest()
        expected.append(
            (doc_id, len(assignment_spans), 0, len(hex_spans), digest, spans)
        )
    assert collect_sorted_rows(queries.secret_findings(spark, large_data)) == sorted(
        expected
    )
