"""End-to-end tests of the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyhall.sources.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import collect_column, collect_rows


def test_each_stage_handles_its_injected_cases(spark, tmp_path):
    clean_rows = [(100 + n, prose(n, 200), "ab"[n % 2]) for n in range(20)]
    passage = prose("passage", 60)
    # Synthetic low-quality and duplicate documents.
    injected_rows = [
        (200, prose("junk", 100).replace(" ", "$$$ "), "a"),
        (201, clean_rows[0][1], "a"),
        (202, clean_rows[1][1] + " and a little more", "b"),
        (203, f"{prose(203, 60)}\n{passage}", "a"),
        (204, f"{passage}\n{prose(204, 60)}", None),
    ]
    docs = documents(spark, clean_rows + injected_rows + make_edge_case_rows())
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
    _, filtered, line_deduped, near_deduped, mixed, packed = outputs
    assert [output.dtypes for output in outputs[1:-1]] == [docs.dtypes] * 4

    def get_dropped_ids(before, after):
        return set(collect_column(before, "doc_id")) - set(
            collect_column(after, "doc_id")
        )

    assert get_dropped_ids(docs, filtered) == {200, 1, 2, 3, 5, -6}
    assert get_dropped_ids(filtered, line_deduped) == {201}
    assert collect_column(line_deduped.filter("doc_id = 204"), "text") == [
        prose(204, 60)
    ]
    assert get_dropped_ids(line_deduped, near_deduped) == {202}
    assert set(clean_rows) <= set(
        collect_rows(near_deduped, "doc_id", "text", "source")
    )
    epochs_by_doc = Counter(collect_column(mixed, "doc_id"))
    assert {epochs_by_doc[doc_id] for doc_id, _, _ in clean_rows} == {3}
    assert (
        Counter(collect_column(packed.filter("start = 0"), "doc_id")) == epochs_by_doc
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, prose(1, 60))]], ids=["empty", "one document"]
)
def test_run_reads_documents_table(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_column(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [
        1
    ] * len(rows)
