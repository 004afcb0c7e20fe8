"""Tests that streaming output is independent of micro-batch boundaries, arrival order and crashes."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhall.sources.commits import CommitLog
from tallyhall.sources.extracts import table_path
from tallyhall.sources.schemas import SCHEMAS
from tallyhall.streaming import expected_sql
from tallyhall.streaming.engagements import (
    CompanyOffersJob,
    DualSectorJob,
    MonthlyFeesJob,
)
from tallyhall.streaming.loans import (
    DeskVisitsJob,
    LateFinesJob,
    LoanIngestJob,
    StockLevelsJob,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    crash_after_each_commit,
    make_input_rows,
)

EXPECTED_SQL_BY_JOB = {
    LoanIngestJob: expected_sql.STREAM_LOAN_INGEST,
    LateFinesJob: expected_sql.STREAM_LATE_FINES,
    StockLevelsJob: expected_sql.STREAM_STOCK_LEVELS,
    DeskVisitsJob: expected_sql.STREAM_DESK_VISITS,
    MonthlyFeesJob: expected_sql.STREAM_MONTHLY_FEES,
    CompanyOffersJob: expected_sql.STREAM_COMPANY_OFFERS,
    DualSectorJob: expected_sql.STREAM_DUAL_SECTOR,
}


class StreamSourceFixture:
    """Set up static tables and an input directory for the streaming source table."""

    def __init__(self, folder, source, **tables):
        self.data_dir = str(folder / "extracts")
        self._source = source
        self._arrivals = Path(self.data_dir, f"{source}.parquet")
        self._arrivals.mkdir(parents=True)
        for name in SCHEMAS.keys() - {source}:
            rows = make_input_rows(name, tables.get(name, []))
            pq.write_table(rows, Path(self.data_dir, f"{name}.parquet"))

    def deliver(self, rows):
        file_index = len(list(self._arrivals.iterdir()))
        temp_path = self._arrivals / "_incomplete"
        pq.write_table(make_input_rows(self._source, rows), temp_path)
        temp_path.rename(self._arrivals / f"{file_index}.parquet")


@pytest.mark.parametrize(
    "stream", EXPECTED_SQL_BY_JOB, ids=lambda job_cls: job_cls.name
)
def test_shuffled_batches_match_sql_with_crash_after_each_commit(
    warehouse, tmp_path, monkeypatch, stream
):
    tables = generate_edge_case_tables(seed=2)
    source = StreamSourceFixture(tmp_path, stream.source, **tables)
    rows = tables[stream.source]
    source.deliver(rows[:300])
    source.deliver([])
    stream(warehouse, source.data_dir).catch_up(files_per_batch=1)

    source.deliver(rows[300:-5])
    source.deliver(rows[-5:])
    monkeypatch.setattr(CommitLog, "add", crash_after_each_commit())
    crash_count, result_df = 0, None
    while result_df is None and crash_count < 10:
        try:
            result_df = stream(warehouse, source.data_dir).catch_up(files_per_batch=1)
        except StreamingQueryException as error:
            assert "Crash" in str(error)
            crash_count += 1
    assert 2 <= crash_count < 10
    assert result_df.count() > 0
    assert_matches_sql(
        warehouse.read(stream.name), EXPECTED_SQL_BY_JOB[stream], source.data_dir
    )


@pytest.mark.parametrize(
    "stream", [LoanIngestJob, StockLevelsJob], ids=lambda job_cls: job_cls.name
)
def test_lost_checkpoint_fails_stream_and_leaves_table_unchanged(
    warehouse, tmp_path, stream
):
    source = StreamSourceFixture(tmp_path, "loans", books=[{}])
    source.deliver([{"book_id": 1}])
    rows_before = collect_sorted_rows(stream(warehouse, source.data_dir).catch_up())
    shutil.rmtree(warehouse.path(stream.name, "checkpoint").removeprefix("file:"))
    source.deliver([{"loan_id": 2, "book_id": 1}])
    with pytest.raises(StreamingQueryException, match="ForeignCheckpointError"):
        stream(warehouse, source.data_dir).catch_up()
    assert collect_sorted_rows(warehouse.read(stream.name)) == rows_before


@pytest.mark.parametrize(
    "stream",
    [LoanIngestJob, StockLevelsJob, DeskVisitsJob, DualSectorJob],
    ids=lambda job_cls: job_cls.name,
)
def test_single_row_batch_rewrites_at_most_one_output_file(
    warehouse, tmp_path, large_data, stream
):
    source = StreamSourceFixture(tmp_path, stream.source)
    for name in SCHEMAS:
        target_dir = (
            Path(table_path(source.data_dir, name))
            if name == stream.source
            else source.data_dir
        )
        shutil.copyfile(table_path(large_data, name), table_path(target_dir, name))
    files_before = set(stream(warehouse, source.data_dir).catch_up().inputFiles())
    initial_file_count = len(list(tmp_path.rglob("part-*.parquet")))

    (row,) = (
        pq.read_table(table_path(large_data, stream.source)).drop_null()[:1].to_pylist()
    )
    source.deliver([row | {SCHEMAS[stream.source].names[0]: -1}])
    files_after = set(stream(warehouse, source.data_dir).catch_up().inputFiles())
    assert len(files_before) >= 4 and len(files_before - files_after) <= 1
    assert len(list(tmp_path.rglob("part-*.parquet"))) <= initial_file_count + 3


def test_late_event_merges_two_visits_across_month_boundary(warehouse, tmp_path):
    times = [
        datetime(2025, 1, 31, 23, 30),
        datetime(2025, 2, 1),
        datetime(2025, 2, 1, 0, 30),
    ]
    source = StreamSourceFixture(tmp_path, "loans")
    source.deliver(
        [{"student_id": 1, "started_at": time} for time in (times[0], times[2])]
    )
    assert DeskVisitsJob(warehouse, source.data_dir).catch_up().count() == 2
    source.deliver([{"loan_id": 2, "student_id": 1, "started_at": times[1]}])
    assert collect_sorted_rows(
        DeskVisitsJob(warehouse, source.data_dir).catch_up()
    ) == [(1, times[0], times[2], 2)]


def test_new_visits_do_not_rewrite_earlier_month_partitions(warehouse, tmp_path):
    source = StreamSourceFixture(tmp_path, "loans")
    source.deliver([{"student_id": 1, "started_at": "2025-01-15"}])
    january_files = DeskVisitsJob(warehouse, source.data_dir).catch_up().inputFiles()
    source.deliver([{"student_id": 1, "started_at": "2025-02-15"}])
    assert set(january_files) < set(
        DeskVisitsJob(warehouse, source.data_dir).catch_up().inputFiles()
    )


def test_running_stream_applies_loan_correction_and_ignores_stale_update(
    warehouse, tmp_path
):
    source = StreamSourceFixture(
        tmp_path, "loans", books=[{}, {}], book_copies=[{"book_id": 1}]
    )
    job = StockLevelsJob(warehouse, source.data_dir)
    query = job.start(every="100 milliseconds")
    try:
        for book_id, recorded_at, expected_levels in [
            (1, "2025-01-02", [(1, 1, 1, 0)]),
            (2, "2025-01-03", [(1, 0, 1, 1), (2, 1, 0, -1)]),
            (1, "2025-01-01", [(1, 0, 1, 1), (2, 1, 0, -1)]),
        ]:
            source.deliver(
                [{"loan_id": 7, "book_id": book_id, "recorded_at": recorded_at}]
            )
            query.processAllAvailable()
            assert collect_sorted_rows(job.table.read()) == expected_levels
    finally:
        query.stop()


def test_stock_level_includes_earlier_loans_for_late_arriving_book(warehouse, tmp_path):
    source = StreamSourceFixture(tmp_path, "loans")
    source.deliver([{"book_id": 1}] * 3)
    assert StockLevelsJob(warehouse, source.data_dir).catch_up().count() == 0
    pq.write_table(
        make_input_rows("books", [{"book_id": 1}]),
        Path(source.data_dir, "books.parquet"),
    )
    source.deliver([{"book_id": 1, "returned_at": "2026-01-01"}])
    assert collect_sorted_rows(
        StockLevelsJob(warehouse, source.data_dir).catch_up()
    ) == [(1, 2, 0, -2)]
