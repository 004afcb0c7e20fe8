"""Streaming jobs over the library's loans."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, unix_date

from tallyhall.functions.dates import (
    MICROS_PER_DAY,
    timestamp_lit,
    micros_between,
    truncate_to_month,
)
from tallyhall.lending.fines import compute_late_return_fines
from tallyhall.lending.habits import VISIT_SESSION_GAP, sessionize_desk_visits
from tallyhall.lending.loans import LOAN_COLUMNS, current_loans, is_returned_late
from tallyhall.lending.stock import with_total_copies
from tallyhall.operators.lookups import join_null_safe, lookup
from tallyhall.operators.merging import upsert
from tallyhall.sources.partitioning import KeyRangePartitioning
from tallyhall.sources.scratch import cached
from tallyhall.sources.table import StreamBatch, Table
from tallyhall.streaming.job import StreamJob


class LoanIngestJob(StreamJob):
    """Ingest and deduplicate loan rows, flagging those recorded more than a day late.

    A duplicate has the same ``recorded_at`` as its original, so new rows are compared only with
    stored rows that share a timestamp. This catches duplicates however late they arrive, without
    unbounded streaming state.
    """

    name = "landed_loans"
    source = "loans"
    schema = """
        loan_id bigint, book_id bigint, student_id bigint, employee_id bigint,
        started_at timestamp_ntz, due_at timestamp_ntz, returned_at timestamp_ntz,
        recorded_at timestamp_ntz, arrived_late boolean
    """

    def partition_by(self) -> KeyRangePartitioning:
        return KeyRangePartitioning(
            micros_between(timestamp_lit(date(1970, 1, 1)), "recorded_at")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = micros_between(greatest("started_at", "returned_at"), "recorded_at")
        return stream.withColumn(
            "arrived_late", coalesce(delay > MICROS_PER_DAY, lit(False))
        )

    def store(self, batch: DataFrame, label: StreamBatch) -> None:
        existing = self.table.read(self.table.partitions_of(batch))
        candidates = existing.join(
            batch.select("recorded_at").distinct(), "recorded_at", "left_semi"
        )
        new_rows = join_null_safe(
            batch.distinct(), candidates, LOAN_COLUMNS, "left_anti"
        )
        self.table.append(new_rows, label=label)


class LateFinesJob(StreamJob):
    """Issue a fine for each late return, using the prices and discounts in effect on arrival."""

    name = "issued_fines"
    source = "loans"
    schema = """
        loan_id bigint, student_id bigint, book_id bigint, returned_at timestamp_ntz,
        days_late double, fine bigint, discount_pct decimal(5,2), final_fine bigint
    """

    def partition_by(self) -> KeyRangePartitioning:
        return KeyRangePartitioning(unix_date(col("returned_at").cast("date")))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_returned_late())

    def store(self, batch: DataFrame, label: StreamBatch) -> None:
        static_tables = self.standing("students", "books", "code_labels", "rate_rules")
        self.table.append(compute_late_return_fines(batch, *static_tables), label=label)


class StockLevelsJob(StreamJob):
    """Incrementally maintain each book's open loan count and available copies.

    Each batch retracts the counts from its loans' previous states and adds those from their new
    states. If a correction changes a loan's book, the count therefore moves to the new book.
    """

    name = "live_stock_levels"
    source = "loans"
    schema = "book_id bigint, open_loans bigint, total_copies bigint, available bigint"

    def partition_by(self) -> KeyRangePartitioning:
        return KeyRangePartitioning("book_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch: DataFrame, label: StreamBatch) -> None:
        states = self.state("loans", batch, KeyRangePartitioning("loan_id"))
        is_open = col("returned_at").isNull().cast("bigint")
        loan_ids = batch.select("loan_id").distinct()
        before = states.read(states.partitions_of(batch)).join(
            loan_ids, "loan_id", "left_semi"
        )
        with cached(before), cached(current_loans(before.unionByName(batch))) as after:
            zero_deltas = batch.select("book_id", lit(0).alias("open_loans"))
            deltas = before.select("book_id", -is_open).union(
                after.select("book_id", is_open)
            )
            # Write stock levels first: the deltas cannot be recomputed after the state upsert.
            with cached(self._add_up(zero_deltas, deltas)) as changes:
                self._store_levels(changes, label)
            states.merge(after, upsert("loan_id"), label)

    def _store_levels(self, changes: DataFrame, label: StreamBatch) -> None:
        books, copies = self.standing("books", "book_copies")
        # Unknown books are counted too, in case they are catalogued after their first loan.
        counts = self.state("open_loans", changes, self.partition_by())
        counts.merge(changes, self._add_up, label)
        changed_books = changes.join(books, "book_id", "left_semi")
        on_loan = counts.read(counts.partitions_of(changes)).join(
            changed_books, "book_id", "left_semi"
        )
        available = col("total_copies") - col("open_loans")
        affected_copies = copies.join(changes.select("book_id"), "book_id", "left_semi")
        levels = with_total_copies(on_loan, affected_copies).withColumn(
            "available", available
        )
        self.table.merge(levels, upsert("book_id"), label)

    @staticmethod
    def _add_up(counts: DataFrame, deltas: DataFrame) -> DataFrame:
        return (
            counts.union(deltas)
            .groupBy("book_id")
            .agg(F.sum("open_loans").alias("open_loans"))
        )


class DeskVisitsJob(StreamJob):
    """Sessionize each student's checkouts into desk visits, with a 30-minute session gap.

    A late-arriving row can extend a visit or merge two. Each batch therefore recomputes the
    student's visits from its earliest row onward, using the stored checkouts. Visits are
    partitioned by the last month in which they could be extended, so earlier partitions are
    pruned, and only partitions containing a changed visit are rewritten.
    """

    name = "live_desk_visits"
    source = "loans"
    schema = """
        student_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, loan_count bigint
    """

    def partition_by(self) -> Column:
        return truncate_to_month(col("visit_end") + VISIT_SESSION_GAP)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("student_id", "started_at", "loan_id").dropna()

    def store(self, batch: DataFrame, label: StreamBatch) -> None:
        if batch.isEmpty():
            return
        checkouts = self.state("checkouts", batch, truncate_to_month("started_at"))
        checkouts.append(batch.distinct(), label=label)

        visits = self.table.read(_get_affected_months(self.table, batch, "started_at"))
        with cached(self._rebuild_points(visits, batch)) as cutoffs:
            recent = checkouts.read(_get_affected_months(checkouts, cutoffs, "since"))
            new_visits = sessionize_desk_visits(
                lookup(recent, cutoffs, "student_id").filter("started_at >= since")
            )
            old_visits = lookup(visits, cutoffs, "student_id").filter(
                "visit_start >= since"
            )
            with cached(_diff_rows(old_visits.drop("since"), new_visits)) as changes:
                self.table.merge(changes, _apply_diff, label)

    @staticmethod
    def _rebuild_points(visits: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the time (``since``) from which to recompute visits, per student in the batch."""
        batch_starts = batch.groupBy("student_id").agg(
            F.min("started_at").alias("since")
        )
        is_affected = col("visit_end") + VISIT_SESSION_GAP >= col("since")
        affected_visits = lookup(visits, batch_starts, "student_id").filter(is_affected)
        candidates = batch_starts.union(
            affected_visits.select("student_id", "visit_start")
        )
        return candidates.groupBy("student_id").agg(F.min("since").alias("since"))


def _get_affected_months(table: Table, df: DataFrame, time_col: str) -> list[str]:
    """Return the table's month partitions from the earliest ``time_col`` in ``df`` onward."""
    (first_month,) = df.agg(truncate_to_month(F.min(time_col)).cast("string")).first()
    return [month for month in table.partitions() if month >= first_month]


def _diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference, flagged by ``is_new``. Inputs must have no duplicates."""
    tagged = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    counts = tagged.groupBy(*old.columns).agg(
        count("*").alias("n"), F.max("is_new").alias("is_new")
    )
    return counts.filter("n = 1").drop("n")


def _apply_diff(stored: DataFrame, changes: DataFrame) -> DataFrame:
    unchanged = stored.join(changes.filter("NOT is_new"), stored.columns, "left_anti")
    return unchanged.unionByName(changes.filter("is_new").drop("is_new"))
