"""Streaming jobs for the consulting firm's engagements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, when, year

from tallyhall.consulting.fees import fee_stat_aggregates
from tallyhall.consulting.sectors import (
    BANKING_SECTOR_ID,
    RETAIL_SECTOR_ID,
    with_sector,
)
from tallyhall.consulting.tiers import OFFERS, min_yearly_count
from tallyhall.functions.cases import decode
from tallyhall.functions.dates import truncate_to_month
from tallyhall.operators.merging import upsert
from tallyhall.operators.ordered import top_n_per_group
from tallyhall.sources.partitioning import KeyRangePartitioning
from tallyhall.sources.scratch import cached
from tallyhall.sources.table import StreamBatch
from tallyhall.streaming.job import StreamJob

OFFER_THRESHOLDS = {
    min_yearly_count(monthly): offer for monthly, offer in OFFERS.items()
}


class MonthlyFeesJob(StreamJob):
    """Maintain monthly fee statistics per professional, updating past months for late data."""

    name = "live_monthly_fees"
    source = "engagements"
    schema = """
        professional_id bigint, end_month date, engagement_count bigint,
        total_fees bigint, avg_fee bigint, min_fee bigint, max_fee bigint, late_count bigint
    """
    output_mode = "update"

    def partition_by(self) -> str:
        return "end_month"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = truncate_to_month("recorded_at") > truncate_to_month("ended_at")
        return (
            stream_df.dropna(subset=["professional_id", "ended_at"])
            .groupBy(
                "professional_id", truncate_to_month("ended_at").alias("end_month")
            )
            .agg(*fee_stat_aggregates(), count_if(is_late).alias("late_count"))
        )

    def store(self, batch_df: DataFrame, label: StreamBatch) -> None:
        self.table.merge(batch_df, upsert("professional_id", "end_month"), label)


class DualSectorJob(StreamJob):
    """Track professionals with both banking and retail engagements, and when they qualified."""

    name = "live_dual_sector"
    source = "engagements"
    schema = """
        professional_id bigint, first_banking_at timestamp_ntz, first_retail_at timestamp_ntz,
        qualified_at timestamp_ntz
    """

    _SECTORS = {
        "first_banking_at": BANKING_SECTOR_ID,
        "first_retail_at": RETAIL_SECTOR_ID,
    }

    def partition_by(self) -> KeyRangePartitioning:
        return KeyRangePartitioning("professional_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("professional_id", "company_id", "recorded_at").dropna()

    def store(self, batch_df: DataFrame, label: StreamBatch) -> None:
        professionals_df, companies_df = self.standing("professionals", "companies")
        timestamp_columns = {
            name: when(col("sector_id") == sector_id, col("recorded_at"))
            for name, sector_id in self._SECTORS.items()
        }
        sector_df = with_sector(
            batch_df, companies_df, only=(BANKING_SECTOR_ID, RETAIL_SECTOR_ID)
        ).withColumns(timestamp_columns)
        updates_df = self._earliest(sector_df).join(
            professionals_df, "professional_id", "left_semi"
        )
        # Keep single-sector professionals in state, as the other sector may arrive in a later batch.
        state_table = self.state("firsts", updates_df, self.partition_by())
        with cached(updates_df):
            state_table.merge(
                updates_df, lambda old, new: self._earliest(old.unionByName(new)), label
            )
            dual_sector_df = state_table.read(
                state_table.partitions_of(updates_df)
            ).dropna()
            affected_df = dual_sector_df.join(
                updates_df, "professional_id", "left_semi"
            )
            qualified_df = affected_df.withColumn(
                "qualified_at", greatest(*self._SECTORS)
            )
            self.table.merge(qualified_df, upsert("professional_id"), label)

    def _earliest(self, df: DataFrame) -> DataFrame:
        min_timestamps = (F.min(name).alias(name) for name in self._SECTORS)
        return df.groupBy("professional_id").agg(*min_timestamps)


class CompanyOffersJob(StreamJob):
    """Track when each company's yearly engagement count reached each offer threshold.

    Late data can move that timestamp earlier. Only the earliest N ``recorded_at`` values per
    company and year can affect the result, where N is the highest threshold, so only those are
    kept in state.
    """

    name = "live_company_offers"
    source = "engagements"
    schema = """
        company_id bigint, end_year int, threshold int, offer string, reached_at timestamp_ntz
    """

    _ACCOUNT_YEAR = ["company_id", "end_year"]

    def partition_by(self) -> str:
        return "end_year"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.dropna(
            subset=["professional_id", "company_id", "ended_at"]
        )
        return valid_df.select(
            "company_id", year("ended_at").alias("end_year"), "recorded_at"
        )

    def store(self, batch_df: DataFrame, label: StreamBatch) -> None:
        (companies_df,) = self.standing("companies")
        updates_df = self._earliest(batch_df).join(
            companies_df, "company_id", "left_semi"
        )
        state_table = self.state("earliest", updates_df, self.partition_by())
        with cached(updates_df):
            state_table.merge(
                updates_df, lambda old, new: self._earliest(old.unionByName(new)), label
            )
            offers_df = (
                state_table.read(state_table.partitions_of(updates_df))
                .filter(col("place").isin(*OFFER_THRESHOLDS))
                .join(updates_df, self._ACCOUNT_YEAR, "left_semi")
                .select(
                    *self._ACCOUNT_YEAR,
                    col("place").alias("threshold"),
                    decode("place", OFFER_THRESHOLDS, None).alias("offer"),
                    col("recorded_at").alias("reached_at"),
                )
            )
            self.table.merge(offers_df, upsert(*self._ACCOUNT_YEAR, "threshold"), label)

    def _earliest(self, df: DataFrame) -> DataFrame:
        max_threshold = max(OFFER_THRESHOLDS)
        return top_n_per_group(
            df, self._ACCOUNT_YEAR, ["recorded_at"], max_threshold, "place"
        )
