"""Reports on professionals' engagements and fees by business sector."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_estimate,
    theta_union,
    when,
    year,
)

from tallyhall.functions.arithmetic import MONEY_TYPE, decimal_lit, safe_divide
from tallyhall.functions.formats import format_money
from tallyhall.functions.text import surnames_first
from tallyhall.operators.lookups import KeySkew, lookup
from tallyhall.operators.ordered import number_rows, top_n_per_group
from tallyhall.operators.pairs import shared_baskets
from tallyhall.operators.sketches import (
    THETA_SIZE_LOG2,
    build_distinct_sketches,
    approx_percentiles,
)
from tallyhall.sources.scratch import materialize

BANKING_SECTOR_ID = 3
RETAIL_SECTOR_ID = 4

_SECTOR_YEAR_KEYS = ["sector_id", "end_year"]


def with_sector(
    engagements: DataFrame,
    companies: DataFrame,
    only: tuple[int, ...] | None = None,
    skew: KeySkew | None = None,
) -> DataFrame:
    """Add the company's ``sector_id``, keeping engagements whose sector is non-null (in ``only``, if set)."""
    sector = col("sector_id")
    matching_companies = companies.filter(
        sector.isNotNull() if only is None else sector.isin(*only)
    )
    company_sectors = matching_companies.select("company_id", "sector_id")
    return lookup(engagements, company_sectors, "company_id", skew_from=skew)


def dual_sector(
    professionals: DataFrame, companies: DataFrame, engagements: DataFrame
) -> DataFrame:
    """Return professionals active in both banking and retail, with count and fee columns per sector."""

    def build_sector_aggregates(prefix: str, sector_id: int) -> list[Column]:
        in_sector = col("sector_id") == sector_id
        fees = coalesce(F.sum(when(in_sector, col("fee"))), lit(0))
        return [
            count_if(in_sector).alias(f"{prefix}_count"),
            fees.alias(f"{prefix}_fees"),
        ]

    sector_totals = (
        with_sector(engagements, companies, only=(BANKING_SECTOR_ID, RETAIL_SECTOR_ID))
        .groupBy("professional_id")
        .agg(
            *build_sector_aggregates("banking", BANKING_SECTOR_ID),
            *build_sector_aggregates("retail", RETAIL_SECTOR_ID),
            count("*").alias("total_count"),
            F.sum("fee").alias("total_fees"),
        )
        .filter((col("banking_count") > 0) & (col("retail_count") > 0))
    )
    formatted_fees = {
        name: format_money(name)
        for name in ("banking_fees", "retail_fees", "total_fees")
    }
    return (
        professionals.select("professional_id", surnames_first().alias("full_name"))
        .join(sector_totals, "professional_id")
        .orderBy("professional_id")
        .withColumns(formatted_fees)
    )


def get_top_earners(
    professionals: DataFrame,
    companies: DataFrame,
    engagements: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return the top professionals by fees per sector and year, with their share of the sector's fees."""
    professional_fees = (
        _get_billed_engagements(engagements, companies)
        .groupBy(*_SECTOR_YEAR_KEYS, "professional_id")
        .agg(F.sum("fee").alias("total_fees"))
        .join(professionals, "professional_id", "left_semi")
    )
    sector_fees = professional_fees.groupBy(*_SECTOR_YEAR_KEYS).agg(
        F.sum("total_fees").alias("sector_fees")
    )
    sort_order = [desc("total_fees"), "professional_id"]
    top_earners = top_n_per_group(
        professional_fees, _SECTOR_YEAR_KEYS, sort_order, limit, "fee_rank"
    )
    return top_earners.join(sector_fees, _SECTOR_YEAR_KEYS).select(
        *_SECTOR_YEAR_KEYS,
        "fee_rank",
        "professional_id",
        "total_fees",
        safe_divide("total_fees", "sector_fees").alias("fee_share"),
    )


def sector_overlap(
    professionals: DataFrame, companies: DataFrame, engagements: DataFrame
) -> DataFrame:
    """Compute the exact shared professional count and Jaccard index for each overlapping sector pair."""
    professional_sectors = (
        with_sector(engagements, companies)
        .select("professional_id", "sector_id")
        .distinct()
    )
    sector_members = materialize(
        professional_sectors.join(professionals, "professional_id", "left_semi")
    )
    sector_pairs = shared_baskets(sector_members, ["professional_id"], "sector_id")
    union_count = col("count_a") + col("count_b") - col("shared")
    return sector_pairs.select(
        col("item_a").alias("sector_a"),
        col("item_b").alias("sector_b"),
        col("count_a").alias("professionals_a"),
        col("count_b").alias("professionals_b"),
        col("shared").alias("shared_professionals"),
        (col("shared") / union_count).alias("jaccard"),
    )


def estimate_sector_overlap(companies: DataFrame, engagements: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of professionals for every pair of sectors.

    Each sector is aggregated into one Theta sketch. The sketches are numbered and each is
    equi-joined to those with lower numbers, so the join produces exactly one row per pair.
    """
    staffed_engagements = with_sector(
        engagements.dropna(subset=["professional_id"]), companies
    )
    sketches = build_distinct_sketches(
        staffed_engagements, ["sector_id"], "professional_id"
    )
    numbered_sketches = number_rows(sketches, ["sector_id"], "number")
    sketches_a = numbered_sketches.select("sector_id", "sketch", "number").toDF(
        "sector_a", "sketch_a", "number"
    )
    sketches_b = (
        numbered_sketches.filter(col("number") > 1)
        .select("sector_id", "sketch", explode(sequence(lit(1), col("number") - 1)))
        .toDF("sector_b", "sketch_b", "number")
    )
    union_estimate = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", THETA_SIZE_LOG2)
    )
    intersection_estimate = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        sketches_b.join(sketches_a, "number")
        .withColumn("either_estimate", union_estimate)
        .withColumn("both_estimate", least(intersection_estimate, "either_estimate"))
        .select("sector_a", "sector_b", "either_estimate", "both_estimate")
    )


def fee_quantiles(
    companies: DataFrame,
    engagements: DataFrame,
    percentiles: tuple[int, ...] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate fee percentiles per sector and year using sketches of bounded size."""
    cents = (col("fee") * 100).cast("bigint")
    billed_engagements = _get_billed_engagements(engagements, companies).withColumn(
        "cents", cents
    )
    return approx_percentiles(
        billed_engagements, _SECTOR_YEAR_KEYS, "cents", percentiles
    ).select(
        *_SECTOR_YEAR_KEYS,
        col("level").alias("percentile_level"),
        col("count").alias("fee_count"),
        (col("estimate") * decimal_lit(0.01)).cast(MONEY_TYPE).alias("fee"),
    )


def _get_billed_engagements(engagements: DataFrame, companies: DataFrame) -> DataFrame:
    billed_engagements = engagements.dropna(subset=["fee", "ended_at"])
    return with_sector(billed_engagements, companies).withColumn(
        "end_year", year("ended_at")
    )
