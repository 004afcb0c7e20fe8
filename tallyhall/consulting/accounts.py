"""Customer account analytics: retention, churn and revenue per company."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
    year,
)

from tallyhall.consulting.tiers import monthly_engagements
from tallyhall.functions.arithmetic import MONEY_TOTAL_TYPE, safe_divide
from tallyhall.functions.cases import label_by_threshold
from tallyhall.functions.dates import (
    as_of_date,
    in_year,
    truncate_to_month,
    year_before,
)
from tallyhall.operators.graphs import bipartite_pagerank
from tallyhall.operators.lookups import KeySkew, lookup
from tallyhall.operators.ordered import OrderedRows
from tallyhall.sources.scratch import materialize

PAIR_KEYS = ["professional_id", "company_id"]

# Cumulative fee share at which each account class after A starts.
ABC_CLASS_THRESHOLDS = {0.8: "B", 0.95: "C"}


def lapsed(
    companies: DataFrame, engagements: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return companies with no engagements last year, along with their earlier fee totals.

    These companies are excluded from the tier view.
    """
    end_year = year("ended_at")
    last_year = year_before(as_of)
    activity = engagements.groupBy("company_id").agg(
        bool_or(end_year == last_year).alias("served_last_year"),
        bool_or(end_year > last_year).alias("served_since"),
        F.max(when(end_year < last_year, col("ended_at"))).alias("last_ended_at"),
        F.sum(when(end_year < last_year, col("fee"))).alias("earlier_fees"),
    )
    status = (
        when(col("served_since"), "active_since")
        .when(col("last_ended_at").isNotNull(), "lapsed")
        .otherwise("never")
    )
    return (
        companies.join(activity, "company_id", "left")
        .filter(~col("served_last_year").eqNullSafe(True))
        .withColumn("status", status)
        .select("company_id", "company_name", "last_ended_at", "earlier_fees", "status")
    )


def compute_trailing_fees(
    companies: DataFrame, engagements: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute trailing 12-month totals per company, from its first active month through ``as_of``.

    The windows run over monthly aggregates, so high-volume companies do not cause partition skew.
    """
    next_month = add_months(truncate_to_month(as_of_date(as_of)), 1)
    active_months = (
        engagements.filter(col("ended_at") < next_month.cast("timestamp_ntz"))
        .groupBy("company_id", truncate_to_month("ended_at").alias("busy_month"))
        .agg(count("professional_id").alias("staffed"), F.sum("fee").alias("fees"))
        .join(companies, "company_id", "left_semi")
    )
    company_window = Window.partitionBy("company_id")
    lead_month = lead("busy_month").over(company_window.orderBy("busy_month"))
    next_active_month = coalesce(lead_month, next_month)
    all_months = active_months.withColumn(
        "idle_until", add_months(next_active_month, -1)
    ).withColumn(
        "report_month",
        explode(sequence("busy_month", "idle_until", expr("INTERVAL 1 MONTH"))),
    )

    def trailing_sum(col_name: str) -> Column:
        monthly_value = when(col("report_month") == col("busy_month"), col(col_name))
        trailing_window = company_window.orderBy("report_month").rowsBetween(
            -11, Window.currentRow
        )
        return coalesce(F.sum(monthly_value).over(trailing_window), lit(0))

    totals = all_months.withColumns(
        {
            "engagement_count": trailing_sum("staffed"),
            "total_fees": trailing_sum("fees").cast(MONEY_TOTAL_TYPE),
        }
    )
    return totals.select(
        "company_id",
        "report_month",
        "engagement_count",
        monthly_engagements("engagement_count").alias("monthly_engagements"),
        "total_fees",
    )


def compute_lifetime_totals(companies: DataFrame, engagements: DataFrame) -> DataFrame:
    """Compute the lifetime engagement count and total fees for each company with engagements."""
    totals = engagements.groupBy("company_id").agg(
        count("*").alias("engagement_count"), F.sum("fee").alias("total_fees")
    )
    return companies.select("company_id", "company_name").join(totals, "company_id")


def compute_fee_concentration(
    companies: DataFrame, engagements: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Rank last year's paying companies by descending fees, with cumulative share and ABC class.

    The class is based on the cumulative share of higher-ranked companies only, so the top company
    is always in class A.
    """
    paying_companies = (
        engagements.filter(in_year("ended_at", year_before(as_of)))
        .groupBy("company_id")
        .agg(F.sum("fee").alias("total_fees"))
        .filter(col("total_fees") > 0)
        .join(companies, "company_id", "left_semi")
    )
    ordered = OrderedRows.sort(paying_companies, desc("total_fees"), "company_id")
    grand_total = ordered.result().agg(F.sum("total_fees")).scalar()
    preceding_share = safe_divide(col("fees_so_far") - col("total_fees"), grand_total)
    return (
        ordered.with_running(
            fees_so_far=(F.sum, "total_fees"), fee_rank=(F.sum, lit(1))
        )
        .result()
        .select(
            "company_id",
            "fee_rank",
            "total_fees",
            safe_divide("fees_so_far", grand_total).alias("cumulative_share"),
            label_by_threshold(preceding_share, ABC_CLASS_THRESHOLDS, "A").alias(
                "account_class"
            ),
        )
    )


def compute_cohort_retention(companies: DataFrame, engagements: DataFrame) -> DataFrame:
    """Compute yearly company retention, with cohorts defined by year of first engagement.

    Every cohort is reported through the latest year with any activity. Inactive years count as 0.
    """
    company_years = (
        engagements.filter(col("ended_at").isNotNull())
        .groupBy("company_id", year("ended_at").alias("end_year"))
        .agg(F.sum("fee").alias("fees"))
        .join(companies, "company_id", "left_semi")
    )
    cohort_year = F.min("end_year").over(Window.partitionBy("company_id"))
    cohort_activity = (
        company_years.withColumn("first_year", cohort_year)
        .groupBy("first_year", "end_year")
        .agg(
            count("*").alias("active_companies"),
            F.sum("fees").cast(MONEY_TOTAL_TYPE).alias("total_fees"),
        )
    )
    cohort_activity = materialize(cohort_activity)
    years = sequence("first_year", cohort_activity.agg(F.max("end_year")).scalar())
    year_spine = cohort_activity.filter("first_year = end_year").select(
        "first_year",
        col("active_companies").alias("size"),
        explode(years).alias("end_year"),
    )
    return (
        year_spine.join(cohort_activity, ["first_year", "end_year"], "left")
        .fillna({"active_companies": 0})
        .withColumn("retained_share", col("active_companies") / col("size"))
        .drop("size")
    )


def find_retained_pairs(engagements: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return professional-company pairs with engagements in both of the previous two years."""
    earlier_pairs, later_pairs = (
        engagements.filter(in_year("ended_at", year_before(as_of, years_ago)))
        .select(*PAIR_KEYS)
        .distinct()
        for years_ago in (2, 1)
    )
    return earlier_pairs.intersect(later_pairs)


def compute_network_rank(
    professionals: DataFrame,
    companies: DataFrame,
    engagements: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank over the bipartite professional-company graph. Scores sum to 1."""
    edges = engagements.groupBy(*PAIR_KEYS).agg(
        count_distinct("engagement_id").alias("weight")
    )
    skew = KeySkew(engagements, *PAIR_KEYS)
    for key, dim_df in zip(PAIR_KEYS, (professionals, companies), strict=True):
        edges = lookup(edges, dim_df.select(key), key, skew_from=skew)
    return bipartite_pagerank(edges, *PAIR_KEYS, "weight", iterations, damping).select(
        when(col("is_left"), "professional").otherwise("company").alias("node_type"),
        col("node").alias("node_id"),
        "score",
    )
