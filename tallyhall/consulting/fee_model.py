"""Engagement fee prediction, used to impute missing fees and flag outliers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, least, lit, log2, year

from tallyhall.functions.dates import timestamp_lit
from tallyhall.operators.effects import AMOUNT, AdditiveModel
from tallyhall.operators.lookups import KeySkew, lookup
from tallyhall.sources.scratch import materialize

FEATURE_COLUMNS = [
    "salary_step",
    "sector_id",
    "profession_id",
    "price_year",
    "company_id",
    "professional_id",
]
SHRINKAGE = 5.0

# Salaries are binned on a log2 scale, with this many bins per doubling.
SALARY_BINS_PER_DOUBLING = 4


def predict_fees(
    professionals: DataFrame, companies: DataFrame, engagements: DataFrame, cutoff: date
) -> DataFrame:
    """Train on engagements that ended before ``cutoff`` and predict fees for those on or after it.

    The prediction is the product of one learned multiplier per feature. Engagements after the
    last training year use that year's price level.
    """
    last_training_year = lit((cutoff - timedelta(days=1)).year)
    professional_features = professionals.select(
        "professional_id",
        "profession_id",
        floor(log2("salary") * SALARY_BINS_PER_DOUBLING).alias("salary_step"),
    )
    company_features = companies.select("company_id", "sector_id")
    is_train = col("ended_at") < timestamp_lit(cutoff)
    eligible = engagements.filter(~is_train | (is_train & (col("fee") > 0)))
    with_price_year = eligible.withColumn(
        "price_year", least(year("ended_at"), last_training_year)
    )
    join_key_skew = KeySkew(eligible, "professional_id", "company_id")
    enriched = lookup(
        with_price_year,
        professional_features,
        "professional_id",
        "left",
        skew_from=join_key_skew,
    )
    features = materialize(
        lookup(
            enriched, company_features, "company_id", "left", skew_from=join_key_skew
        )
    )

    feature_skew = KeySkew(features, *FEATURE_COLUMNS)
    model = AdditiveModel.fit(
        features.filter(is_train),
        "fee",
        FEATURE_COLUMNS,
        AMOUNT,
        SHRINKAGE,
        feature_skew,
    )
    return model.predict(
        features.filter(~is_train), "predicted_fee", feature_skew
    ).select("engagement_id", "professional_id", "company_id", "fee", "predicted_fee")
