"""Customer segmentation by k-means clustering on recency, frequency and monetary (RFM) features."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tallyhall.functions.arithmetic import unrounded_mean
from tallyhall.functions.dates import days_between, timestamp_lit
from tallyhall.sources.scratch import materialize

RFM_COLUMNS = ["engagement_count", "mean_fee", "idle_days"]

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def compute_rfm_features(
    companies: DataFrame, engagements: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute each customer's engagement count, mean positive fee and days since the last engagement."""
    as_of_ts = timestamp_lit(as_of)
    positive_fee = when(col("fee") > 0, col("fee"))
    return (
        engagements.filter(col("ended_at") < as_of_ts)
        .groupBy("company_id")
        .agg(
            count("*").alias("engagement_count"),
            coalesce(unrounded_mean(positive_fee), lit(0.0)).alias("mean_fee"),
            days_between(F.max("ended_at"), as_of_ts).alias("idle_days"),
        )
        .join(companies, "company_id", "left_semi")
    )


def company_segments(
    companies: DataFrame,
    engagements: DataFrame,
    as_of: date | None = None,
    num_segments: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Cluster companies with k-means on log-transformed, standardised RFM features.

    Segments are numbered from 1 by descending purchase frequency, so they are comparable across runs.
    """
    rfm_df = materialize(compute_rfm_features(companies, engagements, as_of))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", lit(1))
    features_df = rfm_df.withColumn(
        "features", array_to_vector(_standardise_features(rfm_df))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01).fit(features_df)
    centroids = model.clusterCenters()
    clusters_by_frequency = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][0]
    )
    segment = array_position(lit(clusters_by_frequency), col("prediction")).cast("int")
    return model.transform(features_df).select(
        "company_id", *RFM_COLUMNS, segment.alias("segment")
    )


def _standardise_features(rfm_df: DataFrame) -> Column:
    log_features = [log1p(name) for name in RFM_COLUMNS]
    stats = rfm_df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    return array(
        *(
            (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
            for feature, (mean, stddev) in zip(log_features, stats, strict=True)
        )
    )
