"""Predict rent from property type and area, to impute missing rents and detect outliers.

Rent follows a power law in area, so the model fits a log-log linear regression per type.
Coefficients come from grouped aggregates, and types with few samples shrink to the global fit.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    exp,
    lit,
    log,
    pmod,
    trim,
    try_divide,
    upper,
    var_pop,
)

from tallyhall.operators.lookups import lookup
from tallyhall.sources.scratch import materialize

# A rent that differs from the initial fit by at least this factor is treated as a data entry error.
OUTLIER_FACTOR = 4.0

# Shrinkage of each type's slope and intercept towards the global fit, in equivalent samples.
SLOPE_PRIOR = 5.0
INTERCEPT_PRIOR = 0.1


@dataclass(frozen=True)
class RentModel:
    """Global regression coefficients, with per-type offsets in ``departures``."""

    intercept: float
    slope: float
    departures: DataFrame

    def estimate(self, properties: DataFrame) -> DataFrame:
        """Add ``estimated_rent``, which is null unless the area is positive."""
        with_offsets = lookup(
            _with_normalized_type(properties),
            self.departures,
            "type",
            "left",
            nulls_match=True,
        )
        intercept = self.intercept + coalesce("extra_intercept", lit(0.0))
        slope = self.slope + coalesce("extra_slope", lit(0.0))
        estimate = exp(intercept + slope * log("area"))
        return with_offsets.select(
            *properties.columns, estimate.alias("estimated_rent")
        )


def fit_rent_model(training_df: DataFrame) -> RentModel:
    """Fit on properties with positive rent and area, then refit with outliers removed."""
    return _fit(_fit(training_df).estimate(training_df).filter(~is_rent_outlier()))


def is_rent_outlier() -> Column:
    """Return whether a positive rent differs from its estimate by ``OUTLIER_FACTOR`` or more."""
    return F.abs(log("rent") - log("estimated_rent")) >= math.log(OUTLIER_FACTOR)


def estimate_rents(
    properties: DataFrame, num_folds: int = 5, held_out_fold: int = 1
) -> DataFrame:
    """Estimate the rent of every property with a positive area.

    One fold of the priced properties is excluded from training and flagged ``held_out``, so that
    model accuracy can be evaluated from the output.
    """
    has_rent = coalesce(col("rent") > 0, lit(False))
    valid_df = properties.filter(col("area") > 0).withColumn(
        "held_out", has_rent & (pmod("property_id", lit(num_folds)) == held_out_fold)
    )
    model = fit_rent_model(valid_df.filter(has_rent & ~col("held_out")))
    return model.estimate(valid_df).select(
        "property_id", "rent", "held_out", "estimated_rent"
    )


def _with_normalized_type(properties: DataFrame) -> DataFrame:
    return properties.withColumn("type", upper(trim("type_code")))


def _ridge_coefficients(
    target: Column, intercept_prior: float
) -> tuple[Column, Column]:
    """Return intercept and slope aggregates for a ridge regression of ``target`` on log area."""
    log_area, count = log("area"), F.count("*")
    slope = (
        count * covar_pop(log_area, target) / (count * var_pop(log_area) + SLOPE_PRIOR)
    )
    return (
        try_divide(F.sum(target), count + intercept_prior) - slope * avg(log_area),
        slope,
    )


def _fit(training_df: DataFrame) -> RentModel:
    intercept, slope = (
        value or 0.0
        for value in training_df.agg(*_ridge_coefficients(log("rent"), 0.0)).first()
    )
    residual = log("rent") - intercept - slope * log("area")
    coefficients = (
        _with_normalized_type(training_df)
        .groupBy("type")
        .agg(*_ridge_coefficients(residual, INTERCEPT_PRIOR))
    )
    type_offsets = coefficients.toDF("type", "extra_intercept", "extra_slope")
    return RentModel(intercept, slope, materialize(type_offsets))
