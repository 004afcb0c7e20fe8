"""Detect property listings that would fail or distort the rent report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim, upper, when

from tallyhall.rentals.properties import PROPERTY_TYPES
from tallyhall.rentals.rent_model import fit_rent_model, is_rent_outlier


def find_listing_anomalies(properties: DataFrame) -> DataFrame:
    """Return each anomalous listing with its most severe ``problem``.

    ``zero_area``: a rent with an area of zero, which fails the report.
    ``doubtful_rent``: a non-positive rent or an outlier for its type and area; biases type means.
    ``retyped_code``: a known type code with different case or padding; splits the type in two.
    """
    rent = col("rent")
    area = col("area")
    type_code = col("type_code")
    model = fit_rent_model(properties.filter((rent > 0) & (area > 0)))
    known_types = list(PROPERTY_TYPES)
    problem = (
        when(rent.isNotNull() & (area == 0), "zero_area")
        .when((rent <= 0) | is_rent_outlier(), "doubtful_rent")
        .when(
            upper(trim(type_code)).isin(known_types) & ~type_code.isin(known_types),
            "retyped_code",
        )
    )
    flagged = model.estimate(properties).withColumn("problem", problem)
    return flagged.filter(col("problem").isNotNull())
