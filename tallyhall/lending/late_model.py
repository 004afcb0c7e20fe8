"""Predict the probability that a loan is returned late, for targeting reminders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, weekday

from tallyhall.functions.dates import days_between, timestamp_lit
from tallyhall.lending.loans import current_loans, is_returned_late
from tallyhall.operators.effects import CHANCE, AdditiveModel
from tallyhall.operators.lookups import KeySkew, lookup
from tallyhall.sources.scratch import materialize

# All features are known at checkout time.
FEATURE_COLUMNS = [
    "loan_days",
    "program_id",
    "start_month",
    "due_weekday",
    "student_id",
]
SHRINKAGE = 2.0


def predict_late_returns(
    loans: DataFrame, students: DataFrame, cutoff: date
) -> DataFrame:
    """Score loans started on or after ``cutoff``, including the actual outcome where known.

    The logistic model is trained only on loans returned before the cutoff.
    """
    dated_loans = current_loans(loans).dropna(subset=["started_at", "due_at"])
    is_new = col("started_at") >= timestamp_lit(cutoff)
    programs = students.select("student_id", "program_id")
    features = materialize(
        lookup(dated_loans, programs, "student_id", "left", skew_from=loans).select(
            "loan_id",
            "student_id",
            "program_id",
            F.round(days_between("started_at", "due_at"))
            .cast("int")
            .alias("loan_days"),
            month("started_at").alias("start_month"),
            weekday("due_at").alias("due_weekday"),
            is_returned_late().alias("was_late"),
            is_new.alias("is_new"),
            (~is_new & (col("returned_at") < timestamp_lit(cutoff))).alias(
                "is_settled"
            ),
        )
    )
    training_data = features.filter("is_settled")
    skew = KeySkew(features, *FEATURE_COLUMNS)
    model = AdditiveModel.fit(
        training_data, "was_late", FEATURE_COLUMNS, CHANCE, SHRINKAGE, skew
    )
    predictions = model.predict(features.filter("is_new"), "late_probability", skew)
    return predictions.select("loan_id", "was_late", "late_probability")
